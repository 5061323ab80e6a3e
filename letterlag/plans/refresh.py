"""Brings a stored cohort up to date from what changed in the source tables.

Each changed row is traced to the letters or stays that it can affect.  Only
pairs with such a letter or stay are built again, from the tables cut down to
them and to what they may be paired with; all other cohort rows stay as stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.operators.pairing import COHORT_COLUMNS, valid_rows
from letterlag.plans.cohort import raw_cohort, stays_in_scope
from letterlag.session import materialize
from letterlag.sources.tables import LOOKUPS, HospitalTables


def changed_keys(before: DataFrame, now: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values whose rows differ between two states of a table, repeats counted.

    Tables are compared by a hash of every row, so only keys and hashes are shuffled.
    """
    if before.sameSemantics(now):
        return now.select(key).limit(0)

    def side(rows: DataFrame, n: int) -> DataFrame:
        # A null leaves a hash as it was, so nulls are told apart by their columns.
        return rows.where(F.col(key).isNotNull()).select(
            key, F.xxhash64(*now.columns, *[F.col(c).isNull() for c in now.columns]).alias("row"), F.lit(n).alias("n"))

    return (side(before, -1).unionByName(side(now, 1)).groupBy(key, "row").agg(F.sum("n").alias("n"))
            .where("n <> 0").select(key).distinct())


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys, keys.columns, "left_semi")


def touched_letters_and_stays(before: HospitalTables, now: HospitalTables, folder: str) -> tuple[DataFrame, DataFrame]:
    """Ids of the letters and of the stays whose cohort rows may differ between two states.

    A change in one of the small lookup tables may affect any row, so then all letters count.
    """
    def changed(table: str, key: str) -> DataFrame:
        return changed_keys(getattr(before, table), getattr(now, table), key)

    letters = before.letters.unionByName(now.letters)
    if any(not changed(name, getattr(now, name).columns[0]).isEmpty() for name in LOOKUPS):
        touched = letters.select("letter_id")
    else:
        touched = reduce(DataFrame.unionByName, [
            changed("letters", "letter_id"), changed("letter_history", "letter_id"),
            _only(letters, changed("outbox", "document_id")).select("letter_id"),
            _only(letters, changed("patients", "patient_id")).select("letter_id")])
    stays = changed("stays", "stay_id").unionByName(changed("segments", "stay_id"))
    return materialize(touched.distinct(), f"{folder}/letters"), materialize(stays.distinct(), f"{folder}/stays")


def related_tables(t: HospitalTables, letters: DataFrame, stays: DataFrame, folder: str) -> HospitalTables:
    """``t`` with only the given letters and stays and those that they can be paired with.

    A letter is paired with the stay it names, or with those of its patient.
    """
    named = F.col("stay_id").isNotNull()
    own_letters, own_stays = _only(t.letters, letters), _only(t.stays, stays)
    more_stays = (own_letters.where(named).select("stay_id").unionByName(
        _only(t.stays, own_letters.where(~named).select("patient_id")).select("stay_id")))
    more_letters = _only(t.letters, stays).select("letter_id").unionByName(
        _only(t.letters.where(~named), own_stays.select("patient_id")).select("letter_id"))
    letters = materialize(letters.unionByName(more_letters).distinct(), f"{folder}/related_letters")
    stays = materialize(stays.unionByName(more_stays).distinct(), f"{folder}/related_stays")
    return t.with_tables(letters=_only(t.letters, letters), letter_history=_only(t.letter_history, letters),
                         stays=_only(t.stays, stays), segments=_only(t.segments, stays))


def refresh_cohort(stored: DataFrame, before: HospitalTables, now: HospitalTables, start: dt.date | str,
                   end: dt.date | str, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Brings ``stored``, the period's cohort in the state ``before``, to the state ``now``.

    The new cohort is written to ``cohort`` under ``folder``, as a version of its
    own, so readers of the stored one are not disturbed.  Returns the rows that
    only one of the two has: ``change`` ('removed' or 'added') and the cohort
    columns, also written to ``changes``.
    """
    letters, stays = touched_letters_and_stays(before, now, folder)
    letter_flag = letters.withColumn("_letter", F.lit(True))
    stay_flag = stays.withColumn("_stay", F.lit(True))

    def marked(rows: DataFrame) -> DataFrame:
        touched = F.coalesce("_letter", "_stay", F.lit(False))
        return (rows.join(letter_flag, "letter_id", "left").join(stay_flag, "stay_id", "left")
                .select(*COHORT_COLUMNS, touched.alias("_touched")))

    related = related_tables(now, letters, stays, folder)
    rebuilt = materialize(
        marked(valid_rows(raw_cohort(related, stays_in_scope(related, rules, period=(start, end)), rules)))
        .where("_touched").drop("_touched"), f"{folder}/rebuilt")
    kept = marked(stored).where("NOT _touched").drop("_touched")
    kept.unionByName(rebuilt).write.parquet(f"{folder}/cohort")

    old = marked(stored).where("_touched").drop("_touched")
    both = old.withColumn("_n", F.lit(-1)).unionByName(rebuilt.withColumn("_n", F.lit(1)))
    changes = both.groupBy(*COHORT_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return materialize(changes.select(
        F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), *COHORT_COLUMNS), f"{folder}/changes")
