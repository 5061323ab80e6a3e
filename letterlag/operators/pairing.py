"""Pairing eligible letters with eligible stays, and the eligibility rules
applied to each (letter, stay) pair.

Linked letters name their stay, so they pair by an equi-join on ``stay_id``.
Letters naming no stay pair with every full stay of their patient whose
validation window contains the letter's validation.  Joining on the patient
alone would emit every (letter, stay) pair of a patient before filtering; a
patient with thousands of stays would explode.  Instead each stay is spread
over the fixed-width time buckets its window touches, each letter falls in
the bucket of its validation day, and the join is on (patient, bucket) with
the exact window test as a residual: only pairs that can pass are emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.dates import day_delay, days_after_midnight, month_name
from letterlag.functions.text import decode_send_status, ehr_key, ehr_same
from letterlag.operators.letters import classify_specialty
from letterlag.operators.sizing import left_join_spread

# Width, in days, of the time buckets used to match letters to stays.
MATCH_BUCKET_DAYS = 16

COHORT_COLUMNS = (
    "year", "month", "validation_delay", "nights", "patient_no", "died_at", "stay_id",
    "letter_id", "entered_at", "first_unit", "last_unit_entered_at", "discharged_at",
    "last_unit", "discharge_centre", "stay_no", "matched_stay_no", "author_centre",
    "form_label", "folder_label", "specialty", "created_at", "modified_at", "validated_at",
    "ehr_sent_on", "send_status",
)

REQUIRED_COLUMNS = (
    "year", "month", "validation_delay", "nights", "patient_no", "stay_id", "letter_id",
    "entered_at", "first_unit", "last_unit_entered_at", "discharged_at", "last_unit",
    "discharge_centre", "stay_no", "matched_stay_no", "created_at", "validated_at",
)


def window_start(rules: Rules = DEFAULT_RULES) -> Column:
    return days_after_midnight("last_unit_entered_at", -rules.window_days_before)


def within_validation_window(rules: Rules = DEFAULT_RULES) -> Column:
    """Validation from midnight the day before last-unit entry to midnight
    ``window_days_after`` days after discharge (the whole of that day under
    corrected semantics).  Nulls fail."""
    after = F.col("validated_at") >= window_start(rules)
    if rules.corrected:
        before = F.col("validated_at") < days_after_midnight("discharged_at", rules.window_days_after + 1)
    else:
        before = F.col("validated_at") <= days_after_midnight("discharged_at", rules.window_days_after)
    return after & before


def with_service_affinity(rules: Rules = DEFAULT_RULES) -> Column:
    """The discharging centre is the author's, a folder centre, or a listed
    (centre, folder) exception."""
    cond = ehr_same("centre_long", "author_centre") | ehr_same("centre_long", "folder_centre")
    for centre, folder in rules.site.affinity_exceptions:
        cond = cond | ((ehr_key("centre_long") == centre.rstrip(" ").lower())
                       & (ehr_key("folder_label") == folder.rstrip(" ").lower()))
    return F.coalesce(cond, F.lit(False))


def filter_document_type(rules: Rules = DEFAULT_RULES) -> Column:
    """A mailed discharge letter, or a mailed transfer letter from a listed unit."""
    units = [u.rstrip(" ").lower() for u in rules.site.transfer_units]
    code = ehr_key("type_code")
    return F.coalesce(
        (F.col("is_mail") == 1)
        & ((code == rules.letter_type)
           | ((code == rules.transfer_type) & ehr_key("last_unit").isin(*units))),
        F.lit(False))


def filter_alive_at_discharge() -> Column:
    """No death date, or death on a calendar day after the discharge day."""
    return F.col("died_at").isNull() | F.coalesce(
        F.to_date("died_at") > F.to_date("discharged_at"), F.lit(False))


def pair_rules(rules: Rules = DEFAULT_RULES) -> Column:
    return (within_validation_window(rules) & with_service_affinity(rules)
            & filter_document_type(rules) & filter_alive_at_discharge())


def _stay_side(stays: DataFrame) -> DataFrame:
    return stays.withColumnRenamed("patient_id", "stay_patient_id")


def link_pairs(letters: DataFrame, stays: DataFrame) -> DataFrame:
    """Letters joined to the stay they name."""
    return letters.where(F.col("stay_id").isNotNull()).join(_stay_side(stays), "stay_id")


def orphan_pairs(letters: DataFrame, stays: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Letters naming no stay, with an existing authoring centre, joined to
    the full stays of their patient whose validation window can contain the
    letter's validation day."""
    width = MATCH_BUCKET_DAYS
    lo = F.unix_date(F.to_date(window_start(rules)))
    hi = F.unix_date(F.to_date("discharged_at")) + rules.window_days_after
    first_b, last_b = F.floor(lo / width), F.floor(hi / width)
    buckets = F.when(first_b <= last_b, F.sequence(first_b, last_b))
    full_stays = (_stay_side(stays).where(F.col("stay_type").isin(*rules.matched_stay_types))
                  .withColumn("_bucket", F.explode(buckets))
                  .withColumnRenamed("stay_id", "matched_stay_id"))
    orphans = (letters.where(F.col("stay_id").isNull() & F.col("author_known"))
               .drop("stay_id")
               .withColumn("_bucket", F.floor(F.unix_date(F.to_date("validated_at")) / width)))
    joined = orphans.join(
        full_stays,
        (orphans["patient_id"] == full_stays["stay_patient_id"])
        & (orphans["_bucket"] == full_stays["_bucket"]))
    return (joined.drop(full_stays["_bucket"]).drop(orphans["_bucket"])
            .withColumnRenamed("matched_stay_id", "stay_id"))


def cohort_rows(pairs: DataFrame, outbox: DataFrame, matched: bool,
                rules: Rules = DEFAULT_RULES, distinct: bool = True) -> DataFrame:
    """Apply the pair rules, attach outbox entries and shape the 25-column
    cohort record; distinct rows unless the caller deduplicates later."""
    kept = pairs.where(pair_rules(rules))
    entries = outbox.select("document_id", "sent_at", "status_id")
    rows = left_join_spread(kept, entries, "document_id", ["letter_id"])
    if matched:
        stay_no = F.col("stay_no") if rules.corrected else F.lit(0).cast("long")
        centre = F.col("centre_short")
    else:
        stay_no, centre = F.col("stay_no"), F.col("centre_long")
    rows = rows.select(
        F.year("discharged_at").alias("year"),
        month_name("discharged_at").alias("month"),
        day_delay("validated_at", "discharged_at").alias("validation_delay"),
        "nights", "patient_no", "died_at", "stay_id", "letter_id", "entered_at",
        "first_unit", "last_unit_entered_at", "discharged_at", "last_unit",
        centre.alias("discharge_centre"),
        stay_no.alias("stay_no"),
        F.col("stay_no").alias("matched_stay_no"),
        "author_centre", "form_label", "folder_label",
        classify_specialty(rules).alias("specialty"),
        "created_at", "modified_at", "validated_at",
        F.to_date("sent_at").alias("ehr_sent_on"),
        decode_send_status("status_id").alias("send_status"),
    )
    return rows.distinct() if distinct else rows


def link_letters(letters: DataFrame, stays: DataFrame, outbox: DataFrame,
                 rules: Rules = DEFAULT_RULES, distinct: bool = True) -> DataFrame:
    return cohort_rows(link_pairs(letters, stays), outbox, matched=False, rules=rules,
                       distinct=distinct)


def match_orphan_letters(letters: DataFrame, stays: DataFrame, outbox: DataFrame,
                         rules: Rules = DEFAULT_RULES, distinct: bool = True) -> DataFrame:
    return cohort_rows(orphan_pairs(letters, stays, rules), outbox, matched=True, rules=rules,
                       distinct=distinct)


def validation_problems() -> Column:
    """Sorted names of required fields that are null (an empty string counts
    as null)."""
    checks = []
    for name in sorted(REQUIRED_COLUMNS):
        c = F.col(name)
        missing = c.isNull() | (c.cast("string") == "") if name in (
            "month", "patient_no", "first_unit", "last_unit", "discharge_centre") else c.isNull()
        checks.append(F.when(missing, F.lit(name)))
    return F.array_compact(F.array(*checks))


def conform_letters(rows: DataFrame) -> DataFrame:
    """Each cohort row with ``valid`` and the ``reasons`` it is not."""
    return (rows.withColumn("reasons", validation_problems())
            .withColumn("valid", F.size("reasons") == 0)
            .select(*COHORT_COLUMNS, "valid", "reasons"))


def valid_rows(rows: DataFrame) -> DataFrame:
    ok = None
    for name in REQUIRED_COLUMNS:
        c = F.col(name).isNotNull()
        if name in ("month", "patient_no", "first_unit", "last_unit", "discharge_centre"):
            c = c & (F.col(name) != "")
        ok = c if ok is None else ok & c
    return rows.where(ok)
