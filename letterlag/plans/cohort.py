"""The letter cohort: eligible (stay, letter) pairs with their 25-field record.

Two modes: by discharge period (linked letters
and letters matched by patient), or by a list of requested stay numbers
(linked letters only, dates ignored).  Period and stay-list filters are
applied to the stays before any pairing, so both the scans and the joins see
only the stays in scope.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.operators.letters import eligible_letters
from letterlag.operators.pairing import (COHORT_COLUMNS, conform_letters, link_letters,
                                         match_orphan_letters, valid_rows)
from letterlag.operators.periods import filter_current_year, filter_period
from letterlag.operators.stays import eligible_stays
from letterlag.sources.tables import HospitalTables


def stays_in_scope(t: HospitalTables, rules: Rules = DEFAULT_RULES,
                   period: tuple[dt.date | str, dt.date | str] | None = None,
                   stay_numbers: DataFrame | None = None, year_of: dt.date | str | None = None) -> DataFrame:
    """Eligible stays, of a discharge period, of listed numbers or of the
    calendar year of ``year_of`` if given.

    The last unit's first entry needs all segments of a stay, also those from
    before the period.  So the stays in question are found first, from a
    narrow scan, and only their segments are grouped.
    """
    stays, segments = t.stays, t.segments
    if stay_numbers is not None:
        stays = stays.join(stay_numbers.select("stay_no"), "stay_no", "left_semi")
        segments = segments.join(stays.select("stay_id"), "stay_id", "left_semi")

    def in_scope(rows: DataFrame, column: str) -> DataFrame:
        if period is not None:
            rows = filter_period(rows, *period, rules, column=column)
        return rows if year_of is None else filter_current_year(rows, year_of, column)

    if period is not None or year_of is not None:
        last = in_scope(segments.where(F.col("is_last") == 1), "left_at")
        segments = segments.join(last.select("stay_id"), "stay_id", "left_semi")
    eligible = eligible_stays(stays, segments, t.units, t.centres, rules,
                              pre_partitioned=t.pre_partitioned)
    return in_scope(eligible, "discharged_at")


def letters_in_scope(t: HospitalTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return eligible_letters(t.letters, t.patients, t.forms, t.folders, t.centres,
                            t.letter_history, rules)


def raw_cohort(t: HospitalTables, stays: DataFrame, rules: Rules = DEFAULT_RULES,
               with_matched: bool = True, letters: DataFrame | None = None) -> DataFrame:
    """Distinct union of linked and matched cohort rows, before validation.

    The two branches are deduplicated together, in one shuffle.  ``letters``
    are the eligible letters, if the caller has them already.
    """
    letters = letters_in_scope(t, rules) if letters is None else letters
    linked = link_letters(letters, stays, t.outbox, rules, distinct=False)
    if not with_matched:
        return linked.distinct()
    matched = match_orphan_letters(letters, stays, t.outbox, rules, distinct=False)
    return linked.unionByName(matched).distinct()


def cohort_by_period(t: HospitalTables, start: dt.date | str | None = None, end: dt.date | str | None = None,
                     rules: Rules = DEFAULT_RULES, as_of: dt.date | str | None = None) -> DataFrame:
    """Valid cohort rows of stays discharged in ``[start, end]``; if either is
    missing, in the calendar year of ``as_of`` (today by default)."""
    if start is None or end is None:
        stays = stays_in_scope(t, rules, year_of=as_of or dt.date.today())
    else:
        stays = stays_in_scope(t, rules, period=(start, end))
    return valid_rows(raw_cohort(t, stays, rules)).select(*COHORT_COLUMNS)


def all_cohort_rows(t: HospitalTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every cohort row over all dates, with ``valid`` and ``reasons``."""
    return conform_letters(raw_cohort(t, stays_in_scope(t, rules), rules))


def cohort_by_stays(t: HospitalTables, stay_numbers: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid linked cohort rows of the requested stay numbers (column
    ``stay_no``), whatever their dates."""
    stays = stays_in_scope(t, rules, stay_numbers=stay_numbers)
    return valid_rows(raw_cohort(t, stays, rules, with_matched=False)).select(*COHORT_COLUMNS)


def cohort_stay_numbers(cohort: DataFrame) -> DataFrame:
    """Distinct positive stay numbers of a cohort (letters matched by patient
    carry 0 under legacy semantics and add nothing)."""
    return cohort.where(F.col("stay_no") > 0).select("stay_no").distinct()
