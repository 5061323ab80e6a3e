"""Period analysis: cohort, the gateway's deliveries for it, and the delay table.

The cohort feeds both the delivery lookup (its stay numbers) and the delay
table (its letters), so it is written once and read from there: no table of
the health record is read again.  Callers that reuse the delay table across
several reports may materialize it too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.operators.deliveries import deliveries_for_stays, filter_deliveries
from letterlag.operators.reconcile import letter_delays
from letterlag.plans.cohort import cohort_by_period, cohort_by_stays, cohort_stay_numbers
from letterlag.session import materialize, run_folder
from letterlag.sources.tables import HospitalTables

# The two-year span of the sample extracts.
DEFAULT_START, DEFAULT_END = dt.date(2023, 1, 1), dt.date(2025, 1, 1)


@dataclass
class PeriodAnalysis:
    cohort: DataFrame
    deliveries: DataFrame
    delays: DataFrame


def deliveries_for_cohort(t: HospitalTables, cohort: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Letter deliveries of the cohort's stays, whatever their send date."""
    return deliveries_for_stays(t.deliveries, cohort_stay_numbers(cohort), rules)


def of_specialties(cohort: DataFrame, specialties: Sequence[str]) -> DataFrame:
    """Cohort rows with one of the ``specialties``; none given means all."""
    return cohort.where(F.col("specialty").isin(*specialties)) if specialties else cohort


def stay_list_analysis(t: HospitalTables, stay_numbers: DataFrame, folder: str, rules: Rules = DEFAULT_RULES,
                       specialties: Sequence[str] = (), statuses: Sequence[str] = (),
                       channels: Sequence[str] = ()) -> PeriodAnalysis:
    """Cohort, deliveries and delay table of listed stay numbers (column
    ``stay_no``), whatever their dates; each is written under ``folder`` once.

    The specialties narrow the letters, the other two filters the deliveries.
    """
    cohort = materialize(of_specialties(cohort_by_stays(t, stay_numbers, rules), specialties), f"{folder}/cohort")
    deliveries = materialize(filter_deliveries(deliveries_for_stays(t.deliveries, stay_numbers, rules), statuses, channels),
                             f"{folder}/deliveries")
    return PeriodAnalysis(cohort, deliveries, materialize(letter_delays(cohort, deliveries, rules), f"{folder}/delays"))


def period_analysis(t: HospitalTables, start: dt.date | str = DEFAULT_START,
                    end: dt.date | str = DEFAULT_END, rules: Rules = DEFAULT_RULES,
                    specialties: Sequence[str] = (), statuses: Sequence[str] = (),
                    channels: Sequence[str] = ()) -> PeriodAnalysis:
    """Cohort of the period, its deliveries and the delay table.

    A specialty filter narrows the cohort before the delivery lookup, so the
    lookup narrows too; status and channel filters apply to the deliveries.
    """
    cohort = materialize(of_specialties(cohort_by_period(t, start, end, rules), specialties),
                         f"{run_folder(t.spark, 'period_analysis')}/cohort")
    deliveries = filter_deliveries(deliveries_for_cohort(t, cohort, rules), statuses, channels)
    return PeriodAnalysis(cohort, deliveries, letter_delays(cohort, deliveries, rules))
