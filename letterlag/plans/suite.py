"""The period report suite: every indicator of a period in one run.

Individual reports each derive the cohort and the delay table from the
source tables.  A scheduled run instead builds the three shared tables once,
writes them to the shared folder (which also cuts their lineage, so a lost
executor later costs a re-read rather than a recomputation), and derives
every indicator from the written tables:

* ``cohort`` and ``quarantine`` (the rejected rows with their reasons);
* ``deliveries``: the gateway's letter deliveries of the cohort's stays;
* ``delays``: the delay table, and ``scorecard``, the per-service scorecard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.operators import indicators as I
from letterlag.operators.pairing import COHORT_COLUMNS, conform_letters
from letterlag.operators.periods import tag_period_windows
from letterlag.operators.reconcile import letter_delays
from letterlag.plans.analysis import DEFAULT_END, DEFAULT_START, deliveries_for_cohort
from letterlag.plans.cohort import raw_cohort, stays_in_scope
from letterlag.session import materialize
from letterlag.sources.tables import HospitalTables

HISTOGRAM_BINS = {"validation_delay": 20, "nights": 50, "send_delay": 100,
                  "send_delay_j0": 100, "validation_to_send": 100}


def delay_histogram(cohort: DataFrame, delays: DataFrame) -> DataFrame:
    """The five delay histograms of a period."""
    weekday_vts = I.filter_min_delay(I.exclude_weekend(delays))

    def measure(df: DataFrame, name: str, col) -> DataFrame:
        return df.select(F.lit(name).alias("measure"), col.cast("int").alias("value"))

    values = (measure(cohort, "validation_delay", F.col("validation_delay"))
              .unionByName(measure(cohort, "nights", F.col("nights")))
              .unionByName(measure(delays, "send_delay", F.col("send_delay")))
              .unionByName(measure(delays.where(F.col("validation_delay") == 0),
                                   "send_delay_j0", F.col("send_delay")))
              .unionByName(measure(weekday_vts, "validation_to_send", F.col("validation_to_send"))))
    return I.histogram(values, HISTOGRAM_BINS)


def period_reports(cohort: DataFrame, deliveries: DataFrame, delays: DataFrame,
                   card: DataFrame, start: dt.date, end: dt.date,
                   rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Every indicator of a period from its cohort, deliveries, delay table
    and scorecard."""
    windows = tag_period_windows(delays, start, end)
    months = delays.withColumn("month", F.trunc("discharged_on", "month"))
    return {
        "letter_kpis": I.letter_kpis(cohort),
        "letters_by_specialty": I.letters_by_specialty(cohort),
        "letters_by_month": I.letters_by_month(cohort),
        "delivery_kpis": I.delivery_kpis(deliveries, rules),
        "stay_coverage": I.stay_coverage(deliveries, cohort),
        "deliveries_by_channel": I.deliveries_by_channel(deliveries),
        "deliveries_by_status": I.deliveries_by_status(deliveries),
        "deliveries_by_role": I.deliveries_by_role(deliveries),
        "channel_by_specialty": I.channel_by_specialty(deliveries, cohort),
        "delay_indicators": I.delay_indicators(delays, rules),
        "same_day_rate": I.same_day_rate(delays),
        "source_share": I.source_share(delays),
        "weekend_counts": I.weekend_counts(delays),
        "weekday_profile": I.weekday_profile(delays, rules),
        "late_letters": I.late_letters(delays, rules=rules),
        "delay_histogram": delay_histogram(cohort, delays),
        "scorecard_summary": I.scorecard_summary(card, rules),
        "service_delay_matrix": I.service_delay_matrix(card),
        "best_worst_service": I.best_worst_service(card),
        "weak_services": I.weak_services(card, rules=rules),
        "performance_band": I.performance_band(card, rules),
        "scorecard_by_month": I.scorecard_aggregates(months, ["month", "specialty"],
                                                     with_j0_delays=False),
        "scorecard_by_window": I.scorecard_aggregates(windows, ["window_no", "specialty"],
                                                      with_j0_delays=False),
    }


def run_report_suite(spark: SparkSession, data_dir: str, folder: str,
                     start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the shared tables and every indicator under ``folder``; return
    one row per written table with its row count."""
    t = HospitalTables(spark, data_dir)
    stays = stays_in_scope(t, rules, period=(start, end))
    rows = conform_letters(raw_cohort(t, stays, rules))
    conformed = materialize(rows, f"{folder}/conformed", "valid")
    cohort = materialize(conformed.where("valid").select(*COHORT_COLUMNS), f"{folder}/cohort")
    materialize(conformed.where("NOT valid").drop("valid"), f"{folder}/quarantine")
    deliveries = materialize(deliveries_for_cohort(t, cohort, rules), f"{folder}/deliveries")
    delays = materialize(letter_delays(cohort, deliveries, rules), f"{folder}/delays")
    card = materialize(I.service_scorecard(delays), f"{folder}/scorecard")
    tables = ["cohort", "quarantine", "deliveries", "delays", "scorecard"]
    for name, df in period_reports(cohort, deliveries, delays, card, start, end, rules).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        tables.append(name)
    counts = [spark.read.parquet(f"{folder}/{name}").select(
        F.lit(name).alias("report"), F.lit(f"{folder}/{name}").alias("path"),
        F.count(F.lit(1)).alias("rows")) for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
