"""Restartable backfill of letter deliveries, window by window.

A long period is cut into fetch windows (see ``operators.periods``).  The
backfill

1. writes the plan once: every cohort stay number tagged with the window of
   its discharge day;
2. writes the plan's deliveries once, in a single scan of the log;
3. fetches pending windows from them, a batch of windows per Spark job, into a
   table partitioned by ``window_no`` (dynamic partition overwrite, so
   re-running a window replaces it instead of duplicating it);
4. appends the finished windows to a ledger after each batch commits;
5. deduplicates the union of all windows, one row per document.

Stopping anywhere and running again with the same folder skips the windows
in the ledger and gives the same final rows.  The plan and its deliveries have
their own entries in the ledger, so what a crash left half-written is written
again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.operators.deliveries import dedupe_deliveries, filter_letter_deliveries
from letterlag.operators.periods import period_windows, tag_period_windows
from letterlag.plans.cohort import cohort_by_period
from letterlag.session import read_if_present
from letterlag.sources.tables import DELIVERY_COLUMNS, SCHEMAS, HospitalTables

LEDGER_SCHEMA = "window_no int"
PLAN_SCHEMA = "window_no int, stay_no long"
#: The ledger's entries for the written plan and its deliveries; windows count from 0.
PLAN_WRITTEN, DELIVERIES_WRITTEN = -1, -2
#: Tasks that share the rows of one window when a batch is written.
WRITERS_PER_WINDOW = 4


def _record(spark: SparkSession, folder: str, numbers: list[int]) -> None:
    spark.createDataFrame([(n,) for n in numbers], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/ledger")


def _ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_if_present(spark, f"{folder}/ledger", LEDGER_SCHEMA)


def _pending(spark: SparkSession, folder: str, entry: int) -> bool:
    ledger = _ledger(spark, folder)
    return ledger is None or ledger.where(F.col("window_no") == entry).isEmpty()


def plan_windows(t: HospitalTables, start: dt.date, end: dt.date, folder: str,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The (window_no, stay_no) plan, written once per folder."""
    path = f"{folder}/plan"
    if _pending(t.spark, folder, PLAN_WRITTEN):
        # The cohort's own period ends at midnight after the last window day.
        cohort = cohort_by_period(t, start, end + dt.timedelta(days=1), rules)
        stays = (cohort.where(F.col("stay_no") > 0)
                 .select("stay_no", F.to_date("discharged_at").alias("discharged_on")))
        plan = tag_period_windows(stays, start, end).select("window_no", "stay_no").distinct()
        plan.write.mode("overwrite").parquet(path)
        _record(t.spark, folder, [PLAN_WRITTEN])
    return t.spark.read.schema(PLAN_SCHEMA).parquet(path)


def completed_windows(spark: SparkSession, folder: str) -> DataFrame | None:
    """The finished windows of a backfill, None before it began."""
    ledger = _ledger(spark, folder)
    return None if ledger is None else ledger.where(F.col("window_no") >= 0)


def plan_deliveries(t: HospitalTables, plan: DataFrame, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The letter deliveries of the planned stays with their window, written once per folder."""
    path = f"{folder}/deliveries"
    if _pending(t.spark, folder, DELIVERIES_WRITTEN):
        # The plan holds positive stay numbers only; other numbers never reach the join.
        letters = filter_letter_deliveries(t.deliveries, rules).where(F.col("stay_no") > 0)
        letters.select(*DELIVERY_COLUMNS).join(plan, "stay_no").write.mode("overwrite").parquet(path)
        _record(t.spark, folder, [DELIVERIES_WRITTEN])
    return t.spark.read.parquet(path)


def run_backfill(t: HospitalTables, start: dt.date, end: dt.date, folder: str,
                 rules: Rules = DEFAULT_RULES, windows_per_job: int | None = None,
                 stop_after_jobs: int | None = None) -> DataFrame | None:
    """Fetch all pending windows and return the deduplicated deliveries.

    By default all pending windows go in one job; a smaller ``windows_per_job``
    gives finer restart points.  ``stop_after_jobs`` ends the run early
    (returning None), as an interruption would; running again resumes from
    the ledger.
    """
    spark = t.spark
    plan = plan_windows(t, start, end, folder, rules)
    # Window numbers are period metadata (one per few days), not data.
    all_windows = [r.window_no for r in period_windows(spark, start, end).collect()]
    done = {r.window_no for r in completed_windows(spark, folder).distinct().collect()}
    pending = [w for w in all_windows if w not in done]
    letters = plan_deliveries(t, plan, folder, rules)
    jobs = 0
    step = windows_per_job or max(len(pending), 1)
    for i in range(0, len(pending), step):
        if stop_after_jobs is not None and jobs >= stop_after_jobs:
            return None
        batch = pending[i:i + step]
        rows = letters.where(F.col("window_no").isin(batch)).select(*DELIVERY_COLUMNS, "window_no")
        # A few tasks per window, so that a window has few files whatever the join's partitions.
        (rows.repartition("window_no", F.pmod(F.hash("stay_no"), F.lit(WRITERS_PER_WINDOW)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_no").parquet(f"{folder}/windows"))
        _record(spark, folder, batch)
        jobs += 1
    fetched = read_if_present(spark, f"{folder}/windows", SCHEMAS["deliveries"])
    if fetched is None:
        return spark.createDataFrame([], SCHEMAS["deliveries"]).select(*DELIVERY_COLUMNS)
    return dedupe_deliveries(fetched.select(*DELIVERY_COLUMNS))
