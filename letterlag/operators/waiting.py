"""How long letters wait to be sent, with letters not sent yet counted as still waiting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.dates import day_delay
from letterlag.functions.text import SEND_STATUS_LABELS
from letterlag.operators.deliveries import filter_letter_deliveries
from letterlag.operators.reconcile import closest_outbox_send


def waiting_times(cohort: DataFrame, deliveries: DataFrame, end: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per letter with a specialty: ``specialty``, whether it was ``sent`` by ``end``, and after how many ``days``.

    The first successful send of either system counts, to whomever.  A letter
    without one waits until ``end``.  Letters whose successful sends all lack a
    day are left out, and those sent implausibly long before discharge.
    """
    by_end = F.col("day") <= F.lit(end)

    def sends(rows: DataFrame, key: str, status: str, success: str, day: str) -> DataFrame:
        """By ``key``: the first day of a successful send up to the end, and whether any has a day."""
        return (rows.where(F.col(status) == success).select(key, F.col(day).alias("day")).groupBy(key)
                .agg(F.min(F.when(by_end, F.col("day"))).alias("day"), F.max(F.col("day").isNotNull()).alias("dated")))

    # One row per stay number before the log meets the letters.
    log = filter_letter_deliveries(deliveries, rules).where(F.col("stay_no") > 0).withColumnRenamed("stay_no", "matched_stay_no")
    gateway = (cohort.select("letter_id", "matched_stay_no").distinct()
               .join(sends(log, "matched_stay_no", "status", rules.success_status, "sent_on"), "matched_stay_no")
               .select("letter_id", "day", "dated"))
    outbox = sends(cohort, "letter_id", "send_status", SEND_STATUS_LABELS[4], "ehr_sent_on")
    first = outbox.unionByName(gateway).groupBy("letter_id").agg(F.min("day").alias("day"), F.max("dated").alias("dated"))
    letters = closest_outbox_send(cohort, rules).where(F.col("specialty").isNotNull()).join(first, "letter_id", "left")
    sent = F.col("day").isNotNull()
    return (letters.where(F.coalesce("dated", F.lit(True)))
            .select("specialty", sent.alias("sent"), day_delay(F.coalesce("day", F.lit(end)), "discharged_at").alias("days"))
            .where(~F.col("sent") | (F.col("days") >= rules.min_delay_days)))


def still_waiting(times: DataFrame) -> DataFrame:
    """Per specialty and delay at which letters were sent: the estimated share still ``waiting`` after it.

    The Kaplan-Meier estimate: the product, over the delays so far, of the share
    of letters at risk that were not sent then.  Letters are counted per delay
    first, so a service costs a row for each delay, not for each letter.
    """
    counts = times.groupBy("specialty", F.col("days").alias("delay")).agg(
        F.count("*").alias("n"), F.count_if("sent").alias("sent"))
    along = Window.partitionBy("specialty").orderBy("delay")
    later = Window.partitionBy("specialty").orderBy(F.desc("delay"))
    return (counts.withColumn("at_risk", F.sum("n").over(later)).where("sent > 0")
            .select("specialty", "delay", "at_risk", "sent",
                    F.product(1 - F.col("sent") / F.col("at_risk")).over(along).alias("waiting")))


def median_waits(curve: DataFrame) -> DataFrame:
    """Per specialty the first delay after which at most half of its letters still wait; null if there is none."""
    return curve.groupBy("specialty").agg(F.min(F.when(F.col("waiting") <= 0.5, F.col("delay"))).alias("median_delay"))
