"""Ordered events folded into states: validity of letters, attempts to send, lasting changes of a rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.operators.deliveries import filter_letter_deliveries

REOPENED = 4


def validity_spans(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """When each letter was validated: from a validation to the next reopening (null: still valid).

    Other events change nothing, nor does a further validation in between.  Of a
    validation and a reopening at the same moment, the validation counts.
    """
    events = (history.where(F.col("status_id").isin(rules.validated_status, REOPENED) & F.col("changed_at").isNotNull())
              .groupBy("letter_id", "changed_at").agg(F.max(F.col("status_id") == rules.validated_status).alias("valid")))
    order = Window.partitionBy("letter_id").orderBy("changed_at")
    turns = events.withColumn("was", F.lag("valid", 1, False).over(order)).where("valid <> was")
    return turns.withColumn("until", F.lead("changed_at").over(order)).where("valid").select(
        "letter_id", F.col("changed_at").alias("valid_from"), F.col("until").alias("valid_to"))


def cohort_history(cohort: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each (letter, stay) pair of ``cohort`` with the spans in which it belonged to it, from discharge on."""
    pairs = cohort.groupBy("letter_id", "stay_id").agg(F.min("discharged_at").alias("discharged_at"))
    return (pairs.join(validity_spans(history, rules), "letter_id")
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("discharged_at")))
            .select("letter_id", "stay_id", F.greatest("valid_from", "discharged_at").alias("valid_from"), "valid_to"))


def cohort_at(spans: DataFrame, moment: dt.datetime) -> DataFrame:
    """The pairs that the cohort held at ``moment``."""
    t = F.lit(moment).cast("timestamp_ntz")
    return spans.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select(
        "letter_id", "stay_id")


def retry_chains(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attempts to send a stay's letter to a recipient, in chains that end with a success.

    Each attempt is in one chain; only a recipient's last chain may lack a
    success.  Attempts without a day come last, repeated rows count once.
    """
    keys = ["stay_no", "recipient_id"]
    attempts = (filter_letter_deliveries(deliveries, rules).where((F.col("stay_no") > 0) & F.col("recipient_id").isNotNull())
                .select(*keys, "document_id", "channel", "sent_on", "status").distinct()
                .withColumn("success", F.coalesce(F.col("status") == rules.success_status, F.lit(False))))
    order = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in (
        "sent_on", "success", "document_id", "channel", "status")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    numbered = attempts.select("*", F.row_number().over(order).alias("place"), (
        F.coalesce(F.count_if("success").over(before), F.lit(0)) + 1).cast("int").alias("chain_no"))
    end = F.struct("sent_on", "channel")
    return (numbered.groupBy(*keys, "chain_no").agg(
        F.count("*").alias("attempts"), F.min_by(end, "place").alias("first"), F.max_by(end, "place").alias("last"),
        F.max("success").alias("delivered"))
        .select(*keys, "chain_no", "attempts", F.col("first.sent_on").alias("started_on"), F.col("first.channel").alias("first_channel"),
                F.col("last.sent_on").alias("ended_on"), F.col("last.channel").alias("last_channel"), "delivered"))


def change_alerts(delays: DataFrame, year: int, slack: float = 0.5, limit: float = 8.0) -> DataFrame:
    """Weeks after ``year`` in which a service's same-day share has lastingly left that of the year.

    Each week's deviation, in standard errors, less ``slack`` is added up; the
    sum starts anew whenever it would fall below 0, and above ``limit`` it is an
    alert.  That running sum equals the plain sum less its smallest value so
    far, which a window gives without going week by week.
    """
    same_day = F.count_if(F.col("validation_delay") == 0).alias("j0")
    letters = delays.where(F.col("specialty").isNotNull())
    base = letters.where(F.year("discharged_on") == year).groupBy("specialty").agg(
        same_day, F.count("*").alias("n")).select("specialty", (F.col("j0") / F.col("n")).alias("p")).where("p > 0 AND p < 1")
    weeks = letters.where(F.year("discharged_on") > year).groupBy(
        "specialty", F.trunc("discharged_on", "week").alias("week")).agg(F.count("*").alias("n"), same_day).join(base, "specialty")
    z = (F.col("j0") - F.col("p") * F.col("n")) / F.sqrt(F.col("n") * F.col("p") * (1 - F.col("p")))
    order = Window.partitionBy("specialty").orderBy("week")
    for name, step in (("fall", -z - slack), ("rise", z - slack)):
        weeks = weeks.withColumn(f"{name}_sum", F.sum(step).over(order)).withColumn(
            name, F.col(f"{name}_sum") - F.least(F.lit(0.0), F.min(f"{name}_sum").over(order)))
    return weeks.select("specialty", "week", "n", "j0", "fall", "rise",
                        (F.col("fall") > limit).alias("falling"), (F.col("rise") > limit).alias("rising"))
