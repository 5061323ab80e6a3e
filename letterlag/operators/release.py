"""Letter delays for research, in groups that are too large to identify anyone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = ("month", "quarter", "year")


def period_label(grain: str) -> Column:
    """The month, quarter or year of ``discharged_on`` as text."""
    if grain == "quarter":
        return F.concat(F.year("discharged_on"), F.lit("-Q"), F.quarter("discharged_on"))
    return F.date_format("discharged_on", "yyyy-MM" if grain == "month" else "yyyy")


def pseudonym(number: Column, secret: str) -> Column:
    """A name for a patient number that can't be computed without the secret."""
    def keyed(text: Column) -> Column:
        return F.sha2(F.concat(F.lit(secret), text), 256)

    return keyed(keyed(number.cast("string")))


def release_periods(delays: DataFrame, least: int = 5) -> DataFrame:
    """``delays`` with the finest ``period`` whose group has at least ``least`` patients, null if none has.

    Letters are grouped by specialty and month; those in smaller groups by
    quarter, and what is then left by year.
    """
    out = delays.withColumn("period", F.lit(None).cast("string"))
    for grain in GRAINS:
        # One row per specialty and period, whatever the number of letters.
        large = (out.where(F.col("period").isNull()).groupBy(F.col("specialty").alias("_specialty"), period_label(grain).alias("_period"))
                 .agg(F.count_distinct("patient_no").alias("_persons")).where(F.col("_persons") >= least).drop("_persons"))
        match = F.col("period").isNull() & F.col("specialty").eqNullSafe(F.col("_specialty")) & (period_label(grain) == F.col("_period"))
        out = out.join(large, match, "left").select(
            *delays.columns, F.coalesce("period", "_period").alias("period"))
    return out


def released_rows(periods: DataFrame, secret: str) -> DataFrame:
    """What may be handed out of letters with a period: no identifier, no day."""
    return periods.where(F.col("period").isNotNull()).select(
        pseudonym(F.col("patient_no"), secret).alias("person"), "specialty", "period", "send_delay", "validation_delay",
        "validation_to_send")
