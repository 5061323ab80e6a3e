"""How many patients each unit holds, by a sweep over arrivals and departures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.functions.dates import midnight

HOUR_MICROS = 3_600_000_000


def presences(stays: DataFrame, segments: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """When each live stay was in each unit (``since``, ``until``), overlapping segments joined, within ``[start, end)``.

    A last segment without an end lasts to ``end``; others without one, and
    those that end before they begin, are left out.
    """
    low, high = midnight(F.lit(start)), midnight(F.lit(end))
    until = F.when(F.col("left_at").isNotNull(), F.col("left_at")).when(F.col("is_last") == 1, high)
    rows = (segments.where(F.col("unit_code").isNotNull()).join(stays.where(F.col("deleted") != 1), "stay_id", "left_semi")
            .select("stay_id", "unit_code", F.col("entered_at").alias("since"), until.alias("until")).where("until > since"))
    order = Window.partitionBy("stay_id", "unit_code").orderBy("since", "until")
    apart = F.col("since") > F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("part", F.sum("apart").over(order))
            .groupBy("stay_id", "unit_code", "part").agg(F.min("since").alias("since"), F.max("until").alias("until"))
            .select("unit_code", F.greatest("since", low).alias("since"), F.least("until", high).alias("until"))
            .where("since < until"))


def daily_occupancy(present: DataFrame) -> DataFrame:
    """Per unit and day with anyone present: patients at 00:00, the most at one moment, and hours over all of them.

    Presences are cut at midnight, so a unit's sweep covers one day at a time.
    """
    last = F.to_date(F.col("until") - F.expr("INTERVAL 1 MICROSECOND"))
    days = present.select("*", F.explode(F.sequence(F.to_date("since"), last)).alias("day")).select(
        "unit_code", "day", F.greatest("since", midnight("day")).alias("since"),
        F.least("until", midnight(F.date_add("day", 1))).alias("until"))
    sums = days.groupBy("unit_code", "day").agg(
        F.count_if(F.col("since") == midnight("day")).alias("at_start"),
        (F.sum(F.timestamp_diff("MICROSECOND", F.col("since"), F.col("until"))) / HOUR_MICROS).alias("hours"))
    # Who leaves at a moment is gone when others arrive, so changes are added up per moment first.
    changes = days.select("unit_code", "day", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))))
    ).groupBy("unit_code", "day", "at").agg(F.sum("change").alias("change"))
    count = F.sum("change").over(Window.partitionBy("unit_code", "day").orderBy("at"))
    peaks = changes.withColumn("present", count).groupBy("unit_code", "day").agg(F.max("present").alias("peak"))
    return sums.join(peaks, ["unit_code", "day"]).select("unit_code", "day", "at_start", "peak", "hours")
