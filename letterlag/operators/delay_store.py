"""A store of letter delays that answers scorecards of any period.

Letters are kept as counts per service, discharge day, same-day validation and
delay.  Counts of any days add up, and exact medians follow from them, so no
letter is read again.  The store grows with the calendar and the services, not
with the letters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.operators.periods import PRESET_DAYS, as_date

KEYS = ("specialty", "same_day", "send_delay")


def add_to_store(delays: DataFrame, path: str) -> None:
    """Adds letters to the store at ``path``; each letter must be added once.  Those without a specialty are left out."""
    (delays.where(F.col("specialty").isNotNull())
     .groupBy("specialty", "discharged_on", F.coalesce(F.col("validation_delay") == 0, F.lit(False)).alias("same_day"), "send_delay")
     .agg(F.count("*").alias("n")).write.mode("append").parquet(path))


def scorecards(counts: DataFrame, *groups: str) -> DataFrame:
    """The unrounded service scorecard of each of ``groups`` from rows of ``specialty``, ``same_day``, ``send_delay``, ``n``."""
    same_day = F.when(F.col("same_day"), F.col("n")).otherwise(0)

    def mean(n):
        return F.try_divide(F.sum(F.col("send_delay") * n).cast("double"), F.sum(F.when(F.col("send_delay").isNotNull(), n)))

    cards = counts.groupBy(*groups, "specialty").agg(
        F.sum("n").alias("total"), F.sum(same_day).alias("j0"),
        mean(F.col("n")).alias("mean_send"), F.percentile("send_delay", 0.5, F.col("n")).alias("median_send"),
        mean(same_day).alias("mean_send_j0"), F.percentile("send_delay", 0.5, same_day).alias("median_send_j0"))
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(F.col("j0") / F.col("total")), "specialty"))
    return cards.select(*groups, "specialty", "total", "j0", (100.0 * F.col("j0") / F.col("total")).alias("j0_pct"),
                        "mean_send", "median_send", "mean_send_j0", "median_send_j0", rank.alias("rank"))


def period_scorecard(store: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The scorecard of letters discharged from ``start`` to ``end``, both days whole."""
    return scorecards(store.where(F.col("discharged_on").between(as_date(start), as_date(end))))


def preset_scorecards(store: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Scorecards of every preset period (``preset``) that ends on a day (``as_of``) from ``first`` to ``last``.

    Each count of the store is summed up once along the days.  What lies in a
    period is then the difference of two such sums, however long the period is.
    """
    first, last = as_date(first), as_date(last)
    start = min(first - dt.timedelta(days=max(PRESET_DAYS.values())), dt.date(first.year, 1, 1))
    daily = store.where(F.col("discharged_on").between(start, last)).groupBy(*KEYS, F.col("discharged_on").alias("as_of")).agg(
        F.sum("n").alias("n"))
    # One row per count and day; days without letters have 0.
    days = daily.select(*KEYS).distinct().withColumn("as_of", F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("INTERVAL 1 DAY"))))
    grid = days.withColumn("n", F.lit(0).cast("long")).unionByName(daily).groupBy(*KEYS, "as_of").agg(F.sum("n").alias("n"))

    along = Window.partitionBy(*KEYS).orderBy("as_of")
    this_year = Window.partitionBy(*KEYS, F.year("as_of")).orderBy("as_of")
    summed = grid.withColumns({"up_to": F.sum("n").over(along), "year_to_date": F.sum("n").over(this_year)})
    lasts = {preset: F.col("up_to") - F.lag("up_to", days + 1, 0).over(along) for preset, days in PRESET_DAYS.items()}
    counts = summed.withColumns(lasts).where(F.col("as_of") >= first).select(*KEYS, "as_of", F.inline(F.array(*[
        F.struct(F.lit(preset).alias("preset"), F.col(preset).alias("n")) for preset in (*PRESET_DAYS, "year_to_date")])))
    return scorecards(counts.where("n > 0"), "as_of", "preset")
