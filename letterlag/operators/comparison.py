"""Comparisons of services that allow for their mix of cases and for chance."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CASE = ("nights", "weekday", "stay_type")
REDRAWS = 4000


def with_case(delays: DataFrame, letters: DataFrame, stays: DataFrame) -> DataFrame:
    """Delay rows with what makes their case easy or hard: nights (1, 2 for 2 to 7, 8 for more), weekday and stay type."""
    own = (stays.groupBy("stay_id", F.to_date("discharged_at").alias("discharged_on"))
           .agg(F.min("nights").alias("nights"), F.first("stay_type").alias("stay_type")))
    band = F.when(F.col("nights") >= 8, 8).when(F.col("nights") >= 2, 2).otherwise(F.col("nights"))
    return (delays.join(letters.select("letter_id", "stay_id"), "letter_id").join(own, ["stay_id", "discharged_on"], "left")
            .select("specialty", "validation_delay", band.alias("nights"), F.weekday("discharged_on").alias("weekday"), "stay_type"))


def fair_scorecard(cases: DataFrame) -> DataFrame:
    """Per service, the same-day share it would have with the mix of cases of all services.

    ``expected`` is the number of same-day letters if each of its letters had
    the share of its case group.  Letters are counted per service and group
    first, so the windows see a few rows per service.
    """
    counts = cases.where(F.col("specialty").isNotNull()).groupBy("specialty", *CASE).agg(
        F.count("*").alias("n"), F.count_if(F.col("validation_delay") == 0).alias("j0"))
    group, everything = Window.partitionBy(*CASE), Window.partitionBy()
    rated = counts.withColumns({"rate": F.sum("j0").over(group) / F.sum("n").over(group),
                                "share": F.sum("j0").over(everything) / F.sum("n").over(everything)})
    return rated.groupBy("specialty").agg(
        F.sum("n").alias("total"), F.sum("j0").alias("j0"), F.sum(F.col("n") * F.col("rate")).alias("expected"),
        F.first("share").alias("share")).select(
        "specialty", "total", "j0", (100.0 * F.col("j0") / F.col("total")).alias("j0_pct"), "expected",
        (100.0 * F.try_divide("j0", "expected") * F.col("share")).alias("fair_pct"))


def _redraw(seed: int, times: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def redraw(counts: pd.DataFrame) -> pd.DataFrame:
        """Draws as many letters as the service has from its counts, over and over."""
        counts = counts.sort_values(["same_day", "send_delay"])
        name, n = counts["specialty"].iloc[0], counts["n"].to_numpy()
        drawn = np.random.default_rng([seed, crc32(name.encode())]).multinomial(n.sum(), n / n.sum(), times)
        order = np.argsort(counts["send_delay"].to_numpy(), kind="stable")
        delay, up_to = counts["send_delay"].to_numpy()[order], drawn[:, order].cumsum(axis=1)
        middle = [delay[(up_to < k).sum(axis=1)] for k in ((n.sum() + 1) // 2, n.sum() // 2 + 1)]
        return pd.DataFrame({"specialty": name, "draw": np.arange(times), "share": drawn[:, counts["same_day"]].sum(axis=1) / n.sum(),
                             "median": (middle[0] + middle[1]) / 2})

    return redraw


def rank_certainty(delays: DataFrame, seed: int = 0, redraws: int = REDRAWS) -> DataFrame:
    """Each service's rank and median delay with the range that holds 95 of 100 redraws of its letters.

    Letters that are alike are interchangeable, so redraws work on counts per
    same-day validation and delay.  The same seed and letters give the same rows.
    """
    same_day = F.coalesce(F.col("validation_delay") == 0, F.lit(False))
    counts = delays.where(F.col("specialty").isNotNull()).groupBy("specialty", same_day.alias("same_day"), "send_delay").agg(
        F.count("*").alias("n"))
    drawn = counts.groupBy("specialty").applyInPandas(
        _redraw(seed, redraws), "specialty string, draw int, share double, median double")

    def rank(share, *within: str):
        return F.row_number().over(Window.partitionBy(*within).orderBy(F.desc(share), "specialty"))

    def at(share: float, column: str):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})").alias(f"{column}_{'low' if share < 0.5 else 'high'}")

    ranges = drawn.withColumn("rank", rank("share", "draw")).groupBy("specialty").agg(
        *[at(share, column) for column in ("rank", "median") for share in (0.025, 0.975)])
    own = counts.groupBy("specialty").agg(
        F.sum("n").alias("total"), (F.sum(F.when(F.col("same_day"), F.col("n")).otherwise(0)) / F.sum("n")).alias("share"),
        F.percentile("send_delay", 0.5, F.col("n")).alias("median_send"))
    return own.withColumn("rank", rank("share")).join(ranges, "specialty").select(
        "specialty", "total", "rank", F.col("rank_low").cast("int"), F.col("rank_high").cast("int"),
        "median_send", "median_low", "median_high")
