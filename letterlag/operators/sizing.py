"""Size-checked broadcasting and order-preserving helpers.

A broadcast copies one side of a join to every executor, so it is only safe
when that side is provably small.  ``bounded_broadcast`` checks the row count
with a bounded scan (it stops reading after ``max_rows + 1`` rows) and
otherwise leaves the choice to the optimizer, which falls back to a shuffle
join and may still broadcast at runtime from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.session import materialize, run_folder

# Outcomes of size checks, per application, plan and files, so a plan used by
# several reports is counted once, and again when its tables get new files.
_CHECKED: dict[tuple[str, int, int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), hash(tuple(df.inputFiles())), max_rows)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _CHECKED[key] else df


def keep_first(df: DataFrame, by: list[str], order: list) -> DataFrame:
    """One whole row per ``by`` group: the first in ``order``.

    ``row_number() == 1`` is planned as a partial group limit before the
    shuffle, so a group holding a large share of the rows is reduced to one
    row per input partition before it reaches a single task.
    """
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def left_join_spread(left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
    """Left join on ``key`` in which rows of ``left`` without one spread over all tasks.

    They match nothing, but would otherwise all be sent to the same task.
    """
    place = F.when(F.col(key).isNull(), F.hash(*spread_by)).otherwise(0)
    return left.withColumn("_place", place).join(right.withColumn("_place", F.lit(0)), [key, "_place"], "left").drop("_place")


def with_position(df: DataFrame, order_col: str, name: str = "pos") -> DataFrame:
    """Add a 1-based position in ascending ``order_col`` order (values
    distinct) without moving all rows into one partition.

    Rows are range-partitioned, sorted within partitions and written, so that
    counting and numbering see the same partitions; per-partition counts (one
    row per partition) give each partition's offset.
    """
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = (df.repartitionByRange(int(parts), F.col(order_col).asc_nulls_last())
               .sortWithinPartitions(F.col(order_col).asc_nulls_last())
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's index within its partition in the lower 33 bits.
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    ordered = materialize(ordered, run_folder(df.sparkSession, "positions"))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
            .drop("_pid", "_mid", "_local", "_offset"))
