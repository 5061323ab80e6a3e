"""Eligible stays: live, overnight stays with their first and last segment.

Segments are hash-partitioned by ``stay_id``.  The last-unit entry is a
window over (stay, unit), which that partitioning already satisfies, and the
last-segment rows come out of the same window, so the join of last segments
with the stay needs no further shuffle.  The optimizer pushes the
first-segment filter below the repartitioning, so first segments take a
second, smaller shuffle of their own.  Tables bucketed by ``stay_id``
(``sources.ingest``) remove both: pass ``pre_partitioned=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.dates import nights as nights_expr
from letterlag.operators.sizing import bounded_broadcast

# Units joined with their centres: bounded by the number of units.
UNIT_DIM_MAX_ROWS = 200_000


def live_stays(stays: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stays not flagged deleted (a null flag fails) of an eligible type."""
    return stays.where((F.col("deleted") != 1) & F.col("stay_type").isin(*rules.stay_types))


def by_stay(segments: DataFrame, pre_partitioned: bool = False) -> DataFrame:
    """Segments hash-partitioned by stay; tables bucketed by stay already are."""
    return segments if pre_partitioned else segments.repartition("stay_id")


def segments_by_stay(segments: DataFrame, pre_partitioned: bool = False) -> DataFrame:
    """Segments partitioned by stay, with the earliest entry into each of the
    stay's units attached."""
    first_entry = F.min("entered_at").over(Window.partitionBy("stay_id", "unit_code"))
    return (by_stay(segments, pre_partitioned)
            .withColumn("_unit_first_entry", F.when(F.col("unit_code").isNotNull(), first_entry)))


def last_unit_entry(segments: DataFrame) -> DataFrame:
    """Per (stay, unit of a segment flagged last): the earliest entry into
    that unit over all the stay's segments, so a path A, B, A gives the
    first A's entry."""
    seg = segments_by_stay(segments)
    return (seg.where((F.col("is_last") == 1) & F.col("unit_code").isNotNull())
            .select("stay_id", F.col("unit_code").alias("last_unit"),
                    F.col("_unit_first_entry").alias("last_unit_entered_at"))
            .distinct())


def stay_bounds(stays: DataFrame, segments: DataFrame, rules: Rules = DEFAULT_RULES,
                with_last_entry: bool = False, pre_partitioned: bool = False) -> DataFrame:
    """Each live stay with every first segment (number ``'1'``) and every last
    segment (flag 1), chosen by flags and not by time."""
    seg = (segments_by_stay(segments, pre_partitioned) if with_last_entry
           else by_stay(segments, pre_partitioned))
    first = seg.where(F.col("segment_no") == "1").select(
        "stay_id", "entered_at", F.col("unit_code").alias("first_unit"))
    last_cols = ["stay_id", F.col("left_at").alias("discharged_at"),
                 F.col("unit_code").alias("last_unit")]
    if with_last_entry:
        last_cols.append(F.col("_unit_first_entry").alias("last_unit_entered_at"))
    last = seg.where(F.col("is_last") == 1).select(*last_cols)
    stays = live_stays(stays, rules).select("stay_id", "stay_no", "patient_id",
                                            "stay_type", "admitted_at")
    return stays.join(first, "stay_id").join(last, "stay_id")


def with_nights(bounds: DataFrame) -> DataFrame:
    return bounds.withColumn("nights", nights_expr("entered_at", "admitted_at", "discharged_at"))


def unit_centres(units: DataFrame, centres: DataFrame) -> DataFrame:
    """Units with their centre (inner: units without a known centre go).
    Both are organisation lookups; the result is at most one row per unit."""
    centre = centres.select("centre_id", "centre_code",
                            F.col("long_label").alias("centre_long"),
                            F.col("short_label").alias("centre_short"))
    return units.select(F.col("unit_code").alias("last_unit"), "centre_id").join(centre, "centre_id")


def attach_discharge_centre(bounds: DataFrame, units: DataFrame, centres: DataFrame) -> DataFrame:
    """The discharging unit's centre; unknown units or centres drop the row."""
    dim = bounded_broadcast(unit_centres(units, centres), UNIT_DIM_MAX_ROWS)
    return bounds.join(dim, "last_unit")


ELIGIBLE_STAY_COLUMNS = ("stay_id", "stay_no", "patient_id", "stay_type", "admitted_at",
                         "entered_at", "first_unit", "discharged_at", "last_unit",
                         "last_unit_entered_at", "nights", "centre_long", "centre_short")


def eligible_stays(stays: DataFrame, segments: DataFrame, units: DataFrame,
                   centres: DataFrame, rules: Rules = DEFAULT_RULES,
                   pre_partitioned: bool = False) -> DataFrame:
    """Live stays of at least ``min_nights`` with first and last segments,
    last-unit entry, nights and discharging centre.  ``pre_partitioned``
    says stays and segments come bucketed by stay (no shuffle needed)."""
    bounds = with_nights(stay_bounds(stays, segments, rules, with_last_entry=True,
                                     pre_partitioned=pre_partitioned))
    bounds = bounds.where(F.col("nights") >= rules.min_nights)
    return attach_discharge_centre(bounds, units, centres).select(*ELIGIBLE_STAY_COLUMNS)
