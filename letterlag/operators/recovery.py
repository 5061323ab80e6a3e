"""Finds the stays of deliveries whose stay number is missing or unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlag.functions.identifiers import numeric_key
from letterlag.operators.sizing import bounded_broadcast
from letterlag.session import materialize, run_folder

DAYS = ("admitted_on", "discharged_on")
# Stay numbers sent to every task at once, about 100 MB in memory.
BROADCAST_NUMBERS = 2_000_000


def stay_signatures(stays: DataFrame, segments: DataFrame, patients: DataFrame) -> DataFrame:
    """By patient number, admission and discharge day: how many live stays fit, and the number of one.

    Either day may be missing (null), and then fits any; so each stay has up to
    three signatures.  Deliveries find their stay by an equal signature, and a
    patient's stays are never paired with all of their deliveries.
    """
    ends = segments.where((F.col("is_last") == 1) & F.col("left_at").isNotNull()).select("stay_id", F.to_date("left_at").alias("discharged_on"))
    own = (stays.where(F.col("deleted") != 1).join(patients, "patient_id").join(ends, "stay_id", "left")
           .select("stay_id", "stay_no", numeric_key("patient_no").alias("patient_key"), F.to_date("admitted_at").alias("admitted_on"),
                   "discharged_on").where(F.col("patient_key").isNotNull()))
    admitted, discharged, none = *map(F.col, DAYS), F.lit(None).cast("date")
    days = F.array(*[F.struct(a.alias(DAYS[0]), d.alias(DAYS[1])) for a, d in ((admitted, discharged), (admitted, none), (none, discharged))])
    signatures = (own.select("stay_id", "stay_no", "patient_key", F.explode(days).alias("days"))
                  .select("stay_id", "stay_no", "patient_key", "days.*").where(admitted.isNotNull() | discharged.isNotNull()))
    return signatures.distinct().groupBy("patient_key", *DAYS).agg(F.count("*").alias("candidates"), F.min("stay_no").alias("one"))


def unknown_numbers(letters: DataFrame, stays: DataFrame) -> DataFrame:
    """The different stay numbers of ``letters`` that no stay has, written once.

    Up to ``BROADCAST_NUMBERS`` of them are sent to every task, so that letters are not moved to be looked up.
    """
    numbers = letters.select("stay_no").where(F.col("stay_no").isNotNull()).distinct()
    unknown = numbers.join(stays.select("stay_no"), "stay_no", "left_anti")
    return bounded_broadcast(materialize(unknown, run_folder(letters.sparkSession, "unknown_numbers")), BROADCAST_NUMBERS)


def recover_stays(letters: DataFrame, stays: DataFrame, segments: DataFrame, patients: DataFrame) -> DataFrame:
    """``letters`` (deliveries) with ``lost``, whether their stay number is none that exists, and what fits instead.

    ``candidates`` is the number of stays of the same patient and days,
    ``found_stay_no`` the stay's number if there is just one.  Both are null for
    letters that aren't lost.  A filter on ``lost`` leaves the work for the others out.
    """
    unknown = unknown_numbers(letters, stays)
    numbered = letters.where(F.col("stay_no").isNotNull())
    lost = (numbered.join(unknown, "stay_no", "left_semi").unionByName(letters.where(F.col("stay_no").isNull()))
            .withColumn("_key", numeric_key("patient_no")))
    concerned = patients.join(lost.select("_key").distinct(), numeric_key(patients["patient_no"]) == F.col("_key"), "left_semi")
    signatures = stay_signatures(stays, segments, concerned)
    match = (F.col("_key") == F.col("patient_key")) & F.col("d.admitted_on").eqNullSafe(F.col("s.admitted_on")) & F.col(
        "d.discharged_on").eqNullSafe(F.col("s.discharged_on"))
    candidates = F.coalesce("candidates", F.lit(0).cast("long"))
    found = lost.alias("d").join(signatures.alias("s"), match, "left").select(
        *[F.col(f"d.{c}") for c in letters.columns], F.lit(True).alias("lost"), candidates.alias("candidates"),
        F.when(candidates == 1, F.col("one")).alias("found_stay_no"))
    known = numbered.join(unknown, "stay_no", "left_anti").withColumn("lost", F.lit(False))
    return found.unionByName(known, allowMissingColumns=True)
