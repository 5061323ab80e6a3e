"""Requested stay lists: parsing uploaded values and reconciling them with
both systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlag.functions.identifiers import digits_id, lenient_id, positive_id, split_ids

FILE_KINDS = ("txt", "csv", "xlsx")
PARAM_KIND = "param"


def requested_stays(requests: DataFrame, kinds: Sequence[str] = FILE_KINDS) -> DataFrame:
    """Distinct positive stay numbers uploaded as files of the given kinds."""
    return (requests.where(F.col("source_kind").isin(*kinds))
            .select(positive_id("raw_value").alias("stay_no"))
            .where(F.col("stay_no").isNotNull()).distinct())


def listed_stays(requests: DataFrame) -> DataFrame:
    """Distinct positive stay numbers of every value, comma-separated lists
    included."""
    return (requests.select(F.explode(split_ids("raw_value")).alias("stay_no")).distinct())


def clean_stay_ids(requests: DataFrame) -> DataFrame:
    """Each uploaded value under the three cleaning modes: digits only (0
    allowed), positive integer, and lenient number truncated toward zero."""
    return requests.select("request_id", "raw_value",
                           digits_id("raw_value").alias("digits"),
                           positive_id("raw_value").alias("integer"),
                           lenient_id("raw_value").alias("lenient"))


def explode_id_list(requests: DataFrame) -> DataFrame:
    """Distinct valid stay numbers of each comma-separated list."""
    return (requests.where(F.col("source_kind") == PARAM_KIND)
            .select("list_id", F.explode(split_ids("raw_value")).alias("stay_no"))
            .distinct())


def stay_presence(requested: DataFrame, ehr_stays: DataFrame, gateway_stays: DataFrame) -> DataFrame:
    """One row per requested stay number with presence flags for each system.

    "Missing" means no eligible letter (or no letter delivery), not an
    unknown stay.
    """
    ehr = ehr_stays.select("stay_no").distinct().withColumn("in_ehr", F.lit(True))
    gw = gateway_stays.select("stay_no").distinct().withColumn("in_gateway", F.lit(True))
    return (requested.select("stay_no").distinct()
            .join(ehr, "stay_no", "left").join(gw, "stay_no", "left")
            .select("stay_no",
                    F.coalesce("in_ehr", F.lit(False)).alias("in_ehr"),
                    F.coalesce("in_gateway", F.lit(False)).alias("in_gateway"))
            .withColumn("missing_both", ~F.col("in_ehr") & ~F.col("in_gateway")))


def missing_stays(presence: DataFrame) -> DataFrame:
    """(system, stay number) for each system a requested stay is absent from."""
    ehr = presence.where(~F.col("in_ehr")).select(F.lit("ehr").alias("system"), "stay_no")
    gw = presence.where(~F.col("in_gateway")).select(F.lit("gateway").alias("system"), "stay_no")
    return ehr.unionByName(gw)


def missing_everywhere(presence: DataFrame) -> DataFrame:
    """Stays missing from both systems, each row carrying their number."""
    both = presence.where(F.col("missing_both")).select("stay_no")
    n = both.agg(F.count(F.lit(1)).alias("n"))
    return both.crossJoin(F.broadcast(n))
