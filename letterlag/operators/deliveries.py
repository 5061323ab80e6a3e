"""Operators on the delivery gateway's log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.identifiers import numeric_key
from letterlag.operators.sizing import keep_first
from letterlag.sources.tables import DELIVERY_COLUMNS


def filter_letter_deliveries(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose document type is exactly the discharge letter."""
    return deliveries.where(F.col("document_type") == rules.letter_document_type)


def filter_deliveries(deliveries: DataFrame, statuses: Sequence[str] = (),
                      channels: Sequence[str] = ()) -> DataFrame:
    """Optional exact-text status and channel filters; empty means no filter."""
    if statuses:
        deliveries = deliveries.where(F.col("status").isin(*statuses))
    if channels:
        deliveries = deliveries.where(F.col("channel").isin(*channels))
    return deliveries


def deliveries_for_stays(deliveries: DataFrame, stay_numbers: DataFrame, rules: Rules = DEFAULT_RULES,
                         columns: Sequence[str] = DELIVERY_COLUMNS) -> DataFrame:
    """Letter deliveries of the listed stay numbers (column ``stay_no``),
    with no date filter; repeated rows stay repeated.

    A left semi-join: the list is deduplicated on the fly and never
    collected, and a small list is broadcast by the optimizer.  Stay numbers
    are positive, so null, zero and negative numbers (which can be frequent
    in the log) are dropped at the scan instead of meeting in one task.
    """
    letters = filter_letter_deliveries(deliveries, rules).where(F.col("stay_no") > 0)
    return letters.join(stay_numbers.select("stay_no"), "stay_no", "left_semi").select(*columns)


def filter_patient_recipient(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return deliveries.where(F.col("recipient_role") == rules.patient_role)


def dedupe_key():
    """Document id when present and non-empty; otherwise (stay, send day)."""
    has_doc = F.col("document_id").isNotNull() & (F.col("document_id") != "")
    return [F.when(has_doc, F.col("document_id")).alias("_k_doc"),
            F.when(~has_doc, F.col("stay_no")).alias("_k_stay"),
            F.when(~has_doc, F.col("sent_on")).alias("_k_sent")]


DEDUPE_TIE_COLUMNS = ("document_id", "document_type", "stay_no", "patient_no", "channel",
                      "recipient_role", "status", "stay_type", "discharged_on")


def dedupe_order():
    """Latest send first (a missing date before any date), then the smaller
    recipient id, then the remaining columns, nulls last."""
    return ([F.col("sent_on").desc_nulls_first(), F.col("recipient_id").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in DEDUPE_TIE_COLUMNS])


def dedupe_deliveries(deliveries: DataFrame) -> DataFrame:
    """One whole row per gateway document, or per (stay, send day) when the
    document id is missing; different recipients of a document collapse."""
    keyed = deliveries.select(*DELIVERY_COLUMNS, *dedupe_key())
    return keep_first(keyed, ["_k_doc", "_k_stay", "_k_sent"], dedupe_order()).select(*DELIVERY_COLUMNS)


def latest_deliveries(deliveries: DataFrame, n: int | None = None) -> DataFrame:
    """Newest send first, null send days first, then document, recipient and
    stay ascending; optionally the first ``n`` with their 1-based position.

    With a limit this is a distributed top-n (each partition keeps its own
    top n before a final merge of at most n rows per partition).
    """
    order = [F.col("sent_on").desc_nulls_first(), F.col("document_id").asc_nulls_last(),
             F.col("recipient_id").asc_nulls_last(), F.col("stay_no").asc_nulls_last()]
    ranked = deliveries.orderBy(*order)
    if n is None:
        return ranked
    top = ranked.limit(n)
    # At most n rows reach this window.
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def with_numeric_keys(df: DataFrame, patient_col: str = "patient_no",
                      stay_col: str = "stay_no") -> DataFrame:
    """Integer patient and stay keys; rows where either is not an integer go."""
    return (df.withColumn("patient_key", numeric_key(patient_col))
            .withColumn("stay_key", numeric_key(F.col(stay_col).cast("string")))
            .where(F.col("patient_key").isNotNull() & F.col("stay_key").isNotNull()))


def distinct_stay_ids(deliveries: DataFrame) -> DataFrame:
    """Distinct stay numbers above 0 present in the log."""
    return deliveries.where(F.col("stay_no") > 0).select("stay_no").distinct()
