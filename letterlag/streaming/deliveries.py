"""The delivery gateway's log as an append-only stream.

Two incremental jobs, both restartable from their checkpoint:

* ``dedupe``: one row per gateway document (or per stay and send day when
  the document id is missing), the same row the batch deduplication keeps.
  The streaming state keeps, per key, the smallest row in the deduplication
  order (a ``min`` over a struct of sort keys and the row), so arrival order
  and batch boundaries do not matter.  Each micro-batch appends the keys it
  changed to a sink folder (written per batch id, so a replayed batch
  replaces itself); readers take the smallest row per key again.  A
  compaction folds the committed batches into one row per key, and readers
  then combine it with the batches committed since.
* ``daily status``: running counts of letter deliveries per (send day,
  status).  No watermark: a row arriving months after its send day still
  counts.  The state holds one counter per (day, status) pair, which grows
  with the calendar, not with the rows; each batch writes the complete
  counts under its batch id and readers take the latest.

The session builder selects the RocksDB state store, so large state lives on
local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.operators.deliveries import DEDUPE_TIE_COLUMNS, dedupe_key, filter_letter_deliveries
from letterlag.sources.tables import DELIVERY_COLUMNS, SCHEMAS, table_path

KEY_COLUMNS = ("_k_doc", "_k_stay", "_k_sent")


def stream_deliveries(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New delivery files of ``folder`` (matching ``file_glob``) as a stream.

    ``folder`` may also be a single file; looking files up without partition
    columns allows for both.
    """
    reader = (spark.readStream.schema(SCHEMAS["deliveries"])
              .option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def dedupe_rank() -> Column:
    """A struct whose ordering is the deduplication order: latest send day
    first (a missing day before any day), smaller recipient id, then the
    remaining columns, nulls last; it carries the whole row."""
    fields = [F.col("sent_on").isNotNull().alias("o_sent_known"),
              (-F.unix_date("sent_on")).alias("o_sent_desc"),
              F.col("recipient_id").isNull().alias("o_rcpt_null"),
              F.col("recipient_id").alias("o_rcpt")]
    for i, c in enumerate(DEDUPE_TIE_COLUMNS):
        fields += [F.col(c).isNull().alias(f"o{i}_null"), F.col(c).alias(f"o{i}")]
    fields.append(F.struct(*DELIVERY_COLUMNS).alias("row"))
    return F.struct(*fields)


def keep_smallest(df: DataFrame) -> DataFrame:
    """Per dedupe key, the row with the smallest rank (input has ``_rank``)."""
    return df.groupBy(*KEY_COLUMNS).agg(F.min("_rank").alias("_rank"))


def ranked_letters(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    letters = filter_letter_deliveries(deliveries, rules).select(*DELIVERY_COLUMNS)
    return letters.select(*dedupe_key(), dedupe_rank().alias("_rank"))


def unpack(ranked: DataFrame) -> DataFrame:
    return ranked.select("_rank.row.*")


def start_dedupe(spark: SparkSession, source_folder: str, sink_folder: str, checkpoint: str,
                 file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                 rules: Rules = DEFAULT_RULES, available_now: bool = True):
    """Start the deduplicating stream; returns the running query."""
    stream = ranked_letters(stream_deliveries(spark, source_folder, file_glob,
                                              max_files_per_trigger), rules)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_folder}/batch_id={batch_id}")

    writer = (keep_smallest(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest_compaction(spark: SparkSession, compacted_folder: str | None):
    """(rows, last batch folded in) of the newest compaction, or (None, -1)."""
    if not compacted_folder:
        return None, -1
    try:
        folded = spark.read.parquet(compacted_folder)
    except AnalysisException:
        return None, -1
    # One scalar per compaction run: which batches it has folded in.
    upto = folded.agg(F.max("upto_batch")).first()[0]
    return folded.where(F.col("upto_batch") == upto).drop("upto_batch"), upto


def _current_ranked(spark: SparkSession, sink_folder: str, compacted_folder: str | None):
    compacted, upto = _latest_compaction(spark, compacted_folder)
    # Partition pruning on batch_id skips the batches already folded in.
    newer = spark.read.parquet(sink_folder).where(F.col("batch_id") > upto).drop("batch_id")
    ranked = newer if compacted is None else compacted.unionByName(newer)
    return keep_smallest(ranked), spark.read.parquet(sink_folder).agg(F.max("batch_id")).first()[0]


def read_deduped(spark: SparkSession, sink_folder: str,
                 compacted_folder: str | None = None) -> DataFrame:
    """The current deduplicated table: the newest compaction (if any) with
    the batches committed after it."""
    ranked, _ = _current_ranked(spark, sink_folder, compacted_folder)
    return unpack(ranked)


def compact_deduped(spark: SparkSession, sink_folder: str, compacted_folder: str) -> int:
    """Fold the committed batches into a new compaction under
    ``compacted_folder`` (one partition per compaction, never rewritten), so
    readers scan one row per key plus the batches committed since.  Returns
    the last batch folded in."""
    ranked, upto = _current_ranked(spark, sink_folder, compacted_folder)
    ranked.write.mode("overwrite").parquet(f"{compacted_folder}/upto_batch={upto}")
    return upto


def start_daily_status(spark: SparkSession, source_folder: str, sink_folder: str,
                       checkpoint: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None,
                       rules: Rules = DEFAULT_RULES, available_now: bool = True):
    """Start the running (send day, status) counts.  Each micro-batch writes
    the complete current counts (one row per day and status) under its own
    batch id, so a batch that fails half-way leaves earlier results intact
    and its replay replaces only itself."""
    stream = filter_letter_deliveries(
        stream_deliveries(spark, source_folder, file_glob, max_files_per_trigger), rules)
    counts = stream.groupBy("sent_on", "status").agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_folder}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_dedupe_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Stream the delivery table of ``data_dir`` to completion; return the
    deduplicated rows."""
    q = start_dedupe(spark, table_path(data_dir, "deliveries"), f"{folder}/sink", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_deduped(spark, f"{folder}/sink")


def read_daily_status(spark: SparkSession, sink_folder: str) -> DataFrame:
    """The counts of the latest committed micro-batch."""
    batches = spark.read.parquet(sink_folder)
    latest = batches.agg(F.max("batch_id").alias("batch_id"))
    return batches.join(F.broadcast(latest), "batch_id").select("sent_on", "status", "n")


def run_daily_status_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    q = start_daily_status(spark, table_path(data_dir, "deliveries"), f"{folder}/sink", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_daily_status(spark, f"{folder}/sink")
