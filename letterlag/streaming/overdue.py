"""Discharges and letter validations followed as streams, to report overdue letters.

Each micro-batch of segments and letter events is added to the rows received so
far.  Only the stays that it touches are judged again, by the same rules as the
batch reports, and their verdicts are kept under the batch's number.  The latest
verdict of a stay counts, so a validation or a segment that arrives late
withdraws or corrects a report, in whatever order rows come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.dates import days_after_midnight
from letterlag.operators.pairing import filter_document_type, link_pairs
from letterlag.plans.cohort import letters_in_scope, stays_in_scope
from letterlag.session import materialize
from letterlag.sources.tables import SCHEMAS, HospitalTables, table_path

STREAMED = ("segments", "letter_history")


def judge_stays(t: HospitalTables, stay_ids: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whether the discharge letter of each of ``stay_ids`` (distinct, column ``stay_id``) is ``overdue``.

    It is if the stay is eligible, its patient left it alive, and no letter that
    names it was validated by midnight five days after discharge.  Returns also
    ``stay_no``, the latest ``discharged_at`` and the first ``validated_at``.
    """
    letters = t.letters.join(stay_ids, "stay_id", "left_semi")
    own = t.with_tables(stays=t.stays.join(stay_ids, "stay_id", "left_semi"), letters=letters,
                        segments=t.segments.join(stay_ids, "stay_id", "left_semi"),
                        letter_history=t.letter_history.join(letters.select("letter_id"), "letter_id", "left_semi"))
    stays = stays_in_scope(own, rules)
    validated = (link_pairs(letters_in_scope(own, rules), stays).where(filter_document_type(rules))
                 .groupBy("stay_id").agg(F.min("validated_at").alias("validated_at")))
    discharged = stays.groupBy("stay_id", "stay_no", "patient_id").agg(F.max("discharged_at").alias("discharged_at"))
    died = F.to_date("died_at") <= F.to_date("discharged_at")
    in_time = F.col("validated_at") <= days_after_midnight("discharged_at", rules.window_days_after)
    return (stay_ids.join(discharged, "stay_id", "left").join(t.patients.select("patient_id", "died_at"), "patient_id", "left")
            .join(validated, "stay_id", "left")
            .select("stay_id", "stay_no", "discharged_at", "validated_at",
                    (F.col("discharged_at").isNotNull() & ~F.coalesce(died, F.lit(False))
                     & ~F.coalesce(in_time, F.lit(False))).alias("overdue")))


def _received(spark: SparkSession, folder: str, name: str, batch_id: int) -> DataFrame:
    """Rows of a streamed table up to a batch."""
    rows = spark.read.schema(f"{SCHEMAS[name].toDDL()}, batch_id long").parquet(f"{folder}/{name}")
    return rows.where(F.col("batch_id") <= batch_id).drop("batch_id")


def start_overdue(t: HospitalTables, folder: str, sources: dict[str, str] | None = None,
                  max_files_per_trigger: int | None = None, rules: Rules = DEFAULT_RULES,
                  available_now: bool = True) -> StreamingQuery:
    """Starts the stream over new files of ``segments`` and ``letter_history``; returns the running query.

    ``sources`` gives their folders, if they are not those of ``t``, whose other
    tables are read as they are.  Progress, received rows and verdicts are kept
    under ``folder``: started again after a stop, the stream goes on where it was.
    """
    def stream(name: str) -> DataFrame:
        reader = t.spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "*.parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet((sources or {}).get(name) or table_path(t.data_dir, name))
        return rows.select(*[F.struct(*rows.columns).alias(n) if n == name else
                             F.lit(None).cast(SCHEMAS[n]).alias(n) for n in STREAMED])

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again overwrites only what it wrote before.
        new = {name: materialize(batch.where(F.col(name).isNotNull()).select(f"{name}.*"),
                                 f"{folder}/{name}/batch_id={batch_id}") for name in STREAMED}
        stays = new["segments"].select("stay_id").unionByName(
            t.letters.join(new["letter_history"], "letter_id", "left_semi").select("stay_id"))
        touched = materialize(stays.where(F.col("stay_id").isNotNull()).distinct(), f"{folder}/touched/{batch_id}")
        so_far = t.with_tables(**{name: _received(batch.sparkSession, folder, name, batch_id) for name in STREAMED})
        judge_stays(so_far, touched, rules).write.mode("overwrite").parquet(f"{folder}/verdicts/batch_id={batch_id}")

    writer = (stream("segments").unionByName(stream("letter_history")).writeStream
              .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(judge_batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """The stays whose letter is overdue by their latest verdict."""
    verdict = F.struct("stay_no", "discharged_at", "validated_at", "overdue")
    latest = spark.read.parquet(f"{folder}/verdicts").groupBy("stay_id").agg(F.max_by(verdict, "batch_id").alias("last"))
    return latest.where("last.overdue").select("stay_id", "last.stay_no", "last.discharged_at", "last.validated_at")
