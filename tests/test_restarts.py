"""Restartable jobs: window-by-window backfill and the delivery streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from letterlag.operators.deliveries import dedupe_deliveries, filter_letter_deliveries
from letterlag.plans import backfill, jobs
from letterlag.plans.analysis import period_analysis
from letterlag.plans.backfill import completed_windows, run_backfill
from letterlag.sources.tables import DELIVERY_COLUMNS, HospitalTables, SCHEMAS
from letterlag.streaming.deliveries import (compact_deduped, read_daily_status, read_deduped,
                                            start_daily_status, start_dedupe)
from oracle import rows_of_spark

START, END = dt.date(2023, 1, 1), dt.date(2024, 12, 31)


def test_backfill_resumes_after_a_stop(spark, sf_small, tmp_path):
    t = HospitalTables(spark, sf_small)
    folder = str(tmp_path / "backfill")
    assert run_backfill(t, START, END, folder, windows_per_job=20, stop_after_jobs=2) is None
    done = {r.window_no for r in completed_windows(spark, folder).collect()}
    assert len(done) == 40
    resumed = run_backfill(t, START, END, folder, windows_per_job=20)
    ledger = [r.window_no for r in completed_windows(spark, folder).collect()]
    assert len(ledger) == len(set(ledger)), "a window was fetched twice"
    fresh = run_backfill(t, START, END, str(tmp_path / "fresh"), windows_per_job=1000)
    assert rows_of_spark(resumed) == rows_of_spark(fresh)
    cohort = period_analysis(t, START, END + dt.timedelta(days=1)).cohort
    stays = cohort.where(F.col("stay_no") > 0).where(F.to_date("discharged_at") <= END).select("stay_no")
    expected = dedupe_deliveries(filter_letter_deliveries(t.deliveries).join(
        stays.distinct(), "stay_no", "left_semi").select(*DELIVERY_COLUMNS))
    assert rows_of_spark(resumed) == rows_of_spark(expected)


def _split_log(spark, data_dir, folder, parts):
    """The delivery table rewritten as several files, oldest rows last so
    later files can hold earlier send days."""
    rows = spark.read.schema(SCHEMAS["deliveries"]).parquet(f"{data_dir}/deliveries.parquet")
    rows = rows.withColumn("_part", F.abs(F.hash("document_id", "recipient_id", "sent_on")) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return rows.drop("_part"), paths


def _move_in(paths, inbox, names):
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{os.path.basename(p)}-{f}"))
                names.append(f)


def test_stream_dedupe_survives_a_restart(spark, sf_small, tmp_path):
    rows, paths = _split_log(spark, sf_small, str(tmp_path / "parts"), 4)
    inbox, sink, ckpt = str(tmp_path / "inbox"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    names = []
    compacted = str(tmp_path / "compacted")
    _move_in(paths[:2], inbox, names)
    start_dedupe(spark, inbox, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    assert compact_deduped(spark, sink, compacted) == 1
    _move_in(paths[2:], inbox, names)
    start_dedupe(spark, inbox, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = dedupe_deliveries(filter_letter_deliveries(rows))
    assert rows_of_spark(read_deduped(spark, sink)) == rows_of_spark(expected)
    assert rows_of_spark(read_deduped(spark, sink, compacted)) == rows_of_spark(expected)
    compact_deduped(spark, sink, compacted)
    assert rows_of_spark(read_deduped(spark, sink, compacted)) == rows_of_spark(expected)


def test_daily_counts_accept_late_rows(spark, sf_small, tmp_path):
    rows, paths = _split_log(spark, sf_small, str(tmp_path / "parts"), 3)
    inbox, sink, ckpt = str(tmp_path / "inbox"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    names = []
    for p in paths:
        _move_in([p], inbox, names)
        start_daily_status(spark, inbox, sink, ckpt).awaitTermination()
    expected = filter_letter_deliveries(rows).groupBy("sent_on", "status").agg(F.count(F.lit(1)).alias("n"))
    assert rows_of_spark(read_daily_status(spark, sink)) == rows_of_spark(expected)


def test_streams_read_tables_of_several_files(spark, sf_small, tmp_path):
    from letterlag.streaming.deliveries import run_daily_status_stream
    log = spark.read.parquet(os.path.join(sf_small, "deliveries.parquet"))
    log.repartition(3).write.parquet(str(tmp_path / "deliveries.parquet"))
    one = run_daily_status_stream(spark, sf_small, str(tmp_path / "one"))
    several = run_daily_status_stream(spark, str(tmp_path), str(tmp_path / "several"))
    assert one.exceptAll(several).count() == several.exceptAll(one).count() == 0 < one.count()


def test_a_stopped_backfill_goes_on_and_new_files_start_another(spark, sf_small, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    for name in SCHEMAS.keys() - {"deliveries"}:
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), f"{folder}/{name}.parquet")
    log = spark.read.parquet(os.path.join(sf_small, "deliveries.parquet"))
    log.write.parquet(f"{folder}/deliveries.parquet")
    run, folders = backfill.run_backfill, []

    def stop(t, start, end, into, **options):
        folders.append(into)
        run(t, start, end, into, **options, stop_after_jobs=1)
        raise InterruptedError

    def go_on(t, start, end, into, **options):
        folders.append(into)
        return run(t, start, end, into, **options)

    def call(how):
        monkeypatch.setattr(backfill, "run_backfill", how)
        return jobs.chunked_delivery_backfill(spark, folder)

    with pytest.raises(InterruptedError):
        call(stop)
    before = rows_of_spark(call(go_on))
    with pytest.raises(InterruptedError):
        call(stop)
    known = call(run).where("document_id IS NOT NULL").first()
    with pytest.raises(InterruptedError):
        call(stop)
    new = log.where((F.col("document_id") == known.document_id) & (F.col("stay_no") == known.stay_no)).limit(1)
    new.withColumn("document_id", F.lit("GW-new")).write.mode("append").parquet(f"{folder}/deliveries.parquet")
    after = rows_of_spark(call(go_on))
    assert folders[0] == folders[1] and folders[-1] != folders[-2]
    assert [r[0] for r in after - before] == ["GW-new"] and not before - after
