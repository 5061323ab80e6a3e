"""Properties of the reports: keys, totals, partitions of the requested stays,
and independence from input partitioning."""

from pyspark.sql import functions as F

from letterlag.operators import indicators as I
from letterlag.operators.reconcile import best_send_per_stay, closest_outbox_send, match_sources, pick_send_source
from letterlag.plans import jobs
from letterlag.plans.analysis import period_analysis
from letterlag.sources.tables import HospitalTables
from oracle import rows_of_spark


def _unique(df, *keys):
    return df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_one_row_per_letter_and_per_stay(spark, odd_dir):
    pa = period_analysis(HospitalTables(spark, odd_dir))
    closest = closest_outbox_send(pa.cohort)
    assert _unique(closest, "letter_id")
    assert closest.count() == pa.cohort.select("letter_id").distinct().count()
    best = best_send_per_stay(pick_send_source(match_sources(closest, pa.deliveries)))
    assert _unique(best, "stay_no")
    assert _unique(pa.delays, "letter_id")


def test_histogram_counts_sum_to_the_values(spark, sf_mid):
    hist = {r.measure: r.n for r in jobs.delay_histogram(spark, sf_mid).groupBy("measure")
            .agg(F.sum("n").alias("n")).collect()}
    pa = period_analysis(HospitalTables(spark, sf_mid))
    assert hist["nights"] == pa.cohort.where(F.col("nights").isNotNull()).count()
    assert hist["send_delay"] == pa.delays.count()
    bins = jobs.delay_histogram(spark, sf_mid)
    assert bins.where(F.col("bin_hi") <= F.col("bin_lo")).count() == 0
    assert bins.groupBy("measure").count().where(
        ((F.col("measure") == "validation_delay") & (F.col("count") > 20))
        | ((F.col("measure") == "nights") & (F.col("count") > 50))
        | (F.col("count") > 100)).count() == 0


def test_found_and_missing_partition_the_requested_stays(spark, sf_mid):
    presence = jobs.reconcile_stay_ids(spark, sf_mid)
    missing = jobs.missing_stays(spark, sf_mid)
    total = presence.count()
    assert _unique(presence, "stay_no")
    found_ehr = presence.where("in_ehr").count()
    assert found_ehr + missing.where(F.col("system") == "ehr").count() == total
    both = jobs.missing_everywhere(spark, sf_mid).collect()
    assert {r.stay_no for r in both} == {r.stay_no for r in presence.where("missing_both").collect()}
    assert all(r.n == len(both) for r in both)


def test_scorecard_ignores_partitioning(spark, sf_mid):
    before = rows_of_spark(jobs.service_scorecard(spark, sf_mid))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of_spark(jobs.service_scorecard(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_scorecard_views_agree(spark, sf_mid):
    delays = period_analysis(HospitalTables(spark, sf_mid)).delays
    card = I.service_scorecard(delays)
    ranks = sorted(r["rank"] for r in card.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    bands = {r.band for r in I.performance_band(card).collect()}
    assert bands <= {"good", "middling", "poor"}
    ends = {r.position: r.specialty for r in I.best_worst_service(card).collect()}
    by_rank = {r["rank"]: r.specialty for r in card.collect()}
    assert ends == {"best": by_rank[1], "worst": by_rank[len(by_rank)]}


def test_report_suite_matches_the_single_reports(spark, sf_mid, tmp_path):
    from letterlag.plans.suite import run_report_suite
    listing = {r.report: r.rows for r in run_report_suite(spark, sf_mid, str(tmp_path / "suite")).collect()}
    for name in ("delay_indicators", "channel_by_specialty", "delay_histogram", "weekday_profile",
                 "scorecard_summary", "letters_by_month"):
        single = getattr(jobs, name)(spark, sf_mid)
        assert rows_of_spark(spark.read.parquet(str(tmp_path / "suite" / name))) == rows_of_spark(single), name
    assert listing["cohort"] == jobs.cohort_by_period(spark, sf_mid).count()
    assert listing["delays"] == jobs.letter_delays(spark, sf_mid).count()
    assert listing["scorecard"] == jobs.service_scorecard(spark, sf_mid).count()
