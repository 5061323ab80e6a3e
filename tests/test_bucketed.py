"""Reports over tables bucketed by stay give the same rows, with no shuffle
of stays or segments."""

from letterlag.operators.indicators import service_scorecard
from letterlag.plans.analysis import period_analysis
from letterlag.plans.cohort import stays_in_scope
from letterlag.sources.ingest import CatalogTables, ingest_tables
from letterlag.sources.tables import HospitalTables
from oracle import rows_of_spark


def test_bucketed_tables_remove_the_stay_shuffles(spark, sf_small):
    ingest_tables(spark, sf_small, "letterlag_bucketed", buckets=8)
    bucketed = CatalogTables(spark, "letterlag_bucketed")
    files = HospitalTables(spark, sf_small)
    stays = stays_in_scope(bucketed)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Without size-based broadcasting, only bucketing can avoid shuffles.
        bucketed_plan = stays_in_scope(CatalogTables(spark, "letterlag_bucketed"))._jdf \
            .queryExecution().executedPlan().toString()
        files_plan = stays_in_scope(HospitalTables(spark, sf_small))._jdf \
            .queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Exchange hashpartitioning(stay_id" in files_plan
    assert "Exchange hashpartitioning" not in bucketed_plan
    assert "SortMergeJoin" in bucketed_plan
    assert rows_of_spark(stays) == rows_of_spark(stays_in_scope(files))
    assert rows_of_spark(service_scorecard(period_analysis(bucketed).delays)) == \
        rows_of_spark(service_scorecard(period_analysis(files).delays))
