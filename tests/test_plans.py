"""Physical plan checks: filters and columns reach the scans, no Python in
the relational reports, no row-pair explosion, partial top-1 per group."""

from cases import CaseBuilder
from letterlag.plans import comparison, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_relational_reports(spark, sf_small):
    for name in ("cohort_by_period", "letter_delays", "service_scorecard", "reconcile_stay_ids",
                 "dedupe_deliveries", "channel_by_specialty", "clean_stay_id"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_filters_and_columns_are_pushed_to_the_scan(spark, sf_small):
    plan = _plan(jobs.filter_letter_deliveries(spark, sf_small))
    assert "PushedFilters: [IsNotNull(document_type), EqualTo(document_type,Lettre de liaison)]" in plan
    assert "not_sent_reason" not in plan
    plan = _plan(jobs.filter_period(spark, sf_small))
    # The period on the discharge reaches the segment scan through the joins.
    assert "GreaterThanOrEqual(left_at," in plan
    assert "In(stay_type, [1,8])" in plan


def test_no_cartesian_products_on_rows(spark, sf_small):
    for name in ("cohort_by_period", "letter_delays", "match_orphan_letters", "deliveries_for_stays"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_top_one_per_group_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.dedupe_deliveries(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_period_reaches_the_segments_before_the_last_unit_window(spark, sf_small):
    from letterlag.plans.cohort import cohort_by_period
    from letterlag.sources.tables import HospitalTables
    plan = _plan(cohort_by_period(HospitalTables(spark, sf_small), "2024-03-01", "2024-03-31"))
    assert "GreaterThanOrEqual(left_at," in plan


def test_a_period_without_discharges_gives_an_empty_suite(spark, sf_small, tmp_path):
    from letterlag.plans.suite import run_report_suite
    counts = {r.report: r.rows for r in run_report_suite(
        spark, sf_small, str(tmp_path / "suite"), "1999-01-01", "1999-01-31").collect()}
    assert counts["cohort"] == counts["delays"] == counts["scorecard"] == 0


def test_preset_periods_are_read_from_stays_found_once(spark, sf_small):
    plan = _plan(jobs.filter_period_preset(spark, sf_small))
    assert "Join" not in plan and "segments.parquet" not in plan


def test_letters_with_a_known_stay_are_not_moved_to_find_the_others(spark, sf_small):
    from letterlag.operators.recovery import recover_stays
    from letterlag.sources.tables import HospitalTables
    t = HospitalTables(spark, sf_small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(recover_stays(t.deliveries, t.stays, t.segments, t.patients).where("NOT lost"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_recovered_deliveries_are_written_with_all_others(spark, tmp_path, monkeypatch):
    case = CaseBuilder()
    case.stay(1)
    case.stay(2)
    case.gateway(1, None)
    case.gateway(7, None, patient_no="2")
    case.gateway(8, None, patient_no="9")
    monkeypatch.setattr(comparison, "run_folder", lambda *_: str(tmp_path / "run"))
    report = comparison.recover_delivery_stays(spark, case.write(spark, str(tmp_path / "tables")))
    assert sorted((r.stay_no, r.candidates, r.found_stay_no) for r in report.collect()) == [(1007, 1, 1002), (1008, 0, None)]
    written = spark.read.parquet(str(tmp_path / "run" / "deliveries"))
    assert sorted((r.document_id, r.stay_no) for r in written.collect()) == [
        ("GW000000000000", 1001), ("GW000000000001", 1002), ("GW000000000002", 1008)]
