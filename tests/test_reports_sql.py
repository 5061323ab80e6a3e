"""Every exact report against its plain-SQL statement run by DuckDB over the
same tables: on the odd-rows tables (nulls, repeated rows and keys) and on a
regular extract."""

import pytest

from letterlag.plans import cohort_sql, delays_sql, jobs, reports_sql
from oracle import assert_same, duck

SQL_MODULES = (cohort_sql, delays_sql, reports_sql)
# Reports whose statement is shared with another report.
SAME_AS = {"stream_dedupe_deliveries": "DEDUPE_DELIVERIES_SQL"}
# Reports with no exact statement: approximate results, text exports and the
# report suite's listing, checked in their own tests.
NO_SQL = {"approx_stays_per_channel", "approx_send_delay_quantiles", "write_clean_csv",
          "write_analysis_csv", "report_suite"}


def _statement(name):
    const = SAME_AS.get(name, name.upper() + "_SQL")
    for module in SQL_MODULES:
        if hasattr(module, const):
            return getattr(module, const)
    return None


REPORTS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and _statement(name) is not None)

CORE = ("cohort_by_period", "conform_letters", "letter_delays", "corrected_letter_delays",
        "delay_indicators", "service_scorecard", "deliveries_for_period",
        "reconcile_stay_ids", "channel_by_specialty", "dedupe_deliveries")


def test_every_report_has_a_check():
    reports = {name for name in dir(jobs) if not name.startswith("_")
               and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
               and callable(getattr(jobs, name))}
    unchecked = reports - set(REPORTS) - NO_SQL
    assert not unchecked, unchecked


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), _statement(name))


@pytest.mark.parametrize("name", CORE)
def test_core_report_matches_sql(spark, sf_mid, name):
    assert_same(getattr(jobs, name)(spark, sf_mid), duck(sf_mid), _statement(name))


def test_reports_are_not_empty(spark, sf_mid):
    for name in ("cohort_by_period", "letter_delays", "service_scorecard", "deliveries_for_period"):
        assert getattr(jobs, name)(spark, sf_mid).count() > 0, name
