"""Follow-up reports against their plain-SQL statements."""

import pytest

from letterlag.plans import cohort_sql, follow_up, jobs
from oracle import assert_same, duck

REPORTS = ("letter_delays_for_stays", "stay_list_reports", "undelivered_letters", "misaddressed_deliveries",
           "letter_exclusions", "stay_list_profile")


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("extract", ["odd_dir", "sf_mid"])
def test_report_matches_sql(spark, request, name, extract):
    folder = request.getfixturevalue(extract)
    rows = getattr(follow_up, name)(spark, folder)
    assert_same(rows, duck(folder), getattr(follow_up, name.upper() + "_SQL"))
    assert not rows.isEmpty()


def test_current_year_matches_sql(spark, odd_dir):
    assert_same(jobs.cohort_current_year(spark, odd_dir), duck(odd_dir), cohort_sql.COHORT_CURRENT_YEAR_SQL)
