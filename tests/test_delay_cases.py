"""Hand-worked reconciliation cases, each one stay discharged on Monday
2024-03-04 at 14:00, under both semantics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cases import CaseBuilder, day
from letterlag.config import CORRECTED_RULES, DEFAULT_RULES
from letterlag.plans.analysis import period_analysis
from letterlag.sources.tables import HospitalTables

# (case, validated day, EHR send days, gateway send days to the patient,
#  expected reference rows, expected corrected rows); rows are (source, send delay).
CASES = [
    ("gateway wins ties", "03-04", ["03-04"], ["03-04"], [("gateway", 0)], [("gateway", 0)]),
    ("next outbox day beats same day", "03-04", ["03-04", "03-05"], ["03-10"], [("ehr", 1)], [("ehr", 0)]),
    ("next gateway day beats same day", "03-04", ["03-10"], ["03-04", "03-05"], [("gateway", 1)], [("gateway", 0)]),
    ("gateway within the same day count", "03-04", ["03-04"], ["03-05"], [("gateway", 1)], [("ehr", 0)]),
    ("outbox recipient never sent", "03-04", [None], ["03-04"], [], [("gateway", 0)]),
    ("gateway row without a date", "03-04", ["03-05"], [None], [], [("ehr", 1)]),
    ("no gateway row for the patient", "03-04", ["03-04"], [], [], []),
    ("validated four days early", "02-29", ["03-04"], ["03-04"], [], []),
    ("three days early is kept", "03-01", ["03-01"], ["03-01"], [("gateway", -3)], [("gateway", -3)]),
    ("sent four days early", "03-04", ["02-29"], ["02-29"], [], []),
    ("validated on a Saturday", "03-02", ["03-04"], ["03-04"], [("gateway", 0)], [("gateway", 0)]),
    ("sent a month late", "03-04", ["04-04"], ["04-04"], [("gateway", 31)], [("gateway", 31)]),
]


def _build(spark, tmp_path, cases):
    b = CaseBuilder()
    for n, (_, validated, ehr, gateway, *_rest) in enumerate(cases, start=1):
        b.stay(n, entered_at=dt.datetime(2024, 2, 26, 9, 0))
        b.letter(n, dt.datetime.combine(day(validated), dt.time(10, 0)),
                 [None if d is None else day(d) for d in ehr])
        for g in gateway:
            b.gateway(n, None if g is None else day(g))
    return HospitalTables(spark, b.write(spark, str(tmp_path / "cases")))


def _rows_by_stay(delays):
    out = {}
    for r in delays.select("stay_no", "source", "send_delay").collect():
        out.setdefault(r.stay_no - 1000, []).append((r.source, r.send_delay))
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def case_tables(spark, tmp_path_factory):
    return _build(spark, tmp_path_factory.mktemp("delay_cases"), CASES)


@pytest.mark.parametrize("rules,column", [(DEFAULT_RULES, 4), (CORRECTED_RULES, 5)])
def test_hand_worked_cases(case_tables, rules, column):
    delays = period_analysis(case_tables, "2024-01-01", "2024-12-31", rules).delays
    got = _rows_by_stay(delays)
    for n, case in enumerate(CASES, start=1):
        assert got.get(n, []) == sorted(case[column]), (case[0], rules.semantics, got.get(n))


def test_two_letters_of_one_stay_share_its_best_send(spark, tmp_path):
    """Letters sent by the outbox on 03-06 and 03-09, gateway on 03-08: both
    get the stay's best send, the outbox's 03-06."""
    b = CaseBuilder()
    b.stay(1)
    b.letter(1, dt.datetime(2024, 3, 4, 10), [day("03-06")])
    b.letter(1, dt.datetime(2024, 3, 4, 11), [day("03-09")])
    b.gateway(1, day("03-08"))
    t = HospitalTables(spark, b.write(spark, str(tmp_path / "g13")))
    for rules in (DEFAULT_RULES, CORRECTED_RULES):
        delays = period_analysis(t, "2024-01-01", "2024-12-31", rules).delays
        assert sorted((r.source, r.send_delay) for r in delays.collect()) == [("ehr", 2), ("ehr", 2)]


def test_weekend_validation_is_kept_until_weekday_filter(case_tables):
    from letterlag.operators.indicators import exclude_weekend
    delays = period_analysis(case_tables, "2024-01-01", "2024-12-31").delays
    saturday = delays.where(F.col("validated_on") == dt.date(2024, 3, 2))
    assert saturday.count() == 1
    assert exclude_weekend(saturday).count() == 0


def test_late_letters_lists_the_month_late_send(case_tables):
    from letterlag.operators.indicators import late_letters
    delays = period_analysis(case_tables, "2024-01-01", "2024-12-31").delays
    assert [r.send_delay for r in late_letters(delays).collect()] == [31]
