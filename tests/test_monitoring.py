"""Reports over time and comparisons: against plain SQL, and on hand-worked rows.

All rows here are made up for the tests.
"""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from cases import DISCHARGE, CaseBuilder
from letterlag.operators import comparison as CO
from letterlag.operators import delay_store as DS
from letterlag.operators import history as H
from letterlag.operators import waiting as W
from letterlag.operators.indicators import service_scorecard
from letterlag.plans import comparison, monitoring
from letterlag.plans.cohort import cohort_by_period
from letterlag.plans.refresh import refresh_cohort
from letterlag.session import materialize
from letterlag.sources.tables import HospitalTables
from letterlag.streaming import overdue
from oracle import assert_same, duck, rows_of_spark

REPORTS = {
    monitoring: ("delay_store", "stream_overdue_letters", "send_survival", "cohort_history", "retry_chains", "service_change_alerts"),
    comparison: ("fair_scorecard", "unit_occupancy", "recover_delivery_stays"),
}


@pytest.mark.parametrize("module, name", [(m, n) for m, names in REPORTS.items() for n in names],
                         ids=[n for names in REPORTS.values() for n in names])
@pytest.mark.parametrize("extract", ["odd_dir", "sf_mid"])
def test_report_matches_sql(spark, request, module, name, extract):
    folder = request.getfixturevalue(extract)
    rows = getattr(module, name)(spark, folder)
    assert_same(rows, duck(folder), getattr(module, name.upper() + "_SQL"))
    assert not rows.isEmpty()


# --- refresh -----------------------------------------------------------------

def days(n: float) -> dt.timedelta:
    return dt.timedelta(days=n)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    case = CaseBuilder()
    for n in range(1, 9):
        case.stay(n)
        case.letter(n, DISCHARGE + days(1), [(DISCHARGE + days(2)).date()], linked=n != 8)
    return HospitalTables(spark, case.write(spark, str(tmp_path_factory.mktemp("base"))))


def changed(rows, condition, **columns):
    return rows.select(*[F.when(condition, columns[c]).otherwise(F.col(c)).alias(c) if c in columns else c for c in rows.columns])


NEW_STATES = {
    "nothing": lambda t: {},
    "added letter": lambda t: {"letters": t.letters.unionByName(t.letters.where("letter_id = 501").withColumn("letter_id", F.lit(900))),
                               "letter_history": t.letter_history.unionByName(t.letter_history.where("letter_id = 501").withColumn("letter_id", F.lit(900)))},
    "edited letter": lambda t: {"letters": changed(t.letters, F.col("letter_id") == 502, deleted=F.lit(1))},
    "deleted event": lambda t: {"letter_history": t.letter_history.where("letter_id <> 503")},
    "later discharge": lambda t: {"segments": changed(t.segments, F.col("stay_id") == 104, left_at=F.lit(DISCHARGE + days(1)).cast("timestamp_ntz"))},
    "stay of a letter that names none": lambda t: {"stays": t.stays.where("stay_id <> 108")},
    "death": lambda t: {"patients": changed(t.patients, F.col("patient_id").isin(5, 8), died_at=F.lit(DISCHARGE).cast("timestamp_ntz"))},
    "another send": lambda t: {"outbox": changed(t.outbox, F.col("document_id") == 506, status_id=F.lit(3))},
    "renamed centre": lambda t: {"centres": changed(t.centres, F.col("centre_id") == 1, short_label=F.lit("NEW"))},
}


@pytest.mark.parametrize("name", NEW_STATES)
def test_refreshed_cohort_equals_a_full_rebuild(spark, base, tmp_path, name):
    period = ("2024-03-01", "2024-03-31")
    now = base.with_tables(**NEW_STATES[name](base))
    stored = materialize(cohort_by_period(base, *period), str(tmp_path / "stored"))
    changes = rows_of_spark(refresh_cohort(stored, base, now, *period, str(tmp_path / "new")))
    old, new = rows_of_spark(stored), rows_of_spark(cohort_by_period(now, *period))
    assert rows_of_spark(spark.read.parquet(str(tmp_path / "new/cohort"))) == new
    assert changes == {("removed", *r): 1 for r in old - new} | {("added", *r): 1 for r in new - old}
    assert bool(changes) == (name != "nothing")


def test_untouched_rows_are_not_built_again(spark, base, tmp_path):
    now = base.with_tables(**NEW_STATES["edited letter"](base))
    # A stored row that no rebuild would give shows that it was kept.
    stored = cohort_by_period(base, "2024-03-01", "2024-03-31").withColumn("author_centre", F.lit("as stored"))
    refresh_cohort(materialize(stored, str(tmp_path / "stored")), base, now, "2024-03-01", "2024-03-31", str(tmp_path / "new"))
    kept = spark.read.parquet(str(tmp_path / "new/cohort"))
    assert kept.count() == 7 and kept.where("author_centre <> 'as stored'").isEmpty()


# --- overdue letters -------------------------------------------------------------

def test_late_validations_withdraw_reports_across_restarts(spark, tmp_path):
    case = CaseBuilder()
    for n in range(1, 6):
        case.stay(n, died_at=DISCHARGE if n == 5 else None)
    for n, validated in ((1, 1), (2, 4), (3, 9)):
        case.letter(n, DISCHARGE + days(validated), [])
    t = HospitalTables(spark, case.write(spark, str(tmp_path / "tables")))
    sources = {name: str(tmp_path / name) for name in overdue.STREAMED}

    def arrive(name, condition):
        getattr(t, name).where(condition).write.mode("append").parquet(sources[name])

    def report():
        overdue.start_overdue(t, str(tmp_path / "run"), sources, max_files_per_trigger=1).awaitTermination()
        return {r.stay_id: r.validated_at for r in overdue.read_overdue(spark, str(tmp_path / "run")).collect()}

    arrive("letter_history", "letter_id = 501")  # before its stay is known
    arrive("segments", "stay_id <> 104")
    assert report() == {102: None, 103: None}
    arrive("letter_history", "letter_id = 502")
    arrive("letter_history", "letter_id = 503")
    arrive("segments", "stay_id = 104")
    assert report() == {103: DISCHARGE + days(9), 104: None}
    assert report() == {103: DISCHARGE + days(9), 104: None}


# --- delay store -------------------------------------------------------------------

def delay_rows(spark, n=3000, seed=1):
    random_ = random.Random(seed)
    rows = [(k, random_.choice(["A", "B", "é", None]), dt.date(2023, 11, 1) + days(random_.randrange(200)),
             random_.randrange(-3, 40), random_.randrange(3)) for k in range(n)]
    return spark.createDataFrame(rows, "letter_id long, specialty string, discharged_on date, send_delay int, validation_delay int")


def test_store_answers_any_period_without_letters(spark, tmp_path):
    delays, path = delay_rows(spark), str(tmp_path / "store")
    for part in (0, 1):  # counts of later letters add up with those stored before
        DS.add_to_store(delays.where(F.col("letter_id") % 2 == part), path)
    store = spark.read.parquet(path)
    for start, end in (("2023-11-01", "2023-11-01"), ("2023-12-15", "2024-02-03"), ("2020-01-01", "2030-01-01"), ("2019-01-01", "2019-02-01")):
        own = delays.where(F.col("discharged_on").between(start, end))
        expected = {(r.specialty, r.total, r.j0, r.median_send, r.median_send_j0, r["rank"]): r for r in service_scorecard(own).collect()}
        found = DS.period_scorecard(store, start, end).collect()
        assert {(r.specialty, r.total, r.j0, r.median_send, r.median_send_j0, r["rank"]) for r in found} == expected.keys()
        assert all(abs(r.mean_send - expected[r.specialty, r.total, r.j0, r.median_send, r.median_send_j0, r["rank"]].mean_send) <= 0.051
                   for r in found)


# --- waiting letters ------------------------------------------------------------------

def test_letters_not_sent_count_as_waiting(spark):
    rows = [("A", True, 1), ("A", True, 1), ("A", False, 1), ("A", True, 3), ("A", False, 5), ("B", False, 9), ("C", True, 0)]
    curve = W.still_waiting(spark.createDataFrame(rows, "specialty string, sent boolean, days int"))
    # Of five letters at risk two leave on day 1; one more waits no longer than that; of the other two one leaves on day 3.
    assert sorted((*r[:4], round(r.waiting, 9)) for r in curve.collect()) == [("A", 1, 5, 2, 0.6), ("A", 3, 2, 1, 0.3), ("C", 0, 1, 1, 0.0)]
    assert {tuple(r) for r in W.median_waits(curve).collect()} == {("A", 3), ("C", 0)}


# --- histories ------------------------------------------------------------------------

def test_reopened_letters_leave_until_they_are_validated_again(spark):
    at = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    events = [(1, 3, at[2]), (1, 3, at[3]), (1, 1, at[4]), (1, 4, at[5]), (1, None, at[5]), (1, 4, at[6]), (1, 3, at[7]), (1, 3, None),
              (2, 4, at[1]), (2, 3, at[1]), (3, 4, at[1]), (4, 3, at[0]), (4, 4, at[1])]
    history = spark.createDataFrame(events, "letter_id long, status_id int, changed_at timestamp_ntz")
    cohort = spark.createDataFrame([(k, 10, at[4]) for k in (1, 2, 3, 4)], "letter_id long, stay_id long, discharged_at timestamp_ntz")
    spans = H.cohort_history(cohort, history)
    assert {tuple(r) for r in spans.collect()} == {(1, 10, at[4], at[5]), (1, 10, at[7], None), (2, 10, at[4], None)}
    assert [r.letter_id for r in H.cohort_at(spans, at[5]).collect()] == [2]


def test_alerts_name_the_week_of_a_lasting_change(spark):
    monday = dt.date(2023, 1, 2)
    rows = []
    for week in range(100):
        for service, rate in (("flat", 5), ("falls", 5 if week < 70 else 2), ("never", 0)):
            rows += [(service, monday + days(7 * week + k % 7), 0 if k < rate else 1) for k in range(10)]
    found = H.change_alerts(spark.createDataFrame(rows, "specialty string, discharged_on date, validation_delay int"), 2023).collect()
    assert {r.specialty for r in found} == {"flat", "falls"} and not any(r.rising for r in found)
    # Each bad week adds 3 / sqrt(2.5) - 0.5, so the sixth passes 8.
    first = monday + days(7 * (70 + math.floor(8 / (3 / math.sqrt(2.5) - 0.5))))
    assert min(r.week for r in found if r.falling) == first and {r.specialty for r in found if r.falling} == {"falls"}


# --- comparisons ------------------------------------------------------------------------

def test_services_with_harder_cases_compare_fairly(spark):
    # Short stays get their letter on the day in 8 of 10 cases, long ones in 2 of 10; both services do equally well.
    rows = [(s, 0 if k < good * n // 10 else 1, nights, 0, 1) for s, nights, n, good in
            (("easy", 1, 80, 8), ("easy", 8, 20, 2), ("hard", 1, 20, 8), ("hard", 8, 80, 2)) for k in range(n)]
    cards = {r.specialty: r for r in CO.fair_scorecard(spark.createDataFrame(
        rows, "specialty string, validation_delay int, nights int, weekday int, stay_type int")).collect()}
    assert (cards["easy"].j0_pct, cards["hard"].j0_pct) == (68, 32)
    assert all(abs(r.fair_pct - 50) < 1e-9 and abs(r.expected - r.j0) < 1e-9 for r in cards.values())


def test_ranges_repeat_for_a_seed_and_hold_the_known_spread(spark):
    delays = delay_rows(spark, 900)
    found = rows_of_spark(CO.rank_certainty(delays, seed=5))
    assert found == rows_of_spark(CO.rank_certainty(delays.repartition(7).orderBy(F.desc("letter_id")), seed=5))
    random_ = random.Random(3)
    letters = [(r.specialty, r.send_delay) for r in delays.collect()]
    for row in CO.rank_certainty(delays, seed=6).collect():
        own = [d for s, d in letters if s == row.specialty]
        medians = sorted(statistics.median(random_.choices(own, k=len(own))) for _ in range(2000))
        assert medians[20] <= row.median_low <= medians[80] and medians[1920] <= row.median_high <= medians[1980]
        assert row.rank_low <= row["rank"] <= row.rank_high and row.median_send == statistics.median(own)


def test_released_groups_are_large_enough(spark, sf_mid):
    rows = comparison.research_extract(spark, sf_mid)
    assert rows.columns == ["person", "specialty", "period", "send_delay", "validation_delay", "validation_to_send"]
    sizes = rows.groupBy("specialty", "period").agg(F.count_distinct("person").alias("n")).collect()
    assert min(r.n for r in sizes) >= comparison.LEAST_PERSONS
    assert {len(r.period.replace("Q", "")) for r in sizes} == {4, 6, 7}
