"""Boundary cases of the cohort rules, on made-up one-stay tables."""

import datetime as dt

from pyspark.sql import functions as F

from cases import CaseBuilder
from letterlag.config import CORRECTED_RULES
from letterlag.operators.stays import last_unit_entry
from letterlag.plans.cohort import cohort_by_period, raw_cohort, stays_in_scope
from letterlag.sources.tables import HospitalTables

D = dt.datetime


def _tables(spark, tmp_path, name, build):
    b = CaseBuilder()
    build(b)
    return HospitalTables(spark, b.write(spark, str(tmp_path / name)))


def test_one_night_across_midnight(spark, tmp_path):
    t = _tables(spark, tmp_path, "night", lambda b: b.stay(
        1, discharged_at=D(2024, 3, 5, 0, 1), entered_at=D(2024, 3, 4, 23, 59)))
    assert [r.nights for r in stays_in_scope(t).collect()] == [1]


def test_missing_admission_drops_the_stay(spark, tmp_path):
    def build(b):
        b.stay(1)
        b.rows["stays"][0] = b.rows["stays"][0][:3] + (None,) + b.rows["stays"][0][4:]
    assert stays_in_scope(_tables(spark, tmp_path, "noadm", build)).count() == 0


def test_validation_window_ends_at_midnight_of_day_five(spark, tmp_path):
    def build(b):
        b.stay(1)
        b.letter(1, D(2024, 3, 9, 0, 0), [])
        b.stay(2)
        b.letter(2, D(2024, 3, 9, 0, 1), [])
    t = _tables(spark, tmp_path, "window", build)
    kept = {r.stay_no for r in cohort_by_period(t, "2024-01-01", "2024-12-31").collect()}
    assert kept == {1001}
    corrected = cohort_by_period(t, "2024-01-01", "2024-12-31", CORRECTED_RULES)
    assert {r.stay_no for r in corrected.collect()} == {1001, 1002}


def test_period_ends_at_midnight_of_its_last_day(spark, tmp_path):
    def build(b):
        b.stay(1, discharged_at=D(2024, 3, 4, 0, 0))
        b.letter(1, D(2024, 3, 4, 10), [])
        b.stay(2)
        b.letter(2, D(2024, 3, 4, 10), [])
    t = _tables(spark, tmp_path, "period", build)
    assert {r.stay_no for r in cohort_by_period(t, "2024-03-01", "2024-03-04").collect()} == {1001}
    corrected = cohort_by_period(t, "2024-03-01", "2024-03-04", CORRECTED_RULES)
    assert {r.stay_no for r in corrected.collect()} == {1001, 1002}


def test_death_on_discharge_day_drops_the_letter(spark, tmp_path):
    def build(b):
        b.stay(1, died_at=D(2024, 3, 4, 20, 0))
        b.letter(1, D(2024, 3, 4, 10), [])
        b.stay(2, died_at=D(2024, 3, 5, 1, 0))
        b.letter(2, D(2024, 3, 4, 10), [])
    t = _tables(spark, tmp_path, "death", build)
    assert {r.stay_no for r in cohort_by_period(t, "2024-01-01", "2024-12-31").collect()} == {1002}


def test_last_unit_entry_is_the_first_visit_of_the_last_unit(spark, tmp_path):
    def build(b):
        b.stay(1)
        b.rows["segments"] = [
            (101, "1", 0, "U1", D(2024, 3, 1, 8), D(2024, 3, 2, 8)),
            (101, "2", 0, "U2", D(2024, 3, 2, 8), D(2024, 3, 3, 8)),
            (101, "3", 1, "U1", D(2024, 3, 3, 8), D(2024, 3, 4, 14)),
        ]
    t = _tables(spark, tmp_path, "aba", build)
    rows = last_unit_entry(t.segments).collect()
    assert [(r.last_unit, r.last_unit_entered_at) for r in rows] == [("U1", D(2024, 3, 1, 8))]


def test_letters_naming_no_stay_match_full_stays_only(spark, tmp_path):
    def build(b):
        b.stay(1, stay_type=1)
        b.letter(1, D(2024, 3, 4, 10), [], linked=False)
        b.stay(2, stay_type=8)
        b.letter(2, D(2024, 3, 4, 10), [], linked=False)
    t = _tables(spark, tmp_path, "orphans", build)
    rows = cohort_by_period(t, "2024-01-01", "2024-12-31").collect()
    assert [(r.stay_no, r.matched_stay_no, r.discharge_centre) for r in rows] == [(0, 1001, "CAR")]
    corrected = cohort_by_period(t, "2024-01-01", "2024-12-31", CORRECTED_RULES).collect()
    assert [r.stay_no for r in corrected] == [1001]


def test_letter_matches_every_stay_of_its_patient_in_window(spark, tmp_path):
    """A letter naming no stay pairs with each full stay whose window holds
    its validation, and with no other."""
    def build(b):
        b.stay(1)
        b.letter(1, D(2024, 3, 4, 10), [], linked=False)
        # Two more stays of patient 1: one overlapping the window, one long before.
        b.rows["stays"] += [(201, 2001, 1, D(2024, 3, 2), 1, 0), (202, 2002, 1, D(2023, 1, 2), 1, 0)]
        b.rows["segments"] += [(201, "1", 1, "U1", D(2024, 3, 2, 8), D(2024, 3, 6, 9)),
                               (202, "1", 1, "U1", D(2023, 1, 2, 8), D(2023, 1, 9, 9))]
    t = _tables(spark, tmp_path, "many", build)
    rows = raw_cohort(t, stays_in_scope(t)).collect()
    assert sorted(r.matched_stay_no for r in rows) == [1001, 2001]


def test_letter_outside_the_outbox_is_kept(spark, tmp_path):
    def build(b):
        b.stay(1)
        b.letter(1, D(2024, 3, 4, 10), [])
    t = _tables(spark, tmp_path, "nooutbox", build)
    rows = cohort_by_period(t, "2024-01-01", "2024-12-31").collect()
    assert [(r.send_status, r.ehr_sent_on) for r in rows] == [("Pas dans boite envoi", None)]


def test_excluded_forms_never_reach_the_cohort(spark, tmp_path):
    def build(b):
        b.stay(1)
        b.letter(1, D(2024, 3, 4, 10), [])
        b.rows["forms"] = [(1, 1, "Data EXTRACTION - Cardiology", "00209", 1)]
    t = _tables(spark, tmp_path, "forms", build)
    assert cohort_by_period(t, "2024-01-01", "2024-12-31").count() == 0


def test_rejected_rows_carry_their_reasons(spark, tmp_path):
    from letterlag.plans.cohort import all_cohort_rows

    def build(b):
        b.stay(1)
        b.letter(1, D(2024, 3, 4, 10), [])
        b.rows["patients"][0] = (1, "", None)
    t = _tables(spark, tmp_path, "reject", build)
    rows = all_cohort_rows(t).select("valid", "reasons").collect()
    assert [(r.valid, r.reasons) for r in rows] == [(False, ["patient_no"])]
    assert cohort_by_period(t, "2024-01-01", "2024-12-31").where(F.lit(True)).count() == 0
