"""One function per report, each taking ``(spark, data_dir)``.

``data_dir`` holds the source tables as ``<name>.parquet``.  Parameters
that a report needs (periods, thresholds, filters) have defaults here that
match the sample extracts; the underlying operators take them as arguments.

Jobs that persist a table (cohort, quarantine, delay table, exports,
backfill windows, stream sinks) write under a fresh folder in the cluster's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.config import CORRECTED_RULES
from letterlag.functions.text import percent
from letterlag.operators import deliveries as D
from letterlag.operators import indicators as I
from letterlag.operators import letters as LT
from letterlag.operators import pairing as PR
from letterlag.operators import periods as PE
from letterlag.operators import reconcile as RC
from letterlag.operators import requests as RQ
from letterlag.operators import stays as ST
from letterlag.operators.sizing import with_position
from letterlag.plans import backfill, suite
from letterlag.plans.analysis import DEFAULT_END, DEFAULT_START, period_analysis
from letterlag.plans.cohort import (all_cohort_rows, cohort_by_stays as _cohort_by_stays, cohort_stay_numbers,
                                    letters_in_scope, raw_cohort, stays_in_scope)
from letterlag.session import materialize, resumable_run, run_folder
from letterlag.sources import records as R
from letterlag.sources.tables import (DELIVERY_COLUMNS, HospitalTables, load_deliveries,
                                      read_deliveries_raw, table_path)
from letterlag.streaming import deliveries as SD

# Report parameters for the sample extracts.
MARCH_2024 = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
AS_OF = dt.date(2024, 6, 30)
WINDOW_PERIOD = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
FOCUS_SPECIALTIES = ("CARDIOLOGY", "NEUROLOGY")
FAILED_STATUSES = ("Échec",)
SECURE_CHANNELS = ("MSSANTE", "APICRYPT")
LATEST_N = 1000
CAP_N = 5000
# Fetch windows per job of the backfill: about half a year between restart points.
WINDOWS_PER_JOB = 26


def _t(spark: SparkSession, data_dir: str) -> HospitalTables:
    return HospitalTables(spark, data_dir)


# --- cohort ------------------------------------------------------------------

def _write_conformed(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``cohort`` and rejects with reasons to
    ``quarantine``; return both read back."""
    written = materialize(rows, f"{folder}/conformed", "valid")
    valid = written.where(F.col("valid")).select(*PR.COHORT_COLUMNS)
    rejects = written.where(~F.col("valid")).select(*PR.COHORT_COLUMNS, "reasons")
    return valid, rejects


def cohort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible (stay, letter) cohort of stays discharged in the period;
    rejected rows are kept in a quarantine table beside it."""
    t = _t(spark, data_dir)
    stays = stays_in_scope(t, period=(DEFAULT_START, DEFAULT_END))
    rows = PR.conform_letters(raw_cohort(t, stays))
    valid, _ = _write_conformed(rows, run_folder(spark, "cohort_by_period"))
    return valid


def cohort_current_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort when no complete period is given: discharges of the current calendar year."""
    t = _t(spark, data_dir)
    rows = PR.conform_letters(raw_cohort(t, stays_in_scope(t, year_of=AS_OF)))
    valid, _ = _write_conformed(rows, run_folder(spark, "cohort_current_year"))
    return valid


def cohort_by_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort of linked letters of the uploaded stay numbers, dates ignored."""
    t = _t(spark, data_dir)
    requested = RQ.requested_stays(t.stay_requests)
    stays = stays_in_scope(t, stay_numbers=requested)
    rows = PR.conform_letters(raw_cohort(t, stays, with_matched=False))
    valid, _ = _write_conformed(rows, run_folder(spark, "cohort_by_stays"))
    return valid


def conform_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort row over all dates with its validity and reasons."""
    rows = all_cohort_rows(_t(spark, data_dir))
    written = materialize(rows, f"{run_folder(spark, 'conform_letters')}/conformed", "valid")
    return written.select(*PR.COHORT_COLUMNS, "valid", "reasons")


def eligible_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live, overnight stays with first and last segment, last-unit entry, nights and discharging centre."""
    return stays_in_scope(_t(spark, data_dir))


def stay_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live stay with its first segment (number '1') and last segment (flag 1), by flags, not by time."""
    t = _t(spark, data_dir)
    return ST.stay_bounds(t.stays, t.segments).select(
        "stay_id", "stay_no", "entered_at", "first_unit", "discharged_at", "last_unit")


def last_unit_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay and discharging unit, the earliest entry into that unit (a path A, B, A gives the first A)."""
    return ST.last_unit_entry(_t(spark, data_dir).segments)


def stay_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights per stay: midnights from the later of first entry and admission to discharge."""
    t = _t(spark, data_dir)
    rows = ST.with_nights(ST.stay_bounds(t.stays, t.segments))
    return rows.select("stay_id", "entered_at", "discharged_at", "nights",
                       F.coalesce(F.col("nights") >= 1, F.lit(False)).alias("overnight"))


def stay_discharge_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discharging unit's centre per stay; unknown units or centres drop the stay."""
    t = _t(spark, data_dir)
    rows = ST.attach_discharge_centre(ST.stay_bounds(t.stays, t.segments), t.units, t.centres)
    return rows.select("stay_id", "last_unit", "centre_id", "centre_code",
                       F.col("centre_long").alias("long_label"),
                       F.col("centre_short").alias("short_label"))


def first_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest time each letter reached the validated status."""
    return LT.first_validation(_t(spark, data_dir).letter_history)


def eligible_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live, validated letters with patient, allowed form, authoring centre and folder links."""
    return letters_in_scope(_t(spark, data_dir)).select(*LT.ELIGIBLE_LETTER_COLUMNS)


def link_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows of letters that name their stay, all dates, before the required-field check."""
    t = _t(spark, data_dir)
    return PR.link_letters(letters_in_scope(t), stays_in_scope(t), t.outbox)


def match_orphan_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows of letters naming no stay, paired with each full stay of their patient that fits."""
    t = _t(spark, data_dir)
    return PR.match_orphan_letters(letters_in_scope(t), stays_in_scope(t), t.outbox)


def _linked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return PR.link_pairs(letters_in_scope(t), stays_in_scope(t))


def within_validation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-stay pairs validated between the day before last-unit entry and five days after discharge."""
    return (_linked_pairs(spark, data_dir).where(PR.within_validation_window())
            .select("letter_id", "stay_id", "validated_at", "last_unit_entered_at",
                    "discharged_at").distinct())


def with_service_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-stay pairs whose discharging centre is the author's, a folder centre or a listed exception."""
    return (_linked_pairs(spark, data_dir).where(PR.with_service_affinity())
            .select("letter_id", "stay_id", "centre_long", "author_centre", "folder_label",
                    "folder_centre").distinct())


def filter_document_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-stay pairs whose form is a mailed discharge letter, or a mailed
    transfer letter from a listed unit."""
    return (_linked_pairs(spark, data_dir).where(PR.filter_document_type())
            .select("letter_id", "stay_id", "type_code", "last_unit").distinct())


def filter_alive_at_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-stay pairs whose patient has no death date or died on a later day than discharge."""
    return (_linked_pairs(spark, data_dir).where(PR.filter_alive_at_discharge())
            .select("letter_id", "stay_id", "died_at", "discharged_at").distinct())


def exclude_form_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form selections other than day-hospital and extraction forms (and not unlabelled)."""
    return LT.exclude_form_labels(_t(spark, data_dir).forms)


def classify_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible letter's specialty: ordered form-label rules, else its folder centre."""
    return (letters_in_scope(_t(spark, data_dir))
            .select("letter_id", "form_label", "folder_label", "folder_centre",
                    LT.classify_specialty().alias("specialty")).distinct())


def outbox_send_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every letter with its outbox recipients, send day and decoded send status."""
    t = _t(spark, data_dir)
    return LT.outbox_send_status(t.letters, t.outbox).select(
        "letter_id", "entry_id", "ehr_sent_on", "send_status")


def attach_folder_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every letter with one row per folder specialty link and that link's centre."""
    t = _t(spark, data_dir)
    return LT.attach_folder_centres(t.letters, t.folders, t.centres).select(
        "letter_id", "folder_id", "folder_label", "specialty_code", "folder_centre")


# --- periods -----------------------------------------------------------------

def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays discharged in March 2024, the end at midnight of its last day."""
    return PE.filter_period(stays_in_scope(_t(spark, data_dir)), *MARCH_2024).select(
        "stay_id", "stay_no", "discharged_at")


def filter_period_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays discharged in each named preset period ending 2024-06-30.

    The stays of the longest period are found once and written; every preset is read from them.
    """
    start = min(PE.preset_period(p, AS_OF)[0] for p in PE.PRESETS)
    stays = materialize(stays_in_scope(_t(spark, data_dir), period=(start, AS_OF)).select("stay_id", "discharged_at"),
                        run_folder(spark, "filter_period_preset"))
    parts = [PE.filter_period_preset(stays, p, AS_OF).select(F.lit(p).alias("preset"), "stay_id",
                                                              "discharged_at")
             for p in PE.PRESETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_current_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays discharged in the calendar year of 2024-06-30."""
    return PE.filter_current_year(stays_in_scope(_t(spark, data_dir)), AS_OF).select(
        "stay_id", "stay_no", "discharged_at")


def tag_period_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays of 2023-2024 labelled with the fetch window of their discharge day."""
    stays = stays_in_scope(_t(spark, data_dir)).withColumn(
        "discharged_on", F.to_date("discharged_at"))
    return PE.tag_period_windows(stays, *WINDOW_PERIOD).select(
        "stay_id", "discharged_on", "window_no", "window_start", "window_end")


# --- deliveries --------------------------------------------------------------

def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log conformed to the declared 30-field record and written
    as a typed table; rows with unreadable values are also listed as rejects."""
    raw = read_deliveries_raw(spark, table_path(data_dir, "deliveries"))
    return load_deliveries(raw, run_folder(spark, "ingest_deliveries")).drop("valid", "reasons")


def filter_letter_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway rows whose document type is exactly the discharge letter."""
    return D.filter_letter_deliveries(_t(spark, data_dir).deliveries).select(*DELIVERY_COLUMNS)


def filter_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter deliveries with a failed status on a secure-mail channel."""
    letters = D.filter_letter_deliveries(_t(spark, data_dir).deliveries)
    return D.filter_deliveries(letters, FAILED_STATUSES, SECURE_CHANNELS).select(*DELIVERY_COLUMNS)


def deliveries_for_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter deliveries of every uploaded stay number, comma-separated lists included, any date."""
    t = _t(spark, data_dir)
    return D.deliveries_for_stays(t.deliveries, RQ.listed_stays(t.stay_requests))


def deliveries_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter deliveries of the stays in the period's cohort, any send date."""
    return period_analysis(_t(spark, data_dir)).deliveries


def filter_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter deliveries of the period's cardiology and neurology cohort stays only."""
    return period_analysis(_t(spark, data_dir), specialties=FOCUS_SPECIALTIES).deliveries


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One letter delivery per gateway document (or per stay and send day without a document id)."""
    return D.dedupe_deliveries(D.filter_letter_deliveries(_t(spark, data_dir).deliveries))


def latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 1000 letter deliveries, undated ones first, with their position."""
    letters = D.filter_letter_deliveries(_t(spark, data_dir).deliveries)
    return D.latest_deliveries(letters, LATEST_N).select(
        "pos", "document_id", "stay_no", "recipient_id", "sent_on")


def numeric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with integer patient and stay keys; rows whose keys are not integers go."""
    keyed = D.with_numeric_keys(_t(spark, data_dir).deliveries)
    return keyed.select("document_id", "patient_no", "patient_key", "stay_key")


def filter_patient_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's letter deliveries addressed to the patient."""
    rows = D.filter_patient_recipient(period_analysis(_t(spark, data_dir)).deliveries)
    return rows.select("document_id", "stay_no", "patient_no", "recipient_id", "channel", "sent_on")


def distinct_stay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct positive stay numbers of the gateway log, with their position."""
    ids = D.distinct_stay_ids(_t(spark, data_dir).deliveries)
    return with_position(ids, "stay_no").select("pos", "stay_no")


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct stays and success share of the period's letter deliveries."""
    return I.delivery_kpis(period_analysis(_t(spark, data_dir)).deliveries)


def stay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gateway stays as a percentage of distinct cohort stays."""
    pa = period_analysis(_t(spark, data_dir))
    return I.stay_coverage(pa.deliveries, pa.cohort)


def deliveries_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's letter deliveries per channel, with shares."""
    return I.deliveries_by_channel(period_analysis(_t(spark, data_dir)).deliveries)


def deliveries_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's letter deliveries per send status, with shares."""
    return I.deliveries_by_status(period_analysis(_t(spark, data_dir)).deliveries)


def deliveries_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's letter deliveries per recipient role."""
    return I.deliveries_by_role(period_analysis(_t(spark, data_dir)).deliveries)


def channel_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per (specialty, channel), once per matching cohort row."""
    pa = period_analysis(_t(spark, data_dir))
    return I.channel_by_specialty(pa.deliveries, pa.cohort)


def corrected_channel_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per (specialty, channel), once per distinct specialty of the stay."""
    pa = period_analysis(_t(spark, data_dir))
    return I.channel_by_specialty(pa.deliveries, pa.cohort, distinct=True)


def approx_stays_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stays per channel over the whole gateway log."""
    return I.approx_stays_per_channel(_t(spark, data_dir).deliveries)


def chunked_delivery_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter deliveries of the period's cohort fetched window by window, then
    one row per document; called again after a stop, it goes on where it was,
    unless the tables have other files by then."""
    t = _t(spark, data_dir)
    with resumable_run(spark, "chunked_delivery_backfill", data_dir, WINDOW_PERIOD, t.files()) as folder:
        return backfill.run_backfill(t, *WINDOW_PERIOD, folder, windows_per_job=WINDOWS_PER_JOB)


# --- cohort figures ----------------------------------------------------------

def letter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stays, distinct patients and mean validation delay of the period's cohort."""
    return I.letter_kpis(period_analysis(_t(spark, data_dir)).cohort)


def letters_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's cohort rows per specialty, with shares."""
    return I.letters_by_specialty(period_analysis(_t(spark, data_dir)).cohort)


def letters_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's cohort rows per discharge month name, years pooled."""
    return I.letters_by_month(period_analysis(_t(spark, data_dir)).cohort)


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``CAP_N`` cohort rows in a stated order, with positions."""
    cohort = period_analysis(_t(spark, data_dir)).cohort
    rest = [c for c in PR.COHORT_COLUMNS if c not in ("discharged_at", "letter_id")]
    order = [F.col(c).asc_nulls_last() for c in ("discharged_at", "letter_id", *rest)]
    top = cohort.orderBy(*order).limit(CAP_N)
    # At most CAP_N rows reach this window.
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order))).select(
        "pos", "letter_id", "stay_id", "discharged_at")


# --- reconciliation and delays -----------------------------------------------

def closest_outbox_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort letter, the outbox send nearest to discharge."""
    return RC.closest_outbox_send(period_analysis(_t(spark, data_dir)).cohort)


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort letters with each delivery to the same patient and stay."""
    pa = period_analysis(_t(spark, data_dir))
    return RC.match_sources(RC.closest_outbox_send(pa.cohort), pa.deliveries)


def _picked(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = period_analysis(_t(spark, data_dir))
    return RC.pick_send_source(RC.match_sources(RC.closest_outbox_send(pa.cohort), pa.deliveries))


def pick_send_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched candidate, the gateway or outbox send day chosen by closeness to discharge."""
    return _picked(spark, data_dir).select("letter_id", "stay_no", "gateway_sent_on",
                                           "ehr_sent_on", "source", "chosen_on")


def best_send_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay number, the candidate whose chosen send day is closest to discharge."""
    return RC.best_send_per_stay(_picked(spark, data_dir))


def _delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_analysis(_t(spark, data_dir)).delays


def letter_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay table, written and read back."""
    return materialize(_delays(spark, data_dir), run_folder(spark, "letter_delays"))


def corrected_letter_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay table under corrected semantics."""
    return period_analysis(_t(spark, data_dir), rules=CORRECTED_RULES).delays


def delay_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge-to-send delay of all and of same-day letters, and weekday validation-to-send delay."""
    return I.delay_indicators(_delays(spark, data_dir))


def filter_min_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rows whose validation-to-send delay is at least minus three days."""
    return I.filter_min_delay(_delays(spark, data_dir)).select("letter_id", "validation_to_send")


def exclude_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rows validated Monday to Friday, with the weekday number."""
    return I.exclude_weekend(_delays(spark, data_dir)).select(
        "letter_id", "validated_on", F.weekday("validated_on").alias("weekday_no"))


def late_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters sent more than 30 days after discharge."""
    return I.late_letters(_delays(spark, data_dir)).select(
        "letter_id", "stay_no", "specialty", "send_delay", "source")


def weekend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rows validated at weekends and on weekdays."""
    return I.weekend_counts(_delays(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday validations per day of the week, Monday first, with French day names."""
    return I.weekday_profile(_delays(spark, data_dir))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rows per winning source, with shares."""
    return I.source_share(_delays(spark, data_dir))


def same_day_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delay rows validated on the day of discharge."""
    return I.same_day_rate(_delays(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the five delay measures."""
    pa = period_analysis(_t(spark, data_dir))
    return suite.delay_histogram(pa.cohort, materialize(pa.delays, run_folder(spark, "delay_histogram")))


def approx_send_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of send delay per service."""
    return I.approx_send_delay_quantiles(_delays(spark, data_dir))


# --- scorecards ----------------------------------------------------------------

def service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: same-day share, send delays overall and for same-day letters, and rank."""
    return I.service_scorecard(_delays(spark, data_dir))


def scorecard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean same-day share and services at or above target."""
    return I.scorecard_summary(I.service_scorecard(_delays(spark, data_dir)))


def service_delay_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard's two mean send delays as (metric, service) cells."""
    return I.service_delay_matrix(I.service_scorecard(_delays(spark, data_dir)))


def best_worst_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first- and last-ranked services by same-day share."""
    return I.best_worst_service(I.service_scorecard(_delays(spark, data_dir)))


def weak_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services whose same-day share is below 25%, in rank order."""
    return I.weak_services(I.service_scorecard(_delays(spark, data_dir)))


def performance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every service banded good, middling or poor by same-day share."""
    return I.performance_band(I.service_scorecard(_delays(spark, data_dir)))


def scorecard_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day share and send delay per service and fetch window."""
    delays = PE.tag_period_windows(_delays(spark, data_dir), *WINDOW_PERIOD)
    return I.scorecard_aggregates(delays, ["window_no", "specialty"], with_j0_delays=False)


def scorecard_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day share and send delay per service and discharge month."""
    delays = _delays(spark, data_dir).withColumn("month", F.trunc("discharged_on", "month"))
    return I.scorecard_aggregates(delays, ["month", "specialty"], with_j0_delays=False)


# --- requested stays -----------------------------------------------------------

def clean_stay_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded value under the digits, positive-integer and lenient cleaning modes."""
    requests = _t(spark, data_dir).stay_requests
    return RQ.clean_stay_ids(requests.where(F.col("source_kind") != RQ.PARAM_KIND))


def explode_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid stay numbers of each comma-separated list."""
    return RQ.explode_id_list(_t(spark, data_dir).stay_requests)


def _presence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    requested = RQ.requested_stays(t.stay_requests)
    ehr = _cohort_by_stays(t, requested)
    gateway = D.deliveries_for_stays(t.deliveries, requested)
    return RQ.stay_presence(requested, ehr, gateway)


def reconcile_stay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of each requested stay in both systems; the stays missing
    from both are exported as a sorted CSV."""
    presence = materialize(_presence(spark, data_dir), run_folder(spark, "reconcile_stay_ids"))
    R.write_missing_ids_csv(presence.where(F.col("missing_both")),
                            run_folder(spark, "missing_ids_csv"))
    return presence


def missing_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded stay numbers absent from each system."""
    return RQ.missing_stays(_presence(spark, data_dir))


def missing_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded stay numbers absent from both systems, with their count."""
    return RQ.missing_everywhere(_presence(spark, data_dir))


# --- exchange and exports ------------------------------------------------------

def records_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort records written as JSON and read back under the record schema."""
    folder = run_folder(spark, "records_json")
    R.write_records_json(period_analysis(_t(spark, data_dir)).cohort, folder)
    return R.read_records_json(spark, folder)


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter deliveries of the period exported as clean CSV with all their fields; the main ones read back as text."""
    t = _t(spark, data_dir)
    letters = D.deliveries_for_stays(t.deliveries, cohort_stay_numbers(period_analysis(t).cohort),
                                     columns=t.deliveries.columns)
    folder = run_folder(spark, "clean_csv")
    R.write_clean_csv(letters, folder)
    return R.read_clean_csv(spark, folder, letters.columns).select(*DELIVERY_COLUMNS)


def write_cohort_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's letter cohort exported as clean CSV with all its fields, read back as text."""
    folder = run_folder(spark, "cohort_csv")
    R.write_clean_csv(R.cohort_export(period_analysis(_t(spark, data_dir)).cohort), folder)
    return R.read_clean_csv(spark, folder, PR.COHORT_COLUMNS).na.fill("")


def write_analysis_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay table exported with validation weekday, read back as text."""
    folder = run_folder(spark, "analysis_csv")
    R.write_analysis_csv(_delays(spark, data_dir), folder)
    return spark.read.option("header", "true").option("lineSep", "\n").csv(folder)


def write_missing_ids_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested stays found in neither system, exported sorted, read back with their line's position."""
    folder = run_folder(spark, "missing_ids_csv")
    R.write_missing_ids_csv(_presence(spark, data_dir).where(F.col("missing_both")), folder)
    return with_position(R.read_missing_ids_csv(spark, folder), R.MISSING_IDS_HEADER).select(
        "pos", R.MISSING_IDS_HEADER)


# --- streams -------------------------------------------------------------------

def stream_dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway log read as a stream, one row per document; called again
    after a stop, it goes on from the stream's checkpoint."""
    with resumable_run(spark, "stream_dedupe_deliveries", data_dir) as folder:
        return SD.run_dedupe_stream(spark, data_dir, folder)


def stream_daily_send_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running letter-delivery counts per send day and status from the log
    read as a stream; called again after a stop, it goes on from the checkpoint."""
    with resumable_run(spark, "stream_daily_send_status", data_dir) as folder:
        return SD.run_daily_status_stream(spark, data_dir, folder)


# --- additional reports ----------------------------------------------------------

def stays_without_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays discharged in the period that have no cohort row: the
    stays the delay indicators cannot see (letter missing, late, mis-filed
    or of another service)."""
    t = _t(spark, data_dir)
    stays = stays_in_scope(t, period=(DEFAULT_START, DEFAULT_END))
    covered = period_analysis(t).cohort.select("stay_id").distinct()
    return stays.join(covered, "stay_id", "left_anti").select(
        "stay_id", "stay_no", "discharged_at", "last_unit",
        F.col("centre_long").alias("service"))


def same_day_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend over all services: letters, same-day validations and
    their share, mean and exact median send delay."""
    delays = _delays(spark, data_dir).withColumn("month", F.trunc("discharged_on", "month"))
    j0 = F.col("validation_delay") == 0
    agg = delays.groupBy("month").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(j0).alias("j0"),
        F.avg("send_delay").alias("_mean"), F.median("send_delay").alias("_median"))
    return agg.select("month", "total", "j0", percent("j0", "total").alias("j0_pct"),
                      F.bround("_mean", 1).alias("mean_send"),
                      F.bround("_median", 1).alias("median_send"))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All period indicators in one run from shared tables written once;
    one row per written table with its row count."""
    return suite.run_report_suite(spark, data_dir, run_folder(spark, "report_suite"))


def unit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discharging unit and its service: letters, same-day validations
    and their share, mean and exact median send delay; places delays below
    the service level.  A letter whose stay has two flagged last units counts
    in both."""
    pa = period_analysis(_t(spark, data_dir))
    units = pa.cohort.select("letter_id", "stay_no", "last_unit",
                             F.col("discharge_centre").alias("service")).distinct()
    rows = pa.delays.join(units, ["letter_id", "stay_no"])
    j0 = F.col("validation_delay") == 0
    agg = rows.groupBy("last_unit", "service").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(j0).alias("j0"),
        F.avg("send_delay").alias("_mean"), F.median("send_delay").alias("_median"))
    return agg.select("last_unit", "service", "total", "j0",
                      percent("j0", "total").alias("j0_pct"),
                      F.bround("_mean", 1).alias("mean_send"),
                      F.bround("_median", 1).alias("median_send"))


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per authoring centre: letters, same-day validations and their share,
    mean and exact median send delay and mean validation-to-send delay, to
    tell writing delays from sending delays.  Letters without a known
    authoring centre are left out."""
    pa = period_analysis(_t(spark, data_dir))
    authors = pa.cohort.select("letter_id", "author_centre").where(
        F.col("author_centre").isNotNull()).distinct()
    rows = pa.delays.join(authors, "letter_id")
    j0 = F.col("validation_delay") == 0
    agg = rows.groupBy("author_centre").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(j0).alias("j0"),
        F.avg("send_delay").alias("_mean"), F.median("send_delay").alias("_median"),
        F.avg("validation_to_send").alias("_vts"))
    return agg.select("author_centre", "total", "j0", percent("j0", "total").alias("j0_pct"),
                      F.bround("_mean", 1).alias("mean_send"),
                      F.bround("_median", 1).alias("median_send"),
                      F.bround("_vts", 1).alias("mean_validation_to_send"))


def recipient_role_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient role, the gateway's own discharge-to-send delay (send
    day minus the discharge day it records) over the period's letter
    deliveries: count, mean and exact median (one decimal), minimum and
    maximum.  Rows missing either day are left out."""
    d = period_analysis(_t(spark, data_dir)).deliveries
    delay = F.datediff("sent_on", "discharged_on")
    rows = d.where(F.col("recipient_role").isNotNull()).select("recipient_role", delay.alias("delay")) \
        .where(F.col("delay").isNotNull())
    agg = rows.groupBy("recipient_role").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay").alias("_mean"),
        F.median("delay").alias("_median"), F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"))
    return agg.select("recipient_role", "n", F.bround("_mean", 1).alias("mean_delay"),
                      F.bround("_median", 1).alias("median_delay"), "min_delay", "max_delay")


def delivery_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's letter deliveries per send month (first day; null when
    the send day is missing), channel and status, to follow the shift of
    sends between channels."""
    d = period_analysis(_t(spark, data_dir)).deliveries
    return (d.groupBy(F.trunc("sent_on", "month").alias("month"), "channel", "status")
            .agg(F.count(F.lit(1)).alias("n")))
