"""Reports for following up single letters and uploaded stay lists.

Each takes ``(spark, data_dir)`` like the reports of ``plans.jobs``; the
constant beside it states the same result in plain SQL, for DuckDB.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlag.functions.identifiers import positive_id
from letterlag.operators import audit
from letterlag.operators import indicators as I
from letterlag.operators.letters import first_validation
from letterlag.operators.pairing import valid_rows
from letterlag.operators.requests import FILE_KINDS, requested_stays, stay_presence
from letterlag.plans.analysis import DEFAULT_END, DEFAULT_START, PeriodAnalysis, stay_list_analysis
from letterlag.plans.cohort import cohort_by_period, letters_in_scope, raw_cohort, stays_in_scope
from letterlag.plans.cohort_sql import LEGACY_COHORT_CTE, PERIOD_COHORT_CTE
from letterlag.plans.delays_sql import DELAY_COLUMNS_SQL, delays_steps
from letterlag.plans.reports_sql import PRESENCE_CTE
from letterlag.plans.suite import HISTOGRAM_BINS
from letterlag.session import materialize, run_folder
from letterlag.sources.tables import HospitalTables


def _requested_analysis(t: HospitalTables, folder: str) -> tuple[DataFrame, PeriodAnalysis]:
    requested = materialize(requested_stays(t.stay_requests), f"{folder}/requested")
    return requested, stay_list_analysis(t, requested, folder)


def letter_delays_for_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay table of the uploaded stay numbers, whatever their dates; its
    indicators and service scorecard are written beside it."""
    folder = run_folder(spark, "letter_delays_for_stays")
    _, analysis = _requested_analysis(HospitalTables(spark, data_dir), folder)
    I.delay_indicators(analysis.delays).write.parquet(f"{folder}/indicators")
    I.service_scorecard(analysis.delays).write.parquet(f"{folder}/scorecard")
    return analysis.delays


_REQUESTED_DELAYS_CTE = PRESENCE_CTE + delays_steps("stay_no IN (SELECT stay_no FROM requested)")

LETTER_DELAYS_FOR_STAYS_SQL = f"WITH {_REQUESTED_DELAYS_CTE}\nSELECT {DELAY_COLUMNS_SQL} FROM letter_delays"


def stay_list_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded list: how many of its stays each system knows, and how fast their letters were validated and sent."""
    t = HospitalTables(spark, data_dir)
    requested, analysis = _requested_analysis(t, run_folder(spark, "stay_list_reports"))
    lines = t.stay_requests.where(F.col("source_kind").isin(*FILE_KINDS)).select(
        "list_id", positive_id("raw_value").alias("stay_no"))
    numbers = lines.where(F.col("stay_no").isNotNull()).distinct()
    presence = (numbers.join(stay_presence(requested, analysis.cohort, analysis.deliveries), "stay_no")
                .groupBy("list_id").agg(F.count("*").alias("requested"),
                                        *[F.count_if(c).alias(c) for c in ("in_ehr", "in_gateway", "missing_both")]))
    same_day = F.col("validation_delay") == 0
    delays = (numbers.join(analysis.delays.select("stay_no", "validation_delay", "send_delay"), "stay_no")
              .groupBy("list_id").agg(F.count("*").alias("letters"), F.count_if(same_day).alias("j0"),
                                      F.avg("send_delay").alias("mean_send"), F.median("send_delay").alias("median_send")))
    rows = lines.select("list_id").distinct().join(presence, "list_id", "left").join(delays, "list_id", "left")
    return rows.select(
        "list_id", *[F.coalesce(c, F.lit(0)).alias(c)
                     for c in ("requested", "in_ehr", "in_gateway", "missing_both", "letters", "j0")],
        F.try_divide(F.lit(100.0) * F.col("j0"), F.col("letters")).alias("j0_pct"), "mean_send", "median_send")


STAY_LIST_REPORTS_SQL = f"""WITH {_REQUESTED_DELAYS_CTE},
lists AS (SELECT DISTINCT list_id FROM stay_requests WHERE source_kind IN ('txt', 'csv', 'xlsx')),
numbers AS (
  SELECT DISTINCT q.list_id, r.stay_no FROM stay_requests q
  JOIN requested r ON try_cast(trim(q.raw_value, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) = r.stay_no
  WHERE q.source_kind IN ('txt', 'csv', 'xlsx')
    AND regexp_full_match(trim(q.raw_value, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+')
)
SELECT l.list_id,
  (SELECT count(*) FROM numbers n WHERE n.list_id = l.list_id) AS requested,
  (SELECT count(*) FROM numbers n JOIN presence p USING (stay_no) WHERE n.list_id = l.list_id AND in_ehr) AS in_ehr,
  (SELECT count(*) FROM numbers n JOIN presence p USING (stay_no) WHERE n.list_id = l.list_id AND in_gateway) AS in_gateway,
  (SELECT count(*) FROM numbers n JOIN presence p USING (stay_no)
   WHERE n.list_id = l.list_id AND NOT in_ehr AND NOT in_gateway) AS missing_both,
  count(d.letter_id) AS letters,
  count(*) FILTER (WHERE d.validation_delay = 0) AS j0,
  CASE WHEN count(d.letter_id) > 0
       THEN 100.0::DOUBLE * count(*) FILTER (WHERE d.validation_delay = 0) / count(d.letter_id) END AS j0_pct,
  avg(d.send_delay) AS mean_send, median(d.send_delay) AS median_send
FROM lists l LEFT JOIN (SELECT n.list_id, x.* FROM numbers n JOIN letter_delays x USING (stay_no)) d ON d.list_id = l.list_id
GROUP BY l.list_id"""


# The filters of the profile, as a user would choose them.
PROFILE_SPECIALTIES = ("CARDIOLOGY", "NEUROLOGY")
PROFILE_STATUSES = ("Réussite", "Échec")
PROFILE_CHANNELS = ("MAIL", "PAPIER")


def profile_figures(cohort: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The headline figures and counts of letters and deliveries, one per row, to show on one page."""
    def single(rows: DataFrame, names: dict[str, str]) -> DataFrame:
        return rows.select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("figure"), F.lit("").alias("label"), F.lit("").alias("channel"), F.col(c).cast("double").alias("value"))
            for c, name in names.items()])))

    def counts(name: str, rows: DataFrame, label: str, channel: str | None = None) -> DataFrame:
        return rows.select(F.lit(name).alias("figure"), F.col(label).alias("label"),
                           (F.col(channel) if channel else F.lit("")).alias("channel"), F.col("n").cast("double").alias("value"))

    parts = [
        single(I.letter_kpis(cohort), {c: c for c in ("stays", "patients", "mean_validation_delay")}),
        single(I.delivery_kpis(deliveries), {"rows": "deliveries", "stays": "delivered_stays", "success_pct": "success_pct"}),
        single(I.stay_coverage(deliveries, cohort), {"coverage_pct": "coverage_pct"}),
        counts("letters_by_specialty", I.letters_by_specialty(cohort), "specialty"),
        counts("letters_by_month", I.letters_by_month(cohort), "month"),
        counts("deliveries_by_channel", I.deliveries_by_channel(deliveries), "channel"),
        counts("deliveries_by_status", I.deliveries_by_status(deliveries), "status"),
        counts("deliveries_by_role", I.deliveries_by_role(deliveries), "recipient_role"),
        counts("channel_by_specialty", I.channel_by_specialty(deliveries, cohort), "specialty", "channel"),
    ]
    return reduce(DataFrame.unionByName, parts)


def stay_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter and delivery figures of the uploaded stay numbers, under a choice of specialties, statuses and channels.

    The delay table and the histograms of validation delay and nights are written beside it.
    """
    t, folder = HospitalTables(spark, data_dir), run_folder(spark, "stay_list_profile")
    requested = materialize(requested_stays(t.stay_requests), f"{folder}/requested")
    analysis = stay_list_analysis(t, requested, folder, specialties=PROFILE_SPECIALTIES, statuses=PROFILE_STATUSES,
                                  channels=PROFILE_CHANNELS)
    values = analysis.cohort.select("validation_delay", "nights").unpivot(
        [], ["validation_delay", "nights"], "measure", "value")
    I.histogram(values, HISTOGRAM_BINS).write.parquet(f"{folder}/histograms")
    return profile_figures(analysis.cohort, analysis.deliveries)


STAY_LIST_PROFILE_SQL = f"""WITH {_REQUESTED_DELAYS_CTE},
chosen AS (SELECT * FROM period_cohort WHERE stay_no <> 0 AND specialty IN ('CARDIOLOGY', 'NEUROLOGY')),
sends AS (
  SELECT * FROM deliveries
  WHERE document_type = 'Lettre de liaison' AND stay_no IN (SELECT stay_no FROM requested)
    AND status IN ('Réussite', 'Échec') AND channel IN ('MAIL', 'PAPIER')
)
SELECT 'stays' AS figure, '' AS label, '' AS channel, count(DISTINCT stay_no)::DOUBLE AS value FROM chosen
UNION ALL SELECT 'patients', '', '', count(DISTINCT patient_no) FROM chosen
UNION ALL SELECT 'mean_validation_delay', '', '', avg(validation_delay) FROM chosen
UNION ALL SELECT 'deliveries', '', '', count(*) FROM sends
UNION ALL SELECT 'delivered_stays', '', '', count(DISTINCT stay_no) FROM sends
UNION ALL SELECT 'success_pct', '', '', round_even(100.0::DOUBLE * count(*) FILTER (WHERE status = 'Réussite') / nullif(count(*), 0), 1) FROM sends
UNION ALL SELECT 'coverage_pct', '', '', round_even(100.0::DOUBLE * (SELECT count(DISTINCT stay_no) FROM sends)
                                                  / nullif(count(DISTINCT stay_no), 0), 1) FROM chosen
UNION ALL SELECT 'letters_by_specialty', specialty, '', count(*) FROM chosen GROUP BY specialty
UNION ALL SELECT 'letters_by_month', month, '', count(*) FROM chosen GROUP BY month
UNION ALL SELECT 'deliveries_by_channel', channel, '', count(*) FROM sends GROUP BY channel
UNION ALL SELECT 'deliveries_by_status', status, '', count(*) FROM sends GROUP BY status
UNION ALL SELECT 'deliveries_by_role', recipient_role, '', count(*) FROM sends WHERE recipient_role IS NOT NULL GROUP BY recipient_role
UNION ALL SELECT 'channel_by_specialty', c.specialty, d.channel, count(*)
          FROM chosen c JOIN sends d ON d.stay_no = c.stay_no GROUP BY c.specialty, d.channel"""


def undelivered_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's validated letters that nobody was sent successfully, so that staff can send them."""
    t = HospitalTables(spark, data_dir)
    cohort = materialize(
        cohort_by_period(t, DEFAULT_START, DEFAULT_END).select(
            "letter_id", "matched_stay_no", "validated_at", "ehr_sent_on", "send_status"),
        f"{run_folder(spark, 'undelivered_letters')}/cohort")
    return audit.letters_without_send(cohort, t.letters, t.deliveries)


UNDELIVERED_LETTERS_SQL = f"""WITH {PERIOD_COHORT_CTE},
sends AS (
  SELECT letter_id, validated_at, send_status = 'Diffuse' AS sent, send_status = 'Echec' AS failed, ehr_sent_on AS day
  FROM period_cohort
  UNION ALL
  SELECT c.letter_id, c.validated_at, d.status = 'Réussite', d.status = 'Échec', d.sent_on
  FROM period_cohort c JOIN deliveries d ON d.stay_no = c.matched_stay_no
  WHERE d.document_type = 'Lettre de liaison'
)
SELECT s.letter_id, l.centre_code, CAST(min(s.validated_at) AS DATE) AS validated_on,
       bool_or(coalesce(s.failed, FALSE)) AS failed, max(s.day) AS last_send_on
FROM sends s JOIN letters l ON l.letter_id = s.letter_id
GROUP BY s.letter_id, l.centre_code HAVING NOT bool_or(coalesce(s.sent, FALSE))"""


def misaddressed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter deliveries under another patient's number than their stay's: possible disclosures."""
    t = HospitalTables(spark, data_dir)
    return audit.misaddressed_deliveries(t.deliveries, t.stays, t.patients)


MISADDRESSED_DELIVERIES_SQL = """WITH
letter_rows AS (
  SELECT *, CASE WHEN regexp_full_match(trim(patient_no), '[+-]?[0-9]+([.]0*)?')
                 THEN try_cast(split_part(trim(patient_no), '.', 1) AS BIGINT) END AS patient_key
  FROM deliveries WHERE document_type = 'Lettre de liaison'
),
owners AS (
  SELECT s.stay_no, CASE WHEN regexp_full_match(trim(p.patient_no), '[+-]?[0-9]+([.]0*)?')
                         THEN try_cast(split_part(trim(p.patient_no), '.', 1) AS BIGINT) END AS owner_key
  FROM stays s JOIN patients p USING (patient_id)
)
SELECT document_id, recipient_id, recipient_role, channel, sent_on, status, stay_no, patient_key,
       (SELECT min(owner_key) FROM owners o WHERE o.stay_no = r.stay_no) AS expected_key
FROM letter_rows r
WHERE patient_key IS NOT NULL
  AND EXISTS (SELECT 1 FROM owners o WHERE o.stay_no = r.stay_no AND owner_key IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM owners o WHERE o.stay_no = r.stay_no AND o.owner_key = r.patient_key)"""


def letter_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every letter, whether the cohort of all dates includes it, or which rule leaves it out."""
    t = HospitalTables(spark, data_dir)
    folder = run_folder(spark, "letter_exclusions")
    stays = materialize(stays_in_scope(t), f"{folder}/stays")
    eligible = materialize(letters_in_scope(t), f"{folder}/letters")
    included = valid_rows(raw_cohort(t, stays, letters=eligible))
    return audit.letter_exclusions(t.letters, first_validation(t.letter_history), eligible, stays, included)


LETTER_EXCLUSIONS_SQL = f"""WITH {LEGACY_COHORT_CTE},
progress AS (
  SELECT letter_id, max(CASE
    WHEN NOT coalesce(is_mail = 1 AND (type_code = '00209' OR (type_code = '00082' AND last_unit IN ('601R', '602R'))), FALSE)
      THEN 0
    WHEN NOT coalesce(validated_at >= CAST(CAST(last_unit_entered_at AS DATE) - 1 AS TIMESTAMP)
                      AND validated_at <= CAST(CAST(discharged_at AS DATE) + 5 AS TIMESTAMP), FALSE) THEN 1
    WHEN NOT (coalesce(lower(rtrim(centre_long)) = lower(rtrim(author_centre)), FALSE)
              OR coalesce(lower(rtrim(centre_long)) = lower(rtrim(folder_centre)), FALSE)
              OR coalesce(lower(rtrim(centre_long)) = 'neurosurgery' AND lower(rtrim(folder_label)) = 'spine clinic', FALSE)
              OR coalesce(lower(rtrim(centre_long)) = 'anaesthesia' AND lower(rtrim(folder_label)) = 'obstetrics', FALSE))
      THEN 2
    WHEN NOT (died_at IS NULL OR coalesce(CAST(died_at AS DATE) > CAST(discharged_at AS DATE), FALSE)) THEN 3
    ELSE 4 END) AS step
  FROM pairs GROUP BY letter_id
)
SELECT l.letter_id, l.centre_code, CASE
  WHEN l.deleted IS NULL OR l.deleted <> 0 THEN 'deleted'
  WHEN l.letter_id NOT IN (SELECT letter_id FROM first_validations WHERE letter_id IS NOT NULL) THEN 'not_validated'
  WHEN l.letter_id NOT IN (SELECT letter_id FROM eligible_letters) THEN 'form_or_patient'
  WHEN p.step IS NULL THEN 'no_stay'
  WHEN l.letter_id IN (SELECT letter_id FROM valid_cohort_rows) THEN 'included'
  ELSE ['document_type', 'window', 'service', 'deceased', 'incomplete'][p.step + 1] END AS outcome
FROM letters l LEFT JOIN progress p ON p.letter_id = l.letter_id"""
