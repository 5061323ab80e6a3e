"""Plain-SQL statements of the delivery and delay reports, for DuckDB over
the source tables registered as views under their own names.

Independent checks of ``letterlag.plans.analysis`` and the indicator
operators: windows with explicit orderings instead of grouped minima,
set membership with ``IN`` instead of semi-joins.
"""

from letterlag.plans.cohort_sql import CORRECTED_COHORT_CTE, LEGACY_COHORT_CTE

DAY_US = "86400000000"


# Integer key of patient numbers held as text: integral values only.
def _key(col: str) -> str:
    d = f"try_cast({col} AS DECIMAL(38,6))"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END"


_DELAYS_TEMPLATE = """,
period_cohort AS (
  SELECT * FROM valid_cohort_rows WHERE {period}
),
period_stays AS (
  SELECT DISTINCT stay_no FROM period_cohort WHERE stay_no > 0
),
period_deliveries AS (
  SELECT document_id, document_type, stay_no, patient_no, channel, recipient_role,
         recipient_id, sent_on, status, stay_type, discharged_on
  FROM deliveries
  WHERE document_type = 'Lettre de liaison' AND stay_no IN (SELECT stay_no FROM period_stays)
),
analysis_rows AS (
  SELECT DISTINCT patient_no, stay_no, matched_stay_no, entered_at, discharged_at, specialty,
         validated_at, validation_delay, ehr_sent_on, letter_id
  FROM period_cohort
),
closest AS (
  SELECT patient_no, stay_no, matched_stay_no, entered_at, discharged_at, specialty,
         validated_at, validation_delay, ehr_sent_on, letter_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY letter_id
      ORDER BY d1 ASC NULLS LAST, ehr_sent_on ASC NULLS LAST, stay_no ASC NULLS LAST,
               specialty ASC NULLS LAST, patient_no ASC NULLS LAST,
               matched_stay_no ASC NULLS LAST, entered_at ASC NULLS LAST,
               discharged_at ASC NULLS LAST, validated_at ASC NULLS LAST,
               validation_delay ASC NULLS LAST) AS rn
    FROM (SELECT *, {d1} AS d1 FROM analysis_rows))
  WHERE rn = 1
),
keyed_letters AS (
  SELECT * FROM (SELECT *, {patient_key} AS patient_key FROM closest)
  WHERE patient_key IS NOT NULL AND stay_no IS NOT NULL
),
patient_deliveries AS (
  SELECT DISTINCT {delivery_key} AS patient_key, stay_no, discharged_on, sent_on, stay_type
  FROM period_deliveries WHERE recipient_role = 'Patient'
),
candidates AS (
  SELECT l.letter_id, l.patient_key AS patient_no, l.stay_no, l.discharged_at, l.ehr_sent_on,
         g.sent_on AS gateway_sent_on
  FROM keyed_letters l
  JOIN patient_deliveries g ON g.patient_key = l.patient_key AND g.stay_no = l.stay_no
  WHERE g.patient_key IS NOT NULL AND g.stay_no IS NOT NULL
),
picked AS (
  SELECT *, CASE source WHEN 'gateway' THEN gateway_sent_on WHEN 'ehr' THEN ehr_sent_on END AS chosen_on
  FROM (
    SELECT *, {source} AS source
    FROM (SELECT *, {gw_d2} AS gw_d2, {ehr_d2} AS ehr_d2 FROM candidates))
),
best AS (
  SELECT stay_no, patient_no, source, chosen_on, gateway_sent_on, ehr_sent_on, d3
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY stay_no
      ORDER BY d3 ASC NULLS LAST, chosen_on ASC NULLS LAST,
               CASE source WHEN 'gateway' THEN 0 WHEN 'ehr' THEN 1 ELSE 2 END,
               gateway_sent_on ASC NULLS LAST, patient_no ASC NULLS LAST,
               ehr_sent_on ASC NULLS LAST, letter_id ASC NULLS LAST) AS rn
    FROM (SELECT *, CAST({d3} AS BIGINT) AS d3 FROM picked))
  WHERE rn = 1
),
all_delays AS (
  SELECT l.letter_id, l.patient_key AS patient_no, l.stay_no, b.source,
         CAST(l.discharged_at AS DATE) AS discharged_on, b.gateway_sent_on, l.ehr_sent_on,
         CAST(l.validated_at AS DATE) AS validated_on, l.specialty,
         CAST(b.chosen_on - CAST(l.discharged_at AS DATE) AS INTEGER) AS send_delay,
         CAST(CAST(l.validated_at AS DATE) - CAST(l.discharged_at AS DATE) AS INTEGER) AS validation_delay,
         CAST(b.chosen_on - CAST(l.validated_at AS DATE) AS INTEGER) AS validation_to_send
  FROM keyed_letters l JOIN best b ON b.patient_no = l.patient_key AND b.stay_no = l.stay_no
),
letter_delays AS (
  SELECT * FROM all_delays WHERE send_delay >= -3 AND validation_delay >= -3
)"""


def _us(day_col: str) -> str:
    return f"epoch_us(CAST({day_col} AS TIMESTAMP))"


LEGACY_PARTS = dict(
    period="discharged_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'",
    d1=f"abs({_us('ehr_sent_on')} - epoch_us(discharged_at))",
    patient_key=_key("patient_no"),
    delivery_key=_key("patient_no"),
    gw_d2=f"floor(abs({_us('gateway_sent_on')} - epoch_us(discharged_at)) / {DAY_US})",
    ehr_d2=f"floor(abs({_us('ehr_sent_on')} - epoch_us(discharged_at)) / {DAY_US})",
    source=("CASE WHEN gateway_sent_on IS NOT NULL AND ehr_sent_on IS NOT NULL "
            "THEN CASE WHEN gw_d2 <= ehr_d2 THEN 'gateway' ELSE 'ehr' END ELSE 'none' END"),
    d3=f"abs(floor(({_us('chosen_on')} - epoch_us(discharged_at)) / {DAY_US}))",
)

CORRECTED_PARTS = dict(
    period=("discharged_at >= TIMESTAMP '2023-01-01 00:00:00' "
            "AND discharged_at < TIMESTAMP '2025-01-02 00:00:00'"),
    d1="abs(ehr_sent_on - CAST(discharged_at AS DATE))",
    patient_key=_key("patient_no"),
    delivery_key=_key("patient_no"),
    gw_d2="abs(gateway_sent_on - CAST(discharged_at AS DATE))",
    ehr_d2="abs(ehr_sent_on - CAST(discharged_at AS DATE))",
    source=("CASE WHEN gateway_sent_on IS NOT NULL AND ehr_sent_on IS NOT NULL "
            "THEN CASE WHEN gw_d2 <= ehr_d2 THEN 'gateway' ELSE 'ehr' END "
            "WHEN gateway_sent_on IS NOT NULL THEN 'gateway' "
            "WHEN ehr_sent_on IS NOT NULL THEN 'ehr' ELSE 'none' END"),
    d3="abs(chosen_on - CAST(discharged_at AS DATE))",
)


def delays_steps(scope: str) -> str:
    """The steps from valid cohort rows in ``scope`` (a condition) to their delay table."""
    return _DELAYS_TEMPLATE.format(**LEGACY_PARTS | {"period": scope})


DELAYS_CTE = LEGACY_COHORT_CTE + delays_steps(LEGACY_PARTS["period"])
CORRECTED_DELAYS_CTE = CORRECTED_COHORT_CTE + _DELAYS_TEMPLATE.format(**CORRECTED_PARTS)

DELAY_COLUMNS_SQL = """letter_id, patient_no, stay_no, source, discharged_on, gateway_sent_on,
  ehr_sent_on, validated_on, specialty, send_delay, validation_delay, validation_to_send"""

LETTER_DELAYS_SQL = f"WITH {DELAYS_CTE}\nSELECT {DELAY_COLUMNS_SQL} FROM letter_delays"
CORRECTED_LETTER_DELAYS_SQL = f"WITH {CORRECTED_DELAYS_CTE}\nSELECT {DELAY_COLUMNS_SQL} FROM letter_delays"

DELIVERY_COLUMNS_SQL = """document_id, document_type, stay_no, patient_no, channel,
  recipient_role, recipient_id, sent_on, status, stay_type, discharged_on"""

DELIVERIES_FOR_PERIOD_SQL = f"WITH {DELAYS_CTE}\nSELECT * FROM period_deliveries"

CLOSEST_OUTBOX_SEND_SQL = f"WITH {DELAYS_CTE}\nSELECT * FROM closest"

MATCH_SOURCES_SQL = f"""WITH {DELAYS_CTE}
SELECT letter_id, patient_no, stay_no, discharged_at, ehr_sent_on, gateway_sent_on FROM candidates"""

PICK_SEND_SOURCE_SQL = f"""WITH {DELAYS_CTE}
SELECT letter_id, stay_no, gateway_sent_on, ehr_sent_on, source, chosen_on FROM picked"""

BEST_SEND_PER_STAY_SQL = f"WITH {DELAYS_CTE}\nSELECT * FROM best"

FILTER_PATIENT_RECIPIENT_SQL = f"""WITH {DELAYS_CTE}
SELECT document_id, stay_no, patient_no, recipient_id, channel, sent_on
FROM period_deliveries WHERE recipient_role = 'Patient'"""


def _over_delays(select: str) -> str:
    return f"WITH {DELAYS_CTE}\n{select}"


DELAY_INDICATORS_SQL = _over_delays("""
SELECT 'send_all' AS indicator, count(send_delay) AS n, avg(send_delay) AS mean,
       median(send_delay)::DOUBLE AS median, min(send_delay) AS min, max(send_delay) AS max
FROM letter_delays
UNION ALL
SELECT 'send_j0', count(send_delay), avg(send_delay), median(send_delay)::DOUBLE,
       min(send_delay), max(send_delay)
FROM letter_delays WHERE validation_delay = 0
UNION ALL
SELECT 'validation_to_send', count(validation_to_send), avg(validation_to_send),
       median(validation_to_send)::DOUBLE, min(validation_to_send), max(validation_to_send)
FROM letter_delays WHERE isodow(validated_on) <= 5 AND validation_to_send >= -3""")

SERVICE_SCORECARD_SQL = _over_delays("""
, card AS (
  SELECT specialty, count(*) AS total,
         count(*) FILTER (WHERE validation_delay = 0) AS j0,
         avg(send_delay) AS mean_send, median(send_delay) AS median_send,
         avg(send_delay) FILTER (WHERE validation_delay = 0) AS mean_send_j0,
         median(send_delay) FILTER (WHERE validation_delay = 0) AS median_send_j0
  FROM letter_delays WHERE specialty IS NOT NULL GROUP BY specialty
)
SELECT specialty, total, j0, round_even(100.0 * j0 / total, 1) AS j0_pct,
       round_even(mean_send, 1) AS mean_send, round_even(median_send, 1) AS median_send,
       round_even(mean_send_j0, 1) AS mean_send_j0, round_even(median_send_j0, 1) AS median_send_j0,
       CAST(row_number() OVER (ORDER BY j0 / total DESC, specialty ASC) AS INTEGER) AS rank
FROM card""")

SAME_DAY_RATE_SQL = _over_delays("""
SELECT count(*) AS total, count(*) FILTER (WHERE validation_delay = 0) AS j0,
       round_even(100.0 * count(*) FILTER (WHERE validation_delay = 0) / nullif(count(*), 0), 1) AS j0_pct
FROM letter_delays""")

SOURCE_SHARE_SQL = _over_delays("""
SELECT source, count(*) AS n, round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM letter_delays GROUP BY source""")

WEEKEND_COUNTS_SQL = _over_delays("""
SELECT count(*) FILTER (WHERE isodow(validated_on) >= 6) AS weekend,
       count(*) FILTER (WHERE isodow(validated_on) <= 5) AS weekday
FROM letter_delays""")

WEEKDAY_PROFILE_SQL = _over_delays("""
SELECT d.weekday_no, d.weekday_name, c.n
FROM (VALUES (0, 'Lundi'), (1, 'Mardi'), (2, 'Mercredi'), (3, 'Jeudi'), (4, 'Vendredi'),
             (5, 'Samedi'), (6, 'Dimanche')) AS d(weekday_no, weekday_name)
LEFT JOIN (SELECT isodow(validated_on) - 1 AS weekday_no, count(*) AS n FROM letter_delays
           WHERE isodow(validated_on) <= 5 AND validation_to_send >= -3 GROUP BY 1) c
  ON c.weekday_no = d.weekday_no""")

LATE_LETTERS_SQL = _over_delays("""
SELECT letter_id, stay_no, specialty, send_delay, source FROM letter_delays WHERE send_delay > 30""")

EXCLUDE_WEEKEND_SQL = _over_delays("""
SELECT letter_id, validated_on, CAST(isodow(validated_on) - 1 AS INTEGER) AS weekday_no
FROM letter_delays WHERE isodow(validated_on) <= 5""")

FILTER_MIN_DELAY_SQL = _over_delays("""
SELECT letter_id, validation_to_send FROM letter_delays WHERE validation_to_send >= -3""")

DELIVERY_KPIS_SQL = _over_delays("""
SELECT count(*) AS rows, count(DISTINCT stay_no) AS stays,
       round_even(100.0 * count(*) FILTER (WHERE status = 'Réussite') / nullif(count(*), 0), 1) AS success_pct
FROM period_deliveries""")

STAY_COVERAGE_SQL = _over_delays("""
SELECT g.n AS gateway_stays, c.n AS cohort_stays, round_even(100.0 * g.n / nullif(c.n, 0), 1) AS coverage_pct
FROM (SELECT count(DISTINCT stay_no) AS n FROM period_deliveries) g,
     (SELECT count(DISTINCT stay_no) AS n FROM period_cohort) c""")


def _share(table: str, key: str) -> str:
    return _over_delays(f"""
SELECT {key}, count(*) AS n, round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}""")


DELIVERIES_BY_CHANNEL_SQL = _share("period_deliveries", "channel")
DELIVERIES_BY_STATUS_SQL = _share("period_deliveries", "status")
LETTERS_BY_SPECIALTY_SQL = _share("period_cohort", "specialty")

DELIVERIES_BY_ROLE_SQL = _over_delays("""
SELECT recipient_role, count(*) AS n FROM period_deliveries
WHERE recipient_role IS NOT NULL GROUP BY recipient_role""")

LETTERS_BY_MONTH_SQL = _over_delays("""
SELECT month, count(*) AS n FROM period_cohort GROUP BY month""")

LETTER_KPIS_SQL = _over_delays("""
SELECT count(DISTINCT stay_no) AS stays, count(DISTINCT patient_no) AS patients,
       avg(validation_delay) AS mean_validation_delay
FROM period_cohort""")

CHANNEL_BY_SPECIALTY_SQL = _over_delays("""
SELECT c.specialty, d.channel, count(*) AS n
FROM period_deliveries d JOIN period_cohort c ON c.stay_no = d.stay_no
WHERE c.specialty IS NOT NULL AND d.channel IS NOT NULL
GROUP BY c.specialty, d.channel""")

CORRECTED_CHANNEL_BY_SPECIALTY_SQL = _over_delays("""
SELECT c.specialty, d.channel, count(*) AS n
FROM period_deliveries d JOIN (SELECT DISTINCT stay_no, specialty FROM period_cohort) c
  ON c.stay_no = d.stay_no
WHERE c.specialty IS NOT NULL AND d.channel IS NOT NULL
GROUP BY c.specialty, d.channel""")

FILTER_SPECIALTY_SQL = _over_delays("""
SELECT d.document_id, d.document_type, d.stay_no, d.patient_no, d.channel, d.recipient_role,
       d.recipient_id, d.sent_on, d.status, d.stay_type, d.discharged_on
FROM deliveries d
WHERE d.document_type = 'Lettre de liaison'
  AND d.stay_no IN (SELECT stay_no FROM period_cohort
                    WHERE stay_no > 0 AND specialty IN ('CARDIOLOGY', 'NEUROLOGY'))""")
