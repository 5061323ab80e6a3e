"""Plain-SQL statements of the remaining exact reports (stays, letters,
deliveries, stay lists, scorecard views), for DuckDB over the source tables
registered as views under their own names."""

from letterlag.plans.cohort_sql import (COHORT_COLUMNS_SQL, PERIOD_COHORT_CTE,
                                        LEGACY_COHORT_CTE)
from letterlag.plans.delays_sql import DELAYS_CTE, DELIVERY_COLUMNS_SQL

# Space, tab, CR and LF.
WS = "' ' || chr(9) || chr(13) || chr(10)"


def _digits(col: str) -> str:
    v = f"trim({col}, {WS})"
    return f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN try_cast({v} AS BIGINT) END"


def _positive(col: str) -> str:
    return f"CASE WHEN {_digits(col)} > 0 THEN {_digits(col)} END"


LETTER_DELIVERIES_CTE = f"""letter_deliveries AS (
  SELECT {DELIVERY_COLUMNS_SQL} FROM deliveries WHERE document_type = 'Lettre de liaison'
)"""

FILTER_LETTER_DELIVERIES_SQL = f"WITH {LETTER_DELIVERIES_CTE}\nSELECT * FROM letter_deliveries"

FILTER_DELIVERIES_SQL = f"""WITH {LETTER_DELIVERIES_CTE}
SELECT * FROM letter_deliveries WHERE status IN ('Échec') AND channel IN ('MSSANTE', 'APICRYPT')"""

INGEST_DELIVERIES_SQL = """
SELECT document_id, service, document_type, recipient_name, stay_no, document_status, channel,
       recipient_role, sent_on, status, recipient_id, document_created_on, patient_match,
       patient_no, stay_type, unit, admitted_on, discharged_on, identity_status,
       shared_record_status, loinc_code, has_secure_mail, has_encrypted_mail, sent_with_cda,
       not_sent_reason, site_id, site_registry_no, gateway_site_id, gateway_stay_id, period_no
FROM deliveries"""


def _dedupe(source: str) -> str:
    """One row per document (or per stay and send day without a document id)."""
    return f"""deduped AS (
  SELECT {DELIVERY_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY CASE WHEN document_id <> '' THEN document_id END,
                   CASE WHEN document_id IS NULL OR document_id = '' THEN stay_no END,
                   CASE WHEN document_id IS NULL OR document_id = '' THEN sent_on END
      ORDER BY sent_on DESC NULLS FIRST, recipient_id ASC NULLS LAST,
               document_id ASC NULLS LAST, document_type ASC NULLS LAST, stay_no ASC NULLS LAST,
               patient_no ASC NULLS LAST, channel ASC NULLS LAST, recipient_role ASC NULLS LAST,
               status ASC NULLS LAST, stay_type ASC NULLS LAST, discharged_on ASC NULLS LAST) AS rn
    FROM {source})
  WHERE rn = 1
)"""


DEDUPE_CTE = f"{LETTER_DELIVERIES_CTE},\n{_dedupe('letter_deliveries')}"

DEDUPE_DELIVERIES_SQL = f"WITH {DEDUPE_CTE}\nSELECT * FROM deduped"

LATEST_DELIVERIES_SQL = f"""WITH {LETTER_DELIVERIES_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sent_on DESC NULLS FIRST, document_id ASC NULLS LAST,
                                 recipient_id ASC NULLS LAST, stay_no ASC NULLS LAST) AS INTEGER) AS pos,
         document_id, stay_no, recipient_id, sent_on
  FROM letter_deliveries)
WHERE pos <= 1000"""

NUMERIC_KEYS_SQL = """
SELECT document_id, patient_no, patient_key, stay_no AS stay_key FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(patient_no), '[+-]?[0-9]+([.]0*)?')
                 THEN try_cast(split_part(trim(patient_no), '.', 1) AS BIGINT) END AS patient_key
  FROM deliveries)
WHERE patient_key IS NOT NULL AND stay_no IS NOT NULL"""

DISTINCT_STAY_IDS_SQL = """
SELECT row_number() OVER (ORDER BY stay_no) AS pos, stay_no
FROM (SELECT DISTINCT stay_no FROM deliveries WHERE stay_no > 0)"""

EXACT_STAYS_PER_CHANNEL_SQL = """
SELECT channel, count(DISTINCT stay_no) AS stays FROM deliveries
WHERE channel IS NOT NULL AND stay_no IS NOT NULL GROUP BY channel"""

STREAM_DAILY_SEND_STATUS_SQL = f"""WITH {LETTER_DELIVERIES_CTE}
SELECT sent_on, status, count(*) AS n FROM letter_deliveries GROUP BY sent_on, status"""

# --- stay requests -------------------------------------------------------------

CLEAN_STAY_ID_SQL = f"""
SELECT request_id, raw_value, {_digits('raw_value')} AS digits, {_positive('raw_value')} AS integer,
       CASE WHEN isfinite(x) AND x >= 1 THEN try_cast(floor(x) AS BIGINT) END AS lenient
FROM (SELECT *, try_cast(trim(raw_value, {WS}) AS DOUBLE) AS x FROM stay_requests)
WHERE source_kind <> 'param'"""

EXPLODE_ID_LIST_SQL = f"""
SELECT DISTINCT list_id, stay_no FROM (
  SELECT list_id, {_positive('piece')} AS stay_no
  FROM (SELECT list_id, unnest(string_split(raw_value, ',')) AS piece FROM stay_requests
        WHERE source_kind = 'param'))
WHERE stay_no IS NOT NULL"""

REQUESTED_CTE = f"""requested AS (
  SELECT DISTINCT {_positive('raw_value')} AS stay_no FROM stay_requests
  WHERE source_kind IN ('txt', 'csv', 'xlsx') AND {_positive('raw_value')} IS NOT NULL
)"""

LISTED_CTE = f"""listed AS (
  SELECT DISTINCT stay_no FROM (
    SELECT {_positive('piece')} AS stay_no
    FROM (SELECT unnest(string_split(raw_value, ',')) AS piece FROM stay_requests))
  WHERE stay_no IS NOT NULL
)"""

DELIVERIES_FOR_STAYS_SQL = f"""WITH {LISTED_CTE}
SELECT {DELIVERY_COLUMNS_SQL} FROM deliveries
WHERE document_type = 'Lettre de liaison' AND stay_no IN (SELECT stay_no FROM listed)"""

PRESENCE_CTE = LEGACY_COHORT_CTE + f""",
{REQUESTED_CTE},
stays_cohort AS (
  SELECT DISTINCT {COHORT_COLUMNS_SQL} FROM valid_cohort_rows
  WHERE stay_no <> 0 AND stay_no IN (SELECT stay_no FROM requested)
),
presence AS (
  SELECT r.stay_no,
         r.stay_no IN (SELECT stay_no FROM stays_cohort) AS in_ehr,
         r.stay_no IN (SELECT stay_no FROM deliveries WHERE document_type = 'Lettre de liaison'
                       AND stay_no IS NOT NULL) AS in_gateway
  FROM requested r
)"""

COHORT_BY_STAYS_SQL = f"WITH {PRESENCE_CTE}\nSELECT * FROM stays_cohort"

RECONCILE_STAY_IDS_SQL = f"""WITH {PRESENCE_CTE}
SELECT stay_no, in_ehr, in_gateway, NOT in_ehr AND NOT in_gateway AS missing_both FROM presence"""

MISSING_STAYS_SQL = f"""WITH {PRESENCE_CTE}
SELECT 'ehr' AS system, stay_no FROM presence WHERE NOT in_ehr
UNION ALL
SELECT 'gateway', stay_no FROM presence WHERE NOT in_gateway"""

MISSING_EVERYWHERE_SQL = f"""WITH {PRESENCE_CTE}
SELECT stay_no, count(*) OVER () AS n FROM presence WHERE NOT in_ehr AND NOT in_gateway"""

WRITE_MISSING_IDS_CSV_SQL = f"""WITH {PRESENCE_CTE}
SELECT row_number() OVER (ORDER BY stay_no) AS pos, stay_no AS numero_sejour
FROM presence WHERE NOT in_ehr AND NOT in_gateway"""

READ_STAY_IDS_TEXT_SQL = f"""
SELECT list_id, line_no, {_digits('raw_value')} AS stay_no FROM stay_requests
WHERE source_kind = 'txt' AND {_digits('raw_value')} IS NOT NULL"""


def _file_lists(kind: str) -> str:
    return f"""
WITH headers AS (
  SELECT list_id, arg_min(column_header, line_no) AS header FROM stay_requests
  WHERE source_kind = '{kind}' AND column_header IS NOT NULL GROUP BY list_id
)
SELECT r.list_id, r.line_no, {_digits('r.raw_value')} AS stay_no
FROM stay_requests r JOIN headers h ON h.list_id = r.list_id
WHERE r.source_kind = '{kind}' AND {_digits('r.raw_value')} IS NOT NULL
  AND lower(h.header) IN ('num_venue', 'num_séjour', 'numéro_séjour', 'numéro de séjour',
                          'numero_sejour', 'numero sejour', 'sejour', 'séjour', 'venue')"""


READ_STAY_IDS_CSV_SQL = _file_lists("csv")
READ_STAY_IDS_XLSX_SQL = _file_lists("xlsx")

# --- stays and letters ---------------------------------------------------------

STAY_NIGHTS_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT b.stay_id, b.entered_at, b.discharged_at,
       CAST(CASE WHEN b.entered_at >= b.admitted_at
                 THEN CAST(b.discharged_at AS DATE) - CAST(b.entered_at AS DATE)
                 WHEN b.entered_at < b.admitted_at
                 THEN CAST(b.discharged_at AS DATE) - CAST(b.admitted_at AS DATE) END AS INTEGER) AS nights,
       coalesce(CASE WHEN b.entered_at >= b.admitted_at
                     THEN CAST(b.discharged_at AS DATE) - CAST(b.entered_at AS DATE)
                     WHEN b.entered_at < b.admitted_at
                     THEN CAST(b.discharged_at AS DATE) - CAST(b.admitted_at AS DATE) END >= 1, FALSE) AS overnight
FROM stay_bounds b"""

STAY_DISCHARGE_CENTRE_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT b.stay_id, b.last_unit, c.centre_id, c.centre_code, c.long_label, c.short_label
FROM stay_bounds b JOIN units u ON u.unit_code = b.last_unit JOIN centres c ON c.centre_id = u.centre_id"""

LINKED_PAIRS_CTE = LEGACY_COHORT_CTE + """,
linked_pairs AS (
  SELECT e.*, s.stay_no, s.entered_at, s.discharged_at, s.last_unit, s.last_unit_entered_at,
         s.centre_long, s.centre_short
  FROM eligible_letters e JOIN eligible_stays s ON s.stay_id = e.stay_id
)"""

WITHIN_VALIDATION_WINDOW_SQL = f"""WITH {LINKED_PAIRS_CTE}
SELECT DISTINCT letter_id, stay_id, validated_at, last_unit_entered_at, discharged_at
FROM linked_pairs
WHERE validated_at >= CAST(CAST(last_unit_entered_at AS DATE) - 1 AS TIMESTAMP)
  AND validated_at <= CAST(CAST(discharged_at AS DATE) + 5 AS TIMESTAMP)"""

WITH_SERVICE_AFFINITY_SQL = f"""WITH {LINKED_PAIRS_CTE}
SELECT DISTINCT letter_id, stay_id, centre_long, author_centre, folder_label, folder_centre
FROM linked_pairs
WHERE lower(rtrim(centre_long)) = lower(rtrim(author_centre))
   OR lower(rtrim(centre_long)) = lower(rtrim(folder_centre))
   OR (lower(rtrim(centre_long)) = 'neurosurgery' AND lower(rtrim(folder_label)) = 'spine clinic')
   OR (lower(rtrim(centre_long)) = 'anaesthesia' AND lower(rtrim(folder_label)) = 'obstetrics')"""

FILTER_DOCUMENT_TYPE_SQL = f"""WITH {LINKED_PAIRS_CTE}
SELECT DISTINCT letter_id, stay_id, type_code, last_unit FROM linked_pairs
WHERE is_mail = 1 AND (type_code = '00209' OR (type_code = '00082' AND last_unit IN ('601R', '602R')))"""

FILTER_ALIVE_AT_DISCHARGE_SQL = f"""WITH {LINKED_PAIRS_CTE}
SELECT DISTINCT letter_id, stay_id, died_at, discharged_at FROM linked_pairs
WHERE died_at IS NULL OR CAST(died_at AS DATE) > CAST(discharged_at AS DATE)"""

EXCLUDE_FORM_LABELS_SQL = """
SELECT selection_id, form_id, form_label, type_code, is_mail FROM forms
WHERE form_label IS NOT NULL AND NOT contains(lower(form_label), 'hdj')
  AND NOT contains(lower(form_label), 'extraction')"""

CLASSIFY_SPECIALTY_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT DISTINCT letter_id, form_label, folder_label, folder_centre,
  CASE
    WHEN lower(rtrim(form_label)) = 'discharge letter - intensive care unit' THEN 'INTENSIVE CARE'
    WHEN lower(rtrim(form_label)) IN ('discharge letter - stroke unit',
                                      'discharge letter - stroke unit b') THEN 'NEUROLOGY'
    WHEN lower(rtrim(form_label)) = 'discharge letter - diabetology' THEN 'INTERNAL MEDICINE'
    WHEN lower(rtrim(form_label)) = 'discharge letter - recovery room'
         AND lower(rtrim(folder_label)) = 'thoracic surgery' THEN 'THORACIC SURGERY'
    WHEN lower(rtrim(form_label)) = 'emergency letter' THEN 'EMERGENCY'
    ELSE folder_centre
  END AS specialty
FROM eligible_letters"""

OUTBOX_SEND_STATUS_SQL = """
SELECT l.letter_id, o.entry_id, CAST(o.sent_at AS DATE) AS ehr_sent_on,
       CASE o.status_id WHEN 1 THEN 'A diffuser' WHEN 3 THEN 'Echec' WHEN 4 THEN 'Diffuse'
                        WHEN 7 THEN 'Annule' ELSE 'Pas dans boite envoi' END AS send_status
FROM letters l LEFT JOIN outbox o ON o.document_id = l.document_id"""

ATTACH_FOLDER_CENTRES_SQL = """
SELECT l.letter_id, f.folder_id, f.folder_label, f.specialty_code, c.long_label AS folder_centre
FROM letters l LEFT JOIN folders f ON f.folder_id = l.folder_id
LEFT JOIN centres c ON c.centre_code = f.centre_code"""

# --- periods -------------------------------------------------------------------

FILTER_PERIOD_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT stay_id, stay_no, discharged_at FROM eligible_stays
WHERE discharged_at BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'"""

FILTER_PERIOD_PRESET_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT p.preset, s.stay_id, s.discharged_at
FROM eligible_stays s,
     (VALUES ('last_7_days', DATE '2024-06-23'), ('last_30_days', DATE '2024-05-31'),
             ('last_quarter', DATE '2024-04-01'), ('year_to_date', DATE '2024-01-01')) p(preset, start_day)
WHERE s.discharged_at >= CAST(p.start_day AS TIMESTAMP)
  AND s.discharged_at <= TIMESTAMP '2024-06-30 00:00:00'"""

FILTER_CURRENT_YEAR_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT stay_id, stay_no, discharged_at FROM eligible_stays
WHERE discharged_at >= TIMESTAMP '2024-01-01 00:00:00' AND discharged_at < TIMESTAMP '2025-01-01 00:00:00'"""

# Period 2023-01-01..2024-12-31 spans 730 days: windows of 7 days, 8 days apart.
TAG_PERIOD_WINDOWS_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT stay_id, discharged_on, window_no,
       CAST(DATE '2023-01-01' + 8 * window_no AS DATE) AS window_start,
       least(CAST(DATE '2023-01-01' + 8 * window_no + 7 AS DATE), DATE '2024-12-31') AS window_end
FROM (SELECT stay_id, CAST(discharged_at AS DATE) AS discharged_on,
             CAST(floor((CAST(discharged_at AS DATE) - DATE '2023-01-01') / 8) AS INTEGER) AS window_no
      FROM eligible_stays)
WHERE discharged_on BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"""

CHUNKED_DELIVERY_BACKFILL_SQL = "WITH " + PERIOD_COHORT_CTE + f""",
window_stays AS (
  SELECT DISTINCT stay_no FROM period_cohort
  WHERE stay_no > 0 AND CAST(discharged_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
),
window_deliveries AS (
  SELECT {DELIVERY_COLUMNS_SQL} FROM deliveries
  WHERE document_type = 'Lettre de liaison' AND stay_no IN (SELECT stay_no FROM window_stays)
),
{_dedupe('window_deliveries')}
SELECT * FROM deduped"""

CAP_ROWS_SQL = "WITH " + PERIOD_COHORT_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (
           ORDER BY discharged_at ASC NULLS LAST, letter_id ASC NULLS LAST, year ASC NULLS LAST,
                    month ASC NULLS LAST, validation_delay ASC NULLS LAST, nights ASC NULLS LAST,
                    patient_no ASC NULLS LAST, died_at ASC NULLS LAST, stay_id ASC NULLS LAST,
                    entered_at ASC NULLS LAST, first_unit ASC NULLS LAST,
                    last_unit_entered_at ASC NULLS LAST, last_unit ASC NULLS LAST,
                    discharge_centre ASC NULLS LAST, stay_no ASC NULLS LAST,
                    matched_stay_no ASC NULLS LAST, author_centre ASC NULLS LAST,
                    form_label ASC NULLS LAST, folder_label ASC NULLS LAST,
                    specialty ASC NULLS LAST, created_at ASC NULLS LAST,
                    modified_at ASC NULLS LAST, validated_at ASC NULLS LAST,
                    ehr_sent_on ASC NULLS LAST, send_status ASC NULLS LAST) AS INTEGER) AS pos,
         letter_id, stay_id, discharged_at
  FROM period_cohort)
WHERE pos <= 5000"""

RECORDS_JSON_ROUNDTRIP_SQL = "WITH " + PERIOD_COHORT_CTE + f"\nSELECT {COHORT_COLUMNS_SQL} FROM period_cohort"

# --- scorecard views -------------------------------------------------------------

_CARD_CTE = DELAYS_CTE + """,
card_raw AS (
  SELECT specialty, count(*) AS total, count(*) FILTER (WHERE validation_delay = 0) AS j0,
         avg(send_delay) AS mean_send,
         avg(send_delay) FILTER (WHERE validation_delay = 0) AS mean_send_j0
  FROM letter_delays WHERE specialty IS NOT NULL GROUP BY specialty
),
card AS (
  SELECT specialty, total, j0, round_even(100.0 * j0 / total, 1) AS j0_pct,
         round_even(mean_send, 1) AS mean_send, round_even(mean_send_j0, 1) AS mean_send_j0,
         CAST(row_number() OVER (ORDER BY j0 / total DESC, specialty ASC) AS INTEGER) AS rank
  FROM card_raw
)"""

SCORECARD_SUMMARY_SQL = f"""WITH {_CARD_CTE}
SELECT count(*) AS services, avg(j0_pct) AS mean_j0_pct,
       count(*) FILTER (WHERE j0_pct >= 50) AS at_target,
       round_even(100.0 * count(*) FILTER (WHERE j0_pct >= 50) / nullif(count(*), 0), 1) AS at_target_pct
FROM card"""

SERVICE_DELAY_MATRIX_SQL = f"""WITH {_CARD_CTE}
SELECT 'mean_send' AS metric, specialty, mean_send AS value FROM card
UNION ALL
SELECT 'mean_send_j0', specialty, mean_send_j0 FROM card"""

BEST_WORST_SERVICE_SQL = f"""WITH {_CARD_CTE}
SELECT 'best' AS position, specialty, j0_pct, total FROM card WHERE rank = 1
UNION ALL
SELECT 'worst', specialty, j0_pct, total FROM card WHERE rank = (SELECT max(rank) FROM card)"""

WEAK_SERVICES_SQL = f"""WITH {_CARD_CTE}
SELECT specialty, rank, j0_pct, j0, total FROM card WHERE j0_pct < 25"""

PERFORMANCE_BAND_SQL = f"""WITH {_CARD_CTE}
SELECT specialty, j0_pct,
       CASE WHEN j0_pct >= 50 THEN 'good' WHEN j0_pct < 25 THEN 'poor' ELSE 'middling' END AS band
FROM card"""


def _scorecard_by(key_sql: str, key: str, where: str = "TRUE") -> str:
    return f"""WITH {DELAYS_CTE}
SELECT {key}, specialty, total, j0, round_even(100.0 * j0 / total, 1) AS j0_pct,
       round_even(mean_send, 1) AS mean_send, round_even(median_send, 1) AS median_send
FROM (
  SELECT {key_sql} AS {key}, specialty, count(*) AS total,
         count(*) FILTER (WHERE validation_delay = 0) AS j0,
         avg(send_delay) AS mean_send, median(send_delay) AS median_send
  FROM letter_delays WHERE specialty IS NOT NULL AND {where} GROUP BY 1, 2)"""


SCORECARD_BY_MONTH_SQL = _scorecard_by("CAST(date_trunc('month', discharged_on) AS DATE)", "month")
SCORECARD_BY_WINDOW_SQL = _scorecard_by(
    "CAST(floor((discharged_on - DATE '2023-01-01') / 8) AS INTEGER)", "window_no",
    "discharged_on BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'")

DELAY_HISTOGRAM_SQL = f"""WITH {DELAYS_CTE},
measure_values AS (
  SELECT 'validation_delay' AS measure, validation_delay AS value, 20 AS max_bins FROM period_cohort
  UNION ALL SELECT 'nights', nights, 50 FROM period_cohort
  UNION ALL SELECT 'send_delay', send_delay, 100 FROM letter_delays
  UNION ALL SELECT 'send_delay_j0', send_delay, 100 FROM letter_delays WHERE validation_delay = 0
  UNION ALL SELECT 'validation_to_send', validation_to_send, 100 FROM letter_delays
            WHERE isodow(validated_on) <= 5 AND validation_to_send >= -3
),
stats AS (
  SELECT measure, min(value) AS lo, CAST(ceil((max(value) - min(value) + 1) / any_value(max_bins)) AS INTEGER) AS width
  FROM measure_values WHERE value IS NOT NULL GROUP BY measure
)
SELECT v.measure, CAST(s.lo + b * s.width AS INTEGER) AS bin_lo, CAST(s.lo + (b + 1) * s.width AS INTEGER) AS bin_hi,
       count(*) AS n
FROM (SELECT v.*, CAST(floor((v.value - s.lo) / s.width) AS INTEGER) AS b
      FROM measure_values v JOIN stats s USING (measure) WHERE v.value IS NOT NULL) v
JOIN stats s USING (measure)
GROUP BY v.measure, s.lo, s.width, b"""

# --- additional reports ----------------------------------------------------------

STAYS_WITHOUT_LETTER_SQL = f"""WITH {DELAYS_CTE}
SELECT stay_id, stay_no, discharged_at, last_unit, centre_long AS service FROM eligible_stays
WHERE discharged_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
  AND stay_id NOT IN (SELECT stay_id FROM period_cohort)"""

SAME_DAY_RATE_BY_MONTH_SQL = f"""WITH {DELAYS_CTE}
SELECT month, total, j0, round_even(100.0 * j0 / total, 1) AS j0_pct,
       round_even(mean_send, 1) AS mean_send, round_even(median_send, 1) AS median_send
FROM (SELECT CAST(date_trunc('month', discharged_on) AS DATE) AS month, count(*) AS total,
             count(*) FILTER (WHERE validation_delay = 0) AS j0,
             avg(send_delay) AS mean_send, median(send_delay) AS median_send
      FROM letter_delays GROUP BY 1)"""

UNIT_SCORECARD_SQL = f"""WITH {DELAYS_CTE},
letter_units AS (
  SELECT DISTINCT letter_id, stay_no, last_unit, discharge_centre AS service FROM period_cohort
)
SELECT last_unit, service, total, j0, round_even(100.0 * j0 / total, 1) AS j0_pct,
       round_even(mean_send, 1) AS mean_send, round_even(median_send, 1) AS median_send
FROM (SELECT u.last_unit, u.service, count(*) AS total,
             count(*) FILTER (WHERE d.validation_delay = 0) AS j0,
             avg(d.send_delay) AS mean_send, median(d.send_delay) AS median_send
      FROM letter_delays d JOIN letter_units u ON u.letter_id = d.letter_id AND u.stay_no = d.stay_no
      GROUP BY 1, 2)"""

AUTHOR_SCORECARD_SQL = f"""WITH {DELAYS_CTE},
letter_authors AS (
  SELECT DISTINCT letter_id, author_centre FROM period_cohort WHERE author_centre IS NOT NULL
)
SELECT author_centre, total, j0, round_even(100.0 * j0 / total, 1) AS j0_pct,
       round_even(mean_send, 1) AS mean_send, round_even(median_send, 1) AS median_send,
       round_even(mean_vts, 1) AS mean_validation_to_send
FROM (SELECT a.author_centre, count(*) AS total,
             count(*) FILTER (WHERE d.validation_delay = 0) AS j0,
             avg(d.send_delay) AS mean_send, median(d.send_delay) AS median_send,
             avg(d.validation_to_send) AS mean_vts
      FROM letter_delays d JOIN letter_authors a ON a.letter_id = d.letter_id
      GROUP BY 1)"""

RECIPIENT_ROLE_DELAYS_SQL = f"""WITH {DELAYS_CTE}
SELECT recipient_role, count(*) AS n, round_even(avg(delay), 1) AS mean_delay,
       round_even(median(delay), 1) AS median_delay, min(delay) AS min_delay,
       max(delay) AS max_delay
FROM (SELECT recipient_role, CAST(sent_on - discharged_on AS INTEGER) AS delay
      FROM period_deliveries WHERE recipient_role IS NOT NULL)
WHERE delay IS NOT NULL
GROUP BY recipient_role"""

DELIVERY_CHANNEL_TREND_SQL = f"""WITH {DELAYS_CTE}
SELECT CAST(date_trunc('month', sent_on) AS DATE) AS month, channel, status, count(*) AS n
FROM period_deliveries GROUP BY 1, 2, 3"""


def _exported(column: str) -> str:
    if column == "ehr_sent_on":
        text = f"strftime({column}, '%d/%m/%Y')"
    elif column.endswith("_at"):
        text = (f"strftime({column}, '%Y-%m-%dT%H:%M:%S') || "
                f"CASE WHEN epoch_us({column}) % 1000000 = 0 THEN '' ELSE strftime({column}, '.%f') END")
    else:
        text = f"replace(CAST({column} AS VARCHAR), chr(13), '')"
    return f"coalesce({text}, '') AS {column}"


WRITE_COHORT_CSV_SQL = "WITH " + PERIOD_COHORT_CTE + f"""
SELECT {", ".join(_exported(c.strip()) for c in COHORT_COLUMNS_SQL.split(","))} FROM period_cohort"""
