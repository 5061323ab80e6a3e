"""Plain-SQL statements of the cohort queries, for DuckDB over the source
tables registered as views under their own names.

They state the rules row by row, with brute-force joins (letters naming no
stay are paired with every stay of their patient), and serve as independent
checks of the Spark plans in ``letterlag.plans.cohort``.
"""

# Eligible stays and letters, pairs and 25-field cohort rows (all dates).
COHORT_ROWS_CTE = """
live_stays AS (
  SELECT * FROM stays WHERE deleted <> 1 AND stay_type IN (1, 8)
),
first_segments AS (
  SELECT stay_id, entered_at, unit_code AS first_unit FROM segments WHERE segment_no = '1'
),
last_segments AS (
  SELECT stay_id, left_at AS discharged_at, unit_code AS last_unit FROM segments WHERE is_last = 1
),
last_unit_entries AS (
  SELECT s.stay_id, s.unit_code AS last_unit, MIN(s.entered_at) AS last_unit_entered_at
  FROM segments s
  WHERE s.unit_code IS NOT NULL AND EXISTS (
    SELECT 1 FROM segments l
    WHERE l.stay_id = s.stay_id AND l.unit_code = s.unit_code AND l.is_last = 1)
  GROUP BY s.stay_id, s.unit_code
),
stay_bounds AS (
  SELECT st.stay_id, st.stay_no, st.patient_id, st.stay_type, st.admitted_at,
         f.entered_at, f.first_unit, l.discharged_at, l.last_unit
  FROM live_stays st
  JOIN first_segments f ON f.stay_id = st.stay_id
  JOIN last_segments l ON l.stay_id = st.stay_id
),
stays_with_nights AS (
  SELECT b.*, e.last_unit_entered_at,
         CAST(CASE WHEN b.entered_at >= b.admitted_at
                   THEN CAST(b.discharged_at AS DATE) - CAST(b.entered_at AS DATE)
                   WHEN b.entered_at < b.admitted_at
                   THEN CAST(b.discharged_at AS DATE) - CAST(b.admitted_at AS DATE) END AS INTEGER) AS nights
  FROM stay_bounds b
  LEFT JOIN last_unit_entries e ON e.stay_id = b.stay_id AND e.last_unit = b.last_unit
),
eligible_stays AS (
  SELECT s.stay_id, s.stay_no, s.patient_id, s.stay_type, s.admitted_at, s.entered_at,
         s.first_unit, s.discharged_at, s.last_unit, s.last_unit_entered_at, s.nights,
         c.long_label AS centre_long, c.short_label AS centre_short
  FROM stays_with_nights s
  JOIN units u ON u.unit_code = s.last_unit
  JOIN centres c ON c.centre_id = u.centre_id
  WHERE s.nights >= 1
),
first_validations AS (
  SELECT letter_id, MIN(changed_at) AS validated_at FROM letter_history
  WHERE status_id = 3 AND changed_at IS NOT NULL GROUP BY letter_id
),
allowed_forms AS (
  SELECT * FROM forms
  WHERE form_label IS NOT NULL
    AND NOT contains(lower(form_label), 'hdj')
    AND NOT contains(lower(form_label), 'extraction')
),
eligible_letters AS (
  SELECT l.letter_id, l.stay_id, l.patient_id, p.patient_no, p.died_at,
         ca.long_label AS author_centre, ca.centre_code IS NOT NULL AS author_known,
         fo.form_label, fo.type_code, fo.is_mail, fd.folder_label,
         cf.long_label AS folder_centre, l.document_id, l.created_at, l.modified_at,
         v.validated_at
  FROM letters l
  JOIN patients p ON p.patient_id = l.patient_id
  JOIN allowed_forms fo ON fo.selection_id = l.selection_id
  JOIN first_validations v ON v.letter_id = l.letter_id
  LEFT JOIN centres ca ON ca.centre_code = l.centre_code
  LEFT JOIN folders fd ON fd.folder_id = l.folder_id
  LEFT JOIN centres cf ON cf.centre_code = fd.centre_code
  WHERE l.deleted = 0
),
pairs AS (
  SELECT e.letter_id, e.patient_no, e.died_at, e.author_centre, e.form_label, e.type_code,
         e.is_mail, e.folder_label, e.folder_centre, e.document_id, e.created_at,
         e.modified_at, e.validated_at, s.stay_id, s.stay_no, s.entered_at, s.first_unit,
         s.discharged_at, s.last_unit, s.last_unit_entered_at, s.nights, s.centre_long,
         s.centre_short, FALSE AS matched
  FROM eligible_letters e JOIN eligible_stays s ON s.stay_id = e.stay_id
  UNION ALL
  SELECT e.letter_id, e.patient_no, e.died_at, e.author_centre, e.form_label, e.type_code,
         e.is_mail, e.folder_label, e.folder_centre, e.document_id, e.created_at,
         e.modified_at, e.validated_at, s.stay_id, s.stay_no, s.entered_at, s.first_unit,
         s.discharged_at, s.last_unit, s.last_unit_entered_at, s.nights, s.centre_long,
         s.centre_short, TRUE AS matched
  FROM eligible_letters e JOIN eligible_stays s ON s.patient_id = e.patient_id
  WHERE e.stay_id IS NULL AND e.author_known AND s.stay_type = 1
),
kept_pairs AS (
  SELECT * FROM pairs
  WHERE validated_at >= CAST(CAST(last_unit_entered_at AS DATE) - 1 AS TIMESTAMP)
    AND validated_at <= CAST(CAST(discharged_at AS DATE) + {window_after} AS TIMESTAMP)
    {window_upper_exclusive}
    AND (lower(rtrim(centre_long)) = lower(rtrim(author_centre))
         OR lower(rtrim(centre_long)) = lower(rtrim(folder_centre))
         OR (lower(rtrim(centre_long)) = 'neurosurgery' AND lower(rtrim(folder_label)) = 'spine clinic')
         OR (lower(rtrim(centre_long)) = 'anaesthesia' AND lower(rtrim(folder_label)) = 'obstetrics'))
    AND is_mail = 1
    AND (type_code = '00209' OR (type_code = '00082' AND last_unit IN ('601R', '602R')))
    AND (died_at IS NULL OR CAST(died_at AS DATE) > CAST(discharged_at AS DATE))
),
cohort_rows AS (
  SELECT DISTINCT
    CAST(year(k.discharged_at) AS INTEGER) AS year,
    strftime(k.discharged_at, '%B') AS month,
    CAST(CAST(k.validated_at AS DATE) - CAST(k.discharged_at AS DATE) AS INTEGER) AS validation_delay,
    k.nights, k.patient_no, k.died_at, k.stay_id, k.letter_id, k.entered_at, k.first_unit,
    k.last_unit_entered_at, k.discharged_at, k.last_unit,
    CASE WHEN k.matched THEN k.centre_short ELSE k.centre_long END AS discharge_centre,
    CAST(CASE WHEN k.matched THEN {matched_stay_no} ELSE k.stay_no END AS BIGINT) AS stay_no,
    k.stay_no AS matched_stay_no,
    k.author_centre, k.form_label, k.folder_label,
    CASE
      WHEN lower(rtrim(k.form_label)) = 'discharge letter - intensive care unit' THEN 'INTENSIVE CARE'
      WHEN lower(rtrim(k.form_label)) IN ('discharge letter - stroke unit',
                                          'discharge letter - stroke unit b') THEN 'NEUROLOGY'
      WHEN lower(rtrim(k.form_label)) = 'discharge letter - diabetology' THEN 'INTERNAL MEDICINE'
      WHEN lower(rtrim(k.form_label)) = 'discharge letter - recovery room'
           AND lower(rtrim(k.folder_label)) = 'thoracic surgery' THEN 'THORACIC SURGERY'
      WHEN lower(rtrim(k.form_label)) = 'emergency letter' THEN 'EMERGENCY'
      ELSE k.folder_centre
    END AS specialty,
    k.created_at, k.modified_at, k.validated_at,
    CAST(o.sent_at AS DATE) AS ehr_sent_on,
    CASE o.status_id WHEN 1 THEN 'A diffuser' WHEN 3 THEN 'Echec' WHEN 4 THEN 'Diffuse'
                     WHEN 7 THEN 'Annule' ELSE 'Pas dans boite envoi' END AS send_status
  FROM kept_pairs k LEFT JOIN outbox o ON o.document_id = k.document_id
),
valid_cohort_rows AS (
  SELECT * FROM cohort_rows
  WHERE year IS NOT NULL AND coalesce(month, '') <> '' AND validation_delay IS NOT NULL
    AND nights IS NOT NULL AND coalesce(patient_no, '') <> '' AND stay_id IS NOT NULL
    AND letter_id IS NOT NULL AND entered_at IS NOT NULL AND coalesce(first_unit, '') <> ''
    AND last_unit_entered_at IS NOT NULL AND discharged_at IS NOT NULL
    AND coalesce(last_unit, '') <> '' AND coalesce(discharge_centre, '') <> ''
    AND stay_no IS NOT NULL AND matched_stay_no IS NOT NULL AND created_at IS NOT NULL
    AND validated_at IS NOT NULL
)"""

LEGACY_COHORT_CTE = COHORT_ROWS_CTE.format(
    window_after=5, window_upper_exclusive="", matched_stay_no="0")
CORRECTED_COHORT_CTE = COHORT_ROWS_CTE.format(
    window_after=6, matched_stay_no="k.stay_no",
    window_upper_exclusive="AND validated_at < CAST(CAST(discharged_at AS DATE) + 6 AS TIMESTAMP)")

COHORT_COLUMNS_SQL = """year, month, validation_delay, nights, patient_no, died_at, stay_id,
  letter_id, entered_at, first_unit, last_unit_entered_at, discharged_at, last_unit,
  discharge_centre, stay_no, matched_stay_no, author_centre, form_label, folder_label,
  specialty, created_at, modified_at, validated_at, ehr_sent_on, send_status"""

# Cohort of stays discharged from 2023-01-01 00:00 to 2025-01-01 00:00.
PERIOD_COHORT_CTE = LEGACY_COHORT_CTE + """,
period_cohort AS (
  SELECT * FROM valid_cohort_rows
  WHERE discharged_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
)"""

COHORT_BY_PERIOD_SQL = "WITH " + PERIOD_COHORT_CTE + f"""
SELECT {COHORT_COLUMNS_SQL} FROM period_cohort"""

COHORT_CURRENT_YEAR_SQL = "WITH " + LEGACY_COHORT_CTE + f"""
SELECT {COHORT_COLUMNS_SQL} FROM valid_cohort_rows WHERE year = 2024"""

CONFORM_LETTERS_SQL = "WITH " + LEGACY_COHORT_CTE + f"""
SELECT {COHORT_COLUMNS_SQL},
  (year IS NOT NULL AND coalesce(month, '') <> '' AND validation_delay IS NOT NULL
   AND nights IS NOT NULL AND coalesce(patient_no, '') <> '' AND stay_id IS NOT NULL
   AND letter_id IS NOT NULL AND entered_at IS NOT NULL AND coalesce(first_unit, '') <> ''
   AND last_unit_entered_at IS NOT NULL AND discharged_at IS NOT NULL
   AND coalesce(last_unit, '') <> '' AND coalesce(discharge_centre, '') <> ''
   AND stay_no IS NOT NULL AND matched_stay_no IS NOT NULL AND created_at IS NOT NULL
   AND validated_at IS NOT NULL) AS valid,
  list_sort(list_filter([
    CASE WHEN created_at IS NULL THEN 'created_at' END,
    CASE WHEN discharge_centre IS NULL OR discharge_centre = '' THEN 'discharge_centre' END,
    CASE WHEN discharged_at IS NULL THEN 'discharged_at' END,
    CASE WHEN entered_at IS NULL THEN 'entered_at' END,
    CASE WHEN first_unit IS NULL OR first_unit = '' THEN 'first_unit' END,
    CASE WHEN last_unit IS NULL OR last_unit = '' THEN 'last_unit' END,
    CASE WHEN last_unit_entered_at IS NULL THEN 'last_unit_entered_at' END,
    CASE WHEN letter_id IS NULL THEN 'letter_id' END,
    CASE WHEN matched_stay_no IS NULL THEN 'matched_stay_no' END,
    CASE WHEN month IS NULL OR month = '' THEN 'month' END,
    CASE WHEN nights IS NULL THEN 'nights' END,
    CASE WHEN patient_no IS NULL OR patient_no = '' THEN 'patient_no' END,
    CASE WHEN stay_id IS NULL THEN 'stay_id' END,
    CASE WHEN stay_no IS NULL THEN 'stay_no' END,
    CASE WHEN validated_at IS NULL THEN 'validated_at' END,
    CASE WHEN validation_delay IS NULL THEN 'validation_delay' END,
    CASE WHEN year IS NULL THEN 'year' END], lambda x: x IS NOT NULL)) AS reasons
FROM cohort_rows"""

ELIGIBLE_STAYS_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT * FROM eligible_stays"""

ELIGIBLE_LETTERS_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT letter_id, stay_id, patient_id, patient_no, died_at, author_centre, form_label,
       type_code, is_mail, folder_label, folder_centre, document_id, created_at,
       modified_at, validated_at
FROM eligible_letters"""

LINK_LETTERS_SQL = "WITH " + LEGACY_COHORT_CTE + f"""
SELECT DISTINCT {COHORT_COLUMNS_SQL} FROM cohort_rows WHERE stay_no <> 0"""

MATCH_ORPHAN_LETTERS_SQL = "WITH " + LEGACY_COHORT_CTE + f"""
SELECT DISTINCT {COHORT_COLUMNS_SQL} FROM cohort_rows WHERE stay_no = 0"""

FIRST_VALIDATION_SQL = """
SELECT letter_id, MIN(changed_at) AS validated_at FROM letter_history
WHERE status_id = 3 AND changed_at IS NOT NULL GROUP BY letter_id"""

LAST_UNIT_ENTRY_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT stay_id, last_unit, last_unit_entered_at FROM last_unit_entries"""

STAY_BOUNDS_SQL = "WITH " + LEGACY_COHORT_CTE + """
SELECT stay_id, stay_no, entered_at, first_unit, discharged_at, last_unit FROM stay_bounds"""
