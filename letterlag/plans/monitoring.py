"""Reports that watch letters over time.

Each takes ``(spark, data_dir)`` like the reports of ``plans.jobs``; the
constant beside it states the same result in plain SQL, for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from letterlag.operators import delay_store as store
from letterlag.operators import history, waiting
from letterlag.operators.reconcile import DELAY_COLUMNS
from letterlag.plans.analysis import period_analysis
from letterlag.plans.cohort import all_cohort_rows
from letterlag.plans.cohort_sql import LEGACY_COHORT_CTE
from letterlag.plans.delays_sql import DELAYS_CTE
from letterlag.session import materialize, resumable_run, run_folder
from letterlag.sources.tables import HospitalTables
from letterlag.streaming import overdue

FIRST_DAY, LAST_DAY = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
OBSERVED_UNTIL = dt.date(2025, 1, 1)
COHORT_MOMENT = dt.datetime(2024, 6, 30)
BASE_YEAR = 2023


def delay_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service scorecards of every preset period ending on each day of two years, answered from stored counts alone."""
    folder = run_folder(spark, "delay_store")
    store.add_to_store(period_analysis(HospitalTables(spark, data_dir)).delays, folder)
    return store.preset_scorecards(spark.read.parquet(folder), FIRST_DAY, LAST_DAY)


DELAY_STORE_SQL = f"""WITH {DELAYS_CTE},
as_ofs AS (SELECT CAST(range AS DATE) AS as_of FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
periods AS (
  SELECT as_of, 'last_7_days' AS preset, as_of - 7 AS first_day FROM as_ofs
  UNION ALL SELECT as_of, 'last_30_days', as_of - 30 FROM as_ofs
  UNION ALL SELECT as_of, 'last_quarter', as_of - 90 FROM as_ofs
  UNION ALL SELECT as_of, 'year_to_date', make_date(year(as_of), 1, 1) FROM as_ofs
),
cards AS (
  SELECT p.as_of, p.preset, d.specialty, count(*) AS total, count(*) FILTER (WHERE validation_delay = 0) AS j0,
         avg(send_delay) AS mean_send, median(send_delay) AS median_send,
         avg(send_delay) FILTER (WHERE validation_delay = 0) AS mean_send_j0,
         median(send_delay) FILTER (WHERE validation_delay = 0) AS median_send_j0
  FROM periods p JOIN letter_delays d ON d.discharged_on BETWEEN p.first_day AND p.as_of
  WHERE d.specialty IS NOT NULL GROUP BY p.as_of, p.preset, d.specialty
)
SELECT as_of, preset, specialty, total, j0, 100.0::DOUBLE * j0 / total AS j0_pct, mean_send, median_send,
       mean_send_j0, median_send_j0,
       row_number() OVER (PARTITION BY as_of, preset ORDER BY j0::DOUBLE / total DESC, specialty) AS rank
FROM cards"""


def stream_overdue_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose discharge letter was not validated in time, followed as a
    stream; called again after a stop, it goes on from the stream's checkpoint."""
    with resumable_run(spark, "stream_overdue_letters", data_dir) as folder:
        overdue.start_overdue(HospitalTables(spark, data_dir), folder).awaitTermination()
        return overdue.read_overdue(spark, folder)


STREAM_OVERDUE_LETTERS_SQL = f"""WITH {LEGACY_COHORT_CTE},
discharges AS (
  SELECT stay_id, stay_no, patient_id, max(discharged_at) AS discharged_at FROM eligible_stays GROUP BY ALL
),
own_letters AS (
  SELECT stay_id, min(validated_at) AS validated_at FROM pairs
  WHERE NOT matched AND is_mail = 1
    AND (type_code = '00209' OR (type_code = '00082' AND last_unit IN ('601R', '602R')))
  GROUP BY stay_id
)
SELECT d.stay_id, d.stay_no, d.discharged_at, v.validated_at
FROM discharges d LEFT JOIN own_letters v ON v.stay_id = d.stay_id
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = d.patient_id
                  AND CAST(p.died_at AS DATE) <= CAST(d.discharged_at AS DATE))
  AND NOT coalesce(v.validated_at <= CAST(CAST(d.discharged_at AS DATE) + 5 AS TIMESTAMP), FALSE)"""


def send_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, the share of letters still waiting to be sent after each delay; median waits are written beside it."""
    t = HospitalTables(spark, data_dir)
    folder = run_folder(spark, "send_survival")
    times = waiting.waiting_times(period_analysis(t).cohort, t.deliveries, OBSERVED_UNTIL)
    curve = materialize(waiting.still_waiting(times), f"{folder}/curve")
    waiting.median_waits(curve).write.parquet(f"{folder}/medians")
    return curve


SEND_SURVIVAL_SQL = f"""WITH {DELAYS_CTE},
successes AS (
  SELECT letter_id, ehr_sent_on AS day FROM period_cohort WHERE send_status = 'Diffuse'
  UNION ALL
  SELECT c.letter_id, d.sent_on FROM period_cohort c JOIN deliveries d ON d.stay_no = c.matched_stay_no
  WHERE d.document_type = 'Lettre de liaison' AND d.status = 'Réussite'
),
times AS (
  SELECT specialty, CAST(discharged_at AS DATE) AS discharged_on,
         (SELECT min(day) FROM successes s WHERE s.letter_id = c.letter_id AND day <= DATE '2025-01-01') AS sent_on
  FROM closest c
  WHERE specialty IS NOT NULL
    AND (letter_id NOT IN (SELECT letter_id FROM successes)
         OR letter_id IN (SELECT letter_id FROM successes WHERE day IS NOT NULL))
),
delays AS (
  SELECT specialty, sent_on IS NOT NULL AS sent, coalesce(sent_on, DATE '2025-01-01') - discharged_on AS days
  FROM times WHERE sent_on IS NULL OR sent_on - discharged_on >= -3
),
steps AS (
  SELECT specialty, days AS delay, count(*) AS sent,
         (SELECT count(*) FROM delays o WHERE o.specialty = d.specialty AND o.days >= d.days) AS at_risk
  FROM delays d WHERE sent GROUP BY specialty, days
)
SELECT specialty, delay, at_risk, sent,
       (SELECT product(1 - o.sent::DOUBLE / o.at_risk) FROM steps o WHERE o.specialty = s.specialty AND o.delay <= s.delay) AS waiting
FROM steps s"""


def cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when and until when the cohort held each letter; its pairs of one past moment are written beside it."""
    t = HospitalTables(spark, data_dir)
    folder = run_folder(spark, "cohort_history")
    cohort = materialize(all_cohort_rows(t).where("valid").select("letter_id", "stay_id", "discharged_at"), f"{folder}/cohort")
    spans = materialize(history.cohort_history(cohort, t.letter_history), f"{folder}/history")
    history.cohort_at(spans, COHORT_MOMENT).write.parquet(f"{folder}/pairs")
    return spans


COHORT_HISTORY_SQL = f"""WITH {LEGACY_COHORT_CTE},
held AS (SELECT letter_id, stay_id, min(discharged_at) AS discharged_at FROM valid_cohort_rows GROUP BY letter_id, stay_id),
validations AS (SELECT DISTINCT letter_id, changed_at FROM letter_history WHERE status_id = 3 AND changed_at IS NOT NULL),
reopenings AS (
  SELECT letter_id, changed_at FROM letter_history WHERE status_id = 4 AND changed_at IS NOT NULL
  EXCEPT SELECT letter_id, changed_at FROM validations
),
ended AS (
  SELECT letter_id, changed_at AS valid_from,
         (SELECT min(r.changed_at) FROM reopenings r WHERE r.letter_id = v.letter_id AND r.changed_at > v.changed_at) AS valid_to
  FROM validations v
),
spans AS (SELECT letter_id, min(valid_from) AS valid_from, valid_to FROM ended GROUP BY letter_id, valid_to)
SELECT h.letter_id, h.stay_id, greatest(s.valid_from, h.discharged_at) AS valid_from, s.valid_to
FROM held h JOIN spans s ON s.letter_id = h.letter_id
WHERE s.valid_to IS NULL OR s.valid_to > h.discharged_at"""


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipient's attempts from the first over failures to the channel that got the letter through."""
    return history.retry_chains(HospitalTables(spark, data_dir).deliveries)


RETRY_CHAINS_SQL = """WITH attempts AS (
  SELECT DISTINCT stay_no, recipient_id, document_id, channel, sent_on, status, coalesce(status = 'Réussite', FALSE) AS success
  FROM deliveries WHERE document_type = 'Lettre de liaison' AND stay_no > 0 AND recipient_id IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY stay_no, recipient_id ORDER BY sent_on NULLS LAST, success,
                               document_id NULLS LAST, channel NULLS LAST, status NULLS LAST) AS place
  FROM attempts
),
chained AS (
  SELECT *, 1 + (SELECT count(*) FROM placed o WHERE o.stay_no = p.stay_no AND o.recipient_id = p.recipient_id
                 AND o.place < p.place AND o.success) AS chain_no
  FROM placed p
)
SELECT stay_no, recipient_id, chain_no, count(*) AS attempts,
       (array_agg(sent_on ORDER BY place))[1] AS started_on, (array_agg(channel ORDER BY place))[1] AS first_channel,
       (array_agg(sent_on ORDER BY place DESC))[1] AS ended_on, (array_agg(channel ORDER BY place DESC))[1] AS last_channel,
       bool_or(success) AS delivered
FROM chained GROUP BY stay_no, recipient_id, chain_no"""


def service_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and week, whether its same-day validation share has lastingly left that of the year before."""
    delays = materialize(period_analysis(HospitalTables(spark, data_dir)).delays.select(*DELAY_COLUMNS),
                         run_folder(spark, "service_change_alerts"))
    return history.change_alerts(delays, BASE_YEAR)


SERVICE_CHANGE_ALERTS_SQL = f"""WITH RECURSIVE {DELAYS_CTE},
base AS (
  SELECT specialty, avg((validation_delay = 0)::INT) AS p FROM letter_delays
  WHERE specialty IS NOT NULL AND year(discharged_on) = 2023 GROUP BY specialty HAVING p > 0 AND p < 1
),
weeks AS (
  SELECT specialty, CAST(date_trunc('week', discharged_on) AS DATE) AS week, count(*) AS n,
         count(*) FILTER (WHERE validation_delay = 0) AS j0
  FROM letter_delays WHERE discharged_on >= DATE '2024-01-01' GROUP BY ALL
),
scored AS (
  SELECT specialty, week, n, j0, (j0 - p * n) / sqrt(n * p * (1 - p)) AS z,
         row_number() OVER (PARTITION BY specialty ORDER BY week) AS k
  FROM weeks JOIN base USING (specialty)
),
sums AS (
  SELECT specialty, week, n, j0, k, greatest(0, -z - 0.5) AS fall, greatest(0, z - 0.5) AS rise FROM scored WHERE k = 1
  UNION ALL
  SELECT s.specialty, s.week, s.n, s.j0, s.k, greatest(0, l.fall - s.z - 0.5), greatest(0, l.rise + s.z - 0.5)
  FROM sums l JOIN scored s ON s.specialty = l.specialty AND s.k = l.k + 1
)
SELECT specialty, week, n, j0, fall, rise, fall > 8 AS falling, rise > 8 AS rising FROM sums"""
