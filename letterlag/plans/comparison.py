"""Reports that compare services and units, and tables made from the delays for others.

Each takes ``(spark, data_dir)`` like the reports of ``plans.jobs``; the
constant beside it states the same result in plain SQL, for DuckDB.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlag.operators import comparison, occupancy, recovery, release
from letterlag.operators.deliveries import filter_letter_deliveries
from letterlag.plans.analysis import period_analysis
from letterlag.plans.cohort import stays_in_scope
from letterlag.plans.delays_sql import DELAYS_CTE
from letterlag.session import materialize, run_folder
from letterlag.sources.tables import HospitalTables

OBSERVED = (dt.date(2023, 1, 1), dt.date(2025, 1, 1))
LEAST_PERSONS = 5


def fair_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services by same-day validation as if all had the same mix of cases."""
    t = HospitalTables(spark, data_dir)
    delays = materialize(period_analysis(t).delays, f"{run_folder(spark, 'fair_scorecard')}/delays")
    return comparison.fair_scorecard(comparison.with_case(delays, t.letters, stays_in_scope(t)))


FAIR_SCORECARD_SQL = f"""WITH {DELAYS_CTE},
cases AS (
  SELECT d.specialty, (d.validation_delay = 0)::INT AS same_day, dayofweek(d.discharged_on) AS weekday,
         (SELECT stay_type FROM stays s WHERE s.stay_id = l.stay_id) AS stay_type,
         (SELECT CASE WHEN min(nights) >= 8 THEN 8 WHEN min(nights) >= 2 THEN 2 ELSE 1 END FROM eligible_stays e
          WHERE e.stay_id = l.stay_id AND CAST(e.discharged_at AS DATE) = d.discharged_on) AS nights
  FROM letter_delays d JOIN letters l ON l.letter_id = d.letter_id WHERE d.specialty IS NOT NULL
),
rates AS (SELECT nights, weekday, stay_type, avg(same_day) AS rate FROM cases GROUP BY nights, weekday, stay_type)
SELECT specialty, count(*) AS total, sum(same_day) AS j0, 100.0::DOUBLE * sum(same_day) / count(*) AS j0_pct,
       sum(rate) AS expected,
       CASE WHEN sum(rate) > 0 THEN 100 * sum(same_day) / sum(rate) * (SELECT avg(same_day) FROM cases) END AS fair_pct
FROM cases JOIN rates USING (nights, weekday, stay_type) GROUP BY specialty"""


def rank_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's rank and median delay with their range of uncertainty."""
    delays = period_analysis(HospitalTables(spark, data_dir)).delays
    return comparison.rank_certainty(materialize(delays, f"{run_folder(spark, 'rank_certainty')}/delays"))


def unit_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients present in each unit on each day of two years."""
    t = HospitalTables(spark, data_dir)
    present = materialize(occupancy.presences(t.stays, t.segments, *OBSERVED), run_folder(spark, "unit_occupancy"))
    return occupancy.daily_occupancy(present)


UNIT_OCCUPANCY_SQL = """WITH present AS (
  SELECT stay_id, unit_code, entered_at AS since,
         CASE WHEN left_at IS NOT NULL THEN left_at WHEN is_last = 1 THEN TIMESTAMP '2025-01-01' END AS until
  FROM segments
  WHERE unit_code IS NOT NULL AND stay_id IN (SELECT stay_id FROM stays WHERE deleted <> 1)
),
cut AS (
  SELECT DISTINCT stay_id, unit_code, day, greatest(since, CAST(day AS TIMESTAMP)) AS since,
         least(until, CAST(day + 1 AS TIMESTAMP)) AS until
  FROM (SELECT *, CAST(unnest(range(date_trunc('day', greatest(since, TIMESTAMP '2023-01-01')),
                                    least(until, TIMESTAMP '2025-01-01'), INTERVAL 1 DAY)) AS DATE) AS day
        FROM present WHERE until > since)
),
moments AS (SELECT unit_code, day, since AS moment FROM cut UNION SELECT unit_code, day, until FROM cut),
steps AS (SELECT *, lead(moment) OVER (PARTITION BY unit_code, day ORDER BY moment) AS next_moment FROM moments),
counted AS (
  SELECT s.unit_code, s.day, s.moment, s.next_moment, count(DISTINCT c.stay_id) AS present
  FROM steps s LEFT JOIN cut c ON c.unit_code = s.unit_code AND c.day = s.day AND c.since <= s.moment AND c.until > s.moment
  WHERE s.next_moment IS NOT NULL GROUP BY s.unit_code, s.day, s.moment, s.next_moment
)
SELECT unit_code, day, coalesce(max(present) FILTER (WHERE moment = CAST(day AS TIMESTAMP)), 0) AS at_start, max(present) AS peak,
       sum(present * (epoch_us(next_moment) - epoch_us(moment))) / 3600000000 AS hours
FROM counted GROUP BY unit_code, day"""


def recover_delivery_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter deliveries without a known stay number and the stay that fits them.

    All letter deliveries are written beside it, with each found number in place of the lost one.
    """
    t = HospitalTables(spark, data_dir)
    folder = run_folder(spark, "recover_delivery_stays")
    letters = recovery.recover_stays(filter_letter_deliveries(t.deliveries), t.stays, t.segments, t.patients)
    lost = materialize(letters.where("lost"), f"{folder}/candidates")
    found = lost.withColumn("stay_no", F.coalesce("found_stay_no", "stay_no"))
    columns = t.deliveries.columns
    letters.where("NOT lost").select(*columns).unionByName(found.select(*columns)).write.parquet(f"{folder}/deliveries")
    return lost.select("document_id", "recipient_id", "sent_on", "stay_no", "patient_no", "candidates", "found_stay_no")


RECOVER_DELIVERY_STAYS_SQL = """WITH
lost AS (
  SELECT row_number() OVER () AS k, *, CASE WHEN regexp_full_match(trim(patient_no), '[+-]?[0-9]+([.]0*)?')
                                            THEN try_cast(split_part(trim(patient_no), '.', 1) AS BIGINT) END AS patient_key
  FROM deliveries
  WHERE document_type = 'Lettre de liaison' AND (stay_no IS NULL OR stay_no NOT IN (SELECT stay_no FROM stays))
),
live AS (
  SELECT s.stay_id, s.stay_no, CAST(s.admitted_at AS DATE) AS admitted_on,
         CASE WHEN regexp_full_match(trim(p.patient_no), '[+-]?[0-9]+([.]0*)?')
              THEN try_cast(split_part(trim(p.patient_no), '.', 1) AS BIGINT) END AS patient_key
  FROM stays s JOIN patients p USING (patient_id) WHERE s.deleted <> 1
),
fits AS (
  SELECT l.k, count(*) AS candidates, min(s.stay_no) AS one
  FROM lost l JOIN live s ON s.patient_key = l.patient_key
  WHERE (l.admitted_on IS NOT NULL OR l.discharged_on IS NOT NULL)
    AND (l.admitted_on IS NULL OR l.admitted_on = s.admitted_on)
    AND (l.discharged_on IS NULL OR EXISTS (
      SELECT 1 FROM segments g WHERE g.stay_id = s.stay_id AND g.is_last = 1 AND CAST(g.left_at AS DATE) = l.discharged_on))
  GROUP BY l.k
)
SELECT document_id, recipient_id, sent_on, stay_no, patient_no, coalesce(candidates, 0) AS candidates,
       CASE WHEN candidates = 1 THEN one END AS found_stay_no
FROM lost LEFT JOIN fits USING (k)"""


def research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter delays without identifiers, in groups of at least five patients.

    Pseudonyms use a secret drawn for this release, which is kept nowhere.  The
    number of withheld letters is written beside the released table.
    """
    folder = run_folder(spark, "research_extract")
    delays = materialize(period_analysis(HospitalTables(spark, data_dir)).delays, f"{folder}/delays")
    periods = materialize(release.release_periods(delays, LEAST_PERSONS), f"{folder}/periods")
    periods.agg(F.count_if(F.col("period").isNull()).alias("withheld")).write.parquet(f"{folder}/withheld")
    return materialize(release.released_rows(periods, secrets.token_hex(32)), f"{folder}/released")
