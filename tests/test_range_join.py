"""The bucketed (patient, time bucket) join that pairs letters naming no stay
with their patient's stays, against a brute-force join on the patient alone."""

import datetime as dt
import random

from pyspark.sql import functions as F

from letterlag.config import CORRECTED_RULES, DEFAULT_RULES
from letterlag.operators.pairing import orphan_pairs, within_validation_window
from oracle import rows_of_spark


def _random_inputs(spark, seed=7, patients=5, stays=400, letters=600):
    # Made-up stays and letters; a few patients so that each has many stays.
    rnd = random.Random(seed)
    base = dt.datetime(2023, 1, 1)

    def ts(days):
        t = base + dt.timedelta(days=days)
        return t if rnd.random() < 0.2 else t + dt.timedelta(minutes=rnd.randrange(24 * 60))

    stay_rows = []
    for i in range(stays):
        start = rnd.randrange(700)
        length = rnd.choice([0, 1, 2, 5, 20, 60, 300])
        entered = ts(start)
        discharged = ts(start + length)
        stay_rows.append((i, rnd.randrange(patients), 1, entered, discharged))
    letter_rows = [(1000 + j, rnd.randrange(patients), ts(rnd.randrange(-20, 760)))
                   for j in range(letters)]
    stays_df = spark.createDataFrame(
        stay_rows, "stay_id long, patient_id long, stay_type int, last_unit_entered_at timestamp_ntz, "
                   "discharged_at timestamp_ntz")
    letters_df = spark.createDataFrame(letter_rows, "letter_id long, patient_id long, validated_at timestamp_ntz") \
        .withColumn("stay_id", F.lit(None).cast("long")).withColumn("author_known", F.lit(True))
    return stays_df, letters_df


def test_bucketed_join_equals_brute_force(spark):
    stays, letters = _random_inputs(spark)
    for rules in (DEFAULT_RULES, CORRECTED_RULES):
        got = orphan_pairs(letters, stays, rules).where(within_validation_window(rules)) \
            .select("letter_id", "stay_id")
        brute = letters.drop("stay_id").join(stays, "patient_id") \
            .where(within_validation_window(rules)).select("letter_id", "stay_id")
        expected = rows_of_spark(brute)
        assert sum(expected.values()) > 50
        assert rows_of_spark(got) == expected, rules.semantics
