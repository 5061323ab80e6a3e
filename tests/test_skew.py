"""A patient holding a third of all stays and letters: results stay exact and
the letter-to-stay matching does not emit every pair of that patient."""

import os

import pytest
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES
from letterlag.operators.pairing import orphan_pairs
from letterlag.plans import cohort_sql
from letterlag.plans.cohort import cohort_by_period, letters_in_scope, stays_in_scope
from letterlag.sources.tables import SCHEMAS, HospitalTables
from oracle import assert_same, duck

HOT = 424242


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_mid, tmp_path_factory):
    """The sf0.01 tables with one made-up patient owning every third stay and
    letter; each table is written as one parquet file per name."""
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(sf_mid, f"{name}.parquet"))
        if name == "stays":
            df = df.withColumn("patient_id", F.when(F.col("stay_id") % 3 == 0, F.lit(HOT))
                               .otherwise(F.col("patient_id")))
        if name == "letters":
            df = df.withColumn("patient_id", F.when(F.col("letter_id") % 3 == 0, F.lit(HOT))
                               .otherwise(F.col("patient_id")))
            # More letters naming no stay, so the hot patient has many to match.
            df = df.withColumn("stay_id", F.when(F.col("letter_id") % 3 == 0, F.lit(None).cast("long"))
                               .otherwise(F.col("stay_id")))
        if name == "patients":
            df = df.unionByName(spark.createDataFrame([(HOT, "0000424242", None)], SCHEMAS["patients"]))
        folder = os.path.join(out, f"{name}.parquet.d")
        df.coalesce(1).write.parquet(folder)
        part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        os.rename(os.path.join(folder, part), os.path.join(out, f"{name}.parquet"))
    return out


def test_hot_patient_cohort_is_exact(spark, skewed_dir):
    t = HospitalTables(spark, skewed_dir)
    cohort = cohort_by_period(t, "2023-01-01", "2025-01-01")
    assert cohort.where(F.col("patient_no") == "0000424242").count() > 0
    assert_same(cohort, duck(skewed_dir), cohort_sql.COHORT_BY_PERIOD_SQL)


def test_hot_patient_pairs_are_not_all_emitted(spark, skewed_dir):
    t = HospitalTables(spark, skewed_dir)
    letters, stays = letters_in_scope(t), stays_in_scope(t)
    hot_letters = letters.where((F.col("patient_id") == HOT) & F.col("stay_id").isNull()
                                & F.col("author_known"))
    hot_stays = stays.where((F.col("patient_id") == HOT) & (F.col("stay_type") == 1))
    all_pairs = hot_letters.count() * hot_stays.count()
    emitted = orphan_pairs(letters, stays, DEFAULT_RULES).where(F.col("patient_id") == HOT).count()
    assert all_pairs > 100_000
    print(f"hot patient: {emitted} candidate pairs emitted of {all_pairs} possible")
    assert emitted < all_pairs / 20, (emitted, all_pairs)
