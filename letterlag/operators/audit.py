"""Letters and deliveries that the delay reports leave out, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.identifiers import numeric_key
from letterlag.functions.text import SEND_STATUS_LABELS, ehr_key
from letterlag.operators.deliveries import filter_letter_deliveries
from letterlag.operators.pairing import (filter_alive_at_discharge, filter_document_type, link_pairs, orphan_pairs,
                                         with_service_affinity, within_validation_window)

# What a letter's best pair with a stay fails at, in the order of the tests.
PAIR_OUTCOMES = ("document_type", "window", "service", "deceased", "incomplete")


def _any(condition: Column) -> Column:
    return F.max(F.coalesce(condition, F.lit(False)))


def letters_without_send(cohort: DataFrame, letters: DataFrame, deliveries: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cohort letters that neither the outbox nor the gateway has sent to anyone.

    The gateway's log is reduced to one row per stay number before it meets
    the letters, so a stay number with many deliveries costs no more.
    """
    outbox = cohort.groupBy("letter_id").agg(
        F.to_date(F.min("validated_at")).alias("validated_on"),
        _any(F.col("send_status") == SEND_STATUS_LABELS[4]).alias("sent"),
        _any(F.col("send_status") == SEND_STATUS_LABELS[3]).alias("failed"),
        F.max("ehr_sent_on").alias("last"))
    by_stay = (filter_letter_deliveries(deliveries, rules).where(F.col("stay_no") > 0).groupBy(F.col("stay_no").alias("matched_stay_no"))
               .agg(_any(F.col("status") == rules.success_status).alias("gw_sent"),
                    _any(F.col("status") == rules.failed_status).alias("gw_failed"),
                    F.max("sent_on").alias("gw_last")))
    gateway = (cohort.select("letter_id", "matched_stay_no").distinct().join(by_stay, "matched_stay_no")
               .groupBy("letter_id").agg(F.max("gw_sent").alias("gw_sent"), F.max("gw_failed").alias("gw_failed"),
                                         F.max("gw_last").alias("gw_last")))
    unsent = outbox.join(gateway, "letter_id", "left").where(~F.col("sent") & ~F.coalesce("gw_sent", F.lit(False)))
    return unsent.join(letters.select("letter_id", "centre_code"), "letter_id").select(
        "letter_id", "centre_code", "validated_on",
        (F.col("failed") | F.coalesce("gw_failed", F.lit(False))).alias("failed"),
        F.greatest("last", "gw_last").alias("last_send_on"))


def misaddressed_deliveries(deliveries: DataFrame, stays: DataFrame, patients: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Letter deliveries whose patient number is that of no patient with their stay number."""
    owners = (stays.join(patients, "patient_id").select("stay_no", numeric_key("patient_no").alias("patient_key"))
              .where(F.col("patient_key").isNotNull()).distinct())
    expected = owners.groupBy("stay_no").agg(F.min("patient_key").alias("expected_key"))
    # No stay has a number below 1, but many deliveries do; they would all meet in one task.
    letters = filter_letter_deliveries(deliveries.where("stay_no > 0"), rules).withColumn(
        "patient_key", numeric_key("patient_no"))
    # Few rows pass the first comparison; only they are held against all owners of the number.
    return (letters.join(expected, "stay_no").where(F.col("patient_key") != F.col("expected_key"))
            .join(owners, ["stay_no", "patient_key"], "left_anti")
            .select("document_id", "recipient_id", "recipient_role", "channel", "sent_on", "status", "stay_no",
                    "patient_key", "expected_key"))


def _pair_progress(rules: Rules) -> Column:
    """How many of the pair rules a (letter, stay) pair passes before the first that it fails."""
    tests = (filter_document_type(rules), within_validation_window(rules), with_service_affinity(rules),
             filter_alive_at_discharge())
    progress = F.when(~F.coalesce(tests[0], F.lit(False)), 0)
    for k, test in enumerate(tests[1:], start=1):
        progress = progress.when(~F.coalesce(test, F.lit(False)), k)
    return progress.otherwise(len(tests)).alias("progress")


def _unplaced_pairs(letters: DataFrame, stays: DataFrame, rules: Rules) -> DataFrame:
    """Letters naming no stay with up to two stays of their patient, one of them in a unit with transfer letters.

    Whether such a letter has a stay at all, and one that fits its type,
    depends on nothing else, so a patient's other stays need not be paired.
    """
    units = [u.rstrip(" ").lower() for u in rules.site.transfer_units]
    kinds = (stays.where(F.col("stay_type").isin(*rules.matched_stay_types))
             .groupBy("patient_id", F.coalesce(ehr_key("last_unit").isin(*units), F.lit(False)).alias("_transfer"))
             .agg(F.min("last_unit").alias("last_unit")))
    return letters.where(F.col("stay_id").isNull() & F.col("author_known")).join(kinds, "patient_id").select(
        "letter_id", filter_document_type(rules).cast("int").alias("progress"))


def letter_exclusions(letters: DataFrame, validated: DataFrame, eligible: DataFrame, stays: DataFrame,
                      included: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every letter with ``outcome``: included in the cohort, or the first rule that leaves it out.

    ``validated`` holds first validations, ``eligible`` and ``stays`` what the
    cohort pairs, ``included`` the letters of its valid rows.
    """
    progress = (link_pairs(eligible, stays).select("letter_id", _pair_progress(rules))
                .unionByName(orphan_pairs(eligible, stays, rules).select("letter_id", _pair_progress(rules)))
                .unionByName(_unplaced_pairs(eligible, stays, rules))
                .groupBy("letter_id").agg(F.max("progress").alias("progress")))
    yes = F.lit(True)
    rows = (letters.select("letter_id", "centre_code", "deleted")
            .join(validated.select("letter_id", yes.alias("validated")), "letter_id", "left")
            .join(eligible.select("letter_id").distinct().withColumn("eligible", yes), "letter_id", "left")
            .join(progress, "letter_id", "left")
            .join(included.select("letter_id").distinct().withColumn("included", yes), "letter_id", "left"))
    outcome = (F.when(F.col("deleted").isNull() | (F.col("deleted") != 0), "deleted")
               .when(F.col("validated").isNull(), "not_validated")
               .when(F.col("eligible").isNull(), "form_or_patient")
               .when(F.col("progress").isNull(), "no_stay")
               .when(F.col("included"), "included")
               .otherwise(F.get(F.array(*map(F.lit, PAIR_OUTCOMES)), F.col("progress"))))
    return rows.select("letter_id", "centre_code", outcome.alias("outcome"))
