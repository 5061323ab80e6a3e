"""Eligible letters: live, validated letters with patient, form and folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.text import decode_send_status, ehr_equals
from letterlag.operators.sizing import bounded_broadcast, left_join_spread

# Folder links joined with their centres: two organisation lookups, small.
LOOKUP_JOIN_MAX_ROWS = 200_000


def first_validation(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Earliest time each letter reached the validated status.

    A grouped minimum: partial aggregation before the shuffle keeps repeated
    and re-validation events off the network.
    """
    return (history.where((F.col("status_id") == rules.validated_status)
                          & F.col("changed_at").isNotNull())
            .groupBy("letter_id").agg(F.min("changed_at").alias("validated_at")))


def exclude_form_labels(forms: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Form selections whose label names none of the excluded words (any
    case); a missing label is excluded too."""
    label = F.lower(F.col("form_label"))
    keep = reduce(lambda a, b: a & b,
                  [~label.contains(w.lower()) for w in rules.excluded_form_words],
                  F.col("form_label").isNotNull())
    return forms.where(keep)


def attach_folder_centres(letters: DataFrame, folders: DataFrame, centres: DataFrame) -> DataFrame:
    """One row per folder link of each letter's folder, with the link's
    centre label as ``folder_centre``; letters without a folder keep one row."""
    links = folders.select("folder_id", "folder_label", "specialty_code",
                           F.col("centre_code").alias("_folder_centre_code"))
    folder_centres = centres.select(F.col("centre_code").alias("_folder_centre_code"),
                                    F.col("long_label").alias("folder_centre"))
    # Pre-join the two small lookups, then one join against the letters.
    linked = links.join(folder_centres, "_folder_centre_code", "left").drop("_folder_centre_code")
    return letters.join(bounded_broadcast(linked, LOOKUP_JOIN_MAX_ROWS), "folder_id", "left")


def outbox_send_status(letters: DataFrame, outbox: DataFrame) -> DataFrame:
    """Each letter with every outbox recipient entry of its document (or one
    row of nulls), the send day and the decoded send status."""
    entries = outbox.select("document_id", "entry_id", "sent_at", "status_id")
    return (left_join_spread(letters, entries, "document_id", ["letter_id"])
            .withColumn("ehr_sent_on", F.to_date("sent_at"))
            .withColumn("send_status", decode_send_status("status_id")))


ELIGIBLE_LETTER_COLUMNS = ("letter_id", "stay_id", "patient_id", "patient_no", "died_at",
                           "author_centre", "form_label", "type_code", "is_mail",
                           "folder_label", "folder_centre", "document_id", "created_at",
                           "modified_at", "validated_at")


def eligible_letters(letters: DataFrame, patients: DataFrame, forms: DataFrame,
                     folders: DataFrame, centres: DataFrame, history: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live letters with their patient, an allowed form, their first
    validation, authoring centre and folder links.

    Also carries ``author_known``: whether the letter's authoring centre code
    exists, which letters naming no stay require.
    """
    live = letters.where(F.col("deleted") == 0)
    author = centres.select(F.col("centre_code"), F.col("long_label").alias("author_centre"),
                            F.lit(True).alias("author_known"))
    allowed_forms = exclude_form_labels(forms, rules).select(
        "selection_id", "form_label", "type_code", "is_mail")
    joined = (live.join(allowed_forms, "selection_id")
              .join(first_validation(history, rules), "letter_id")
              .join(patients.select("patient_id", "patient_no", "died_at"), "patient_id")
              .join(author, "centre_code", "left"))
    joined = attach_folder_centres(joined, folders, centres)
    return joined.select(*ELIGIBLE_LETTER_COLUMNS,
                         F.coalesce("author_known", F.lit(False)).alias("author_known"))


def classify_specialty(rules: Rules = DEFAULT_RULES) -> Column:
    """Specialty by ordered form-label rules, else the folder centre's label."""
    expr: Column | None = None
    for rule in rules.site.specialty_rules:
        cond = reduce(lambda a, b: a | b, [ehr_equals("form_label", lbl) for lbl in rule.form_labels])
        if rule.folder_label is not None:
            cond = cond & ehr_equals("folder_label", rule.folder_label)
        expr = F.when(cond, F.lit(rule.specialty)) if expr is None else expr.when(cond, F.lit(rule.specialty))
    return F.col("folder_centre") if expr is None else expr.otherwise(F.col("folder_centre"))
