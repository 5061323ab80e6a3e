"""Reconciling send dates between the EHR outbox and the delivery gateway.

Steps, per letter and then per stay:

1. ``closest_outbox_send``: each letter keeps the outbox row sent nearest
   to discharge (one row per letter).
2. ``match_sources``: letters meet the gateway's deliveries to the patient on
   (patient number, stay number), many to many.
3. ``pick_send_source``: each candidate picks the gateway's or the outbox's
   date by closeness to discharge.
4. ``best_send_per_stay``: each stay keeps its closest candidate.
5. ``letter_delays``: every letter of the stay gets that send date, and
   discharge-to-send, discharge-to-validation and validation-to-send delays.

Under legacy semantics closeness uses three different distances, exactly as
the established report computes them; under corrected semantics all three are
whole calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.dates import DAY_MICROS, day_delay, floor_days, send_offset
from letterlag.functions.identifiers import numeric_key
from letterlag.operators.deliveries import filter_patient_recipient
from letterlag.operators.sizing import keep_first

ANALYSIS_COLUMNS = ("patient_no", "stay_no", "matched_stay_no", "entered_at", "discharged_at",
                    "specialty", "validated_at", "validation_delay", "ehr_sent_on", "letter_id")

DELAY_COLUMNS = ("letter_id", "patient_no", "stay_no", "source", "discharged_on",
                 "gateway_sent_on", "ehr_sent_on", "validated_on", "specialty", "send_delay",
                 "validation_delay", "validation_to_send")


def _calendar_distance(sent_on: str, discharged_at: str = "discharged_at") -> Column:
    return F.abs(day_delay(sent_on, discharged_at)).cast("long")


def outbox_distance(rules: Rules = DEFAULT_RULES) -> Column:
    """D1: |send day 00:00 - discharge time| in microseconds (legacy), or
    whole calendar days (corrected)."""
    if rules.corrected:
        return _calendar_distance("ehr_sent_on")
    return F.abs(send_offset("ehr_sent_on", "discharged_at"))


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    """``df`` reduced to ``columns``; a missing one is a clear error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; it has {df.columns}")
    return df.select(*columns)


def closest_outbox_send(cohort: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per letter: the analysis row whose outbox send is nearest to
    discharge; a letter never sent keeps one row.

    The order covers every analysis column, so exact duplicates tie only
    with themselves; deduplicating first would not change the row kept and
    would cost a shuffle of the cohort.
    """
    rows = require_columns(cohort, ANALYSIS_COLUMNS, "cohort").withColumn(
        "_d1", outbox_distance(rules))
    order = ([F.col("_d1").asc_nulls_last(), F.col("ehr_sent_on").asc_nulls_last(),
              F.col("stay_no").asc_nulls_last(), F.col("specialty").asc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in ("patient_no", "matched_stay_no", "entered_at",
                                                     "discharged_at", "validated_at",
                                                     "validation_delay")])
    return keep_first(rows, ["letter_id"], order).select(*ANALYSIS_COLUMNS)


def keyed_letters(closest: DataFrame) -> DataFrame:
    """Letters with integer patient number; rows lacking a key go.  Stay
    number 0 (letters matched by patient under legacy semantics) can never
    meet a delivery and is dropped here, before it becomes a hot join key."""
    return (closest.withColumn("patient_key", numeric_key("patient_no"))
            .where(F.col("patient_key").isNotNull() & F.col("stay_no").isNotNull()
                   & (F.col("stay_no") != 0)))


DELIVERY_INPUT_COLUMNS = ("patient_no", "stay_no", "discharged_on", "sent_on", "stay_type",
                          "recipient_role")


def patient_deliveries(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (patient key, stay, discharge day, send day, stay type) of
    deliveries addressed to the patient."""
    deliveries = require_columns(deliveries, DELIVERY_INPUT_COLUMNS, "deliveries")
    return (filter_patient_recipient(deliveries, rules)
            .select(numeric_key("patient_no").alias("patient_key"), "stay_no",
                    "discharged_on", "sent_on", "stay_type")
            .where(F.col("patient_key").isNotNull() & F.col("stay_no").isNotNull())
            .distinct())


def match_sources(closest: DataFrame, deliveries: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidates: each keyed letter with each patient delivery of the same
    (patient, stay)."""
    left = keyed_letters(closest).select("letter_id", "patient_key", "stay_no", "discharged_at",
                                         "ehr_sent_on")
    right = patient_deliveries(deliveries, rules).select(
        "patient_key", "stay_no", F.col("sent_on").alias("gateway_sent_on"))
    return (left.join(right, ["patient_key", "stay_no"])
            .select("letter_id", F.col("patient_key").alias("patient_no"), "stay_no",
                    "discharged_at", "ehr_sent_on", "gateway_sent_on"))


def _closeness(day: str, rules: Rules) -> Column:
    """D2: floor(|send day 00:00 - discharge| / 1 day), or calendar days."""
    if rules.corrected:
        return _calendar_distance(day)
    return F.floor(F.abs(send_offset(day, "discharged_at")) / F.lit(float(DAY_MICROS))).cast("long")


def pick_send_source(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Source and chosen send day per candidate.

    Legacy semantics: the gateway wins when both days exist and it is at
    least as close; the outbox otherwise; ``none`` when either day is
    missing (the one-source fallback of the established report never fires).
    Corrected semantics: a lone day is used.
    """
    gw, ehr = _closeness("gateway_sent_on", rules), _closeness("ehr_sent_on", rules)
    both = F.col("gateway_sent_on").isNotNull() & F.col("ehr_sent_on").isNotNull() \
        & F.col("discharged_at").isNotNull()
    source = F.when(both & (gw <= ehr), "gateway").when(both, "ehr")
    if rules.corrected:
        source = (source.when(F.col("gateway_sent_on").isNotNull(), "gateway")
                  .when(F.col("ehr_sent_on").isNotNull(), "ehr"))
    source = source.otherwise("none")
    chosen = (F.when(source == "gateway", F.col("gateway_sent_on"))
              .when(source == "ehr", F.col("ehr_sent_on")))
    return candidates.withColumn("source", source).withColumn("chosen_on", chosen)


def chosen_distance(rules: Rules = DEFAULT_RULES) -> Column:
    """D3: |floor((chosen day 00:00 - discharge) / 1 day)|, or calendar days."""
    if rules.corrected:
        return _calendar_distance("chosen_on")
    return F.abs(floor_days(send_offset("chosen_on", "discharged_at")))


def best_send_per_stay(picked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One whole candidate row per stay number: the smallest D3; ties by
    earlier chosen day, gateway before outbox, earlier gateway day, smaller
    patient number."""
    rows = picked.withColumn("d3", chosen_distance(rules))
    source_rank = F.when(F.col("source") == "gateway", 0).when(F.col("source") == "ehr", 1).otherwise(2)
    order = [F.col("d3").asc_nulls_last(), F.col("chosen_on").asc_nulls_last(), source_rank,
             F.col("gateway_sent_on").asc_nulls_last(), F.col("patient_no").asc_nulls_last(),
             F.col("ehr_sent_on").asc_nulls_last(), F.col("letter_id").asc_nulls_last()]
    return keep_first(rows, ["stay_no"], order).select(
        "stay_no", "patient_no", "source", "chosen_on", "gateway_sent_on", "ehr_sent_on", "d3")


def attach_best_send(closest: DataFrame, best: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every keyed letter gets its stay's best send (same patient and stay);
    delays are computed and implausible ones (below ``min_delay_days`` or
    missing) removed."""
    letters = keyed_letters(closest).select(
        "letter_id", F.col("patient_key").alias("patient_no"), "stay_no", "discharged_at",
        "validated_at", "specialty", "ehr_sent_on")
    chosen = best.select("patient_no", "stay_no", "source", "chosen_on", "gateway_sent_on")
    rows = letters.join(chosen, ["patient_no", "stay_no"])
    floor_ = rules.min_delay_days
    return (rows
            .withColumn("send_delay", day_delay("chosen_on", "discharged_at"))
            .withColumn("validation_delay", day_delay("validated_at", "discharged_at"))
            .withColumn("validation_to_send", day_delay("chosen_on", "validated_at"))
            .where((F.col("send_delay") >= floor_) & (F.col("validation_delay") >= floor_))
            .select("letter_id", "patient_no", "stay_no", "source",
                    F.to_date("discharged_at").alias("discharged_on"), "gateway_sent_on",
                    "ehr_sent_on", F.to_date("validated_at").alias("validated_on"), "specialty",
                    "send_delay", "validation_delay", "validation_to_send"))


def letter_delays(cohort: DataFrame, period_deliveries: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The delay table: one row per reconciled cohort letter."""
    closest = closest_outbox_send(cohort, rules)
    picked = pick_send_source(match_sources(closest, period_deliveries, rules), rules)
    best = best_send_per_stay(picked, rules)
    return attach_best_send(closest, best, rules)
