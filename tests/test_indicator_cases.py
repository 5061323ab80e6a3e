"""Hand-worked cases of the scorecard, the pairing rules, the weekday profile
and delivery deduplication."""

import datetime as dt

from pyspark.sql import functions as F

from letterlag.operators import deliveries, indicators, letters, pairing

DELAYS = "specialty string, validated_on date, validation_delay int, send_delay int, validation_to_send int"
MONDAY = dt.date(2024, 3, 4)


def _flags(spark, rows, schema, condition):
    """Whether each row meets the condition, in order."""
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], f"n int, {schema}")
    return [r["ok"] for r in df.select("n", condition.alias("ok")).orderBy("n").collect()]


def test_service_scorecard(spark):
    rows = [("CARDIOLOGY", 0, 1), ("CARDIOLOGY", 0, 2), ("CARDIOLOGY", 3, 4), ("CARDIOLOGY", 1, 9),
            ("BURNS", 0, 5), ("BURNS", 2, 6),                  # the same share as CARDIOLOGY
            ("GERIATRICS", 1, 7), ("GERIATRICS", 2, 7), ("GERIATRICS", 4, 8),  # none on discharge day
            (None, 0, 100)]                                    # without a service: left out
    delays = spark.createDataFrame([(s, MONDAY, v, d, d - v) for s, v, d in rows], DELAYS)
    card = indicators.service_scorecard(delays)
    got = {r["specialty"]: r.asDict() for r in card.collect()}
    assert got == {
        "BURNS": dict(specialty="BURNS", total=2, j0=1, j0_pct=50.0, mean_send=5.5, median_send=5.5,
                      mean_send_j0=5.0, median_send_j0=5.0, rank=1),
        "CARDIOLOGY": dict(specialty="CARDIOLOGY", total=4, j0=2, j0_pct=50.0, mean_send=4.0, median_send=3.0,
                           mean_send_j0=1.5, median_send_j0=1.5, rank=2),
        "GERIATRICS": dict(specialty="GERIATRICS", total=3, j0=0, j0_pct=0.0, mean_send=7.3, median_send=7.0,
                           mean_send_j0=None, median_send_j0=None, rank=3),
    }


def test_service_affinity(spark):
    rows = [
        ("Cardiology", "CARDIOLOGY  ", None, None),     # the author's centre, but for case and trailing spaces
        ("Cardiology", "Burns", "cardiology", None),    # a folder's centre
        ("Neurosurgery ", "Burns", "Burns", "SPINE CLINIC"),
        ("Anaesthesia", None, None, "obstetrics "),
        ("Anaesthesia", None, None, "Spine clinic"),    # the other exception's folder
        (" Cardiology", "Cardiology", None, None),      # a leading space counts
        (None, None, None, None),
    ]
    assert _flags(spark, rows, "centre_long string, author_centre string, folder_centre string, folder_label string",
                  pairing.with_service_affinity()) == [True, True, True, True, False, False, False]


def test_document_type(spark):
    rows = [
        (1, "00209", "101A"),
        (0, "00209", "101A"),     # not mailed
        (1, "00082", "601r "),    # a transfer letter of a listed unit
        (1, "00082", "101A"),
        (0, "00082", "602R"),
        (1, "00082", None),
        (None, "00209", "101A"),
        (1, "00001", "601R"),
    ]
    assert _flags(spark, rows, "is_mail int, type_code string, last_unit string",
                  pairing.filter_document_type()) == [True, False, True, False, False, False, False, False]


def test_specialty_rules(spark):
    rows = [
        ("discharge letter - stroke unit b ", None, "BURNS", "NEUROLOGY"),
        ("Discharge letter - Recovery room", "Thoracic surgery", "BURNS", "THORACIC SURGERY"),
        ("Discharge letter - Recovery room", "Obstetrics", "BURNS", "BURNS"),
        ("Emergency letter", "Thoracic surgery", "BURNS", "EMERGENCY"),
        ("Another form", None, "BURNS", "BURNS"),
        (None, None, None, None),
    ]
    got = _flags(spark, [r[:3] for r in rows], "form_label string, folder_label string, folder_centre string",
                 letters.classify_specialty())
    assert got == [r[3] for r in rows]


def test_weekday_profile(spark):
    def on(days, to_send):
        return (None, MONDAY + dt.timedelta(days), 0, 0, to_send)

    rows = [on(0, 1), on(7, -3), on(0, -4), on(2, 0), on(2, None), on(5, 1), on(6, 1)]
    got = indicators.weekday_profile(spark.createDataFrame(rows, DELAYS)).orderBy("weekday_no")
    # Two Mondays count; the third is too early, a Wednesday has no delay, weekends are left out.
    assert [r["n"] for r in got.collect()] == [2, None, 1, None, None, None, None]


def test_dedupe_deliveries(spark):
    def row(document, recipient, stay, sent):
        return (document, recipient, stay, None if sent is None else MONDAY + dt.timedelta(sent))

    rows = [row("a", "r2", 1, 0), row("a", "r1", 1, 3), row("a", "r3", 1, 3),      # latest day, smaller recipient
            row("b", "r1", 2, 9), row("b", "r2", 2, None),                          # a missing date goes first
            row(None, "r2", 3, 1), row(None, "r1", 3, 1), row(None, "r1", 3, 2),    # without id: by stay and day
            row(None, "r5", None, None), row(None, "r4", None, None)]               # nulls are one key
    given = spark.createDataFrame(rows, "document_id string, recipient_id string, stay_no long, sent_on date")
    full = given.select(*given.columns, *(F.lit(None).cast("string").alias(c)
                                          for c in deliveries.DELIVERY_COLUMNS if c not in given.columns))
    got = deliveries.dedupe_deliveries(full).select(*given.columns).collect()
    assert {tuple(r) for r in got} == {rows[1], rows[4], rows[6], rows[7], rows[9]}
    assert len(got) == 5
