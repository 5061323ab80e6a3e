"""Column expressions and small operators on made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from letterlag.functions.identifiers import digits_id, lenient_id, numeric_key, positive_id, split_ids
from letterlag.functions.text import decode_send_status, percent
from letterlag.operators.periods import period_windows, preset_period, window_size


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_digit_lines(spark):
    values = ["12", "007", "0", "-3", "1.0", "abc", " 42\r", "", None]
    assert _one(spark, digits_id, values) == [12, 7, 0, None, None, None, 42, None, None]
    assert _one(spark, positive_id, values) == [12, 7, None, None, None, None, 42, None, None]


def test_lenient_numbers(spark):
    values = ["12.7", "nan", "0.5", "inf", "1e3", "-4", "x", None, "1000086991.0",
              "12d", "0x1p3", "9007199254740993", "0.99999999999999999999", " 7\r"]
    assert _one(spark, lenient_id, values) == [12, None, None, None, 1000, None, None, None, 1000086991,
                                               None, None, 9007199254740993, None, 7]


def test_comma_separated_list(spark):
    assert _one(spark, split_ids, ["12, 7,x,0,-3,12"]) == [[12, 7, 12]]
    assert sorted(set(_one(spark, split_ids, ["12, 7,x,0,-3,12"])[0])) == [7, 12]


def test_numeric_keys(spark):
    values = ["0001002395", "12.0", "12.5", "T123", "", None, "12.0000001"]
    assert _one(spark, numeric_key, values) == [1002395, 12, None, None, None, None, None]


def test_send_status_labels(spark):
    assert _one(spark, decode_send_status, [1, 3, 4, 7, 9, None], "int") == [
        "A diffuser", "Echec", "Diffuse", "Annule", "Pas dans boite envoi", "Pas dans boite envoi"]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (0, 0)], "n long, total long")
    assert [r[0] for r in df.select(percent("n", "total")).collect()] == [6.2, 33.3, None]


def test_fetch_windows(spark):
    rows = period_windows(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31)).collect()
    assert [(r.window_start, r.window_end) for r in rows] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 16)), (dt.date(2024, 1, 17), dt.date(2024, 1, 31))]
    assert [window_size(d) for d in (0, 15, 16, 45, 46, 120, 121, 730)] == [0, 15, 15, 15, 10, 10, 7, 7]


def test_windows_cover_each_day_once(spark):
    from letterlag.operators.periods import tag_period_windows
    for start, end in [(dt.date(2024, 1, 1), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), dt.date(2024, 2, 2)),
                       (dt.date(2023, 1, 1), dt.date(2024, 12, 31)), (dt.date(2024, 3, 1), dt.date(2024, 6, 29))]:
        days = spark.range((end - start).days + 1).select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias("discharged_on"))
        tagged = tag_period_windows(days, start, end)
        windows = period_windows(spark, start, end)
        joined = tagged.join(windows, ["window_no", "window_start", "window_end"])
        assert joined.count() == (end - start).days + 1
        assert joined.where((F.col("discharged_on") < F.col("window_start"))
                            | (F.col("discharged_on") > F.col("window_end"))).count() == 0


def test_presets():
    as_of = dt.date(2024, 6, 30)
    assert preset_period("last_7_days", as_of) == (dt.date(2024, 6, 23), as_of)
    assert preset_period("last_quarter", as_of) == (dt.date(2024, 4, 1), as_of)
    assert preset_period("year_to_date", as_of) == (dt.date(2024, 1, 1), as_of)


def test_reversed_period_is_an_error(spark):
    import pytest
    from letterlag.operators.periods import filter_period
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2),)], "discharged_at timestamp_ntz")
    with pytest.raises(ValueError):
        filter_period(df, "2024-02-01", "2024-01-01")


def test_iso_timestamps(spark):
    from letterlag.functions.dates import parse_day, parse_iso
    assert _one(spark, parse_iso, ["2024-03-04T14:00:00.123456", "2024-03-04 14:00", "nope", None]) == [
        dt.datetime(2024, 3, 4, 14, 0, 0, 123456), dt.datetime(2024, 3, 4, 14, 0), None, None]
    assert _one(spark, parse_day, ["1/2/2024", "04/03/2024", "32/01/2024", None]) == [
        dt.date(2024, 2, 1), dt.date(2024, 3, 4), None, None]


def test_tables_conform_to_declared_schemas(spark):
    import pytest
    from letterlag.sources.tables import conform_table
    raw = spark.createDataFrame([("7", "U1", "extra")], "CENTRE_ID string, Unit_Code string, x string")
    out = conform_table(raw, "units")
    assert out.dtypes == [("unit_code", "string"), ("centre_id", "bigint")]
    assert out.collect()[0].centre_id == 7
    with pytest.raises(ValueError):
        conform_table(raw.drop("Unit_Code"), "units")


def test_analysis_input_needs_its_columns(spark):
    import pytest
    from letterlag.operators.reconcile import closest_outbox_send
    with pytest.raises(ValueError, match="lacks columns"):
        closest_outbox_send(spark.createDataFrame([(1,)], "letter_id long"))
