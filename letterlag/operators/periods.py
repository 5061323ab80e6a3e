"""Discharge periods and the fetch windows they are cut into."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules

PRESET_DAYS = {"last_7_days": 7, "last_30_days": 30, "last_quarter": 90}
PRESETS = ("last_7_days", "last_30_days", "last_quarter", "year_to_date")
DEFAULT_PRESET = "last_30_days"


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def period_condition(ts: Column | str, start: dt.date | str, end: dt.date | str,
                     rules: Rules = DEFAULT_RULES) -> Column:
    """``start 00:00 <= ts <= end 00:00``; the whole end day under corrected
    semantics.  A reversed range is an error."""
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"period starts after it ends: {start} > {end}")
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    if rules.corrected:
        hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
        return (c >= lo) & (c < hi)
    hi = F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz")
    return (c >= lo) & (c <= hi)


def filter_period(df: DataFrame, start: dt.date | str, end: dt.date | str,
                  rules: Rules = DEFAULT_RULES, column: str = "discharged_at") -> DataFrame:
    """Rows whose ``column`` lies in the period; literal bounds on the raw
    timestamp, so file scans can skip row groups."""
    return df.where(period_condition(column, start, end, rules))


def preset_period(preset: str, as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """A named period ending at ``as_of``: the last 7, 30 or 90 days, or
    1 January to ``as_of``."""
    as_of = as_date(as_of)
    if preset == "year_to_date":
        return dt.date(as_of.year, 1, 1), as_of
    if preset not in PRESET_DAYS:
        raise ValueError(f"unknown preset {preset!r}")
    return as_of - dt.timedelta(days=PRESET_DAYS[preset]), as_of


def filter_period_preset(df: DataFrame, preset: str, as_of: dt.date | str,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    start, end = preset_period(preset, as_of)
    return filter_period(df, start, end, rules)


def filter_current_year(df: DataFrame, as_of: dt.date | str,
                        column: str = "discharged_at") -> DataFrame:
    """The calendar year of ``as_of``, used when a period bound is missing."""
    year = as_date(as_of).year
    lo = F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")
    hi = F.lit(dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))


def window_size(days: int) -> int:
    """Fetch window length for a period spanning ``days`` days."""
    if days <= 15:
        return days
    if days <= 45:
        return 15
    if days <= 120:
        return 10
    return 7


def window_of_day(day: Column | str, start: dt.date | str, end: dt.date | str) -> dict[str, Column]:
    """Window number, start and end of the fetch window holding ``day``.

    Windows start every ``size + 1`` days from ``start``; the last is clipped
    at ``end``, so every day of the period lies in exactly one window.  The
    window is computed arithmetically: no table of windows, no join.
    """
    start, end = as_date(start), as_date(end)
    step = window_size((end - start).days) + 1
    offset = F.datediff(F.to_date(F.col(day) if isinstance(day, str) else day), F.lit(start))
    k = F.floor(offset / step).cast("int")
    w_start = F.date_add(F.lit(start), k * step)
    w_end = F.least(F.date_add(w_start, step - 1), F.lit(end))
    return {"window_no": k, "window_start": w_start, "window_end": w_end}


def period_windows(spark, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The windows of a period as rows (window_no, window_start, window_end)."""
    start, end = as_date(start), as_date(end)
    step = window_size((end - start).days) + 1
    n = (end - start).days // step + 1
    return (spark.range(n).select(F.col("id").cast("int").alias("window_no"))
            .withColumn("window_start", F.date_add(F.lit(start), F.col("window_no") * step))
            .withColumn("window_end", F.least(F.date_add("window_start", step - 1), F.lit(end))))


def tag_period_windows(df: DataFrame, start: dt.date | str, end: dt.date | str,
                       day_column: str = "discharged_on") -> DataFrame:
    """Rows whose day lies in the period, labelled with their fetch window."""
    start, end = as_date(start), as_date(end)
    day = F.col(day_column)
    inside = df.where((day >= F.lit(start)) & (day <= F.lit(end)))
    w = window_of_day(day_column, start, end)
    return inside.select("*", *[c.alias(n) for n, c in w.items()])
