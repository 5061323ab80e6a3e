"""Calendar arithmetic on zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000

# French weekday names, Monday first, as shown in the weekday profile.
WEEKDAY_NAMES = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_delay(end: Column | str, start: Column | str) -> Column:
    """Signed number of midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def midnight(day: Column | str) -> Column:
    """A date (or the day of a timestamp) at 00:00, as a zone-less timestamp."""
    return F.to_date(col(day)).cast("timestamp_ntz")


def days_after_midnight(ts: Column | str, days: int) -> Column:
    """Midnight of the day of ``ts`` shifted by ``days``."""
    return F.date_add(F.to_date(col(ts)), days).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (null if either is null)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def send_offset(sent_on: Column | str, discharged_at: Column | str) -> Column:
    """Send day at 00:00 minus the discharge time, in microseconds."""
    return micros_between(col(discharged_at), midnight(sent_on))


def floor_days(micros: Column) -> Column:
    """Whole days in a signed microsecond span, rounded towards minus infinity."""
    return F.floor(micros / F.lit(float(DAY_MICROS))).cast("long")


def nights(entered_at: Column | str, admitted_at: Column | str,
           discharged_at: Column | str) -> Column:
    """Midnights from the later of first entry and admission to discharge.

    Null when any input is null (unlike ``greatest``, which skips nulls).
    """
    entered, admitted, discharged = col(entered_at), col(admitted_at), col(discharged_at)
    return (F.when(entered >= admitted, day_delay(discharged, entered))
            .when(entered < admitted, day_delay(discharged, admitted))
            .cast("int"))


def month_name(ts: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(col(ts), "MMMM")


def weekday_no(day: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(col(day))


def weekday_name(day: Column | str) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_no(day) + 1)


def format_day(day: Column | str) -> Column:
    """``dd/mm/yyyy`` text, the export format of dates."""
    return F.date_format(col(day), "dd/MM/yyyy")


def parse_iso(text: Column | str) -> Column:
    """ISO local date-time text to a zone-less timestamp; malformed text gives null."""
    return col(text).try_cast("timestamp_ntz")


def parse_day(text: Column | str) -> Column:
    """``d/m/yyyy`` text to a date; malformed text gives null."""
    return F.try_to_timestamp(col(text), F.lit("d/M/yyyy")).cast("date")
