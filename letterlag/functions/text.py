"""Text comparison rules and small value mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outbox recipient status codes and their labels; any other code, or no
# outbox entry at all, reads as "not in the outbox".
SEND_STATUS_LABELS = {1: "A diffuser", 3: "Echec", 4: "Diffuse", 7: "Annule"}
NOT_IN_OUTBOX = "Pas dans boite envoi"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ehr_key(c: Column | str) -> Column:
    """Comparison form of health-record text: the database ignores case and
    trailing spaces when comparing."""
    return F.lower(F.rtrim(col(c)))


def ehr_equals(c: Column | str, value: str) -> Column:
    return ehr_key(c) == F.lit(value.rstrip(" ").lower())


def ehr_same(a: Column | str, b: Column | str) -> Column:
    return ehr_key(a) == ehr_key(b)


def decode_send_status(code: Column | str) -> Column:
    mapping = F.create_map(*[x for k, v in SEND_STATUS_LABELS.items()
                             for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, col(code)), F.lit(NOT_IN_OUTBOX))


def blank_to_null(c: Column | str) -> Column:
    return F.when(col(c) != "", col(c))


def strip_cr(c: Column | str) -> Column:
    return F.regexp_replace(col(c), "\r", "")


def percent(n: Column | str, total: Column | str) -> Column:
    """``100 * n / total`` to one decimal, halves to even; null for total 0."""
    return F.bround(F.try_divide(F.lit(100.0) * col(n), col(total)), 1)


def round1(x: Column | str) -> Column:
    return F.bround(col(x), 1)
