"""The delay analysis on extracts of other systems, whose columns carry other names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.dates import parse_day
from letterlag.operators.reconcile import ANALYSIS_COLUMNS, DELIVERY_INPUT_COLUMNS, letter_delays

TYPES = {"stay_no": "long", "matched_stay_no": "long", "letter_id": "long", "validation_delay": "int",
         "entered_at": "timestamp_ntz", "discharged_at": "timestamp_ntz", "validated_at": "timestamp_ntz",
         "discharged_on": "date", "sent_on": "date"}


def _value(name: str, given: Column, kind: str) -> Column:
    """A text value in its type; unreadable text is null.  Outbox send days are ``dd/mm/yyyy``."""
    if name == "ehr_sent_on" and kind == "string":
        return parse_day(given)
    return given.try_cast(TYPES.get(name, "date" if name == "ehr_sent_on" else "string"))


def _mapped(extract: DataFrame, names: Mapping[str, str], needed: tuple[str, ...]) -> DataFrame:
    # By place, as Spark finds names in any case.
    by_place = extract.toDF(*[f"c{k}" for k in range(len(extract.columns))])
    places = {n: f"c{extract.columns.index(names[n])}" for n in needed}
    kinds = dict(by_place.dtypes)
    return by_place.select(*[_value(n, F.col(c), kinds[c]).alias(n) for n, c in places.items()])


def delays_from_extracts(letters: DataFrame, deliveries: DataFrame, letter_columns: Mapping[str, str],
                         delivery_columns: Mapping[str, str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The delay table of a letter extract and a delivery extract.

    The mappings give the extracts' name of each column the analysis needs,
    compared exactly.  If any is missing, a ValueError names all of them
    before anything is computed.  Further columns and repeated rows change
    nothing.
    """
    missing = [f"{what}: {names.get(n, n)}"
               for what, extract, names, needed in (("letters", letters, letter_columns, ANALYSIS_COLUMNS),
                                                    ("deliveries", deliveries, delivery_columns, DELIVERY_INPUT_COLUMNS))
               for n in needed if names.get(n) not in extract.columns]
    if missing:
        raise ValueError(f"columns missing from the extracts: {', '.join(missing)}")
    return letter_delays(_mapped(letters, letter_columns, ANALYSIS_COLUMNS),
                         _mapped(deliveries, delivery_columns, DELIVERY_INPUT_COLUMNS), rules)
