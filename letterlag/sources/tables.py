"""Declared schemas and readers for the source tables.

Health-record extracts, the EHR outbox, the delivery gateway's log and
uploaded stay lists are read with declared schemas, so a drifting extract
fails loudly instead of changing types silently.  Parquet is the default
format; any Spark source that yields these columns (JDBC with
``partitionColumn``, ORC, ...) can be passed to the operators instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterlag.session import materialize


L, S, I, D = T.LongType(), T.StringType(), T.IntegerType(), T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Lookups, fixed size.
    "centres": _schema(("centre_id", L), ("centre_code", S), ("long_label", S),
                       ("short_label", S)),
    "units": _schema(("unit_code", S), ("centre_id", L)),
    "forms": _schema(("selection_id", L), ("form_id", L), ("form_label", S),
                     ("type_code", S), ("is_mail", I)),
    "folders": _schema(("folder_id", L), ("folder_label", S), ("specialty_code", S),
                       ("centre_code", S)),
    # Health record, grows with activity.
    "patients": _schema(("patient_id", L), ("patient_no", S), ("died_at", TS)),
    "stays": _schema(("stay_id", L), ("stay_no", L), ("patient_id", L),
                     ("admitted_at", TS), ("stay_type", I), ("deleted", I)),
    "segments": _schema(("stay_id", L), ("segment_no", S), ("is_last", I),
                        ("unit_code", S), ("entered_at", TS), ("left_at", TS)),
    "letters": _schema(("letter_id", L), ("patient_id", L), ("stay_id", L),
                       ("deleted", I), ("centre_code", S), ("folder_id", L),
                       ("selection_id", L), ("document_id", L), ("created_at", TS),
                       ("modified_at", TS)),
    "letter_history": _schema(("letter_id", L), ("status_id", I), ("changed_at", TS)),
    "outbox": _schema(("entry_id", L), ("outbox_id", L), ("document_id", L),
                      ("sent_at", TS), ("status_id", I)),
    "stay_requests": _schema(("request_id", L), ("list_id", L), ("source_kind", S),
                             ("column_header", S), ("line_no", I), ("raw_value", S)),
}

# The gateway's 30-field delivery record, in its declared order.
DELIVERY_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("document_id", S), ("service", S), ("document_type", S), ("recipient_name", S),
    ("stay_no", L), ("document_status", S), ("channel", S), ("recipient_role", S),
    ("sent_on", D), ("status", S), ("recipient_id", S), ("document_created_on", D),
    ("patient_match", S), ("patient_no", S), ("stay_type", S), ("unit", S),
    ("admitted_on", D), ("discharged_on", D), ("identity_status", S),
    ("shared_record_status", S), ("loinc_code", S), ("has_secure_mail", S),
    ("has_encrypted_mail", S), ("sent_with_cda", S), ("not_sent_reason", S),
    ("site_id", S), ("site_registry_no", S), ("gateway_site_id", S),
    ("gateway_stay_id", S), ("period_no", I),
)
SCHEMAS["deliveries"] = _schema(*DELIVERY_FIELDS)

# The eleven delivery columns the analysis uses.
DELIVERY_COLUMNS = ("document_id", "document_type", "stay_no", "patient_no", "channel",
                    "recipient_role", "recipient_id", "sent_on", "status", "stay_type",
                    "discharged_on")

LOOKUPS = ("centres", "units", "forms", "folders")
# Lookup tables describe the hospital's organisation and stay small; they are
# broadcast only after their row count has been checked against this bound.
LOOKUP_MAX_ROWS = 200_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Columns of ``df`` (any case) cast to the declared schema of table
    ``name``; a missing column is an error, extra columns are dropped."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select(*[F.col(f"`{present[f.name]}`").cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    partition_column: str, lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A source table read from a database in ``partitions`` parallel range
    queries on a numeric column, conformed to the declared schema.  Filters
    and column pruning are pushed into the database queries by Spark."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions,
                         properties=properties or {})
    return conform_table(df, name)


def read_deliveries_raw(spark: SparkSession, path: str) -> DataFrame:
    """The delivery log as stored: column names lower-cased, types untouched."""
    raw = spark.read.parquet(path)
    return raw.toDF(*[c.lower() for c in raw.columns])


def _delivery_fields(raw: DataFrame) -> list[tuple[str, Column | None, Column]]:
    """Per declared field its name, the value as given (None if absent) and the typed value.

    A value that can't be read as the declared type becomes null.  Days given
    as text must be whole ``yyyy-mm-dd`` days.
    """
    present = {c.lower(): c for c in raw.columns}
    out = []
    for name, dtype in DELIVERY_FIELDS:
        if name not in present:
            out.append((name, None, F.lit(None).cast(dtype)))
            continue
        given = F.col(f"`{present[name]}`")
        typed = given.try_cast(dtype)
        if dtype == D and raw.schema[present[name]].dataType == S:
            typed = F.when(given.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"), typed)
        out.append((name, given, typed))
    return out


def conform_deliveries(raw: DataFrame) -> DataFrame:
    """The 30 declared delivery fields in order, one row per row of ``raw``.

    Absent fields and unreadable values are null, extra fields go.
    """
    return raw.select(*[typed.alias(name) for name, _, typed in _delivery_fields(raw)])


def unreadable_fields(raw: DataFrame) -> Column:
    """Sorted names of the fields whose value can't be read as the declared type."""
    checks = [F.when(given.isNotNull() & typed.isNull(), F.lit(name))
              for name, given, typed in sorted(_delivery_fields(raw), key=lambda f: f[0]) if given is not None]
    return F.array_compact(F.array(F.lit(None).cast("string"), *checks))


def load_deliveries(raw: DataFrame, folder: str) -> DataFrame:
    """Loads a delivery log of any column types; one bad value never stops it.

    Readable rows are written typed to ``deliveries`` under ``folder``, the
    others as they came, with ``reasons``, to ``rejects``.  Returns every row
    typed, unreadable values null, with ``valid`` and ``reasons``.
    """
    given = raw.select(*[value.alias(name) for name, value, _ in _delivery_fields(raw) if value is not None],
                       unreadable_fields(raw).alias("reasons"))
    readable = F.size("reasons") == 0
    typed = materialize(conform_deliveries(given.where(readable)), f"{folder}/deliveries")
    rejects = materialize(given.where(~readable), f"{folder}/rejects")
    return typed.select("*", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons")).unionByName(
        rejects.select(*[value.alias(name) for name, _, value in _delivery_fields(rejects)],
                       F.lit(False).alias("valid"), "reasons"))


# Size checks already made, per application, lookup path and its files.
_CHECKED_LOOKUPS: dict[tuple[str, str, int], bool] = {}


def _small_lookup(spark: SparkSession, path: str, df: DataFrame) -> bool:
    key = (spark.sparkContext.applicationId, path, hash(tuple(df.inputFiles())))
    if key not in _CHECKED_LOOKUPS:
        _CHECKED_LOOKUPS[key] = df.limit(LOOKUP_MAX_ROWS + 1).count() <= LOOKUP_MAX_ROWS
    return _CHECKED_LOOKUPS[key]


@dataclass
class HospitalTables:
    """Lazy access to the source tables of one extract folder.

    Lookup tables come back wrapped in a broadcast hint once their row count
    has been checked (once per application); large tables are left to the
    optimizer.
    """

    spark: SparkSession
    data_dir: str
    # Plain files carry no partitioning; see ``sources.ingest`` for tables
    # bucketed by stay.
    pre_partitioned: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, self.data_dir, name)
            if name in LOOKUPS and _small_lookup(self.spark, table_path(self.data_dir, name), df):
                df = F.broadcast(df)
            self._cache[name] = df
        return self._cache[name]

    def files(self) -> list[str]:
        """The files of all tables, which tell one state of the extract from another."""
        return sorted(file for name in SCHEMAS for file in getattr(self, name).inputFiles())

    def with_tables(self, **tables: DataFrame) -> HospitalTables:
        """The same extract with other rows for some of its tables."""
        return replace(self, _cache=self._cache | tables)
