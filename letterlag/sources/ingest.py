"""Ingestion into bucketed tables, so the joins on ``stay_id`` need no shuffle.

``stays`` and ``segments`` are joined on ``stay_id`` in every cohort, and the
last-unit window also partitions segments by stay.  Written once as tables
bucketed and sorted by ``stay_id`` with the same bucket count, both sides
arrive already co-partitioned: the sort-merge joins and the window read the
buckets in place, with no exchange.  The other tables are written as plain
tables in the same database so one reader serves them all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlag.operators.sizing import bounded_broadcast
from letterlag.sources.tables import LOOKUP_MAX_ROWS, LOOKUPS, SCHEMAS, read_table

# Tables bucketed by stay, and their bucket column.
BUCKETED = {"stays": "stay_id", "segments": "stay_id"}


def ingest_tables(spark: SparkSession, data_dir: str, database: str, buckets: int) -> list[str]:
    """Write every source table of ``data_dir`` into ``database``; stays and
    segments bucketed by stay.  Returns the table names written."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    written = []
    for name in SCHEMAS:
        df = read_table(spark, data_dir, name)
        writer = df.write.mode("overwrite").format("parquet")
        if name in BUCKETED:
            key = BUCKETED[name]
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"`{database}`.`{name}`")
        written.append(name)
    return written


@dataclass
class CatalogTables:
    """The source tables from a catalog database written by
    :func:`ingest_tables`; the same attributes as ``HospitalTables``."""

    spark: SparkSession
    database: str
    pre_partitioned: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            df = self.spark.table(f"`{self.database}`.`{name}`")
            if name in LOOKUPS:
                df = bounded_broadcast(df, LOOKUP_MAX_ROWS)
            self._cache[name] = df.select(*[F.col(f.name) for f in SCHEMAS[name].fields])
        return self._cache[name]
