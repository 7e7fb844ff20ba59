"""Warehouse tables: read over JDBC in parallel, or from a folder of landed tables.

A :class:`Warehouse`, or a location that starts with ``jdbc:``, is a
database, read with :func:`tracklake.sources.jdbc.read_jdbc_table`.  Any
other location is a folder (local, HDFS or an object store) holding ``{table}.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tracklake.schemas import TABLES
from tracklake.sources.jdbc import read_jdbc_table
from tracklake.sources.landed import table_path


@dataclass(frozen=True)
class Warehouse:
    """A database with what its connections and parallel reads need.

    ``options`` holds the user, the password, TLS settings and any other
    option of Spark's JDBC source.  With a numeric ``partition_column`` a
    table is read in ``num_partitions`` range queries.
    """

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    partition_column: str | None = None
    num_partitions: int = 8


def read_table(spark: SparkSession, location: str | Warehouse, table: str) -> DataFrame:
    """All rows of ``table`` at ``location``, columns and values unchanged."""
    if isinstance(location, str) and location.startswith("jdbc:"):
        location = Warehouse(location)
    if isinstance(location, Warehouse):
        return read_jdbc_table(
            spark, location.url, table, partition_column=location.partition_column,
            num_partitions=location.num_partitions, options=location.options,
        )
    reader = spark.read
    if table in TABLES:
        reader = reader.schema(TABLES[table])
    return reader.parquet(table_path(location, table))
