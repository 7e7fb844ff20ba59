"""Landed parquet tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of landed table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``{folder}/{name}.parquet``).

    The schema is declared, so a scan reads only the columns a query keeps
    and filters reach the parquet reader as pushed predicates.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class Landed:
    """Lazy accessor for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_landed(self.spark, self.folder, name)
