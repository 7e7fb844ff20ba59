"""Parallel reads of whole warehouse tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read all rows of ``table``.

    With a numeric ``partition_column`` the read is split into
    ``num_partitions`` range queries run by executors in parallel; the
    bounds only shape the ranges, every row is read whatever its value
    (rows outside the bounds and null keys land in the edge partitions).
    ``num_partitions`` also caps the number of open connections.
    Credentials and TLS settings go in ``options``.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            bounds = (
                spark.read.format("jdbc")
                .option("url", url)
                .option(
                    "query",
                    f"select min({partition_column}) as lo, max({partition_column}) as hi from {table}",
                )
                .options(**(options or {}))
                .load()
                .first()
            )
            lower_bound = int(bounds["lo"]) if bounds["lo"] is not None else 0
            upper_bound = int(bounds["hi"]) if bounds["hi"] is not None else 0
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(max(upper_bound, lower_bound + 1)))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
