"""Gap-free positions and running offsets inside large groups.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends a
whole group to one task, and an unpartitioned window sends the whole
table there.  A single search or job can hold a third of all rows, so
positions are computed in two levels instead:

1. rows are cut into buckets by a coarse, order-preserving key (for
   example ``source_pos div 2^20``), bounding the rows per task;
2. a small table of per-bucket counts gets a running sum per group;
3. each row's position is its bucket's offset plus its rank inside the
   bucket.

The per-bucket table has one row per (group, bucket), so its window stays
tiny even for a hot group, and no step holds more than one bucket.  Offsets
are joined by a shuffled hash join, whose partitioning serves the ranking too:
rows are moved once and sorted once at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket stay below this when the bucket key is a dense position.
DEFAULT_BUCKET_WIDTH = 1 << 20


def _sort(col: Column | str, ascending: bool) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.asc() if ascending else c.desc()


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[tuple[str, bool]],
    buckets: Sequence[tuple[Column, bool]],
    out: str = "pos",
) -> DataFrame:
    """Add ``out``: the 1-based gap-free position of each row inside ``by``.

    ``order`` lists (column, ascending) pairs that order rows uniquely in a
    group.  ``buckets`` lists (expression, ascending) pairs that are
    coarsenings of that order: sorting by the buckets and then by ``order``
    must give the same sequence as sorting by ``order`` alone.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    staged = df.select("*", *[expr.alias(n) for (expr, _), n in zip(buckets, names)])
    bucket_order = [_sort(n, asc) for n, (_, asc) in zip(names, buckets)]
    counts = staged.groupBy(*by, *names).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*by).orderBy(*bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *by, *names, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*by, *names).orderBy(*[_sort(c, asc) for c, asc in order])
    return (
        staged.join(offsets.hint("shuffle_hash"), [*by, *names])
        .withColumn(out, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
        .drop(*names, "_offset")
    )


def running_offset(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[tuple[str, bool]],
    size: str,
    buckets: Sequence[tuple[Column, bool]],
    out: str = "offset",
) -> DataFrame:
    """Add ``out``: the sum of ``size`` over the rows before each row in ``by``.

    Same two-level scheme as :func:`number_rows`, for sizes instead of
    counts (the number of issues on each earlier page, for instance).
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    staged = df.select("*", *[expr.alias(n) for (expr, _), n in zip(buckets, names)])
    bucket_order = [_sort(n, asc) for n, (_, asc) in zip(names, buckets)]
    totals = staged.groupBy(*by, *names).agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(*by).orderBy(*bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *by, *names, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    inside = (
        Window.partitionBy(*by, *names)
        .orderBy(*[_sort(c, asc) for c, asc in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        staged.join(offsets.hint("shuffle_hash"), [*by, *names])
        .withColumn(
            out,
            (F.col("_offset") + F.coalesce(F.sum(size).over(inside), F.lit(0))).cast("bigint"),
        )
        .drop(*names, "_offset")
    )
