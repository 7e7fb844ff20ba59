"""Packing indivisible groups of documents into as few shards as possible.

Documents of one group (all copies of a text, all pages of a site) must share
a shard.  Groups enter in decreasing size, each into the shard with the least
free space that still takes it, found in a balanced tree; a new shard opens
when none does (best fit decreasing).

Groups of equal size are interchangeable, so the packing works on sizes and
their counts, not on groups.  Sizes are rounded up to ten significant bits,
which costs under 0.1 % of the space and leaves at most about 1,000 sizes per
power of two, however many groups there are.  Only this table of counts meets
in one place; numbering the groups of a size, and looking up their shards,
are joins and windows over bounded blocks.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.positions import number_rows
from tracklake.sinks.staging import stage

# Groups of one size that a single window orders.
BLOCK = 1 << 16


class FreeSpace:
    """Shards ordered by free space, as a treap: a search tree with random heap priorities."""

    def __init__(self) -> None:
        self._root = None
        self._random = random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _join(self, left, right):
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._join(left[3], right)
            return left
        right[2] = self._join(left, right[2])
        return right

    def add(self, free: int, shard: int) -> None:
        """Insert a shard with its free space."""
        left, right = self._split(self._root, (free, shard))
        self._root = self._join(self._join(left, [(free, shard), self._random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free space, shard) of the fullest shard with room for ``size``."""
        left, right = self._split(self._root, (size, -1))
        if right is None:
            self._root = left
            return None
        found = right
        while found[2] is not None:
            found = found[2]
        _, right = self._split(right, (found[0][0], found[0][1] + 1))
        self._root = self._join(left, right)
        return found[0]


def pack(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Pack ``counts[size]`` items of each size; return runs (size, first, count, shard).

    A run says that the items ``first`` to ``first + count - 1`` of a size go
    to a shard.  Items above the capacity get a shard each.  A shard takes as
    many items of one size in a row as fit, because after each of them it is
    still the tightest.
    """
    runs, tree, shards = [], FreeSpace(), 0
    for size in sorted(counts, reverse=True):
        first, left = 0, counts[size]
        while left:
            found = tree.take_tightest(size)
            if found is None:
                found, shards = (max(capacity, size), shards), shards + 1
            free, shard = found
            taken = min(left, free // size)
            runs.append((size, first, taken, shard))
            first, left = first + taken, left - taken
            if free > taken * size:
                tree.add(free - taken * size, shard)
    return runs


def pack_evenly(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Pack into at most ``shards`` shards of the smallest capacity that allows it.

    The capacity is found by halving.  An item above the fair share is alone
    in its shard, and the others share the remaining shards evenly.
    """
    low, high = 0, sum(size * n for size, n in counts.items())
    best = pack(counts, high)
    while high - low > 1:
        middle = (low + high) // 2
        # Too many shards are plain from the total, without packing.
        small = sum(size * n for size, n in counts.items() if size <= middle)
        alone = sum(n for size, n in counts.items() if size > middle)
        runs = pack(counts, middle) if alone + small / middle <= shards else None
        if runs is not None and max(r[3] for r in runs) < shards:
            best, high = runs, middle
        else:
            low = middle
    return best


def rounded_size(size: Column) -> Column:
    """``size`` rounded up to ten significant bits; sizes to 1,024 stay exact."""
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(size)) - 11, F.lit(0))).cast("bigint")
    return (F.ceil(size / step) * step).cast("bigint")


def assign_shards(rows: DataFrame, group: str, size: str, *, capacity: int | None = None, shards: int | None = None) -> DataFrame:
    """Add ``shard`` (int, from 0): rows of one ``group`` share a shard.

    Give either the ``capacity`` of a shard, to use as few as possible, or
    the number of ``shards``, to fill them evenly.  A group above the
    capacity gets a shard of its own.  Sizes must be positive.  Null is a
    group like any other, no rows give no shards, and the input may hold any
    columns besides ``_group``, ``_size`` and ``shard``.
    """
    if (capacity is None) == (shards is None):
        raise ValueError("give either capacity or shards")
    keyed = F.xxhash64("_group")
    groups = stage(
        rows.groupBy(F.col(group).alias("_group")).agg(F.sum(size).alias("_bytes"))
        .select("_group", rounded_size(F.col("_bytes")).alias("_size"), keyed.alias("_hash")),
        "shard-groups",
    )
    counts = {r[0]: r[1] for r in groups.groupBy("_size").count().collect()}
    runs = pack(counts, capacity) if capacity is not None else pack_evenly(counts, shards)

    places = number_rows(
        groups, by=["_size"], order=[("_hash", True), ("_group", True)],
        buckets=[(F.shiftright("_hash", 54), True)], out="_place",
    ).select("_size", F.floor((F.col("_place") - 1) / BLOCK).alias("_block"), (F.col("_place") - 1).alias("_place"), "_group", F.lit(None).cast("int").alias("shard"))
    last = F.floor((F.col("_first") + F.col("_count") - 1) / BLOCK)
    starts = (
        rows.sparkSession.createDataFrame(runs, "_size bigint, _first bigint, _count bigint, shard int")
        .withColumn("_block", F.explode(F.sequence(F.floor(F.col("_first") / BLOCK), last)))
        .select("_size", "_block", F.greatest("_first", F.col("_block") * BLOCK).alias("_place"), F.lit(None).cast(groups.schema["_group"].dataType).alias("_group"), "shard")
    )
    # Each group takes the shard of the last run that starts at or before it.
    block = Window.partitionBy("_size", "_block").orderBy("_place", F.col("shard").asc_nulls_last())
    told = places.withColumn("_is_group", F.lit(True)).unionByName(starts.withColumn("_is_group", F.lit(False)))
    found = told.withColumn("shard", F.last("shard", ignorenulls=True).over(block)).where("_is_group")
    # Written first: a join of two plain shuffles can split a group that holds many rows.
    found = stage(found.select("_group", "shard"), "shard-assignment")
    return rows.join(found, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")


def number_slots(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Add ``slot`` (from 0, without gaps) to the rows of each ``shard``, in an order shuffled by ``identity``."""
    hashed = rows.withColumn("_hash", F.xxhash64(*identity))
    placed = number_rows(
        hashed, by=["shard"], order=[("_hash", True), *[(c, True) for c in identity]],
        buckets=[(F.shiftright("_hash", 52), True)], out="slot",
    )
    return placed.withColumn("slot", F.col("slot") - 1).drop("_hash")


def shard_texts(docs: DataFrame, shards: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    Equal texts share a shard.  Returns ``id_col``, ``size`` (UTF-8 bytes
    plus one for the separator), ``text_crc32``, ``shard`` and ``slot``.  A
    null text counts as an empty one; repeated rows each keep a place; texts
    of any length count whole, and one above the fair share is alone in its
    shard with its copies.  An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.col(id_col), (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(body, 256)).alias("_digest"),
    )
    placed = assign_shards(stage(sized, "sized-texts"), "_digest", "size", shards=shards)
    return number_slots(placed, [id_col, "_digest"]).drop("_digest")
