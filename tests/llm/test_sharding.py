"""Packing against plain best fit decreasing; shards and slots of documents."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracklake.llm import sharding


def best_fit(sizes, capacity):
    """Free space per shard after plain best fit decreasing."""
    free = []
    for size in sorted(sizes, reverse=True):
        fits = [(f, i) for i, f in enumerate(free) if f >= size]
        if fits:
            free[min(fits)[1]] -= size
        else:
            free.append(max(capacity, size) - size)
    return free


@pytest.mark.parametrize("seed", range(6))
def test_packing_equals_plain_best_fit(seed):
    rng = random.Random(seed)
    sizes = [rng.choice((rng.randint(1, 9), rng.randint(1, 400), 1200)) for _ in range(rng.randint(1, 400))]
    runs = sharding.pack(Counter(sizes), 1000)
    used, seen = Counter(), Counter()
    for size, first, count, shard in runs:
        assert first == seen[size]
        seen[size] += count
        used[shard] += size * count
    assert seen == Counter(sizes)
    free = [max(1000, n) - n for _, n in sorted(used.items())]
    assert sorted(free) == sorted(best_fit(sizes, 1000))


def test_rounded_sizes(spark):
    sizes = [1, 2, 1023, 1024, 1025, 2047, 2049, 5_000_001, 10**12 + 1]
    got = spark.createDataFrame([(s,) for s in sizes], "size long").select("size", sharding.rounded_size(F.col("size")).alias("up")).collect()
    for r in got:
        assert r.size <= r.up <= r.size * 1.001 and (r.size > 1024 or r.up == r.size)


def test_documents_share_shards_evenly(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, F.lit("copy " * 20)).otherwise(F.concat(F.col("id") % 9000, F.repeat(F.lit(" x"), (F.col("id") % 97).cast("int")))).alias("text"),
        F.lit(1).alias("shard"), F.lit(2).alias("size"),
    )
    rows = sharding.shard_texts(docs, 8).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == 20_000
    shards, slots, of_text = Counter(), {}, {}
    for r in rows:
        assert r.size == len(r.text) + 1 and r.text_crc32 == zlib.crc32(r.text.encode())
        shards[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert of_text.setdefault(r.text, r.shard) == r.shard
    assert set(shards) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    alone = of_text["copy " * 20]
    others = [n for s, n in shards.items() if s != alone]
    assert shards[alone] > max(others) and max(others) < 1.01 * min(others)


def test_fixed_capacity_with_many_groups_of_one_size(spark):
    rows = spark.range(150_000).select(F.col("id").alias("site"), F.lit(10).alias("bytes"))
    placed = sharding.assign_shards(rows, "site", "bytes", capacity=250_005)
    assert sorted(r[1] for r in placed.groupBy("shard").count().collect()) == [25_000] * 6
    with pytest.raises(ValueError):
        sharding.assign_shards(rows, "site", "bytes")


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "é"), (3, "y" * 300_000)]
    got = sharding.shard_texts(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert sorted((r.doc_id or 0, r.size) for r in got) == [(0, 3), (1, 1), (2, 1), (2, 1), (3, 300_001)]
    assert len({r.shard for r in got if r.size == 1}) == 1
    assert sharding.shard_texts(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
