"""Source targets against repeated resharing; copies against their targets."""

import pytest
from pyspark.sql import functions as F

from tracklake.llm import mixing


def reshared(sizes, weights, budget=1.5, most=2.0):
    """Share by weight and fix sources at their limit until none is above."""
    target, left, open_ = {}, budget * sum(sizes.values()), set(sizes)
    while open_:
        weight = sum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not above:
            return target | {s: left * weights[s] / weight for s in open_}
        for s in above:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 5000, 300, 2, 0, 70, 900], [5], [1, 1, 1000], [0, 0]])
def test_targets_equal_repeated_resharing(spark, sizes):
    named = {f"s{i}": n for i, n in enumerate(sizes)}
    weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(named)}
    rows = mixing.cyclic_weights(spark.createDataFrame(list(named.items()), "source string, source_size long"))
    got = {r.source: r.target for r in mixing.targets(rows).collect()}
    assert got == pytest.approx(reshared(named, weights))


def test_copies_meet_targets_and_repeat(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.repeat(F.lit("word "), (F.col("id") % 11).cast("int")).alias("text"),
        F.lit(1).alias("size"),
    )
    plan = mixing.mix_plan(docs).cache()
    assert plan.count() == 30_000 and plan.agg(F.max("copies")).first()[0] <= 2
    for r in plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.06)
    again = mixing.mix_plan(docs.repartition(13))
    assert plan.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).count() == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", "a"), (2, "x\ty", "a"), (2, "x\ty", "a")], "doc_id long, text string, source string")
    got = sorted(((r.doc_id or 0, r.size, r.source_size) for r in mixing.mix_plan(docs).collect()))
    assert got == [(0, 0, 4), (1, 0, 0), (2, 2, 4), (2, 2, 4)]
    assert mixing.mix_plan(docs.limit(0)).count() == 0
