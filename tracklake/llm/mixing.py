"""Mixing sources to target weights by repeating and thinning documents.

Sizes are added up per source, weights and a total budget give each source a
target, and target over size is the source's rate.  A document is emitted
``floor(rate)`` times, plus one more time with probability ``rate -
floor(rate)``, drawn from a hash of a seed and the document.  The draw depends
on nothing else, so reruns, retries and any partitioning give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.sinks.staging import stage

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_RATE = 2.0
SEED = 17


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the weights in turn over the sources by name, null last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    return sizes.withColumn("weight", turn)


def targets(sizes: DataFrame, budget: float = BUDGET, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the words to take.

    ``budget`` times all words are shared by weight.  No source gets more
    than ``max_rate`` times its size; what is cut off goes to the others by
    weight, until none is above.  Sources reach their limit in the order of
    limit over weight, so the shares follow from running sums in that order.
    There is one row per source here, never one per document.
    """
    limit = F.col("source_size") * max_rate
    reached = F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(F.lit(float("inf")))
    everything = Window.partitionBy()
    order = Window.orderBy("_reached", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * budget
    shared = (
        sizes.withColumn("_reached", reached)
        .withColumn("_left", total - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.nullif(F.sum("weight").over(onward), F.lit(0.0)))
        # Cutting off a source below its share raises the level for the rest;
        # cutting off one above its share would lower it: the highest holds.
        .withColumn("_level", F.max("_level").over(everything))
    )
    share = F.least(limit, F.coalesce(F.col("_level") * F.col("weight"), F.lit(0.0)))
    return shared.withColumn("target", share.cast("double")).drop("_reached", "_left", "_level")


def draw(key: Column, seed: int = SEED) -> Column:
    """Uniform number in [0, 1) from a hash of the seed and a document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))


def _planned(
    docs: DataFrame, id_col: str, text: str, source: str, weights: tuple[float, ...], budget: float, max_rate: float, seed: int
) -> DataFrame:
    """Return (_row, _size, _plan, _copies), one row per document.

    The plan has a row per source and is written first, so that Spark knows
    its size when it chooses how to join it.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(word_count(text)).alias("source_size"))
    plan = stage(targets(cyclic_weights(sizes, weights), budget, max_rate).drop("weight"), "source-targets")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    plan = plan.select(F.struct("*").alias("_plan"), rate.alias("_rate"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(source).alias("_source"), word_count(text).alias("_size"), draw(F.col(id_col), seed).alias("_draw"))
    extra = (F.col("_draw") < F.col("_rate") - F.floor("_rate")).cast("bigint")
    return rows.join(plan, F.col("_source").eqNullSafe(F.col("_plan.source"))).select(
        "_row", "_size", "_plan", (F.floor("_rate") + extra).cast("bigint").alias("_copies")
    )


def mix_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Return per row: id, source, size, source_size, target and copies.

    ``copies`` is how often the mix takes the document.  Rows without a
    source form a source of their own.  A null or empty text has size 0; a
    source of size 0 has rate 0, so its rows have no copies.  Repeated rows
    draw alike.
    """
    rows = _planned(docs.select(id_col, text, source), id_col, text, source, weights, budget, max_rate, seed)
    return rows.select(
        F.col("_row")[id_col].alias(id_col), "_plan.source", F.col("_size").alias("size"), "_plan.source_size", "_plan.target",
        F.col("_copies").alias("copies"),
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Return the mixed documents: every row as often as :func:`mix_plan` says."""
    rows = _planned(docs, id_col, text, source, weights, budget, max_rate, seed)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    return rows.where("_copies > 0").select("_row", copies.alias("_copy")).select("_row.*")
