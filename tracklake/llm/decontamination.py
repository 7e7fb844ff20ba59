"""Benchmark decontamination by winnowed fingerprints.

Winnowing keeps the smallest k-gram hash of every window of w consecutive
k-grams.  Two texts that share k + w - 1 consecutive words keep a common hash
inside that span, so joining the kept hashes of the documents with those of
the benchmark finds every shared span of that length.  Each hit carries the
words around it; the match is extended over them word by word, which both
verifies it and gives its extent.  Hits of one text with equal words around
them are stored and joined once, with the stretches where they stand, so a
word or phrase repeated a million times stays one hit.

The shared span that counts is ``window`` words, or a whole benchmark item
where that is shorter.  Documents are winnowed once per distinct span length
among the benchmark's items, which is one length unless it has short items.

Most document hashes match nothing.  A bit table over the benchmark's hashes,
of a fixed size however large the benchmark is, lets tasks drop those before
the shuffle; it never drops a hash that the benchmark has.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import map_texts
from tracklake.sinks.staging import stage

WINDOW = 13
GRAM = 5
# The bit table has 2^24 bits: two megabytes, whatever the benchmark's size.
TABLE_BITS = 24
# A passage found in a large share of the documents is joined in this many parts.
SALTS = 16

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
_HITS = (
    "array<struct<span int, hash bigint, nth int, runs array<struct<first int, last int>>,"
    " before array<string>, after array<string>>>"
)


def words(text: bytes) -> list[bytes]:
    """Lower-case A-Z and cut at every ASCII character that is no letter or digit."""
    return text.translate(_FOLD).split()


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Return ``pick`` over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Winnow one text's word hashes for shared spans of ``span`` words.

    Returns the kept gram hashes, their word positions and the gram length.
    All grams tied for a window's minimum are kept.
    """
    gram = min(GRAM, span)
    width = span - gram + 1
    if len(hashes) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64), gram
    count = len(hashes) - gram + 1
    grams = np.zeros(count, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
        grams ^= grams >> np.uint64(29)
    smallest = _slide(grams, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(grams == _slide(padded, width, np.maximum))
    return grams[at].view(np.int64), at, gram


def _hash_words(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _hits(items: list[bytes], spans: list[int], table: np.ndarray | None) -> list[dict]:
    """Winnowed hashes of one text with the words that a shared span can reach.

    ``runs`` are the stretches of places, from first to last, where a hit
    stands.  Within a run the places are at most ``span`` apart, so whatever
    shared span there is at each of them, together they leave no gap.
    """
    hashes = _hash_words(items)
    found: dict[tuple, dict] = {}
    for span in spans:
        kept, at, gram = winnow(hashes, span)
        if table is not None and len(kept):
            slots = _slot(kept)
            known = (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
            kept, at = kept[known], at[known]
        reach = span - gram
        for value, i in zip(kept.tolist(), at.tolist()):
            start, end = max(0, i - reach), i + gram + reach
            key = span, i - start, b" ".join(items[start:end])
            hit = found.get(key)
            if hit is None:
                found[key] = {
                    "span": span,
                    "hash": value,
                    "nth": len(found),
                    "runs": [{"first": i, "last": i}],
                    "before": [w.decode(errors="replace") for w in items[start:i][::-1]],
                    "after": [w.decode(errors="replace") for w in items[i:end]],
                }
            elif i - hit["runs"][-1]["last"] <= span:
                hit["runs"][-1]["last"] = i
            else:
                hit["runs"].append({"first": i, "last": i})
    return list(found.values())


def _fingerprint_items(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    def run(texts: list[bytes]) -> list:
        split = [words(t) for t in texts]
        return [[_hits(w, [min(window, len(w))], None) if w else [] for w in split]]

    made = map_texts(benchmark, text, [item_id], f"hits {_HITS}", run)
    return made.select(F.col(item_id).alias("item_id"), F.inline("hits"))


def _table_of(prints: DataFrame) -> np.ndarray:
    """Build the bit table; Spark reduces the hashes to at most 2^18 longs."""
    cells = prints.withColumn("_slot", F.shiftrightunsigned("hash", 64 - TABLE_BITS)).select(
        F.shiftright("_slot", 6).alias("cell"), F.expr("shiftleft(1L, cast(_slot & 63 as int))").alias("bit")
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for cell, bits in cells.groupBy("cell").agg(F.expr("bit_or(bit)")).collect():
        table[cell] = bits
    return table.view(np.uint8)


def _common(left: Column, right: Column) -> Column:
    """Number of leading words that two arrays share."""
    differs = F.array_position(F.zip_with(left, right, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs == 0, F.size(left)).otherwise(differs - 1).cast("int")


def _covered(spans: Column) -> Column:
    """Number of positions in the union of (start, end) spans."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda s, x: F.struct(
            (s.total + F.greatest(F.lit(0), x.end - F.greatest(x.start, s.upto))).alias("total"),
            F.greatest(s.upto, x.end).alias("upto"),
        ),
        lambda s: s.total.cast("bigint"),
    )


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Return per row: id, n_words, n_hit and the array ``items``.

    A document word is hit if it lies in an occurrence of ``window``
    consecutive words of an item, or of a whole shorter item.  ``items`` has
    the distinct ids, as sorted strings, of the items with an occurrence.
    Null and empty texts have no words and no hits, and an item without words
    matches nothing.  Repeated rows are each returned; an item with a null id
    hits words but isn't listed.
    """
    prints = stage(_fingerprint_items(benchmark, item_id, item_text, window), "benchmark-fingerprints")
    spans = sorted(r.span for r in prints.select("span").distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(_table_of(prints))

    def run(texts: list[bytes]) -> list:
        split = [words(t) for t in texts]
        return [[len(w) for w in split], [_hits(w, spans, table.value) for w in split]]

    scanned = map_texts(docs, text, [id_col], f"n_words bigint, hits {_HITS}", run)
    scanned = stage(scanned.withColumn("_row", F.monotonically_increasing_id()), "document-fingerprints")
    found = (
        scanned.where(F.size("hits") > 0)
        .select("_row", F.inline("hits"))
        .withColumn("_salt", F.pmod(F.xxhash64("_row"), F.lit(SALTS)))
    )
    known = prints.select(
        "item_id", "span", "hash", F.col("before").alias("_before"), F.col("after").alias("_after")
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    matched = (
        found.join(known, ["span", "hash", "_salt"])
        .withColumn("_left", _common(F.col("before"), F.col("_before")))
        .withColumn("_right", _common(F.col("after"), F.col("_after")))
        .where("_right >= least(span, {}) and _left + _right >= span".format(GRAM))
        .groupBy("_row", "nth")
        .agg(F.max("_left").alias("left"), F.max("_right").alias("right"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    per_row = matched.groupBy("_row").agg(
        F.collect_list(F.struct("nth", "left", "right")).alias("reached"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # Every shared span at a place holds the place, so the widest reach to each side covers them all.
    covered = F.flatten(
        F.transform(
            "reached",
            lambda hit: F.transform(
                F.get("runs", hit.nth), lambda run: F.struct((run.first - hit.left).alias("start"), (run.last + hit.right).alias("end"))
            ),
        )
    )
    return scanned.select("_row", id_col, "n_words", F.col("hits.runs").alias("runs")).join(per_row, "_row", "left").select(
        id_col,
        "n_words",
        F.coalesce(_covered(covered), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """A document is contaminated if benchmark text makes up 5 % of its words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
