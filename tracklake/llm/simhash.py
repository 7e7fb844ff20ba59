"""SimHash near-duplicate groups through an inverted index of positional bytes.

A text's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Two fingerprints that differ in at most ``d``
bits differ in at most ``d`` of their eight bytes, so they share at least
``8 - d`` bytes at the same position: the guaranteed minimum.

A posting list per single positional byte would hold 1/256 of the corpus.
The index terms therefore combine several positions.  Up to three differing
bytes always leave one of 14 sets of four positions untouched (a Steiner
system: any three positions lie in exactly one of the sets, whose complement
is a set as well).  For larger distances a term's positions come from one half
of the fingerprint: of ``8 - d`` shared bytes at least half, rounded up, fall
into the same half.  Either way every pair that counts shares a term.  For each pair that meets in a term the shared positional
bytes are tallied, pairs below the minimum are dropped, and the rest is
verified by its bit distance.  All of that is part of the join's condition:
only verified links leave it, each once.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import map_texts
from tracklake.llm.components import components
from tracklake.sinks.staging import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Return the unsigned SimHash of one text; a text without words has 0.

    A-Z is lower-cased and words are cut at ASCII white space.  A text of
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    last = shingle_words - 1
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts[: -last or None].tolist(), ends[last:].tolist())],
        dtype="<u8",
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> DataFrame:
    """Return (id, fingerprint) per row, the fingerprint as a signed bigint."""

    def run(texts: list[bytes]) -> list:
        values = np.array([fingerprint(t, shingle_words, seed) for t in texts], dtype=np.uint64)
        return [values.view(np.int64)]

    return map_texts(docs, text, [id_col], "fingerprint bigint", run)


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >> 63 else value


def _terms(max_bits: int) -> list[int]:
    """Byte masks of the index terms for a bit distance of 0 to 7."""
    if not 0 <= max_bits <= 7:
        raise ValueError("the byte index needs a bit distance of 0 to 7")
    if max_bits <= 3:
        return [_mask(c) for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
    size = (8 - max_bits + 1) // 2
    return [_mask(c) for half in (range(4), range(4, 8)) for c in combinations(half, size)]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Return (a, b), a < b: distinct fingerprints at most ``max_bits`` apart."""
    masks = _terms(max_bits)
    term = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks]))
    postings = prints.select("fingerprint").distinct().select("fingerprint", term.alias("term", "bytes"))
    left = postings.withColumnRenamed("fingerprint", "a")
    right = postings.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))

    def same(mask: int) -> Column:
        return differing.bitwiseAND(F.lit(mask)) == 0

    shared_bytes = reduce(Column.__add__, [same(_mask((p,))).cast("int") for p in range(8)])
    first_shared_term = F.coalesce(*[F.when(same(m), F.lit(i)) for i, m in enumerate(masks)])
    return left.join(
        right,
        (left.term == right.term)
        & (left.bytes == right.bytes)
        & (F.col("a") < F.col("b"))
        & (shared_bytes >= 8 - max_bits)
        & (F.bit_count(differing) <= max_bits)
        & (first_shared_term == left.term),
    ).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    seed: int = SEED,
) -> DataFrame:
    """Return id, fingerprint (bigint) and component_id for every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest id reachable over links, the row's
    own included.  Null and empty texts have fingerprint 0 and link like any
    other; repeated rows share a component.  A null id is returned with its
    component but never names one, unless the component has no other id.
    """
    prints = stage(fingerprints(docs, id_col, text, shingle_words, seed), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    linked = stage(components(links(prints, max_bits)), "fingerprint-groups")
    grouped = linked.join(first, linked.node == first.fingerprint)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    all_named = first.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    # Read back, both sides of the last join are plain shuffles, so a fingerprint with many copies can be split.
    all_named = stage(all_named, "named-fingerprints")
    return prints.join(all_named, "fingerprint").select(id_col, "fingerprint", "component_id")
