"""Phrases whose words occur together more often than apart.

Phrases are counted length by length.  Every task counts in a trie of bounded
size (:mod:`tracklake.llm.phrase_trie`), which hands whole subtrees to Spark as
sorted runs.  A run is one row: a first word and everything behind it.  Runs
of one first word meet and are added up; those of very common words are dealt
out over several partitions.

A phrase can't occur more often than the shorter phrases in it.  So a phrase is
only counted if the phrases without its first and without its last word are
frequent.  Tasks look that up in a table of hash bits of fixed size: it may let
a rare phrase through, which is then counted and dropped, but never holds back
a frequent one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.batches import text_slices
from tracklake.llm.phrase_trie import ID_BITS, PhraseTrie
from tracklake.sinks.staging import stage

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000
#: A phrase goes if a longer one has at least this percentage of its count.
ABSORBED_PERCENT = 80

# Bits of the table of frequent phrases, as a power of two: 16 MB.
TABLE_BITS = 27
# Text handled at once, and what a task holds between two deliveries to Spark.
BATCH_BYTES = 4 << 20
HELD_PHRASES = 1_000_000
HELD_WORDS = 600_000
# A first word's runs are dealt out in as many parts as it has this share of
# all words, so at most this many words have more than one part.
PARTS = 100_000

# Capitals A-Z are lowered; punctuation and line ends become commas, tabs spaces.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(44 if b in _PIECE_ENDS else 32 if b == 9 else b | 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: list[bytes]) -> list[bytes]:
    """Words of all texts, with a comma between pieces and between texts."""
    return b",".join(texts).translate(_FOLD).replace(b",", b" , ").split()


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    return docs.select(lang.cast("binary").alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _by_lang(batch: pa.RecordBatch) -> dict[bytes, list[bytes]]:
    found: dict[bytes, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        found.setdefault(lang, []).append(text)
    return found


def _batch(lang: bytes, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    langs = pa.array([lang], pa.binary()).take(pa.array(np.zeros(len(counts), np.int32)))
    return pa.RecordBatch.from_arrays([langs, phrases, counts], names=["lang", "phrase", "count"])


_COUNTED = "lang binary, phrase binary, count bigint"


def count_words(docs: DataFrame) -> DataFrame:
    """Return (lang, phrase, count) of single words; the empty phrase counts all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, Counter] = {}

        def deliver():
            for lang, words in held.items():
                words[b""] = sum(words.values()) - words.pop(b",", 0)
                yield _batch(lang, pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64()))
            held.clear()

        for batch in text_slices(batches, 1, BATCH_BYTES):
            for lang, texts in _by_lang(batch).items():
                held.setdefault(lang, Counter()).update(_words(texts))
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from deliver()
        yield from deliver()

    return _texts(docs).mapInArrow(count, _COUNTED).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _places(lang: bytes, words: list[np.ndarray], bits: int) -> np.ndarray:
    """Places of phrases in a table of ``2**bits`` bits, from the hashes of their words in order."""
    mixed = np.full(len(words[0]), xxhash.xxh3_64_intdigest(lang), np.uint64)
    for word in words:
        mixed = (mixed ^ word) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed * _MIX) >> np.uint64(64 - bits)


def frequent_table(phrases: DataFrame, table_bits: int = TABLE_BITS) -> np.ndarray:
    """Bit table of the hashes of (lang, phrase) rows, all of one length."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list[list[int]]] = {}
            for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, []).append([xxhash.xxh3_64_intdigest(w) for w in phrase.split(b" ")])
            for lang, hashed in found.items():
                places = _places(lang, list(np.array(hashed, np.uint64).T), table_bits)
                yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64))], names=["place"])

    bits = (
        phrases.select("lang", "phrase").mapInArrow(place, "place bigint")
        .groupBy(F.shiftright("place", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (table_bits - 6), np.int64)
    table[bits["cell"].to_numpy()] = bits["bits"].to_numpy()
    return table.view(np.uint8)


def _is_set(table: np.ndarray, lang: bytes, words: list[np.ndarray]) -> np.ndarray:
    places = _places(lang, words, len(table).bit_length() + 2)
    return (table[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Lexicon(dict):
    """Ids of words as they come, with their hashes; 0 is the comma between pieces."""

    def __init__(self) -> None:
        self.names, self.hashes = [b","], [0]
        self[b","] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def common_words(words: DataFrame) -> dict[tuple[bytes, bytes], int]:
    """Parts of the runs of (lang, word), for the words that need more than one."""
    total = words.where(F.length("phrase") == 0).agg(F.sum("count")).first()[0] or 0
    parts = F.ceil(F.col("count") * F.lit(float(PARTS)) / max(total, 1)).alias("parts")
    rows = words.where(F.length("phrase") > 0).select("lang", "phrase", parts).where("parts > 1")
    return {(bytes(r.lang), bytes(r.phrase)): r.parts for r in rows.collect()}


class _Runs:
    """Turns what leaves a trie into rows of (lang, first, part, rest, counts)."""

    names = ["lang", "first", "part", "rest", "counts"]
    fields = "lang binary, first binary, part bigint, rest binary, counts array<bigint>"

    def __init__(self, lexicon: _Lexicon, common: dict[tuple[bytes, bytes], int]) -> None:
        self._lexicon, self._common = lexicon, common
        self._names = pa.array(lexicon.names, pa.binary())
        self._hashes = np.array(lexicon.hashes, np.uint64)
        self._rank = np.empty(len(lexicon.names), np.int64)
        self._rank[pc.sort_indices(self._names).to_numpy()] = np.arange(len(lexicon.names))

    def rows(self, lang: bytes, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        firsts, which = np.unique(ids[:, 0], return_inverse=True)
        parts = np.array([self._common.get((lang, self._lexicon.names[i]), 1) for i in firsts.tolist()], np.uint64)[which]
        mixed = np.zeros(len(ids), np.uint64)
        for k in range(1, ids.shape[1]):
            mixed = (mixed ^ self._hashes[ids[:, k]]) * _MIX
        part = ((mixed >> np.uint64(20)) % parts).astype(np.int64)
        order = np.lexsort((*(self._rank[ids[:, k]] for k in range(ids.shape[1] - 1, 0, -1)), part, which))
        ids, part, counts = ids[order], part[order], counts[order]
        starts = np.flatnonzero(np.r_[True, (ids[1:, 0] != ids[:-1, 0]) | (part[1:] != part[:-1])])
        offsets = pa.array(np.r_[starts, len(ids)].astype(np.int32))
        rest = [self._names.take(pa.array(ids[:, k])) for k in range(1, ids.shape[1])]
        rest = pc.binary_join_element_wise(*rest, b" ") if len(rest) > 1 else rest[0]
        langs = pa.array([lang], pa.binary()).take(pa.array(np.zeros(len(starts), np.int32)))
        columns = [
            langs, self._names.take(pa.array(ids[starts, 0])), pa.array(part[starts]),
            pc.binary_join(pa.ListArray.from_arrays(offsets, rest), b","), pa.ListArray.from_arrays(offsets, pa.array(counts)),
        ]
        return pa.RecordBatch.from_arrays(columns, names=self.names)


def count_phrases(docs: DataFrame, words: int, shorter: np.ndarray, common: dict[tuple[bytes, bytes], int]) -> DataFrame:
    """Return (lang, phrase, count) of the phrases of ``words`` words whose shorter phrases are in the table ``shorter``."""
    shared = docs.sparkSession.sparkContext.broadcast((shorter, common))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, common = shared.value
        lexicon, tries = _Lexicon(), {}
        hashes = np.zeros(0, np.uint64)

        def deliver(keep: int):
            runs, entries = _Runs(lexicon, common), max(1, sum(t.entries for t in tries.values()))
            for lang, trie in tries.items():
                ids, counts = trie.spill(keep * trie.entries // entries)
                if len(ids):
                    yield runs.rows(lang, ids, counts)

        for batch in text_slices(batches, 1, BATCH_BYTES):
            for lang, texts in _by_lang(batch).items():
                told = _words(texts)
                ids = np.fromiter(map(lexicon.__getitem__, told), np.int64, len(told))
                del told
                if len(ids) < words:
                    continue
                hashes = np.r_[hashes, np.array(lexicon.hashes[len(hashes) :], np.uint64)]
                hashed = hashes[ids]
                windows = len(ids) - words + 2
                known = _is_set(table, lang, [hashed[k : k + windows] for k in range(words - 1)])
                for k in range(words - 1):
                    known &= ids[k : k + windows] != 0
                found = np.flatnonzero(known[:-1] & known[1:])
                tries.setdefault(lang, PhraseTrie(words)).add(np.stack([ids[found + k] for k in range(words)], 1))
            if len(lexicon) > HELD_WORDS:
                yield from deliver(0)
                lexicon, hashes = _Lexicon(), hashes[:0]
            elif sum(t.entries for t in tries.values()) > HELD_PHRASES:
                yield from deliver(HELD_PHRASES // 2)
        yield from deliver(0)

    runs = _texts(docs).mapInArrow(count, _Runs.fields).repartition("lang", "first", "part")
    # A comma ends a piece, so no word holds one.
    entries = F.explode(F.arrays_zip(F.split(F.col("rest").cast("string"), ",").alias("rest"), F.col("counts").alias("n")))
    merged = runs.select("lang", "first", "part", entries.alias("e")).groupBy("lang", "first", "part", "e.rest").agg(F.sum("e.n").alias("count"))
    return merged.select("lang", F.concat("first", F.lit(b" "), F.col("rest").cast("binary")).alias("phrase"), "count")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, table_bits: int = TABLE_BITS) -> DataFrame:
    """Return (lang, phrase, words, count) of all phrases with ``min_count`` occurrences or more.

    The empty phrase, with 0 words, holds the number of all words of a language.
    """
    if max_words > 4:
        raise ValueError(f"a phrase of more than 4 words doesn't fit 3 ids of {ID_BITS} bits after its first")
    enough = F.col("count") >= min_count
    of_length = stage(count_words(docs).where(enough | (F.length("phrase") == 0)), "phrases-1")
    found = of_length.withColumn("words", F.when(F.length("phrase") == 0, 0).otherwise(1))
    common = common_words(of_length)
    of_length = of_length.where(F.length("phrase") > 0)
    for words in range(2, max_words + 1):
        of_length = stage(count_phrases(docs, words, frequent_table(of_length, table_bits), common).where(enough), f"phrases-{words}")
        found = found.unionByName(of_length.withColumn("words", F.lit(words)))
    return found.select(F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase"), "words", "count")


def _cuts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add the counts ``l`` and ``r`` of a phrase's two parts at its weakest cut, and the ``score`` there."""
    split = F.split("phrase", " ")
    cut = candidates.select("lang", "phrase", "count", split.alias("_w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = F.array(
        F.struct(F.lit(True).alias("left"), F.array_join(F.slice("_w", F.lit(1), F.col("k")), " ").alias("part")),
        F.struct(F.lit(False).alias("left"), F.array_join(F.slice("_w", F.col("k") + 1, F.size("_w")), " ").alias("part")),
    )
    sides = cut.select("lang", "phrase", "count", "k", F.explode(parts).alias("side")).select("lang", "phrase", "count", "k", "side.*")
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("count").alias("_n"))
    both = sides.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "count", "k").agg(
        F.sum(F.when(F.col("left"), F.col("_n"))).alias("l"), F.sum(F.when(~F.col("left"), F.col("_n"))).alias("r")
    )
    # Decimals, since the product may pass 64 bits.
    score = F.expr("(cast(count as decimal(30, 0)) * 2000000) div cast(l + r as decimal(30, 0))")
    weakest = both.withColumn("score", score).groupBy("lang", "phrase", "count").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))
    return weakest.select("lang", "phrase", "count", "c.l", "c.r", "c.score")


def _absorbed(candidates: DataFrame, percent: int) -> DataFrame:
    """Candidates that stand in a longer one with at least ``percent`` of their count.

    Only phrases longer by one word need a look: one between a phrase and a
    still longer one is at least as frequent as the longer one.
    """
    words = F.split("phrase", " ")
    inner = F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("words") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("words") - 1), " ")
    )
    longer = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("_n"))
    most = longer.groupBy("lang", "phrase").agg(F.max("_n").alias("_n"))
    return candidates.join(most, ["lang", "phrase"]).where(F.col("_n") * 100 >= F.col("count") * percent).select("lang", "phrase")


def mine(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP_PHRASES) -> DataFrame:
    """Return each language's ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at the cut that
    holds it together least, ``n`` all words of the language; the score is
    ``floor(2000000 * a / (l + r))``.  Phrases don't cross punctuation or line
    ends, and those that nearly always stand in a longer one are left out.

    A null text has no words, a null language is ``und``, and repeated rows
    count each time.  Texts of any length count whole; other columns are
    ignored; no words give no rows.
    """
    phrases = stage(frequent_phrases(docs, min_count, max_words), "phrases")
    candidates = phrases.where("words > 1")
    scored = _cuts(candidates, phrases).join(_absorbed(candidates, ABSORBED_PERCENT), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    # Ranked in parts first, so that no task sorts a whole language.
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("count").alias("a"), "l", "r", "n", "score"
    )
