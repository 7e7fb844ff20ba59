"""How the vocabulary of each source differs from its language and its other sources.

A first pass counts in how many documents of a language each term occurs.
The terms in enough documents, in byte order, become transducers that give
each term its ordinal in the language.  A second pass streams the texts
through them and counts ordinals per source.  Counts become smoothed shares
of the source's terms, in whole billionths, and the differences between
shares are added up exactly.

A transducer holds a bounded range of a language's terms, and the texts are
read once per group of transducers of bounded size, so the memory of a task
doesn't depend on the vocabulary.  Ordinals follow byte order, so they break
ties between equal differences without the terms themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.batches import text_slices
from tracklake.llm.transducer import FOLD, Transducer, term_bounds
from tracklake.operators.positions import number_rows
from tracklake.sinks.staging import stage

MIN_DOCS = 30
TOP_TERMS = 50
#: Added to every count, so that a term unseen in a source keeps a share.
PRIOR = 5

# Terms in one transducer, and bytes of transducers that tasks hold at once.
RANGE_TERMS = 1 << 17
HELD_BYTES = 64 << 20
# Entries of a task's count tables between two deliveries to Spark.
HELD_COUNTS = 1 << 19
HELD_CELLS = 1 << 24
# Languages whose sizes are broadcast; more of them are joined by a shuffle.
BROADCAST_LANGS = 10_000
# Terms compared in one group; more where a language has more sources.
BLOCK_TERMS = 256


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in ("lang", "source", "text")])


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Return (lang, term, docs): the documents of a language that hold a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, Counter] = {}

        def deliver():
            for lang, terms in held.items():
                columns = [pa.array([lang] * len(terms), pa.binary()), pa.array(list(terms), pa.binary()), pa.array(list(terms.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "docs"])
            held.clear()

        for batch in text_slices(batches, 1):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(lang, Counter()).update(set(text.translate(FOLD).split()))
            if sum(map(len, held.values())) > HELD_COUNTS:
                yield from deliver()
        yield from deliver()

    counted = _columns(docs).select("lang", "text").mapInArrow(count, "lang binary, term binary, docs bigint")
    return counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def vocabulary(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Return (lang, ordinal, term): each language's kept terms, numbered from 0 in byte order."""
    kept = stage(document_frequencies(docs).where(F.col("docs") >= min_docs).select("lang", "term"), "kept-terms")
    numbered = number_rows(
        kept, by=["lang"], order=[("term", True)], buckets=[(F.substring("term", 1, 3), True)], out="ordinal"
    )
    return stage(numbered.select("lang", (F.col("ordinal") - 1).alias("ordinal"), "term"), "vocabulary")


def transducers(terms: DataFrame) -> DataFrame:
    """Return (lang, first, terms, data): one transducer per range of a language's ordinals."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ordinal")
        data = Transducer.of(map(bytes, rows["term"])).dump()
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "first": [rows["ordinal"].iloc[0]], "terms": [len(rows)], "data": [data]})

    ranged = terms.withColumn("_range", F.floor(F.col("ordinal") / RANGE_TERMS))
    return ranged.groupBy("lang", "_range").applyInPandas(build, "lang binary, first bigint, terms bigint, data binary")


def _recount(docs: DataFrame, held: dict[bytes, list[tuple[int, int, bytes]]]) -> DataFrame:
    """Count the terms of the ``held`` transducers per source; every source has a row without an ordinal."""
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = {lang: [(first, n, Transducer.load(data)) for first, n, data in parts] for lang, parts in shared.value.items()}
        width = {lang: sum(n for _, n, _ in parts) for lang, parts in loaded.items()}
        counts: dict[tuple[bytes, bytes], np.ndarray] = {}

        def deliver():
            for (lang, source), table in counts.items():
                seen = np.flatnonzero(table)
                ordinals, before = seen.copy(), 0
                for first, n, _ in loaded.get(lang, ()):
                    ordinals[(seen >= before) & (seen < before + n)] += first - before
                    before += n
                columns = [
                    pa.array([lang] * (len(seen) + 1), pa.binary()), pa.array([source] * (len(seen) + 1), pa.binary()),
                    pa.array([None, *ordinals.tolist()], pa.int64()), pa.array([0, *table[seen].tolist()], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "ordinal", "count"])
            counts.clear()

        for batch in text_slices(batches, 2):
            langs, sources, texts = (batch.column(i).to_pylist() for i in range(3))
            for lang in set(langs):
                mine = [i for i, x in enumerate(langs) if x == lang]
                folded = np.frombuffer(b" ".join(texts[i].translate(FOLD) for i in mine), np.uint8)
                ends_of_texts = np.cumsum([len(texts[i]) + 1 for i in mine])
                names = sorted({sources[i] for i in mine})
                number = {s: k for k, s in enumerate(names)}
                source_of = np.array([number[sources[i]] for i in mine])
                for s in names:
                    counts.setdefault((lang, s), np.zeros(width.get(lang, 0), np.int64))
                starts, ends = term_bounds(folded) if lang in loaded else ((), ())
                before = 0
                for _, n, transducer in loaded.get(lang, ()):
                    which, ordinals = transducer.read(folded, starts, ends)
                    owner = source_of[np.searchsorted(ends_of_texts, starts[which], "right")]
                    cells, seen = np.unique(owner * n + ordinals, return_counts=True)
                    for k, s in enumerate(names):
                        a, b = np.searchsorted(cells, (k * n, (k + 1) * n))
                        counts[lang, s][before + cells[a:b] - k * n] += seen[a:b]
                    before += n
                if sum(map(len, counts.values())) + 64 * len(counts) > HELD_CELLS:
                    yield from deliver()
        yield from deliver()

    return _columns(docs).mapInArrow(count, "lang binary, source binary, ordinal bigint, count bigint")


def recount(docs: DataFrame, built: DataFrame) -> DataFrame:
    """Return (lang, source, ordinal, count) of all known terms, by streaming the texts through ``built``.

    The transducers are shared with the tasks in groups of at most
    :data:`HELD_BYTES`, with one pass over the texts for each group.
    """
    groups, size = [[]], 0
    for r in built.select("lang", "first", F.length("data").alias("size")).orderBy("lang", "first").collect():
        if groups[-1] and size + r.size > HELD_BYTES:
            groups.append([])
            size = 0
        groups[-1].append((bytes(r.lang), r.first))
        size += r.size
    counted = None
    for group in groups:
        held: dict[bytes, list] = {}
        if group:
            place = F.struct("lang", "first")
            low, high = (F.struct(F.lit(bytearray(g[0])), F.lit(g[1]).cast("bigint")) for g in (group[0], group[-1]))
            for r in built.where((place >= low) & (place <= high)).orderBy("first").collect():
                held.setdefault(bytes(r.lang), []).append((r.first, r.terms, bytes(r.data)))
        part = _recount(docs, held)
        counted = part if counted is None else counted.unionAll(part)
    return counted.groupBy("lang", "source", "ordinal").agg(F.sum("count").alias("count"))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10^9 * (count + PRIOR) / (total + PRIOR * terms))``, exactly.

    The nine digits come from long division, three at a time, so products
    stay below 2^63 for totals up to 9 * 10^15.
    """
    rest, whole = counts + PRIOR, totals + PRIOR * terms
    share = np.ones_like(rest)
    for scale in (10**6, 10**3, 1):
        rest = rest * 1000
        share += rest // whole * scale
        rest %= whole
    return share


def _compare(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """Differences between all sources in one block of a language's terms.

    A row without an ordinal gives a source's total.  Returns the sum of
    differences per pair of sources, and each source's ``top`` terms above
    the language's share.
    """
    lang, terms = rows["lang"].iloc[0], int(rows["terms"].iloc[0])
    heads = rows[rows["ordinal"].isna()].sort_values("source")
    cells = rows[rows["ordinal"].notna()]
    names, totals = heads["source"].to_numpy(), heads["count"].to_numpy(np.int64)
    ordinals, column = np.unique(cells["ordinal"].to_numpy(np.int64), return_inverse=True)
    row = pd.Index(names).get_indexer(cells["source"])
    counts = np.zeros((len(names), len(ordinals)), np.int64)
    counts[row, column] = cells["count"].to_numpy(np.int64)
    found = []
    if len(ordinals):
        share = shares(counts, totals[:, None], terms)
        excess = share - shares(counts.sum(0), totals.sum(), terms)
        for i, name in enumerate(names):
            above = np.flatnonzero((counts[i] > 0) & (excess[i] > 0))
            best = above[np.lexsort((above, -excess[i][above]))[:top]]
            found.append(pd.DataFrame({"source": name, "other": None, "ordinal": ordinals[best], "value": excess[i][best]}))
    else:
        share = counts
    for i, name in enumerate(names[:-1]):
        apart = np.abs(share[i + 1 :] - share[i]).sum(1)
        found.append(pd.DataFrame({"source": name, "other": names[i + 1 :], "ordinal": None, "value": apart}))
    if not found:
        return pd.DataFrame({"lang": [], "source": [], "other": [], "ordinal": [], "value": []})
    out = pd.concat(found, ignore_index=True)
    out["ordinal"] = out["ordinal"].astype("Int64")
    out.insert(0, "lang", lang)
    return out


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Return (lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the language's other sources by the sum of absolute
    share differences over all kept terms.  Part ``term`` ranks the ``top``
    terms whose share in the source exceeds the language's most.

    A null text, lang or source counts as an empty one; repeated rows count
    as documents of their own; sources without any term are compared too; a
    language without kept terms has differences of 0.  Texts of any length
    count whole.  Other columns are ignored, and no documents give no rows.
    """
    terms = vocabulary(docs, min_docs)
    counted = stage(recount(docs, stage(transducers(terms), "transducers")), "term-counts")

    sources = counted.groupBy("lang", "source").agg(F.sum("count").alias("count"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    langs = stage(
        sources.groupBy("lang").agg(F.count("*").alias("_sources")).join(sizes, "lang", "left")
        .select("lang", F.coalesce("terms", F.lit(0)).alias("terms"), F.greatest("_sources", F.lit(BLOCK_TERMS)).alias("_width")),
        "language-sizes",
    )
    if langs.count() <= BROADCAST_LANGS:
        langs = F.broadcast(langs)
    last = F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / F.col("_width"))
    heads = sources.join(langs, "lang").select(
        "lang", "source", "terms", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("_block"), F.lit(None).cast("bigint").alias("ordinal"), "count"
    )
    cells = counted.where("ordinal is not null").join(langs, "lang").select(
        "lang", "source", "terms", F.floor(F.col("ordinal") / F.col("_width")).alias("_block"), "ordinal", "count"
    )
    compared = stage(
        heads.unionAll(cells).groupBy("lang", "_block").applyInPandas(
            lambda rows: _compare(rows, top), "lang binary, source binary, other binary, ordinal bigint, value bigint"
        ),
        "share-differences",
    )

    pairs = compared.where("ordinal is null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = pairs.unionAll(pairs.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    by_item = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = both.withColumnRenamed("other", "item").withColumn("rank", F.row_number().over(by_item))
    by_ordinal = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    best = compared.where("ordinal is not null").withColumn("rank", F.row_number().over(by_ordinal)).where(F.col("rank") <= top)
    named = best.join(terms, ["lang", "ordinal"])

    def told(rows: DataFrame, part: str, item: str) -> DataFrame:
        text = [F.col(c).cast("string").alias(n) for c, n in (("lang", "lang"), ("source", "source"), (item, "item"))]
        return rows.select(*text[:2], F.lit(part).alias("part"), text[2], "value", "rank")

    return told(ranked, "pair", "item").unionAll(told(named, "term", "term"))
