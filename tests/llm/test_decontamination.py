"""Benchmark overlap against a plain search for every window."""

import random
import re

from tracklake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_overlap_equals_plain_search(spark):
    rng = random.Random(1)
    vocabulary = ["Alpha", "beta", "été", "x1", "la", "the"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, text(rng.choice([13, 14, 30, 60]))) for i in range(12)]
    items += [(20, "one two-three"), (21, "solo"), (22, ""), (23, None), (None, "nameless item"), (1, items[1][1]), (24, "la " * 20), (25, "x1 la the " + "la the " * 20)]
    docs = ["", None, "!!!", "one, TWO three", "solo", "a solo b solo", "nameless   item here", "la " * 50]
    for _ in range(40):
        _, item = rng.choice(items[:12])
        words = item.split()
        start = rng.randrange(len(words))
        docs.append(f"{text(rng.randrange(20))}. {' '.join(words[start : start + rng.randrange(8, 60)]).upper()}, {text(5)}")
    docs.append(" ".join(i for _, i in items[:12]))
    docs += ["la the " * 40 + "x1 " * 9 + "la " * 30, ("la " * 14 + "été " * 30) * 3]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, hits int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.overlaps(table, bench).collect()}
    assert got == {i: plain_overlap(t, items) for i, t in enumerate(docs)}


def test_a_repeated_phrase_is_few_hits(spark):
    for phrase in (["la"], ["la", "the"], ["a", "b", "c", "d"]):
        hits = decontamination._hits([w.encode() for w in phrase] * 50_000, [13], None)
        assert len(hits) < 20 * len(phrase) and sum(len(h["runs"]) for h in hits) < 20 * len(phrase)
    docs = spark.createDataFrame([(1, "la " * 1_000_000)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "la " * 200)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.overlaps(docs, bench).collect()] == [(1, 1_000_000, 1_000_000, ["7"])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.overlaps(docs, bench).collect()] == [(1, 2, 0, [])] * 2
    assert decontamination.overlaps(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
