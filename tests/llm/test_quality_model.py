"""The quality classifier on made-up good and bad texts."""

from __future__ import annotations

import random

from tracklake.llm import quality_model as Q


def _texts(n: int, seed: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(pick.choices("aeinorst", k=pick.randint(2, 8))) for _ in range(60)]
        good = i % 2
        rows.append((seed * 10_000 + i, " ".join(words) + "." if good else " ".join(words[:4] * 15) + " ###", good))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    labelled, unseen = _texts(300, 1), _texts(100, 2)
    odd = [(-1, None, 0), (-2, "", 0), (-3, "x" * 300_000, 0), (None, "a b", 0), (-2, "", 0)]
    # A column of the documents may have the name of a statistic.
    docs = spark.createDataFrame(labelled + unseen + odd, "doc_id long, text string, words int")
    labels = docs.where("doc_id between 10000 and 19999").selectExpr("doc_id", "words AS quality")
    scored = Q.score_texts(docs, Q.train(docs, labels))
    assert scored.columns == ["doc_id", "text", "words", "score"]
    rows = scored.collect()
    assert len(rows) == 405 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if (r.doc_id or 0) >= 20_000]
    assert sum((r.score >= 0.5) == bool(r.words) for r in held_out) >= 98


def test_without_labels_the_score_is_constant(spark):
    docs = spark.createDataFrame(_texts(4, 3), "doc_id long, text string, quality int")
    rows = Q.score_texts(docs, Q.train(docs, docs.limit(0))).collect()
    assert {r.score for r in rows} == {0.5}
    assert Q.score_texts(docs.limit(0), Q.train(docs.limit(0), docs.limit(0))).count() == 0
