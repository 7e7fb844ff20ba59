"""Language-model scores on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm import recurrent_lm as R


def _docs(spark):
    pick = random.Random(5)
    order = ["one", "two", "three", "four", "five", "six"]
    rows = []
    for i in range(200):
        start = pick.randrange(6)
        rows.append((i, " ".join(order[(start + k) % 6] for k in range(30)).upper() + f" rare{i % 70}"))
    rows += [(200, None), (201, ""), (202, "unheard words"), (202, "unheard words"), (None, "one two")]
    return spark.createDataFrame(rows, "doc_id long, text string"), rows


def test_counts_base_score_and_model(spark, monkeypatch):
    monkeypatch.setattr(R, "COMMON_WORDS", 20)
    docs, rows = _docs(spark)
    training = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))
    got = R.score_texts(docs, training).collect()
    assert len(got) == len(rows)
    seen = Counter(t for i, text in rows if i is not None and i % 4 for t in R.tokens((text or "").encode()))
    total, distinct = sum(seen.values()), len(seen)
    texts = dict(rows)
    for r in got:
        tokens = R.tokens((texts[r.doc_id] or "").encode())
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(seen[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in tokens))
    # The words follow one another in a fixed order, which counts alone can't tell.
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 200 and r.doc_id % 4 == 0]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_documents_outside_the_sample_teach_word_order(spark):
    order = ["one", "two", "three", "four", "five", "six"] * 500
    docs = spark.createDataFrame([(i, " ".join(order[i % 6 :])) for i in range(64)], "doc_id long, text string")
    known = R.vocabulary(R.count_words(docs, "text"))
    model = R.train(R.encode_texts(docs, known), known, sample_docs=0)
    known.prepare()
    symbols, _, _ = known.look_up([w.encode() for w in order])
    # Word counts alone give each of the six words a sixth.
    assert model.score([symbols])[0] / len(symbols) > 0.7 * math.log(1 / 6)


def test_no_training_rows(spark):
    docs, rows = _docs(spark)
    got = R.score_texts(docs, F.lit(False)).collect()
    assert len(got) == len(rows) and all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in got)
    assert R.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_the_texts_beside():
    random_state = np.random.default_rng(1)
    model = R.RecurrentModel.start(random_state.uniform(1, 9, R._START))
    texts = [random_state.integers(0, R._START, n).astype(np.int32) for n in (1, 700, 3, 150, 64)]
    together = model.score(texts)
    assert together == pytest.approx([model.score([t])[0] for t in texts], rel=1e-4)
    # Forced through the training path, which keeps every step.
    laid = R.Lanes(texts[1:2], 1)
    states = model.run(laid.inputs[:, None], np.zeros((1, R.HIDDEN), np.float32))
    logs, _ = model.predict(states[:, 0], laid.targets)
    assert together[1] == pytest.approx(float(logs.sum()), rel=1e-4)


def test_slopes_match_finite_differences():
    random_state = np.random.default_rng(2)
    model = R.RecurrentModel.start(np.ones(R._START), hidden=5)
    model.w = {k: (v + random_state.normal(0, 0.2, v.shape)).astype(np.float64) for k, v in model.w.items()}
    targets = random_state.integers(0, R._START, (6, 3))
    inputs = np.vstack([np.full(3, R._START), targets[:-1]])
    valid = np.ones(targets.shape, bool)
    state = np.zeros((3, 5), np.float32)
    slopes, _, _ = model.slopes(inputs, targets, valid, state)
    for name in ("keep", "read", "class", "class_bias"):
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), slopes[name].shape)
        losses = []
        for step in (1e-2, -2e-2):
            model.w[name][at] += step
            losses.append(model.slopes(inputs, targets, valid, state)[2])
        model.w[name][at] += 1e-2
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=2e-2)
