"""Transducers against sorted lists; differences between sources against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tracklake.llm import source_divergence as S
from tracklake.llm.transducer import FOLD, Transducer, term_bounds


def test_transducer_gives_ordinals_of_known_terms_only():
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))).encode() for _ in range(3000)}
    kept = sorted(w for w in words if rng.random() < 0.5)
    built = Transducer.load(Transducer.of(kept).dump())
    text = np.frombuffer(b" ".join(sorted(words)), np.uint8)
    which, ordinals = built.read(text, *term_bounds(text))
    assert {sorted(words)[i]: o for i, o in zip(which, ordinals)} == {w: i for i, w in enumerate(kept)}


def test_transducer_merges_common_endings():
    built = Transducer.of(sorted(a + b"ation" for a in (b"cre", b"don", b"st")))
    # c, r, e / d, o, n / s, t lead into one shared tail of five arcs.
    assert int((built.keys >= 0).sum()) == 8 + 5


def test_transducer_without_terms():
    text = np.frombuffer(b"some text", np.uint8)
    which, _ = Transducer.load(Transducer.of([]).dump()).read(text, *term_bounds(text))
    assert len(which) == 0


def plain(docs, min_docs, top):
    """The same result by counting in dictionaries."""
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        seen[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def share(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        p = {s: share(c) for s, c in groups.items()}
        q = share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, i, v, r + 1) for r, (i, v) in enumerate(items[:most])]
    return sorted(out)


def invented(n):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéZß") for _ in range(rng.randint(1, 4))) for _ in range(700)]
    for i in range(n):
        text = "".join(rng.choice(words[: 40 + 60 * (i % 11)]) + rng.choice([" ", ", ", "1", "\n"]) for _ in range(rng.randint(0, 60)))
        yield rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "B", "é", None]), text


def test_equals_plain_counting(spark, monkeypatch):
    docs = [*invented(900), ("xx", "quiet", None), ("xx", "rare", "once"), ("yy", "alone", "")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, source string, text string, count int, terms int").repartition(5)
    want = plain(docs, 10, 7)
    assert sorted(map(tuple, S.divergence(frame, 10, 7).collect())) == want
    # Small ranges: several transducers a language, several passes, many blocks.
    monkeypatch.setattr(S, "RANGE_TERMS", 50)
    monkeypatch.setattr(S, "HELD_BYTES", 6000)
    monkeypatch.setattr(S, "BLOCK_TERMS", 8)
    assert sorted(map(tuple, S.divergence(frame, 10, 7).collect())) == want


def test_shares_are_exact_for_large_counts():
    counts, total = 10**15 // 7, 10**15
    got = S.shares(np.array([counts]), np.array([total]), 1000)[0]
    assert got == 1 + 10**9 * (counts + 5) // (total + 5000)


def test_no_documents(spark):
    assert S.divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_folding_keeps_letters_and_all_other_alphabets():
    assert "Straße-Ünï 9x".encode().translate(FOLD).split() == ["straße".encode(), "Ünï".encode(), b"x"]
