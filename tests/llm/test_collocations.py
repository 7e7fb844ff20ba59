"""Phrase counts and scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tracklake.llm import collocations as C
from tracklake.llm import phrase_trie


def plain(docs, min_count, top):
    counts = defaultdict(Counter)
    for lang, text in docs:
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        dropped = {p[i : i + n] for p, c in kept.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * c >= 80 * f[p[i : i + n]]}
        rows = []
        for p, a in kept.items():
            if p not in dropped:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((" ".join(p), a, l, r, total, score))
        rows.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        out += [(lang, i + 1, *row) for i, row in enumerate(rows[:top])]
    return sorted(out)


def invented(n):
    rng = random.Random(11)
    words = ["".join(rng.choice("abÉé\x85") for _ in range(rng.randint(1, 3))) for _ in range(60)]
    for _ in range(n):
        text = "".join(words[int(rng.random() ** 3 * 60)] + rng.choice([" ", " ", " ", "  \t", ", ", "!", "\r\n"]) for _ in range(rng.randint(0, 90)))
        yield rng.choice(["en", "fr", None, "und"]), text + rng.choice(["", " New York City Hall", " a a a a a"])


def test_equals_plain_counting(spark, monkeypatch):
    docs = [*invented(700), ("en", None), ("xx", ""), ("yy", "once")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, count int, phrase string").repartition(3)
    want = plain(docs, 12, 150)
    assert want and sorted(map(tuple, C.mine(frame, 12, top=150).collect())) == want
    # Little room: tries burst and spill often, words get new ids, the table of bits is crowded.
    for name, value in (("HELD_PHRASES", 300), ("HELD_WORDS", 50), ("BATCH_BYTES", 3000)):
        monkeypatch.setattr(C, name, value)
    monkeypatch.setattr(C.frequent_phrases, "__defaults__", (30, 4, 10))
    assert sorted(map(tuple, C.mine(frame, 12, top=150).collect())) == want


def test_trie_bursts_and_spills_whole_subtrees(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST_ENTRIES", 20)
    rng = np.random.default_rng(1)
    for words in (2, 3, 4):
        trie, want, got = phrase_trie.PhraseTrie(words), Counter(), Counter()
        for _ in range(9):
            ids = rng.integers(1, 9, (400, words))
            want.update(map(tuple, ids.tolist()))
            trie.add(ids)
            spilled, counts = trie.spill(100)
            assert trie.entries <= 100
            got.update(dict(zip(map(tuple, spilled.tolist()), counts.tolist())))
            assert not set(trie._root) & set(spilled[:, 0].tolist())
        spilled, counts = trie.spill()
        got.update(dict(zip(map(tuple, spilled.tolist()), counts.tolist())))
        assert got == want and trie.entries == 0


def test_no_words(spark):
    assert C.mine(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert C.mine(spark.createDataFrame([("en", None), (None, " .")], "lang string, text string")).count() == 0
