"""SimHash groups against brute force over all pairs."""

import random
import re

import pytest
import xxhash

from tracklake.llm import simhash
from tracklake.llm.components import components


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest reachable id per row, by repeated relabelling over all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints:
            for j, y in prints:
                if (x ^ y).bit_count() <= max_bits and label[j] < label[i]:
                    label[i] = label[j]
                    changed = True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 40, 900]))]
        texts.append(" ".join(base))
        for _ in range(3):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\t ".join(near).upper())
    texts += ["", None, " \n", " ", "ÀB c d", "àb c d", texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    expected = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    for max_bits in (3, 0, 7):
        got = simhash.near_duplicates(docs, max_bits=max_bits).collect()
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == dict(expected)
        assert {r.doc_id: r.component_id for r in got} == plain_groups(expected, max_bits)


def test_links_are_found_at_every_bit_distance(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        values.add(base)
        for n in range(1, 6):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = sorted((r.a, r.b) for r in simhash.links(prints, 3).collect())
    assert got == [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3]


def test_distance_beyond_the_index_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.links(spark.createDataFrame([(1,)], "fingerprint long"), 8)


def test_long_chain_and_no_links(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 100), (201, 200), (200, 201)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "x")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == [(7, 7), (7, 7), (None, 7), (None, None)]
