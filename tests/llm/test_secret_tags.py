"""Secret spans on made-up texts; none of the credentials here is real."""

from __future__ import annotations

import hashlib
import time
from itertools import product

import numpy as np

from tracklake.llm import secret_tags as S

KEY = "AKIA" + "Z9" * 8


def test_patterns():
    text = f'api_key = "abcdef123456" {KEY} {"0a" * 8} password: short'
    assert [(text[a:b], k) for a, b, k in S.pattern_spans(text)] == [
        ('api_key = "abcdef123456', "assign"), (KEY, "access"), ("0a" * 8, "hex"),
    ]


def test_decoding_finds_the_best_path():
    random = np.random.default_rng(3)
    names = [f"f{i}" for i in range(6)]
    moves = random.normal(size=(3, 3))
    moves[0, 2] = -1e9
    field = S.SecretField({n: random.normal(size=3).tolist() for n in names}, moves.tolist())
    for size in range(1, 6):
        rows = [[str(n) for n in random.choice(names, 2, replace=False)] for _ in range(size)]

        def total(tags):
            own = sum(field.weights[f][t] for row, t in zip(rows, tags) for f in row)
            return own + sum(moves[a, b] for a, b in zip(tags, tags[1:])) - 1e9 * (tags[0] == 2)

        assert tuple(field.tag(rows)) == max(product(range(3), repeat=size), key=total)


def test_the_field_adds_secrets_that_no_pattern_finds(spark):
    rows = [(i, f"send it on and set token = x{i * 7919:08d}Qz{i} for run{i % 9} of the day") for i in range(300)]
    rows += [(1000, "now set token = x7123Qz81 for run5 of the day"), (1001, ""), (1002, None), (1003, "plain words"), (1003, "plain words"), (None, KEY)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans")
    found = S.find_secrets(docs, S.train(docs)).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    nothing = hashlib.sha256(b"").hexdigest()
    for i in (1001, 1002, 1003):
        assert by_id[i][1:] == (0, 0, 0, nothing, "")
    short = rows[300][1]
    assert by_id[1000].n_assign == 0
    assert by_id[1000].spans == f"tagged:{short.index('x7')}:{short.index(' for')}"
    assert by_id[None].spans == f"access:0:{len(KEY)}"
    assert all(by_id[i].n_assign == 1 for i in range(300))


def test_the_field_finds_secrets_of_letters_alone():
    pick = np.random.default_rng(4)
    words = ["".join(pick.choice(list("abcdefghijklmnopqrstuvwxyz"), pick.integers(12, 20))) for _ in range(200)]
    texts = [f"the author: smith says to set password: {w if i % 2 else w.upper()} and pass it on to the others" for i, w in enumerate(words)]
    field = S.fit([e for t in texts for e in S.examples(t)])
    for text, secret in [("now pwd=correcthorsebattery", "correcthorsebattery"), ("the password: letmein", "letmein"), ("use auth: QWERTYUIOPAS", "QWERTYUIOPAS")]:
        assert S.pattern_spans(text) == []
        assert [text[a:b] for a, b, _ in field.spans(text)] == [secret]
    assert field.spans("the author: smith has the key to the house and will pass it on") == []


def test_the_field_finds_forms_that_the_patterns_never_have():
    # Made-up credentials, all in the form that the patterns know.
    pick = np.random.default_rng(6)
    letters = list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789")
    texts = ["The 2nd meeting was on 12 May, with 4,000 visitors from the B2B fair; see page 12-14 for more.", "By the author: miller holds the key to this and tells us how to pass the test."] * 100
    texts += [f"and then they set api_key = {''.join(pick.choice(letters, pick.integers(16, 48)))} for the whole of the day" for _ in range(200)]
    field = S.fit([e for t in texts for e in S.examples(t)])
    service = "ghp_a8Kd93jXq0PzL4mN7vRt2Wc6Yb1HsE5uTf0G"
    for text, secret in [("now pwd=correcthorsebattery", "correcthorsebattery"), ("the password: letmein", "letmein"), (f"push with {service} today", service)]:
        assert S.pattern_spans(text) == []
        assert [text[a:b] for a, b, _ in field.spans(text)] == [secret]
    for text in ("the author: smith has the key to the house and will pass it on", texts[0]):
        assert field.spans(text) == []


def test_stretches_take_linear_time():
    start = time.monotonic()
    for text in ("pass" * 100_000, "=" * 400_000, "= " * 200_000, "key=" * 100_000, "a" * 400_000):
        assert sum(map(len, S.stretches(text))) <= 100_000
    assert time.monotonic() - start < 10


def test_a_secret_that_runs_on_past_the_pattern_is_reported_whole(spark):
    field = S.SecretField({"form hexadecimal": [0, 5, 0], "form digit+lower": [0, 0, 5]}, [[0, 0, -1e9], [0, 0, 0], [0, 0, 0]])
    docs = spark.createDataFrame([(1, "password=abcdef123456!rest99")], "doc_id long, text string")
    assert S.find_secrets(docs, field).first().spans == "assign:0:21,tagged:21:28"


def test_long_stretches_teach_whole():
    # Made-up codes, more than one training example holds, with a made-up key among the last.
    text = " ".join(f"a{i}b" for i in range(100)) + " AKIA" + "Q7" * 9
    taught = [tag for _, tags in S.examples(text) for tag in tags]
    assert len(taught) == 101 and taught[:100] == [taught[0]] * 100 and taught[100] != taught[0]


def test_letters_are_scored_wherever_they_stand():
    field = S.SecretField({"form upper": [0, 5, 0]}, [[0, 0, -1e9], [0, 0, 0], [0, 0, 0]])
    # A made-up key without digits, name or assignment sign.
    text = "é send QWERTYUIOPASDFGH on to them"
    assert field.spans(text) == [(7, 23, "tagged")]
    # All tokens teach as well.
    assert sum(len(tags) for _, tags in S.examples(text)) == 5


def test_falling_apart_keeps_the_best_path():
    random = np.random.default_rng(5)
    pieces = ["the", "The", "key", "password", "=", ":", '"', "a1b2", "QWERTY", "x_9", "été", "12", "\n", "deadbeef", "iPhone"]
    texts = [" ".join(random.choice(pieces, 40)) for _ in range(60)]
    names = sorted({n for t in texts for run in S.stretches(t) for c in S.features(t, run, 0).tolist() for n in S.feature_names(c)})
    apart = 0
    for text in texts:
        moves = random.normal(size=(3, 3))
        moves[0, 2] = -1e9
        field = S.SecretField({n: random.normal(size=3).tolist() for n in names}, moves.tolist())
        (run,) = S.stretches(text)
        codes = S.features(text, run, 0)
        tags = [0] * len(run)
        for first, last in field.secrets(codes):
            tags[first : last + 1] = [1] + [2] * (last - first)
        assert tags == field.tag([S.feature_names(c) for c in codes.tolist()])
        apart += 0 < sum(map(bool, tags)) < len(tags)
    assert apart > 30
