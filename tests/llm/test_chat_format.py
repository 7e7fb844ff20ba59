"""Formatted conversations read back; the turns are made up for these tests."""

import hashlib
import random

from pyspark.sql import functions as F

from tracklake.llm import chat_format, tables

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_exact_round_trip(spark):
    rng = random.Random(4)
    parts = ["</turn>", "<turn ", "<turn assistant>", "\\", "\\c", "\\o", "\\b", "\\g", ">", "<", "\n", "é🙂", "ok ", "$1", ""]
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "a>b\\g<turn ", ""])
            rows.append((conv, turn, role, "".join(rng.choice(parts) for _ in range(rng.randrange(8))), "x"))
    rng.shuffle(rows)
    out = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).select(
        "*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss(F.col("formatted"), F.col("loss")).alias("trained")
    )
    for r in out.collect():
        expected = [(x[2], x[3]) for x in sorted(rows) if x[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == expected
        assert r.trained == [text for role, text in expected if role == "assistant"]


def test_format_of_merged_turns(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c</turn>"), (1, 3, "user", None)]
    got = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert got.formatted == "<turn user>a</turn><turn assistant>b</turn>c\\c</turn><turn user></turn>"
    assert [got.formatted[s.start : s.start + s.length] for s in got.loss] == ["b", "c\\c"]


def test_odd_rows_and_digests(spark):
    rows = [(None, 1, None, "x", ""), (None, None, "assistant", "y", ""), (2, 1, "assistant", "z", ""), (2, 1, "assistant", "z", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in tables.conversation_digests(frame).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[2].n_turns == 2 and got[2].turns_sha256 == sha("assistant\nz\n" * 2) and got[2].loss_sha256 == sha("zz")
    assert got[None].turns_sha256 == sha("assistant\ny\n\nx\n") and got[None].loss_chars == 1
    assert tables.conversation_digests(frame.limit(0)).count() == 0


def test_long_conversation(spark):
    turns = spark.range(5000).selectExpr("1L conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role", "'text' text")
    got = tables.conversation_digests(turns).first()
    assert got.n_turns == 5000 and got.loss_chars == 4 * 3333
