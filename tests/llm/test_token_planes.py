"""Token tables: exact round trip against the tokenizer itself."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracklake.llm import token_planes

TEXTS = [
    "", None, " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n b\n\n c", "it's 12 o'clock", "été 漢字 🙂", "x y  z",
    "<|endoftext|> begins", "a <|endoftext|> b<|endoftext|>c <|endoftext|>", "x <|endoftext|>y a <|endoftext|>y", "a\0b c", "tab\t tab \t.", "# # #", "long " * 3000, "a \x1c b",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(token_planes, "BLOCK_IDS", 7)
    rows = [(i * 3, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    path = tempfile.mkdtemp(prefix="tokens-") + "/table"
    token_planes.write_tokens(docs, path, vocabulary)
    plain = Tokenizer.from_file(vocabulary)
    expected, start = [], 0
    for i, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    got = sorted(tuple(r) for r in token_planes.read_tokens(spark, path).collect())
    assert got == expected
    digests = {r.doc_id: r.ids_crc32 for r in token_planes.read_digests(spark, path).collect()}
    assert digests == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, _, _, ids in expected}
    index = spark.read.parquet(f"{path}/index").orderBy("start").collect()
    assert index[0].start == 0 and sum(r.n_ids for r in index) == start


def test_blocks_of_any_length():
    for n in (0, 1, token_planes.BLOCK_IDS, token_planes.BLOCK_IDS + 1):
        ids = np.arange(n, dtype=np.uint32) * 70_001
        assert (token_planes.unpack(token_planes.pack(ids)) == ids).all()


def test_empty_table_null_and_repeated_ids(spark, vocabulary):
    path = tempfile.mkdtemp(prefix="tokens-")
    docs = spark.createDataFrame([(None, "b"), (4, "c"), (4, "c")], "doc_id long, text string")
    got = token_planes.tokens_table(docs, f"{path}/a", vocabulary)
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in got.collect()) == [(0, None, 2), (2, 4, 2), (4, 4, 2)]
    assert token_planes.tokens_table(docs.limit(0), f"{path}/b", vocabulary).count() == 0
