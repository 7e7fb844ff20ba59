"""Texts whose bytes aren't UTF-8."""

from __future__ import annotations

import os

from tracklake.llm import decontamination, page_text, secret_tags, token_planes


def test_bytes_that_are_not_utf8(spark, tmp_path):
    # Made-up words, one of them with a broken byte.
    broken = "concat('one two ', cast(unhex('FF61') AS string), ' three four five')"
    docs = spark.range(2).selectExpr("id AS doc_id", f"{broken} AS text")
    items = docs.selectExpr("cast(doc_id AS string) AS item_id", "text")
    assert {(r.n_words, r.n_hit) for r in decontamination.overlaps(docs, items).collect()} == {(6, 6)}
    assert {r.spans for r in secret_tags.find_secrets(docs, secret_tags.train(docs)).collect()} == {""}
    pages = docs.selectExpr("doc_id", "concat('<article><p>', text, '.</p></article>') AS html")
    assert {r.text for r in page_text.extract(pages, ["doc_id"]).collect()} == {"one two \ufffda three four five."}
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = token_planes.tokens_table(docs, f"{tmp_path}/tokens", vocabulary).collect()
    assert len(rows) == 2 and rows[0].ids_crc32 == rows[1].ids_crc32
