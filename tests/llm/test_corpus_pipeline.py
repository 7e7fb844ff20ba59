"""The corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as C


def _prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    item = _prose(10_000, 40)
    rows = [(i, _prose(i), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100 + i, "buy now ### " * 30, "en", "s0", 0) for i in range(60)]
    rows += [(200, rows[7][1], None, None, 1), (201, rows[7][1].upper(), "en", "s1", 1), (7, rows[7][1], "en", "s1", 1)]
    rows += [(300, f"{_prose(300)} {item}", "en", "s2", 1), (None, _prose(400), "en", "s2", 1)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    documents = made.drop("quality")
    documents.write.parquet(f"{folder}/documents.parquet")
    made.where("doc_id IS NOT NULL").select("doc_id", "quality").distinct().write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), documents


def test_each_stage_removes_what_it_should(spark, tables):
    folder, docs = tables
    ids = lambda frame: sorted((r.doc_id for r in frame.collect()), key=lambda i: (i is None, i))
    good = C.keep_good_quality(spark, docs, folder)
    assert ids(good) == sorted([*range(60), 7, 200, 201, 300]) + [None]
    single = C.drop_near_duplicates(spark, good, folder)
    assert ids(single) == [*range(60), 300, None]
    clean = C.drop_contaminated(spark, single, folder)
    assert ids(clean) == [*range(60), None]
    mixed = C.mix_sources(spark, clean, folder)
    assert good.columns == single.columns == clean.columns == mixed.columns == docs.columns
    assert mixed.count() > 61 and mixed.distinct().count() <= 61


def test_run(spark, tables):
    folder, _ = tables
    rows = C.run(spark, folder).orderBy("start").collect()
    assert rows[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    assert {r.doc_id for r in rows} <= {None, *range(60)}


def test_clashing_columns_and_one_id_in_two_sources(spark, tables):
    folder, docs = tables
    extra = docs.selectExpr("*", "1 AS score", "2 AS _quality", "'x' AS _row", "3 AS words")
    assert C.keep_good_quality(spark, extra, folder).columns == extra.columns
    twice = spark.createDataFrame([(1, _prose(1), s) for s in "abcab"], "doc_id long, text string, source string")
    kept = [C.drop_near_duplicates(spark, twice.repartition(n), folder).collect() for n in (1, 2, 5)]
    assert len(kept[0]) == 1 and kept[0] == kept[1] == kept[2]


def test_empty_documents(spark, tables):
    folder, docs = tables
    for _, apply in C.STAGES:
        assert apply(spark, docs.limit(0), folder).count() == 0
