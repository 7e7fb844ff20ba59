"""Rule measurements against plain definitions; policies and ablation."""

import random
import re

from pyspark.sql import functions as F

from tracklake.llm import quality_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated),
    )


def test_measures_equal_plain_definitions(spark):
    rng = random.Random(2)
    texts = ["", None, " ", "a", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x\n\nx\n \nx", "né ☃ 🙂 #*$%&|<>", "\x0b\x0c\r\t\n", "\x85  "]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:6] for r in quality_rules.ledger(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_window_codes_stay_exact_with_many_distinct_words():
    words = [str(i) for i in range(20_000)] + [str(i) for i in range(5)]
    assert quality_rules.repeated_words(words) == 10


def test_policies_and_ablation(spark):
    texts = ["few", "a b c d e " * 5, "clean words stand in this line and none of them comes again", "a# b# c# d# e# f# g# h# i# j# k#"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.ledger(docs)
    kept = {r.doc_id for r in rows.where(~quality_rules.rejects("v1")).collect()}
    assert kept == {2}
    assert {r.doc_id for r in rows.where(quality_rules.rejects("base")).collect()} == {0, 1}
    report = {r.rule: (r.rejected, r.only) for r in quality_rules.ablation(rows, "v1").collect()}
    assert report["few_words"] == (1, 1) and report["many_symbols"] == (1, 1) and report["upper_case"] == (0, 0)
    assert rows.limit(0).where(F.col("failed") > 0).count() == 0
