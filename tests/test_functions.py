"""JSON and time parsing on texts written by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tracklake.config import prepare_session
from tracklake.functions import json as J
from tracklake.functions import times as T


def _apply(spark, texts, function):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in frame.select("i", function(F.col("t")).alias("v")).orderBy("i").collect()]


def test_json_must_be_one_whole_value(spark):
    prepare_session(spark)
    texts = ['{"a": 1}', ' [1, 2] ', '{"a": 1, "a": 2}', "null", '{"a": 1}<html>502</html>', "{}] x", '{"a": 1},0]<html>', "1, 2", "1, 0", '{"a"', "", None]
    got = _apply(spark, texts, lambda t: J.parse(t).isNotNull())
    assert got == [True] * 4 + [False] * 8


@pytest.mark.parametrize(
    "parse,want",
    [
        (T.parse_offset_instant, [None, None, datetime(2026, 2, 15, 7, 0, 0, 96000), None, None, None]),
        (T.parse_instant, [datetime(2026, 2, 15), datetime(2026, 2, 15, 10), datetime(2026, 2, 15, 7, 0, 0, 96000), None, None, None]),
        (T.parse_date_midnight, [datetime(2026, 2, 15), None, None, None, None, None]),
        (T.parse_local_midnight, [datetime(2026, 2, 15)] * 3 + [None] * 3),
    ],
)
def test_times(spark, parse, want):
    prepare_session(spark)
    texts = ["2026-02-15", "2026-02-15T10:00:00", "2026-02-15T10:00:00.096123+0300", "2026-02-31", "soon", ""]
    assert _apply(spark, texts, parse) == want
