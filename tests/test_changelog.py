"""Jobs over the issue changelog, compared with plain SQL and with hand-written rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.conftest import assert_same, duck, rows_of
from tracklake.plans import changelog as L
from tracklake.schemas import ISSUE_CHANGELOG

CASES = [
    ("status_flow_daily", L.status_flow_daily, L.STATUS_FLOW_DAILY_SQL),
    ("changelog_check", L.changelog_check, L.CHANGELOG_CHECK_SQL),
    ("status_target_review", L.status_target_review, L.STATUS_TARGET_REVIEW_SQL),
    ("queue_forecast", L.queue_forecast, L.QUEUE_FORECAST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_flow_carries_counts_over_quiet_days(spark, tmp_path):
    def change(i, key, day, status, project="P", hour=9):
        return (i, project, key, "Task", datetime(2026, 3, day, hour), "status", None, status)

    # Made-up changes: P-1 moves on and back within the 4th, P-2 changes its project.
    rows = [
        change(1, "P-1", 1, "new"), change(2, "P-1", 4, "busy"), change(3, "P-1", 4, "new", hour=10), change(3, "P-1", 4, "new", hour=10),
        change(4, "P-2", 2, None), change(5, "P-2", 4, None, project="Q"),
    ]
    spark.createDataFrame(rows, ISSUE_CHANGELOG).write.parquet(f"{tmp_path}/issue_changelog.parquet")
    days = [date(2026, 3, 1) + timedelta(days=i) for i in range(4)]
    want = [(d, "P", "new", 1, int(i == 0)) for i, d in enumerate(days)]
    want += [(days[1], "P", None, 1, 1), (days[2], "P", None, 1, 0), (days[3], "Q", None, 1, 1)]
    assert rows_of(L.status_flow_daily(spark, str(tmp_path)).collect()) == rows_of(want)
