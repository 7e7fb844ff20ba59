"""Reading the tracker's web API: replayed responses, and a live tracker played by a function."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck, rows_of
from tracklake.plans import api_scans as A
from tracklake.plans import searches as S
from tracklake.sources.tracker import TrackerApi


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_replays_equal_sql(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    assert_same(A.search_pages_api_scan(spark, folder), duck(folder), A.SEARCH_PAGES_API_SCAN_SQL)
    assert_same(A.status_catalogs_api_scan(spark, folder), duck(folder), A.STATUS_CATALOGS_API_SCAN_SQL)


# A made-up tracker: 7 issues of CORE in pages of 3, an error for any other project.
def tracker(url, headers, timeout):
    assert headers["Authorization"] == "Basic bWU6c2VjcmV0"
    asked = urlparse(url)
    if asked.path.endswith("/statuses"):
        return (200, "[]") if "/CORE/" in asked.path else (404, "<html>no such project</html>")
    query = {k: v[0] for k, v in parse_qs(asked.query).items()}
    if query["jql"] != 'project = CORE and labels = "a+b&c"':
        return 400, '{"errorMessages": ["bad query"]}'
    start = int(query["startAt"])
    issues = [{"key": f"CORE-{i}", "fields": {}} for i in range(start, min(start + 3, 7))]
    return 200, json.dumps({"startAt": start, "maxResults": 3, "total": 7, "issues": issues})


@pytest.mark.parametrize("parallel", [1, 2, 5])
def test_live_search_lands_every_page_however_ranges_are_cut(spark, tmp_path, parallel):
    api = TrackerApi("https://tracker.test/", "me", "secret", parallel=parallel, get=tracker)
    landed = A.search_pages_api_scan(spark, api=api, queries={"CORE": 'project = CORE and labels = "a+b&c"', "X": "nonsense"}, landing=str(tmp_path))
    got = rows_of(landed.select("project_key", "start_at", "http_status").collect())
    assert got == [("CORE", 0, 200), ("CORE", 3, 200), ("CORE", 6, 200), ("X", 0, 400)]
    assert landed.select("page_id").distinct().count() == 4
    # The landing folder serves the other jobs.
    keys = S.nested_explode(spark, str(tmp_path)).orderBy("source_pos").select("issue_key").collect()
    assert [r.issue_key for r in keys] == [f"CORE-{i}" for i in range(7)]


def test_live_catalogs_and_second_landing(spark, tmp_path):
    api = TrackerApi("https://tracker.test", "me", "secret", get=tracker)
    for _ in range(2):
        landed = A.status_catalogs_api_scan(spark, "unused", api, ["CORE", "GONE", "CORE"], str(tmp_path))
    assert rows_of(landed.groupBy("project_key", "http_status").agg(F.count("*")).collect()) == [("CORE", 200, 2), ("GONE", 404, 2)]


def test_requests_are_repeated_and_logins_hidden():
    answers = [(503, "busy"), OSError("no route"), (200, "{}"), (500, "broken"), (500, "still broken")]

    def flaky(url, headers, timeout):
        answer = answers.pop(0)
        if isinstance(answer, OSError):
            raise answer
        return answer

    api = TrackerApi("https://tracker.test", token="secret", attempts=3, pause=0, get=flaky)
    assert api.request("/x") == (200, "{}")
    assert TrackerApi("https://tracker.test", attempts=2, pause=0, get=flaky).request("/x") == (500, "still broken")
    answers.append(OSError("no route"))
    with pytest.raises(OSError):
        TrackerApi("https://tracker.test", attempts=1, get=flaky).request("/x")
    assert "secret" not in repr(api) and api.headers()["Authorization"] == "Bearer secret"
    with pytest.raises(ValueError):
        TrackerApi("file:///etc")
