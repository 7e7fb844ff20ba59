"""Search pages: the work queue, its rejects and failures, the queue table and queue reports."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck, rows_of
from tracklake.operators import issues as I
from tracklake.operators import pages as P
from tracklake.plans import searches as S
from tracklake.plans import work_queue as W
from tracklake.schemas import SEARCH_PAGES

T = datetime(2026, 3, 2, 9, 15)


def issue(key, status="В работе", direction="Платформа", sprint="future", assignee=True, issue_type="Task"):
    """A made-up tracker issue with every object the queue reads."""
    return {
        "id": key,
        "key": key,
        "fields": {
            "summary": f"Задача {key} 🚀",
            "issuetype": {"name": issue_type},
            "project": {"key": "CORE"},
            "labels": ["team_a"],
            I.SPRINTS_FIELD: [{"id": 1, "name": "S1", "state": sprint, "boardId": 7}],
            I.DIRECTION_FIELD: {"value": direction, "id": "1"},
            "priority": {"name": "High", "id": "2"},
            "status": {"name": status, "id": "3", "statusCategory": {"key": "indeterminate"}},
            "reporter": {"displayName": "R", "accountId": "r"},
            "assignee": {"displayName": "A", "accountId": "a"} if assignee else None,
            "created": "2026-02-15T20:23:41.096+0300",
            "duedate": "2026-03-10",
        },
    }


def page(page_id, search_id, start_at, issues, total, status=200, body=None):
    text = body if body is not None else json.dumps(
        {"startAt": start_at, "maxResults": 2, "total": total, "issues": issues}, ensure_ascii=False
    )
    return (page_id, search_id, "CORE", "project = CORE order by rank ASC", T, start_at, status, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, SEARCH_PAGES)


def small_pages():
    search1 = [
        page(1, 10, 0, [issue("CORE-1"), issue("CORE-2", sprint="active")], 5),
        page(2, 10, 2, [issue("CORE-3", status=I.DONE_STATUS), issue("CORE-4", direction=I.GENERAL_DIRECTION)], 5),
        page(3, 10, 4, [issue("CORE-5", assignee=False)], 5),
        page(3, 10, 4, [issue("CORE-5", assignee=False)], 5),  # landed twice
    ]
    # Made up for the test: a search whose second page is a gateway error page.
    search2 = [
        page(4, 20, 0, [issue("CORE-6")], 2),
        page(5, 20, 1, [], 2, status=502, body="<html>502 Bad Gateway</html>"),
    ]
    return search1 + search2


def test_work_queue_orders_active_first_and_drops_closed(spark):
    decoded = P.decode_pages(pages_df(spark, small_pages()))
    queue, bad_values = W.build_work_queue(W.usable_occurrences(decoded))
    got = [(r["search_id"], r["queue_pos"], r["issue_key"], r["in_progress"]) for r in queue.orderBy("search_id", "queue_pos").collect()]
    # CORE-3 is done, CORE-4 is general work, CORE-5 has no assignee object; search 20 failed.
    assert got == [(10, 1, "CORE-2", 1), (10, 2, "CORE-1", 0)]
    assert [r["search_id"] for r in P.failed_searches(decoded).collect()] == [20] and bad_values.count() == 0


def test_rejects_and_kept_add_up(spark):
    decoded = P.decode_pages(pages_df(spark, small_pages()))
    occ = W.usable_occurrences(decoded)
    rejects = I.rejects(occ)
    assert [(r["issue_key"], r["reason"]) for r in rejects.collect()] == [("CORE-5", "assignee")]
    assert I.complete(occ).count() + rejects.count() == occ.count() == 5


def test_queue_positions_have_no_gaps(spark, data_dir):
    queue = S.work_queue(spark, f"{data_dir}/sf0.01")
    per = queue.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("queue_pos").alias("lo"), F.max("queue_pos").alias("hi"),
        F.count_distinct("queue_pos").alias("d"),
    )
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    # Active-sprint rows come first within every search.
    bad = queue.groupBy("search_id").agg(
        F.max(F.when(F.col("in_progress") == 1, F.col("queue_pos"))).alias("last_active"),
        F.min(F.when(F.col("in_progress") == 0, F.col("queue_pos"))).alias("first_waiting"),
    ).where(F.col("last_active") > F.col("first_waiting"))
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_queue_is_part_of_the_queue(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    latest = S.work_queue_latest(spark, folder).drop("jql")
    assert latest.exceptAll(S.work_queue(spark, folder)).count() == 0


def test_replace_sink_equals_work_queue(spark, data_dir):
    folder = f"{data_dir}/odd"
    target = f"queue_{uuid.uuid4().hex[:8]}"
    got = S.jdbc_replace_sink(spark, folder, target=target)
    assert rows_of(got.collect()) == rows_of(S.work_queue(spark, folder).collect())


def test_epic_overrun_flags_long_stretches(spark, data_dir):
    out = S.epic_status_overrun(spark, f"{data_dir}/sf0.01")
    assert out.where(F.col("overrun") & ~(F.col("hours_in_status") > F.col("target_hours"))).count() == 0
    assert out.where(F.col("entered_at") > F.col("last_seen_at")).count() == 0


SQL_CASES = [
    ("search_page_check", S.search_page_check, S.SEARCH_PAGE_CHECK_SQL),
    ("nested_explode", S.nested_explode, S.NESTED_EXPLODE_SQL),
    ("incomplete_issue_filter", S.incomplete_issue_filter, S.INCOMPLETE_ISSUE_FILTER_SQL),
    ("sprint_carryover", S.sprint_carryover, S.SPRINT_CARRYOVER_SQL),
    ("concat_segments", S.concat_segments, S.ACTIVE_SPLIT_SQL),
    ("issue_flatten", S.issue_flatten, S.ISSUE_FLATTEN_SQL),
    ("work_queue", S.work_queue, S.WORK_QUEUE_SQL),
    ("open_issue_filter", S.open_issue_filter, S.OPEN_ISSUE_FILTER_SQL),
    ("queue_rejects", S.queue_rejects, S.QUEUE_REJECTS_SQL),
    ("source_rank_order", S.source_rank_order, S.SOURCE_RANK_ORDER_SQL),
    ("active_sprint_flag", S.active_sprint_flag, S.ACTIVE_SPRINT_FLAG_SQL),
    ("issue_link", S.issue_link, S.ISSUE_LINK_SQL),
    ("priority_lower", S.priority_lower, S.PRIORITY_LOWER_SQL),
    ("created_timestamp", S.created_timestamp, S.CREATED_TIMESTAMP_SQL),
    ("due_timestamp", S.due_timestamp, S.DUE_TIMESTAMP_SQL),
    ("active_split", S.active_split, S.ACTIVE_SPLIT_SQL),
    ("active_first_order", S.active_first_order, S.ACTIVE_FIRST_ORDER_SQL),
    ("queue_position", S.queue_position, S.QUEUE_POSITION_SQL),
    ("sprint_membership", S.sprint_membership, S.SPRINT_MEMBERSHIP_SQL),
    ("assignee_workload", S.assignee_workload, S.ASSIGNEE_WORKLOAD_SQL),
    ("overdue_open_issues", S.overdue_open_issues, S.OVERDUE_OPEN_ISSUES_SQL),
    ("direction_backlog", S.direction_backlog, S.DIRECTION_BACKLOG_SQL),
    ("duplicate_issue_occurrences", S.duplicate_issue_occurrences, S.DUPLICATE_ISSUE_OCCURRENCES_SQL),
    ("work_queue_latest", S.work_queue_latest, S.WORK_QUEUE_LATEST_SQL),
    ("issue_latest_state", S.issue_latest_state, S.ISSUE_LATEST_STATE_SQL),
    ("append_batches", S.append_batches, S.APPEND_BATCHES_SQL),
    ("queue_changes", S.queue_changes, S.QUEUE_CHANGES_SQL),
    ("queue_sla_breaches", S.queue_sla_breaches, S.QUEUE_SLA_BREACHES_SQL),
    ("issue_status_transitions", S.issue_status_transitions, S.ISSUE_STATUS_TRANSITIONS_SQL),
    ("paged_search_scan", S.paged_search_scan, S.PAGED_SEARCH_SCAN_SQL),
    ("search_completeness", S.search_completeness, S.SEARCH_COMPLETENESS_SQL),
    ("json_decode", S.json_decode, S.JSON_DECODE_SQL),
    ("nested_field", S.nested_field, S.NESTED_FIELD_SQL),
    ("issue_scope_filter", S.issue_scope_filter, S.ISSUE_SCOPE_FILTER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def _merge(tables, spark, folder, searches):
    chosen = F.col("search_id").isin(searches)
    runs = S.decoded(spark, folder).where(chosen).groupBy("search_id").agg(F.count(F.lit(1)).alias("pages"))
    return S.merge_new_runs(tables, runs, S.usable(spark, folder).where(chosen), parts=8)


def test_late_pages_of_a_merged_run_rebuild_the_state(spark, tmp_path):
    def state(rows, name):
        pages_df(spark, rows).write.parquet(f"{tmp_path}/{name}/search_pages.parquet")
        return {r.issue_key: r.search_id for r in S.issue_latest_state(spark, f"{tmp_path}/{name}", f"{tmp_path}/tables").collect()}

    first = [page(1, 10, 0, [issue("CORE-1")], 1), page(2, 20, 0, [issue("CORE-1"), issue("CORE-2")], 3)]
    assert state(first, "a") == {"CORE-1": 20, "CORE-2": 20}
    # Made up for the test: a page that lands late turns out to be an error page.
    assert state([*first, page(3, 20, 2, [], 3, status=502, body="<html>")], "b") == {"CORE-1": 10}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("page_quarantine", S.page_quarantine, S.PAGE_QUARANTINE_SQL),
        ("work_queue_failures", S.work_queue_failures, S.WORK_QUEUE_FAILURES_SQL),
    ],
    ids=["page_quarantine", "work_queue_failures"],
)
def test_quarantine_matches_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_keys_within_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {
        r["project_key"]: r["n"]
        for r in S.occurrences(spark, folder)
        .where(F.col("key").isNotNull())
        .groupBy("project_key")
        .agg(F.count_distinct("key").alias("n"))
        .collect()
    }
    est = {r["project_key"]: r["distinct_keys_est"] for r in S.approx_distinct_issue_keys(spark, folder).collect()}
    assert set(est) == set(exact)
    for project, n in exact.items():
        if n < 100:
            assert est[project] == n
        else:
            assert abs(est[project] - n) <= 0.05 * n


def test_age_quantiles_within_error_of_nearest_rank(spark, data_dir):
    """Nearest-rank quantiles computed exactly by sorting every search's ages."""
    from pyspark.sql import Window

    folder = f"{data_dir}/sf0.01"
    ages = (
        S.work_queue(spark, folder)
        .where(F.col("created").isNotNull())
        .join(S.run_starts(spark, folder), "search_id")
        .select("search_id", ((F.unix_micros("run_at") - F.unix_micros("created")) / 3.6e9).alias("age"))
    )
    w = Window.partitionBy("search_id").orderBy("age")
    ranked = ages.select("search_id", "age", F.row_number().over(w).alias("rn"), F.count(F.lit(1)).over(Window.partitionBy("search_id")).alias("n"))
    exact = {
        r["search_id"]: r
        for r in ranked.groupBy("search_id").agg(
            F.first("n").alias("n"),
            F.min(F.when(F.col("rn") >= F.ceil(F.col("n") * 0.5), F.col("age"))).alias("p50"),
            F.min(F.when(F.col("rn") >= F.ceil(F.col("n") * 0.9), F.col("age"))).alias("p90"),
        ).collect()
    }
    est = {r["search_id"]: r for r in S.issue_age_quantiles(spark, folder).collect()}
    assert set(est) == set(exact)
    for sid, e in exact.items():
        assert est[sid]["n"] == e["n"]
        assert abs(est[sid]["p50_hours"] - e["p50"]) <= 0.02 * abs(e["p50"])
        assert abs(est[sid]["p90_hours"] - e["p90"]) <= 0.02 * abs(e["p90"])


def test_sla_breaches_keep_the_older_queue_over_a_failed_run(spark, tmp_path):
    from datetime import timedelta

    def at(row, minutes):
        return (*row[:4], T + timedelta(minutes=minutes), *row[5:])

    rows = [
        at(page(1, 10, 0, [issue("CORE-1")], 2), 0),
        at(page(2, 10, 1, [issue("CORE-2")], 2), 1),
        # Made up for the test: the run an hour later fails on a gateway error page.
        at(page(3, 20, 0, [], 1, status=502, body="<html>502 Bad Gateway</html>"), 60),
        at(page(4, 30, 0, [issue("CORE-1")], 1), 300),
        at(page(4, 30, 0, [issue("CORE-1")], 1), 300),  # landed twice
    ]
    pages_df(spark, rows).write.parquet(f"{tmp_path}/search_pages.parquet")
    as_of = int((T + timedelta(minutes=360)).timestamp() * 1_000_000)
    got = S.queue_sla_breaches(spark, str(tmp_path), as_of_micros=as_of).collect()
    # Run 10 published at +1 min and stayed in effect until run 30 published at +300 min;
    # run 30 is an hour old at the cut-off, within the target.
    assert [(r["search_id"], r["superseded_at"]) for r in got] == [(10, T + timedelta(minutes=300))]
    assert got[0]["age_hours"] == pytest.approx(299 / 60)
    assert got[0]["overdue_hours"] == pytest.approx(299 / 60 - 2)
    tight = S.queue_sla_breaches(spark, str(tmp_path), target_hours=0.5, as_of_micros=as_of).collect()
    assert sorted((r["search_id"], r["superseded_at"]) for r in tight)[1] == (30, None)


def test_issue_cycle_time_matches_a_row_by_row_count(spark, data_dir):
    from tracklake.plans import audit as AU

    folder = f"{data_dir}/odd"
    started = {r.search_id: (r.run_at, r.search_id) for r in S.run_starts(spark, folder).collect()}
    first: dict = {}
    for r in S.occurrences(spark, folder).where("key IS NOT NULL").orderBy("source_pos").collect():
        first.setdefault(r.key, {}).setdefault(started[r.search_id], (r.project_key, r.status))
    groups: dict = {}
    for r in AU.groups(spark, folder).distinct().collect():
        groups.setdefault(r.project_key, []).append(r.setting_type)
    want: dict = {}
    for key, sightings in first.items():
        times = sorted(sightings)
        for a, b in zip(times, times[1:]):
            project, status = sightings[a]
            for group in groups.get(project, [None]):
                at = (group, project, key, status)
                want[at] = want.get(at, 0) + (b[0] - a[0]).total_seconds() / 3600
    got = {(r.setting_type, r.project_key, r.issue_key, r.status_name): r.hours for r in S.issue_cycle_time(spark, folder).collect()}
    assert got == pytest.approx(want) and got


@pytest.fixture
def large(spark):
    """Plan joins as for tables too large to be broadcast unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_page_tables_join_their_issues_without_sorting_them(spark, large):
    assert "SortMergeJoin [page_id" not in plan_of(P.occurrences(P.decode_pages(pages_df(spark, small_pages()))))


def test_large_queues_are_not_sorted_to_leave_out_failed_searches(spark, tmp_path, large):
    pages_df(spark, small_pages()).write.parquet(f"{tmp_path}/search_pages.parquet")
    assert "SortMergeJoin [search_id" not in plan_of(S.queue(spark, str(tmp_path)))


@pytest.mark.parametrize("report", [S.overdue_open_issues, S.issue_age_quantiles])
def test_large_queues_are_not_sorted_to_find_the_start_of_their_run(spark, tmp_path, large, report):
    pages_df(spark, small_pages()).write.parquet(f"{tmp_path}/search_pages.parquet")
    assert "SortMergeJoin [search_id" not in plan_of(report(spark, str(tmp_path)))
