"""The status audit and its building blocks, compared with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck, rows_of
from tracklake.operators import audit as A
from tracklake.plans import audit as P
from tracklake.sources import warehouse

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("project_status_scan", P.project_status_scan, P.PROJECT_STATUS_SCAN_SQL),
    ("issue_type_filter", P.issue_type_filter, P.ISSUE_TYPE_FILTER_SQL),
    ("status_tag", P.status_tag, P.STATUS_TAG_SQL),
    ("coverage_gaps", P.coverage_gaps, P.COVERAGE_GAPS_SQL),
    ("status_audit", P.status_audit, P.STATUS_AUDIT_SQL),
    ("mismatch_count", P.mismatch_count, P.MISMATCH_COUNT_SQL),
    ("project_group_map", P.project_group_map, P.PROJECT_GROUP_MAP_SQL),
    ("settings_duplicate_keys", P.settings_duplicate_keys, P.SETTINGS_DUPLICATE_KEYS_SQL),
    ("catalog_check", P.catalog_check, P.CATALOG_CHECK_SQL),
    ("status_exclusion", P.status_exclusion, P.STATUS_EXCLUSION_SQL),
    ("settings_left_join", P.settings_left_join, P.SETTINGS_LEFT_JOIN_SQL),
    ("jdbc_table_scan", P.jdbc_table_scan, P.JDBC_TABLE_SCAN_SQL),
    ("audit_by_group", P.audit_by_group, P.AUDIT_BY_GROUP_SQL),
    ("audit_failures", P.audit_failures, P.AUDIT_FAILURES_SQL),
    ("catalog_status_history", P.catalog_status_history, P.CATALOG_STATUS_HISTORY_SQL),
    ("status_settings_fixes", P.status_settings_fixes, P.STATUS_SETTINGS_FIXES_SQL),
    ("stale_settings", P.stale_settings, P.STALE_SETTINGS_SQL),
    ("missing_order_filter", P.missing_order_filter, P.COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_report_export_writes_one_headed_file_set_per_date_with_mismatches(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    summary = {r["run_date"]: r for r in P.report_export(spark, folder, out_dir=str(tmp_path)).collect()}
    counts = {r["run_date"]: r["mismatches"] for r in P.mismatch_count(spark, folder).collect()}
    assert set(summary) == {d for d, n in counts.items() if n > 0}
    for run_date, row in summary.items():
        assert row["row_count"] == counts[run_date]
        assert row["body"] == P.DEFAULT_BODY.format(n=counts[run_date])
        exported = spark.read.option("header", True).csv(row["path"])
        assert exported.columns == ["status_name", "setting_type"]
        assert exported.count() == counts[run_date]
    # Names that differ only in their spaces are exported as they are.
    audit = {r.status_name for r in P.status_audit(spark, folder).collect()}
    written = {r.status_name for row in summary.values() for r in spark.read.csv(row["path"], header=True).collect()}
    assert written == audit


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_catalog_quarantine_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(P.catalog_quarantine(spark, folder), duck(folder), P.CATALOG_QUARANTINE_SQL)


def test_settings_read_from_a_database_gets_its_options(spark, monkeypatch):
    # Made up for the test: the address and the credentials of a database that doesn't exist.
    asked = {}
    monkeypatch.setattr(warehouse, "read_jdbc_table", lambda spark, url, table, **more: asked.update(more, url=url, table=table))
    options = {"user": "reader", "password": "made-up", "ssl": "true"}
    P.settings(spark, "unused", warehouse.Warehouse("jdbc:test://host/db", options, "id", 4))
    assert asked == {
        "url": "jdbc:test://host/db", "table": "status_settings", "partition_column": "id", "num_partitions": 4, "options": options,
    }


def test_sheet_fixes_tell_the_three_faults(spark):
    from datetime import date

    day = date(2026, 3, 2)
    uncovered = [(day, "g", n) for n in ("Done", "In  Work ", "New", None, "Done", "ГОТОВО")] + [(day, "h", None), (day, "h", "Done")]
    sheet = [("g", "Done", None), ("g", "done", 1), ("g", "in work", 2), ("g", " In work", 3), ("g", None, None), ("g", "готово", None), ("g", "готово", None), ("x", "New", 1), (None, "Done", 1)]
    got = A.sheet_fixes(
        spark.createDataFrame(uncovered, "run_date date, setting_type string, status_name string"),
        spark.createDataFrame(sheet, "setting_type string, status_name string, status_order long"),
    )
    assert rows_of(got.collect()) == rows_of([
        (day, "g", "Done", "no_order", None), (day, "g", "In  Work ", "misspelt", " In work"), (day, "g", "New", "missing", None),
        (day, "g", None, "no_order", None), (day, "g", "ГОТОВО", "misspelt", "готово"), (day, "h", None, "missing", None), (day, "h", "Done", "missing", None),
    ])


@pytest.mark.parametrize("orders,rows", [([], 1), ([1], 0), ([None], 1), ([1, None, None], 2)])
def test_an_observed_status_is_reported_once_per_empty_order(spark, orders, rows):
    observed = spark.createDataFrame([("2026-03-02", "New", "g")], "run_date string, status_name string, setting_type string")
    sheet = spark.createDataFrame([("New", "g", o) for o in orders], "status_name string, setting_type string, status_order long")
    assert A.coverage_gaps(observed, sheet).count() == rows
