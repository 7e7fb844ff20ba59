"""Definition dumps: the change history and everything built on it."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck, rows_of
from tracklake.config import shared_dir
from tracklake.operators import definitions as D
from tracklake.plans import definitions as P
from tracklake.schemas import BACKUP_RUNS, DDL_SNAPSHOTS

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("definition_history", P.definition_history, P.DEFINITION_HISTORY_SQL),
    ("definition_history_incremental", P.definition_history_incremental, P.DEFINITION_HISTORY_SQL),
    ("definition_as_of", P.definition_as_of, P.DEFINITION_AS_OF_LAST_RUN_SQL),
    ("definition_versions", P.definition_versions, P.DEFINITION_VERSIONS_SQL),
    ("object_catalog_upsert", P.object_catalog_upsert, P.OBJECT_CATALOG_SQL),
    ("schema_change_summary", P.schema_change_summary, P.SCHEMA_CHANGE_SUMMARY_SQL),
    ("object_churn_top", P.object_churn_top, P.OBJECT_CHURN_TOP_SQL),
    ("snapshot_run_check", P.snapshot_run_check, P.SNAPSHOT_RUN_CHECK_SQL),
    ("table_column_changes", P.table_column_changes, P.TABLE_COLUMN_CHANGES_SQL),
    ("schema_restore", P.schema_restore, P.SCHEMA_RESTORE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


T0 = datetime(2026, 3, 2)


def _tables(spark, snapshot_rows, n_runs):
    runs = spark.createDataFrame(
        [(r, T0 + timedelta(hours=r), T0 + timedelta(hours=r, minutes=5), "success") for r in range(1, n_runs + 1)],
        BACKUP_RUNS,
    )
    snaps = spark.createDataFrame(snapshot_rows, DDL_SNAPSHOTS)
    return snaps, runs


def _snap(run, obj, definition, late_hours=0, typ="table"):
    return (run, obj, typ, definition, T0 + timedelta(hours=run + late_hours, minutes=1))


def small_dumps():
    """Made-up dumps: five runs covering every kind of change; run 3 landed nothing."""
    return [
        _snap(1, "core.a", "create table a (x int)"),
        _snap(1, "core.a", "create table a (x int)"),  # landed twice
        _snap(1, "core.b", None),
        _snap(1, "mart.c", "create view c as select 1"),
        _snap(2, "core.a", "create table a (x int)\n"),  # only a trailing newline differs
        _snap(2, "core.b", None),
        _snap(2, "mart.c", "create view c as select 1"),
        _snap(4, "core.a", "create table a (x int)\n"),
        _snap(4, "core.b", "create index b on a (x)"),
        _snap(4, "nodot", "create function f()"),
        _snap(5, "core.a", "create table a (x int)\n", late_hours=3),  # landed after run 5's successor would start
        _snap(5, "nodot", "create function f()"),
    ]


def test_history_of_small_dumps(spark):
    snaps, runs = _tables(spark, small_dumps(), 5)
    got = rows_of(D.changes(snaps, runs).collect())
    expected = rows_of(
        [
            (1, "core.a", "added", None, "create table a (x int)"),
            (1, "core.b", "added", None, None),
            (1, "mart.c", "added", None, "create view c as select 1"),
            (2, "core.a", "changed", "create table a (x int)", "create table a (x int)\n"),
            (3, "core.a", "dropped", "create table a (x int)\n", None),
            (3, "core.b", "dropped", None, None),
            (3, "mart.c", "dropped", "create view c as select 1", None),
            (4, "core.a", "added", None, "create table a (x int)\n"),
            (4, "core.b", "added", None, "create index b on a (x)"),
            (4, "nodot", "added", None, "create function f()"),
            (5, "core.b", "dropped", "create index b on a (x)", None),
        ]
    )
    assert got == expected


def test_versions_and_replay_of_small_dumps(spark):
    snaps, runs = _tables(spark, small_dumps(), 5)
    hist = D.changes(snaps, runs)
    got = rows_of(D.versions(hist, runs, 5).collect())
    assert got == rows_of(
        [
            ("core.a", 1, 1, "create table a (x int)", False),
            ("core.a", 2, 2, "create table a (x int)\n", False),
            ("core.b", 1, 2, None, False),
            ("mart.c", 1, 2, "create view c as select 1", False),
            ("core.a", 4, 5, "create table a (x int)\n", True),
            ("core.b", 4, 4, "create index b on a (x)", False),
            ("nodot", 4, 5, "create function f()", True),
        ]
    )
    for run in range(1, 6):
        replayed = rows_of(D.as_of(hist, run).collect())
        direct = rows_of(snaps.where(f"run_seq = {run}").select("object_id", "definition").distinct().collect())
        assert replayed == direct


def test_run_check_of_small_dumps(spark):
    snaps, runs = _tables(spark, small_dumps(), 5)
    got = {r["run_seq"]: r.asDict() for r in D.run_check(snaps, runs).collect()}
    assert got[1]["objects"] == 3 and got[1]["repeated_rows"] == 1 and got[1]["null_definitions"] == 1
    assert got[3]["empty"] and got[3]["objects"] == 0
    assert got[4]["late_rows"] == 0
    # Run 5 is the last run: nothing after it can make its rows late.
    assert got[5]["late_rows"] == 0


def test_catalog_merged_one_run_at_a_time_equals_all_at_once(spark):
    snaps, runs = _tables(spark, small_dumps(), 5)
    all_at_once = rows_of(D.upsert_objects(None, snaps, 5).collect())
    catalog = None
    for run in range(1, 6):
        catalog = D.upsert_objects(catalog, snaps.where(f"run_seq = {run}"), run)
    one_by_one = rows_of(catalog.collect())
    assert one_by_one == all_at_once
    assert ("core.b", "table", 1, 4, "create index b on a (x)", True) in all_at_once


@pytest.mark.parametrize("cut_hours", [[], [2], [1, 3], [2, 4, 6], [0, 1, 2, 3, 4, 5, 6, 7, 8]])
def test_incremental_history_equals_full_history(spark, cut_hours):
    """Stops anywhere, late rows for recorded runs and reruns all end in the full history."""
    snaps, runs = _tables(spark, small_dumps(), 5)
    full = rows_of(D.changes(snaps, runs).collect())
    state = f"{shared_dir(spark)}/test-incremental-{uuid.uuid4().hex}"
    for h in cut_hours:
        P.extend_history(spark, snaps, runs, state, until=T0 + timedelta(hours=h, minutes=30))
    P.extend_history(spark, snaps, runs, state)
    assert rows_of(P.read_history_table(spark, state).collect()) == full
    assert P.extend_history(spark, snaps, runs, state) == 0
    assert rows_of(P.read_history_table(spark, state).collect()) == full


def test_incremental_history_ignores_an_unfinished_batch(spark):
    """A batch written without its manifest (a stop midway) is not part of the history."""
    snaps, runs = _tables(spark, small_dumps(), 5)
    state = f"{shared_dir(spark)}/test-incremental-{uuid.uuid4().hex}"
    P.extend_history(spark, snaps, runs, state, until=T0 + timedelta(hours=2, minutes=30))
    before = rows_of(P.read_history_table(spark, state).collect())
    # Made up for the test: the data half of a batch whose manifest never landed.
    (
        D.changes(snaps, runs, only_runs=[3, 4])
        .withColumn("batch_id", F.lit("b-orphan"))
        .write.mode("append")
        .partitionBy("batch_id", "run_seq")
        .parquet(f"{state}/history")
    )
    assert rows_of(P.read_history_table(spark, state).collect()) == before
    P.extend_history(spark, snaps, runs, state)
    assert rows_of(P.read_history_table(spark, state).collect()) == rows_of(D.changes(snaps, runs).collect())


@pytest.mark.parametrize("captured", [timedelta(hours=5), timedelta(0)])
def test_incremental_history_takes_rows_that_land_late_with_an_old_capture_time(spark, captured):
    snaps, runs = _tables(spark, small_dumps(), 5)
    state = f"{shared_dir(spark)}/test-incremental-{uuid.uuid4().hex}"
    P.extend_history(spark, snaps, runs, state)
    late = snaps.limit(1).select(
        F.lit(2).alias("run_seq"), F.lit("core.late").alias("object_id"), "object_type", "definition", F.lit(T0 + captured).alias("captured_at")
    )
    grown = snaps.unionByName(late)
    assert P.extend_history(spark, grown, runs, state) == 2
    assert rows_of(P.read_history_table(spark, state).collect()) == rows_of(D.changes(grown, runs).collect())
    assert P.extend_history(spark, grown, runs, state) == 0


def test_column_changes_of_hand_written_dumps(spark):
    def table(*lines):
        return "CREATE TABLE core.t (\n" + "\n".join(lines) + "\n);\nCREATE INDEX late ON core.t"

    rows = [
        _snap(1, "core.t", table("    id bigint NOT NULL,", "  name text , ", "id text,", "", "    old date")),
        _snap(2, "core.t", None),
        _snap(3, "core.t", "CREATE VIEW core.t AS SELECT 1"),
        _snap(5, "core.t", table("    name text,", "    id bigint,", "    flag")),
        _snap(5, "core.t", table("    name text,", "    id bigint,", "    flag")),
        _snap(6, "core.t", table("    flag,", "    id bigint,", "    name text")),
        _snap(7, "core.t", "CREATE TABLE core.t AS SELECT 1"),
        _snap(1, "core.once", table("    id bigint")),
    ]
    got = rows_of(D.column_changes(spark.createDataFrame(rows, DDL_SNAPSHOTS)).collect())
    assert got == rows_of([
        (5, "core.t", "id", "retyped", "bigint NOT NULL", "bigint"), (5, "core.t", "old", "dropped", "date", None),
        (5, "core.t", "flag", "added", None, ""), (5, "core.t", "name", "retyped", "text ", "text"),
        (7, "core.t", "flag", "dropped", "", None), (7, "core.t", "id", "dropped", "bigint", None), (7, "core.t", "name", "dropped", "text", None),
    ])


def test_restore_scripts_hold_definitions_in_order(spark, tmp_path):
    snaps, runs = _tables(spark, [
        _snap(1, "core.b", "create table b"), _snap(2, "core.b", None), _snap(2, "core.a", "create view a;\n", typ="view"),
        _snap(2, "core.c", None), _snap(2, "mart.x", "create index x", typ="index"), _snap(3, "core.new", "create table new"),
    ], 2)
    snaps.write.parquet(f"{tmp_path}/in/ddl_snapshots.parquet")
    runs.write.parquet(f"{tmp_path}/in/backup_runs.parquet")
    got = P.schema_restore(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out").select("schema_name", "script_pos", "object_id", "source_run")
    assert rows_of(got.collect()) == rows_of([("core", 1, "core.b", 1), ("core", 2, "core.c", None), ("core", 3, "core.a", 2), ("mart", 1, "mart.x", 2)])
    scripts = {p.parent.name: p.read_text() for p in tmp_path.glob("out/*/*/*.txt")}
    assert scripts == {"schema_name=core": "create table b;\ncreate view a;\n\n", "schema_name=mart": "create index x;\n"}
