"""Jobs over warehouse definition dumps: change history, replay, versions and checks.

Every function takes a session and the folder of landed tables
(``ddl_snapshots`` and ``backup_runs``).  The change history is computed
once per application and set of unchanged source files, landed as a table
in the shared folder and read back, so the reports built on it (replay,
versions, summaries) never recompute it.

:func:`extend_history` is the maintained form of the history: each
invocation adds the changes of runs it has not recorded and recomputes runs
that gained late rows, keeping its progress next to the table so it can
stop anywhere and resume.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tracklake.config import prepare_session, shared_dir
from tracklake.operators import definitions as D
from tracklake.sinks.staging import exists, stage, stage_once
from tracklake.sinks.tables import TableSet, default_root
from tracklake.sources.landed import read_landed, table_path

HISTORY_SCHEMA = StructType(
    [
        StructField("run_seq", IntegerType(), True),
        StructField("object_id", StringType(), True),
        StructField("change", StringType(), True),
        StructField("old_definition", StringType(), True),
        StructField("new_definition", StringType(), True),
    ]
)

# One row per run recomputed by one invocation of :func:`extend_history`.
MANIFEST_SCHEMA = StructType(
    [
        StructField("batch_seq", IntegerType(), False),
        StructField("batch_id", StringType(), False),
        StructField("run_seq", IntegerType(), False),
        StructField("n_rows", LongType(), True),
    ]
)


def _sources(folder: str) -> list[str]:
    return [table_path(folder, "ddl_snapshots"), table_path(folder, "backup_runs")]


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return read_landed(spark, folder, "ddl_snapshots"), read_landed(spark, folder, "backup_runs")


def _final_run(runs: DataFrame) -> int | None:
    """The last dump run: one aggregate value brought to the driver."""
    row = runs.agg(F.max("run_seq").alias("r")).first()
    return None if row["r"] is None else int(row["r"])


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The landed change history of ``folder``'s dumps (see :func:`tracklake.operators.definitions.changes`)."""
    snapshots, runs = _inputs(spark, folder)
    return stage_once(spark, "definition_history", _sources(folder), lambda: D.changes(snapshots, runs))


def definition_history(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Objects added, changed or dropped between consecutive dump runs: the history table, brought up to date.

    The table lies in ``state_dir``, by default a folder named for the source
    in the shared one, where later calls find it and add what is new.
    """
    snapshots, runs = _inputs(spark, folder)
    state_dir = state_dir or default_root(spark, "definition_history", folder)
    extend_history(spark, snapshots, runs, state_dir)
    return read_history_table(spark, state_dir)


def definition_as_of(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Object definitions as of ``run_seq`` (default the last run), replayed from the history."""
    _, runs = _inputs(spark, folder)
    if run_seq is None:
        run_seq = _final_run(runs)
    if run_seq is None:
        return spark.createDataFrame([], "object_id string, definition string")
    return D.as_of(history(spark, folder), int(run_seq))


def definition_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Validity ranges of dump runs for every object definition."""
    _, runs = _inputs(spark, folder)
    final_run = _final_run(runs)
    if final_run is None:
        return spark.createDataFrame([], "object_id string, valid_from int, valid_to int, definition string, is_current boolean")
    return D.versions(history(spark, folder), runs, final_run)


def schema_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Added, changed and dropped objects per dump run and warehouse schema."""
    return D.change_summary(history(spark, folder))


def object_churn_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` objects whose definitions changed most often."""
    return D.churn_top(history(spark, folder), k)


def snapshot_run_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump run: emptiness, repeated rows, null definitions and late landings."""
    snapshots, runs = _inputs(spark, folder)
    return D.run_check(snapshots, runs)


def table_column_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, dropped or retyped in each warehouse table between its dumps."""
    snapshots, _ = _inputs(spark, folder)
    return D.column_changes(snapshots)


def schema_restore(spark: SparkSession, folder: str, run_seq: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write a script per warehouse schema that creates its objects again, and return what the scripts hold.

    The objects are those of dump ``run_seq``, by default the last successful
    one that isn't empty.  Each schema's script is the one file in its
    ``schema_name=...`` folder below a new folder in ``out_dir``.
    """
    snapshots, runs = _inputs(spark, folder)
    if run_seq is None:
        good = runs.where("state = 'success'").join(snapshots.select("run_seq"), "run_seq", "left_semi")
        run_seq = _final_run(good) or 0
    rows = stage(D.restore(snapshots, run_seq), "schema-restore")
    text = F.col("definition")
    statement = F.when(F.endswith(F.rtrim(text, F.lit(" \r\n")), F.lit(";")), text).otherwise(F.concat(text, F.lit(";")))
    scripts = rows.where(text.isNotNull()).repartition("schema_name").sortWithinPartitions("schema_name", "script_pos")
    target = f"{(out_dir or shared_dir(spark) + '/restore').rstrip('/')}/run-{run_seq}-{uuid.uuid4().hex}"
    scripts.select("schema_name", statement.alias("value")).write.partitionBy("schema_name").text(target)
    return rows


# ------------------------------------------------------------ object catalog


def merge_new_dumps(tables: TableSet, snapshots: DataFrame, runs: DataFrame) -> int:
    """Merge the dumps not merged yet into the object catalog; return how many there were.

    The commit notes how many rows each merged run had.  Late rows of a
    merged run change its number; they are merged with the new runs, because
    merging a run again adds what is missing and changes nothing else.
    """
    merged = {int(run): rows for run, rows in tables.notes().get("merged", {}).items()}
    landed = {r.run_seq: 0 for r in runs.select("run_seq").collect()}
    landed |= {r.run_seq: r["count"] for r in snapshots.groupBy("run_seq").count().collect()}
    new = sorted(run for run, rows in landed.items() if merged.get(run) != rows)
    last = _final_run(runs)
    if not new or last is None:
        return 0
    if len(new) < len(landed):
        snapshots = snapshots.where(F.col("run_seq").isin(new))
    catalog = D.upsert_objects(tables.read("object_catalog"), snapshots, last)
    tables.commit(replace={"object_catalog": catalog}, notes={"merged": landed})
    return len(new)


def object_catalog_upsert(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """One row per warehouse object ever seen: the table ``object_catalog`` in the folder ``tables``, brought up to date.

    A call reads the dumps that landed since the last one and merges them by
    object id.
    """
    snapshots, runs = _inputs(spark, folder)
    kept = TableSet(spark, tables or default_root(spark, "object_catalog", folder))
    merge_new_dumps(kept, snapshots, runs)
    found = kept.read("object_catalog")
    return found if found is not None else D.upsert_objects(None, snapshots.limit(0), 0)


# ------------------------------------------------------- incremental history


def read_history_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current history kept in ``state_dir``: for each run, the rows of the last batch that computed it.

    Batches whose manifest was never written (an invocation stopped midway)
    are ignored.
    """
    manifest_path = f"{state_dir}/manifest"
    data_path = f"{state_dir}/history"
    if not exists(spark, manifest_path) or not exists(spark, data_path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    live = manifest.groupBy("run_seq").agg(F.max_by("batch_id", "batch_seq").alias("batch_id"))
    stored = StructType([f for f in HISTORY_SCHEMA.fields if f.name != "run_seq"] + [
        StructField("batch_id", StringType(), True),
        StructField("run_seq", IntegerType(), True),
    ])
    data = spark.read.schema(stored).option("basePath", data_path).parquet(data_path)
    return data.join(live, ["batch_id", "run_seq"]).select(*HISTORY_SCHEMA.fieldNames())


def _progress(spark: SparkSession, state_dir: str) -> tuple[int, dict[int, int]]:
    """The next batch number, and the snapshot rows that each recorded run had."""
    manifest_path = f"{state_dir}/manifest"
    if not exists(spark, manifest_path):
        return 1, {}
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    recorded = manifest.groupBy("run_seq").agg(F.max_by("n_rows", "batch_seq").alias("n_rows"), F.max("batch_seq").alias("seq")).collect()
    return max((r.seq for r in recorded), default=0) + 1, {r.run_seq: r.n_rows for r in recorded}


def extend_history(
    spark: SparkSession,
    snapshots: DataFrame,
    runs: DataFrame,
    state_dir: str,
    until: datetime | None = None,
) -> int:
    """Bring the history table in ``state_dir`` up to date; return the number of runs recomputed.

    ``until`` limits the invocation to what had landed by then (snapshot
    rows captured and runs started at or before it); without it everything
    landed counts.  Snapshots are only ever added, so a run whose number of
    rows differs from the recorded one is new or has gained late rows,
    whenever those say they were captured.  It is computed again together
    with the run that follows it, because its rows are the next run's
    previous snapshot.  The changes of exactly those runs are written as a
    new batch, then one manifest file naming the batch and its runs commits
    it.  A stop before the manifest leaves the old history in force; the
    next invocation redoes the work.  With nothing new, nothing is written.
    """
    if until is not None:
        snapshots = snapshots.where(F.col("captured_at") <= F.lit(until))
        runs = runs.where(F.col("started_at") <= F.lit(until))
    batch_seq, recorded = _progress(spark, state_dir)
    run_list = [int(r["run_seq"]) for r in runs.select("run_seq").distinct().orderBy("run_seq").collect()]
    # The counts read one column, and the driver gets one row per dump run.
    landed = {r["run_seq"]: r["count"] for r in snapshots.groupBy("run_seq").count().collect()}
    before = dict(zip(run_list[1:], run_list))
    changed = {r for r in run_list if recorded.get(r) != landed.get(r, 0)}
    redo = [r for r in run_list if r in changed or before.get(r) in changed]
    if not redo:
        return 0
    read = set(redo) | {before[r] for r in redo if r in before}
    if len(read) < len(run_list):
        snapshots = snapshots.where(F.col("run_seq").isin(sorted(read)))
    batch_id = "b" + uuid.uuid4().hex
    (
        D.changes(snapshots, runs, only_runs=redo)
        .withColumn("batch_id", F.lit(batch_id))
        # A run's changes in few files, however many tasks found them.
        .repartition("run_seq", F.pmod(F.hash("object_id"), F.lit(4)))
        .write.mode("append")
        .partitionBy("batch_id", "run_seq")
        .parquet(f"{state_dir}/history")
    )
    manifest = spark.createDataFrame([(batch_seq, batch_id, r, landed.get(r, 0)) for r in redo], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("append").parquet(f"{state_dir}/manifest")
    return len(redo)


def definition_history_incremental(spark: SparkSession, folder: str, invocations: int = 3) -> DataFrame:
    """The history built by ``invocations`` successive runs of :func:`extend_history`, then one rerun.

    The first invocations see only what had landed by evenly spaced run
    start times, the way a scheduled job sees dumps arrive; the last sees
    everything, including rows that landed late for runs already recorded.
    A final rerun finds nothing new.  The returned table equals
    :func:`definition_history`.
    """
    snapshots, runs = _inputs(spark, folder)
    state_dir = f"{shared_dir(spark)}/tables/definition_history-{uuid.uuid4().hex}"
    starts = [r["started_at"] for r in runs.select("started_at").orderBy("run_seq").collect()]
    cuts = [starts[(len(starts) * i) // invocations] for i in range(1, invocations)] if starts else []
    for cut in cuts:
        extend_history(spark, snapshots, runs, state_dir, until=cut)
    extend_history(spark, snapshots, runs, state_dir)
    extend_history(spark, snapshots, runs, state_dir)
    return read_history_table(spark, state_dir)


# ------------------------------------------------ the results stated in SQL
# Plain SQL over the landed tables (registered as views under their names)
# stating what each job returns; tests compare the jobs with it.

_HISTORY_CTE = """
runs AS (
    SELECT run_seq, LAG(run_seq) OVER (ORDER BY run_seq) AS prev_run FROM backup_runs
),
snap AS (
    SELECT DISTINCT run_seq, object_id, definition FROM ddl_snapshots
),
cur AS (
    SELECT r.run_seq, s.object_id, s.definition FROM runs r JOIN snap s ON s.run_seq = r.run_seq
),
prev AS (
    SELECT r.run_seq, s.object_id, s.definition FROM runs r JOIN snap s ON s.run_seq = r.prev_run
),
history AS (
    SELECT
        CAST(COALESCE(c.run_seq, p.run_seq) AS INTEGER) AS run_seq,
        COALESCE(c.object_id, p.object_id) AS object_id,
        CASE WHEN p.object_id IS NULL THEN 'added' WHEN c.object_id IS NULL THEN 'dropped' ELSE 'changed' END AS change,
        p.definition AS old_definition,
        c.definition AS new_definition
    FROM cur c FULL OUTER JOIN prev p ON c.run_seq = p.run_seq AND c.object_id = p.object_id
    WHERE p.object_id IS NULL OR c.object_id IS NULL OR c.definition IS DISTINCT FROM p.definition
)
"""

DEFINITION_HISTORY_SQL = "WITH " + _HISTORY_CTE + "SELECT * FROM history"

DEFINITION_AS_OF_LAST_RUN_SQL = """
SELECT DISTINCT object_id, definition FROM ddl_snapshots
WHERE run_seq = (SELECT MAX(run_seq) FROM backup_runs)
"""

DEFINITION_VERSIONS_SQL = """
WITH runs AS (SELECT run_seq, ROW_NUMBER() OVER (ORDER BY run_seq) AS rn FROM backup_runs),
snap AS (
    SELECT DISTINCT s.run_seq, r.rn, s.object_id, s.definition
    FROM ddl_snapshots s JOIN runs r ON r.run_seq = s.run_seq
),
marked AS (
    SELECT *, CASE WHEN LAG(rn) OVER w = rn - 1 AND LAG(definition) OVER w IS NOT DISTINCT FROM definition
                   THEN 0 ELSE 1 END AS brk
    FROM snap WINDOW w AS (PARTITION BY object_id ORDER BY rn)
),
grouped AS (SELECT *, SUM(brk) OVER (PARTITION BY object_id ORDER BY rn) AS g FROM marked)
SELECT object_id, CAST(MIN(run_seq) AS INTEGER) AS valid_from, CAST(MAX(run_seq) AS INTEGER) AS valid_to,
       MIN(definition) AS definition, MAX(run_seq) = (SELECT MAX(run_seq) FROM backup_runs) AS is_current
FROM grouped GROUP BY object_id, g
"""

OBJECT_CATALOG_SQL = """
WITH snap AS (SELECT DISTINCT run_seq, object_id, object_type, definition FROM ddl_snapshots),
span AS (SELECT object_id, MIN(run_seq) AS first_run, MAX(run_seq) AS last_run FROM snap GROUP BY object_id)
SELECT a.object_id, s.object_type, CAST(a.first_run AS INTEGER) AS first_run, CAST(a.last_run AS INTEGER) AS last_run,
       s.definition, a.last_run < (SELECT MAX(run_seq) FROM backup_runs) AS dropped
FROM span a JOIN snap s ON s.object_id = a.object_id AND s.run_seq = a.last_run
"""

SCHEMA_CHANGE_SUMMARY_SQL = "WITH " + _HISTORY_CTE + """
SELECT run_seq,
       CASE WHEN strpos(object_id, '.') > 0 THEN substr(object_id, 1, strpos(object_id, '.') - 1) ELSE object_id END
           AS schema_name,
       CAST(COUNT(*) FILTER (WHERE change = 'added') AS BIGINT) AS added,
       CAST(COUNT(*) FILTER (WHERE change = 'changed') AS BIGINT) AS changed,
       CAST(COUNT(*) FILTER (WHERE change = 'dropped') AS BIGINT) AS dropped
FROM history GROUP BY 1, 2
"""

OBJECT_CHURN_TOP_SQL = "WITH " + _HISTORY_CTE + """,
counts AS (SELECT object_id, CAST(COUNT(*) AS BIGINT) AS changes FROM history WHERE change = 'changed' GROUP BY object_id),
ranked AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY changes DESC, object_id) AS INTEGER) AS rank_pos, object_id, changes FROM counts)
SELECT * FROM ranked WHERE rank_pos <= 20
"""

SNAPSHOT_RUN_CHECK_SQL = """
WITH b AS (SELECT run_seq, state, LEAD(started_at) OVER (ORDER BY run_seq) AS next_start FROM backup_runs),
d AS (SELECT run_seq, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ddl_snapshots) t GROUP BY run_seq),
s AS (
    SELECT s.run_seq, COUNT(DISTINCT s.object_id) AS objects, COUNT(*) AS all_rows,
           COUNT(DISTINCT CASE WHEN s.definition IS NULL THEN s.object_id END) AS null_definitions,
           SUM(CASE WHEN s.captured_at >= b.next_start THEN 1 ELSE 0 END) AS late_rows
    FROM ddl_snapshots s JOIN b ON b.run_seq = s.run_seq GROUP BY s.run_seq
)
SELECT CAST(b.run_seq AS INTEGER) AS run_seq, b.state,
       CAST(COALESCE(s.objects, 0) AS BIGINT) AS objects,
       CAST(COALESCE(s.all_rows, 0) - COALESCE(d.distinct_rows, 0) AS BIGINT) AS repeated_rows,
       CAST(COALESCE(s.null_definitions, 0) AS BIGINT) AS null_definitions,
       CAST(COALESCE(s.late_rows, 0) AS BIGINT) AS late_rows,
       COALESCE(s.objects, 0) = 0 AS empty
FROM b LEFT JOIN s ON s.run_seq = b.run_seq LEFT JOIN d ON d.run_seq = b.run_seq
"""

TABLE_COLUMN_CHANGES_SQL = """
WITH tables AS (
    SELECT object_id, run_seq, string_split(definition, chr(10)) AS lines
    FROM (SELECT DISTINCT object_id, run_seq, definition FROM ddl_snapshots) WHERE starts_with(definition, 'CREATE TABLE ')
),
numbered AS (
    SELECT object_id, run_seq, lag(run_seq) OVER (PARTITION BY object_id ORDER BY run_seq) AS prev_run,
           lines[2:coalesce(nullif(list_position(list_transform(lines[2:], lambda x: starts_with(x, ')')), true), 0), len(lines))] AS body
    FROM tables
),
told AS (
    SELECT object_id, run_seq, i, regexp_replace(trim(body[i], ' '), ',$', '') AS line
    FROM numbered, generate_series(1, len(body)) AS g(i) WHERE trim(body[i], ' ') <> ''
),
cols AS (
    SELECT object_id, run_seq, split_part(line, ' ', 1) AS column_name,
           CASE WHEN contains(line, ' ') THEN substr(line, instr(line, ' ') + 1) ELSE '' END AS type
    FROM told QUALIFY row_number() OVER (PARTITION BY object_id, run_seq, split_part(line, ' ', 1) ORDER BY i) = 1
),
new AS (SELECT n.object_id, n.run_seq, column_name, type FROM numbered n JOIN cols USING (object_id, run_seq) WHERE prev_run IS NOT NULL),
old AS (SELECT n.object_id, n.run_seq, column_name, type FROM numbered n JOIN cols c ON c.object_id = n.object_id AND c.run_seq = n.prev_run)
SELECT run_seq, object_id, column_name,
       CASE WHEN old.type IS NULL THEN 'added' WHEN new.type IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       old.type AS old_type, new.type AS new_type
FROM new FULL JOIN old USING (object_id, run_seq, column_name) WHERE old.type IS DISTINCT FROM new.type
"""

SCHEMA_RESTORE_SQL = """
WITH snap AS (SELECT DISTINCT run_seq, object_id, object_type, definition FROM ddl_snapshots),
chosen AS (SELECT max(run_seq) AS run FROM backup_runs WHERE state = 'success' AND run_seq IN (SELECT run_seq FROM snap)),
found AS (
    SELECT s.object_id, s.object_type, e.definition, e.run_seq AS source_run
    FROM chosen JOIN snap s ON s.run_seq = run
    LEFT JOIN snap e ON e.object_id = s.object_id AND e.run_seq <= run AND e.definition IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.object_id ORDER BY e.run_seq DESC NULLS LAST) = 1
)
SELECT split_part(object_id, '.', 1) AS schema_name,
       row_number() OVER (PARTITION BY split_part(object_id, '.', 1)
                          ORDER BY coalesce(nullif(list_position(['table', 'function', 'view', 'index'], object_type), 0), 5), object_id) AS script_pos,
       object_id, object_type, definition, source_run
FROM found
"""
