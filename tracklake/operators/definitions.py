"""Warehouse definition dumps: change history, versions and the object catalog.

Each dump run is a full snapshot with one row per object.  The runs table
(one row per dump run) is the authority on which runs exist, so a run that
landed no rows still counts as an empty snapshot and registers its drops.

All comparisons of definitions are null-safe and exact: a trailing newline
is a change, and a null definition equals only another null.

Every operator here is a join or an aggregation keyed by ``object_id`` (or
``(run_seq, object_id)``), so the work spreads over all objects and runs;
only the runs table, one row per dump, is ever combined whole with
anything: it is small by construction (a dump an hour is under nine
thousand rows a year), and Spark broadcasts it while it stays so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.positions import number_rows

HISTORY_COLUMNS = ["run_seq", "object_id", "change", "old_definition", "new_definition"]


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (run_seq, object_id); copies of a row are identical, so any one is kept."""
    return snapshots.dropDuplicates(["run_seq", "object_id"])


def run_pairs(runs: DataFrame) -> DataFrame:
    """(run_seq, prev_run, next_run) of every dump run, neighbours by run_seq order.

    The window has no partition key, which is right only because the runs
    table holds one row per dump run.
    """
    w = Window.orderBy("run_seq")
    return runs.select(
        F.col("run_seq").cast("int").alias("run_seq"),
        F.lag("run_seq").over(w).cast("int").alias("prev_run"),
        F.lead("run_seq").over(w).cast("int").alias("next_run"),
    )


def _present(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct snapshot rows of runs the runs table knows, with both neighbour runs."""
    pairs = run_pairs(runs)
    # Hash-partitioning by object_id once serves both the de-duplication on
    # (run_seq, object_id) and the per-object window that follows.
    return distinct_snapshots(snapshots.repartition("object_id")).join(pairs, "run_seq").select(
        "run_seq", "prev_run", "next_run", "object_id", "object_type", "definition"
    )


def changes(snapshots: DataFrame, runs: DataFrame, only_runs: list[int] | None = None) -> DataFrame:
    """History rows (run_seq, object_id, change, old_definition, new_definition).

    One shuffle by ``object_id``: each object's rows are ordered by run and
    every row looks at the object's previous and next present run.  A row of
    run R is ``added`` when the object's previous present run is not R's
    previous run (always so in the first run), ``changed`` when it is and
    the definitions differ null-safely; it also yields ``dropped`` at R's
    next run when the object's next present run is not that run.  An object
    has one row per run, so no key is hot.

    With ``only_runs`` the changes of just those runs are produced, reading
    only their snapshots and those of the runs before them.
    """
    present = _present(snapshots, runs)
    if only_runs is not None:
        wanted = sorted(set(only_runs))
        present = present.where(F.col("run_seq").isin(wanted) | F.col("next_run").isin(wanted))
    w = Window.partitionBy("object_id").orderBy("run_seq")
    seen = present.select(
        "run_seq",
        "prev_run",
        "next_run",
        "object_id",
        "definition",
        F.lag("run_seq").over(w).alias("p_run"),
        F.lag("definition").over(w).alias("p_def"),
        F.lead("run_seq").over(w).alias("n_run"),
    )
    def event(run, change, old, new):
        return F.struct(run.cast("int").alias("run_seq"), change.alias("change"), old.alias("old_definition"), new.alias("new_definition"))

    follows = F.col("p_run").isNotNull() & (F.col("p_run") == F.col("prev_run"))
    arrival = F.when(~follows, event(F.col("run_seq"), F.lit("added"), F.lit(None).cast("string"), F.col("definition"))).when(
        ~F.col("p_def").eqNullSafe(F.col("definition")),
        event(F.col("run_seq"), F.lit("changed"), F.col("p_def"), F.col("definition")),
    )
    gone = F.when(
        F.col("next_run").isNotNull() & (F.col("n_run").isNull() | (F.col("n_run") != F.col("next_run"))),
        event(F.col("next_run"), F.lit("dropped"), F.col("definition"), F.lit(None).cast("string")),
    )
    out = seen.select("object_id", F.explode(F.filter(F.array(arrival, gone), lambda e: e.isNotNull())).alias("e")).select(
        "e.run_seq", "object_id", "e.change", "e.old_definition", "e.new_definition"
    )
    if only_runs is not None:
        out = out.where(F.col("run_seq").isin(wanted))
    return out


def as_of(history: DataFrame, run_seq: int | Column) -> DataFrame:
    """(object_id, definition) after replaying history rows of runs up to ``run_seq``.

    The last event of each object at or before the run decides: added or
    changed sets its definition, dropped removes it.
    """
    upto = history.where(F.col("run_seq") <= run_seq)
    last = upto.groupBy("object_id").agg(
        F.max_by(F.struct("change", "new_definition"), F.col("run_seq")).alias("last")
    )
    return last.where(F.col("last.change") != F.lit("dropped")).select(
        "object_id", F.col("last.new_definition").alias("definition")
    )


def versions(history: DataFrame, runs: DataFrame, final_run: int) -> DataFrame:
    """Stretches of consecutive runs where an object is present with one definition.

    A stretch starts exactly at an ``added`` or ``changed`` history row and
    ends at the run before the object's next history row (a new definition
    or a drop), else at ``final_run``, the last dump run.  Per object the
    events are ordered with a window keyed by object_id.
    """
    pairs = run_pairs(runs).select("run_seq", "prev_run")
    events = history.join(pairs, "run_seq").select("object_id", "run_seq", "prev_run", "change", "new_definition")
    w = Window.partitionBy("object_id").orderBy("run_seq")
    bounded = events.withColumn("end_run", F.lead("prev_run").over(w))
    valid_to = F.coalesce(F.col("end_run"), F.lit(final_run))
    return bounded.where(F.col("change") != F.lit("dropped")).select(
        "object_id",
        F.col("run_seq").cast("int").alias("valid_from"),
        valid_to.cast("int").alias("valid_to"),
        F.col("new_definition").alias("definition"),
        (valid_to == F.lit(final_run)).alias("is_current"),
    )


def object_rollup(snapshots: DataFrame) -> DataFrame:
    """Per object of a batch of snapshot rows: first and last run, type and definition of the last run."""
    return distinct_snapshots(snapshots).groupBy("object_id").agg(
        F.min("run_seq").cast("int").alias("first_run"),
        F.max("run_seq").cast("int").alias("last_run"),
        F.max_by(F.struct("object_type", "definition"), F.col("run_seq")).alias("last"),
    ).select("object_id", F.col("last.object_type").alias("object_type"), "first_run", "last_run", F.col("last.definition").alias("definition"))


def upsert_objects(catalog: DataFrame | None, batch: DataFrame, final_run: int) -> DataFrame:
    """Merge a batch of snapshot rows into the object catalog by object_id.

    The catalog holds (object_id, object_type, first_run, last_run,
    definition, dropped).  A batch object updates the type, definition and
    last run when its last run is later, and the first run when it is
    earlier; ``dropped`` is recomputed against ``final_run``, the last run
    known after the batch.  Merging runs one at a time or all at once gives
    the same catalog.
    """
    new = object_rollup(batch)
    if catalog is None:
        merged = new
    else:
        old = catalog.select(
            "object_id",
            F.col("object_type").alias("o_type"),
            F.col("first_run").alias("o_first"),
            F.col("last_run").alias("o_last"),
            F.col("definition").alias("o_def"),
        )
        j = old.join(new, "object_id", "full_outer")
        take_new = F.col("last_run").isNotNull() & (F.col("o_last").isNull() | (F.col("last_run") >= F.col("o_last")))
        merged = j.select(
            "object_id",
            F.when(take_new, F.col("object_type")).otherwise(F.col("o_type")).alias("object_type"),
            F.least("first_run", "o_first").cast("int").alias("first_run"),
            F.greatest("last_run", "o_last").cast("int").alias("last_run"),
            F.when(take_new, F.col("definition")).otherwise(F.col("o_def")).alias("definition"),
        )
    return merged.withColumn("dropped", F.col("last_run") < F.lit(final_run)).select(
        "object_id", "object_type", "first_run", "last_run", "definition", "dropped"
    )


def schema_name(object_id: Column) -> Column:
    """Text before the first '.', or the whole id without one."""
    return F.substring_index(object_id, ".", 1)


def change_summary(history: DataFrame) -> DataFrame:
    """Added, changed and dropped counts per run and schema, for pairs with a change."""
    return (
        history.groupBy("run_seq", schema_name(F.col("object_id")).alias("schema_name"))
        .agg(
            F.count_if(F.col("change") == "added").alias("added"),
            F.count_if(F.col("change") == "changed").alias("changed"),
            F.count_if(F.col("change") == "dropped").alias("dropped"),
        )
        .select(F.col("run_seq").cast("int").alias("run_seq"), "schema_name", "added", "changed", "dropped")
    )


def churn_top(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` objects changed most often, ties by object_id; rank_pos 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only k rows per partition move before ranking.
    """
    counts = history.where(F.col("change") == "changed").groupBy("object_id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), "object_id").limit(k)
    w = Window.orderBy(F.col("changes").desc(), "object_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank_pos"), "object_id", "changes")


def run_check(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Per dump run: distinct objects, repeated rows, null definitions and rows landed late.

    A row is late when it landed at or after the next run started.  Rows
    are first grouped on all their columns (a distinct row with its copy
    count, nulls grouping together), then per run; the runs table only
    meets per-run figures and the late bound, one row per run.
    """
    w = Window.orderBy("run_seq")
    bounds = runs.select(
        F.col("run_seq").cast("int").alias("run_seq"),
        "state",
        F.lead("started_at").over(w).alias("next_start"),
    )
    copies = snapshots.groupBy("run_seq", "object_id", "object_type", "definition", "captured_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    late = bounds.select("run_seq", "next_start")
    per_run = (
        copies.join(late, "run_seq", "left")
        .groupBy("run_seq")
        .agg(
            F.count_distinct("object_id").alias("objects"),
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(F.when(F.col("definition").isNull(), F.col("object_id"))).alias("null_definitions"),
            F.sum(F.when(F.col("captured_at") >= F.col("next_start"), F.col("n")).otherwise(0)).alias("late_rows"),
        )
    )
    out = bounds.join(per_run, "run_seq", "left")
    objects = F.coalesce(F.col("objects"), F.lit(0)).cast("bigint")
    return out.select(
        "run_seq",
        "state",
        objects.alias("objects"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("null_definitions"), F.lit(0)).cast("bigint").alias("null_definitions"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        (objects == 0).alias("empty"),
    )


_TABLE_START = "CREATE TABLE "


def table_columns(definition: Column) -> Column:
    """Map from column name to type of a ``CREATE TABLE`` text with one column per line.

    Columns stand after the first line and before the next one that starts
    with a closing bracket.  The first of several lines for one name counts.
    """
    lines = F.split(definition, "\n")
    following = F.slice(lines, F.lit(2), F.size(lines))
    end = F.array_position(F.transform(following, lambda line: F.startswith(line, F.lit(")"))), True).cast("int")
    body = F.slice(following, F.lit(1), F.when(end > 0, end - 1).otherwise(F.size(following)))
    told = F.transform(F.filter(F.transform(body, lambda line: F.trim(line)), lambda line: line != ""), lambda line: F.regexp_replace(line, ",$", ""))
    names = F.transform(told, lambda line: F.substring_index(line, " ", 1))
    types = F.transform(told, lambda line: F.regexp_extract(line, "(?s)^[^ ]* (.*)$", 1))
    firsts = F.filter(F.arrays_zip(names.alias("name"), types.alias("type")), lambda c, i: F.array_position(names, c["name"]) == i + 1)
    return F.map_from_entries(firsts)


def column_changes(snapshots: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between an object's consecutive table definitions.

    Dumps without the object, without its text or with another kind of
    definition are passed over.  Only texts that differ are parsed.
    """
    tables = snapshots.where(F.startswith("definition", F.lit(_TABLE_START))).dropDuplicates(["object_id", "run_seq"])
    before = F.lag("definition").over(Window.partitionBy("object_id").orderBy("run_seq"))
    changed = tables.select("run_seq", "object_id", "definition", before.alias("before")).where("definition != before")
    parsed = changed.select("run_seq", "object_id", table_columns(F.col("before")).alias("old"), table_columns(F.col("definition")).alias("new"))
    names = F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))
    old, new = F.col("old")[F.col("column_name")], F.col("new")[F.col("column_name")]
    change = F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("retyped")
    return parsed.select("*", names.alias("column_name")).where(~old.eqNullSafe(new)).select(
        "run_seq", "object_id", "column_name", change.alias("change"), old.alias("old_type"), new.alias("new_type")
    )


# The order in which a restore script creates its objects.
RESTORE_ORDER = ("table", "function", "view", "index")


def restore(snapshots: DataFrame, run_seq: int) -> DataFrame:
    """The objects of a dump in the order to create them again, per schema.

    An object without a text in the dump takes its last one from an earlier
    dump, as ``source_run`` tells.
    """
    current = distinct_snapshots(snapshots.where(F.col("run_seq") == run_seq))
    lost = current.where("definition IS NULL").select("object_id")
    earlier = (
        snapshots.where((F.col("run_seq") < run_seq) & F.col("definition").isNotNull()).join(lost, "object_id", "left_semi")
        .groupBy("object_id").agg(F.max_by(F.struct("definition", "run_seq"), "run_seq").alias("_old"))
    )
    kind = F.array_position(F.array(*map(F.lit, RESTORE_ORDER)), F.col("object_type"))
    rows = current.join(earlier, "object_id", "left").select(
        schema_name(F.col("object_id")).alias("schema_name"), "object_id", "object_type",
        F.coalesce("definition", "_old.definition").alias("definition"),
        F.when(F.col("definition").isNotNull(), F.lit(run_seq)).otherwise(F.col("_old.run_seq")).alias("source_run"),
        F.when(kind > 0, kind).otherwise(len(RESTORE_ORDER) + 1).alias("_kind"),
    )
    # Ids that begin alike are ordered by one task, not a whole schema.
    placed = number_rows(
        rows, by=["schema_name"], order=[("_kind", True), ("object_id", True)],
        buckets=[(F.col("_kind"), True), (F.substring("object_id", 1, 12), True)], out="script_pos",
    )
    return placed.select("schema_name", "script_pos", "object_id", "object_type", "definition", "source_run")
