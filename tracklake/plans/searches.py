"""Jobs over landed search pages: checks, the queue's building blocks and queue reports.

Every function takes a session and the folder holding the landed tables
and returns a DataFrame.  They start from two tables that are landed once per
application: the decoded pages (:func:`decoded`) and the flat issue table
(:func:`occurrences`), one row per issue with its position in the search.  A
report never re-parses JSON, reads only the issue columns it needs, and a lost
executor re-reads parquet.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.config import prepare_session
from tracklake.functions import times as T
from tracklake.operators import issues as I
from tracklake.operators import pages as P
from tracklake.operators.positions import DEFAULT_BUCKET_WIDTH, number_rows
from tracklake.plans import work_queue as W
from tracklake.schemas import WORK_QUEUE
from tracklake.sinks import replace as R
from tracklake.sinks.staging import stage_once
from tracklake.sinks.tables import TableSet, default_root
from tracklake.sources.landed import read_landed, table_path
from tracklake.sources.warehouse import Warehouse


# New searches up to this number are named in the scan's filter.
FEW_RUNS = 500


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded page table of ``folder``'s search pages (see :func:`tracklake.operators.pages.decode_pages`)."""
    prepare_session(spark)
    return stage_once(
        spark,
        "search_pages_decoded",
        [table_path(folder, "search_pages")],
        lambda: P.decode_pages(read_landed(spark, folder, "search_pages")),
    )


def occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """The flat issue table: every issue of every page that is a JSON object with an issues array.

    ``search_failed`` marks the issues of searches that a bad page fails.
    """
    prepare_session(spark)
    return stage_once(spark, "issues", [table_path(folder, "search_pages")], lambda: P.occurrences(decoded(spark, folder)))


def usable(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of searches that no bad page fails."""
    return occurrences(spark, folder).where(~F.col("search_failed"))


def run_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Per search: its jql, project, minimum fetched_at (``run_at``) and that instant's UTC date."""
    return (
        decoded(spark, folder)
        .groupBy("search_id")
        .agg(F.min("jql").alias("jql"), F.min("project_key").alias("project_key"), F.min("fetched_at").alias("run_at"))
        .withColumn("run_date", T.utc_date(F.col("run_at")))
    )


# ---------------------------------------------------------------- page checks


def search_page_check(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Validation of every distinct page; a search with one bad page is failed on all its pages.

    Unusable pages go with their raw body to the table ``page_quarantine``
    in the folder ``tables``.
    """
    published = TableSet(spark, tables or default_root(spark, "search_pages", folder))
    published.commit(replace={"page_quarantine": page_quarantine(spark, folder)})
    return P.check_pages(decoded(spark, folder)).select(
        "page_id", "search_id", "start_at", "ok", "reason", "search_failed"
    )


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable pages with their raw body, the rows a quarantine table keeps."""
    return P.check_pages(decoded(spark, folder)).where(~F.col("ok")).select(
        "page_id", "search_id", "start_at", "http_status", "reason", F.col("bad_body").alias("body")
    )


def json_decode(spark: SparkSession, folder: str, mode: str = "lenient") -> DataFrame:
    """Top-level paging fields of every distinct page with HTTP status 200.

    ``mode="strict"`` fails the job on a body that is not valid JSON, as a
    plain JSON decoder would; ``"lenient"`` leaves such pages out.
    """
    pages = decoded(spark, folder).where(F.col("http_status") == 200)
    if mode == "strict":
        pages = pages.withColumn(
            "parsed",
            F.when(F.col("parsed"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("page body is not JSON: page_id "), F.col("page_id").cast("string")))
            ),
        )
    elif mode != "lenient":
        raise ValueError(f"mode must be 'strict' or 'lenient', not {mode!r}")
    return pages.where(F.col("parsed")).select("page_id", "start_at_body", "max_results", "total", "n_issues")


def paged_search_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Planned page offsets of each search with the landed page for each."""
    return P.plan_offsets(decoded(spark, folder)).select("search_id", "start_at", "page_id", "landed")


def search_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per search: planned and landed pages, reported and landed issues, completeness."""
    d = decoded(spark, folder)
    plan = P.plan_offsets(d)
    checks = P.check_pages(d).select("page_id", "ok")
    per_plan = (
        plan.join(checks, "page_id", "left")
        .groupBy("search_id")
        .agg(
            F.count(F.lit(1)).alias("planned_pages"),
            F.count("page_id").alias("landed_pages"),
            F.min("first_total").alias("reported_total"),
            F.min(F.when(F.col("landed"), F.col("ok"))).alias("landed_ok"),
        )
    )
    per_search = d.groupBy("search_id").agg(
        F.min("project_key").alias("project_key"),
        F.coalesce(F.sum("n_issues"), F.lit(0)).cast("bigint").alias("issues_landed"),
    )
    return per_search.join(per_plan, "search_id").select(
        "search_id",
        "project_key",
        "planned_pages",
        "landed_pages",
        "reported_total",
        "issues_landed",
        ((F.col("landed_pages") == F.col("planned_pages")) & F.coalesce(F.col("landed_ok"), F.lit(True))).alias(
            "complete"
        ),
    )


# --------------------------------------------------------- occurrences & fields


def nested_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per issue element of every decodable page, numbered in source order."""
    return occurrences(spark, folder).select(
        "search_id", "source_pos", "page_id", "start_at", F.col("key").alias("issue_key")
    )


def source_rank_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each occurrence's rank offset: its page's start_at plus its array position."""
    return occurrences(spark, folder).select(
        "search_id",
        "source_pos",
        (F.col("start_at") + F.col("array_pos")).alias("rank_offset"),
        F.col("key").alias("issue_key"),
    )


def nested_field(spark: SparkSession, folder: str) -> DataFrame:
    """Project key, status name and category, and direction value of each occurrence."""
    return occurrences(spark, folder).select(
        "search_id",
        "source_pos",
        F.col("project").alias("project_key"),
        F.col("status").alias("status_name"),
        "status_category",
        "direction",
    )


def issue_scope_filter(spark: SparkSession, folder: str, project: str = "CORE", label: str = "OKR") -> DataFrame:
    """Occurrences of ``project`` that carry ``label``."""
    return I.scope_filter(occurrences(spark, folder), project, label).select(
        "search_id", "source_pos", F.col("key").alias("issue_key")
    )


def incomplete_issue_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of usable searches whose required objects are all present."""
    return I.complete(usable(spark, folder)).select("search_id", "source_pos", F.col("key").alias("issue_key"))


def queue_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of usable searches that the queue skips, with the first fault."""
    return I.rejects(usable(spark, folder))


def issue_flatten(spark: SparkSession, folder: str, base_url: str = I.DEFAULT_BASE_URL) -> DataFrame:
    """The eleven flat queue columns of every complete occurrence, dates as text."""
    return W.flat_issues(usable(spark, folder), base_url).drop("priority_name_null")


def active_sprint_flag(spark: SparkSession, folder: str) -> DataFrame:
    """in_progress of every complete occurrence."""
    return I.complete(usable(spark, folder)).select("search_id", "source_pos", "in_progress")


def issue_link(spark: SparkSession, folder: str, base_url: str = I.DEFAULT_BASE_URL) -> DataFrame:
    """Browse link of every occurrence whose key is a string."""
    return (
        occurrences(spark, folder)
        .where(F.col("key").isNotNull())
        .select("search_id", "source_pos", F.col("key").alias("issue_key"), I.issue_link(F.col("key"), base_url).alias("issue_link"))
    )


def priority_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased priority name of every occurrence with a priority object."""
    return (
        occurrences(spark, folder)
        .where(F.col("priority_obj"))
        .select("search_id", "source_pos", F.lower("priority_name").alias("priority"))
    )


def _parsed_time(spark, folder, column, parse, mode):
    rows = occurrences(spark, folder).where(F.col("has_fields"))
    value = parse(F.col(column))
    bad = T.is_bad_time_text(F.col(column), value)
    if mode == "strict":
        value = F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {column}: "), F.col(column)))).otherwise(value)
    elif mode != "lenient":
        raise ValueError(f"mode must be 'strict' or 'lenient', not {mode!r}")
    return rows.select("search_id", "source_pos", value.alias(column), bad.alias("bad"))


def created_timestamp(spark: SparkSession, folder: str, mode: str = "lenient") -> DataFrame:
    """Creation instant (UTC) of every occurrence with a fields object."""
    return _parsed_time(spark, folder, "created", T.parse_offset_instant, mode)


def due_timestamp(spark: SparkSession, folder: str, mode: str = "lenient") -> DataFrame:
    """Due date at local midnight of every occurrence with a fields object."""
    return _parsed_time(spark, folder, "duedate", T.parse_date_midnight, mode)


def sprint_membership(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-null sprint element of every occurrence."""
    return I.sprint_rows(occurrences(spark, folder))


# -------------------------------------------------------- filters and ordering


def _open(spark, folder):
    return I.open_filter(W.flat_issues(usable(spark, folder)))


def open_issue_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows that are neither done nor of the general direction; nulls kept."""
    return _open(spark, folder).select("search_id", "source_pos", "issue_key", "status", "direction")


def _part():
    return F.when(F.col("in_progress") == 1, F.lit("active")).otherwise(F.lit("waiting"))


def active_split(spark: SparkSession, folder: str) -> DataFrame:
    """Open rows tagged with their part: active sprint work or waiting."""
    return _open(spark, folder).select("search_id", "source_pos", "issue_key", _part().alias("part"))


def _active_first(rows: DataFrame, out: str) -> DataFrame:
    return number_rows(
        rows,
        by=["search_id"],
        order=[("in_progress", False), ("source_pos", True)],
        buckets=[
            (F.col("in_progress"), False),
            (F.floor(F.col("source_pos") / DEFAULT_BUCKET_WIDTH), True),
        ],
        out=out,
    )


def active_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each open row with active rows first, rank order inside each part."""
    return _active_first(_open(spark, folder), "order_pos").select(
        "search_id", "source_pos", "in_progress", "order_pos"
    )


def concat_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The active and the waiting parts appended back together, all rows kept."""
    rows = _open(spark, folder).select("search_id", "source_pos", "issue_key", _part().alias("part"))
    active = rows.where(F.col("part") == "active")
    waiting = rows.where(F.col("part") == "waiting")
    return I.append_batches([active, waiting])


def append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows of first pages and of follow-up pages appended by column name."""
    flat = W.flat_issues(usable(spark, folder), keep=["start_at"]).drop("priority_name_null")
    first = flat.where(F.col("start_at") == 0).drop("start_at")
    later = flat.where(F.col("start_at") != 0).drop("start_at")
    # The second batch lists its columns in another order; appending matches names.
    return I.append_batches([first, later.select(*reversed(later.columns))])


def queue_position(spark: SparkSession, folder: str) -> DataFrame:
    """queue_pos of every open row of searches the work queue keeps."""
    rows, _ = W.build_work_queue(usable(spark, folder), land=_landing(spark, folder, I.DEFAULT_BASE_URL))
    return rows.select("search_id", "source_pos", "queue_pos")


# --------------------------------------------------------------- the queue


def _landing(spark: SparkSession, folder: str, base_url: str):
    """Land the queue's open rows once per application, source files and base URL."""

    def land(rows: DataFrame) -> DataFrame:
        return stage_once(spark, f"open_rows-{hashlib.sha1(base_url.encode()).hexdigest()[:12]}", [table_path(folder, "search_pages")], lambda: rows)

    return land


def queue(spark: SparkSession, folder: str, base_url: str = I.DEFAULT_BASE_URL) -> DataFrame:
    """The ordered queue of open issues of every usable search run, computed but not published."""
    return W.work_queue(usable(spark, folder), base_url, land=_landing(spark, folder, base_url))


def work_queue(
    spark: SparkSession, folder: str, base_url: str = I.DEFAULT_BASE_URL, tables: str | None = None
) -> DataFrame:
    """Publish the ordered queue of open issues of every usable search run, and return it as published.

    The tables ``work_queue`` and ``work_queue_failures`` (the searches left
    out, with the reason) in the folder ``tables`` are replaced in one step,
    after both are computed.  A failing job leaves them as they were.
    """
    published = TableSet(spark, tables or default_root(spark, "work_queue", folder))
    published.commit(
        replace={"work_queue": queue(spark, folder, base_url), "work_queue_failures": work_queue_failures(spark, folder)}
    )
    return published.read("work_queue")


def work_queue_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Searches the work queue fails, with their reason: the quarantine list."""
    _, bad_values = W.build_work_queue(usable(spark, folder), land=_landing(spark, folder, I.DEFAULT_BASE_URL))
    return P.failed_searches(decoded(spark, folder)).unionByName(bad_values)


def _queue_with_runs(spark, folder):
    # One short row per search, so the queue isn't moved again.
    return queue(spark, folder).join(F.broadcast(run_starts(spark, folder)), "search_id")


def latest_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Per jql, the queue of its latest run that the work queue does not fail.

    The latest run is chosen among all kept runs, so a clean run whose
    queue is empty supersedes older runs and publishes no rows.
    """
    kept_runs = run_starts(spark, folder).join(work_queue_failures(spark, folder), "search_id", "left_anti")
    latest = kept_runs.groupBy("jql").agg(
        F.max_by("search_id", F.struct("run_at", "search_id")).alias("search_id")
    )
    return queue(spark, folder).join(latest, "search_id").select("jql", *W.QUEUE_COLUMNS)


def work_queue_latest(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Publish each jql's latest queue, the table that reports read.

    The table ``work_queue_latest`` in the folder ``tables`` is replaced once
    the whole result is computed.
    """
    published = TableSet(spark, tables or default_root(spark, "work_queue_latest", folder))
    published.commit(replace={"work_queue_latest": latest_queue(spark, folder)})
    return published.read("work_queue_latest")


def queue_sla_breaches(
    spark: SparkSession, folder: str, target_hours: float = 2.0, as_of_micros: int | None = None
) -> DataFrame:
    """Stretches in which a query's published queue was older than the freshness target.

    A kept run publishes its queue when its last page is fetched; the queue
    stays in effect until the next kept run of the same jql publishes (a
    failed run publishes nothing, so the older queue stays).  The latest
    queue of a jql is measured up to ``as_of_micros`` (UTC microseconds),
    by default the last fetch time in the table.  One row per published
    queue whose age reached more than ``target_hours`` before it was
    replaced: jql, search_id, published_at, superseded_at (null while still
    current), age_hours and overdue_hours (age beyond the target).

    Runs are few next to pages: the per-run times come from one partial
    aggregation of the page table, and only the run rows are windowed.
    """
    d = decoded(spark, folder)
    if as_of_micros is None:
        as_of_micros = d.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    runs = (
        d.groupBy("search_id")
        .agg(F.min("jql").alias("jql"), F.min("fetched_at").alias("run_at"), F.max("fetched_at").alias("published_at"))
        .join(work_queue_failures(spark, folder), "search_id", "left_anti")
    )
    w = Window.partitionBy("jql").orderBy("run_at", "search_id")
    until = F.coalesce(F.col("superseded_at"), F.timestamp_micros(F.lit(as_of_micros)))
    age = (F.unix_micros(until) - F.unix_micros("published_at")) / F.lit(3_600_000_000.0)
    return (
        runs.select("jql", "search_id", "published_at", F.lead("published_at").over(w).alias("superseded_at"))
        .withColumn("age_hours", age)
        .withColumn("overdue_hours", F.col("age_hours") - F.lit(float(target_hours)))
        .where(F.col("overdue_hours") > 0)
    )


def _consecutive_runs(runs: DataFrame) -> DataFrame:
    """``runs`` (search_id, jql, run_at) with the previous and next run of the same jql."""
    w = Window.partitionBy("jql").orderBy("run_at", "search_id")
    return runs.select(
        "search_id",
        "jql",
        "run_at",
        F.lag("search_id").over(w).alias("prev_search_id"),
        F.lead("search_id").over(w).alias("next_search_id"),
    )


def queue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Issues that entered, left or moved in the queue between consecutive runs of a jql."""
    # A run whose queue is empty but was not failed still counts as a run.
    kept_runs = run_starts(spark, folder).join(work_queue_failures(spark, folder), "search_id", "left_anti")
    runs = _consecutive_runs(kept_runs.select("search_id", "jql", "run_at"))
    first_pos = queue(spark, folder).groupBy("search_id", "issue_key").agg(F.min("queue_pos").alias("pos"))
    new = first_pos.join(runs.where(F.col("prev_search_id").isNotNull()), "search_id").select(
        F.col("search_id").alias("pair_id"), "jql", "issue_key", F.col("pos").alias("new_pos")
    )
    old = first_pos.join(runs.where(F.col("next_search_id").isNotNull()), "search_id").select(
        F.col("next_search_id").alias("pair_id"), F.col("jql").alias("old_jql"), "issue_key", F.col("pos").alias("old_pos")
    )
    both = new.join(old, ["pair_id", "issue_key"], "full_outer")
    change = (
        F.when(F.col("old_pos").isNull(), F.lit("entered"))
        .when(F.col("new_pos").isNull(), F.lit("left"))
        .when(F.col("old_pos") != F.col("new_pos"), F.lit("moved"))
    )
    return both.select(
        F.coalesce("jql", "old_jql").alias("jql"),
        F.col("pair_id").alias("search_id"),
        "issue_key",
        change.alias("change"),
        "old_pos",
        "new_pos",
    ).where(F.col("change").isNotNull())


def issue_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes of issues present in consecutive runs of a jql."""
    occ = occurrences(spark, folder).where(F.col("key").isNotNull())
    status = occ.groupBy("search_id", F.col("key").alias("issue_key")).agg(
        F.min_by("status", "source_pos").alias("status")
    )
    # A run that returned no issues still counts as one.
    parsed = decoded(spark, folder).where(F.col("issues").isNotNull()).select("search_id").distinct()
    runs = _consecutive_runs(run_starts(spark, folder).join(parsed, "search_id").select("search_id", "jql", "run_at"))
    cur = status.join(runs.where(F.col("prev_search_id").isNotNull()), "search_id").select(
        "search_id", "jql", "run_at", "prev_search_id", "issue_key", F.col("status").alias("to_status")
    )
    prev = status.select(F.col("search_id").alias("prev_search_id"), "issue_key", F.col("status").alias("from_status"))
    return (
        cur.join(prev, ["prev_search_id", "issue_key"])
        .where(~F.col("from_status").eqNullSafe(F.col("to_status")))
        .select("jql", "search_id", "issue_key", "from_status", "to_status", F.col("run_at").alias("changed_at"))
    )


def merge_new_runs(tables: TableSet, runs: DataFrame, usable: DataFrame, parts: int = 64) -> int:
    """Merge the searches not merged yet into the issue state table; return how many there were.

    ``runs`` has every search with its number of landed pages, ``usable`` the
    issues of usable searches.  The state is kept in ``parts`` parts by issue
    key.  Only the new searches are read, and only the parts that hold their
    issues are rewritten; the list of merged searches changes in the same
    commit.  If pages landed late for a merged search, which may turn it
    unusable, the state is built anew.
    """
    merged = tables.read("merged_runs")
    if merged is not None:
        known = merged.withColumnRenamed("pages", "before")
        if runs.join(known, "search_id").where("pages != before").isEmpty():
            runs = runs.join(merged, "search_id", "left_anti")
            parts = tables.notes()["parts"]
        else:
            merged = None
    new = [r.search_id for r in runs.select("search_id").limit(FEW_RUNS + 1).collect()]
    if not new:
        return 0
    # A list of few searches reaches the scan as a filter.
    fresh = usable.where(F.col("search_id").isin(new)) if len(new) <= FEW_RUNS else usable.join(runs, "search_id", "left_semi")
    part = F.pmod(F.xxhash64("issue_key"), F.lit(parts)).cast("int").alias("part")
    batch = W.flat_issues(fresh, keep=["fetched_at"])
    count = runs.count()
    if merged is None:
        state = I.latest_state(batch)
        empty = state.sparkSession.createDataFrame([], state.schema)
        tables.commit(
            replace={"merged_runs": runs, "issue_state": empty}, merge={"issue_state": (state.select("*", part), "part")}, notes={"parts": parts}
        )
    else:
        touched = [r.part for r in batch.select(part).distinct().collect()]
        state = I.merge_latest_state(tables.read("issue_state", touched), batch)
        tables.commit(append={"merged_runs": runs}, merge={"issue_state": (state.select("*", part), "part")})
    return count


def issue_latest_state(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Current state of every issue key: the table ``issue_state`` in the folder ``tables``, brought up to date.

    A call merges the searches that landed since the last one; with none it
    changes nothing.
    """
    kept = TableSet(spark, tables or default_root(spark, "issue_state", folder))
    runs = decoded(spark, folder).groupBy("search_id").agg(F.count(F.lit(1)).alias("pages"))
    merge_new_runs(kept, runs, usable(spark, folder))
    return kept.read("issue_state")


def sprint_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and sprint: issues held, finished there, carried over into a later sprint, and still open.

    An issue counts as the latest search saw it.  It finishes in its last
    sprint and is carried over from the ones before; a sprint listed twice
    counts where it stands last.
    """
    ids = F.transform(F.filter("sprints", lambda s: s["sprint_id"].isNotNull()), lambda s: s["sprint_id"])
    seen = occurrences(spark, folder).where(F.col("key").isNotNull()).select(
        "search_id", "source_pos", "key", "project_key", "status", ids.alias("ids")
    )
    latest = (
        seen.join(run_starts(spark, folder).select("search_id", "run_at"), "search_id").groupBy("key")
        .agg(F.max_by(F.struct("project_key", "status", "ids"), F.struct("run_at", "search_id", "source_pos")).alias("i"))
        .select("i.*")
    )
    # Reversed, the first of equal elements is the one that stands last.
    sprints = latest.select("project_key", "status", F.posexplode(F.array_distinct(F.reverse("ids"))).alias("later", "sprint_id"))
    last, done = F.col("later") == 0, F.col("status").eqNullSafe(F.lit(I.DONE_STATUS))
    return sprints.groupBy("project_key", "sprint_id").agg(
        F.count(F.lit(1)).alias("issues"), F.count_if(last & done).alias("finished"),
        F.count_if(~last).alias("carried_over"), F.count_if(last & ~done).alias("open"),
    )


def assignee_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Open, active and overdue queue items per assignee in each run."""
    rows = _queue_with_runs(spark, folder)
    overdue = F.col("duedate") < F.col("run_date").cast("timestamp_ntz")
    return rows.groupBy("search_id", "assignee").agg(
        F.count(F.lit(1)).alias("open_items"),
        F.count(F.when(F.col("in_progress") == 1, 1)).alias("active_items"),
        F.count(F.when(overdue, 1)).alias("overdue_items"),
    )


def overdue_open_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Queue items whose due date is before the run's date, with days overdue."""
    rows = _queue_with_runs(spark, folder)
    return rows.where(F.col("duedate") < F.col("run_date").cast("timestamp_ntz")).select(
        "search_id",
        "queue_pos",
        "issue_key",
        "assignee",
        "duedate",
        F.datediff(F.col("run_date"), F.to_date("duedate")).cast("int").alias("days_overdue"),
    )


def direction_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Queue items and active items per direction and status in each run."""
    return (
        queue(spark, folder)
        .groupBy("search_id", "direction", "status")
        .agg(F.count(F.lit(1)).alias("items"), F.count(F.when(F.col("in_progress") == 1, 1)).alias("active_items"))
    )


def duplicate_issue_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Issue keys a run returned more than once, with first and last position."""
    return (
        occurrences(spark, folder)
        .where(F.col("key").isNotNull())
        .groupBy("search_id", F.col("key").alias("issue_key"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("source_pos").alias("first_pos"),
            F.max("source_pos").alias("last_pos"),
        )
        .where(F.col("occurrences") > 1)
    )


def approx_distinct_issue_keys(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct issue keys per project, from mergeable HLL sketches.

    Each task builds a sketch per project and only sketches are shuffled,
    so memory stays bounded however many keys a project has.  With
    ``lg_config_k`` 14 the standard error is under 1%; small sets are kept
    as exact coupon lists, so counts below a few hundred come out exact.
    """
    return (
        occurrences(spark, folder)
        .where(F.col("key").isNotNull())
        .groupBy("project_key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)).cast("double").alias("distinct_keys_est"))
    )


def issue_age_quantiles(spark: SparkSession, folder: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile age (hours) of open queue items per run.

    ``percentile_approx`` keeps a bounded summary per group, so a run
    holding a third of all rows needs no more memory than a small one.
    """
    rows = _queue_with_runs(spark, folder).where(F.col("created").isNotNull())
    age = (F.unix_micros("run_at") - F.unix_micros("created")) / F.lit(3_600_000_000.0)
    q = F.percentile_approx(age, [0.5, 0.9], accuracy)
    return (
        rows.groupBy("search_id")
        .agg(F.min("project_key").alias("project_key"), F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("search_id", "project_key", "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


def jdbc_replace_sink(
    spark: SparkSession,
    folder: str,
    target: str = "work_queue",
    location: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish the work queue by replacing the whole content of the warehouse queue table.

    ``target`` is a catalog table name, or ``jdbc:<url>#<table>`` for a
    database table.  The queue is computed and landed before the target is
    touched, so a failing computation leaves the target as it was; an
    empty queue leaves an empty table with all columns.  Returns the
    target's content after the job.
    """
    rows = queue(spark, folder)
    if target.startswith("jdbc:"):
        url, _, table = target.partition("#")
        R.replace_jdbc_table(rows, url, table, WORK_QUEUE, options=options)
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return R._conform(reader.load(), WORK_QUEUE)
    return R.replace_catalog_table(rows, target, WORK_QUEUE, location=location)


def _status_stretches(spark: SparkSession, folder: str, occ: DataFrame) -> DataFrame:
    """Status stretches of the issues in ``occ`` across the runs of each jql.

    Per run an issue counts once, with the status and project of its first
    occurrence.  Per (jql, issue key) the observing runs are ordered by run
    time, and a stretch is a run of consecutive observations with the same
    status (null-safe).  Columns: jql, issue_key, stretch (1-based),
    project_key, status, entered_at (first run that saw the status),
    last_seen_at (last run that still saw it), runs_seen.  The windows and
    the grouping share one partitioning by (jql, issue key), whose groups
    hold at most one row per run.
    """
    seen = occ.where(F.col("key").isNotNull()).groupBy("search_id", F.col("key").alias("issue_key")).agg(
        F.min_by(F.struct("status", "project"), "source_pos").alias("first")
    )
    runs = run_starts(spark, folder).select("search_id", "jql", "project_key", "run_at")
    obs = seen.join(runs, "search_id").select(
        "jql", "issue_key", F.coalesce("first.project", "project_key").alias("project_key"),
        F.col("first.status").alias("status"), "run_at",
    )
    w = Window.partitionBy("jql", "issue_key").orderBy("run_at")
    starts = obs.withColumn(
        "new_stretch",
        F.coalesce(~F.lag("status").over(w).eqNullSafe(F.col("status")), F.lit(True)).cast("int"),
    ).withColumn("stretch", F.sum("new_stretch").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("jql", "issue_key", "stretch").agg(
        F.min_by("project_key", "run_at").alias("project_key"),
        F.min_by("status", "run_at").alias("status"),
        F.min("run_at").alias("entered_at"),
        F.max("run_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("runs_seen"),
    )


def issue_cycle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that each issue spends per workflow status, project and setting group.

    An issue is sighted once in every search that holds it, at the search's
    first fetch, with the status and project of its first occurrence there.
    The time from one sighting to the next counts for the earlier one's
    project and status; the last sighting starts no span.  A project in two
    setting groups counts in both; one in none has a null setting_type.
    """
    from tracklake.plans import audit as AU

    seen = (
        occurrences(spark, folder)
        .where(F.col("key").isNotNull())
        .groupBy("search_id", F.col("key").alias("issue_key"))
        .agg(F.min_by(F.struct("project_key", F.col("status").alias("status_name")), "source_pos").alias("first"))
        .join(run_starts(spark, folder).select("search_id", "run_at"), "search_id")
    )
    following = F.lead("run_at").over(Window.partitionBy("issue_key").orderBy("run_at", "search_id"))
    spans = seen.select(
        "issue_key", "first.*", (F.unix_micros(following) - F.unix_micros("run_at")).alias("micros")
    ).where("micros IS NOT NULL")
    groups = AU.groups(spark, folder).select("setting_type", "project_key").distinct()
    return (
        spans.groupBy("project_key", "issue_key", "status_name")
        .agg((F.sum("micros") / F.lit(3_600_000_000.0)).alias("hours"))
        .join(groups, "project_key", "left")
        .select("setting_type", "project_key", "issue_key", "status_name", "hours")
    )


def epic_status_overrun(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Epic status stretches measured across runs, flagged when longer than the sheet's target hours.

    Per search query (jql) and epic, the runs that returned the epic are
    ordered by run time; a stretch is a run of consecutive observations with
    the same status (null-safe).  It starts at the run that first saw the
    status and lasts until the last run that still saw it, a lower bound
    on the time spent.  The target comes from the settings sheet row of the
    project's setting group whose status name matches after trimming and
    lower-casing, the most recently edited row when a status is entered
    twice; a project in two groups is checked against both.  ``overrun``
    is true when the stretch is longer than the target, null without one.
    The windows are keyed by (jql, issue key), whose groups hold at most
    one row per run; the settings side is a small sheet that adaptive
    execution broadcasts once its size is known.
    """
    from tracklake.plans import audit as AU

    occ = usable(spark, folder).where(F.col("issue_type") == "Epic")
    stretches = _status_stretches(spark, folder, occ)
    norm = lambda c: F.lower(F.trim(c))
    targets = (
        AU.settings(spark, folder, settings_location)
        .where(F.col("status_name").isNotNull() & F.col("setting_type").isNotNull())
        .groupBy(norm(F.col("setting_type")).alias("setting_key"), norm(F.col("status_name")).alias("status_key"))
        .agg(F.max_by("target_hours", F.struct("updated_at", "target_hours")).alias("target_hours"))
    )
    groups = AU.groups(spark, folder).select("setting_type", "project_key").distinct()
    hours = (F.col("last_seen_at").cast("double") - F.col("entered_at").cast("double")) / 3600.0
    return (
        stretches.join(groups, "project_key", "left")
        .join(
            targets,
            (norm(F.col("setting_type")) == F.col("setting_key")) & (norm(F.col("status")) == F.col("status_key")),
            "left",
        )
        .select(
            "jql",
            "issue_key",
            "project_key",
            "setting_type",
            "status",
            "entered_at",
            "last_seen_at",
            "runs_seen",
            hours.alias("hours_in_status"),
            "target_hours",
            (hours > F.col("target_hours")).alias("overrun"),
        )
    )


# ------------------------------------------------ the results stated in SQL
# Plain SQL over the landed tables (registered as views under their names)
# stating what each job returns; tests compare the jobs with it.  The base
# URL is the default one.

_PAGES_CTE = """
pages AS (SELECT DISTINCT * FROM search_pages),
judged AS (
    SELECT *,
        CASE
            WHEN http_status <> 200 THEN 'http_status'
            WHEN NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'not_json'
            WHEN json_extract(body, '$.total') IS NULL OR json_type(json_extract(body, '$.total')) = 'NULL'
              OR json_extract(body, '$.maxResults') IS NULL OR json_type(json_extract(body, '$.maxResults')) = 'NULL'
              OR json_extract(body, '$.issues') IS NULL OR json_type(json_extract(body, '$.issues')) = 'NULL'
                THEN 'error_body'
            WHEN CAST(json_extract(body, '$.maxResults') AS BIGINT) = 0 AND CAST(json_extract(body, '$.total') AS BIGINT) > 0
                THEN 'zero_page_size'
        END AS reason
    FROM pages
),
checked AS (
    SELECT page_id, search_id, start_at, reason IS NULL AS ok, reason,
           bool_or(reason IS NOT NULL) OVER (PARTITION BY search_id) AS search_failed
    FROM judged
),
with_issues AS (
    SELECT search_id, page_id, start_at, fetched_at, CAST(json_extract(body, '$.issues') AS JSON[]) AS iss
    FROM pages
    WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' AND json_type(json_extract(body, '$.issues')) = 'ARRAY'
),
offsets AS (
    SELECT *, COALESCE(SUM(len(iss)) OVER (PARTITION BY search_id ORDER BY start_at, page_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS page_offset
    FROM with_issues
),
elements AS (
    SELECT search_id, page_id, start_at, fetched_at, page_offset, generate_subscripts(iss, 1) AS pos, unnest(iss) AS i
    FROM offsets
),
occ AS (
    SELECT search_id, CAST(page_offset + pos AS BIGINT) AS source_pos, page_id, start_at,
           CAST(start_at + pos - 1 AS BIGINT) AS rank_offset, fetched_at,
           CASE WHEN json_type(json_extract(i, '$.key')) = 'VARCHAR' THEN json_extract_string(i, '$.key') END AS issue_key,
           i, json_extract(i, '$.fields') AS f
    FROM elements
),
usable AS (SELECT * FROM occ WHERE search_id NOT IN (SELECT search_id FROM checked WHERE NOT ok)),
kept AS (
    SELECT * FROM usable
    WHERE json_type(i) = 'OBJECT' AND issue_key IS NOT NULL AND json_type(f) = 'OBJECT'
      AND (json_extract(f, '$.customfield_10020') IS NULL OR json_type(json_extract(f, '$.customfield_10020')) = 'NULL'
           OR (json_type(json_extract(f, '$.customfield_10020')) = 'ARRAY'
               AND NOT COALESCE(list_bool_or(list_transform(CAST(json_extract(f, '$.customfield_10020') AS JSON[]),
                                                            lambda e: e IS NULL OR json_type(e) = 'NULL')), FALSE)))
      AND json_type(json_extract(f, '$.customfield_10374')) = 'OBJECT'
      AND json_type(json_extract(f, '$.priority')) = 'OBJECT'
      AND json_type(json_extract(f, '$.status')) = 'OBJECT'
      AND json_type(json_extract(f, '$.reporter')) = 'OBJECT'
      AND json_type(json_extract(f, '$.assignee')) = 'OBJECT'
),
flat AS (
    SELECT search_id, source_pos, issue_key,
           'https://tracker.example/browse/' || issue_key AS issue_link,
           json_extract_string(f, '$.customfield_10374.value') AS direction,
           lower(json_extract_string(f, '$.priority.name')) AS priority,
           json_extract_string(f, '$.status.name') AS status,
           json_extract_string(f, '$.reporter.displayName') AS reporter,
           json_extract_string(f, '$.assignee.displayName') AS assignee,
           json_extract_string(f, '$.created') AS created,
           json_extract_string(f, '$.duedate') AS duedate,
           json_extract_string(f, '$.summary') AS summary,
           CAST(CASE WHEN COALESCE(list_bool_or(list_transform(CAST(json_extract(f, '$.customfield_10020') AS JSON[]),
                                                              lambda e: json_extract_string(e, '$.state') = 'active')), FALSE)
                     THEN 1 ELSE 0 END AS INTEGER) AS in_progress,
           json_extract_string(f, '$.priority.name') IS NULL AS priority_name_null,
           fetched_at
    FROM kept
),
open_rows AS (
    SELECT *,
           COALESCE(try_strptime(nullif(created, ''), '%Y-%m-%dT%H:%M:%S.%g%z'),
                    try_strptime(nullif(created, ''), '%Y-%m-%dT%H:%M:%S%z')) AS created_ts,
           CAST(try_strptime(nullif(duedate, ''), '%Y-%m-%d') AS TIMESTAMP) AS duedate_ts
    FROM flat
    WHERE status IS DISTINCT FROM 'Выполнена' AND direction IS DISTINCT FROM 'Общие задачи'
),
bad_runs AS (
    SELECT DISTINCT search_id FROM open_rows
    WHERE priority_name_null
       OR (nullif(created, '') IS NOT NULL AND created_ts IS NULL)
       OR (nullif(duedate, '') IS NOT NULL AND duedate_ts IS NULL)
),
queue_rows AS (
    SELECT search_id, source_pos,
           CAST(ROW_NUMBER() OVER (PARTITION BY search_id ORDER BY in_progress DESC, source_pos) AS BIGINT) AS queue_pos,
           issue_key, issue_link, direction, priority, status, reporter, assignee,
           created_ts AS created, duedate_ts AS duedate, summary, in_progress
    FROM open_rows WHERE search_id NOT IN (SELECT search_id FROM bad_runs)
),
queue AS (
    SELECT search_id, queue_pos, issue_key, issue_link, direction, priority, status, reporter, assignee,
           created, duedate, summary, in_progress
    FROM queue_rows
),
runs AS (
    SELECT search_id, min(jql) AS jql, min(fetched_at) AS run_at,
           CAST(make_timestamp(epoch_us(min(fetched_at))) AS DATE) AS run_date
    FROM pages GROUP BY search_id
),
queue_runs AS (SELECT q.*, r.jql, r.run_date FROM queue q JOIN runs r ON r.search_id = q.search_id)
"""

SEARCH_PAGE_CHECK_SQL = "WITH " + _PAGES_CTE + "SELECT page_id, search_id, start_at, ok, reason, search_failed FROM checked"

NESTED_EXPLODE_SQL = "WITH " + _PAGES_CTE + "SELECT search_id, source_pos, page_id, start_at, issue_key FROM occ"

INCOMPLETE_ISSUE_FILTER_SQL = "WITH " + _PAGES_CTE + "SELECT search_id, source_pos, issue_key FROM kept"

ISSUE_FLATTEN_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos, issue_key, issue_link, direction, priority, status, reporter, assignee,
       created, duedate, summary, in_progress
FROM flat
"""

WORK_QUEUE_SQL = "WITH " + _PAGES_CTE + "SELECT * FROM queue"

OPEN_ISSUE_FILTER_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos, issue_key, status, direction FROM flat
WHERE status IS DISTINCT FROM 'Выполнена' AND direction IS DISTINCT FROM 'Общие задачи'
"""

QUEUE_REJECTS_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos, issue_key,
    CASE
        WHEN json_type(i) IS DISTINCT FROM 'OBJECT' THEN 'issue'
        WHEN issue_key IS NULL THEN 'key'
        WHEN json_type(f) IS DISTINCT FROM 'OBJECT' THEN 'fields'
        WHEN NOT (json_extract(f, '$.customfield_10020') IS NULL OR json_type(json_extract(f, '$.customfield_10020')) = 'NULL'
                  OR (json_type(json_extract(f, '$.customfield_10020')) = 'ARRAY'
                      AND NOT COALESCE(list_bool_or(list_transform(CAST(json_extract(f, '$.customfield_10020') AS JSON[]),
                                                                   lambda e: e IS NULL OR json_type(e) = 'NULL')), FALSE)))
            THEN 'sprint_element'
        WHEN json_type(json_extract(f, '$.customfield_10374')) IS DISTINCT FROM 'OBJECT' THEN 'direction'
        WHEN json_type(json_extract(f, '$.priority')) IS DISTINCT FROM 'OBJECT' THEN 'priority'
        WHEN json_type(json_extract(f, '$.status')) IS DISTINCT FROM 'OBJECT' THEN 'status'
        WHEN json_type(json_extract(f, '$.reporter')) IS DISTINCT FROM 'OBJECT' THEN 'reporter'
        WHEN json_type(json_extract(f, '$.assignee')) IS DISTINCT FROM 'OBJECT' THEN 'assignee'
    END AS reason
FROM usable
WHERE (search_id, source_pos) NOT IN (SELECT search_id, source_pos FROM kept)
"""

SOURCE_RANK_ORDER_SQL = "WITH " + _PAGES_CTE + "SELECT search_id, source_pos, rank_offset, issue_key FROM occ"

ACTIVE_SPRINT_FLAG_SQL = "WITH " + _PAGES_CTE + "SELECT search_id, source_pos, in_progress FROM flat"

ISSUE_LINK_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos, issue_key, 'https://tracker.example/browse/' || issue_key AS issue_link
FROM occ WHERE issue_key IS NOT NULL
"""

PRIORITY_LOWER_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos, lower(json_extract_string(f, '$.priority.name')) AS priority
FROM occ WHERE json_type(json_extract(f, '$.priority')) = 'OBJECT'
"""

CREATED_TIMESTAMP_SQL = "WITH " + _PAGES_CTE + """,
t AS (
    SELECT search_id, source_pos, nullif(json_extract_string(f, '$.created'), '') AS txt,
           COALESCE(try_strptime(nullif(json_extract_string(f, '$.created'), ''), '%Y-%m-%dT%H:%M:%S.%g%z'),
                    try_strptime(nullif(json_extract_string(f, '$.created'), ''), '%Y-%m-%dT%H:%M:%S%z')) AS ts
    FROM occ WHERE json_type(f) = 'OBJECT'
)
SELECT search_id, source_pos, ts AS created, txt IS NOT NULL AND ts IS NULL AS bad FROM t
"""

DUE_TIMESTAMP_SQL = "WITH " + _PAGES_CTE + """,
t AS (
    SELECT search_id, source_pos, nullif(json_extract_string(f, '$.duedate'), '') AS txt,
           CAST(try_strptime(nullif(json_extract_string(f, '$.duedate'), ''), '%Y-%m-%d') AS TIMESTAMP) AS ts
    FROM occ WHERE json_type(f) = 'OBJECT'
)
SELECT search_id, source_pos, ts AS duedate, txt IS NOT NULL AND ts IS NULL AS bad FROM t
"""

ACTIVE_SPLIT_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos, issue_key, CASE WHEN in_progress = 1 THEN 'active' ELSE 'waiting' END AS part
FROM open_rows
"""

ACTIVE_FIRST_ORDER_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos, in_progress,
       CAST(ROW_NUMBER() OVER (PARTITION BY search_id ORDER BY in_progress DESC, source_pos) AS BIGINT) AS order_pos
FROM open_rows
"""

QUEUE_POSITION_SQL = "WITH " + _PAGES_CTE + "SELECT search_id, source_pos, queue_pos FROM queue_rows"

SPRINT_MEMBERSHIP_SQL = "WITH " + _PAGES_CTE + """,
lists AS (
    SELECT search_id, source_pos, issue_key, CAST(json_extract(f, '$.customfield_10020') AS JSON[]) AS sprints
    FROM occ WHERE json_type(json_extract(f, '$.customfield_10020')) = 'ARRAY'
),
elems AS (SELECT search_id, source_pos, issue_key, generate_subscripts(sprints, 1) AS sprint_pos, unnest(sprints) AS e FROM lists)
SELECT search_id, source_pos, CAST(sprint_pos AS INTEGER) AS sprint_pos, issue_key,
       TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS sprint_id,
       json_extract_string(e, '$.name') AS sprint_name, json_extract_string(e, '$.state') AS state
FROM elems WHERE e IS NOT NULL AND json_type(e) <> 'NULL'
"""

ASSIGNEE_WORKLOAD_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, assignee, CAST(COUNT(*) AS BIGINT) AS open_items,
       CAST(COUNT(*) FILTER (WHERE in_progress = 1) AS BIGINT) AS active_items,
       CAST(COUNT(*) FILTER (WHERE duedate < CAST(run_date AS TIMESTAMP)) AS BIGINT) AS overdue_items
FROM queue_runs GROUP BY search_id, assignee
"""

OVERDUE_OPEN_ISSUES_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, queue_pos, issue_key, assignee, duedate,
       CAST(date_diff('day', CAST(duedate AS DATE), run_date) AS INTEGER) AS days_overdue
FROM queue_runs WHERE duedate IS NOT NULL AND duedate < CAST(run_date AS TIMESTAMP)
"""

DIRECTION_BACKLOG_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, direction, status, CAST(COUNT(*) AS BIGINT) AS items,
       CAST(COUNT(*) FILTER (WHERE in_progress = 1) AS BIGINT) AS active_items
FROM queue GROUP BY search_id, direction, status
"""

DUPLICATE_ISSUE_OCCURRENCES_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, issue_key, CAST(COUNT(*) AS BIGINT) AS occurrences,
       MIN(source_pos) AS first_pos, MAX(source_pos) AS last_pos
FROM occ WHERE issue_key IS NOT NULL GROUP BY search_id, issue_key HAVING COUNT(*) > 1
"""

WORK_QUEUE_LATEST_SQL = "WITH " + _PAGES_CTE + """,
kept_runs AS (
    SELECT * FROM runs
    WHERE search_id NOT IN (SELECT search_id FROM checked WHERE NOT ok)
      AND search_id NOT IN (SELECT search_id FROM bad_runs)
),
latest AS (SELECT jql, arg_max(search_id, (run_at, search_id)) AS search_id FROM kept_runs GROUP BY jql)
SELECT l.jql, q.* FROM queue q JOIN latest l ON l.search_id = q.search_id
"""

APPEND_BATCHES_SQL = ISSUE_FLATTEN_SQL

ISSUE_LATEST_STATE_SQL = "WITH " + _PAGES_CTE + """
SELECT issue_key, fetched_at AS last_seen, search_id, direction, priority, status, assignee, summary, in_progress
FROM flat
QUALIFY ROW_NUMBER() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, search_id DESC, source_pos DESC) = 1
"""

_KEPT_RUNS_CTE = """,
kept_runs AS (
    SELECT search_id, jql, run_at,
           LAG(search_id) OVER (PARTITION BY jql ORDER BY run_at, search_id) AS prev_id
    FROM runs
    WHERE search_id NOT IN (SELECT search_id FROM checked WHERE NOT ok)
      AND search_id NOT IN (SELECT search_id FROM bad_runs)
)
"""

QUEUE_CHANGES_SQL = "WITH " + _PAGES_CTE + _KEPT_RUNS_CTE + """,
first_pos AS (SELECT search_id, issue_key, MIN(queue_pos) AS pos FROM queue GROUP BY search_id, issue_key),
cur AS (
    SELECT r.jql, r.search_id, r.prev_id, p.issue_key, p.pos
    FROM kept_runs r JOIN first_pos p ON p.search_id = r.search_id WHERE r.prev_id IS NOT NULL
),
before AS (
    SELECT r.jql, r.search_id, p.issue_key, p.pos
    FROM kept_runs r JOIN first_pos p ON p.search_id = r.prev_id
)
SELECT COALESCE(c.jql, b.jql) AS jql, COALESCE(c.search_id, b.search_id) AS search_id,
       COALESCE(c.issue_key, b.issue_key) AS issue_key,
       CASE WHEN b.issue_key IS NULL THEN 'entered' WHEN c.issue_key IS NULL THEN 'left' ELSE 'moved' END AS change,
       b.pos AS old_pos, c.pos AS new_pos
FROM cur c FULL OUTER JOIN before b ON b.search_id = c.search_id AND b.issue_key = c.issue_key
WHERE b.issue_key IS NULL OR c.issue_key IS NULL OR b.pos <> c.pos
"""

QUEUE_SLA_BREACHES_SQL = "WITH " + _PAGES_CTE + """,
published AS (
    SELECT search_id, min(jql) AS jql, min(fetched_at) AS run_at, max(fetched_at) AS published_at
    FROM pages
    WHERE search_id NOT IN (SELECT search_id FROM checked WHERE NOT ok)
      AND search_id NOT IN (SELECT search_id FROM bad_runs)
    GROUP BY search_id
),
spans AS (
    SELECT jql, search_id, published_at,
           LEAD(published_at) OVER (PARTITION BY jql ORDER BY run_at, search_id) AS superseded_at
    FROM published
),
aged AS (
    SELECT *, (epoch_us(COALESCE(superseded_at, (SELECT max(fetched_at) FROM pages))) - epoch_us(published_at))
              / 3600000000.0 AS age_hours
    FROM spans
)
SELECT jql, search_id, published_at, superseded_at, age_hours, age_hours - 2.0 AS overdue_hours
FROM aged WHERE age_hours > 2.0
"""

ISSUE_STATUS_TRANSITIONS_SQL = "WITH " + _PAGES_CTE + """,
status AS (
    SELECT search_id, issue_key, arg_min(json_extract_string(f, '$.status.name'), source_pos) AS status,
           MIN(source_pos) AS first_pos
    FROM occ WHERE issue_key IS NOT NULL GROUP BY search_id, issue_key
),
status_first AS (
    SELECT s.search_id, s.issue_key, json_extract_string(o.f, '$.status.name') AS status
    FROM status s JOIN occ o ON o.search_id = s.search_id AND o.source_pos = s.first_pos
),
seen_runs AS (
    SELECT r.search_id, r.jql, r.run_at,
           LAG(r.search_id) OVER (PARTITION BY r.jql ORDER BY r.run_at, r.search_id) AS prev_id
    FROM runs r WHERE r.search_id IN (SELECT search_id FROM with_issues)
)
SELECT r.jql, r.search_id, c.issue_key, p.status AS from_status, c.status AS to_status, r.run_at AS changed_at
FROM seen_runs r
JOIN status_first c ON c.search_id = r.search_id
JOIN status_first p ON p.search_id = r.prev_id AND p.issue_key = c.issue_key
WHERE c.status IS DISTINCT FROM p.status
"""

_PLAN_CTE = """,
first_page AS (
    SELECT search_id, arg_min(body, page_id) AS body FROM pages WHERE start_at = 0 GROUP BY search_id
),
first_numbers AS (
    SELECT search_id,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                THEN TRY_CAST(json_extract(body, '$.total') AS BIGINT) END AS total,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                THEN TRY_CAST(json_extract(body, '$.maxResults') AS BIGINT) END AS max_results
    FROM first_page
),
searches AS (SELECT DISTINCT search_id FROM pages),
planned AS (
    SELECT s.search_id, n.total,
           unnest(CASE WHEN n.total > 0 AND n.max_results > 0 THEN generate_series(0, n.total - 1, n.max_results)
                       ELSE [0] END) AS start_at
    FROM searches s LEFT JOIN first_numbers n ON n.search_id = s.search_id
),
landed_at AS (SELECT search_id, start_at, MIN(page_id) AS page_id FROM pages GROUP BY search_id, start_at),
scan AS (
    SELECT p.search_id, CAST(p.start_at AS BIGINT) AS start_at, l.page_id, l.page_id IS NOT NULL AS landed, p.total
    FROM planned p LEFT JOIN landed_at l ON l.search_id = p.search_id AND l.start_at = p.start_at
)
"""

PAGED_SEARCH_SCAN_SQL = "WITH " + _PAGES_CTE + _PLAN_CTE + "SELECT search_id, start_at, page_id, landed FROM scan"

SEARCH_COMPLETENESS_SQL = "WITH " + _PAGES_CTE + _PLAN_CTE + """,
per_plan AS (
    SELECT s.search_id, COUNT(*) AS planned_pages, COUNT(s.page_id) AS landed_pages, MIN(s.total) AS reported_total,
           bool_and(c.ok) FILTER (WHERE s.landed) AS landed_ok
    FROM scan s LEFT JOIN checked c ON c.page_id = s.page_id GROUP BY s.search_id
),
per_search AS (
    SELECT p.search_id, MIN(p.project_key) AS project_key, COALESCE(SUM(len(w.iss)), 0) AS issues_landed
    FROM pages p LEFT JOIN with_issues w ON w.page_id = p.page_id GROUP BY p.search_id
)
SELECT s.search_id, s.project_key, CAST(p.planned_pages AS BIGINT) AS planned_pages,
       CAST(p.landed_pages AS BIGINT) AS landed_pages, p.reported_total, CAST(s.issues_landed AS BIGINT) AS issues_landed,
       p.landed_pages = p.planned_pages AND COALESCE(p.landed_ok, TRUE) AS complete
FROM per_search s JOIN per_plan p ON p.search_id = s.search_id
"""

JSON_DECODE_SQL = "WITH " + _PAGES_CTE + """
SELECT page_id,
       CASE WHEN json_type(CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(json_extract(body, '$.startAt') AS BIGINT) END
           AS start_at_body,
       CASE WHEN json_type(CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(json_extract(body, '$.maxResults') AS BIGINT) END
           AS max_results,
       CASE WHEN json_type(CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(json_extract(body, '$.total') AS BIGINT) END
           AS total,
       CASE WHEN json_type(CAST(body AS JSON)) = 'OBJECT' AND json_type(json_extract(body, '$.issues')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract(body, '$.issues')) AS INTEGER) END AS n_issues
FROM pages WHERE http_status = 200 AND json_valid(body)
"""

NESTED_FIELD_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos,
       json_extract_string(f, '$.project.key') AS project_key,
       json_extract_string(f, '$.status.name') AS status_name,
       json_extract_string(f, '$.status.statusCategory.key') AS status_category,
       json_extract_string(f, '$.customfield_10374.value') AS direction
FROM occ
"""

ISSUE_SCOPE_FILTER_SQL = "WITH " + _PAGES_CTE + """
SELECT search_id, source_pos, issue_key FROM occ
WHERE json_extract_string(f, '$.project.key') = 'CORE'
  AND json_type(json_extract(f, '$.labels')) = 'ARRAY'
  AND list_contains(json_extract_string(f, '$.labels[*]'), 'OKR')
"""

PAGE_QUARANTINE_SQL = "WITH " + _PAGES_CTE + """
SELECT page_id, search_id, start_at, http_status, reason, body FROM judged WHERE reason IS NOT NULL
"""

WORK_QUEUE_FAILURES_SQL = "WITH " + _PAGES_CTE + """,
page_failures AS (
    SELECT search_id, 'page:' || arg_min(reason, page_id) AS reason FROM judged WHERE reason IS NOT NULL GROUP BY search_id
),
value_failures AS (
    SELECT search_id,
           arg_min(CASE WHEN priority_name_null THEN 'null_priority_name'
                        WHEN nullif(created, '') IS NOT NULL AND created_ts IS NULL THEN 'bad_created'
                        ELSE 'bad_duedate' END, source_pos) AS reason
    FROM open_rows
    WHERE priority_name_null
       OR (nullif(created, '') IS NOT NULL AND created_ts IS NULL)
       OR (nullif(duedate, '') IS NOT NULL AND duedate_ts IS NULL)
    GROUP BY search_id
)
SELECT * FROM page_failures UNION ALL SELECT * FROM value_failures
"""

SPRINT_CARRYOVER_SQL = "WITH " + _PAGES_CTE + """,
started AS (SELECT search_id, min(fetched_at) AS run_at FROM pages GROUP BY search_id),
latest AS (
    SELECT o.issue_key, p.project_key, json_extract_string(f, '$.status.name') AS status,
           CASE WHEN json_type(json_extract(f, '$.customfield_10020')) = 'ARRAY'
                THEN CAST(json_extract(f, '$.customfield_10020') AS JSON[]) END AS sprints
    FROM occ o JOIN started r USING (search_id) JOIN pages p USING (page_id)
    WHERE o.issue_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.issue_key ORDER BY run_at DESC, o.search_id DESC, source_pos DESC) = 1
),
elems AS (SELECT issue_key, project_key, status, generate_subscripts(sprints, 1) AS pos, unnest(sprints) AS e FROM latest),
held AS (
    SELECT issue_key, project_key, status, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS sprint_id, max(pos) AS pos
    FROM elems WHERE json_extract_string(e, '$.id') IS NOT NULL GROUP BY ALL
),
placed AS (SELECT *, pos = max(pos) OVER (PARTITION BY issue_key) AS is_last FROM held)
SELECT project_key, sprint_id, count(*) AS issues, count(*) FILTER (is_last AND status = 'Выполнена') AS finished,
       count(*) FILTER (NOT is_last) AS carried_over, count(*) FILTER (is_last AND status IS DISTINCT FROM 'Выполнена') AS open
FROM placed GROUP BY project_key, sprint_id
"""
