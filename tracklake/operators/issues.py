"""Issue documents: extraction, validation, flattening and filters.

An issue element is read once, while its page is decoded, into a struct of
typed values (:func:`extract`).  Everything downstream works on those
flat values, so the page text is parsed a single time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions import json as J

DEFAULT_BASE_URL = "https://tracker.example"

# Values that must match the tracker exactly: the done status and the
# general-tasks business direction, which the queue leaves out.
DONE_STATUS = "Выполнена"
GENERAL_DIRECTION = "Общие задачи"

# Custom field ids of the tracker: the sprint list and the business direction.
SPRINTS_FIELD = "customfield_10020"
DIRECTION_FIELD = "customfield_10374"

# Required parent objects in the order their faults are reported.
PARENTS = [
    ("direction", DIRECTION_FIELD),
    ("priority", "priority"),
    ("status", "status"),
    ("reporter", "reporter"),
    ("assignee", "assignee"),
]


def _leaf(iv: Column, path: str) -> Column:
    return J.get_as(iv, f"$.fields.{path}", "string")


def _field(iv: Column, name: str) -> Column:
    return J.get(iv, f"$.fields.{name}")


def _issue_is_object(iv: Column) -> Column:
    # A path read only succeeds on an object, so the costlier type check
    # runs only for elements that have neither a key nor fields.
    return F.when(J.present(J.get(iv, "$.key")) | J.present(J.get(iv, "$.fields")), F.lit(True)).otherwise(
        J.is_object(iv)
    )


def _fields_is_object(iv: Column) -> Column:
    seen = J.present(_field(iv, "summary"))
    for _, field in PARENTS:
        seen = seen | J.present(_field(iv, field))
    return F.when(seen, F.lit(True)).otherwise(J.is_object(J.get(iv, "$.fields")))


def _sprints(iv: Column) -> Column:
    return J.elements(_field(iv, SPRINTS_FIELD))


def _sprints_ok(iv: Column) -> Column:
    arr = _sprints(iv)
    has_null = F.exists(arr, lambda s: s.isNull() | F.is_variant_null(s))
    return ~J.present(_field(iv, SPRINTS_FIELD)) | (arr.isNotNull() & ~F.coalesce(has_null, F.lit(False)))


def _reject_reason(iv: Column, key: Column) -> Column:
    reason = (
        F.when(~_issue_is_object(iv), F.lit("issue"))
        .when(key.isNull(), F.lit("key"))
        .when(~_fields_is_object(iv), F.lit("fields"))
        .when(~_sprints_ok(iv), F.lit("sprint_element"))
    )
    for name, field in PARENTS:
        reason = reason.when(~J.is_object(_field(iv, field)), F.lit(name))
    return reason


def _in_progress(iv: Column) -> Column:
    active = F.exists(_sprints(iv), lambda s: J.get_as(s, "$.state", "string") == F.lit("active"))
    return F.when(F.coalesce(active, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def _sprint_list(iv: Column) -> Column:
    numbered = F.transform(
        _sprints(iv),
        lambda s, i: F.struct(
            (i + 1).cast("int").alias("sprint_pos"),
            J.present(s).alias("present"),
            J.get_as(s, "$.id", "bigint").alias("sprint_id"),
            J.get_as(s, "$.name", "string").alias("sprint_name"),
            J.get_as(s, "$.state", "string").alias("state"),
        ),
    )
    return F.transform(
        F.filter(numbered, lambda s: s["present"]),
        lambda s: F.struct(s["sprint_pos"], s["sprint_id"], s["sprint_name"], s["state"]),
    )


def extract(iv: Column, pos: Column) -> Column:
    """Typed values of one issue element (a variant) at 0-based array ``pos``.

    ``key`` is the element's key when it is a JSON string.  ``reject`` is
    the first missing or malformed required object (null when complete):
    issue, key, fields, sprint_element (a null sprint element), direction,
    priority, status, reporter, assignee.  Leaves are texts, null where a
    step is missing, null or not an object.
    """
    key = J.string_value(J.get(iv, "$.key"))
    return F.struct(
        pos.cast("bigint").alias("array_pos"),
        key.alias("key"),
        _reject_reason(iv, key).alias("reject"),
        F.coalesce(F.when(_issue_is_object(iv), _fields_is_object(iv)), F.lit(False)).alias("has_fields"),
        J.is_object(_field(iv, "priority")).alias("priority_obj"),
        _leaf(iv, f"{DIRECTION_FIELD}.value").alias("direction"),
        _leaf(iv, "priority.name").alias("priority_name"),
        _leaf(iv, "status.name").alias("status"),
        _leaf(iv, "status.statusCategory.key").alias("status_category"),
        _leaf(iv, "reporter.displayName").alias("reporter"),
        _leaf(iv, "assignee.displayName").alias("assignee"),
        _leaf(iv, "created").alias("created"),
        _leaf(iv, "duedate").alias("duedate"),
        _leaf(iv, "summary").alias("summary"),
        _in_progress(iv).alias("in_progress"),
        _leaf(iv, "project.key").alias("project"),
        _leaf(iv, "issuetype.name").alias("issue_type"),
        J.get_as(iv, "$.fields.labels", "array<string>").alias("labels"),
        _sprint_list(iv).alias("sprints"),
    )


def issue_link(key: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Browse link of an issue: base URL, ``/browse/``, key unchanged."""
    return F.concat(F.lit(base_url), F.lit("/browse/"), key)


FLAT_COLUMNS = [
    "issue_key",
    "issue_link",
    "direction",
    "priority",
    "status",
    "reporter",
    "assignee",
    "created",
    "duedate",
    "summary",
    "in_progress",
]


def complete(occurrences: DataFrame) -> DataFrame:
    """Occurrences whose required parent objects are all present objects."""
    return occurrences.where(F.col("reject").isNull())


def rejects(occurrences: DataFrame) -> DataFrame:
    """Occurrences the queue skips, with the first fault as ``reason``."""
    return occurrences.where(F.col("reject").isNotNull()).select(
        "search_id", "source_pos", F.col("key").alias("issue_key"), F.col("reject").alias("reason")
    )


def flatten(occurrences: DataFrame, base_url: str = DEFAULT_BASE_URL, keep: list[str] | None = None) -> DataFrame:
    """The eleven flat queue columns of each occurrence, dates still as text.

    ``priority`` is the name lower-cased by Unicode rules (Cyrillic
    included), with no trimming; ``priority_name_null`` marks a priority
    object without a name, which fails the work queue's search.
    """
    return occurrences.select(
        "search_id",
        "source_pos",
        *(keep or []),
        F.col("key").alias("issue_key"),
        issue_link(F.col("key"), base_url).alias("issue_link"),
        "direction",
        F.lower("priority_name").alias("priority"),
        "status",
        "reporter",
        "assignee",
        "created",
        "duedate",
        "summary",
        "in_progress",
        F.col("priority_name").isNull().alias("priority_name_null"),
    )


def open_filter(rows: DataFrame) -> DataFrame:
    """Drop done issues and the general direction; null status or direction stays.

    ``!=`` would drop nulls too, so the test is a negated null-safe equality.
    Comparison is exact: case, spaces and Unicode form count.
    """
    return rows.where(
        ~F.col("status").eqNullSafe(F.lit(DONE_STATUS)) & ~F.col("direction").eqNullSafe(F.lit(GENERAL_DIRECTION))
    )


def scope_filter(occurrences: DataFrame, project: str, label: str) -> DataFrame:
    """Issues of ``project`` that carry ``label``, both exact and case-sensitive."""
    return occurrences.where(
        (F.col("project") == F.lit(project)) & F.coalesce(F.array_contains("labels", F.lit(label)), F.lit(False))
    )


def sprint_rows(occurrences: DataFrame) -> DataFrame:
    """One row per non-null sprint element, numbered by array position."""
    return occurrences.select(
        "search_id", "source_pos", F.col("key").alias("issue_key"), F.explode("sprints").alias("s")
    ).select("search_id", "source_pos", "s.sprint_pos", "issue_key", "s.sprint_id", "s.sprint_name", "s.state")


def append_batches(batches: list[DataFrame], schema=None) -> DataFrame:
    """Append batches of rows by column name, keeping every row.

    Columns are matched by name, not position, so batches built in
    different column orders line up.  With no batches the result is empty
    with ``schema``.
    """
    if not batches:
        if schema is None:
            raise ValueError("appending no batches needs a schema")
        from pyspark.sql import SparkSession

        return SparkSession.active().createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), batches)


STATE_COLUMNS = ["direction", "priority", "status", "assignee", "summary", "in_progress"]


def latest_state(flat: DataFrame) -> DataFrame:
    """One row per issue key: the values of its latest occurrence.

    Latest is the greatest ``fetched_at``, then ``search_id``, then
    ``source_pos``.  ``max_by`` over that ordering is a partial aggregate,
    so each task reduces its rows before the shuffle by key.  The same
    function merges a state table with a new batch: take the union of the
    two (the state's ``last_seen`` as ``fetched_at``) and apply it again.
    """
    order = F.struct("fetched_at", "search_id", "source_pos")
    values = F.struct("fetched_at", "search_id", *STATE_COLUMNS)
    return (
        flat.groupBy("issue_key")
        .agg(F.max_by(values, order).alias("v"))
        .select("issue_key", F.col("v.fetched_at").alias("last_seen"), "v.search_id", *[f"v.{c}" for c in STATE_COLUMNS])
    )


def merge_latest_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` (flat rows with fetched_at) into a state table from :func:`latest_state`."""
    as_rows = state.select(
        "issue_key",
        F.col("last_seen").alias("fetched_at"),
        "search_id",
        F.lit(None).cast("bigint").alias("source_pos"),
        *STATE_COLUMNS,
    )
    fresh = batch.select("issue_key", "fetched_at", "search_id", F.col("source_pos").cast("bigint"), *STATE_COLUMNS)
    return latest_state(as_rows.unionByName(fresh))
