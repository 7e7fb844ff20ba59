"""The work queue: open issues of every landed search run, active sprint work first.

For each search run (``search_id``) the job flattens its issues in tracker
rank order, skips issues with a missing required object, drops done issues
and the general direction, and numbers the rest: rows in an active sprint
first, each part in rank order.  A run whose response was unusable, or
whose kept issues carry a priority without a name or a date that does not
parse, yields no rows and is listed with its reason instead, so a bad
response never replaces good data.

The functions take the issues of usable searches, one flat row per issue with
its position in the search (:func:`usable_occurrences`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import times as T
from tracklake.operators import issues as I
from tracklake.operators import pages as P
from tracklake.operators.positions import DEFAULT_BUCKET_WIDTH, number_rows

QUEUE_COLUMNS = [
    "search_id",
    "queue_pos",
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


def usable_occurrences(decoded: DataFrame) -> DataFrame:
    """Issue occurrences of searches whose pages all passed validation."""
    return P.occurrences(decoded).where(~F.col("search_failed"))


def flat_issues(usable: DataFrame, base_url: str = I.DEFAULT_BASE_URL, keep: list[str] | None = None) -> DataFrame:
    """Complete issues of usable searches as flat rows, dates still text."""
    return I.flatten(I.complete(usable), base_url, keep)


def open_rows(usable: DataFrame, base_url: str = I.DEFAULT_BASE_URL, keep: list[str] | None = None) -> DataFrame:
    """Flat rows that pass the open-issue filter, dates parsed, with a ``fault`` column.

    ``fault`` names the first bad value of a row, one that fails its whole
    search: a priority without a name, or a creation or due text that is
    present, not empty and not ISO-8601.  Dates are parsed only after the
    filters, so a bad date on a dropped issue does no harm.
    """
    rows = I.open_filter(flat_issues(usable, base_url, keep))
    return (
        rows.withColumn("created_text", F.col("created"))
        .withColumn("duedate_text", F.col("duedate"))
        .withColumn("created", T.parse_instant(F.col("created_text")))
        .withColumn("duedate", T.parse_local_midnight(F.col("duedate_text")))
        .withColumn(
            "fault",
            F.when(F.col("priority_name_null"), F.lit("null_priority_name"))
            .when(T.is_bad_time_text(F.col("created_text"), F.col("created")), F.lit("bad_created"))
            .when(T.is_bad_time_text(F.col("duedate_text"), F.col("duedate")), F.lit("bad_duedate")),
        )
    )


def value_failures(rows: DataFrame) -> DataFrame:
    """Searches failed by a bad kept value, with the fault of their first such row."""
    return rows.where(F.col("fault").isNotNull()).groupBy("search_id").agg(
        F.min_by("fault", "source_pos").alias("reason")
    )


def build_work_queue(
    usable: DataFrame,
    base_url: str = I.DEFAULT_BASE_URL,
    keep: list[str] | None = None,
    land: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return (queue rows, searches failed by a bad kept value with their reason).

    Queue rows carry :data:`QUEUE_COLUMNS`, ``source_pos`` and ``keep``.
    ``queue_pos`` runs 1..n within a search; it is computed in buckets of
    source positions, so one huge search is never numbered by one task.

    The open rows feed three steps (the bad-value check, the kept rows and
    the bucket counts of the numbering); ``land``, when given, writes them
    once and reads them back so the issue arrays are unnested a single time.
    """
    rows = open_rows(usable, base_url, keep)
    if land is not None:
        rows = land(rows)
    bad_values = value_failures(rows)
    # At most one short row per search, so the open rows stay where they are.
    kept = rows.join(F.broadcast(bad_values), "search_id", "left_anti")
    numbered = number_rows(
        kept,
        by=["search_id"],
        order=[("in_progress", False), ("source_pos", True)],
        buckets=[
            (F.col("in_progress"), False),
            (F.floor(F.col("source_pos") / DEFAULT_BUCKET_WIDTH), True),
        ],
        out="queue_pos",
    )
    return numbered, bad_values


def work_queue(
    usable: DataFrame, base_url: str = I.DEFAULT_BASE_URL, land: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The queue: one row per open issue occurrence of each usable search."""
    queue, _ = build_work_queue(usable, base_url, land=land)
    return queue.select(*QUEUE_COLUMNS)
