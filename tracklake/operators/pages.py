"""Landed search pages: de-duplication, decoding, validation and paging.

A landed page row holds the raw response text of one request of a paged
issue search.  Rows equal in ``page_id`` are copies of one landing, so a
page is de-duplicated by ``page_id`` alone.  :func:`decode_pages` then
parses each distinct body once and extracts what every later step needs:
the paging fields, the validation reason and the issues as an array of
typed structs.  Jobs land that page table once (:func:`landed_pages`) and
read it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import json as J
from tracklake.operators import issues as I
from tracklake.operators.positions import running_offset
from tracklake.sinks.staging import stage

# Offsets per bucket when counting issues over the pages of one search;
# pages hold 50 to 250 issues, so a bucket spans at most a few hundred
# thousand page rows.
PAGE_BUCKET_WIDTH = 1 << 26


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per ``page_id``; repeated landings count once.

    The pages are hash-partitioned by page_id into the session's configured
    number of shuffle partitions, which serves the de-duplication and fixes
    the parallelism of the JSON decoding that follows: the raw bodies are
    small next to what parsing them costs, so letting adaptive execution
    coalesce this shuffle by bytes would leave the decoding to a few tasks.
    """
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(n, "page_id").dropDuplicates(["page_id"])


def _reason(http_status, is_object, total, max_results, issues_present):
    return (
        F.when(http_status != 200, F.lit("http_status"))
        .when(~is_object, F.lit("not_json"))
        .when(total.isNull() | max_results.isNull() | ~issues_present, F.lit("error_body"))
        .when((max_results == 0) & (total > 0), F.lit("zero_page_size"))
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct page with its body decoded.

    Columns: the page's landing columns (without ``body``), ``parsed``
    (valid JSON), ``is_object`` (a JSON object), ``start_at_body``,
    ``max_results``, ``total`` (JSON numbers, null when absent or null),
    ``n_issues`` (length of ``issues`` when it is an array), ``reason``
    (why the page is unusable, null when usable), ``bad_body`` (the raw
    text of an unusable page, for quarantine) and ``issues`` (the issue
    elements as structs from :func:`tracklake.operators.issues.extract`).
    """
    doc = J.parse(F.col("body"))
    decoded = distinct_pages(pages).select(
        "page_id",
        "search_id",
        "project_key",
        "jql",
        "fetched_at",
        "start_at",
        "http_status",
        "body",
        doc.alias("doc"),
    )
    is_object = J.is_json_object_text(F.col("body"), F.col("doc"))
    staged = decoded.select(
        "*",
        F.col("doc").isNotNull().alias("parsed"),
        is_object.alias("is_object"),
    ).select(
        "*",
        F.when(F.col("is_object"), J.get_as(F.col("doc"), "$.startAt", "bigint")).alias("start_at_body"),
        F.when(F.col("is_object"), J.get_as(F.col("doc"), "$.maxResults", "bigint")).alias("max_results"),
        F.when(F.col("is_object"), J.get_as(F.col("doc"), "$.total", "bigint")).alias("total"),
        F.when(F.col("is_object"), J.present(J.get(F.col("doc"), "$.issues"))).alias("issues_present"),
        F.when(F.col("is_object"), J.get_as(F.col("doc"), "$.issues", "array<variant>")).alias("issue_docs"),
    )
    reason = _reason(
        F.col("http_status"),
        F.col("is_object"),
        F.col("total"),
        F.col("max_results"),
        F.coalesce(F.col("issues_present"), F.lit(False)),
    )
    return staged.select(
        "page_id",
        "search_id",
        "project_key",
        "jql",
        "fetched_at",
        "start_at",
        "http_status",
        "parsed",
        "is_object",
        "start_at_body",
        "max_results",
        "total",
        F.size("issue_docs").alias("n_issues_raw"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("bad_body"),
        F.transform("issue_docs", lambda iv, i: I.extract(iv, i)).alias("issues"),
    ).withColumn("n_issues", F.when(F.col("n_issues_raw") >= 0, F.col("n_issues_raw")).cast("int")).drop(
        "n_issues_raw"
    )


def landed_pages(pages: DataFrame) -> DataFrame:
    """Decode the pages once and land the page table in the shared folder."""
    return stage(decode_pages(pages), "search_pages_decoded")


def check_pages(decoded: DataFrame) -> DataFrame:
    """Validation of every distinct page; ``search_failed`` marks all pages of a search with a bad page.

    Columns: page_id, search_id, start_at, ok, reason, search_failed,
    plus ``http_status`` and ``bad_body`` for the quarantine table.
    """
    checked = decoded.select(
        "page_id", "search_id", "start_at", "http_status", "reason", "bad_body",
        F.col("reason").isNull().alias("ok"),
    )
    failed = checked.groupBy("search_id").agg(F.max(~F.col("ok")).alias("search_failed"))
    return checked.join(failed, "search_id").select(
        "page_id", "search_id", "start_at", "ok", "reason", "search_failed", "http_status", "bad_body"
    )


def failed_searches(decoded: DataFrame) -> DataFrame:
    """``search_id`` and the reason of its first unusable page (lowest page_id)."""
    return (
        decoded.where(F.col("reason").isNotNull())
        .groupBy("search_id")
        .agg(F.min_by("reason", "page_id").alias("reason"))
        .select("search_id", F.concat(F.lit("page:"), F.col("reason")).alias("reason"))
    )


def occurrences(decoded: DataFrame) -> DataFrame:
    """One row per issue element of every page whose body has an issues array.

    Pages of a search are ordered by (start_at, page_id) and issues by
    array position; ``source_pos`` is the 1-based position in that order
    within the search.  ``search_failed`` marks the issues of searches that an
    unusable page fails.  The running issue count per search is computed on
    page metadata in offset buckets, so no task holds a whole search.

    All that comes from other pages is gathered per page first.  The issues
    are then joined once, by a hash join that never sorts them.
    """
    with_issues = decoded.where(F.col("n_issues").isNotNull())
    offsets = running_offset(
        with_issues.select("search_id", "page_id", "start_at", "n_issues"),
        by=["search_id"],
        order=[("start_at", True), ("page_id", True)],
        size="n_issues",
        buckets=[(F.floor(F.col("start_at") / PAGE_BUCKET_WIDTH), True)],
        out="page_offset",
    )
    failed = failed_searches(decoded).select("search_id", F.lit(True).alias("failed"))
    places = offsets.join(failed, "search_id", "left").select(
        "page_id", "page_offset", F.coalesce("failed", F.lit(False)).alias("search_failed")
    )
    return (
        with_issues.join(places.hint("shuffle_hash"), "page_id")
        .select(
            "search_id",
            "page_id",
            "start_at",
            "project_key",
            "jql",
            "fetched_at",
            "page_offset",
            "search_failed",
            F.explode("issues").alias("i"),
        )
        .select(
            "search_id",
            (F.col("page_offset") + F.col("i.array_pos") + 1).cast("bigint").alias("source_pos"),
            "page_id",
            "start_at",
            "project_key",
            "jql",
            "fetched_at",
            "i.*",
            "search_failed",
        )
    )


def first_pages(decoded: DataFrame) -> DataFrame:
    """Per search, its first page (offset 0, lowest page_id) and what it reports.

    ``first_total`` and ``first_max_results`` are null when the page is
    missing or not JSON.
    """
    return (
        decoded.where(F.col("start_at") == 0)
        .groupBy("search_id")
        .agg(F.min_by(F.struct("total", "max_results", "parsed"), "page_id").alias("first"))
        .select(
            "search_id",
            F.when(F.col("first.parsed"), F.col("first.total")).alias("first_total"),
            F.when(F.col("first.parsed"), F.col("first.max_results")).alias("first_max_results"),
        )
    )


def plan_offsets(decoded: DataFrame) -> DataFrame:
    """Planned page offsets of each search, as the tracker's paging defines them.

    Offsets are 0, M, 2M, ... while below the first page's total T, with M
    the page size the server reported there (not the size requested).
    Offset 0 alone when T is 0 or the first page is missing or not JSON.
    M = 0 with T > 0 would page forever, so the job fails.  Attaches the
    lowest landed page_id for each offset.
    """
    searches = decoded.groupBy("search_id").agg(F.min("project_key").alias("project_key"))
    zero_step = (F.col("first_max_results") == 0) & (F.col("first_total") > 0)
    single = (
        F.col("first_total").isNull()
        | F.col("first_max_results").isNull()
        | (F.col("first_total") <= 0)
        | (F.col("first_max_results") <= 0)
    )
    planned = (
        searches.join(first_pages(decoded), "search_id", "left")
        .withColumn(
            "n_planned",
            F.when(zero_step, F.raise_error(F.lit("a search reports page size 0 with a positive total")))
            .when(single, F.lit(1))
            .otherwise(F.ceil(F.col("first_total") / F.col("first_max_results")))
            .cast("bigint"),
        )
        .select(
            "search_id",
            "project_key",
            "first_total",
            F.coalesce(F.col("first_max_results"), F.lit(0)).alias("step"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_planned") - 1)).alias("k"),
        )
        .select("search_id", "project_key", "first_total", (F.col("k") * F.col("step")).alias("start_at"))
    )
    landed = decoded.groupBy("search_id", "start_at").agg(F.min("page_id").alias("page_id"))
    return planned.join(landed, ["search_id", "start_at"], "left").select(
        "search_id",
        "start_at",
        "page_id",
        F.col("page_id").isNotNull().alias("landed"),
        "project_key",
        "first_total",
    )
