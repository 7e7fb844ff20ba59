"""Landed project status catalogs: validation, unnesting and the daily fetch.

A catalog body is a JSON array of issue types, each with its list of
workflow statuses.  Rows equal in ``catalog_id`` are copies of one landing
and count once.  Bodies are parsed once into variants, so an error page,
an object where the array belongs, or a scalar element are told apart
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions import json as J
from tracklake.functions import times as T

EPIC = "Epic"


def decode_catalogs(catalogs: DataFrame) -> DataFrame:
    """One row per distinct catalog with its check and its issue types.

    Columns: catalog_id, project_key, fetched_at, run_date (UTC), http_status,
    is_array (body is a JSON array), reason, ok, bad_body (raw text of a
    catalog that is not ok) and ``types``: array of structs
    (type_pos, issue_type, statuses: array of (status_pos, status_name)),
    null when the body is not a JSON array.
    """
    doc = J.parse(F.col("body"))
    base = catalogs.dropDuplicates(["catalog_id"]).select(
        "catalog_id", "project_key", "fetched_at", "http_status", "body", doc.alias("doc")
    )
    elements = F.when(J.is_json_array_text(F.col("body"), F.col("doc")), J.elements(F.col("doc")))
    staged = base.select("*", elements.alias("elements"))
    all_objects = F.forall("elements", lambda e: J.is_object(e))
    has_epic = F.exists("elements", lambda e: J.get_as(e, "$.name", "string") == F.lit(EPIC))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(F.col("elements").isNull() | ~all_objects, F.lit("not_array"))
        .when(~F.coalesce(has_epic, F.lit(False)), F.lit("no_epic"))
    )
    types = F.transform(
        "elements",
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("type_pos"),
            J.get_as(e, "$.name", "string").alias("issue_type"),
            F.transform(
                J.get_as(e, "$.statuses", "array<variant>"),
                lambda s, j: F.struct(
                    (j + 1).cast("int").alias("status_pos"),
                    J.get_as(s, "$.name", "string").alias("status_name"),
                ),
            ).alias("statuses"),
        ),
    )
    return staged.select(
        "catalog_id",
        "project_key",
        "fetched_at",
        T.utc_date(F.col("fetched_at")).alias("run_date"),
        "http_status",
        F.col("elements").isNotNull().alias("is_array"),
        reason.alias("reason"),
        (reason.isNull() | (reason == F.lit("no_epic"))).alias("ok"),
        F.when(~(reason.isNull() | (reason == F.lit("no_epic"))), F.col("body")).alias("bad_body"),
        types.alias("types"),
    )


def check_catalogs(decoded: DataFrame) -> DataFrame:
    """The check of every distinct catalog."""
    return decoded.select("catalog_id", "project_key", "run_date", "ok", "reason")


def scan_statuses(decoded: DataFrame, mode: str = "lenient") -> DataFrame:
    """One row per status of each issue type of every usable catalog.

    Usable: HTTP status 200 and a JSON array body.  ``mode="strict"``
    fails the job on a status-200 body that is not a JSON array.
    """
    rows = decoded.where(F.col("http_status") == 200)
    if mode == "strict":
        rows = rows.withColumn(
            "is_array",
            F.when(F.col("is_array"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("catalog body is not a JSON array: catalog_id "), F.col("catalog_id").cast("string")))
            ),
        )
    elif mode != "lenient":
        raise ValueError(f"mode must be 'strict' or 'lenient', not {mode!r}")
    return (
        rows.where(F.col("is_array"))
        .select("catalog_id", "project_key", "fetched_at", "run_date", F.explode("types").alias("t"))
        .select("catalog_id", "project_key", "fetched_at", "run_date", "t.type_pos", "t.issue_type", F.explode("t.statuses").alias("s"))
        .select("catalog_id", "project_key", "fetched_at", "run_date", "type_pos", "s.status_pos", "issue_type", "s.status_name")
    )


def epic_statuses(scanned: DataFrame) -> DataFrame:
    """Rows of issue types named exactly ``Epic``."""
    return scanned.where(F.col("issue_type") == F.lit(EPIC))


def daily_fetch(epics: DataFrame) -> DataFrame:
    """Per (project, UTC date), the catalog with the latest fetch (ties: lowest catalog_id).

    Works on one row per catalog, so the window holds at most a few
    catalogs per project and day.
    """
    catalogs = epics.select("catalog_id", "project_key", "run_date", "fetched_at").distinct()
    w = Window.partitionBy("project_key", "run_date").orderBy(F.col("fetched_at").desc(), F.col("catalog_id").asc())
    return catalogs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def group_map(groups: DataFrame) -> DataFrame:
    """Distinct (setting_type, project_key) pairs of the setting groups."""
    return groups.select("setting_type", "project_key").distinct()


def tag_statuses(epics: DataFrame, groups: DataFrame) -> DataFrame:
    """Epic statuses of each project's daily fetch, paired with every group of the project."""
    chosen = daily_fetch(epics).select("catalog_id")
    return (
        epics.join(chosen, "catalog_id")
        .join(group_map(groups), "project_key")
        .select("run_date", "status_name", "setting_type", "project_key")
    )
