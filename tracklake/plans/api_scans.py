"""Landing tables of the tracker's web API: search pages and status catalogs.

Both jobs ask a service for everything in parallel and write the responses to
a landing folder, from which the other jobs read.  Error pages and broken
bodies land as they came; judging them is the other jobs' business.  Without a
live service the jobs replay the responses recorded in ``folder``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.config import prepare_session, shared_dir
from tracklake.functions import json as J
from tracklake.functions import times as T
from tracklake.schemas import TABLES
from tracklake.sinks.staging import stage
from tracklake.sources.landed import read_landed, table_path
from tracklake.sources.tracker import RecordedCatalogs, RecordedPages, TrackerApi


def _land(responses: DataFrame, landing: str | None, name: str) -> DataFrame:
    """Append responses to the landing table ``name`` and return the table."""
    spark = responses.sparkSession
    landing = landing or f"{shared_dir(spark)}/landed-{uuid.uuid4().hex}"
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields]
    responses.select(*columns).write.mode("append").parquet(table_path(landing, name))
    return read_landed(spark, landing, name)


def all_pages(searches: DataFrame, service: TrackerApi | RecordedPages) -> DataFrame:
    """Every page of each search (search_id, project_key, jql).

    The first page tells the total and the page size that the server really
    uses; the other offsets follow from them and are asked for at once.  A
    first response that isn't a JSON object with both numbers stays alone.
    """
    first = stage(service.pages(searches.withColumn("start_at", F.lit(0).cast("bigint"))), "first-pages")
    told = first.select("search_id", "project_key", "jql", "body", J.parse(F.col("body")).alias("doc"))
    sized = told.where(J.is_json_object_text(F.col("body"), F.col("doc"))).select(
        "search_id", "project_key", "jql",
        J.number_value(J.get(F.col("doc"), "$.total")).alias("total"), J.number_value(J.get(F.col("doc"), "$.maxResults")).alias("size"),
    )
    following = F.explode(F.sequence(F.col("size"), F.col("total") - 1, F.col("size")))
    later = sized.where("size > 0 and total > size").select("search_id", "project_key", "jql", following.alias("start_at"))
    return first.unionByName(service.pages(later))


def search_pages_api_scan(
    spark: SparkSession,
    folder: str | None = None,
    api: TrackerApi | None = None,
    queries: dict[str, str] | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Run tracker searches page by page in parallel and return the landing table.

    ``queries`` maps a project to the text of its search; each run of one
    gets a new search_id.  Without an ``api`` every search recorded in
    ``folder`` is replayed.  Pages are appended to ``landing``, by default a
    new folder, which the issue jobs take as their own ``folder``.
    """
    prepare_session(spark)
    if api is None:
        service = RecordedPages(read_landed(spark, folder, "search_pages"))
        searches = service.searches()
    else:
        service = api
        run = uuid.uuid4().int >> 66
        rows = [(run + i, project, jql) for i, (project, jql) in enumerate((queries or {}).items())]
        searches = spark.createDataFrame(rows, "search_id bigint, project_key string, jql string")
    return _land(all_pages(searches, service), landing, "search_pages")


def status_catalogs_api_scan(
    spark: SparkSession,
    folder: str,
    api: TrackerApi | None = None,
    projects: list[str] | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Fetch the status catalog of every audited project in parallel and return the landing table with its dates.

    A project is asked for once, however many setting groups name it.  The
    projects are those of the setting groups in ``folder`` unless given.
    Without an ``api`` every day recorded in ``folder`` is replayed.
    """
    prepare_session(spark)
    if projects is not None:
        asked = spark.createDataFrame([(p,) for p in projects], "project_key string")
    else:
        asked = read_landed(spark, folder, "project_groups").select("project_key")
    service = api or RecordedCatalogs(read_landed(spark, folder, "status_catalogs"))
    landed = _land(service.catalogs(asked.where("project_key is not null").distinct()), landing, "status_catalogs")
    return landed.select(T.utc_date(F.col("fetched_at")).alias("run_date"), "project_key", "catalog_id", "fetched_at", "http_status", "body")


# ------------------------------------------------ the results stated in SQL

SEARCH_PAGES_API_SCAN_SQL = """
WITH pages AS (SELECT DISTINCT * FROM search_pages),
answers AS (SELECT * FROM pages QUALIFY row_number() OVER (PARTITION BY search_id, start_at ORDER BY page_id) = 1),
firsts AS (
    SELECT search_id,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS doc
    FROM answers WHERE start_at = 0
),
sized AS (
    SELECT search_id,
           CASE WHEN json_type(doc->'$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(doc->>'$.total' AS BIGINT) END AS total,
           CASE WHEN json_type(doc->'$.maxResults') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(doc->>'$.maxResults' AS BIGINT) END AS size
    FROM firsts
)
SELECT a.page_id, a.search_id, a.project_key, a.jql, a.fetched_at, a.start_at, a.http_status, a.body
FROM answers a LEFT JOIN sized s USING (search_id)
WHERE a.start_at = 0 OR (s.size > 0 AND a.start_at > 0 AND a.start_at < s.total AND a.start_at % s.size = 0)
"""

STATUS_CATALOGS_API_SCAN_SQL = """
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS run_date, project_key, catalog_id, fetched_at, http_status, body
FROM (SELECT DISTINCT * FROM status_catalogs)
WHERE project_key IN (SELECT project_key FROM project_groups WHERE project_key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY project_key, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) ORDER BY fetched_at DESC, catalog_id) = 1
"""
