"""Jobs over the issue changelog: flow, time in status, forecasts, and a check of the log itself.

Every function takes a session and the folder of landed tables.  The changelog
has one row per changed field of an issue.  Work is spread by issue key or by
(project, status) and date, never by project alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.config import prepare_session
from tracklake.functions import times as T
from tracklake.operators import catalogs as C
from tracklake.operators.issues import DONE_STATUS
from tracklake.operators.positions import number_rows
from tracklake.plans import searches as S
from tracklake.sinks.tables import TableSet, default_root
from tracklake.sources.landed import read_landed
from tracklake.sources.warehouse import Warehouse, read_table

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changes of issues' statuses; an issue's creation is the first."""
    prepare_session(spark)
    return read_landed(spark, folder, "issue_changelog").where("field = 'status'").dropDuplicates(["change_id"])


def status_flow_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Issues in each project and status at the end of every day, and how many entered that day.

    Only days on which an issue moves give rows per issue: one more where it
    goes, one less where it was.  The counts of a status are the running sum
    of these, carried on over the days without moves.
    """
    changes = status_changes(spark, folder)
    place, order = F.struct("project_key", F.col("to_value").alias("status_name")), F.struct("changed_at", "change_id")
    ends = changes.groupBy("issue_key", T.utc_date(F.col("changed_at")).alias("flow_date")).agg(F.max_by(place, order).alias("now"))
    days = Window.partitionBy("issue_key").orderBy("flow_date")
    moves = ends.withColumn("before", F.lag("now").over(days)).where("NOT now <=> before")
    steps = F.array(
        F.struct(F.col("now").alias("at"), F.lit(1).alias("step")), F.struct(F.col("before").alias("at"), F.lit(-1).alias("step"))
    )
    moved = moves.select("flow_date", F.explode(steps).alias("s")).where("s.at IS NOT NULL").groupBy("flow_date", "s.at.project_key", "s.at.status_name").agg(
        F.sum("s.step").alias("step"), F.count_if(F.col("s.step") > 0).alias("entered")
    )
    last = ends.agg(F.max("flow_date")).first()[0]
    log = Window.partitionBy("project_key", "status_name").orderBy("flow_date")
    levels = moved.select(
        "*", F.sum("step").over(log).alias("issues"), F.coalesce(F.date_sub(F.lead("flow_date").over(log), 1), F.lit(last).cast("date")).alias("until")
    ).where("issues > 0")
    lasting = levels.select("*", F.explode(F.sequence("flow_date", "until")).alias("day"))
    return lasting.select(
        F.col("day").alias("flow_date"), "project_key", "status_name", "issues",
        F.when(F.col("day") == F.col("flow_date"), F.col("entered")).otherwise(F.lit(0)).cast("bigint").alias("entered"),
    )


def changelog_check(spark: SparkSession, folder: str) -> DataFrame:
    """Issues that a search saw in another status than the changelog gives for that moment.

    Sightings and changes of an issue are read in the order of time, so each
    sighting meets the last change before it without a join on ranges.
    """
    seen = S.occurrences(spark, folder).where("key IS NOT NULL AND status IS NOT NULL").select(
        F.col("key").alias("issue_key"), F.col("fetched_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("struct<to_value:string>").alias("logged"), "search_id", "source_pos", F.col("status").alias("seen_status"),
    )
    logged = status_changes(spark, folder).select(
        "issue_key", F.col("changed_at").alias("at"), F.lit(0).alias("kind"), "change_id", F.struct("to_value").alias("logged")
    )
    order = Window.partitionBy("issue_key").orderBy("at", "kind", "change_id")
    both = seen.unionByName(logged, allowMissingColumns=True).withColumn("logged", F.last("logged", ignorenulls=True).over(order))
    return both.where("kind = 1 AND NOT seen_status <=> logged.to_value").select(
        "search_id", "source_pos", "issue_key", "seen_status", F.col("logged.to_value").alias("logged_status"),
        F.when(F.col("logged").isNull(), "no_history").otherwise("differs").alias("reason"),
    )


def status_target_review(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """How long epics stay in each workflow status, against the settings sheet's target.

    The last stay of an epic ends at the last change in the table.  Medians
    are exact: stays are numbered by length, in buckets of an hour, so a
    status that holds many of them is never sorted by one task.
    """
    changes = status_changes(spark, folder)
    last = read_landed(spark, folder, "issue_changelog").agg(F.max(F.unix_micros("changed_at"))).first()[0]
    following = F.lead(F.unix_micros("changed_at")).over(Window.partitionBy("issue_key").orderBy("changed_at", "change_id"))
    stays = changes.where("issue_type = 'Epic'").select(
        "change_id", "project_key", F.col("to_value").alias("status_name"),
        (F.coalesce(following, F.lit(last)) - F.unix_micros("changed_at")).alias("micros"),
    ).where(F.col("status_name") != DONE_STATUS)
    stays = stays.join(C.group_map(read_landed(spark, folder, "project_groups")), "project_key")
    keys = ["setting_type", "status_name"]
    targets = read_table(spark, settings_location or folder, "status_settings").groupBy(*keys).agg(F.min("target_hours").alias("target_hours"))
    hours = F.col("micros") / F.lit(_MICROS_PER_HOUR)
    counted = stays.join(targets, keys, "left").groupBy(*keys).agg(
        F.first("target_hours").alias("target_hours"), F.count(F.lit(1)).alias("stays"),
        F.when(F.first("target_hours").isNotNull(), F.count_if(hours > F.col("target_hours"))).alias("over_target"),
    )
    placed = number_rows(
        stays, by=keys, order=[("micros", True), ("change_id", True)], buckets=[(F.floor(hours), True)], out="place"
    ).join(counted, keys)
    middle = placed.where("place IN ((stays + 1) div 2, stays div 2 + 1)").groupBy(*keys, "target_hours", "stays", "over_target")
    return middle.agg(F.avg(hours).alias("median_hours")).select(*keys, "target_hours", "stays", "median_hours", "over_target")


def queue_forecast(spark: SparkSession, folder: str, window_days: int = 28, tables: str | None = None) -> DataFrame:
    """Publish when each queued issue will likely be done, from its queue's pace over the last ``window_days``.

    The pace counts the issues of a search query that were finished within
    the window before its latest queue.  The table ``queue_forecast`` in the
    folder ``tables`` is replaced once the whole result is computed.
    """
    queue = S.latest_queue(spark, folder).select("jql", "search_id", "queue_pos", "issue_key")
    as_of = queue.select("search_id", "jql").distinct().join(S.run_starts(spark, folder).select("search_id", "run_at"), "search_id")
    as_of = as_of.select("jql", F.unix_micros("run_at").alias("as_of"))
    done = status_changes(spark, folder).where(F.col("to_value") == DONE_STATUS).select("issue_key", F.unix_micros("changed_at").alias("done_at"))
    owned = S.occurrences(spark, folder).where("key IS NOT NULL").select("jql", F.col("key").alias("issue_key")).distinct()
    recent = F.col("done_at").between(F.col("as_of") - window_days * _MICROS_PER_DAY + 1, F.col("as_of"))
    pace = owned.join(done, "issue_key").join(as_of, "jql").where(recent).groupBy("jql").agg(F.count_distinct("issue_key").alias("finished"))
    wait = F.col("queue_pos") * F.lit(float(window_days)) / F.col("finished")
    rows = queue.join(as_of, "jql").join(pace, "jql", "left").withColumn("wait_days", wait)
    expected = T.utc_date(F.timestamp_micros((F.col("as_of") + F.col("wait_days") * _MICROS_PER_DAY).cast("bigint")))
    published = TableSet(spark, tables or default_root(spark, "queue_forecast", folder))
    forecast = rows.select(
        "jql", "queue_pos", "issue_key", F.coalesce("finished", F.lit(0)).cast("bigint").alias("finished"), "wait_days", expected.alias("expected_on")
    )
    published.commit(replace={"queue_forecast": forecast})
    return published.read("queue_forecast")


# ------------------------------------------------ the results stated in SQL

_CHANGES_CTE = """
changes AS (SELECT DISTINCT * FROM issue_changelog WHERE field = 'status')
"""

STATUS_FLOW_DAILY_SQL = "WITH " + _CHANGES_CTE + """,
days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS flow_date
    FROM (SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS d FROM changes)
),
stands AS (
    SELECT flow_date, issue_key, project_key, to_value AS status_name
    FROM days JOIN changes ON CAST(changed_at AT TIME ZONE 'UTC' AS DATE) <= flow_date
    QUALIFY row_number() OVER (PARTITION BY flow_date, issue_key ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT s.flow_date, s.project_key, s.status_name, count(*) AS issues,
       count(*) FILTER (b.issue_key IS NULL OR b.project_key <> s.project_key OR b.status_name IS DISTINCT FROM s.status_name) AS entered
FROM stands s LEFT JOIN stands b ON b.issue_key = s.issue_key AND b.flow_date = s.flow_date - 1
GROUP BY ALL
"""

CHANGELOG_CHECK_SQL = "WITH " + S._PAGES_CTE + "," + _CHANGES_CTE + """,
seen AS (
    SELECT search_id, source_pos, issue_key, json_extract_string(f, '$.status.name') AS seen_status, fetched_at FROM occ
    WHERE issue_key IS NOT NULL AND json_extract_string(f, '$.status.name') IS NOT NULL
),
told AS (
    SELECT s.*, c.change_id, c.to_value FROM seen s LEFT JOIN changes c ON c.issue_key = s.issue_key AND c.changed_at <= s.fetched_at
    QUALIFY row_number() OVER (PARTITION BY s.search_id, source_pos ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT search_id, source_pos, issue_key, seen_status, to_value AS logged_status,
       CASE WHEN change_id IS NULL THEN 'no_history' ELSE 'differs' END AS reason
FROM told WHERE to_value IS DISTINCT FROM seen_status
"""

STATUS_TARGET_REVIEW_SQL = "WITH " + _CHANGES_CTE + """,
stays AS (
    SELECT project_key, to_value AS status_name,
           (epoch_us(coalesce(lead(changed_at) OVER (PARTITION BY issue_key ORDER BY changed_at, change_id),
                              (SELECT max(changed_at) FROM issue_changelog))) - epoch_us(changed_at)) / 3600e6::DOUBLE AS hours
    FROM changes WHERE issue_type = 'Epic'
),
grouped AS (
    SELECT g.setting_type, s.status_name, hours,
           (SELECT min(target_hours) FROM status_settings t WHERE t.setting_type = g.setting_type AND t.status_name = s.status_name) AS target_hours
    FROM stays s JOIN (SELECT DISTINCT setting_type, project_key FROM project_groups) g USING (project_key)
    WHERE status_name <> 'Выполнена'
)
SELECT setting_type, status_name, target_hours, count(*) AS stays, median(hours) AS median_hours,
       CASE WHEN target_hours IS NOT NULL THEN count(*) FILTER (hours > target_hours) END AS over_target
FROM grouped GROUP BY setting_type, status_name, target_hours
"""

QUEUE_FORECAST_SQL = S.WORK_QUEUE_LATEST_SQL.replace("WITH ", "WITH " + _CHANGES_CTE.strip() + ", latest_queue AS (WITH ", 1) + """),
as_of AS (SELECT search_id, min(fetched_at) AS as_of FROM search_pages GROUP BY search_id),
owned AS (
    SELECT DISTINCT p.jql, o.issue_key FROM (""" + S.NESTED_EXPLODE_SQL + """) o JOIN (SELECT DISTINCT page_id, jql FROM search_pages) p USING (page_id)
    WHERE o.issue_key IS NOT NULL
),
pace AS (
    SELECT q.jql, count(DISTINCT o.issue_key) AS finished
    FROM (SELECT DISTINCT jql, search_id FROM latest_queue) q JOIN as_of a USING (search_id) JOIN owned o USING (jql)
    JOIN changes c ON c.issue_key = o.issue_key AND c.to_value = 'Выполнена' AND c.changed_at <= as_of AND c.changed_at > as_of - INTERVAL 28 DAYS
    GROUP BY q.jql
)
SELECT jql, queue_pos, issue_key, coalesce(finished, 0) AS finished, queue_pos * 28.0::DOUBLE / finished AS wait_days,
       CAST(make_timestamp(CAST(floor(epoch_us(as_of) + queue_pos * 28.0::DOUBLE / finished * 86400000000) AS BIGINT)) AS DATE) AS expected_on
FROM latest_queue JOIN as_of USING (search_id) LEFT JOIN pace USING (jql)
"""
