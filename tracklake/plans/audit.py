"""The status audit: live Epic workflow statuses that the settings sheet does not cover.

For each daily catalog fetch the job unnests every project's catalog,
keeps the Epic statuses, tags them with the project's setting groups and
compares them with the settings sheet.  A (date, group) whose catalogs are
unusable is listed as failed instead of reported as clean.  Mismatches are
counted and exported per date; a date without mismatches exports nothing.

Every function takes a session and the folder of landed tables; the
settings sheet is read from ``settings_location`` (a database or a folder),
by default the same folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.config import prepare_session, shared_dir
from tracklake.operators import audit as A
from tracklake.operators import catalogs as C
from tracklake.sinks.staging import stage, stage_once
from tracklake.sinks.tables import TableSet, default_root
from tracklake.sources.landed import read_landed, table_path
from tracklake.sources.warehouse import Warehouse, read_table

DEFAULT_SUBJECT = "Status settings do not match the tracker"
DEFAULT_BODY = "Mismatches found: {n}."


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogs of ``folder`` with their check and issue types, landed once."""
    prepare_session(spark)
    return stage_once(
        spark,
        "status_catalogs_decoded",
        [table_path(folder, "status_catalogs")],
        lambda: C.decode_catalogs(read_landed(spark, folder, "status_catalogs")),
    )


def settings(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """The status settings sheet."""
    return read_table(spark, settings_location or folder, "status_settings")


def groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "project_groups")


# ------------------------------------------------------------------ building blocks


def jdbc_table_scan(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Every row of the settings table, duplicates and nulls included."""
    return settings(spark, folder, settings_location)


def project_group_map(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup of setting type per project, one row per distinct pair."""
    return C.group_map(groups(spark, folder))


def catalog_check(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Check of every distinct catalog: ok, and the first reason it is unusable.

    Unusable catalogs go with their raw body to the table
    ``catalog_quarantine`` in the folder ``tables``.
    """
    published = TableSet(spark, tables or default_root(spark, "status_catalogs", folder))
    published.commit(replace={"catalog_quarantine": catalog_quarantine(spark, folder)})
    return C.check_catalogs(decoded(spark, folder))


def catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogs that are not ok, with their raw body."""
    return decoded(spark, folder).where(~F.col("ok")).select(
        "catalog_id", "project_key", "run_date", "http_status", "reason", F.col("bad_body").alias("body")
    )


def project_status_scan(spark: SparkSession, folder: str, mode: str = "lenient") -> DataFrame:
    """One row per status of each issue type of every usable catalog."""
    return C.scan_statuses(decoded(spark, folder), mode).select(
        "catalog_id", "project_key", "fetched_at", "type_pos", "status_pos", "issue_type", "status_name"
    )


def _epics(spark, folder):
    return C.epic_statuses(C.scan_statuses(decoded(spark, folder)))


def issue_type_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Status rows of issue types named exactly Epic."""
    return _epics(spark, folder).select("catalog_id", "type_pos", "status_pos", "status_name")


def _tagged(spark, folder):
    return C.tag_statuses(_epics(spark, folder), groups(spark, folder))


def status_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Epic statuses of each daily fetch paired with the project's setting types."""
    return _tagged(spark, folder).select("run_date", "status_name", "setting_type")


def status_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged statuses without the rejected and the clarifying status; nulls kept."""
    return A.exclude_status(status_tag(spark, folder), A.REJECTED_STATUS, A.CLARIFYING_STATUS)


def _observed(spark, folder):
    return A.exclude_status(status_tag(spark, folder), A.REJECTED_STATUS)


def settings_left_join(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Observed statuses left-joined to all settings rows, null keys matching."""
    return A.null_safe_left_join(
        _observed(spark, folder), settings(spark, folder, settings_location), A.KEYS, ["status_order", "target_hours"]
    )


def missing_order_filter(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Joined rows without a status order, as (run_date, status_name, setting_type)."""
    return A.missing_order(settings_left_join(spark, folder, settings_location))


def coverage_gaps(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Observed keys left uncovered by the settings, one row per uncovering match."""
    return A.coverage_gaps(_observed(spark, folder), settings(spark, folder, settings_location))


# ------------------------------------------------------------------ the audit


def audit_failures(spark: SparkSession, folder: str) -> DataFrame:
    """(run_date, setting_type, project) whose catalog that day was unusable, with the reason."""
    bad = (
        decoded(spark, folder)
        .where(~F.col("ok"))
        .groupBy("project_key", "run_date")
        .agg(F.min_by("reason", "catalog_id").alias("reason"))
    )
    return bad.join(C.group_map(groups(spark, folder)), "project_key").select(
        "run_date", "setting_type", "project_key", "reason"
    )


def mismatches(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Live Epic statuses not covered by an order in the settings, per date and setting type; nothing is published."""
    observed = _observed(spark, folder).join(
        audit_failures(spark, folder).select("run_date", "setting_type").distinct(),
        ["run_date", "setting_type"],
        "left_anti",
    )
    gaps = A.coverage_gaps(observed, settings(spark, folder, settings_location))
    return A.exclude_status(gaps, A.CLARIFYING_STATUS).select("run_date", "setting_type", "status_name")


def status_audit(
    spark: SparkSession,
    folder: str,
    settings_location: str | Warehouse | None = None,
    tables: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Audit the settings sheet, publish the outcome, and return the mismatches.

    One commit replaces the tables ``status_audit`` (the mismatches) and
    ``audit_failures`` (the dates and groups that couldn't be audited, with
    the reason) in the folder ``tables``.  Then each date with mismatches gets
    its report below ``out_dir``, which the table ``audit_reports`` lists.
    """
    published = TableSet(spark, tables or default_root(spark, "status_audit", folder))
    published.commit(
        replace={"status_audit": mismatches(spark, folder, settings_location), "audit_failures": audit_failures(spark, folder)}
    )
    audit = published.read("status_audit")
    published.commit(replace={"audit_reports": _export(audit, out_dir)})
    return audit


def _counts(spark, folder, audit):
    dates = decoded(spark, folder).select("run_date").distinct()
    per_date = audit.groupBy("run_date").agg(F.count(F.lit(1)).alias("mismatches"))
    return dates.join(per_date, "run_date", "left").select(
        "run_date", F.coalesce("mismatches", F.lit(0)).cast("bigint").alias("mismatches")
    )


def mismatch_count(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Mismatches per run date with catalogs, duplicates included, 0 when clean."""
    return _counts(spark, folder, mismatches(spark, folder, settings_location))


def audit_by_group(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Mismatches and distinct missing statuses per run date and setting type."""
    return (
        mismatches(spark, folder, settings_location)
        .groupBy("run_date", "setting_type")
        .agg(
            F.count(F.lit(1)).alias("mismatches"),
            (F.count_distinct("status_name") + F.max(F.col("status_name").isNull().cast("int"))).alias(
                "distinct_statuses"
            ),
        )
    )


def report_export(
    spark: SparkSession,
    folder: str,
    settings_location: str | Warehouse | None = None,
    out_dir: str | None = None,
    subject: str = DEFAULT_SUBJECT,
    body: str = DEFAULT_BODY,
) -> DataFrame:
    """Export each date's mismatches as a headed CSV folder and return one summary row per date.

    The audit is landed once, so the export and the counts read the same
    rows.  Every call writes under a new run folder (``out_dir``, by
    default under the shared folder), one ``run_date=...`` subfolder per
    date with mismatches; a clean date gets no folder, so no older report
    can look current.
    """
    return _export(stage(mismatches(spark, folder, settings_location), "status_audit"), out_dir, subject, body)


def _export(audit: DataFrame, out_dir: str | None, subject: str = DEFAULT_SUBJECT, body: str = DEFAULT_BODY) -> DataFrame:
    root = out_dir or f"{shared_dir(audit.sparkSession)}/reports"
    run_dir = f"{root.rstrip('/')}/status_audit-{uuid.uuid4().hex}"
    # Status names that differ only in their spaces are what the audit finds, so none are trimmed.
    (
        audit.select("run_date", "status_name", "setting_type")
        .write.partitionBy("run_date")
        .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(run_dir)
    )
    prefix, suffix = body.split("{n}", 1) if "{n}" in body else (body, "")
    return (
        audit.groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "run_date",
            F.lit(subject).alias("subject"),
            F.concat(F.lit(prefix), F.col("row_count").cast("string"), F.lit(suffix)).alias("body"),
            "row_count",
            F.concat(F.lit(run_dir + "/run_date="), F.date_format("run_date", "yyyy-MM-dd")).alias("path"),
        )
    )


# ------------------------------------------------------------------ sheet upkeep


def stale_settings(
    spark: SparkSession, folder: str, run_date: str | None = None, settings_location: str | Warehouse | None = None
) -> DataFrame:
    """Settings rows with no live status of that setting type on ``run_date`` (default: latest fetch date)."""
    tagged = status_tag(spark, folder)
    if run_date is None:
        latest = decoded(spark, folder).agg(F.max("run_date").alias("run_date"))
        live = tagged.join(latest, "run_date")
    else:
        live = tagged.where(F.col("run_date") == F.to_date(F.lit(run_date)))
    live = live.select("status_name", "setting_type").distinct()
    s = settings(spark, folder, settings_location)
    cond = [s[k].eqNullSafe(live[k]) for k in A.KEYS]
    return s.join(live, cond, "left_anti").select("setting_type", "status_name", "status_order")


def status_settings_fixes(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """What to correct in the settings sheet for every status that the audit reports."""
    return A.sheet_fixes(mismatches(spark, folder, settings_location), settings(spark, folder, settings_location))


def settings_duplicate_keys(spark: SparkSession, folder: str, settings_location: str | Warehouse | None = None) -> DataFrame:
    """Settings keys entered more than once, with distinct and null order counts."""
    return (
        settings(spark, folder, settings_location)
        .groupBy("setting_type", "status_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("status_order").alias("orders"),
            F.count(F.when(F.col("status_order").isNull(), 1)).alias("null_orders"),
        )
        .where(F.col("n_rows") > 1)
    )


def catalog_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Epic statuses added to or removed from each project's catalog between consecutive fetches."""
    epics = _epics(spark, folder)
    fetches = C.daily_fetch(epics)
    w = Window.partitionBy("project_key").orderBy("run_date")
    fetches = fetches.select(
        "catalog_id",
        "project_key",
        "run_date",
        F.lag("run_date").over(w).alias("prev_date"),
        F.lead("run_date").over(w).alias("next_date"),
    )
    names = epics.where(F.col("status_name").isNotNull()).select("catalog_id", "status_name").distinct()
    named = names.join(fetches, "catalog_id")
    cur = named.where(F.col("prev_date").isNotNull()).select(
        "project_key", F.col("run_date").alias("pair_date"), "status_name", F.lit(True).alias("in_cur")
    )
    prev = named.where(F.col("next_date").isNotNull()).select(
        "project_key", F.col("next_date").alias("pair_date"), "status_name", F.lit(True).alias("in_prev")
    )
    pairs = fetches.where(F.col("prev_date").isNotNull()).select(
        "project_key", F.col("run_date").alias("pair_date"), "prev_date"
    )
    return (
        cur.join(prev, ["project_key", "pair_date", "status_name"], "full_outer")
        .where(F.col("in_cur").isNull() | F.col("in_prev").isNull())
        .join(pairs, ["project_key", "pair_date"])
        .select(
            "project_key",
            F.col("pair_date").alias("run_date"),
            "status_name",
            F.when(F.col("in_prev").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
            "prev_date",
        )
    )


# ------------------------------------------------ the results stated in SQL
# Plain SQL over the landed tables (registered as views under their names)
# stating what each job returns; tests compare the jobs with it.  A UTC date
# is taken from an instant's epoch microseconds, so the SQL session's time
# zone plays no part.

_SCAN_CTE = """
cat AS (SELECT DISTINCT * FROM status_catalogs),
arr AS (
    SELECT catalog_id, project_key, fetched_at, CAST(CAST(body AS JSON) AS JSON[]) AS types
    FROM cat WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
),
type_rows AS (
    SELECT catalog_id, project_key, fetched_at, generate_subscripts(types, 1) AS type_pos, unnest(types) AS t FROM arr
),
status_lists AS (
    SELECT catalog_id, project_key, fetched_at, type_pos, json_extract_string(t, '$.name') AS issue_type,
           CAST(json_extract(t, '$.statuses') AS JSON[]) AS sts
    FROM type_rows WHERE json_type(json_extract(t, '$.statuses')) = 'ARRAY'
),
scan AS (
    SELECT catalog_id, project_key, fetched_at, CAST(type_pos AS INTEGER) AS type_pos,
           CAST(generate_subscripts(sts, 1) AS INTEGER) AS status_pos, issue_type,
           json_extract_string(unnest(sts), '$.name') AS status_name
    FROM status_lists
)
"""

_TAG_CTE = _SCAN_CTE + """,
epics AS (
    SELECT *, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS run_date FROM scan WHERE issue_type = 'Epic'
),
chosen AS (
    SELECT catalog_id FROM (SELECT DISTINCT catalog_id, project_key, run_date, fetched_at FROM epics)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY project_key, run_date ORDER BY fetched_at DESC, catalog_id) = 1
),
group_map AS (SELECT DISTINCT setting_type, project_key FROM project_groups),
tagged AS (
    SELECT e.run_date, e.status_name, g.setting_type
    FROM epics e JOIN chosen c ON c.catalog_id = e.catalog_id JOIN group_map g ON g.project_key = e.project_key
),
observed AS (SELECT * FROM tagged WHERE status_name IS DISTINCT FROM 'Отклоненные'),
gaps AS (
    SELECT o.run_date, o.status_name, o.setting_type
    FROM observed o LEFT JOIN status_settings s
      ON o.status_name IS NOT DISTINCT FROM s.status_name AND o.setting_type IS NOT DISTINCT FROM s.setting_type
    WHERE s.status_order IS NULL
),
unusable AS (
    SELECT DISTINCT project_key, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS run_date FROM cat
    WHERE http_status <> 200 OR NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'ARRAY'
       OR NOT COALESCE(list_bool_and(list_transform(CAST(CAST(body AS JSON) AS JSON[]), lambda x: json_type(x) = 'OBJECT')), TRUE)
),
failed AS (SELECT DISTINCT u.run_date, g.setting_type FROM unusable u JOIN group_map g ON g.project_key = u.project_key),
audit AS (
    SELECT g.run_date, g.setting_type, g.status_name FROM gaps g
    WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.run_date = g.run_date AND f.setting_type = g.setting_type)
      AND g.status_name IS DISTINCT FROM 'Уточнение условий'
)
"""

PROJECT_STATUS_SCAN_SQL = "WITH " + _SCAN_CTE + "SELECT * FROM scan"

ISSUE_TYPE_FILTER_SQL = "WITH " + _SCAN_CTE + """
SELECT catalog_id, type_pos, status_pos, status_name FROM scan WHERE issue_type = 'Epic'
"""

STATUS_TAG_SQL = "WITH " + _TAG_CTE + "SELECT run_date, status_name, setting_type FROM tagged"

COVERAGE_GAPS_SQL = "WITH " + _TAG_CTE + "SELECT run_date, status_name, setting_type FROM gaps"

STATUS_AUDIT_SQL = "WITH " + _TAG_CTE + "SELECT run_date, setting_type, status_name FROM audit"

MISMATCH_COUNT_SQL = "WITH " + _TAG_CTE + """,
dates AS (SELECT DISTINCT CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS run_date FROM status_catalogs)
SELECT d.run_date, CAST(COUNT(a.run_date) AS BIGINT) AS mismatches
FROM dates d LEFT JOIN audit a ON a.run_date = d.run_date GROUP BY d.run_date
"""

PROJECT_GROUP_MAP_SQL = "SELECT DISTINCT setting_type, project_key FROM project_groups"

SETTINGS_DUPLICATE_KEYS_SQL = """
SELECT setting_type, status_name, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT status_order) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE status_order IS NULL) AS BIGINT) AS null_orders
FROM status_settings GROUP BY setting_type, status_name HAVING COUNT(*) > 1
"""

CATALOG_CHECK_SQL = """
WITH cat AS (SELECT DISTINCT * FROM status_catalogs),
judged AS (
    SELECT catalog_id, project_key, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS run_date,
        CASE
            WHEN http_status <> 200 THEN 'http_status'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(CAST(body AS JSON)) <> 'ARRAY'
              OR NOT COALESCE(list_bool_and(list_transform(CAST(CAST(body AS JSON) AS JSON[]), lambda x: json_type(x) = 'OBJECT')), TRUE)
                THEN 'not_array'
            WHEN NOT COALESCE(list_bool_or(list_transform(CAST(CAST(body AS JSON) AS JSON[]),
                                                          lambda x: json_extract_string(x, '$.name') = 'Epic')), FALSE)
                THEN 'no_epic'
        END AS reason
    FROM cat
)
SELECT catalog_id, project_key, run_date, reason IS NULL OR reason = 'no_epic' AS ok, reason FROM judged
"""

STATUS_EXCLUSION_SQL = "WITH " + _TAG_CTE + """
SELECT run_date, status_name, setting_type FROM tagged
WHERE status_name IS DISTINCT FROM 'Отклоненные' AND status_name IS DISTINCT FROM 'Уточнение условий'
"""

SETTINGS_LEFT_JOIN_SQL = "WITH " + _TAG_CTE + """
SELECT o.run_date, o.status_name, o.setting_type, s.status_order, s.target_hours
FROM observed o LEFT JOIN status_settings s
  ON o.status_name IS NOT DISTINCT FROM s.status_name AND o.setting_type IS NOT DISTINCT FROM s.setting_type
"""

JDBC_TABLE_SCAN_SQL = "SELECT setting_type, status_name, status_order, target_hours, updated_at FROM status_settings"

AUDIT_BY_GROUP_SQL = "WITH " + _TAG_CTE + """
SELECT run_date, setting_type, CAST(COUNT(*) AS BIGINT) AS mismatches,
       CAST(COUNT(DISTINCT status_name) + MAX(CASE WHEN status_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_statuses
FROM audit GROUP BY run_date, setting_type
"""

AUDIT_FAILURES_SQL = """
WITH cat AS (SELECT DISTINCT * FROM status_catalogs),
bad AS (
    SELECT catalog_id, project_key, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS run_date,
        CASE
            WHEN http_status <> 200 THEN 'http_status'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(CAST(body AS JSON)) <> 'ARRAY'
              OR NOT COALESCE(list_bool_and(list_transform(CAST(CAST(body AS JSON) AS JSON[]),
                                                           lambda x: json_type(x) = 'OBJECT')), TRUE)
                THEN 'not_array'
        END AS reason
    FROM cat
),
first_bad AS (
    SELECT project_key, run_date, arg_min(reason, catalog_id) AS reason FROM bad WHERE reason IS NOT NULL
    GROUP BY project_key, run_date
),
group_map AS (SELECT DISTINCT setting_type, project_key FROM project_groups)
SELECT b.run_date, g.setting_type, b.project_key, b.reason
FROM first_bad b JOIN group_map g ON g.project_key = b.project_key
"""

CATALOG_STATUS_HISTORY_SQL = "WITH " + _TAG_CTE + """,
fetches AS (
    SELECT c.catalog_id, e.project_key, e.run_date,
           LAG(e.run_date) OVER (PARTITION BY e.project_key ORDER BY e.run_date) AS prev_date
    FROM chosen c JOIN (SELECT DISTINCT catalog_id, project_key, run_date FROM epics) e ON e.catalog_id = c.catalog_id
),
names AS (
    SELECT DISTINCT f.project_key, f.run_date, f.prev_date, e.status_name
    FROM fetches f JOIN epics e ON e.catalog_id = f.catalog_id WHERE e.status_name IS NOT NULL
),
cur AS (SELECT * FROM names WHERE prev_date IS NOT NULL),
prev AS (
    SELECT f.project_key, f.run_date, f.prev_date, n.status_name
    FROM fetches f JOIN names n ON n.project_key = f.project_key AND n.run_date = f.prev_date
)
SELECT COALESCE(c.project_key, p.project_key) AS project_key, COALESCE(c.run_date, p.run_date) AS run_date,
       COALESCE(c.status_name, p.status_name) AS status_name,
       CASE WHEN p.status_name IS NULL THEN 'added' ELSE 'removed' END AS change,
       COALESCE(c.prev_date, p.prev_date) AS prev_date
FROM cur c FULL OUTER JOIN prev p
  ON p.project_key = c.project_key AND p.run_date = c.run_date AND p.status_name = c.status_name
WHERE c.status_name IS NULL OR p.status_name IS NULL
"""

CATALOG_QUARANTINE_SQL = """
WITH checks AS (""" + CATALOG_CHECK_SQL + """),
cat AS (SELECT DISTINCT * FROM status_catalogs)
SELECT c.catalog_id, c.project_key, c.run_date, t.http_status, c.reason, t.body
FROM checks c JOIN cat t ON t.catalog_id = c.catalog_id WHERE NOT c.ok
"""

STATUS_SETTINGS_FIXES_SQL = "WITH " + _TAG_CTE + """,
plain AS (
    SELECT setting_type, status_name, lower(regexp_replace(trim(status_name, ' '), ' +', ' ', 'g')) AS plain FROM status_settings
),
judged AS (
    SELECT a.*,
        EXISTS (SELECT 1 FROM status_settings s WHERE s.setting_type IS NOT DISTINCT FROM a.setting_type
                AND s.status_name IS NOT DISTINCT FROM a.status_name) AS listed,
        (SELECT min(p.status_name) FROM plain p WHERE p.setting_type IS NOT DISTINCT FROM a.setting_type
         AND p.plain = lower(regexp_replace(trim(a.status_name, ' '), ' +', ' ', 'g'))) AS near
    FROM (SELECT DISTINCT run_date, setting_type, status_name FROM audit) a
)
SELECT run_date, setting_type, status_name,
       CASE WHEN listed THEN 'no_order' WHEN near IS NOT NULL THEN 'misspelt' ELSE 'missing' END AS fault,
       CASE WHEN NOT listed THEN near END AS sheet_name
FROM judged
"""

STALE_SETTINGS_SQL = "WITH " + _TAG_CTE + """
SELECT s.setting_type, s.status_name, s.status_order FROM status_settings s
WHERE NOT EXISTS (
    SELECT 1 FROM tagged t
    WHERE t.run_date = (SELECT max(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) FROM status_catalogs)
      AND t.status_name IS NOT DISTINCT FROM s.status_name AND t.setting_type IS NOT DISTINCT FROM s.setting_type
)
"""
