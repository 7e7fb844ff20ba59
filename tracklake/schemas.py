"""Declared schemas of the landed tables.

Reading with a declared schema keeps the plan stable when a file carries
extra columns and lets the parquet reader prune to what a query uses.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SEARCH_PAGES = _struct(
    ("page_id", LongType()),
    ("search_id", LongType()),
    ("project_key", StringType()),
    ("jql", StringType()),
    ("fetched_at", TimestampType()),
    ("start_at", LongType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

STATUS_CATALOGS = _struct(
    ("catalog_id", LongType()),
    ("project_key", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

PROJECT_GROUPS = _struct(
    ("setting_type", StringType()),
    ("project_key", StringType()),
)

STATUS_SETTINGS = _struct(
    ("setting_type", StringType()),
    ("status_name", StringType()),
    ("status_order", LongType()),
    ("target_hours", DoubleType()),
    ("updated_at", TimestampType()),
)

TASK_FAILURES = _struct(
    ("event_id", LongType()),
    ("dag_id", StringType()),
    ("task_id", StringType()),
    ("execution_date", TimestampType()),
    ("try_number", IntegerType()),
    ("exception", StringType()),
    ("logged_at", TimestampType()),
)

DDL_SNAPSHOTS = _struct(
    ("run_seq", IntegerType()),
    ("object_id", StringType()),
    ("object_type", StringType()),
    ("definition", StringType()),
    ("captured_at", TimestampType()),
)

BACKUP_RUNS = _struct(
    ("run_seq", IntegerType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("state", StringType()),
)

ISSUE_CHANGELOG = _struct(
    ("change_id", LongType()),
    ("project_key", StringType()),
    ("issue_key", StringType()),
    ("issue_type", StringType()),
    ("changed_at", TimestampType()),
    ("field", StringType()),
    ("from_value", StringType()),
    ("to_value", StringType()),
)

TABLES = {
    "issue_changelog": ISSUE_CHANGELOG,
    "search_pages": SEARCH_PAGES,
    "status_catalogs": STATUS_CATALOGS,
    "project_groups": PROJECT_GROUPS,
    "status_settings": STATUS_SETTINGS,
    "task_failures": TASK_FAILURES,
    "ddl_snapshots": DDL_SNAPSHOTS,
    "backup_runs": BACKUP_RUNS,
}

# Output of the work queue: the eleven flat issue columns plus the run and position.
WORK_QUEUE = _struct(
    ("search_id", LongType()),
    ("queue_pos", LongType()),
    ("issue_key", StringType()),
    ("issue_link", StringType()),
    ("direction", StringType()),
    ("priority", StringType()),
    ("status", StringType()),
    ("reporter", StringType()),
    ("assignee", StringType()),
    ("created", TimestampType()),
    ("duedate", TimestampNTZType()),
    ("summary", StringType()),
    ("in_progress", IntegerType()),
)
