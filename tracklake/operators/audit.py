"""Comparing observed workflow statuses with the settings sheet.

The comparison keeps the semantics of a left merge followed by a null
filter: null keys match null keys, matches multiply rows, and an observed
row matched only to settings with a null order is still reported.  It is
deliberately not an anti-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status names that must match the tracker exactly: the rejected status,
# dropped before the settings join, and the clarifying-terms status,
# dropped after it.
REJECTED_STATUS = "Отклоненные"
CLARIFYING_STATUS = "Уточнение условий"

KEYS = ["status_name", "setting_type"]


def not_equal_keep_null(col: str, value: str) -> Column:
    """True unless ``col`` equals ``value`` exactly; null stays."""
    return ~F.col(col).eqNullSafe(F.lit(value))


def exclude_status(rows: DataFrame, *names: str) -> DataFrame:
    """Drop rows whose status_name is one of ``names``; nulls and variants stay."""
    cond = F.lit(True)
    for n in names:
        cond = cond & not_equal_keep_null("status_name", n)
    return rows.where(cond)


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where null equals null; ``keep`` are the right columns added.

    Each left row gives one row per matching right row, or one row with
    nulls when nothing matches.  Spark plans the null-safe equality as a
    hash or sort-merge join on the keys, so nothing is compared pairwise.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *keep)
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def missing_order(joined: DataFrame, required: str = "status_order", keys: Sequence[str] = ("run_date", *KEYS)) -> DataFrame:
    """Joined rows whose ``required`` value is null, projected to ``keys``."""
    return joined.where(F.col(required).isNull()).select(*keys)


def coverage_gaps(
    observed: DataFrame,
    settings: DataFrame,
    keys: Sequence[str] = KEYS,
    required: str = "status_order",
    carry: Sequence[str] = ("run_date",),
) -> DataFrame:
    """Observed keys the settings leave uncovered, one row per uncovering match.

    An observed row with no match gives one row; with matches, one row
    per match whose ``required`` value is null.
    """
    joined = null_safe_left_join(observed.select(*carry, *keys), settings, keys, [required])
    return missing_order(joined, required, (*carry, *keys))


def plain_name(name: Column) -> Column:
    """A name without differences in case or spaces."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def sheet_fixes(uncovered: DataFrame, settings: DataFrame) -> DataFrame:
    """What is wrong in the settings sheet for each distinct uncovered (run_date, setting_type, status_name).

    ``no_order``: the sheet has the status, but no order for it.
    ``misspelt``: it has the name in other case or spacing, told as
    ``sheet_name``.  ``missing``: it has neither.
    """
    exact = settings.select(*[F.col(k).alias(f"_exact_{k}") for k in KEYS]).distinct().withColumn("_listed", F.lit(True))
    close = settings.where("status_name is not null").groupBy(
        F.col("setting_type").alias("_close_type"), plain_name(F.col("status_name")).alias("_plain")
    ).agg(F.min("status_name").alias("_close"))
    rows = uncovered.select("run_date", "setting_type", "status_name").distinct()
    rows = rows.join(exact, [rows[k].eqNullSafe(exact[f"_exact_{k}"]) for k in KEYS], "left")
    rows = rows.join(close, rows.setting_type.eqNullSafe(close._close_type) & (plain_name(rows.status_name) == close._plain), "left")
    fault = F.when(F.col("_listed"), "no_order").when(F.col("_close").isNotNull(), "misspelt").otherwise("missing")
    return rows.select(
        "run_date", "setting_type", "status_name", fault.alias("fault"), F.when(fault == "misspelt", F.col("_close")).alias("sheet_name")
    )
