"""tracklake: issue-tracker and warehouse-operations jobs on Spark DataFrames.

The library turns landed tracker search pages, project status catalogs,
job failure events and warehouse definition dumps into the tables a data
team publishes: an ordered work queue, a status-settings audit, bounded
failure alerts and a schema change history.  Every job is a composition of
DataFrame operations that Catalyst plans; I/O stays at the edges
(``sources`` and ``sinks``).
"""

__all__ = ["config", "schemas"]
