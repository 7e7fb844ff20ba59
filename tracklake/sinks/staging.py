"""Landing an intermediate result once, in the cluster-shared folder.

A job that reads one expensive intermediate several times (a parsed page
table feeding the queue, its validation and its numbering) lands it as a
parquet table under ``spark.checkpoint.dir`` and reads it back.  That cuts
the lineage, so a lost executor re-reads files instead of re-parsing JSON,
and every later scan is columnar and pruned.

:func:`stage_once` also remembers what it landed: a later job of the same
application that derives the same intermediate from unchanged source files
reads the landed table instead of decoding the sources again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tracklake.config import shared_dir

_landed: dict[tuple, str] = {}


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/staging/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """(path, length, modification time) of every file under ``paths``.

    Listing goes through the Hadoop file system of each path, so it works
    for object stores and HDFS as well as local folders; only metadata is
    read, on the driver.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            entries.append((p, -1, -1))
            continue
        it = fs.listFiles(hp, True)
        while it.hasNext():
            st = it.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(entries))


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file or folder of its file system."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)


def stage_once(spark: SparkSession, name: str, sources: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """Land ``build()`` once per application and set of unchanged source files.

    ``sources`` are the paths ``build`` reads.  When a table of the same
    ``name`` was landed from the same files (same lengths and modification
    times) earlier in this application and is still there, it is read
    back; otherwise ``build()`` is landed afresh.
    """
    key = (spark.sparkContext.applicationId, shared_dir(spark), name, _fingerprint(spark, sources))
    path = _landed.get(key)
    if path is not None and exists(spark, path):
        return spark.read.parquet(path)
    path = f"{shared_dir(spark)}/staging/{name}-{uuid.uuid4().hex}"
    build().write.parquet(path)
    _landed[key] = path
    return spark.read.parquet(path)
