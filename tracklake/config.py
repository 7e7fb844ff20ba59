"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Set what every job relies on; each calls this before building its plan.

    Run dates, hourly windows and alert texts are defined on UTC instants.
    JSON objects may repeat a key, in which case its last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state between invocations write under
    this folder.  On a cluster the deployment sets it to a folder every
    executor reaches (HDFS or an object store); the jobs only read it.
    A session running in local mode without the setting (a test, a
    notebook) gets a fresh folder of its own, since there the one machine
    is the whole cluster.  A cluster session without it is an error: a
    machine-local folder would not survive executor loss.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="tracklake-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
