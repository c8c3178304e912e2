"""SparkSession setup for the CLI and helpers for reading the configuration of any session."""

import tempfile
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Allow adaptive query execution to resize the partitions of cached batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A load or micro-batch has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("quayline").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def hadoop_path(spark: SparkSession, path: str) -> Any:
    """Convert a path string to a Hadoop ``Path`` object."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str) -> Any:
    """Return the Hadoop ``FileSystem`` for ``path``, for small-file operations that need no Spark job."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
