"""Session helpers: the UTC clock, the shared work folder and the number of tasks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Render and bucket ``_utc`` columns in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    This is ``spark.checkpoint.dir`` as the session names it.  Only a local
    session without one gets a fresh temporary folder, so a cluster job never
    writes to a machine-local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="metriclake-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run's tables."""
    return f"{shared_folder(spark)}/metriclake/{label}-{uuid.uuid4().hex[:12]}"


def dealt_out(df: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt out by ``columns`` to as many tasks as the session has shuffle partitions.

    Without a number Spark merges partitions until each has 64 MB as
    compressed.  Readings compress so well that these take over 1 GB of a task's
    memory to sort or count.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


# Session settings for large runs.  Adaptive execution re-plans joins from
# measured sizes (so small sides are broadcast only when they are small),
# splits skewed join and rebalance partitions, and coalesces small shuffle
# partitions; input splits and shuffle targets are sized so a task's data
# fits comfortably in executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply :data:`CLUSTER_SETTINGS`; ``shuffle_partitions`` sets the initial shuffle width.

    With adaptive coalescing the initial width can be generous (a few times
    the cluster's cores); Spark merges what turns out small.
    """
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark
