"""Session settings and the shared checkpoint folder.

The jobs rely on adaptive query execution to coalesce small shuffle partitions and to split
skewed join partitions at run time, on top of the explicit hot-key handling in the operators.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Broadcast is only requested explicitly for sides with a proven size bound.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # Start wide and let adaptive execution coalesce: a 100 TB scan of 256 MB splits gives
    # about 400,000 map tasks, and reduce partitions settle near 128 MB each.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    # Keyed streaming state (first arrival per claim) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "claimsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    The jobs never invent one: on a cluster it must be a shared file system path.
    """
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if jsc_dir:
        return jsc_dir
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared file system to name; its own temporary
        # folder is shared by all of its executor threads.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimsight-ckpt-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a shared path "
        "(or call SparkContext.setCheckpointDir) before running this job.")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for results that later applications continue from.

    Spark keeps the checkpoints of each application in a subfolder of its own; this is the
    folder above them, which ``spark.checkpoint.dir`` names.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)


def materialize(df, name: str = "stage"):
    """Cut a long lineage by writing the rows as a Parquet table in the shared checkpoint
    folder and reading them back.

    The written table survives executor loss (unlike cached or local checkpoints), is
    computed once (an RDD checkpoint recomputes its input unless it is also cached), and
    later scans of it prune columns and push filters down like any Parquet source. Zstandard
    makes it about a quarter smaller than Parquet's default compression.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
