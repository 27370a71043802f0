"""Session defaults and the shared working folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest number of rows of a lookup table that is shipped to every executor
# as a broadcast. Beyond it, lookups fall back to a shuffled equi-join.
BROADCAST_ROW_LIMIT = 2_000_000

# Default micro-batch cadence of the streaming jobs.
DEFAULT_TRIGGER = "10 seconds"


def build_session(app_name: str = "loglens", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Create or fetch a session with the settings the jobs are written for.

    On a cluster, leave ``master`` unset so spark-submit decides. Streaming
    state (one entry per endpoint, country or window) is kept in RocksDB,
    off the JVM heap, because endpoint keys with query strings grow without
    bound.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach. Only when the setting
    is absent and Spark runs in local mode is a fresh local folder taken and
    registered, so that a laptop or test run works without setup.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="loglens-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        # Some deployments refuse runtime changes of core settings; the
        # context's checkpoint folder set above is what the jobs read.
        pass
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
