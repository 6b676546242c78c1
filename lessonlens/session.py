"""Session construction and the shared storage locations jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time, and a fixed UTC zone keeps date texts and
# window boundaries independent of the machine a task lands on.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state on local disk (RocksDB) rather than on the JVM heap, so
    # large window and key states do not press on executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "lessonlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``; when the session has none, fall back
    to a folder inside the session's warehouse, which is shared storage on a
    cluster.  The RDD checkpoint directory is aligned with it so that
    ``DataFrame.checkpoint()`` writes there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where managed output tables live: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Stable location of an output table that each run replaces."""
    return f"{warehouse_root(spark)}/lessonlens/{name}"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, empty location for one run of a stateful job.

    Incremental jobs (merges, streams with checkpoints) keep state between
    runs at a location the caller chooses; when the caller has none, each run
    gets its own folder under the checkpoint root so runs never mix.
    """
    return f"{checkpoint_root(spark)}/lessonlens-runs/{name}-{uuid.uuid4().hex[:12]}"


def model_location(spark: SparkSession, name: str, trained_on: str) -> str:
    """Where a fitted model is kept, keyed by the version of the data it was trained on.

    Models of different inputs never overwrite each other, and a scoring job
    finds only a model fitted on its own inputs as they are now.
    """
    tag = hashlib.md5(trained_on.rstrip("/").encode()).hexdigest()[:10]
    return f"{warehouse_root(spark)}/lessonlens/models/{name}-{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
