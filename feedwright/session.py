"""Session settings, table loading and the shared work folder.

Jobs that publish files (exports, run logs, outboxes, stream checkpoints)
write under one shared folder: the one the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "feedwright", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs rely on.

    UTC session time zone (timestamps are UTC instants), adaptive execution
    with skew-join splitting and partition coalescing, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def kept(frame: DataFrame) -> DataFrame:
    """``frame``, kept by the executors once computed, in as few partitions as its size needs.

    By default Spark keeps every shuffle partition, however small. Each later
    shuffle then writes a piece for every pair of partitions, which takes longer
    than the work itself.
    """
    conf, name = frame.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return frame.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(name, before)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for published outputs and job state.

    Read from ``spark.checkpoint.dir`` (or the folder registered with
    ``setCheckpointDir``). A local-mode session without either gets a new
    temporary folder, registered as its checkpoint folder so later calls
    find it; a cluster session without one is a configuration error.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        # setCheckpointDir registers a unique subfolder; its parent is ours
        return registered.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="feedwright-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def dataset_key(tables_dir: str) -> str:
    """Short stable name of an input dataset, for its state folders."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def new_run_id() -> str:
    """A sortable id that is unique per run: UTC time plus a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def new_run_folder(root: str, run_id: str | None = None) -> str:
    """``<root>/run=<id>``: every run publishes into a folder of its own."""
    return f"{root.rstrip('/')}/run={run_id or new_run_id()}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str | None) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    if not path:
        return False
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
