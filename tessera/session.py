"""Session helpers: a UTC session for jobs and the shared folder for durable state."""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete shuffle files at the end of a query.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's bound for the rows that go to a Python worker at once, which else are 10,000 texts of any length.
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
#: The folders of the tables that ``saved`` wrote, while somebody holds them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, stored tables and models.

    It is the cluster's ``spark.checkpoint.dir``, which every executor can reach. Only a
    local-mode session without that setting gets a fresh private folder, so that tests and
    single-machine runs work; a cluster session without it is an error.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "tessera", purpose, uuid.uuid4().hex)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the table instead of repeating the work, also after executors are lost. So the shuffle files
    behind it go as soon as it is written, and a job of many steps needs no more disk than its largest one and the tables.
    Rows go to Python workers in batches of about two megabytes, so the memory of a task does not follow the length of texts.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    before = {key: spark.conf.get(key, None) for key in (_CLEANUP, _BATCH)}
    spark.conf.set(_CLEANUP, "true")
    spark.conf.set(_BATCH, "2m")
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    table = spark.read.parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned in this process, once no later step reads them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
