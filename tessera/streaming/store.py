"""Small storage patterns for incremental jobs: batch-keyed update logs, versioned and partitioned tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path exists and is a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as a file stream; new files in that folder arrive as new batches.

    A single-file table is streamed from ``base_dir`` with a file-name filter. Files count however old
    they are (by default Spark passes over those a week older than the newest), and a micro-batch
    takes ``max_files_per_trigger`` files at most, so a stop repeats no more than that.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = (spark.readStream.schema(schema).option("maxFileAge", "36500d")
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def batch_log_writer(log_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<log_dir>/batch_id=<id>``.

    The partition of a replayed batch is overwritten, so the log holds every batch once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))
    return write


def read_batch_log(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    """All finished batches of an update log, with their ``batch_id``; empty if there are none."""
    logged = StructType([*schema.fields, StructField("batch_id", IntegerType())])
    if path_exists(spark, log_dir):
        return spark.read.schema(logged).parquet(log_dir)
    return spark.createDataFrame([], logged)


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the row from the latest batch of an update log (update-mode output)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class VersionedTable:
    """A table stored as numbered full versions plus a ledger of what each version merged.

    A version folder is written completely before its ledger row, so a stop between the two
    leaves an unreferenced folder that the next run overwrites; readers only see versions
    named in the ledger.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _ledger_dir(self) -> str:
        return f"{self.root}/ledger"

    def ledger(self) -> list[tuple[str, int]]:
        """(item, version) pairs merged so far; one row per merge, a short list."""
        if not path_exists(self.spark, self._ledger_dir()):
            return []
        return [(r["item"], r["version"]) for r in self.spark.read.schema("item string, version int").parquet(
            self._ledger_dir()).collect()]

    def current_version(self) -> int:
        return max((v for _, v in self.ledger()), default=0)

    def read(self) -> DataFrame:
        v = self.current_version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/v={v:06d}")

    def commit(self, df: DataFrame, item: str) -> int:
        v = self.current_version() + 1
        df.write.mode("overwrite").parquet(f"{self.root}/data/v={v:06d}")
        (self.spark.createDataFrame([(item, v)], "item string, version int")
         .write.mode("overwrite").parquet(f"{self._ledger_dir()}/v={v:06d}"))
        return v


class PartitionedTable:
    """A stored table split by whole-number columns, such as year and month, whose partitions are replaced one by one.

    Each commit writes its partitions to a folder of its own and then one ledger row for each of them; readers take
    the latest folder of every partition. So nothing is overwritten, a stopped commit leaves the table as it
    was, and repeating a commit changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, by: Sequence[str]):
        self.spark, self.root, self.schema, self.by = spark, root.rstrip("/"), schema, list(by)

    def _commits(self) -> list[Row]:
        """Number, folder, partitions and scope of all commits, the latest last."""
        if not path_exists(self.spark, f"{self.root}/ledger"):
            return []
        return sorted(self.spark.read.schema("number int, folder string, parts array<string>, all boolean").parquet(
            f"{self.root}/ledger").collect())

    def read(self) -> DataFrame:
        """The rows of the latest folder of every partition."""
        latest: dict[str, str] = {}
        for commit in self._commits():
            if commit["all"]:
                latest.clear()
            latest |= {part: f"{self.root}/data/{commit['folder']}/{part}" for part in commit["parts"]}
        if not latest:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField("commit", StringType())])
        return self.spark.read.schema(stored).option("basePath", f"{self.root}/data").parquet(*latest.values()).select(self.schema.names)

    def commit(self, rows: DataFrame, replace_all: bool = False) -> None:
        """Replace the partitions that ``rows`` has, or the whole table."""
        folder = f"commit={uuid.uuid4().hex}"
        path = f"{self.root}/data/{folder}"
        # Rows of a partition are written together, large ones by several tasks.
        rows.select(self.schema.names).hint("rebalance", *self.by).write.partitionBy(*self.by).parquet(path)
        parts = ["/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(self.by, row, strict=True))
                 for row in self.spark.read.schema(self.schema).parquet(path).select(self.by).distinct().collect()]
        number = max((c["number"] for c in self._commits()), default=0) + 1
        self.spark.createDataFrame([(number, folder, parts, replace_all)], "number int, folder string, parts array<string>, all boolean"
                                   ).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
