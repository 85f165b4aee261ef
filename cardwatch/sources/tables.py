"""Reading the raw input tables and managing the job's working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.schemas import TABLE_SCHEMAS


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC; hours, dates and zone-less timestamps are read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A JSON object that names a field twice is still an object; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Raw topic tables: parsing their payloads is the heaviest per-row work.
MESSAGE_TABLES = {"payment_messages", "alert_messages", "dead_letter_archive"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when one exists.

    Message tables are spread over the session's cores when the scan itself has
    fewer splits (a file with one large row group is read by one task); on a
    cluster, where scans have many splits, this adds nothing.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    return spread(df) if name in MESSAGE_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if it has fewer partitions."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for written tables and checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    session's checkpoint directory, if one was set).  Only a local session with
    nothing configured -- as in tests -- gets a fresh folder of its own; on a
    cluster a missing setting is an error, since a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="cardwatch-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    root = shared_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` once to the shared checkpoint folder and return it.

    The input is persisted while the checkpoint is written, because a reliable
    checkpoint otherwise computes its input twice.  The result survives the loss
    of executors (it is read back from shared storage, not from executor memory).
    """
    shared_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


# Bytes of one batch of rows that Spark hands to Python at a time.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit batches for Python by bytes, as rows with long texts make the default 10,000 rows large."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(key, BATCH_BYTES)


class Workspace:
    """Intermediate tables of one job, written to the shared folder and removed when it ends.

    Written tables cut lineage: a lost executor costs a reread, not a recomputation.
    Use it as a context manager.  What ``keep`` writes stays for the caller; what
    ``save`` writes is deleted on leaving the block, so nothing returned may read it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self.root = new_run_dir(spark, f"{label}-work")
        self.saved = 0
        bound_batches(spark)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error) -> None:
        if self.saved:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def folder(self) -> str:
        """A new folder for a table that lives until the block ends."""
        self.saved += 1
        return f"{self.root}/{self.saved}"

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back; it lives until the block ends."""
        return written(df, self.folder())

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a folder of its own that outlives the block."""
        return written(df, new_run_dir(self.spark, self.label))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back with its own schema."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
