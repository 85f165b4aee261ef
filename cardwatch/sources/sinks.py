"""Writing result tables.

Tables are Parquet folders.  Jobs write to a fresh folder per run (or overwrite
only the date partitions they own), then read the result back, which also cuts
the lineage of long plans.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import materialize


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the stored table."""
    write_table(df, path, "overwrite", partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_missing(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose ``key`` is not stored yet.

    Loading the same input twice adds no row: rows whose key is already in the
    table are skipped by a left-anti join on the key columns, and rows are
    deduplicated on the key within the batch.  This assumes a single writer.
    """
    batch = rows.dropDuplicates(key)
    stored = read_if_exists(spark, path)
    if stored is not None:
        batch = batch.join(stored.select(*key), key, "left_anti")
    batch.write.mode("append").parquet(path)


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``(msg_key, msg_value)`` rows to a topic (needs the Spark Kafka connector)."""
    (messages.selectExpr("msg_key AS key", "msg_value AS value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def jdbc_append_missing(spark: SparkSession, rows: DataFrame, url: str, table: str, key: list[str],
                        batch_size: int = 100, retries: int = 3, properties: dict | None = None) -> None:
    """Insert rows into a database table in batches, skipping keys already stored.

    The stored keys are read back first and removed with an anti join, so a
    retried or repeated run inserts nothing twice (single writer assumed).
    Failed writes are retried up to ``retries`` times.
    """
    props = dict(properties or {})
    try:
        stored = spark.read.jdbc(url, table, properties=props).select(*key)
        rows = rows.join(stored, key, "left_anti")
    except Exception:
        pass
    rows = rows.dropDuplicates(key)
    attempt = 0
    while True:
        try:
            rows.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=props)
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id=N`` folder of the table.

    A replayed micro-batch overwrites the same folder, so the table holds every
    batch once without reading what is already stored.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def append_missing_by_partition(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                                partition_col: str) -> None:
    """``append_missing`` for a table partitioned by ``partition_col``: stored keys
    are read only from the partitions present in ``rows`` (partition pruning), so
    the cost follows the batch, not the table."""
    cached = batch = rows.dropDuplicates(key).persist()
    try:
        values = [r[0] for r in cached.select(partition_col).distinct().collect()]
        stored = read_if_exists(spark, path)
        if stored is not None and values:
            existing = stored.filter(F.col(partition_col).isin(values)).select(*key)
            batch = batch.join(existing, key, "left_anti")
        batch.write.mode("append").partitionBy(partition_col).parquet(path)
    finally:
        cached.unpersist()


def replace_partitions(content: DataFrame, places: DataFrame, path: str) -> None:
    """Make ``content`` all that the partitions listed in ``places`` hold; others are not touched.

    ``places`` has the partition columns, in order.  A partition left without rows stays as
    a folder with an empty file.
    """
    keys = places.columns
    content = materialize(content)
    content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    nothing = content.sparkSession.createDataFrame([], content.drop(*keys).schema)
    for place in places.join(content.select(*keys).distinct(), keys, "left_anti").collect():
        nothing.write.mode("overwrite").parquet("/".join([path, *[f"{k}={place[k]}" for k in keys]]))
