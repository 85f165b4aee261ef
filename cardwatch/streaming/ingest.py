"""Streaming ingestion: messages -> validation -> bronze table and dead-letter table.

Each micro-batch is written idempotently: rows whose broker coordinate is
already stored are skipped, so a replayed micro-batch, a restart from the
checkpoint or a redelivered message never lands twice.  Every coordinate lands
in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import ingest
from cardwatch.functions.common import utc_date
from cardwatch.sources.sinks import append_missing_by_partition, read_if_exists

BRONZE_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]


def ingest_batch(spark: SparkSession, batch: DataFrame, bronze_path: str, dlq_path: str,
                 processor: str = "stream_ingest") -> None:
    """Validate one micro-batch and append it to bronze and dead letters.

    Both tables are partitioned by broker date; a coordinate already stored (a
    replayed batch, a restart, a redelivery) is found by reading only the dates
    present in the batch."""
    checked = ingest.validate_payments(ingest.decode_payments(ingest.distinct_coordinates(batch))).persist()
    # distinct_coordinates shuffles by coordinate, which also spreads the parsing.
    try:
        valid = checked.filter("is_valid")
        bronze = valid.select(
            F.col("topic").alias("kafka_topic"), "kafka_partition", "kafka_offset",
            F.col("event_ts").alias("event_timestamp"), ingest.normalised_payload().alias("raw_payload"),
            F.current_timestamp().alias("ingested_at"), F.lit(1).cast("smallint").alias("schema_version"),
            "broker_ts", "customer_name", utc_date("broker_ts").alias("broker_date"),
        )
        append_missing_by_partition(spark, bronze, bronze_path, BRONZE_KEY, "broker_date")
        rejected = checked.filter(~F.col("is_valid")).withColumn("broker_date", utc_date("broker_ts"))
        dead = ingest.dead_letter_records(rejected, processor).withColumn(
            "broker_date", utc_date(F.timestamp_micros((F.col("failed_at") * 1_000_000).cast("bigint"))))
        append_missing_by_partition(spark, dead, dlq_path, ingest.COORDINATE, "broker_date")
    finally:
        checked.unpersist()


def start_ingest(spark: SparkSession, stream: DataFrame, bronze_path: str, dlq_path: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the ingestion query; returns the ``StreamingQuery``."""
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: ingest_batch(spark, df, bronze_path, dlq_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def destinations(spark: SparkSession, bronze_path: str, dlq_path: str) -> DataFrame:
    """One row per landed coordinate with its destination table."""
    bronze = read_if_exists(spark, bronze_path)
    dlq = read_if_exists(spark, dlq_path)
    parts = []
    if bronze is not None:
        parts.append(bronze.select(F.col("kafka_topic").alias("topic"), "kafka_partition", "kafka_offset",
                                   F.lit("bronze").alias("destination")))
    if dlq is not None:
        parts.append(dlq.select("topic", "kafka_partition", "kafka_offset", F.lit("dead_letter").alias("destination")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_source_copy(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str):
    """Copy the stream into a table of distinct coordinates (envelope unchanged)."""
    def write(df: DataFrame, epoch: int) -> None:
        append_missing_by_partition(spark, df.withColumn("broker_date", utc_date("broker_ts")), table_path,
                                    ingest.COORDINATE, "broker_date")

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
