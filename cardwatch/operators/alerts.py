"""Decoding and validating alert messages from the alert topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import json_fields as J
from cardwatch.operators.ingest import COORDINATE, distinct_coordinates

KNOWN_RULES = ["FR-001", "FR-002", "FR-003", "FR-004", "FR-005", "FR-006"]

PAYLOAD_FIELDS = [
    "transaction_id", "customer_id", "alert_type", "fraud_score", "rules_triggered", "transaction_amount", "detected_at",
    "schema_version",
]

DECODED_ALERT_COLUMNS = [
    "topic", "kafka_partition", "kafka_offset", "transaction_id", "customer_id", "alert_type",
    "fraud_score", "rules_triggered", "transaction_amount", "detected_at", "is_valid",
]


def decode_alert_messages(messages: DataFrame) -> DataFrame:
    """Typed alert fields and ``is_valid`` for each alert message (envelope kept)."""
    v = "__alert"
    df = messages.withColumn(v, J.parse_fields("msg_value", PAYLOAD_FIELDS))
    obj = F.col(v).isNotNull()
    score = J.money_field(v, "fraud_score", precision=4, scale=3, text_col="msg_value")
    alert_type = F.when(~J.present(v, "alert_type"), F.lit("fraud_suspected")).otherwise(J.string_field(v, "alert_type"))
    version = F.when(~J.present(v, "schema_version"), F.lit(1)).otherwise(J.int_field(v, "schema_version"))
    fields = F.struct(
        F.when(obj, J.string_field(v, "transaction_id")).alias("transaction_id"),
        F.when(obj, J.string_field(v, "customer_id")).alias("customer_id"),
        F.when(obj, alert_type).alias("alert_type"),
        F.when(obj & score.between(0, 1), score).alias("fraud_score"),
        F.when(obj, J.string_array_field(v, "rules_triggered")).alias("rules_triggered"),
        F.when(obj, J.money_field(v, "transaction_amount", text_col="msg_value")).alias("transaction_amount"),
        F.when(obj, J.timestamp_field(v, "detected_at")).alias("detected_at"),
        F.when(obj, version).alias("schema_version"),
    )
    # A generator keeps filters on decoded columns from re-reading the payload.
    df = df.select(*messages.columns, F.inline(F.array(fields)))
    rules = F.col("rules_triggered")
    known = F.array(*[F.lit(r) for r in KNOWN_RULES])
    valid = (
        (F.coalesce(F.length("transaction_id"), F.lit(0)) > 0)
        & (F.coalesce(F.length("customer_id"), F.lit(0)) > 0)
        & F.col("fraud_score").isNotNull()
        & (F.coalesce(F.size(rules), F.lit(0)) > 0)
        & F.coalesce(F.forall(rules, lambda r: F.array_contains(known, r)), F.lit(False))
        & F.coalesce(F.col("transaction_amount") > 0, F.lit(False))
        & F.col("detected_at").isNotNull()
    )
    return df.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def decode_alerts(messages: DataFrame) -> DataFrame:
    """One row per alert message coordinate with decoded fields and validity."""
    return decode_alert_messages(distinct_coordinates(messages)).select(*DECODED_ALERT_COLUMNS)


def bronze_alert_rows(messages: DataFrame, ingested_at=None) -> DataFrame:
    """Bronze alert rows for the valid alert messages (one per coordinate)."""
    valid = decode_alert_messages(distinct_coordinates(messages)).filter("is_valid")
    return valid.select(
        "kafka_partition", "kafka_offset", "alert_type", "transaction_id", "customer_id", "fraud_score",
        F.to_json("rules_triggered").alias("rules_triggered"),
        F.col("msg_value").alias("raw_payload"),
        "detected_at",
        F.col("schema_version").cast("smallint").alias("schema_version"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
        "topic", "broker_ts",
    )


def valid_alerts(messages: DataFrame) -> DataFrame:
    """Every valid alert message coordinate, decoded."""
    return decode_alert_messages(distinct_coordinates(messages)).filter("is_valid")


BRONZE_ALERT_COLUMNS = [
    "kafka_partition", "kafka_offset", "alert_type", "transaction_id", "customer_id", "fraud_score",
    "rules_triggered", "raw_payload", "detected_at", "schema_version", "ingested_at",
]

__all__ = ["COORDINATE", "decode_alerts", "bronze_alert_rows", "valid_alerts"]
