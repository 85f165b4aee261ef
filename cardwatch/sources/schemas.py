"""Declared schemas of the raw inputs and of the tables this package writes.

Schemas are declared, never inferred: readers pass them to ``spark.read.schema``
so that a changed or partial file fails loudly instead of silently changing types.
"""

from __future__ import annotations

# Broker envelope shared by the payment and alert topics.
ENVELOPE = (
    "msg_key string, msg_value string, topic string, kafka_partition int, "
    "kafka_offset bigint, broker_ts timestamp"
)

CUSTOMER_FEED = (
    "customer_id string, name string, email string, city string, state string, "
    "avg_transaction_amt decimal(12,2), total_transactions int, risk_profile string, "
    "first_seen_at timestamp, updated_at timestamp"
)

STORE_MASTER = (
    "store_id string, name string, city string, state string, latitude double, "
    "longitude double, category string, created_at timestamp"
)

PRODUCT_CATALOG = (
    "product_id string, name string, category string, price decimal(12,2), created_at timestamp"
)

WATCHLIST = (
    "entity_id string, entity_type string, reason string, source string, listed_at timestamp"
)

CHARGEBACKS = (
    "chargeback_id bigint, transaction_id string, customer_id string, amount decimal(12,2), "
    "reason_code string, status string, reported_at timestamp"
)

METRIC_SAMPLES = (
    "sample_ts timestamp, metric string, labels map<string,string>, kind string, value double"
)

DEAD_LETTER_ARCHIVE = (
    "failed_at double, error_type string, error_message string, source_topic string, "
    "processor string, raw_event string, truncated boolean, raw_event_length int"
)

TABLE_SCHEMAS = {
    "payment_messages": ENVELOPE,
    "alert_messages": ENVELOPE,
    "customer_feed": CUSTOMER_FEED,
    "store_master": STORE_MASTER,
    "product_catalog": PRODUCT_CATALOG,
    "watchlist": WATCHLIST,
    "chargebacks": CHARGEBACKS,
    "metric_samples": METRIC_SAMPLES,
    "dead_letter_archive": DEAD_LETTER_ARCHIVE,
}

# Bronze payment table (one row per broker coordinate of a valid message).
BRONZE_TRANSACTIONS = (
    "kafka_topic string, kafka_partition int, kafka_offset bigint, event_timestamp timestamp, "
    "raw_payload string, ingested_at timestamp, schema_version smallint"
)

# Dead-letter record.
DEAD_LETTER = (
    "failed_at double, error_type string, error_message string, source_topic string, "
    "processor string, raw_event string, truncated boolean, raw_event_length int"
)
