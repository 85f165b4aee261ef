"""Data-quality jobs with their default targets, and the quality report.

Default targets: decoded payment messages (one row per broker coordinate, with
``broker_ts`` as the load time), bronze payments, silver and gold tables built
from the same folder, and the reference tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts as alert_ops
from cardwatch.operators import ingest, quality
from cardwatch.operators import warehouse as wh
from cardwatch.plans import marts
from cardwatch.sources.sinks import append_missing
from cardwatch.sources.tables import materialize, new_run_dir, read_table, use_utc

DEFAULT_AS_OF = "2026-03-18 12:00:00"
DEFAULT_FRESHNESS_AS_OF = "2026-03-31 16:00:00"
REQUIRED = ["transaction_id", "customer_id", "store_id", "amount", "event_ts"]


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    msgs = ingest.distinct_coordinates(read_table(spark, data_dir, "payment_messages"))
    return ingest.decode_payments(msgs)


def _ts(value: str):
    return F.lit(value).cast("timestamp")


def check_null_rate(spark: SparkSession, data_dir: str, column: str = "customer_id",
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.check_null_rate(_decoded(spark, data_dir), column, "broker_ts", _ts(as_of))


def check_unique(spark: SparkSession, data_dir: str, key: str = "transaction_id") -> DataFrame:
    return quality.check_unique(_decoded(spark, data_dir), key)


def check_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    use_utc(spark)
    bronze = ingest.bronze_rows(read_table(spark, data_dir, "payment_messages"))
    return quality.check_freshness(bronze, "broker_ts", _ts(as_of))


def check_amounts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.check_amounts(_decoded(spark, data_dir), "amount", "broker_ts", _ts(as_of))


def check_not_null(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return quality.check_not_null(_decoded(spark, data_dir), columns or REQUIRED)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = _decoded(spark, data_dir)
    silver = marts.silver(spark, data_dir)
    stats = marts.customer_stats(spark, data_dir)
    feed = read_table(spark, data_dir, "customer_feed")
    parts = [
        quality.check_accepted_values(decoded, "currency", ["BRL", "USD", "EUR"], "currency"),
        quality.check_accepted_values(silver, "is_valid", [True, False], "is_valid"),
        quality.check_accepted_values(stats, "risk_profile", ["normal", "medium", "high"], "risk_derived"),
        quality.check_accepted_values(feed, "risk_profile", ["low", "normal", "high", "critical"], "risk_feed"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    s, stats, facts, alert_facts = marts.layers(spark, data_dir)
    parts = [
        quality.check_accepted_range(s, "amount", "amount_positive", low=0, low_inclusive=False),
        quality.check_accepted_range(s, "fraud_score", "score_unit", low=0, high=1),
        quality.check_accepted_range(wh.daily_fraud(facts, alert_facts), "fraud_rate", "rate_unit", low=0, high=1),
        quality.check_accepted_range(wh.hourly_sales(facts), "transaction_count", "count_min", low=1),
        quality.check_accepted_range(stats, "total_transactions", "customer_count_min", low=1),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    child = marts.silver(spark, data_dir).filter("is_valid")
    customers = read_table(spark, data_dir, "customer_feed")
    stores = read_table(spark, data_dir, "store_master")
    return quality.check_relationships(child, "customer_id", customers, "customer_id").unionByName(
        quality.check_relationships(child, "store_id", stores, "store_id"))


def quality_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                   freshness_as_of: str = DEFAULT_FRESHNESS_AS_OF, log_path: str | None = None) -> DataFrame:
    """Run every check and append one pass/warn/fail row per check to the quality log.

    The raw topic is decoded once and silver and the customer statistics are built once (all materialized),
    and every check reads those shared tables.
    """
    use_utc(spark)
    msgs = ingest.distinct_coordinates(read_table(spark, data_dir, "payment_messages"))
    decoded = materialize(ingest.validate_payments(ingest.decode_payments(msgs)))
    bronze = ingest.bronze_from_checked(decoded)
    balerts = alert_ops.bronze_alert_rows(read_table(spark, data_dir, "alert_messages"))
    silver = materialize(wh.clean_transactions(bronze, balerts))
    names = marts._names(bronze)
    stats = materialize(wh.customer_stats(silver, names))
    facts = wh.fact_transactions(silver, wh.dim_customer(stats), wh.dim_store(silver))
    alert_facts = wh.fact_alerts(wh.clean_alerts(balerts), wh.dim_customer(stats))
    feed = read_table(spark, data_dir, "customer_feed")
    stores = read_table(spark, data_dir, "store_master")
    checked_at = _ts(as_of)

    null_rate = quality.check_null_rate(decoded, "customer_id", "broker_ts", checked_at)
    dupes = quality.check_unique(decoded, "transaction_id").agg(
        F.count("*").alias("duplicated_keys"), F.coalesce(F.sum("occurrences"), F.lit(0)).alias("rows"))
    fresh = quality.check_freshness(bronze, "broker_ts", _ts(freshness_as_of))
    amounts = quality.check_amounts(decoded, "amount", "broker_ts", checked_at)
    not_null = quality.check_not_null(decoded, REQUIRED).agg(F.sum("null_rows").alias("violations"))
    values = reduce(DataFrame.unionByName, [
        quality.check_accepted_values(decoded, "currency", ["BRL", "USD", "EUR"], "currency"),
        quality.check_accepted_values(silver, "is_valid", [True, False], "is_valid"),
        quality.check_accepted_values(stats, "risk_profile", ["normal", "medium", "high"], "risk_derived"),
        quality.check_accepted_values(feed, "risk_profile", ["low", "normal", "high", "critical"], "risk_feed"),
    ]).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
    ranges = reduce(DataFrame.unionByName, [
        quality.check_accepted_range(silver, "amount", "amount_positive", low=0, low_inclusive=False),
        quality.check_accepted_range(silver, "fraud_score", "score_unit", low=0, high=1),
        quality.check_accepted_range(wh.daily_fraud(facts, alert_facts), "fraud_rate", "rate_unit", low=0, high=1),
        quality.check_accepted_range(wh.hourly_sales(facts), "transaction_count", "count_min", low=1),
        quality.check_accepted_range(stats, "total_transactions", "customer_count_min", low=1),
    ]).agg(F.sum("violations").alias("violations"))
    valid_silver = silver.filter("is_valid")
    rels = quality.check_relationships(valid_silver, "customer_id", feed, "customer_id").unionByName(
        quality.check_relationships(valid_silver, "store_id", stores, "store_id")).agg(
        F.count("*").alias("violations"))

    def zero_is_pass(c: str):
        return F.when(F.col(c) == 0, "pass").otherwise("fail")

    rows = [
        quality.log_row("null_rate_customer_id", "payment_messages", null_rate, F.col("null_rate"), 0.05,
                        F.col("status"), checked_at),
        quality.log_row("duplicate_transaction_ids", "payment_messages", dupes, F.col("duplicated_keys"), 0,
                        zero_is_pass("duplicated_keys"), checked_at),
        quality.log_row("data_freshness_minutes", "bronze_transactions", fresh, F.col("age_minutes"), 30,
                        F.col("status"), checked_at),
        quality.log_row("invalid_amounts", "payment_messages", amounts, F.col("invalid_count"), 0,
                        F.col("status"), checked_at),
        quality.log_row("not_null", "payment_messages", not_null, F.col("violations"), 0,
                        zero_is_pass("violations"), checked_at),
        quality.log_row("accepted_values", "payment_messages", values, F.col("violations"), 0,
                        zero_is_pass("violations"), checked_at),
        quality.log_row("accepted_range", "clean_transactions", ranges, F.col("violations"), 0,
                        zero_is_pass("violations"), checked_at),
        quality.log_row("relationships", "clean_transactions", rels, F.col("violations"), 0,
                        zero_is_pass("violations"), checked_at),
    ]
    report = reduce(DataFrame.unionByName, rows)
    path = log_path or new_run_dir(spark, "quality_log")
    append_missing(spark, report, path, ["check_name", "checked_at"])
    return spark.read.parquet(path).filter(F.col("checked_at") == checked_at)
