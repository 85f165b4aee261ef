"""Silver and gold tables: staging, customer statistics, dimensions, facts and aggregates.

All operators are pure DataFrame functions.  Aggregates are written so that they
combine map-side (``groupBy().agg`` of sums, counts, min/max, ``max_by``), which
keeps a hot customer or store from gathering in one task; joins to dimensions
are semi joins, which adaptive execution can split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.common import date_key, to_decimal, utc_hour_start

# Fields of the normalised bronze payload.
PAYLOAD_SCHEMA = (
    "transaction_id string, customer_id string, store_id string, product_id string, amount string, "
    "currency string, payment_method string, latitude double, longitude double, timestamp string, "
    "schema_version int"
)

SILVER_COLUMNS = [
    "transaction_id", "customer_id", "store_id", "product_id", "amount", "currency", "payment_method",
    "transaction_at", "latitude", "longitude", "fraud_score", "is_fraud", "is_valid", "quality_checks",
    "cleaned_at", "ingested_at",
]

FRAUD_CUTOFF = 0.7


def alert_scores(valid_alerts: DataFrame) -> DataFrame:
    """Highest alert score per transaction id, over valid alerts."""
    return valid_alerts.groupBy("transaction_id").agg(F.max("fraud_score").alias("alert_score"))


def attach_alert_score(txns: DataFrame, valid_alerts: DataFrame) -> DataFrame:
    """Add ``fraud_score`` (highest valid alert score, 0.000 without one) and
    ``is_fraud`` (score > 0.7; an alert of exactly 0.700 is not fraud)."""
    scores = alert_scores(valid_alerts)
    out = txns.join(scores, "transaction_id", "left")
    score = F.coalesce(F.col("alert_score"), F.lit(0).cast("decimal(4,3)")).cast("decimal(4,3)")
    return (out.withColumn("fraud_score", score).drop("alert_score")
            .withColumn("is_fraud", F.col("fraud_score") > F.lit(FRAUD_CUTOFF).cast("decimal(4,3)")))


def latest_bronze_per_transaction(bronze: DataFrame) -> DataFrame:
    """One bronze row per transaction id: the greatest (broker_ts, partition, offset)."""
    order = ["broker_ts", "kafka_partition", "kafka_offset"]
    # The aggregate moves whole rows, so the payload goes along only once, as parsed fields.
    parsed = bronze.select(F.from_json("raw_payload", PAYLOAD_SCHEMA).alias("p"), "event_timestamp", "ingested_at", *order)
    best = (parsed.groupBy(F.col("p.transaction_id").alias("_tid"))
            .agg(F.max_by(F.struct(*parsed.columns), F.struct(*order)).alias("r")))
    return best.select("r.*")


def clean_transactions(bronze: DataFrame, valid_alerts: DataFrame, cleaned_at: Column | None = None) -> DataFrame:
    """Silver transactions from bronze rows and valid alerts, one row per transaction id.

    Invalid rows are kept with ``is_valid`` false.
    """
    latest = latest_bronze_per_transaction(bronze)
    p = F.col("p")
    amount = p["amount"].try_cast("decimal(12,2)")
    silver = latest.select(
        p["transaction_id"].alias("transaction_id"),
        p["customer_id"].alias("customer_id"),
        p["store_id"].alias("store_id"),
        p["product_id"].alias("product_id"),
        amount.alias("amount"),
        F.coalesce(p["currency"], F.lit("BRL")).alias("currency"),
        p["payment_method"].alias("payment_method"),
        F.col("event_timestamp").alias("transaction_at"),
        to_decimal(p["latitude"], 9, 6).alias("latitude"),
        to_decimal(p["longitude"], 9, 6).alias("longitude"),
        F.col("ingested_at"),
    )
    silver = attach_alert_score(silver, valid_alerts)
    return silver.select(
        "transaction_id", "customer_id", "store_id", "product_id", "amount", "currency", "payment_method",
        "transaction_at", "latitude", "longitude", "fraud_score", "is_fraud",
        (F.col("transaction_id").isNotNull() & (F.col("amount") > 0)).alias("is_valid"),
        F.struct(F.col("latitude").isNotNull().alias("has_location"),
                 F.col("product_id").isNotNull().alias("has_product")).alias("quality_checks"),
        (cleaned_at if cleaned_at is not None else F.current_timestamp()).alias("cleaned_at"),
        "ingested_at",
    )


def clean_alerts(bronze_alerts: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Silver alerts: per transaction id, the alert with the latest detected_at
    (ties to the greatest partition and offset)."""
    cols = ["alert_type", "customer_id", "fraud_score", "rules_triggered", "raw_payload", "detected_at",
            "schema_version", "ingested_at"]
    best = bronze_alerts.groupBy("transaction_id").agg(
        F.max_by(F.struct(*cols), F.struct("detected_at", "kafka_partition", "kafka_offset")).alias("r"))
    out = best.select("transaction_id", "r.*")
    if ingested_at is not None:
        out = out.withColumn("ingested_at", ingested_at)
    return out


def customer_stats(silver: DataFrame, names: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Per-customer statistics over valid silver rows.

    ``names`` has ``customer_id, customer_name`` of the valid payment messages;
    the greatest name wins, ``Unknown`` when the customer sent none.
    """
    valid = silver.filter("is_valid")
    stats = valid.groupBy("customer_id").agg(
        F.avg("amount").cast("decimal(16,6)").alias("avg_transaction_amt"),
        F.count("*").alias("total_transactions"),
        F.min("transaction_at").alias("first_seen_at"),
        F.max("transaction_at").alias("last_seen_at"),
        F.count_if("is_fraud").alias("fraud_count"),
    )
    best_name = names.filter(F.col("customer_name").isNotNull()).groupBy("customer_id").agg(
        F.max("customer_name").alias("name"))
    share = F.col("fraud_count") / F.col("total_transactions")
    risk = F.when(share > 0.10, "high").when(share > 0.05, "medium").otherwise("normal")
    return stats.join(best_name, "customer_id", "left").select(
        "customer_id", F.coalesce("name", F.lit("Unknown")).alias("name"), "avg_transaction_amt",
        "total_transactions", "first_seen_at", "last_seen_at", "fraud_count", risk.alias("risk_profile"),
        (updated_at if updated_at is not None else F.current_timestamp()).alias("updated_at"),
    )


def dim_customer(stats: DataFrame, valid_from: Column | None = None) -> DataFrame:
    return stats.select(
        "customer_id", "name", "risk_profile", "avg_transaction_amt", "total_transactions", "first_seen_at",
        (valid_from if valid_from is not None else F.current_timestamp()).alias("valid_from"),
    )


def dim_store(silver: DataFrame) -> DataFrame:
    """Coordinates of each store's latest silver transaction (NULL if that one had none)."""
    return (silver.filter(F.col("store_id").isNotNull()).groupBy("store_id")
            .agg(F.max_by(F.struct("latitude", "longitude"), F.struct("transaction_at", "transaction_id")).alias("l"))
            .select("store_id", "l.latitude", "l.longitude"))


def calendar_of(dates: DataFrame, column: str) -> DataFrame:
    """The date dimension over all years from the first to the last date of ``column``; empty without dates."""
    first, last = dates.agg(F.min(column), F.max(column)).first()
    if first is None:
        return date_dimension(dates.sparkSession, "2000-01-01", "2000-01-01").limit(0)
    return date_dimension(dates.sparkSession, f"{first.year:04d}-01-01", f"{last.year:04d}-12-31")


def date_dimension(spark, start: str, end: str) -> DataFrame:
    """One row per calendar day in ``[start, end]``: key, weekday (Sunday = 0),
    day and month names, month, quarter, year and a weekend flag."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_key"),
        "date",
        (F.dayofweek("date") - 1).alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def fact_transactions(silver: DataFrame, customers: DataFrame, stores: DataFrame,
                      loaded_at: Column | None = None) -> DataFrame:
    """Valid silver rows of known customers and stores, with a UTC date key."""
    facts = (silver.filter("is_valid")
             .join(customers.select("customer_id"), "customer_id", "left_semi")
             .join(stores.select("store_id"), "store_id", "left_semi"))
    return facts.select(
        "transaction_id", date_key("transaction_at").alias("date_key"), "customer_id", "store_id", "product_id",
        "amount", "currency", "payment_method", "fraud_score", "is_fraud", "transaction_at",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
    )


def fact_alerts(silver_alerts: DataFrame, customers: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Silver alerts of known customers, with a date key and the rule list as an array."""
    facts = silver_alerts.join(customers.select("customer_id"), "customer_id", "left_semi")
    return facts.select(
        "transaction_id", date_key("detected_at").alias("date_key"), "customer_id", "alert_type",
        "fraud_score", F.from_json("rules_triggered", "array<string>").alias("rules_triggered"), "detected_at",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
    )


def hourly_sales(facts: DataFrame, computed_at: Column | None = None) -> DataFrame:
    """Per UTC hour and store: count, total, average amount and fraud count."""
    return facts.groupBy(utc_hour_start("transaction_at").alias("hour_timestamp"), "store_id").agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.avg("amount").cast("decimal(16,6)").alias("avg_amount"),
        F.count_if("is_fraud").alias("fraud_count"),
    ).withColumn("computed_at", computed_at if computed_at is not None else F.current_timestamp())


def daily_fraud(facts: DataFrame, alert_facts: DataFrame, computed_at: Column | None = None) -> DataFrame:
    """Per day with transactions: totals, alerted transactions, fraud rate, top alert type, mean score.

    Each side is aggregated by day before the join, so the join is day-to-day.
    """
    txns = facts.groupBy("date_key").agg(F.count("*").alias("total_txns"))
    alerts = alert_facts.groupBy("date_key").agg(
        F.count_distinct("transaction_id").alias("total_alerts"),
        F.mode("alert_type", deterministic=True).alias("top_rule"),
        F.avg(F.col("fraud_score").cast("double")).alias("avg_score"),
    )
    out = txns.join(alerts, "date_key", "left")
    total_alerts = F.coalesce("total_alerts", F.lit(0)).cast("bigint")
    return out.select(
        "date_key", total_alerts.alias("total_alerts"), "total_txns",
        (total_alerts / F.col("total_txns")).alias("fraud_rate"),
        "top_rule", "avg_score",
        (computed_at if computed_at is not None else F.current_timestamp()).alias("computed_at"),
    )


def daily_alert_severity(alert_facts: DataFrame, as_of: Column, lookback_days: int = 2) -> DataFrame:
    recent = alert_facts.filter((F.col("detected_at") >= as_of - F.expr(f"INTERVAL {lookback_days} DAYS"))
                                & (F.col("detected_at") <= as_of))
    return recent.groupBy("date_key").agg(
        F.count("*").alias("alert_count"),
        F.avg(F.col("fraud_score").cast("double")).alias("avg_score"),
        F.count_if(F.col("fraud_score") > 0.9).alias("severe_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
