"""Business reports over the silver and gold tables: profiles, rates, rankings and KPIs.

Rankings (top-k) aggregate first -- map-side combined -- and sort only the
aggregated rows, with a tie-breaking key so every limit is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.common import to_decimal


def transaction_profile(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.count("*").alias("transaction_count"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.min("transaction_at").alias("earliest"),
        F.max("transaction_at").alias("latest"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("store_id").alias("store_count"),
    )


def recent_fraud_rate(silver: DataFrame, as_of: Column, span_minutes: int = 60) -> DataFrame:
    """Share of transactions in ``(as_of - span, as_of]`` with a score of at least 0.7."""
    recent = silver.filter((F.col("transaction_at") > as_of - F.expr(f"INTERVAL {span_minutes} MINUTES"))
                           & (F.col("transaction_at") <= as_of))
    agg = recent.agg(F.count_if(F.col("fraud_score") >= 0.7).alias("flagged"), F.count("*").alias("total"))
    pct = F.when(F.col("total") > 0, to_decimal(F.col("flagged") * 100.0 / F.col("total"), 5, 2))
    return agg.select("flagged", "total", pct.alias("fraud_pct"))


def rule_breakdown(alert_facts: DataFrame, k: int | None = None) -> DataFrame:
    """Alerts per rule (a rule listed twice in one alert counts once), share and mean score."""
    total = alert_facts.count()
    per = (alert_facts.select("transaction_id", "fraud_score", F.explode(F.array_distinct("rules_triggered")).alias("rule_id"))
           .groupBy("rule_id").agg(F.count("*").alias("alert_count"),
                                   F.avg(F.col("fraud_score").cast("double")).alias("avg_score")))
    ranked = per.select(
        "rule_id", "alert_count", (F.col("alert_count") / F.lit(total)).alias("share"), "avg_score",
        F.row_number().over(Window.orderBy(F.desc("alert_count"), F.asc("rule_id"))).cast("int").alias("rank"),
    )
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def alert_kpis(alert_facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Per currency and severity (and per currency in total): alerts, mean score, flagged amount."""
    joined = alert_facts.select("transaction_id", "fraud_score").join(
        silver.select("transaction_id", "currency", "amount"), "transaction_id")
    joined = joined.withColumn("severity", F.when(F.col("fraud_score") > 0.9, "high").otherwise("normal"))
    agg = joined.rollup("currency", "severity").agg(
        F.count("*").alias("alert_count"),
        F.avg(F.col("fraud_score").cast("double")).alias("avg_score"),
        F.sum("amount").cast("decimal(22,2)").alias("flagged_amount"),
        F.grouping_id().alias("_g"),
    )
    return agg.filter(F.col("_g") < 3).drop("_g")


def top_alerted_customers(bronze_alerts: DataFrame, as_of: Column, span_minutes: int = 60, k: int = 10) -> DataFrame:
    """Customers with the most alerts in ``(as_of - span, as_of]`` and the distinct rules they hit.

    Counts and rule sets are aggregated separately (the rule set per customer is
    bounded by the number of rule ids), then joined and ranked.
    """
    recent = bronze_alerts.filter((F.col("detected_at") > as_of - F.expr(f"INTERVAL {span_minutes} MINUTES"))
                                  & (F.col("detected_at") <= as_of))
    counts = recent.groupBy("customer_id").agg(F.count("*").alias("alert_count"))
    rules = (recent.select("customer_id", F.explode(F.from_json("rules_triggered", "array<string>")).alias("r"))
             .groupBy("customer_id").agg(F.sort_array(F.collect_set("r")).alias("rules")))
    top = counts.orderBy(F.desc("alert_count"), F.asc("customer_id")).limit(k)
    return (top.join(rules, "customer_id", "left")
            .select("customer_id", "alert_count", F.coalesce("rules", F.array().cast("array<string>")).alias("rules"))
            .orderBy(F.desc("alert_count"), F.asc("customer_id")))


def latest_days(daily: DataFrame, n: int = 5) -> DataFrame:
    return (daily.orderBy(F.desc("date_key")).limit(n)
            .select("date_key", "total_txns", "total_alerts", to_decimal("fraud_rate", 6, 4).alias("fraud_rate")))


def latest_hours(hourly: DataFrame, n: int = 24) -> DataFrame:
    hours = hourly.select("hour_timestamp").distinct().orderBy(F.desc("hour_timestamp")).limit(n)
    return hourly.join(hours, "hour_timestamp", "left_semi").orderBy(F.desc("hour_timestamp"), "store_id")
