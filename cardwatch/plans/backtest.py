"""Back-testing jobs: injected fraud, bursts and detection quality against chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import backtest, history, rules
from cardwatch.plans import detection
from cardwatch.sources.tables import read_table

SEED = 42


def inject_fraud(spark: SparkSession, data_dir: str, rate: float = 0.02, seed: int = SEED) -> DataFrame:
    pay = detection.load_payments(spark, data_dir)
    return backtest.inject_fraud(pay, read_table(spark, data_dir, "store_master"), rate, seed)


def inject_bursts(spark: SparkSession, data_dir: str, rate: float = 0.001, seed: int = SEED) -> DataFrame:
    return backtest.inject_bursts(detection.load_payments(spark, data_dir), rate, seed=seed)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.fraud_labels(read_table(spark, data_dir, "chargebacks"))


def detection_quality(spark: SparkSession, data_dir: str, thresholds=(0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Confusion counts, false-positive rate, accuracy, precision and recall per threshold."""
    return backtest.detection_quality(detection.scored_payments(spark, data_dir), _labels(spark, data_dir), thresholds)


def chargeback_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payments each rule flagged were later charged back as fraud."""
    return backtest.chargeback_backtest(detection.scored_payments(spark, data_dir), _labels(spark, data_dir))


def backtest_injected(spark: SparkSession, data_dir: str, rate: float = 0.02, burst_rate: float = 0.001,
                      seed: int = SEED) -> DataFrame:
    """Score the payment table with injected patterns and bursts; detection per pattern.

    One row per pattern (``none`` for untouched payments, ``burst`` for added
    bursts): payments, flagged (score >= 0.7), detection rate, mean score and how
    often each rule fired.
    """
    pay = detection.load_payments(spark, data_dir)
    injected = backtest.inject_fraud(pay, read_table(spark, data_dir, "store_master"), rate, seed)
    bursts = backtest.inject_bursts(pay, burst_rate, seed=seed).select(
        "transaction_id", "customer_id", "store_id", "amount", "event_ts",
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.lit(True).alias("injected"), F.lit("burst").alias("pattern"))
    table = injected.unionByName(bursts)
    hist = history.customer_history(table)
    scored = rules.apply_rules(rules.with_blacklist(hist, read_table(spark, data_dir, "watchlist")))
    pattern = F.coalesce(F.col("pattern"), F.lit("none"))
    flagged = F.col("fraud_score") >= rules.ALERT_THRESHOLD
    return scored.groupBy(pattern.alias("pattern")).agg(
        F.count("*").alias("payments"),
        F.count_if(flagged).alias("flagged"),
        F.avg("fraud_score").alias("avg_score"),
        *[F.count_if(f"fr{i}_triggered").alias(f"{rid.lower().replace('-', '')}_hits")
          for i, rid in enumerate(rules.RULE_IDS, start=1)],
    ).withColumn("detection_rate", F.col("flagged") / F.col("payments"))
