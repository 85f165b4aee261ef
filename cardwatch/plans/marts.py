"""Silver and gold tables as DataFrames over a folder of raw tables.

These functions compose the same operators the warehouse refresh job writes,
without keeping a warehouse, so a single table can be inspected or tested on its
own: ``clean_transactions(spark, data_dir)`` is what the refresh would store in
``clean_transactions`` after loading every message of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.common import utc_date
from cardwatch.operators import alerts as alert_ops
from cardwatch.operators import ingest, reports
from cardwatch.operators import warehouse as wh
from cardwatch.plans.warehouse import PUBLIC_COLUMNS, raw_bronze
from cardwatch.sources.tables import new_run_dir, read_table, use_utc, written

DEFAULT_SEVERITY_AS_OF = "2026-03-31 00:00:00"
DEFAULT_RECENT_AS_OF = "2026-03-18 23:00:00"
DEFAULT_TOP_ALERTS_AS_OF = "2026-03-18 12:00:00"


def _bronze(spark: SparkSession, data_dir: str):
    return raw_bronze(spark, data_dir)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze, balerts = _bronze(spark, data_dir)
    return wh.clean_transactions(bronze, balerts)


def _names(bronze: DataFrame) -> DataFrame:
    return bronze.select("customer_name", F.get_json_object("raw_payload", "$.customer_id").alias("customer_id"))


def attach_alert_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's highest valid alert score and fraud flag."""
    use_utc(spark)
    pay = ingest.payments(read_table(spark, data_dir, "payment_messages")).select("transaction_id")
    valid = alert_ops.valid_alerts(read_table(spark, data_dir, "alert_messages"))
    return wh.attach_alert_score(pay, valid).select("transaction_id", "fraud_score", "is_fraud")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir).select(*wh.SILVER_COLUMNS)


def clean_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, balerts = _bronze(spark, data_dir)
    return wh.clean_alerts(balerts).select(*PUBLIC_COLUMNS["clean_alerts"])


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze, balerts = _bronze(spark, data_dir)
    return wh.customer_stats(wh.clean_transactions(bronze, balerts), _names(bronze))


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.dim_customer(_stats(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.dim_store(silver(spark, data_dir))


def layers(spark: SparkSession, data_dir: str):
    """Silver, customer statistics, transaction facts and alert facts.

    Bronze, silver and the statistics each feed several tables, so they are stored once.
    """
    bronze, balerts = _bronze(spark, data_dir)
    root = new_run_dir(spark, "layers")
    bronze = written(bronze, f"{root}/bronze")
    s = written(wh.clean_transactions(bronze, balerts), f"{root}/silver")
    stats = written(wh.customer_stats(s, _names(bronze)), f"{root}/stats")
    dim_c = wh.dim_customer(stats)
    return s, stats, wh.fact_transactions(s, dim_c, wh.dim_store(s)), wh.fact_alerts(wh.clean_alerts(balerts), dim_c)


def _facts(spark: SparkSession, data_dir: str):
    s, _, facts, alert_facts = layers(spark, data_dir)
    return s, facts, alert_facts


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir)[1]


def fact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir)[2]


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.hourly_sales(fact_transactions(spark, data_dir))


def daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    _, facts, alert_facts = _facts(spark, data_dir)
    return wh.daily_fraud(facts, alert_facts)


def daily_alert_severity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_SEVERITY_AS_OF,
                         lookback_days: int = 2) -> DataFrame:
    return wh.daily_alert_severity(fact_alerts(spark, data_dir), F.lit(as_of).cast("timestamp"), lookback_days)


def latest_periods(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return reports.latest_days(daily_fraud(spark, data_dir), n)


def latest_hours(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return reports.latest_hours(hourly_sales(spark, data_dir), n)


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transaction_profile(silver(spark, data_dir))


def recent_fraud_rate(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_RECENT_AS_OF,
                      span_minutes: int = 60) -> DataFrame:
    return reports.recent_fraud_rate(silver(spark, data_dir), F.lit(as_of).cast("timestamp"), span_minutes)


def rule_breakdown(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return reports.rule_breakdown(fact_alerts(spark, data_dir), k)


def alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    s, _, alert_facts = _facts(spark, data_dir)
    return reports.alert_kpis(alert_facts, s)


def top_alerted_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_TOP_ALERTS_AS_OF,
                          span_minutes: int = 60, k: int = 10) -> DataFrame:
    _, balerts = _bronze(spark, data_dir)
    return reports.top_alerted_customers(balerts, F.lit(as_of).cast("timestamp"), span_minutes, k)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension covering the whole years of all payments and alerts."""
    times = silver(spark, data_dir).select(utc_date("transaction_at").alias("day")).union(
        clean_alerts(spark, data_dir).select(utc_date("detected_at")))
    return wh.calendar_of(times, "day")
