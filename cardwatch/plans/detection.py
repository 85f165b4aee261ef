"""Batch fraud detection jobs over a folder of raw tables.

Each public function takes ``(spark, data_dir)`` -- ``data_dir`` holds the raw
Parquet tables (``payment_messages``, ``watchlist``, ...) -- and returns a
DataFrame.  The scoring plan is:

    payment messages -> decode + validate (narrow) -> latest copy per transaction
    (one aggregate) -> customer history by (customer, time bucket) -> blacklist
    lookup -> rule expressions -> weighted score -> alerts
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators import history, ingest, rules
from cardwatch.sources.sinks import write_and_read
from cardwatch.sources.tables import materialize, new_run_dir, read_table, use_utc

DEFAULT_RANGE_START = "2026-03-16 00:00:00"
DEFAULT_RANGE_END = "2026-03-23 00:00:00"


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.payments(read_table(spark, data_dir, "payment_messages"))


# Payment columns the scoring jobs use; the rest of a payment is not carried
# through the history shuffle and sort.
SCORING_COLUMNS = ["transaction_id", "customer_id", "store_id", "event_ts", "amount", "latitude", "longitude"]


def stored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments' scoring columns, checkpointed: the history plan reads them in
    three branches (rows, ghost rows, bucket table), and parsing must happen once."""
    return materialize(load_payments(spark, data_dir).select(*SCORING_COLUMNS))


def payment_history(spark: SparkSession, data_dir: str, settings: rules.RuleSettings = rules.DEFAULT_SETTINGS,
                    bucket_seconds: int | None = None, method: str = "ghost",
                    since: str | None = None, until: str | None = None) -> DataFrame:
    """History columns of every payment; the bucket length adapts to the busiest
    customer unless given."""
    pay = stored_payments(spark, data_dir)
    window = settings.velocity_window_seconds
    if bucket_seconds is None:
        bucket_seconds, method = history.choose_history_layout(pay, window)
    return history.customer_history(pay, window, bucket_seconds, method, _micros(since), _micros(until))


def _micros(ts: str | None) -> int | None:
    """Epoch microseconds of a UTC timestamp text."""
    if ts is None:
        return None
    import datetime as dt

    d = dt.datetime.fromisoformat(ts)
    d = d.replace(tzinfo=dt.timezone.utc) if d.tzinfo is None else d
    return int((d - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))


def scored_payments(spark: SparkSession, data_dir: str, settings: rules.RuleSettings = rules.DEFAULT_SETTINGS,
                    bucket_seconds: int | None = None, method: str = "ghost",
                    since: str | None = None, until: str | None = None) -> DataFrame:
    """Every payment with history, per-rule results, ``fraud_score`` and ``rules_triggered``.

    The history layout is chosen from the data unless ``bucket_seconds`` is given.
    ``since``/``until`` (UTC, half-open) score only payments in that event-time
    range, still using every earlier payment as history."""
    hist = payment_history(spark, data_dir, settings, bucket_seconds, method, since, until)
    watch = read_table(spark, data_dir, "watchlist")
    return rules.apply_rules(rules.with_blacklist(hist, watch), settings)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted fraud score and triggered rules of every payment."""
    return rules.scored_columns(scored_payments(spark, data_dir))


def fraud_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch detection job: score all payments, write alerts to the alert table, return it."""
    alerts = rules.fraud_alerts(scored_payments(spark, data_dir))
    path = out_dir or new_run_dir(spark, "fraud_alerts")
    return write_and_read(spark, alerts, path)


def score_date_range(spark: SparkSession, data_dir: str, start: str = DEFAULT_RANGE_START,
                     end: str = DEFAULT_RANGE_END) -> DataFrame:
    """Scores of the payments with event time in ``[start, end)``.

    Earlier payments count as history through the bucket prefixes; only the
    buckets the range needs are sorted and windowed.
    """
    scored = rules.scored_columns(scored_payments(spark, data_dir, since=start, until=end))
    return scored.filter((F.col("event_ts") >= F.lit(start).cast("timestamp"))
                         & (F.col("event_ts") < F.lit(end).cast("timestamp")))


def running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.running_stats(payment_history(spark, data_dir))


def trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.trailing_count(payment_history(spark, data_dir))


def travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.travel_legs(payment_history(spark, data_dir))


def _history_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    """A rule that needs a payment's history only, so the watchlist is not read."""
    history_rows = payment_history(spark, data_dir).withColumn("blacklisted", F.lit(False))
    return rules.rule_view(rules.apply_rules(history_rows), rule)


def rule_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history_rule(spark, data_dir, "FR-001")


def rule_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history_rule(spark, data_dir, "FR-002")


def rule_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history_rule(spark, data_dir, "FR-003")


def rule_time_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history_rule(spark, data_dir, "FR-004")


def rule_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_view(scored_payments(spark, data_dir), "FR-005")


def top_risk_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers whose latest payment has the highest fraud score.

    ``max_by`` combines map-side, so the hot customer does not gather in one task;
    only the final top-k sort is global (over one row per customer).
    """
    scored = rules.scored_columns(scored_payments(spark, data_dir))
    latest = scored.groupBy("customer_id").agg(
        F.max_by(F.struct("fraud_score", "event_ts"), F.struct("event_ts", "transaction_id")).alias("l"))
    return (latest.select("customer_id", F.col("l.fraud_score").alias("latest_score"),
                          F.col("l.event_ts").alias("latest_at"))
            .orderBy(F.desc("latest_score"), F.asc("customer_id")).limit(k))


def customer_state_snapshot(spark: SparkSession, data_dir: str, window_seconds: int = 600) -> DataFrame:
    """Each customer's scoring state after all its payments, for starting a stream."""
    return history.state_snapshot(load_payments(spark, data_dir), window_seconds)
