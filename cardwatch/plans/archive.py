"""Silver transactions and their archive, kept up to date together.

Both are parts of one table, ``tier=silver`` and ``tier=archive``, with a partition per
day, so one write moves rows between them.  A run reads the new messages and the stored
days that they change or that have grown too old; other days are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.common import utc_date
from cardwatch.operators import alerts as alert_ops
from cardwatch.operators import ingest
from cardwatch.operators import warehouse as wh
from cardwatch.sources.sinks import append_missing, read_if_exists, replace_partitions
from cardwatch.sources.tables import materialize, new_run_dir, read_table, use_utc

KEPT_DAYS = 30
PLACE = ["tier", "event_date"]
# Broker time up to which a run has messages (None: all), and the time that it takes for now.
DEFAULT_RUNS = (("2026-03-16 00:00:00", "2026-04-08 00:00:00"), (None, "2026-04-20 00:00:00"))


def update_history(spark: SparkSession, root: str, messages: DataFrame, alert_messages: DataFrame, as_of: str,
                   kept_days: int = KEPT_DAYS) -> DataFrame:
    """Apply new messages, then archive what is strictly older than ``kept_days`` before ``as_of``.

    Corrections and alerts reach archived transactions too, and an alert may come before its
    transaction.  ``ingested_at`` is the broker time of the message a row comes from: an older
    message never replaces a newer one, so messages may be given again.
    """
    path = f"{root}/transactions"
    new_alerts = materialize(alert_ops.valid_alerts(alert_messages).select("transaction_id", "fraud_score"))
    append_missing(spark, new_alerts, f"{root}/alert_scores", new_alerts.columns)
    alerts = spark.read.schema(new_alerts.schema).parquet(f"{root}/alert_scores")
    fresh = materialize(wh.clean_transactions(ingest.bronze_rows(messages, F.col("broker_ts")), alerts))
    oldest = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {kept_days} DAYS")
    tier = F.when(F.col("transaction_at") < oldest, "archive").otherwise("silver")

    stored = read_if_exists(spark, path)
    candidates = fresh.withColumn("is_new", F.lit(True))
    if stored is not None:
        named = fresh.select("transaction_id").union(new_alerts.select("transaction_id")).distinct()
        replaced = materialize(stored.join(named.withColumn("is_named", F.lit(True)), "transaction_id", "left").filter(
            F.col("is_named") | (F.col("tier") != tier)).drop("is_named"))
        candidates = candidates.unionByName(replaced.drop(*PLACE).withColumn("is_new", F.lit(False)))
    row = F.struct(*[c for c in fresh.columns if c not in ("transaction_id", "fraud_score", "is_fraud")])
    latest = candidates.groupBy("transaction_id").agg(F.max_by(row, F.struct("ingested_at", "is_new")).alias("row"))
    changed = wh.attach_alert_score(latest.select("transaction_id", "row.*"), alerts).select(
        *fresh.columns, tier.alias("tier"), utc_date("transaction_at").alias("event_date"))
    if stored is None:
        changed.write.partitionBy(*PLACE).parquet(path)
        return spark.read.parquet(path)

    changed = materialize(changed)
    # At most two places a day, however many transactions there are.
    places = changed.select(*PLACE).union(replaced.select(*PLACE)).distinct()
    untouched = stored.join(F.broadcast(places), PLACE).join(replaced.select("transaction_id"), "transaction_id", "left_anti")
    replace_partitions(untouched.unionByName(changed), places, path)
    return spark.read.parquet(path)


def archive_history(spark: SparkSession, data_dir: str, runs=DEFAULT_RUNS) -> DataFrame:
    """Each transaction and the table that holds it after ``runs``, each with the messages since the one before."""
    use_utc(spark)
    root = new_run_dir(spark, "archive_history")
    sent = F.col("broker_ts")
    since = F.lit(True)
    for until, as_of in runs:
        part = since if until is None else since & (sent < F.lit(until).cast("timestamp"))
        payments, alerts = (read_table(spark, data_dir, t).filter(part) for t in ("payment_messages", "alert_messages"))
        history = update_history(spark, root, payments, alerts, as_of)
        since = F.lit(False) if until is None else sent >= F.lit(until).cast("timestamp")
    return history.select("transaction_id", "tier", "customer_id", "amount", "transaction_at", "fraud_score", "is_fraud")
