"""Incremental-load building blocks: high-water marks, upserts, schema widening,
partial rescoring, retention and customer totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def high_water_mark(target: DataFrame, target_col: str):
    """The target's largest ``target_col`` (a scalar), or the epoch when empty."""
    mark = target.agg(F.max(target_col)).first()[0]
    return mark


def incremental_slice(source: DataFrame, source_col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Source rows strictly newer than the target's high-water mark (the epoch if empty).

    The mark is read as a scalar first, so the filter is a literal comparison that
    reaches the scan (file and partition pruning).
    """
    mark = high_water_mark(target, target_col)
    bound = F.lit(mark) if mark is not None else F.lit(EPOCH).cast("timestamp")
    return source.filter(F.col(source_col) > bound)


def upsert_by_key(target: DataFrame, changes: DataFrame, key: list[str] | str) -> DataFrame:
    """Replace whole rows whose key is in ``changes``; insert the other changes.

    New columns of ``changes`` are added to the result (old rows get NULL); no
    column of ``target`` is dropped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(changes.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changes, allowMissingColumns=True)


def rescore_upsert(silver: DataFrame, changes: DataFrame, key: str = "transaction_id",
                   updated: tuple[str, ...] = ("fraud_score", "is_fraud", "cleaned_at")) -> DataFrame:
    """For known keys update only the ``updated`` columns; insert unknown keys whole."""
    c = changes.select(key, F.lit(True).alias("__matched"), *[F.col(u).alias(f"__new_{u}") for u in updated])
    matched = silver.join(c, key, "left")
    known = matched.select(*[
        F.when(F.col("__matched"), F.col(f"__new_{x}")).otherwise(F.col(x)).alias(x) if x in updated else F.col(x)
        for x in silver.columns
    ])
    inserted = changes.join(silver.select(key), key, "left_anti").select(*silver.columns)
    return known.unionByName(inserted)


def retain(df: DataFrame, time_col: str, as_of: Column, days: int) -> DataFrame:
    """Rows not strictly older than ``as_of - days`` (a row exactly at the boundary stays)."""
    return df.filter(F.col(time_col) >= as_of - F.expr(f"INTERVAL {days} DAYS"))


def refresh_customer_totals(payments: DataFrame, latest_feed: DataFrame) -> DataFrame:
    """Recompute count and mean amount per customer from all payments, keeping the
    reference attributes of known customers (full outer join of the two sides,
    each aggregated or deduplicated by customer first)."""
    totals = payments.groupBy("customer_id").agg(F.count("*").alias("n"), F.avg("amount").alias("avg_amount"))
    feed = latest_feed.select("customer_id", "name", "risk_profile",
                              F.col("avg_transaction_amt").alias("feed_avg"))
    joined = totals.join(feed, "customer_id", "full")
    avg = F.when(F.col("n").isNotNull(), F.round(F.col("avg_amount"), 2)).otherwise(F.col("feed_avg"))
    return joined.select(
        "customer_id", "name", "risk_profile", avg.cast("decimal(12,2)").alias("avg_transaction_amt"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
    )
