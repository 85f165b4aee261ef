"""Reference data: record checks, seeding, and type-1 dimensions with surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RISK_PROFILES = ["low", "normal", "high", "critical"]


def _len_between(c: str, lo: int, hi: int) -> Column:
    return F.coalesce(F.length(c).between(lo, hi), F.lit(False))


def _errors(*checks: Column) -> Column:
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_reference_data(customers: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per distinct customer or store row with its failed checks."""
    c = customers.dropDuplicates()
    cust = c.select(
        F.lit("customer").alias("entity"),
        F.col("customer_id").alias("entity_id"),
        F.col("updated_at").alias("version"),
        _errors(
            F.when(F.coalesce(F.length("customer_id"), F.lit(0)) == 0, "bad_id"),
            F.when(~_len_between("name", 1, 200), "bad_name"),
            F.when(F.coalesce(F.length("state") > 2, F.lit(False)), "bad_state"),
            F.when(F.coalesce(F.col("total_transactions") < 0, F.lit(False))
                   | F.col("avg_transaction_amt").isNull()
                   | F.coalesce(F.col("avg_transaction_amt") < 0, F.lit(False)), "bad_totals"),
            F.when(~F.coalesce(F.col("risk_profile").isin(RISK_PROFILES), F.lit(False)), "bad_risk"),
        ).alias("errors"),
    )
    s = stores.dropDuplicates()
    store = s.select(
        F.lit("store").alias("entity"),
        F.col("store_id").alias("entity_id"),
        F.lit(None).cast("timestamp").alias("version"),
        _errors(
            F.when(F.coalesce(F.length("store_id"), F.lit(0)) == 0, "bad_id"),
            F.when(~_len_between("name", 1, 200), "bad_name"),
            F.when(~_len_between("city", 1, 100), "bad_city"),
            F.when(~F.coalesce(F.length("state") == 2, F.lit(False)), "bad_state"),
            F.when(F.coalesce(~F.col("latitude").between(-90.0, 90.0), F.lit(False)), "bad_latitude"),
            F.when(F.coalesce(~F.col("longitude").between(-180.0, 180.0), F.lit(False)), "bad_longitude"),
        ).alias("errors"),
    )
    both = cust.unionByName(store)
    return both.select("entity", "entity_id", "version", (F.size("errors") == 0).alias("is_valid"), "errors")


def latest_version(feed: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (exact repeats are one row)."""
    cols = [c for c in feed.columns if c != key]
    best = feed.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(order, *[F.col(c) for c in cols if c != order]))
                                 .alias("__r"))
    return best.select(key, "__r.*")


def earliest_version(feed: DataFrame, key: str, order: str) -> DataFrame:
    cols = [c for c in feed.columns if c != key]
    best = feed.groupBy(key).agg(F.min_by(F.struct(*cols), F.struct(order, *[F.col(c) for c in cols if c != order]))
                                 .alias("__r"))
    return best.select(key, "__r.*")


def insert_missing(existing: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Seed a reference table: keep existing rows, add source rows whose key is absent."""
    new = source.join(existing.select(key), key, "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def assign_surrogate_keys(dim: DataFrame, updates: DataFrame, key: str, sk: str) -> DataFrame:
    """Type-1 upsert with stable surrogate keys.

    ``dim`` holds ``key, sk`` plus attributes; ``updates`` holds the latest
    attributes per ``key``.  Known keys keep their surrogate key and take the new
    attributes; new keys get ``max(sk) + dense rank`` -- numbered without a global
    window: rows are counted per hash bucket first, bucket offsets come from a
    small cumulative sum, then each bucket numbers its own rows.
    """
    attrs = [c for c in updates.columns if c != key]
    known = dim.select(key, sk)
    merged = updates.join(known, key, "left")
    fresh = merged.filter(F.col(sk).isNull()).drop(sk)
    start = dim.agg(F.coalesce(F.max(sk), F.lit(0)).alias("m")).collect()[0]["m"]
    numbered = number_rows(fresh, key, start)
    kept_attrs = dim.join(updates.select(key), key, "left_anti")
    out = (
        merged.filter(F.col(sk).isNotNull()).select(key, sk, *attrs)
        .unionByName(numbered.select(key, F.col("_n").alias(sk), *attrs))
        .unionByName(kept_attrs.select(key, sk, *attrs))
    )
    return out


def number_rows(df: DataFrame, key: str, start: int, buckets: int = 64) -> DataFrame:
    """Number rows ``start + 1 ..`` in ``key`` order within hash buckets, without
    moving all rows into one partition."""
    b = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")
    with_b = df.withColumn("_bucket", b)
    counts = with_b.groupBy("_bucket").count()
    offsets = counts.select(
        "_bucket",
        (F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    w = Window.partitionBy("_bucket").orderBy(key)
    return (with_b.join(F.broadcast(offsets), "_bucket")
            .withColumn("_n", (F.lit(start) + F.col("_off") + F.row_number().over(w)).cast("bigint"))
            .drop("_bucket", "_off"))
