"""Incremental loads, table upkeep and the star schema, as jobs over a folder of raw tables.

Each job stores its table under a fresh folder of the shared root, applies the
load (a second batch of messages or feed rows, split at a cut), and returns the
stored result.  Rewrites in place go through a checkpoint so the table can be
overwritten while it is an input of the new version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts as alert_ops
from cardwatch.operators import incremental, ingest, reference
from cardwatch.operators import warehouse as wh
from cardwatch.operators.joins import bounded_broadcast
from cardwatch.functions.common import date_key, utc_date
from cardwatch.plans import quality
from cardwatch.plans.warehouse import TABLES, Warehouse, built_warehouse, full_build, raw_bronze, write_calendar
from cardwatch.sources.sinks import append_missing, replace_partitions, write_and_read
from cardwatch.sources.tables import materialize, new_run_dir, read_table, use_utc, written

DEFAULT_CUT = "2026-03-16 00:00:00"
DEFAULT_FEED_CUT = "2026-01-01 00:00:00"
DEFAULT_RETENTION_AS_OF = "2026-04-05 00:00:00"
DEFAULT_MISSING_AS_OF = "2026-03-16 01:00:00"
RETENTION_DAYS = {"bronze_transactions": 30, "bronze_alerts": 90, "quality_log": 7}


def _ts(v: str):
    return F.lit(v).cast("timestamp")


def _split(df: DataFrame, cut: str):
    return df.filter(F.col("broker_ts") < _ts(cut)), df.filter(F.col("broker_ts") >= _ts(cut))


def _messages(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_table(spark, data_dir, "payment_messages"), read_table(spark, data_dir, "alert_messages")


def _silver_of(msgs: DataFrame, amsgs: DataFrame) -> DataFrame:
    return wh.clean_transactions(ingest.bronze_rows(msgs), alert_ops.bronze_alert_rows(amsgs))


def rewrite(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` (which may read it) and return it."""
    materialize(df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stored_bronze(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Bronze payments and alerts, stored so that each message is decoded once for all loads of a job."""
    bronze, balerts = raw_bronze(spark, data_dir)
    return written(bronze, f"{root}/bronze_transactions"), written(balerts, f"{root}/bronze_alerts")


# -- I1 .. I4 ----------------------------------------------------------------------


def incremental_slice(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Bronze rows of all messages newer than the bronze table loaded before ``cut``."""
    msgs, _ = _messages(spark, data_dir)
    before, _ = _split(msgs, cut)
    target = ingest.bronze_rows(before)
    source = ingest.bronze_rows(msgs)
    return incremental.incremental_slice(source, "broker_ts", target, "broker_ts").select(
        "kafka_topic", "kafka_partition", "kafka_offset", "broker_ts")


def upsert_by_key(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Silver built before ``cut``, upserted with silver built from the later messages."""
    msgs, amsgs = _messages(spark, data_dir)
    before, after = _split(msgs, cut)
    path = new_run_dir(spark, "upsert_by_key")
    target = write_and_read(spark, _silver_of(before, _split(amsgs, cut)[0]).select(*wh.SILVER_COLUMNS), path)
    changes = _silver_of(after, amsgs).select(*wh.SILVER_COLUMNS)
    out = rewrite(spark, incremental.upsert_by_key(target, changes, "transaction_id"), path)
    return out.select("transaction_id", "customer_id", "amount", "transaction_at", "fraud_score")


def append_new_columns(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Payments before ``cut``, upserted with later payments that carry ``device_os``."""
    msgs, _ = _messages(spark, data_dir)
    before, after = _split(msgs, cut)
    path = new_run_dir(spark, "append_new_columns")
    target = write_and_read(spark, ingest.payments(before).select("transaction_id", "customer_id", "amount"), path)
    changes = ingest.payments(after).select("transaction_id", "customer_id", "amount", "device_os")
    out = rewrite(spark, incremental.upsert_by_key(target, changes, "transaction_id"), path)
    return out.select("transaction_id", "customer_id", "amount", "device_os")


def rescore_upsert(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Silver before ``cut`` rescored from silver over all messages."""
    root = new_run_dir(spark, "rescore_upsert")
    bronze, balerts = _stored_bronze(spark, data_dir, root)
    silver = write_and_read(spark, wh.clean_transactions(_split(bronze, cut)[0], _split(balerts, cut)[0]), f"{root}/silver")
    changes = wh.clean_transactions(bronze, balerts)
    out = rewrite(spark, incremental.rescore_upsert(silver, changes), f"{root}/silver")
    return out.select("transaction_id", "amount", "store_id", "fraud_score", "is_fraud", "cleaned_at")


# -- I5, I6: reference data -------------------------------------------------------------

CUSTOMER_DIM_ATTRS = ["name", "email", "city", "state", "risk_profile", "updated_at"]


def _scd1(spark: SparkSession, feed: DataFrame, key: str, sk: str, order: str, cut: str, path: str) -> DataFrame:
    """Build a type-1 dimension from rows before ``cut``, then apply the later rows."""
    first = reference.latest_version(feed.filter(F.col(order) < _ts(cut)), key, order)
    dim = write_and_read(spark, reference.number_rows(first, key, 0).withColumnRenamed("_n", sk), path)
    rest = reference.latest_version(feed.filter(F.col(order) >= _ts(cut)), key, order)
    return rewrite(spark, reference.assign_surrogate_keys(dim, rest, key, sk), path)


def customer_dimension(spark: SparkSession, data_dir: str, cut: str = DEFAULT_FEED_CUT) -> DataFrame:
    feed = read_table(spark, data_dir, "customer_feed").select("customer_id", *CUSTOMER_DIM_ATTRS)
    return _scd1(spark, feed, "customer_id", "customer_key", "updated_at", cut, new_run_dir(spark, "dim_customer_scd1"))


def store_dimension(spark: SparkSession, data_dir: str, cut: str = DEFAULT_FEED_CUT) -> DataFrame:
    stores = read_table(spark, data_dir, "store_master")
    return _scd1(spark, stores, "store_id", "store_key", "created_at", cut, new_run_dir(spark, "dim_store_scd1"))


def product_dimension(spark: SparkSession, data_dir: str, cut: str = DEFAULT_FEED_CUT) -> DataFrame:
    products = read_table(spark, data_dir, "product_catalog")
    return _scd1(spark, products, "product_id", "product_key", "created_at", cut,
                 new_run_dir(spark, "dim_product_scd1"))


def scd1_dimensions(spark: SparkSession, data_dir: str, cut: str = DEFAULT_FEED_CUT) -> DataFrame:
    """Type-1 customer dimension with stable surrogate keys (stores and products:
    ``store_dimension``, ``product_dimension``)."""
    use_utc(spark)
    return customer_dimension(spark, data_dir, cut).select("customer_id", "customer_key", *CUSTOMER_DIM_ATTRS)


def load_reference_data(spark: SparkSession, data_dir: str, cut: str = DEFAULT_FEED_CUT) -> DataFrame:
    """Seed customers (earliest version per id) without touching existing rows;
    stores and products are seeded the same way into their own tables."""
    use_utc(spark)
    feed = read_table(spark, data_dir, "customer_feed")
    root = new_run_dir(spark, "reference")
    existing = reference.earliest_version(feed.filter(F.col("updated_at") < _ts(cut)), "customer_id", "updated_at")
    existing.write.parquet(f"{root}/customers")
    append_missing(spark, reference.earliest_version(feed, "customer_id", "updated_at"), f"{root}/customers",
                   ["customer_id"])
    for name, key in (("store_master", "store_id"), ("product_catalog", "product_id")):
        append_missing(spark, read_table(spark, data_dir, name), f"{root}/{name}", [key])
    return spark.read.parquet(f"{root}/customers").select("customer_id", "name", "risk_profile", "updated_at")


def refresh_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs, _ = _messages(spark, data_dir)
    feed = reference.latest_version(read_table(spark, data_dir, "customer_feed"), "customer_id", "updated_at")
    return incremental.refresh_customer_totals(ingest.payments(msgs), feed)


# -- I7: retention -------------------------------------------------------------------


def retention_prune(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_RETENTION_AS_OF) -> DataFrame:
    """Store bronze payments, alerts and the quality log, then delete rows older than each table's retention."""
    msgs, amsgs = _messages(spark, data_dir)
    root = new_run_dir(spark, "retention")
    tables = {
        "bronze_transactions": ingest.bronze_rows(msgs).select("kafka_partition", "kafka_offset", "broker_ts"),
        "bronze_alerts": alert_ops.bronze_alert_rows(amsgs).select("kafka_partition", "kafka_offset", "broker_ts"),
    }
    out = []
    for name, rows in tables.items():
        path = f"{root}/{name}"
        rows.withColumn("day", utc_date("broker_ts")).write.partitionBy("day").parquet(path)
        kept = prune(spark, path, "broker_ts", as_of, RETENTION_DAYS[name])
        out.append(kept.select(F.lit(name).alias("table_name"), "kafka_partition", "kafka_offset", "broker_ts"))
    log = quality.quality_report(spark, data_dir).withColumn("day", utc_date("checked_at"))
    log.write.partitionBy("day").parquet(f"{root}/quality_log")
    prune(spark, f"{root}/quality_log", "checked_at", as_of, RETENTION_DAYS["quality_log"])
    return reduce(DataFrame.unionByName, out)


def prune(spark: SparkSession, path: str, time_col: str, as_of: str, days: int) -> DataFrame:
    """Delete a table's rows strictly older than ``days`` before ``as_of`` and return the table.

    The table is partitioned by ``day``, the date of ``time_col``; later days are neither read nor written.
    """
    last = utc_date(_ts(as_of) - F.expr(f"INTERVAL {days} DAYS"))
    old = spark.read.parquet(path).filter(F.col("day") <= last)
    replace_partitions(incremental.retain(old, time_col, _ts(as_of), days), materialize(old.select("day").distinct()), path)
    return spark.read.parquet(path)


# -- J4 .. J6: star schema -----------------------------------------------------------


def star_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid silver rows with customer, store and product surrogate keys, appended once."""
    msgs, amsgs = _messages(spark, data_dir)
    silver = _silver_of(msgs, amsgs).filter("is_valid")
    customers = customer_dimension(spark, data_dir).select("customer_id", "customer_key")
    stores = bounded_broadcast(store_dimension(spark, data_dir).select("store_id", "store_key"))
    products = bounded_broadcast(product_dimension(spark, data_dir).select("product_id", "product_key"))
    facts = (silver.join(customers, "customer_id").join(stores, "store_id").join(products, "product_id", "left")
             .select("transaction_id", "customer_key", "store_key", "product_key", "amount", "transaction_at",
                     "fraud_score", "is_fraud"))
    path = new_run_dir(spark, "star_fact_transactions")
    append_missing(spark, facts, path, ["transaction_id"])
    return spark.read.parquet(path)


def star_fact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze alert of a known customer, with its surrogate key and parsed rules."""
    _, amsgs = _messages(spark, data_dir)
    customers = customer_dimension(spark, data_dir).select("customer_id", "customer_key")
    alerts = alert_ops.bronze_alert_rows(amsgs)
    return alerts.join(customers, "customer_id").select(
        "kafka_partition", "kafka_offset", "transaction_id", "customer_key", "fraud_score",
        F.from_json("rules_triggered", "array<string>").alias("rules_triggered"), "detected_at")


def load_missing_facts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_MISSING_AS_OF,
                       lookback_hours: int = 2, cut: str = DEFAULT_CUT) -> DataFrame:
    """Recent source facts absent from the fact table, appended to it."""
    root = new_run_dir(spark, "load_missing_facts")
    bronze, balerts = _stored_bronze(spark, data_dir, root)

    def facts_of(b: DataFrame, a: DataFrame, name: str) -> DataFrame:
        silver = written(wh.clean_transactions(b, a), f"{root}/{name}")
        ids = b.select("customer_name", "broker_ts", *[
            F.get_json_object("raw_payload", f"$.{c}").alias(c) for c in ("customer_id", "transaction_id")])
        facts = wh.fact_transactions(silver, wh.dim_customer(wh.customer_stats(silver, ids)), wh.dim_store(silver))
        return facts.join(ids.groupBy("transaction_id").agg(F.max("broker_ts").alias("broker_ts")), "transaction_id")

    path = f"{root}/facts"
    fact = write_and_read(spark, facts_of(_split(bronze, cut)[0], _split(balerts, cut)[0], "silver_before"), path)
    source = facts_of(bronze, balerts, "silver")
    lo = _ts(as_of) - F.expr(f"INTERVAL {lookback_hours} HOURS")
    missing = (source.filter((F.col("broker_ts") >= lo) & (F.col("broker_ts") <= _ts(as_of)))
               .join(fact.select("transaction_id"), "transaction_id", "left_anti"))
    missing = materialize(missing)
    append_missing(spark, missing, path, ["transaction_id"])
    return missing.select("transaction_id", "customer_id", "amount", "transaction_at")


# -- backfill -------------------------------------------------------------------------

DEFAULT_BACKFILL = ("2026-03-09", "2026-03-15")
DEFAULT_BACKFILL_EARLIER_CUT = "2026-03-12 00:00:00"


def backfill(w: Warehouse, bronze: DataFrame, bronze_alerts: DataFrame, start: str, end: str) -> None:
    """Rebuild every dated table for event dates ``[start, end]`` from all of bronze;
    other date partitions are left as they are."""
    now = F.current_timestamp()
    silver = materialize(wh.clean_transactions(bronze, bronze_alerts, now))
    alerts = materialize(wh.clean_alerts(bronze_alerts))
    names = bronze.select("customer_name", F.get_json_object("raw_payload", "$.customer_id").alias("customer_id"))
    dim_c = materialize(wh.dim_customer(wh.customer_stats(silver, names, now), now))
    dim_s = wh.dim_store(silver)
    days = _dates(w.spark, start, end)
    for name, rows, time in (("clean_transactions", silver, "transaction_at"), ("clean_alerts", alerts, "detected_at")):
        w.replace_partitions(name, rows.withColumn("event_date", utc_date(time)).filter(F.col("event_date").isin(days)), days)
    write_calendar(w)
    keys = [int(d.strftime("%Y%m%d")) for d in days]
    in_range = F.col("date_key").isin(keys)
    w.replace_partitions("fact_transactions", wh.fact_transactions(silver, dim_c, dim_s, now).filter(in_range), keys)
    w.replace_partitions("fact_alerts", wh.fact_alerts(alerts, dim_c, now).filter(in_range), keys)
    facts, alert_facts = (w.table(name).filter(in_range) for name in ("fact_transactions", "fact_alerts"))
    w.replace_partitions("hourly_sales", wh.hourly_sales(facts, now).withColumn("date_key", date_key("hour_timestamp")), keys)
    w.replace_partitions("daily_fraud", wh.daily_fraud(facts, alert_facts, now), keys)


def _dates(spark: SparkSession, start: str, end: str):
    row = spark.range(1).select(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")).alias("d")).first()
    return row["d"]


def warehouse_backfill(spark: SparkSession, data_dir: str, start: str = DEFAULT_BACKFILL[0],
                       end: str = DEFAULT_BACKFILL[1]) -> DataFrame:
    """Build the warehouse from bronze landed before an earlier cut, then backfill
    ``[start, end]`` from all bronze; returns per-date row counts in the range."""
    root = new_run_dir(spark, "backfill")
    w = Warehouse(spark, f"{root}/gold")
    bronze, balerts = _stored_bronze(spark, data_dir, root)
    early = DEFAULT_BACKFILL_EARLIER_CUT
    full_build(w, _split(bronze, early)[0], _split(balerts, early)[0])
    backfill(w, bronze, balerts, start, end)
    keys = [int(d.strftime("%Y%m%d")) for d in _dates(spark, start, end)]
    days = spark.createDataFrame([(k,) for k in keys], "date_key int")

    def count(name: str, alias: str) -> DataFrame:
        df = w.table(name)
        if "date_key" not in df.columns:
            df = df.withColumn("date_key", date_key("hour_timestamp"))
        return df.filter(F.col("date_key").isin(keys)).groupBy("date_key").agg(F.count("*").alias(alias))

    out = (days.join(count("fact_transactions", "fact_rows"), "date_key", "left")
           .join(count("fact_alerts", "alert_rows"), "date_key", "left")
           .join(count("hourly_sales", "hourly_rows"), "date_key", "left"))
    return out.fillna(0, ["fact_rows", "alert_rows", "hourly_rows"]).select(
        "date_key", *[F.col(c).cast("bigint").alias(c) for c in ("fact_rows", "alert_rows", "hourly_rows")])


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and pass/warn/skip status of every warehouse table and both bronze tables."""
    w = built_warehouse(spark, data_dir)
    names = ["bronze_transactions", "bronze_alerts"]
    rows = []
    for name in names:
        df = w.spark.read.parquet(f"{w.bronze_root}/{name}")
        rows.append((name, df.count()))
    for name in TABLES:
        df = w.read(name)
        rows.append((name, df.count() if df is not None else None))
    out = spark.createDataFrame(rows, "table_name string, row_count bigint")
    status = F.when(F.col("row_count").isNull(), "skip").when(F.col("row_count") > 0, "pass").otherwise("warn")
    return out.withColumn("status", status)
