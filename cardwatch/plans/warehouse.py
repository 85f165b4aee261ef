"""The warehouse refresh job: bronze -> silver -> statistics, dimensions, facts, aggregates.

``refresh`` runs in full on the first call and incrementally afterwards, with
identical results:

* A high-water mark on bronze ``ingested_at`` (payments and alerts alike) selects
  what arrived since the last run.
* Every transaction named by a new payment **or a new alert** is re-staged from
  all of its bronze rows, so a late alert updates its transaction's score.
* Silver, facts and aggregates are stored partitioned by date.  Only touched
  date partitions are recomputed -- from all of their rows, never only the new
  ones -- and replaced with dynamic partition overwrite; a partition emptied by a
  correction is overwritten with no rows.
* Per-customer and per-store tables are recomputed for touched keys only.

Staged results are checkpointed before they overwrite the table they were read
from, which also cuts the lineage of the long incremental plan.

The mark is emptied before the first table changes and set after the last one.  A run
that finds it empty follows one that was interrupted, when tables may be of different
loads or half written, so it builds everything anew from bronze.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions.common import date_key, utc_date, utc_hour_start
from cardwatch.operators import alerts as alert_ops
from cardwatch.operators import ingest
from cardwatch.operators import warehouse as wh
from cardwatch.sources.sinks import append_missing, read_if_exists
from cardwatch.sources.tables import materialize, new_run_dir, read_table, use_utc

TABLES = [
    "clean_transactions", "clean_alerts", "customer_stats", "dim_customer", "dim_store", "dim_date",
    "fact_transactions", "fact_alerts", "hourly_sales", "daily_fraud",
]
PARTITION = {
    "clean_transactions": "event_date",
    "clean_alerts": "event_date",
    "fact_transactions": "date_key",
    "fact_alerts": "date_key",
    "hourly_sales": "date_key",
    "daily_fraud": "date_key",
}
PUBLIC_COLUMNS = {
    "clean_transactions": wh.SILVER_COLUMNS,
    "clean_alerts": ["transaction_id", "alert_type", "customer_id", "fraud_score", "rules_triggered",
                     "raw_payload", "detected_at", "schema_version", "ingested_at"],
    "hourly_sales": ["hour_timestamp", "store_id", "transaction_count", "total_amount", "avg_amount",
                     "fraud_count", "computed_at"],
}


class Warehouse:
    """Locations of the warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, bronze_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_root = bronze_root
        self._pending: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema_of(self, name: str) -> StructType | None:
        if name in self._pending:
            return StructType.fromJson(json.loads(self._pending[name]))
        stored = read_if_exists(self.spark, self.path("_schemas"))
        if stored is None:
            return None
        rows = stored.filter(F.col("table_name") == name).collect()
        return StructType.fromJson(json.loads(rows[0]["schema_json"])) if rows else None

    def read(self, name: str) -> DataFrame | None:
        """The stored table (partition columns last); a table without files is returned
        empty with its recorded schema, a table without a folder as None."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        schema = self._schema_of(name)
        return self.spark.createDataFrame([], schema) if schema is not None else None

    def raw(self, name: str) -> DataFrame:
        df = self.read(name)
        if df is None:
            raise FileNotFoundError(self.path(name))
        return df

    def mark(self) -> _dt.datetime | None:
        """The greatest ``ingested_at`` in all tables; None before the first run and after an interrupted one."""
        stored = self.read("_mark")
        return stored.agg(F.max("mark")).first()[0] if stored is not None else None

    def set_mark(self, mark: _dt.datetime | None) -> None:
        self.spark.createDataFrame([(mark,)], "mark timestamp").write.mode("overwrite").parquet(self.path("_mark"))

    def record_schema(self, name: str, df: DataFrame) -> None:
        part = PARTITION.get(name)
        fields = [f for f in df.schema.fields if f.name != part] + ([df.schema[part]] if part else [])
        self._pending[name] = StructType(fields).json()

    def save_schemas(self) -> None:
        """Store the schemas of the tables written by this run (a small table)."""
        stored = read_if_exists(self.spark, self.path("_schemas"))
        known = {r["table_name"]: r["schema_json"] for r in stored.collect()} if stored is not None else {}
        known.update(self._pending)
        rows = sorted(known.items())
        (self.spark.createDataFrame(rows, "table_name string, schema_json string").coalesce(1)
         .write.mode("overwrite").parquet(self.path("_schemas")))

    def table(self, name: str) -> DataFrame:
        """A warehouse table with only its public columns (partition helpers dropped)."""
        df = self.raw(name)
        cols = PUBLIC_COLUMNS.get(name)
        if cols:
            return df.select(*cols)
        if name == "fact_transactions":
            return df.select("transaction_id", "date_key", "customer_id", "store_id", "product_id", "amount",
                             "currency", "payment_method", "fraud_score", "is_fraud", "transaction_at", "loaded_at")
        if name == "fact_alerts":
            return df.select("transaction_id", "date_key", "customer_id", "alert_type", "fraud_score",
                             "rules_triggered", "detected_at", "loaded_at")
        if name == "daily_fraud":
            return df.select("date_key", "total_alerts", "total_txns", "fraud_rate", "top_rule", "avg_score",
                             "computed_at")
        return df

    # -- writing -----------------------------------------------------------------

    def write_full(self, name: str, df: DataFrame) -> None:
        self.record_schema(name, df)
        part = PARTITION.get(name)
        w = df.write.mode("overwrite")
        if part:
            w = w.partitionBy(part)
        w.parquet(self.path(name))

    def replace_partitions(self, name: str, new_rows: DataFrame, touched: list) -> None:
        """Replace the partitions listed in ``touched`` by ``new_rows`` (which holds
        their complete new content); stored partitions left without rows are
        overwritten empty."""
        part = PARTITION[name]
        staged = materialize(new_rows)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(self.path(name)))
        present = {r[0] for r in staged.select(part).distinct().collect()}
        stored = {r[0] for r in self.raw(name).filter(F.col(part).isin(touched)).select(part).distinct().collect()}
        empty_schema = staged.drop(part).schema
        for value in stored - present:
            (self.spark.createDataFrame([], empty_schema).write.mode("overwrite")
             .parquet(f"{self.path(name)}/{part}={value}"))

    def replace_keys(self, name: str, recomputed: DataFrame, touched_keys: DataFrame, key: str) -> None:
        """Unpartitioned upsert: drop touched keys, add their recomputed rows."""
        old = self.raw(name)
        merged = old.join(touched_keys, key, "left_anti").unionByName(recomputed.select(*old.columns))
        materialize(merged).write.mode("overwrite").parquet(self.path(name))


def _silver_with_partition(silver: DataFrame) -> DataFrame:
    return silver.withColumn("event_date", utc_date("transaction_at"))


def _alerts_with_partition(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.withColumn("event_date", utc_date("detected_at"))


def _bronze_txn_ids(bronze: DataFrame) -> DataFrame:
    return bronze.select(F.get_json_object("raw_payload", "$.transaction_id").alias("transaction_id"))


def write_calendar(w: Warehouse) -> None:
    """Store the whole years of all payments and alerts, so that every fact has its date."""
    dates = w.raw("clean_transactions").select("event_date").union(w.raw("clean_alerts").select("event_date"))
    w.write_full("dim_date", wh.calendar_of(dates, "event_date"))


def full_build(w: Warehouse, bronze: DataFrame, bronze_alerts: DataFrame) -> None:
    now = F.current_timestamp()
    silver = wh.clean_transactions(bronze, bronze_alerts, now)
    w.write_full("clean_transactions", _silver_with_partition(silver))
    silver = w.table("clean_transactions")
    w.write_full("clean_alerts", _alerts_with_partition(wh.clean_alerts(bronze_alerts)))
    stats = wh.customer_stats(silver, bronze.select("customer_name", F.get_json_object(
        "raw_payload", "$.customer_id").alias("customer_id")), now)
    w.write_full("customer_stats", stats)
    w.write_full("dim_customer", wh.dim_customer(w.table("customer_stats"), now))
    w.write_full("dim_store", wh.dim_store(silver))
    write_calendar(w)
    w.write_full("fact_transactions", wh.fact_transactions(silver, w.table("dim_customer"), w.table("dim_store"), now))
    w.write_full("fact_alerts", wh.fact_alerts(w.table("clean_alerts"), w.table("dim_customer"), now))
    facts = w.table("fact_transactions")
    w.write_full("hourly_sales", wh.hourly_sales(facts, now).withColumn("date_key", date_key("hour_timestamp")))
    w.write_full("daily_fraud", wh.daily_fraud(facts, w.table("fact_alerts"), now))


def incremental_build(w: Warehouse, bronze: DataFrame, bronze_alerts: DataFrame, mark) -> None:
    spark = w.spark
    now = F.current_timestamp()
    new_pay = bronze.filter(F.col("ingested_at") > F.lit(mark))
    new_alerts = bronze_alerts.filter(F.col("ingested_at") > F.lit(mark))
    cached: list[DataFrame] = []

    def keep_cached(df: DataFrame) -> DataFrame:
        cached.append(df.persist())
        return df

    # Sets derived from bronze (never overwritten here) are cached; results read
    # from a table that is overwritten below are materialized first.
    touched = keep_cached(_bronze_txn_ids(new_pay).unionByName(new_alerts.select("transaction_id")).distinct())

    # Silver transactions: re-stage touched transactions from all their bronze rows.
    bronze_tid = bronze.withColumn("_tid", F.get_json_object("raw_payload", "$.transaction_id"))
    bronze_touched = bronze_tid.join(touched.withColumnRenamed("transaction_id", "_tid"), "_tid", "left_semi").drop("_tid")
    alerts_touched = bronze_alerts.join(touched, "transaction_id", "left_semi")
    restaged = keep_cached(_silver_with_partition(wh.clean_transactions(bronze_touched, alerts_touched, now)))
    old_silver = w.raw("clean_transactions")
    old_touched = materialize(old_silver.join(touched, "transaction_id", "left_semi"))
    dates = [r[0] for r in restaged.select("event_date").union(old_touched.select("event_date")).distinct().collect()]
    keep = old_silver.filter(F.col("event_date").isin(dates)).join(touched, "transaction_id", "left_anti")
    w.replace_partitions("clean_transactions", keep.unionByName(restaged), dates)
    silver = w.table("clean_transactions")

    # Silver alerts: recompute the touched alerted transactions.
    alert_tids = new_alerts.select("transaction_id").distinct()
    new_clean = keep_cached(_alerts_with_partition(
        wh.clean_alerts(bronze_alerts.join(alert_tids, "transaction_id", "left_semi"))))
    old_alerts = w.raw("clean_alerts")
    old_alert_touched = old_alerts.join(alert_tids, "transaction_id", "left_semi")
    adates = [r[0] for r in new_clean.select("event_date").union(old_alert_touched.select("event_date")).distinct().collect()]
    akeep = old_alerts.filter(F.col("event_date").isin(adates)).join(alert_tids, "transaction_id", "left_anti")
    w.replace_partitions("clean_alerts", akeep.unionByName(new_clean), adates)

    # Customer statistics and dimensions for touched customers and stores.
    touched_customers = keep_cached(restaged.select("customer_id").union(old_touched.select("customer_id"))
                                    .filter(F.col("customer_id").isNotNull()).distinct())
    touched_stores = keep_cached(restaged.select("store_id").union(old_touched.select("store_id"))
                                 .filter(F.col("store_id").isNotNull()).distinct())
    names = bronze.select("customer_name", F.get_json_object("raw_payload", "$.customer_id").alias("customer_id"))
    stats = wh.customer_stats(silver.join(touched_customers, "customer_id", "left_semi"),
                              names.join(touched_customers, "customer_id", "left_semi"), now)
    before_dim = materialize(w.raw("dim_customer").select("customer_id"))
    w.replace_keys("customer_stats", stats, touched_customers, "customer_id")
    wh.dim_customer(w.table("customer_stats"), now).write.mode("overwrite").parquet(w.path("dim_customer"))
    w.replace_keys("dim_store", wh.dim_store(silver.join(touched_stores, "store_id", "left_semi")), touched_stores,
                   "store_id")
    write_calendar(w)
    dim_c = w.table("dim_customer")
    dim_s = w.table("dim_store")

    # Fact transactions: the touched transactions, in their old and new dates.
    old_facts = w.raw("fact_transactions")
    new_facts = keep_cached(wh.fact_transactions(silver.join(touched, "transaction_id", "left_semi"), dim_c, dim_s, now))
    fdates = [r[0] for r in new_facts.select("date_key")
              .union(old_facts.join(touched, "transaction_id", "left_semi").select("date_key")).distinct().collect()]
    fkeep = old_facts.filter(F.col("date_key").isin(fdates)).join(touched, "transaction_id", "left_anti")
    w.replace_partitions("fact_transactions", fkeep.unionByName(new_facts.select(*fkeep.columns)), fdates)

    # Fact alerts: touched alerts, plus alerts of customers entering or leaving the dimension.
    changed_customers = (dim_c.select("customer_id").join(before_dim, "customer_id", "left_anti")
                         .union(before_dim.join(dim_c.select("customer_id"), "customer_id", "left_anti")))
    silver_alerts = w.table("clean_alerts")
    affected = keep_cached(silver_alerts.join(alert_tids, "transaction_id", "left_semi")
                           .unionByName(silver_alerts.join(changed_customers, "customer_id", "left_semi"))
                           .select("transaction_id").distinct())
    old_fa = w.raw("fact_alerts")
    new_fa = keep_cached(wh.fact_alerts(silver_alerts.join(affected, "transaction_id", "left_semi"), dim_c, now))
    fadates = [r[0] for r in new_fa.select("date_key")
               .union(old_fa.join(affected, "transaction_id", "left_semi").select("date_key")).distinct().collect()]
    fakeep = old_fa.filter(F.col("date_key").isin(fadates)).join(affected, "transaction_id", "left_anti")
    w.replace_partitions("fact_alerts", fakeep.unionByName(new_fa.select(*fakeep.columns)), fadates)

    # Aggregates: recompute touched days from all of their facts.
    facts = w.table("fact_transactions")
    hourly = wh.hourly_sales(facts.filter(F.col("date_key").isin(fdates)), now).withColumn(
        "date_key", date_key("hour_timestamp"))
    w.replace_partitions("hourly_sales", hourly, fdates)
    days = sorted(set(fdates) | set(fadates))
    daily = wh.daily_fraud(facts.filter(F.col("date_key").isin(days)),
                           w.table("fact_alerts").filter(F.col("date_key").isin(days)), now)
    w.replace_partitions("daily_fraud", daily, days)
    for df in cached:
        df.unpersist()


def refresh(spark: SparkSession, bronze: DataFrame, bronze_alerts: DataFrame, root: str) -> DataFrame:
    """Refresh the warehouse under ``root`` from the bronze tables; returns row counts.

    The mark is the greatest bronze ``ingested_at`` already processed, stored in
    ``<root>/_mark``.  Without one, everything is built.
    """
    use_utc(spark)
    w = Warehouse(spark, root)
    mark = w.mark()
    new_mark = (bronze.select("ingested_at").unionByName(bronze_alerts.select("ingested_at"))
                .agg(F.max("ingested_at").alias("m")).collect()[0]["m"])
    if mark is None or (new_mark is not None and new_mark > mark):
        w.set_mark(None)
        if mark is None:
            full_build(w, bronze, bronze_alerts)
        else:
            incremental_build(w, bronze, bronze_alerts, mark)
        w.save_schemas()
        w.set_mark(new_mark)
    return layer_counts_of(w, TABLES)


def layer_counts_of(w: Warehouse, names: list[str]) -> DataFrame:
    rows = []
    for name in names:
        df = w.read(name)
        rows.append((name, df.count() if df is not None else None))
    return w.spark.createDataFrame(rows, "table_name string, row_count bigint")


# -- helpers building inputs from the raw tables ------------------------------------


def raw_bronze(spark: SparkSession, data_dir: str, ingested_at: Column | None = None):
    """Bronze payment and alert rows (not stored) for every valid message of ``data_dir``."""
    use_utc(spark)
    pay = ingest.bronze_rows(read_table(spark, data_dir, "payment_messages"), ingested_at)
    alerts = alert_ops.bronze_alert_rows(read_table(spark, data_dir, "alert_messages"), ingested_at)
    return pay, alerts


def load_bronze_by_cuts(spark: SparkSession, data_dir: str, root: str, cuts: list[str]):
    """Land bronze in several loads split by broker time at ``cuts``; yields after each load.

    Each load stamps its rows with a later ``ingested_at`` than the previous one.
    """
    use_utc(spark)
    msgs = read_table(spark, data_dir, "payment_messages")
    amsgs = read_table(spark, data_dir, "alert_messages")
    bounds = [None] + [F.lit(c).cast("timestamp") for c in cuts] + [None]
    base = _dt.datetime(2000, 1, 1)
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]

        def part(df: DataFrame) -> DataFrame:
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("broker_ts") >= lo)
            if hi is not None:
                cond = cond & (F.col("broker_ts") < hi)
            return df.filter(cond)

        stamp = F.lit(base + _dt.timedelta(hours=i)).cast("timestamp")
        append_missing(spark, ingest.bronze_rows(part(msgs), stamp), f"{root}/bronze_transactions",
                       ["kafka_topic", "kafka_partition", "kafka_offset"])
        append_missing(spark, alert_ops.bronze_alert_rows(part(amsgs), stamp), f"{root}/bronze_alerts",
                       ["kafka_partition", "kafka_offset"])
        yield (spark.read.parquet(f"{root}/bronze_transactions"), spark.read.parquet(f"{root}/bronze_alerts"))


DEFAULT_CUTS = ["2026-03-16 12:30:00"]


def medallion_refresh(spark: SparkSession, data_dir: str, cuts: list[str] | None = None) -> DataFrame:
    """Whole warehouse job over ``data_dir``: bronze is landed in loads split by
    broker time (default: one cut inside an hour), and the warehouse is refreshed
    after each load -- first in full, then incrementally.  Returns row counts."""
    root = new_run_dir(spark, "warehouse")
    counts = None
    for bronze, balerts in load_bronze_by_cuts(spark, data_dir, root, DEFAULT_CUTS if cuts is None else cuts):
        counts = refresh(spark, bronze, balerts, f"{root}/gold")
    return counts


def built_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Land all bronze rows at once and build the warehouse in full."""
    root = new_run_dir(spark, "warehouse")
    bronze, balerts = raw_bronze(spark, data_dir)
    append_missing(spark, bronze, f"{root}/bronze_transactions", ["kafka_topic", "kafka_partition", "kafka_offset"])
    append_missing(spark, balerts, f"{root}/bronze_alerts", ["kafka_partition", "kafka_offset"])
    refresh(spark, spark.read.parquet(f"{root}/bronze_transactions"), spark.read.parquet(f"{root}/bronze_alerts"),
            f"{root}/gold")
    return Warehouse(spark, f"{root}/gold", bronze_root=root)
