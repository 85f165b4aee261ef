"""Payments enriched with customer, store and product details as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators import ingest
from cardwatch.operators.joins import bounded_broadcast
from cardwatch.operators.publish import ISO_UTC
from cardwatch.sources.sinks import write_batch
from cardwatch.streaming.scoring import ROCKSDB

PAYMENT_COLUMNS = [*ingest.COORDINATE, "transaction_id", "customer_id", "store_id", "product_id", "amount", "event_ts"]


def customer_periods(feed: DataFrame) -> DataFrame:
    """Each version of a customer with the time from which it holds and that of the next version."""
    versions = feed.dropDuplicates(["customer_id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at"))
    return versions.select("customer_id", F.col("updated_at").alias("since"), following.alias("until"),
                           F.col("city").alias("customer_city"), F.col("state").alias("customer_state"), "risk_profile")


def enriched(payments: DataFrame, periods: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Add the customer's details as of the payment's time, and the store's and product's.

    Details without a match are null; no payment is lost or repeated.
    """
    c = periods.withColumnRenamed("customer_id", "known_id")
    holds = ((F.col("customer_id") == F.col("known_id")) & (F.col("since") <= F.col("event_ts"))
             & (F.col("until").isNull() | (F.col("event_ts") < F.col("until"))))
    s = stores.select("store_id", F.col("city").alias("store_city"), F.col("state").alias("store_state"),
                      F.col("category").alias("store_category"))
    p = products.select("product_id", F.col("category").alias("product_category"), F.col("price").alias("product_price"))
    return (payments.join(c, holds, "left").join(s, "store_id", "left").join(p, "product_id", "left").select(
        *PAYMENT_COLUMNS, "customer_city", "customer_state", "risk_profile", "store_city", "store_state",
        "store_category", "product_category", "product_price"))


def enriched_messages(rows: DataFrame) -> DataFrame:
    """One message per enriched payment, keyed by customer: money as text, ISO UTC time, nulls kept."""
    as_text = {"amount": F.col("amount").cast("string"), "product_price": F.col("product_price").cast("string"),
               "event_ts": F.date_format("event_ts", ISO_UTC)}
    body = F.struct(*[as_text.get(c, F.col(c)).alias(c) for c in rows.columns])
    return rows.select(F.col("customer_id").alias("msg_key"),
                       F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"))


def start_enrichment(spark: SparkSession, stream: DataFrame, periods: DataFrame, stores: DataFrame,
                     products: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start enriching a message stream into ``enriched`` and ``enriched_topic`` under ``out_dir``.

    A redelivered message is recognised by its coordinates, which the state keeps on the
    executors' disks.  Each micro-batch has a folder of its own in both places, so one
    that is repeated after a restart replaces itself.  ``periods`` comes from
    ``customer_periods``; pass a stored table, as every micro-batch reads it.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    periods, stores, products = (bounded_broadcast(t) for t in (periods, stores, products))
    checked = ingest.validate_payments(ingest.decode_payments(stream.dropDuplicates(ingest.COORDINATE)))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = enriched(batch, periods, stores, products).persist()
        try:
            write_batch(rows, f"{out_dir}/enriched", batch_id)
            write_batch(enriched_messages(rows), f"{out_dir}/enriched_topic", batch_id)
        finally:
            rows.unpersist()

    return (checked.filter("is_valid").select(*PAYMENT_COLUMNS).writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out_dir}/_ckpt").trigger(**(trigger or {"availableNow": True})).start())
