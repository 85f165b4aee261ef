"""Incremental loads and reference data: idempotency, stable keys, boundaries, backfill."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cardwatch.operators import incremental, reference
from cardwatch.plans import loads

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    changes = spark.createDataFrame([("b", 20, "yy", "new"), ("c", 3, "z", None)], "k string, v int, w string, extra string")
    once = incremental.upsert_by_key(target, changes, "k")
    twice = incremental.upsert_by_key(once, changes, "k")
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [("a", 1, "x", None), ("b", 20, "yy", "new"), ("c", 3, "z", None)]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_composite_key_upsert(spark):
    target = spark.createDataFrame([("h1", "s1", 1), ("h1", "s2", 2)], "h string, s string, n int")
    changes = spark.createDataFrame([("h1", "s2", 5)], "h string, s string, n int")
    out = sorted(tuple(r) for r in incremental.upsert_by_key(target, changes, ["h", "s"]).collect())
    assert out == [("h1", "s1", 1), ("h1", "s2", 5)]


def test_rescore_updates_only_scores(spark):
    silver = spark.createDataFrame([("a", 10, 0.1, False)], "transaction_id string, amount int, fraud_score double, is_fraud boolean")
    changes = spark.createDataFrame([("a", 99, 0.9, True), ("b", 5, 0.0, False)],
                                    "transaction_id string, amount int, fraud_score double, is_fraud boolean")
    out = {r.transaction_id: r for r in incremental.rescore_upsert(silver, changes, updated=("fraud_score", "is_fraud")).collect()}
    assert (out["a"].amount, out["a"].fraud_score, out["a"].is_fraud) == (10, 0.9, True)
    assert out["b"].amount == 5


def test_incremental_slice_is_strictly_newer(spark):
    src = spark.createDataFrame([(1, T), (2, T + dt.timedelta(hours=1)), (3, T + dt.timedelta(hours=2))], "id int, ts timestamp")
    tgt = src.filter("id <= 2")
    assert [r.id for r in incremental.incremental_slice(src, "ts", tgt, "ts").collect()] == [3]
    assert incremental.incremental_slice(src, "ts", tgt.limit(0), "ts").count() == 3


def test_retention_keeps_the_boundary(spark):
    as_of = T + dt.timedelta(days=30)
    df = spark.createDataFrame([(1, T), (2, T - dt.timedelta(microseconds=1))], "id int, ts timestamp")
    assert [r.id for r in incremental.retain(df, "ts", F.lit(as_of), 30).collect()] == [1]


def test_pruning_leaves_later_days_alone(spark, scratch):
    """Rows on both sides of the boundary within one day, a day that empties and one that stays."""
    hours = (-30, -1, 0, 1, 40)
    rows = spark.createDataFrame([(h, T + dt.timedelta(hours=h)) for h in hours], "id int, checked_at timestamp")
    rows.withColumn("day", F.to_date("checked_at")).coalesce(1).write.partitionBy("day").parquet(f"{scratch}/log")

    def files(day):
        return sorted(os.listdir(f"{scratch}/log/day={(T + dt.timedelta(hours=day)).date()}"))

    later = files(40)
    kept = loads.prune(spark, f"{scratch}/log", "checked_at", str((T + dt.timedelta(days=7)).replace(tzinfo=None)), 7)
    assert sorted(r.id for r in kept.collect()) == [0, 1, 40]
    assert files(40) == later


def test_surrogate_keys_are_stable_and_new_keys_grow(spark, scratch):
    first = spark.createDataFrame([("c1", "A"), ("c2", "B")], "customer_id string, name string")
    dim = reference.number_rows(first, "customer_id", 0).withColumnRenamed("_n", "customer_key")
    dim.write.parquet(f"{scratch}/dim")
    dim = spark.read.parquet(f"{scratch}/dim")
    updates = spark.createDataFrame([("c2", "B2"), ("c3", "C")], "customer_id string, name string")
    out = {r.customer_id: r for r in reference.assign_surrogate_keys(dim, updates, "customer_id", "customer_key").collect()}
    old = {r.customer_id: r.customer_key for r in dim.collect()}
    assert out["c1"].customer_key == old["c1"] and out["c2"].customer_key == old["c2"]
    assert out["c2"].name == "B2" and out["c1"].name == "A"
    assert out["c3"].customer_key > max(old.values())
    assert len({r.customer_key for r in out.values()}) == 3


def test_scd1_dimension_over_the_feed(spark, data_root):
    folder = os.path.join(data_root, "odd")
    dim = loads.scd1_dimensions(spark, folder)
    feed = spark.read.parquet(os.path.join(folder, "customer_feed.parquet"))
    assert dim.count() == feed.select("customer_id").distinct().count()
    assert dim.select("customer_key").distinct().count() == dim.count()
    latest = {r.customer_id: r.m for r in feed.groupBy("customer_id").agg(F.max("updated_at").alias("m")).collect()}
    assert all(r.updated_at == latest[r.customer_id] for r in dim.collect())


def test_seeding_keeps_existing_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = {r.customer_id: r for r in loads.load_reference_data(spark, folder, cut="2026-03-15 00:00:00").collect()}
    feed = spark.read.parquet(os.path.join(folder, "customer_feed.parquet"))
    earliest = {r.customer_id: r.m for r in feed.groupBy("customer_id").agg(F.min("updated_at").alias("m")).collect()}
    assert set(out) == set(earliest)
    assert all(out[c].updated_at == earliest[c] for c in out)


def test_backfill_matches_full_build(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    counts = {r.date_key: r for r in loads.warehouse_backfill(spark, folder).collect()}
    from cardwatch.plans import marts

    _, facts, alert_facts = marts._facts(spark, folder)
    full_f = {r.date_key: r["count"] for r in facts.groupBy("date_key").count().collect()}
    full_a = {r.date_key: r["count"] for r in alert_facts.groupBy("date_key").count().collect()}
    for k, r in counts.items():
        assert r.fact_rows == full_f.get(k, 0)
        assert r.alert_rows == full_a.get(k, 0)
    assert len(counts) == 7


def test_loads_decode_the_payment_messages_once(spark, scratch, monkeypatch):
    from cardwatch.operators import ingest

    from .helpers import messages, payment

    messages(spark, [payment(0, 0), payment(1, 60), payment(2, 120)]).write.parquet(f"{scratch}/payment_messages.parquet")
    messages(spark, []).write.parquet(f"{scratch}/alert_messages.parquet")
    decoded, decode = [], ingest.decode_payments
    monkeypatch.setattr(ingest, "decode_payments", lambda m: decoded.append(m) or decode(m))
    cut = "2026-03-02 10:01:00"
    missing = loads.load_missing_facts(spark, scratch, as_of="2026-03-02 10:01:30", cut=cut)
    assert [r.transaction_id for r in missing.collect()] == ["t0001"] and len(decoded) == 1
    assert loads.rescore_upsert(spark, scratch, cut=cut).count() == 3 and len(decoded) == 2
    assert loads.warehouse_backfill(spark, scratch, "2026-03-02", "2026-03-02").first().fact_rows == 3 and len(decoded) == 3
