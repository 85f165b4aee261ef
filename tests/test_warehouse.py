"""Warehouse laws: incremental refresh equals a full build; a rerun changes nothing;
marts match their definitions."""

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import warehouse as wh
from cardwatch.plans import marts
from cardwatch.plans.warehouse import TABLES, Warehouse, load_bronze_by_cuts, refresh

VOLATILE = {"cleaned_at", "ingested_at", "updated_at", "valid_from", "loaded_at", "computed_at"}


def snapshot(w: Warehouse, name: str):
    df = w.table(name)
    cols = sorted(c for c in df.columns if c not in VOLATILE)
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def two_builds(spark, data_root):
    import tempfile

    folder = os.path.join(data_root, "sf0.001")
    root_a, root_b = tempfile.mkdtemp(prefix="wh-a-"), tempfile.mkdtemp(prefix="wh-b-")
    for bronze, alerts in load_bronze_by_cuts(spark, folder, root_a, ["2026-03-09 10:30:00", "2026-03-20 07:45:00"]):
        refresh(spark, bronze, alerts, f"{root_a}/gold")
    for bronze, alerts in load_bronze_by_cuts(spark, folder, root_b, []):
        refresh(spark, bronze, alerts, f"{root_b}/gold")
    return Warehouse(spark, f"{root_a}/gold"), Warehouse(spark, f"{root_b}/gold"), root_a


@pytest.mark.parametrize("name", TABLES)
def test_incremental_equals_full(two_builds, name):
    inc, full, _ = two_builds
    assert snapshot(inc, name) == snapshot(full, name)


def test_rerun_changes_nothing(spark, two_builds):
    inc, _, root = two_builds
    before = {n: snapshot(inc, n) for n in ("clean_transactions", "fact_transactions", "hourly_sales")}
    refresh(spark, spark.read.parquet(f"{root}/bronze_transactions"), spark.read.parquet(f"{root}/bronze_alerts"),
            inc.root)
    assert {n: snapshot(inc, n) for n in before} == before


def test_late_alert_restages_its_transaction(spark, scratch):
    from .helpers import messages, payment

    pays = messages(spark, [payment(0, 0), payment(1, 60)])
    from cardwatch.operators import alerts as alert_ops
    from cardwatch.operators import ingest

    stamp1 = F.lit("2026-03-02 12:00:00").cast("timestamp")
    stamp2 = F.lit("2026-03-02 13:00:00").cast("timestamp")
    bronze = ingest.bronze_rows(pays, stamp1)
    bronze.write.parquet(f"{scratch}/b")
    empty_alerts = alert_ops.bronze_alert_rows(messages(spark, [], topic="alerts"), stamp1)
    empty_alerts.write.parquet(f"{scratch}/a")
    refresh(spark, spark.read.parquet(f"{scratch}/b"), spark.read.parquet(f"{scratch}/a"), f"{scratch}/gold")
    # A made-up alert arriving after its transaction was staged.
    alert = {"transaction_id": "t0001", "customer_id": "C1", "fraud_score": "0.900", "rules_triggered": ["FR-001"],
             "transaction_amount": "100.00", "detected_at": "2026-03-02T10:01:00Z"}
    alert_ops.bronze_alert_rows(messages(spark, [alert], topic="alerts"), stamp2).write.mode("append").parquet(
        f"{scratch}/a")
    refresh(spark, spark.read.parquet(f"{scratch}/b"), spark.read.parquet(f"{scratch}/a"), f"{scratch}/gold")
    silver = {r.transaction_id: r for r in Warehouse(spark, f"{scratch}/gold").table("clean_transactions").collect()}
    assert silver["t0001"].is_fraud and str(silver["t0001"].fraud_score) == "0.900"
    assert not silver["t0000"].is_fraud


def _bronze(spark, payloads, stamp):
    from cardwatch.operators import alerts as alert_ops
    from cardwatch.operators import ingest

    from .helpers import messages

    stamp = F.lit(stamp).cast("timestamp")
    return (ingest.bronze_rows(messages(spark, payloads), stamp),
            alert_ops.bronze_alert_rows(messages(spark, [], topic="alerts"), stamp))


def test_interrupted_refresh_can_be_repeated(spark, scratch, monkeypatch):
    from .helpers import payment

    first = [payment(0, 0), payment(1, 60, customer="C2"), payment(2, 90, customer="C2")]
    years_later = payment(3, 4 * 366 * 86400, customer="C2")
    old, alerts = _bronze(spark, first, "2026-03-02 12:00:00")
    refresh(spark, old, alerts, f"{scratch}/gold")
    new = old.union(_bronze(spark, [years_later], "2026-03-02 13:00:00")[0])

    def cut_short(self, name, *_):
        self.spark.createDataFrame([], self.raw(name).schema).write.mode("overwrite").parquet(self.path(name))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace_keys", cut_short)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh(spark, new, alerts, f"{scratch}/gold")
    refresh(spark, new, alerts, f"{scratch}/gold")
    refresh(spark, new, alerts, f"{scratch}/anew")
    again, anew = Warehouse(spark, f"{scratch}/gold"), Warehouse(spark, f"{scratch}/anew")
    for name in TABLES:
        assert snapshot(again, name) == snapshot(anew, name), name
    assert anew.table("customer_stats").count() == 2
    assert anew.table("fact_transactions").join(anew.table("dim_date"), "date_key").count() == 4


def test_backfill_rebuilds_every_dated_table(spark, scratch):
    from cardwatch.plans.loads import backfill
    from cardwatch.plans.warehouse import full_build

    from .helpers import payment

    pays = [payment(0, 0), payment(1, 60), payment(2, 3 * 86400)]
    w = Warehouse(spark, f"{scratch}/gold")
    full_build(w, *_bronze(spark, pays[:1], "2026-03-02 12:00:00"))
    backfill(w, *_bronze(spark, pays, "2026-03-02 13:00:00"), "2026-03-01", "2026-03-03")
    assert sorted(r.transaction_id for r in w.table("clean_transactions").collect()) == ["t0000", "t0001"]
    assert [(r.date_key, r.total_txns) for r in w.table("daily_fraud").collect()] == [(20260302, 2)]
    assert os.listdir(w.path("fact_transactions")).count("date_key=20260303") == 0


def test_daily_fraud_and_hourly_sales_definitions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    _, facts, alert_facts = marts._facts(spark, folder)
    daily = {r.date_key: r for r in wh.daily_fraud(facts, alert_facts).collect()}
    f = facts.groupBy("date_key").count().collect()
    a = {r.date_key: r["count"] for r in alert_facts.groupBy("date_key").agg(
        F.count_distinct("transaction_id").alias("count")).collect()}
    for r in f:
        d = daily[r.date_key]
        assert d.total_txns == r["count"]
        assert d.total_alerts == a.get(r.date_key, 0)
        assert d.fraud_rate == pytest.approx(a.get(r.date_key, 0) / r["count"])
        assert (d.top_rule is None) == (r.date_key not in a)
    hourly = wh.hourly_sales(facts).agg(F.sum("transaction_count")).first()[0]
    assert hourly == facts.count()


def test_tables_built_on_silver_do_not_decode_the_messages_again(spark, scratch):
    from .helpers import messages, payment

    messages(spark, [payment(0, 0), payment(1, 60)]).write.parquet(f"{scratch}/payment_messages.parquet")
    messages(spark, []).write.parquet(f"{scratch}/alert_messages.parquet")
    for table in marts.layers(spark, scratch)[:3]:
        assert not [f for f in table.inputFiles() if "payment_messages" in f]
        assert table.count() in (1, 2)


def test_attach_alert_score_threshold(spark):
    txns = spark.createDataFrame([("a",), ("b",), ("c",)], "transaction_id string")
    alerts = spark.createDataFrame([("a", "0.700"), ("b", "0.701"), ("b", "0.200"), ("z", "0.990")],
                                   "transaction_id string, s string").select(
        "transaction_id", F.col("s").cast("decimal(4,3)").alias("fraud_score"))
    out = {r.transaction_id: r for r in wh.attach_alert_score(txns, alerts).collect()}
    assert not out["a"].is_fraud and out["b"].is_fraud and str(out["b"].fraud_score) == "0.701"
    assert str(out["c"].fraud_score) == "0.000" and set(out) == {"a", "b", "c"}
