"""Spark scoring against the sequential model, on the project's own tables."""

import os

import pyarrow.parquet as pq
import pytest

from cardwatch.operators import ingest
from cardwatch.plans import detection
from cardwatch.sources.tables import read_table

from . import model

SCALES = ["sf0.001", "odd", "sf0.01"]


def _messages(folder):
    return pq.read_table(os.path.join(folder, "payment_messages.parquet")).to_pylist()


def _blacklist(folder):
    return {r["entity_id"] for r in pq.read_table(os.path.join(folder, "watchlist.parquet")).to_pylist()
            if r["entity_id"] is not None}


@pytest.mark.parametrize("scale", SCALES)
def test_validation_matches_model(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = {}
    for m in _messages(folder):
        key = (m["topic"], m["kafka_partition"], m["kafka_offset"])
        expected[key] = model.errors(model.decode(m["msg_value"]))
    got = {
        (r.topic, r.kafka_partition, r.kafka_offset): list(r.errors)
        for r in ingest.validate_transactions(read_table(spark, folder, "payment_messages")).collect()
    }
    assert set(got) == set(expected)
    diff = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not diff, list(diff.items())[:5]


@pytest.mark.parametrize("scale,bucket,method", [(s, None, "ghost") for s in SCALES] + [("sf0.01", 90, "probe")])
def test_scores_match_model(spark, data_root, scale, bucket, method):
    folder = os.path.join(data_root, scale)
    pays = model.payments(_messages(folder))
    expected = model.score(pays, _blacklist(folder))
    rows = detection.scored_payments(spark, folder, bucket_seconds=bucket, method=method).select(
        "transaction_id", "fraud_score", "rules_triggered", "velocity_count", "amount_count",
        "amount_mean", "amount_sd", "hour_mean", "hour_sd", "prev_transaction_id", "distance_km",
    ).collect()
    got = {r.transaction_id: r for r in rows}
    assert set(got) == set(expected)
    bad = []
    for tid, exp in expected.items():
        r = got[tid]
        ok = (
            abs(r.fraud_score - exp["fraud_score"]) < 1e-9
            and list(r.rules_triggered) == exp["rules_triggered"]
            and r.velocity_count == exp["velocity_count"]
            and r.amount_count == exp["amount_count"]
            and abs(r.amount_mean - exp["amount_mean"]) < 1e-6 * max(1.0, abs(exp["amount_mean"]))
            and abs(r.amount_sd - exp["amount_sd"]) < 1e-6 * max(1.0, exp["amount_sd"])
            and abs(r.hour_sd - exp["hour_sd"]) < 1e-9
            and r.prev_transaction_id == exp["prev_transaction_id"]
        )
        if not ok:
            bad.append((tid, r, exp))
    assert not bad, bad[:3]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decoded_fields_match_model(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = {}
    for m in _messages(folder):
        key = (m["topic"], m["kafka_partition"], m["kafka_offset"])
        expected[key] = model.decode(m["msg_value"])
    rows = ingest.decode_transactions(read_table(spark, folder, "payment_messages")).collect()
    fields = ["transaction_id", "customer_id", "store_id", "product_id", "amount", "currency", "payment_method",
              "latitude", "longitude", "event_ts"]
    bad = []
    for r in rows:
        exp = expected[(r.topic, r.kafka_partition, r.kafka_offset)]
        if exp is None:
            if r.is_object or any(getattr(r, f) is not None for f in fields):
                bad.append((r, None))
            continue
        got = {f: getattr(r, f) for f in fields}
        if got["event_ts"] is not None:
            got["event_ts"] = got["event_ts"].replace(tzinfo=exp["event_ts"].tzinfo) if exp["event_ts"] else got["event_ts"]
        want = {f: exp[f] for f in fields}
        if got != want:
            bad.append((got, want))
    assert not bad, bad[:3]


def test_state_snapshot_matches_model(spark, data_root):
    from cardwatch.plans import detection

    folder = os.path.join(data_root, "sf0.001")
    pays = model.payments(_messages(folder))
    by_customer = {}
    for p in pays:
        by_customer.setdefault(p["customer_id"], []).append(p)
    got = {r.customer_id: r for r in detection.customer_state_snapshot(spark, folder).collect()}
    assert set(got) == set(by_customer)
    for c, rows in by_customer.items():
        rows.sort(key=lambda p: (p["event_ts"], p["transaction_id"]))
        amt, hrs = model.Stats(), model.Stats()
        for p in rows:
            amt.update(float(p["amount"]))
            hrs.update(p["event_ts"].hour + p["event_ts"].minute / 60)
        r = got[c]
        assert r.amount_count == amt.n and r.amount_mean == pytest.approx(amt.mean)
        assert r.amount_m2 == pytest.approx(amt.m2, rel=1e-9, abs=1e-6)
        assert r.hour_m2 == pytest.approx(hrs.m2, rel=1e-9, abs=1e-6)
        last_t = max(p["event_ts"] for p in rows)
        recent = sorted(int(p["event_ts"].timestamp() * 1_000_000) for p in rows
                        if (last_t - p["event_ts"]).total_seconds() < 600)
        assert list(r.recent_micros) == recent
        located = [p for p in rows if p["latitude"] is not None and p["longitude"] is not None]
        if located:
            assert (r.last_latitude, r.last_longitude) == (located[-1]["latitude"], located[-1]["longitude"])
        else:
            assert r.last_latitude is None


def test_customer_stats_match_model(spark, data_root):
    from decimal import Decimal

    from cardwatch.plans import marts

    folder = os.path.join(data_root, "odd")
    msgs = _messages(folder)
    pays = model.payments(msgs)
    names = {}
    for m in msgs:
        d = model.decode(m["msg_value"])
        if not model.errors(d) and d["customer_name"] is not None:
            c = d["customer_id"]
            names[c] = max(names.get(c, d["customer_name"]), d["customer_name"])
    by_c = {}
    for p in pays:
        by_c.setdefault(p["customer_id"], []).append(p)
    got = {r.customer_id: r for r in marts.customer_stats(spark, folder).collect()}
    assert set(got) == set(by_c)
    for c, rows in by_c.items():
        r = got[c]
        assert r.total_transactions == len(rows)
        mean = sum(p["amount"] for p in rows) / len(rows)
        assert abs(r.avg_transaction_amt - mean) < Decimal("0.000001")
        assert r.name == names.get(c, "Unknown")
        assert r.first_seen_at.replace(tzinfo=model.UTC) == min(p["event_ts"] for p in rows)
        assert r.last_seen_at.replace(tzinfo=model.UTC) == max(p["event_ts"] for p in rows)
