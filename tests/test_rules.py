"""Exact rule, history and score cases, including every boundary."""

import pytest

from cardwatch.operators import history, ingest, rules

from .helpers import messages, payment, watchlist


def score(spark, payloads, blocked=(), bucket_seconds=3600, settings=rules.DEFAULT_SETTINGS, method="ghost"):
    pay = ingest.payments(messages(spark, payloads))
    hist = history.customer_history(pay, settings.velocity_window_seconds, bucket_seconds, method)
    scored = rules.apply_rules(rules.with_blacklist(hist, watchlist(spark, blocked)), settings)
    return {r.transaction_id: r for r in scored.collect()}


def last(rows):
    return rows[max(rows)]


def test_running_stats_of_five_amounts(spark):
    amounts = ["40", "70", "130", "90", "20", "1"]
    rows = score(spark, [payment(i, i * 3600, a) for i, a in enumerate(amounts)])
    r = last(rows)
    assert r.amount_count == 5
    assert r.amount_mean == pytest.approx(70.0)
    assert r.amount_sd == pytest.approx(43.012, abs=1e-3)


@pytest.mark.parametrize("bucket,method", [(600, "ghost"), (3600, "ghost"), (60, "probe"), (1, "probe"),
                                           (3600, "probe")])
def test_trailing_count_half_open_with_ties(spark, bucket, method):
    secs = [0, 0, 0, 599, 600, 600]
    rows = score(spark, [payment(i, s) for i, s in enumerate(secs)], bucket_seconds=bucket, method=method)
    assert [rows[f"t{i:04d}"].velocity_count for i in range(6)] == [1, 2, 3, 4, 2, 3]


def test_travel_distance_and_unlocated_rows(spark):
    rows = score(spark, [
        payment(0, 0, lat=-23.5505, lon=-46.6333),
        payment(1, 60),
        payment(2, 7200, lat=-22.9068, lon=-43.1729),
    ])
    assert rows["t0001"].distance_km is None
    assert rows["t0001"].prev_transaction_id == "t0000"
    assert rows["t0002"].prev_transaction_id == "t0000"
    assert rows["t0002"].distance_km == pytest.approx(360.7, abs=0.05)
    antipode = score(spark, [payment(0, 0, lat=0.0, lon=0.0), payment(1, 60, lat=0.0, lon=180.0)])
    assert antipode["t0001"].distance_km == pytest.approx(20015.1, abs=0.05)


@pytest.mark.parametrize("history_amounts,amount,triggered,expected", [
    (["100"] * 10, "200", False, 0.0),
    (["100"] * 10, "500", True, 1.0),
    (["100"] * 3, "9999", False, 0.0),
    (["100"] * 5, "300", False, 0.0),
    (["100"] * 5, "375", True, 0.75),
])
def test_high_value(spark, history_amounts, amount, triggered, expected):
    pays = [payment(i, i * 86400, a) for i, a in enumerate(history_amounts + [amount])]
    r = last(score(spark, pays))
    assert r.fr1_triggered is triggered
    assert r.fr1_score == pytest.approx(expected)


def test_velocity_cases(spark):
    r = last(score(spark, [payment(i, s) for i, s in enumerate([0, 60, 120, 300])]))
    assert r.velocity_count == 4 and not r.fr2_triggered
    r = last(score(spark, [payment(i, i * 15) for i in range(9)]))
    assert r.velocity_count == 9 and r.fr2_triggered and r.fr2_score == pytest.approx(0.8)
    rows = score(spark, [payment(i, i * 15) for i in range(7)])
    assert not rows["t0004"].fr2_triggered
    assert rows["t0006"].fr2_score == pytest.approx(0.4)


@pytest.mark.parametrize("seconds,triggered", [(0, False), (1800, True), (3600, True), (3601, False)])
def test_impossible_travel_edges(spark, seconds, triggered):
    rows = score(spark, [payment(0, 0, lat=-23.55, lon=-46.63), payment(1, seconds, lat=-3.12, lon=-60.02)])
    r = rows["t0001"]
    assert r.fr3_triggered is triggered
    if triggered:
        assert r.fr3_score == pytest.approx(1.0)
        assert round(r.distance_km, 1) == pytest.approx(2689.4, abs=0.05)


def test_short_hop_does_not_trigger(spark):
    rows = score(spark, [payment(0, 0, lat=-23.55, lon=-46.63), payment(1, 600, lat=-23.56, lon=-46.64)])
    assert not rows["t0001"].fr3_triggered


def test_time_anomaly(spark):
    same = score(spark, [payment(i, i * 86400) for i in range(11)])
    assert all(not r.fr4_triggered and r.hour_sd == 0.0 for r in same.values())
    hours = [10, 11, 12, 13, 14, 17]
    rows = score(spark, [payment(i, i * 86400 + (h - 10) * 3600) for i, h in enumerate(hours)])
    r = rows["t0005"]
    assert r.fr4_triggered
    assert r.fr4_z == pytest.approx(3.162, abs=1e-3)
    assert r.fr4_score == pytest.approx(0.581, abs=1e-3)
    view = {x.transaction_id: x for x in rules.rule_view(
        rules.apply_rules(rules.with_blacklist(history.customer_history(ingest.payments(messages(
            spark, [payment(i, i * 86400 + (h - 10) * 3600) for i, h in enumerate(hours)]))),
            watchlist(spark, []))), "FR-004").collect()}
    assert view["t0005"].mean_hour == pytest.approx(12.8)


def test_blacklist_customer_store_and_dilution(spark):
    rows = score(spark, [payment(0, 0, customer="BAD"), payment(1, 0, store="BADSTORE"),
                         payment(2, 86400, store="S1")], blocked=["BAD", "BADSTORE"])
    assert rows["t0000"].fraud_score == pytest.approx(1.0)
    assert rows["t0001"].fraud_score == pytest.approx(1.0)
    assert not rows["t0002"].fr5_triggered
    diluted = score(spark, [payment(i, i * 10, customer="BAD") for i in range(6)], blocked=["BAD"])
    r = diluted["t0005"]
    assert r.rules_triggered == ["FR-002", "FR-005"]
    assert r.fraud_score == pytest.approx(0.15 / 0.35)
    alerts = rules.fraud_alerts(rules.apply_rules(rules.with_blacklist(history.customer_history(
        ingest.payments(messages(spark, [payment(i, i * 10, customer="BAD") for i in range(6)]))),
        watchlist(spark, ["BAD"])))).collect()
    assert sorted(a.transaction_id for a in alerts) == [f"t{i:04d}" for i in range(5)]


def test_first_payment_scores_zero(spark):
    r = last(score(spark, [payment(0, 0)]))
    assert r.fraud_score == 0.0 and r.rules_triggered == []


def test_disabled_rule_never_triggers(spark):
    settings = rules.RuleSettings(enabled=frozenset(["FR-001", "FR-002", "FR-003", "FR-004"]))
    r = last(score(spark, [payment(0, 0, customer="BAD")], blocked=["BAD"], settings=settings))
    assert not r.fr5_triggered and r.fraud_score == 0.0


def test_small_buckets_equal_large_buckets(spark, data_root):
    import os

    from cardwatch.sources.tables import read_table

    pay = ingest.payments(read_table(spark, os.path.join(data_root, "sf0.001"), "payment_messages"))
    cols = ["transaction_id", "amount_count", "amount_mean", "amount_sd", "hour_sd", "velocity_count",
            "prev_transaction_id"]
    big = {r.transaction_id: r for r in history.customer_history(pay, 600, 86400).select(*cols).collect()}
    for bucket, method in ((600, "ghost"), (120, "probe"), (7, "probe")):
        small = {r.transaction_id: r for r in history.customer_history(pay, 600, bucket, method).select(*cols).collect()}
        assert big.keys() == small.keys()
        for k, a in big.items():
            b = small[k]
            assert (a.amount_count, a.velocity_count, a.prev_transaction_id) == (
                b.amount_count, b.velocity_count, b.prev_transaction_id), (bucket, method, k)
            assert a.amount_mean == pytest.approx(b.amount_mean) and a.amount_sd == pytest.approx(b.amount_sd)


def test_bucket_choice_bounds_busiest_slot(spark):
    pays = [payment(i, i * 5) for i in range(40)] + [payment(100 + i, 86400 + i, customer="C2") for i in range(3)]
    pay = ingest.payments(messages(spark, pays))
    assert history.choose_bucket_seconds(pay, 600, max_rows_per_bucket=1000) == 3600
    assert history.choose_bucket_seconds(pay, 600, max_rows_per_bucket=100) == 1200
    assert history.choose_bucket_seconds(pay, 600, max_rows_per_bucket=10) == 600


def test_layout_switches_to_probes_for_dense_customers(spark):
    pays = [payment(i, i * 5) for i in range(40)]
    pay = ingest.payments(messages(spark, pays))
    assert history.choose_history_layout(pay, 600, max_rows_per_bucket=1000) == (3600, "ghost")
    assert history.choose_history_layout(pay, 600, max_rows_per_bucket=10) == (150, "probe")


@pytest.mark.parametrize("bucket,method", [(3600, "ghost"), (600, "ghost"), (90, "probe")])
def test_range_scoring_equals_full_scoring(spark, data_root, bucket, method):
    import os

    from cardwatch.plans import detection

    folder = os.path.join(data_root, "sf0.01")
    start, end = "2026-03-16 00:00:00", "2026-03-23 00:00:00"
    cols = ["transaction_id", "fraud_score", "rules_triggered", "velocity_count", "amount_count", "prev_transaction_id"]
    part = {r.transaction_id: r for r in detection.scored_payments(
        spark, folder, bucket_seconds=bucket, method=method, since=start, until=end).select(*cols).collect()}
    full = detection.scored_payments(spark, folder, bucket_seconds=3600)
    from pyspark.sql import functions as F

    want = {r.transaction_id: r for r in full.filter(
        (F.col("event_ts") >= F.lit(start).cast("timestamp")) & (F.col("event_ts") < F.lit(end).cast("timestamp"))
    ).select(*cols).collect()}
    assert part.keys() == want.keys() and part
    for k, w in want.items():
        p = part[k]
        assert (p.velocity_count, p.amount_count, p.prev_transaction_id, list(p.rules_triggered)) == (
            w.velocity_count, w.amount_count, w.prev_transaction_id, list(w.rules_triggered)), k
        assert p.fraud_score == pytest.approx(w.fraud_score, abs=1e-12)
