"""The archive against silver built at once from all messages."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import archive, marts

from .helpers import messages, payment


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_tiers_hold_silver_as_built_from_all_messages(spark, data_root, size):
    folder = os.path.join(data_root, size)
    columns = ["transaction_id", "customer_id", "amount", "transaction_at", "fraud_score", "is_fraud"]
    found = archive.archive_history(spark, folder).collect()
    expected = {r.transaction_id: r for r in marts.silver(spark, folder).select(*columns).collect()}
    assert len(found) == len(expected)
    assert {r.tier for r in found} == {"archive", "silver"}
    oldest = dt.datetime(2026, 3, 21)
    for r in found:
        assert tuple(r[c] for c in columns) == tuple(expected[r.transaction_id])
        assert (r.tier == "archive") == (r.transaction_at < oldest)


def _alert(spark, transaction, score):
    body = {"transaction_id": transaction, "customer_id": "C1", "alert_type": "fraud_suspected", "fraud_score": score,
            "rules_triggered": ["FR-001"], "rule_details": {}, "transaction_amount": "100.00",
            "detected_at": "2026-03-02T10:00:00.000000Z", "schema_version": 1}
    return messages(spark, [json.dumps(body)], "alerts")


def test_late_messages_change_and_move_archived_rows(spark, scratch):
    """The boundary stays in silver; a late correction moves a row back; a repeated run changes nothing."""
    day = 86_400
    first = messages(spark, [payment(0, 0), payment(1, -1), payment(2, -day), payment(3, day)])
    none = first.limit(0)

    def state(sent, alerts):
        rows = archive.update_history(spark, scratch, sent, alerts, "2026-04-01 10:00:00").collect()
        return sorted((r.transaction_id, r.tier, str(r.amount), str(r.fraud_score)) for r in rows)

    assert state(first, _alert(spark, "t0009", "0.900")) == [
        ("t0000", "silver", "100.00", "0.000"), ("t0001", "archive", "100.00", "0.000"),
        ("t0002", "archive", "100.00", "0.000"), ("t0003", "silver", "100.00", "0.000")]
    late = messages(spark, [payment(2, 2 * day, amount="7.00"), payment(9, -day)]).withColumn(
        "broker_ts", F.lit("2026-03-20").cast("timestamp"))
    expected = [("t0000", "silver", "100.00", "0.000"), ("t0001", "archive", "100.00", "0.800"),
                ("t0002", "silver", "7.00", "0.000"), ("t0003", "silver", "100.00", "0.000"),
                ("t0009", "archive", "100.00", "0.900")]
    assert state(late, _alert(spark, "t0001", "0.800")) == expected
    for sent in (late, none, first):
        assert state(sent, none) == expected
