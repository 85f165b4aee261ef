"""Builders of small message tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from cardwatch.sources.schemas import ENVELOPE

T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def payment(i: int, seconds: float, amount="100.00", customer="C1", store="S1", lat=None, lon=None, **extra) -> dict:
    """A made-up payment ``seconds`` after T0 with transaction id ``t{i:04d}``."""
    ts = T0 + dt.timedelta(seconds=seconds)
    p = {"transaction_id": f"t{i:04d}", "customer_id": customer, "store_id": store, "amount": amount,
         "currency": "BRL", "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), "schema_version": 1}
    if lat is not None:
        p["latitude"] = lat
    if lon is not None:
        p["longitude"] = lon
    p.update(extra)
    return p


def messages(spark, payloads, topic="payments.tx.v1"):
    """Envelope rows for payloads (dicts are JSON-encoded, strings/None used as is)."""
    rows = []
    for i, p in enumerate(payloads):
        value = p if (p is None or isinstance(p, str)) else json.dumps(p)
        broker = T0 + dt.timedelta(seconds=i)
        if isinstance(p, dict) and "timestamp" in p and isinstance(p["timestamp"], str) and p["timestamp"].endswith("Z"):
            broker = dt.datetime.fromisoformat(p["timestamp"]) + dt.timedelta(milliseconds=500)
        key = p.get("customer_id") if isinstance(p, dict) else None
        rows.append((key if isinstance(key, str) else None, value, topic, 0, i, broker))
    return spark.createDataFrame(rows, ENVELOPE)


def watchlist(spark, ids):
    rows = [(i, "customer", "test", "test", T0) for i in ids]
    return spark.createDataFrame(rows, "entity_id string, entity_type string, reason string, source string, "
                                       "listed_at timestamp")
