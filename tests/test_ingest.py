"""Decoding, validation, dead letters, bronze idempotency and message round trips."""

import json
import re

import pytest

from cardwatch.operators import ingest
from cardwatch.sources.sinks import append_missing

from .helpers import messages, payment


def errors_of(spark, payloads):
    rows = ingest.validate_transactions(messages(spark, payloads)).orderBy("kafka_offset").collect()
    return [list(r.errors) for r in rows]


# Deliberately malformed payloads, made up for the test.
@pytest.mark.parametrize("change,code", [
    ({"amount": "-10.00"}, "bad_amount"),
    ({"amount": "0"}, "bad_amount"),
    ({"amount": "abc"}, "bad_amount"),
    ({"amount": "NaN"}, "bad_amount"),
    ({"amount": "10.005"}, "bad_amount"),
    ({"amount": "12,50"}, "bad_amount"),
    ({"amount": "12345678901.00"}, "bad_amount"),
    ({"currency": "invalid"}, "bad_currency"),
    ({"currency": "brl"}, "bad_currency"),
    ({"currency": " BRL"}, "bad_currency"),
    ({"latitude": 91.0}, "bad_latitude"),
    ({"longitude": 181.0}, "bad_longitude"),
    ({"latitude": "12.5"}, "bad_latitude"),
    ({"timestamp": "2026-03"}, "bad_timestamp"),
    ({"transaction_id": ""}, "missing_transaction_id"),
    ({"customer_id": 100000041}, "missing_customer_id"),
])
def test_each_rejection(spark, change, code):
    p = payment(0, 0)
    p.update(change)
    assert errors_of(spark, [p]) == [[code]]


def test_accepted_forms(spark):
    ok = [payment(0, 0, amount="199.99"), payment(1, 0, amount=199.99), payment(2, 0, amount=62),
          payment(3, 0, timestamp=1774189644.589), payment(4, 0, timestamp="2026-03-11T15:01:07-03:00"),
          payment(5, 0, timestamp="2026-03-24T18:17:56.408"),
          {**payment(6, 0), "schema_version": 2, "device": {"os": "ios"}, "unknown": 1}]
    ok[0].pop("currency")
    assert errors_of(spark, ok) == [[]] * len(ok)
    dec = {r.transaction_id: r for r in ingest.decode_transactions(messages(spark, ok)).collect()}
    assert dec["t0000"].currency == "BRL"
    assert str(dec["t0001"].amount) == "199.99"
    assert dec["t0003"].event_ts.isoformat().startswith("2026-03-22T14:27:24.589")
    assert dec["t0004"].event_ts.hour == 18
    assert dec["t0006"].is_future_version


def test_not_json_and_missing_fields(spark):
    # Made-up corrupt values: not JSON, an array, a cut payload, null, trailing text.
    bad = ["not-json", "[1]", '{"transaction_id": "t1", "amount": "1', None, '{"a": 1} tail',
           json.dumps({"transaction_id": "t9"})]
    errs = errors_of(spark, bad)
    assert errs[:5] == [["not_json"]] * 5
    assert "missing_customer_id" in errs[5] and "bad_amount" in errs[5] and "bad_timestamp" in errs[5]


def test_dead_letter_truncation(spark):
    exact = "x" * 10_000
    long = "y" * 10_500
    rows = ingest.dead_letters(messages(spark, [exact, long, None])).orderBy("kafka_offset").collect()
    assert [r.truncated for r in rows] == [False, True, False]
    assert [r.raw_event_length for r in rows] == [10_000, 10_500, 0]
    assert len(rows[1].raw_event) == 10_000 and rows[2].raw_event is None
    assert {r.error_type for r in rows} == {"deserialization_error"}


def test_bronze_load_is_idempotent_and_redeliveries_collapse(spark, scratch):
    msgs = messages(spark, [payment(0, 0), payment(1, 10)])
    dup = msgs.unionByName(msgs)
    path = f"{scratch}/bronze"
    append_missing(spark, ingest.bronze_rows(dup), path, ["kafka_topic", "kafka_partition", "kafka_offset"])
    append_missing(spark, ingest.bronze_rows(msgs), path, ["kafka_topic", "kafka_partition", "kafka_offset"])
    stored = spark.read.parquet(path)
    assert stored.count() == 2
    payload = json.loads(stored.orderBy("kafka_offset").first().raw_payload)
    assert set(payload) == {"transaction_id", "customer_id", "store_id", "product_id", "amount", "currency",
                            "payment_method", "latitude", "longitude", "timestamp", "schema_version"}
    assert payload["amount"] == "100.00" and payload["product_id"] is None


def test_valid_plus_rejected_equals_input(spark, data_root):
    import os

    from cardwatch.sources.tables import read_table

    msgs = read_table(spark, os.path.join(data_root, "odd"), "payment_messages")
    distinct = msgs.select(*ingest.COORDINATE).distinct().count()
    valid = ingest.bronze_rows(msgs).count()
    rejected = ingest.dead_letters(msgs).count()
    assert valid + rejected == distinct


def test_decoding_is_compiled(spark):
    """The JVM interprets generated methods over 8,000 bytes, which makes decoding several times slower."""
    rows = messages(spark, [payment(0, 0)])
    valid = ingest.validate_payments(ingest.decode_payments(rows)).filter("is_valid").drop("errors")
    plan = valid._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) < 8000
