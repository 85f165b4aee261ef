"""Inputs at the edges: text after a JSON object, large amounts, equal rejects, missing scores.

All messages are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.common import to_decimal
from cardwatch.functions.json_fields import parse_object
from cardwatch.operators import ingest
from cardwatch.sources.schemas import ENVELOPE
from cardwatch.sources.tables import use_utc


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":{"b":[1,2]}} ', True), ('{"a":1,"a":2}', True), ('{"a":1} {"b":2}', False), ('{"a":1}}', False),
    ('{"a":1} junk }', False), ('{"a":1},{"b":2}', False), ('{"a":1}] junk }', False), ('{"a":1},0] junk }', False),
     ("[1]", False), ('{"a":', False)])
def test_exactly_one_object(spark, text, valid):
    use_utc(spark)
    found = spark.createDataFrame([(text,)], "t string").select(parse_object("t").isNotNull()).first()[0]
    assert bool(found) == valid


@pytest.mark.parametrize("amount, valid", [
    ("10.50", True), ("10.5", True), ("10", True), ('"10.50"', True), ('"10."', True), ("10.500", False), ("1e2", False),
    ("1.5E1", False), ('"1e2"', False), ('"10.500"', False), ("-1.00", False)])
def test_amounts_as_sent(spark, amount, valid):
    use_utc(spark)
    messages = [f'{{"transaction_id":"t","amount":{amount}}}']
    rows = spark.createDataFrame([("k", m, "t", 0, 0, None) for m in messages], ENVELOPE)
    assert (ingest.decode_transactions(rows).first().amount is not None) == valid


def test_large_amounts_are_rounded(spark):
    row = spark.range(1).select(to_decimal(F.lit(9999999999.995), 14, 2)).first()
    assert str(row[0]) in ("9999999999.99", "10000000000.00")


@pytest.mark.parametrize("change, usual", [
    (("", ""), True), (('"c1"', '"100000041"'), True), (('"c1"', "100000041"), False), ((":12.5", ":12.500"), False),
    ((":12.5", ":1e2"), False), ((":1.5", ':"1.5"'), False), (("}", "} junk }"), False), (("}", ',"customer_id":7}'), False),
    (("}", ',"customer\\u005fid":7}'), False)])
def test_usual_messages_skip_the_careful_reading(spark, change, usual):
    """Both ways of reading a payload agree, and only unusual ones need the slow way."""
    use_utc(spark)
    text = ('{"transaction_id":"t1","customer_id":"c1","store_id":"s1","amount":12.5,"latitude":1.5,"longitude":2.5,'
            '"timestamp":"2026-03-02T00:03:32Z","schema_version":1}').replace(*change) if change[0] else None
    text = text or '{"transaction_id":"t1","timestamp":"2026-03-02T00:03:32Z"}'
    rows = spark.createDataFrame([("k", text, "t", 0, 0, None)], ENVELOPE)
    assert (ingest.usual_messages(rows, "u").first().u is not None) == usual
    careful = rows.withColumn("msg_value", F.concat("msg_value", F.lit(" ")))  # text after the object is read carefully
    assert ingest.usual_messages(careful, "u").first().u is None
    assert ingest.decode_transactions(rows).collect() == ingest.decode_transactions(careful).collect()
