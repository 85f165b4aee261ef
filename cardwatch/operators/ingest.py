"""Decoding and validating payment messages; bronze rows and dead letters.

Every message coordinate (topic, partition, offset) gets exactly one decision:
valid messages become bronze rows, every other message becomes a dead letter.
Nothing in here fails on a malformed payload -- all parsing uses ``try_*``
functions and type checks, so bad input turns into error codes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import json_fields as J

COORDINATE = ["topic", "kafka_partition", "kafka_offset"]

DECODED_COLUMNS = [
    "topic", "kafka_partition", "kafka_offset", "is_object", "transaction_id", "customer_id",
    "store_id", "product_id", "amount", "currency", "payment_method", "latitude", "longitude",
    "event_ts", "schema_version", "is_future_version",
]

# Codes of validate_transactions, each naming one failed check.
ERROR_CODES = [
    "bad_amount", "bad_currency", "bad_latitude", "bad_longitude", "bad_timestamp",
    "missing_customer_id", "missing_store_id", "missing_transaction_id", "not_json",
]

TEXT_FIELDS = ["transaction_id", "customer_id", "store_id", "product_id", "payment_method", "customer_name", "currency",
               "device.os"]
PAYLOAD_FIELDS = [*TEXT_FIELDS[:-1], "device", "amount", "latitude", "longitude", "timestamp", "schema_version"]

# The fields of a payload in their usual JSON types, and what betrays other ones anywhere in a text:
# a text field that is no string, a coordinate that is no number, an amount with more than two
# decimals or an exponent, a version that is no small integer, and names written with escapes.
USUAL_FIELDS = ", ".join([*[f"{name}: string" for name in [*TEXT_FIELDS[:-1], "amount", "timestamp"]],
                          "device: struct<os: string>, latitude: double, longitude: double, schema_version: int"])
UNUSUAL = (
    r'"(?:(?:' + "|".join([*TEXT_FIELDS[:-1], "os", "timestamp"]) + r')"\s*:\s*(?!null)[^"\s]'
    r'|(?:latitude|longitude)"\s*:\s*(?!null)[^-0-9\s]'
    r'|amount"\s*:\s*(?:[0-9]+\.[0-9]{3}|[0-9.]*[eE]|[^"0-9\s])'
    r'|schema_version"\s*:\s*(?!null)(?!\s|[0-9]{1,9}\s*[,}])'
    r'|device"\s*:\s*(?!null)[^{\s])'
    r'|\\u00[0-7]')

# Searching a whole text costs more than reading it, so values are looked at first: these could have been no strings.
NO_STRING = r"(?m)^(?:[-+0-9.eE]+$|true$|false$|[\[{])"
LONG_AMOUNT = r'"amount"\s*:\s*[0-9]+(?:\.[0-9]{3}|[0-9.]*[eE])'

MAX_RAW_EVENT_CHARS = 10_000


def usual_messages(messages: DataFrame, name: str) -> DataFrame:
    """Add the struct ``name`` of the decoded fields; NULL unless all have their usual types."""
    p = F.col("__typed")
    typed = messages.withColumn("__typed", J.typed_fields("msg_value", USUAL_FIELDS, "__seal"))
    message, moment = F.col("msg_value"), p["timestamp"]
    texts = F.concat_ws("\n", *[p[c] for c in TEXT_FIELDS[:-1]], p["device"]["os"])
    clear = (p["latitude"].isNotNull() & p["longitude"].isNotNull() & p["schema_version"].isNotNull()
             & F.coalesce(moment.rlike(J.ISO_TIMESTAMP), F.lit(False)) & ~texts.rlike(NO_STRING)
             & ~message.rlike(LONG_AMOUNT))
    usual = ((p["__seal"] == F.xxhash64(message).cast("string")) & ~F.coalesce(p["amount"].contains("E"), F.lit(False))
             & (clear | ~message.rlike(UNUSUAL)))
    fields = F.struct(
        F.lit(True).alias("is_object"),
        *[p[c].alias(c) for c in ("transaction_id", "customer_id", "store_id", "product_id")],
        F.when(p["amount"].rlike(J.MONEY_TEXT), p["amount"].cast("decimal(12,2)")).alias("amount"),
        F.coalesce(p["currency"], F.lit("BRL")).alias("currency"),
        *[p[c].alias(c) for c in ("payment_method", "latitude", "longitude")],
        F.when(moment.rlike(J.ISO_TIMESTAMP), moment.try_cast("timestamp")).alias("event_ts"),
        F.coalesce(p["schema_version"], F.lit(1)).alias("schema_version"),
        p["customer_name"].alias("customer_name"),
        p["device"]["os"].alias("device_os"),
        p["latitude"].isNotNull().alias("_lat_present"),
        p["longitude"].isNotNull().alias("_lon_present"),
    )
    return typed.select(*messages.columns, F.inline(F.array(F.struct(F.when(usual, fields).alias(name)))))


def decode_payments(messages: DataFrame) -> DataFrame:
    """Parse each message once and add the typed payment fields.

    Keeps the envelope columns and adds the decoded fields plus a few helpers
    used downstream (``customer_name``, ``device_os``, whether the coordinates
    were present).  Rows whose value is not one JSON object get ``is_object``
    false and NULL fields.

    Messages whose fields have their usual types are read directly; only the others
    are taken apart with the type of each value.
    """
    v, u = "__payload", F.col("__usual")
    df = usual_messages(messages, "__usual")
    df = df.withColumn(v, F.when(u.isNull(), J.parse_fields("msg_value", PAYLOAD_FIELDS)))
    df = df.withColumn("__texts", J.string_fields(v, TEXT_FIELDS))
    text = {name: F.col("__texts")[i] for i, name in enumerate(TEXT_FIELDS)}
    obj = F.col(v).isNotNull()

    currency = F.when(~J.present(v, "currency"), F.lit("BRL")).otherwise(text["currency"])
    version = F.when(~J.present(v, "schema_version"), F.lit(1)).otherwise(J.int_field(v, "schema_version"))
    fields = F.struct(
        obj.alias("is_object"),
        text["transaction_id"].alias("transaction_id"),
        text["customer_id"].alias("customer_id"),
        text["store_id"].alias("store_id"),
        text["product_id"].alias("product_id"),
        J.money_field(v, "amount", text_col="msg_value").alias("amount"),
        F.when(obj, currency).alias("currency"),
        text["payment_method"].alias("payment_method"),
        J.number_field(v, "latitude").alias("latitude"),
        J.number_field(v, "longitude").alias("longitude"),
        J.timestamp_field(v, "timestamp").alias("event_ts"),
        F.when(obj, version).alias("schema_version"),
        text["customer_name"].alias("customer_name"),
        text["device.os"].alias("device_os"),
        J.present(v, "latitude").alias("_lat_present"),
        J.present(v, "longitude").alias("_lon_present"),
    )
    # One generator row per message: the optimizer does not push filters on the
    # decoded columns below a generator, so the payload is parsed and read once
    # per message instead of once per reference in a pushed-down predicate.  Keep the
    # fields' expressions short: the JVM never compiles a generated method over 8,000
    # bytes, and interpreting it takes several times as long.
    df = df.select(*messages.columns, F.inline(F.array(F.coalesce(u, fields))))
    return df.withColumn("is_future_version", F.col("schema_version") > 1)


def _failures() -> dict[str, Column]:
    """For each error code of the decoded fields, whether its check fails (never NULL); in the order of the codes."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "bad_amount": F.col("amount").isNull() | (F.col("amount") <= 0),
        "bad_currency": F.col("currency").isNull() | ~F.col("currency").rlike(r"^[A-Z]{3}\z"),
        "bad_latitude": F.col("_lat_present") & (lat.isNull() | ~lat.between(-90.0, 90.0)),
        "bad_longitude": F.col("_lon_present") & (lon.isNull() | ~lon.between(-180.0, 180.0)),
        "bad_timestamp": F.col("event_ts").isNull(),
        "missing_customer_id": missing("customer_id"),
        "missing_store_id": missing("store_id"),
        "missing_transaction_id": missing("transaction_id"),
    }


def validate_payments(decoded: DataFrame) -> DataFrame:
    """Add ``errors`` (sorted codes) and ``is_valid`` (no errors) to decoded messages."""
    failures = _failures()
    codes = F.array_compact(F.array(*[F.when(failed, code) for code, failed in failures.items()]))
    errors = F.when(~F.col("is_object"), F.array(F.lit("not_json"))).otherwise(codes)
    # Told without the list, which a job that only wants valid messages then never builds.
    passed = reduce(and_, [~failed for failed in failures.values()], F.col("is_object"))
    return decoded.withColumns({"errors": errors, "is_valid": passed})


def distinct_coordinates(messages: DataFrame) -> DataFrame:
    """One row per broker coordinate; redelivered copies are identical, so any one is kept."""
    return messages.dropDuplicates(COORDINATE)


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Typed transaction fields for every message coordinate (the decode query)."""
    return decode_payments(distinct_coordinates(messages)).select(*DECODED_COLUMNS)


def validate_transactions(messages: DataFrame) -> DataFrame:
    """Validity and error codes for every message coordinate."""
    checked = validate_payments(decode_payments(distinct_coordinates(messages)))
    return checked.select(*COORDINATE, "transaction_id", "is_valid", "errors")


def latest_per_transaction(valid: DataFrame) -> DataFrame:
    """One row per transaction_id: the copy with the greatest (broker_ts, partition, offset).

    Producer retries and later corrections share a transaction id; the latest
    delivery wins.  Implemented as a ``max_by`` aggregate, which combines
    map-side, so a transaction id repeated many times never lands whole in one task.
    """
    cols = [c for c in valid.columns if c != "transaction_id"]
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    latest = valid.groupBy("transaction_id").agg(F.max_by(F.struct(*cols), order).alias("__row"))
    return latest.select("transaction_id", "__row.*")


def payments(messages: DataFrame) -> DataFrame:
    """The payments: valid messages reduced to one row per transaction_id.

    Carries the decoded fields and the envelope of the winning message.
    """
    checked = validate_payments(decode_payments(messages)).filter("is_valid")
    keep = [
        "transaction_id", "customer_id", "store_id", "product_id", "amount", "currency",
        "payment_method", "latitude", "longitude", "event_ts", "schema_version",
        "customer_name", "device_os", "msg_key", "topic", "kafka_partition", "kafka_offset", "broker_ts",
    ]
    return latest_per_transaction(checked.select(*keep))


def dead_letters(messages: DataFrame, processor: str = "unknown") -> DataFrame:
    """A dead-letter record for every rejected message coordinate."""
    checked = validate_payments(decode_payments(distinct_coordinates(messages))).filter(~F.col("is_valid"))
    return dead_letter_records(checked, processor)


def dead_letter_records(rejected: DataFrame, processor: str = "unknown") -> DataFrame:
    """Wrap rejected, validated messages with error metadata and a capped raw copy."""
    length = F.coalesce(F.length("msg_value"), F.lit(0)).cast("int")
    not_json = (F.size("errors") == 1) & (F.element_at("errors", 1) == "not_json")
    return rejected.select(
        *COORDINATE,
        (F.unix_micros("broker_ts") / 1_000_000.0).alias("failed_at"),
        F.when(not_json, "deserialization_error").otherwise("validation_error").alias("error_type"),
        F.when(not_json, F.lit("payload is not a JSON object"))
        .otherwise(F.concat(F.lit("validation failed: "), F.array_join("errors", ", ")))
        .alias("error_message"),
        F.col("topic").alias("source_topic"),
        F.lit(processor).alias("processor"),
        F.substring("msg_value", 1, MAX_RAW_EVENT_CHARS).alias("raw_event"),
        (length > MAX_RAW_EVENT_CHARS).alias("truncated"),
        length.alias("raw_event_length"),
    )


def normalised_payload() -> Column:
    """The bronze payload: fixed keys, defaults filled, amount as a two-decimal
    string, the timestamp as ISO UTC text, unknown fields dropped, version 1."""
    fields = F.struct(
        F.col("transaction_id"), F.col("customer_id"), F.col("store_id"), F.col("product_id"),
        F.col("amount").cast("string").alias("amount"),
        F.col("currency"), F.col("payment_method"), F.col("latitude"), F.col("longitude"),
        F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        F.lit(1).alias("schema_version"),
    )
    return F.to_json(fields, {"ignoreNullFields": "false"})


def bronze_rows(messages: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze rows for the valid message coordinates of ``messages``."""
    return bronze_from_checked(validate_payments(decode_payments(distinct_coordinates(messages))), ingested_at)


def bronze_from_checked(checked: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze rows from already decoded and validated messages (one per coordinate)."""
    valid = checked.filter("is_valid")
    return valid.select(
        F.col("topic").alias("kafka_topic"), "kafka_partition", "kafka_offset",
        F.col("event_ts").alias("event_timestamp"),
        normalised_payload().alias("raw_payload"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
        F.lit(1).cast("smallint").alias("schema_version"),
        "broker_ts",
        "customer_name",
    )
