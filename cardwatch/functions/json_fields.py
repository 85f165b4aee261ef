"""Column expressions that read typed fields out of a JSON payload.

A payload is parsed once (``try_parse_json``) and taken apart into a struct with one
VARIANT per field (``parse_fields``), so that neither parsing nor looking up a name is
repeated each time a field is read.  The helpers check the JSON type of each field
explicitly: a customer id sent as a number is not a string id, and a latitude sent as a
string is not a coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON numbers appear in a VARIANT as one of these types.
_NUMBER = "left(schema_of_variant({v}), 6) IN ('BIGINT', 'DOUBLE', 'FLOAT', 'DECIMA')"

# ISO-8601 date and time with at least minutes, an optional fraction, and an
# optional zone (Z or +-hh:mm).
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Money as text: up to 10 integer digits, an optional point and at most 2 decimals.
MONEY_TEXT = r"^[0-9]{1,10}(\.[0-9]{0,2})?\z"


def _sql_literal(pattern: str) -> str:
    """A regex as the body of a SQL string literal (the SQL parser unescapes backslashes)."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def parse_object(text_col: str, as_type: str = "variant") -> Column:
    """VARIANT of a JSON object, or NULL when the text is not exactly one JSON object.

    The parser ignores what follows a complete value, so the text is parsed as the
    first of two array elements.  The second is the text's own hash, which no text can
    hold to end the array early.
    """
    trimmed = f"trim(BOTH ' \\t\\n\\r' FROM {text_col})"
    seal = f"hex(xxhash64({text_col}))"
    return F.expr(
        f"CASE WHEN startswith({trimmed}, '{{') AND endswith({trimmed}, '}}') "
        f"THEN element_at(transform(array(try_parse_json(concat('[', {text_col}, ',\"', {seal}, '\"]'))), "
        f"p -> CASE WHEN try_variant_get(p, '$[1]', 'string') = {seal} AND p:[2] IS NULL "
        f"THEN try_variant_get(p, '$[0]', '{as_type}') END), 1) END"
    )


def parse_fields(text_col: str, names: list[str]) -> Column:
    """Struct of the VARIANT fields ``names`` of a JSON object (NULL when absent), or NULL
    when the text is not exactly one JSON object."""
    return parse_object(text_col, f"struct<{', '.join(f'{n}: variant' for n in names)}>")


def typed_fields(text_col: str, fields: str, seal: str) -> Column:
    """Struct of the ``fields`` (a schema) of a JSON object, read by ``from_json``, and of ``seal``.

    Much faster than VARIANT fields, but a field read as text no longer tells a string from a
    number.  The parser ignores what follows a complete object, so the text's own hash is added
    as the last field: ``seal`` equals it only when the text is exactly one JSON object.
    """
    sealed = (f"CASE WHEN endswith({text_col}, '}}') THEN concat(left({text_col}, length({text_col}) - 1), "
              f"',\"{seal}\":\"', xxhash64({text_col}), '\"}}') END")
    return F.from_json(F.expr(sealed), f"struct<{fields}, {seal}: string>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def field(v: str, name: str) -> str:
    """SQL text of the VARIANT field ``name`` (or ``name.inner``) of ``v``, a struct from ``parse_fields``."""
    outer, _, inner = name.partition(".")
    return f"{v}.{outer}:{inner}" if inner else f"{v}.{outer}"


def present(v: str, name: str) -> Column:
    """The field exists and is not JSON null."""
    f = field(v, name)
    return F.expr(f"({f} IS NOT NULL AND NOT is_variant_null({f}))")


def string_field(v: str, name: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    f = field(v, name)
    return F.expr(f"CASE WHEN schema_of_variant({f}) = 'STRING' THEN try_variant_get({f}, '$', 'string') END")


def string_fields(v: str, names: list[str]) -> Column:
    """Array of ``string_field`` of each of ``names``."""
    return F.transform(F.array(*[F.expr(field(v, n)) for n in names]), lambda f: F.when(
        F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string")))


def number_field(v: str, name: str) -> Column:
    """The field as a double when it is a JSON number, else NULL."""
    f = field(v, name)
    return F.expr(f"CASE WHEN {_NUMBER.format(v=f)} THEN try_variant_get({f}, '$', 'double') END")


def money_field(v: str, name: str, precision: int = 12, scale: int = 2, text_col: str | None = None) -> Column:
    """Exact money from a JSON string or number whose text is plain digits with at
    most ``scale`` decimals; anything else (NaN, signs, commas, extra decimals, exponents) is NULL.

    A parsed number has lost the zeros at its end; ``text_col``, the payload, still shows them.
    """
    f = field(v, name)
    txt = f"try_variant_get({f}, '$', 'string')"
    pattern = MONEY_TEXT.replace("{0,2}", "{0,%d}" % scale).replace("{1,10}", "{1,%d}" % (precision - scale))
    number = f"left(schema_of_variant({f}), 6) IN ('BIGINT', 'DECIMA')"
    if text_col:
        longer = _sql_literal(rf'"{name}"\s*:\s*[0-9]+(\.[0-9]{{{scale + 1},}}|[0-9.]*[eE])')
        number = f"({number} AND NOT {text_col} RLIKE '{longer}')"
    return F.expr(
        f"CASE WHEN (schema_of_variant({f}) = 'STRING' OR {number}) "
        f"AND {txt} RLIKE '{_sql_literal(pattern)}' THEN CAST({txt} AS DECIMAL({precision},{scale})) END"
    )


def timestamp_field(v: str, name: str) -> Column:
    """An ISO timestamp string (zone-less text is UTC in a UTC session) or a JSON
    number of epoch seconds, converted to a timestamp; otherwise NULL."""
    f = field(v, name)
    txt = f"try_variant_get({f}, '$', 'string')"
    return F.expr(
        f"CASE WHEN schema_of_variant({f}) = 'STRING' THEN "
        f"  CASE WHEN {txt} RLIKE '{_sql_literal(ISO_TIMESTAMP)}' THEN try_cast({txt} AS TIMESTAMP) END "
        f"WHEN {_NUMBER.format(v=f)} THEN "
        f"  timestamp_micros(CAST(try_variant_get({f}, '$', 'decimal(24,6)') * 1000000 AS BIGINT)) "
        f"END"
    )


def int_field(v: str, name: str) -> Column:
    """The field as an int when it is a JSON integer, else NULL."""
    f = field(v, name)
    return F.expr(f"CASE WHEN schema_of_variant({f}) = 'BIGINT' THEN try_variant_get({f}, '$', 'int') END")


def string_array_field(v: str, name: str) -> Column:
    """The field as array<string> when it is a JSON array of strings, else NULL."""
    f = field(v, name)
    return F.expr(
        f"CASE WHEN schema_of_variant({f}) LIKE 'ARRAY<STRING>' OR schema_of_variant({f}) = 'ARRAY<VOID>' "
        f"THEN try_variant_get({f}, '$', 'array<string>') END"
    )
