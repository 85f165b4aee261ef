"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EARTH_RADIUS_KM = 6371.0


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int, precision: int = 28) -> Column:
    """Round half up to ``digits`` decimals through a decimal, the way the stored
    decimal columns round (Spark's ``round`` on a decimal is HALF_UP).  The default
    precision leaves 19 digits before the point."""
    return F.round(col(c).cast(f"decimal({precision},9)"), digits)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round half up, then store as ``decimal(precision, scale)``."""
    return round_half_up(c, scale).cast(f"decimal({precision},{scale})")


def micros(ts: Column | str) -> Column:
    return F.unix_micros(col(ts))


def utc_minute_of_day(ts: Column | str) -> Column:
    """Minutes since UTC midnight (0..1439), independent of the session zone."""
    return F.pmod(F.floor(micros(ts) / MICROS_PER_MINUTE), F.lit(1440)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The UTC hour containing ``ts``."""
    return F.timestamp_micros(F.floor(micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def date_key(ts: Column | str) -> Column:
    """yyyymmdd of the UTC date as an integer."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` containing ``ts``."""
    w = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(micros(ts) / w) * w)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def as_of_ts(value) -> Column:
    """A timestamp literal from text, a datetime or a Column."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp") if isinstance(value, str) else F.lit(value)
