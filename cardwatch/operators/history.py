"""Per-customer history of every payment: running statistics, trailing counts
and the previous located payment.

A customer's order is ``(event_ts, transaction_id)`` and "earlier" means strictly
before in that order.  For every payment this module computes, from the
customer's earlier payments only:

* count, mean and sample deviation of amounts and of the UTC hour of day
  (``hour + minute / 60``),
* the number of the customer's payments in the half-open span ``(t - W, t]``
  up to and including this one (the trailing count),
* the latest earlier payment that had both coordinates, with distance, elapsed
  hours and speed to this one.

How it scales
-------------
A single window partitioned by customer would put a customer's whole history in
one task; one marketplace account can hold a large share of all rows.  Instead
each customer's timeline is cut into time buckets of ``bucket_seconds``, and the
work is partitioned by ``(customer, bucket)``:

1. A bucket table aggregates each ``(customer, bucket)``: row count, exact integer
   sums of amounts (in cents) and minutes of day and their squares, and the last
   located payment.  A window over the bucket table (one row per customer and
   bucket, so bounded by time span, not data volume) gives exclusive prefixes.
2. Payments are shuffled once by ``(customer, bucket)``; a window per bucket adds
   the in-bucket prior sums to the bucket prefix.
3. For the trailing count, each bucket also receives narrow "ghost" copies of the
   previous bucket's payments from its last ``W`` (this needs ``W <= bucket``),
   so a payment's whole trailing span is inside its own partition.

Because the sums are exact integers, mean and variance carry no rounding drift
from merging: a constant series has deviation exactly 0 however it is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.common import MICROS_PER_SECOND, haversine_km, utc_minute_of_day

DEFAULT_WINDOW_SECONDS = 600
DEFAULT_BUCKET_SECONDS = 3600

_REAL, _GHOST = 0, 1
_D38 = "decimal(38,0)"


def _moments(n: Column, s1: Column, s2: Column, scale: float):
    """Mean and sample deviation from count and exact sums of x and x^2.

    ``scale`` converts the integer unit back (100 for cents, 60 for minutes).
    """
    nd = n.cast(_D38)
    exact = F.try_subtract(F.try_multiply(nd, s2.cast(_D38)), F.try_multiply(s1.cast(_D38), s1.cast(_D38)))
    approx = n.cast("double") * s2.cast("double") - s1.cast("double") * s1.cast("double")
    numerator = F.coalesce(exact.cast("double"), approx)
    mean = F.when(n > 0, F.try_divide(s1.cast("double"), n * scale)).otherwise(F.lit(0.0))
    m2 = F.when(n > 0, F.try_divide(F.greatest(numerator, F.lit(0.0)), n * (scale * scale))).otherwise(F.lit(0.0))
    sd = F.when(n >= 2, F.sqrt(F.try_divide(m2, n - 1))).otherwise(F.lit(0.0))
    return mean, m2, sd


def customer_history(
    pay: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    method: str = "ghost",
    since_micros: int | None = None,
    until_micros: int | None = None,
) -> DataFrame:
    """Add history columns to every payment.

    ``pay`` needs ``transaction_id, customer_id, event_ts, amount, latitude,
    longitude``; all of its columns are kept.  Added columns:

    ``amount_count, amount_mean, amount_m2, amount_sd, hour_count, hour_mean,
    hour_m2, hour_sd, hour_of_day, velocity_count, prev_transaction_id,
    prev_latitude, prev_longitude, prev_ts, distance_km, hours, speed_kmh``.

    ``method`` chooses how the trailing count sees earlier buckets:

    * ``"ghost"``: each bucket also receives narrow copies of the previous
      bucket's last ``W``; one shuffle, but the bucket cannot be shorter than ``W``.
    * ``"probe"``: each payment also emits a narrow probe row at ``t - W``; the
      number of payments at or before the probe (bucket prefix plus position in
      its bucket) is subtracted from the payment's own rank.  Buckets may be
      shorter than ``W`` -- for customers so busy that ``W`` of their payments is
      too much for one task -- at the cost of joining the probes back by id.

    ``since_micros`` / ``until_micros`` (epoch microseconds, half-open) limit the
    output to payments with event times in that range.  Earlier payments still
    count as history through the bucket prefixes (an aggregate over all rows),
    but only the buckets the range needs are sorted and windowed.
    """
    if method not in ("ghost", "probe"):
        raise ValueError(f"unknown method {method!r}")
    if method == "ghost":
        bucket_seconds = max(bucket_seconds, window_seconds)
    L = max(1, int(bucket_seconds * MICROS_PER_SECOND))
    W = window_seconds * MICROS_PER_SECOND

    t = F.unix_micros("event_ts")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    real = pay.select(
        F.col("customer_id").alias("_c"),
        F.floor(t / L).alias("_b"),
        t.alias("_t"),
        F.lit(_REAL).alias("_k"),
        F.col("transaction_id").alias("_id"),
        (F.col("amount") * 100).cast(_D38).alias("_cents"),
        utc_minute_of_day("event_ts").cast("bigint").alias("_min"),
        F.when(located, F.struct(t.alias("ts"), F.col("latitude").alias("lat"),
                                 F.col("longitude").alias("lon"), F.col("transaction_id").alias("id"))).alias("_loc"),
        F.struct(*[F.col(c) for c in pay.columns]).alias("_row"),
    )

    def narrow(df: DataFrame, bucket, ts) -> DataFrame:
        return df.select(
            "_c", bucket.alias("_b"), ts.alias("_t"), F.lit(_GHOST).alias("_k"), "_id",
            F.lit(None).cast(_D38).alias("_cents"),
            F.lit(None).cast("bigint").alias("_min"),
            F.lit(None).cast(real.schema["_loc"].dataType).alias("_loc"),
            F.lit(None).cast(real.schema["_row"].dataType).alias("_row"),
        )

    # Rows the windows need: with a range, its buckets plus the lead-in that
    # ghosts or probes of the range reach back to.
    needed = real
    if since_micros is not None:
        needed = needed.filter(F.col("_b") >= (since_micros - W) // L - 1)
    if until_micros is not None:
        needed = needed.filter(F.col("_t") < until_micros)

    if method == "ghost":
        # Payments from the last W of a bucket, copied into the next bucket so
        # that the trailing span of every payment lies inside its own partition.
        extra = narrow(needed.filter(F.col("_t") > (F.col("_b") + 1) * L - W), F.col("_b") + 1, F.col("_t"))
    else:
        # One probe per payment at t - W, in the bucket holding t - W.
        extra = narrow(needed, F.floor((F.col("_t") - W) / L), F.col("_t") - W)

    # Bucket table over all payments (and, for probes, their buckets with no payments).
    base = real if method == "ghost" else real.unionByName(
        narrow(real, F.floor((F.col("_t") - W) / L), F.col("_t") - W) if since_micros is not None else extra)
    buckets = base.groupBy("_c", "_b").agg(
        F.count("_cents").alias("n"),
        F.sum("_cents").alias("s1"),
        F.sum(F.col("_cents") * F.col("_cents")).alias("s2"),
        F.sum("_min").alias("h1"),
        F.sum(F.col("_min") * F.col("_min")).alias("h2"),
        F.max_by("_loc", F.when(F.col("_loc").isNotNull(), F.struct("_t", "_id"))).alias("loc"),
    )
    wb = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = buckets.select(
        "_c", "_b",
        F.coalesce(F.sum("n").over(wb), F.lit(0)).alias("pn"),
        F.coalesce(F.sum("s1").over(wb), F.lit(0).cast(_D38)).alias("ps1"),
        F.coalesce(F.sum("s2").over(wb), F.lit(0).cast(_D38)).alias("ps2"),
        F.coalesce(F.sum("h1").over(wb), F.lit(0)).alias("ph1"),
        F.coalesce(F.sum("h2").over(wb), F.lit(0)).alias("ph2"),
        F.last("loc", ignorenulls=True).over(wb).alias("ploc"),
    )

    rows = needed.unionByName(extra).join(prefix, ["_c", "_b"], "left")
    order = Window.partitionBy("_c", "_b").orderBy("_t", "_k", "_id")
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span = Window.partitionBy("_c", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -W)

    pn = F.coalesce(F.col("pn"), F.lit(0))
    n = pn + F.coalesce(F.count("_cents").over(prior), F.lit(0))
    s1 = F.coalesce(F.col("ps1"), F.lit(0).cast(_D38)) + F.coalesce(F.sum("_cents").over(prior), F.lit(0).cast(_D38))
    s2 = F.coalesce(F.col("ps2"), F.lit(0).cast(_D38)) + F.coalesce(
        F.sum(F.col("_cents") * F.col("_cents")).over(prior), F.lit(0).cast(_D38))
    h1 = F.coalesce(F.col("ph1"), F.lit(0)) + F.coalesce(F.sum("_min").over(prior), F.lit(0))
    h2 = F.coalesce(F.col("ph2"), F.lit(0)) + F.coalesce(F.sum(F.col("_min") * F.col("_min")).over(prior), F.lit(0))
    prev_loc = F.coalesce(F.last("_loc", ignorenulls=True).over(prior), F.col("ploc"))
    if method == "ghost":
        # Rows (payments and ghosts) up to this one, minus those at or before t - W.
        velocity = F.count("*").over(upto) - F.coalesce(F.count("*").over(span), F.lit(0))
    else:
        # A payment's rank among its customer's payments, or for a probe the
        # number of payments at or before t - W (payments sort before probes).
        velocity = n + F.when(F.col("_k") == _REAL, F.lit(1)).otherwise(F.lit(0))

    hist = rows.select(
        "_k", "_id", "_row", "_t", "_min", "_loc",
        n.alias("n"), s1.alias("s1"), s2.alias("s2"), h1.alias("h1"), h2.alias("h2"),
        prev_loc.alias("prev"), velocity.alias("velocity_count"),
    )
    if method == "probe":
        probes = hist.filter(F.col("_k") == _GHOST).select("_id", F.col("velocity_count").alias("_before"))
        hist = (hist.filter(F.col("_k") == _REAL).join(probes, "_id")
                .withColumn("velocity_count", F.col("velocity_count") - F.col("_before")))
    else:
        hist = hist.filter(F.col("_k") == _REAL)
    if since_micros is not None:
        hist = hist.filter(F.col("_t") >= since_micros)

    amount_mean, amount_m2, amount_sd = _moments(F.col("n"), F.col("s1"), F.col("s2"), 100.0)
    hour_mean, hour_m2, hour_sd = _moments(F.col("n"), F.col("h1"), F.col("h2"), 60.0)
    cur = F.col("_loc")
    prev = F.col("prev")
    distance = F.when(cur.isNotNull() & prev.isNotNull(),
                      haversine_km(prev["lat"], prev["lon"], cur["lat"], cur["lon"]))
    hours = F.when(cur.isNotNull() & prev.isNotNull(), (F.col("_t") - prev["ts"]) / 3.6e9)
    out = hist.select(
        "_row.*",
        F.col("n").cast("bigint").alias("amount_count"),
        amount_mean.alias("amount_mean"), amount_m2.alias("amount_m2"), amount_sd.alias("amount_sd"),
        F.col("n").cast("bigint").alias("hour_count"),
        hour_mean.alias("hour_mean"), hour_m2.alias("hour_m2"), hour_sd.alias("hour_sd"),
        (F.col("_min") / 60.0).alias("hour_of_day"),
        ((F.col("h1") + F.col("_min")) / (F.col("n") + 1) / 60.0).alias("mean_hour_incl"),
        F.col("velocity_count").cast("bigint").alias("velocity_count"),
        prev["id"].alias("prev_transaction_id"),
        prev["lat"].alias("prev_latitude"),
        prev["lon"].alias("prev_longitude"),
        F.timestamp_micros(prev["ts"]).alias("prev_ts"),
        distance.alias("distance_km"),
        hours.alias("hours"),
    )
    return out.withColumn("speed_kmh", F.when(F.col("hours") > 0, F.try_divide(F.col("distance_km"), F.col("hours"))))


def running_stats(hist: DataFrame) -> DataFrame:
    return hist.select(
        "transaction_id", "customer_id", "amount_count", "amount_mean", "amount_sd",
        "hour_count", "hour_mean", "hour_sd",
    )


def trailing_count(hist: DataFrame) -> DataFrame:
    return hist.select("transaction_id", "customer_id", "velocity_count")


def travel_legs(hist: DataFrame) -> DataFrame:
    """Distance, hours and speed since the previous located payment.

    ``prev_transaction_id`` is the latest earlier located payment whether or not
    this payment is located; the measures are NULL when this one is unlocated.
    """
    return hist.select(
        "transaction_id", "customer_id", "prev_transaction_id", "distance_km", "hours", "speed_kmh",
    )


def choose_bucket_seconds(pay: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                          max_rows_per_bucket: int = 2_000_000,
                          max_bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> int:
    """Bucket length for ``customer_history`` that bounds the rows of one task.

    Counts the busiest ``(customer, window)`` slot with one map-side combined
    aggregate, then takes the largest multiple of the window, up to
    ``max_bucket_seconds``, whose buckets stay under ``max_rows_per_bucket``
    rows.  Larger buckets mean fewer ghost copies (a share of window/bucket of the
    rows); smaller ones split a very busy customer over more tasks.  The bucket
    never goes below the window, which the trailing count needs.
    """
    W = window_seconds * MICROS_PER_SECOND
    busiest = (pay.groupBy("customer_id", F.floor(F.unix_micros("event_ts") / W).alias("_slot")).count()
               .agg(F.max("count")).first()[0]) or 1
    k_max = max(1, max_bucket_seconds // window_seconds)
    k = max(1, min(k_max, max_rows_per_bucket // busiest))
    return int(k * window_seconds)


def choose_history_layout(pay: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                          max_rows_per_bucket: int = 2_000_000,
                          max_bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> tuple[int, str]:
    """``(bucket_seconds, method)`` for ``customer_history``.

    While the busiest ``(customer, window)`` slot fits the row target, ghost rows
    with buckets of a multiple of the window are cheapest.  Beyond it the probe
    method with buckets shorter than the window keeps every task under the target.
    """
    W = window_seconds * MICROS_PER_SECOND
    busiest = (pay.groupBy("customer_id", F.floor(F.unix_micros("event_ts") / W).alias("_slot")).count()
               .agg(F.max("count")).first()[0]) or 1
    if busiest <= max_rows_per_bucket:
        k = max(1, min(max(1, max_bucket_seconds // window_seconds), max_rows_per_bucket // busiest))
        return int(k * window_seconds), "ghost"
    return max(1, (window_seconds * max_rows_per_bucket) // busiest), "probe"


STATE_COLUMNS = ["amount_count", "amount_mean", "amount_m2", "hour_count", "hour_mean", "hour_m2", "recent_micros",
                 "last_latitude", "last_longitude", "last_located_micros"]


def state_snapshot(pay: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Each customer's scoring state after all of ``pay``: the state a stream keeps.

    Plain aggregates (map-side combined, exact integer sums); ``recent_micros``
    collects only the payments in ``(T - window, T]``, T the customer's latest
    event time.
    """
    t = F.unix_micros("event_ts")
    cents = (F.col("amount") * 100).cast(_D38)
    minute = utc_minute_of_day("event_ts").cast("bigint")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    agg = pay.groupBy("customer_id").agg(
        F.count("*").alias("n"), F.sum(cents).alias("s1"), F.sum(cents * cents).alias("s2"),
        F.sum(minute).alias("h1"), F.sum(minute * minute).alias("h2"),
        F.max(t).alias("last_micros"),
        F.max_by(F.struct(F.col("latitude"), F.col("longitude"), t.alias("ts")),
                 F.when(located, F.struct(t, F.col("transaction_id")))).alias("loc"),
    )
    amount_mean, amount_m2, _ = _moments(F.col("n"), F.col("s1"), F.col("s2"), 100.0)
    hour_mean, hour_m2, _ = _moments(F.col("n"), F.col("h1"), F.col("h2"), 60.0)
    W = window_seconds * MICROS_PER_SECOND
    recent = (pay.select("customer_id", t.alias("t"))
              .join(agg.select("customer_id", "last_micros"), "customer_id")
              .filter(F.col("t") > F.col("last_micros") - W)
              .groupBy("customer_id").agg(F.sort_array(F.collect_list("t")).alias("recent_micros")))
    return agg.join(recent, "customer_id", "left").select(
        "customer_id",
        F.col("n").alias("amount_count"), amount_mean.alias("amount_mean"), amount_m2.alias("amount_m2"),
        F.col("n").alias("hour_count"), hour_mean.alias("hour_mean"), hour_m2.alias("hour_m2"),
        "recent_micros",
        F.col("loc.latitude").alias("last_latitude"), F.col("loc.longitude").alias("last_longitude"),
        F.col("loc.ts").alias("last_located_micros"),
    )
