"""A small sequential model of decoding, validation and rule scoring.

Written in plain Python from the rule definitions: one message at a time, one
customer state updated payment by payment (Welford statistics, a list of recent
timestamps, the last location).  Tests compare the Spark operators with it.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import statistics
import re
from decimal import Decimal

UTC = dt.timezone.utc
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?")
MONEY = re.compile(r"[0-9]{1,10}(\.[0-9]{0,2})?")
WEIGHTS = [0.30, 0.25, 0.20, 0.15, 0.10]


def _is_number(x) -> bool:
    return isinstance(x, (int, float, Decimal)) and not isinstance(x, bool)


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def decode(value):
    """Decoded fields of one message value, or None when it is not a JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_float=Decimal, object_pairs_hook=_no_duplicate_keys,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None

    def s(name):
        v = obj.get(name)
        return v if isinstance(v, str) else None

    amount = None
    a = obj.get("amount")
    if isinstance(a, str) or _is_number(a):
        txt = a if isinstance(a, str) else str(a)
        if MONEY.fullmatch(txt):
            amount = Decimal(txt).quantize(Decimal("0.01"))
    cur = obj.get("currency")
    currency = "BRL" if cur is None else (cur if isinstance(cur, str) else None)
    lat = obj.get("latitude")
    lon = obj.get("longitude")
    ts = obj.get("timestamp")
    event = None
    if isinstance(ts, str) and ISO.fullmatch(ts):
        d = dt.datetime.fromisoformat(ts.replace(" ", "T"))
        event = d.replace(tzinfo=UTC) if d.tzinfo is None else d.astimezone(UTC)
    elif _is_number(ts):
        micros = int((Decimal(str(ts)) * 1_000_000).to_integral_value())
        event = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)
    return {
        "transaction_id": s("transaction_id"), "customer_id": s("customer_id"), "store_id": s("store_id"),
        "product_id": s("product_id"), "amount": amount, "currency": currency,
        "payment_method": s("payment_method"),
        "latitude": float(lat) if _is_number(lat) else None,
        "longitude": float(lon) if _is_number(lon) else None,
        "lat_present": lat is not None, "lon_present": lon is not None,
        "event_ts": event, "customer_name": s("customer_name"),
    }


def errors(d) -> list[str]:
    if d is None:
        return ["not_json"]
    e = []
    if d["amount"] is None or d["amount"] <= 0:
        e.append("bad_amount")
    if d["currency"] is None or not re.fullmatch(r"[A-Z]{3}", d["currency"]):
        e.append("bad_currency")
    if d["lat_present"] and (d["latitude"] is None or not -90 <= d["latitude"] <= 90):
        e.append("bad_latitude")
    if d["lon_present"] and (d["longitude"] is None or not -180 <= d["longitude"] <= 180):
        e.append("bad_longitude")
    if d["event_ts"] is None:
        e.append("bad_timestamp")
    for f in ("customer_id", "store_id", "transaction_id"):
        if not d[f]:
            e.append(f"missing_{f}")
    return sorted(e)


def payments(messages: list[dict], first: bool = False) -> list[dict]:
    """Valid messages, one per transaction id: the last to arrive, or the first.

    Messages arrive in order of broker_ts, partition and offset.
    """
    best = {}
    for m in messages:
        d = decode(m["msg_value"])
        if errors(d):
            continue
        key = (m["broker_ts"], m["kafka_partition"], m["kafka_offset"])
        cur = best.get(d["transaction_id"])
        if cur is None or (key < cur[0] if first else key > cur[0]):
            best[d["transaction_id"]] = (key, d | {"arrival": key})
    return [d for _, d in best.values()]


class Stats:
    """Mean and sample deviation of all values so far, from the full list."""

    def __init__(self):
        self.values = []

    def update(self, x):
        self.values.append(x)

    @property
    def n(self):
        return len(self.values)

    @property
    def mean(self):
        return math.fsum(self.values) / self.n if self.values else 0.0

    @property
    def m2(self):
        return math.fsum((x - self.mean) ** 2 for x in self.values)

    @property
    def sd(self):
        return statistics.stdev(self.values) if self.n >= 2 else 0.0


def haversine(lat1, lon1, lat2, lon2):
    """Kilometres between two points: the angle between their unit vectors, times the radius."""
    (a, b, c), (d, e, f) = (
        (math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y))
        for y, x in ((math.radians(lat1), math.radians(lon1)), (math.radians(lat2), math.radians(lon2))))
    across = math.hypot(b * f - c * e, c * d - a * f, a * e - b * d)
    return 6371.0 * math.atan2(across, a * d + b * e + c * f)


def score(pays: list[dict], blacklist: set[str], window_s: float = 600.0, by_arrival: bool = False) -> dict[str, dict]:
    """Score every payment in its customer's order; returns results by transaction id.

    The order is that of event times, or with ``by_arrival`` that of arrival.
    """
    by_customer: dict[str, list] = {}
    for p in pays:
        by_customer.setdefault(p["customer_id"], []).append(p)
    out = {}
    for rows in by_customer.values():
        rows.sort(key=lambda p: p["arrival"] if by_arrival else (p["event_ts"], p["transaction_id"]))
        amt, hrs = Stats(), Stats()
        times: list[float] = []
        last = None
        prev_velocity = 0
        for p in rows:
            t = p["event_ts"].timestamp()
            amount = float(p["amount"])
            h = p["event_ts"].hour + p["event_ts"].minute / 60
            res = {"amount_count": amt.n, "amount_mean": amt.mean, "amount_sd": amt.sd,
                   "hour_count": hrs.n, "hour_mean": hrs.mean, "hour_sd": hrs.sd}
            trig, sc = [False] * 5, [0.0] * 5
            if amt.n >= 5 and amt.mean > 0:
                ratio = amount / (amt.mean * 3)
                if ratio > 1:
                    trig[0], sc[0] = True, min(1.0, ratio - 0.5)
            times.append(t)
            recent = [x for x in times if x > t - window_s]
            res["velocity_count"] = len(recent)
            if len(recent) > 5:
                trig[1], sc[1] = True, min(1.0, (len(recent) - 5) / 5)
            located = p["latitude"] is not None and p["longitude"] is not None
            res["prev_transaction_id"] = last[3] if last else None
            res["distance_km"] = res["hours"] = None
            if located and last is not None:
                d = haversine(last[0], last[1], p["latitude"], p["longitude"])
                hh = (t - last[2]) / 3600
                res["distance_km"], res["hours"] = d, hh
                if 0 < hh <= 1 and d > 500:
                    trig[2], sc[2] = True, min(1.0, d / 1000)
            if hrs.n >= 5 and hrs.sd > 0:
                z = abs(h - hrs.mean) / hrs.sd
                if z > 2:
                    trig[3], sc[3] = True, min(1.0, (z - 2) / 2)
            if p["customer_id"] in blacklist or p["store_id"] in blacklist:
                trig[4], sc[4] = True, 1.0
            num = sum(s * w for s, w, tr in zip(sc, WEIGHTS, trig) if tr)
            den = sum(w for w, tr in zip(WEIGHTS, trig) if tr)
            res["fraud_score"] = num / den if den > 0 else 0.0
            res["rules_triggered"] = [f"FR-00{i + 1}" for i in range(5) if trig[i]]
            res["prev_velocity"] = prev_velocity
            prev_velocity = len(recent)
            amt.update(amount)
            hrs.update(h)
            if located:
                last = (p["latitude"], p["longitude"], t, p["transaction_id"])
            out[p["transaction_id"]] = res
    return out
