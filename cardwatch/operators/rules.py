"""The five fraud rules, the weighted fraud score and fraud alerts.

Every rule is a column expression over the history columns of
``cardwatch.operators.history``; batch scoring and streaming scoring share
these expressions, so each formula exists once.

Scoring averages the scores of the *triggered* rules, weighted::

    fraud_score = sum(score_i * weight_i) / sum(weight_i)   over triggered rules

so a single strong rule can alert on its own, and a weak second signal can
lower the score: a blacklist hit alone scores 1.0, while a blacklist hit plus
six payments in the velocity window scores (1.0*0.10 + 0.2*0.25) / 0.35 = 0.429.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.common import round_half_up, to_decimal

RULE_IDS = ["FR-001", "FR-002", "FR-003", "FR-004", "FR-005"]

# Default weight of each rule, in rule order FR-001 .. FR-005.
DEFAULT_WEIGHTS = {"FR-001": 0.30, "FR-002": 0.25, "FR-003": 0.20, "FR-004": 0.15, "FR-005": 0.10}

ALERT_THRESHOLD = 0.7
ALERT_TYPE = "fraud_suspected"


@dataclass(frozen=True)
class RuleSettings:
    """Parameters of the rules; defaults are the production settings."""

    high_value_multiplier: float = 3.0
    high_value_min_history: int = 5
    velocity_window_seconds: int = 600
    velocity_max_count: int = 5
    travel_max_km: float = 500.0
    travel_max_hours: float = 1.0
    time_threshold: float = 2.0
    time_min_history: int = 5
    weights: dict = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    enabled: frozenset = frozenset(RULE_IDS)
    alert_threshold: float = ALERT_THRESHOLD


DEFAULT_SETTINGS = RuleSettings()


def _gate(s: RuleSettings, rule_id: str, cond: Column) -> Column:
    return cond if rule_id in s.enabled else F.lit(False)


def high_value(s: RuleSettings = DEFAULT_SETTINGS):
    """FR-001: amount far above the customer's earlier mean. Returns (triggered, score)."""
    n, m = F.col("amount_count"), F.col("amount_mean")
    ratio = F.try_divide(F.col("amount").cast("double"), m * s.high_value_multiplier)
    eligible = (n >= s.high_value_min_history) & (m > 0)
    triggered = _gate(s, "FR-001", F.coalesce(eligible & (ratio > 1.0), F.lit(False)))
    score = F.when(triggered, F.least(F.lit(1.0), ratio - 1.0 + 0.5)).otherwise(F.lit(0.0))
    return triggered, score


def velocity(s: RuleSettings = DEFAULT_SETTINGS):
    """FR-002: too many payments in the trailing window."""
    cnt = F.col("velocity_count")
    triggered = _gate(s, "FR-002", cnt > s.velocity_max_count)
    score = F.when(triggered, F.least(F.lit(1.0), (cnt - s.velocity_max_count) / float(s.velocity_max_count)))
    return triggered, score.otherwise(F.lit(0.0))


def impossible_travel(s: RuleSettings = DEFAULT_SETTINGS):
    """FR-003: too far from the previous located payment for the elapsed time."""
    d, h = F.col("distance_km"), F.col("hours")
    cond = d.isNotNull() & h.isNotNull() & (h > 0) & (h <= s.travel_max_hours) & (d > s.travel_max_km)
    triggered = _gate(s, "FR-003", F.coalesce(cond, F.lit(False)))
    score = F.when(triggered, F.least(F.lit(1.0), d / (s.travel_max_km * 2))).otherwise(F.lit(0.0))
    return triggered, score


def time_anomaly(s: RuleSettings = DEFAULT_SETTINGS):
    """FR-004: hour of day far from the customer's usual hours."""
    n, m, sd = F.col("hour_count"), F.col("hour_mean"), F.col("hour_sd")
    z = F.try_divide(F.abs(F.col("hour_of_day") - m), sd)
    eligible = (n >= s.time_min_history) & (sd > 0)
    triggered = _gate(s, "FR-004", F.coalesce(eligible & (z > s.time_threshold), F.lit(False)))
    score = F.when(triggered, F.least(F.lit(1.0), (z - s.time_threshold) / s.time_threshold))
    return triggered, score.otherwise(F.lit(0.0)), z


def blacklist(s: RuleSettings = DEFAULT_SETTINGS):
    """FR-005: the customer or the store is on the watchlist (``blacklisted`` column)."""
    triggered = _gate(s, "FR-005", F.coalesce(F.col("blacklisted"), F.lit(False)))
    return triggered, F.when(triggered, F.lit(1.0)).otherwise(F.lit(0.0))


def with_blacklist(pay: DataFrame, blocked_ids: DataFrame, broadcast_limit: int | None = None) -> DataFrame:
    """Add ``blacklisted``: customer_id or store_id equals a blocked id exactly.

    ``blocked_ids`` has one column ``entity_id``.  It is broadcast only when its
    distinct count is known to be at most ``broadcast_limit`` rows; otherwise two
    shuffle joins are planned (AQE splits a hot customer's partition).
    """
    from cardwatch.operators.joins import bounded_broadcast

    ids = blocked_ids.select(F.col("entity_id").alias("_bl_id")).where(F.col("_bl_id").isNotNull()).distinct()
    ids = bounded_broadcast(ids, broadcast_limit)
    by_customer = ids.select(F.col("_bl_id").alias("_bl_c"))
    by_store = ids.select(F.col("_bl_id").alias("_bl_s"))
    out = (
        pay.join(by_customer, pay["customer_id"] == by_customer["_bl_c"], "left")
        .join(by_store, pay["store_id"] == by_store["_bl_s"], "left")
    )
    return out.withColumn("blacklisted", F.col("_bl_c").isNotNull() | F.col("_bl_s").isNotNull()).drop("_bl_c", "_bl_s")


def apply_rules(hist: DataFrame, s: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add per-rule triggered/score/details columns, ``fraud_score`` and ``rules_triggered``.

    ``hist`` is the output of ``customer_history`` with a ``blacklisted`` column.
    """
    t1, s1 = high_value(s)
    t2, s2 = velocity(s)
    t3, s3 = impossible_travel(s)
    t4, s4, z4 = time_anomaly(s)
    t5, s5 = blacklist(s)
    df = hist.select(
        "*",
        t1.alias("fr1_triggered"), s1.alias("fr1_score"),
        t2.alias("fr2_triggered"), s2.alias("fr2_score"),
        t3.alias("fr3_triggered"), s3.alias("fr3_score"),
        t4.alias("fr4_triggered"), s4.alias("fr4_score"), z4.alias("fr4_z"),
        t5.alias("fr5_triggered"), s5.alias("fr5_score"),
    )
    w = [float(s.weights.get(r, 0.2)) for r in RULE_IDS]
    num = F.lit(0.0)
    den = F.lit(0.0)
    for i, rid in enumerate(RULE_IDS, start=1):
        trig = F.col(f"fr{i}_triggered")
        num = num + F.when(trig, F.col(f"fr{i}_score") * w[i - 1]).otherwise(F.lit(0.0))
        den = den + F.when(trig, F.lit(w[i - 1])).otherwise(F.lit(0.0))
    score = F.when(den > 0, F.try_divide(num, den)).otherwise(F.lit(0.0))
    triggered = F.array_compact(F.array(*[
        F.when(F.col(f"fr{i}_triggered"), F.lit(rid)) for i, rid in enumerate(RULE_IDS, start=1)
    ]))
    return df.withColumn("fraud_score", score).withColumn("rules_triggered", triggered)


def rule_details() -> Column:
    """map<rule id, JSON text> of each triggered rule's result."""
    def result(rid: str, i: int, details: Column) -> Column:
        body = F.struct(F.lit(rid).alias("rule_id"), F.col(f"fr{i}_score").alias("score"),
                        F.lit(True).alias("triggered"), details.alias("details"))
        return F.when(F.col(f"fr{i}_triggered"), F.struct(F.lit(rid).alias("k"), F.to_json(body).alias("v")))

    entries = F.array(
        result("FR-001", 1, F.struct(F.col("amount").cast("double").alias("amount"),
                                     F.col("amount_mean").alias("customer_avg"),
                                     F.col("amount_count").alias("count"))),
        result("FR-002", 2, F.struct(F.col("velocity_count").alias("count_in_window"),
                                     F.lit(DEFAULT_SETTINGS.velocity_max_count).alias("max_count"))),
        result("FR-003", 3, F.struct(F.round("distance_km", 1).alias("distance_km"),
                                     F.round("hours", 2).alias("time_hours"))),
        result("FR-004", 4, F.struct(F.round("hour_of_day", 1).alias("hour"),
                                     F.round("mean_hour_incl", 1).alias("mean_hour"))),
        result("FR-005", 5, F.struct(F.lit(True).alias("blacklisted"))),
    )
    return F.map_from_entries(F.array_compact(entries))


def scored_columns(scored: DataFrame) -> DataFrame:
    """The score_transactions view of scored payments."""
    return scored.select("transaction_id", "customer_id", "event_ts", "amount", "fraud_score", "rules_triggered")


def fraud_alerts(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One alert per payment whose unrounded score is at least ``threshold``.

    ``detected_at`` is the payment's event time, so a rerun repeats its alerts.
    """
    return scored.filter(F.col("fraud_score") >= threshold).select(
        "transaction_id", "customer_id",
        F.lit(ALERT_TYPE).alias("alert_type"),
        to_decimal("fraud_score", 4, 3).alias("fraud_score"),
        "rules_triggered",
        rule_details().alias("rule_details"),
        F.col("amount").alias("transaction_amount"),
        F.col("event_ts").alias("detected_at"),
    )


def rule_view(scored: DataFrame, rule_id: str) -> DataFrame:
    """Per-payment result of one rule, with its own detail columns."""
    i = RULE_IDS.index(rule_id) + 1
    trig, score = F.col(f"fr{i}_triggered"), F.col(f"fr{i}_score")
    base = ["transaction_id", "customer_id"]
    if rule_id == "FR-001":
        return scored.select(*base, trig.alias("triggered"), score.alias("score"),
                             F.col("amount_mean").alias("customer_avg"), F.col("amount_count").alias("prior_count"))
    if rule_id == "FR-002":
        return scored.select(*base, trig.alias("triggered"), score.alias("score"),
                             F.col("velocity_count").alias("count_in_window"))
    if rule_id == "FR-003":
        return scored.select(*base, trig.alias("triggered"), score.alias("score"),
                             F.when(trig, round_half_up("distance_km", 1).cast("double")).alias("distance_km"),
                             F.when(trig, round_half_up("hours", 2).cast("double")).alias("time_hours"))
    if rule_id == "FR-004":
        return scored.select(*base, trig.alias("triggered"), score.alias("score"),
                             round_half_up("hour_of_day", 1).cast("double").alias("hour"),
                             round_half_up("mean_hour_incl", 1).cast("double").alias("mean_hour"))
    return scored.select(*base, "store_id", trig.alias("triggered"), score.alias("score"))
