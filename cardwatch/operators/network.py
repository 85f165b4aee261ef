"""Fraud risk spread over the network of customers and the stores they pay at.

A customer's risk is half its own share of fraudulent payments and half the mean risk of
the stores it pays at; a store's risk is the mean risk of its customers, each payment
counting once.  In matrix form ``x = f / 2 + M x / 2``, where ``M`` leads from customers to
stores and back.  Its eigenvalues lie in [0, 1], so Chebyshev iteration gains a factor of
5.8 per step where repeated substitution gains 2.

A step is two joins and two sums over the distinct pairs of customer and store.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import DEFAULT_BROADCAST_ROWS
from cardwatch.sources.tables import Workspace

TOLERANCE = 1e-10
# Bounds of the eigenvalues of 1 - M / 2: their middle, and half their distance.
MIDDLE, SPREAD = 0.75, 0.25
GAIN = 3 + math.sqrt(8)


def _mean(value: str):
    return F.sum(F.col("payments") * F.col(value)) / F.sum("payments")


def network_risk(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Payments, fraudulent payments and risk of each customer and store.

    ``payments`` has one row per transaction and ``labels`` one per fraudulent one.
    """
    fraud = labels.select("transaction_id", F.lit(1).alias("fraud"))
    with Workspace(payments.sparkSession, "network_risk") as work:
        visits = work.save(
            payments.join(fraud, "transaction_id", "left").groupBy("customer_id", "store_id")
            .agg(F.count("*").alias("payments"), F.count("fraud").alias("fraud_payments")))
        stores = _totals(visits, "store_id")
        few_stores = stores.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS

        def store_means(customers: DataFrame, value: str) -> DataFrame:
            means = visits.join(customers.select("customer_id", value), "customer_id").groupBy("store_id").agg(
                _mean(value).alias("store_value"))
            return F.broadcast(means) if few_stores else means

        own = 0.5 * F.col("fraud_payments") / F.col("payments")
        state = work.save(_totals(visits, "customer_id").select(
            "*", F.lit(0.0).alias("risk"), own.alias("rest"), (own / MIDDLE).alias("step")))
        total = state.agg(F.sum("payments")).first()[0] or 1
        rate = SPREAD / MIDDLE
        for _ in range(math.ceil(math.log(2 * math.sqrt(total) / TOLERANCE) / math.log(GAIN))):
            back = visits.join(store_means(state, "step"), "store_id").groupBy("customer_id").agg(
                _mean("store_value").alias("back"))
            next_rate = 1 / (2 * MIDDLE / SPREAD - rate)
            rest = F.col("rest") - F.col("step") + 0.5 * F.col("back")
            state = work.save(state.join(back, "customer_id").select(
                "customer_id", "payments", "fraud_payments", (F.col("risk") + F.col("step")).alias("risk"),
                rest.alias("rest"), (next_rate * rate * F.col("step") + 2 * next_rate / SPREAD * rest).alias("step")))
            rate = next_rate
        stores = stores.join(store_means(state, "risk"), "store_id").withColumnRenamed("store_value", "risk")
        return work.keep(_entities(state, "customer").unionByName(_entities(stores, "store")))


def _totals(visits: DataFrame, entity: str) -> DataFrame:
    return visits.groupBy(entity).agg(F.sum("payments").alias("payments"), F.sum("fraud_payments").alias("fraud_payments"))


def _entities(rows: DataFrame, kind: str) -> DataFrame:
    risk = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("risk")))
    return rows.select(F.lit(kind).alias("entity_type"), F.col(f"{kind}_id").alias("entity_id"), "payments",
                       "fraud_payments", risk.alias("risk"))
