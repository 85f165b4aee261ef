"""Network risk against the solution of its equations as one dense system."""

import os

import numpy as np
import pytest

from cardwatch.operators import network
from cardwatch.sources.tables import read_table

def _solve(visits, fraud):
    """Risk by (type, id), from rows (transaction, customer, store) and fraudulent transactions."""
    customers, stores = sorted({c for _, c, _ in visits}), sorted({s for _, _, s in visits})
    n, f = np.zeros((len(customers), len(stores))), np.zeros(len(customers))
    for t, c, s in visits:
        n[customers.index(c), stores.index(s)] += 1
        f[customers.index(c)] += t in fraud
    paid = n.sum(axis=1)
    to_customers = (n / n.sum(axis=0)).T
    risk = np.linalg.solve(np.eye(len(customers)) - 0.5 * (n / paid[:, None]) @ to_customers, 0.5 * f / paid)
    return ({("customer", c): r for c, r in zip(customers, risk)}
            | {("store", s): r for s, r in zip(stores, to_customers @ risk)})


def _check(found, visits, fraud):
    expected = _solve(visits, fraud)
    assert {(r.entity_type, r.entity_id) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        assert r.risk == pytest.approx(expected[r.entity_type, r.entity_id], abs=1e-9)
        paid = [t for t, c, s in visits if r.entity_id == (c if r.entity_type == "customer" else s)]
        assert (r.payments, r.fraud_payments) == (len(paid), len(fraud & set(paid)))


def test_network_risk_of_a_small_ring(spark):
    """Two parts without a link: one with fraud, one without; an id that names both kinds."""
    visits = [("1", "a", "x"), ("2", "a", "x"), ("3", "a", "y"), ("4", "b", "y"), ("5", "c", "z"), ("6", "x", "z")]
    payments = spark.createDataFrame(visits, "transaction_id string, customer_id string, store_id string")
    labels = spark.createDataFrame([("1",), ("unknown",)], "transaction_id string")
    found = network.network_risk(payments, labels).collect()
    _check(found, visits, {"1"})
    assert {r.entity_id for r in found if r.risk == 0} == {"c", "x", "z"}
    assert network.network_risk(payments.limit(0), labels).collect() == []
