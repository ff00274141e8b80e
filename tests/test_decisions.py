"""Stock classes, price effects and reorder probability against SQL and plain Python."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from oracle import assert_same_rows, duck

from starmart.plans import decisions as P
from starmart.plans.history import product_versions
from starmart.sources.tables import Sources


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_abc_classes(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(P.run_product_abc_classes(spark, folder), duck(folder), P.PRODUCT_ABC_CLASSES_SQL)


def test_abc_classes_do_not_depend_on_block_size(spark, sf0001, monkeypatch):
    whole = {tuple(r) for r in P.run_product_abc_classes(spark, sf0001).collect()}
    monkeypatch.setattr(P, "POSITIONS_PER_BLOCK", 7)
    assert {tuple(r) for r in P.run_product_abc_classes(spark, sf0001).collect()} == whole


def test_price_effects(spark, sf0001):
    s = Sources(spark, sf0001)
    latest = {}
    for r in s.order_lines.collect():
        if r.OrderDetailId not in latest or r.ExtractedAt > latest[r.OrderDetailId].ExtractedAt:
            latest[r.OrderDetailId] = r
    day = {r.OrderId: r.OrderDate.date() for r in s.order_headers.collect() if r.OrderDate}
    sales = defaultdict(list)
    for r in latest.values():
        if r.OrderId in day and r.Quantity is not None:
            sales[r.ProductId].append((day[r.OrderId], r.Quantity))
    end, versions, want = dt.date(2025, 1, 1), defaultdict(list), {}
    for v in product_versions(spark, sf0001)[0].collect():
        if v.valid_from < end:
            last = min(v.valid_to or end, end)
            units = sum(q for d, q in sales[v.productsId] if v.valid_from <= d < last)
            versions[v.productsId].append((v.valid_from, v.price, units / (last - v.valid_from).days))
    for product, vs in versions.items():
        vs.sort(key=lambda v: v[0])
        for (_, p, a), (d, q, b) in zip(vs, vs[1:]):
            if p is not None and q is not None and p != q:
                want[product, d] = (p, q, a, b)
    got = {(r[0], r[1]): tuple(r)[2:] for r in P.run_price_change_effect(spark, sf0001).collect()}
    assert want and got == want


def test_reorder_probability_minimises_the_stated_loss(spark, sf001):
    orders = {r.OrderId: r for r in Sources(spark, sf001).order_headers.collect() if r.CustomerId and r.OrderDate}
    days = defaultdict(list)
    for r in orders.values():
        days[r.CustomerId].append(r.OrderDate.date())
    end = dt.date(2025, 1, 1)
    start = end - dt.timedelta(days=90)

    def at(day):
        past = {c: [x for x in d if x < day] for c, d in days.items()}
        return {c: ((day - max(d)).days, len(d)) for c, d in past.items() if d}

    train, asked = at(start), at(end)
    x = np.array([(a, np.log(b)) for a, b in train.values()])
    y = np.array([any(start <= d < end for d in days[c]) for c in train], float)
    mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    x, w = np.column_stack([np.ones(len(x)), (x - mean) / sd]), np.zeros(3)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        penalty = np.diag([0, 0.01, 0.01])
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ w)
    got = {r[0]: tuple(r)[1:] for r in P.run_customer_reorder_probability(spark, sf001).collect()}
    assert {c: v[:2] for c, v in got.items()} == asked
    for c, (a, b) in asked.items():
        z = w @ np.array([1, (a - mean[0]) / sd[0], (np.log(b) - mean[1]) / sd[1]])
        assert abs(got[c][2] - 1 / (1 + np.exp(-z))) < 1e-4


def test_equal_labels_give_that_label(spark):
    rows = [(1, 5, dt.datetime(2020, 1, 1)), (2, 6, dt.datetime(2020, 2, 1))]
    orders = spark.createDataFrame(rows, "OrderId long, CustomerId long, OrderDate timestamp_ntz")
    assert {r["probability"] for r in P.reorder_probability(orders).collect()} == {0.0}
