"""Basket mining against exact brute-force SQL; approximate aggregates within their bounds."""

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from starmart.operators import baskets
from starmart.plans import approx as A
from starmart.plans import mining as M


@pytest.mark.parametrize("name", ["market_basket_pairs", "frequent_itemsets", "association_rules"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_mining_matches_brute_force(spark, name, which, sf001, odd):
    src = sf001 if which == "sf0.01" else odd
    assert_same_rows(getattr(M, f"run_{name}")(spark, src), duck(src), getattr(M, f"{name.upper()}_SQL"))


def test_baskets_spread_over_more_tasks_as_items_grow(spark, monkeypatch):
    monkeypatch.setattr(baskets, "ITEMS_PER_TASK", 10)
    items = spark.range(120).selectExpr("struct(id div 3 AS OrderId) AS basket", "id % 3 AS item")
    pairs = baskets._pairs_in_baskets(items, 1).select("a", "b", F.spark_partition_id().alias("task")).collect()
    assert len(pairs) == 120 and len({r.task for r in pairs}) > 4


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {(r.rok, r.mesiac): r.customers for r in A.run_approx_distinct_customers_by_month(spark, sf001).collect()}
    exact = dict(((r[0], r[1]), r[2]) for r in duck(sf001).execute(
        "SELECT year(OrderDate), month(OrderDate), COUNT(DISTINCT CustomerId) FROM order_headers "
        "WHERE OrderDate IS NOT NULL AND CustomerId IS NOT NULL GROUP BY 1, 2").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, odd):
    got = {r.product_id: r for r in A.run_approx_quantity_quantiles(spark, odd).collect()}
    rows = duck(odd).execute("""
        WITH cur AS (SELECT * FROM order_lines
                     QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY ExtractedAt DESC) = 1)
        SELECT ProductId, list(Quantity ORDER BY Quantity) FROM cur
        WHERE ProductId IS NOT NULL AND Quantity IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {p for p, _ in rows}
    for product, qs in rows:
        r, n = got[product], len(qs)
        assert r.n == n
        for value, q in ((r.q50, 0.5), (r.q95, 0.95)):
            ranks = [i for i, v in enumerate(qs, start=1) if v == value]
            assert ranks, "the estimate occurs among the quantities"
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact(spark, sf001):
    got = {r.product_id: r.lines for r in A.run_approx_top_products(spark, sf001).collect()}
    con = duck(sf001)
    total = con.execute("SELECT COUNT(*) FROM order_lines WHERE ProductId IS NOT NULL").fetchone()[0]
    counts = dict(con.execute("SELECT ProductId, COUNT(*) FROM order_lines WHERE ProductId IS NOT NULL GROUP BY 1").fetchall())
    assert all(counts[p] >= 0.009 * total and abs(n - counts[p]) <= 0.001 * total for p, n in got.items())
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)


def test_shared_large_baskets_give_their_pairs(spark):
    import datetime as dt

    from starmart.operators.baskets import product_pairs

    # made up: five equal orders of forty products
    rows = [(o * 100 + p, o, p, 1, dt.datetime(2024, 1, 1)) for o in range(5) for p in range(40)]
    lines = spark.createDataFrame(rows, "OrderDetailId long, OrderId long, ProductId long, Quantity int, ExtractedAt timestamp_ntz")
    got = {tuple(r) for r in product_pairs(lines).collect()}
    assert got == {(a, b, 5) for a in range(40) for b in range(a + 1, 40)}
