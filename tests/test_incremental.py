"""The incremental dashboard against reports calculated from all fact rows at once."""

from collections import Counter, defaultdict

import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from starmart.plans import star
from starmart.plans.incremental import DailyStar, report_rows, run_dashboard_incremental_refresh
from starmart.sources.store import Store
from starmart.sources.tables import Sources

SEASONS = {12: "Zima", 1: "Zima", 2: "Zima", 3: "Jar", 4: "Jar", 5: "Jar", 6: "Leto", 7: "Leto", 8: "Leto",
           9: "Jeseň", 10: "Jeseň", 11: "Jeseň"}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def check_distinct_orders(star):
    """The stored sets of orders count what plain sets over the whole fact count."""
    bands = {r.productsId: r.price_category for r in star.d_prod.collect()}
    names = {r.shippersId: r.shipper_name for r in star.d_ship.collect()}
    by_name, by_band = defaultdict(set), defaultdict(set)
    for f in star.fact().collect():
        by_name[names[f.shipper_id]].add(f.order_id)
        by_band[bands[f.product_id]].add(f.order_id)
    got = {name: dict(map(tuple, df.collect())) for name, df in star.distinct_orders().items()}
    assert got == {"distinct_orders_by_shipper": {k: len(v) for k, v in by_name.items()},
                   "distinct_orders_by_price_category": {k: len(v) for k, v in by_band.items()}}


def test_runs_spread_over_days_give_the_same_star(spark, tmp_path):
    sources = Sources(spark, data_dir("sf0.001"))
    store = Store(spark, str(tmp_path / "store"), "inc_days")
    once = DailyStar(spark, str(tmp_path / "once"), sources)
    want = rows(report_rows(once.refresh(store)))
    slow = DailyStar(spark, str(tmp_path / "slow"), sources)
    slow.refresh(store, max_days=2)
    keys = rows(slow.calendar())
    slow.load_days(slow.pending_days()[:1], stop_before_commit=True)
    again = DailyStar(spark, str(tmp_path / "slow"), sources)
    for _ in range(2):
        assert rows(report_rows(again.refresh(store))) == want
        assert rows(again.fact()) == rows(once.fact())
        assert rows(again.rejected()) == rows(once.rejected())
    check_distinct_orders(again)
    assert not keys - rows(again.calendar())
    calendar = again.calendar()
    assert calendar.select("order_date").distinct().count() == calendar.count() == calendar.agg(F.max("datedId")).first()[0]
