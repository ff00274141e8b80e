import datetime as dt

import pytest
from oracle import assert_same_rows, data_dir, duck

from starmart.operators.order_sets import id_sets, set_sizes
from starmart.plans.customer_base import ACTIVE_CUSTOMER_TREND_SQL, active_customer_trend, run_active_customer_trend


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_trend_matches_sql(spark, which):
    assert_same_rows(run_active_customer_trend(spark, data_dir(which)), duck(data_dir(which)), ACTIVE_CUSTOMER_TREND_SQL)


def test_spells_that_touch_are_one(spark):
    day = lambda n: dt.datetime(2024, 1, n, 9)
    # with a window of three days: back on the first inactive day, back one day later, and rows that don't count
    orders = [(1, 7, day(1)), (1, 7, day(1)), (2, 7, day(4)), (3, 8, day(1)), (4, 8, day(5)), (5, None, day(9)), (6, 9, None)]
    headers = spark.createDataFrame(orders, "OrderId long, CustomerId long, OrderDate timestamp")
    got = [tuple(r)[1:] for r in active_customer_trend(headers, 3).orderBy("day").collect()]
    assert got == [(2, 2, 0, 0), (2, 0, 0, 0), (2, 0, 0, 0), (1, 0, 0, 1), (2, 0, 1, 0)]
    assert active_customer_trend(headers.limit(0)).collect() == []


def test_sets_merge_across_blocks_and_negative_ids(spark):
    ids = [-40_000, -1, 0, 1, 32_768, 32_769, 70_000, None]
    parts = [spark.createDataFrame([(x, "a" if x else None) for x in part], "id long, label string")
             for part in (ids[:5], ids[3:], [0])]
    sets = id_sets(parts[0], "id", "label").union(id_sets(parts[1], "id", "label")).union(id_sets(parts[2], "id", "label"))
    assert dict(map(tuple, set_sizes(sets, "label").collect())) == {"a": 6, None: 1}
