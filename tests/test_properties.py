"""Property tests on generated rows (all made up by hypothesis for the tests)."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import gapless_number
from starmart.plans.dashboard import monthly_sales, orders_by_shipper, sales_by_season, top_products
from starmart.plans.star import build_star
from starmart.schemas import STAGING_SPECS, to_staging
from starmart.sources.csv_files import export_csv, read_csv_text

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

days = st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2023, 3, 31))
orders_st = st.lists(
    st.tuples(st.one_of(st.none(), days), st.integers(1, 3), st.integers(1, 2), st.integers(0, 23)),
    min_size=1, max_size=25,
)
lines_st = st.lists(st.tuples(st.integers(0, 30), st.integers(1, 4), st.one_of(st.none(), st.integers(-2, 9))),
                    min_size=1, max_size=40)


def _staging(spark, orders, lines):
    customers = spark.createDataFrame([(1, "a") + (None,) * 5, (2, "b") + (None,) * 5],
                                      STAGING_SPECS["customers"].ddl())
    raw = {
        "categories": spark.createDataFrame([(1, "Tea", None)], STAGING_SPECS["categories"].ddl()),
        "suppliers": spark.createDataFrame([(1, "Acme") + (None,) * 6], STAGING_SPECS["suppliers"].ddl()),
        "products": spark.createDataFrame(
            [(1, "p1", 1, 1, None, Decimal(10)), (2, "p2", 1, 1, None, Decimal(30)),
             (3, "p1", 1, 1, None, Decimal(70)), (4, "p4", 1, None, None, None)],
            STAGING_SPECS["products"].ddl()),
        "customers": customers,
        "employees": spark.createDataFrame([(1, "x", "y", None, None, None), (2, "u", "v", None, None, None)],
                                           STAGING_SPECS["employees"].ddl()),
        "shippers": spark.createDataFrame([(1, "Air", None), (2, "Sea", None)], STAGING_SPECS["shippers"].ddl()),
        "orders": spark.createDataFrame(
            [(i, c, 1, dt.datetime.combine(d, dt.time(h)) if d else None, s) for i, (d, c, s, h) in enumerate(orders)],
            STAGING_SPECS["orders"].ddl()),
        "orderdetails": spark.createDataFrame(
            [(i, o, p, q) for i, (o, p, q) in enumerate(lines)], STAGING_SPECS["orderdetails"].ddl()),
    }
    return {name: to_staging(df, STAGING_SPECS[name]) for name, df in raw.items()}


def _bag(df):
    return Counter(map(tuple, df.collect()))


@SETTINGS
@given(orders=orders_st, lines=lines_st)
def test_weighted_reports_equal_expanded_fact(spark, orders, lines):
    star = build_star(_staging(spark, orders, lines), "2025-01-01", "order")
    fact = star.fact_table()
    assert fact.count() == star.facts.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    assert _bag(top_products(star.facts, star.dim_products, weight="weight")) == _bag(top_products(fact, star.dim_products))
    assert _bag(monthly_sales(star.facts, star.day_calendar, weight="weight")) == _bag(monthly_sales(fact, star.dim_date))
    assert _bag(sales_by_season(star.facts, star.day_calendar, weight="weight")) == _bag(sales_by_season(fact, star.dim_date))
    assert _bag(orders_by_shipper(star.facts, star.dim_shippers, weight="weight")) == _bag(orders_by_shipper(fact, star.dim_shippers))
    keys = [r.datedId for r in star.dim_date.orderBy("datedId").collect()]
    assert keys == list(range(1, len(orders) + 1))


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 5), st.integers(-50, 50)), min_size=1, max_size=60, unique=True))
def test_gapless_number_equals_global_row_number(spark, values):
    df = spark.createDataFrame(values, "a int, b int")
    got = _bag(gapless_number(df, [F.col("a"), F.col("b")], "n", offset=100, num_partitions=4))
    want = _bag(df.withColumn("n", F.row_number().over(Window.orderBy("a", "b")) + 100))
    assert got == want


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00\r\n  \x85"), max_size=12))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)), text, text), min_size=1, max_size=20))
def test_csv_export_then_load_changes_nothing(spark, rows, tmp_path_factory):
    df = spark.createDataFrame(rows, "id long, name string, city string")
    path = str(tmp_path_factory.mktemp("csv") / "out")
    export_csv(df, path)
    back = read_csv_text(spark, path, df.columns).select(F.col("id").cast("long"), "name", "city")
    assert _bag(back) == _bag(df)


line_text = st.text(alphabet=['"', ",", "1", "2", "0", "-", "+", "a", " ", "9"], max_size=24)


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 6))),
                       min_size=1, max_size=80))
def test_rank_within_equals_window_rank(spark, values):
    from starmart.operators.keys import rank_within

    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(values)], "id long, g string, v int")
    order = F.col("v").desc_nulls_last()
    got = _bag(rank_within(df, "g", order, "r", num_partitions=5).select("id", "r"))
    want = _bag(df.select("id", F.rank().over(Window.partitionBy("g").orderBy(order)).alias("r")))
    assert got == want
