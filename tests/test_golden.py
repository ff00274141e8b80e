"""Small hand-built cases with expected results worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.labels import age_band, price_band, weekday_label
from starmart.operators.history import scd_type0, scd_type1, scd_type2, split_batch, versions_as_of
from starmart.plans.dashboard import dashboard, orders_by_shipper
from starmart.plans.quality import foreign_key_violations
from starmart.plans.star import build_star
from starmart.schemas import STAGING_SPECS, to_staging

AS_OF = dt.date(2025, 1, 1)
T = dt.datetime


def _raw(spark):
    rows = {
        "categories": ([(1, "Tea", None)], "CategoryId long, CategoryName string, Description string"),
        "suppliers": ([(1, "Acme") + (None,) * 6],
                      "SupplierId long, SupplierName string, ContactName string, Address string, City string, "
                      "PostalCode string, Country string, Phone string"),
        "products": ([
            (1, "Alpha", 1, 1, None, Decimal("19.49")), (2, "Beta", 1, None, None, Decimal("19.5")),
            (3, "Gamma", 99, 1, None, Decimal("50")), (4, "Alpha", 1, 1, None, Decimal("50.5")),
            (5, "Delta", 1, 1, None, None),
        ], "ProductId long, ProductName string, SupplierId long, CategoryId long, Unit string, Price decimal(10,2)"),
        "customers": ([(1, "Cafe") + (None,) * 5],
                      "CustomerId long, CustomerName string, ContactName string, Address string, City string, "
                      "PostalCode string, Country string"),
        "employees": ([(1, "Novak", "Eva", T(1980, 5, 1), None, None)],
                      "EmployeeId long, LastName string, FirstName string, BirthDate timestamp_ntz, Photo string, "
                      "Notes string"),
        "shippers": ([(1, "Air", None), (2, "Sea", None)], "ShipperId long, ShipperName string, Phone string"),
        "orders": ([
            (10, 1, 1, T(2023, 12, 31, 9), 1), (11, 1, 1, T(2023, 12, 31, 15), 2), (12, 1, 1, T(2024, 3, 4), 1),
            (13, 99, 1, T(2024, 3, 4), 1), (14, 1, 1, T(2024, 6, 1), 2), (15, 1, 1, None, 1),
        ], "OrderId long, CustomerId long, EmployeeId long, OrderDate timestamp_ntz, ShipperId long"),
        "orderdetails": ([
            (1, 10, 1, 2), (2, 10, 2, 1), (3, 11, 3, 3), (4, 12, 4, 4),
            (5, 13, 1, 5), (6, 14, 5, 7), (7, 15, 1, 9), (8, 12, 99, 1),
        ], "OrderDetailId long, OrderId long, ProductId long, Quantity int"),
    }
    return {name: spark.createDataFrame(data, schema) for name, (data, schema) in rows.items()}


@pytest.fixture(scope="module")
def staging(spark):
    return {name: to_staging(df, STAGING_SPECS[name]) for name, df in _raw(spark).items()}


def _rows(df):
    return [tuple(r) for r in df.collect()]


EXPECTED = {
    "order": {
        "dim_date": 6, "fact": 9,
        "top_products": [("Alpha", 12), ("Delta", 7), ("Gamma", 6), ("Beta", 2)],
        "monthly_sales": [(2023, 12, Decimal(416)), (2024, 3, Decimal(408)), (2024, 6, None)],
        "orders_by_price_category": [("Stredná", 4), ("Nízka", 2), ("Vysoká", 2), ("Neznáme", 1)],
        "sales_by_season": [("Zima", Decimal(416)), ("Jar", Decimal(408)), ("Leto", None)],
        "orders_by_shipper": [("Air", 6), ("Sea", 3)],
    },
    "day": {
        "dim_date": 3, "fact": 5,
        "top_products": [("Delta", 7), ("Alpha", 6), ("Gamma", 3), ("Beta", 1)],
        "monthly_sales": [(2023, 12, Decimal(208)), (2024, 3, Decimal(204)), (2024, 6, None)],
        "orders_by_price_category": [("Stredná", 2), ("Neznáme", 1), ("Nízka", 1), ("Vysoká", 1)],
        "sales_by_season": [("Zima", Decimal(208)), ("Jar", Decimal(204)), ("Leto", None)],
        "orders_by_shipper": [("Air", 3), ("Sea", 2)],
    },
}


@pytest.mark.parametrize("grain", ["order", "day"])
def test_star_and_reports(spark, staging, grain):
    star = build_star(staging, AS_OF, grain)
    want = EXPECTED[grain]
    assert star.dim_date.count() == want["dim_date"]
    fact = star.fact_table()
    assert fact.count() == want["fact"]
    reports = dashboard(star)
    for name in ("top_products", "monthly_sales", "orders_by_price_category", "sales_by_season", "orders_by_shipper"):
        assert _rows(reports[name]) == want[name], name
    # The written table gives the same reports as the weighted rows.
    assert _rows(orders_by_shipper(fact, star.dim_shippers)) == want["orders_by_shipper"]
    assert _rows(orders_by_shipper(star.facts, star.dim_shippers, distinct_orders=True)) == [("Air", 2), ("Sea", 2)]


def test_products_rounded_and_banded(spark, staging):
    dim = build_star(staging, AS_OF).dim_products.orderBy("productsId")
    got = [(r.productsId, r.price, r.price_category, r.category_name, r.supplier_name) for r in dim.collect()]
    assert got == [
        (1, Decimal(19), "Nízka", "Tea", "Acme"),
        (2, Decimal(20), "Stredná", "Neznáma kategória", "Acme"),
        (3, Decimal(50), "Stredná", "Tea", "Neznámy dodávateľ"),
        (4, Decimal(51), "Vysoká", "Tea", "Acme"),
        (5, None, "Neznáme", "Tea", "Acme"),
    ]


def test_order_grain_calendar_keys(spark, staging):
    cal = build_star(staging, AS_OF).dim_date.orderBy("datedId")
    got = [(r.datedId, r.order_date, r.den_v_tyzdni, r.sezona) for r in cal.collect()]
    assert got == [
        (1, dt.date(2023, 12, 31), "Pondelok", "Zima"), (2, dt.date(2023, 12, 31), "Pondelok", "Zima"),
        (3, dt.date(2024, 3, 4), "Utorok", "Jar"), (4, dt.date(2024, 3, 4), "Utorok", "Jar"),
        (5, dt.date(2024, 6, 1), "Nedeľa", "Leto"), (6, None, None, "Neznáme"),
    ]


def test_weekday_labels(spark):
    days = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 3, 4),), (dt.date(2024, 6, 1),), (None,)], "d date")
    got = _rows(days.select(weekday_label("d"), weekday_label("d", iso=True)))
    assert got == [("Pondelok", "Nedeľa"), ("Utorok", "Pondelok"), ("Nedeľa", "Sobota"), (None, None)]


def test_foreign_keys(spark):
    raw = _raw(spark)
    tables = {
        "categories": raw["categories"], "suppliers": raw["suppliers"], "products": raw["products"],
        "customers": raw["customers"], "employees": raw["employees"], "shippers": raw["shippers"],
        "order_headers": raw["orders"], "order_lines": raw["orderdetails"],
    }
    got = sorted(_rows(foreign_key_violations(tables)))
    assert got == [("order_headers.CustomerId", 13, 99), ("order_lines.ProductId", 8, 99), ("products.SupplierId", 3, 99)]


def test_age_bands_ignore_birthdays(spark):
    years = [2030, 2006, 2005, 1996, 1995, 1986, 1985, 1976, 1975, None]
    df = spark.createDataFrame([(T(y, 12, 31) if y else None,) for y in years], "b timestamp_ntz")
    got = [r[0] for r in df.select(age_band("b", AS_OF)).collect()]
    assert got == ["Pod 20 rokov", "Pod 20 rokov", "20-29 rokov", "20-29 rokov", "30-39 rokov", "30-39 rokov",
                   "40-49 rokov", "40-49 rokov", "50 a viac rokov", "Neznáme"]


def test_price_band_edges(spark):
    df = spark.createDataFrame([(Decimal(v),) if v is not None else (None,) for v in (19, 20, 50, 51, None)], "p decimal(10,0)")
    assert [r[0] for r in df.select(price_band("p")).collect()] == ["Nízka", "Stredná", "Stredná", "Vysoká", "Neznáme"]


CSV_LINES = [
    '"id","name","price"',
    '"1","a, ""b""","2.5"',
    '"2",,"3"',
    '"3","","4"',
    "4,ňľšťžýáí,",
    '"x","bad","5"',
    '"6","short"',
    '"7","long","1","extra"',
    '"8","comma","1,5"',
    '"9","ninechars","1"',
]


@pytest.fixture(scope="module")
def batches(spark):
    first = spark.createDataFrame([(1, 10), (2, 30), (3, None), (5, 7)], "key long, price int").withColumn(
        "name", F.lit("n"))
    update = spark.createDataFrame(
        [(1, 25, dt.date(2025, 2, 1)), (2, 30, dt.date(2025, 2, 1)), (3, 60, dt.date(2025, 2, 1)),
         (4, 5, dt.date(2025, 2, 1))], "key long, price int, BatchDate date").withColumn("name", F.lit("n"))
    return first, update


def test_scd_type0_and_type1(spark, batches):
    first, update = batches
    accepted, conflicts = split_batch(update, "key")
    assert conflicts.count() == 0
    t0 = sorted((r.key, r.price) for r in scd_type0(first, accepted, "key").collect())
    assert t0 == [(1, 10), (2, 30), (3, None), (4, 5), (5, 7)]
    t1 = sorted((r.key, r.price) for r in scd_type1(first, accepted, "key").collect())
    assert t1 == [(1, 25), (2, 30), (3, 60), (4, 5), (5, 7)]
    again, _ = split_batch(update, "key")
    assert sorted(map(tuple, scd_type0(scd_type0(first, accepted, "key"), again, "key").collect())) == sorted(
        map(tuple, scd_type0(first, accepted, "key").collect()))


def _key_and_start(row):
    return row[0], row[2]


def test_scd_type2_and_as_of(spark, batches):
    first, update = batches
    states = first.withColumn("d", F.lit(dt.date(2025, 1, 1))).unionByName(
        update.withColumnRenamed("BatchDate", "d"))
    versions = scd_type2(states, "key", "d", tracked=["price"], carried=["name"]).withColumnRenamed("key", "productsId")
    got = sorted(((r.productsId, r.price, r.valid_from, r.valid_to) for r in versions.collect()), key=_key_and_start)
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert got == sorted([
        (1, 10, jan, feb), (1, 25, feb, None), (2, 30, jan, None), (3, None, jan, feb), (3, 60, feb, None),
        (4, 5, feb, None), (5, 7, jan, None),
    ], key=_key_and_start)
    rows = spark.createDataFrame([(1, dt.date(2024, 6, 1)), (1, dt.date(2025, 1, 31)), (1, dt.date(2025, 2, 1))],
                                 "ProductId long, d date")
    priced = versions_as_of(rows, versions, F.col("ProductId"), F.col("d"))
    assert sorted((r.d, r.price) for r in priced.collect()) == [
        (dt.date(2024, 6, 1), 10), (dt.date(2025, 1, 31), 10), (dt.date(2025, 2, 1), 25)]


def test_conform_flags_unparsable_and_long_values(spark):
    from starmart.schemas import Column, TableSpec
    from starmart.sources.csv_files import conform

    spec = TableSpec("items", (Column("id", "bigint"), Column("name", "string", 8), Column("price", "decimal(10,0)")))
    raw = spark.createDataFrame(
        [("1", "ok", "2.5"), ("x", "ninechars", "1,5"), (None, None, None), ("9223372036854775808", "", "19.5")],
        "id string, name string, price string")
    got = _rows(conform(raw, spec))
    assert got == [
        (1, "ok", Decimal(3), None),
        (None, "ninechars", None, "id,name,price"),
        (None, None, None, None),
        (None, "", Decimal(20), "id"),
    ]


def test_assign_keys_continues_from_maximum(spark):
    from starmart.operators.keys import assign_keys

    existing = spark.createDataFrame([(3, "a"), (7, "b")], "id long, name string")
    rows = spark.createDataFrame([(None, "z"), (9, "k"), (None, "c"), (None, "m")], "id long, name string")
    got = sorted(_rows(assign_keys(existing, rows, "id", [F.col("name")])))
    assert got == [(9, "k"), (10, "c"), (11, "m"), (12, "z")]
