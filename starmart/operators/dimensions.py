"""Dimension builders over typed staging tables.

All builders are lazy projections followed by ``distinct()``; Spark plans a
partial and a final hash aggregate for each ``distinct``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.functions.labels import UNKNOWN_CATEGORY, UNKNOWN_SUPPLIER, age_band, price_band
from starmart.functions.money import whole_units
from starmart.sources.key_runs import RUN, expand_runs

KEY_BLOCK = 1000
DIM_CUSTOMERS_COLUMNS = ["customerId", "customer_name", "contact_name", "address", "city", "country", "postal_code"]
DIM_PRODUCTS_COLUMNS = [
    "productsId", "product_name", "category_name", "supplier_name",
    "price", "price_category", "valid_from", "valid_to",
]
DIM_EMPLOYEES_COLUMNS = ["employeesId", "first_name", "last_name", "birth_date", "age_group"]
DIM_DATE_COLUMNS = ["datedId", "order_date", "den", "mesiac", "rok", "sezona", "den_v_tyzdni"]


def customer_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rename customer columns to the dimension's names, moving country before postal code."""
    return df.select(
        F.col("CustomerId").cast("bigint").alias("customerId"),
        F.col("CustomerName").alias("customer_name"),
        F.col("ContactName").alias("contact_name"),
        F.col("Address").alias("address"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("PostalCode").alias("postal_code"),
        *extra,
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per distinct customer row; two versions of one id both remain."""
    return customer_columns(customers).distinct()


def dim_shippers(shippers: DataFrame) -> DataFrame:
    return shippers.select(
        F.col("ShipperId").alias("shippersId"),
        F.col("ShipperName").alias("shipper_name"),
        F.col("Phone").alias("phone"),
    ).distinct()


def employee_columns(df: DataFrame, as_of: dt.date | str, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        F.col("EmployeeId").alias("employeesId"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("BirthDate").cast("timestamp_ntz").alias("birth_date"),
        age_band("BirthDate", as_of).alias("age_group"),
        *extra,
    )


def dim_employees(employees: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Employees without photo and notes, with an age band from calendar years."""
    return employee_columns(employees, as_of).distinct()


def product_columns(
    products: DataFrame, categories: DataFrame, suppliers: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Product rows with category and supplier names flattened in and the price banded.

    Unmatched categories or suppliers keep the product with a default name.
    Columns named in ``extra`` are carried through unchanged.
    """
    cat = categories.select(F.col("CategoryId").alias("_cat_id"), F.col("CategoryName").alias("_cat_name"))
    sup = suppliers.select(F.col("SupplierId").alias("_sup_id"), F.col("SupplierName").alias("_sup_name"))
    price = whole_units("Price")
    return (
        products.join(cat, products["CategoryId"] == cat["_cat_id"], "left")
        .join(sup, products["SupplierId"] == sup["_sup_id"], "left")
        .select(
            F.col("ProductId").alias("productsId"),
            F.col("ProductName").alias("product_name"),
            F.coalesce(F.col("_cat_name"), F.lit(UNKNOWN_CATEGORY)).alias("category_name"),
            F.coalesce(F.col("_sup_name"), F.lit(UNKNOWN_SUPPLIER)).alias("supplier_name"),
            price.alias("price"),
            price_band(price).alias("price_category"),
            *extra,
        )
    )


def dim_products(
    products: DataFrame, categories: DataFrame, suppliers: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Current product dimension: every version valid from ``as_of`` with an open end."""
    return (
        product_columns(products, categories, suppliers)
        .withColumn("valid_from", F.lit(as_of).cast("date"))
        .withColumn("valid_to", F.lit(None).cast("date"))
        .distinct()
    )


def order_days(orders: DataFrame) -> DataFrame:
    """Per-day order counts with the numbering both calendar grains need.

    One row per date part of ``OrderDate`` (null included): ``n_orders`` order
    rows on that date, ``first_id`` the first order-grain key of the date (keys
    of one date are consecutive because they are numbered by timestamp, nulls
    last) and ``day_id`` the day-grain key (null for the null date).

    The table has one row per calendar date, so its size is bounded by the
    date range, not by the number of orders; the running totals over it run in
    a single small partition and it is safe to broadcast.
    """
    days = orders.groupBy(F.to_date("OrderDate").alias("order_date")).agg(F.count(F.lit(1)).alias("n_orders"))
    by_date = Window.orderBy(F.col("order_date").asc_nulls_last())
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "order_date",
        "n_orders",
        (F.coalesce(F.sum("n_orders").over(before), F.lit(0)) + 1).alias("first_id"),
        F.when(F.col("order_date").isNotNull(), F.row_number().over(by_date)).cast("bigint").alias("day_id"),
    )


def key_runs(rows: DataFrame, first: str, count: str, name: str, partitions: int | None = None) -> DataFrame:
    """Each row with the keys from ``first`` on, ``count`` in all: their first as column ``name``, their number as ``RUN``.

    Key ranges are cut into blocks that are spread over tasks before they are expanded, so neither a
    task nor a row has to hold the keys of a whole range.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.col(first) + F.col(count) - 1
    blocks = rows.withColumn(name, F.explode(F.sequence(F.col(first), last, F.lit(KEY_BLOCK).cast("bigint"))))
    return blocks.repartition(n).withColumn(RUN, F.least(F.lit(KEY_BLOCK).cast("bigint"), last - F.col(name) + 1))


def expand_keys(rows: DataFrame, first: str, count: str, name: str, partitions: int | None = None) -> DataFrame:
    """Each row once for every key from ``first`` on, ``count`` in all, as column ``name``."""
    return expand_runs(key_runs(rows, first, count, name, partitions), name)


def dim_date(orders: DataFrame, date_grain: str = "order", days: DataFrame | None = None) -> DataFrame:
    """Calendar dimension.

    ``date_grain="order"`` reproduces the legacy load: one row per order row
    (null dates included), numbered 1..N by ``OrderDate`` with ties broken by
    ``OrderId`` and nulls last. Rows of one date differ only in their key, so
    the keys of a date are the consecutive range starting at its ``first_id``
    and the table is generated from per-day counts, without a global sort.

    ``date_grain="day"`` gives one row per distinct non-null date, numbered in
    date order. ``days`` may pass in ``order_days(orders)`` when it is already built.
    """
    days = order_days(orders) if days is None else days
    if date_grain == "order":
        return expand_keys(days, "first_id", "n_orders", "datedId").select(
            "datedId", "order_date", *calendar_columns("order_date"))
    if date_grain == "day":
        return days.where(F.col("order_date").isNotNull()).select(
            F.col("day_id").alias("datedId"), "order_date", *calendar_columns("order_date")
        )
    raise ValueError(f"unknown date grain {date_grain!r}")
