"""The order-line fact.

The legacy load joins every line to *every* calendar row of its order's
date, and that calendar has one row per order, so a line is repeated once per
order placed on the same day. Expanding that join is quadratic in orders per
day. This module therefore builds the fact at day grain first and carries the
repeat count as a ``weight``:

* ``day_facts`` - one row per matched line (day grain) plus ``weight`` =
  number of order rows on its date.
* ``expand_order_grain`` - materialises the as-written fact when the table
  itself is wanted: each day-grain row becomes ``weight`` rows whose
  ``date_id`` runs over the consecutive calendar keys of its date. This is a
  map-side ``explode``; it needs no join on the low-cardinality date key.
* ``order_grain_runs`` - the same rows not yet repeated, as the store writes them.

Reports take the weighted rows directly (``sum(x * weight)``,
``sum(weight)``), which gives the as-written totals without the expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import line_total
from starmart.operators.dimensions import key_runs, order_days
from starmart.operators.hot_keys import MIN_ROWS, frequent_keys, join_split
from starmart.sources.key_runs import RUN, expand_runs

LINE_FACT_COLUMNS = [
    "orderdetails_id", "order_id", "customer_id", "employee_id", "product_id",
    "shipper_id", "order_date", "quantity", "total_price",
]
FACT_COLUMNS = [
    "orderdetails_id", "order_id", "customer_id", "employee_id",
    "product_id", "shipper_id", "date_id", "quantity", "total_price",
]


def matched_orders(
    orders: DataFrame, dim_customers: DataFrame, dim_employees: DataFrame, dim_shippers: DataFrame
) -> DataFrame:
    """Order rows with a non-null date that match a customer, employee and shipper row.

    Joining the order side first keeps the customer, employee and shipper
    joins at order grain, before the larger line table is joined in. Every
    matching dimension row repeats the order, as an inner join does.
    """
    cust = dim_customers.select(F.col("customerId").alias("CustomerId"))
    emp = dim_employees.select(F.col("employeesId").alias("EmployeeId"))
    shp = dim_shippers.select(F.col("shippersId").alias("ShipperId"))
    return (
        orders.select(
            "OrderId", "CustomerId", "EmployeeId", "ShipperId",
            F.to_date("OrderDate").alias("order_date"),
        )
        .where(F.col("order_date").isNotNull())
        .join(cust, "CustomerId")
        .join(emp, "EmployeeId")
        .join(shp, "ShipperId")
    )


def matched_lines(orderdetails: DataFrame, orders_matched: DataFrame, dim_products: DataFrame,
                  min_rows: int = MIN_ROWS) -> DataFrame:
    """Lines joined to their matched orders and priced from the product dimension.

    A product that very many lines share is joined by several tasks.
    """
    prd = dim_products.select(F.col("productsId").alias("ProductId"), F.col("price"))
    ordered = orderdetails.join(orders_matched, "OrderId")
    return (
        join_split(ordered, prd, "ProductId", "OrderDetailId", frequent_keys(orderdetails, "ProductId", min_rows))
        .select(
            F.col("OrderDetailId").alias("orderdetails_id"),
            F.col("OrderId").alias("order_id"),
            F.col("CustomerId").alias("customer_id"),
            F.col("EmployeeId").alias("employee_id"),
            F.col("ProductId").alias("product_id"),
            F.col("ShipperId").alias("shipper_id"),
            "order_date",
            F.col("Quantity").alias("quantity"),
            line_total("Quantity", "price").alias("total_price"),
        )
    )


def day_facts(
    orderdetails: DataFrame,
    orders: DataFrame,
    dim_customers: DataFrame,
    dim_employees: DataFrame,
    dim_products: DataFrame,
    dim_shippers: DataFrame,
    days: DataFrame | None = None,
) -> DataFrame:
    """Day-grain fact rows with ``order_date``, day-grain ``date_id``, and the
    as-written repeat ``weight`` and ``first_id`` of the date's calendar keys.
    ``days`` may pass in ``order_days(orders)`` when it is already built."""
    days = (order_days(orders) if days is None else days).where(F.col("order_date").isNotNull())
    lines = matched_lines(
        orderdetails, matched_orders(orders, dim_customers, dim_employees, dim_shippers), dim_products
    )
    # One row per calendar date: bounded by the date range, safe to broadcast.
    return lines.join(F.broadcast(days), "order_date").select(
        *LINE_FACT_COLUMNS,
        F.col("day_id").alias("date_id"),
        F.col("n_orders").alias("weight"),
        "first_id",
    )


def daily_fact_table(facts: DataFrame) -> DataFrame:
    """The day-grain fact table: one row per matched line."""
    return facts.select(*FACT_COLUMNS)


def expansion_factor(days: DataFrame) -> float:
    """Expected repeats per line at order grain, sum(n^2) / sum(n) over per-day order counts.

    ``days`` is the per-day count table (one row per date), so this is a small aggregate.
    """
    n = F.col("n_orders").cast("double")
    value = days.where(F.col("order_date").isNotNull()).agg(F.sum(n * n) / F.sum(n)).first()[0]
    return float(value or 1.0)


def order_grain_runs(facts: DataFrame, partitions: int | None = None) -> DataFrame:
    """The as-written fact with the rows of one line held together, as ``RUN`` consecutive keys from ``date_id`` on.

    The rows are small compared with what they stand for, so adaptive
    execution may pack them into very few partitions; they are first spread
    round-robin over ``partitions`` partitions so that the expansion and the
    write run in parallel even when one line key has very many copies.
    Spark sorts rows before a round-robin repartition, so a retried task
    sends every row to the same partition again.
    """
    return key_runs(facts.drop("date_id"), "first_id", "weight", "date_id", partitions).select(*FACT_COLUMNS, RUN)


def expand_order_grain(facts: DataFrame, partitions: int | None = None) -> DataFrame:
    """The as-written fact: each day-grain row once per calendar row of its date."""
    return expand_runs(order_grain_runs(facts, partitions), "date_id")
