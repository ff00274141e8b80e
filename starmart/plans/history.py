"""Dimension upkeep jobs: type 0 customers, type 1 employees, type 2 products,
as-of pricing, band migration, and current order lines."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import line_total
from starmart.operators.current import LINE_COLUMNS, current_lines, latest_by_key, unique_orders
from starmart.operators.dimensions import DIM_PRODUCTS_COLUMNS, product_columns
from starmart.operators.history import (
    HISTORY_START, band_transitions, customer_history, employee_history, product_history, split_batch, versions_as_of,
)
from starmart.operators.keys import distinct_keys
from starmart.operators.stored_history import StoredHistory
from starmart.sources.store import Store, scratch_dir
from starmart.sources.tables import Sources

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _keep(store: Store, state: DataFrame, conflicts: DataFrame, name: str) -> DataFrame:
    """Write the next state and the quarantined conflicts to new locations; return the state."""
    store.publish(conflicts, f"{name}_conflicts")
    return store.publish(state, name)


def run_scd_type0_customers(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    s = Sources(spark, source_dir)
    state, conflicts = customer_history(s.customers, s.customer_updates)
    return _keep(store or Store(spark), state, conflicts, "dim_customers_type0")


def run_scd_type1_employees(spark: SparkSession, source_dir: str, store: Store | None = None,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    s = Sources(spark, source_dir)
    state, conflicts = employee_history(s.employees, s.employee_updates, as_of)
    return _keep(store or Store(spark), state, conflicts, "dim_employees_type1")


def product_versions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    s = Sources(spark, source_dir)
    return product_history(s.products, s.product_updates, s.categories, s.suppliers)


def run_scd_type2_products(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    versions, conflicts = product_versions(spark, source_dir)
    return _keep(store or Store(spark), versions, conflicts, "dim_products_history")


def price_lines_as_of(order_lines: DataFrame, order_headers: DataFrame, versions: DataFrame) -> DataFrame:
    """Every order line priced by the product version valid on its order date."""
    hdr = unique_orders(order_headers).where(F.col("OrderDate").isNotNull()).select(
        "OrderId", F.to_date("OrderDate").alias("order_date")
    )
    lines = order_lines.select("OrderDetailId", "OrderId", "ProductId", "Quantity").join(hdr, "OrderId")
    priced = versions_as_of(lines, versions.select("productsId", "price", "valid_from", "valid_to"),
                            F.col("ProductId"), F.col("order_date"))
    return priced.select(
        "OrderDetailId", "OrderId", "ProductId", "order_date", F.col("Quantity").alias("quantity"), "price",
        line_total("Quantity", "price").alias("total_price"),
    )


def run_product_history_batches(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Product versions kept in a stored history, to which each monthly batch not yet applied is added in turn.

    Conflicting rows of a batch are left out, as in ``run_scd_type2_products``.
    """
    s = Sources(spark, source_dir)
    history = StoredHistory(spark, root or scratch_dir(spark, "product_history"), "productsId", ["price", "price_category"],
                            ["product_name", "category_name", "supplier_name"])
    columns = lambda df: product_columns(df, s.categories, s.suppliers)
    history.apply(HISTORY_START, columns(s.products))
    for row in s.product_updates.select("BatchDate").distinct().orderBy("BatchDate").collect():
        accepted, _ = split_batch(s.product_updates.where(F.col("BatchDate") == row["BatchDate"]), "ProductId")
        history.apply(row["BatchDate"], columns(accepted))
    return history.versions().select(*DIM_PRODUCTS_COLUMNS)


def run_price_as_of_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    versions, _ = product_versions(spark, source_dir)
    return price_lines_as_of(s.order_lines, s.order_headers, versions)


def run_price_band_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    return band_transitions(product_versions(spark, source_dir)[0])


def upsert_current_lines(store: Store, incoming: DataFrame, table: str = "order_lines_current") -> DataFrame:
    """Merge incoming line extracts into the current-lines table, latest extract winning.

    The result does not depend on the order or grouping of incoming batches.
    """
    rows = incoming.select(*LINE_COLUMNS)
    if store.exists(table):
        rows = store.table(table).select(*LINE_COLUMNS).unionByName(rows)
    return store.publish(latest_by_key(rows, "OrderDetailId", "ExtractedAt", LINE_COLUMNS), table)


def run_order_lines_latest(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Merge the extract into the current-lines table kept for this source folder."""
    table = f"order_lines_current_{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    return upsert_current_lines(store or Store(spark), Sources(spark, source_dir).order_lines, table)


def quarantine_reasons(lines: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines with the first failed check as ``reason`` (null when the line is clean)."""
    hdr = order_headers.groupBy(F.col("OrderId").alias("_oid")).agg(
        F.max(F.col("OrderDate").isNotNull()).alias("_dated")
    )
    prod = distinct_keys(products, "ProductId").select(F.col("ProductId").alias("_pid"))
    j = lines.join(hdr, lines["OrderId"] == hdr["_oid"], "left").join(prod, lines["ProductId"] == prod["_pid"], "left")
    reason = (
        F.when(F.col("Quantity").isNull(), "null_quantity")
        .when(F.col("Quantity") <= 0, "non_positive_quantity")
        .when(F.col("_oid").isNull(), "unknown_order")
        .when(F.col("_pid").isNull(), "unknown_product")
        .when(~F.col("_dated"), "null_order_date")
    )
    return j.select(*lines.columns, reason.alias("reason"))


def run_order_lines_quarantine(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    store = store or Store(spark)
    s = Sources(spark, source_dir)
    checked = quarantine_reasons(current_lines(s.order_lines), s.order_headers, s.products)
    path = store.write_version(checked, "order_lines_checked")
    result = spark.read.parquet(path)
    store.publish(result.where(F.col("reason").isNull()).drop("reason"), "order_lines_clean")
    quarantined = store.publish(result.where(F.col("reason").isNotNull()), "order_lines_quarantined")
    return quarantined.select("OrderDetailId", "OrderId", "ProductId", "Quantity", "reason")


# Reference SQL (DuckDB dialect) over the extracts registered as views, used by the tests.
_BATCH = """
b AS (SELECT DISTINCT * FROM {updates}),
acc AS (SELECT * FROM b QUALIFY COUNT(*) OVER (PARTITION BY BatchDate, {key}) = 1)"""

SCD_TYPE0_CUSTOMERS_SQL = "WITH" + _BATCH.format(updates="customer_updates", key="CustomerId") + """,
cur AS (SELECT DISTINCT CustomerId, CustomerName, ContactName, Address, City, Country, PostalCode FROM customers),
new AS (SELECT CustomerId, CustomerName, ContactName, Address, City, Country, PostalCode FROM acc
        WHERE CustomerId NOT IN (SELECT CustomerId FROM cur)
        QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY BatchDate) = 1)
SELECT CustomerId AS customerId, CustomerName AS customer_name, ContactName AS contact_name, Address AS address,
       City AS city, Country AS country, PostalCode AS postal_code
FROM (SELECT * FROM cur UNION ALL SELECT * FROM new)"""

ORDER_LINES_LATEST_SQL = """
SELECT OrderDetailId, OrderId, ProductId, Quantity, ExtractedAt FROM order_lines
QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY ExtractedAt DESC) = 1"""

ORDER_LINES_QUARANTINE_SQL = """
WITH cur AS (SELECT * FROM order_lines
             QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY ExtractedAt DESC) = 1),
hdr AS (SELECT OrderId, bool_or(OrderDate IS NOT NULL) AS dated FROM order_headers GROUP BY OrderId),
r AS (
  SELECT c.OrderDetailId, c.OrderId, c.ProductId, c.Quantity,
         CASE WHEN c.Quantity IS NULL THEN 'null_quantity'
              WHEN c.Quantity <= 0 THEN 'non_positive_quantity'
              WHEN h.OrderId IS NULL THEN 'unknown_order'
              WHEN c.ProductId IS NULL OR c.ProductId NOT IN (SELECT ProductId FROM products) THEN 'unknown_product'
              WHEN NOT h.dated THEN 'null_order_date' END AS reason
  FROM cur c LEFT JOIN hdr h ON c.OrderId = h.OrderId)
SELECT * FROM r WHERE reason IS NOT NULL"""
