"""Data-quality jobs: key checks, load profile, length limits and dropped fact lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.labels import iso_day, weekday_label
from starmart.operators.keys import distinct_keys, fk_violations, gapless_number, pk_violations, union_all
from starmart.schemas import CUSTOMERS, RELATIONSHIPS, TableSpec
from starmart.sources.store import Store
from starmart.sources.tables import SOURCE_TABLES, Sources


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated first-column values over several tables."""
    return union_all([pk_violations(df, df.columns[0], name) for name, df in tables.items()])


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows over the seven declared relationships."""
    return union_all([
        fk_violations(tables[child], column, tables[parent], tables[parent].columns[0], f"{child}.{column}")
        for child, column, parent in RELATIONSHIPS
    ])


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, Spark SQL type, the table's row count and the column's null count.

    One aggregation pass over the table computes every count.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null_{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_null_{i}").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "position", "data_type", "row_count", "null_count"
    )


def exceeded_lengths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``_error``: the columns whose value is longer than its declared limit, comma-joined."""
    flags = [
        F.when(F.char_length(F.col(c.name)) > c.max_length, F.lit(c.name))
        for c in spec.columns if c.max_length is not None
    ]
    joined = F.concat_ws(",", *flags)
    return df.withColumn("_error", F.when(joined != "", joined))


def _has(flag: str):
    return F.coalesce(F.col(flag), F.lit(False))


def dropped_fact_lines(orderdetails: DataFrame, orders: DataFrame, customers: DataFrame,
                       employees: DataFrame, products: DataFrame, shippers: DataFrame) -> DataFrame:
    """Lines that the as-written fact drops, with the first missing reference.

    Order-level checks are folded per OrderId first (a reason holds only if it
    holds for every header row of the order), so the line table is joined
    once to a one-row-per-order summary.
    """
    def ids(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col).alias(f"_{flag}"), F.lit(True).alias(flag))

    hdr = (
        orders.join(ids(distinct_keys(customers, "CustomerId"), "CustomerId", "c_ok"), F.col("CustomerId") == F.col("_c_ok"), "left")
        .join(ids(employees, "EmployeeId", "e_ok"), F.col("EmployeeId") == F.col("_e_ok"), "left")
        .join(ids(shippers, "ShipperId", "s_ok"), F.col("ShipperId") == F.col("_s_ok"), "left")
        .select(
            "OrderId",
            F.coalesce("c_ok", F.lit(False)).alias("c_ok"),
            F.coalesce("e_ok", F.lit(False)).alias("e_ok"),
            F.coalesce("s_ok", F.lit(False)).alias("s_ok"),
            F.col("OrderDate").isNotNull().alias("d_ok"),
        )
        .groupBy("OrderId")
        .agg(
            F.max("c_ok").alias("any_c"), F.max("e_ok").alias("any_e"),
            F.max("s_ok").alias("any_s"), F.max("d_ok").alias("any_d"),
            F.max(F.col("c_ok") & F.col("e_ok") & F.col("s_ok") & F.col("d_ok")).alias("any_full"),
            F.lit(True).alias("has_order"),
        )
    )
    prod = ids(distinct_keys(products, "ProductId"), "ProductId", "p_ok")
    lines = (
        orderdetails.join(hdr, "OrderId", "left")
        .join(prod, F.col("ProductId") == F.col("_p_ok"), "left")
    )
    matched = _has("has_order") & _has("any_full") & _has("p_ok")
    reason = (
        F.when(~_has("has_order"), "order")
        .when(~_has("any_c"), "customer")
        .when(~_has("any_e"), "employee")
        .when(~_has("p_ok"), "product")
        .when(~_has("any_s"), "shipper")
        .when(~_has("any_d"), "date")
    )
    return lines.where(~matched).select("OrderDetailId", "OrderId", reason.alias("reason"))


def iso_weekday_labels(orders: DataFrame) -> DataFrame:
    """Each distinct order date with its true weekday, Monday = 1."""
    d = F.to_date("OrderDate")
    return (
        orders.select(d.alias("order_date")).where(F.col("order_date").isNotNull()).distinct()
        .select("order_date", iso_day("order_date").cast("int").alias("iso_day"),
                weekday_label("order_date", iso=True).alias("den_v_tyzdni"))
    )


def new_key_assignment(existing: DataFrame, incoming: DataFrame, key: str, order_col: str) -> DataFrame:
    """Gapless surrogate keys for keys of ``incoming`` absent from ``existing``.

    Keys continue from the largest existing key, numbered by the earliest
    ``order_col`` of each new key and then by the key itself.
    """
    top = existing.agg(F.max(key)).first()[0] or 0
    new = (
        incoming.join(existing.select(key).distinct(), key, "left_anti")
        .groupBy(key).agg(F.min(order_col).alias("_first"))
    )
    return gapless_number(new, [F.col("_first"), F.col(key)], "surrogate_key", offset=int(top)).select(
        key, "surrogate_key"
    )


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = Sources(spark, source_dir)
    return {n: src.table(n) for n in SOURCE_TABLES}


def run_primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_key_violations(_sources(spark, source_dir))


def run_foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_violations(_sources(spark, source_dir))


def run_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return union_all([profile(df, name) for name, df in _sources(spark, source_dir).items()])


def run_fact_dropped_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return dropped_fact_lines(
        s.staging("order_lines"), s.staging("order_headers"), s.table("customers"),
        s.table("employees"), s.table("products"), s.table("shippers"),
    )


def run_weekday_label_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    return iso_weekday_labels(Sources(spark, source_dir).order_headers)


def run_surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return new_key_assignment(s.customers, s.customer_updates, "CustomerId", "BatchDate")


def run_staging_length_check(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Flag over-long customer values; flagged rows are kept apart from loadable rows."""
    store = store or Store(spark)
    checked = exceeded_lengths(Sources(spark, source_dir).staging("customers"), CUSTOMERS)
    path = store.write_version(checked, "customers_length_checked")
    result = spark.read.parquet(path)
    store.publish(result.where(F.col("_error").isNull()).drop("_error"), "customers_loadable")
    store.publish(result.where(F.col("_error").isNotNull()), "customers_rejected_length")
    return result



# Reference SQL (DuckDB dialect) over the extracts registered as views, used by the tests.
PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'categories' AS table_name, CategoryId AS key_value, COUNT(*) AS n FROM categories GROUP BY CategoryId HAVING CategoryId IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'shippers' AS table_name, ShipperId AS key_value, COUNT(*) AS n FROM shippers GROUP BY ShipperId HAVING ShipperId IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'suppliers' AS table_name, SupplierId AS key_value, COUNT(*) AS n FROM suppliers GROUP BY SupplierId HAVING SupplierId IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, ProductId AS key_value, COUNT(*) AS n FROM products GROUP BY ProductId HAVING ProductId IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'customers' AS table_name, CustomerId AS key_value, COUNT(*) AS n FROM customers GROUP BY CustomerId HAVING CustomerId IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'employees' AS table_name, EmployeeId AS key_value, COUNT(*) AS n FROM employees GROUP BY EmployeeId HAVING EmployeeId IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_headers' AS table_name, OrderId AS key_value, COUNT(*) AS n FROM order_headers GROUP BY OrderId HAVING OrderId IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, OrderDetailId AS key_value, COUNT(*) AS n FROM order_lines GROUP BY OrderDetailId HAVING OrderDetailId IS NULL OR COUNT(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'products.SupplierId' AS relationship, ProductId AS child_key, SupplierId AS missing_id FROM products WHERE SupplierId IS NOT NULL AND SupplierId NOT IN (SELECT SupplierId FROM suppliers WHERE SupplierId IS NOT NULL)
UNION ALL
SELECT 'products.CategoryId' AS relationship, ProductId AS child_key, CategoryId AS missing_id FROM products WHERE CategoryId IS NOT NULL AND CategoryId NOT IN (SELECT CategoryId FROM categories WHERE CategoryId IS NOT NULL)
UNION ALL
SELECT 'order_headers.CustomerId' AS relationship, OrderId AS child_key, CustomerId AS missing_id FROM order_headers WHERE CustomerId IS NOT NULL AND CustomerId NOT IN (SELECT CustomerId FROM customers WHERE CustomerId IS NOT NULL)
UNION ALL
SELECT 'order_headers.EmployeeId' AS relationship, OrderId AS child_key, EmployeeId AS missing_id FROM order_headers WHERE EmployeeId IS NOT NULL AND EmployeeId NOT IN (SELECT EmployeeId FROM employees WHERE EmployeeId IS NOT NULL)
UNION ALL
SELECT 'order_headers.ShipperId' AS relationship, OrderId AS child_key, ShipperId AS missing_id FROM order_headers WHERE ShipperId IS NOT NULL AND ShipperId NOT IN (SELECT ShipperId FROM shippers WHERE ShipperId IS NOT NULL)
UNION ALL
SELECT 'order_lines.OrderId' AS relationship, OrderDetailId AS child_key, OrderId AS missing_id FROM order_lines WHERE OrderId IS NOT NULL AND OrderId NOT IN (SELECT OrderId FROM order_headers WHERE OrderId IS NOT NULL)
UNION ALL
SELECT 'order_lines.ProductId' AS relationship, OrderDetailId AS child_key, ProductId AS missing_id FROM order_lines WHERE ProductId IS NOT NULL AND ProductId NOT IN (SELECT ProductId FROM products WHERE ProductId IS NOT NULL)
"""

FACT_DROPPED_LINES_SQL = """
WITH hdr AS (
  SELECT OrderId,
         bool_or(COALESCE(CustomerId IN (SELECT CustomerId FROM customers), FALSE)) AS any_c,
         bool_or(COALESCE(EmployeeId IN (SELECT EmployeeId FROM employees), FALSE)) AS any_e,
         bool_or(COALESCE(ShipperId IN (SELECT ShipperId FROM shippers), FALSE)) AS any_s,
         bool_or(OrderDate IS NOT NULL) AS any_d,
         bool_or(COALESCE(CustomerId IN (SELECT CustomerId FROM customers), FALSE)
                 AND COALESCE(EmployeeId IN (SELECT EmployeeId FROM employees), FALSE)
                 AND COALESCE(ShipperId IN (SELECT ShipperId FROM shippers), FALSE)
                 AND OrderDate IS NOT NULL) AS any_full
  FROM order_headers WHERE OrderId IS NOT NULL GROUP BY OrderId),
lines AS (
  SELECT l.OrderDetailId, l.OrderId, h.OrderId IS NOT NULL AS has_order, h.any_c, h.any_e, h.any_s, h.any_d,
         h.any_full, COALESCE(l.ProductId IN (SELECT ProductId FROM products), FALSE) AS p_ok
  FROM order_lines l LEFT JOIN hdr h ON l.OrderId = h.OrderId)
SELECT OrderDetailId, OrderId,
       CASE WHEN NOT has_order THEN 'order' WHEN NOT any_c THEN 'customer' WHEN NOT any_e THEN 'employee'
            WHEN NOT p_ok THEN 'product' WHEN NOT any_s THEN 'shipper' WHEN NOT any_d THEN 'date' END AS reason
FROM lines
WHERE NOT (has_order AND COALESCE(any_full, FALSE) AND p_ok)
"""

WEEKDAY_LABEL_ISO_SQL = """
SELECT d AS order_date, CAST(isodow(d) AS INTEGER) AS iso_day,
       CASE isodow(d) WHEN 1 THEN 'Pondelok' WHEN 2 THEN 'Utorok' WHEN 3 THEN 'Streda'
            WHEN 4 THEN 'Štvrtok' WHEN 5 THEN 'Piatok' WHEN 6 THEN 'Sobota' WHEN 7 THEN 'Nedeľa' END
         AS den_v_tyzdni
FROM (SELECT DISTINCT CAST(OrderDate AS DATE) AS d FROM order_headers WHERE OrderDate IS NOT NULL)
"""

SURROGATE_KEY_ASSIGNMENT_SQL = """
WITH new_ids AS (
  SELECT CustomerId, min(BatchDate) AS first_batch FROM customer_updates
  WHERE CustomerId NOT IN (SELECT CustomerId FROM customers) GROUP BY CustomerId)
SELECT CustomerId, (SELECT max(CustomerId) FROM customers)
       + ROW_NUMBER() OVER (ORDER BY first_batch, CustomerId) AS surrogate_key
FROM new_ids
"""

STAGING_LENGTH_CHECK_SQL = """
SELECT CustomerId, CustomerName, ContactName, Address, City, PostalCode, Country,
       NULLIF(concat_ws(',',
         CASE WHEN length(CustomerName) > 50 THEN 'CustomerName' END,
         CASE WHEN length(ContactName) > 50 THEN 'ContactName' END,
         CASE WHEN length(Address) > 50 THEN 'Address' END,
         CASE WHEN length(City) > 20 THEN 'City' END,
         CASE WHEN length(PostalCode) > 10 THEN 'PostalCode' END,
         CASE WHEN length(Country) > 15 THEN 'Country' END), '') AS _error
FROM customers
"""
