"""The five dashboard reports and their corrected variants.

Each report joins the fact to one dimension, aggregates and sorts. Reports
accept an optional ``weight`` column: over the weighted day-grain rows of
``Star.facts`` they equal the as-written (order-grain) reports without
materialising the repeated rows; without a weight every fact row counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import union_all
from starmart.plans.star import DEFAULT_AS_OF, Star, run_pipeline, star_from_sources
from starmart.sources.store import Store


def _w(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def _weighted(x: str, weight: str | None) -> Column:
    return F.col(x) if weight is None else F.col(x) * F.col(weight)


def _per_key(fact: DataFrame, key: str, measure: Column) -> DataFrame:
    """Aggregate the fact by its dimension key before joining the dimension.

    Each report joins many fact rows to one dimension row and then sums, so
    summing per key first gives the same totals while the join (and any
    shuffle it needs) sees one row per key instead of one per fact row.
    """
    return fact.groupBy(key).agg(measure.alias("_part"))


def top_products(fact: DataFrame, dim_products: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """The ``k`` product names with the most units; ties by name, nulls last."""
    names = dim_products.select(F.col("productsId").alias("product_id"), "product_name")
    return (
        _per_key(fact, "product_id", F.sum(_weighted("quantity", weight)))
        .join(names, "product_id")
        .groupBy("product_name")
        .agg(F.sum("_part").cast("bigint").alias("total_quantity"))
        .orderBy(F.col("total_quantity").desc_nulls_last(), F.col("product_name").asc_nulls_last())
        .limit(k)
    )


def monthly_sales(fact: DataFrame, dim_date: DataFrame, weight: str | None = None) -> DataFrame:
    """Revenue by calendar year and month, oldest first."""
    cal = dim_date.select(F.col("datedId").alias("date_id"), "rok", "mesiac")
    return (
        _per_key(fact, "date_id", F.sum(_weighted("total_price", weight)))
        .join(cal, "date_id")
        .groupBy("rok", "mesiac")
        .agg(F.sum("_part").cast("decimal(31,0)").alias("monthly_sales"))
        .orderBy(F.col("rok").asc_nulls_last(), F.col("mesiac").asc_nulls_last())
    )


def orders_by_price_category(
    fact: DataFrame, dim_products: DataFrame, weight: str | None = None, distinct_orders: bool = False
) -> DataFrame:
    """Fact rows (or distinct orders) per price band, largest first."""
    bands = dim_products.select(F.col("productsId").alias("product_id"), "price_category")
    if distinct_orders:
        # An order counts once per band however many of its products share the band.
        counted = (
            fact.select("product_id", "order_id").distinct().join(bands, "product_id")
            .groupBy("price_category").agg(F.count_distinct("order_id").alias("_n"))
        )
    else:
        counted = (
            _per_key(fact, "product_id", F.sum(_w(weight))).join(bands, "product_id")
            .groupBy("price_category").agg(F.sum("_part").alias("_n"))
        )
    return counted.select("price_category", F.col("_n").cast("bigint").alias("total_orders")).orderBy(
        F.col("total_orders").desc_nulls_last(), F.col("price_category").asc_nulls_last()
    )


def sales_by_season(fact: DataFrame, dim_date: DataFrame, weight: str | None = None) -> DataFrame:
    """Revenue per season over all years, largest first."""
    cal = dim_date.select(F.col("datedId").alias("date_id"), "sezona")
    return (
        _per_key(fact, "date_id", F.sum(_weighted("total_price", weight)))
        .join(cal, "date_id")
        .groupBy("sezona")
        .agg(F.sum("_part").cast("decimal(31,0)").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("sezona").asc_nulls_last())
    )


def orders_by_shipper(
    fact: DataFrame, dim_shippers: DataFrame, weight: str | None = None, distinct_orders: bool = False
) -> DataFrame:
    """Fact rows (or distinct orders) per shipper name, largest first."""
    names = dim_shippers.select(F.col("shippersId").alias("shipper_id"), "shipper_name")
    if distinct_orders:
        counted = (
            fact.select("shipper_id", "order_id").distinct().join(names, "shipper_id")
            .groupBy("shipper_name").agg(F.count_distinct("order_id").alias("_n"))
        )
    else:
        counted = (
            _per_key(fact, "shipper_id", F.sum(_w(weight))).join(names, "shipper_id")
            .groupBy("shipper_name").agg(F.sum("_part").alias("_n"))
        )
    return counted.select("shipper_name", F.col("_n").cast("bigint").alias("total_orders")).orderBy(
        F.col("total_orders").desc_nulls_last(), F.col("shipper_name").asc_nulls_last()
    )


def dashboard(star: Star) -> dict[str, DataFrame]:
    """All five reports over a lazily built star, weighted when it is at order grain.

    Date reports join the day-grain calendar, whose key is the fact rows'
    ``date_id``; all calendar rows of one date carry the same month and season.
    """
    w = star.weight
    return {
        "top_products": top_products(star.facts, star.dim_products, weight=w),
        "monthly_sales": monthly_sales(star.facts, star.day_calendar, weight=w),
        "orders_by_price_category": orders_by_price_category(star.facts, star.dim_products, weight=w),
        "sales_by_season": sales_by_season(star.facts, star.day_calendar, weight=w),
        "orders_by_shipper": orders_by_shipper(star.facts, star.dim_shippers, weight=w),
    }


def dashboard_from_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five reports over written star tables, as the dashboard queries them."""
    fact = tables["fact_orderdetails"]
    return {
        "top_products": top_products(fact, tables["dim_products"]),
        "monthly_sales": monthly_sales(fact, tables["dim_date"]),
        "orders_by_price_category": orders_by_price_category(fact, tables["dim_products"]),
        "sales_by_season": sales_by_season(fact, tables["dim_date"]),
        "orders_by_shipper": orders_by_shipper(fact, tables["dim_shippers"]),
    }


def _report(spark: SparkSession, source_dir: str, name: str, date_grain: str) -> DataFrame:
    return dashboard(star_from_sources(spark, source_dir, DEFAULT_AS_OF, date_grain))[name]


def run_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "top_products", "order")


def run_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "monthly_sales", "order")


def run_orders_by_price_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "orders_by_price_category", "order")


def run_sales_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "sales_by_season", "order")


def run_orders_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "orders_by_shipper", "order")


def run_top_products_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "top_products", "day")


def run_monthly_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "monthly_sales", "day")


def run_orders_by_price_category_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "orders_by_price_category", "day")


def run_sales_by_season_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "sales_by_season", "day")


def run_orders_by_shipper_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "orders_by_shipper", "day")


def run_distinct_orders_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_from_sources(spark, source_dir, DEFAULT_AS_OF, "day")
    return orders_by_shipper(star.facts, star.dim_shippers, distinct_orders=True)


def run_distinct_orders_by_price_category(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_from_sources(spark, source_dir, DEFAULT_AS_OF, "day")
    return orders_by_price_category(star.facts, star.dim_products, distinct_orders=True)


def run_dashboard_refresh(spark: SparkSession, source_dir: str, store: Store | None = None,
                          date_grain: str = "order") -> DataFrame:
    """Scheduled run: rebuild the star (as written by default) and store the five reports with it.

    The reports are computed from the same run's star before its staging is
    dropped, over the weighted day-grain rows, so they cost one pass over the
    lines instead of passes over the repeated order-grain fact; they equal the
    reports over the written tables. All eleven tables are published together.
    Returns one row per written table with the number of rows it holds.
    """
    store = store or Store(spark)
    tables = run_pipeline(spark, source_dir, store, DEFAULT_AS_OF, date_grain, derived=dashboard)
    counts = [
        store.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    return union_all(counts)


def run_dashboard_refresh_daily(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Scheduled run over the day-grain star, whose reports are not inflated by same-day orders."""
    return run_dashboard_refresh(spark, source_dir, store, date_grain="day")


def sales_cube(fact: DataFrame, dim_date: DataFrame, dim_products: DataFrame, dim_shippers: DataFrame) -> DataFrame:
    """Revenue and units over year, season, price band and shipper name with every subtotal.

    The fact is first reduced to one row per (date, product, shipper) key so
    the dimension joins and the cube's grouping sets work on keys, not lines.
    ``grouping_id`` tells subtotal rows (a null meaning "all") from null labels.
    """
    per_key = fact.groupBy("date_id", "product_id", "shipper_id").agg(
        F.sum("total_price").alias("_revenue"), F.sum("quantity").alias("_units")
    )
    cal = dim_date.select(F.col("datedId").alias("date_id"), "rok", "sezona")
    bands = dim_products.select(F.col("productsId").alias("product_id"), "price_category")
    names = dim_shippers.select(F.col("shippersId").alias("shipper_id"), "shipper_name")
    return (
        per_key.join(cal, "date_id").join(bands, "product_id").join(names, "shipper_id")
        .cube("rok", "sezona", "price_category", "shipper_name")
        .agg(F.grouping_id().cast("int").alias("grouping_id"),
             F.sum("_revenue").cast("decimal(31,0)").alias("revenue"),
             F.sum("_units").cast("bigint").alias("units"))
    )


def run_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_from_sources(spark, source_dir, DEFAULT_AS_OF, "day")
    return sales_cube(star.facts, star.dim_date, star.dim_products, star.dim_shippers)
