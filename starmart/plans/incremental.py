"""Keep the day-grain star and its dashboard up to date from landed files, without reloading history."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.hot_keys import frequent_keys, join_split
from starmart.operators.keys import union_all
from starmart.operators.order_sets import id_sets, set_sizes
from starmart.plans import dashboard
from starmart.plans.landing import (
    DETAILS_SCHEMA, LANDED_FACT_COLUMNS, ORDERS_SCHEMA, REJECTS_SCHEMA, LandedFactLoader, extend_calendar,
)
from starmart.plans.star import star_from_sources
from starmart.sources.store import Store, scratch_dir
from starmart.sources.tables import Sources

EXTRACTS = "(extracts)"
CALENDAR_SCHEMA = ("datedId bigint, order_date date, den int, mesiac int, rok int, sezona string, "
                   "den_v_tyzdni string")
TOTALS_SCHEMA = ("product_id bigint, order_date date, shipper_id bigint, quantity bigint, "
                 "total_price decimal(38,0), lines bigint")
TOTALS_KEYS = ("product_id", "order_date", "shipper_id")
SHIPPER_ORDERS_SCHEMA = "shipper_id bigint, block bigint, ids binary"
BAND_ORDERS_SCHEMA = "price_category string, block bigint, ids binary"


def _summed(lines: Column) -> list[Column]:
    return [F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("total_price").cast("decimal(38,0)").alias("total_price"), F.sum(lines).cast("bigint").alias("lines")]


def report_totals(fact: DataFrame) -> DataFrame:
    """Units, revenue and rows of the fact per product, per date and per shipper, in one pass.

    Each row has one of the three keys; the others are null.
    """
    return fact.groupingSets([[F.col(k)] for k in TOTALS_KEYS], *TOTALS_KEYS).agg(*_summed(F.lit(1)))


class DailyStar(LandedFactLoader):
    """A stored day-grain star that grows by the files landed since the last run.

    The first run loads the extracts as the first unit of work; later units are landed days. Every
    unit also stores its new calendar dates, numbered after the existing ones, and its totals for the
    reports. The reports add up the totals of all units, so their cost grows with the number of products and
    dates, not with the lines loaded before. Product and shipper names are those of the current extracts.

    For distinct orders every unit stores its order ids per shipper and per price band as bitmaps. An order whose
    lines came in several units still counts once. The band is the one a product had when the unit was loaded.
    """

    def __init__(self, spark: SparkSession, root: str, sources: Sources, landing_lines: DataFrame | None = None):
        super().__init__(spark, root, sources.landing_lines if landing_lines is None else landing_lines, sources)
        self.sources = sources

    def calendar(self) -> DataFrame:
        return self._committed("calendar", CALENDAR_SCHEMA)

    def _derive(self, unit: str, orders: DataFrame, fact: DataFrame) -> None:
        dates = orders.where(F.col("OrderDate").isNotNull()).select(F.to_date("OrderDate").alias("order_date"))
        self._write(unit, "calendar", extend_calendar(self.calendar(), dates))
        self._write(unit, "totals", report_totals(fact))
        bands = self.d_prod.select(F.col("productsId").alias("product_id"), "price_category")
        banded = join_split(fact.select("product_id", "order_id"), bands, "product_id", "order_id",
                            frequent_keys(fact, "product_id"))
        self._write(unit, "shipper_orders", id_sets(fact, "order_id", "shipper_id"))
        self._write(unit, "band_orders", id_sets(banded, "order_id", "price_category"))

    def load_extracts(self) -> None:
        """Store the star of the extracts unless that is done already."""
        m = self._manifest()
        if m is not None and not m.where(F.col("FileName") == EXTRACTS).isEmpty():
            return
        unit = f"extracts_{uuid.uuid4().hex}"
        star = star_from_sources(self.spark, self.sources.source_dir, date_grain="day")
        # landed lines match landed orders only, so none of the extracts' rows wait for later files
        for part, schema in (("orders", "FileName string, LineNo bigint, " + ORDERS_SCHEMA),
                             ("details", DETAILS_SCHEMA), ("rejects", REJECTS_SCHEMA)):
            self._write(unit, part, self.spark.createDataFrame([], schema))
        fact = self._write(unit, "fact", star.facts.select(*LANDED_FACT_COLUMNS))
        self._derive(unit, self.sources.order_headers, fact)
        self._commit(unit, self.spark.createDataFrame([(EXTRACTS,)], "FileName string"))

    def reports(self) -> dict[str, DataFrame]:
        """The five dashboard reports over everything loaded."""
        parts = self._committed("totals", TOTALS_SCHEMA)
        totals = parts.groupBy(*TOTALS_KEYS).agg(*_summed(F.col("lines")))
        products, shippers = totals.where("product_id is not null"), totals.where("shipper_id is not null")
        calendar = self.calendar()
        dates = totals.join(calendar.select("order_date", F.col("datedId").alias("date_id")), "order_date")
        return {
            "top_products": dashboard.top_products(products, self.d_prod),
            "monthly_sales": dashboard.monthly_sales(dates, calendar),
            "orders_by_price_category": dashboard.orders_by_price_category(products, self.d_prod, weight="lines"),
            "sales_by_season": dashboard.sales_by_season(dates, calendar),
            "orders_by_shipper": dashboard.orders_by_shipper(shippers, self.d_ship, weight="lines"),
        }

    def distinct_orders(self) -> dict[str, DataFrame]:
        """Distinct orders per shipper name and per price band over everything loaded, from the stored sets."""
        names = self.d_ship.select(F.col("shippersId").alias("shipper_id"), "shipper_name")
        shipped = self._committed("shipper_orders", SHIPPER_ORDERS_SCHEMA).join(names, "shipper_id")
        banded = self._committed("band_orders", BAND_ORDERS_SCHEMA)
        return {"distinct_orders_by_shipper": set_sizes(shipped, "shipper_name"),
                "distinct_orders_by_price_category": set_sizes(banded, "price_category")}

    def refresh(self, store: Store, max_days: int | None = None) -> dict[str, DataFrame]:
        """Load what has landed (at most ``max_days`` days of it) and replace the five report tables."""
        self.load_extracts()
        self.run(max_days)
        paths = {name: store.write_version(df, name) for name, df in self.reports().items()}
        return {name: store.point(name, path) for name, path in paths.items()}


def report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All five reports as ``report, label, value``; months are labelled yyyy-MM."""
    month = F.format_string("%04d-%02d", "rok", "mesiac")
    columns = {
        "top_products": (F.col("product_name"), "total_quantity"),
        "monthly_sales": (month, "monthly_sales"),
        "orders_by_price_category": (F.col("price_category"), "total_orders"),
        "sales_by_season": (F.col("sezona"), "total_sales"),
        "orders_by_shipper": (F.col("shipper_name"), "total_orders"),
    }
    return union_all([
        tables[name].select(F.lit(name).alias("report"), label.alias("label"),
                            F.col(value).cast("decimal(31,0)").alias("value"))
        for name, (label, value) in columns.items()])


def run_dashboard_incremental_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                                      store: Store | None = None) -> DataFrame:
    """Bring the star and the dashboard up to date; a run with the same ``root`` loads new files only."""
    star = DailyStar(spark, root or scratch_dir(spark, "daily_star"), Sources(spark, source_dir))
    return report_rows(star.refresh(store or Store(spark)))


def run_distinct_orders_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Distinct orders per shipper and price band once all landed files are loaded, as ``report, label, orders``."""
    star = DailyStar(spark, root or scratch_dir(spark, "daily_star"), Sources(spark, source_dir))
    star.load_extracts()
    star.run()
    return union_all([df.select(F.lit(name).alias("report"), F.col(df.columns[0]).alias("label"), F.col("size").alias("orders"))
                      for name, df in star.distinct_orders().items()])
