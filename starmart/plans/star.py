"""Build the star schema and run the whole load.

``build_star`` is lazy: it returns the five dimensions and the weighted
day-grain fact rows as DataFrames. ``run_pipeline`` is the load job: it stages
the eight extracts as typed tables, builds the star from staging, publishes the
six star tables, and drops staging only after all six writes succeeded. A load that
stops keeps its staging and the tables it has written; the next load of the same extracts goes on from there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators.facts import daily_fact_table, day_facts, expand_order_grain, expansion_factor, order_grain_runs
from starmart.schemas import STAGING_SPECS
from starmart.sources.csv_files import load_csv, load_csv_continue
from starmart.sources.landing import load_strict, spec_fields
from starmart.sources.store import StagingArea, Store
from starmart.sources.tables import Sources, read_source

DEFAULT_AS_OF = dt.date(2025, 1, 1)
STAR_TABLES = ("dim_customers", "dim_shippers", "dim_employees", "dim_products", "dim_date", "fact_orderdetails")


@dataclass
class Star:
    dim_customers: DataFrame
    dim_shippers: DataFrame
    dim_employees: DataFrame
    dim_products: DataFrame
    dim_date: DataFrame
    day_calendar: DataFrame
    days: DataFrame
    facts: DataFrame
    date_grain: str

    def fact_table(self) -> DataFrame:
        """The fact as a table at the star's grain (expanded at order grain)."""
        return expand_order_grain(self.facts, self._parts()) if self.date_grain == "order" else daily_fact_table(self.facts)

    def stored_fact(self) -> DataFrame:
        """The fact as ``Store.write_version`` takes it, with the rows of one line held together at order grain."""
        return order_grain_runs(self.facts, self._parts()) if self.date_grain == "order" else daily_fact_table(self.facts)

    def _parts(self) -> int:
        """Partitions of the order-grain fact: more the oftener its lines are repeated, so each task writes a bounded share."""
        base = int(self.facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return base * max(1, round(expansion_factor(self.days) / 256))

    @property
    def weight(self) -> str | None:
        """Weight column that makes reports over ``facts`` equal the as-written fact."""
        return "weight" if self.date_grain == "order" else None

    def tables(self, stored: bool = False) -> dict[str, DataFrame]:
        """The six tables; with ``stored`` the fact is ``stored_fact()``."""
        return {
            "dim_customers": self.dim_customers,
            "dim_shippers": self.dim_shippers,
            "dim_employees": self.dim_employees,
            "dim_products": self.dim_products,
            "dim_date": self.dim_date,
            "fact_orderdetails": self.stored_fact() if stored else self.fact_table(),
        }


def build_star(staging: dict[str, DataFrame], as_of: dt.date | str = DEFAULT_AS_OF, date_grain: str = "order") -> Star:
    """Lazily build the star from typed staging tables keyed by staging name."""
    d_cust = dims.dim_customers(staging["customers"])
    d_ship = dims.dim_shippers(staging["shippers"])
    d_emp = dims.dim_employees(staging["employees"], as_of)
    d_prod = dims.dim_products(staging["products"], staging["categories"], staging["suppliers"], as_of)
    days = dims.order_days(staging["orders"])
    facts = day_facts(staging["orderdetails"], staging["orders"], d_cust, d_emp, d_prod, d_ship, days)
    return Star(
        dim_customers=d_cust,
        dim_shippers=d_ship,
        dim_employees=d_emp,
        dim_products=d_prod,
        dim_date=dims.dim_date(staging["orders"], date_grain, days),
        day_calendar=dims.dim_date(staging["orders"], "day", days),
        days=days,
        facts=facts,
        date_grain=date_grain,
    )


def star_from_sources(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, date_grain: str = "order") -> Star:
    return build_star(Sources(spark, source_dir).staging_tables(), as_of, date_grain)


def run_pipeline(
    spark: SparkSession,
    source_dir: str,
    store: Store | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    date_grain: str = "order",
    derived=None,
) -> dict[str, DataFrame]:
    """Stage the Parquet extracts, build, publish the six star tables, then drop staging.

    The star tables are published as new versions, so a failure before the end leaves
    the previous star readable and its staging in place. A rerun over the same folder then takes the
    finished steps over; extracts that were replaced since belong in another folder.
    """
    typed = Sources(spark, source_dir).staging_tables()
    return _stage_and_publish(spark, typed, source_dir, store, as_of, date_grain, derived)


def run_csv_pipeline(
    spark: SparkSession,
    landing_dir: str,
    store: Store | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    date_grain: str = "order",
    continue_on_error: bool = False,
) -> dict[str, DataFrame]:
    """The same load from CSV files: ``<landing_dir>/<staging name>/`` holds each table's files.

    Fields bind by position after one header line per file. By default a bad
    line fails the load before anything is published; with
    ``continue_on_error`` bad lines are left out.
    """
    staged = {}
    for name, spec in STAGING_SPECS.items():
        path = f"{landing_dir.rstrip('/')}/{name}"
        staged[name] = (load_csv_continue(spark, path, spec)[0] if continue_on_error
                        else load_csv(spark, path, spec))
    return _stage_and_publish(spark, staged, f"{landing_dir} {continue_on_error}", store, as_of, date_grain)


def _stage_and_publish(spark, typed: dict[str, DataFrame], origin: str, store, as_of, date_grain,
                       derived=None) -> dict[str, DataFrame]:
    """Stage, build and publish; ``derived(star)`` may add more tables computed from the star.

    ``origin`` tells where the rows come from; a stopped load is taken up by the next one with the same arguments.
    """
    store = store or Store(spark)
    area = StagingArea(store, f"{origin} {as_of} {date_grain} {derived is not None}")
    staged = {
        name: area.load(df.select(*STAGING_SPECS[name].names), name, STAGING_SPECS[name].ddl())
        for name, df in typed.items()
    }
    star = build_star(staged, as_of, date_grain)
    if derived is not None:
        # the lines are joined once; the fact and every report read the joined rows
        star = replace(star, facts=area.hold(star.facts, "weighted_lines"))
    tables = star.tables(stored=True) | (derived(star) if derived is not None else {})
    # Write every version first, then repoint the catalog, so the tables
    # change together only when all writes succeeded.
    paths = {name: area.written(name, lambda: store.write_version(df, name)) for name, df in tables.items()}
    published = {name: store.point(name, path) for name, path in paths.items()}
    area.finish()
    return published


def run_csv_star_load(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """The load as written from raw CSV lines, one ``<table>.csv`` per staging table in any folder.

    Any bad line raises ``LoadRejected`` before a table is touched; returns the published fact.
    """
    lines = read_source(spark, source_dir, "extract_lines")
    typed = {
        name: load_strict(lines.where(F.col("FileName").rlike(rf"(^|/){name}\.csv$")), None, spec_fields(spec))
        for name, spec in STAGING_SPECS.items()
    }
    return _stage_and_publish(spark, typed, f"{source_dir} lines", store, DEFAULT_AS_OF, "order")["fact_orderdetails"]


def run_star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load as written (order grain); returns the published fact."""
    return run_pipeline(spark, source_dir, date_grain="order")["fact_orderdetails"]


def run_star_schema_build_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load with a day-grain calendar; returns the published fact."""
    return run_pipeline(spark, source_dir, date_grain="day")["fact_orderdetails"]


def _staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The typed staging projection of one extract."""
    return Sources(spark, source_dir).staging(name)


def _publish(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return Store(spark).publish(df, table)


def run_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, dims.dim_customers(_staged(spark, source_dir, "customers")), "dim_customers")


def run_dim_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, dims.dim_shippers(_staged(spark, source_dir, "shippers")), "dim_shippers")


def run_dim_employees(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _publish(spark, dims.dim_employees(_staged(spark, source_dir, "employees"), as_of), "dim_employees")


def run_dim_products(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    products = dims.dim_products(src.staging("products"), src.staging("categories"), src.staging("suppliers"), as_of)
    return _publish(spark, products, "dim_products")


def run_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, dims.dim_date(_staged(spark, source_dir, "order_headers"), "order"), "dim_date")


def run_dim_date_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, dims.dim_date(_staged(spark, source_dir, "order_headers"), "day"), "dim_date")
