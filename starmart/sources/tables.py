"""Read the source extracts, one Parquet table per name under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_TO_STAGING, to_staging

SOURCE_TABLES = tuple(SOURCE_TO_STAGING)

_CUSTOMER = ("CustomerId bigint, CustomerName string, ContactName string, Address string, City string, "
             "PostalCode string, Country string")
_PRODUCT = "ProductId bigint, ProductName string, SupplierId bigint, CategoryId bigint, Unit string, Price decimal(10,2)"
_EMPLOYEE = ("EmployeeId bigint, LastName string, FirstName string, BirthDate timestamp_ntz, Photo string, "
             "Notes string")

# Declared extract schemas. Spark reads a declared column that a file lacks as null, so the
# columns of each extract are compared with its declaration first.
SOURCE_SCHEMAS: dict[str, str] = {
    "categories": "CategoryId bigint, CategoryName string, Description string",
    "shippers": "ShipperId bigint, ShipperName string, Phone string",
    "suppliers": ("SupplierId bigint, SupplierName string, ContactName string, Address string, City string, "
                  "PostalCode string, Country string, Phone string"),
    "products": _PRODUCT,
    "customers": _CUSTOMER,
    "employees": _EMPLOYEE,
    "order_headers": ("OrderId bigint, CustomerId bigint, EmployeeId bigint, OrderDate timestamp_ntz, "
                      "ShipperId bigint, ExtractedAt timestamp_ntz"),
    "order_lines": "OrderDetailId bigint, OrderId bigint, ProductId bigint, Quantity int, ExtractedAt timestamp_ntz",
    "product_updates": _PRODUCT + ", BatchDate date",
    "employee_updates": _EMPLOYEE + ", BatchDate date",
    "customer_updates": _CUSTOMER + ", BatchDate date",
    "landing_lines": "FileName string, LineNo bigint, Line string",
    "extract_lines": "FileName string, LineNo bigint, Line string",
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract, ``<source_dir>/<name>.parquet``, with its declared schema when known.

    Raises ``ValueError`` when the extract lacks a declared column.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    found = spark.read.parquet(path)
    if name not in SOURCE_SCHEMAS:
        return found
    declared = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    missing = {c.lower() for c in declared.columns} - {c.lower() for c in found.columns}
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return declared


class Sources:
    """Lazy access to the extracts under one folder.

    ``src.order_lines`` reads the table on first use. ``src.staging(name)``
    gives the typed staging projection of an extract (ExtractedAt dropped,
    prices rounded to whole units).
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def staging(self, name: str) -> DataFrame:
        return to_staging(self.table(name), SOURCE_TO_STAGING[name])

    def staging_tables(self) -> dict[str, DataFrame]:
        """The eight typed staging tables keyed by staging name (orders, orderdetails, ...)."""
        return {SOURCE_TO_STAGING[n].name: self.staging(n) for n in SOURCE_TABLES}
