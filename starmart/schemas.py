"""Staging table specifications.

Each spec lists the staging columns in file order with their Spark type and,
for text, the declared maximum length in characters. The first column is the
primary key. Foreign keys name the parent table; they match its first column.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def without_limits(self) -> TableSpec:
        """The same table with text of any length."""
        return replace(self, columns=tuple(replace(c, max_length=None) for c in self.columns))

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


def _s(name: str, n: int) -> Column:
    return Column(name, "string", n)


SUPPLIERS = TableSpec("suppliers", (
    Column("SupplierId", "bigint"), _s("SupplierName", 50), _s("ContactName", 50),
    _s("Address", 50), _s("City", 20), _s("PostalCode", 10), _s("Country", 15), _s("Phone", 15),
))
CATEGORIES = TableSpec("categories", (
    Column("CategoryId", "bigint"), _s("CategoryName", 25), _s("Description", 255),
))
PRODUCTS = TableSpec("products", (
    Column("ProductId", "bigint"), _s("ProductName", 50), Column("SupplierId", "bigint"),
    Column("CategoryId", "bigint"), _s("Unit", 255), Column("Price", "decimal(10,0)"),
), {"SupplierId": "suppliers", "CategoryId": "categories"})
CUSTOMERS = TableSpec("customers", (
    Column("CustomerId", "bigint"), _s("CustomerName", 50), _s("ContactName", 50),
    _s("Address", 50), _s("City", 20), _s("PostalCode", 10), _s("Country", 15),
))
EMPLOYEES = TableSpec("employees", (
    Column("EmployeeId", "bigint"), _s("LastName", 15), _s("FirstName", 15),
    Column("BirthDate", "timestamp_ntz"), _s("Photo", 25), _s("Notes", 1024),
))
SHIPPERS = TableSpec("shippers", (
    Column("ShipperId", "bigint"), _s("ShipperName", 25), _s("Phone", 15),
))
ORDERS = TableSpec("orders", (
    Column("OrderId", "bigint"), Column("CustomerId", "bigint"), Column("EmployeeId", "bigint"),
    Column("OrderDate", "timestamp_ntz"), Column("ShipperId", "bigint"),
), {"CustomerId": "customers", "EmployeeId": "employees", "ShipperId": "shippers"})
ORDERDETAILS = TableSpec("orderdetails", (
    Column("OrderDetailId", "bigint"), Column("OrderId", "bigint"),
    Column("ProductId", "bigint"), Column("Quantity", "int"),
), {"OrderId": "orders", "ProductId": "products"})

STAGING_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (SUPPLIERS, CATEGORIES, PRODUCTS, CUSTOMERS, EMPLOYEES, SHIPPERS, ORDERS, ORDERDETAILS)
}

# Source extract table name -> staging spec. Extracts carry an ExtractedAt
# column that staging ignores.
SOURCE_TO_STAGING: dict[str, TableSpec] = {
    "categories": CATEGORIES,
    "shippers": SHIPPERS,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "employees": EMPLOYEES,
    "order_headers": ORDERS,
    "order_lines": ORDERDETAILS,
}

# The seven declared relationships, as (child source table, column, parent source table).
RELATIONSHIPS: tuple[tuple[str, str, str], ...] = (
    ("products", "SupplierId", "suppliers"),
    ("products", "CategoryId", "categories"),
    ("order_headers", "CustomerId", "customers"),
    ("order_headers", "EmployeeId", "employees"),
    ("order_headers", "ShipperId", "shippers"),
    ("order_lines", "OrderId", "order_headers"),
    ("order_lines", "ProductId", "products"),
)


def to_staging(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project an extract onto a staging spec by column name and cast to the staging types.

    Casting a price with cents to ``decimal(10,0)`` rounds halves up.
    """
    return df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns])
