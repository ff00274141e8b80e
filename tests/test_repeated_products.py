"""A product listed twice doesn't double the lines that are checked against it."""

from starmart.plans.history import quarantine_reasons
from starmart.plans.quality import dropped_fact_lines


def test_one_row_per_line(spark):
    # made-up rows; product 1 is listed twice, and order 6 is unknown
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    lines = table([(1, 5, 1, 2), (2, 6, 1, 2), (3, 5, 9, 2)], "OrderDetailId long, OrderId long, ProductId long, Quantity int")
    orders = table([(5, 1, 1, 1, "2024-01-01")],
                   "OrderId long, CustomerId long, EmployeeId long, ShipperId long, OrderDate string")
    products = table([(1,), (1,)], "ProductId long")
    checked = quarantine_reasons(lines, orders, products).collect()
    assert sorted((r.OrderDetailId, r.reason or "") for r in checked) == [
        (1, ""), (2, "unknown_order"), (3, "unknown_product")]
    one = lambda name: table([(1,)], f"{name} long")
    dropped = dropped_fact_lines(lines, orders, one("CustomerId"), one("EmployeeId"), products, one("ShipperId"))
    assert sorted((r.OrderDetailId, r.reason) for r in dropped.collect()) == [(2, "order"), (3, "product")]
