"""Plan checks: batch queries stay in the JVM, never form a cartesian product, and
read only the columns they need."""

import contextlib
import io

import pytest

from starmart.plans import dashboard, quality, sales

BATCH = [
    dashboard.run_top_products, dashboard.run_monthly_sales, dashboard.run_orders_by_price_category,
    dashboard.run_sales_by_season, dashboard.run_orders_by_shipper, dashboard.run_distinct_orders_by_shipper,
    quality.run_fact_dropped_lines, quality.run_primary_key_violations, quality.run_foreign_key_violations,
    sales.run_revenue_by_country, sales.run_customer_rfm, sales.run_customer_cohort_retention,
    sales.run_revenue_rollup_country_city, sales.run_product_share_in_category, sales.run_top_customers,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("run", BATCH, ids=[r.__name__ for r in BATCH])
def test_plan_has_no_python_or_cartesian_step(spark, sf0001, run):
    plan = _plan(run(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_report_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(dashboard.run_top_products(spark, sf0001))
    lines_scan = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema: struct<OrderDetailId")
                  or ln.startswith("ReadSchema: struct<OrderId:bigint,ProductId")]
    assert lines_scan and all("ExtractedAt" not in ln for ln in lines_scan)
    assert "PushedFilters: [IsNotNull(OrderId), IsNotNull(ProductId)]" in plan


def test_supplier_sums_do_not_sort_the_lines(spark, sf0001):
    steps = [step for step in _plan(sales.run_supplier_revenue(spark, sf0001)).split("\n\n") if "partial_sum(Quantity" in step]
    assert steps and all(") HashAggregate" in step for step in steps)
