"""Analytic reports against reference SQL at sf0.01 and on odd rows."""

import pytest
from oracle import assert_same_rows, duck

from starmart.plans import sales as S

NAMES = [
    "sales_by_category_month", "revenue_by_country", "supplier_revenue",
    "top_customers", "weekday_sales", "monthly_revenue_yoy", "cumulative_monthly_revenue",
    "product_share_in_category", "customer_rfm", "revenue_rollup_country_city", "monthly_sales_pivot",
    "employee_sales_rank", "shipper_monthly_volume", "average_order_value_by_month",
    "order_size_distribution", "customer_cohort_retention", "customer_reorder_gaps",
    "extraction_lag_report", "dormant_customers",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, which, sf001, odd):
    src = sf001 if which == "sf0.01" else odd
    run = getattr(S, f"run_{name}")
    sql = getattr(S, f"{name.upper()}_SQL")
    assert_same_rows(run(spark, src), duck(src), sql)
