"""Dimension history and current-line jobs against reference SQL."""

import pytest
from oracle import assert_same_rows, duck

from starmart.plans import history as H

NAMES = ["scd_type0_customers", "order_lines_latest", "order_lines_quarantine"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_matches_sql(spark, name, which, sf001, odd):
    src = sf001 if which == "sf0.01" else odd
    run = getattr(H, f"run_{name}")
    sql = getattr(H, f"{name.upper()}_SQL")
    assert_same_rows(run(spark, src), duck(src), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_product_versions_are_contiguous(spark, which, sf001, odd):
    versions = H.run_scd_type2_products(spark, sf001 if which == "sf0.01" else odd)
    by_product = {}
    for r in versions.collect():
        by_product.setdefault(r.productsId, []).append((r.valid_from, r.valid_to))
    for spans in by_product.values():
        spans.sort()
        assert spans[-1][1] is None
        for (start, end), (nxt, _) in zip(spans, spans[1:]):
            assert start < end == nxt
