"""Key checks, dropped lines and labels against reference SQL."""

import pytest
from oracle import assert_same_rows, duck

from starmart.plans import quality as Q

CASES = [
    (Q.run_primary_key_violations, Q.PRIMARY_KEY_VIOLATIONS_SQL),
    (Q.run_foreign_key_violations, Q.FOREIGN_KEY_VIOLATIONS_SQL),
    (Q.run_fact_dropped_lines, Q.FACT_DROPPED_LINES_SQL),
    (Q.run_weekday_label_iso, Q.WEEKDAY_LABEL_ISO_SQL),
    (Q.run_surrogate_key_assignment, Q.SURROGATE_KEY_ASSIGNMENT_SQL),
    (Q.run_staging_length_check, Q.STAGING_LENGTH_CHECK_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quality_matches_sql(spark, run, sql, which, sf001, odd):
    src = sf001 if which == "sf0.01" else odd
    assert_same_rows(run(spark, src), duck(src), sql)


def test_load_audit_counts(spark, odd):
    audit = Q.run_load_audit(spark, odd)
    rows = {(r.table_name, r.column_name): r for r in audit.collect()}
    con = duck(odd)
    for (table, column), r in rows.items():
        n, nulls = con.execute(f'SELECT count(*), count(*) - count("{column}") FROM {table}').fetchone()
        assert (r.row_count, r.null_count) == (n, nulls), (table, column)
    assert rows[("products", "Price")].data_type == "decimal(10,2)"
    assert rows[("order_headers", "OrderDate")].data_type == "timestamp_ntz"
    assert rows[("order_lines", "Quantity")].position == 4
    assert len(rows) == 3 + 3 + 8 + 6 + 7 + 6 + 6 + 5
