"""Key checks, open references and profiles of tables that grow, and what later knowledge changes."""

import datetime as dt
from collections import Counter

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from starmart.operators.growing_profile import GrowingProfile
from starmart.operators.key_index import KeyIndex
from starmart.operators.open_references import OpenReferences
from starmart.operators.two_times import notices_by_key, value_as_known
from starmart.plans import arrivals as A
from starmart.plans import corrections as C

CASES = [(A.run_daily_key_check, A.DAILY_KEY_CHECK_SQL), (A.run_open_references, A.OPEN_REFERENCES_SQL),
         (C.run_price_correction_credits, C.PRICE_CORRECTION_CREDITS_SQL),
         (C.run_revenue_restatement, C.REVENUE_RESTATEMENT_SQL)]
ROWS = "id long, v int, ExtractedAt timestamp_ntz"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql(spark, run, sql, which, request):
    folder = request.getfixturevalue(which)
    assert_same_rows(run(spark, folder), duck(folder), sql)


def test_day_by_day_equals_all_days_at_once_and_reads_few_buckets(spark, tmp_path):
    rows = [(i, i, at(1 + i // 10)) for i in range(40)] + [(None, 1, at(2)), (5, 5, None)]
    rows += [(3, 3, at(4, 9)), (3, 3, at(4, 9)), (3, 7, at(4, 10)), (12, None, at(3)), (12, None, at(4, 1))]
    rows = spark.createDataFrame(rows, ROWS)
    index = lambda name: KeyIndex(spark, str(tmp_path / name), ROWS, "id", width=10)
    daily, whole = index("daily"), index("whole")
    for day in range(1, 5):
        before = daily.stored.places()
        assert daily.check(rows.where(F.dayofmonth("ExtractedAt") == day))
    changed = {b for b, path in daily.stored.places().items() if before.get(b) != path}
    assert changed == {0, 1, 3}
    assert whole.check(rows) and not whole.check(rows) and not daily.check(rows)
    found = Counter(map(tuple, daily.counts().collect()))
    assert found == Counter(map(tuple, whole.counts().collect()))
    assert (dt.date(2024, 1, 4), 14, 10, 3, 1) in found and (dt.date(2024, 1, 3), 11, 10, 0, 1) in found
    assert not index("none").check(rows.limit(0))


def test_references_do_not_depend_on_the_order_of_batches(spark, tmp_path):
    parents = [("r", 1, at(1)), ("r", 2, at(5)), ("r", 2, at(3)), ("r", 4, at(2)), ("r", None, at(1))]
    children = [("r", 10, 1, at(2)), ("r", 11, 2, at(2)), ("r", 11, 2, at(4)), ("r", 12, 3, at(3)), ("r", 13, None, at(1)),
                ("r", 14, 4, at(2)), ("r", 15, 2, at(3)), ("r", 16, 2, at(4))]
    parents = spark.createDataFrame(parents, "relationship string, missing_id long, at timestamp_ntz")
    children = spark.createDataFrame(children, "relationship string, child_key long, missing_id long, at timestamp_ntz")
    want = {("r", 11, 2, at(2), at(3)), ("r", 12, 3, at(3), None)}
    for days in ([1, 2, 3, 4, 5], [5, 3, 4, 1, 2]):
        kept = OpenReferences(spark, str(tmp_path / "".join(map(str, days))), width=2)
        for day in days:
            today = F.dayofmonth("at") == day
            assert kept.apply(f"day {day}", parents.where(today), children.where(today))
        assert not kept.apply("day 1", parents, children)
        assert {tuple(r) for r in kept.references().collect()} == want


def test_profile_by_month_stays_within_its_errors(spark, tmp_path):
    rows = spark.range(60_000).selectExpr(
        "if(id % 7 = 0, null, id * id % 20011) id", "cast(null as int) v",
        "timestamp_ntz'1969-11-01 00:00:00.5' + make_interval(0, cast(id div 20000 as int)) ExtractedAt").repartition(6)
    monthly, whole = GrowingProfile(spark, str(tmp_path / "m")), GrowingProfile(spark, str(tmp_path / "w"))
    for month in (11, 12, 1):
        assert monthly.extend(rows.where(F.month("ExtractedAt") == month))
    assert whole.extend(rows) and not whole.extend(rows)
    for profile in (monthly, whole):
        found = {(r.column_name, r.month.month): r for r in profile.report(rows).collect()}
        assert len(found) == 9
        for n, month in enumerate((11, 12, 1), 1):
            values = sorted(i * i % 20011 for i in range(n * 20_000) if i % 7)
            r = found["id", month]
            assert (r.row_count, r.null_count) == (n * 20_000, n * 20_000 - len(values))
            assert abs(r.distinct_values - len(set(values))) <= 0.05 * len(set(values))
            assert sum(v <= r.median for v in values) >= 0.49 * len(values) <= sum(v >= r.median for v in values)
            assert found["v", month].median is None and found["v", month].distinct_values == 0
        assert found["ExtractedAt", 11].median == -61 * 86400 and found["ExtractedAt", 1].distinct_values == 3


def test_price_of_a_day_as_known_on_another(spark):
    day = lambda m, d=1: dt.date(2024, m, d)
    notices = [(day(1), day(1), 10), (day(3), day(2), 12), (day(5), day(5), None), (day(6), day(1, 15), 9)]
    one = notices_by_key(spark.createDataFrame([(1, *n) for n in notices], "k int, known_from date, valid_from date, p int"), "k", "p")
    days = [day(m, d) for m in range(1, 8) for d in (1, 20)]
    pairs = spark.createDataFrame([(x, y) for x in days for y in days], "x date, y date")
    for r in pairs.join(one).select("x", "y", value_as_known("notices", F.col("x"), F.col("y")).alias("p")).collect():
        fits = [n for n in notices if n[0] <= r.y and n[1] <= r.x]
        assert r.p == (max(fits)[2] if fits else None)
