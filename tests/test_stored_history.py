"""Product history brought up to date batch by batch."""

import datetime as dt
from collections import Counter

from starmart.operators.stored_history import StoredHistory
from starmart.plans.history import product_versions, run_product_history_batches

SCHEMA = "id long, name string, price int"


def _content(df):
    return Counter(map(tuple, df.collect()))


def test_batches_applied_one_by_one_equal_the_full_rebuild(spark, sf0001, tmp_path):
    found = run_product_history_batches(spark, sf0001, str(tmp_path / "history"))
    want, _ = product_versions(spark, sf0001)
    assert _content(found) == _content(want.select(*found.columns))


def test_a_batch_touches_only_its_buckets_and_applies_once(spark, tmp_path):
    history = StoredHistory(spark, str(tmp_path / "h"), "id", ["price"], ["name"], buckets=8)
    day = lambda n: dt.date(2024, n, 1)
    batch = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    assert history.apply(day(1), batch(*[(i, f"n{i}", i) for i in range(40)]))
    before = history.places()
    assert history.apply(day(2), batch((3, "renamed", 3), (99, "new", None)))
    changed = {b for b, path in history.places().items() if before.get(b) != path}
    assert 1 <= len(changed) <= 2 and len(before) == 8
    assert history.apply(day(3), batch((3, "renamed", 5), (99, "new", None)))
    assert not history.apply(day(3), batch((3, "never applied", 7)))
    rows = {tuple(r) for r in history.versions().where("id IN (3, 4, 99)").collect()}
    assert rows == {(3, "renamed", 3, day(1), day(3)), (3, "renamed", 5, day(3), None), (4, "n4", 4, day(1), None),
                    (99, "new", None, day(2), None)}


def test_stop_before_the_commit_changes_nothing(spark, tmp_path, monkeypatch):
    history = StoredHistory(spark, str(tmp_path / "h"), "id", ["price"], ["name"])
    history.apply(dt.date(2024, 1, 1), spark.createDataFrame([(1, "a", 1)], SCHEMA))
    new = spark.createDataFrame([(1, "a", 2)], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(history.log, "write", lambda *a: 1 / 0)
        try:
            history.apply(dt.date(2024, 2, 1), new)
        except ZeroDivisionError:
            pass
    assert history.versions().count() == 1
    assert history.apply(dt.date(2024, 2, 1), new) and history.versions().count() == 2
