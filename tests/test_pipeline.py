"""The whole load: rerunnable with equal results, staging dropped, and the scheduled refresh."""

from collections import Counter
from pathlib import Path

import pytest

from starmart.plans import dashboard, star
from starmart.sources.store import StagingArea, Store


def _content(df):
    return Counter(map(tuple, df.collect()))


def test_pipeline_rerun_gives_equal_tables_and_drops_staging(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path / "store"), database="pipeline_rerun")
    first = {name: _content(df) for name, df in star.run_pipeline(spark, sf0001, store).items()}
    second = {name: _content(df) for name, df in star.run_pipeline(spark, sf0001, store).items()}
    assert first == second
    assert set(first) == set(star.STAR_TABLES)
    databases = [r[0] for r in spark.sql("SHOW DATABASES").collect()]
    assert not [d for d in databases if d.startswith("pipeline_rerun_staging_")]


def test_pipeline_failure_keeps_previous_tables(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path / "store"), database="pipeline_failure")
    before = _content(star.run_pipeline(spark, sf0001, store)["dim_shippers"])
    try:
        star.run_pipeline(spark, str(tmp_path / "missing"), store)
    except Exception:
        pass
    assert _content(store.table("dim_shippers")) == before
    databases = [r[0] for r in spark.sql("SHOW DATABASES").collect()]
    assert not [d for d in databases if d.startswith("pipeline_failure_staging_")]


def test_stopped_load_keeps_staging_and_goes_on(spark, sf0001, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "store"), database="pipeline_stop")
    before = _content(star.run_pipeline(spark, sf0001, store)["fact_orderdetails"])
    write, staged, done = Store.write_version, StagingArea.load, []

    def stops(self, df, table):
        if table == "fact_orderdetails":
            raise OSError("made-up failure of the fact's write")
        done.append(table)
        return write(self, df, table)

    monkeypatch.setattr(Store, "write_version", stops)
    with pytest.raises(OSError):
        star.run_pipeline(spark, sf0001, store)
    assert _content(store.table("fact_orderdetails")) == before
    kept = [r[0] for r in spark.sql("SHOW DATABASES").collect() if r[0].startswith("pipeline_stop_staging_")]
    assert len(kept) == 1 and spark.sql(f"SHOW TABLES IN {kept[0]}").count() == 9

    # the rerun writes the fact only, from the tables staged before
    monkeypatch.setattr(Store, "write_version", lambda self, df, table: done.append(f"again {table}") or write(self, df, table))
    made = []
    monkeypatch.setattr(StagingArea, "load", lambda self, *a: (staged(self, *a), made.extend(self.made))[0])
    again = star.run_pipeline(spark, sf0001, store)
    assert done[5:] == ["again fact_orderdetails"] and made == []
    assert _content(again["fact_orderdetails"]) == before
    # a later load starts afresh
    star.run_pipeline(spark, sf0001, store)
    assert len(made) > 0


def test_dashboard_refresh_counts_match_reports(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path / "store"), database="refresh")
    counts = {r.table_name: r.row_count for r in dashboard.run_dashboard_refresh(spark, sf0001, store).collect()}
    lazy = star.star_from_sources(spark, sf0001)
    expected = {name: df.count() for name, df in lazy.tables().items()}
    expected.update({name: df.count() for name, df in dashboard.dashboard(lazy).items()})
    assert counts == expected


def test_daily_refresh_counts_match_reports(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path / "store"), database="refresh_daily")
    counts = {r.table_name: r.row_count for r in dashboard.run_dashboard_refresh_daily(spark, sf0001, store).collect()}
    lazy = star.star_from_sources(spark, sf0001, date_grain="day")
    expected = {name: df.count() for name, df in lazy.tables().items()}
    expected.update({name: df.count() for name, df in dashboard.dashboard(lazy).items()})
    assert counts == expected


def test_reports_over_published_tables_equal_weighted_reports(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path / "store"), database="published_reports")
    published = dashboard.dashboard_from_tables(star.run_pipeline(spark, sf0001, store))
    weighted = dashboard.dashboard(star.star_from_sources(spark, sf0001))
    for name, df in weighted.items():
        assert [tuple(r) for r in published[name].collect()] == [tuple(r) for r in df.collect()], name


def test_runs_of_calendar_keys_take_little_space(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), database="calendar_keys")
    rows = spark.range(1_000_000).selectExpr("id div 1000 AS order_id", "id + 7 AS date_id", "CAST(3 AS DECIMAL(21,0)) AS total_price")
    path = store.write_version(rows, "fact")
    assert sum(f.stat().st_size for f in Path(path).glob("part-*")) < 100_000
    assert _content(spark.read.parquet(path).selectExpr("count(*)", "sum(date_id)", "sum(total_price)")) == _content(
        rows.selectExpr("count(*)", "sum(date_id)", "sum(total_price)"))


def test_runs_of_calendar_keys_are_written_in_full(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "a store"), database="key_runs")
    runs = spark.range(3000).selectExpr(
        "id AS order_id", "id * 1000 AS date_id", "IF(id % 7 = 0, NULL, CAST(id AS INT)) AS quantity",
        "IF(id % 5 = 0, NULL, CAST(-id AS DECIMAL(21,0))) AS total_price", "id % 1000 + 1 AS _run")
    rows = runs.selectExpr("order_id", "explode(sequence(date_id, date_id + _run - 1)) AS date_id", "quantity", "total_price")
    written = spark.read.parquet(store.write_version(runs, "fact"))
    assert written.dtypes == rows.dtypes and written.count() == rows.count() == 1_501_500
    assert written.exceptAll(rows).isEmpty()
    none = spark.read.parquet(store.write_version(runs.where("order_id < 0"), "fact"))
    assert none.dtypes == rows.dtypes and none.isEmpty()
    # a folder that only Spark can write to
    monkeypatch.setattr("starmart.sources.store.can_write", lambda path: False)
    assert spark.read.parquet(store.write_version(runs, "fact")).exceptAll(rows).isEmpty()


def test_order_grain_fact_is_handed_over_once_a_line(spark, sf0001):
    lazy = star.star_from_sources(spark, sf0001)
    assert lazy.tables(stored=True)["fact_orderdetails"].count() == lazy.facts.count() < lazy.fact_table().count()
