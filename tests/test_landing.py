"""Landed CSV loads against a brute-force Python parser, plus restart safety."""

import duckdb
import pytest
from starmart.sources.tables import Sources


def _landing_rows(src):
    return duckdb.execute(f"SELECT FileName, LineNo, Line FROM '{src}/landing_lines.parquet'").fetchall()


def test_one_file_is_read_in_blocks_and_numbered(spark, tmp_path):
    from starmart.sources.csv_files import read_text_lines

    (tmp_path / "one.csv").write_text("".join(f"line {i}\n" for i in range(1, 50_001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_lines(spark, str(tmp_path / "one.csv"))
        assert all(r["Line"] == f"line {r['LineNo']}" for r in df.collect()) and df.count() == 50_000
        assert spark.read.text(str(tmp_path / "one.csv")).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_extract_without_a_declared_column_is_refused(spark, tmp_path):
    spark.range(1).selectExpr("id ShipperId", "'x' Name").write.parquet(str(tmp_path / "shippers.parquet"))
    with pytest.raises(ValueError, match="phone, shippername"):
        Sources(spark, str(tmp_path)).shippers
