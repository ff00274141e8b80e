"""CSV records whose quoted values span lines, read from files in several blocks."""

import pytest
from pyspark.sql import functions as F

from starmart.schemas import Column, TableSpec
from starmart.sources.csv_files import export_csv, load_csv, read_text_records

SPEC = TableSpec("notes", (Column("id", "bigint"), Column("note", "string"), Column("place", "string")))


@pytest.fixture
def small_blocks(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_export_reads_back_with_line_breaks(spark, tmp_path, small_blocks):
    odd = ["a\nb", 'say "hi"\n', "\n\n", '",\n"', None, "", " x ", "é, ü\r\nz", '"', "plain"]
    rows = [(i, odd[i % len(odd)], odd[i * 7 % 11 % len(odd)]) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, note string, place string").coalesce(1)
    export_csv(df, str(tmp_path / "out"))
    lines = spark.read.text(str(tmp_path / "out"))
    assert lines.rdd.getNumPartitions() > 5
    assert sorted(map(tuple, load_csv(spark, str(tmp_path / "out"), SPEC).collect())) == rows


def test_overlong_record_is_left_in_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"id","note","place"\n' + '1,"' + "\n" * 30 + '","x"\n')
    assert read_text_records(spark, str(tmp_path), max_lines=20).count() == 32
    assert read_text_records(spark, str(tmp_path)).where(F.col("LineNo") == 2).first().Line.count("\n") == 30
