"""CSV files: export a table so that loading it back gives the same rows, and
load typed staging tables from CSV with or without stopping at bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import TableSpec
from starmart.sources.landing import field_parser, load_continue, load_strict, spec_fields

# Never present in data; marks "no null marker" so that a quoted empty field
# reads as the empty string while an unquoted empty field reads as null.
_NO_NULL_MARKER = "\u0000"


def _csv_field(c: T.StructField) -> Column:
    col = F.col(f"`{c.name}`")
    if isinstance(c.dataType, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(col.isNull(), F.lit("")).otherwise(quoted)
    return F.coalesce(col.cast("string"), F.lit(""))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV files, each with one header line.

    Text is always double-quoted with inner quotes doubled, null is an
    unquoted empty field and the empty string a quoted empty field. Each task
    writes one file, whose first row carries the header line before its own.
    """
    header = ",".join(f'"{f.name}"' for f in df.schema.fields)
    line = F.concat_ws(",", *[_csv_field(f) for f in df.schema.fields])
    # the low 33 bits count the rows of a task
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    text = F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line)
    df.select(text.alias("value")).write.mode("errorifexists").text(path)


def read_csv_text(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read CSV files with one header line as string columns bound by position.

    Doubled quotes inside quotes are one quote, quoted values may span lines,
    an unquoted empty field is null and a quoted empty field is the empty
    string. A malformed row gets its raw text in ``_corrupt_record``.
    """
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names] + [T.StructField("_corrupt_record", T.StringType())]
    )
    return (
        spark.read.schema(schema)
        .option("header", True).option("escape", '"').option("multiLine", True)
        .option("nullValue", _NO_NULL_MARKER).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Coerce text columns to the spec's types and add ``_error``.

    Numbers and timestamps parse strictly (``"1,5"`` is not a number),
    decimals round halves up to the declared scale, and ``_error`` names every
    column whose value does not parse or is longer than its declared length,
    comma-joined in column order; it is null for a loadable row.
    """
    values, problems = [], []
    for c in spec.columns:
        value, ok = field_parser((c.name, c.type, c.max_length))(F.col(c.name).cast("string"))
        values.append(value.alias(c.name))
        problems.append(F.when(~ok, F.lit(c.name)))
    joined = F.concat_ws(",", *problems)
    return df.select(*values, F.when(joined != "", joined).alias("_error"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(FileName, LineNo, Line) of every file under ``path``.

    Large files are read in blocks by several tasks. A line's number is its place in its block plus the
    lines of the file's earlier blocks, which are counted first.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("FileName"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("Line"))
    blocks = lines.groupBy("FileName", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("FileName").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("FileName", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(blocks, ["FileName", "_block"]).select(
        "FileName", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("LineNo"), "Line")


def read_text_records(spark: SparkSession, path: str, max_lines: int = 10_000) -> DataFrame:
    """(FileName, LineNo, Line) of every CSV record under ``path``; quoted values may span lines.

    A value that spans lines begins and ends on lines with an odd number of quotes. These are numbered through
    each file, block by block as lines are, and the 1st and 2nd, 3rd and 4th and so on enclose one record. Only lines of
    such records are brought together; all others pass on as they are. ``LineNo`` is that of the first line.

    A quote that is never closed leaves its line as it is, and so does a record of more than ``max_lines`` lines. Such a
    line has an odd number of quotes, so the loads below find it malformed.
    """
    lines = read_text_lines(spark, path)
    bare = F.length(F.replace("Line", F.lit('"'), F.lit("")))
    odd = lines.where((F.length("Line") - bare) % 2 == 1).select("FileName", "LineNo")
    stretch = F.shiftright("LineNo", 20)
    counts = odd.groupBy("FileName", stretch.alias("_stretch")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("FileName").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("FileName", "_stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("FileName", "_stretch").orderBy("LineNo"))
    spans = (odd.withColumn("_stretch", stretch).withColumn("_place", place).join(counts, ["FileName", "_stretch"])
             .groupBy("FileName", F.floor((F.col("_before") + F.col("_place") - 1) / 2).alias("_pair"))
             .agg(F.min("LineNo").alias("_first"), F.max("LineNo").alias("_last"))
             .where(F.col("_last").between(F.col("_first") + 1, F.col("_first") + max_lines - 1)))
    inside = spans.select("FileName", "_first", F.explode(F.sequence("_first", "_last")).alias("LineNo"))
    placed = lines.join(inside, ["FileName", "LineNo"], "left")
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("LineNo", "Line"))), lambda r: r["Line"]), "\n")
    joined = placed.where("_first IS NOT NULL").groupBy("FileName", F.col("_first").alias("LineNo")).agg(whole.alias("Line"))
    return placed.where("_first IS NULL").select("FileName", "LineNo", "Line").unionByName(joined)


def load_csv_continue(spark: SparkSession, path: str, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, rejected records with file, line number, text and reason).

    Fields bind by position after one header line per file; quoted values may span lines. A record is
    rejected when it is malformed, has the wrong number of fields, holds a
    value that does not parse, or text longer than the declared length.
    """
    good, rejected = load_continue(read_text_records(spark, path), None, spec_fields(spec))
    return good.drop("FileName", "LineNo"), rejected


def load_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Typed rows of CSV files; raises ``LoadRejected`` without loading anything if a record is bad."""
    return load_strict(read_text_records(spark, path), None, spec_fields(spec))
