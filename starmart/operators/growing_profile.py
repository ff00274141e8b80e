"""Profile of a growing table, extended month by month without reading earlier months again.

Each month is stored as row and null counts and two mergeable sketches for each column: HyperLogLog for distinct values
and a KLL sketch for quantiles. The state of the table after any month is the merger of all months up to it, whose errors
stay those of a single sketch: about 1% for distinct values, and under 0.5% of the rank for quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.streaming.commits import BatchCommitLog

MONTHS = ("column_name string, month date, row_count bigint, null_count bigint, distinct_sketch binary, "
          "value_sketch binary")
DISTINCT_BITS = 14
QUANTILE_SIZE = 1000


def _as_number(name: str, type_name: str) -> tuple[Column, int]:
    """A column as whole numbers that keep its order, and how many of them make up one reported unit.

    Timestamps become microseconds since 1970, reported as seconds.
    """
    c = F.col(name)
    if type_name != "timestamp_ntz":
        return c.cast("bigint"), 1
    minutes = (F.datediff(c, F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.expr(f"extract(SECOND FROM `{name}`)") * 1_000_000).cast("bigint"), 1_000_000


class GrowingProfile:
    """Profile in ``root`` of a table of whole numbers and timestamps whose rows arrive at ``arrived``."""

    def __init__(self, spark: SparkSession, root: str, arrived: str = "ExtractedAt"):
        self.arrived = arrived
        self.log = BatchCommitLog(spark, root)

    def extend(self, rows: DataFrame) -> bool:
        """Add the months in ``rows`` that come after the last one stored; returns False if there are none.

        A month is added once and must be complete. Rows without a time of arrival are left out.
        """
        fresh = rows.where(F.col(self.arrived).isNotNull())
        done = self.log.read("months", MONTHS).agg(F.max("month")).first()[0]
        if done is not None:
            fresh = fresh.where(F.col(self.arrived) >= F.add_months(F.lit(done), 1).cast("timestamp_ntz"))
        last = fresh.agg(F.max(self.arrived)).first()[0]
        if last is None:
            return False
        types = dict(rows.dtypes)
        numbers = fresh.select(F.trunc(self.arrived, "month").alias("_month"),
                               *[_as_number(c, types[c])[0].alias(c) for c in rows.columns])
        sketches = numbers.groupBy("_month").agg(F.count(F.lit(1)).alias("_rows"), *[
            F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"),
                     F.hll_sketch_agg(c, F.lit(DISTINCT_BITS)).alias("distinct_sketch"),
                     F.kll_sketch_agg_bigint(c, F.lit(QUANTILE_SIZE)).alias("value_sketch")).alias(c)
            for c in rows.columns])
        months = sketches.select("_month", "_rows", F.explode(F.array(*rows.columns)).alias("s")).select(
            "s.column_name", F.col("_month").alias("month"), F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col("s.filled")).alias("null_count"), "s.distinct_sketch", "s.value_sketch")
        self.log.write(last.year * 100 + last.month, {"months": months})
        return True

    def report(self, rows: DataFrame) -> DataFrame:
        """Per column and month: the table as it stood at the end of that month. ``rows`` gives the column types only."""
        so_far = Window.partitionBy("column_name").orderBy("month")
        units = F.create_map(*[F.lit(x) for c, t in rows.dtypes for x in (c, _as_number(c, t)[1])])
        total = self.log.read("months", MONTHS).select(
            "column_name", "month", F.sum("row_count").over(so_far).alias("row_count"),
            F.sum("null_count").over(so_far).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch").over(so_far)).alias("distinct_values"),
            F.kll_merge_agg_bigint("value_sketch").over(so_far).alias("_values"))
        middle = F.kll_sketch_get_quantile_bigint("_values", F.lit(0.5))
        return total.select(
            "column_name", "month", "row_count", "null_count", "distinct_values",
            F.when(F.col("null_count") < F.col("row_count"), F.floor(middle / units[F.col("column_name")])).alias("median"))
