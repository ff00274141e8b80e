"""Streaming jobs over order lines and order headers.

Sources are file streams of Parquet extracts. Every job keeps its progress in
a checkpoint folder, so a stopped job restarts where it left off.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import line_total
from starmart.operators.current import LINE_COLUMNS, latest_by_key, unique_orders
from starmart.sources.store import scratch_dir
from starmart.streaming.commits import BatchCommitLog

LINE_SCHEMA = "OrderDetailId bigint, OrderId bigint, ProductId bigint, Quantity int, ExtractedAt timestamp_ntz"
HEADER_SCHEMA = (
    "OrderId bigint, CustomerId bigint, EmployeeId bigint, OrderDate timestamp_ntz, ShipperId bigint, "
    "ExtractedAt timestamp_ntz"
)


def file_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first."""
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", True).parquet(path)
    )


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, saving progress in ``checkpoint``, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # counting rows would look every key up before it is written
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.maxMemoryUsageMB": "1000",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state on disk, for state that grows with every line ever seen."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class CurrentLines:
    """A current order-lines table kept by upserts from a stream.

    Each micro-batch is reduced to its latest row per line and committed to a
    batch log; the table is the latest row per line over all committed
    batches, so the content does not depend on how rows are split into
    batches, and corrections win over older extracts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchCommitLog(spark, root)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        self.log.write(batch_id, {"lines": latest_by_key(batch, "OrderDetailId", "ExtractedAt", LINE_COLUMNS)})

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, "OrderDetailId", "ExtractedAt", LINE_COLUMNS)

    def table(self) -> DataFrame:
        return self._latest(self.log.read("lines", LINE_SCHEMA))

    def compact(self) -> None:
        """Snapshot the current table so later reads skip the batches before it."""
        self.log.snapshot("lines", LINE_SCHEMA, self._latest)


def upsert_lines_stream(lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run the upsert stream to the end of the available input; return the current table."""
    current = CurrentLines(lines.sparkSession, root)
    run_to_end(lines.writeStream.foreachBatch(current.upsert), checkpoint)
    return current.table()


class FirstArrivals:
    """Appends each line's first arrival to an output table exactly once.

    The output table itself tells which lines have arrived, so the stream keeps no state besides it. Of
    several rows of a line in one micro-batch the one with the smallest ExtractedAt counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchCommitLog(spark, root)

    def emit(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        low, high = batch.agg(F.min("OrderDetailId"), F.max("OrderDetailId")).first()
        first = batch.groupBy("OrderDetailId").agg(
            *[(F.min(c) if c == "ExtractedAt" else F.min_by(c, "ExtractedAt")).alias(c)
              for c in LINE_COLUMNS if c != "OrderDetailId"])
        # files without ids of this range are skipped
        arrived = self.table().where(F.col("OrderDetailId").between(low, high)).select("OrderDetailId")
        self.log.write(batch_id, {"lines": first.join(arrived, "OrderDetailId", "left_anti")})

    def table(self) -> DataFrame:
        return self.log.read("lines", LINE_SCHEMA)


def dedup_lines_stream(lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Pass on only the first arrival of each order line; returns the output table."""
    out = FirstArrivals(lines.sparkSession, root)
    run_to_end(lines.writeStream.foreachBatch(out.emit), checkpoint)
    return out.table()


def line_versions_state(lines: DataFrame) -> DataFrame:
    """Per line, every version seen (with its micro-batch time) and the last batch that touched it.

    Kept by a streaming aggregation in the state store; in update mode each
    micro-batch emits only the lines it touched.
    """
    tagged = lines.withColumn("_arrived", F.current_timestamp())
    version = F.struct("ExtractedAt", "_arrived", "OrderId", "ProductId", "Quantity")
    return tagged.groupBy("OrderDetailId").agg(
        F.collect_list(version).alias("_versions"), F.max("_arrived").alias("_touched")
    )


def dated_orders(order_headers: DataFrame) -> DataFrame:
    """One row per dated order, written once before a stream starts and read by every micro-batch."""
    spark = order_headers.sparkSession
    path = scratch_dir(spark, "stream_orders")
    unique_orders(order_headers).where(F.col("OrderDate").isNotNull()).select("OrderId", "OrderDate").write.parquet(path)
    return spark.read.parquet(path)


class DailyRevenue:
    """Revenue per order date kept up to date from a stream of order lines.

    For each line a micro-batch touches, the line's current version before
    the batch (the latest version that arrived earlier) and after it (the
    latest version overall) are priced; the batch commits only the per-date
    difference. A correction therefore replaces its earlier version, no row is
    dropped for lateness, and each batch's work is proportional to the batch.
    The result is the sum of the committed differences per date.
    """

    def __init__(self, spark: SparkSession, root: str, order_headers: DataFrame, products: DataFrame):
        self.log = BatchCommitLog(spark, root)
        self.orders = dated_orders(order_headers).select("OrderId", F.to_date("OrderDate").alias("order_date"))
        self.products = products.select("ProductId", "Price")

    def _priced(self, versions: DataFrame) -> DataFrame:
        """Versions ``_v`` with their revenue, taken off where ``sign`` is -1."""
        v = versions.where(F.col("_v").isNotNull() & F.col("_v.Quantity").isNotNull()).select(
            F.col("_v.OrderId").alias("OrderId"), F.col("_v.ProductId").alias("ProductId"),
            F.col("_v.Quantity").alias("Quantity"), "sign",
        )
        revenue = line_total("Quantity", "Price")
        return v.join(self.orders, "OrderId").join(self.products, "ProductId").select(
            "order_date",
            F.when(F.col("sign") > 0, revenue).otherwise(-revenue).alias("revenue"),
            F.col("sign").cast("bigint").alias("lines"),
            F.when(revenue.isNotNull(), F.col("sign")).otherwise(0).cast("bigint").alias("priced"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        earlier = F.filter("_versions", lambda x: x["_arrived"] < F.col("_touched"))
        # both in one pass, as reading the batch twice would update the state twice
        changes = batch.select(F.inline(F.array(
            F.struct(F.lit(1).alias("sign"), F.array_max("_versions").alias("_v")),
            F.struct(F.lit(-1).alias("sign"), F.array_max(earlier).alias("_v")))))
        delta = (
            self._priced(changes)
            .groupBy("order_date")
            .agg(F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
                 F.sum("lines").alias("lines"), F.sum("priced").alias("priced"))
        )
        self.log.write(batch_id, {"delta": delta})

    _DELTA = "order_date date, revenue decimal(31,2), lines bigint, priced bigint"

    @staticmethod
    def _fold(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("order_date").agg(
            F.sum("revenue").cast("decimal(31,2)").alias("revenue"), F.sum("lines").cast("bigint").alias("lines"),
            F.sum("priced").cast("bigint").alias("priced"),
        )

    def compact(self) -> None:
        """Snapshot the folded differences so later reads skip the batches before it."""
        self.log.snapshot("delta", self._DELTA, self._fold)

    def table(self) -> DataFrame:
        totals = self._fold(self.log.read("delta", self._DELTA))
        return totals.where(F.col("lines") > 0).select(
            "order_date",
            F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(31,2)").alias("revenue"),
            F.col("lines").cast("bigint").alias("lines"),
        )


def daily_revenue_stream(lines: DataFrame, order_headers: DataFrame, products: DataFrame,
                         root: str, checkpoint: str) -> DataFrame:
    daily = DailyRevenue(lines.sparkSession, root, order_headers, products)
    writer = line_versions_state(lines).writeStream.outputMode("update").foreachBatch(daily.update)
    with state_on_disk(lines.sparkSession):
        run_to_end(writer, checkpoint)
    return daily.table()


def late_line_alerts(lines: DataFrame, order_headers: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Lines extracted more than ``late_after_days`` after their order date.

    Watermarks need a zoned timestamp, so event time is the zone-free
    ExtractedAt read in the session time zone; output keeps the original columns.

    Identical copies share OrderDetailId and ExtractedAt; they are dropped
    within a one-day watermark on ExtractedAt, which bounds the state because
    the stream arrives in extract order. Only late lines enter the state.
    """
    orders = dated_orders(order_headers)
    lag = F.timestamp_diff("SECOND", F.col("OrderDate"), F.col("ExtractedAt"))
    return (
        lines.withColumn("_event", F.col("ExtractedAt").cast("timestamp"))
        .withWatermark("_event", "1 day")
        .join(orders, "OrderId")
        .where(lag > late_after_days * 86400)
        .dropDuplicatesWithinWatermark(["OrderDetailId", "ExtractedAt"])
        .select("OrderDetailId", "OrderId", F.col("OrderDate").alias("order_ts"), "ExtractedAt",
                F.floor(lag / 86400).cast("int").alias("lag_days"))
    )


def late_alerts_stream(lines: DataFrame, order_headers: DataFrame, output: str, checkpoint: str) -> DataFrame:
    # a micro-batch may hold months of lines, and its late ones stay in the state until the next
    with state_on_disk(lines.sparkSession):
        run_to_end(late_line_alerts(lines, order_headers).writeStream.format("parquet").option("path", output), checkpoint)
    return lines.sparkSession.read.parquet(output)


def order_counts_by_day(headers: DataFrame, watermark: str = "7 days") -> DataFrame:
    """Orders per order day; headers arriving later than the watermark on OrderDate are dropped."""
    return (
        headers.withColumn("_event", F.col("OrderDate").cast("timestamp"))
        .withWatermark("_event", watermark)
        .dropDuplicatesWithinWatermark(["OrderId"])
        .groupBy(F.window("_event", "1 day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
        .select(F.to_date(F.col("window.start")).alias("order_day"), "orders")
    )


class DayCounts:
    """Keeps the latest emitted count per order day from an update-mode aggregation."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchCommitLog(spark, root)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        self.log.write(batch_id, {"counts": batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))})

    def table(self) -> DataFrame:
        log = self.log.read("counts", "order_day date, orders bigint, batch_id bigint")
        return latest_by_key(log, "order_day", "batch_id", ["order_day", "orders", "batch_id"]).drop("batch_id")


def order_counts_stream(headers: DataFrame, root: str, checkpoint: str) -> DataFrame:
    counts = DayCounts(headers.sparkSession, root)
    writer = order_counts_by_day(headers).writeStream.outputMode("update").foreachBatch(counts.update)
    with state_on_disk(headers.sparkSession):
        run_to_end(writer, checkpoint)
    return counts.table()

