"""Watch a landing folder and load each new order-line CSV file's good lines exactly once.

The file source records which files each micro-batch read in its checkpoint,
so no file is processed twice across restarts; the batch commit log makes
the output of each micro-batch appear once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.landing import DETAIL_FIELDS, load_continue
from starmart.streaming.commits import BatchCommitLog
from starmart.streaming.lines import run_to_end

FILES_PER_TRIGGER = 64
GOOD_SCHEMA = "FileName string, LineNo bigint, OrderDetailId bigint, OrderId bigint, ProductId bigint, Quantity int"
REJECT_SCHEMA = "FileName string, LineNo bigint, Line string, reason string"


def landed_file_lines(spark: SparkSession, landing_root: str, prefix: str,
                      files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of (FileName, LineNo, Line) for new ``<prefix>_*.csv`` files under ``landing_root``.

    Each file is read whole and split into numbered lines; FileName is the
    path relative to ``landing_root``. A micro-batch reads many files side by side.
    """
    base = re.escape(landing_root.rstrip("/").rsplit("/", 1)[-1])
    files = (
        spark.readStream.format("text").option("wholetext", True)
        .option("recursiveFileLookup", True).option("pathGlobFilter", f"{prefix}_*.csv")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing_root)
        .select(F.regexp_extract(F.col("_metadata.file_path"), rf"^.*?/{base}/(.*)$", 1).alias("FileName"), "value")
    )
    return files.select("FileName", F.posexplode(F.split("value", "\n")).alias("_pos", "Line")).select(
        "FileName", (F.col("_pos") + 1).cast("bigint").alias("LineNo"), "Line"
    )


class LandedDetails:
    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchCommitLog(spark, root)

    def load(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        good, rejected = load_continue(batch, "orderdetails", DETAIL_FIELDS)
        self.log.write(batch_id, {"good": good, "rejected": rejected})

    def good(self) -> DataFrame:
        return self.log.read("good", GOOD_SCHEMA)

    def rejected(self) -> DataFrame:
        return self.log.read("rejected", REJECT_SCHEMA)


def load_landed_details_stream(spark: SparkSession, landing_root: str, root: str, checkpoint: str) -> DataFrame:
    target = LandedDetails(spark, root)
    run_to_end(landed_file_lines(spark, landing_root, "orderdetails").writeStream.foreachBatch(target.load), checkpoint)
    return target.good()
