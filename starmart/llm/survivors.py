"""Remove the rows of a corpus that a search for copies has marked.

Rows are told apart by id and text together, so an id that repeats with another text doesn't take that text
away with it. Rows that repeat both stay once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored


def text_key(text: Column) -> Column:
    """A hash of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_marked(docs: DataFrame, marked: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that ``marked`` (``doc_id, text_key, kept``, one row for each of them) keeps."""
    marked = stored(marked.select(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key"), "kept"),
                    "survivors")
    gone = marked.where(~F.col("kept"))
    again = marked.where("kept").groupBy("marked_id", "marked_key").count().where("count > 1")

    def joined(rows: DataFrame, to: DataFrame, how: str) -> DataFrame:
        same = rows[id_col].eqNullSafe(to["marked_id"]) & (text_key(rows[text_col]) == to["marked_key"])
        return rows.join(to, same, how)

    rest = joined(docs, gone, "left_anti")
    if again.isEmpty():
        return rest
    again = stored(again, "survivors")
    once = (joined(rest, again, "left_semi").withColumn("_text_key", text_key(F.col(text_col)))
            .dropDuplicates([id_col, "_text_key"]).select(*docs.columns))
    return joined(rest, again, "left_anti").unionByName(once)
