"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored


def _followed(parents: DataFrame) -> DataFrame:
    """Parents replaced by the parents' parents until every node points at a root."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(parents.join(up, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"),
            (F.col("above") < F.col("parent")).alias("moved")), "components")
        if jumped.where("moved").isEmpty():
            return jumped.select("node", "parent")
        parents = jumped.select("node", "parent")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b`` longs, any direction, repeats allowed).

    The root is the smallest node of the component. Each step hangs every node under its smallest
    neighbour, shortens the chains and keeps only links between different roots, so the links shrink
    with every step. Links must have no hub that a large part of them share.
    """
    both = lambda d: d.select("a", "b").union(d.select("b", "a"))
    left = stored(both(links).where("a <> b").distinct(), "components")
    found = None
    while True:
        hung = left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
            "node", F.least("node", "low").alias("parent"))
        roots = _followed(stored(hung, "components"))
        if found is None:
            found = roots.withColumnRenamed("parent", "root")
        else:
            found = found.join(roots.withColumnRenamed("node", "root"), "root", "left").select(
                "node", F.coalesce("parent", "root").alias("root"))
        found = stored(found, "components")
        of = lambda side, name: roots.select(F.col("node").alias(side), F.col("parent").alias(name))
        left = stored(left.join(of("a", "ra"), "a").join(of("b", "rb"), "b").where("ra <> rb")
                      .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "components")
        if left.isEmpty():
            return found
