"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.storage import discard, saved


def _turned(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_least(sides: DataFrame, moved: Column) -> DataFrame:
    """Link the neighbours that ``moved`` tells, and the node itself, to the least node among all its neighbours and itself."""
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    neighbours = sides.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b")


def _is_flat(links: DataFrame) -> bool:
    """Whether every node hangs below one least node that hangs below none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("n")), F.struct(F.col("b").alias("node"), F.lit(0).alias("n")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.n").alias("above"), F.min("end.n").alias("least"))
    return nodes.where("above > 1 OR above = 1 AND least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the links (``a``, ``b``: 64-bit ids).

    Stars are contracted in alternation: neighbours with larger ids, then those
    with smaller ids, hang themselves below the least id around. A component's
    depth shrinks geometrically, so long chains need few rounds, and a round holds
    no more rows than there are links and nodes. Each round is written to the shared folder.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    while not _is_flat(now):
        large = _to_least(_turned(now), F.col("b") > F.col("a")).distinct()
        before, now = now, saved(_to_least(large, F.lit(True)).distinct(), "components")
        discard(before)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
