"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errorscope.llm.common import cut_lineage, look_up


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that a link (a, b) names, `component` being the smallest id reachable.

    Links are kept as (id, near) with near < id. In each round the smaller
    neighbours of an id are linked to the least of them, and then every id to the
    least neighbour of its own. Components become stars around their smallest id
    in a few rounds, long chains too: their lengths shrink by a factor each time.
    """
    links = cut_lineage(links.select("a", "b").distinct())
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("near")).distinct()
    while True:
        least = ends.groupBy(F.col("id").alias("of")).agg(F.min("near").alias("least"))
        others = look_up(ends, "id", least, "of", "near").where("near <> least")
        tied = cut_lineage(least.select(F.col("of").alias("id"), F.col("least").alias("near"), F.lit(False).alias("moved"))
                           .union(others.select("near", "least", F.lit(True)))
                           .groupBy("id", "near").agg(F.max("moved").alias("moved")))
        above = tied.groupBy(F.col("id").alias("of")).agg(F.min("near").alias("least"))
        ends = cut_lineage(look_up(tied, "near", above, "of", "id")
                           .groupBy("id", F.coalesce("least", "near").alias("near"))
                           .agg(F.max(F.col("moved") | F.col("least").isNotNull()).alias("moved")))
        if ends.where("moved").isEmpty():
            centres = ends.select("near", "near").union(links.where("a = b"))
            return ends.select("id", F.col("near").alias("component")).union(centres).groupBy("id").agg(F.min("component").alias("component"))
