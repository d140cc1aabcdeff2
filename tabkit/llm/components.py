"""Connected components of a graph given as links, by repeated star contraction.

Each step links every node to the smallest node it knows of. All nodes and
links stay in DataFrames; a node with very many links is only ever
aggregated, or joined on, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.text import saved


LINKS_A_TASK = 1 << 20  # few links stay in few tasks, so rounds over a small rest leave no crowd of tiny files


def _stars(links: DataFrame, only_larger: bool, tasks: int) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour (or to itself if smaller)."""
    both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if only_larger:
        both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(low, "a").select("a", F.col("b").alias("old"), F.col("low").alias("b"))
    if only_larger:
        moved = joined.where("old > a").select(F.col("old").alias("a"), "b")
    else:
        moved = (joined.where("old <> b").select(F.col("old").alias("a"), "b")
                 .unionByName(low.select("a", F.col("low").alias("b"))))
    return moved.coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node of its component.

    Links with a null end and links of a node to itself are ignored.
    """
    links, before = saved(links.where("a <> b").select("a", "b").distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        tasks = 1 + state[0] // LINKS_A_TASK
        links = saved(_stars(_stars(links.coalesce(tasks), True, tasks), False, tasks))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
