"""Connected components of links between integer ids.

Alternates two steps until nothing changes: every node passes its least
neighbour to its greater neighbours, then to its lesser ones. Paths halve with
each turn, the number of links never grows, and every step is a grouped minimum
and a join, so no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import checkpointed


def _passed_up(links: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least of its neighbours."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _passed_down(links: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    lesser = links.join(least, "a").where("b > least").select("b", "least")
    return lesser.union(least.select("a", "least")).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    A component is named by its least node. Repeated links, links to itself and
    nulls change nothing; without links the result is empty.
    """
    now = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        before, state = state, now.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        now = checkpointed(_passed_down(_passed_up(now)))
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(now.select("b", "b").distinct()))
