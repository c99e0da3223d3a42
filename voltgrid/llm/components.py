"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: links every neighbour of a node to the smallest one.

    The large step moves the neighbours above a node, the small step the node
    itself and those below it. Both keep the components as they are.
    """
    if large:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("hub"), F.least("a", "low").alias("low"))
    joined = sides.join(lowest, F.col("a") == F.col("hub"))
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select(F.col("hub").alias("a"), F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of comparable ids; rows with a null or with two
    equal ids are ignored. Returns (node, component) for every node with a link,
    except the smallest node of each component, which has no row. Repeats large
    and small star steps until nothing changes, a logarithmic number of times;
    every step is a join whose result is stored in the shared folder.
    """
    first, second = links.columns[:2]
    edges = stored(links.select(F.col(first).alias("a"), F.col(second).alias("b")).filter("a <> b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = stored(_star(_star(edges, large=True), large=False), "links")
