"""Shortest paths that keep their route.

The search stores each layer of newly reached nodes by itself, with the node that each was reached
from. Nothing stored is written again, and routes are read back only for the ends that are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinsleuth.session import cut_lineage

LAYERS_A_PLAN = 8


def search_layers(links: DataFrame, starts: DataFrame) -> list[DataFrame]:
    """Nodes by their distance from ``starts`` (node), one table (node, parent) for each distance.

    ``links`` (parent, node) lead away from the starts. Of several parents the smallest counts;
    starts have none. Every node that can be reached is in one layer, however far away.
    """
    layers = [cut_lineage(starts.select("node").distinct().withColumn("parent", F.lit(None).cast("long")))]
    seen = layers[0].select("node")
    while True:
        reached = (layers[-1].select(F.col("node").alias("parent")).join(links, "parent")
                   .groupBy("node").agg(F.min("parent").alias("parent"))
                   .join(seen, "node", "left_anti"))
        reached = cut_lineage(reached)
        if reached.isEmpty():
            return layers
        layers.append(reached)
        seen = seen.unionByName(reached.select("node"))
        if len(layers) % LAYERS_A_PLAN == 0:
            seen = cut_lineage(seen)


def distances(layers: list[DataFrame]) -> DataFrame:
    """(node, steps) of every node in ``layers``; starts are one step long."""
    found = layers[0].select("node", F.lit(1).alias("steps"))
    for number, layer in enumerate(layers[1:], 2):
        found = found.unionByName(layer.select("node", F.lit(number).alias("steps")))
    return found


def with_trail(ends: DataFrame, layers: list[DataFrame]) -> DataFrame:
    """``ends`` plus ``trail``, the nodes from a start to the end's ``node``, both included."""
    found = ends.withColumns({"trail": F.array("node"), "head": F.col("node")})
    for number, layer in enumerate(reversed(layers[1:]), 1):
        step = layer.select(F.col("node").alias("head"), F.col("parent").alias("before"))
        found = (found.join(step, "head", "left")
                 .withColumn("trail", F.when(F.col("before").isNull(), F.col("trail"))
                             .otherwise(F.concat(F.array("before"), "trail")))
                 .withColumn("head", F.coalesce("before", "head")).drop("before"))
        if number % LAYERS_A_PLAN == 0:
            found = cut_lineage(found)
    return found.drop("head")
