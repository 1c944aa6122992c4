"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and long chains converge in a roughly logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txgate.operators.joins import salted_join
from txgate.sources.workspace import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """Return each `node` linked to an `other`, with the smallest node in its component as `root`.

    `stage` checkpoints every step to truncate the lineage and tolerate executor loss.
    """
    endpoints = F.greatest("node", "other").alias("high"), F.least(
        "node", "other"
    ).alias("low")
    edges = stage(
        links.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    while True:
        nodes = stage(_summarise_neighbourhoods(edges))
        if nodes.filter(~F.col("in_star")).isEmpty():
            return nodes.select("node", "root")
        edges = stage(_small_star(stage(_large_star(edges, nodes))))


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute the minimum of each node and its neighbours, and flag star centres and leaves."""
    return (
        edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("root"), F.count("*").alias("degree"))
        .withColumn(
            "in_star", (F.col("root") == F.col("node")) | (F.col("degree") == 1)
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    roots = nodes.select(F.col("node").alias("low"), "root", "degree")
    joined = salted_join(edges, roots, ["low"], ["high"], weight="degree")
    return joined.select("high", F.col("root").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    roots = edges.groupBy("high").agg(
        F.min("low").alias("root"), F.count("*").alias("degree")
    )
    joined = salted_join(edges, roots, ["high"], ["low"], weight="degree")
    high = F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("root").alias("low")).distinct()
