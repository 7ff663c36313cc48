"""Connected components of an undirected graph, by alternating stars.

Every round rewires edges towards the smallest neighbour, so long chains
shrink by a constant factor and the number of rounds grows with the logarithm
of the longest chain.  Each round is written under the shared checkpoint
folder, so lineage stays short and a lost executor costs one round at most.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.session import materialize


def _towards_smallest(edges: DataFrame, keep_lower: bool) -> DataFrame:
    """Links each neighbour of ``u`` to the smallest node around ``u``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("low"))
    smallest = smallest.select("u", F.least("u", "low").alias("low"))
    near = edges.join(smallest, "u")
    if not keep_lower:
        return near.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return (near.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(smallest.select("u", F.col("low").alias("v"))))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(spark: SparkSession, links: DataFrame, label: str = "components") -> DataFrame:
    """The smallest node reachable from each node.

    ``links`` has two columns of one orderable type, the ends of each link;
    repeated links, self links and either direction are fine, null ends are
    ignored.  Returns (node, root), one row per node that a link to another
    node touches.
    """
    a, b = links.columns[:2]
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    edges = materialize(spark, edges, label)
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_smallest(both, keep_lower=False).distinct()
        small = _towards_smallest(large, keep_lower=True).where("u != v").distinct()
        edges = materialize(spark, small, label)
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
