"""Connected components by randomized contraction.

Each node merges into the lowest-ranked of itself and its neighbors under a random ordering, and the contracted
graph is solved recursively. The graph shrinks geometrically regardless of topology, and completed components
drop out. See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.plans.joins import Lookup, join_lookup
from spendscope.plans.storage import checkpoint


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Map each ``node`` in edges ``(a, b)`` to a representative node of its ``component``, ignoring self-loops."""
    clean_edges = edges.filter(F.col("a") != F.col("b"))
    clean_edges = checkpoint(
        clean_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )
    if clean_edges.isEmpty():
        return clean_edges.toDF("node", "component")

    # Use each ordering for two consecutive rounds, which is enough to contract a star graph of any size.
    min_endpoint = F.least(_priority("a", depth // 2), _priority("b", depth // 2))
    candidates = clean_edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    leaders = Lookup(
        candidates.groupBy("node").agg(F.min("first")["node"].alias("leader")), ["node"]
    )

    partially_contracted = (
        leaders.join_to(clean_edges.toDF("node", "b"))
        .select("leader", "b")
        .toDF("a", "node")
    )
    contracted_edges = leaders.join_to(partially_contracted).select(
        "a", F.col("leader").alias("b")
    )
    leader_components = connected_components(contracted_edges, depth + 1).toDF(
        "leader", "component"
    )
    return join_lookup(leaders.table, leader_components, ["leader"], "left").select(
        "node", F.coalesce("component", "leader").alias("component")
    )


def _priority(node_column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_column).alias("ticket"),
        F.col(node_column).alias("node"),
    )
