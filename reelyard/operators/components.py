"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the lowest-hash node among itself and its neighbours, then drops self-loops.
The graph shrinks geometrically, so the number of iterations grows with the logarithm of its size rather than
with its diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from reelyard.operators.frames import (
    symmetrize_pairs,
    materialize,
    materialize_as_table,
    alias_columns,
)
from reelyard.operators.skew import HotKeys

# Reusing a hash seed for a few iterations fully contracts star subgraphs; reseeding keeps long paths shrinking.
STEPS_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the (node, other) edge list, ignoring self-loops.

    Each component is identified by one of its nodes.
    """
    graph = _deduplicate_edges(symmetrize_pairs(edges, "node", "other"))

    contractions = []
    while not graph.isEmpty():
        label_mapping = _assign_component_labels(
            graph, seed=len(contractions) // STEPS_PER_HASH
        )
        hot_keys = HotKeys(graph, ["node"])
        contractions.append((label_mapping, hot_keys))
        partly_relabelled = hot_keys.join(graph, label_mapping, shuffle=True).toDF(
            "old_name", "node", "other"
        )
        graph = _deduplicate_edges(
            hot_keys.join(partly_relabelled, label_mapping, shuffle=True).select(
                col("name").alias("node"), "other"
            )
        )

    labels = graph.toDF("node", "component")
    for label_mapping, hot_keys in reversed(contractions):
        joined = hot_keys.join(
            label_mapping.toDF("origin", "node"), labels, "left", shuffle=True
        )
        labels = joined.select(
            *alias_columns(node=col("origin"), component=coalesce("component", "node"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize_as_table(edges.filter(col("node") != col("other")).distinct())


def _assign_component_labels(graph: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_column: str) -> Column:
        return struct(
            *alias_columns(hash=xxhash64(lit(seed), node_column), node=col(node_column))
        )

    min_sort_key = least(F.min(build_sort_key("other")), build_sort_key("node"))
    return materialize(graph.groupBy("node").agg(min_sort_key["node"].alias("name")))
