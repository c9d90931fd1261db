"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lastword.operators.joins import lookup_join
from lastword.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (`a`, `b`) with `component`, a representative node.

    In each iteration, every node selects the node with the lowest hash among itself and its
    neighbours, and merges into that node's own selection. This removes a steady fraction of the
    nodes even from a long chain, so the iteration count is logarithmic in the graph size and each
    iteration is cheaper than the last. Iteration stops when no edges remain. Nodes that have only
    self-loops are not returned.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not edges.isEmpty():
        min_neighbours = _min_hash_neighbours(edges, seed=len(contractions))
        node_mapping = materialize(
            _relabel(min_neighbours, "component", min_neighbours), "merges"
        )
        contractions.append(node_mapping)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", node_mapping), "b", node_mapping)
        )
    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop()
    for node_mapping in reversed(contractions):
        labels = _relabel(node_mapping, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    canonical_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "links")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("lower_end"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(
        min_by("lower_end", "hash").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labels = labels.select(col("node").alias(column), col("component").alias("label"))
    labelled_df = lookup_join(df, labels, [column])
    return labelled_df.withColumn(column, coalesce("label", column)).drop("label")
