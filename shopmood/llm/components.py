"""Connected components by iterative graph contraction, using only the DataFrame API."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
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

from shopmood.sources.storage import Materializer


def connected_components(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Label each ``node`` with an edge ``(a, b)`` to another node with its smallest reachable node, as ``component``.

    Each round relabels nodes with their highest-priority neighbour, merges nodes with the same label and drops
    self-loops. No task collects a whole component or adjacency list, and the expected round count is logarithmic.
    """
    edges = keep(edges.filter("a != b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        labels = keep(_select_priority_neighbours(edges, len(mappings)))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, labels, "a"), labels, "b"
        ).filter("a != b")
        edges = keep(
            relabelled.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        mappings.append(labels)
    final_labels = keep(
        reduce(
            lambda acc, mapping: _relabel_nodes(mapping, acc, "name"),
            reversed(mappings),
        )
    )
    component_ids = keep(
        final_labels.groupBy("name").agg(F.min("node").alias("component"))
    )
    return final_labels.join(component_ids, "name").select("node", "component")


def _select_priority_neighbours(edges: DataFrame, round_number: int) -> DataFrame:
    def priority(node: str) -> Column:
        # Id order collapses a star around its smallest node in one round, while hash order halves a long chain.
        return xxhash64(lit(round_number), node) if round_number % 2 else col(node)

    preferred_node = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), preferred_node.alias("name")
    )
    return candidates.groupBy("node").agg(
        min_by("name", priority("name")).alias("name")
    )


def _relabel_nodes(df: DataFrame, names: DataFrame, column: str) -> DataFrame:
    lookup = names.select(col("node").alias(column), col("name").alias("new_name"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .drop("new_name")
    )
