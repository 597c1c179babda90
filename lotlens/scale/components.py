"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks as its representative the node with the smallest hash among itself and its neighbors.
The graph shrinks by a constant factor per iteration in expectation, so long chains take O(log n)
iterations, and a high-degree node costs only a partial aggregate and a join. The components are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.scale.joins import lookup
from lotlens.scale.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another in the two-column ``edge_list``."""
    edges = stage(_normalize_edges(edge_list.toDF("a", "b")))
    contractions = []
    while not edges.isEmpty():
        mapping = stage(_choose_representatives(edges, seed=len(contractions)))
        edges = stage(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        contractions.append(mapping)

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for mapping in reversed(contractions):
        components = _relabel_nodes(mapping, "component", components)
    return components


def assign_linked_groups(
    df: DataFrame, first_key: str, second_key: str, id_col: str, group_col: str
) -> DataFrame:
    """Add a string group ID in ``group_col`` for rows linked by either key, directly or transitively.

    Null keys never match. The graph has one node per ``first_key`` value and edges only where a
    ``second_key`` value occurs with several of them, so it is much smaller than the table.
    """
    with_both_keys = df.filter(
        F.col(first_key).isNotNull() & F.col(second_key).isNotNull()
    )
    anchors = with_both_keys.groupBy(second_key).agg(F.min(first_key).alias("_anchor"))
    anchored = stage(lookup(df, anchors, [second_key]))
    components = connected_components(anchored.select(first_key, "_anchor"))

    labelled = _relabel_nodes(
        anchored.withColumn(group_col, F.coalesce(first_key, "_anchor")),
        group_col,
        components,
    )
    # Rows not linked to any first key value fall back to the second key, then to their own row ID.
    fallbacks = enumerate((group_col, second_key, id_col))
    candidate_ids = [
        F.concat(F.lit(f"{prefix}:"), F.col(name).cast("string"))
        for prefix, name in fallbacks
    ]
    return labelled.withColumn(group_col, F.coalesce(*candidate_ids)).drop("_anchor")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        # The first iteration orders by node ID, which immediately collapses ``assign_linked_groups``' star graphs.
        rank = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    min_priority = F.least(get_priority("a"), get_priority("b"))
    endpoint = F.explode(F.array("a", "b"))
    candidates = edges.select(min_priority.alias("best"), endpoint.alias("node"))
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component ID, leaving unmatched nodes unchanged."""
    joined = lookup(df, components.toDF(node_col, "_component"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )
