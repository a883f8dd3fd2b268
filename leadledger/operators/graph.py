"""Connected components for graphs of any size.

Edges never cross businesses. A business with at most ``TASK_EDGES`` edges is processed in a single task,
where long chains add no shuffles. Larger graphs go through distributed contraction until they fit.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, least

from leadledger.operators.joins import lookup_join
from leadledger.settings import TASK_EDGES
from leadledger.sources.workspace import materialize

_NODE_KEY = ("business_id", "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(business_id, a, b)`` with a ``component``, identified by one of its nodes.

    A large graph is contracted by relabelling each node as its neighbour with the smallest random hash.
    This removes a constant fraction of the nodes in expectation, regardless of graph topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    return _contract_components(edges, depth=0)


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, for an in-memory graph."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def split_by_size(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by exact group size into groups that fit in one task and oversized groups (``None`` if there are none)."""
    limit = TASK_EDGES.of(df.sparkSession)
    oversized_groups = (
        df.groupBy(*group_cols).count().filter(col("count") > limit).drop("count")
    )
    if oversized_groups.isEmpty():
        return df, None
    oversized_groups = materialize(oversized_groups)
    return lookup_join(df, oversized_groups, group_cols, "left_anti"), lookup_join(
        df, oversized_groups, group_cols, "left_semi"
    )


def _contract_components(edges: DataFrame, depth: int) -> DataFrame:
    small, large = split_by_size(materialize(edges), ["business_id"])
    small_components = _local_components(small)
    if large is None:
        return materialize(small_components)

    min_hash_endpoint = least(
        *(
            expr(f"struct(xxhash64({endpoint}, {depth}) AS hash, {endpoint} AS name)")
            for endpoint in "ab"
        )
    )
    node_labels = materialize(
        large.select(
            "business_id",
            explode(array("a", "b")).alias("node"),
            min_hash_endpoint.alias("neighbour"),
        )
        .groupBy(*_NODE_KEY)
        .agg(F.min("neighbour")["name"].alias("name"))
    )
    relabelled = large
    for endpoint in "ab":
        endpoint_labels = node_labels.select(
            "business_id",
            col("node").alias(endpoint),
            col("name").alias(f"new_{endpoint}"),
        )
        relabelled = lookup_join(relabelled, endpoint_labels, ["business_id", endpoint])
    contracted = relabelled.filter("new_a != new_b").selectExpr(
        "business_id", "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )

    contracted_components = _contract_components(
        contracted.distinct(), depth + 1
    ).withColumnRenamed("node", "name")
    expanded = lookup_join(
        node_labels, contracted_components, ["business_id", "name"], "left"
    )
    return materialize(
        small_components.unionByName(
            expanded.selectExpr(*_NODE_KEY, "coalesce(component, name) AS component")
        )
    )


def _local_components(edges: DataFrame) -> DataFrame:
    def label_components(graph: pa.Table) -> pa.Table:
        endpoints = (
            pa.chunked_array([*graph["a"].chunks, *graph["b"].chunks])
            .combine_chunks()
            .dictionary_encode()
        )
        nodes = endpoints.dictionary
        roots = component_roots(len(nodes), *np.split(endpoints.indices.to_numpy(), 2))
        business_id = pa.repeat(graph["business_id"][0], len(nodes))
        return pa.table(
            {"business_id": business_id, "node": nodes, "component": nodes.take(roots)}
        )

    return edges.groupBy("business_id").applyInArrow(
        label_components, "business_id string, node string, component string"
    )
