"""Near-duplicate clustering using BagMinHash signatures, LSH banding and exact similarity verification.

Two texts share an edge if their weighted Jaccard similarity meets the threshold, and each connected
component is a cluster. Connectivity within a bucket is preserved without enumerating all its pairs:

1. Exact duplicates are collapsed into a single node.
2. Each bucket member is verified against the bucket's leader, which connects nearly all clusters.
3. If a leader's followers, across all its buckets, still span several components, those outside the
   largest one are compared with the rest in bounded-size tiles. Each tile emits only a spanning forest.

Null text is treated as empty, and all texts without words are duplicates of each other. IDs are only
labels: rows with null or duplicate IDs are clustered by their text like any other row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    base64,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from leadledger.llm.bag_minhash import (
    Bags,
    cross_similarities,
    paired_similarities,
    signatures,
)
from leadledger.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_slices,
    matrix_to_list_array,
)
from leadledger.llm.columns import text_or_empty
from leadledger.llm.stages import finish_stage
from leadledger.llm.words import mix64
from leadledger.operators.graph import component_roots, connected_components
from leadledger.operators.joins import lookup_join

_NULL_ID_SENTINEL = 2**63 - 1
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_size) ** bands``:
    three in a million at the default threshold, and less than one in a trillion at 0.9.
    ``tile_bytes`` is the target text size on each side of a tile and does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tile_bytes: int = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for each row. ``class_id`` is the cluster's minimum ID, or null if it has none."""
    banded_df = _add_lsh_bands(docs, config)
    clusters_df = lookup_join(
        banded_df, _find_cluster_representatives(docs, banded_df, config), ["node"]
    )
    return clusters_df.select(
        "doc_id", nullif(col("first.rank"), lit(_NULL_ID_SENTINEL)).alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ID in each cluster, unchanged. Ties are broken by a hash of the row."""
    representatives_df = _find_cluster_representatives(
        docs, _add_lsh_bands(docs, config), config
    ).filter("node = first.node")
    keyed_df = docs.select(struct("*").alias("row"), *_document_key_columns())
    dedup_window = Window.partitionBy("rank", "node").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduped_df = keyed_df.withColumn("copy", row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return deduped_df.join(
        representatives_df.select("first.*"), ["rank", "node"], "left_semi"
    ).select("row.*")


def _document_key_columns() -> list[Column]:
    """Return ``rank``, the ID used as a sort key, and ``node``, a 96-bit digest of the text."""
    digest = base64(unhex(substring(sha2(text_or_empty(), 256), 1, 24)))
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("rank"),
        digest.alias("node"),
    ]


def _add_lsh_bands(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_bucket_keys(texts: pa.Array) -> pa.Array:
        signature = signatures(
            Bags.of(texts, config.shingle_words), config.bands * config.band_size
        )
        keys = mix64(np.arange(config.bands, dtype=np.uint64))
        for values in np.split(signature, config.band_size, axis=1):
            keys = mix64(keys + values)
        return matrix_to_list_array(keys.view(np.int64))

    buckets = map_slices(compute_bucket_keys, col("text"), "array<long>").alias(
        "buckets"
    )
    return finish_stage(
        docs.select(
            "doc_id",
            *_document_key_columns(),
            octet_length(text_or_empty()).alias("bytes"),
            buckets,
        )
    )


def _find_cluster_representatives(
    docs: DataFrame, banded_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` to ``first``, the rank and node of its cluster's representative."""
    agg_exprs = [
        F.min("rank").alias("rank"),
        *(first(name).alias(name) for name in ("bytes", "buckets")),
    ]
    nodes_df = finish_stage(banded_df.groupBy("node").agg(*agg_exprs))
    members_df = _find_bucket_collisions(nodes_df)
    keyed_df = docs.select(*_document_key_columns(), text_or_empty().alias("text"))
    member_keys_df = members_df.select("rank", "node").distinct()
    texts_df = finish_stage(
        lookup_join(keyed_df, member_keys_df, ["rank", "node"], "left_semi")
        .select("node", "text")
        .distinct()
    )

    scored_df = finish_stage(
        _compute_similarities(
            members_df.select("node", "bytes", "leader").distinct(), texts_df, config
        )
    )
    edges_df = scored_df.filter(col("similarity") >= config.threshold).selectExpr(
        "node AS a", "leader AS b"
    )
    components_df = _find_components(edges_df)
    candidates_df = _find_unresolved_candidates(
        _join_components(scored_df, components_df), config
    )
    tile_edges_df = finish_stage(_find_edges_in_tiles(candidates_df, texts_df, config))
    if not tile_edges_df.isEmpty():
        components_df = _find_components(edges_df.union(tile_edges_df))

    clustered_df = _join_components(nodes_df.select("node", "rank"), components_df)
    representatives_df = clustered_df.groupBy("component").agg(
        F.min(struct("rank", "node")).alias("first")
    )
    return finish_stage(
        lookup_join(clustered_df, representatives_df, ["component"]).select(
            "node", "first"
        )
    )


def _find_bucket_collisions(nodes_df: DataFrame) -> DataFrame:
    """Return the members of each bucket that has more than one, along with the bucket's leader.

    The leader is the member with the minimum ID, as it is the most likely to be the original.
    """
    members_df = nodes_df.select(
        "node", "rank", "bytes", explode("buckets").alias("bucket")
    )
    collisions_df = members_df.groupBy("bucket").count().filter("count > 1")
    members_df = finish_stage(
        lookup_join(members_df, collisions_df, ["bucket"], "left_semi")
    )
    leaders_df = members_df.groupBy("bucket").agg(
        F.min(struct("rank", "node"))["node"].alias("leader")
    )
    return finish_stage(lookup_join(members_df, leaders_df, ["bucket"]))


def _compute_similarities(
    pairs: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def score_pairs(text_pairs: pa.StructArray) -> pa.Array:
        return pa.array(
            paired_similarities(
                Bags.of(pa.concat_arrays(text_pairs.flatten()), config.shingle_words)
            )
        )

    # Join the leader's text last to avoid shuffling a copy of it for every follower.
    with_text_df = lookup_join(pairs.filter("node != leader"), texts_df, ["node"])
    text_pairs_df = lookup_join(
        with_text_df, texts_df.toDF("leader", "leader_text"), ["leader"]
    )
    similarity = map_slices(score_pairs, struct("text", "leader_text"), "double")
    return text_pairs_df.select(
        "node", "bytes", "leader", similarity.alias("similarity")
    )


def _find_components(edges_df: DataFrame) -> DataFrame:
    return connected_components(edges_df.withColumn("business_id", lit(""))).drop(
        "business_id"
    )


def _join_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    return lookup_join(df, components_df, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_candidates(
    followers_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the followers that could still connect two components.

    ``probe`` flags those outside the largest component under their leader. Jaccard distance obeys the
    triangle inequality, so two followers can share an edge only if their similarities to the leader are
    close. This avoids comparing a large group with an unrelated text in the same bucket.
    """
    followers_df = finish_stage(followers_df)
    component_sizes_df = followers_df.groupBy("leader", "component").count()
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    multi_component_df = (
        component_sizes_df.groupBy("leader")
        .agg(largest_component, count("*").alias("parts"))
        .filter("parts > 1")
    )
    flagged_df = finish_stage(
        lookup_join(followers_df, multi_component_df, ["leader"]).selectExpr(
            "*", "component != largest AS probe"
        )
    )

    max_distance = 1 - config.threshold + _EPSILON
    bounds = (F.min("similarity") - max_distance).alias("lowest"), (
        F.max("similarity") + max_distance
    ).alias("highest")
    with_bounds_df = lookup_join(
        flagged_df,
        flagged_df.filter("probe").groupBy("leader").agg(*bounds),
        ["leader"],
    )
    # A minimum load per text bounds the number of texts in a tile as well as their total size.
    load = least(greatest(col("bytes") / config.tile_bytes, lit(1e-3)), lit(1.0)).alias(
        "load"
    )
    candidates_df = with_bounds_df.filter(
        "similarity BETWEEN lowest AND highest"
    ).select("leader", "node", "component", "probe", load)
    return finish_stage(candidates_df)


def _prune_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune groups that need multiple tiles, which are usually caused by a passage shared by many texts.

    A text can have an edge to another component only if enough of its shingles occur in other
    components. This check takes linear time and filters out texts that share only boilerplate.
    """
    oversized_groups_df = finish_stage(
        candidates_df.groupBy("leader")
        .agg(F.sum("load").alias("total"))
        .filter("total > 1")
    )
    if oversized_groups_df.isEmpty():
        return candidates_df

    def hash_shingles(texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, config.shingle_words)
        return to_list_array(
            bags.elements()[1].view(np.int64), sizes_to_offsets(bags.masses)
        )

    members_df = lookup_join(
        candidates_df, oversized_groups_df, ["leader"], "left_semi"
    )
    element = explode(map_slices(hash_shingles, col("text"), "array<long>")).alias(
        "element"
    )
    nodes_df = members_df.select("node", "component").distinct()
    elements_df = lookup_join(texts_df, nodes_df, ["node"]).select(
        "node", "component", element
    )
    component_hash = xxhash64("component")
    element_flags_df = elements_df.groupBy("element").agg(
        (F.min(component_hash) != F.max(component_hash)).cast("int").alias("foreign")
    )
    overlap_df = (
        lookup_join(elements_df, element_flags_df, ["element"])
        .groupBy("node")
        .agg(avg("foreign").alias("share"))
    )
    retained_df = lookup_join(
        members_df,
        overlap_df.filter(col("share") >= config.threshold - _EPSILON),
        ["node"],
        "left_semi",
    )
    return finish_stage(
        lookup_join(
            candidates_df, oversized_groups_df, ["leader"], "left_anti"
        ).unionByName(retained_df)
    )


def _find_edges_in_tiles(
    candidates_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as comparing each probe with all its leader's followers."""
    candidates_df = _prune_candidates(candidates_df, texts_df, config)
    grids_df = candidates_df.groupBy("leader").agg(
        ceil(F.sum(when(col("probe"), col("load")))).alias("rows"),
        ceil(F.sum("load")).alias("columns"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    with_grid_df = lookup_join(candidates_df, grids_df.filter("mixed"), ["leader"])

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.selectExpr(
            *("leader", "node", "component", f"{hash_axis == 'row'} AS probing"),
            f"pmod(xxhash64(node), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replicate_axis}s - 1)) AS {replicate_axis}",
        )

    assignments_df = assign_tiles(
        with_grid_df.filter("probe"), "row", "column"
    ).unionByName(assign_tiles(with_grid_df, "column", "row"))
    tiles = lookup_join(assignments_df, texts_df, ["node"]).groupBy(
        "leader", "row", "column"
    )
    return tiles.applyInArrow(
        lambda tile: _spanning_forest(tile, config), "a string, b string"
    ).distinct()


def _spanning_forest(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a minimal set of edges connecting the components that have similar texts in a tile.

    The result must not depend on row order: after an executor is lost, the next stage may read
    some edges from a task's first attempt and the rest from its retry.
    """
    tile = tile.sort_by([("probing", "descending"), ("component", "ascending")])
    num_probes = pc.sum(tile["probing"]).as_py()
    bags = Bags.of(tile["text"].combine_chunks(), config.shingle_words)
    probe_idx, target_idx = np.nonzero(
        cross_similarities(bags, num_probes) >= config.threshold
    )
    components = tile["component"].combine_chunks().dictionary_encode()
    labels = components.dictionary
    codes = components.indices.to_numpy()
    roots = component_roots(
        len(labels), codes[probe_idx], codes[num_probes + target_idx]
    )
    return pa.table({"a": labels, "b": labels.take(roots)}).filter(
        roots != np.arange(len(labels))
    )
