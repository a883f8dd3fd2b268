from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from leadledger.llm import queries
from leadledger.llm.neighbours import VectorIndex, find_nearest_neighbours
from leadledger.llm.partitioning import partition_graph, build_knn_graph
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(16, 24))[np.arange(count) % 16] + 0.3 * rng.normal(
        size=(count, 24)
    )
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def compute_recall(rows, vectors, query_ids, k):
    """Validate every rank and score, then return recall@k against the exact nearest neighbours."""
    retrieved = defaultdict(list)
    hits = 0
    vectors = vectors.astype(float)
    for row in sorted(rows, key=lambda row: (-row["score"], row["vec_id"])):
        retrieved[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(retrieved[row["query_id"]])
        assert row["score"] == pytest.approx(
            vectors[row["query_id"]] @ vectors[row["vec_id"]], abs=1e-12
        )
    assert {
        query_id: len(set(ids) - {query_id}) for query_id, ids in retrieved.items()
    } == dict.fromkeys(query_ids, k)
    for query_id in query_ids:
        nearest = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        hits += len(set(nearest[nearest != query_id][:k]) & set(retrieved[query_id]))
    return hits / (k * len(query_ids))


def test_sample_embeddings_meet_target_recall(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.stack(table["embedding"].to_numpy(zero_copy_only=False))
    rows = collect_dicts(queries.embedding_neighbours(spark, large_sample_dir))
    assert compute_recall(rows, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(1600))
    partition_ids = partition_graph(graph, 16)
    assert set(np.bincount(partition_ids)) == {100}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_clustered_vectors_need_few_probes_and_exhaustive_search_is_exact(spark):
    vectors = generate_clustered_vectors(1800)
    vectors[1200:] = vectors[0]
    embeddings_df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    )
    query_df = embeddings_df.filter("vec_id % 25 = 0")
    index = VectorIndex.build(embeddings_df, partitions=16, sample_size=1000)
    num_probes = index.probes_for_recall(query_df, k=10, sample_size=40)

    assert index.sizes.sum() == len(vectors) and num_probes <= 4
    assert (
        compute_recall(
            collect_dicts(index.search(query_df, 10, num_probes)),
            vectors,
            range(0, 1800, 25),
            10,
        )
        >= 0.9
    )
    assert (
        compute_recall(
            collect_dicts(index.search(query_df, 10, 16, tile_rows=50)),
            vectors,
            range(0, 1800, 25),
            10,
        )
        == 1
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [1.0, 1.0, 9.0]),
        (3, [-8.0, 0.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(
            spark, EMBEDDINGS_SCHEMA, rows + list(enumerate(invalid_vectors, start=10))
        )
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id > 9"), k=20
    ).orderBy("rank")
    assert [tuple(row) for row in neighbours_df.collect()] == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -8.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert (
        collect_dicts(find_nearest_neighbours(embeddings_df, embeddings_df, k=3)) == []
    )
