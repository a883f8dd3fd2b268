"""Approximate maximum inner product search over learned partitions.

A router assigns each vector to its most probable partition. Each query probes its most probable
partitions and ranks their vectors exactly. The probe count is calibrated by running a brute-force
search on a sample of the queries and choosing the smallest count that reaches the target recall.

Input tables have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null, or if the
vector is null, all zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping
the lexicographically greatest vector. Vectors of different lengths are treated as zero-padded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from leadledger.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_slices,
    positions_in_runs,
    run_indices,
    iter_slices,
)
from leadledger.llm.partitioning import Router
from leadledger.llm.stages import bounded_sample, finish_stage

_RESULT_SCHEMA = "query_id long, vec_id long, score double, partition int"
_SAMPLE_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """An index holding the valid vectors with their partition ids, the router, and the size of each partition."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, partitions: int = 128, sample_size: int = 8_192
    ) -> "VectorIndex":
        """Build the index, fitting the router on at most ``sample_size`` rows. Small tables get fewer partitions."""
        vectors = finish_stage(_clean_embeddings(embeddings))
        dimensions = vectors.agg(F.max(size("vector"))).first()[0] or 1
        sample_table = bounded_sample(vectors, sample_size).toArrow().sort_by("vec_id")
        sample = (
            _to_matrix(sample_table["vector"].combine_chunks(), dimensions)
            if len(sample_table)
            else np.ones((1, 1))
        )
        partitions = max(1, min(partitions, len(sample) // _SAMPLE_PER_PARTITION))
        router = Router.fit(sample, partitions)

        partition_id = map_slices(
            lambda chunk: pa.array(_rank_partitions(router, chunk)[:, 0]),
            col("vector"),
            "int",
        )
        vectors = finish_stage(vectors.withColumn("partition", partition_id))
        counts = dict(vectors.groupBy("partition").count().collect())
        return cls(
            vectors,
            router,
            np.array([counts.get(partition, 0) for partition in range(partitions)]),
        )

    def probes_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.96, sample_size: int = 512
    ) -> int:
        """Estimate the minimum probe count that reaches ``recall``, using brute-force search on a query sample."""
        sample = bounded_sample(_clean_embeddings(queries), sample_size).toArrow()
        if not len(sample):
            return 1

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_slices(batch):
                    yield from _nearest_in_tile(sample, pa.table(chunk), k).to_batches()

        ground_truth = _top_k(
            self.vectors.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
        ).toArrow()
        probe_rank = (
            np.argsort(
                _rank_partitions(self.router, sample["vector"].combine_chunks()), axis=1
            )
            + 1
        )
        query_idx = pc.index_in(
            ground_truth["query_id"], sample["vec_id"].combine_chunks()
        ).to_numpy()
        required_probes = probe_rank[query_idx, ground_truth["partition"].to_numpy()]
        return (
            int(np.quantile(required_probes, recall, method="inverted_cdf"))
            if len(required_probes)
            else 1
        )

    def search(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int = 8_192
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours, excluding itself, as ``(query_id, rank, vec_id, score)``.

        Ties go to the smaller id. A query probes more than ``probes`` partitions if needed to find ``k``
        candidates. To handle skew, queries and vectors are salted into tiles of about ``tile_rows`` rows per side.
        """
        router, sizes = self.router, self.sizes

        def select_partitions(chunk: pa.Array) -> pa.Array:
            ranking = _rank_partitions(router, chunk)
            preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            probe_mask = ((np.arange(len(sizes)) < probes) | (preceding_rows <= k)) & (
                sizes[ranking] > 0
            )
            return to_list_array(
                ranking[probe_mask], sizes_to_offsets(probe_mask.sum(axis=1))
            )

        def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return _nearest_in_tile(query_table, vector_table, k)

        routed_df = finish_stage(
            _clean_embeddings(queries).withColumn(
                "visits", map_slices(select_partitions, col("vector"), "array<int>")
            )
        )
        probes_df = routed_df.select(
            "vec_id", "vector", explode("visits").alias("partition")
        )
        counts = dict(probes_df.groupBy("partition").count().collect())
        num_blocks = _salt_count(
            [counts.get(partition, 0) for partition in range(len(sizes))], tile_rows
        )
        num_shards = _salt_count(sizes, tile_rows)

        def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
            salted_df = df.select(
                "vec_id",
                "vector",
                "partition",
                block.alias("block"),
                shard.alias("shard"),
            )
            return salted_df.groupBy("partition", "block", "shard")

        tiles = group_by_tile(
            probes_df, _assign_salt(num_blocks), _explode_salts(num_shards)
        ).cogroup(
            group_by_tile(
                self.vectors, _explode_salts(num_blocks), _assign_salt(num_shards)
            )
        )
        return _top_k(tiles.applyInArrow(search_tile, _RESULT_SCHEMA), k).select(
            "query_id", "rank", "vec_id", "score"
        )


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Index the embeddings and search them with a probe count calibrated to the target recall."""
    index = VectorIndex.build(embeddings)
    return index.search(queries, k, index.probes_for_recall(queries, k, recall))


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def _salt_count(rows_per_partition: list[int] | np.ndarray, tile_rows: int) -> Column:
    """Return the number of salt buckets for each row's partition."""
    return lit(
        [max(1, -(-int(row_count) // tile_rows)) for row_count in rows_per_partition]
    )[col("partition")]


def _assign_salt(num_salts: Column) -> Column:
    return pmod(xxhash64("vec_id"), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[run_indices(lengths), positions_in_runs(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _rank_partitions(router: Router, vectors: pa.Array) -> np.ndarray:
    return router.ranking(_to_matrix(vectors, len(router.weights) - 1))


def _nearest_in_tile(query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest vectors in the tile for each query, excluding self-matches."""
    vector_table = vector_table.sort_by("vec_id")
    vectors = vector_table["vector"].combine_chunks()
    dimensions = vectors.value_lengths().to_numpy().max(initial=1)
    points = _to_matrix(vectors, dimensions)
    queries = _to_matrix(query_table["vector"].combine_chunks(), dimensions)

    # Among duplicate vectors, only those with the smallest ids can reach the top k.
    _, group_ids, group_sizes = np.unique(
        points, axis=0, return_inverse=True, return_counts=True
    )
    candidate_idx = np.sort(
        np.argsort(group_ids, kind="stable")[positions_in_runs(group_sizes) <= k]
    )
    vector_table = vector_table.take(candidate_idx)
    points = points[candidate_idx]

    query_ids = query_table["vec_id"].to_numpy()
    vec_ids = vector_table["vec_id"].to_numpy()
    results = []
    for batch in np.array_split(
        np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
    ):
        query_idx, point_idx, score = _shortlist_candidates(
            queries[batch], points, k + 1
        )
        order = np.lexsort((point_idx, -score, query_idx))
        order = order[query_ids[batch][query_idx[order]] != vec_ids[point_idx[order]]]
        order = order[positions_in_runs(np.bincount(query_idx[order])) < k]
        results.append(
            (query_ids[batch][query_idx[order]], point_idx[order], score[order])
        )
    query_id, point_idx, score = map(np.concatenate, zip(*results, strict=True))
    partition = vector_table["partition"].to_numpy()[point_idx]
    return pa.table(
        {
            "query_id": query_id,
            "vec_id": vec_ids[point_idx],
            "score": score,
            "partition": partition,
        }
    )


def _shortlist_candidates(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return scored candidate pairs that include each query's ``count`` nearest points.

    Matrix multiplication is fast, but its rounding error varies with position, which would make
    tie-breaking nondeterministic. It is only used to select candidates, with a tolerance for that
    error. The final scores are summed in component order.
    """
    approx_scores = queries @ points.T
    cutoff = (
        np.partition(approx_scores, -count, axis=1)[:, -count]
        if len(points) > count
        else np.full(len(queries), -np.inf)
    )
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(points).max(initial=0)
    query_idx, point_idx = np.nonzero(~(approx_scores < (cutoff - tolerance)[:, None]))
    score = np.zeros(len(query_idx))
    for a, b in zip(queries.T, points.T, strict=True):
        score += a[query_idx] * b[point_idx]
    return query_idx, point_idx, score
