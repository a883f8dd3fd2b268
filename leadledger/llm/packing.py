"""Pack document pieces into training sequences with best-two-fit bin packing.

The algorithm (Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991) depends only
on piece lengths, which have at most ``capacity`` distinct values. It therefore runs once on the corpus
length histogram and produces a small set of patterns with repeat counts. Pieces of each length are then
indexed in parallel, and a piece's index determines its pattern, sequence and offset.
The number of sequences matches a single-machine run, regardless of how the input is partitioned.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leadledger.llm.stages import finish_stage, shard_count
from leadledger.operators.relational import union_all

_PLAN_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)

# Approximate maximum number of tokens per indexing task (32 MB of token ids).
_TASK_TOKENS = 8 << 20


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing columns of those names.

    Requires ``doc_id``, ``piece`` and ``length`` columns, and raises ``ValueError`` unless every length is
    between 1 and ``capacity``. Sequence ids are contiguous from 0. Ties are broken by ``doc_id`` and
    ``piece``, so packing is deterministic. Duplicate rows each get their own position.
    """
    spark = pieces.sparkSession
    pieces = finish_stage(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Each pattern nearly exhausts one length, so the size of the broadcast plan depends only on the capacity.
    plan_df = broadcast(spark.createDataFrame(_build_packing_plan(histogram, capacity)))
    total_tokens = sum(length * count for length, count in histogram.items())
    indexed_df = _add_index_by_length(
        pieces, shard_count(spark, total_tokens, _TASK_TOKENS)
    )
    assigned_df = indexed_df.join(plan_df, "length").filter(
        "number >= first_number AND number < end_number"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (number - first_number) div per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as its piece lengths and the number of sequences that use it.

    Each sequence is filled greedily with the longest piece that fits. Its smallest piece is then
    replaced by the best-fitting pair of unpacked pieces, if that leaves less unused space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        unpacked = remaining.copy()
        lengths = []
        free_space = capacity
        while len(candidates := np.flatnonzero(unpacked[: free_space + 1])):
            longest = int(candidates[-1])
            copies = min(int(unpacked[longest]), free_space // longest)
            lengths += [longest] * copies
            unpacked[longest] -= copies
            free_space -= longest * copies

        swapped_out = Counter()
        if pair := _find_best_pair(unpacked, lengths[-1], lengths[-1] + free_space):
            swapped_out[lengths.pop()] = 1
            lengths += pair

        # The pattern repeats as long as all pieces involved, including the swapped-out one, are available.
        used = Counter(lengths)
        repeats = min(
            int(remaining[length] - swapped_out[length]) // copies
            for length, copies in used.items()
        )
        remaining[list(used)] -= repeats * np.array(list(used.values()))
        yield lengths, repeats


def _find_best_pair(
    unpacked: np.ndarray, lower_bound: int, upper_bound: int
) -> list[int]:
    """Return the two unpacked lengths with the largest sum in ``(lower_bound, upper_bound]``, or an empty list.

    Ties go to the most balanced pair.
    """
    lengths = np.flatnonzero(unpacked[:upper_bound])
    shorter = lengths[2 * lengths <= upper_bound]
    longer = lengths[np.searchsorted(lengths, upper_bound - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0)
    if sums.max(initial=0) <= lower_bound:
        return []
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return [int(longer[best_idx]), int(shorter[best_idx])]


def _build_packing_plan(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table with the range of piece indices assigned to each length in each pattern."""
    rows = []
    next_index = Counter()
    first_sequence = 0
    for lengths, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, copies in Counter(lengths).items():
            rows.append(
                (
                    length,
                    next_index[length],
                    next_index[length] + copies * repeats,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_index[length] += copies * repeats
            offset += copies * length
        first_sequence += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T),
        names=_PLAN_COLUMNS,
    )


def _add_index_by_length(pieces: DataFrame, num_shards: int) -> DataFrame:
    """Assign a zero-based index to the pieces of each length, spreading every length evenly across shards.

    In each shard, a sentinel row seeds the running count with the number of same-length pieces in earlier shards.
    """
    shard = pmod(xxhash64("*"), lit(num_shards)).cast("int")
    sharded_df = pieces.select(
        struct("*").alias("row"), "length", shard.alias("shard"), lit(1).alias("weight")
    )

    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("weight"))
    )
    sort_keys = col("row").isNotNull(), "row.doc_id", "row.piece", xxhash64("row")
    running_window = (
        Window.partitionBy("length", "shard")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([sharded_df, offsets_df])
        .repartitionById(num_shards, "shard")
        .select(
            "row", "length", (F.sum("weight").over(running_window) - 1).alias("number")
        )
        .filter("row IS NOT NULL")
    )
