"""A sharded index of word windows that links each document to the earlier blocks it shares windows with.

Documents are identified and ordered by ``rank`` and ``checksum``. Each window is an index entry,
partitioned by fingerprint. All but the earliest entry per fingerprint become links, which are then
partitioned by document. Both are shuffled as packed arrays, one row per sender and target shard.

Shards have a fixed size, so a large corpus has millions. If every sender wrote to all of them, rows
would hold a single entry and a common window would reach its shard from every sender. So a sender
writes to at most ``_FAN_OUT`` shards, which deduplicate their input and forward the rest, as in a
radix sort. One hop handles 25 GB of text and two handle 100 TB. The hop count does not affect the
duplicate spans found.

When an executor is lost, some shards read a sender's original output and others its recomputed output.
A sender's output for each shard must therefore be independent of its input order.
"""

from collections.abc import Callable, Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from leadledger.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    byte_view,
    to_list_array,
    run_start_mask,
    iter_slices,
)
from leadledger.llm.stages import shard_count
from leadledger.llm.words import Words, mix64

DOCUMENT_KEY = ["rank", "checksum"]
BLOCK_KEY = ["source_rank", "source_checksum", "source_block"]

_LINKS_SCHEMA = (
    "rank long, checksum int, source_rank long, source_checksum int, source_block int"
)
_LINK_DTYPES = dict(
    zip(
        DOCUMENT_KEY + BLOCK_KEY,
        [np.int64, np.int32, np.int64, np.int32, np.int32],
        strict=True,
    )
)
_ENTRY_DTYPES = {
    "fingerprint": np.uint64,
    "rank": np.int64,
    "checksum": np.int32,
    "block": np.int32,
}

# Target text size per shard, equivalent to about a million windows.
_SHARD_TEXT_BYTES = 6 << 20
_SHARD_ENTRIES = 1_500_000
_FAN_OUT = 4_096

Arrays = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]
GroupKey = tuple[pa.Scalar, ...]


def link_earlier_blocks(
    texts: DataFrame, window_size: int, windows_per_block: int
) -> DataFrame:
    """Return links from ``DOCUMENT_KEY`` to ``BLOCK_KEY`` that cover every window also found in an earlier document.

    Each window produces at most one link. Texts that are null or shorter than a window produce none.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    fanouts = _plan_fanouts(
        shard_count(texts.sparkSession, total_bytes, _SHARD_TEXT_BYTES)
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        """Group by shard, assigning shards to tasks round-robin. Hash partitioning would skew the load."""
        max_partitions = max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _FAN_OUT
        )
        return df.repartitionById(min(fanouts[-1], max_partitions), "shard").groupBy(
            "shard"
        )

    def emit_entries(batches: Batches) -> Batches:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for part in iter_slices(batch, 2 * SLICE_BYTES):
                entries, links = _deduplicate_entries(
                    _build_index_entries(part, window_size, windows_per_block)
                )
                yield _partition_by_fingerprint(
                    entries, links, int(rng.integers(fanouts[-1])), fanouts[0]
                )

    def emit_links(group_key: GroupKey, batches: Batches) -> Batches:
        for links in _iter_links(batches, _SHARD_ENTRIES):
            yield _partition_by_document(links, group_key[0].as_py(), fanouts[0])

    def merge_links(batches: Batches) -> Batches:
        yield _distinct_links(batches)

    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY)
    entries = sorted_texts.mapInArrow(
        emit_entries,
        f"{_packed_schema(_ENTRY_DTYPES)}, links array<struct<{_LINKS_SCHEMA}>>",
    )
    for reach in fanouts[1:]:
        entries = group_by_shard(entries).applyInArrow(
            _make_shuffle_step(_forward_entries, reach), entries.schema
        )
    links = group_by_shard(entries).applyInArrow(
        emit_links, _packed_schema(_LINK_DTYPES)
    )
    for reach in fanouts[1:]:
        links = group_by_shard(links).applyInArrow(
            _make_shuffle_step(_forward_links, reach), links.schema
        )
    return group_by_shard(links).applyInArrow(merge_links, _LINKS_SCHEMA)


def _plan_fanouts(num_shards: int) -> list[int]:
    """Return the cumulative fan-out of one sender, in shards, after each hop. Each value divides the next."""
    num_hops = next(hops for hops in count(1) if _FAN_OUT**hops >= num_shards)
    return [ceil(num_shards ** (1 / num_hops)) ** hop for hop in range(1, num_hops + 1)]


def _make_shuffle_step(
    forward_fn: Callable[[Batches, int, int], pa.RecordBatch], reach: int
) -> Callable[[GroupKey, Batches], Batches]:
    def shuffle_step(group_key: GroupKey, batches: Batches) -> Batches:
        yield forward_fn(batches, group_key[0].as_py(), reach)

    return shuffle_step


def _forward_entries(batches: Batches, origin: int, reach: int) -> pa.RecordBatch:
    packed = pa.concat_batches(list(batches))
    entries, links = _deduplicate_entries(_unpack_arrays(packed, _ENTRY_DTYPES))
    return _partition_by_fingerprint(
        entries, pa.concat_batches([links, _extract_links(packed)]), origin, reach
    )


def _forward_links(batches: Batches, origin: int, reach: int) -> pa.RecordBatch:
    return _partition_by_document(_distinct_links(batches), origin, reach)


def _partition_by_fingerprint(
    entries: Arrays, links: pa.RecordBatch, origin: int, reach: int
) -> pa.RecordBatch:
    """Pack entries by shard and attach the links found so far, keeping each document's links in one row."""
    packed = _pack_by_shard(entries, entries["fingerprint"], origin, reach)
    row_indices = (_document_hashes(links) % max(len(packed), 1)).astype(np.int64)
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(packed)))
    return packed.append_column(
        "links",
        to_list_array(links.take(np.argsort(row_indices)).to_struct_array(), offsets),
    )


def _partition_by_document(
    links: pa.RecordBatch, origin: int, reach: int
) -> pa.RecordBatch:
    return _pack_by_shard(
        {name: links[name].to_numpy() for name in _LINK_DTYPES},
        _document_hashes(links),
        origin,
        reach,
    )


def _document_hashes(links: pa.RecordBatch) -> np.ndarray:
    return mix64(
        (links["rank"].to_numpy() ^ links["checksum"].to_numpy()).view(np.uint64)
    )


def _extract_links(packed: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(packed["links"].flatten())


def _iter_links(batches: Batches, capacity: int) -> Batches:
    """Yield the links attached to the rows and those derived from their entries.

    Buffered entries are deduplicated whenever ``capacity`` is exceeded.
    """
    buffered, remaining_capacity = [], capacity
    for batch in batches:
        yield _extract_links(batch)
        buffered.append(_unpack_arrays(batch, _ENTRY_DTYPES))
        remaining_capacity -= len(buffered[-1]["rank"])
        if remaining_capacity < 0:
            earliest, links = _deduplicate_entries(*buffered)
            buffered = [earliest]
            remaining_capacity = max(capacity, len(earliest["rank"]))
            yield links
    yield _deduplicate_entries(*buffered)[1]


def _distinct_links(batches: Batches) -> pa.RecordBatch:
    parts = [
        _drop_duplicates(pa.record_batch(_unpack_arrays(batch, _LINK_DTYPES)))
        for batch in batches
    ]
    return _drop_duplicates(pa.concat_batches(parts))


def _build_index_entries(
    part: pa.RecordBatch, window_size: int, windows_per_block: int
) -> Arrays:
    words = Words.of(part["text"])
    text_indices, starts = words.windows(window_size)
    return {
        "fingerprint": words.fingerprints(starts, starts + window_size),
        "rank": part["rank"].to_numpy()[text_indices],
        "checksum": part["checksum"].to_numpy()[text_indices],
        "block": ((starts - words.bounds[text_indices]) // windows_per_block).astype(
            np.int32
        ),
    }


def _deduplicate_entries(*parts: Arrays) -> tuple[Arrays, pa.RecordBatch]:
    """Return the earliest entry per fingerprint, and links to it from other documents with that fingerprint."""
    entries = {
        name: np.concatenate([part[name] for part in parts]) for name in _ENTRY_DTYPES
    }
    fingerprint, rank, checksum, block = entries.values()

    order = np.argsort(fingerprint)
    is_unique = run_start_mask(fingerprint[order])
    is_unique[:-1] &= is_unique[1:]
    repeated = order[~is_unique]
    repeated = repeated[
        np.lexsort((checksum[repeated], rank[repeated], fingerprint[repeated]))
    ]

    is_first = run_start_mask(fingerprint[repeated])
    duplicates = repeated[~is_first]
    sources = repeated[is_first][np.cumsum(is_first)[~is_first] - 1]
    is_cross_document = (rank[duplicates] != rank[sources]) | (
        checksum[duplicates] != checksum[sources]
    )
    columns = [
        rank[duplicates],
        checksum[duplicates],
        rank[sources],
        checksum[sources],
        block[sources],
    ]
    links = _drop_duplicates(
        pa.record_batch(columns, names=list(_LINK_DTYPES)).filter(is_cross_document)
    )
    return {
        name: np.delete(values, duplicates) for name, values in entries.items()
    }, links


def _drop_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    distinct = (
        pa.table(batch).group_by(batch.column_names, use_threads=False).aggregate([])
    )
    return pa.record_batch(
        [column.combine_chunks() for column in distinct.columns], schema=distinct.schema
    )


def _pack_by_shard(
    arrays: Arrays, hashes: np.ndarray, origin: int, reach: int
) -> pa.RecordBatch:
    """Hash-partition the items across the aligned range of ``reach`` shards that contains ``origin``.

    Returns one row per non-empty shard, with one binary value per array.
    """
    buckets = (hashes % reach).astype(np.min_scalar_type(reach))
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    offsets = np.append(bucket_starts, len(order))
    columns = {
        name: to_binary_array(values[order], offsets).cast(pa.binary())
        for name, values in arrays.items()
    }
    return pa.record_batch(
        {
            "shard": origin
            - origin % reach
            + buckets[order[bucket_starts]].astype(np.int32),
            **columns,
        }
    )


def _unpack_arrays(packed: pa.RecordBatch, dtypes: dict[str, type]) -> Arrays:
    return {
        name: byte_view(packed[name])[0].view(dtype) for name, dtype in dtypes.items()
    }


def _packed_schema(dtypes: dict[str, type]) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in dtypes)])
