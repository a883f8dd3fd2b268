"""Tokenise a batch of texts by encoding each distinct segment only once.

Words repeat often in prose, so splitting at boundaries that no token can span avoids nearly all the work.
Token ids are stored as little-endian unsigned 32-bit integers, the format that trainers read.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa

from leadledger.llm.batches import to_binary_array, sizes_to_offsets, byte_view
from leadledger.llm.words import mix64

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each cache slot holds one short segment and its token ids: 94 MB in total for 16-bit ids.
_SLOTS = 1 << 21
_SLOT_BYTES = 24
_SLOT_IDS = 10


class SegmentedEncoder:
    """Encodes segments using a fixed-size cache in which each key has a primary and a fallback slot.

    ``split_mask_fn`` returns a mask of the UTF-8 bytes at which a segment may start.
    ``encode_segments`` returns the concatenated token ids of the segments and the token count of each.
    """

    def __init__(
        self,
        split_mask_fn: Callable[[np.ndarray], np.ndarray],
        encode_segments: Callable[[list[str]], tuple[list[int], list[int]]],
        vocabulary_size: int,
    ) -> None:
        self._safe_cuts = split_mask_fn
        self._encode_segments = encode_segments
        ids_field = "ids", np.min_scalar_type(vocabulary_size), _SLOT_IDS
        self._memo = np.zeros(
            _SLOTS,
            [("key", np.uint64, _SLOT_BYTES // 8), ("count", np.uint8), ids_field],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Nulls are treated as empty."""
        data, text_offsets = byte_view(texts)
        split_mask = np.append(self._safe_cuts(data), True)
        split_mask[text_offsets] = True
        segment_offsets = np.flatnonzero(split_mask)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()

        packed_ids, byte_offsets = byte_view(
            self._encode_distinct(segments.dictionary).take(segments.indices)
        )
        return (
            packed_ids.view(TOKEN_ID_DTYPE),
            byte_offsets[np.searchsorted(segment_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        data, offsets = byte_view(segments)
        sizes = np.diff(offsets)
        keys = _to_padded_matrix(data, offsets, _SLOT_BYTES)
        keys[:, -1] = np.minimum(sizes, _SLOT_BYTES)
        keys = keys.view(np.uint64)
        hashes = reduce(lambda acc, part: mix64(acc ^ part), keys.T, 0)
        primary_entries = self._memo.take(hashes % _SLOTS)
        is_collision = (primary_entries["count"] > 0) & (
            primary_entries["key"] != keys
        ).any(axis=1)
        slots = np.where(is_collision, hashes >> 32, hashes) % _SLOTS
        cached = self._memo.take(slots)
        is_hit = (cached["key"] == keys).all(axis=1)
        cached = cached[is_hit]
        misses = np.flatnonzero(~is_hit)

        ids, counts = self._encode_segments(
            segments.take(misses).cast(pa.large_string()).to_pylist()
        )
        ids = np.array(ids, TOKEN_ID_DTYPE)
        counts = np.array(counts, np.int64)
        entries = np.zeros(len(misses), self._memo.dtype)
        entries["key"], entries["count"], entries["ids"] = (
            keys[misses],
            counts,
            _to_padded_matrix(ids, sizes_to_offsets(counts), _SLOT_IDS),
        )
        is_cacheable = (sizes[misses] < _SLOT_BYTES) & (counts <= _SLOT_IDS)
        self._memo[slots[misses[is_cacheable]]] = entries[is_cacheable]

        cached_ids = cached["ids"][np.arange(_SLOT_IDS) < cached["count"][:, None]]
        hits_then_misses = to_binary_array(
            np.append(cached_ids, ids),
            sizes_to_offsets(np.append(cached["count"], counts)),
        )
        return hits_then_misses.take(
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )


def framed(
    ids: np.ndarray,
    offsets: np.ndarray,
    begin: int | None = None,
    end: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Add the optional ``begin`` (BOS) and ``end`` (EOS) ids to each text and return the new ids and offsets."""
    if begin is not None:
        ids = np.insert(ids, offsets[:-1], begin)
        offsets = offsets + np.arange(len(offsets))
    if end is not None:
        ids = np.insert(ids, offsets[1:], end)
        offsets = offsets + np.arange(len(offsets))
    return ids, offsets


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one row per run of values, truncated or zero-padded to ``width``."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(values, (0, width)), width
    )
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])
