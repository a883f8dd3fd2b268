"""Tokenise documents and split them into pieces that fit in a training sequence."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from leadledger.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    map_slices,
    cache_per_worker,
    positions_in_runs,
    run_indices,
)
from leadledger.llm.segments import SegmentedEncoder, framed

_SEGMENTS_PER_CALL = 256
_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise each document and return one ``(doc_id, piece, start, length, ids)`` row per piece.

    A document is encoded as the token ids of its ``text`` followed by ``end_id``; null text yields only
    ``end_id``. Documents longer than ``capacity`` are split into full-length pieces, except that the
    first may be shorter. ``ids`` are little-endian unsigned 32-bit integers. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are not read.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: build_text_encoder(tokenizer_json)
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = framed(*get_encoder().encode(texts), end=end_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = run_indices(piece_counts)
        piece_idx = positions_in_runs(piece_counts)
        ends = doc_lengths[doc_idx] - capacity * (piece_counts[doc_idx] - 1 - piece_idx)
        starts = np.maximum(ends - capacity, 0)
        binary_ids = to_binary_array(ids, sizes_to_offsets(ends - starts)).cast(
            pa.binary()
        )
        fields = {
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_ids,
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(), sizes_to_offsets(piece_counts)
        )

    return docs.select(
        "doc_id", inline(map_slices(tokenize_and_split, col("text"), _PIECES_SCHEMA))
    )


def build_text_encoder(tokenizer_json: str) -> SegmentedEncoder:
    """Build an encoder from a ``tokenizers`` JSON definition. The encoder does not add special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_segments(segments: list[str]) -> tuple[list[int], list[int]]:
        """Encode segments independently, batching them as pre-tokenised input to avoid one call per segment."""
        ids, counts = [], []
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[start : start + _SEGMENTS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.diff(
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
        return ids, counts

    find_boundaries = (
        _byte_level_boundaries
        if _is_plain_byte_level(json.loads(tokenizer_json))
        else _no_boundaries
    )
    return SegmentedEncoder(
        find_boundaries, encode_segments, max(tokenizer.get_vocab().values()) + 1
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check that text is split only by the standard ByteLevel regex and no added token can span a segment boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" .,!?;:")
            for token in added_tokens
        )
    )


def _byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where the ByteLevel regex always splits.

    These fall between a letter and punctuation, and between a visible character and a space or newline.
    """
    prev_byte = np.roll(data, 1)
    after_two_byte_char = (np.roll(data, 2) >= 0xC3) & (np.roll(data, 2) <= 0xDF)
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | after_two_byte_char
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_punctuation = np.frombuffer(
        data.tobytes().translate(bytes(byte in b".,!?;:" for byte in range(256))), bool
    )
    return (after_visible & ((data == ord(" ")) | (data == ord("\n")))) | (
        after_letter & is_punctuation
    )


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)
