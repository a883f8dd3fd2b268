"""Encode and decode text with a SentencePiece BPE model, matching the library's output exactly.

The library loads the model file and normalises text; tokenisation and decoding are implemented here.
Each row is processed independently and in full, without a shuffle, so duplicate rows get the same result.
Ids are packed into one binary value of little-endian unsigned 32-bit integers. Output columns overwrite
existing columns of the same name.
"""

from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from leadledger.llm.backtracking import BacktrackingEncoder
from leadledger.llm.batches import (
    to_binary_array,
    byte_view,
    to_list_array,
    map_slices,
    cache_per_worker,
)
from leadledger.llm.columns import expand_struct
from leadledger.llm.segments import TOKEN_ID_DTYPE, SegmentedEncoder, framed

SPACE_MARK = "▁"

# The surrogateescape error handler maps each invalid UTF-8 byte to one of these code points.
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class SentencePieceModel:
    """A batch encoder and decoder built from a serialised model, which must have byte fallback."""

    def __init__(self, content: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=content)
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if not any(check(token_id) for check in special_checks)
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("The model has no byte fallback")

        self._splitter = BacktrackingEncoder(
            {
                piece: processor.get_score(token_id)
                for piece, token_id in self._ids.items()
            }
        )
        self._separable = self._separable_byte_pairs()
        self._segments = SegmentedEncoder(
            self._safe_cuts, self._encode_segments, len(processor)
        )
        self._surfaces = self._surface_table(pieces)

    def check(self) -> None:
        """Raise ``ValueError`` unless BPE encoding matches the library on a text sampled from the vocabulary."""
        sample_text = "".join(list(self._ids)[:: max(1, len(self._ids) // 1000)])
        if self._segment_ids(
            self._library.normalize(sample_text)
        ) != self._library.encode(sample_text):
            raise ValueError("The model is not of the plain merge (BPE) type")

    def encode(self, texts: pa.Array, begin: bool = True, end: bool = True) -> pa.Array:
        """Encode each text as packed token ids."""
        normalized = pa.array(
            [self._library.normalize(text or "") for text in texts.to_pylist()],
            pa.large_string(),
        )
        bos_eos_ids = self._library.bos_id() if begin else None, (
            self._library.eos_id() if end else None
        )
        return to_binary_array(
            *framed(*self._segments.encode(normalized), *bos_eos_ids)
        ).cast(pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        data, byte_offsets = byte_view(packed_ids)
        vocabulary_size = len(self._library)
        if (byte_offsets % TOKEN_ID_DTYPE.itemsize).any() or data.view(
            TOKEN_ID_DTYPE
        ).max(initial=0) >= vocabulary_size:
            raise ValueError(f"Ids must be 32-bit integers below {vocabulary_size}")
        ids = data.view(TOKEN_ID_DTYPE).astype(np.int32)
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize

        # Strip the leading space added during encoding from the first non-control piece of each row.
        is_control = (np.diff(byte_view(self._surfaces)[1]) == 0)[ids]
        visible_indices = np.flatnonzero(~is_control)
        visible_offsets = np.searchsorted(visible_indices, offsets)
        ids[
            visible_indices[visible_offsets[:-1][np.diff(visible_offsets) > 0]]
        ] += vocabulary_size

        # Split at control ids, since a multi-byte character never spans one.
        chunk_offsets = np.union1d(offsets, np.flatnonzero(is_control))
        surfaces, surface_offsets = byte_view(self._surfaces.take(ids))
        texts = pa.array(
            map(
                _decode_utf8,
                to_binary_array(surfaces, surface_offsets[chunk_offsets]).to_pylist(),
            ),
            pa.string(),
        )
        return pc.binary_join(
            to_list_array(texts, np.searchsorted(chunk_offsets, offsets)), ""
        )

    def _encode_segments(self, segments: list[str]) -> tuple[list[int], list[int]]:
        encoded = list(map(self._segment_ids, segments))
        return list(chain.from_iterable(encoded)), list(map(len, encoded))

    def _segment_ids(self, segment: str) -> list[int]:
        ids = []
        for token in self._splitter.split(segment):
            ids += (
                [self._ids[token]]
                if token in self._ids
                else [self._byte_ids[byte] for byte in token.encode()]
            )
        return ids

    def _separable_byte_pairs(self) -> np.ndarray:
        """Return a lookup table of byte pairs that are safe to split: character boundaries found in no piece."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        data, offsets = byte_view(pa.array(list(self._ids)))
        non_start_indices = np.setdiff1d(np.arange(len(data)), offsets)
        separable[data[non_start_indices - 1], data[non_start_indices]] = False
        return separable.ravel()

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        return self._separable[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def _surface_table(self, pieces: list[str]) -> pa.Array:
        """Return the decoded bytes of every id in mid-text position, followed by those in leading position."""
        interior = [piece.replace(SPACE_MARK, " ").encode() for piece in pieces]
        leading = [
            self._library.decode([token_id]).encode() for token_id in range(len(pieces))
        ]
        for token_id in range(len(pieces)):
            if self._library.is_control(token_id) or self._library.is_unknown(token_id):
                interior[token_id] = leading[token_id]
        for byte, token_id in enumerate(self._byte_ids):
            interior[token_id] = leading[token_id] = bytes([byte])
        return pa.array(interior + leading, pa.large_binary())


def encode(
    docs: DataFrame, model_file: str, begin: bool = True, end: bool = True
) -> DataFrame:
    """Tokenise ``text`` into an ``ids`` column, with optional BOS and EOS ids. Null text is treated as empty."""
    get_model = _broadcast_model(docs, model_file)
    return docs.withColumn(
        "ids",
        map_slices(
            lambda texts: get_model().encode(texts, begin, end), col("text"), "binary"
        ),
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    Control ids and null values produce no text, and each invalid UTF-8 byte becomes U+FFFD.
    An out-of-vocabulary id fails the job.
    """
    get_model = _broadcast_model(df, model_file)
    return df.withColumn(
        "decoded", map_slices(lambda ids: get_model().decode(ids), col("ids"), "string")
    )


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Add both ``ids`` and ``decoded`` in one pass, to show which texts the model does not preserve."""
    get_model = _broadcast_model(docs, model_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_model().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_model().decode(ids)], ["ids", "decoded"]
        )

    return expand_struct(
        docs, map_slices(encode_and_decode, col("text"), "ids binary, decoded string")
    )


def _broadcast_model(
    df: DataFrame, model_file: str
) -> Callable[[], SentencePieceModel]:
    """Read and validate the model file on the driver, so executors do not need access to it."""
    content = Path(model_file).read_bytes()
    SentencePieceModel(content).check()
    return cache_per_worker(df.sparkSession, lambda: SentencePieceModel(content))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)
