"""Vectorised word tokenisation and window fingerprinting for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from leadledger.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    byte_view,
    positions_in_runs,
    run_indices,
)

WHITE_SPACE = b" \t\n\v\f\r"

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value, stable across machines."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, indexed consecutively across the batch."""

    bounds: np.ndarray  # text i spans word indices bounds[i] to bounds[i + 1]
    offsets: np.ndarray  # byte offset of each word within its own text
    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on runs of ASCII separators. A null text has no words."""
        data, text_bounds = byte_view(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])

        words = to_binary_array(
            data[in_word], sizes_to_offsets(inclusive_ends + 1 - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        offsets = starts - np.repeat(text_bounds[:-1], np.diff(bounds))
        return cls(bounds, offsets, words.indices.to_numpy(), words.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``size`` words within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        text_indices = run_indices(window_counts)
        return text_indices, self.bounds[text_indices] + positions_in_runs(
            window_counts
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word range, which depends only on the words in that range."""
        terms = hash_values(self.vocabulary)[self.codes] * _powers(
            GOLDEN_RATIO, len(self.codes)
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        inverse_powers = _powers(pow(GOLDEN_RATIO, -1, 1 << 64), len(prefix_sums))
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
