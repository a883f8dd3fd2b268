"""Word shingle multisets, weighted Jaccard similarity, and BagMinHash signatures.

The weighted Jaccard similarity of two multisets is the sum of the per-shingle minimum counts divided by
the sum of the maximum counts. Each component of two signatures matches with that probability (Ertl,
"BagMinHash: minwise hashing algorithm for weighted sets", 2018).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leadledger.llm.batches import (
    sizes_to_offsets,
    positions_in_runs,
    run_indices,
    run_start_mask,
)
from leadledger.llm.words import GOLDEN_RATIO, Words, mix64

_SIGNATURE_CELLS = 1 << 16
_MATRIX_COLUMNS = 2_048


@dataclass(frozen=True)
class Bags:
    """Sparse shingle counts for ``size`` texts, with one entry per (text, shingle) pair, sorted by text."""

    size: int
    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        """Count the shingles of ``shingle_words`` words. A shorter or null text yields a single shingle."""
        words = Words.of(texts)
        counts = np.maximum(words.counts - shingle_words + 1, 1)
        text_idx = run_indices(counts)
        starts = words.bounds[text_idx] + positions_in_runs(counts)
        shingles = words.fingerprints(
            starts, np.minimum(starts + shingle_words, words.bounds[text_idx + 1])
        )
        for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        run_starts = np.flatnonzero(run_start_mask(text_idx, shingles))
        return cls(
            len(texts),
            text_idx[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(text_idx)),
        )

    @property
    def masses(self) -> np.ndarray:
        """The number of shingles in each text, including duplicates."""
        return np.bincount(self.text, self.weight, self.size)

    def elements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each shingle occurrence.

        The hash includes the occurrence number, which converts each multiset into a set.
        """
        entry_idx = run_indices(self.weight)
        return self.text[entry_idx], self.shingle[entry_idx] + mix64(
            positions_in_runs(self.weight).astype(np.uint64)
        )


def signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Return the BagMinHash signatures as one row of 32-bit values per text."""
    chunk_size = max(1, _SIGNATURE_CELLS // num_components)
    results = [np.zeros((0, num_components), np.uint32)]
    for start in range(0, bags.size, chunk_size):
        entries = slice(*np.searchsorted(bags.text, [start, start + chunk_size]))
        size = min(chunk_size, bags.size - start)
        chunk = Bags(
            size,
            bags.text[entries] - start,
            bags.shingle[entries],
            bags.weight[entries],
        )
        results.append(_compute_signatures(chunk, num_components))
    return np.concatenate(results)


def paired_similarities(bags: Bags) -> np.ndarray:
    """Return the exact similarity of each text in the first half to its counterpart in the second half."""
    num_pairs = bags.size // 2
    text_idx, hashes = bags.elements()
    keys = hashes ^ mix64((text_idx % num_pairs).astype(np.uint64) * GOLDEN_RATIO)
    order = np.argsort(keys)
    overlap = np.bincount(
        text_idx[order][~run_start_mask(keys[order])] % num_pairs, minlength=num_pairs
    )
    return overlap / (bags.masses[:num_pairs] + bags.masses[num_pairs:] - overlap)


def cross_similarities(bags: Bags, num_probes: int) -> np.ndarray:
    """Return the exact similarity matrix of the first ``num_probes`` texts against the rest, using matrix products."""
    text_idx, hashes = bags.elements()
    common = np.intersect1d(
        hashes[text_idx < num_probes], hashes[text_idx >= num_probes]
    )
    is_common = np.isin(hashes, common)
    text_idx = text_idx[is_common]
    col_idx = np.searchsorted(common, hashes[is_common])

    overlap = np.zeros((num_probes, bags.size - num_probes))
    for start in range(0, len(common), _MATRIX_COLUMNS):
        in_chunk = (col_idx >= start) & (col_idx < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (bags.size, min(_MATRIX_COLUMNS, len(common) - start)), np.float32
        )
        incidence[text_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += incidence[:num_probes] @ incidence[num_probes:].T
    return overlap / (
        bags.masses[:num_probes, None] + bags.masses[num_probes:] - overlap
    )


def _compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Set each signature component to the hash of its earliest point that lies below the shingle's weight.

    Each shingle seeds a unit-rate Poisson process over time and weight, identical across texts.
    The process is split by a tree over the weight levels 1, 2, 3-4, 5-8 and so on: each branch is a
    Poisson process whose rate is its width, and random bits assign each point to a single level.
    Only branches that start below the weight are sampled, so a count of a million needs about twenty.
    A branch stops once its time exceeds the current minimum of every component of its text.
    """
    branch_counts = np.ceil(np.log2(bags.weight)).astype(np.int64) + 1
    entry_idx = run_indices(branch_counts)
    branch = positions_in_runs(branch_counts).astype(np.uint64)
    lower_bound = (np.uint64(1) << branch) >> 1
    width, residual = (
        np.maximum(lower_bound, 1),
        bags.weight[entry_idx].astype(np.uint64) - lower_bound,
    )
    text_idx, seed, elapsed = (
        bags.text[entry_idx],
        mix64(bags.shingle[entry_idx] + branch),
        np.zeros(len(entry_idx)),
    )

    # Points pack a float32 time in the high 32 bits and a hash in the low 32, so integer order is time order.
    min_points = np.full((bags.size, num_components), np.iinfo(np.uint64).max)
    num_drawn = 0
    while len(text_idx):
        counters = np.arange(
            num_drawn + 1,
            (num_drawn := num_drawn + 1 + num_drawn // 2) + 1,
            dtype=np.uint64,
        )
        time_bits = mix64(seed[:, None] + counters * GOLDEN_RATIO)
        mark_bits = mix64(time_bits)
        times = (
            elapsed[:, None]
            - np.cumsum(np.log(((time_bits >> 11) + 0.5) / 2.0**53), axis=1)
            / width[:, None]
        )
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | time_bits & 0xFFFFFFFF
        )

        below_weight = (mark_bits & (width[:, None] - 1)) < residual[:, None]
        flat_idx = text_idx[:, None] * num_components + (
            (mark_bits >> 32) * num_components >> 32
        ).astype(np.int64)
        np.minimum.at(min_points.ravel(), flat_idx[below_weight], points[below_weight])

        active = points[:, -1] >> 32 <= min_points.max(axis=1)[text_idx] >> 32
        text_idx, seed, width, residual, elapsed = (
            values[active] for values in (text_idx, seed, width, residual, times[:, -1])
        )
    return min_points.astype(np.uint32)
