"""Exact byte-pair encoding (BPE) by backtracking, without applying merges to the whole text.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is the BPE
encoding of its own characters, so each text has exactly one such sequence. The encoder searches
for it from left to right, trying the longest token first and backtracking when no candidate fits.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 17


class BacktrackingEncoder:
    """Tokenizer equivalent to repeatedly merging the highest-scoring adjacent pair, leftmost first on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Tokenize the text. Each out-of-vocabulary character becomes its own token."""
        candidates = self._matches(text)
        text_len = len(text)
        is_compatible = self._compatible
        failed_bitset = bytearray(text_len // 8 + 1)
        tokens, pos = [""], 0
        while pos < text_len:
            if not candidates[pos]:
                # Only one valid sequence reaches this position, so no other path needs to retry it.
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                pos -= len(tokens.pop())
                continue
            token = candidates[pos].pop()
            end = pos + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                pos = end
        return tokens[1:]

    def _matches(self, text: str) -> list[list[str]]:
        """Return the candidate tokens that start at each position, longest last."""
        tokens_by_start = [[char] for char in text]
        for end_index, (offset, token) in self._automaton.iter(text):
            if offset:
                tokens_by_start[end_index - offset].append(token)
        return tokens_by_start

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on two tokens' characters reproduces those tokens. ``left`` is empty for the first token."""
        get_score = self._scores.get
        parts = [*left, *right]
        pair_scores = [get_score(a + b, -inf) for a, b in pairwise(parts)]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            index = pair_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -inf
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(parts[index] + parts[index + 1], -inf)
        return parts == ([left, right] if left else [right])
