"""Detect and redact credentials in plain text and in arbitrarily nested encodings.

Each row is scanned independently and in full, so there is no shuffle and duplicate rows get the same
result. Null or empty text has no secrets. Offsets are in code points, and end offsets are exclusive.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadledger.llm.batches import map_slices
from leadledger.llm.columns import replace_text
from leadledger.llm.decoding import ENCODED_PATTERN, RecursiveDecoder

UNDECODED_KIND = "undecoded"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, encoded: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encoded": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports matches whose capture ``group`` has at least ``min_length`` characters.

    The pattern must be valid in both ``re`` and RE2.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0

    def find(self, text: str, values_only: bool = False) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span(self.group if values_only else 0)


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}", min_length=32),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    encoded: bool


@dataclass(frozen=True)
class SecretScanner:
    """Applies the rules to a text and to every layer that can be decoded from it.

    The decoding budget per text is ``max_expansion`` times its length, and at least ``min_budget``
    characters. Content that would exceed the budget is reported as a span of kind ``undecoded``.
    A span covers the full match, such as an assignment including its key, unless ``values_only`` is set.
    """

    rules: Sequence[SecretRule] = RULES
    max_expansion: int = 64
    min_budget: int = 1 << 20
    values_only: bool = False

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans of each text. A vectorised prefilter selects the texts to match or decode."""
        matches_by_row: list[dict[tuple[str, int, int], bool]] = [
            {} for _ in range(len(texts))
        ]
        for rule in self.rules:
            for row, text in _iter_matching_texts(texts, rule.pattern):
                matches_by_row[row].update(
                    {
                        (rule.kind, *span): False
                        for span in rule.find(text, self.values_only)
                    }
                )
        for row, text in _iter_matching_texts(texts, ENCODED_PATTERN):
            matches_by_row[row] = (
                dict.fromkeys(self._encoded_secrets(text), True) | matches_by_row[row]
            )

        kind_order = [*(rule.kind for rule in self.rules), UNDECODED_KIND]
        spans_by_row = (
            [Span(*match, encoded) for match, encoded in matches.items()]
            for matches in matches_by_row
        )
        return [
            sorted(
                spans,
                key=lambda span: (span.start, kind_order.index(span.kind), span.end),
            )
            for spans in spans_by_row
        ]

    def _encoded_secrets(self, text: str) -> Iterator[tuple[str, int, int]]:
        decoder = RecursiveDecoder(
            text, max(self.min_budget, self.max_expansion * len(text))
        )
        for layer in decoder:
            for rule in self.rules:
                yield from (
                    (rule.kind, *layer.source(*span))
                    for span in rule.find(layer.text, self.values_only)
                )
        yield from ((UNDECODED_KIND, *span) for span in decoder.unfinished)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add or replace ``secrets``, an array of spans with ``kind``, ``start``, ``end`` and an ``encoded`` flag.

    Spans are sorted by start offset, then by rule, and may overlap. A span found in a decoded layer
    covers the source characters it was decoded from, which for base64 is the whole encoded run.
    """
    spans = map_slices(
        lambda texts: pa.array(scanner.scan(texts), _SPANS_ARROW_TYPE),
        col("text"),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous run of secret values in ``text`` with a single placeholder.

    Assignment keys are preserved, no rows are dropped, and null text stays null.
    """
    scanner = replace(scanner, values_only=True)

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = scanner.scan(texts)
        redacted = [
            _redact_spans(texts[row].as_py(), spans, placeholder)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, spans_by_row), pa.bool_()),
            pa.array(redacted, texts.type),
        )

    return replace_text(docs, map_slices(redact_batch, col("text"), "string"))


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True
    )


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
