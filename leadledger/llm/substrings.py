"""Deduplicate passages that occur earlier in the corpus, using relative Lempel-Ziv parsing.

Each document is split into reference blocks, which are indexed by the fingerprints of their word
windows. A long factor can only come from a block that shares a window with the document, so the
index identifies the earlier blocks to join to each document. The document is then greedily
factorised against those blocks and its own prefix, and the long factors become duplicate spans.
Factors are verified against the actual words, so a fingerprint collision never removes anything.

Documents are ordered by ``doc_id``, with nulls last. Ties on a duplicate or null id are broken by the
text checksum. Rows with the same id and text are treated as one document and get the same result.
Null text has no words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    crc32,
    inline,
    lit,
    struct,
    transform,
)

from leadledger.llm.batches import sizes_to_offsets, map_slices, run_start_mask
from leadledger.llm.columns import (
    unique_column_name,
    let,
    text_or_empty,
    expand_struct,
    replace_text,
    split_words,
)
from leadledger.llm.stages import finish_stage
from leadledger.llm.window_index import BLOCK_KEY, DOCUMENT_KEY, link_earlier_blocks
from leadledger.llm.words import Words, mix64
from leadledger.operators.joins import lookup_join

_PARSED_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def find_repeated_passages(
    docs: DataFrame, window_size: int = 20, windows_per_block: int = 256
) -> DataFrame:
    """Flag every word in a sequence of ``window_size`` words that also starts earlier in the corpus.

    Adds or replaces ``n_words``, ``n_removed``, ``spans`` (word positions, end exclusive) and
    ``kept_text``, the text without the flagged words and their trailing whitespace. Duplicates are
    detected on the original input, before any removal. ``windows_per_block`` sets the block size
    and does not affect the result.
    """
    joined, references_col = _attach_reference_blocks(
        docs, window_size, windows_per_block
    )
    return expand_struct(joined, _factorize_column(references_col, window_size)).drop(
        references_col
    )


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 20, windows_per_block: int = 256
) -> DataFrame:
    """Remove repeated passages from ``text``, which may leave it empty. All rows and columns are preserved."""
    joined, references_col = _attach_reference_blocks(
        docs, window_size, windows_per_block
    )
    return replace_text(
        joined, _factorize_column(references_col, window_size)["kept_text"]
    ).drop(references_col)


def _document_key_columns() -> list[Column]:
    rank = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    checksum = (crc32(text_or_empty().cast("binary")) - 2**31).cast("int")
    return [rank.alias("rank"), checksum.alias("checksum")]


def _attach_reference_blocks(
    docs: DataFrame, window_size: int, windows_per_block: int
) -> tuple[DataFrame, str]:
    """Return the documents joined to their reference blocks, at most one per window, and the new column's name."""
    if min(window_size, windows_per_block) < 1:
        raise ValueError("Windows and blocks must not be empty")
    texts = docs.select(*_document_key_columns(), "text")
    links = finish_stage(link_earlier_blocks(texts, window_size, windows_per_block))
    blocks = finish_stage(
        _extract_linked_blocks(texts, links, window_size, windows_per_block)
    )

    key_col = unique_column_name(docs, "document")
    references_col = unique_column_name(docs, "references")
    references = (
        lookup_join(links, blocks, BLOCK_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("words").alias(references_col))
    )
    references = references.select(struct(*DOCUMENT_KEY).alias(key_col), references_col)
    join_condition = [
        key_expr == col(key_col)[name]
        for key_expr, name in zip(_document_key_columns(), DOCUMENT_KEY, strict=True)
    ]
    return (
        docs.join(finish_stage(references), join_condition, "left").drop(key_col),
        references_col,
    )


def _extract_linked_blocks(
    texts: DataFrame, links: DataFrame, window_size: int, windows_per_block: int
) -> DataFrame:
    """Return the words of each linked block. Blocks overlap so that every window is fully contained in one."""
    required_blocks = links.groupBy(*BLOCK_KEY[:2]).agg(
        collect_set("source_block").alias("blocks")
    )

    def slice_blocks(words: Column) -> Column:
        def build_block(block_index: Column) -> Column:
            content = concat_ws(
                " ",
                F.slice(
                    words,
                    block_index * windows_per_block + 1,
                    windows_per_block + window_size - 1,
                ),
            )
            return struct(block_index.alias("source_block"), content.alias("words"))

        return transform("blocks", build_block)

    source_docs = lookup_join(
        texts.toDF(*BLOCK_KEY[:2], "text"), required_blocks, BLOCK_KEY[:2]
    )
    return source_docs.select(
        *BLOCK_KEY[:2], inline(let(split_words(col("text")), slice_blocks))
    ).distinct()


def _factorize_column(references_col: str, window_size: int) -> Column:
    sequence = array_append(coalesce(references_col, array()), col("text"))
    return map_slices(
        lambda sequences: _factorize_batch(sequences, window_size),
        sequence,
        _PARSED_SCHEMA,
    )


def _factorize_batch(sequences: pa.Array, window_size: int) -> pa.StructArray:
    """Factorise the last text of each list (the document) against the reference texts before it."""
    texts = sequences.flatten()
    row_indices = sequences.value_parent_indices().to_numpy()
    doc_indices = sizes_to_offsets(sequences.value_lengths().to_numpy())[1:] - 1
    words = Words.of(texts)

    spans_by_row: list[list[tuple[int, int]]] = [[] for _ in doc_indices]
    for text_index, start, end in _iter_long_factors(
        words, row_indices, doc_indices, window_size
    ):
        spans = spans_by_row[row_indices[text_index]]
        spans.append(
            (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
        )

    has_duplicates = np.array([bool(spans) for spans in spans_by_row])
    deduplicated = [
        _remove_spans(texts[i].as_py(), words, i, spans_by_row[row_indices[i]])
        for i in doc_indices[has_duplicates]
    ]
    fields = {
        "n_words": words.counts[doc_indices],
        "n_removed": pa.array(
            [sum(end - start for start, end in spans) for spans in spans_by_row],
            pa.int64(),
        ),
        "spans": pa.array(spans_by_row, _SPANS_ARROW_TYPE),
        "kept_text": pc.replace_with_mask(
            texts.take(doc_indices), has_duplicates, pa.array(deduplicated, texts.type)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _iter_long_factors(
    words: Words, row_indices: np.ndarray, doc_indices: np.ndarray, window_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the text index, start and end of each factor of at least ``window_size`` words, left to right.

    A factor starts at the first window that has an earlier occurrence and extends while the words match.
    Parsing resumes at the first window that crosses its end, because a duplicate from another source may
    start inside the factor and would be too short to count if only its remainder were matched.
    """
    text_indices, starts = words.windows(window_size)
    keys = (
        words.fingerprints(starts, starts + window_size)
        ^ mix64(row_indices.astype(np.uint64))[text_indices]
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    first_seen = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))[codes]
    repeats = np.flatnonzero(
        (starts[first_seen] < starts)
        & (text_indices == doc_indices[row_indices[text_indices]])
    )
    repeat_starts = starts[repeats]

    i = 0
    while i < len(repeats):
        target, source = (
            words.codes[starts[w] : words.bounds[text_indices[w] + 1]]
            for w in (repeats[i], first_seen[repeats[i]])
        )
        length = _common_prefix_length(target, source)
        text_index = text_indices[repeats[i]]
        if length >= window_size:
            start = int(repeat_starts[i] - words.bounds[text_index])
            yield text_index, start, start + length
        i = np.searchsorted(
            repeat_starts, repeat_starts[i] + max(length - window_size, 0) + 1
        )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the common prefix length, comparing in chunks that double in size so short prefixes are cheap."""
    start, limit = 0, min(len(a), len(b))
    while start < limit:
        end = min(limit, 2 * start + 512)
        if len(mismatches := np.flatnonzero(a[start:end] != b[start:end])):
            return start + int(mismatches[0])
        start = end
    return limit


def _remove_spans(
    text: str, words: Words, text_index: int, spans: list[tuple[int, int]]
) -> str:
    data = text.encode()
    offsets = np.append(
        words.offsets[words.bounds[text_index] : words.bounds[text_index + 1]],
        len(data),
    )
    boundaries = [0, *offsets[np.ravel(spans)], len(data)]
    return b"".join(
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ).decode()
