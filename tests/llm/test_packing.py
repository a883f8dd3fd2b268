import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from leadledger.llm import packing, queries, segments
from leadledger.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from leadledger.llm.pieces import split_into_pieces, build_text_encoder
from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import collect_dicts, create_df, tuples

LENGTHS_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"]
)
def encoder_and_library(request):
    tokenizer_json = Path(queries.tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return build_text_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_bin_packing(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (Counter([*unpacked, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(current_bin)
    return bins


def get_sequence_lengths(rows, capacity):
    """Return the length of each sequence, asserting that it fits the capacity and has no gaps or overlaps."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    assert max(map(sum, sequences.values())) <= capacity
    return list(map(sum, sequences.values()))


@settings(max_examples=400, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 8), max_size=8))
def test_best_two_fit_matches_reference_bin_packing(histogram):
    bins = [
        lengths
        for lengths, repeats in best_two_fit(histogram, 30)
        for _ in range(repeats)
    ]
    assert bins == reference_bin_packing(Counter(histogram).elements(), 30)


def test_best_two_fit_swaps_smallest_piece_for_pair_to_save_a_bin():
    assert list(best_two_fit({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 3, 3], 1),
    ]


FRAGMENTS = st.sampled_from(
    [*"aé中7 \n\t\u00a0\u2003.,", "The", "  ", "...", "'s", "<|endoftext|>"]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_segmented_encoding_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_cache_overflow_does_not_change_token_ids(texts, tokenizer_file, monkeypatch):
    monkeypatch.setattr(segments, "_SLOTS", 64)
    encoder = build_text_encoder(Path(tokenizer_file).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for text in [
        *texts[:20],
        *["x" * 23, "x" * 24, "x" * 25, "a\x00", "a", "😀" * 5, "\x01\x02" * 9] * 2,
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_corpus_is_split_correctly_and_packed_with_little_padding(
    spark, corpus_dir, texts, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        lengths = [(len(ids) - 1) % 1024 + 1] + [1024] * ((len(ids) - 1) // 1024)
        for piece, (length, end) in enumerate(zip(lengths, accumulate(lengths))):
            expected.append(
                (
                    doc_id,
                    piece,
                    end - length,
                    length,
                    zlib.crc32(ids[end - length : end]),
                )
            )

    rows = collect_dicts(queries.packed_pieces(spark, corpus_dir))
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    sequence_lengths = get_sequence_lengths(rows, 1024)
    assert (
        len(sequence_lengths)
        == len(reference_bin_packing([row["length"] for row in rows], 1024))
        <= 1.02 * sum(sequence_lengths) / 1024
    )


def test_packing_skewed_lengths_is_balanced_and_independent_of_partitioning(
    spark, settings, many_slices
):
    pieces_df = create_df(
        spark,
        LENGTHS_SCHEMA,
        [(i // 2, 0, 3 if i % 3 else 1 + i % 10) for i in range(900)],
    )
    packed_df = pack_pieces(pieces_df, 10)
    partition_sizes = Counter(
        row["task"]
        for row in collect_dicts(packed_df.withColumn("task", spark_partition_id()))
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1.5 * 900 / 8
    assert tuples(pack_pieces(pieces_df.repartition(5), 10)) == tuples(packed_df)
    with settings({"spark.sql.shuffle.partitions": 3}):
        assert sorted(
            get_sequence_lengths(collect_dicts(pack_pieces(pieces_df, 10)), 10)
        ) == sorted(get_sequence_lengths(collect_dicts(packed_df), 10))


def test_partition_count_scales_with_tokens_without_adding_sequences(
    spark, monkeypatch
):
    pieces_df = create_df(
        spark, LENGTHS_SCHEMA, [(doc_id, 0, 1 + doc_id % 9) for doc_id in range(900)]
    )
    expected = sorted(
        get_sequence_lengths(collect_dicts(pack_pieces(pieces_df, 10)), 10)
    )
    monkeypatch.setattr(packing, "_TASK_TOKENS", 150)
    rows = collect_dicts(
        pack_pieces(pieces_df, 10).withColumn("task", spark_partition_id())
    )
    assert len({row["task"] for row in rows}) == 900 * 5 // 150
    assert sorted(get_sequence_lengths(rows, 10)) == expected


def test_sequences_include_null_and_duplicate_documents(spark, tokenizer_file):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, None), (1, "a b c d e"), (1, "a b c d e")])
    )
    pieces_df = split_into_pieces(docs_df, tokenizer_file, end_id=2, capacity=4)
    sequences = collect_dicts(
        assemble_sequences(
            pack_pieces(pieces_df.withColumn("offset", pieces_df.start), 4)
        )
    )
    a, b, *rest = Tokenizer.from_file(tokenizer_file).encode("a b c d e").ids
    actual = sorted(
        (np.frombuffer(row["ids"], "<u4").tolist(), row["doc_ids"]) for row in sequences
    )
    assert actual == sorted(
        [([*rest, 2], [1]), ([*rest, 2], [1]), ([a, b, a, b], [1, 1]), ([2], [None])]
    )
    assert (
        collect_dicts(
            pack_pieces(split_into_pieces(docs_df.limit(0), tokenizer_file, 2))
        )
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(
                spark, LENGTHS_SCHEMA, [(1, 0, length) for length in (None, 0, 5, 11)]
            ),
            10,
        )
