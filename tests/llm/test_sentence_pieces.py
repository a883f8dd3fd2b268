import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from leadledger.llm import queries, sentence_pieces
from leadledger.llm.backtracking import BacktrackingEncoder
from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import collect_dicts, tuples


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return sentence_pieces.SentencePieceModel(Path(model_file).read_bytes())


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(text, scores):
    tokens = list(text)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in scores
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abc", max_size=40),
)
def test_backtracking_matches_reference_bpe_for_any_vocabulary(scores, text):
    assert BacktrackingEncoder(scores).split(text) == reference_bpe_merge(text, scores)


def test_corpus_round_trip_matches_sentencepiece(spark, corpus_dir, texts, library):
    for row, text in zip(
        collect_dicts(queries.piece_round_trips(spark, corpus_dir).orderBy("doc_id")),
        texts,
        strict=True,
    ):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(packed(ids)).hexdigest()
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        )


def test_encoding_repeated_spaces_and_random_pieces_matches_sentencepiece(
    model, library
):
    rng = random.Random(2)
    texts = [" " * count + suffix for count in range(70) for suffix in ("", "x", "\n")]
    texts += [
        "".join(library.id_to_piece(rng.choices(range(259, len(library)), k=12)))
        for _ in range(3000)
    ]
    assert model.encode(pa.array(texts), begin=False, end=False).to_pylist() == list(
        map(packed, library.encode(texts))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_encoding_arbitrary_text_matches_sentencepiece(model, library, texts):
    expected = library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
    assert model.encode(pa.array(texts)).to_pylist() == list(map(packed, expected))


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(3)
    edge_case_ids = [
        0,
        1,
        2,
        *library.piece_to_id(
            ["▁", "▁▁", "▁a", "a", "<0x20>", "<0xE2>", "<0x96>", "<0x81>", "<0xC3>"]
        ),
    ]
    rows = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(5000)]
    rows += [
        rng.choices(range(upper_bound), k=9)
        for upper_bound in (300, len(library))
        for _ in range(2000)
    ]
    assert model.decode(pa.array(map(packed, rows))).to_pylist() == [
        library.decode(ids) if ids else "" for ids in rows
    ]


@pytest.mark.parametrize("ids", [packed([10**6]), b"\x01\x00\x00"])
def test_decode_rejects_out_of_range_and_malformed_ids(model, ids):
    with pytest.raises(ValueError, match="32-bit"):
        model.decode(pa.array([ids]))


def test_encode_and_decode_work_as_separate_transformations(spark, model_file):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, " a  b\n😀"), (1, None), (1, None)])
    )
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(docs_df, model_file, end=False), model_file
    )
    assert tuples(decoded_df.select("decoded", "rank")) == {
        (" a  b\n😀", "mine"): 1,
        ("", "mine"): 2,
    }
    assert collect_dicts(sentence_pieces.round_trip(docs_df.limit(0), model_file)) == []
