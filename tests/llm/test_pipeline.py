from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from leadledger.llm import queries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    apply_random_edits,
    generate_text,
    write_table,
)
from tests.support import collect_dicts


def test_pipeline_applies_all_stages_end_to_end(spark, rng, tmp_path):
    original, shared_passage, prefix, suffix, key_prefix, long_text, null_id_text = (
        generate_text(rng, n) for n in (200, 60, 80, 80, 40, 5000, 30)
    )
    # This is a fake access key for testing.
    access_key = "AKIA" + "MADEUP00" * 2
    rows = [
        (1, original),
        (1, original),
        (2, apply_random_edits(rng, original, 2)),
        (3, f"{prefix} {shared_passage}"),
        (4, f"{shared_passage}\n{suffix}"),
        (5, f"{key_prefix} {access_key}"),
        (6, generate_text(rng, 80).upper()),
        (7, None),
        (8, ""),
        (9, long_text),
        (None, null_id_text),
    ]
    pieces = collect_dicts(
        corpus_pipeline.run(
            spark,
            write_table(
                tmp_path, "documents", DOCUMENTS_SCHEMA, make_document_rows(rows)
            ),
        )
    )

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
    )
    expected = {
        1: original,
        3: f"{prefix} {shared_passage}",
        4: suffix,
        5: f"{key_prefix} [REDACTED]",
        9: long_text,
        None: null_id_text,
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected
    assert {token_ids[-1] for token_ids in token_ids_by_doc.values()} == {
        queries.END_OF_DOCUMENT_ID
    }


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        collect_dicts(
            corpus_pipeline.run(
                spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
            )
        )
        == []
    )
