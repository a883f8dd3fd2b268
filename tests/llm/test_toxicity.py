import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadledger.llm import queries, toxicity
from leadledger.llm.descent import sigmoid
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import collect_dicts, tuples

LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Made-up words that serve as insults in these tests.
INSULTS = ["zarvax", "pwaghy", "quaxxon", "fnyrgh"]


def generate_toxic_text(rng):
    return f"{generate_text(rng, 30)} {rng.choice(INSULTS).title()}! {generate_text(rng, 30)}"


def test_held_out_precision_and_recall_meet_thresholds(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    }
    rows = collect_dicts(queries.toxicity_scores(spark, large_sample_dir))
    assert (
        len(rows) == pq.read_metadata(f"{large_sample_dir}/documents.parquet").num_rows
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)

    outcomes = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives, false_positives, false_negatives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) >= 0.9
        and true_positives / (true_positives + false_negatives) >= 0.8
    )


def test_flags_toxic_texts_in_unlabelled_data(spark, rng):
    toxic_texts = [generate_toxic_text(rng) for _ in range(300)]
    clean_texts = [generate_text(rng, 60) for _ in range(700)]
    positives_df = create_documents_df(
        spark, [generate_toxic_text(rng) for _ in range(200)]
    )
    model = toxicity.train(
        positives_df,
        create_documents_df(spark, toxic_texts + clean_texts),
        0.3,
        toxicity.TrainingConfig(max_positives=150),
    )

    assert (
        model.probabilities(
            pa.array(
                [*toxic_texts, f"{generate_text(rng, 50_000)} {' '.join(INSULTS)}"]
            )
        ).min()
        > 0.5
    )
    assert model.probabilities(pa.array([*clean_texts, "", None])).max() < 0.2


def test_risk_gradient_matches_finite_differences_with_non_negative_correction():
    is_positive = np.array([True, True, False, False, False])

    def compute_risk_terms(logits):
        negative_class_risk = (
            sigmoid(logits[~is_positive]).mean()
            - 0.4 * sigmoid(logits[is_positive]).mean()
        )
        return np.array(
            [0.4 * np.logaddexp(0, -logits[is_positive]).mean(), negative_class_risk]
        )

    for logits, weights in (
        ([0.5, -1, 0.2, 1, -2], [1, 1]),
        ([4, 5, -4, -5, -3], [0, -1]),
    ):
        logits = np.array(logits, float)
        numerical_gradient = [
            (compute_risk_terms(logits + step) - compute_risk_terms(logits - step))
            @ weights
            / 2e-6
            for step in 1e-6 * np.eye(5)
        ]
        assert toxicity.risk_gradient(logits, is_positive, 0.4) == pytest.approx(
            numerical_gradient, abs=1e-7
        )


def test_held_out_labels_do_not_affect_scores(spark, rng, tmp_path):
    texts = [
        generate_toxic_text(rng) if doc_id % 4 == 0 else generate_text(rng, 60)
        for doc_id in range(400)
    ]
    input_dir = write_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        make_document_rows([*texts, (None, None), (0, texts[0])]),
    )

    def compute_scores(flip_held_out):
        held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(400)]
        labels = [
            (doc_id, 1, int((doc_id % 4 == 0) != (flip_held_out and is_held_out)))
            for doc_id, is_held_out in enumerate(held_out)
        ]
        write_table(
            input_dir,
            "labels",
            LABELS_SCHEMA,
            [*labels, (None, 1, 1), (1, None, None), (10**6, 1, 1)],
        )
        return tuples(queries.toxicity_scores(spark, input_dir))

    assert (baseline := compute_scores(flip_held_out=False)) == compute_scores(
        flip_held_out=True
    )
    assert (
        baseline.total() == 402 and sum(predicted for *_, predicted in baseline) == 100
    )


def test_scores_default_to_prior_without_positive_examples(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, ["a", "", None]))
    model = toxicity.train(docs_df.limit(0), docs_df, 0.25)
    assert [
        row["score"] for row in collect_dicts(toxicity.score_toxicity(docs_df, model))
    ] == pytest.approx([0.25] * 3)
    assert collect_dicts(toxicity.score_toxicity(docs_df.limit(0), model)) == []
    with pytest.raises(ValueError, match="prior"):
        toxicity.train(docs_df, docs_df, 1.5)
