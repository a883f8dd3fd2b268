from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leadledger.llm import near_duplicates, queries
from leadledger.llm.bag_minhash import (
    Bags,
    cross_similarities,
    paired_similarities,
    signatures,
)
from leadledger.llm.near_duplicates import (
    SimilarityConfig,
    _spanning_forest,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, tuples


def shingles(text):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    bags, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and jaccard_similarity(bags[a], bags[b]) >= 0.8:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return Counter(enumerate(labels))


@pytest.mark.parametrize(
    "one, other",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3, 1], [5, 1]),
        ([7, 2, 9], [6, 8, 1]),
        ([1_000_000, 5], [700_000, 90_000]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    weights = np.array([one, other] * 40)
    text_idx, shingle_idx = np.nonzero(weights)
    shingle_hashes = np.random.default_rng(0).integers(
        0, 2**64, (40, len(one)), dtype=np.uint64
    )
    minhashes = signatures(
        Bags(
            len(weights),
            text_idx,
            shingle_hashes[text_idx // 2, shingle_idx],
            weights[text_idx, shingle_idx],
        ),
        256,
    )

    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    estimates = (minhashes[::2] == minhashes[1::2]).mean(axis=1)
    std_error = (expected * (1 - expected) / 256) ** 0.5
    assert estimates.mean() == pytest.approx(expected, abs=4 * std_error / 40**0.5)
    assert estimates.std() == pytest.approx(std_error, rel=0.4)


def test_signature_is_independent_of_other_texts_in_batch(texts):
    batch_signatures = signatures(Bags.of(pa.array(texts * 3), 5), 160)
    for i in (0, 1, len(texts) - 3, len(texts) - 1):
        single_signature = signatures(Bags.of(pa.array([texts[i]]), 5), 160)
        assert (batch_signatures[i :: len(texts)] == single_signature).all()


def test_similarities_count_repeated_shingles(rng):
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    bags = Bags.of(pa.array(texts), 5)
    shingle_counts = list(map(shingles, texts))
    expected = np.array(
        [
            [jaccard_similarity(left, right) for right in shingle_counts[20:]]
            for left in shingle_counts[:20]
        ]
    )
    assert (cross_similarities(bags, 20) == expected).all()
    assert (paired_similarities(bags) == expected.diagonal()).all()


def test_corpus_clusters_match_brute_force(spark, corpus_dir, texts):
    assert tuples(queries.duplicate_classes(spark, corpus_dir)) == brute_force_clusters(
        texts
    )


def generate_near_duplicate_texts(rng):
    """Generate variants on both sides of the threshold, a chain of edits, and unrelated texts with shared boilerplate."""
    originals = [generate_text(rng, 150) for _ in range(4)]
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 4))
        for original in originals
        for _ in range(25)
    ]
    texts.append(generate_text(rng, 150))
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    boilerplate = generate_text(rng, 100)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 40))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_borderline_and_transitive_clusters_match_brute_force(spark, rng):
    texts = generate_near_duplicate_texts(rng)
    assert tuples(
        cluster_near_duplicates(create_documents_df(spark, texts))
    ) == brute_force_clusters(texts)


def test_single_lsh_bucket_split_into_many_tiles_matches_brute_force(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "signatures",
        lambda bags, size: np.zeros((bags.size, size), np.uint32),
    )
    texts = generate_near_duplicate_texts(rng)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(bands=1, tile_bytes=20_000)
    )
    assert tuples(clusters_df) == brute_force_clusters(texts)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark, rng):
    common_text, unique_text, repeated_text, same_id_text = (
        generate_text(rng, 200) for _ in range(4)
    )
    rows = [(doc_id, common_text) for doc_id in range(100, 1500)] + [
        (None, common_text)
    ]
    rows += [
        (doc_id, apply_random_edits(rng, common_text, 1))
        for doc_id in range(1500, 2500)
    ]
    rows += [
        (None, unique_text),
        (7, repeated_text),
        (7, repeated_text),
        (7, same_id_text),
        (8, None),
        (9, ""),
        (10, " \n"),
    ]
    expected = [
        (100, common_text),
        (None, unique_text),
        (7, repeated_text),
        (7, same_id_text),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert tuples(deduplicated_df) == tuples(
        with_conflicting_columns(create_documents_df(spark, expected))
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_dicts(
            cluster_near_duplicates(
                with_conflicting_columns(create_documents_df(spark, []))
            )
        )
        == []
    )


def test_spanning_forest_is_independent_of_row_order(rng):
    originals = [generate_text(rng, 300) for _ in range(3)]
    members = [
        {"component": f"c{i}", "text": apply_random_edits(rng, originals[i % 3], 1)}
        for i in range(12)
    ]
    rows = [
        {**member, "probing": is_probe}
        for member in members
        for is_probe in (True, False)
    ]
    forests = [
        _spanning_forest(
            pa.Table.from_pylist(rng.sample(rows, len(rows))), SimilarityConfig()
        )
        for _ in range(5)
    ]
    assert len(forests[0]) == 9 and all(forest == forests[0] for forest in forests)
