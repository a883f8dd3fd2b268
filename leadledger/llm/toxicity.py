"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled clean text.

Unlabelled text is a mixture in which a known fraction, the class prior, is toxic. The risk on clean text is
therefore the risk on the mixture minus the prior times the risk on toxic text. A flexible model can
drive that estimate below zero by overfitting, so training reverses its gradient whenever it is negative
(Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).

Features are a binary bag of terms: lower-cased words and their stems. Terms are weighted more heavily
in short texts, but the length factor never falls below 1. A score depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    xxhash64,
)

from leadledger.llm.batches import (
    to_list_array,
    map_slices,
    run_indices,
    run_start_mask,
)
from leadledger.llm.columns import text_or_empty
from leadledger.llm.descent import minimize_adam, sigmoid
from leadledger.llm.stages import bounded_sample
from leadledger.llm.words import Words, hash_values, mix64
from leadledger.sources.workspace import scratch_scope

STEM_LENGTHS = (4, 6)
SHORT_TEXT_WORDS = 50

_FEATURES_SCHEMA = "terms array<long>, emphasis double"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and the size limits that bound memory usage."""

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    max_terms: int = 5_000
    min_evidence: float = (
        4.0  # log-likelihood ratio that a term is more frequent in toxic text
    )
    min_precision: float = (
        0.6  # estimated toxic fraction of the texts containing a term
    )
    penalty: float = 1e-4
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over term-presence features, with terms identified by their hashes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        term_lists, length_factors = _extract_features(texts, self.terms).flatten()
        weight_sums = np.bincount(
            term_lists.value_parent_indices(),
            self.weights[term_lists.values.to_numpy()],
            len(texts),
        )
        return sigmoid(self.bias + length_factors.to_numpy() * weight_sums)


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on bounded samples of the distinct ``text`` values of both inputs, treating nulls as empty.

    ``unlabelled`` must be representative of the whole corpus, including toxic text, and ``prior`` is its
    toxic fraction. If either input is empty, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be a share from 0 to 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)

    def sample_examples(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
        return bounded_sample(
            df.select(text_or_empty().alias("text")), size
        ).withColumn("positive", lit(is_positive))

    with scratch_scope():
        positive_examples = sample_examples(positives, config.max_positives, True)
        examples = positive_examples.union(
            sample_examples(unlabelled, config.max_unlabelled, False)
        )
        label_counts = dict(examples.groupBy("positive").count().collect())
        if len(label_counts) < 2:
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior)))
            )
        terms = _select_terms(
            examples, label_counts[True] / label_counts[False], prior, config
        )
        features = map_slices(
            lambda texts: _extract_features(texts, terms), col("text"), _FEATURES_SCHEMA
        )
        table = examples.select(
            "positive", xxhash64("text").alias("order"), inline(array(features))
        ).toArrow()

    params = _fit(
        table.sort_by([("order", "ascending"), ("positive", "ascending")]),
        len(terms),
        prior,
        config,
    )
    return ToxicityModel(terms, params[:-1], float(params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that ``text`` is toxic. Null and empty texts have no terms."""
    scores = map_slices(
        lambda texts: pa.array(model.probabilities(texts)), col("text"), "double"
    )
    return docs.withColumn("score", scores)


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the training gradient for each example's logit under the non-negative PU risk.

    False negatives incur the logistic loss. False positives incur the sigmoid loss, which is bounded,
    so a few memorised texts cannot cancel out the errors on all the others.
    """
    scores = sigmoid(logits)
    toxic_weight = prior * is_positive / is_positive.sum()
    clean_weight = ~is_positive / (~is_positive).sum() - toxic_weight
    clean_gradient = clean_weight * scores * (1 - scores)
    if clean_weight @ scores < 0:
        return -clean_gradient
    return clean_gradient - toxic_weight * (1 - scores)


def _fit(
    examples: pa.Table, num_terms: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Fit the model and return the term weights followed by the bias."""
    is_positive = examples["positive"].to_numpy()
    term_lists = examples["terms"].combine_chunks()
    text_indices = term_lists.value_parent_indices().to_numpy()
    term_indices = term_lists.flatten().to_numpy()
    length_factors = examples["emphasis"].to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = params[-1] + length_factors * np.bincount(
            text_indices, params[term_indices], len(is_positive)
        )
        logit_grads = risk_gradient(logits, is_positive, prior)
        weight_grads = (
            np.bincount(
                term_indices, (length_factors * logit_grads)[text_indices], num_terms
            )
            + config.penalty * params[:-1]
        )
        return np.append(weight_grads, logit_grads.sum())

    return minimize_adam(
        compute_gradient,
        np.append(np.zeros(num_terms), np.log(prior / (1 - prior))),
        config.steps,
        rate=0.1,
    )


def _select_terms(
    examples: DataFrame, size_ratio: float, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Select the terms most overrepresented in toxic versus unlabelled text, by log-likelihood ratio."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        words, hashes = _term_hashes(texts)
        terms = pc.unique(hashes[hashes != 0]).to_numpy()
        term_lists = _term_indices(words, hashes, terms)
        return pa.ListArray.from_arrays(
            term_lists.offsets, terms[term_lists.values.to_numpy()]
        )

    observed = col("seen")
    expected = (col("in_mixture") + 1) * size_ratio
    term_counts = (
        examples.select(
            "positive",
            explode(map_slices(extract_terms, col("text"), "array<long>")).alias(
                "term"
            ),
        )
        .groupBy("term")
        .agg(
            count_if("positive").alias("seen"),
            count_if(~col("positive")).alias("in_mixture"),
        )
    )
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    is_predictive = (observed > expected) & (
        prior * observed / expected >= config.min_precision
    )
    ranked_terms = term_counts.filter(
        is_predictive & (log_likelihood_ratio >= config.min_evidence)
    ).orderBy(log_likelihood_ratio.desc(), "term")
    return np.sort(ranked_terms.limit(config.max_terms).toArrow()["term"].to_numpy())


def _extract_features(texts: pa.Array, terms: np.ndarray) -> pa.StructArray:
    """Return the indices of the terms in each text and the length-based factor that scales their weights."""
    words, hashes = _term_hashes(texts)
    length_factors = 1 + 4 * SHORT_TEXT_WORDS / (SHORT_TEXT_WORDS + words.counts)
    return pa.StructArray.from_arrays(
        [_term_indices(words, hashes, terms), length_factors], ["terms", "emphasis"]
    )


def _term_hashes(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and a matrix with one column per distinct word: its hash, then its stem hashes (0 if too short)."""
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS)
    vocabulary = words.vocabulary.cast(pa.large_string())
    lengths = pc.utf8_length(vocabulary).to_numpy()
    stem_hashes = (
        mix64(hash_values(pc.utf8_slice_codeunits(vocabulary, 0, size)))
        * (lengths >= size)
        for size in STEM_LENGTHS
    )
    return words, np.stack([hash_values(vocabulary), *stem_hashes]).view(np.int64)


def _term_indices(words: Words, hashes: np.ndarray, terms: np.ndarray) -> pa.Array:
    """Return, for each text, the indices into ``terms`` of the distinct terms it contains."""
    positions = (
        pc.index_in(hashes.ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)[:, words.codes]
    )
    pair_keys = np.sort(
        (run_indices(words.counts) * len(terms) + positions)[positions >= 0]
    )
    text_indices, term_indices = np.divmod(
        pair_keys[run_start_mask(pair_keys)], max(len(terms), 1)
    )
    return to_list_array(
        term_indices, np.searchsorted(text_indices, np.arange(len(words.bounds)))
    )
