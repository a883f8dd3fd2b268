"""Unsupervised estimation of match rule weights.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969): pairs are a mixture of
matches (same person) and non-matches, and the four flags are conditionally independent given the class.
The model needs only the counts of the 16 agreement patterns, and is fitted by expectation-maximization (EM).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadledger.operators.relational import total
from leadledger.schemas import FLAG_COLUMNS, RULE_FLAGS

_MAX_ITERATIONS = 100_000
_TOLERANCE = 1e-9


def estimate_rule_weights(agreement_counts: DataFrame) -> DataFrame:
    """Fit the mixture to the output of ``pair_counts.count_agreement_patterns`` and return one row per rule.

    ``m`` and ``u`` are the probabilities that the rule holds for matches and non-matches, ``weight`` is
    log2(m / u), and ``same_share`` is the proportion of matches. The result is empty if there are no pairs.
    """
    pattern_counts = agreement_counts.groupBy(*FLAG_COLUMNS).agg(total("pairs"))
    cells = np.array(sorted(map(tuple, pattern_counts.collect())), dtype=float).reshape(
        -1, len(FLAG_COLUMNS) + 1
    )
    (same_share, _), (m, u) = fit_mixture(cells[:, :-1], cells[:, -1])
    weights = pa.table(
        {
            "rule": list(RULE_FLAGS),
            "same_share": [same_share] * len(m),
            "m": m,
            "u": u,
            "weight": np.log2(m / u),
        }
    )
    return agreement_counts.sparkSession.createDataFrame(
        weights if len(cells) else weights.slice(0, 0)
    )


def fit_mixture(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two class priors, smaller first, and the per-class flag probabilities, with add-one smoothing.

    EM is initialized by labeling a pair as a match if and only if any flag is true; each iteration improves that fit.
    """
    has_true_flag = patterns.any(axis=1)
    responsibilities = np.array([has_true_flag, ~has_true_flag], dtype=float)
    prev_estimates = None
    for _ in range(_MAX_ITERATIONS):
        class_counts = responsibilities @ counts
        priors = (class_counts + 1) / (counts.sum() + 2)
        flag_probs = ((responsibilities * counts) @ patterns + 1) / (
            class_counts[:, None] + 2
        )
        estimates = np.append(priors, flag_probs)
        if prev_estimates is not None and np.allclose(
            estimates, prev_estimates, rtol=_TOLERANCE, atol=0
        ):
            break
        prev_estimates = estimates
        joint_probs = priors[:, None] * np.where(
            patterns, flag_probs[:, None], 1 - flag_probs[:, None]
        ).prod(axis=2)
        responsibilities = joint_probs / joint_probs.sum(axis=0)
    order = np.argsort(priors, kind="stable")
    return priors[order], flag_probs[order]
