import itertools
from collections import Counter, defaultdict

import pytest

from leadledger.queries.attribution import markov_attribution
from tests import brute_force
from tests.support import RUN_TIME, collect_dicts

START = object()
SALE = object()
NO_SALE = object()


def count_transitions_by_business(tables):
    first_sales = brute_force.first_sales(tables, RUN_TIME)
    transitions = defaultdict(lambda: defaultdict(Counter))
    for contact, leads in brute_force.find_matches(tables):
        sale_date = first_sales.get((contact["business_id"], contact["id"]))
        touchpoints = [
            lead
            for lead in leads
            if lead["created_at"]
            and (not sale_date or lead["created_at"].date() <= sale_date)
        ]
        lead_types = [
            "(none)" if lead["type"] is None else lead["type"] for lead in touchpoints
        ]
        if lead_types:
            journey = [
                START,
                *(lead_type for lead_type, _ in itertools.groupby(lead_types)),
                SALE if sale_date else NO_SALE,
            ]
            for from_state, to_state in itertools.pairwise(journey):
                transitions[contact["business_id"]][from_state][to_state] += 1
    return transitions


def compute_conversion_probability(transitions, removed_state=None):
    probabilities = defaultdict(float, {SALE: 1.0})
    for _ in range(500):
        for from_state, counts in transitions.items():
            if from_state != removed_state:
                probabilities[from_state] = (
                    sum(
                        probabilities[to_state] * count
                        for to_state, count in counts.items()
                    )
                    / counts.total()
                )
    return probabilities[START]


def test_removal_effects_match_iterative_markov_solution(spark, data_dir, tables):
    transitions = count_transitions_by_business(tables)
    actual = collect_dicts(markov_attribution(spark, data_dir))
    expected_states = [
        (business, state)
        for business in transitions
        for state in transitions[business]
        if state is not START
    ]
    assert Counter((row["business_id"], row["lead_type"]) for row in actual) == Counter(
        expected_states
    )

    for row in actual:
        chain = transitions[row["business_id"]]
        base_prob = compute_conversion_probability(chain)
        removal_prob = compute_conversion_probability(chain, row["lead_type"])
        assert row["sale_chance"] == pytest.approx(base_prob, rel=1e-9, abs=0)
        assert row["chance_without"] == pytest.approx(removal_prob, rel=1e-9, abs=0)
        assert row["removal_effect"] == (
            pytest.approx(1 - removal_prob / base_prob, abs=1e-9) if base_prob else None
        )
    assert {0.0, 1.0, None} < {row["removal_effect"] for row in actual}
