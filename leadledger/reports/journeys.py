"""Conversion path and attribution reports over each contact's sequence of lead types."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from leadledger.functions.times import utc_day
from leadledger.operators.joins import tiled_join
from leadledger.operators.match_keys import MATCH_KEY, join_on_match_keys
from leadledger.operators.ordered import apply_with_skew_handling, with_previous
from leadledger.operators.pair_counts import LabelColumns, find_shared_keys
from leadledger.operators.relational import union_all
from leadledger.schemas import CONTACT_KEY, LEAD_KEY
from leadledger.sources.workspace import materialize

MISSING_LEAD_TYPE = "(none)"
PATH_SEPARATOR = " > "

_JOURNEY_KEY = (*CONTACT_KEY, "buyer", "contacts")
_BUYER_COUNT_EXPR = "sum(if(buyer, contacts, 0))"
_TOUCHPOINT_ORDER = ("lead_created_at", "lead_id")
_EPSILON = 1e-9


def build_touchpoints(
    contacts: DataFrame, leads: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Return each contact's dated matching leads, up to and including the first sale date for a ``buyer``.

    Contacts with the same match keys and first sale date have identical journeys. Each journey is
    returned once, under the minimum contact id, with the number of contacts in ``contacts``.
    """
    dated_leads = leads.where("lead_created_at IS NOT NULL").fillna(
        {"lead_type": MISSING_LEAD_TYPE}
    )
    shared_keys = materialize(
        find_shared_keys(
            contacts, dated_leads, LabelColumns(lead=["lead_created_at", "lead_type"])
        )
    )
    lead_keys = shared_keys.where("NOT is_contact").selectExpr(
        *MATCH_KEY, "id AS lead_id", "lead_created_at", "lead_type"
    )
    journeys = materialize(
        _prune_redundant_keys(
            shared_keys.where("is_contact").selectExpr(*MATCH_KEY, "id AS contact_id"),
            lead_keys,
        )
        .join(first_sales, list(CONTACT_KEY), "left")
        .groupBy("business_id", "keys", "first_invoice_date")
        .agg(F.min("contact_id").alias("contact_id"), count("*").alias("contacts"))
        .select(
            *CONTACT_KEY, "contacts", "first_invoice_date", explode("keys").alias("key")
        )
    )
    is_buyer = col("first_invoice_date").isNotNull()
    return materialize(
        tiled_join(journeys, lead_keys, MATCH_KEY)
        .where(~is_buyer | (utc_day("lead_created_at") <= col("first_invoice_date")))
        .select(
            *CONTACT_KEY,
            *_TOUCHPOINT_ORDER,
            "lead_type",
            is_buyer.alias("buyer"),
            "contacts",
        )
        .distinct()
    )


def lead_paths(touchpoints: DataFrame) -> DataFrame:
    """Count contacts and buyers per ``path`` in the output of :func:`build_touchpoints`.

    A path lists the lead types in chronological order, with consecutive duplicates collapsed.
    """
    sorted_touchpoints = sort_array(
        collect_list(struct(*_TOUCHPOINT_ORDER, "lead_type"))
    )
    return (
        _collapse_consecutive_touchpoints(touchpoints)
        .groupBy(*_JOURNEY_KEY)
        .agg(array_join(sorted_touchpoints["lead_type"], PATH_SEPARATOR).alias("path"))
        .groupBy("business_id", "path")
        .agg(
            F.sum("contacts").alias("contacts"), expr(_BUYER_COUNT_EXPR).alias("buyers")
        )
    )


def markov_attribution(touchpoints: DataFrame) -> DataFrame:
    """Compute each lead type's removal effect on the conversion probability in a first-order Markov chain."""
    steps = _collapse_consecutive_touchpoints(touchpoints)
    transitions = steps.selectExpr(
        "business_id", "previous.lead_type AS origin", "lead_type AS target", "contacts"
    )
    last_touchpoints = touchpoints.groupBy(*_JOURNEY_KEY).agg(
        max_by("lead_type", struct(*_TOUCHPOINT_ORDER)).alias("origin")
    )
    transition_counts = (
        union_all([transitions, last_touchpoints.drop("contact_id")])
        .groupBy("business_id", "origin", "target")
        .agg(F.sum("contacts").alias("moves"), expr(_BUYER_COUNT_EXPR).alias("sales"))
    )
    effect = 1 - try_divide("chance_without", "sale_chance")
    return _compute_removal_probabilities(transition_counts).withColumn(
        "removal_effect", when(effect < _EPSILON, 0.0).otherwise(effect)
    )


def _prune_redundant_keys(contact_keys: DataFrame, lead_keys: DataFrame) -> DataFrame:
    """Return each contact's sorted ``keys``, dropping any whose leads are covered by one of its more frequent keys."""
    lead_keys_with_counts = join_on_match_keys(
        lead_keys, lead_keys.groupBy(*MATCH_KEY).count()
    )
    most_frequent_key = F.max(struct("count", "key")).over(
        Window.partitionBy(*LEAD_KEY)
    )["key"]
    covering_keys = (
        lead_keys_with_counts.withColumn("cover", most_frequent_key)
        .groupBy(*MATCH_KEY)
        .agg(expr("if(min(cover) = max(cover), min(cover), key) AS cover"))
    )
    required_keys_expr = "filter(own, item -> item.cover = item.key OR NOT array_contains(own.key, item.cover))"
    return (
        join_on_match_keys(contact_keys, covering_keys)
        .groupBy(*CONTACT_KEY)
        .agg(collect_set(struct("key", "cover")).alias("own"))
        .selectExpr(*CONTACT_KEY, f"sort_array({required_keys_expr}.key) AS keys")
    )


def _collapse_consecutive_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """Keep only touchpoints whose lead type differs from that of the ``previous`` touchpoint."""
    add_previous = partial(
        with_previous, group=CONTACT_KEY, order=[*_TOUCHPOINT_ORDER, "lead_type"]
    )
    return apply_with_skew_handling(add_previous, CONTACT_KEY, touchpoints).where(
        "lead_type IS DISTINCT FROM previous.lead_type"
    )


def _compute_removal_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Solve each business's Markov chain for the conversion probability with and without each lead type.

    The input has one row per pair of lead types, regardless of the number of journeys.
    A null ``origin`` marks the start of a journey and a null ``target`` marks its end.
    """

    def solve_chain(counts: pd.DataFrame) -> pd.DataFrame:
        lead_types = pd.Index(sorted(counts["origin"].dropna().unique()))
        origin_idx, target_idx = (
            lead_types.get_indexer(counts[column]) + 1
            for column in ("origin", "target")
        )
        num_states = len(lead_types) + 1
        outgoing_counts = np.bincount(origin_idx, counts["moves"], num_states)
        sale_counts = np.bincount(origin_idx, counts["sales"], num_states)
        transition_matrix = np.zeros((num_states, num_states))
        transition_matrix[origin_idx, target_idx] = (
            counts["moves"] / outgoing_counts[origin_idx]
        )
        transition_matrix[:, 0] = 0

        def is_sale_reachable_without(removed_state: int) -> bool:
            visited = frontier = np.arange(num_states) == 0
            while frontier.any():
                frontier = transition_matrix[frontier].any(axis=0) & ~visited
                frontier[removed_state] = False
                visited = visited | frontier
            return sale_counts[visited].any()

        # Removing a lead type lowers the conversion probability by P(ever visiting it) * P(sale from that state).
        expected_visits = np.linalg.inv(np.eye(num_states) - transition_matrix)
        sale_prob = sale_counts.sum() / outgoing_counts[0]
        prob_without = np.maximum(
            sale_prob
            - expected_visits[0]
            / expected_visits.diagonal()
            * (expected_visits @ (sale_counts / outgoing_counts)),
            0,
        )
        for state in np.flatnonzero(prob_without < _EPSILON):
            prob_without[state] *= is_sale_reachable_without(state)
        business_id = counts["business_id"].iat[0]
        return pd.DataFrame(
            {
                "business_id": business_id,
                "lead_type": lead_types,
                "sale_chance": sale_prob,
                "chance_without": prob_without[1:],
            }
        )

    schema = "business_id string, lead_type string, sale_chance double, chance_without double"
    return transition_counts.groupBy("business_id").applyInPandas(solve_chain, schema)
