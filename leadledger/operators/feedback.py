"""Inputs to the next snapshot derived from the stored history, using both open and closed versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from leadledger.functions.rules import any_match, is_true, rule_flags
from leadledger.operators.joins import lookup_join, tiled_join
from leadledger.operators.relational import select_distinct
from leadledger.schemas import (
    CONTACT_KEY,
    FIRST_MATCH_COLUMN,
    LEAD_KEY,
    PAIR_KEY,
    RULE_FLAGS,
)


def ever_matched_contacts(history: DataFrame) -> DataFrame:
    """Return the keys of contacts that had a first match in any stored version."""
    return select_distinct(history.filter(FIRST_MATCH_COLUMN), CONTACT_KEY)


def filter_never_matched_contacts(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Keep contacts that never had a first match. Only these are eligible for a placeholder."""
    return contacts.join(ever_matched_contacts(history), list(CONTACT_KEY), "left_anti")


def ever_matched_leads(history: DataFrame) -> DataFrame:
    """Return the keys of leads that satisfied a match rule in any stored version."""
    return select_distinct(history.filter(any_match()), LEAD_KEY)


def filter_ever_matched_leads(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Keep leads that satisfied a match rule in any stored version."""
    return leads.join(ever_matched_leads(history), list(LEAD_KEY), "left_semi")


def ever_matched_pairs(history: DataFrame) -> DataFrame:
    """Return pairs that matched in any stored version, with a ``once_*`` flag per rule and ``first_matched_at``."""
    ever_matched_flags = [
        bool_or(is_true(flag)).alias(f"once_{rule}")
        for rule, flag in RULE_FLAGS.items()
    ]
    return (
        history.filter(any_match())
        .groupBy(*PAIR_KEY)
        .agg(*ever_matched_flags, F.min("valid_from").alias("first_matched_at"))
    )


def carry_forward(
    contacts: DataFrame, leads: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the :func:`ever_matched_pairs` whose normalised contact and lead still exist but no longer match any rule."""
    historical_pairs = ever_matched_pairs(history)
    existing_pairs = lookup_join(
        lookup_join(historical_pairs, contacts, CONTACT_KEY), leads, LEAD_KEY
    )
    return existing_pairs.filter(~any_match(*rule_flags().values())).select(
        *historical_pairs.columns
    )


def pairs_carried_by_lead(
    contacts: DataFrame, leads: DataFrame, history: DataFrame
) -> DataFrame:
    """Pair every previously matched lead with every contact of its business.

    The result is inherently a Cartesian product per business. ``plans.lead_carry`` uses counts to
    determine which businesses could publish it, and requests pairs only for those.
    """
    carried_leads = filter_ever_matched_leads(leads.select(*LEAD_KEY), history)
    return tiled_join(contacts.select(*CONTACT_KEY), carried_leads, ["business_id"])
