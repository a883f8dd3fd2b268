"""Rank the leads of each contact and the contacts of each lead.

These functions read their input more than once, so materialize it first.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from leadledger.functions.rules import any_match
from leadledger.operators.joins import lookup_join
from leadledger.operators.matching import lead_sort_key
from leadledger.operators.ordered import apply_with_skew_handling, with_position
from leadledger.schemas import CONTACT_KEY, FIRST_MATCH_COLUMN, LEAD_KEY


def buyer_sort_key() -> Column:
    """Return a struct that sorts contacts by first invoice date (nulls last), then by id."""
    return struct(
        col("first_invoice_date").isNull().alias("no_sale"),
        "first_invoice_date",
        "contact_id",
    )


def lead_order(pairs: DataFrame) -> DataFrame:
    """Add ``lead_order``, the lead's rank within its contact (earliest first), and the ``matching_leads`` count."""

    def rank_leads(df: DataFrame, sliced: bool) -> DataFrame:
        ranked = with_position(df, CONTACT_KEY, lead_sort_key(), "lead_order", sliced)
        if sliced:
            lead_counts = df.groupBy(*CONTACT_KEY).agg(
                count("*").alias("matching_leads")
            )
            return lookup_join(ranked, lead_counts, CONTACT_KEY)
        return ranked.withColumn(
            "matching_leads", count("*").over(Window.partitionBy(*CONTACT_KEY))
        )

    return apply_with_skew_handling(rank_leads, CONTACT_KEY, pairs)


def add_contact_order(contacts: DataFrame) -> DataFrame:
    """Add ``contact_first_invoice_order``: the contact's rank within its business, earliest buyer first."""
    return _add_row_number(
        contacts, ["business_id"], buyer_sort_key(), "contact_first_invoice_order"
    )


def add_matched_order(pairs: DataFrame) -> DataFrame:
    """Add ``matched_order``: the contact's rank among the contacts paired with the lead, earliest buyer first."""
    return _add_row_number(pairs, LEAD_KEY, buyer_sort_key(), "matched_order")


def add_match_order_contact(pairs: DataFrame) -> DataFrame:
    """Add ``match_order_contact`` to flagged pairs, ranking a contact's matching leads by time and unmatched leads last."""
    is_match = any_match()
    matched_lead_time = when(is_match, col("lead_created_at"))
    order = struct(
        (~is_match).alias("unmatched"),
        matched_lead_time.isNull().alias("undated"),
        matched_lead_time.alias("at"),
        "lead_id",
    )
    return _add_row_number(pairs, CONTACT_KEY, order, "match_order_contact")


def get_first_lead_ids(pairs: DataFrame) -> DataFrame:
    """Return the id of the earliest lead for each contact in the matching ``pairs``."""
    return pairs.groupBy(*CONTACT_KEY).agg(
        F.min(lead_sort_key())["lead_id"].alias("first_lead_id")
    )


def flag_first_match(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join pairs to ``contacts`` and flag the pair whose lead is the contact's ``first_lead_id``."""
    is_first = col("lead_id").eqNullSafe(col("first_lead_id"))
    return (
        lookup_join(pairs, contacts, CONTACT_KEY)
        .withColumn(FIRST_MATCH_COLUMN, is_first)
        .drop("first_lead_id")
    )


def _add_row_number(
    df: DataFrame, group: Sequence[str], order: Column, name: str
) -> DataFrame:
    return apply_with_skew_handling(
        partial(with_position, group=group, order=order, name=name), group, df
    )
