"""Queries that match contacts to leads, rank the links and build the snapshot."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leadledger.functions import keys, rules
from leadledger.operators import feedback, matching, pair_counts, ranking, snapshot
from leadledger.operators.invoices import attach_first_invoice
from leadledger.operators.joins import lookup_join
from leadledger.operators.match_keys import has_rule
from leadledger.operators.relational import conform_to_schema
from leadledger.queries import inputs
from leadledger.queries.inputs import RUN_TIME, load_contacts_and_leads
from leadledger.schemas import (
    CONTACT_KEY,
    FIRST_MATCH_COLUMN,
    FLAG_COLUMNS,
    LEAD_KEY,
    PAIR_KEY,
    SNAPSHOT_SCHEMA,
)
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import materialize


def contact_lead_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    businesses: list[str] | None = None,
) -> DataFrame:
    """Return each contact with its matching leads, first lead and first sale date, or a placeholder if unmatched."""
    return snapshot.build_snapshot(
        Sources.read(spark, data_dir).only(businesses), run_time
    )


def contactable_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the snapshot for contacts that have an email, phone or mobile."""
    return snapshot.build_snapshot(
        Sources.read(spark, data_dir),
        run_time,
        model=snapshot.SnapshotConfig(contactable_only=True),
    )


def union_branches(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the snapshot the next refresh would merge: matching pairs, carried-forward pairs and placeholders."""
    return snapshot.build_snapshot(
        Sources.read(spark, data_dir),
        run_time,
        inputs.load_stored_history(spark, data_dir),
    )


def conform_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform normalized contacts to the snapshot schema, filling missing columns with typed nulls."""
    return conform_to_schema(
        inputs.load_normalized_contacts(spark, data_dir), SNAPSHOT_SCHEMA
    )


def match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of contacts and active leads in the same business that match any rule, with a flag per rule."""
    return matching.match_pairs(*load_contacts_and_leads(spark, data_dir))


def email_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that have the same email."""
    return _find_pairs_by_rule(spark, data_dir, "email")


def name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs where the lead's name equals the contact's display name or its first and last name."""
    return _find_pairs_by_rule(spark, data_dir, "name")


def phone_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs where the lead's number matches the contact's phone."""
    return _find_pairs_by_rule(spark, data_dir, "phone")


def mobile_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs where the lead's number matches the contact's mobile."""
    return _find_pairs_by_rule(spark, data_dir, "mobile")


def suffix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact and lead phone numbers where one is a suffix of the other."""
    return _find_number_pairs(
        spark, data_dir, rules.suffix_match("contact_number", "lead_phone")
    )


def trunk_prefix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national-format contact numbers that match a lead's number after dropping a leading digit."""
    return _find_number_pairs(
        spark, data_dir, rules.trunk_prefix_match("contact_number", "lead_phone")
    )


def any_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored version with a flag for whether any rule matched."""
    return inputs.load_stored_history(spark, data_dir).select(
        *PAIR_KEY, "valid_from", rules.any_match().alias("matched")
    )


def contact_any_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact with per-rule and overall flags for whether it matches any lead."""
    contacts, leads = load_contacts_and_leads(spark, data_dir)
    contact_flags = contacts.select(*CONTACT_KEY).join(
        matching.find_matched_contacts(contacts, leads), list(CONTACT_KEY), "left"
    )
    return contact_flags.fillna(False).withColumn(
        "contact_any_match", rules.any_match()
    )


def all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contact's pairs with all active leads of its business, in total and per matching rule."""
    return pair_counts.count_pairs_per_contact(
        *load_contacts_and_leads(spark, data_dir)
    )


def all_pairs_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all contact-lead pairs, including non-matches, by business and rule agreement pattern."""
    return pair_counts.count_agreement_patterns(
        *load_contacts_and_leads(spark, data_dir)
    )


def lead_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each contact's matching leads by creation time, earliest first."""
    lead_columns = ["lead_type", "lead_created_at"]
    pairs = materialize(
        matching.match_pairs(
            *load_contacts_and_leads(spark, data_dir), lead_columns=lead_columns
        ).drop(*FLAG_COLUMNS)
    )
    return ranking.lead_order(pairs)


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching pairs, flagging the one with each contact's earliest lead."""
    pairs = materialize(
        matching.match_pairs(
            *load_contacts_and_leads(spark, data_dir), lead_columns=["lead_created_at"]
        )
    )
    return ranking.flag_first_match(pairs, ranking.get_first_lead_ids(pairs)).select(
        *PAIR_KEY, FIRST_MATCH_COLUMN
    )


def match_order_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each contact's links: current matches by lead creation time, then carried-forward links."""
    contacts, leads = load_contacts_and_leads(spark, data_dir)
    carried_pairs = feedback.carry_forward(
        contacts, leads, inputs.load_stored_history(spark, data_dir)
    ).select(*PAIR_KEY)
    matched_pairs = matching.match_pairs(
        contacts, leads, lead_columns=["lead_created_at"]
    )
    links = ranking.add_match_order_contact(
        materialize(matched_pairs.unionByName(carried_pairs, allowMissingColumns=True))
    )
    return links.select(
        *PAIR_KEY, rules.any_match().alias("matched"), "match_order_contact"
    )


def contact_first_invoice_order(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rank each lead's matching contacts by first invoice date, both within the business and per lead."""
    contacts, leads = load_contacts_and_leads(spark, data_dir)
    contact_invoice_dates = attach_first_invoice(
        contacts.select(*CONTACT_KEY), inputs.first_sales(spark, data_dir, run_time)
    )
    ranked_contacts = ranking.add_contact_order(materialize(contact_invoice_dates))
    pairs = materialize(
        lookup_join(
            matching.match_pairs(contacts, leads).select(*PAIR_KEY),
            ranked_contacts,
            CONTACT_KEY,
        )
    )
    return ranking.add_matched_order(pairs).select(
        *LEAD_KEY,
        "contact_id",
        "first_invoice_date",
        "contact_first_invoice_order",
        "matched_order",
    )


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously matched links that no longer match, which a refresh retains with all flags false."""
    return feedback.carry_forward(
        *load_contacts_and_leads(spark, data_dir),
        inputs.load_stored_history(spark, data_dir),
    )


def unmatched_placeholders(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return contacts with no current or historical lead match, along with their first sale date."""
    contacts, leads = load_contacts_and_leads(spark, data_dir)
    unmatched_contacts = contacts.join(
        matching.find_matched_contacts(contacts, leads), list(CONTACT_KEY), "left_anti"
    )
    placeholders = snapshot.select_placeholder_contacts(
        unmatched_contacts, leads, inputs.load_stored_history(spark, data_dir)
    )
    placeholder_keys = placeholders.select(
        *CONTACT_KEY, keys.surrogate_key(*CONTACT_KEY, lit("")).alias("surrogate_id")
    )
    return attach_first_invoice(
        placeholder_keys, inputs.first_sales(spark, data_dir, run_time)
    )


def _find_pairs_by_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return matching.find_rule_matches(
        *load_contacts_and_leads(spark, data_dir), rules=[rule]
    ).select(*PAIR_KEY)


def _find_number_pairs(spark: SparkSession, data_dir: str, arm: Column) -> DataFrame:
    contacts, leads = load_contacts_and_leads(spark, data_dir)
    rule_matches = matching.find_rule_matches(
        contacts,
        leads,
        ["contact_phone", "contact_mobile"],
        ["lead_phone"],
        ["phone", "mobile"],
    )
    is_phone_match = has_rule("phone")
    return rule_matches.select(
        *PAIR_KEY,
        when(is_phone_match, "phone").otherwise("mobile").alias("field"),
        when(is_phone_match, col("contact_phone"))
        .otherwise(col("contact_mobile"))
        .alias("contact_number"),
        "lead_phone",
    ).filter(arm)
