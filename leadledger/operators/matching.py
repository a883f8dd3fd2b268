"""Match cleaned contacts to cleaned leads of the same business.

Only the first three functions enumerate pairs. The others aggregate the leads or contacts per match
key first, so their cost stays linear even when one value is shared by most records.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    struct,
    when,
)

from leadledger.functions.rules import DEFAULT_NUMBER_RULE, NumberRule
from leadledger.operators.joins import (
    TILE_COLUMN,
    filter_capacity,
    copartition_rare_keys,
    copartition_by_tile,
    join_sample,
    split_by_keys,
    tiled_join,
)
from leadledger.operators.match_keys import (
    MATCH_KEY,
    contact_keys,
    contact_values,
    rule_flag_columns,
    join_on_match_keys,
    lead_keys,
    get_lead_match_values,
    build_match_keys,
)
from leadledger.operators.relational import union_all
from leadledger.schemas import CONTACT_KEY, LEAD_KEY, PAIR_KEY, RULES
from leadledger.settings import BROADCAST_KEYS


def find_rule_matches(
    contacts: DataFrame,
    leads: DataFrame,
    contact_columns: Sequence[str] = (),
    lead_columns: Sequence[str] = (),
    rules: Collection[str] = RULES,
    numbers: NumberRule = DEFAULT_NUMBER_RULE,
) -> DataFrame:
    """Return one row per pair and matching rule, with the ids, the requested columns and the rule's bit as ``rules``."""
    number_rules = {"phone", "mobile"}.intersection(rules)
    text_rules = set(rules) - number_rules

    def build_text_keys(
        contacts: DataFrame, leads: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return (
            contact_keys(contacts, "contact_id", *contact_columns, rules=text_rules),
            lead_keys(leads, "lead_id", *lead_columns, rules=text_rules),
        )

    def build_number_values(
        contacts: DataFrame, leads: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return (
            contact_values(
                contacts,
                "contact_id",
                *contact_columns,
                rules=number_rules,
                numbers=numbers
            ),
            get_lead_match_values(
                leads, "lead_id", *lead_columns, rules=number_rules, numbers=numbers
            ),
        )

    samples = (join_sample(contacts), join_sample(leads))
    matches = []
    if text_rules:
        matches.append(
            tiled_join(
                *build_text_keys(contacts, leads), MATCH_KEY, build_text_keys(*samples)
            ).drop("key")
        )
    if number_rules:
        matches.append(
            _match_with_salted_join(
                copartition_by_tile(
                    *build_number_values(contacts, leads),
                    ["stem"],
                    build_number_values(*samples)
                ),
                numbers,
            )
        )
    return union_all(matches)


def match_pairs(
    contacts: DataFrame,
    leads: DataFrame,
    contact_columns: Sequence[str] = (),
    lead_columns: Sequence[str] = (),
    rules: Collection[str] = RULES,
    numbers: NumberRule = DEFAULT_NUMBER_RULE,
) -> DataFrame:
    """Return each contact-lead pair matching any of ``rules``, with the ids, the requested columns and the four flags."""
    return _aggregate_rule_flags(
        find_rule_matches(
            contacts, leads, contact_columns, lead_columns, rules, numbers
        )
    )


def match_lead_batch(
    contacts: DataFrame, leads: DataFrame, lead_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the same result as :func:`match_pairs`, optimized for a materialized batch of leads.

    If the batch's key count is small, its keys are broadcast and the contacts are not shuffled at all.
    Otherwise, if they fit in a Bloom filter, only the contact keys that pass the filter are shuffled.
    """
    contact_keys_df = contact_keys(contacts, "contact_id")
    lead_keys_df = lead_keys(leads, "lead_id", *lead_columns)
    lead_key_count = lead_keys_df.count()
    if lead_key_count <= BROADCAST_KEYS.of(leads.sparkSession):
        return _aggregate_rule_flags(
            contact_keys_df.join(broadcast(lead_keys_df), list(MATCH_KEY)).drop("key")
        )
    if lead_key_count > filter_capacity(leads.sparkSession):
        return match_pairs(contacts, leads, lead_columns=lead_columns)
    candidates, _ = split_by_keys(contact_keys_df, lead_keys_df, MATCH_KEY)
    return _aggregate_rule_flags(
        tiled_join(candidates, lead_keys_df, MATCH_KEY).drop("key")
    )


def _match_with_salted_join(values: DataFrame, numbers: NumberRule) -> DataFrame:
    """Pair contact and lead values that share a key. The contact list collected per key is bounded by the band size."""
    contact_struct = when(col("lead").isNull(), struct("contact", "rule"))
    return (
        build_match_keys(values, TILE_COLUMN, "rule", numbers=numbers)
        .withColumn(
            "holders",
            collect_list(contact_struct).over(
                Window.partitionBy(TILE_COLUMN, *MATCH_KEY)
            ),
        )
        .filter("lead IS NOT NULL")
        .select("business_id", "lead", inline("holders"))
        .selectExpr("business_id", "contact.*", "rule AS rules", "lead.*")
    )


def _aggregate_rule_flags(matches: DataFrame) -> DataFrame:
    pair_columns = [*PAIR_KEY, *matches.drop(*PAIR_KEY, "rules").columns]
    return (
        matches.groupBy(*pair_columns)
        .agg(bit_or("rules").alias("rules"))
        .select(*pair_columns, *rule_flag_columns())
    )


def lead_sort_key(*extra_columns: str) -> Column:
    """Return a struct that sorts leads by creation time (nulls last), then by id.

    It contains ``lead_created_at``, ``lead_id`` and ``extra_columns``, so its minimum is the first lead.
    """
    return struct(
        col("lead_created_at").isNull().alias("undated"),
        "lead_created_at",
        "lead_id",
        *extra_columns
    )


def get_first_lead_per_key(
    contacts: DataFrame, leads: DataFrame, *lead_columns: str
) -> DataFrame:
    """Return each contact key that matches a lead, with the key's ``rules`` and ``first_lead``."""
    first_lead_per_key = (
        lead_keys(leads, "lead_id", "lead_created_at", *lead_columns)
        .groupBy(*MATCH_KEY)
        .agg(F.min(lead_sort_key(*lead_columns)).alias("first_lead"))
    )
    return join_on_match_keys(contact_keys(contacts, "contact_id"), first_lead_per_key)


def get_first_leads(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Return one row per matched contact, with the id, type and creation time of its earliest lead."""
    return (
        get_first_lead_per_key(contacts, leads, "lead_type")
        .groupBy(*CONTACT_KEY)
        .agg(F.min("first_lead").alias("first"))
        .select(
            *CONTACT_KEY, "first.lead_id", "first.lead_type", "first.lead_created_at"
        )
    )


def find_matched_contacts(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Return one row per matched contact, with a flag per rule showing whether it matched any lead by that rule."""
    lead_keys_df = lead_keys(leads).distinct()
    return (
        join_on_match_keys(
            contact_keys(contacts, "contact_id"), lead_keys_df, "left_semi"
        )
        .groupBy(*CONTACT_KEY)
        .agg(bit_or("rules").alias("rules"))
        .select(*CONTACT_KEY, *rule_flag_columns())
    )


def prefilter_shared_keys(
    contacts: DataFrame, leads: DataFrame, *lead_columns: str
) -> DataFrame:
    """Return contact and lead keys, dropping most that occur on only one side. Each row has a contact id or a lead id.

    The keys of very frequent values are kept unfiltered, so that no single task has to buffer them.
    """

    def build_values(
        contacts: DataFrame, leads: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return contact_values(contacts, "contact_id"), get_lead_match_values(
            leads, "lead_id", *lead_columns
        )

    rare_values, hot_values = copartition_rare_keys(
        *build_values(contacts, leads),
        ["stem"],
        build_values(join_sample(contacts), join_sample(leads))
    )
    key_window = Window.partitionBy(TILE_COLUMN, *MATCH_KEY)
    on_both_sides = (count("contact").over(key_window) > 0) & (
        count("lead").over(key_window) > 0
    )
    shared_keys = (
        build_match_keys(rare_values, TILE_COLUMN)
        .withColumn("shared", on_both_sides)
        .filter("shared")
        .drop(TILE_COLUMN, "shared")
    )
    return shared_keys.unionByName(build_match_keys(hot_values)).select(
        *MATCH_KEY, "contact.*", "lead.*"
    )


def find_matched_leads(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the distinct ``LEAD_KEY`` values of the leads that match a contact."""
    contact_keys_df = contact_keys(contacts).select(*MATCH_KEY).distinct()
    return (
        join_on_match_keys(lead_keys(leads, "lead_id"), contact_keys_df, "left_semi")
        .select(*LEAD_KEY)
        .distinct()
    )
