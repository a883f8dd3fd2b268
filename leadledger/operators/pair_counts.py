"""Count contact-lead pairs exactly without generating the pairs.

A pair shares one match key per rule it satisfies. For any rule set, the pairs that satisfy every
rule in the set are those that share a *term*: a composite key with one match key per rule. The
pair count is the sum over terms of contact count times lead count. Inclusion-exclusion over the
fifteen rule sets then gives the pairs that satisfy at least one rule, or an exact set of rules. A
value shared by a million contacts and a million leads costs two million rows instead of a trillion.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from leadledger.functions.rules import DEFAULT_NUMBER_RULE, NumberRule
from leadledger.operators.joins import lookup_join
from leadledger.operators.match_keys import (
    MATCH_KEY,
    RULE_BITS,
    contact_keys,
    rule_flag_columns,
    has_rule,
    join_on_match_keys,
    lead_keys,
)
from leadledger.operators.relational import union_all
from leadledger.schemas import CONTACT_KEY, RULES

TERM_KEY = ("business_id", "rules", *(f"{rule}_key" for rule in RULE_BITS))

_ALL_RULES_MASK = sum(RULE_BITS.values())


@dataclass(frozen=True)
class LabelColumns:
    """Contact and lead columns to pass through with their match keys."""

    contact: Sequence[str] = ()
    lead: Sequence[str] = ()


def find_shared_keys(
    contacts: DataFrame,
    leads: DataFrame,
    labels: LabelColumns = LabelColumns(),
    rules: Collection[str] = RULES,
    numbers: NumberRule = DEFAULT_NUMBER_RULE,
) -> DataFrame:
    """Return the contact and lead match keys that occur on both sides.

    Each row has the ``business_id``, ``key``, ``is_contact``, the record's ``id`` and labels, and the
    ``rules`` that the record satisfies through that key.
    """
    contact_keys_df = contact_keys(
        contacts, "contact_id", *labels.contact, rules=rules, numbers=numbers
    )
    lead_keys_df = lead_keys(
        leads, "lead_id", *labels.lead, rules=rules, numbers=numbers
    )
    keys = union_all(
        df.withColumnRenamed(id_col, "id").withColumn(
            "is_contact", lit(id_col == "contact_id")
        )
        for df, id_col in ((contact_keys_df, "contact_id"), (lead_keys_df, "lead_id"))
    )
    shared_keys = (
        keys.groupBy(*MATCH_KEY)
        .agg(
            bit_or("rules").alias("asked_rules"),
            bool_or(~col("is_contact")).alias("offered"),
        )
        .filter("offered AND asked_rules IS NOT NULL")
        .drop("offered")
    )
    return (
        join_on_match_keys(keys, shared_keys)
        .withColumn("rules", coalesce("rules", "asked_rules"))
        .drop("asked_rules")
    )


def build_record_terms(keys: DataFrame) -> DataFrame:
    """Expand the output of :func:`find_shared_keys` to one row per record and ``TERM_KEY``.

    Rules outside the term have a null key.
    """
    record_cols = [name for name in keys.columns if name not in ("key", "rules")]
    terms = keys.groupBy(*record_cols).agg(
        *(
            expr(f"collect_list(if(rules & {bit} > 0, key, NULL)) AS {rule}_key")
            for rule, bit in RULE_BITS.items()
        )
    )
    for rule in RULE_BITS:
        terms = terms.withColumn(
            f"{rule}_key",
            expr(f"explode(array_append({rule}_key, CAST(NULL AS STRING)))"),
        )
    rule_mask_expr = " + ".join(
        f"if({rule}_key IS NULL, 0, {bit})" for rule, bit in RULE_BITS.items()
    )
    return terms.withColumn("rules", expr(rule_mask_expr)).filter("rules > 0")


def inclusion_exclusion_sign() -> Column:
    """Return +1 or -1 per term, so that the signs of all terms shared by a pair sum to 1."""
    return expr("if(bit_count(rules) % 2 = 1, 1, -1)")


def count_pairs_by_rule_set(keys: DataFrame, *lead_labels: str) -> DataFrame:
    """Count, per business and rule set, the ``pairs`` that satisfy at least those ``rules``.

    ``keys`` is the output of :func:`find_shared_keys`. Each boolean lead label adds a
    ``<label>_pairs`` count of the pairs whose lead has that label.
    """
    lead_filters = {
        "pairs": ~col("is_contact"),
        **{f"{label}_pairs": col(label) for label in lead_labels},
    }
    return (
        build_record_terms(keys)
        .groupBy(*TERM_KEY)
        .agg(
            *(
                (count_if("is_contact") * count_if(condition)).alias(name)
                for name, condition in lead_filters.items()
            )
        )
        .groupBy("business_id", "rules")
        .agg(*(F.sum(name).alias(name) for name in lead_filters))
    )


def count_matching_pairs(keys: DataFrame, *lead_labels: str) -> DataFrame:
    """Count, per business, the ``pairs`` that satisfy any rule and the ``<label>_pairs`` among them.

    ``keys`` is the output of :func:`find_shared_keys`.
    """
    rule_set_counts = count_pairs_by_rule_set(keys, *lead_labels)
    count_cols = rule_set_counts.drop("business_id", "rules").columns
    return rule_set_counts.groupBy("business_id").agg(
        *(
            F.sum(inclusion_exclusion_sign() * col(name)).alias(name)
            for name in count_cols
        )
    )


def count_pairs_per_contact(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Count each contact's ``pairs`` (one per lead in its business) and how many satisfy each rule.

    Contacts whose business has no leads are excluded.
    """
    rule_aggs = [
        F.sum(when(has_rule(rule), col("count"))).alias(f"{rule}_pairs")
        for rule in RULE_BITS
    ]
    key_matches = join_on_match_keys(
        contact_keys(contacts, "contact_id"),
        lead_keys(leads).groupBy(*MATCH_KEY).count(),
    )
    lead_counts = leads.groupBy("business_id").agg(count("*").alias("pairs"))
    return (
        lookup_join(contacts.select(*CONTACT_KEY), lead_counts, ["business_id"])
        .join(
            key_matches.groupBy(*CONTACT_KEY).agg(*rule_aggs), list(CONTACT_KEY), "left"
        )
        .fillna(0)
    )


def count_agreement_patterns(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Count ``pairs`` per business and combination of the four match flags, including all false."""
    records = union_all(
        df.select("business_id", lit(is_contact).alias("is_contact"))
        for df, is_contact in ((contacts, True), (leads, False))
    )
    total_pairs = records.groupBy("business_id").agg(
        lit(0).alias("rules"),
        expr("count_if(is_contact) * count_if(NOT is_contact) AS pairs"),
    )
    # Inclusion-exclusion: the count for an exact rule set is an alternating sum over its supersets.
    return (
        count_pairs_by_rule_set(find_shared_keys(contacts, leads))
        .unionByName(total_pairs)
        .withColumn("subset", explode(lit(list(range(_ALL_RULES_MASK + 1)))))
        .filter("rules & subset = subset")
        .groupBy("business_id", col("subset").alias("rules"))
        .agg(expr("sum(if(bit_count(rules - subset) % 2 = 0, pairs, -pairs)) AS pairs"))
        .filter("pairs > 0")
        .select("business_id", *rule_flag_columns(), "pairs")
    )
