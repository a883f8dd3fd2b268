"""Quality reports for the match rules. The inputs are normalized contacts and normalized active leads.

These reports never enumerate pairs, so hot keys such as dummy values or switchboard numbers add no extra cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from leadledger.functions.rules import DEFAULT_NUMBER_RULE, drop_first_digit
from leadledger.functions.text import null_if_empty
from leadledger.operators.joins import lookup_join
from leadledger.operators.match_keys import (
    MATCH_KEY,
    RULE_BITS,
    build_contact_number_keys,
    has_rule,
    build_lead_number_keys,
)
from leadledger.operators.matching import lead_sort_key, find_matched_leads
from leadledger.operators.pair_counts import (
    LabelColumns,
    count_matching_pairs,
    count_pairs_by_rule_set,
    find_shared_keys,
    inclusion_exclusion_sign,
)
from leadledger.operators.records import (
    contact_identifiers,
    explode_identifiers,
    lead_identifiers,
    name_variant_columns,
)
from leadledger.operators.relational import total, union_all
from leadledger.schemas import LEAD_KEY, RECORD_KEY
from leadledger.sources.workspace import materialize


def lead_is_unmatchable() -> Column:
    """Return a condition that is true when a normalized lead has no identifier usable by a match rule."""
    return coalesce(*(value for _, value in lead_identifiers())).isNull()


def find_unmatched_leads(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the leads that match no contact, with a ``reason`` column."""
    businesses_with_contacts = contacts.select(
        "business_id", lit(True).alias("has_contacts")
    ).distinct()
    reason = (
        when(col("has_contacts").isNull(), "no_contacts")
        .when(lead_is_unmatchable(), "no_identifier")
        .otherwise("no_match")
    )
    unmatched_leads = leads.join(
        find_matched_leads(contacts, leads), list(LEAD_KEY), "left_anti"
    )
    return lookup_join(
        unmatched_leads, businesses_with_contacts, ["business_id"], "left"
    ).select(*LEAD_KEY, "lead_type", "lead_created_at", reason.alias("reason"))


def match_coverage(
    businesses: DataFrame, contacts: DataFrame, leads: DataFrame
) -> DataFrame:
    """Count matched records, contacts matched by name only and leads shared by multiple contacts, per business."""
    shared_keys = materialize(find_shared_keys(contacts, leads))
    contact_keys = shared_keys.filter("is_contact")
    lead_keys = shared_keys.filter("NOT is_contact")
    # A lead matches multiple contacts if and only if its min and max matching contact ids differ.
    contact_id_bounds = contact_keys.groupBy(*MATCH_KEY).agg(
        F.min("id").alias("smallest"), F.max("id").alias("largest")
    )
    is_shared = (
        (F.min("smallest") != F.max("largest")).cast("int").alias("shared_leads")
    )
    is_name_only = (
        (bit_or("rules") == RULE_BITS["name"]).cast("int").alias("name_only_contacts")
    )

    one = lit(1)
    counts = union_all(
        [
            contacts.select("business_id", one.alias("contacts")),
            leads.select("business_id", one.alias("live_leads")),
            count_matching_pairs(shared_keys),
            contact_keys.groupBy(*RECORD_KEY).agg(
                one.alias("matched_contacts"), is_name_only
            ),
            lookup_join(lead_keys, contact_id_bounds, MATCH_KEY)
            .groupBy(*RECORD_KEY)
            .agg(one.alias("matched_leads"), is_shared),
        ]
    )
    volume_metrics = ["contacts", "live_leads", "pairs"]
    match_metrics = [
        "matched_contacts",
        "matched_leads",
        "name_only_contacts",
        "shared_leads",
    ]
    return (
        businesses.select(col("id").alias("business_id"))
        .join(
            counts.groupBy("business_id").agg(
                *map(total, volume_metrics + match_metrics)
            ),
            "business_id",
            "left",
        )
        .fillna(0)
        .withColumn("match_rate", try_divide("matched_contacts", "contacts"))
    )


def find_top_shared_values(
    contacts: DataFrame, leads: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each business's ``top_n`` emails, names and full phone numbers, ranked by the pairs they produce."""
    contact_values = explode_identifiers(
        contacts, contact_identifiers(), "business_id"
    ).withColumn("is_contact", lit(True))
    lead_values = explode_identifiers(
        leads, lead_identifiers(), "business_id"
    ).withColumn("is_contact", lit(False))
    # Spark also applies the rank limit before the shuffle, so each task sends at most ``top_n`` rows per business.
    rank = row_number().over(
        Window.partitionBy("business_id").orderBy(desc("pairs"), "kind", "value")
    )
    return (
        contact_values.union(lead_values)
        .groupBy("business_id", "kind", "value")
        .agg(
            count_if("is_contact").alias("contacts"),
            count_if(~col("is_contact")).alias("leads"),
        )
        .withColumn("pairs", col("contacts") * col("leads"))
        .filter("pairs > 1")
        .select(
            "business_id",
            rank.alias("rank"),
            "kind",
            "value",
            "contacts",
            "leads",
            "pairs",
        )
        .filter(col("rank") <= top_n)
    )


def number_rule_breakdown(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Count pairs per contact ``field`` and number rule branch (``arm``), and those unconfirmed by email or name.

    Joins distinct phone numbers, weighted by record count. The join also runs within each email,
    each name and each email-name combination, to subtract confirmed pairs by inclusion-exclusion.
    """
    contact_numbers = contacts.selectExpr(
        "*",
        "stack(2, 'phone', contact_phone, 'mobile', contact_mobile) AS (field, number)",
    )
    contact_counts = _count_numbers_by_context(
        contact_numbers, "contact_email", name_variant_columns(), "number", "field"
    )
    lead_counts = _count_numbers_by_context(
        leads, "lead_email", [null_if_empty("lead_name")], "lead_phone"
    )
    contact_counts = contact_counts.withColumnRenamed("count", "contacts")
    lead_counts = lead_counts.withColumnRenamed("count", "leads")
    matched_numbers = lookup_join(
        build_contact_number_keys(
            contact_counts, "number", *contact_counts.columns[1:]
        ).hint("merge"),
        build_lead_number_keys(lead_counts, "lead_phone", *lead_counts.columns[1:]),
        [*MATCH_KEY, "email", "name"],
    )

    contact_number = col("number")
    lead_number = col("lead_phone")
    rule_branch = (
        when(contact_number == lead_number, "equal")
        .when(lead_number.endswith(contact_number), "lead_longer")
        .when(contact_number.endswith(lead_number), "contact_longer")
        .when(
            lead_number.endswith(drop_first_digit(contact_number)),
            "contact_digit_dropped",
        )
        .otherwise("lead_digit_dropped")
    )
    return matched_numbers.groupBy(
        "business_id", "field", rule_branch.alias("arm")
    ).agg(
        expr("sum(if(email = '' AND name = '', contacts * leads, 0)) AS pairs"),
        expr(
            "sum(if((email = '') = (name = ''), 1, -1) * contacts * leads) AS unconfirmed"
        ),
    )


def _count_numbers_by_context(
    records: DataFrame,
    email_col: str,
    name_cols: list[Column],
    number_col: str,
    *extra_cols: str
) -> DataFrame:
    """Count records per usable phone number, overall and by email and name. An empty string is a wildcard."""
    return (
        records.filter(DEFAULT_NUMBER_RULE.usable(number_col).isNotNull())
        .withColumn("email", explode(array(lit(""), null_if_empty(email_col))))
        .withColumn("name", explode(array(lit(""), *name_cols)))
        .dropna(subset=["email", "name"])
        .groupBy("business_id", "email", "name", number_col, *extra_cols)
        .count()
    )


def rule_ablation(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Measure the impact of disabling each ``rule``: pairs lost, contacts left unmatched and first leads changed."""
    shared_keys = materialize(
        find_shared_keys(contacts, leads, LabelColumns(lead=["lead_created_at"]))
    )
    first_lead_by_key = (
        shared_keys.filter("NOT is_contact")
        .withColumnRenamed("id", "lead_id")
        .groupBy(*MATCH_KEY)
        .agg(F.min(lead_sort_key()).alias("first_lead"))
    )
    ablation_structs = (
        struct(
            lit(rule).alias("rule"),
            F.min(when(~has_rule(rule), col("first_lead"))).alias("first_without"),
        )
        for rule in RULE_BITS
    )
    contact_effects = (
        lookup_join(shared_keys.filter("is_contact"), first_lead_by_key, MATCH_KEY)
        .groupBy(*RECORD_KEY)
        .agg(
            F.min("first_lead").alias("first_with_all"),
            array(*ablation_structs).alias("ablations"),
        )
        .selectExpr("business_id", "first_with_all", "inline(ablations)")
    )

    # Count pairs matched by only one rule using inclusion-exclusion over the rule sets that contain it.
    rules_in_set = array(*(when(has_rule(rule), rule) for rule in RULE_BITS))
    pair_effects = count_pairs_by_rule_set(shared_keys).select(
        "business_id",
        explode(rules_in_set).alias("rule"),
        (inclusion_exclusion_sign() * col("pairs")).alias("pairs_lost"),
    )
    return (
        union_all([contact_effects, pair_effects.filter("rule IS NOT NULL")])
        .groupBy("business_id", "rule")
        .agg(
            total("pairs_lost"),
            expr(
                "count_if(first_with_all IS NOT NULL AND first_without IS NULL) AS contacts_lost"
            ),
            expr(
                "count_if(first_without.lead_id != first_with_all.lead_id) AS first_lead_changed"
            ),
        )
    )
