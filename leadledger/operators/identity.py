"""Identity resolution: duplicate contacts, clusters of linked records and one-to-one links.

Records that share a value are never compared pairwise. Each is linked to the value's *anchor*, the
minimum contact id with that value, which yields the same connected components with one edge per record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    max_by,
    struct,
    trim,
    when,
)

from leadledger.functions.rules import DEFAULT_NUMBER_RULE
from leadledger.functions.text import null_if_empty
from leadledger.operators.graph import connected_components
from leadledger.operators.invoices import attach_first_invoice
from leadledger.operators.joins import lookup_join
from leadledger.operators.match_keys import MATCH_KEY
from leadledger.operators.matching import get_first_leads
from leadledger.operators.pair_counts import find_shared_keys
from leadledger.operators.ranking import buyer_sort_key
from leadledger.operators.records import contact_identifiers, explode_identifiers
from leadledger.schemas import CONTACT_KEY, LEAD_KEY
from leadledger.sources.workspace import materialize

_VALUE_KEY = ("business_id", "kind", "value")


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Return contacts that share an email, name variant or full phone number, with the minimum id of their duplicates."""
    identifiers = explode_identifiers(
        contacts, contact_identifiers(), *CONTACT_KEY
    ).filter(trim("value") != "")
    duplicates = lookup_join(
        identifiers, _min_contact_id_per_value(identifiers), _VALUE_KEY
    ).filter("contact_id != anchor")
    # Emit both directions: the anchor is the minimum duplicate of every other contact with the value,
    # and the minimum of those contacts is the anchor's.
    symmetric_pairs_expr = (
        "stack(2, contact_id, anchor, anchor, contact_id) AS (contact_id, other_id)"
    )
    match_flags = [
        bool_or(col("kind") == kind).alias(f"same_{kind}")
        for kind in ("email", "name", "number")
    ]
    return (
        duplicates.selectExpr("business_id", "kind", symmetric_pairs_expr)
        .groupBy(*CONTACT_KEY)
        .agg(F.min("other_id").alias("other_id"), *match_flags)
    )


def assign_golden_ids(contacts: DataFrame) -> DataFrame:
    """Map each contact to a ``golden_id``: the oldest contact transitively linked to it by email or mobile."""
    identifier_columns = [
        ("email", null_if_empty("contact_email")),
        ("mobile", DEFAULT_NUMBER_RULE.usable("contact_mobile")),
    ]
    identifiers = explode_identifiers(contacts, identifier_columns, *CONTACT_KEY)
    edges = lookup_join(
        identifiers, _min_contact_id_per_value(identifiers), _VALUE_KEY
    ).selectExpr("business_id", "anchor AS a", "contact_id AS b")
    members = _add_component(contacts.select(*CONTACT_KEY, "contact_created_at"), edges)
    oldest_contact_id = F.min(struct("contact_created_at", "contact_id"))["contact_id"]
    golden_ids = (
        members.filter("component IS NOT NULL")
        .groupBy("business_id", "component")
        .agg(oldest_contact_id.alias("golden_id"))
    )
    members = members.withColumn("component", coalesce("component", "contact_id"))
    return lookup_join(
        members, golden_ids, ["business_id", "component"], "left"
    ).select(*CONTACT_KEY, coalesce("golden_id", "contact_id").alias("golden_id"))


def build_golden_records(
    contacts: DataFrame, mapping: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Build one record per ``golden_id`` with its members' latest valid email and mobile and their earliest sale."""
    valid_values = {
        "email": null_if_empty("contact_email"),
        "mobile": DEFAULT_NUMBER_RULE.usable("contact_mobile"),
    }
    recency_key = struct("contact_created_at", "contact_id")
    latest_values = [
        max_by(value, when(value.isNotNull(), recency_key)).alias(name)
        for name, value in valid_values.items()
    ]
    return (
        attach_first_invoice(contacts.join(mapping, list(CONTACT_KEY)), first_sales)
        .groupBy("business_id", "golden_id")
        .agg(
            count("*").alias("members"),
            *latest_values,
            F.min("first_invoice_date").alias("first_invoice_date"),
        )
    )


def build_identity_clusters(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Cluster contacts and matched leads by transitive matches, and return each with its cluster's id and size."""
    shared_keys = materialize(find_shared_keys(contacts, leads).drop("rules"))
    anchors = (
        shared_keys.filter("is_contact")
        .groupBy(*MATCH_KEY)
        .agg(F.min("id").alias("anchor"))
    )
    record_anchors = lookup_join(shared_keys, anchors, MATCH_KEY).groupBy(
        "business_id", "is_contact", "id"
    )
    record_anchors = materialize(
        record_anchors.agg(collect_set("anchor").alias("anchors"))
    )

    # Represent each lead by one of its anchors, so the graph contains only contacts.
    edges = record_anchors.selectExpr(
        "business_id",
        "if(is_contact, id, array_min(anchors)) AS a",
        "explode(anchors) AS b",
    )
    contact_rows = contacts.selectExpr(
        *CONTACT_KEY, "'contact' AS kind", "contact_id AS id"
    )
    lead_rows = record_anchors.filter("NOT is_contact").selectExpr(
        "business_id", "array_min(anchors) AS contact_id", "'lead' AS kind", "id"
    )
    members = _add_component(contact_rows.unionByName(lead_rows), edges)
    members = members.withColumn("component", coalesce("component", "contact_id"))
    clusters = members.groupBy("business_id", "component").agg(
        F.min("contact_id").alias("cluster_id"),
        count_if(col("kind") == "contact").alias("cluster_contacts"),
        count_if(col("kind") == "lead").alias("cluster_leads"),
    )
    return lookup_join(members, clusters, ["business_id", "component"]).drop(
        "component", "contact_id"
    )


def resolve_one_to_one_links(
    contacts: DataFrame, leads: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Link each lead to the earliest buyer among the contacts whose first lead it is. The others stay unlinked."""
    return (
        attach_first_invoice(get_first_leads(contacts, leads), first_sales)
        .groupBy(*LEAD_KEY)
        .agg(F.min(buyer_sort_key()).alias("winner"), count("*").alias("claimants"))
        .select(
            *LEAD_KEY, "winner.contact_id", "winner.first_invoice_date", "claimants"
        )
    )


def _min_contact_id_per_value(identifiers: DataFrame) -> DataFrame:
    """Return the minimum contact id for each value shared by multiple contacts."""
    return (
        identifiers.groupBy(*_VALUE_KEY)
        .agg(F.min("contact_id").alias("anchor"), count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )


def _add_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's contact, or null if it has no edge to another contact."""
    components = connected_components(edges.filter("a != b").distinct())
    return lookup_join(
        df, components.withColumnRenamed("node", "contact_id"), CONTACT_KEY, "left"
    )
