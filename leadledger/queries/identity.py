"""Identity resolution queries: deduplication, clustering, one-to-one linking and fuzzy matching."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger.operators import assignment, identity, similarity
from leadledger.plans.dimensions import GOLDEN_IDS_SCHEMA, merge_duplicate_contacts
from leadledger.queries.inputs import (
    RUN_TIME,
    load_normalized_contacts,
    load_contacts_and_leads,
    first_sales,
)
from leadledger.sources.published import PublishedTable
from leadledger.sources.workspace import generate_scratch_path


def duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate contacts within each business, which compete for the same leads."""
    return identity.find_duplicate_contacts(load_normalized_contacts(spark, data_dir))


def golden_contacts(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Merge transitively linked duplicate contacts into golden records and publish the ID mapping."""
    mapping_table = PublishedTable(
        spark, target or generate_scratch_path(spark, "golden_ids"), GOLDEN_IDS_SCHEMA
    )
    return merge_duplicate_contacts(
        mapping_table,
        load_normalized_contacts(spark, data_dir),
        first_sales(spark, data_dir, run_time),
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contacts and leads into connected components to reveal merged identities and oversized clusters."""
    return identity.build_identity_clusters(*load_contacts_and_leads(spark, data_dir))


def one_to_one_links(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Attribute each first lead to a single contact, resolving conflicts by earliest first sale."""
    return identity.resolve_one_to_one_links(
        *load_contacts_and_leads(spark, data_dir),
        first_sales(spark, data_dir, run_time)
    )


def stable_lead_assignment(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Assign leads to contacts one-to-one, falling back to a contact's next lead if its first is taken."""
    return assignment.stable_assignment(
        *load_contacts_and_leads(spark, data_dir),
        first_sales(spark, data_dir, run_time)
    )


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that the exact match rules miss because of a single typo in the name."""
    return similarity.near_miss_names(*load_contacts_and_leads(spark, data_dir))


def approx_similar_emails(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find contact-lead pairs with similar but unequal emails, e.g. due to typos or added tags."""
    return similarity.similar_emails(
        *load_contacts_and_leads(spark, data_dir), threshold
    )
