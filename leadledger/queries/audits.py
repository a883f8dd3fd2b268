"""Data quality checks for the stored history and the source tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger.operators import audits, relational
from leadledger.plans.gate import publish_audited
from leadledger.queries.inputs import RUN_TIME, load_stored_history
from leadledger.reports import source_quality
from leadledger.schemas import CONTACT_KEY, HISTORY_SCHEMA
from leadledger.sources.published import BusinessPartitionedTable
from leadledger.sources.tables import Sources, read_table
from leadledger.sources.workspace import generate_scratch_path

BLOCKING_AUDIT_NAMES = tuple(audit.name for audit in audits.BLOCKING_AUDITS)


def audit_gate(
    spark: SparkSession,
    data_dir: str,
    audit_names: Sequence[str] = BLOCKING_AUDIT_NAMES,
    target: str | None = None,
) -> DataFrame:
    """Publish the stored history of the businesses that pass the named audits, and return results for all businesses."""
    candidate_df = load_stored_history(spark, data_dir)
    selected_audits = audits.get_audits_by_name(audit_names)
    table = BusinessPartitionedTable(
        spark, target or generate_scratch_path(spark, "history"), HISTORY_SCHEMA
    )
    return publish_audited(
        table, table.stage(candidate_df), audits=selected_audits
    ).report(candidate_df, selected_audits)


def audit_active_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and placeholders that have more than one open version."""
    return audits.several_open_versions(load_stored_history(spark, data_dir))


def audit_matched_and_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts that are stored as both unmatched and paired with a lead at the same time."""
    return audits.matched_and_unmatched(load_stored_history(spark, data_dir))


def audit_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that have more than one open version flagged as the first match."""
    return audits.repeated_first_match(load_stored_history(spark, data_dir))


def audit_first_match_per_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts with multiple first leads or none, which the blocking audits do not detect."""
    return audits.wrong_first_match_count(load_stored_history(spark, data_dir))


def audit_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose validity intervals are empty, reversed or overlapping."""
    return audits.broken_intervals(load_stored_history(spark, data_dir))


def audit_stored_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rule flags and surrogate keys that are inconsistent with the other columns in their row."""
    return audits.inconsistent_values(load_stored_history(spark, data_dir))


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source schemas, then count orphaned foreign keys, ambiguous keys and duplicate rows."""
    return source_quality.run_source_checks(Sources.read_strictly(spark, data_dir))


def invoice_exclusions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count invoices by the reason they are included in or excluded from the first sale date calculation."""
    return source_quality.count_invoice_exclusions(
        Sources.read(spark, data_dir), run_time
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lead changes that the feed delivered more than once, with their delivery counts."""
    return relational.find_duplicate_keys(
        read_table(spark, data_dir, "lead_feed"), ["change_id"], "deliveries"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices, deduplicated on all columns."""
    invoices_df = read_table(spark, data_dir, "invoices")
    return relational.select_distinct(invoices_df, invoices_df.columns)


def overlapping_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts that have both placeholder and pair rows in the history, regardless of validity interval."""
    history_df = load_stored_history(spark, data_dir)
    placeholders_df = history_df.filter("lead_id IS NULL")
    pairs_df = history_df.filter("lead_id IS NOT NULL")
    return relational.find_overlapping_keys(placeholders_df, pairs_df, CONTACT_KEY)
