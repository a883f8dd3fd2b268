"""Match quality reports and source data profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from leadledger.queries.inputs import load_normalized_leads, load_contacts_and_leads
from leadledger.reports import estimates, match_quality
from leadledger.sources.tables import read_table


def unmatched_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active leads that match no contact, indicating whether each is matchable at all."""
    return match_quality.find_unmatched_leads(*load_contacts_and_leads(spark, data_dir))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked contacts and leads, and weak or shared links, per business."""
    return match_quality.match_coverage(
        read_table(spark, data_dir, "businesses"),
        *load_contacts_and_leads(spark, data_dir)
    )


def shared_match_values(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Find the emails, names and numbers producing the most pairs per business, e.g. switchboards or dummy values."""
    return match_quality.find_top_shared_values(
        *load_contacts_and_leads(spark, data_dir), top
    )


def number_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down links by phone number match condition, including how often it is the only evidence."""
    return match_quality.number_rule_breakdown(
        *load_contacts_and_leads(spark, data_dir)
    )


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how disabling each match rule would affect links and first-touch attribution."""
    return match_quality.rule_ablation(*load_contacts_and_leads(spark, data_dir))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lead emails and phone numbers per business, by month and overall."""
    return estimates.estimate_distinct_senders(load_normalized_leads(spark, data_dir))


def approx_invoice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between an invoice's date and its last update."""
    return estimates.estimate_invoice_lag(read_table(spark, data_dir, "invoices"))


def approx_frequent_lead_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent emails, names and numbers in active leads, which suggest bots or dummy values."""
    return estimates.estimate_frequent_lead_values(
        load_normalized_leads(spark, data_dir), min_share
    )
