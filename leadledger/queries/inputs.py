"""Shared query inputs, loaded from a directory of Parquet tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadledger.functions.times import daily_run_time
from leadledger.operators import invoices, records
from leadledger.sources.tables import read_table

# Default date range for daily runs. Every query that uses these defaults accepts overrides.
FIRST_RUN_DAY = date(2020, 1, 1)
LAST_RUN_DAY = date(2024, 2, 1)
RUN_TIME = daily_run_time(LAST_RUN_DAY)
LATER_RUN_TIMES = tuple(RUN_TIME + timedelta(days=days) for days in (1, 2, 3))


def load_normalized_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize all contacts."""
    return records.normalize_contacts(read_table(spark, data_dir, "contacts"))


def load_normalized_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize the active (non-deleted) leads."""
    return records.normalize_leads(
        records.filter_active_leads(read_table(spark, data_dir, "leads"))
    )


def load_all_normalized_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize all leads, including soft-deleted ones, keeping ``deleted_at``."""
    return records.normalize_leads(read_table(spark, data_dir, "leads"), "deleted_at")


def load_contacts_and_leads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the normalized contacts and active leads used for matching."""
    return load_normalized_contacts(spark, data_dir), load_normalized_leads(
        spark, data_dir
    )


def sales(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Load the qualifying invoices and resolve their ``business_id``."""
    qualifying_invoices = invoices.qualifying_invoices(
        read_table(spark, data_dir, "invoices"), as_of
    )
    return invoices.resolve_business(
        qualifying_invoices, read_table(spark, data_dir, "businesses")
    )


def first_sales(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Each buyer's ``first_invoice_date``."""
    businesses = read_table(spark, data_dir, "businesses")
    return invoices.first_invoice_dates(
        read_table(spark, data_dir, "invoices"), businesses, as_of
    )


def load_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contact-lead history written to ``data_dir`` by previous runs."""
    return read_table(spark, data_dir, "match_history")


def get_largest_businesses(
    spark: SparkSession, data_dir: str, count: int = 2
) -> list[str]:
    """Return the IDs of the ``count`` businesses with the most contacts."""
    contact_counts = (
        read_table(spark, data_dir, "contacts").groupBy("business_id").count()
    )
    return [
        row.business_id
        for row in contact_counts.orderBy(
            contact_counts["count"].desc(), "business_id"
        ).take(count)
    ]
