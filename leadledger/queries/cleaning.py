"""Queries that filter and normalize the source tables before matching."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from leadledger.functions import text
from leadledger.operators import invoices, records
from leadledger.queries import inputs
from leadledger.queries.inputs import RUN_TIME
from leadledger.schemas import CONTACT_KEY, LEAD_KEY, RECORD_KEY
from leadledger.sources.tables import read_table


def tenant_filter(
    spark: SparkSession, data_dir: str, businesses: Collection[str] | None = None
) -> DataFrame:
    """Return the contacts of the given businesses (default: the two largest), ignoring ids not in the businesses table."""
    business_ids = (
        inputs.get_largest_businesses(spark, data_dir)
        if businesses is None
        else businesses
    )
    tenants_df = read_table(spark, data_dir, "businesses").select(
        col("id").alias("business_id")
    )
    contacts_df = records.filter_by_business(
        read_table(spark, data_dir, "contacts"), business_ids
    )
    return contacts_df.join(tenants_df, "business_id", "left_semi").select(
        *contacts_df.columns
    )


def live_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads that are not soft-deleted."""
    return records.filter_active_leads(read_table(spark, data_dir, "leads"))


def contactable_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that have an email, phone or mobile number."""
    return records.filter_contactable_contacts(read_table(spark, data_dir, "contacts"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized values of every contact email and name."""
    unpivoted_df = _unpivot_contact_fields(
        spark, data_dir, "email", "name", "first_name", "last_name"
    )
    return unpivoted_df.withColumn("cleaned", text.normalize_text("raw"))


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized values of every contact phone and mobile number."""
    return _unpivot_contact_fields(spark, data_dir, "phone", "mobile").withColumn(
        "cleaned", text.normalize_phone("raw")
    )


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contacts normalized for matching, with the lengths of their phone and mobile numbers."""
    return inputs.load_normalized_contacts(spark, data_dir).selectExpr(
        "* EXCEPT (contact_created_at)",
        "length(contact_phone) AS phone_length",
        "length(contact_mobile) AS mobile_length",
        "contact_created_at",
    )


def normalize_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active leads normalized for matching, with the lengths of their phone numbers."""
    phone_length = length("lead_phone").alias("phone_length")
    return inputs.load_normalized_leads(spark, data_dir).select(
        *LEAD_KEY,
        "lead_email",
        "lead_name",
        "lead_phone",
        phone_length,
        "lead_type",
        "lead_created_at"
    )


def as_of_filter(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the invoices last updated at or before ``run_time``."""
    return invoices.filter_as_of(read_table(spark, data_dir, "invoices"), run_time)


def qualifying_invoices(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the invoices that qualify as sales as of ``run_time``."""
    return invoices.qualifying_invoices(
        read_table(spark, data_dir, "invoices"), run_time
    )


def resolve_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices that belong to a known business, with the business id added."""
    return invoices.resolve_business(
        read_table(spark, data_dir, "invoices"),
        read_table(spark, data_dir, "businesses"),
    )


def first_invoice_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the first sale date per business and contact id."""
    return inputs.first_sales(spark, data_dir, run_time)


def attach_first_invoice(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return every contact with its first sale date, or null if it has no sales."""
    contacts_df = inputs.load_normalized_contacts(spark, data_dir).select(*CONTACT_KEY)
    return invoices.attach_first_invoice(
        contacts_df, inputs.first_sales(spark, data_dir, run_time)
    )


def _unpivot_contact_fields(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return read_table(spark, data_dir, "contacts").unpivot(
        list(RECORD_KEY), list(fields), "field", "raw"
    )
