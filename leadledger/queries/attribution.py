"""Attribution reports on which lead types convert contacts into buyers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger.queries import inputs
from leadledger.queries.inputs import RUN_TIME, load_contacts_and_leads, first_sales
from leadledger.reports import attribution, journeys


def first_touch_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count new buyers by business, month and first-touch lead type."""
    return attribution.first_touch_report(
        *load_contacts_and_leads(spark, data_dir),
        first_sales(spark, data_dir, run_time)
    )


def lead_funnel(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count leads by month and type at each funnel stage: received, matched, first touch and sale."""
    contacts_df = inputs.load_normalized_contacts(spark, data_dir)
    leads_df = inputs.load_all_normalized_leads(spark, data_dir)
    return attribution.lead_funnel(
        contacts_df, leads_df, first_sales(spark, data_dir, run_time)
    )


def days_to_first_sale(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report the days from a contact's first lead to its first sale, by lead type."""
    return attribution.days_to_first_sale(
        *load_contacts_and_leads(spark, data_dir),
        first_sales(spark, data_dir, run_time)
    )


def repeat_purchase_cohorts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report buyer retention for cohorts defined by first-sale month and first lead type."""
    sales_df = inputs.sales(spark, data_dir, run_time)
    return attribution.repeat_purchase_cohorts(
        *load_contacts_and_leads(spark, data_dir), sales_df
    )


def multi_touch_credit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare first-touch, last-touch and linear attribution credit for first sales."""
    return attribution.multi_touch_credit(
        *load_contacts_and_leads(spark, data_dir),
        first_sales(spark, data_dir, run_time)
    )


def invoice_attribution_as_of(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report monthly sales, attributing each to the first lead in the stored history as of the time of sale."""
    sales_df = inputs.sales(spark, data_dir, run_time)
    return attribution.invoice_attribution_as_of(
        sales_df, inputs.load_stored_history(spark, data_dir)
    )


def lead_paths(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate contact journeys by their sequence of lead types, with conversion counts."""
    return journeys.lead_paths(_load_touchpoints(spark, data_dir, run_time))


def markov_attribution(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each lead type's removal effect: the drop in conversion probability when it is removed from the journeys."""
    return journeys.markov_attribution(_load_touchpoints(spark, data_dir, run_time))


def _load_touchpoints(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    return journeys.build_touchpoints(
        *load_contacts_and_leads(spark, data_dir),
        first_sales(spark, data_dir, run_time)
    )
