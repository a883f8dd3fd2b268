"""Sales attribution and conversion reports by lead type.

``contacts`` and ``leads`` are normalized, deleted leads are excluded unless stated otherwise, and
``first_sales`` is the result of ``operators.invoices.first_invoice_dates``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    months_between,
    struct,
    timestamp_micros,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from leadledger.functions.times import utc_day, utc_month
from leadledger.operators.intervals import join_best_interval, validity_micros
from leadledger.operators.invoices import attach_first_invoice
from leadledger.operators.joins import lookup_join
from leadledger.operators.matching import get_first_leads, find_matched_leads
from leadledger.operators.ordered import apply_with_skew_handling
from leadledger.operators.pair_counts import (
    TERM_KEY,
    LabelColumns,
    build_record_terms,
    find_shared_keys,
    inclusion_exclusion_sign,
)
from leadledger.operators.records import filter_active_leads
from leadledger.operators.relational import select_distinct, total, union_all
from leadledger.schemas import CONTACT_KEY, FIRST_MATCH_COLUMN, LEAD_KEY
from leadledger.sources.workspace import materialize

_CHANNEL_KEY = ("business_id", "lead_type")


def days_to_sale() -> Column:
    """Return the days from a lead's UTC creation date to a contact's first sale, or null if either is null."""
    return datediff("first_invoice_date", utc_day("lead_created_at"))


def first_touch_report(
    contacts: DataFrame, leads: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Count contacts by business, month of first sale and type of first lead."""
    contacts_with_first_lead = contacts.select(*CONTACT_KEY).join(
        get_first_leads(contacts, leads), list(CONTACT_KEY), "left"
    )
    return (
        attach_first_invoice(contacts_with_first_lead, first_sales)
        .groupBy(
            "business_id",
            trunc("first_invoice_date", "month").alias("sale_month"),
            col("lead_id").isNotNull().alias("attributed"),
            "lead_type",
        )
        .agg(
            count("*").alias("contacts"),
            count_if(days_to_sale() >= 0).alias("lead_before_sale"),
        )
    )


def lead_funnel(
    contacts: DataFrame, all_leads: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Count leads by month and type at each funnel stage: received, active, matched, first touch and converted.

    ``all_leads`` includes soft-deleted leads and the ``deleted_at`` column.
    """
    active_leads = filter_active_leads(all_leads)
    matched_leads = find_matched_leads(contacts, active_leads).withColumn(
        "matched", lit(True)
    )
    first_touches = (
        attach_first_invoice(get_first_leads(contacts, active_leads), first_sales)
        .groupBy(*LEAD_KEY)
        .agg(count_if(days_to_sale() >= 0).alias("buyers"))
    )
    return (
        all_leads.join(matched_leads, list(LEAD_KEY), "left")
        .join(first_touches, list(LEAD_KEY), "left")
        .groupBy(*_CHANNEL_KEY, utc_month("lead_created_at").alias("month"))
        .agg(
            count("*").alias("leads"),
            count_if(col("deleted_at").isNull()).alias("live_leads"),
            count("matched").alias("matched_leads"),
            count("buyers").alias("first_leads"),
            count_if(col("buyers") > 0).alias("converted_leads"),
        )
        .withColumn("conversion_rate", try_divide("converted_leads", "live_leads"))
    )


def days_to_first_sale(
    contacts: DataFrame, leads: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Compute the mean, median and 90th percentile of days from first lead to first sale, by lead type.

    Percentiles are exact. They are computed from a histogram whose size is bounded by the date range.
    """
    histogram = (
        get_first_leads(contacts, leads)
        .join(first_sales, list(CONTACT_KEY))
        .filter(days_to_sale() >= 0)
        .groupBy(*_CHANNEL_KEY, days_to_sale().alias("days"))
        .agg(count("*").alias("buyers"))
    )
    channel_window = Window.partitionBy(*_CHANNEL_KEY)
    buyer_totals = {
        "up_to": F.sum("buyers").over(channel_window.orderBy("days")),
        "overall": F.sum("buyers").over(channel_window),
    }

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("overall") * percent, col("days")))

    return (
        histogram.withColumns(buyer_totals)
        .groupBy(*_CHANNEL_KEY)
        .agg(
            F.sum("buyers").alias("contacts"),
            expr("sum(days * buyers) / sum(buyers) AS mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def repeat_purchase_cohorts(
    contacts: DataFrame, leads: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count active buyers and invoices by months since first sale, per cohort and type of first lead.

    ``sales`` holds the qualifying invoices with their ``business_id``.
    """
    monthly_sales = (
        sales.filter("date IS NOT NULL")
        .groupBy(*CONTACT_KEY, trunc("date", "month").alias("month"))
        .agg(count("*").alias("invoices"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*CONTACT_KEY))
        )
    )
    cohort_key = [*_CHANNEL_KEY, "cohort_month"]
    # Every cohort member buys in month 0, so the maximum of active_contacts equals the cohort size.
    cohort_size = F.max("active_contacts").over(Window.partitionBy(*cohort_key))
    return (
        monthly_sales.join(get_first_leads(contacts, leads), list(CONTACT_KEY))
        .groupBy(
            *cohort_key,
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_contacts"), total("invoices"))
        .select(
            *cohort_key,
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_contacts",
            "invoices",
        )
    )


def multi_touch_credit(
    contacts: DataFrame, leads: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Attribute first sales to lead types using first-touch, last-touch and linear models."""
    buyer_window = Window.partitionBy(*CONTACT_KEY)
    return (
        _aggregate_touchpoints_by_type(
            contacts.join(first_sales.dropna(), list(CONTACT_KEY)), leads
        )
        .select(
            *_CHANNEL_KEY,
            (col("first") == F.min("first").over(buyer_window)).alias("is_first"),
            (col("last") == F.max("last").over(buyer_window)).alias("is_last"),
            (col("touches") / F.sum("touches").over(buyer_window)).alias("share"),
        )
        .groupBy(*_CHANNEL_KEY)
        .agg(
            count_if("is_first").alias("first_touch"),
            count_if("is_last").alias("last_touch"),
            F.sum("share").alias("even_credit"),
        )
    )


def _aggregate_touchpoints_by_type(buyers: DataFrame, leads: DataFrame) -> DataFrame:
    """Count ``touches`` up to the first sale and find the ``first`` and ``last``, per buyer and lead type.

    Leads are pre-aggregated by term, type and day, and running totals are looked up as of each sale date.
    Each window partition has at most two rows per calendar day, however many records share the term.
    """
    labels = LabelColumns(
        contact=["first_invoice_date"], lead=["lead_created_at", "lead_type"]
    )
    terms = build_record_terms(
        find_shared_keys(buyers, leads.filter("lead_created_at IS NOT NULL"), labels)
    )
    terms = materialize(
        terms.withColumns(
            {"term": struct(*TERM_KEY[1:]), "sign": inclusion_exclusion_sign()}
        ).drop(*TERM_KEY[1:])
    )
    term_key = ["business_id", "term"]
    lookup_key = [*term_key, "first_invoice_date"]
    first_last_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]

    buyer_terms = terms.filter("is_contact").select(
        *lookup_key, "sign", col("id").alias("contact_id")
    )
    sort_key = struct("lead_created_at", "id")
    daily_touches = (
        terms.filter("NOT is_contact")
        .groupBy(*term_key, "lead_type", utc_day("lead_created_at").alias("day"))
        .agg(
            count("*").alias("touches"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    sale_dates = select_distinct(buyer_terms, lookup_key).withColumn(
        "day", col("first_invoice_date")
    )
    probe_rows = lookup_join(
        sale_dates, select_distinct(daily_touches, [*term_key, "lead_type"]), term_key
    )
    running_window = Window.partitionBy(*term_key, "lead_type").orderBy("day")
    running_aggs = {"touches": F.sum, "first": F.min, "last": F.max}
    totals_as_of_sale = (
        union_all([daily_touches, probe_rows])
        .select(
            *lookup_key,
            "lead_type",
            *(
                agg_func(name).over(running_window).alias(name)
                for name, agg_func in running_aggs.items()
            ),
        )
        .filter("first_invoice_date IS NOT NULL AND touches IS NOT NULL")
    )
    return (
        lookup_join(buyer_terms, totals_as_of_sale, lookup_key)
        .groupBy(*CONTACT_KEY, "lead_type")
        .agg(expr("sum(sign * touches) AS touches"), *first_last_aggs)
    )


def invoice_attribution_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Count invoices by month and type of first lead, using the history as of each invoice's update time.

    If versions overlap, use the most recently opened one, breaking ties by the smallest lead ID and type.
    """
    priority_expr = "struct(-start AS age, lead_id IS NULL AS no_id, lead_id, lead_type IS NULL AS untyped, lead_type)"

    def join_version_as_of(
        invoices: DataFrame, versions: DataFrame, sliced: bool
    ) -> DataFrame:
        grouped_invoices = invoices.groupBy(
            *CONTACT_KEY, unix_micros("updated_at").alias("at")
        )
        invoice_counts = grouped_invoices.agg(count("*").alias("invoices"))
        return join_best_interval(
            invoice_counts, versions, CONTACT_KEY, expr(priority_expr), sliced
        )

    return (
        apply_with_skew_handling(
            join_version_as_of,
            CONTACT_KEY,
            sales,
            history.filter(FIRST_MATCH_COLUMN).withColumns(validity_micros()),
        )
        .groupBy(
            "business_id",
            utc_month(timestamp_micros("at")).alias("month"),
            col("best").isNotNull().alias("attributed"),
            col("best.lead_type").alias("lead_type"),
        )
        .agg(total("invoices"))
    )
