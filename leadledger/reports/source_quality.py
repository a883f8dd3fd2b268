"""Data quality checks on the source tables, and the effect of bad records on first sale dates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from leadledger.functions.rules import DEFAULT_NUMBER_RULE, is_true
from leadledger.functions.text import full_name, null_if_empty
from leadledger.functions.times import timestamp_literal
from leadledger.operators.invoices import DEFAULT_SALE_RULE, SaleRule
from leadledger.operators.joins import lookup_join
from leadledger.operators.records import normalize_contacts, normalize_leads
from leadledger.operators.relational import total, union_all
from leadledger.reports.match_quality import lead_is_unmatchable
from leadledger.sources.tables import Sources


def run_source_checks(sources: Sources) -> DataFrame:
    """Run two data quality checks per source table and return the checked and failing row counts."""
    known_mongo_ids = _distinct_business_mongo_ids(sources.businesses)
    known_business_ids = sources.businesses.select(
        col("id").alias("business_id"), lit(True).alias("known")
    )
    row_count = col("count")

    def check_records(
        table_name: str, records: DataFrame, is_unmatchable: Column
    ) -> DataFrame:
        group_counts = records.groupBy(
            "business_id", is_unmatchable.alias("unmatchable")
        ).count()
        return _summarize_checks(
            table_name,
            group_counts.join(known_business_ids, "business_id", "left"),
            unknown_business=when(col("known").isNull(), row_count),
            unmatchable=when(col("unmatchable"), row_count),
        )

    invoice_counts = (
        sources.invoices.groupBy(*sources.invoices.columns)
        .count()
        .groupBy("business_mongo_id")
        .agg(total("count"), count("*").alias("distinct_rows"))
    )
    return union_all(
        [
            _summarize_checks(
                "businesses",
                sources.businesses.groupBy("mongo_id").count(),
                missing_mongo_id=when(col("mongo_id").isNull(), row_count),
                shared_mongo_id=when(
                    col("mongo_id").isNotNull() & (row_count > 1), row_count
                ),
            ),
            check_records(
                "contacts",
                normalize_contacts(sources.contacts),
                _contact_is_unmatchable(),
            ),
            check_records(
                "leads", normalize_leads(sources.leads), lead_is_unmatchable()
            ),
            _summarize_checks(
                "invoices",
                invoice_counts.join(known_mongo_ids, "business_mongo_id", "left"),
                unknown_business=when(col("known_business").isNull(), row_count),
                repeated_row=row_count - col("distinct_rows"),
            ),
        ]
    )


def count_invoice_exclusions(
    sources: Sources, as_of: datetime, sale_rule: SaleRule = DEFAULT_SALE_RULE
) -> DataFrame:
    """Count invoices per business, integration and ``outcome`` (the first exclusion reason, or "counted")."""
    row_exclusion_reason = (
        when(col("updated_at").isNull(), "no_update_time")
        .when(col("updated_at") > timestamp_literal(as_of), "future_update")
        .when(~is_true(sale_rule.holds()), "not_a_sale")
    )
    join_keys = ["business_mongo_id", "contact_id"]
    invoice_counts = sources.invoices.groupBy(
        *join_keys,
        "integration",
        row_exclusion_reason.alias("own_fault"),
        col("date").isNull().alias("undated")
    ).agg(count("*").alias("invoices"))

    business_id_lookup = sources.businesses.selectExpr(
        "id AS business_id", "mongo_id AS business_mongo_id"
    )
    contacts = sources.contacts.join(business_id_lookup, "business_id").selectExpr(
        "business_mongo_id", "id AS contact_id"
    )
    contacts = contacts.distinct().withColumn("known_contact", lit(True))
    outcome = coalesce(
        when(col("known_business").isNull(), "unknown_business"),
        col("own_fault"),
        when(col("known_contact").isNull(), "unknown_contact").when(
            col("undated"), "no_date"
        ),
        lit("counted"),
    )
    return (
        lookup_join(invoice_counts, contacts, join_keys, "left")
        .join(
            _distinct_business_mongo_ids(sources.businesses),
            "business_mongo_id",
            "left",
        )
        .groupBy("business_mongo_id", "integration", outcome.alias("outcome"))
        .agg(total("invoices"))
    )


def _summarize_checks(
    table_name: str, group_counts: DataFrame, **failure_counts: Column
) -> DataFrame:
    """Return one row per check by summing each group's ``count`` and its failing row count for that check."""
    results = (
        struct(
            lit(check_name).alias("check_name"),
            coalesce(F.sum(failure_count), lit(0)).alias("failing_rows"),
        )
        for check_name, failure_count in failure_counts.items()
    )
    return (
        group_counts.agg(
            total("count").alias("checked_rows"), array(*results).alias("results")
        )
        .select("checked_rows", inline("results"))
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            "checked_rows",
            "failing_rows",
        )
    )


def _distinct_business_mongo_ids(businesses: DataFrame) -> DataFrame:
    return businesses.selectExpr(
        "mongo_id AS business_mongo_id", "true AS known_business"
    ).distinct()


def _contact_is_unmatchable() -> Column:
    return coalesce(
        null_if_empty("contact_email"),
        null_if_empty("contact_name"),
        full_name(
            null_if_empty("contact_first_name"), null_if_empty("contact_last_name")
        ),
        DEFAULT_NUMBER_RULE.usable("contact_phone"),
        DEFAULT_NUMBER_RULE.usable("contact_mobile"),
    ).isNull()
