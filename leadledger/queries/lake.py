"""Jobs that write data lake tables and register them in the catalog. Each returns the result as read back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, count_if, lit

from leadledger.functions.keys import business_slug
from leadledger.operators.invoices import resolve_business
from leadledger.operators.records import list_business_ids
from leadledger.plans.extracts import SourceExtracts
from leadledger.plans.history import History
from leadledger.queries.inputs import (
    RUN_TIME,
    get_largest_businesses,
    load_stored_history,
)
from leadledger.schemas import HISTORY_SCHEMA
from leadledger.sources import catalog
from leadledger.sources.published import BusinessPartitionedTable
from leadledger.sources.tables import Sources, read_table, table_path
from leadledger.sources.workspace import materialize, generate_scratch_path

DEFAULT_CATALOG_SCHEMA = "attribution"


def parquet_sink(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_CATALOG_SCHEMA
) -> DataFrame:
    """Write the invoices of known businesses to ``<schema>.invoices``, partitioned by business."""
    invoices = resolve_business(
        read_table(spark, data_dir, "invoices"),
        read_table(spark, data_dir, "businesses"),
    )
    return catalog.replace_table(
        invoices,
        f"{schema}.invoices",
        f"{catalog.get_schema_location(spark, schema)}/invoices",
    )


def tenant_fanout(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_CATALOG_SCHEMA
) -> DataFrame:
    """Create a view of the stored history for each business and return summary statistics per view."""
    businesses = read_table(spark, data_dir, "businesses").select(
        col("id").alias("business_id")
    )
    table = BusinessPartitionedTable(
        spark,
        f"{catalog.get_schema_location(spark, schema)}/contact_lead_history",
        HISTORY_SCHEMA,
    )
    table.replace(
        load_stored_history(spark, data_dir).join(
            businesses, "business_id", "left_semi"
        )
    )

    name = f"{schema}.contact_lead_history"
    catalog.create_business_views(table, name, list_business_ids(businesses))
    return _describe_views(businesses, name).drop("last_closed")


def tenant_tables_current(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    schema: str = DEFAULT_CATALOG_SCHEMA,
    target: str | None = None,
) -> DataFrame:
    """Summarize each business's view before and after a refresh, which updates the views automatically."""
    sources = Sources.read(spark, data_dir)
    businesses = sources.businesses.select(col("id").alias("business_id"))
    pipeline = History.at(
        spark,
        target or generate_scratch_path(spark, "history"),
        load_stored_history(spark, data_dir),
    )
    catalog.get_schema_location(spark, schema)
    name = f"{schema}.current_history"

    def capture_view_stats(stage: str) -> DataFrame:
        view_stats = _describe_views(businesses, name).drop("contacts")
        return materialize(
            view_stats.select(
                "business_id", lit(stage).alias("stage"), *view_stats.columns[1:]
            )
        )

    catalog.create_business_views(pipeline.table, name, list_business_ids(businesses))
    stats_before = capture_view_stats("before")
    pipeline.refresh(sources, run_time)
    return stats_before.union(capture_view_stats("after"))


def tenant_source_extract(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    businesses: list[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Extract and summarize the refresh inputs for the given businesses (default: the two largest)."""
    business_ids = (
        get_largest_businesses(spark, data_dir) if businesses is None else businesses
    )
    extracts = SourceExtracts(spark, target or generate_scratch_path(spark, "extracts"))
    extracts.write(Sources.read(spark, data_dir), business_ids, run_time)
    return extracts.describe(business_ids)


def view_scan(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_CATALOG_SCHEMA
) -> DataFrame:
    """Expose the open versions of the stored history as the catalog view ``current_matches``."""
    table_name = catalog.generate_table_name(spark, schema, "match_history")
    catalog.register_table(
        spark, table_name, table_path(data_dir, "match_history"), HISTORY_SCHEMA
    )
    return catalog.create_current_view(spark, f"{schema}.current_matches", table_name)


def external_table_write(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Create an external table at ``target`` from the earliest contact extract, then append the later ones."""
    name = name or catalog.generate_table_name(
        spark, DEFAULT_CATALOG_SCHEMA, "contact_extracts"
    )
    target = target or generate_scratch_path(spark, "contact_extracts")
    extracts = read_table(spark, data_dir, "contact_extracts")
    is_earliest = col("extract_date") == lit(
        extracts.agg(F.min("extract_date")).first()[0]
    )
    catalog.append_missing_rows(
        extracts.filter(is_earliest), name, target, "extract_date"
    )
    return catalog.append_missing_rows(
        extracts.filter(~is_earliest), name, target, "extract_date"
    )


def _describe_views(businesses: DataFrame, name: str) -> DataFrame:
    """Return each business's ``output_name`` and view statistics, computed from the shared base view."""
    view_stats = (
        businesses.sparkSession.table(name)
        .groupBy("business_id")
        .agg(
            count("*").alias("versions"),
            count_if(col("valid_to").isNull()).alias("open_versions"),
            count_distinct("contact_id").alias("contacts"),
            F.max("valid_from").alias("last_opened"),
            F.max("valid_to").alias("last_closed"),
        )
    )
    view_names = businesses.withColumn(
        "output_name", concat(lit(f"{name}_"), business_slug("business_id"))
    )
    return view_names.join(view_stats, "business_id", "left").fillna(0)
