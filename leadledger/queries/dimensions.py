"""Queries that build SCD Type 2 (SCD2) histories of contacts and leads, and upsert lead changes."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger.operators import scd2
from leadledger.operators.records import filter_active_leads
from leadledger.plans import dimensions
from leadledger.plans.dimensions import CONTACT_DIMENSION
from leadledger.plans.history import sources_with_feed
from leadledger.queries.inputs import LATER_RUN_TIMES, RUN_TIME
from leadledger.schemas import LEADS_SCHEMA, RECORD_KEY
from leadledger.sources.published import PublishedTable
from leadledger.sources.tables import Sources, read_table
from leadledger.sources.workspace import generate_scratch_path

# Track only the contact channel columns. Contacts missing from an extract stay open.
CONTACT_CHANNEL_DIMENSION = scd2.DimensionSpec(
    RECORD_KEY, ("email", "phone", "mobile"), close_missing=False
)

LEAD_DIMENSION = scd2.DimensionSpec.tracking_all(RECORD_KEY, LEADS_SCHEMA.names)


def daily_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build an SCD2 contact history from the daily extracts, closing contacts that are missing from an extract."""
    return _merge_extracts(spark, data_dir, target, CONTACT_DIMENSION)


def scd2_merge_keep_missing(
    spark: SparkSession,
    data_dir: str,
    dimension: scd2.DimensionSpec = CONTACT_CHANNEL_DIMENSION,
    untracked: tuple[str, ...] = ("name",),
    target: str | None = None,
) -> DataFrame:
    """Merge the daily extracts into an SCD2 history that tracks selected columns and leaves missing contacts open."""
    return _merge_extracts(spark, data_dir, target, dimension, *untracked)


def lead_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed, which has late-arriving and duplicate changes, into the leads and publish the result."""
    table = PublishedTable(
        spark,
        target or generate_scratch_path(spark, "leads"),
        dimensions.MERGED_LEADS_SCHEMA,
    )
    dimensions.upsert_leads(
        table,
        read_table(spark, data_dir, "leads"),
        read_table(spark, data_dir, "lead_feed"),
    )
    return table.read().drop("changed_at")


def scd2_initial_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Initialize an SCD2 history with one open version per active lead."""
    return scd2.merge(
        None,
        filter_active_leads(read_table(spark, data_dir, "leads")),
        LEAD_DIMENSION,
        run_time,
    )


def scd2_merge(
    spark: SparkSession, data_dir: str, merged_at: datetime = LATER_RUN_TIMES[-1]
) -> DataFrame:
    """Merge the change feed into the SCD2 history of active leads. Updates open a new version; deleted leads stay open."""
    return _merge_feed(
        spark, data_dir, merged_at, replace(LEAD_DIMENSION, close_missing=False)
    )


def scd2_hard_deletes(
    spark: SparkSession, data_dir: str, merged_at: datetime = LATER_RUN_TIMES[-1]
) -> DataFrame:
    """Merge the change feed into the SCD2 history of active leads. Updates open a new version; deleted leads are closed."""
    return _merge_feed(spark, data_dir, merged_at, LEAD_DIMENSION)


def _merge_extracts(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    dimension: scd2.DimensionSpec,
    *untracked: str
) -> DataFrame:
    table = dimensions.open_contact_versions_table(
        spark, target or generate_scratch_path(spark, "contacts"), dimension, *untracked
    )
    extracts_df = read_table(spark, data_dir, "contact_extracts")
    dimensions.merge_snapshots(
        table,
        dimensions.extracts_to_snapshots(extracts_df, dimension, *untracked),
        dimension,
    )
    return table.read()


def _merge_feed(
    spark: SparkSession,
    data_dir: str,
    merged_at: datetime,
    dimension: scd2.DimensionSpec,
) -> DataFrame:
    sources = sources_with_feed(
        Sources.read(spark, data_dir),
        read_table(spark, data_dir, "lead_feed"),
        merged_at,
    )
    history_df = scd2_initial_load(spark, data_dir)
    return scd2.merge(
        history_df,
        filter_active_leads(sources.leads),
        dimension,
        merged_at,
        also_covered=sources.leads,
    )
