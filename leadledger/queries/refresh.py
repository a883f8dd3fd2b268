"""End-to-end jobs that publish the contact-lead history. Most return the published table."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadledger.operators.scd2 import VALIDITY_COLUMNS
from leadledger.operators.snapshot import SnapshotConfig
from leadledger.plans import maintenance, retention
from leadledger.plans.history import History, sources_with_feed
from leadledger.plans.lead_carry import refresh_with_lead_carry
from leadledger.queries import inputs
from leadledger.queries.inputs import (
    FIRST_RUN_DAY,
    LAST_RUN_DAY,
    LATER_RUN_TIMES,
    RUN_TIME,
)
from leadledger.schemas import DATE, HISTORY_SCHEMA, TIME, columns
from leadledger.sources.tables import Sources, read_table
from leadledger.sources.workspace import generate_scratch_path

# The history schema with contact_name dropped, first_invoice_date typed as a date and lead_created_at added.
EVOLVED_HISTORY_SCHEMA = columns(
    **{
        field.name: field.dataType
        for field in HISTORY_SCHEMA
        if field.name != "contact_name"
    }
    | {"first_invoice_date": DATE, "lead_created_at": TIME}
)


def history_first_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Run the initial load: build the history from the four source tables, then audit and publish it."""
    pipeline = History.at(spark, target or generate_scratch_path(spark, "history"))
    pipeline.refresh(Sources.read(spark, data_dir), run_time)
    return pipeline.read()


def contact_lead_history(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    businesses: list[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the daily refresh: merge a new snapshot into the history and publish each business that passes its audits."""
    pipeline = _bootstrap_history(spark, data_dir, target)
    pipeline.refresh(Sources.read(spark, data_dir), run_time, businesses)
    return pipeline.read()


def history_refresh_selected(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    businesses: list[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Refresh the given businesses (default: the two largest), leaving the others unchanged."""
    business_ids = (
        inputs.get_largest_businesses(spark, data_dir)
        if businesses is None
        else businesses
    )
    return contact_lead_history(spark, data_dir, run_time, business_ids, target)


def history_refresh_lead_carry(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Refresh using lead-level carry-forward, and report row counts and publish status per business."""
    return refresh_with_lead_carry(
        _bootstrap_history(spark, data_dir, target),
        Sources.read(spark, data_dir),
        run_time,
    )


def history_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = LATER_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Run missed refreshes in order, each using the lead changes received by its run time."""
    pipeline = _bootstrap_history(spark, data_dir, target)
    lead_feed = read_table(spark, data_dir, "lead_feed")
    pipeline.catch_up(
        partial(sources_with_feed, Sources.read(spark, data_dir), lead_feed), run_times
    )
    return pipeline.read()


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_RUN_DAY,
    last_day: date = LAST_RUN_DAY,
    target: str | None = None,
) -> DataFrame:
    """Backfill every daily run in a date range from the sources' creation, deletion and update timestamps."""
    pipeline = History.at(spark, target or generate_scratch_path(spark, "history"))
    pipeline.backfill(Sources.read(spark, data_dir), first_day, last_day)
    return pipeline.read()


def history_restate(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Discard the history of each business that fails an audit and reinitialize it from the sources."""
    pipeline = _bootstrap_history(spark, data_dir, target)
    pipeline.restate(
        Sources.read(spark, data_dir), run_time, pipeline.damaged_businesses()
    )
    return pipeline.read()


def history_change_plan(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Dry-run a refresh and return the keys it would insert, update or close. Nothing is published."""
    return _bootstrap_history(spark, data_dir, target).preview(
        Sources.read(spark, data_dir), run_time
    )


def evolve_history(
    spark: SparkSession,
    data_dir: str,
    schema: StructType = EVOLVED_HISTORY_SCHEMA,
    target: str | None = None,
) -> DataFrame:
    """Migrate the stored history to a new schema, with a warning for each dropped or retyped column."""
    pipeline = _bootstrap_history(spark, data_dir, target)
    maintenance.evolve_schema(pipeline.table, schema)
    return pipeline.read()


def history_refresh_evolving(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    schema: StructType = EVOLVED_HISTORY_SCHEMA,
    target: str | None = None,
) -> DataFrame:
    """Refresh with a changed snapshot schema. The refresh detects the change, warns and migrates the stored rows."""
    snapshot_config = SnapshotConfig(
        schema=StructType(
            [field for field in schema if field.name not in VALIDITY_COLUMNS]
        )
    )
    pipeline = _bootstrap_history(spark, data_dir, target, snapshot_config)
    pipeline.refresh(Sources.read(spark, data_dir), run_time)
    return pipeline.read().select(*schema.names)


def history_retention(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    period: timedelta = timedelta(days=365),
    target: str | None = None,
) -> DataFrame:
    """Purge expired versions that no later refresh needs, and return the retention decision for every version."""
    pipeline = _bootstrap_history(spark, data_dir, target)
    decisions = retention.add_retention_decisions(pipeline.read(), run_time - period)
    retention.apply_retention(pipeline.table, run_time, period)
    return decisions


def history_erasure(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Erase the PII of removed contacts and deleted leads from the history and publish the result."""
    pipeline = _bootstrap_history(spark, data_dir, target)
    retention.erase_pii(pipeline.table, Sources.read(spark, data_dir))
    return pipeline.read()


def history_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact the stored history by deduplicating rows and merging consecutive unchanged versions."""
    pipeline = _bootstrap_history(spark, data_dir, target)
    maintenance.compact_history(pipeline.table)
    return pipeline.read()


def _bootstrap_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    model: SnapshotConfig | None = None,
) -> History:
    """Return the history pipeline at ``target``, seeded with the history stored in ``data_dir``."""
    return History.at(
        spark,
        target or generate_scratch_path(spark, "history"),
        inputs.load_stored_history(spark, data_dir),
        model,
    )
