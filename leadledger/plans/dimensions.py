"""Jobs that maintain the contact and lead dimensions: SCD2 history, upserts and golden records."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadledger.functions.times import timestamp_literal, daily_run_timestamp
from leadledger.operators import identity, scd2
from leadledger.operators.lead_changes import latest_changes
from leadledger.operators.records import list_business_ids, filter_by_business
from leadledger.operators.relational import conform_to_schema, validate_primary_keys
from leadledger.schemas import (
    CONTACTS_SCHEMA,
    LEADS_SCHEMA,
    LONG,
    RECORD_KEY,
    TEXT,
    TIME,
    columns,
    build_scd2_schema,
)
from leadledger.sources.published import BusinessPartitionedTable, PublishedTable
from leadledger.sources.workspace import materialize, scratch_scope

CONTACT_DIMENSION = scd2.DimensionSpec(
    RECORD_KEY, ("email", "name", "first_name", "last_name", "phone", "mobile")
)

MERGED_LEADS_SCHEMA = columns(LEADS_SCHEMA, change_id=LONG, changed_at=TIME)

GOLDEN_IDS_SCHEMA = columns(business_id=TEXT, contact_id=TEXT, golden_id=TEXT)


def extracts_to_snapshots(
    extracts: DataFrame, dimension: scd2.DimensionSpec, *untracked_cols: str
) -> DataFrame:
    """Convert daily extracts to snapshots, setting ``taken_at`` to the run time of each ``extract_date``."""
    taken_at = daily_run_timestamp("extract_date").alias("taken_at")
    return extracts.select(
        *dimension.key, *dimension.tracked, *untracked_cols, taken_at
    )


def open_contact_versions_table(
    spark: SparkSession, root: str, dimension: scd2.DimensionSpec, *untracked_cols: str
) -> BusinessPartitionedTable:
    """Open the table at ``root`` that stores the SCD2 history of contact snapshots."""
    column_types = {
        name: CONTACTS_SCHEMA[name].dataType
        for name in (*dimension.key, *dimension.tracked, *untracked_cols)
    }
    return BusinessPartitionedTable(
        spark, root, build_scd2_schema(columns(**column_types))
    )


@scratch_scope()
def merge_snapshots(
    table: BusinessPartitionedTable,
    snapshots: DataFrame,
    dimension: scd2.DimensionSpec,
    **notes: Any,
) -> None:
    """Merge any number of snapshots into a published SCD2 history. Identical rows are deduplicated.

    A snapshot taken at or before the latest stored time is a no-op if it matches the history, and
    raises ``StaleChangeError`` otherwise. A null key, or a key with conflicting rows in one snapshot,
    raises ``InvalidKeyError``. Only the open versions of changed businesses are rewritten.
    """
    snapshots = materialize(snapshots.distinct())
    validate_primary_keys({"snapshot": snapshots}, [*dimension.key, "taken_at"])
    if not table.exists:
        table.replace(scd2.replay(None, snapshots, dimension), **notes)
        return

    history = table.read()
    if (latest_change_time := scd2.get_latest_change_time(history)) is not None:
        is_new = col("taken_at") > timestamp_literal(latest_change_time)
        old_snapshots = snapshots.filter(~is_new)
        snapshots = snapshots.filter(is_new)
        if not old_snapshots.isEmpty():
            scd2.validate_snapshots_recorded(history, old_snapshots, dimension)
    changed_business_ids = list_business_ids(
        scd2.find_changed_scopes(history, snapshots, dimension)
    )
    apply_snapshots = partial(
        scd2.replay,
        snapshots=filter_by_business(snapshots, changed_business_ids),
        dimension=dimension,
    )
    table.publish(
        table.stage_versions(apply_snapshots, changed_business_ids, covered=None),
        **notes,
    )


def upsert_leads(
    table: PublishedTable, leads: DataFrame, change_feed: DataFrame
) -> None:
    """Upsert lead changes into a published ``MERGED_LEADS_SCHEMA`` table, seeded from ``leads`` on the first run.

    Each lead stores the timestamp and id of its latest change, so an older change that arrives in a
    later feed does not overwrite it.
    """
    existing_leads = table.read() if table.exists else leads
    table.replace(
        latest_changes(
            conform_to_schema(existing_leads, MERGED_LEADS_SCHEMA).union(
                conform_to_schema(change_feed, MERGED_LEADS_SCHEMA)
            )
        )
    )


def merge_duplicate_contacts(
    mapping_table: PublishedTable, contacts: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Publish the golden id mapping (``GOLDEN_IDS_SCHEMA``) for the normalized contacts and return the golden records."""
    with scratch_scope():
        mapping_table.replace(identity.assign_golden_ids(contacts))
    return identity.build_golden_records(contacts, mapping_table.read(), first_sales)
