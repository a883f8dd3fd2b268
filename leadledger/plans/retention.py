"""Retention and erasure jobs that remove expired versions and the PII of deleted records from a published history.

Each job publishes the reduced history and lists the folders referenced only by expired releases. The library
never deletes files written by an earlier run, so those folders must be removed with external storage tooling.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, struct, when

from leadledger.functions.rules import any_match, is_true
from leadledger.functions.times import as_utc, timestamp_literal
from leadledger.operators.intervals import validity_micros
from leadledger.operators.joins import lookup_join
from leadledger.operators.records import list_business_ids, filter_active_leads
from leadledger.schemas import CONTACT_KEY, FIRST_MATCH_COLUMN, LEAD_KEY, PAIR_KEY
from leadledger.sources.catalog import update_views
from leadledger.sources.published import BusinessPartitionedTable
from leadledger.sources.tables import Sources

log = logging.getLogger(__name__)

CONTACT_PII_COLUMNS = tuple(
    f"contact_{name}"
    for name in ("email", "phone", "mobile", "first_name", "last_name", "name")
)
LEAD_PII_COLUMNS = ("lead_email", "lead_phone", "lead_name")


@dataclass(frozen=True)
class CleanupPlan:
    """Whether each release number is safe to delete (``can_go``), and the ``folders`` that no retained release references."""

    can_go: dict[int, bool]
    folders: list[str]


def add_retention_decisions(history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Add a ``decision`` column holding the reason each version is retained, or ``remove``.

    Open versions and versions closed after the cutoff are retained. So is the latest version showing that
    a pair matched or that a contact had a first match, because later refreshes depend on it.
    """
    end_micros = validity_micros()["end"]
    evidence_rules = {
        "pair_evidence": (PAIR_KEY, any_match()),
        "first_match_evidence": (CONTACT_KEY, is_true(FIRST_MATCH_COLUMN)),
    }
    joined_df = history_df
    decision = when(col("valid_to").isNull(), "open").when(
        col("valid_to") > timestamp_literal(cutoff), "recent"
    )
    for reason, (key_columns, is_evidence) in evidence_rules.items():
        # Wrap the join key in a struct so that the join is null-safe on the lead id.
        latest_evidence_df = (
            history_df.filter(is_evidence)
            .groupBy(*key_columns)
            .agg(F.max(end_micros).alias(reason))
            .select(struct(*key_columns).alias("_key"), reason)
        )
        joined_df = lookup_join(
            joined_df.withColumn("_key", struct(*key_columns)),
            latest_evidence_df,
            ["_key"],
            "left",
        ).drop("_key")
        decision = decision.when(is_evidence & (end_micros == col(reason)), reason)
    return joined_df.select(
        *history_df.columns, decision.otherwise("remove").alias("decision")
    )


def apply_retention(
    table: BusinessPartitionedTable, run_time: datetime, retention_period: timedelta
) -> CleanupPlan:
    """Republish the history without its expired versions. A release expires ``retention_period`` after it is superseded."""
    cutoff = as_utc(run_time) - retention_period
    affected_business_ids = list_business_ids(
        add_retention_decisions(table.read(), cutoff).filter("decision = 'remove'")
    )
    retained_df = (
        add_retention_decisions(table.read(affected_business_ids), cutoff)
        .filter("decision != 'remove'")
        .drop("decision")
    )
    _replace_businesses(table, retained_df, affected_business_ids)

    def is_published_by_cutoff(published_at: str | None) -> bool:
        return (
            published_at is not None and datetime.fromisoformat(published_at) <= cutoff
        )

    return _build_cleanup_plan(
        table,
        {
            release.number
            for release, successor in pairwise(table.releases())
            if is_published_by_cutoff(successor.published_at)
        },
    )


def erase_pii(table: BusinessPartitionedTable, sources: Sources) -> CleanupPlan:
    """Republish the history with the PII of deleted contacts and leads set to null. No versions are opened or closed.

    Earlier releases still contain the PII, so erasure is complete only once the listed folders are deleted.
    """
    erasure_conditions = _build_erasure_conditions(table.release.schema.names)
    needs_erasure_flags = array(
        *(
            is_deleted & col(name).isNotNull()
            for name, is_deleted in erasure_conditions.items()
        )
    )
    affected_business_ids = list_business_ids(
        _join_source_presence(table.read(), sources).filter(
            array_contains(needs_erasure_flags, True)
        )
    )

    flagged_df = _join_source_presence(table.read(affected_business_ids), sources)
    erased_df = flagged_df.withColumns(
        {
            name: when(~is_deleted, col(name))
            for name, is_deleted in erasure_conditions.items()
        }
    )
    _replace_businesses(
        table, erased_df.select(*table.release.schema.names), affected_business_ids
    )

    cleanup_plan = _build_cleanup_plan(table, set(range(table.release.number)))
    if cleanup_plan.folders:
        log.warning(
            "%d unused folder(s) of %s may still hold erased details",
            len(cleanup_plan.folders),
            table.root,
        )
    return cleanup_plan


def _build_erasure_conditions(stored_columns: list[str]) -> dict[str, Column]:
    """Map each stored PII column to the condition under which it is set to null."""
    is_contact_deleted = col("_has_contact").isNull()
    is_lead_deleted = col("lead_id").isNotNull() & col("_has_lead").isNull()
    conditions = dict.fromkeys(CONTACT_PII_COLUMNS, is_contact_deleted) | dict.fromkeys(
        LEAD_PII_COLUMNS, is_lead_deleted
    )
    return {
        name: is_deleted
        for name, is_deleted in conditions.items()
        if name in stored_columns
    }


def _join_source_presence(history_df: DataFrame, sources: Sources) -> DataFrame:
    contact_keys_df = sources.contacts.selectExpr(
        "business_id", "id AS contact_id", "true AS _has_contact"
    ).distinct()
    lead_keys_df = (
        filter_active_leads(sources.leads)
        .selectExpr("business_id", "id AS lead_id", "true AS _has_lead")
        .distinct()
    )
    return lookup_join(
        lookup_join(history_df, contact_keys_df, CONTACT_KEY, "left"),
        lead_keys_df,
        LEAD_KEY,
        "left",
    )


def _replace_businesses(
    table: BusinessPartitionedTable, df: DataFrame, business_ids: list[str]
) -> None:
    if business_ids or not table.exists:
        table.publish_businesses(
            table.stage(df) if business_ids else {}, business_ids, held_back=[]
        )
    update_views(table)


def _build_cleanup_plan(
    table: BusinessPartitionedTable, expired_release_numbers: set[int]
) -> CleanupPlan:
    releases = list(table.releases())
    folders = table.unused_folders(
        release for release in releases if release.number not in expired_release_numbers
    )
    return CleanupPlan(
        {
            release.number: release.number in expired_release_numbers
            for release in releases
        },
        folders,
    )
