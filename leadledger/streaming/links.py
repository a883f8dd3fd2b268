"""Streaming job that incrementally maintains contact-lead links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from leadledger.operators.lead_changes import latest_changes
from leadledger.operators.matching import match_lead_batch, match_pairs
from leadledger.operators.records import filter_active_leads, normalize_leads
from leadledger.operators.relational import union_all
from leadledger.schemas import (
    LEAD_KEY,
    LINKS_SCHEMA,
    LONG,
    RECORD_KEY,
    TEXT,
    TIME,
    columns,
)
from leadledger.sources.workspace import materialize
from leadledger.streaming.job import BatchLog, StreamJob, keep_latest_batch_per_key

_APPLIED_CHANGES_SCHEMA = columns(
    business_id=TEXT, id=TEXT, changed_at=TIME, change_id=LONG
)
_INITIAL_BATCH_ID = -1


class LeadMatchingJob(StreamJob):
    """Consume a lead change feed, matching only the changed leads against the static, normalized ``contacts``.

    The last applied change is tracked per lead, so stale changes that arrive out of order are ignored.
    """

    def __init__(self, spark: SparkSession, root: str, contacts: DataFrame) -> None:
        super().__init__(spark, root)
        self._contacts = contacts
        self._links = BatchLog(
            spark,
            f"{self.root}/links",
            LINKS_SCHEMA,
            keep_latest_batch_per_key(LEAD_KEY),
        )
        self._applied = BatchLog(
            spark, f"{self.root}/applied", _APPLIED_CHANGES_SCHEMA, latest_changes
        )

    def load(self, leads: DataFrame) -> None:
        """Load the initial links from a snapshot of leads taken before the change feed, unless already loaded."""
        if not self._links.holds(_INITIAL_BATCH_ID):
            self._links.add(
                match_pairs(
                    self._contacts, normalize_leads(filter_active_leads(leads))
                ),
                _INITIAL_BATCH_ID,
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._applied.holds(batch_id):
            return
        latest_df = materialize(latest_changes(batch_df))
        version = struct("changed_at", "change_id")
        applied_df = self._applied.read(latest_df.select(*RECORD_KEY)).select(
            *RECORD_KEY, version.alias("applied")
        )
        is_newer = col("applied").isNull() | (version > col("applied"))
        changes_df = materialize(
            latest_df.join(applied_df, list(RECORD_KEY), "left")
            .filter(is_newer)
            .drop("applied")
        )
        # A row with a null contact_id is a tombstone: it clears the old links of a lead that no longer has any.
        tombstones_df = changes_df.selectExpr("business_id", "id AS lead_id")
        links_df = match_lead_batch(
            self._contacts, normalize_leads(filter_active_leads(changes_df))
        )
        self._links.add(union_all([links_df, tombstones_df]), batch_id)
        self._applied.add(changes_df, batch_id)

    def read(self) -> DataFrame:
        return self._links.read().filter("contact_id IS NOT NULL")
