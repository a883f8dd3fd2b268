"""Streaming jobs that maintain SCD2 history tables."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct

from leadledger.functions.times import as_utc
from leadledger.operators.invoices import qualifying_invoices
from leadledger.operators.joins import split_by_keys
from leadledger.operators.records import list_business_ids, filter_by_business
from leadledger.operators.relational import find_duplicate_keys
from leadledger.operators.scd2 import DimensionSpec
from leadledger.plans.dimensions import (
    CONTACT_DIMENSION,
    open_contact_versions_table,
    extracts_to_snapshots,
    merge_snapshots,
)
from leadledger.plans.history import History
from leadledger.schemas import INVOICES_SCHEMA, LEADS_SCHEMA, RECORD_KEY
from leadledger.sources.published import PublishedTable
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import materialize
from leadledger.streaming.job import (
    BATCH_ID,
    BatchLog,
    StreamJob,
    keep_latest_batch_per_key,
)


class HistoryRefreshJob(StreamJob):
    """Refresh the audited contact-lead history after each micro-batch of leads.

    Batches are incremental rather than full snapshots, so each is first upserted into the leads
    received so far. The other ``sources`` are static as of ``first_run``. Batch *n* uses the run
    time ``first_run + n * interval``, which makes retries idempotent.

    Only businesses present in the batch are rematched, and the source invoices are scanned only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Sources,
        first_run: datetime,
        interval: timedelta,
    ) -> None:
        super().__init__(spark, root)
        self._sources = sources
        self._first_run = first_run
        self._interval = interval
        self._received = BatchLog(
            spark, f"{self.root}/leads", LEADS_SCHEMA, _deduplicate_leads
        )
        self.history = History.at(spark, f"{self.root}/history")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._received.add(batch_df, batch_id)
        run_time = as_utc(self._first_run) + batch_id * self._interval
        if self.history.latest_run is None or self.history.latest_run < run_time:
            _, latest_batch_df = self._received.earlier_and_latest()
            business_ids = list_business_ids(latest_batch_df)
            leads_df = filter_by_business(self._received.read(), business_ids)
            sources = replace(
                self._sources, leads=leads_df, invoices=self._first_invoices()
            )
            self.history.refresh(
                sources, run_time, business_ids, invoices_as_of=self._first_run
            )

    def read(self) -> DataFrame:
        return self.history.read()

    def _first_invoices(self) -> DataFrame:
        """Return each contact's earliest qualifying invoice, persisting the result on first use."""
        table = PublishedTable(
            self.spark, f"{self.root}/first_invoices", INVOICES_SCHEMA
        )
        if not table.exists:
            sales_df = qualifying_invoices(
                self._sources.invoices, self._first_run, self.history.model.sales
            )
            first_invoice = min_by(struct(*INVOICES_SCHEMA.names), "date").alias(
                "first"
            )
            sales_by_contact = sales_df.dropna(subset="date").groupBy(
                "business_mongo_id", "contact_id"
            )
            table.replace(sales_by_contact.agg(first_invoice).select("first.*"))
        return table.read()


def _deduplicate_leads(log: DataFrame) -> DataFrame:
    """Keep each lead's distinct rows from its latest batch. Leads with a unique key are not shuffled or rewritten."""
    duplicate_keys_df = materialize(find_duplicate_keys(log, RECORD_KEY))
    if duplicate_keys_df.isEmpty():
        return log
    duplicates_df, unique_df = split_by_keys(log, duplicate_keys_df, RECORD_KEY)
    return unique_df.unionByName(
        materialize(keep_latest_batch_per_key(RECORD_KEY)(duplicates_df).distinct())
    )


class ContactVersionsJob(StreamJob):
    """Merge daily extracts into the SCD2 contact history. Extracts must arrive complete and in date order."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimension: DimensionSpec = CONTACT_DIMENSION,
    ) -> None:
        super().__init__(spark, root)
        self._dimension = dimension
        self._versions = open_contact_versions_table(
            spark, f"{self.root}/versions", dimension
        )

    def prepare(self, extracts_df: DataFrame) -> DataFrame:
        return extracts_to_snapshots(extracts_df, self._dimension)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self._versions.release.notes.get(BATCH_ID, -1):
            merge_snapshots(
                self._versions, batch_df, self._dimension, **{BATCH_ID: batch_id}
            )

    def read(self) -> DataFrame:
        return self._versions.read()
