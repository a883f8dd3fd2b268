"""Jobs that build and refresh the contact-lead history."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, greatest

from leadledger.errors import StaleChangeError
from leadledger.functions.times import as_utc, daily_run_time, timestamp_literal
from leadledger.operators import scd2
from leadledger.operators.audits import BLOCKING_AUDITS, Audit
from leadledger.operators.backfill import backfill_history
from leadledger.operators.joins import split_by_keys
from leadledger.operators.lead_changes import apply_change_feed
from leadledger.operators.records import list_business_ids
from leadledger.operators.relational import total
from leadledger.operators.snapshot import (
    DEFAULT_SNAPSHOT_CONFIG,
    SnapshotConfig,
    build_snapshot,
)
from leadledger.plans.gate import Outcome, Violations, publish_audited, run_audits
from leadledger.plans.maintenance import (
    DestructiveChangePolicy,
    evolve_schema,
    migrate_rows,
    diff_schemas,
)
from leadledger.schemas import PAIR_KEY, columns, build_scd2_schema
from leadledger.sources.published import BusinessPartitionedTable
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import (
    materialize_with_cleanup,
    materialize,
    scratch_scope,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class History:
    """Builds, audits and publishes a contact-lead history table from a snapshot model.

    Every job publishes atomically and records its run time in the same release. A failed job
    therefore leaves the history unchanged and is safe to retry.

    If the model's schema differs from the stored schema, a job first migrates the stored rows.
    ``on_destructive`` controls what happens when the migration drops a column or changes its type.
    """

    table: BusinessPartitionedTable
    model: SnapshotConfig = DEFAULT_SNAPSHOT_CONFIG
    audits: Sequence[Audit] = BLOCKING_AUDITS
    on_destructive: DestructiveChangePolicy = "warn"

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        seed: DataFrame | None = None,
        model: SnapshotConfig | None = None,
    ) -> Self:
        """Open the history stored at ``root``. Before its first publish, it reads as ``seed``, or as empty without one.

        If ``model`` is omitted, the default config is used with the stored schema, which avoids an implicit migration.
        """
        schema = (
            build_scd2_schema((model or DEFAULT_SNAPSHOT_CONFIG).schema)
            if seed is None
            else seed.schema.toNullable()
        )
        table = BusinessPartitionedTable(spark, root, schema, seed)
        if model is None:
            column_types = {
                field.name: field.dataType
                for field in table.release.schema
                if field.name not in scd2.VALIDITY_COLUMNS
            }
            model = replace(DEFAULT_SNAPSHOT_CONFIG, schema=columns(**column_types))
            for change in diff_schemas(DEFAULT_SNAPSHOT_CONFIG.schema, model.schema):
                log.warning("The history %s keeps columns of its own: %s", root, change)
        return cls(table, model)

    def read(self, business_ids: Collection[str] | None = None) -> DataFrame:
        """Read all stored versions, open and closed, for the given businesses."""
        return self.table.read(business_ids)

    @property
    def latest_run(self) -> datetime | None:
        """The time of the latest published run, regardless of which businesses it covered."""
        return self._noted_time("latest_run")

    @property
    def complete_through(self) -> datetime | None:
        """The time of the latest published run that covered all businesses."""
        return self._noted_time("complete_through")

    def is_due(self, run_time: datetime) -> bool:
        """Return whether ``run_time`` is later than every published run that covered all businesses."""
        return self.complete_through is None or as_utc(run_time) > self.complete_through

    @scratch_scope()
    def refresh(
        self,
        sources: Sources,
        run_time: datetime,
        business_ids: Collection[str] | None = None,
        invoices_as_of: datetime | None = None,
        already_blocked: Violations | None = None,
    ) -> Outcome:
        """Rebuild the snapshot for the given businesses, merge it as new SCD2 versions, then audit and publish.

        On an empty history this is the initial load. Later runs write only the open and newly closed
        versions of the businesses that changed. Reruns are idempotent. Raises ``StaleChangeError`` if the
        sources have changed since a run at the same time, or if the history already has a later timestamp.

        ``invoices_as_of`` overrides the run time as the invoice cutoff. ``already_blocked`` is for callers
        that have checked all businesses and left the failing ones out of ``business_ids``: those are
        added to the result, and the run counts as complete.
        """
        run_time = as_utc(run_time)
        latest_time = self._latest_time()
        if latest_time is not None and run_time < latest_time:
            raise StaleChangeError(
                f"The run at {run_time} is older than the history, which reaches to {latest_time}"
            )
        self._adopt_model_schema()

        history_df = self.read(business_ids) if self.table.has_rows else None
        snapshot_df = build_snapshot(
            sources.only(business_ids),
            invoices_as_of or run_time,
            history_df,
            self.model,
        )
        if history_df is None:
            staged_parts = self.table.stage(
                scd2.create_open_versions(snapshot_df, run_time)
            )
        else:
            changes = scd2.find_changes(
                history_df, snapshot_df, _build_dimension_spec(snapshot_df)
            )
            if run_time == latest_time:
                _validate_idempotent_rerun(history_df, changes, run_time)
            merge_changes = partial(
                scd2.apply_changes,
                changes=changes,
                dimension=_build_dimension_spec(snapshot_df),
                run_time=run_time,
            )
            split_close_candidates = partial(
                split_by_keys,
                wanted=changes.filter("NOT wanted"),
                keys=_build_dimension_spec(snapshot_df).key,
            )
            staged_parts = self.table.stage_versions(
                merge_changes,
                list_business_ids(changes),
                business_ids,
                split_close_candidates,
            )
        return self._publish(
            staged_parts, sources, run_time, business_ids, already_blocked
        )

    def preview(
        self,
        sources: Sources,
        run_time: datetime,
        business_ids: Collection[str] | None = None,
    ) -> DataFrame:
        """Dry-run a refresh and return its change plan (see :func:`build_change_plan`), without auditing or publishing."""
        history_df = migrate_rows(
            self.read(business_ids), build_scd2_schema(self.model.schema)
        )
        filtered_sources = sources.only(business_ids)
        return materialize_with_cleanup(
            lambda: build_change_plan(
                history_df,
                build_snapshot(filtered_sources, run_time, history_df, self.model),
            )
        )

    def catch_up(
        self,
        load_sources_as_of: Callable[[datetime], Sources],
        run_times: Iterable[datetime],
    ) -> dict[datetime, Outcome]:
        """Refresh for each run time that is still due, oldest first, using the sources as of that time."""
        results = {}
        for run_time in sorted(
            {as_utc(run_time) for run_time in run_times if self.is_due(run_time)}
        ):
            with scratch_scope():
                results[run_time] = self.refresh(load_sources_as_of(run_time), run_time)
        return results

    @scratch_scope()
    def backfill(
        self,
        sources: Sources,
        start_date: date,
        end_date: date,
        business_ids: Collection[str] | None = None,
    ) -> Outcome:
        """Overwrite the given businesses' history with what daily runs over the inclusive date range would have built."""
        self._adopt_model_schema()
        candidate_df = backfill_history(
            sources.only(business_ids), start_date, end_date, self.model
        )
        return self._publish(
            self.table.stage(candidate_df),
            sources,
            daily_run_time(end_date),
            business_ids,
        )

    def damaged_businesses(self) -> list[str]:
        """Return the ids of the businesses whose stored rows fail a blocking audit."""
        return list(run_audits(self.read(), self.audits).blocked)

    @scratch_scope()
    def restate(
        self, sources: Sources, run_time: datetime, business_ids: Collection[str] | None
    ) -> Outcome:
        """Discard the given businesses' versions and reinitialize their history at ``run_time``."""
        self._adopt_model_schema()
        snapshot_df = build_snapshot(
            sources.only(business_ids), run_time, None, self.model
        )
        staged_parts = self.table.stage(
            scd2.create_open_versions(snapshot_df, run_time)
        )
        return self._publish(staged_parts, sources, as_utc(run_time), business_ids)

    def _adopt_model_schema(self) -> None:
        target_schema = build_scd2_schema(self.model.schema)
        if diff_schemas(self.table.release.schema, target_schema):
            evolve_schema(self.table, target_schema, self.on_destructive)

    def _publish(
        self,
        staged_parts: Mapping[str, str],
        sources: Sources,
        run_time: datetime,
        business_ids: Collection[str] | None,
        already_blocked: Violations | None = None,
    ) -> Outcome:
        if business_ids is None or already_blocked is not None:
            metadata = {
                "latest_run": run_time.isoformat(),
                "complete_through": run_time.isoformat(),
            }
        else:
            metadata = {
                "latest_run": max(run_time, self._latest_time() or run_time).isoformat()
            }
        if (
            view_business_ids := self.table.release.notes.get("viewed_businesses")
        ) is not None:
            source_business_ids = list_business_ids(
                sources.businesses.withColumnRenamed("id", "business_id")
            )
            metadata["viewed_businesses"] = sorted(
                {*view_business_ids, *source_business_ids}
            )
        return publish_audited(
            self.table,
            staged_parts,
            business_ids,
            self.audits,
            already_blocked,
            **metadata,
        )

    def _latest_time(self) -> datetime | None:
        """Return the latest run time, or the latest change time for a seeded history with no recorded run."""
        return self.latest_run or (
            scd2.get_latest_change_time(self.read()) if self.table.has_rows else None
        )

    def _noted_time(self, metadata_key: str) -> datetime | None:
        iso_timestamp = self.table.release.notes.get(metadata_key)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def sources_with_feed(sources: Sources, feed: DataFrame, run_time: datetime) -> Sources:
    """Return the sources after applying the lead changes that arrived at or before ``run_time``."""
    arrived_changes_df = feed.filter(col("arrived_at") <= timestamp_literal(run_time))
    return replace(
        sources,
        leads=materialize(
            apply_change_feed(sources.leads, arrived_changes_df).drop("change_id")
        ),
    )


def build_change_plan(history_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Return one row for each pair or placeholder that merging the snapshot would change.

    ``action`` is insert, update or delete; ``rows_closed`` and ``row_added`` give the details.
    """
    action_expr = "CASE WHEN open_rows = 0 THEN 'insert' WHEN wanted THEN 'update' ELSE 'delete' END AS action"
    return (
        scd2.compare_with_snapshot(
            history_df, snapshot_df, _build_dimension_spec(snapshot_df)
        )
        .groupBy(*PAIR_KEY)
        .agg(
            expr("sum(if(wanted, 0, open_rows)) AS rows_closed"),
            expr("bool_or(wanted AND open_rows = 0) AS row_added"),
            total("open_rows"),
            bool_or("wanted").alias("wanted"),
        )
        .filter("rows_closed > 0 OR row_added")
        .selectExpr(*PAIR_KEY, action_expr, "rows_closed", "row_added")
    )


def _build_dimension_spec(snapshot_df: DataFrame) -> scd2.DimensionSpec:
    return scd2.DimensionSpec.tracking_all(("surrogate_id",), snapshot_df.columns)


def _validate_idempotent_rerun(
    history_df: DataFrame, changes: DataFrame, run_time: datetime
) -> None:
    """Raise ``StaleChangeError`` if a business already updated at ``run_time`` has further changes."""
    updated_businesses_df = (
        history_df.filter(
            greatest(*scd2.VALIDITY_COLUMNS) == timestamp_literal(run_time)
        )
        .select("business_id")
        .distinct()
    )
    for change in changes.join(updated_businesses_df, "business_id", "left_semi").take(
        1
    ):
        raise StaleChangeError(
            f"Business {change.business_id} has changed since its run at {run_time}"
        )
