"""Type 2 slowly changing dimensions (SCD2).

A history table has the snapshot's columns followed by ``valid_from`` (inclusive) and ``valid_to``
(exclusive, null while the version is open). Closed versions are immutable.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    nullif,
    timestamp_micros,
    when,
)

from leadledger.errors import StaleChangeError
from leadledger.functions.rules import is_true
from leadledger.functions.times import as_utc, timestamp_literal
from leadledger.operators.intervals import (
    OPEN_END_MICROS,
    merge_intervals,
    validity_micros,
)
from leadledger.operators.joins import lookup_join
from leadledger.operators.ordered import apply_with_skew_handling
from leadledger.operators.relational import (
    select_distinct,
    validate_primary_keys,
    union_all,
)
from leadledger.sources.workspace import materialize

VALIDITY_COLUMNS = ("valid_from", "valid_to")


@dataclass(frozen=True)
class DimensionSpec:
    """Versioning configuration for an SCD2 table.

    A change to a ``tracked`` column opens a new version of the row's ``key``; other columns keep
    the values they had when the version opened. With ``close_missing``, a key that is absent from
    a snapshot is closed. Snapshots are taken per ``scope``, such as a business: a scope with no
    rows in a snapshot is treated as not observed, and none of its versions are closed.
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    close_missing: bool = True
    scope: tuple[str, ...] = ("business_id",)

    @classmethod
    def tracking_all(cls, key: tuple[str, ...], columns: Iterable[str]) -> Self:
        """Create a spec that tracks every non-key column."""
        return cls(key, tuple(name for name in columns if name not in key))

    def tracked_values(self) -> Column:
        """Return the tracked columns as a single struct for null-safe comparison."""
        return expr(f"struct({', '.join(f'`{name}`' for name in self.tracked)})")


def filter_current_rows(history: DataFrame) -> DataFrame:
    """Return the open (current) versions."""
    return history.filter(col("valid_to").isNull())


def filter_closed_rows(history: DataFrame) -> DataFrame:
    """Return the closed (expired) versions."""
    return history.filter(col("valid_to").isNotNull())


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a version was valid at ``timestamp``."""
    return (col("valid_from") <= timestamp) & (
        col("valid_to").isNull() | (col("valid_to") > timestamp)
    )


def filter_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    return history.filter(is_valid_at(timestamp_literal(timestamp)))


def create_open_versions(snapshot: DataFrame, run_time: datetime) -> DataFrame:
    """Convert each snapshot row to an open version valid from ``run_time``."""
    return snapshot.withColumns(
        {
            "valid_from": timestamp_literal(run_time),
            "valid_to": lit(None).cast("timestamp"),
        }
    )


def compare_with_snapshot(
    history: DataFrame, snapshot: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Compare the open versions with a snapshot, returning one row per distinct key and tracked values.

    ``open_rows`` counts the open versions with these values, and ``wanted`` is true if the snapshot
    contains them. Partial aggregation collapses any number of duplicate versions before the shuffle.
    """
    compare_cols = [*dimension.key, *dimension.tracked]
    untracked_aggs = [
        any_value(name, True).alias(name)
        for name in snapshot.columns
        if name not in compare_cols
    ]
    current_rows = filter_current_rows(history).selectExpr(
        *compare_cols, "true AS _stored"
    )
    return (
        union_all([current_rows, snapshot.selectExpr("*", "false AS _stored")])
        .groupBy(*compare_cols)
        .agg(
            expr("count_if(_stored) AS open_rows"),
            expr("bool_or(NOT _stored) AS wanted"),
            *untracked_aggs,
        )
    )


def find_changes(
    history: DataFrame, snapshot: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Materialize and return the rows of :func:`compare_with_snapshot` that open (``wanted``) or close a version."""
    changes = materialize(
        compare_with_snapshot(history, snapshot, dimension)
        .filter("open_rows = 0 OR NOT wanted")
        .drop("open_rows")
    )
    if dimension.close_missing:
        return changes
    return lookup_join(
        changes,
        changes.filter("wanted").select(*dimension.key),
        dimension.key,
        "left_semi",
    )


def apply_changes(
    history: DataFrame, changes: DataFrame, dimension: DimensionSpec, run_time: datetime
) -> DataFrame:
    """Apply the output of :func:`find_changes` to the history, effective at ``run_time``.

    Daily changes are small and Spark knows their size, so this usually avoids shuffling the history.
    """
    tracked_values = dimension.tracked_values().alias("_values")
    rows_to_close = changes.filter("NOT wanted").select(
        *dimension.key, tracked_values, timestamp_literal(run_time).alias("valid_to")
    )
    current_rows = (
        filter_current_rows(history).drop("valid_to").select("*", tracked_values)
    )
    return (
        filter_closed_rows(history)
        .unionByName(
            lookup_join(
                current_rows, rows_to_close, [*dimension.key, "_values"], "left"
            ).drop("_values")
        )
        .unionByName(
            create_open_versions(changes.filter("wanted").drop("wanted"), run_time)
        )
    )


def get_latest_change_time(history: DataFrame) -> datetime | None:
    """Return the latest time at which a version was opened or closed."""
    return history.agg(F.max(greatest(*VALIDITY_COLUMNS))).toArrow()[0][0].as_py()


def merge(
    history: DataFrame | None,
    snapshot: DataFrame,
    dimension: DimensionSpec,
    run_time: datetime,
    also_covered: DataFrame | None = None,
) -> DataFrame:
    """Merge a full snapshot of some scopes, taken at ``run_time``, into the history. Other scopes are unchanged.

    The snapshot covers the scopes it has rows for, plus those in ``also_covered``, which were observed
    to be empty. Raises ``InvalidKeyError`` for a null or duplicate key, and ``StaleChangeError`` for a
    change that is not later than all stored changes. A corrupt history is tolerated: each open version
    of a key is compared independently, and duplicates are preserved.
    """
    validate_primary_keys({"snapshot": snapshot}, dimension.key)
    if history is None:
        return create_open_versions(snapshot, run_time)

    observed_scopes = union_all(
        df.select(*dimension.scope) for df in (snapshot, also_covered) if df is not None
    )
    scoped_history = (
        lookup_join(history, observed_scopes.distinct(), dimension.scope, "left_semi")
        if dimension.scope
        else history
    )
    changes = find_changes(scoped_history, snapshot, dimension)
    latest_change_time = get_latest_change_time(history)
    if (
        latest_change_time is not None
        and as_utc(run_time) <= latest_change_time
        and not changes.isEmpty()
    ):
        raise StaleChangeError(
            f"The snapshot of {run_time} has changes, but the history reaches to {latest_change_time}"
        )
    return apply_changes(history, changes, dimension, run_time)


def find_changed_scopes(
    history: DataFrame, snapshots: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return the scopes in which a :func:`replay` of the snapshots would open or close a version."""
    return select_distinct(
        _find_snapshot_mismatches(filter_current_rows(history), snapshots, dimension),
        dimension.scope,
    )


def replay(
    history: DataFrame | None, snapshots: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Apply any number of snapshots to the history, as if each scope's snapshots were merged in order.

    ``snapshots`` must have one row per key and ``taken_at``, which must be later than everything stored
    for that scope. The history must have at most one open version per key. Each key therefore has at
    most one row per run, so window partitions are bounded by the number of runs, not by data volume.
    """
    value_cols = snapshots.drop("taken_at").columns
    runs = select_distinct(snapshots, [*dimension.scope, "taken_at"])
    observations = snapshots
    if dimension.close_missing:
        next_run = lead("taken_at").over(
            Window.partitionBy(*dimension.scope).orderBy("taken_at")
        )
        observations = lookup_join(
            observations, runs.withColumn("_until", next_run), runs.columns
        )
    observations = observations.withColumnRenamed("taken_at", "valid_from")

    if history is not None:
        current_rows = filter_current_rows(history).drop("valid_to")
        if dimension.close_missing:
            first_runs = runs.groupBy(*dimension.scope).agg(
                F.min("taken_at").alias("_until")
            )
            current_rows = lookup_join(
                current_rows, first_runs, dimension.scope, "left"
            )
        observations = observations.unionByName(current_rows)

    key_window = Window.partitionBy(*dimension.key).orderBy("valid_from")
    if not dimension.close_missing:
        observations = observations.withColumn(
            "_until", lead("valid_from").over(key_window)
        )
    is_unchanged = (
        lag(dimension.tracked_values()).over(key_window) == dimension.tracked_values()
    )
    is_contiguous = lag("_until").over(key_window) == col("valid_from")
    versions = (
        observations.withColumn("_first", ~is_true(is_unchanged & is_contiguous))
        .withColumn("_last", lead("_first", default=True).over(key_window))
        .filter("_first OR _last")
        .withColumn(
            "valid_to",
            when(col("_last"), col("_until")).otherwise(
                lead("_until").over(key_window)
            ),
        )
        .filter("_first")
        .select(*value_cols, *VALIDITY_COLUMNS)
    )
    return (
        versions
        if history is None
        else versions.unionByName(filter_closed_rows(history))
    )


def restate(
    history: DataFrame, snapshots: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Rebuild the history of each scope in ``snapshots`` from those snapshots alone. Other scopes are unchanged."""
    unaffected_history = lookup_join(
        history,
        select_distinct(snapshots, dimension.scope),
        dimension.scope,
        "left_anti",
    )
    return replay(None, snapshots, dimension).unionByName(unaffected_history)


def validate_snapshots_recorded(
    history: DataFrame, snapshots: DataFrame, dimension: DimensionSpec
) -> None:
    """Raise ``StaleChangeError`` unless each snapshot matches the history as of its ``taken_at``."""
    mismatches = _find_snapshot_mismatches(history, snapshots, dimension)
    for taken_at, *key in mismatches.select(
        col("taken_at").cast("string"), *dimension.key
    ).take(1):
        raise StaleChangeError(
            f"{tuple(key)} changes at {taken_at}, which is not after the latest stored time"
        )


def compact_versions(history: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent versions with equal values, and drop empty or inverted intervals.

    The values valid at any point in time are unchanged.
    """
    value_cols = history.drop(*VALIDITY_COLUMNS).columns
    merged = apply_with_skew_handling(
        partial(merge_intervals, group=value_cols),
        value_cols,
        history.withColumns(validity_micros()),
    )
    return merged.select(
        *value_cols,
        timestamp_micros("start").alias("valid_from"),
        timestamp_micros(nullif(col("end"), lit(OPEN_END_MICROS))).alias("valid_to"),
    )


def _find_snapshot_mismatches(
    history: DataFrame, snapshots: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return the keys for which a snapshot differs from the history as of its ``taken_at``."""
    runs = select_distinct(snapshots, [*dimension.scope, "taken_at"])
    history_as_of_runs = lookup_join(history, runs, dimension.scope).filter(
        is_valid_at(col("taken_at"))
    )
    per_run_dimension = replace(dimension, key=("taken_at", *dimension.key))
    comparison = compare_with_snapshot(
        history_as_of_runs.withColumn("valid_to", lit(None)),
        snapshots,
        per_run_dimension,
    )
    return comparison.filter(
        "open_rows = 0 OR NOT wanted" if dimension.close_missing else "open_rows = 0"
    )
