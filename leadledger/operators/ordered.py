"""Skew-resistant running aggregates and ranks over groups of any size.

A window function sorts each group in a single task. Groups that sampling shows to be too large for
that are range-partitioned into slices instead. Each slice is then windowed independently, seeded
with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, struct

from leadledger.operators.relational import sample, union_all
from leadledger.settings import WINDOW_GROUP_ROWS
from leadledger.sources.workspace import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[Column], Column], Column]

_SAMPLES_PER_GROUP = 50
_MAX_SKEWED_GROUPS = 10_000


def apply_with_skew_handling(
    transform: Callable[..., DataFrame], group: Sequence[str], *tables: DataFrame
) -> DataFrame:
    """Call ``transform(*tables, sliced=...)`` separately on non-skewed and skewed groups, and union the results.

    ``transform`` must process each group independently. The tables are scanned several times, so pass
    them as stored and leave joins and aggregations to ``transform``.
    """
    group_hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in group)})"
    skewed_hashes = _find_skewed_group_hashes(
        union_all(table.selectExpr(f"{group_hash_expr} AS hash") for table in tables)
    )
    if not skewed_hashes:
        return transform(*tables, sliced=False)
    if len(skewed_hashes) > _MAX_SKEWED_GROUPS:
        return transform(*tables, sliced=True)
    is_skewed = expr(f"{group_hash_expr} IN ({', '.join(map(str, skewed_hashes))})")
    non_skewed_result = transform(
        *(table.filter(~is_skewed) for table in tables), sliced=False
    )
    return non_skewed_result.unionByName(
        transform(*(table.filter(is_skewed) for table in tables), sliced=True)
    )


def _find_skewed_group_hashes(hashes: DataFrame) -> list[int]:
    max_group_rows = WINDOW_GROUP_ROWS.of(hashes.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_GROUP / max_group_rows)
    skewed_groups = (
        sample(hashes, fraction)
        .groupBy("hash")
        .count()
        .filter(col("count") > max_group_rows * fraction)
    )
    return [
        row.hash for row in skewed_groups.orderBy("hash").take(_MAX_SKEWED_GROUPS + 1)
    ]


def over_earlier_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    sliced: bool,
) -> DataFrame:
    """Add each running aggregate over the preceding rows in the group. It is null on a group's first row.

    ``order`` is ascending with nulls first, and must be unique within a group. ``sliced`` only changes the
    execution strategy. Unless the groups are known to be small, let :func:`apply_with_skew_handling` set it.
    """
    inputs = rows.withColumns({name: value for name, (_, value) in aggregates.items()})

    def build_running_aggregates(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        preceding_window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(col(name)).over(preceding_window)
            for name, (agg_func, _) in aggregates.items()
        }

    if not sliced:
        return inputs.withColumns(build_running_aggregates(group, order))

    # The range bounds come from a random sample, so materialize the slices to keep both reads consistent.
    slices = materialize(
        inputs.repartitionByRange(*group, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    prefix_aggregates = (
        slices.groupBy(*group, "_slice")
        .agg(
            *(
                agg_func(col(name)).alias(name)
                for name, (agg_func, _) in aggregates.items()
            )
        )
        .withColumns(build_running_aggregates(group, ["_slice"]))
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        slices.withColumn("_own_row", lit(True))
        .unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(build_running_aggregates([*group, "_slice"], ["_own_row", *order]))
        .filter("_own_row")
        .drop("_slice", "_own_row")
    )


def with_position(
    rows: DataFrame, group: Sequence[str], order: Column, name: str, sliced: bool
) -> DataFrame:
    """Add a 1-based row number per group in ascending ``order``, a struct that must be unique within the group."""
    fields = rows.select(order).schema[0].dataType.names
    sort_columns = {f"_order_{field}": order[field] for field in fields}
    with_preceding_count = over_earlier_rows(
        rows.withColumns(sort_columns),
        group,
        list(sort_columns),
        {name: (F.sum, lit(1).cast("long"))},
        sliced,
    )
    return with_preceding_count.withColumn(name, coalesce(name, lit(0)) + 1).drop(
        *sort_columns
    )


def with_previous(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], sliced: bool
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``order`` columns, or null on a group's first row."""
    return over_earlier_rows(
        rows, group, order, {"previous": (F.max, struct(*order))}, sliced
    )
