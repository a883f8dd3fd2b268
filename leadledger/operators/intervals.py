"""Operations on half-open intervals ``[start, end)`` of long integers, with cost linear in the number of intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    unix_micros,
    when,
)

from leadledger.operators.joins import lookup_join
from leadledger.operators.ordered import over_earlier_rows

# Sentinel end value for open-ended intervals.
OPEN_END_MICROS = 2**63 - 1


def validity_micros() -> dict[str, Column]:
    """Return a version's validity interval as ``start`` and ``end`` columns, in epoch microseconds."""
    return {
        "start": unix_micros("valid_from"),
        "end": coalesce(unix_micros("valid_to"), lit(OPEN_END_MICROS)),
    }


def merge_intervals(
    intervals: DataFrame, group: Sequence[str], sliced: bool, touching: bool = True
) -> DataFrame:
    """Merge each group's overlapping intervals, and adjacent ones too unless ``touching`` is false.

    The result has the ``group`` columns, ``start``, ``end`` and ``members``, the number of intervals
    merged. If the input already has a ``members`` column, it is summed, so results can be merged
    again. Empty and reversed intervals are dropped. See ``over_earlier_rows`` for ``sliced``.
    """
    member_count = F.sum("members") if "members" in intervals.columns else count("*")
    distinct_starts = (
        intervals.filter("start < end")
        .groupBy(*group, "start")
        .agg(F.max("end").alias("end"), member_count.alias("members"))
    )
    with_max_end = over_earlier_rows(
        distinct_starts, group, ["start"], {"_reach": (F.max, col("end"))}, sliced
    )
    merges_with_previous = expr("start <= _reach" if touching else "start < _reach")
    island_start = when(merges_with_previous, None).otherwise(col("start"))
    return (
        over_earlier_rows(
            with_max_end,
            group,
            ["start"],
            {"_last_start": (F.max, island_start)},
            sliced,
        )
        .groupBy(*group, coalesce(island_start, "_last_start").alias("start"))
        .agg(F.max("end").alias("end"), F.sum("members").alias("members"))
    )


def join_best_interval(
    points: DataFrame,
    intervals: DataFrame,
    group: Sequence[str],
    priority: Column,
    sliced: bool,
) -> DataFrame:
    """Add ``best`` to each point: the minimum ``priority`` among its group's intervals that contain it.

    ``points`` has one row per ``group`` and ``at``. Intervals may overlap arbitrarily; points and
    intervals are never compared pairwise. As in a centred interval tree, each interval is assigned
    to the smallest aligned power-of-two range that contains it, and spans that range's midpoint. It
    therefore covers a point in the lower half if it starts early enough, and a point in the upper
    half if it ends late enough. Both cases are a running minimum, swept from the boundary to the midpoint.
    """
    level = length(F.bin(col("start").bitwiseXOR(col("end")))) - 1
    indexed_intervals = intervals.filter("start < end").withColumns(
        {"_level": level, "best": priority}
    )
    endpoints = indexed_intervals.select(
        *group, "_level", "best", explode(array("start", col("end") - 1)).alias("at")
    )
    endpoints = endpoints.groupBy(*group, "_level", "at").agg(
        F.min("best").alias("best")
    )

    levels = indexed_intervals.groupBy(*group).agg(
        collect_set("_level").alias("_levels")
    )
    probes = lookup_join(points, levels, group, "left").select(
        *points.columns,
        explode_outer("_levels").alias("_level"),
        lit(True).alias("_probe")
    )

    # Flipping the sign bit maps signed values to an unsigned range while preserving their order.
    half_index = expr("shiftrightunsigned(at ^ shiftleft(1L, 63), coalesce(_level, 0))")
    sweep_events = probes.unionByName(endpoints, allowMissingColumns=True).withColumn(
        "_half", half_index
    )
    sweep_events = sweep_events.withColumn(
        "_inward", expr("if(_half % 2 = 0, at, ~at)")
    )
    with_running_min = over_earlier_rows(
        sweep_events,
        [*group, "_level", "_half"],
        ["_inward", "_probe"],
        {"best": (F.min, col("best"))},
        sliced,
    )
    return (
        with_running_min.filter("_probe")
        .groupBy(*points.columns)
        .agg(F.min("best").alias("best"))
    )
