"""Skew-resistant equi-joins that stay parallel when a hot key accounts for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from leadledger.operators.relational import sample, union_all
from leadledger.settings import BROADCAST_KEYS, JOIN_BAND_ROWS
from leadledger.sources.workspace import materialize

_HASH_COLUMN = "_key_hash"
_SAMPLES_PER_BAND = 20
_MAX_BROADCAST_KEYS = 10_000
_ROWS_PER_TASK = 150_000
_FEWEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32

# The tile id column in the output of copartition_by_tile.
TILE_COLUMN = "_tile"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come straight from a shuffle
    and nothing downstream relies on the join's partitioning. Adding a hash of the keys to the join key
    ensures both, and lets the sort compare numbers instead of ids with long common prefixes.
    """
    return (
        _add_key_hash(rows, keys)
        .join(_add_key_hash(lookup, keys), [_HASH_COLUMN, *keys], how)
        .drop(_HASH_COLUMN)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    samples: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two tables that may both be skewed, salting the hot keys.

    In a many-to-many join, a key can have few input rows but a huge output, which AQE does not detect.
    Hot keys are therefore found by sampling first. Their rows are salted into bands (salt buckets) on each
    side, and each pair of bands is joined as a separate tile. The result equals that of a plain join.

    If a side is expensive to compute, also compute it from a :func:`join_sample` and pass that in ``samples``.
    """
    band_counts = _plan_hot_key_bands(
        *(samples or map(join_sample, (left, right))), keys
    )
    left = _add_key_hash(left, keys)
    right = _add_key_hash(right, keys)
    join_keys = [_HASH_COLUMN, *keys]
    if band_counts is not None:
        left = _replicate_to_tiles(left, band_counts, "_left", "_right")
        right = _replicate_to_tiles(right, band_counts, "_right", "_left")
        join_keys += ["_left_band", "_right_band"]
    # Force a sort-merge join: Spark underestimates the size of exploded inputs and might broadcast one.
    return (
        left.hint("merge")
        .join(right, join_keys)
        .drop(_HASH_COLUMN, "_left_band", "_right_band")
    )


def copartition_by_tile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    samples: tuple[DataFrame, DataFrame],
) -> DataFrame:
    """Union both sides, partition by ``TILE_COLUMN`` and drop the ``keys`` columns.

    A left and a right row with equal keys share exactly one tile, as in :func:`tiled_join`; other rows
    may share one too. The caller can explode the rows and pair them within a tile with no further shuffle.
    """
    band_counts = _plan_hot_key_bands(*samples, keys)
    left = _add_key_hash(left, keys)
    right = _add_key_hash(right, keys)
    if band_counts is None:
        return _repartition_by_tile(
            union_all([left, right]), F.hash(_HASH_COLUMN), keys, samples
        )
    salted = union_all(
        [
            _replicate_to_tiles(left, band_counts, "_left", "_right"),
            _replicate_to_tiles(right, band_counts, "_right", "_left"),
        ]
    )
    band_columns = ["_left_band", "_right_band"]
    return _repartition_by_tile(
        salted,
        concat_ws(" ", F.hash(_HASH_COLUMN), *band_columns),
        [*keys, *band_columns],
        samples,
    )


def copartition_rare_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    samples: tuple[DataFrame, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`copartition_by_tile` to keys that fit in one tile, and return hot-key rows separately, not repartitioned."""
    band_counts = _plan_hot_key_bands(*samples, keys)
    rows = _add_key_hash(union_all([left, right]), keys)
    rare_key_rows, hot_key_rows = rows, rows.limit(0)
    if band_counts is not None:
        rare_key_rows, hot_key_rows = (
            rows.join(band_counts, _HASH_COLUMN, how)
            for how in ("left_anti", "left_semi")
        )
    return _repartition_by_tile(
        rare_key_rows, F.hash(_HASH_COLUMN), keys, samples
    ), hot_key_rows.drop(_HASH_COLUMN, *keys)


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose key may be in ``wanted`` and those whose key is not.

    Only the first part then needs an exact join. The test is a Bloom filter of bounded size, so that part
    includes some false positives, or all rows if there are too many keys. ``wanted`` is read more than once.
    """
    key_count = wanted.count()
    if not key_count:
        return rows.limit(0), rows
    if (
        key_count > filter_capacity(rows.sparkSession)
        or rows.select(*keys).dtypes != wanted.select(*keys).dtypes
    ):
        return rows, rows.limit(0)
    num_words = min(
        math.ceil(key_count / _FEWEST_KEYS_PER_WORD),
        BROADCAST_KEYS.of(rows.sparkSession),
    )
    word_index_expr = f"pmod(shiftright({_HASH_COLUMN}, 18), {num_words}) AS _word"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    probe_exprs = [word_index_expr, f"{bitmask_expr} AS _bits"]
    bloom_filter = (
        _add_key_hash(wanted, keys)
        .selectExpr(*probe_exprs)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    probed = (
        _add_key_hash(rows, keys)
        .selectExpr("*", *probe_exprs)
        .join(broadcast(bloom_filter), "_word", "left")
    )
    might_contain = expr("coalesce(_set, 0L) & _bits = _bits")
    return probed.filter(might_contain).select(*rows.columns), probed.filter(
        ~might_contain
    ).select(*rows.columns)


def filter_capacity(spark: SparkSession) -> int:
    """Return the maximum number of keys that the Bloom filter in :func:`split_by_keys` supports."""
    return BROADCAST_KEYS.of(spark) * _MOST_KEYS_PER_WORD


def join_sample(rows: DataFrame) -> DataFrame:
    """Return a sample just large enough to detect the hot keys that need salting."""
    return sample(rows, _sample_fraction(rows))


def _sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_BAND / JOIN_BAND_ROWS.of(rows.sparkSession))


def _add_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", _key_hash_expr(keys))


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)}) AS {_HASH_COLUMN}"


def _plan_hot_key_bands(
    left_sample: DataFrame, right_sample: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return each hot key's band count per side, or None if there are no hot keys. Broadcast if small, else materialized."""
    samples_per_band = JOIN_BAND_ROWS.of(left_sample.sparkSession) * _sample_fraction(
        left_sample
    )

    def count_bands(side: str) -> Column:
        band_count_expr = f"ceil(count_if(side = '{side}') / {samples_per_band}D)"
        return expr(f"greatest({band_count_expr}, 1) AS {side}_bands")

    hot_keys = (
        left_sample.selectExpr(_key_hash_expr(keys), "'_left' AS side")
        .union(right_sample.selectExpr(_key_hash_expr(keys), "'_right' AS side"))
        .groupBy(_HASH_COLUMN)
        .agg(count_bands("_left"), count_bands("_right"))
        .filter("_left_bands > 1 OR _right_bands > 1")
    )
    collected = hot_keys.orderBy(_HASH_COLUMN).limit(_MAX_BROADCAST_KEYS + 1).toArrow()
    if collected.num_rows > _MAX_BROADCAST_KEYS:
        return materialize(hot_keys)
    return (
        broadcast(hot_keys.sparkSession.createDataFrame(collected))
        if collected.num_rows
        else None
    )


def _repartition_by_tile(
    rows: DataFrame,
    tile: Column,
    drop_columns: Sequence[str],
    samples: tuple[DataFrame, DataFrame],
) -> DataFrame:
    """Repartition by tile. Partitions are sized by row count, because AQE cannot know the rows will be exploded later."""
    estimated_rows = union_all(samples).count() / _sample_fraction(rows)
    num_partitions = max(
        math.ceil(estimated_rows / _ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.withColumn(TILE_COLUMN, tile)
        .drop(_HASH_COLUMN, *drop_columns)
        .repartition(num_partitions, TILE_COLUMN)
    )


def _replicate_to_tiles(
    rows: DataFrame, band_counts: DataFrame, this_side: str, other_side: str
) -> DataFrame:
    """Salt each row into one band of its own side and replicate it across all bands of the other side."""
    this_band_count, other_band_count = (
        coalesce(f"{side}_bands", lit(1)) for side in (this_side, other_side)
    )
    return rows.join(band_counts, _HASH_COLUMN, "left").select(
        *rows.columns,
        pmod(xxhash64(*rows.columns), this_band_count).alias(f"{this_side}_band"),
        explode(sequence(lit(0), other_band_count - 1)).alias(f"{other_side}_band"),
    )
