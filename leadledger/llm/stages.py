"""Helpers for sizing and materialising the stages of a long job, and for sampling training rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, lit, xxhash64

from leadledger.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def finish_stage(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame to shared storage and have Spark delete its upstream shuffle files.

    Those files are never read again, so a job's peak disk usage is that of its largest stage.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def shard_count(spark: SparkSession, total: int, max_per_shard: int) -> int:
    """Return the number of shards needed to stay within ``max_per_shard``, and at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // max_per_shard)
    )


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the lowest hashes, regardless of partitioning.

    An approximate distinct count sets a prefilter, so not many more than ``size`` rows are shuffled or sorted.
    """
    row_hash = xxhash64(*rows.columns).alias("draw")
    fraction = (1.3 * size + 100) / max(
        rows.agg(approx_count_distinct(row_hash)).first()[0], 1
    )
    candidates = finish_stage(
        rows.filter(row_hash / 2.0**64 + 0.5 <= fraction).distinct()
    )
    max_hash = (
        candidates.select(row_hash)
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return candidates.filter(row_hash <= lit(max_hash).cast("long"))
