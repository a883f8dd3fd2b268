"""Shared streaming components: a checkpointed base job and a batch log with exactly-once writes.

The jobs do not use watermarks because late data must never be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadledger.operators.joins import lookup_join
from leadledger.operators.relational import conform_to_schema
from leadledger.schemas import LONG, columns
from leadledger.sources.published import PublishedTable
from leadledger.sources.workspace import scratch_scope

BATCH_ID = "batch_id"

# Reduces a log to its current state. Reducing part of the log first must not change the result.
LogReducer = Callable[[DataFrame], DataFrame]


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``root``.

    Spark may replay a micro-batch after a restart, so :meth:`apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with an ``availableNow`` trigger, or run it indefinitely at an interval such as ``"5 minutes"``."""
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(scratch_scope()(self.apply))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start(checkpointLocation=f"{self.root}/checkpoint")
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()


class BatchLog:
    """A merge-on-read table stored as per-batch deltas, so each batch writes only its own changes.

    Reads apply ``reducer``. Once the log has ``max_parts`` parts, the next batch first compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        reducer: LogReducer,
        max_parts: int = 32,
    ) -> None:
        self._table = PublishedTable(spark, root, columns(schema, **{BATCH_ID: LONG}))
        self._fold = reducer
        self._max_parts = max_parts

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self._table.exists and batch_id <= self._table.release.notes[BATCH_ID]

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Atomically commit a batch's rows and its id, unless the batch is already committed."""
        if self.holds(batch_id):
            # An upstream stateful operator commits its state only if its output is consumed.
            df.write.format("noop").mode("append").save()
            return
        table = self._table
        existing_parts = table.release.parts
        if len(existing_parts) >= self._max_parts:
            existing_parts = table.stage(self._fold(table.read()))
        new_parts = table.stage(
            conform_to_schema(
                df.withColumn(BATCH_ID, lit(batch_id)), table.release.schema
            )
        )
        table.publish({**existing_parts, **new_parts}, **{BATCH_ID: batch_id})

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current state. If given, ``keys`` must be distinct, and only matching rows are reduced and returned."""
        log = self._table.read()
        if keys is not None:
            log = lookup_join(log, keys, keys.columns, "left_semi")
        return self._fold(log).drop(BATCH_ID)

    def earlier_and_latest(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows from earlier batches and the rows from the latest batch."""
        *earlier_parts, latest_part = self._table.release.parts.items()
        return tuple(
            self._table.read_parts(dict(parts)).drop(BATCH_ID)
            for parts in (earlier_parts, [latest_part])
        )


def keep_latest_batch_per_key(key_cols: Sequence[str]) -> LogReducer:
    """Build a reducer that keeps only the rows from each key's latest batch. Key comparison is null-safe."""

    def reduce_log(log: DataFrame) -> DataFrame:
        keyed_df = log.withColumn("_key", struct(*key_cols))
        latest_batch_ids_df = (
            log.groupBy(*key_cols)
            .agg(F.max(BATCH_ID).alias(BATCH_ID))
            .select(struct(*key_cols).alias("_key"), BATCH_ID)
        )
        return lookup_join(
            keyed_df, latest_batch_ids_df, ["_key", BATCH_ID], "left_semi"
        ).select(*log.columns)

    return reduce_log


def keep_all(log: DataFrame) -> DataFrame:
    """Return the log unchanged. This is the reducer for append-only logs."""
    return log
