"""Streaming jobs that monitor incoming leads: hourly activity counts and per-sender burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from leadledger.operators.intervals import merge_intervals
from leadledger.operators.records import (
    lead_identifiers,
    filter_active_leads,
    normalize_leads,
)
from leadledger.operators.relational import select_distinct, total
from leadledger.schemas import LONG, TEXT, TIME, columns
from leadledger.sources.workspace import materialize
from leadledger.streaming.job import (
    BATCH_ID,
    BatchLog,
    StreamJob,
    keep_latest_batch_per_key,
)

_HOURLY_ACTIVITY_SCHEMA = columns(
    business_id=TEXT, hour_start=TIME, changes=LONG, deletions=LONG, late_changes=LONG
)
_SESSIONS_SCHEMA = columns(
    business_id=TEXT, sender=TEXT, start=LONG, end=LONG, members=LONG
)
_HOUR_KEY = ("business_id", "hour_start")
_SENDER_KEY = ("business_id", "sender")


class LeadActivityJob(StreamJob):
    """Count lead changes, deletions and late changes per business and UTC hour. Redelivered changes count once.

    Deduplication uses a streaming aggregation which, unlike ``dropDuplicates``, combines duplicates
    before the shuffle, so a spike in redeliveries does not skew a single task.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        late_threshold: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, root)
        self._late_after = _to_microseconds(late_threshold)
        self._hours = BatchLog(
            spark, f"{self.root}/hours", _HOURLY_ACTIVITY_SCHEMA, _sum_hourly_counts
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        changes_df = feed_df.select(
            "change_id",
            "business_id",
            timestamp_seconds(floor(unix_seconds("changed_at") / 3600) * 3600).alias(
                "hour_start"
            ),
            col("deleted_at").isNotNull().alias("deletion"),
            (
                unix_micros("arrived_at") - unix_micros("changed_at") > self._late_after
            ).alias("late"),
        )
        # current_timestamp() is fixed per micro-batch, even on retry. A change is new if it has only one batch time.
        timestamped_df = changes_df.withColumn("batch_time", current_timestamp())
        return timestamped_df.groupBy(*changes_df.columns).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("new")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        metric_flags = {
            "changes": "new",
            "deletions": "deletion",
            "late_changes": "late",
        }
        counts_df = (
            batch_df.filter("new")
            .groupBy(*_HOUR_KEY)
            .agg(*(count_if(flag).alias(name) for name, flag in metric_flags.items()))
        )
        self._hours.add(counts_df, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


class LeadBurstDetectionJob(StreamJob):
    """Detect sessions of two or more leads from one sender, with consecutive leads at most ``gap`` apart.

    All sessions are stored, including single-lead ones, because a late lead can merge two sessions.
    A session window runs from its first lead until ``gap`` after its last.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, root)
        self._gap = _to_microseconds(gap)
        self._sessions = BatchLog(
            spark,
            f"{self.root}/sessions",
            _SESSIONS_SCHEMA,
            keep_latest_batch_per_key(_SENDER_KEY),
        )

    def prepare(self, leads_df: DataFrame) -> DataFrame:
        identifiers = dict(lead_identifiers())
        sender = coalesce(identifiers["email"], identifiers["number"]).alias("sender")
        normalized_df = normalize_leads(filter_active_leads(leads_df))
        return normalized_df.select(
            "business_id", sender, unix_micros("lead_created_at").alias("at")
        ).dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sessions.holds(batch_id):
            return
        # Leads in the same gap-sized time bucket always share a session. Pre-aggregating them before
        # the shuffle limits even a high-volume bot to one row per bucket.
        new_sessions_df = materialize(
            batch_df.groupBy(
                *_SENDER_KEY, (col("at") - pmod("at", lit(self._gap))).alias("slot")
            )
            .agg(
                F.min("at").alias("start"),
                (F.max("at") + self._gap).alias("end"),
                count("*").alias("members"),
            )
            .drop("slot")
        )
        existing_sessions_df = self._sessions.read(
            select_distinct(new_sessions_df, _SENDER_KEY)
        )
        self._sessions.add(
            merge_intervals(
                existing_sessions_df.unionByName(new_sessions_df),
                _SENDER_KEY,
                sliced=False,
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return (
            self._sessions.read()
            .filter("members > 1")
            .select(
                *_SENDER_KEY,
                timestamp_micros("start").alias("first_at"),
                timestamp_micros(col("end") - self._gap).alias("last_at"),
                col("members").alias("leads"),
            )
        )


def _sum_hourly_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(*_HOUR_KEY).agg(
        *map(total, _HOURLY_ACTIVITY_SCHEMA.names[len(_HOUR_KEY) :]),
        F.max(BATCH_ID).alias(BATCH_ID),
    )


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
