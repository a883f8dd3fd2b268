"""Apply a lead change feed (CDC) whose records may be late, out of order or duplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from leadledger.operators.joins import split_by_keys
from leadledger.operators.relational import union_all
from leadledger.schemas import LEADS_SCHEMA, RECORD_KEY


def latest_changes(feed: DataFrame) -> DataFrame:
    """Return each lead's latest change by ``changed_at``, breaking ties by the highest ``change_id``."""
    latest_first_window = Window.partitionBy(*RECORD_KEY).orderBy(
        desc("changed_at"), desc("change_id")
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles one row per lead.
    return (
        feed.withColumn("_rank", row_number().over(latest_first_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def apply_change_feed(leads: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into ``leads``, adding the last ``change_id`` applied to each. A change replaces the whole row."""
    upserts = latest_changes(feed).select(*LEADS_SCHEMA.names, "change_id")
    candidates, non_candidates = split_by_keys(leads, feed, RECORD_KEY)
    unchanged_candidates = candidates.join(
        feed.select(*RECORD_KEY).distinct(), list(RECORD_KEY), "left_anti"
    )
    return union_all([upserts, unchanged_candidates, non_candidates])
