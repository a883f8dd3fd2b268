"""Queries on the stored SCD2 contact-lead history: point-in-time state and changes over time."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger.functions import keys
from leadledger.functions.times import daily_run_time
from leadledger.operators import feedback, scd2
from leadledger.operators.relational import select_distinct
from leadledger.queries import inputs
from leadledger.queries.inputs import FIRST_RUN_DAY, LAST_RUN_DAY, load_stored_history
from leadledger.reports import history
from leadledger.schemas import CONTACT_KEY, PAIR_KEY

MID_2022_RUN_TIME = daily_run_time(date(2022, 6, 30))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored versions, open and closed, using the declared schema."""
    return load_stored_history(spark, data_dir)


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (open) versions."""
    return scd2.filter_current_rows(load_stored_history(spark, data_dir))


def history_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = MID_2022_RUN_TIME
) -> DataFrame:
    """Return the versions that were valid at the given timestamp."""
    return scd2.filter_as_of(load_stored_history(spark, data_dir), moment)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored pair and placeholder with a surrogate key derived from its IDs."""
    distinct_pairs = select_distinct(load_stored_history(spark, data_dir), PAIR_KEY)
    return distinct_pairs.withColumn("surrogate_id", keys.surrogate_key(*PAIR_KEY))


def ever_matched_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts that have a first match in any stored version."""
    return feedback.ever_matched_contacts(load_stored_history(spark, data_dir))


def never_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current contacts that have no first match in the history."""
    contacts = inputs.load_normalized_contacts(spark, data_dir).select(*CONTACT_KEY)
    return feedback.filter_never_matched_contacts(
        contacts, load_stored_history(spark, data_dir)
    )


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level change log of consecutive versions, with change times and old and new values."""
    return history.find_column_changes(load_stored_history(spark, data_dir))


def history_daily_counts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_RUN_DAY,
    last_day: date = LAST_RUN_DAY,
) -> DataFrame:
    """Count matched and unmatched contacts, and opened and closed versions, per business and day."""
    return history.compute_daily_counts(
        load_stored_history(spark, data_dir), first_day, last_day
    )


def first_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each contact's attribution changed from one first lead to another."""
    return history.first_match_changes(load_stored_history(spark, data_dir))


def placeholder_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many initially unmatched contacts were later matched, and the time to match."""
    return history.placeholder_resolution(load_stored_history(spark, data_dir))
