"""Reports on changes over time in the contact-lead SCD2 history, which may contain invalid rows."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    create_map,
    date_from_unix_date,
    explode,
    expr,
    inline,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
)

from leadledger.functions.rules import any_match
from leadledger.functions.times import DAY_MICROS, next_run_day, utc_day, utc_month
from leadledger.operators.intervals import OPEN_END_MICROS, merge_intervals
from leadledger.operators.joins import join_sample, tiled_join
from leadledger.operators.ordered import apply_with_skew_handling, with_previous
from leadledger.operators.relational import select_distinct, union_all
from leadledger.operators.scd2 import VALIDITY_COLUMNS
from leadledger.schemas import CONTACT_KEY, FIRST_MATCH_COLUMN, PAIR_KEY


def find_column_changes(history: DataFrame) -> DataFrame:
    """Return one row per changed column between adjacent versions of a pair (old ``valid_to`` = new ``valid_from``)."""
    compare_cols = history.drop(*PAIR_KEY, "surrogate_id", *VALIDITY_COLUMNS).columns
    versions = history.filter("valid_to IS NULL OR valid_to > valid_from")
    values_expr = (
        f"array({', '.join(f'CAST({name} AS STRING)' for name in compare_cols)})"
    )
    # Wrap lead_id in a struct to make the join null-safe, since placeholders have a null lead_id.
    key_exprs = [*CONTACT_KEY, "struct(lead_id) AS lead"]

    def build_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        old_df = df.selectExpr(
            *key_exprs, "valid_to AS changed_at", f"{values_expr} AS old_value"
        ).dropna(subset="changed_at")
        return old_df, df.selectExpr(
            *key_exprs, "valid_from AS changed_at", f"{values_expr} AS new_value"
        )

    zipped_values = arrays_zip("column_name", "old_value", "new_value")
    return (
        tiled_join(
            *build_join_sides(versions.distinct()),
            [*CONTACT_KEY, "lead", "changed_at"],
            build_join_sides(join_sample(versions)),
        )
        .withColumn("column_name", lit(compare_cols))
        .select(*CONTACT_KEY, "lead.lead_id", "changed_at", inline(zipped_values))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_daily_counts(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Per business and day: matched and placeholder contacts at the run time, and versions opened and closed.

    A contact's versions are merged into spells, each of which adds one on its first day and takes
    one off after its last. No version is expanded into its days.
    """
    states = array(
        when(any_match(), "matched_contacts"),
        when(col("lead_id").isNull(), "placeholder_contacts"),
    )
    intervals = history.select(
        *CONTACT_KEY,
        explode(states).alias("measure"),
        unix_date(next_run_day("valid_from")).cast("long").alias("start"),
        coalesce(unix_date(next_run_day("valid_to")), lit(OPEN_END_MICROS)).alias(
            "end"
        ),
    )
    merged_intervals = apply_with_skew_handling(
        partial(merge_intervals, group=[*CONTACT_KEY, "measure"]),
        CONTACT_KEY,
        intervals.dropna(),
    )
    contact_deltas = merged_intervals.selectExpr(
        "business_id", "measure", "stack(2, start, 1, end, -1) AS (day, change)"
    )

    event_times = create_map(lit("opened"), "valid_from", lit("closed"), "valid_to")
    version_events = history.select(
        "business_id", explode(event_times).alias("measure", "stamp")
    ).select(
        "business_id",
        "measure",
        unix_date(utc_day("stamp")).alias("day"),
        lit(1).alias("change"),
    )

    first_epoch_day = unix_date(lit(first_day))
    last_epoch_day = unix_date(lit(last_day))
    date_spine = select_distinct(history, ["business_id"]).withColumn(
        "day", explode(sequence(first_epoch_day, last_epoch_day))
    )
    cumulative_window = Window.partitionBy("business_id").orderBy("day")
    cumulative_measures = ["matched_contacts", "placeholder_contacts"]
    daily_measures = ["opened", "closed"]
    return (
        union_all([contact_deltas, version_events, date_spine])
        .filter(col("day") <= last_epoch_day)
        .groupBy("business_id", "day")
        .agg(
            *(
                expr(f"sum(if(measure = '{name}', change, 0)) AS {name}")
                for name in cumulative_measures + daily_measures
            )
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in cumulative_measures}
        )
        .filter(col("day") >= first_epoch_day)
        .withColumn("day", date_from_unix_date(col("day").cast("int")))
    )


def first_match_changes(history: DataFrame) -> DataFrame:
    """Return one row for each time a contact's first-match lead changed."""

    def add_previous_version(versions: DataFrame, sliced: bool) -> DataFrame:
        distinct_versions = select_distinct(versions, [*PAIR_KEY, "valid_from"])
        return with_previous(
            distinct_versions, CONTACT_KEY, ["valid_from", "lead_id"], sliced=sliced
        )

    return (
        apply_with_skew_handling(
            add_previous_version,
            CONTACT_KEY,
            history.filter(FIRST_MATCH_COLUMN).filter("lead_id IS NOT NULL"),
        )
        .filter("lead_id != previous.lead_id")
        .selectExpr(
            *CONTACT_KEY,
            "valid_from AS changed_at",
            "lead_id",
            "previous.lead_id AS previous_lead_id",
        )
    )


def placeholder_resolution(history: DataFrame) -> DataFrame:
    """Summarize monthly cohorts of contacts that began as placeholders: size, number matched and mean days to match."""
    days_to_match = (unix_micros("matched_at") - unix_micros("started_at")) / DAY_MICROS
    return (
        history.groupBy(*CONTACT_KEY)
        .agg(
            F.min(when(col("lead_id").isNull(), col("valid_from"))).alias("started_at"),
            F.min(when(any_match(), col("valid_from"))).alias("matched_at"),
        )
        .filter(
            "started_at IS NOT NULL AND (matched_at IS NULL OR matched_at > started_at)"
        )
        .groupBy("business_id", utc_month("started_at").alias("start_month"))
        .agg(
            count("*").alias("contacts"),
            count("matched_at").alias("resolved"),
            avg(days_to_match).alias("mean_days"),
        )
    )
