"""Backfill the SCD2 history for a date range without replaying each daily run.

Records keep their current values, so a pair matches for as long as both of its records are
visible, and matching runs only once. Only two attributes vary within that interval: whether the lead
is the contact's first, and the contact's first sale date. Each interval is split where either changes.

Times are expressed as *runs*: the date of a daily run, in days since the epoch. Every array below has
at most a few entries per run, regardless of the number of leads and invoices.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from leadledger.functions.keys import surrogate_key
from leadledger.functions.times import daily_run_time, next_run_day, daily_run_timestamp
from leadledger.operators.intervals import join_best_interval, merge_intervals
from leadledger.operators.invoices import qualifying_invoices, resolve_business
from leadledger.operators.joins import lookup_join
from leadledger.operators.matching import lead_sort_key, match_pairs
from leadledger.operators.records import normalize_leads
from leadledger.operators.relational import (
    conform_to_schema,
    validate_primary_keys,
    union_all,
)
from leadledger.operators.snapshot import (
    DEFAULT_SNAPSHOT_CONFIG,
    SnapshotConfig,
    validate_source_keys,
)
from leadledger.schemas import (
    CONTACT_KEY,
    FIRST_MATCH_COLUMN,
    LEAD_KEY,
    PAIR_KEY,
    build_scd2_schema,
)
from leadledger.session import run_concurrently
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import materialize

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class _RunRange:
    """A range of runs from ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int

    def first_to_see(self, timestamp_col: str, default_run: int) -> Column:
        run = coalesce(unix_date(next_run_day(timestamp_col)), lit(default_run))
        return least(greatest(run, lit(self.first)), lit(self.end)).cast("long")


def backfill_history(
    sources: Sources,
    first_day: date,
    last_day: date,
    config: SnapshotConfig = DEFAULT_SNAPSHOT_CONFIG,
) -> DataFrame:
    """Return the versions that daily refreshes from ``first_day`` through ``last_day`` would have stored.

    Each run includes the contacts and leads created by its run time, including undated ones, and the
    invoices updated by then. A lead is active until the first run at or after its deletion.
    """
    if last_day < first_day:
        raise ValueError(
            f"The last run date, {last_day}, is before the first, {first_day}"
        )
    if config.carry != "pair":
        raise ValueError("A backfill supports only the carry rule by pair")

    runs = _RunRange((first_day - _EPOCH).days, (last_day - _EPOCH).days + 1)
    contacts = config.contacts(sources).withColumn(
        "contact_from", runs.first_to_see("contact_created_at", runs.first)
    )
    lead_validity = {
        "lead_from": runs.first_to_see("lead_created_at", runs.first),
        "lead_until": runs.first_to_see("deleted_at", runs.end),
    }
    leads = (
        normalize_leads(sources.leads, "deleted_at")
        .withColumns(lead_validity)
        .filter("lead_from < lead_until")
    )

    def build_active_pairs() -> DataFrame:
        lead_columns = ["lead_created_at", *lead_validity]
        matches = match_pairs(
            contacts,
            leads,
            ["contact_from"],
            lead_columns,
            config.rules,
            config.numbers,
        )
        matches = matches.withColumns(
            {"start": greatest("contact_from", "lead_from"), "end": col("lead_until")}
        )
        return materialize(
            matches.filter("start < end").drop("contact_from", *lead_validity)
        )

    keys_may_collide, pairs = run_concurrently(
        contacts.sparkSession, lambda: validate_source_keys(sources), build_active_pairs
    )

    pair_intervals = pairs.drop("lead_created_at").join(
        _first_lead_intervals(pairs), list(PAIR_KEY), "left"
    )
    intervals = union_all(
        [
            lookup_join(pair_intervals, leads, LEAD_KEY),
            _placeholder_intervals(contacts, leads, pairs),
        ]
    )
    intervals = intervals.withColumn("surrogate_id", surrogate_key(*PAIR_KEY))
    if keys_may_collide:
        validate_primary_keys(
            {"history": intervals.select(*PAIR_KEY, "surrogate_id").distinct()},
            ["surrogate_id"],
        )

    contacts_with_sales = contacts.join(
        _first_sale_changes(sources, config, runs, last_day), list(CONTACT_KEY), "left"
    )
    versions = _split_into_versions(
        lookup_join(intervals, contacts_with_sales, CONTACT_KEY), runs
    )
    return conform_to_schema(versions, build_scd2_schema(config.schema))


def _first_lead_intervals(pairs: DataFrame) -> DataFrame:
    """Return ``handovers`` for each pair that is ever a first match: the runs at which it becomes or stops being one."""
    boundaries = pairs.select(
        *CONTACT_KEY, explode(array("start", "end")).alias("at")
    ).distinct()
    contact_window = Window.partitionBy(*CONTACT_KEY).orderBy("at")
    return (
        join_best_interval(
            boundaries, pairs, CONTACT_KEY, lead_sort_key(), sliced=False
        )
        .select(*CONTACT_KEY, "at", col("best.lead_id").alias("incoming"))
        .withColumn("outgoing", lag("incoming").over(contact_window))
        .filter("incoming IS DISTINCT FROM outgoing")
        .select(
            *CONTACT_KEY, "at", explode(array("incoming", "outgoing")).alias("lead_id")
        )
        .groupBy(*PAIR_KEY)
        .agg(collect_list("at").alias("handovers"))
    )


def _placeholder_intervals(
    contacts: DataFrame, leads: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the intervals before each contact's first match during which its business has an active lead."""
    lead_intervals = leads.selectExpr(
        "business_id", "lead_from AS start", "lead_until AS end"
    )
    business_intervals = merge_intervals(lead_intervals, ["business_id"], sliced=False)
    first_match_runs = pairs.groupBy(*CONTACT_KEY).agg(
        F.min("start").alias("matched_from")
    )
    unmatched_intervals = contacts.select(*CONTACT_KEY, "contact_from").join(
        first_match_runs, list(CONTACT_KEY), "left"
    )
    return (
        lookup_join(unmatched_intervals, business_intervals, ["business_id"])
        .selectExpr(
            *CONTACT_KEY,
            "greatest(start, contact_from) AS start",
            "least(end, matched_from) AS end",
        )
        .filter("start < end")
    )


def _first_sale_changes(
    sources: Sources, config: SnapshotConfig, runs: _RunRange, last_day: date
) -> DataFrame:
    """Return ``sale_steps`` per buyer: each ``run`` that sets a new earliest sale date, with that ``date``."""
    buyer_key = ["business_mongo_id", "contact_id"]
    preceding_runs_window = (
        Window.partitionBy(*buyer_key)
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = (
        qualifying_invoices(sources.invoices, daily_run_time(last_day), config.sales)
        .filter("date IS NOT NULL")
        .groupBy(*buyer_key, runs.first_to_see("updated_at", runs.end).alias("run"))
        .agg(F.min("date").alias("date"))
        .withColumn("known", F.min("date").over(preceding_runs_window))
        .filter("known IS NULL OR date < known")
        .groupBy(*buyer_key)
        .agg(collect_list(struct("run", "date")).alias("sale_steps"))
    )
    return resolve_business(changes, sources.businesses).drop("business_mongo_id")


def _split_into_versions(intervals: DataFrame, runs: _RunRange) -> DataFrame:
    change_runs = concat(
        coalesce("handovers", array()), coalesce("sale_steps.run", array())
    )
    split_points = F.filter(
        change_runs, lambda run: (run > col("start")) & (run < col("end"))
    )
    version_start = col("opened")
    version_end = coalesce(get("cuts", col("position") + 1), "end")
    first_match_toggles = size(
        F.filter(coalesce("handovers", array()), lambda run: run <= version_start)
    )
    version_columns = {
        FIRST_MATCH_COLUMN: when(
            col("lead_id").isNotNull(), first_match_toggles % 2 == 1
        ),
        "first_invoice_date": array_min(
            F.filter("sale_steps", lambda step: step["run"] <= version_start)["date"]
        ),
        "valid_from": _run_time(version_start),
        "valid_to": when(version_end < runs.end, _run_time(version_end)),
    }
    return (
        intervals.withColumn(
            "cuts", sort_array(array_union(array("start"), split_points))
        )
        .select("*", posexplode("cuts").alias("position", "opened"))
        .withColumns(version_columns)
    )


def _run_time(run: Column) -> Column:
    return daily_run_timestamp(date_from_unix_date(run.cast("int")))
