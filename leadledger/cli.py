"""Command line for the history jobs and the ready-made queries, to be called by a scheduler.

Exits with 0 on success, 1 if a job refuses to run, and 3 if some business fails a blocking audit.
"""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime, timedelta
from functools import partial
from typing import get_args

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from leadledger.errors import LedgerError
from leadledger.functions.times import daily_run_time
from leadledger.operators.audits import AUDITS, get_audits_by_name
from leadledger.plans import maintenance, retention
from leadledger.plans.gate import Outcome, run_audits
from leadledger.plans.history import History, sources_with_feed
from leadledger.queries.registry import QUERIES
from leadledger.schemas import (
    HISTORY_SCHEMA,
    LEAD_FEED_SCHEMA,
    RULES,
    build_scd2_schema,
)
from leadledger.session import build_session
from leadledger.sources.catalog import create_business_views
from leadledger.sources.database import Database, extract_sources
from leadledger.sources.files import read_files
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import scratch_scope

log = logging.getLogger(__name__)

SUCCEEDED, REFUSED, BLOCKED = 0, 1, 3

# Credentials come from the environment so that they stay out of process lists and shell history.
_CREDENTIALS = {"user": "LEADLEDGER_DB_USER", "password": "LEADLEDGER_DB_PASSWORD"}

CommandHandler = Callable[[SparkSession, argparse.Namespace], Outcome | None]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status. What the audits found is printed as JSON."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            outcome = options.command(spark or build_session(options.master), options)
    except LedgerError as refusal:
        log.error("%s", refusal)
        return REFUSED
    if outcome is None:
        return SUCCEEDED
    print(json.dumps(asdict(outcome)))
    return BLOCKED if outcome.blocked else SUCCEEDED


def refresh(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Merge a new snapshot into the history, creating the history if need be."""
    return _get_history(spark, options).refresh(
        _sources(spark, options), options.run_time, options.business
    )


def preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the keys that a refresh would insert, update and delete, without publishing anything."""
    plan = _get_history(spark, options).preview(
        _sources(spark, options), options.run_time, options.business
    )
    print(json.dumps(dict(sorted(plan.groupBy("action").count().collect()))))


def catch_up(spark: SparkSession, options: argparse.Namespace) -> Outcome | None:
    """Make up the daily refreshes of a range of days that are not yet published."""
    feed = read_files(spark, options.feed, LEAD_FEED_SCHEMA)
    days = range((options.last_day - options.first_day).days + 1)
    run_times = [
        daily_run_time(options.first_day + timedelta(days=day)) for day in days
    ]
    outcomes = _get_history(spark, options).catch_up(
        partial(sources_with_feed, _sources(spark, options), feed), run_times
    )
    return outcomes[max(outcomes)] if outcomes else None


def backfill(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Replace the history by the one that daily refreshes over a range of days would have built."""
    sources = _sources(spark, options)
    return _get_history(spark, options).backfill(
        sources, options.first_day, options.last_day, options.business
    )


def restate(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Start the history of the given businesses anew; by default, of those that fail an audit."""
    history = _get_history(spark, options)
    return history.restate(
        _sources(spark, options),
        options.run_time,
        options.business or history.damaged_businesses(),
    )


def audit(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Audit the published history."""
    return run_audits(
        _get_published_history(spark, options).read(options.business),
        get_audits_by_name(options.audit or AUDITS),
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the history's repeated rows and versions that change nothing."""
    maintenance.compact_history(_get_published_history(spark, options).table)


def evolve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate the history to other columns, which later refreshes then fill."""
    schema = build_scd2_schema(StructType.fromDDL(options.columns))
    maintenance.evolve_schema(
        _get_published_history(spark, options).table, schema, options.on_destructive
    )


def retain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the old versions that no refresh needs, and list the folders that only expired releases use."""
    period = timedelta(days=options.days)
    print(
        json.dumps(
            asdict(
                retention.apply_retention(
                    _get_published_history(spark, options).table,
                    options.run_time,
                    period,
                )
            )
        )
    )


def erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase the details of removed contacts and deleted leads, and list the old folders that still hold them."""
    print(
        json.dumps(
            asdict(
                retention.erase_pii(
                    _get_published_history(spark, options).table,
                    _sources(spark, options),
                )
            )
        )
    )


def serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Serve the history as a catalog view, and one view per business. Later jobs keep them current."""
    create_business_views(_get_published_history(spark, options).table, options.view)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, and write its result to a new folder or show its first rows."""
    result = QUERIES[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _get_history(spark: SparkSession, options: argparse.Namespace) -> History:
    seed = read_files(spark, options.seed, HISTORY_SCHEMA) if options.seed else None
    history = History.at(spark, options.history, seed)
    model = replace(
        history.model,
        rules=tuple(options.rule or RULES),
        contactable_only=options.contactable_only,
    )
    return replace(history, model=model)


def _get_published_history(spark: SparkSession, options: argparse.Namespace) -> History:
    history = History.at(spark, options.history)
    if not history.table.exists:
        raise LedgerError(f"No history is published at {options.history}")
    return history


def _sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if not options.sources.startswith("jdbc:"):
        return Sources.read_strictly(spark, options.sources)
    credentials = {
        option: os.environ[variable]
        for option, variable in _CREDENTIALS.items()
        if variable in os.environ
    }
    return extract_sources(
        spark,
        Database(options.sources, credentials),
        options.db_schema,
        options.business,
    )


def _build_parser() -> argparse.ArgumentParser:
    history, sources, chosen, moment, days = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    history.add_argument(
        "--history", required=True, help="folder of the published history"
    )
    sources.add_argument(
        "--sources", required=True, help="folder of Parquet tables, or JDBC URL"
    )
    sources.add_argument(
        "--db-schema",
        default="public",
        help="database schema of the sources (default: %(default)s)",
    )
    build = argparse.ArgumentParser(add_help=False, parents=[sources])
    build.add_argument(
        "--seed", help="Parquet history to start from if none is published yet"
    )
    build.add_argument(
        "--rule",
        action="append",
        choices=RULES,
        help="match rule to apply (default: all)",
    )
    build.add_argument(
        "--contactable-only",
        action="store_true",
        help="skip contacts with no email or number",
    )
    chosen.add_argument(
        "--business", action="append", help="id of a business to cover; may be repeated"
    )
    moment.add_argument(
        "--run-time",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time, UTC by default",
    )
    days.add_argument("--first-day", required=True, type=date.fromisoformat)
    days.add_argument("--last-day", required=True, type=date.fromisoformat)

    parser = argparse.ArgumentParser(prog="leadledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True)

    def add(
        command: CommandHandler, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__, parents=shared
        )
        added.set_defaults(command=command, business=None)
        return added

    add(refresh, history, build, chosen, moment)
    add(preview, history, build, chosen, moment)
    add(catch_up, history, build, days).add_argument(
        "--feed", required=True, help="Parquet files of lead changes"
    )
    add(backfill, history, build, chosen, days)
    add(restate, history, build, chosen, moment)
    add(audit, history, chosen).add_argument(
        "--audit", action="append", choices=AUDITS, help="default: all"
    )
    add(compact, history)
    migration = add(evolve, history)
    migration.add_argument(
        "--columns",
        required=True,
        help="names and types of all columns but the validity times",
    )
    migration.add_argument(
        "--on-destructive",
        choices=get_args(maintenance.DestructiveChangePolicy),
        default="warn",
    )
    add(retain, history, moment).add_argument(
        "--days", required=True, type=int, help="the retention period"
    )
    add(erase, history, sources)
    add(serve, history).add_argument(
        "--view", required=True, help="name of the view, and prefix of the others"
    )
    queries = add(query)
    queries.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    queries.add_argument("--tables", required=True, help="folder of Parquet tables")
    queries.add_argument("--output", help="new folder for the result as Parquet")
    return parser
