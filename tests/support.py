"""Shared test data builders and comparison helpers."""

from collections import Counter
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadledger.operators.records import (
    filter_active_leads,
    normalize_contacts,
    normalize_leads,
)
from leadledger.schemas import TABLE_SCHEMAS
from leadledger.sources.tables import Sources

RUN_TIME = datetime(2024, 2, 1, 13, tzinfo=UTC)


class Stop(Exception):
    """Raised to simulate a crash in the middle of a job."""


def day(offset, **more):
    """Return ``RUN_TIME`` shifted by ``offset`` days and any extra ``timedelta`` arguments in ``more``."""
    return RUN_TIME + timedelta(days=offset, **more)


def make_record(record_id, business="b", **values):
    """Build a contact or lead record. Omitted columns become null."""
    return {"id": record_id, "business_id": business, **values}


def create_arrow_table(schema, rows):
    """Create an Arrow table from a Spark schema and rows given as dicts or tuples."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    """Create a DataFrame from rows. ``schema`` may be a ``StructType``, a DDL string or a table name."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def sources(spark, **rows_by_table):
    """Build ``Sources`` from rows for the four source tables. Omitted tables are empty."""
    return Sources(
        *(
            create_df(spark, table.name, rows_by_table.get(table.name, []))
            for table in fields(Sources)
        )
    )


def create_cleaned_dfs(spark, contacts, leads):
    """Return DataFrames of normalized contacts and normalized active leads."""
    active_leads_df = filter_active_leads(create_df(spark, "leads", leads))
    return normalize_contacts(create_df(spark, "contacts", contacts)), normalize_leads(
        active_leads_df
    )


def write_tables(data_dir, **rows_by_table):
    """Write one Parquet file per table and return the directory path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def load_tables(data_dir, table_names=TABLE_SCHEMAS):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }


def create_duckdb_views(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_dicts(result):
    """Collect a Spark or DuckDB result as a list of dicts."""
    return (
        result.toArrow() if hasattr(result, "toArrow") else result.to_arrow_table()
    ).to_pylist()


def tuples(result):
    """Collect a Spark or DuckDB result as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in collect_dicts(result))


def to_multiset(rows):
    """Convert dict rows to a multiset, rounding floats to nine significant digits for comparison."""

    def round_if_float(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        tuple((column, round_if_float(row[column])) for column in sorted(row))
        for row in rows
    )


def get_executed_plan(result):
    """Execute the DataFrame and return its final physical plan as a string."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def inject_failure_at_call(monkeypatch, target, method_name, number=1):
    """Patch a method to raise ``Stop`` instead of running on call ``number`` (1-based)."""
    original, calls = getattr(target, method_name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) == number:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, failing_wrapper)
