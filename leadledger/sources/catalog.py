"""Manage tables and views in the Spark catalog. All tables are external, so dropping one keeps its files.

Table, view and schema names are SQL identifiers and are used without quoting or escaping.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

from leadledger.errors import LedgerError
from leadledger.functions.keys import slug_of
from leadledger.schemas import TEXT, columns
from leadledger.sources import filesystem
from leadledger.sources.published import (
    BUSINESS_FOLDER,
    BusinessPartitionedTable,
    PublishedTable,
    slug_of_part,
)
from leadledger.sources.workspace import generate_scratch_path

log = logging.getLogger(__name__)


def get_schema_location(spark: SparkSession, schema_name: str) -> str:
    """Return the location of a catalog schema, creating the schema in the shared scratch directory if missing."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema_name} {_location_clause(spark, generate_scratch_path(spark, schema_name))}"
    )
    return unquote(spark.catalog.getDatabase(schema_name).locationUri)


def generate_table_name(spark: SparkSession, schema_name: str, prefix: str) -> str:
    """Return a unique table name in the schema, creating the schema if missing."""
    get_schema_location(spark, schema_name)
    return f"{schema_name}.{prefix}_{uuid.uuid4().hex}"


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register a Parquet directory as an external table without modifying its files, and return the table.

    Calling this again for the same table discovers any newly added partitions.
    """
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    table_ddl = f"({schema.toNullable().toDDL()}) USING parquet {partition_clause} {_location_clause(spark, location)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {table_ddl}")
    if partition_by and filesystem.list_names(spark, location):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_business_partitions(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> DataFrame:
    """Register ``business_id=...`` partitions as a table, and return its rows in the schema's column order."""
    table = register_table(spark, name, location, schema, ["business_id"])
    # Empty ids are written to the default (null) partition. Business ids are never null, so restore them.
    return table.fillna({"business_id": ""}).select(*schema.names)


def append_missing_rows(
    df: DataFrame, name: str, location: str, partition_by: str
) -> DataFrame:
    """Append the rows that are not yet in the partitioned table at ``location``, and return the table.

    The table is created if missing, and existing files are never rewritten. Duplicate rows are
    compared by count, so retrying a load is idempotent, even after a partial write.
    The ``partition_by`` column must not contain nulls.
    """
    existing_df = register_table(
        df.sparkSession, name, location, df.schema, [partition_by]
    )
    df = df.select(*existing_df.columns)
    overlapping_partitions = [
        value
        for (value,) in existing_df.select(partition_by)
        .intersect(df.select(partition_by))
        .collect()
    ]
    if overlapping_partitions:
        in_existing_partition = df[partition_by].isin(overlapping_partitions)
        df = df.filter(~in_existing_partition).union(
            df.filter(in_existing_partition).exceptAll(existing_df)
        )
    df.hint("rebalance", partition_by).write.insertInto(name)
    return df.sparkSession.table(name)


def create_current_view(
    spark: SparkSession, view_name: str, history_table: str
) -> DataFrame:
    """Create or replace a view of a history table's open versions, and return the view."""
    open_versions_sql = (
        f"SELECT * EXCEPT (valid_to) FROM {history_table} WHERE valid_to IS NULL"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {open_versions_sql}")
    return spark.table(view_name)


def replace_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Overwrite a catalog table partitioned by business with ``df``, and return the stored rows.

    Data is written to a new plain Parquet directory under ``root``, so readers never see partial or
    duplicated data. The write is skipped if the content is unchanged.
    An SCD2 history has two directories per business; use :func:`create_business_views` for it instead.
    """
    spark = df.sparkSession
    table = BusinessPartitionedTable(spark, root, df.schema)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        *df.columns, *(df[column].isNull() for column in df.columns)
    ).cast("decimal(38)")
    fingerprint = f"{df.schema.simpleString()} {tuple(df.agg(count('*'), F.sum(row_hash)).first())}"
    if table.release.notes.get("content") != fingerprint:
        table.replace(df, content=fingerprint)

    location = f"{table.root}/{next(map(posixpath.dirname, table.release.parts.values()), 'empty')}"
    _drop_external_table(spark, name)
    schema = columns(table.release.schema, **{BUSINESS_FOLDER: TEXT})
    return register_table(spark, name, location, schema, [BUSINESS_FOLDER]).drop(
        BUSINESS_FOLDER
    )


def create_business_views(
    table: BusinessPartitionedTable, name: str, businesses: Iterable[str] | None = None
) -> None:
    """Create the view ``name`` over the table, and a view ``<name>_<slug>`` for each business.

    Views are created for the given ``businesses``, even if empty, or by default for all that have rows.
    The selection is saved in the release metadata, so any job that publishes the table later updates the views.
    """
    view_config = {
        "view": name,
        "viewed_businesses": None if businesses is None else sorted(businesses),
    }
    if any(table.release.notes.get(key) != value for key, value in view_config.items()):
        table.publish_businesses({}, businesses=[], held_back=[], **view_config)
    update_views(table)


def update_views(table: PublishedTable) -> None:
    """Point the table's views, if it has any, at its latest release.

    Each business view reads only that business's partitions. They all select from one base view, so
    they switch to a new release atomically. The base view alternates between two catalog tables
    (blue-green), and the inactive one keeps the previous release for in-flight readers.
    """
    spark, release = table.spark, table.release
    if (name := release.notes.get("view")) is None:
        return
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "The catalog is in memory, so the views %s* will not outlast this session",
            name,
        )

    view_properties = (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if spark.catalog.tableExists(name)
        else {}
    )
    standby_slot, active_slot = (
        ("b", "a") if view_properties.get("slot") == "a" else ("a", "b")
    )
    columns_ddl = columns(
        release.schema, **{BUSINESS_FOLDER: TEXT, "part": TEXT}
    ).toDDL()
    _drop_external_table(spark, f"{name}__{standby_slot}")
    for slot in (standby_slot, active_slot):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}__{slot} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({BUSINESS_FOLDER}, part) {_location_clause(spark, table.root)}"
        )
    partition_specs = [
        f"PARTITION ({BUSINESS_FOLDER} = '{slug_of_part(part)}', part = '{index}') "
        + _location_clause(spark, f"{table.root}/{path}")
        for index, (part, path) in enumerate(release.parts.items())
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {name}__{standby_slot} ADD {' '.join(partition_specs)}")

    schema_unchanged = (
        bool(view_properties)
        and spark.table(name).drop(BUSINESS_FOLDER).schema == release.schema
    )
    base_view_sql = f"SELECT * EXCEPT (part) FROM {name}__{standby_slot}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES (slot = '{standby_slot}') AS {base_view_sql}"
    )
    businesses = release.notes["viewed_businesses"]
    for slug in sorted(
        {*map(slug_of_part, release.parts)}
        if businesses is None
        else map(slug_of, businesses)
    ):
        if not (schema_unchanged and spark.catalog.tableExists(f"{name}_{slug}")):
            business_view_sql = f"SELECT * EXCEPT ({BUSINESS_FOLDER}) FROM {name} WHERE {BUSINESS_FOLDER} = '{slug}'"
            spark.sql(f"CREATE OR REPLACE VIEW {name}_{slug} AS {business_view_sql}")


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raises for a view, or for a managed table, whose data would be deleted."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise LedgerError(f"The name {name} is taken by a managed table or a view")
        spark.sql(f"DROP TABLE {name}")


def _location_clause(spark: SparkSession, location: str) -> str:
    """Build a ``LOCATION`` clause with an absolute path, since relative paths resolve against the warehouse."""
    escaped_path = (
        filesystem.qualify_path(spark, location)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
