"""Maintenance jobs for a published history: schema evolution and compaction."""

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import DataType, StructField, StructType

from leadledger.errors import SchemaError
from leadledger.operators import scd2
from leadledger.schemas import DATE, TEXT
from leadledger.sources.catalog import update_views
from leadledger.sources.published import PublishedTable

log = logging.getLogger(__name__)

DestructiveChangePolicy = Literal["warn", "error", "allow"]


@dataclass(frozen=True)
class ColumnChange:
    """A schema change: an added column (``old`` is ``None``), a dropped column (``new`` is ``None``) or a type change."""

    name: str
    old: DataType | None
    new: DataType | None

    @property
    def destructive(self) -> bool:
        """Whether the change can cause data loss."""
        return self.old is not None

    def __str__(self) -> str:
        if self.old is None:
            return f"{self.name} is added"
        if self.new is None:
            return f"{self.name} is dropped"
        return f"{self.name} changes from {self.old.simpleString()} to {self.new.simpleString()}"


def diff_schemas(current: StructType, wanted: StructType) -> list[ColumnChange]:
    """Return the differences between two schemas, matching columns by name."""
    old_types, new_types = (
        {field.name: field.dataType for field in schema} for schema in (current, wanted)
    )
    return [
        ColumnChange(name, old_types.get(name), new_types.get(name))
        for name in old_types | new_types
        if old_types.get(name) != new_types.get(name)
    ]


def migrate_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the rows to a new schema. Added columns and values that cannot be cast become null."""
    current_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _cast_column(field, current_types.get(field.name)).alias(field.name)
            for field in schema
        )
    )


def evolve_schema(
    table: PublishedTable,
    schema: StructType,
    on_destructive: DestructiveChangePolicy = "warn",
) -> list[ColumnChange]:
    """Republish the table with a new schema and return the changes. Readers see the old release until the publish."""
    current_df = table.read()
    changes = diff_schemas(current_df.schema, schema)
    destructive_changes = [change for change in changes if change.destructive]
    if destructive_changes and on_destructive == "error":
        raise SchemaError("; ".join(map(str, destructive_changes)))
    if on_destructive == "warn":
        for change in destructive_changes:
            log.warning("Destructive change to %s: %s", table.root, change)
    table.replace(migrate_rows(current_df, schema))
    update_views(table)
    return changes


def compact_history(table: PublishedTable) -> None:
    """Republish the history without duplicate rows or no-op versions, compacted into two parts per business."""
    table.replace(scd2.compact_versions(table.read()))
    update_views(table)


def _cast_column(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return lit(None).cast(field.dataType)
    column = col(field.name)
    if (source_type, field.dataType) == (TEXT, DATE):
        # A plain cast would also accept partial dates such as "2021" and "2021-3", as well as year zero.
        column = regexp_extract(column, r"^(?!0000)\d{4}-\d{2}-\d{2}", 0)
    return column.try_cast(field.dataType)
