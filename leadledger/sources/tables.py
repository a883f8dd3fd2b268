"""Readers and schema validation for the operational source tables."""

from collections.abc import Collection
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from leadledger.errors import SchemaError
from leadledger.operators.records import filter_by_business
from leadledger.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def validate_table_schema(df: DataFrame, name: str) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type.

    ``timestamp_ntz`` is accepted in place of ``timestamp``.
    """
    actual_types = {column: dtype.removesuffix("_ntz") for column, dtype in df.dtypes}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in TABLE_SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class Sources:
    """The four source tables used to build the contact-lead history."""

    businesses: DataFrame
    contacts: DataFrame
    leads: DataFrame
    invoices: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the source tables from ``data_dir``. Missing columns are read as null."""
        return cls(*(read_table(spark, data_dir, table.name) for table in fields(cls)))

    @classmethod
    def read_strictly(cls, spark: SparkSession, data_dir: str) -> Self:
        """Validate the stored schemas against the declared ones, then read the source tables from ``data_dir``."""
        for table in fields(cls):
            validate_table_schema(
                spark.read.parquet(table_path(data_dir, table.name)), table.name
            )
        return cls.read(spark, data_dir)

    def only(self, businesses: Collection[str] | None) -> Self:
        """Filter all source tables to the given businesses (``None`` for all).

        Invoices reference their business by ``mongo_id``. That small set of ids is collected first,
        so every table gets a simple predicate that can be pushed down to its files or database.
        """
        if businesses is None:
            return self
        businesses_df = filter_by_business(self.businesses, businesses, "id")
        mongo_ids = sorted(
            {
                row.mongo_id
                for row in businesses_df.select("mongo_id").dropna().collect()
            }
        )
        return type(self)(
            businesses_df,
            filter_by_business(self.contacts, businesses),
            filter_by_business(self.leads, businesses),
            filter_by_business(self.invoices, mongo_ids, "business_mongo_id"),
        )
