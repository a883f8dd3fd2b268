"""Source extracts partitioned by business, containing only the rows that a refresh of that business reads."""

from collections.abc import Collection
from dataclasses import fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leadledger.operators.invoices import (
    DEFAULT_SALE_RULE,
    SaleRule,
    qualifying_invoices,
    resolve_business,
)
from leadledger.operators.records import filter_active_leads
from leadledger.operators.relational import conform_to_schema, union_all
from leadledger.schemas import TABLE_SCHEMAS, TEXT, columns
from leadledger.session import run_concurrently
from leadledger.sources.published import BusinessPartitionedTable
from leadledger.sources.tables import Sources

_TIME_COLUMNS = {
    "businesses": "NULL",
    "contacts": "created_at",
    "leads": "created_at",
    "invoices": "updated_at",
}


class SourceExtracts:
    """Extracts of the four source tables, stored under ``root`` and partitioned by business."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        def open_table(name: str) -> BusinessPartitionedTable:
            schema = (
                TABLE_SCHEMAS[name]
                if "business_id" in TABLE_SCHEMAS[name].names
                else columns(TABLE_SCHEMAS[name], business_id=TEXT)
            )
            return BusinessPartitionedTable(spark, f"{root}/{name}", schema)

        self._spark = spark
        self._tables = {
            source.name: open_table(source.name) for source in fields(Sources)
        }

    def write(
        self,
        sources: Sources,
        business_ids: Collection[str],
        run_time: datetime,
        sale_rule: SaleRule = DEFAULT_SALE_RULE,
    ) -> None:
        """Overwrite the given businesses' extracts. The filter is pushed down to each source, so no other business is fetched."""
        filtered_sources = sources.only(business_ids)
        extract_dfs = {
            "businesses": filtered_sources.businesses.withColumn(
                "business_id", col("id")
            ),
            "contacts": filtered_sources.contacts,
            "leads": filter_active_leads(filtered_sources.leads),
            "invoices": resolve_business(
                qualifying_invoices(filtered_sources.invoices, run_time, sale_rule),
                filtered_sources.businesses,
            ),
        }
        tables = self._tables
        staging_tasks = (
            partial(
                table.stage, conform_to_schema(extract_dfs[name], table.release.schema)
            )
            for name, table in tables.items()
        )
        for table, staged_parts in zip(
            tables.values(), run_concurrently(self._spark, *staging_tasks), strict=True
        ):
            table.publish_businesses(staged_parts, business_ids, held_back=[])

    def read(self, business_id: str) -> Sources:
        """Read one business's extracts as the ``Sources`` for a refresh."""
        return Sources(
            **{
                name: conform_to_schema(table.read([business_id]), TABLE_SCHEMAS[name])
                for name, table in self._tables.items()
            }
        )

    def describe(self, business_ids: Collection[str]) -> DataFrame:
        """Return the ``extracted_rows`` count and the ``earliest`` and ``latest`` timestamps per business and table."""
        timestamps_df = union_all(
            self._tables[name]
            .read(business_ids)
            .selectExpr(
                "business_id", f"'{name}' AS table_name", f"{time_column} AS at"
            )
            for name, time_column in _TIME_COLUMNS.items()
        )
        stats_df = timestamps_df.groupBy("business_id", "table_name").agg(
            count("*").alias("extracted_rows"),
            F.min("at").alias("earliest"),
            F.max("at").alias("latest"),
        )
        expected_keys = [
            (business_id, name)
            for business_id in sorted(set(business_ids))
            for name in self._tables
        ]
        expected_keys_df = self._spark.createDataFrame(
            expected_keys, "business_id string, table_name string"
        )
        return expected_keys_df.join(stats_df, expected_keys_df.columns, "left").fillna(
            {"extracted_rows": 0}
        )
