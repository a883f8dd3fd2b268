"""Operations on the keys and columns of any table."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rand
from pyspark.sql.types import StructType

from leadledger.errors import InvalidKeyError

_MAX_ERROR_EXAMPLES = 5


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """All rows of the tables, matched by column name. A column that a table lacks is null."""
    return reduce(
        lambda one, other: one.unionByName(other, allowMissingColumns=True), tables
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Give the rows the schema's columns, order and types. Missing columns are null."""
    present = set(rows.columns)
    values = {
        field: f"`{field.name}`" if field.name in present else "NULL"
        for field in schema
    }
    return rows.selectExpr(
        *(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field, value in values.items()
        )
    )


def total(name: str) -> Column:
    """The sum of a count column under the same name, 0 if it is always null."""
    return coalesce(F.sum(name), lit(0)).alias(name)


def sample(rows: DataFrame, fraction: float) -> DataFrame:
    """A random share of the rows, for estimating sizes.

    Unlike ``DataFrame.sample``, a filter moves below projections, so the other rows are never cleaned.
    """
    return rows.filter(rand(seed=0) < fraction)


def select_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct combinations of the columns."""
    return rows.select(*columns).distinct()


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], count_name: str = "rows"
) -> DataFrame:
    """Keys that occur more than once, with their row count. Nulls group together."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias(count_name))
        .filter(col(count_name) > 1)
    )


def find_overlapping_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The distinct non-null keys that occur in both tables."""
    return select_distinct(left, keys).join(select_distinct(right, keys), list(keys))


def validate_primary_keys(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> None:
    """Raise ``InvalidKeyError`` if a key is null or repeated in one of the named tables. Runs one job."""
    incomplete = " OR ".join(f"`{key}` IS NULL" for key in keys)
    examples = (
        union_all(
            rows.select(lit(name).alias("_table"), *keys)
            for name, rows in tables.items()
        )
        .groupBy("_table", *keys)
        .agg(count("*").alias("_rows"))
        .filter(f"_rows > 1 OR {incomplete}")
        .orderBy("_table", *keys)
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        listed = "; ".join(
            f"{table} {tuple(key)} in {rows} row(s)" for table, *key, rows in examples
        )
        raise InvalidKeyError(f"Null or repeated ({', '.join(keys)}): {listed}")
