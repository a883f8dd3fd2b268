"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    regexp_extract_all,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark's subexpression elimination does not apply inside lambdas, so an array indexed by a lambda
    would otherwise be recomputed for every element.
    """
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"{prefix}_{suffix}") not in existing
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating it once. Columns with the same names are replaced."""
    return df.select(
        *_columns_except(df, df.select(struct_col).schema[0].dataType.names),
        inline(array(struct_col)),
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars``, if present, for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    new_text = col(temp_name := unique_column_name(docs, "text"))
    new_length = when(
        new_text != col("text"), length(new_text).cast(docs.schema["n_chars"].dataType)
    )
    updated_df = docs.withColumn(temp_name, text).withColumns(
        {"text": new_text, "n_chars": coalesce(new_length, "n_chars")}
    )
    return updated_df.drop(temp_name)


def _columns_except(df: DataFrame, excluded: list[str]) -> list[str]:
    return [
        "`{}`".format(name.replace("`", "``")) for name in df.drop(*excluded).columns
    ]
