"""Normalization of emails, names and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces (U+0020 only) and convert to lowercase. Accents and other whitespace are preserved."""
    # Plain lower() depends on the JVM locale; the UNICODE collation applies the default case mapping.
    return lower(collate(trim(text), "UNICODE")).cast("string")


def normalize_phone(number: ColumnOrName) -> Column:
    """Keep only ASCII digits, including leading zeros. Return null if there are none."""
    return null_if_empty(regexp_replace(number, "[^0-9]+", ""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(column(text), lit(""))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def email_local_part(email: ColumnOrName) -> Column:
    """Return the part of an email before the first ``@``, or null if there is no ``@``."""
    return when(column(email).contains("@"), substring_index(email, "@", 1))
