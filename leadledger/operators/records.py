"""Row filters and normalization for contacts and leads."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, nullif, struct

from leadledger.functions.rules import DEFAULT_NUMBER_RULE
from leadledger.functions.text import null_if_empty, normalize_phone, normalize_text

# Name variants of a normalized contact: the display name, and first plus last name if that differs.
NAME_VARIANT_EXPRS = (
    "nullif(contact_name, '')",
    "nullif(contact_first_name || ' ' || contact_last_name, contact_name)",
)


def filter_by_business(
    df: DataFrame, businesses: Collection[str] | None, id_column: str = "business_id"
) -> DataFrame:
    """Return the rows of the given businesses, or all rows if ``businesses`` is ``None``."""
    if isinstance(businesses, str):
        raise TypeError("businesses must be a collection of ids, not a single id")
    return (
        df if businesses is None else df.filter(col(id_column).isin(list(businesses)))
    )


def list_business_ids(df: DataFrame) -> list[str]:
    """Return the distinct non-null business ids, sorted."""
    return sorted(
        row.business_id
        for row in df.select("business_id").dropna().distinct().collect()
    )


def filter_active_leads(leads: DataFrame) -> DataFrame:
    """Return the leads that are not soft-deleted."""
    return leads.filter(col("deleted_at").isNull())


def filter_contactable_contacts(contacts: DataFrame) -> DataFrame:
    """Return the contacts with a non-null email, phone or mobile, even if the value is invalid."""
    return contacts.filter(coalesce("email", "phone", "mobile").isNotNull())


def normalize_contacts(contacts: DataFrame) -> DataFrame:
    """Normalize contacts for matching."""
    return contacts.select(
        "business_id",
        col("id").alias("contact_id"),
        normalize_text("email").alias("contact_email"),
        normalize_text("name").alias("contact_name"),
        normalize_text("first_name").alias("contact_first_name"),
        normalize_text("last_name").alias("contact_last_name"),
        normalize_phone("phone").alias("contact_phone"),
        normalize_phone("mobile").alias("contact_mobile"),
        col("created_at").alias("contact_created_at"),
    )


def normalize_leads(leads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Normalize leads for matching, including soft-deleted ones. ``passthrough_cols`` are kept unchanged."""
    return leads.select(
        "business_id",
        col("id").alias("lead_id"),
        normalize_text("email").alias("lead_email"),
        normalize_text("name").alias("lead_name"),
        normalize_phone("phone").alias("lead_phone"),
        col("type").alias("lead_type"),
        col("created_at").alias("lead_created_at"),
        *passthrough_cols,
    )


def contact_identifiers() -> list[tuple[str, Column]]:
    """Return ``(kind, value)`` for each identifier of a normalized contact. Unusable values are null.

    Duplicate values within a contact, such as the same number as phone and mobile, appear only once.
    """
    return [
        ("email", null_if_empty("contact_email")),
        *(("name", variant) for variant in name_variant_columns()),
        ("number", DEFAULT_NUMBER_RULE.usable("contact_phone")),
        (
            "number",
            DEFAULT_NUMBER_RULE.usable(
                nullif(col("contact_mobile"), col("contact_phone"))
            ),
        ),
    ]


def lead_identifiers() -> list[tuple[str, Column]]:
    """Return ``(kind, value)`` for each identifier of a normalized lead. Unusable values are null."""
    return [
        ("email", null_if_empty("lead_email")),
        ("name", null_if_empty("lead_name")),
        ("number", DEFAULT_NUMBER_RULE.usable("lead_phone")),
    ]


def name_variant_columns() -> list[Column]:
    """Return ``NAME_VARIANT_EXPRS`` as columns."""
    return [F.expr(expr) for expr in NAME_VARIANT_EXPRS]


def explode_identifiers(
    records: DataFrame, identifiers: list[tuple[str, Column]], *passthrough_cols: str
) -> DataFrame:
    """Return one row per record and non-null identifier, with ``passthrough_cols``, ``kind`` and ``value``."""
    identifier_structs = (
        struct(lit(kind).alias("kind"), value.alias("value"))
        for kind, value in identifiers
    )
    return records.select(*passthrough_cols, inline(array(*identifier_structs))).filter(
        col("value").isNotNull()
    )
