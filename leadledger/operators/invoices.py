"""Filter invoices to qualifying sales and compute each contact's first invoice date."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadledger.functions.times import timestamp_literal
from leadledger.schemas import CONTACT_KEY


@dataclass(frozen=True)
class SaleRule:
    """Values that qualify an invoice as a sale. An exact match on any one field is sufficient."""

    statuses: tuple[str, ...] = (
        "paid",
        "authorised",
        "delivered",
        "completed",
        "processing",
        "open",
        "closed",
    )
    sources: tuple[str, ...] = ("invoices", "orders")
    integrations: tuple[str, ...] = ("csv",)

    def holds(self) -> Column:
        """Return a predicate that is true for a sale, and false or null for any other invoice."""
        return (
            col("status").isin(*self.statuses)
            | col("source").isin(*self.sources)
            | col("integration").isin(*self.integrations)
        )


DEFAULT_SALE_RULE = SaleRule()


def filter_as_of(invoices: DataFrame, as_of: datetime) -> DataFrame:
    """Return invoices last updated at or before ``as_of``. Rows with a null ``updated_at`` are dropped."""
    return invoices.filter(col("updated_at") <= timestamp_literal(as_of))


def qualifying_invoices(
    invoices: DataFrame, as_of: datetime, sale_rule: SaleRule = DEFAULT_SALE_RULE
) -> DataFrame:
    """Return the invoices that qualify as sales and were last updated at or before ``as_of``."""
    return filter_as_of(invoices, as_of).filter(sale_rule.holds())


def resolve_business(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``business_id`` by joining on ``business_mongo_id``, producing one row per matching business."""
    business_ids = businesses.selectExpr(
        "id AS business_id", "mongo_id AS business_mongo_id"
    )
    return df.join(business_ids, "business_mongo_id").select("business_id", *df.columns)


def first_invoice_dates(
    invoices: DataFrame,
    businesses: DataFrame,
    as_of: datetime,
    sale_rule: SaleRule = DEFAULT_SALE_RULE,
) -> DataFrame:
    """Return the earliest sale date per business and contact id, or null if none of the sales has a date."""
    return (
        resolve_business(qualifying_invoices(invoices, as_of, sale_rule), businesses)
        .groupBy(*CONTACT_KEY)
        .agg(F.min("date").alias("first_invoice_date"))
    )


def attach_first_invoice(contacts: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Add ``first_invoice_date`` to a table with one row per contact. It is null without a sale."""
    return contacts.join(first_dates, list(CONTACT_KEY), "left")
