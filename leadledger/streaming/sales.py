"""Streaming jobs over invoices: first sale dates and sales attributed to leads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    lit,
    sequence,
    unix_date,
)

from leadledger.functions.times import utc_day
from leadledger.operators.invoices import qualifying_invoices, resolve_business
from leadledger.operators.joins import lookup_join, tiled_join
from leadledger.operators.match_keys import MATCH_KEY, contact_keys
from leadledger.operators.matching import prefilter_shared_keys
from leadledger.operators.records import filter_active_leads, normalize_leads
from leadledger.operators.relational import total, union_all
from leadledger.schemas import CONTACT_KEY, DATE, LONG, PAIR_KEY, TEXT, columns
from leadledger.sources.workspace import materialize
from leadledger.streaming.job import (
    BATCH_ID,
    BatchLog,
    StreamJob,
    keep_all,
    keep_latest_batch_per_key,
)

_CONTACT_ID_SCHEMA = columns(business_id=TEXT, contact_id=TEXT)
_FIRST_SALES_SCHEMA = columns(
    _CONTACT_ID_SCHEMA, first_invoice_date=DATE, invoices=LONG
)
_DAILY_SALES_SCHEMA = columns(_CONTACT_ID_SCHEMA, date=DATE, invoices=LONG)
_CONTACT_KEYS_SCHEMA = columns(_CONTACT_ID_SCHEMA, key=TEXT)
_LEAD_KEYS_SCHEMA = columns(business_id=TEXT, key=TEXT, lead_id=TEXT, lead_day=DATE)
_PAIR_SALES_SCHEMA = columns(
    _CONTACT_ID_SCHEMA, lead_id=TEXT, invoices=LONG, first_sale_date=DATE
)


class FirstInvoiceDatesJob(StreamJob):
    """Maintain each contact's first sale date and sale count, no matter how late an invoice arrives."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, businesses: DataFrame, as_of: datetime
    ) -> None:
        super().__init__(spark, root)
        self._businesses, self._as_of = businesses, as_of
        self._dates = BatchLog(
            spark,
            f"{self.root}/dates",
            _FIRST_SALES_SCHEMA,
            keep_latest_batch_per_key(CONTACT_KEY),
        )

    def prepare(self, invoices_df: DataFrame) -> DataFrame:
        return (
            resolve_business(
                qualifying_invoices(invoices_df, self._as_of), self._businesses
            )
            .groupBy(*CONTACT_KEY)
            .agg(
                F.min("date").alias("first_invoice_date"), count("*").alias("invoices")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._dates.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._dates.read()


class LeadSalesJob(StreamJob):
    """Join lead and invoice streams to aggregate, per contact-lead pair, the sales up to ``within_days`` after the lead.

    Either side may arrive arbitrarily late, so both are retained indefinitely. They are stored in
    tables (leads by match key, sales by contact and day) because a stream-stream join would keep
    every row in the state store and send all rows of a high-volume contact to one task. Leads are
    joined to contacts only through sales close in time, so pairs without such a sale are never
    generated. Each batch appends only its incremental contribution to the result. Each lead must
    be delivered only once.

    Each batch also stores the contact keys that match its leads, and only those keys are joined to sales.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        contacts: DataFrame,
        businesses: DataFrame,
        as_of: datetime,
        within_days: int = 30,
    ) -> None:
        super().__init__(spark, root)
        self._contacts = contacts
        self._businesses = businesses
        self._as_of = as_of
        self._within_days = within_days
        self._leads = BatchLog(
            spark, f"{self.root}/lead_keys", _LEAD_KEYS_SCHEMA, keep_all
        )
        self._asked = BatchLog(
            spark,
            f"{self.root}/shared_contact_keys",
            _CONTACT_KEYS_SCHEMA,
            _deduplicate_contact_keys,
        )
        self._sales = BatchLog(
            spark, f"{self.root}/sales", _DAILY_SALES_SCHEMA, keep_all
        )
        self._followed = BatchLog(
            spark,
            f"{self.root}/followed",
            _PAIR_SALES_SCHEMA,
            _merge_pair_sales_batches,
        )

    def prepare(self, leads_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
        dated_leads_df = normalize_leads(filter_active_leads(leads_df)).withColumn(
            "lead_day", utc_day("lead_created_at")
        )
        sales_df = qualifying_invoices(invoices_df, self._as_of).select(
            "business_mongo_id", "contact_id", "date"
        )
        return union_all(
            [dated_leads_df.filter("lead_day IS NOT NULL"), sales_df.dropna()]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._followed.holds(batch_id):
            return
        events_df = materialize(batch_df)
        shared_keys_df = materialize(
            prefilter_shared_keys(
                self._contacts, events_df.filter("lead_id IS NOT NULL"), "lead_day"
            )
        )
        if self._leads.holds(0) and not self._asked.holds(0):
            # Existing leads were stored without their matching contact keys. Any key could match, so backfill all of them.
            self._asked.add(contact_keys(self._contacts, "contact_id"), batch_id - 1)
        self._asked.add(shared_keys_df.filter("contact_id IS NOT NULL"), batch_id)
        self._leads.add(shared_keys_df.filter("lead_id IS NOT NULL"), batch_id)
        sales_df = resolve_business(
            events_df.select("business_mongo_id", "contact_id", "date"),
            self._businesses,
        )
        self._sales.add(
            sales_df.groupBy(*CONTACT_KEY, "date").agg(count("*").alias("invoices")),
            batch_id,
        )

        logs = (self._leads, self._sales, self._asked)
        leads_df, sales_df, contact_keys_df = (
            _union_with_latest_flag(*log.earlier_and_latest()) for log in logs
        )
        self._followed.add(
            _aggregate_pair_sales(
                self._newly_following(leads_df, sales_df, contact_keys_df)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._followed.read()

    def _newly_following(
        self, leads_df: DataFrame, sales_df: DataFrame, contact_keys_df: DataFrame
    ) -> DataFrame:
        """Return the lead-sale matches added by the latest batch, using a binned range join.

        Bins are as wide as the attribution window, so each lead is compared with sales from at most two bins.
        """

        def get_date_bin(day: Column) -> Column:
            return floor(unix_date(day) / (self._within_days + 1))

        join_keys = [*MATCH_KEY, "period"]
        window_end = date_add("lead_day", self._within_days)
        binned_leads_df = leads_df.withColumn(
            "period",
            explode(sequence(get_date_bin(col("lead_day")), get_date_bin(window_end))),
        )
        new_invoice_count = expr("sum(if(latest, invoices, 0)) AS added")
        daily_sales_df = sales_df.groupBy(
            *CONTACT_KEY, "date", get_date_bin(col("date")).alias("period")
        ).agg(total("invoices"), new_invoice_count)
        keyed_sales_df = lookup_join(
            daily_sales_df, contact_keys_df.distinct(), CONTACT_KEY
        )
        # Join new leads to all sales and earlier leads only to new sales, to avoid double counting.
        incremental_exprs = ["latest", "if(latest, invoices, added) AS invoices"]
        candidate_sales_df = materialize(
            keyed_sales_df.selectExpr(
                *join_keys, "contact_id", "date", *incremental_exprs
            ).filter("invoices > 0")
        )
        return (
            tiled_join(binned_leads_df, candidate_sales_df, [*join_keys, "latest"])
            .filter(col("date").between(col("lead_day"), window_end))
            .selectExpr(*PAIR_KEY, "invoices", "date AS first_sale_date")
            .distinct()
        )


def _union_with_latest_flag(earlier_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    return earlier_df.withColumn("latest", lit(False)).union(
        latest_df.withColumn("latest", lit(True))
    )


def _aggregate_pair_sales(pair_sales_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return pair_sales_df.groupBy(*PAIR_KEY).agg(
        total("invoices"),
        F.min("first_sale_date").alias("first_sale_date"),
        *extra_aggs,
    )


def _deduplicate_contact_keys(log: DataFrame) -> DataFrame:
    return log.groupBy(*_CONTACT_KEYS_SCHEMA.names).agg(F.max(BATCH_ID).alias(BATCH_ID))


def _merge_pair_sales_batches(log: DataFrame) -> DataFrame:
    return _aggregate_pair_sales(log, F.max(BATCH_ID).alias(BATCH_ID))
