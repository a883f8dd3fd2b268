"""Build the contact-lead snapshot: the state of every contact and its leads for a single run."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, concat, count, lit, xxhash64
from pyspark.sql.types import StructType

from leadledger.functions.keys import KEY_SEPARATOR, surrogate_key
from leadledger.functions.rules import DEFAULT_NUMBER_RULE, NumberRule, is_true
from leadledger.operators import feedback
from leadledger.operators.invoices import (
    DEFAULT_SALE_RULE,
    SaleRule,
    attach_first_invoice,
    first_invoice_dates,
)
from leadledger.operators.joins import lookup_join
from leadledger.operators.matching import match_pairs
from leadledger.operators.ranking import get_first_lead_ids, flag_first_match
from leadledger.operators.records import (
    filter_contactable_contacts,
    filter_active_leads,
    normalize_contacts,
    normalize_leads,
)
from leadledger.operators.relational import (
    conform_to_schema,
    select_distinct,
    validate_primary_keys,
    union_all,
)
from leadledger.schemas import (
    CONTACT_KEY,
    FLAG_COLUMNS,
    LEAD_KEY,
    PAIR_KEY,
    RECORD_KEY,
    RULES,
    SNAPSHOT_SCHEMA,
)
from leadledger.session import run_concurrently
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import materialize


@dataclass(frozen=True)
class SnapshotConfig:
    """Configuration for building a snapshot.

    ``rules`` lists the enabled match rules; flags for disabled rules are always false.
    ``carry`` controls how a previous match that no longer holds is carried forward: ``"pair"`` keeps
    the pair with false flags, and ``"lead"`` pairs its lead with every contact of the business.
    ``contactable_only`` excludes contacts that have no email, phone or mobile.
    ``schema`` defines the output columns, which may include any normalized contact or lead column.
    """

    rules: tuple[str, ...] = RULES
    numbers: NumberRule = DEFAULT_NUMBER_RULE
    sales: SaleRule = DEFAULT_SALE_RULE
    carry: Literal["pair", "lead"] = "pair"
    contactable_only: bool = False
    schema: StructType = SNAPSHOT_SCHEMA

    def __post_init__(self) -> None:
        if not self.rules or not set(self.rules) <= set(RULES):
            raise ValueError(f"rules must be some of {RULES}, not {self.rules}")
        if self.carry not in ("pair", "lead"):
            raise ValueError(f"carry must be 'pair' or 'lead', not {self.carry!r}")

    def contacts(self, sources: Sources) -> DataFrame:
        """Return the normalized contacts eligible for matching."""
        return normalize_contacts(
            filter_contactable_contacts(sources.contacts)
            if self.contactable_only
            else sources.contacts
        )

    def leads(self, sources: Sources) -> DataFrame:
        """Return the normalized leads eligible for matching."""
        return normalize_leads(filter_active_leads(sources.leads))

    def first_sales(self, sources: Sources, as_of: datetime) -> DataFrame:
        """Each buyer's ``first_invoice_date``, as known at ``as_of``."""
        return first_invoice_dates(
            sources.invoices, sources.businesses, as_of, self.sales
        )


DEFAULT_SNAPSHOT_CONFIG = SnapshotConfig()


def build_snapshot(
    sources: Sources,
    as_of: datetime,
    history: DataFrame | None = None,
    model: SnapshotConfig = DEFAULT_SNAPSHOT_CONFIG,
) -> DataFrame:
    """Build one row per matching or carried-forward pair, plus a placeholder per never-matched contact.

    ``as_of`` is the invoice cutoff. ``history`` holds the stored versions, or is ``None`` on the initial
    load. Raises ``InvalidKeyError`` if a contact, lead or snapshot key is null or duplicated.
    """
    contacts = model.contacts(sources)
    leads = model.leads(sources)
    keys_may_collide, pairs = run_concurrently(
        contacts.sparkSession,
        lambda: validate_source_keys(sources),
        lambda: materialize(
            match_pairs(
                contacts, leads, [], ["lead_created_at"], model.rules, model.numbers
            )
        ),
    )

    links = pairs.drop("lead_created_at")
    if history is not None:
        links = links.unionByName(
            _find_carried_forward_links(pairs, contacts, leads, history, model.carry)
        )

    # This filter removes no rows. Spark infers it for one branch below, and exchange reuse requires identical plans.
    enriched_contacts = contacts.filter(
        "business_id IS NOT NULL AND contact_id IS NOT NULL"
    )
    enriched_contacts = attach_first_invoice(
        enriched_contacts, model.first_sales(sources, as_of)
    )
    enriched_contacts = enriched_contacts.join(
        get_first_lead_ids(pairs), list(CONTACT_KEY), "left"
    )

    pair_rows = flag_first_match(lookup_join(links, leads, LEAD_KEY), enriched_contacts)
    unmatched = enriched_contacts.filter(col("first_lead_id").isNull())
    snapshot = union_branches(
        pair_rows, select_placeholder_contacts(unmatched, leads, history), model.schema
    )

    if keys_may_collide:
        validate_primary_keys({"snapshot": snapshot}, ["surrogate_id"])
    return snapshot


def select_placeholder_contacts(
    unmatched: DataFrame, leads: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return the contacts that need a placeholder row: never matched, and in a business with at least one lead."""
    if history is not None:
        unmatched = feedback.filter_never_matched_contacts(unmatched, history)
    return lookup_join(
        unmatched, select_distinct(leads, ["business_id"]), ["business_id"], "left_semi"
    )


def union_branches(
    pair_rows: DataFrame, placeholders: DataFrame, schema: StructType = SNAPSHOT_SCHEMA
) -> DataFrame:
    """Union pair rows and placeholders and add the surrogate key. Placeholders have null lead columns and flags."""
    snapshot = union_all([pair_rows, placeholders]).withColumn(
        "surrogate_id", surrogate_key(*PAIR_KEY)
    )
    return conform_to_schema(snapshot, schema)


def validate_source_keys(sources: Sources) -> bool:
    """Raise ``InvalidKeyError`` unless business and id uniquely identify every contact and every lead.

    Returns whether surrogate keys may collide, such as when an id is empty or contains the key separator.
    Otherwise distinct ids give distinct surrogate keys, which avoids shuffling the snapshot to validate
    them. Sources that pass the initial check are read only once.
    """
    tables = {"contacts": sources.contacts, "leads": sources.leads}
    ids = union_all(
        df.select(lit(name).alias("table"), *RECORD_KEY) for name, df in tables.items()
    )
    is_safe_key = ~concat(*RECORD_KEY).contains(KEY_SEPARATOR) & (col("id") != "")
    # Shuffle only hashes. The exact check below rules out false positives from hash collisions.
    key_checks = ids.groupBy(xxhash64(*ids.columns)).agg(
        (bool_and(is_true(is_safe_key)) & (count("*") == 1)).alias("ok")
    )
    if not key_checks.filter("NOT ok").count():
        return False
    validate_primary_keys(tables, RECORD_KEY)
    return True


def _find_carried_forward_links(
    pairs: DataFrame,
    contacts: DataFrame,
    leads: DataFrame,
    history: DataFrame,
    carry: str,
) -> DataFrame:
    """Return non-matching pairs carried forward from the history. The caller drops those whose records no longer exist."""
    if carry == "lead":
        carried_pairs = feedback.pairs_carried_by_lead(contacts, leads, history)
    else:
        carried_pairs = feedback.ever_matched_pairs(history).select(*PAIR_KEY)
    return carried_pairs.join(pairs, list(PAIR_KEY), "left_anti").withColumns(
        dict.fromkeys(FLAG_COLUMNS, lit(False))
    )
