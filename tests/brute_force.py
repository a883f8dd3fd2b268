"""Brute-force reference implementation in plain Python, used to verify the Spark jobs on small tables."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

from leadledger.operators.invoices import DEFAULT_SALE_RULE
from leadledger.schemas import (
    FIRST_MATCH_COLUMN,
    FLAG_COLUMNS,
    LEADS_SCHEMA,
    SNAPSHOT_SCHEMA,
)


def text(value):
    return None if value is None else value.strip(" ").lower()


def extract_digits(value):
    return re.sub("[^0-9]", "", value or "") or None


def nulls_last_sort_key(value, tie_breaker):
    return value is None, value or 0, tie_breaker


def numbers_match(contact, lead, min_digits=5, trunk_prefix="04"):
    if min(len(contact or ""), len(lead or "")) < min_digits:
        return False
    offsets = (0, 1) if contact.startswith(trunk_prefix) else (0,)
    return any(
        lead.endswith(contact[offset:]) or contact.endswith(lead[offset:])
        for offset in offsets
    )


def get_name_variants(contact):
    parts = [text(contact.get("first_name")), text(contact.get("last_name"))]
    return [
        variant
        for variant in (
            text(contact.get("name")),
            None if None in parts else " ".join(parts),
        )
        if variant
    ]


def compute_rule_flags(contact, lead):
    """Return the four match rule flags in ``FLAG_COLUMNS`` order."""
    email = text(lead.get("email"))
    number = extract_digits(lead.get("phone"))
    return (
        bool(email) and email == text(contact.get("email")),
        numbers_match(extract_digits(contact.get("phone")), number),
        numbers_match(extract_digits(contact.get("mobile")), number),
        text(lead.get("name")) in get_name_variants(contact),
    )


def get_candidate_leads(tables):
    """Pair each contact with the active leads of its business, earliest first."""
    active_leads = defaultdict(list)
    for lead in sorted(
        tables["leads"],
        key=lambda lead: nulls_last_sort_key(lead.get("created_at"), lead["id"]),
    ):
        if lead.get("deleted_at") is None:
            active_leads[lead["business_id"]].append(lead)
    return [
        (contact, active_leads[contact["business_id"]])
        for contact in tables["contacts"]
    ]


def find_matches(tables):
    """Pair each contact with its matching leads, earliest first."""
    return [
        (contact, [lead for lead in leads if any(compute_rule_flags(contact, lead))])
        for contact, leads in get_candidate_leads(tables)
    ]


def first_sales(tables, as_of):
    dates_by_contact = defaultdict(list)
    for invoice, business in itertools.product(
        tables.get("invoices", []), tables.get("businesses", [])
    ):
        if (
            business["mongo_id"] is None
            or business["mongo_id"] != invoice["business_mongo_id"]
        ):
            continue
        criteria = zip(
            ("status", "source", "integration"),
            (
                DEFAULT_SALE_RULE.statuses,
                DEFAULT_SALE_RULE.sources,
                DEFAULT_SALE_RULE.integrations,
            ),
        )
        is_visible = (
            invoice["updated_at"] is not None and invoice["updated_at"] <= as_of
        )
        if (
            is_visible
            and invoice["date"]
            and any(
                invoice.get(name) in accepted_values
                for name, accepted_values in criteria
            )
        ):
            dates_by_contact[business["id"], invoice["contact_id"]].append(
                invoice["date"]
            )
    return {contact: min(dates) for contact, dates in dates_by_contact.items()}


def build_expected_snapshot(tables, as_of, history=(), carry="pair"):
    first_sale_dates = first_sales(tables, as_of)
    matched_pairs = {
        (row["business_id"], row["contact_id"], row["lead_id"])
        for row in history
        if any(map(row.get, FLAG_COLUMNS))
    }
    carried_leads = (
        {(business, lead) for business, _, lead in matched_pairs}
        if carry == "lead"
        else set()
    )
    contacts_with_first_match = {
        (row["business_id"], row["contact_id"])
        for row in history
        if row[FIRST_MATCH_COLUMN]
    }
    rows = []
    for contact, leads in get_candidate_leads(tables):
        key = (contact["business_id"], contact["id"])
        has_match = False
        for lead in leads:
            rule_flags = compute_rule_flags(contact, lead)
            if (
                any(rule_flags)
                or (*key, lead["id"]) in matched_pairs
                or (key[0], lead["id"]) in carried_leads
            ):
                flag_values = {
                    FIRST_MATCH_COLUMN: any(rule_flags) and not has_match,
                    **dict(zip(FLAG_COLUMNS, rule_flags)),
                }
                rows.append(
                    _build_snapshot_row(contact, lead, first_sale_dates.get(key))
                    | flag_values
                )
                has_match |= any(rule_flags)
        if leads and not has_match and key not in contacts_with_first_match:
            rows.append(_build_snapshot_row(contact, {}, first_sale_dates.get(key)))
    return rows


def merge(history, wanted, run_time):
    def get_snapshot_values(row):
        return tuple(row[name] for name in SNAPSHOT_SCHEMA.names)

    snapshot_values = set(map(get_snapshot_values, wanted))
    open_values = {
        get_snapshot_values(row) for row in history if row["valid_to"] is None
    }
    updated_history = [
        (
            row
            if row["valid_to"] or get_snapshot_values(row) in snapshot_values
            else row | {"valid_to": run_time}
        )
        for row in history
    ]
    return updated_history + [
        row | {"valid_from": run_time, "valid_to": None}
        for row in wanted
        if get_snapshot_values(row) not in open_values
    ]


def find_businesses_with_merge_conflicts(history):
    open_lead_counts = defaultdict(Counter)
    for row in history:
        if row["valid_to"] is None:
            open_lead_counts[row["business_id"], row["contact_id"]][row["lead_id"]] += 1
    return {
        business
        for (business, _), lead_counts in open_lead_counts.items()
        if max(lead_counts.values()) > 1
        or (None in lead_counts and len(lead_counts) > 1)
    }


def refresh(tables, history, run_time, carry="pair"):
    merged_history = merge(
        history, build_expected_snapshot(tables, run_time, history, carry), run_time
    )
    blocked_businesses = find_businesses_with_merge_conflicts(merged_history)
    valid_rows = [
        row for row in merged_history if row["business_id"] not in blocked_businesses
    ]
    return valid_rows + [
        row for row in history if row["business_id"] in blocked_businesses
    ]


def apply_change_feed(tables, arrived_by=None):
    """Return the tables with the change feed upserted into the leads."""
    leads = {(lead["business_id"], lead["id"]): lead for lead in tables["leads"]}
    for change in sorted(
        tables["lead_feed"],
        key=lambda change: (change["changed_at"], change["change_id"]),
    ):
        if arrived_by is None or change["arrived_at"] <= arrived_by:
            leads[change["business_id"], change["id"]] = {
                name: change.get(name) for name in LEADS_SCHEMA.names
            }
    return tables | {"leads": list(leads.values())}


def _build_snapshot_row(contact, lead, first_sale_date):
    ids = {
        "business_id": contact["business_id"],
        "contact_id": contact["id"],
        "lead_id": lead.get("id"),
    }
    return (
        dict.fromkeys(SNAPSHOT_SCHEMA.names)
        | ids
        | {
            f"contact_{name}": text(contact.get(name))
            for name in ("email", "name", "first_name", "last_name")
        }
        | {
            f"contact_{name}": extract_digits(contact.get(name))
            for name in ("phone", "mobile")
        }
        | {f"lead_{name}": text(lead.get(name)) for name in ("email", "name")}
        | {
            "lead_phone": extract_digits(lead.get("phone")),
            "lead_type": lead.get("type"),
        }
        | {
            "surrogate_id": hashlib.md5(
                "|".join(part or "" for part in ids.values()).encode()
            ).hexdigest()
        }
        | {"first_invoice_date": first_sale_date and first_sale_date.isoformat()}
    )
