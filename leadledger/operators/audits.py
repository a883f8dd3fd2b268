"""Data quality audits for the contact-lead history. Each returns its violations, so a valid history yields no rows."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from leadledger.functions.keys import surrogate_key
from leadledger.functions.rules import any_match, rule_flags
from leadledger.functions.text import normalize_phone, normalize_text
from leadledger.operators.intervals import merge_intervals, validity_micros
from leadledger.operators.ordered import apply_with_skew_handling
from leadledger.operators.relational import find_duplicate_keys, total, union_all
from leadledger.operators.scd2 import filter_current_rows
from leadledger.schemas import CONTACT_KEY, FIRST_MATCH_COLUMN, PAIR_KEY

_STORED_TEXT_COLUMNS = (
    "contact_email",
    "contact_name",
    "contact_first_name",
    "contact_last_name",
    "lead_email",
    "lead_name",
)
_STORED_NUMBER_COLUMNS = ("contact_phone", "contact_mobile", "lead_phone")


def several_open_versions(history: DataFrame) -> DataFrame:
    """Return pairs and placeholders with more than one open version."""
    return find_duplicate_keys(filter_current_rows(history), PAIR_KEY, "active_count")


def matched_and_unmatched(history: DataFrame) -> DataFrame:
    """Return contacts with both an open placeholder and an open pair, regardless of the pair's flags."""
    has_conflict = bool_or(col("lead_id").isNull()) & bool_or(
        col("lead_id").isNotNull()
    )
    return (
        filter_current_rows(history)
        .groupBy(*CONTACT_KEY)
        .agg(has_conflict.alias("conflict"))
        .filter("conflict")
        .drop("conflict")
    )


def repeated_first_match(history: DataFrame) -> DataFrame:
    """Return pairs with more than one open version flagged as the first match."""
    return several_open_versions(history.filter(FIRST_MATCH_COLUMN))


def wrong_first_match_count(history: DataFrame) -> DataFrame:
    """Return matched contacts without exactly one open first match, and unmatched contacts that have any."""
    pair_counts = (
        filter_current_rows(history)
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(FIRST_MATCH_COLUMN).alias("first_rows"),
            count_if(any_match()).alias("matching_rows"),
        )
    )
    first_lead_count = expr(
        "count_if(first_rows > 0 AND lead_id IS NOT NULL) AS first_leads"
    )
    return (
        pair_counts.groupBy(*CONTACT_KEY)
        .agg(total("first_rows"), first_lead_count, total("matching_rows"))
        .filter("first_rows != least(matching_rows, 1)")
    )


def broken_intervals(history: DataFrame) -> DataFrame:
    """Return keys with empty, reversed or overlapping validity intervals, including closed versions."""
    intervals = history.withColumns(validity_micros())
    invalid_counts = intervals.filter("end <= start").selectExpr(
        *PAIR_KEY, "1L AS versions", "1L AS bad_intervals"
    )
    # A version overlaps another if and only if it is merged with one.
    merged = apply_with_skew_handling(
        partial(merge_intervals, group=PAIR_KEY, touching=False), PAIR_KEY, intervals
    )
    overlap_counts = merged.selectExpr(
        *PAIR_KEY,
        "members AS versions",
        "if(members > 1, members, 0) AS overlapping_versions",
    )
    return (
        union_all([invalid_counts, overlap_counts])
        .groupBy(*PAIR_KEY)
        .agg(total("versions"), total("bad_intervals"), total("overlapping_versions"))
        .filter("bad_intervals > 0 OR overlapping_versions > 0")
    )


def inconsistent_values(history: DataFrame) -> DataFrame:
    """Return one row per stored rule flag or surrogate key that differs from the value recomputed from its row."""
    normalized = history.withColumns(
        {name: normalize_text(name) for name in _STORED_TEXT_COLUMNS}
    )
    normalized = normalized.withColumns(
        {name: normalize_phone(name) for name in _STORED_NUMBER_COLUMNS}
    )
    expected = {
        flag: when(col("lead_id").isNotNull(), rule)
        for flag, rule in rule_flags().items()
    }
    expected["surrogate_id"] = surrogate_key(*PAIR_KEY)
    checks = (
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("stored"),
            value.cast("string").alias("expected"),
        )
        for name, value in expected.items()
    )
    return normalized.select(*PAIR_KEY, "valid_from", inline(array(*checks))).filter(
        "stored IS DISTINCT FROM expected"
    )


@dataclass(frozen=True)
class Audit:
    """A named data quality check. Failing a ``blocking`` audit prevents the business from being published.

    ``per_contact`` is an optional SQL aggregate that counts a contact's violations from ``lead_id``,
    ``open_rows`` and ``first_rows`` across its leads. All audits that define it are counted in one pass.
    """

    name: str
    violations: Callable[[DataFrame], DataFrame]
    blocking: bool = True
    per_contact: str | None = None


BLOCKING_AUDITS = (
    Audit(
        "detect_active_records",
        several_open_versions,
        per_contact="count_if(open_rows > 1)",
    ),
    Audit(
        "detect_contact_matched_but_not_matched",
        matched_and_unmatched,
        per_contact="bigint(bool_or(lead_id IS NULL) AND bool_or(lead_id IS NOT NULL))",
    ),
    Audit(
        "detect_more_than_one_first_match",
        repeated_first_match,
        per_contact="count_if(first_rows > 1)",
    ),
)

ADVISORY_AUDITS = (
    Audit("first_match_per_contact", wrong_first_match_count, blocking=False),
    Audit("validity_intervals", broken_intervals, blocking=False),
    Audit("stored_flags", inconsistent_values, blocking=False),
)

AUDITS = {audit.name: audit for audit in (*BLOCKING_AUDITS, *ADVISORY_AUDITS)}


def get_audits_by_name(names: Iterable[str]) -> list[Audit]:
    """Return the audits with the given names. Raises ``ValueError`` for an unknown name."""
    try:
        return [AUDITS[name] for name in dict.fromkeys(names)]
    except KeyError as exc:
        raise ValueError(
            f"No audit is named {exc}; choose from {', '.join(AUDITS)}"
        ) from None


def count_violations(
    history: DataFrame, audits: Sequence[Audit] = BLOCKING_AUDITS
) -> DataFrame:
    """Return one row per business and failed ``audit``, with the number of ``violations``."""
    violation_dfs = [
        audit.violations(history).select(
            "business_id", lit(audit.name).alias("audit"), lit(1).alias("violations")
        )
        for audit in audits
        if audit.per_contact is None
    ]
    if per_contact_audits := [
        audit for audit in audits if audit.per_contact is not None
    ]:
        counts = create_map(
            *(
                item
                for audit in per_contact_audits
                for item in (lit(audit.name), expr(audit.per_contact))
            )
        )
        violation_dfs.append(
            filter_current_rows(history)
            .groupBy(*PAIR_KEY)
            .agg(
                count("*").alias("open_rows"),
                count_if(FIRST_MATCH_COLUMN).alias("first_rows"),
            )
            .groupBy(*CONTACT_KEY)
            .agg(counts.alias("counts"))
            .select("business_id", explode("counts").alias("audit", "violations"))
            .filter("violations > 0")
        )
    return (
        union_all(violation_dfs)
        .groupBy("business_id", "audit")
        .agg(total("violations"))
    )
