"""Write-audit-publish gate: audit a staged history and publish the businesses that pass."""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, from_json, lit, try_element_at

from leadledger.operators.audits import BLOCKING_AUDITS, Audit, count_violations
from leadledger.sources.catalog import update_views
from leadledger.sources.published import BusinessPartitionedTable

log = logging.getLogger(__name__)

# Violation counts, keyed by business id and then by audit name.
Violations = Mapping[str, Mapping[str, int]]


@dataclass(frozen=True)
class Outcome:
    """Audit violations by business: ``blocked`` for blocking audits and ``warned`` for advisory ones."""

    blocked: Violations
    warned: Violations

    def report(self, candidate_df: DataFrame, audits: Sequence[Audit]) -> DataFrame:
        """Return one row per candidate business and audit, with its ``violations`` count and ``published`` flag."""
        businesses = {*self.blocked, *self.warned}
        violations_by_business = {
            business_id: {
                **self.blocked.get(business_id, {}),
                **self.warned.get(business_id, {}),
            }
            for business_id in businesses
        }
        counts_map = from_json(
            lit(json.dumps(violations_by_business)), "map<string, map<string, bigint>>"
        )
        violation_count = try_element_at(
            try_element_at(counts_map, "business_id"), "audit"
        )
        return (
            candidate_df.select("business_id")
            .distinct()
            .withColumn("audit", explode(lit([audit.name for audit in audits])))
            .withColumn("violations", coalesce(violation_count, lit(0)))
            .withColumn("published", ~col("business_id").isin(list(self.blocked)))
        )


def run_audits(
    history_df: DataFrame, audits: Sequence[Audit] = BLOCKING_AUDITS
) -> Outcome:
    """Run the audits in one job, collecting at most one count per business and audit to the driver."""
    blocking_names = {audit.name for audit in audits if audit.blocking}
    blocked = defaultdict(dict)
    warned = defaultdict(dict)
    for business_id, audit_name, violation_count in sorted(
        count_violations(history_df, audits).collect()
    ):
        (blocked if audit_name in blocking_names else warned)[business_id][
            audit_name
        ] = violation_count
    return Outcome(dict(blocked), dict(warned))


def publish_audited(
    table: BusinessPartitionedTable,
    staged_parts: Mapping[str, str],
    businesses: Collection[str] | None = None,
    audits: Sequence[Audit] = BLOCKING_AUDITS,
    already_blocked: Violations | None = None,
    **metadata: Any,
) -> Outcome:
    """Publish ``staged_parts`` as the history of each of ``businesses`` (``None`` for all) that passes the blocking audits.

    The audits read the same staged files that get published. A failure in one business never
    blocks another. ``already_blocked`` holds the businesses that failed an earlier check.
    """
    staged_result = run_audits(table.read_parts(staged_parts), audits)
    result = Outcome(
        {**staged_result.blocked, **(already_blocked or {})}, staged_result.warned
    )
    table.publish_businesses(
        staged_parts, businesses, result.blocked, blocked=result.blocked, **metadata
    )
    update_views(table)
    for business_id, violations in result.blocked.items():
        log.warning(
            "Business %s is blocked and keeps its stored history: %s",
            business_id,
            violations,
        )
    for business_id, violations in result.warned.items():
        log.warning("Business %s fails advisory audits: %s", business_id, violations)
    return result
