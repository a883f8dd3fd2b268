"""History refresh using the lead-level carry-forward rule.

This rule cross joins every previously matched lead with every contact of its business. A contact
with a placeholder row then also has pair rows, which fails a blocking audit. Row counts are enough
to detect this, so the cross join is skipped for businesses that it would block from publishing.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leadledger.operators import feedback
from leadledger.operators.pair_counts import (
    LabelColumns,
    count_matching_pairs,
    find_shared_keys,
)
from leadledger.operators.relational import total, union_all
from leadledger.operators.snapshot import (
    SnapshotConfig,
    validate_source_keys,
    select_placeholder_contacts,
)
from leadledger.plans.history import History
from leadledger.schemas import CONTACT_KEY, LEAD_KEY
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import materialize


def refresh_with_lead_carry(
    pipeline: History, sources: Sources, run_time: datetime
) -> DataFrame:
    """Refresh all businesses and return each one's snapshot row counts and ``published`` flag."""
    pipeline = replace(pipeline, model=replace(pipeline.model, carry="lead"))
    validate_source_keys(sources)
    sizes_df = materialize(
        compute_snapshot_sizes(sources, pipeline.read(), pipeline.model)
    )

    conflict_counts = dict(
        sizes_df.select("business_id", "conflicting_contacts").collect()
    )
    blocked_businesses = {
        business_id: {"detect_contact_matched_but_not_matched": conflict_count}
        for business_id, conflict_count in conflict_counts.items()
        if conflict_count
    }
    result = pipeline.refresh(
        sources,
        run_time,
        sorted(conflict_counts.keys() - blocked_businesses),
        already_blocked=blocked_businesses,
    )
    return sizes_df.withColumn(
        "published", ~col("business_id").isin(list(result.blocked))
    )


def compute_snapshot_sizes(
    sources: Sources, history_df: DataFrame, config: SnapshotConfig
) -> DataFrame:
    """Count each business's matching, carried and placeholder snapshot rows, and its conflicting contacts."""
    carried_leads_df = feedback.ever_matched_leads(history_df).withColumn(
        "carried", lit(True)
    )
    contacts_df = config.contacts(sources)
    leads_df = materialize(
        config.leads(sources).join(carried_leads_df, list(LEAD_KEY), "left")
    )
    shared_keys_df = materialize(
        find_shared_keys(
            contacts_df,
            leads_df,
            LabelColumns(lead=["carried"]),
            config.rules,
            config.numbers,
        )
    )
    matched_df = shared_keys_df.filter("is_contact").selectExpr(
        "business_id", "id AS contact_id"
    )
    unmatched_df = contacts_df.join(matched_df, list(CONTACT_KEY), "left_anti")

    counts_df = union_all(
        [
            history_df.select("business_id", lit(1).alias("stored_rows")),
            contacts_df.select("business_id", lit(1).alias("contacts")),
            leads_df.filter("carried").select(
                "business_id", lit(1).alias("carried_leads")
            ),
            select_placeholder_contacts(unmatched_df, leads_df, history_df).select(
                "business_id", lit(1).alias("placeholder_rows")
            ),
            count_matching_pairs(shared_keys_df, "carried"),
        ]
    )
    return (
        counts_df.groupBy("business_id")
        .agg(*(total(name) for name in counts_df.drop("business_id").columns))
        .selectExpr(
            "business_id",
            "pairs AS matching_rows",
            "contacts * carried_leads - carried_pairs AS carried_rows",
            "placeholder_rows",
            "if(carried_leads > 0, placeholder_rows, 0) AS conflicting_contacts",
        )
    )
