"""One-to-one assignment of leads to contacts, without enumerating candidate pairs.

Contacts are processed in priority order, and each is assigned its earliest unassigned lead. Most
pairs are mutual first choices and are resolved with plain aggregations. The remaining records are
split into connected components. With one queue of leads per match key, greedy assignment is linear
in a component's records, so it runs in a single task for each component that fits. Larger
components are partially assigned and split again.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
    unix_date,
    unix_micros,
)

from leadledger.operators.graph import connected_components, split_by_size
from leadledger.operators.joins import lookup_join
from leadledger.operators.match_keys import MATCH_KEY
from leadledger.operators.ordered import (
    apply_with_skew_handling,
    over_earlier_rows,
    with_position,
)
from leadledger.operators.pair_counts import (
    TERM_KEY,
    LabelColumns,
    build_record_terms,
    find_shared_keys,
    inclusion_exclusion_sign,
)
from leadledger.operators.relational import (
    select_distinct,
    find_duplicate_keys,
    union_all,
)
from leadledger.schemas import CONTACT_KEY, LEAD_KEY, PAIR_KEY
from leadledger.settings import TASK_EDGES
from leadledger.sources.workspace import materialize

_COMPONENT_KEY = ("business_id", "component")
_RECORD_KEY = ("business_id", "is_contact", "id")

# Sort key: contacts are ordered by first sale date and leads by creation time.
_PRIORITY_COLUMNS = ("undated", "at", "id")


def stable_assignment(
    contacts: DataFrame, leads: DataFrame, first_sales: DataFrame
) -> DataFrame:
    """Assign each normalised contact its earliest unassigned lead, in order of first sale date.

    ``choice`` is the rank of the assigned lead among all of the contact's matching leads.
    """
    buyers = first_sales.selectExpr(
        "business_id", "true AS is_contact", "contact_id AS id", "first_invoice_date"
    )
    keys = materialize(
        find_shared_keys(contacts, leads, LabelColumns(lead=["lead_created_at"]))
        .join(buyers, list(_RECORD_KEY), "left")
        .withColumn(
            "at",
            coalesce(unix_date("first_invoice_date"), unix_micros("lead_created_at")),
        )
        .selectExpr(*_RECORD_KEY, "at IS NULL AS undated", "at", "key", "rules")
    )
    first_choices = materialize(_find_mutual_first_choices(keys))
    remaining_assignments = materialize(
        _assign(_remaining_records(keys, first_choices))
    )
    return first_choices.withColumn("choice", lit(1).cast("long")).union(
        _add_choice_rank(remaining_assignments, keys)
    )


def _collect_keys(keys: DataFrame) -> DataFrame:
    return keys.groupBy("business_id", "is_contact", *_PRIORITY_COLUMNS).agg(
        collect_set("key").alias("keys")
    )


def _explode_keys(records: DataFrame) -> DataFrame:
    return records.withColumn("key", explode("keys")).drop("keys")


def _assign(records: DataFrame) -> DataFrame:
    assignments = []
    while True:
        small, large = split_by_size(_add_component(records), _COMPONENT_KEY)
        assignments.append(_assign_within_components(small))
        if large is None:
            return union_all(assignments)
        assignments.append(
            materialize(
                _find_mutual_first_choices(_explode_keys(large))
                .union(_assign_within_components(_take_priority_batch(large)))
                .distinct()
            )
        )
        records = _remaining_records(_explode_keys(large), assignments[-1])


def _assign_within_components(records: DataFrame) -> DataFrame:
    """Greedily assign leads to contacts within each component and return the pairs."""
    input_columns = ["is_contact", "id", "keys", *_COMPONENT_KEY]
    output_schema = pa.schema([(name, pa.string()) for name in PAIR_KEY])

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, queues, available_leads = None, defaultdict(deque), []
        for batch in batches:
            pairs = []
            for is_contact, record_id, keys, *component_key in zip(
                *(batch[name].to_pylist() for name in input_columns)
            ):
                if component_key != current_component:
                    current_component, queues, available_leads = (
                        component_key,
                        defaultdict(deque),
                        [],
                    )
                record_queues = [queues[key] for key in keys]
                if not is_contact:
                    for queue in record_queues:
                        queue.append(len(available_leads))
                    available_leads.append(record_id)
                    continue
                for queue in record_queues:
                    while queue and available_leads[queue[0]] is None:
                        queue.popleft()
                if (
                    lead_index := min(
                        (queue[0] for queue in record_queues if queue), default=None
                    )
                ) is not None:
                    pairs.append(
                        {
                            "business_id": component_key[0],
                            "contact_id": record_id,
                            "lead_id": available_leads[lead_index],
                        }
                    )
                    available_leads[lead_index] = None
            yield pa.RecordBatch.from_pylist(pairs, output_schema)

    sorted_leads_first = records.repartition(*_COMPONENT_KEY).sortWithinPartitions(
        *_COMPONENT_KEY, "is_contact", *_PRIORITY_COLUMNS
    )
    return sorted_leads_first.select(*input_columns).mapInArrow(
        assign_partition, "business_id string, contact_id string, lead_id string"
    )


def _find_mutual_first_choices(keys: DataFrame) -> DataFrame:
    """Return pairs whose contact and lead rank each other first. This resolves most of a sparse component in one pass."""
    by_opposite_side = keys.groupBy(
        *MATCH_KEY, (~col("is_contact")).alias("is_contact")
    )
    return find_duplicate_keys(
        lookup_join(
            keys,
            by_opposite_side.agg(F.min(struct(*_PRIORITY_COLUMNS)).alias("other")),
            [*MATCH_KEY, "is_contact"],
        )
        .groupBy(*_RECORD_KEY)
        .agg(F.min("other")["id"].alias("other"))
        .selectExpr(
            "business_id",
            "if(is_contact, id, other) AS contact_id",
            "if(is_contact, other, id) AS lead_id",
        ),
        PAIR_KEY,
    ).select(*PAIR_KEY)


def _take_priority_batch(records: DataFrame) -> DataFrame:
    """Return each component's highest-priority contacts and their earliest candidate leads, limited to fit one task.

    Later records cannot change the assignments within this batch, so it ensures progress on dense components and long chains.
    """
    limit_per_side = max(TASK_EDGES.of(records.sparkSession) // 2, 1)

    def take_top_n(df: DataFrame) -> DataFrame:
        ranked = with_position(
            df, _COMPONENT_KEY, struct(*_PRIORITY_COLUMNS), "_place", sliced=True
        )
        return ranked.filter(col("_place") <= limit_per_side).drop("_place")

    contacts = materialize(take_top_n(records.filter("is_contact")))
    leads = records.filter("NOT is_contact")
    candidate_lead_keys = lookup_join(
        _explode_keys(leads),
        select_distinct(_explode_keys(contacts), MATCH_KEY),
        MATCH_KEY,
        "left_semi",
    )
    return contacts.unionByName(
        take_top_n(leads.join(candidate_lead_keys, list(_RECORD_KEY), "left_semi"))
    )


def _remaining_records(keys: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return unassigned records, keeping only the match keys that still have both a contact and a lead."""
    assigned_records = assignments.selectExpr(
        "business_id", "stack(2, true, contact_id, false, lead_id) AS (is_contact, id)"
    )
    keys = keys.join(assigned_records, list(_RECORD_KEY), "left_anti")
    key_sides = keys.groupBy(*MATCH_KEY).agg(
        expr("min(is_contact) != max(is_contact) AS both_sides")
    )
    return materialize(
        _collect_keys(
            lookup_join(keys, key_sides.filter("both_sides"), MATCH_KEY, "left_semi")
        )
    )


def _add_component(records: DataFrame) -> DataFrame:
    """Add each record's connected ``component``, where nodes are match keys and edges link keys of the same record."""
    records = records.withColumn("node", array_min("keys"))
    edges = (
        records.selectExpr("business_id", "node AS a", "explode(keys) AS b")
        .filter("a != b")
        .distinct()
    )
    labelled = lookup_join(
        records, connected_components(edges), ["business_id", "node"], "left"
    )
    return materialize(
        labelled.withColumn("component", coalesce("component", "node")).drop("node")
    )


def _add_choice_rank(assignments: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``choice``, the assigned lead's rank among the contact's leads, by inclusion-exclusion over running counts."""
    lead_keys = keys.filter("NOT is_contact")
    lead_priorities = lead_keys.selectExpr(
        "business_id", "id AS lead_id", *_PRIORITY_COLUMNS
    ).distinct()
    contact_keys = keys.filter("is_contact").selectExpr(
        "business_id", "id AS contact_id", "key", "rules"
    )
    contact_keys = contact_keys.join(assignments, list(CONTACT_KEY))
    candidate_lead_keys = lookup_join(
        lead_keys, select_distinct(contact_keys, MATCH_KEY), MATCH_KEY, "left_semi"
    )
    terms = materialize(
        build_record_terms(
            union_all(
                [
                    candidate_lead_keys,
                    contact_keys.join(lead_priorities, list(LEAD_KEY)),
                ]
            )
        )
    )

    # Lead rows have a null contact_id, so they sort before contact rows with the same priority.
    running_count = {"leads": (F.sum, col("contact_id").isNull().cast("long"))}
    add_running_count = partial(
        over_earlier_rows,
        group=TERM_KEY,
        order=[*_PRIORITY_COLUMNS, "contact_id"],
        aggregates=running_count,
    )
    return (
        apply_with_skew_handling(add_running_count, TERM_KEY, terms)
        .filter("contact_id IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(F.sum(inclusion_exclusion_sign() * col("leads")).alias("choice"))
    )
