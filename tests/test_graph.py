import random
from collections import Counter, defaultdict

import pytest

from leadledger.operators.assignment import stable_assignment
from leadledger.operators.graph import connected_components
from leadledger.queries.identity import golden_contacts, stable_lead_assignment
from leadledger.schemas import columns
from leadledger.settings import TASK_EDGES
from leadledger.sources.published import PublishedTable
from tests import brute_force
from tests.support import (
    RUN_TIME,
    create_cleaned_dfs,
    collect_dicts,
    create_df,
    make_record,
    tuples,
)


@pytest.fixture(params=["in one task", "distributed"])
def either_way(request):
    if request.param == "distributed":
        request.getfixturevalue("tight_limits")


def test_connected_components_of_chains_stars_and_cycles(spark, either_way):
    node_ids = [str(n) for n in random.Random(3).sample(range(10_000), 400)]
    chain = node_ids[:250]
    star = node_ids[250:380]
    cycle = node_ids[380:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    # A second business reuses the same node IDs with a different edge.
    rows = [("b", *edge) for edge in edges] + [("other", chain[0], star[0])]

    nodes_by_component = defaultdict(list)
    for row in collect_dicts(
        connected_components(
            create_df(spark, "business_id string, a string, b string", rows)
        )
    ):
        nodes_by_component[row["business_id"], row["component"]].append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle, [chain[0], star[0]]])
    )
    assert all(
        component in nodes for (_, component), nodes in nodes_by_component.items()
    )


def test_stable_assignment_handles_displacement_chain_and_dense_block(
    spark, either_way
):
    # Each contact in the chain prefers the lead assigned to the previous contact.
    contacts = [
        make_record(f"{n:03}", email=f"{n - 1}@x.example", name=f"name {n}")
        for n in range(30)
    ]
    leads = [
        make_record(f"{n:03}", email=f"{n}@x.example", name=f"name {n}")
        for n in range(30)
    ]
    contacts += [make_record(str(n), name="filler") for n in range(100, 130)]
    leads += [make_record(str(n), name="filler") for n in range(100, 125)]
    empty_sales_df = create_df(
        spark, "business_id string, contact_id string, first_invoice_date date", []
    )

    expected = [("b", f"{n:03}", f"{n:03}", min(n + 1, 2)) for n in range(30)]
    expected += [("b", str(n), str(n), n - 99) for n in range(100, 125)]
    assert tuples(
        stable_assignment(*create_cleaned_dfs(spark, contacts, leads), empty_sales_df)
    ) == Counter(expected)


@pytest.mark.parametrize("task_size", [TASK_EDGES.default, 6])
def test_stable_assignment_matches_sequential_greedy_assignment(
    spark, data_dir, tables, settings, task_size
):
    first_sale_dates = brute_force.first_sales(tables, RUN_TIME)

    def priority_key(match):
        contact = match[0]
        return brute_force.nulls_last_sort_key(
            first_sale_dates.get((contact["business_id"], contact["id"])), contact["id"]
        )

    assignments = {}
    for contact, leads in sorted(brute_force.find_matches(tables), key=priority_key):
        business_id = contact["business_id"]
        for preference_rank, lead in enumerate(leads, start=1):
            if (business_id, lead["id"]) not in assignments:
                assignments[business_id, lead["id"]] = (
                    business_id,
                    contact["id"],
                    lead["id"],
                    preference_rank,
                )
                break
    assert max(preference_rank for *_, preference_rank in assignments.values()) > 2
    with settings(
        {
            TASK_EDGES.setting: task_size,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    ):
        assert tuples(stable_lead_assignment(spark, data_dir)) == Counter(
            assignments.values()
        )


def test_every_contact_is_mapped_to_its_golden_record(
    spark, data_dir, tables, tmp_path
):
    golden_df = golden_contacts(spark, data_dir, target=str(tmp_path)).select(
        "business_id", "golden_id", "members"
    )
    mapping_df = PublishedTable(spark, str(tmp_path), columns()).read()
    contact_keys = Counter(
        (contact["business_id"], contact["id"]) for contact in tables["contacts"]
    )
    assert tuples(mapping_df.select("business_id", "contact_id")) == contact_keys
    assert tuples(mapping_df.groupBy("business_id", "golden_id").count()) == tuples(
        golden_df
    )
