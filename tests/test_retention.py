from datetime import UTC, datetime, timedelta

import pytest

from leadledger.plans import retention
from leadledger.plans.history import History
from leadledger.schemas import HISTORY_SCHEMA
from leadledger.sources.published import PublishedTable
from tests import brute_force, odd_tables
from tests.support import (
    RUN_TIME,
    Stop,
    to_multiset,
    day,
    collect_dicts,
    create_df,
    make_record,
    sources,
    inject_failure_at_call,
)


def get_next_refresh_changes(tables, history_rows):
    merged = brute_force.refresh(tables, history_rows, RUN_TIME)
    changed = (
        row for row in merged if RUN_TIME in (row["valid_from"], row["valid_to"])
    )
    return to_multiset(
        {name: row[name] for name in ("surrogate_id", "valid_from", "valid_to")}
        for row in changed
    )


@pytest.mark.parametrize("job", ["retention", "erasure"])
def test_job_is_idempotent_and_does_not_affect_next_refresh(spark, tmp_path, job):
    edge_cases = odd_tables.generate_tables(seed=11)
    table = History.at(
        spark,
        str(tmp_path),
        create_df(spark, HISTORY_SCHEMA, edge_cases["match_history"]),
    ).table
    for _ in range(2):
        if job == "retention":
            retention.apply_retention(table, RUN_TIME, timedelta(days=6))
        else:
            retention.erase_pii(table, sources(spark, **edge_cases))

    rows_after = collect_dicts(table.read())
    assert table.release.number == 1 and to_multiset(rows_after) != to_multiset(
        edge_cases["match_history"]
    )
    assert get_next_refresh_changes(edge_cases, rows_after) == get_next_refresh_changes(
        edge_cases, edge_cases["match_history"]
    )


TABLES = {
    "contacts": [
        make_record("c", business, name="Ann") for business in ("left", "stayed")
    ],
    "leads": [
        make_record("l", business, name="Ann") for business in ("left", "stayed")
    ],
}


@pytest.fixture
def table(spark, tmp_path):
    table = History.at(spark, str(tmp_path)).table
    table.replace(
        create_df(spark, HISTORY_SCHEMA, brute_force.refresh(TABLES, [], day(-1)))
    )
    return table


def test_erasure_recovers_from_failure_and_lists_folders_with_residual_pii(
    spark, table, monkeypatch
):
    parts_before = table.release.parts
    current_sources = sources(
        spark, contacts=TABLES["contacts"][1:], leads=TABLES["leads"]
    )
    inject_failure_at_call(monkeypatch, PublishedTable, "publish")
    with pytest.raises(Stop):
        retention.erase_pii(table, current_sources)
    assert table.release.parts == parts_before

    cleanup_plan = retention.erase_pii(table, current_sources)
    names = {
        row["business_id"]: (row["contact_name"], row["lead_name"])
        for row in collect_dicts(table.read())
    }
    assert names == {"left": (None, "ann"), "stayed": ("ann", "ann")}
    assert cleanup_plan.can_go == {1: True, 2: False}
    assert (
        f"{table.root}/{parts_before['left']}" in cleanup_plan.folders
        and table.release.parts["stayed"] == parts_before["stayed"]
    )


def test_superseded_release_expires_after_retention_period(table):
    old_folder = f"{table.root}/{table.release.parts['left']}"
    table.replace(table.read())
    now = datetime.now(UTC)
    retention_period = timedelta(days=30)

    assert retention.apply_retention(
        table, now, retention_period
    ) == retention.CleanupPlan({1: False, 2: False}, [])
    cleanup_plan = retention.apply_retention(
        table, now + retention_period, retention_period
    )
    assert cleanup_plan.can_go == {1: True, 2: False}
    assert [old_folder.startswith(folder) for folder in cleanup_plan.folders] == [True]
