import logging
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from leadledger.errors import SchemaError, StaleChangeError
from leadledger.operators.audits import (
    AUDITS,
    Audit,
    get_audits_by_name,
    count_violations,
)
from leadledger.operators.snapshot import SnapshotConfig
from leadledger.plans import maintenance
from leadledger.plans.gate import run_audits
from leadledger.plans.history import History
from leadledger.plans.lead_carry import refresh_with_lead_carry
from leadledger.queries import audits, inputs, refresh
from leadledger.schemas import FIRST_MATCH_COLUMN, FLAG_COLUMNS, HISTORY_SCHEMA
from leadledger.sources.catalog import create_business_views
from leadledger.sources.published import PublishedTable, slug_of_part
from tests import brute_force, odd_tables
from tests.support import (
    RUN_TIME,
    Stop,
    to_multiset,
    day,
    collect_dicts,
    get_executed_plan,
    create_df,
    make_record,
    sources,
    inject_failure_at_call,
    tuples,
    write_tables,
)

CONTACTS = [
    make_record("c1", email="a@x.example"),
    make_record("c2", mobile="0412 345 678"),
    make_record("c3", name="Cy Doe"),
]
LEADS = [
    make_record("l1", email="a@x.example", created_at=day(-5)),
    make_record("l2", email="a@x.example", created_at=day(-9)),
    make_record("l3", phone="+61 412 345 678"),
]
SMALL_TABLES = {"contacts": CONTACTS, "leads": LEADS}
INITIAL_LOAD = brute_force.refresh(SMALL_TABLES, [], day(0))


def update_record(rows, record_id, **values):
    return [row | values if row["id"] == record_id else row for row in rows]


def get_initial_version(contact_id, lead_id):
    return next(
        row
        for row in INITIAL_LOAD
        if (row["contact_id"], row["lead_id"]) == (contact_id, lead_id)
    )


def test_daily_refreshes_match_brute_force(spark, tmp_path):
    leads_with_deletion = update_record(LEADS, "l2", deleted_at=day(2))
    name_match_lead = make_record("l4", name="cy doe")
    updated_contacts = update_record(CONTACTS, "c2", mobile="0499 999 999")
    # Each run: (contacts, leads, expected open versions, expected total versions).
    daily_runs = [
        (CONTACTS, LEADS, 4, 4),
        (CONTACTS, LEADS, 4, 4),
        (CONTACTS, leads_with_deletion, 3, 5),
        (CONTACTS, [*leads_with_deletion, name_match_lead], 3, 6),
        (updated_contacts, [*leads_with_deletion, name_match_lead], 3, 7),
        (updated_contacts, [*LEADS, name_match_lead], 4, 9),
        (updated_contacts, [lead | {"deleted_at": day(6)} for lead in LEADS], 0, 9),
    ]
    expected = []
    for day_offset, (contacts, leads, open_versions, total_versions) in enumerate(
        daily_runs
    ):
        pipeline = History.at(spark, str(tmp_path))
        assert not pipeline.refresh(
            sources(spark, contacts=contacts, leads=leads), day(day_offset)
        ).blocked
        stored = collect_dicts(pipeline.read())
        expected = brute_force.refresh(
            {"contacts": contacts, "leads": leads}, expected, day(day_offset)
        )
        assert to_multiset(stored) == to_multiset(expected)
        assert (sum(row["valid_to"] is None for row in stored), len(stored)) == (
            open_versions,
            total_versions,
        )


def test_refresh_is_atomic_and_idempotent_and_rejects_stale_changes(
    spark, tmp_path, monkeypatch
):
    def run_refresh(run_time, leads=LEADS):
        History.at(spark, str(tmp_path)).refresh(
            sources(spark, contacts=CONTACTS, leads=leads), run_time
        )

    inject_failure_at_call(monkeypatch, PublishedTable, "publish")
    with pytest.raises(Stop):
        run_refresh(day(0))
    assert collect_dicts(History.at(spark, str(tmp_path)).read()) == []

    run_refresh(day(0))
    run_refresh(day(0))
    for run_time in (day(-1), day(0)):
        with pytest.raises(StaleChangeError):
            run_refresh(run_time, LEADS[1:])
    assert to_multiset(
        collect_dicts(History.at(spark, str(tmp_path)).read())
    ) == to_multiset(INITIAL_LOAD)


def test_seeded_history_rejects_stale_changes(spark, tmp_path):
    pipeline = History.at(
        spark, str(tmp_path), seed=create_df(spark, HISTORY_SCHEMA, INITIAL_LOAD)
    )
    for run_time in (day(-1), day(0)):
        with pytest.raises(StaleChangeError):
            pipeline.refresh(
                sources(spark, contacts=CONTACTS, leads=LEADS[1:]), run_time
            )
    assert not pipeline.table.exists


def replicate_across_businesses(rows):
    return [
        row | {"business_id": business}
        for row in rows
        for business in ("good", "bad", "idle")
    ]


def test_refresh_writes_only_changed_partitions(spark, tmp_path):
    def refresh_and_list_new_files(leads, run_time):
        files_before = set(tmp_path.rglob("part-*"))
        History.at(spark, str(tmp_path)).refresh(
            sources(spark, contacts=replicate_across_businesses(CONTACTS), leads=leads),
            run_time,
        )
        new_files = set(tmp_path.rglob("part-*")) - files_before
        return sorted(
            (*file.parts[-3:-1], pq.read_metadata(file).num_rows) for file in new_files
        )

    leads = replicate_across_businesses(LEADS)
    assert len(refresh_and_list_new_files(leads, day(0))) == 3
    assert refresh_and_list_new_files(leads, day(1)) == []
    for day_offset in (2, 3):
        updated_leads = [leads[0] | {"type": f"type {day_offset}"}, *leads[1:]]
        expected = [
            ("closed=false", "business=good", 4),
            ("closed=true", "business=good", 1),
        ]
        assert refresh_and_list_new_files(updated_leads, day(day_offset)) == expected
    assert History.at(spark, str(tmp_path)).read(["good"]).count() == 6


def test_business_views_stay_current_without_new_catalog_entries(
    spark, tmp_path, caplog
):
    def list_view_names():
        return {
            row.tableName for row in spark.sql("SHOW TABLES LIKE 'followed*'").collect()
        }

    create_business_views(
        History.at(
            spark, str(tmp_path), seed=create_df(spark, HISTORY_SCHEMA, INITIAL_LOAD)
        ).table,
        "followed",
    )
    views_before = list_view_names()
    assert "will not outlast this session" in caplog.text

    updated_tables = {"contacts": CONTACTS, "leads": LEADS[1:]}
    pipeline = History.at(spark, str(tmp_path))
    pipeline.refresh(sources(spark, **updated_tables), day(1))
    assert to_multiset(collect_dicts(spark.table("followed_b"))) == to_multiset(
        brute_force.refresh(updated_tables, INITIAL_LOAD, day(1))
    )
    maintenance.evolve_schema(pipeline.table, refresh.EVOLVED_HISTORY_SCHEMA)
    assert tuples(spark.table("followed_b")) == tuples(pipeline.read())
    assert list_view_names() == views_before


def test_blocked_and_unselected_businesses_keep_existing_files(spark, tmp_path):
    pipeline = History.at(spark, str(tmp_path))
    pipeline.refresh(
        sources(
            spark,
            contacts=replicate_across_businesses(CONTACTS),
            leads=replicate_across_businesses(LEADS),
        ),
        day(0),
    )
    parts_before = pipeline.table.release.parts

    closure_audit = Audit(
        "no_bad_closures",
        lambda df: df.filter("business_id = 'bad' AND valid_to IS NOT NULL"),
    )
    updated_sources = sources(
        spark,
        contacts=replicate_across_businesses(CONTACTS),
        leads=replicate_across_businesses(LEADS[1:]),
    )
    result = replace(pipeline, audits=[closure_audit]).refresh(
        updated_sources, day(1), ["good", "bad"]
    )

    reopened = History.at(spark, str(tmp_path))
    assert (
        result.blocked
        == reopened.table.release.notes["blocked"]
        == {"bad": {"no_bad_closures": 1}}
    )
    assert {
        slug_of_part(name)
        for name, _ in reopened.table.release.parts.items() ^ parts_before.items()
    } == {"good"}
    assert tuples(reopened.read(["good"]).select("valid_to")) == {
        (None,): 3,
        (day(1),): 1,
    }
    assert sorted(
        folder.split("=")[-1] for folder in reopened.table.unused_folders()
    ) == ["bad", "bad", "good"]
    assert (reopened.latest_run, reopened.complete_through) == (day(1), day(0))


@pytest.fixture(scope="module")
def odd():
    return odd_tables.generate_tables(seed=11)


def test_catch_up_resumes_from_first_incomplete_run(spark, odd, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, **odd)
    target = str(tmp_path / "history")
    inject_failure_at_call(monkeypatch, PublishedTable, "publish", number=2)
    with pytest.raises(Stop):
        refresh.history_catch_up(spark, data_dir, target=target)
    assert History.at(spark, target).complete_through == day(1)

    expected = odd["match_history"]
    for run_time in (day(1), day(2), day(3)):
        expected = brute_force.refresh(
            brute_force.apply_change_feed(odd, run_time), expected, run_time
        )
    for _ in range(2):
        assert to_multiset(
            collect_dicts(refresh.history_catch_up(spark, data_dir, target=target))
        ) == to_multiset(expected)
    assert History.at(spark, target).table.release.number == 3


def test_backfill_matches_daily_refreshes(spark, odd, tmp_path):
    def filter_as_of(rows, run_time):
        return [row for row in rows if (row["created_at"] or run_time) <= run_time]

    expected = []
    for run_time in map(day, range(-31, 2)):
        active_leads = [
            lead | {"deleted_at": None}
            for lead in odd["leads"]
            if (lead["deleted_at"] or day(9)) > run_time
        ]
        tables_as_of = odd | {
            "contacts": filter_as_of(odd["contacts"], run_time),
            "leads": filter_as_of(active_leads, run_time),
        }
        expected = brute_force.refresh(tables_as_of, expected, run_time)
    actual_df = refresh.history_backfill(
        spark, write_tables(tmp_path, **odd), day(-31).date(), day(1).date()
    )
    assert to_multiset(collect_dicts(actual_df)) == to_multiset(expected)


def test_lead_carry_report_and_history_match_brute_force(spark, tables, tmp_path):
    # This business has no placeholder, so it passes the audits with its carried-forward pairs.
    all_matched = {
        "contacts": CONTACTS[:2],
        "leads": LEADS,
        "match_history": brute_force.refresh(SMALL_TABLES, [], day(-1)),
    }
    tables = {name: rows + all_matched.get(name, []) for name, rows in tables.items()}
    target = str(tmp_path / "history")
    report_df = refresh.history_refresh_lead_carry(
        spark, write_tables(tmp_path, **tables), target=target
    )

    stored = tables["match_history"]
    expected_snapshot = brute_force.build_expected_snapshot(
        tables, RUN_TIME, stored, carry="lead"
    )
    blocked = brute_force.find_businesses_with_merge_conflicts(
        brute_force.merge(stored, expected_snapshot, RUN_TIME)
    )

    def build_report_row(business):
        rows = [row for row in expected_snapshot if row["business_id"] == business]
        matched_count = sum(any(map(row.get, FLAG_COLUMNS)) for row in rows)
        placeholder_ids = {row["contact_id"] for row in rows if row["lead_id"] is None}
        conflict_ids = placeholder_ids & {
            row["contact_id"] for row in rows if row["lead_id"] is not None
        }
        carried_count = len(rows) - matched_count - len(placeholder_ids)
        return (
            business,
            matched_count,
            carried_count,
            len(placeholder_ids),
            len(conflict_ids),
            business not in blocked,
        )

    expected_report = [
        build_report_row(business)
        for business in {row["business_id"] for row in tables["contacts"] + stored}
    ]
    assert any(
        carried_count and published
        for _, _, carried_count, _, _, published in expected_report
    )
    assert tuples(report_df) == Counter(expected_report)
    assert to_multiset(collect_dicts(History.at(spark, target).read())) == to_multiset(
        brute_force.refresh(tables, stored, RUN_TIME, "lead")
    )


def test_lead_carry_uses_configured_rules_and_marks_run_complete(spark, tmp_path):
    pipeline = History.at(spark, str(tmp_path), model=SnapshotConfig(rules=("email",)))
    report_df = refresh_with_lead_carry(
        pipeline, sources(spark, contacts=CONTACTS[1:2], leads=LEADS), day(0)
    )
    assert tuples(report_df) == Counter([("b", 0, 0, 1, 0, True)])
    assert [row["lead_id"] for row in collect_dicts(pipeline.read())] == [None]
    assert not pipeline.is_due(day(0))


def test_blocking_audits_share_one_file_scan(spark, sample_dir):
    assert (
        get_executed_plan(
            count_violations(inputs.load_stored_history(spark, sample_dir))
        ).count("FileScan")
        == 1
    )


def test_each_audit_detects_expected_violations(spark):
    duplicate_key, conflict, duplicate_first, first_count, intervals, flags = AUDITS
    closed_interval = {"valid_from": day(-2), "valid_to": day(0)}
    # The added or modified versions are synthetic and deliberately corrupt the history.
    cases = {
        "sound": ([], set()),
        "closed copy": ([get_initial_version("c1", "l2") | closed_interval], set()),
        "open copy": ([get_initial_version("c1", "l1")], {duplicate_key, intervals}),
        "open copy of a placeholder": (
            [get_initial_version("c3", None)],
            {duplicate_key, intervals},
        ),
        "open copy of a first match": (
            [get_initial_version("c1", "l2")],
            {duplicate_key, duplicate_first, first_count, intervals},
        ),
        "placeholder beside a pair": (
            [get_initial_version("c3", None) | {"contact_id": "c1"}],
            {conflict},
        ),
        "second first lead": (
            [
                get_initial_version("c1", "l1")
                | {"lead_id": "l9", FIRST_MATCH_COLUMN: True}
            ],
            {first_count},
        ),
        "reversed": (
            [get_initial_version("c1", "l1") | {"valid_to": day(-1)}],
            {intervals},
        ),
    }
    rows = [
        row | {"business_id": name}
        for name, (extra_rows, _) in cases.items()
        for row in INITIAL_LOAD + extra_rows
    ]
    result = run_audits(
        create_df(spark, HISTORY_SCHEMA, rows),
        get_audits_by_name(AUDITS.keys() - {flags}),
    )
    for name, (_, expected_failures) in cases.items():
        assert set(result.blocked.get(name, ())) == expected_failures & {
            duplicate_key,
            conflict,
            duplicate_first,
        }, name
        assert set(result.warned.get(name, ())) == expected_failures & {
            first_count,
            intervals,
        }, name


def test_rejects_unknown_audit_names():
    with pytest.raises(ValueError, match="misspelt"):
        get_audits_by_name(["misspelt"])


def test_audit_gate_publishes_only_passing_businesses(spark, odd, tmp_path):
    target = str(tmp_path / "history")
    audits.audit_gate(spark, write_tables(tmp_path, **odd), target=target)
    failing_businesses = brute_force.find_businesses_with_merge_conflicts(
        odd["match_history"]
    )
    passing_rows = [
        row
        for row in odd["match_history"]
        if row["business_id"] not in failing_businesses
    ]
    assert failing_businesses and passing_rows
    assert to_multiset(collect_dicts(History.at(spark, target).read())) == to_multiset(
        passing_rows
    )


def test_destructive_schema_change_warns_or_raises_and_keeps_old_release_readable(
    spark, tmp_path, caplog
):
    table = History.at(spark, str(tmp_path)).table
    table.replace(create_df(spark, HISTORY_SCHEMA, INITIAL_LOAD))
    old_reader = History.at(spark, str(tmp_path))

    with pytest.raises(SchemaError, match="contact_name is dropped"):
        maintenance.evolve_schema(
            table, refresh.EVOLVED_HISTORY_SCHEMA, on_destructive="error"
        )
    caplog.clear()
    with caplog.at_level(logging.WARNING):
        changes = maintenance.evolve_schema(table, refresh.EVOLVED_HISTORY_SCHEMA)

    destructive_changes = [
        "contact_name is dropped",
        "first_invoice_date changes from string to date",
    ]
    assert list(map(str, changes)) == [*destructive_changes, "lead_created_at is added"]
    assert [
        message.split(": ")[-1] for message in caplog.messages
    ] == destructive_changes
    assert (
        History.at(spark, str(tmp_path)).read().schema == refresh.EVOLVED_HISTORY_SCHEMA
    )
    assert to_multiset(collect_dicts(old_reader.read())) == to_multiset(INITIAL_LOAD)


def test_refresh_uses_evolved_schema(spark, tmp_path):
    seeded_pipeline = History.at(
        spark, str(tmp_path), seed=create_df(spark, HISTORY_SCHEMA, INITIAL_LOAD)
    )
    maintenance.evolve_schema(seeded_pipeline.table, refresh.EVOLVED_HISTORY_SCHEMA)
    pipeline = History.at(spark, str(tmp_path))
    pipeline.refresh(sources(spark, **SMALL_TABLES), day(1))

    # Only the two leads with a created_at populate the new column, so only they get a new version.
    expected = [
        ("l1", None, day(1)),
        ("l1", day(-5), None),
        ("l2", None, day(1)),
        ("l2", day(-9), None),
    ]
    expected += [("l3", None, None), (None, None, None)]
    assert pipeline.read().schema == refresh.EVOLVED_HISTORY_SCHEMA
    assert tuples(
        pipeline.read().select("lead_id", "lead_created_at", "valid_to")
    ) == Counter(expected)


def test_refresh_reports_schema_change_only_once(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, **SMALL_TABLES, match_history=INITIAL_LOAD)
    target = str(tmp_path / "history")
    first_result = tuples(
        refresh.history_refresh_evolving(spark, data_dir, day(1), target=target)
    )
    assert (
        "contact_name is dropped" in caplog.text
        and "changes from string to date" in caplog.text
    )
    caplog.clear()
    assert (
        tuples(refresh.history_refresh_evolving(spark, data_dir, day(1), target=target))
        == first_result
    )
    assert "Destructive" not in caplog.text

    strict_pipeline = replace(
        History.at(spark, target, model=SnapshotConfig()), on_destructive="error"
    )
    with pytest.raises(SchemaError, match="lead_created_at is dropped"):
        strict_pipeline.refresh(sources(spark, **SMALL_TABLES), day(2))


def test_restate_rejects_string_as_business_list(spark, tmp_path):
    with pytest.raises(TypeError):
        History.at(spark, str(tmp_path)).restate(
            sources(spark, **SMALL_TABLES), RUN_TIME, "acme"
        )
