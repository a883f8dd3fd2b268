"""Test streaming jobs over several micro-batches, with a mid-batch failure and a restart from the checkpoint."""

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadledger.schemas import FLAG_COLUMNS, LONG, TABLE_SCHEMAS, TEXT, columns
from leadledger.session import CLUSTER_SETTINGS
from leadledger.sources.files import stream_files
from leadledger.sources.published import PublishedTable
from leadledger.streaming.histories import ContactVersionsJob, HistoryRefreshJob
from leadledger.streaming.job import BatchLog, keep_latest_batch_per_key
from leadledger.streaming.links import LeadMatchingJob
from leadledger.streaming.monitors import LeadActivityJob, LeadBurstDetectionJob
from leadledger.streaming.sales import FirstInvoiceDatesJob, LeadSalesJob
from tests import brute_force, odd_tables
from tests.support import (
    RUN_TIME,
    Stop,
    create_arrow_table,
    to_multiset,
    create_cleaned_dfs,
    day,
    collect_dicts,
    create_df,
    make_record,
    sources,
    tuples,
)

BUSINESSES = [{"id": "b", "mongo_id": "m"}]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a runner that starts a new job instance per batch. The last batch fails after its first publish and is retried."""
    original_publish = PublishedTable.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise Stop

    def run_job(make_job, *batches):
        def process_available():
            streams = [
                stream_files(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
                for name in batches[0]
            ]
            return make_job(str(tmp_path / "job")).catch_up(*streams)

        for batch_number, batch in enumerate(batches, start=1):
            for name, rows in batch.items():
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    create_arrow_table(TABLE_SCHEMAS[name], rows),
                    tmp_path / name / f"{batch_number}.parquet",
                )
            if batch_number < len(batches):
                process_available()

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(PublishedTable, "publish", publish_then_fail)
            process_available()
        process_available()
        # Delete the last batch's commit file so that Spark replays that batch once more.
        for commit_file in (tmp_path / "job" / "checkpoint" / "commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        return process_available()

    return run_job


def make_paid_invoice(contact_id, invoice_date):
    return {
        "business_mongo_id": "m",
        "contact_id": contact_id,
        "date": invoice_date,
        "updated_at": RUN_TIME,
        "status": "paid",
    }


def test_late_arriving_older_lead_becomes_first_match(spark, run):
    contacts = [make_record("ann", name="Ann"), make_record("bo", name="Bo")]
    first_batch = [make_record("newer", name="Ann", created_at=day(-1))]
    second_batch = [
        make_record("older", name="Ann", created_at=day(-9)),
        make_record("for bo", name="Bo"),
    ]
    history = run(
        lambda root: HistoryRefreshJob(
            spark, root, sources(spark, contacts=contacts), RUN_TIME, timedelta(days=1)
        ),
        {"leads": first_batch},
        {"leads": second_batch * 2},
    )
    expected = brute_force.refresh(
        {"contacts": contacts, "leads": first_batch}, [], day(0)
    )
    expected = brute_force.refresh(
        {"contacts": contacts, "leads": first_batch + second_batch}, expected, day(1)
    )
    assert to_multiset(collect_dicts(history)) == to_multiset(expected)


def test_batch_does_not_rewrite_partitions_of_other_businesses(spark, tmp_path):
    contacts = [
        make_record("c", business_id, name="Ann") for business_id in ("quiet", "busy")
    ]
    job = HistoryRefreshJob(
        spark,
        str(tmp_path),
        sources(spark, contacts=contacts),
        RUN_TIME,
        timedelta(days=1),
    )
    job.apply(create_df(spark, "leads", [make_record("l", "quiet", name="Ann")]), 0)
    partitions_before = job.history.table.release.parts
    job.apply(create_df(spark, "leads", [make_record("l", "busy", name="Ann")]), 1)
    assert [
        name
        for name, _ in job.history.table.release.parts.items()
        ^ partitions_before.items()
    ] == ["busy"]


def test_lead_matching_handles_out_of_order_change_feed(spark, run):
    edge_case_tables = odd_tables.generate_tables(seed=3)

    def make_job(root):
        job = LeadMatchingJob(
            spark, root, create_cleaned_dfs(spark, edge_case_tables["contacts"], [])[0]
        )
        job.load(create_df(spark, "leads", edge_case_tables["leads"]))
        return job

    matches = run(
        make_job,
        {"lead_feed": edge_case_tables["lead_feed"][::2]},
        {"lead_feed": edge_case_tables["lead_feed"][1::2]},
    )
    expected = [
        (
            contact["business_id"],
            contact["id"],
            lead["id"],
            *brute_force.compute_rule_flags(contact, lead),
        )
        for contact, leads in brute_force.find_matches(
            brute_force.apply_change_feed(edge_case_tables)
        )
        for lead in leads
    ]
    assert tuples(
        matches.select("business_id", "contact_id", "lead_id", *FLAG_COLUMNS)
    ) == Counter(expected)


def test_late_arriving_invoice_updates_first_invoice_date(spark, run):
    first_invoice_dates = run(
        lambda root: FirstInvoiceDatesJob(
            spark, root, create_df(spark, "businesses", BUSINESSES), RUN_TIME
        ),
        {
            "invoices": [
                make_paid_invoice("c", date(2024, 1, 5)),
                make_paid_invoice("idle", date(2023, 1, 1)),
                make_paid_invoice(None, None),
            ]
        },
        {
            "invoices": [make_paid_invoice("c", date(1999, 1, 1))] * 2
            + [
                make_paid_invoice(None, None),
                make_paid_invoice("c", None) | {"status": "draft"},
            ]
        },
    )
    expected = [
        ("b", "c", date(1999, 1, 1), 3),
        ("b", "idle", date(2023, 1, 1), 1),
        ("b", None, None, 2),
    ]
    assert tuples(first_invoice_dates) == Counter(expected)


def test_contact_versions_are_closed_only_for_businesses_in_extract(spark, run):
    def make_extract_row(offset, contact_id, business_id="b", **fields):
        return make_record(
            contact_id, business_id, extract_date=day(offset).date(), **fields
        )

    versions = run(
        lambda root: ContactVersionsJob(spark, root),
        {
            "contact_extracts": [
                make_extract_row(1, "stays"),
                make_extract_row(1, "returns"),
                make_extract_row(1, "unobserved", "other"),
            ]
        },
        {
            "contact_extracts": [
                make_extract_row(2, "stays"),
                make_extract_row(3, "stays", name="edited"),
                *[make_extract_row(3, "returns")] * 2,
            ]
        },
    )
    expected = [
        ("stays", day(1), day(3)),
        ("stays", day(3), None),
        ("returns", day(1), day(2)),
        ("returns", day(3), None),
        ("unobserved", day(1), None),
    ]
    assert tuples(versions.select("id", "valid_from", "valid_to")) == Counter(expected)


@pytest.fixture(
    params=[{}, CLUSTER_SETTINGS], ids=["state on the heap", "state on disk"]
)
def state_store(request, settings):
    with settings(request.param):
        yield


def test_redelivered_changes_are_deduplicated(spark, run, state_store):
    def make_change(change_id, changed_at, delay, **fields):
        return make_record(
            "l",
            change_id=change_id,
            changed_at=changed_at,
            arrived_at=changed_at + delay,
            **fields,
        )

    on_time_change = make_change(1, day(0, minutes=59), timedelta(hours=1))
    activity = run(
        lambda root: LeadActivityJob(spark, root),
        {
            "lead_feed": [
                on_time_change,
                on_time_change,
                make_change(2, day(400), timedelta(0)),
            ]
        },
        {
            "lead_feed": [
                on_time_change,
                make_change(3, day(0), timedelta(days=500), deleted_at=day(0)),
            ]
        },
    )
    assert tuples(activity) == Counter(
        [("b", day(0), 2, 1, 1), ("b", day(400), 1, 0, 0)]
    )


def test_late_arriving_lead_merges_two_bursts(spark, run):
    def make_leads(*minute_offsets, **sender):
        return [
            make_record(f"{sender}{n}", created_at=day(0, minutes=offset), **sender)
            for n, offset in enumerate(minute_offsets)
        ]

    bursts = run(
        lambda root: LeadBurstDetectionJob(spark, root),
        {
            "leads": make_leads(0, 10, 70, 70, 101, email=" A@x.example")
            + make_leads(0, phone="12-345")
            + make_leads(0, 1, phone="1234")
        },
        {
            "leads": make_leads(40, email="a@x.example")
            + make_leads(30, phone="12345", email=" ")
        },
    )
    expected = [
        ("b", "a@x.example", day(0), day(0, minutes=70), 5),
        ("b", "12345", day(0), day(0, minutes=30), 2),
    ]
    assert tuples(bursts) == Counter(expected)


def test_sales_are_matched_to_leads_regardless_of_arrival_order(spark, run):
    contacts = create_cleaned_dfs(spark, [make_record("c", name="Ann")], [])[0]

    def make_batch(lead_id, *invoice_offsets):
        invoices = [
            make_paid_invoice("c", day(offset).date()) for offset in invoice_offsets
        ]
        return {
            "leads": [make_record(lead_id, name="Ann", created_at=day(-40))],
            "invoices": invoices,
        }

    lead_sales = run(
        lambda root: LeadSalesJob(
            spark, root, contacts, create_df(spark, "businesses", BUSINESSES), RUN_TIME
        ),
        make_batch("early", -41, -10, -10),
        make_batch("late", -40, -9),
    )
    assert tuples(lead_sales) == Counter(
        ("b", "c", lead_id, 3, day(-40).date()) for lead_id in ("early", "late")
    )


def test_batch_log_compaction_preserves_content(spark, tmp_path):
    schema = columns(key=TEXT, value=LONG)
    log = BatchLog(
        spark, str(tmp_path), schema, keep_latest_batch_per_key(["key"]), max_parts=2
    )
    for batch_id, rows in enumerate(
        [[("a", 0), ("b", 0), (None, 0)], [("a", 1), ("a", 2)], [(None, 3)], [("b", 4)]]
    ):
        log.add(create_df(spark, schema, rows), batch_id)
    assert tuples(log.read()) == Counter([("a", 1), ("a", 2), (None, 3), ("b", 4)])
    assert len(PublishedTable(spark, str(tmp_path), schema).release.parts) == 2
