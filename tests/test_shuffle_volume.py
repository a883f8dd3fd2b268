"""Check that jobs shuffle only the rows they need to process.

Long phone numbers and names are synthetic random digits, so that compression does not hide shuffle volume.
"""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path
from threading import Event

import pytest

from leadledger.operators.joins import split_by_keys
from leadledger.operators.lead_changes import apply_change_feed
from leadledger.operators.matching import match_lead_batch, match_pairs
from leadledger.plans.history import History
from leadledger.schemas import DATE, TEXT, columns
from leadledger.settings import BROADCAST_KEYS, JOIN_BAND_ROWS, SMALL_FILE_BYTES
from leadledger.streaming.histories import HistoryRefreshJob
from leadledger.streaming.job import BatchLog, keep_all
from leadledger.streaming.sales import LeadSalesJob
from tests import brute_force
from tests.support import (
    RUN_TIME,
    to_multiset,
    create_cleaned_dfs,
    day,
    collect_dicts,
    create_df,
    make_record,
    sources,
    tuples,
)


@pytest.fixture
def shuffled_bytes(spark):
    """Yield a function that returns the total size of shuffle files written during the test, even if since deleted."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    file_sizes = {}
    stop_event = Event()

    def measure_total_bytes():
        for file in list_shuffle_files() - initial_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum(file_sizes.copy().values())

    def poll_file_sizes():
        while not stop_event.wait(0.02):
            measure_total_bytes()

    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_file_sizes)
        yield measure_total_bytes
        stop_event.set()
        poll_future.result()


def generate_digits(seed, length):
    return "".join(random.Random(seed).choices("123456789", k=length))


def test_phone_number_is_shuffled_once_not_per_suffix(spark, shuffled_bytes):
    records = [make_record(str(n), phone=generate_digits(n, 60)) for n in range(2000)]
    pairs = match_pairs(*create_cleaned_dfs(spark, records, records))
    assert tuples(pairs.select("contact_id", "lead_id")) == Counter(
        (row["id"], row["id"]) for row in records
    )
    assert shuffled_bytes() < 500 * len(records)


def test_tiled_join_matches_all_pairs_for_skewed_phone_numbers(spark, settings):
    records = [
        make_record(str(n), phone="0412345678" if n % 3 else "0499995678")
        for n in range(90)
    ]
    with settings({JOIN_BAND_ROWS.setting: 10}):
        pairs = match_pairs(*create_cleaned_dfs(spark, records, records))
    expected = Counter(
        (a["id"], b["id"]) for a in records for b in records if a["phone"] == b["phone"]
    )
    assert tuples(pairs.select("contact_id", "lead_id")) == expected


@pytest.mark.parametrize("words", [0, 2, 1000])
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, settings, words
):
    rows = [(None,), (None,), *((str(n % 300),) for n in range(400))]
    lookup_keys = [(None,), *((str(n),) for n in range(0, 400, 10))]
    with settings({BROADCAST_KEYS.setting: words}):
        split_dfs = split_by_keys(
            create_df(spark, "key string", rows),
            create_df(spark, "key string", lookup_keys),
            ["key"],
        )
    candidate_rows, unmatched_rows = map(tuples, split_dfs)
    assert candidate_rows + unmatched_rows == Counter(rows)
    assert not unmatched_rows.keys() & set(lookup_keys)
    assert bool(unmatched_rows) == (words > 0)


def test_change_feed_does_not_shuffle_unchanged_leads(spark, settings, shuffled_bytes):
    leads = [make_record(str(n), name=generate_digits(n, 1000)) for n in range(1000)]
    feed = [
        make_record(
            "7", name="Ann", change_id=1, changed_at=RUN_TIME, arrived_at=RUN_TIME
        )
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        names = tuples(
            apply_change_feed(
                create_df(spark, "leads", leads), create_df(spark, "lead_feed", feed)
            ).select("id", "name")
        )
    assert names == Counter({row["id"]: row["name"] for row in leads + feed}.items())
    assert shuffled_bytes() < 100 * len(leads)


def test_versions_copied_from_large_files_are_not_lost_or_duplicated(
    spark, settings, tmp_path
):
    contacts = [make_record(f"c{n}", name=f"name {n}") for n in range(30)]
    leads = [
        make_record(f"l{n}", name=f"name {n % 25}", created_at=day(-n))
        for n in range(40)
    ]
    history = History.at(spark, str(tmp_path))
    expected = []
    with settings({SMALL_FILE_BYTES.setting: 0}):
        for offset, active_leads in enumerate([leads[:20], leads[3:30], leads]):
            history.refresh(
                sources(spark, contacts=contacts, leads=active_leads), day(offset)
            )
            expected = brute_force.refresh(
                {"contacts": contacts, "leads": active_leads}, expected, day(offset)
            )
    assert to_multiset(collect_dicts(history.read())) == to_multiset(expected)


def test_streaming_refresh_shuffles_only_resent_leads_for_deduplication(
    spark, settings, tmp_path, shuffled_bytes
):
    contacts = [make_record("ann", name="Ann"), make_record("bo", name="Bo")]
    deleted_leads = [
        make_record(str(n), name=generate_digits(n, 2000), deleted_at=RUN_TIME)
        for n in range(1000)
    ]
    job = HistoryRefreshJob(
        spark,
        str(tmp_path),
        sources(spark, contacts=contacts),
        RUN_TIME,
        timedelta(days=1),
    )
    expected = []
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        for batch_id, name in enumerate(["Ann", "Bo"]):
            lead = make_record("resent", name=name)
            job.apply(
                create_df(spark, "leads", [lead, lead, *deleted_leads[batch_id::2]]),
                batch_id,
            )
            expected = brute_force.refresh(
                {"contacts": contacts, "leads": [lead]}, expected, day(batch_id)
            )
    assert shuffled_bytes() < 300 * len(deleted_leads)
    assert to_multiset(collect_dicts(job.read())) == to_multiset(expected)


def test_batch_too_large_to_broadcast_does_not_shuffle_all_contacts(
    spark, settings, shuffled_bytes
):
    contacts = [
        make_record(str(n), name=generate_digits(n, 40), phone=generate_digits(-n, 12))
        for n in range(5000)
    ]
    with settings({BROADCAST_KEYS.setting: 100}):
        matches = match_lead_batch(*create_cleaned_dfs(spark, contacts, contacts[:20]))
    assert tuples(matches) == Counter(
        ("b", str(n), str(n), False, True, False, True) for n in range(20)
    )
    assert shuffled_bytes() < 30 * len(contacts)


def create_sales_job(spark, root, contacts):
    return LeadSalesJob(
        spark,
        str(root),
        create_cleaned_dfs(spark, contacts, [])[0],
        create_df(spark, "businesses", [("b", "m")]),
        RUN_TIME,
    )


def process_batch(job, batch_id, leads, invoiced_contact_ids):
    base_invoice = {
        "business_mongo_id": "m",
        "date": date(2024, 2, 1),
        "updated_at": RUN_TIME,
        "status": "paid",
    }
    invoices = create_df(
        job.spark,
        "invoices",
        [
            base_invoice | {"contact_id": contact_id}
            for contact_id in invoiced_contact_ids
        ],
    )
    job.apply(job.prepare(create_df(job.spark, "leads", leads), invoices), batch_id)


def test_lead_sales_job_does_not_shuffle_all_contact_keys(
    spark, tmp_path, shuffled_bytes
):
    contacts = [make_record(str(n), phone=generate_digits(n, 60)) for n in range(2000)]
    first_lead, second_lead = (
        make_record(lead_id, phone=contacts[7]["phone"], created_at=day(-3))
        for lead_id in ("first", "second")
    )
    job = create_sales_job(spark, tmp_path, contacts)
    for batch_id, leads in enumerate([[first_lead], [], [second_lead]]):
        process_batch(job, batch_id, leads, ["7", "8"])
    assert shuffled_bytes() < 1000 * len(contacts)
    result_df = job.read().select("contact_id", "lead_id", "invoices")
    assert tuples(result_df) == Counter([("7", "first", 3), ("7", "second", 3)])


def test_leads_stored_without_contact_keys_still_match_later_sales(spark, tmp_path):
    schema = columns(business_id=TEXT, key=TEXT, lead_id=TEXT, lead_day=DATE)
    lead_keys = create_df(spark, schema, [("b", "nann", "l", date(2024, 1, 30))])
    BatchLog(spark, f"{tmp_path}/lead_keys", schema, keep_all).add(lead_keys, 0)
    job = create_sales_job(spark, tmp_path, [make_record("c", name="Ann")])
    process_batch(job, 1, [], ["c"])
    assert tuples(job.read()) == Counter([("b", "c", "l", 1, date(2024, 2, 1))])
