import random
from collections import Counter
from dataclasses import replace

import pytest

from leadledger.errors import InvalidKeyError, StaleChangeError
from leadledger.operators import scd2
from leadledger.plans.dimensions import (
    MERGED_LEADS_SCHEMA,
    merge_snapshots,
    upsert_leads,
)
from leadledger.schemas import columns
from leadledger.sources.published import BusinessPartitionedTable, PublishedTable
from tests.support import (
    Stop,
    day,
    collect_dicts,
    create_df,
    make_record,
    inject_failure_at_call,
    tuples,
)

VALUES_SCHEMA = "business_id string, id string, email string, note string"
SNAPSHOTS_SCHEMA = f"{VALUES_SCHEMA}, taken_at timestamp"
VERSIONS_SCHEMA = f"{VALUES_SCHEMA}, valid_from timestamp, valid_to timestamp"
EMAIL_DIMENSION = scd2.DimensionSpec(key=("business_id", "id"), tracked=("email",))


@pytest.mark.parametrize("close_missing", [True, False])
def test_merge_handles_unchanged_updated_missing_new_and_returning_keys(
    spark, close_missing
):
    closed_version = ("b", "back", "x", "old", day(-9), day(-5))
    current_emails = {"same": None, "edited": None, "missing": "x"}
    history = create_df(
        spark,
        VERSIONS_SCHEMA,
        [
            closed_version,
            *(("b", *entry, "old", day(-9), None) for entry in current_emails.items()),
        ],
    )
    snapshot_emails = {"same": None, "edited": "", "new": "x", "back": "x"}
    snapshot = create_df(
        spark,
        VALUES_SCHEMA,
        [("b", *entry, "new") for entry in snapshot_emails.items()],
    )
    dimension = replace(EMAIL_DIMENSION, close_missing=close_missing)

    merged = scd2.merge(history, snapshot, dimension, day(0))
    expected = [
        closed_version,
        ("b", "same", None, "old", day(-9), None),
        ("b", "edited", None, "old", day(-9), day(0)),
        ("b", "edited", "", "new", day(0), None),
        ("b", "missing", "x", "old", day(-9), day(0) if close_missing else None),
        ("b", "new", "x", "new", day(0), None),
        ("b", "back", "x", "new", day(0), None),
    ]
    assert tuples(merged) == Counter(expected)
    assert tuples(scd2.merge(merged, snapshot, dimension, day(1))) == Counter(expected)


@pytest.mark.parametrize("close_missing", [True, False])
def test_replay_matches_sequential_merges(spark, close_missing):
    rng = random.Random(4)
    dimension = replace(EMAIL_DIMENSION, close_missing=close_missing)
    daily_snapshots = [
        [
            (business_id, str(key), rng.choice([None, None, ""]), str(offset))
            for business_id in business_ids
            for key in range(60)
            if rng.random() < 0.7
        ]
        for offset, business_ids in enumerate(["ab", "ab", "b", "ab"])
    ]
    histories = [None]
    for offset, rows in enumerate(daily_snapshots):
        merged = scd2.merge(
            histories[-1], create_df(spark, VALUES_SCHEMA, rows), dimension, day(offset)
        )
        histories.append(create_df(spark, VERSIONS_SCHEMA, collect_dicts(merged)))

    for start in (0, 2):
        remaining_snapshots = create_df(
            spark,
            SNAPSHOTS_SCHEMA,
            [
                (*row, day(offset))
                for offset in range(start, 4)
                for row in daily_snapshots[offset]
            ],
        )
        assert tuples(
            scd2.replay(histories[start], remaining_snapshots, dimension)
        ) == tuples(histories[-1])


def test_merge_rejects_invalid_keys_and_backdated_changes(spark):
    row = ("b", "1", "x", "")
    updated_row = ("b", "1", "y", "")
    history = create_df(
        spark,
        VERSIONS_SCHEMA,
        [(*row, day(-9), None), ("other", "1", "x", "", day(-9), day(0))],
    )
    for existing_history in (None, history):
        for rows in ([row, row], [row, updated_row], [("b", None, "x", "")]):
            with pytest.raises(InvalidKeyError):
                scd2.merge(
                    existing_history,
                    create_df(spark, VALUES_SCHEMA, rows),
                    EMAIL_DIMENSION,
                    day(1),
                )
    for run_time in (day(-10), day(0)):
        with pytest.raises(StaleChangeError):
            scd2.merge(
                history,
                create_df(spark, VALUES_SCHEMA, [updated_row]),
                EMAIL_DIMENSION,
                run_time,
            )
    assert tuples(
        scd2.merge(
            history, create_df(spark, VALUES_SCHEMA, [row]), EMAIL_DIMENSION, day(0)
        )
    ) == tuples(history)


def test_merge_closes_versions_only_in_covered_businesses(spark):
    history = create_df(
        spark,
        VERSIONS_SCHEMA,
        [
            (business_id, "1", "x", "", day(-9), None)
            for business_id in ("seen", "empty", "unseen")
        ],
    )
    snapshot = create_df(spark, VALUES_SCHEMA, [("seen", "2", "x", "")])
    empty_businesses = create_df(spark, "business_id string", [("empty",)])
    merged = scd2.merge(
        history, snapshot, EMAIL_DIMENSION, day(0), also_covered=empty_businesses
    ).select("business_id", "id", "valid_to")
    expected = [
        ("seen", "1", day(0)),
        ("seen", "2", None),
        ("empty", "1", day(0)),
        ("unseen", "1", None),
    ]
    assert tuples(merged) == Counter(expected)


def test_restate_replaces_history_only_in_covered_businesses(spark):
    unaffected_rows = [("other", "1", "x", "", day(-9), None)] * 2
    history = create_df(
        spark,
        VERSIONS_SCHEMA,
        [
            *unaffected_rows,
            ("b", "1", "x", "", day(-9), day(-5)),
            ("b", "2", "x", "", day(-9), None),
        ],
    )
    restated = scd2.restate(
        history,
        create_df(spark, SNAPSHOTS_SCHEMA, [("b", "2", "x", "", day(-20))]),
        EMAIL_DIMENSION,
    )
    assert tuples(restated) == Counter(
        [*unaffected_rows, ("b", "2", "x", "", day(-20), None)]
    )


class TestPublishedVersions:
    FIRST = [("b", "1", "a", "", day(0)), ("b", "2", "a", "", day(0))]
    SECOND = [("b", "1", "b", "", day(1)), ("b", "2", "a", "", day(1))]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = BusinessPartitionedTable(spark, str(tmp_path), columns())
        merge_snapshots(
            table,
            create_df(spark, SNAPSHOTS_SCHEMA, self.FIRST + self.SECOND * 2),
            EMAIL_DIMENSION,
        )
        return table

    def test_merge_snapshots_is_idempotent(self, spark, table):
        rows_before = tuples(table.read())
        merge_snapshots(
            table,
            create_df(spark, SNAPSHOTS_SCHEMA, self.FIRST + self.SECOND),
            EMAIL_DIMENSION,
        )
        assert tuples(table.read()) == rows_before
        assert rows_before.total() == 3

    def test_writes_only_changed_partitions(self, spark, table):
        partitions_before = table.release.parts
        unchanged_rows = [(*row[:4], day(2)) for row in self.SECOND]
        merge_snapshots(
            table,
            create_df(
                spark,
                SNAPSHOTS_SCHEMA,
                [*unchanged_rows, ("new", "1", "a", "", day(2))],
            ),
            EMAIL_DIMENSION,
        )
        assert [
            name for name, _ in table.release.parts.items() ^ partitions_before.items()
        ] == ["new"]

    def test_rejects_stale_or_invalid_snapshots(self, spark, table):
        error_cases = [
            (StaleChangeError, [("b", "1", "c", "", day(1)), self.SECOND[1]]),
            (StaleChangeError, self.SECOND[:1]),
            (StaleChangeError, [("b", "3", "a", "", day(-1))]),
            (
                InvalidKeyError,
                [("b", "1", "a", "", day(2)), ("b", "1", "b", "", day(2))],
            ),
            (InvalidKeyError, [("b", None, "a", "", day(2))]),
        ]
        for expected_error, rows in error_cases:
            with pytest.raises(expected_error):
                merge_snapshots(
                    table, create_df(spark, SNAPSHOTS_SCHEMA, rows), EMAIL_DIMENSION
                )
        assert table.release.number == 1


def test_compaction_is_idempotent(spark, tables):
    compacted_rows = collect_dicts(
        scd2.compact_versions(
            create_df(spark, "match_history", tables["match_history"])
        )
    )
    compacted_df = create_df(spark, "match_history", compacted_rows)
    assert len(compacted_rows) < len(tables["match_history"])
    assert tuples(scd2.compact_versions(compacted_df)) == tuples(compacted_df)


def test_upsert_ignores_stale_changes_and_is_atomic_on_failure(
    spark, tmp_path, monkeypatch
):
    leads = create_df(
        spark,
        "leads",
        [
            make_record("1", name="original", deleted_at=day(-1)),
            make_record("2", name="untouched"),
        ],
    )

    def upsert(change_id, day_offset, name):
        feed = create_df(
            spark,
            "lead_feed",
            [
                make_record(
                    "1", name=name, change_id=change_id, changed_at=day(day_offset)
                )
            ],
        )
        upsert_leads(
            PublishedTable(spark, str(tmp_path), MERGED_LEADS_SCHEMA), leads, feed
        )

    upsert(1, 2, "restored")
    upsert(2, 1, "late")
    inject_failure_at_call(monkeypatch, PublishedTable, "publish")
    with pytest.raises(Stop):
        upsert(3, 3, "never published")

    published_df = (
        PublishedTable(spark, str(tmp_path), MERGED_LEADS_SCHEMA)
        .read()
        .select("id", "name", "deleted_at", "change_id")
    )
    assert tuples(published_df) == Counter(
        [("1", "restored", None, 1), ("2", "untouched", None, None)]
    )
