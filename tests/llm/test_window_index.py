from collections import defaultdict

import pyarrow as pa
import pytest

from leadledger.llm import window_index
from tests.llm.corpus import generate_text
from tests.support import get_executed_plan, create_df, tuples

TEXTS_SCHEMA = "rank long, checksum int, text string"


def generate_overlapping_texts(rng, count):
    passages = [generate_text(rng, 12) for _ in range(15)]
    return [(rank, 0, " ".join(rng.sample(passages, 3))) for rank in range(count)]


@pytest.mark.parametrize(
    "shards, hops",
    [(1, 1), (4_096, 1), (4_097, 2), (10**14 // (6 << 20), 2), (10**9, 3)],
)
def test_shuffle_plan_covers_all_shards_with_bounded_fan_out(shards, hops):
    shard_counts = window_index._plan_fanouts(shards)
    assert len(shard_counts) == hops and shards <= shard_counts[-1] < 1.1 * shards
    assert all(
        current % previous == 0 and current // previous <= 4_096
        for previous, current in zip([1, *shard_counts], shard_counts)
    )


def test_forwarded_entries_are_independent_of_batch_order(rng):
    def build_shuffle_batch(row):
        batch = pa.record_batch(
            [[row[0]], pa.array([row[1]], pa.int32()), [row[2]]],
            ["rank", "checksum", "text"],
        )
        return window_index._partition_by_fingerprint(
            *window_index._deduplicate_entries(
                window_index._build_index_entries(batch, 5, 256)
            ),
            0,
            1,
        )

    def forward_to_shards(batches):
        rows = window_index._forward_entries(iter(batches), 21, 16)
        entries_by_shard = defaultdict(set)
        for i, row in enumerate(rows.to_pylist()):
            entries = window_index._unpack_arrays(
                rows.slice(i, 1), window_index._ENTRY_DTYPES
            )
            entries_by_shard[row["shard"]] = {
                *zip(*entries.values()),
                *(tuple(link.values()) for link in row["links"]),
            }
        return entries_by_shard

    batches = list(map(build_shuffle_batch, generate_overlapping_texts(rng, 40)))
    baseline = forward_to_shards(batches)
    assert sorted(baseline) == list(range(16, 32))
    assert forward_to_shards(rng.sample(batches, len(batches))) == baseline


def test_links_are_independent_of_row_order_within_partition(spark, rng, settings):
    def compute_links(rows):
        with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
            return tuples(
                window_index.link_earlier_blocks(
                    create_df(spark, TEXTS_SCHEMA, rows).coalesce(1), 5, 256
                )
            )

    rows = generate_overlapping_texts(rng, 60)
    assert (baseline := compute_links(rows)) and compute_links(
        rng.sample(rows, len(rows))
    ) == baseline


def test_partitions_by_shard_id_without_extra_hash_shuffle(spark, rng):
    plan = get_executed_plan(
        window_index.link_earlier_blocks(
            create_df(spark, TEXTS_SCHEMA, generate_overlapping_texts(rng, 10)), 5, 256
        )
    )
    assert "shufflepartitionidpassthrough" in plan and "hashpartitioning" not in plan


def test_texts_shorter_than_window_produce_no_links_in_multi_stage_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(window_index, "_FAN_OUT", 3)
    assert window_index.link_earlier_blocks(
        create_df(spark, TEXTS_SCHEMA, [(1, 0, None), (2, 0, "a"), (3, 0, "a")]), 5, 256
    ).isEmpty()
