import zlib

import pytest

from leadledger.llm import queries, sql, window_index
from leadledger.llm.substrings import find_repeated_passages, remove_repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_dicts, tuples


def reference_substring_dedup(rows, window):
    """Return the words left in each distinct ``(doc_id, text)`` after removing every previously seen window."""
    seen, kept_words = set(), {}
    for row in sorted(
        set(rows),
        key=lambda row: (row[0] is None, row[0], zlib.crc32((row[1] or "").encode())),
    ):
        words, removed_positions = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        kept_words[row] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return kept_words


def test_repeated_passages_match_reference_sql(spark, corpus_dir, corpus_views):
    expected = collect_dicts(corpus_views.sql(sql.REPEATED_PASSAGES))
    assert sum(0 < row["n_removed"] < row["n_words"] for row in expected) > 5
    assert to_multiset(
        collect_dicts(queries.repeated_passages(spark, corpus_dir))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "window, block_windows, fan_out",
    [(1, 1, 8), (7, 3, 8), (10, 256, 8), (7, 3, 2), (10, 4, 3)],
)
def test_short_overlapping_repeats_match_reference(
    spark, rng, settings, monkeypatch, window, block_windows, fan_out
):
    def generate_repetitive_text():
        return "".join(
            rng.choice("ab") + rng.choice([" ", " ", "\n\t"])
            for _ in range(rng.randrange(40))
        )

    rows = [
        (rng.choice([None, -3, *range(40)]), generate_repetitive_text())
        for _ in range(80)
    ] + [(50, None), (51, "")]
    rows += rows[:10]
    monkeypatch.setattr(window_index, "_SHARD_ENTRIES", 5)
    monkeypatch.setattr(window_index, "_FAN_OUT", fan_out)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = collect_dicts(
            find_repeated_passages(
                create_documents_df(spark, rows), window, block_windows
            )
        )

    expected = reference_substring_dedup(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        words = split_words(row["text"])
        kept_words = [
            word
            for i, word in enumerate(words)
            if not any(s["start"] <= i < s["end"] for s in row["spans"])
        ]
        assert (
            split_words(row["kept_text"])
            == kept_words
            == expected[row["doc_id"], row["text"]]
        )
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(kept_words),
        )


def test_finds_repeat_starting_inside_another_repeat(spark, rng):
    passage = generate_text(rng, 45).split()
    texts = [passage[:30], passage[15:35], passage]
    actual = collect_dicts(
        find_repeated_passages(
            create_documents_df(spark, map(" ".join, texts))
        ).orderBy("doc_id")
    )
    assert [row["spans"] for row in actual] == [[], [], [{"start": 0, "end": 35}]]


def test_removal_preserves_first_occurrence_whitespace_and_other_columns(spark, rng):
    passage = generate_text(rng, 20)
    short_passage = generate_text(rng, 19)
    input_texts = [
        f"{passage}\n{short_passage}",
        f"é\n\n{passage}  end\t{short_passage} ",
        *[passage] * 3000,
        None,
    ]
    expected_texts = [input_texts[0], f"é\n\nend\t{short_passage} ", *[""] * 3000, None]
    docs_df = with_conflicting_columns(create_documents_df(spark, input_texts))
    assert tuples(remove_repeated_passages(docs_df)) == tuples(
        with_conflicting_columns(create_documents_df(spark, expected_texts))
    )


def test_empty_input_returns_no_passages(spark):
    assert (
        collect_dicts(
            find_repeated_passages(
                with_conflicting_columns(create_documents_df(spark, []))
            )
        )
        == []
    )
