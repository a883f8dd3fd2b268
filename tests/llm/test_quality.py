from collections import Counter

import pytest

from leadledger.llm import queries, sql
from leadledger.llm.quality import Threshold, assess_quality, filter_quality
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, get_executed_plan, tuples


def test_quality_verdicts_match_reference_sql(spark, corpus_dir, corpus_views):
    rows = collect_dicts(queries.quality_verdicts(spark, corpus_dir).orderBy("doc_id"))
    assert rows == collect_dicts(corpus_views.sql(sql.QUALITY_VERDICTS).order("doc_id"))
    assert {(row["base_failed"], row["kept"]) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_each_rule_flags_only_its_own_violation(spark, rng):
    # Each failing text is synthetic: clean text altered to violate exactly one rule.
    clean_text = generate_text(rng, 100)
    failing_text_by_rule = {
        "words": generate_text(rng, 19),
        "repeated_word_share": f"{clean_text} {clean_text[:200]}",
        "mean_word_length": " ".join(
            word * 5 if len(word) > 3 else word for word in clean_text.split()
        ),
        "symbols_per_word": clean_text + " ##########%",
        "capital_share": clean_text.upper(),
        "stop_word_share": " ".join(
            word for word in clean_text.split() if len(word) > 3
        ),
        "duplicate_line_share": clean_text + "\nmenu" * 4,
        "bullet_line_share": "\n".join(
            f" - {generate_text(rng, 12)}" for _ in range(9)
        ),
        "ellipsis_line_share": "\n".join(
            f"{generate_text(rng, 12)}... " for _ in range(9)
        ),
    }
    rows = collect_dicts(
        assess_quality(
            create_documents_df(
                spark,
                [clean_text, generate_text(rng, 20), *failing_text_by_rule.values()],
            )
        )
    )
    assert [row["failed_rules"] for row in rows] == [
        [],
        [],
        *([rule] for rule in failing_text_by_rule),
    ]


def test_ratio_exactly_at_threshold_passes(spark, rng):
    passage = generate_text(rng, 15)
    (row,) = collect_dicts(
        assess_quality(
            create_documents_df(
                spark, [f"{passage} {generate_text(rng, 70)} {passage}"]
            )
        )
    )
    assert (row["n_words"], row["n_repeat_words"], row["kept"]) == (100, 30, True)


def test_repeated_word_count_matches_brute_force(spark, rng):
    def count_repeated_words(words):
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        )

    # Many distinct n-grams of these two words would collide if concatenated without separators.
    word_lists = [rng.choices(["a", "aa"], k=size) for size in range(80)] + [
        ["a"] * size for size in (7, 8, 9, 200_000)
    ]
    rows = collect_dicts(
        assess_quality(create_documents_df(spark, map(" ".join, word_lists))).select(
            "n_repeat_words"
        )
    )
    assert [row["n_repeat_words"] for row in rows] == list(
        map(count_repeated_words, word_lists)
    )


def test_filter_preserves_passing_rows_and_input_columns(spark, rng):
    clean_text = generate_text(rng, 40)
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [(None, clean_text), (1, clean_text), (1, clean_text), (2, None), (3, "")],
        )
    )
    assert tuples(filter_quality(docs_df)) == tuples(
        docs_df.filter(docs_df.text == clean_text)
    )
    assert [row["kept"] for row in collect_dicts(assess_quality(docs_df))] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert filter_quality(docs_df, [Threshold("words", maximum=0)]).count() == 2
    assert collect_dicts(assess_quality(docs_df.limit(0))) == []


def test_plan_has_no_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_executed_plan(queries.quality_verdicts(spark, sample_dir))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_threshold_rejects_unknown_metric():
    with pytest.raises(ValueError, match="misspelt"):
        Threshold("misspelt", minimum=1)
