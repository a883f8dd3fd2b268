"""Rule-based quality filtering: a table of thresholds compiled into one projection of built-in functions.

Words are runs of characters between ASCII white space, and lines end at line feeds. Every row is
judged alone, on its whole text, so there is no shuffle and repeated rows get the same verdict. A
null text is an empty one: it has no words, all its ratios are 0, and it fails the rule on length.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from leadledger.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    expand_struct,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Common function words, by language. Prose in a language that is not listed needs its own.
STOP_WORDS_BY_LANGUAGE = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)


def _ratio(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda counts: coalesce(try_divide(counts[part], counts[whole]), lit(0.0))


METRICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "capital_share": _ratio("n_capitals", "word_chars"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The range, ends included, in which one of the ``MEASURES`` must lie.

    It binds texts of ``from_words`` words or more, since a share says little about a short text.
    """

    measure: str
    minimum: float | None = None
    maximum: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {', '.join(METRICS)}"
            )

    def broken(self, counts: Column) -> Column:
        value = METRICS[self.measure](counts)
        outside = lit(False)
        if self.minimum is not None:
            outside |= value < self.minimum
        if self.maximum is not None:
            outside |= value > self.maximum
        return outside & (counts["n_words"] >= self.from_words)


BASE_RULES = (
    Threshold("words", minimum=20),
    Threshold("repeated_word_share", maximum=0.3),
)
PROSE_RULES = (
    *BASE_RULES,
    Threshold("mean_word_length", minimum=3, maximum=12),
    Threshold("symbols_per_word", maximum=0.1),
    Threshold("capital_share", maximum=0.3),
    Threshold("stop_word_share", minimum=0.03, from_words=50),
    Threshold("duplicate_line_share", maximum=0.5),
    Threshold("bullet_line_share", maximum=0.9),
    Threshold("ellipsis_line_share", maximum=0.5, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Threshold] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`text_counts` of ``text``, the ``failed_rules`` by measure, and ``kept`` if none failed.

    These replace any columns of the same names.
    """
    counts = text_counts(text_or_empty(), stop_words)
    names = docs.select(counts).schema[0].dataType.names

    def assessment(counted: Column) -> Column:
        failed = _failed_rules(counted, rules)
        fields = (counted[name].alias(name) for name in names)
        return struct(
            *fields, failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept")
        )

    return expand_struct(docs, let(counts, assessment))


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Threshold] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows whose text meets every rule, with their columns unchanged."""
    counts = text_counts(text_or_empty(), stop_words)
    return docs.filter(
        let(counts, lambda counted: F.size(_failed_rules(counted, rules)) == 0)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """A struct of the counts behind the measures.

    Characters are code points. Only lines with a word count, and ``n_dup_lines`` are those equal to
    an earlier one. ``n_repeat_words`` are the words inside any run of ``REPEAT_WINDOW`` words that
    the text holds more than once, its first occurrence included.
    """

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    filled_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(filled_lines, lambda lines: counts(words, lines)),
    )


def _failed_rules(counts: Column, rules: Sequence[Threshold]) -> Column:
    names = (when(rule.broken(counts), rule.measure) for rule in rules)
    return array_compact(array(*names).cast("array<string>"))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Sorting puts equal windows side by side, where their words are compared.

    Hashes only make the sort cheap, and spare it for the many texts in which they all differ.
    """

    def numbered(window: Column, start: Column) -> Column:
        return struct(
            xxhash64(window).alias("hash"), window.alias("window"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return item["window"].isin(
                get(ordered, place - 1)["window"], get(ordered, place + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    def count(windows: Column) -> Column:
        hashes = array_distinct(transform(windows, lambda window: xxhash64(window)))
        ordered = sort_array(transform(windows, numbered))
        return when(F.size(hashes) == F.size(windows), 0).otherwise(
            let(let(ordered, repeated_starts), covered)
        )

    size = greatest(F.size(words) - REPEAT_WINDOW + 1, lit(0))
    return let(
        arrays_zip(
            *(F.slice(words, shift + 1, size) for shift in range(REPEAT_WINDOW))
        ),
        count,
    )
