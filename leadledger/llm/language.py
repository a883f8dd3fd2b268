"""Language identification for web pages, combining four signals with Bayes' rule.

    P(language | page)  ~  P(text | language) x P(declared | language) x P(language | host)

The text is scored by a naive Bayes model of byte trigrams. The other terms are estimated from the
input pages by summing their text-based probabilities. As a result, a language that sites declare by
default carries little weight, and a monolingual host determines the language of its pages with little text.
Priors are smoothed hierarchically: host towards domain, domain towards TLD, and TLD towards the corpus.
Each page is excluded from the sums behind its own prior (leave-one-out) to avoid double counting its text.
"""

import html
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    inline,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    substring_index,
    transform,
    when,
    zip_with,
)

from leadledger.llm.batches import (
    byte_view,
    map_slices,
    matrix_to_list_array,
    iter_slices,
)
from leadledger.llm.columns import let
from leadledger.llm.stages import finish_stage
from leadledger.llm.words import GOLDEN_RATIO
from leadledger.operators.joins import lookup_join

UNDETERMINED = "und"

# The main language of selected country-code TLDs. This is only a prior, which the observed pages outweigh.
TLD_LANGUAGES = {
    **dict.fromkeys(("at", "de"), "de"),
    **dict.fromkeys(("au", "ie", "nz", "uk", "us"), "en"),
    **dict.fromkeys(("ar", "cl", "es", "mx"), "es"),
    **dict.fromkeys(("br", "pt"), "pt"),
    **{
        "cn": "zh",
        "fr": "fr",
        "it": "it",
        "jp": "ja",
        "nl": "nl",
        "pl": "pl",
        "ru": "ru",
    },
}

_NGRAM_HASH_BITS = 16
_NGRAM_BYTES = 3
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Markup to strip: comments, scripts and styles, site boilerplate (often in another language), and tags.
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        "<!--.*?(?:-->|$)",
        *(rf"<{tag}\b.*?(?:</{tag}\s*>|$)" for tag in ("script", "style")),
        *(rf"<{tag}\b.*?</{tag}\s*>" for tag in ("nav", "footer", "aside")),
        "<[a-z/!?][^>]*>",
    ]
)
# The domain is the last two labels of a host, or three under a country's second-level domain, such as co.uk.
_DOMAIN_PATTERN = (
    r"([^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]*)?)$"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?(?P<code>[a-z]{2,3})(?:[^a-z]|$)""",
    r"""(?i)<meta\b[^>]*?content-language[^>]*?content\s*=\s*["']?(?P<code>[a-z]{2,3})(?:[^a-z]|$)""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding the log probability of each hashed trigram, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, max_languages: int = 256) -> "LanguageModel":
        """Train on the trigram counts of rows with non-null ``text`` and ``lang``.

        With no such rows, the only language is ``und``. Raises ``ValueError`` if ``max_languages`` is exceeded.
        """
        labelled_df = docs.select("lang", "text").dropna()
        languages = sorted(
            row.lang
            for row in labelled_df.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        languages = languages or [UNDETERMINED]
        if len(languages) > max_languages:
            raise ValueError(f"The documents have more than {max_languages} languages")

        partial_counts_df = labelled_df.mapInArrow(
            _count_trigrams, "lang string, gram long, count long"
        )
        totals = (
            partial_counts_df.groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 1 << _NGRAM_HASH_BITS))
        language_idx = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[language_idx, totals["gram"].to_numpy()] = totals["count"].to_numpy()
        # Every language gets the same probability floor, so an unseen trigram favours none of them.
        probs = (
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            + 0.05 / counts.shape[1]
        )
        return cls(tuple(languages), np.log(probs).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of log likelihoods per text, divided by three because each byte is in three trigrams."""
        trigrams, offsets = _hash_trigrams(texts)
        prefix_sums = (
            np.append(0, np.cumsum(log_probs[trigrams], dtype=np.float64))[offsets]
            for log_probs in self.log_probabilities
        )
        return np.column_stack([np.diff(sums) for sums in prefix_sums]) / _NGRAM_BYTES


@dataclass(frozen=True)
class PriorConfig:
    """Smoothing parameters for the priors estimated from the pages.

    ``strength`` is the weight of the parent prior, as a pseudo-count of pages. ``trust``, which must be below 1,
    is the assumed accuracy of a declared language or country-code TLD before any pages are observed.
    """

    strength: float = 5.0
    trust: float = 0.8
    suffix_languages: Mapping[str, str] = field(default_factory=TLD_LANGUAGES.copy)


def identify_languages(
    pages: DataFrame, model: LanguageModel, config: PriorConfig = PriorConfig()
) -> DataFrame:
    """Return ``(page_id, host, declared, text_language, language, confidence)`` for each ``(page_id, url, html)`` row.

    Null or malformed signals are ignored. A page without text has a null ``text_language`` and is
    classified from the remaining signals. Ties are broken alphabetically. Duplicate rows are counted
    separately, and other columns are ignored.
    """
    languages = lit(list(model.languages))
    has_text = array_min("log_text") < 0
    text_probs = when(has_text, _softmax(col("log_text"))).otherwise(
        lit([0.0] * len(model.languages))
    )
    parsed = map_slices(
        lambda chunk: _parse_pages(chunk, model),
        col("html"),
        "declared string, log_text array<double>",
    )
    evidence_df = pages.select(
        "page_id", _extract_host(col("url")).alias("host"), inline(F.array(parsed))
    )
    evidence_df = finish_stage(evidence_df.withColumn("belief", text_probs))

    corpus_sum = lit(evidence_df.agg(_sum_probabilities("belief", model)).first()[0])
    corpus_prior = _normalize(
        transform(_leave_one_out(corpus_sum), lambda page_count: page_count + 1)
    )
    log_context = let(
        corpus_prior, lambda probs: _context_log_prior(probs, languages, config)
    )
    posterior = _softmax(
        zip_with("log_text", log_context, lambda text, context: text + context)
    )

    def argmax_language(scores_col: str) -> Column:
        return element_at(
            languages, array_position(scores_col, array_max(scores_col)).cast("int")
        )

    scored_df = _add_group_sums(evidence_df, model).withColumn("posterior", posterior)
    return scored_df.select(
        *("page_id", "host", "declared"),
        when(has_text, argmax_language("log_text")).alias("text_language"),
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
    )


def _add_group_sums(evidence_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the text probabilities summed by host, domain, TLD and declared language. Null keys get null sums."""
    hosts_df = (
        evidence_df.dropna(subset="host")
        .groupBy("host")
        .agg(_sum_probabilities("belief", model).alias("host_sum"))
    )
    hosts_df = finish_stage(
        hosts_df.withColumns(
            {
                "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
                "suffix": _extract_tld("host"),
            }
        )
    )
    sums_df = hosts_df
    for level in ("domain", "suffix"):
        sums_df = lookup_join(
            sums_df,
            hosts_df.groupBy(level).agg(
                _sum_probabilities("host_sum", model).alias(f"{level}_sum")
            ),
            [level],
        )
    declared_df = evidence_df.groupBy("declared").agg(
        _sum_probabilities("belief", model).alias("declared_sum")
    )
    # Safe to broadcast: language codes have two or three letters, so there are fewer than 20,000 of them.
    return lookup_join(evidence_df, sums_df, ["host"], "left").join(
        broadcast(declared_df), "declared", "left"
    )


def _context_log_prior(
    corpus_prior: Column, languages: Column, config: PriorConfig
) -> Column:
    """Return log(P(declared | language) x P(language | host)) for each language, up to an additive constant."""

    def prior_from_hint(hint: Column) -> Column:
        def interpolate(base_prob: Column, language: Column) -> Column:
            return (1 - config.trust) * base_prob + when(
                language == hint, config.trust
            ).otherwise(0.0)

        return _normalize(zip_with(corpus_prior, languages, interpolate))

    def smooth(level: str, parent_prior: Column) -> Column:
        counts = _leave_one_out(coalesce(f"{level}_sum", "belief"))
        return _normalize(
            zip_with(
                counts, parent_prior, lambda count, prob: count + config.strength * prob
            )
        )

    tld_hints = (
        when(col("suffix") == tld, language)
        for tld, language in config.suffix_languages.items()
    )
    host_prior = smooth(
        "host",
        smooth(
            "domain", smooth("suffix", prior_from_hint(coalesce(*tld_hints, lit(""))))
        ),
    )
    declared_probs = smooth("declared", prior_from_hint(col("declared")))
    likelihood = zip_with(
        declared_probs,
        corpus_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    return zip_with(host_prior, likelihood, lambda prior, factor: log(prior * factor))


def _sum_probabilities(probs_col: str, model: LanguageModel) -> Column:
    return F.array(
        *(
            coalesce(F.sum(col(probs_col)[i]), lit(0.0))
            for i in range(len(model.languages))
        )
    )


def _leave_one_out(sums: Column) -> Column:
    return zip_with(
        sums, "belief", lambda total, page_prob: greatest(total - page_prob, lit(0.0))
    )


def _normalize(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        total = aggregate(array, lit(0.0), lambda acc, x: acc + x)
        return let(total, lambda divisor: transform(array, lambda x: x / divisor))

    return let(values, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(array: Column) -> Column:
        return let(
            array_max(array),
            lambda max_logit: transform(array, lambda x: exp(x - max_logit)),
        )

    return _normalize(let(logits, shifted_exp))


def _extract_host(url: Column) -> Column:
    host = regexp_extract(
        lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]{1,253})", 1
    )
    return nullif(rtrim(host, lit(".")), lit(""))


def _extract_tld(host_col: str) -> Column:
    return substring_index(host_col, ".", -1)


def _parse_pages(markup: pa.Array, model: LanguageModel) -> pa.StructArray:
    declared = pc.coalesce(
        *(
            pc.struct_field(pc.extract_regex(markup, pattern), "code")
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    stripped = pc.replace_substring_regex(markup.fill_null(""), _MARKUP_PATTERN, " ")
    texts = pa.array(map(html.unescape, stripped.to_pylist()), pa.large_string())
    fields = [
        pc.utf8_lower(declared),
        matrix_to_list_array(model.log_likelihoods(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["declared", "log_text"])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << _NGRAM_HASH_BITS, np.int64)
    )
    for batch in batches:
        for chunk in iter_slices(batch):
            for language in pc.unique(chunk["lang"]):
                trigrams, _ = _hash_trigrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                counts_by_language[language.as_py()] += np.bincount(
                    trigrams, minlength=1 << _NGRAM_HASH_BITS
                )
    for language, counts in counts_by_language.items():
        trigrams = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(trigrams)),
                "gram": trigrams,
                "count": counts[trigrams],
            }
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte of the lowercased texts, and per-text offsets."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_NON_LETTERS_TO_SPACE), np.uint8)
    padded = np.insert(letters, offsets, ord(" ")).astype(np.uint32)
    centres = np.flatnonzero(padded[1:-1] != ord(" "))
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[centres] * (
        GOLDEN_RATIO >> 32
    ) >> (32 - _NGRAM_HASH_BITS)
    return trigrams, np.searchsorted(centres, offsets + np.arange(len(offsets)))
