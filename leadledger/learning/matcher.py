"""Supervised matcher trained on manual reviews of whether a contact and a lead are the same person."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    exists,
    inline,
    length,
    levenshtein,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from leadledger.functions.rules import (
    DEFAULT_NUMBER_RULE,
    any_match,
    name_match,
    number_match,
    rule_flags,
)
from leadledger.functions.text import (
    ColumnOrName,
    full_name,
    email_local_part,
    null_if_empty,
)
from leadledger.functions.times import timestamp_literal, utc_day
from leadledger.learning.logistic import LogisticModel, fit_logistic
from leadledger.operators.joins import lookup_join
from leadledger.operators.records import name_variant_columns
from leadledger.operators.relational import union_all
from leadledger.operators.similarity import (
    jaccard_similarity,
    near_miss_names,
    similar_emails,
    trigrams,
    find_variant_pairs,
)
from leadledger.schemas import CONTACT_KEY, LEAD_KEY, PAIR_KEY
from leadledger.session import run_concurrently
from leadledger.sources.workspace import materialize

FEATURES = (
    "email_agreement",
    "name_agreement",
    "number_agreement",
    "name_in_email",
    "timing",
)

# Length of a phone number without its country and area codes.
_SUBSCRIBER_DIGITS = 8


def build_pair_features(
    pairs: DataFrame, contacts: DataFrame, leads: DataFrame
) -> DataFrame:
    """Join id pairs to their normalized records and add ``FEATURES``. Pairs missing either record are dropped."""
    token_cols = {
        "lead_words": _tokenize_name("lead_name"),
        "display_words": _tokenize_name("contact_name"),
        "personal_words": _tokenize_name(
            concat_ws(" ", "contact_first_name", "contact_last_name")
        ),
    }
    feature_exprs = (
        _email_agreement(),
        _name_agreement(),
        _number_agreement(),
        _name_in_email(),
        _lead_timing(),
    )
    return (
        lookup_join(lookup_join(pairs, contacts, CONTACT_KEY), leads, LEAD_KEY)
        .withColumns(token_cols)
        .withColumns(dict(zip(FEATURES, feature_exprs, strict=True)))
        .drop(*token_cols)
    )


def train(review_features: DataFrame) -> LogisticModel:
    """Fit the matcher on reviews processed by :func:`build_pair_features`, ignoring unlabeled ones."""
    return fit_logistic(
        review_features.filter("same_person IS NOT NULL"), FEATURES, "same_person"
    )


def score_holdout_reviews(
    reviews: DataFrame, contacts: DataFrame, leads: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on reviews before ``cutoff``, and return the ``score`` of each holdout review's pair."""
    review_features = build_pair_features(reviews, contacts, leads)
    is_train = col("reviewed_at") < timestamp_literal(cutoff)
    model = train(review_features.filter(is_train))
    return review_features.filter(~is_train).select(
        "review_id", *PAIR_KEY, model.score().alias("score")
    )


def suggest_links(
    model: LogisticModel,
    contacts: DataFrame,
    leads: DataFrame,
    reviews: DataFrame,
    min_score: float = 0.5,
) -> DataFrame:
    """Return pairs that match no rule but score at least ``min_score``, with the features that explain the score.

    Candidates are pairs with a fuzzy match on name, email or phone number. Pairs whose latest
    verdict was "not the same person" are excluded.
    """
    search_tasks = (
        partial(search_fn, contacts, leads)
        for search_fn in (near_miss_names, similar_emails, _find_fuzzy_candidates)
    )
    candidate_dfs = run_concurrently(contacts.sparkSession, *search_tasks)
    candidates = materialize(
        union_all(pairs.select(*PAIR_KEY) for pairs in candidate_dfs).distinct()
    )
    rejected_pairs = (
        reviews.filter("same_person IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(
            max_by("same_person", struct("reviewed_at", "review_id")).alias(
                "latest_verdict"
            )
        )
        .filter("NOT latest_verdict")
    )
    return (
        build_pair_features(
            candidates.join(rejected_pairs, list(PAIR_KEY), "left_anti"),
            contacts,
            leads,
        )
        .filter(~any_match(*rule_flags().values()))
        .select(*PAIR_KEY, model.score().alias("score"), *FEATURES)
        .filter(col("score") >= min_score)
    )


def _find_fuzzy_candidates(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Find pairs whose emails, full names or phone numbers differ but share a canonical form."""

    def explode_canonical_forms(
        df: DataFrame,
        key_cols: Sequence[str],
        email_col: str,
        name_cols: list[Column],
        *number_cols: str
    ) -> DataFrame:
        value_form_pairs = [
            (col(email_col), _canonicalize_email(email_col)),
            *(
                (
                    name,
                    when(
                        array_size(_tokenize_name(name)) > 1,
                        array_join(_tokenize_name(name), " "),
                    ),
                )
                for name in name_cols
            ),
            *((col(number), _subscriber_number(number)) for number in number_cols),
        ]
        structs = (
            struct(value.alias("value"), form.alias("form"))
            for value, form in value_form_pairs
        )
        return df.select(*key_cols, inline(array(*structs))).filter("form IS NOT NULL")

    return find_variant_pairs(
        explode_canonical_forms(
            contacts,
            CONTACT_KEY,
            "contact_email",
            name_variant_columns(),
            "contact_phone",
            "contact_mobile",
        ),
        explode_canonical_forms(
            leads, LEAD_KEY, "lead_email", [col("lead_name")], "lead_phone"
        ),
    )


def _tokenize_name(name: ColumnOrName) -> Column:
    """Split a name on any punctuation or whitespace, and return its distinct tokens in sorted order."""
    tokens = regexp_extract_all(coalesce(name, lit("")), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(tokens))


def _canonicalize_email(email_col: str) -> Column:
    """Remove whitespace from an email, and the ``+tag`` and dots from its local part."""
    return null_if_empty(regexp_replace(email_col, r"\+[^@]*(?=@)|\.(?=[^@]*@)|\s", ""))


def _subscriber_number(number_col: str) -> Column:
    return when(
        length(number_col) >= _SUBSCRIBER_DIGITS,
        F.right(number_col, lit(_SUBSCRIBER_DIGITS)),
    )


def _within_edit_distance(
    left: ColumnOrName, right: ColumnOrName, max_distance: int
) -> Column:
    return levenshtein(left, right, max_distance) >= 0


def _email_agreement() -> Column:
    similarity = jaccard_similarity(
        trigrams(email_local_part("contact_email")),
        trigrams(email_local_part("lead_email")),
    )
    return (
        when(
            concat(
                null_if_empty("contact_email"), null_if_empty("lead_email")
            ).isNull(),
            "missing",
        )
        .when(col("contact_email") == col("lead_email"), "equal")
        .when(
            (_canonicalize_email("contact_email") == _canonicalize_email("lead_email"))
            | (similarity >= 0.6),
            "similar",
        )
        .otherwise("different")
    )


def _name_agreement() -> Column:
    lead_tokens = col("lead_words")
    contact_tokens = array_union("display_words", "personal_words")
    contact_full_name = full_name("contact_first_name", "contact_last_name")
    return (
        when(
            (array_size(lead_tokens) == 0) | (array_size(contact_tokens) == 0),
            "missing",
        )
        .when(
            name_match(
                "contact_name", "contact_first_name", "contact_last_name", "lead_name"
            ),
            "equal",
        )
        .when(
            lead_tokens.isin(col("display_words"), col("personal_words")), "same_words"
        )
        .when(
            _within_edit_distance("lead_name", "contact_name", 1)
            | _within_edit_distance("lead_name", contact_full_name, 1),
            "typo",
        )
        .when(
            array_size(array_except(lead_tokens, contact_tokens)) == 0, "part_of_name"
        )
        .when(arrays_overlap(lead_tokens, contact_tokens), "common_word")
        .otherwise("different")
    )


def _number_agreement() -> Column:
    lead_number = _subscriber_number("lead_phone")
    contact_phone = _subscriber_number("contact_phone")
    contact_mobile = _subscriber_number("contact_mobile")
    usable_contact_number = coalesce(
        DEFAULT_NUMBER_RULE.usable("contact_phone"),
        DEFAULT_NUMBER_RULE.usable("contact_mobile"),
    )
    return (
        when(
            usable_contact_number.isNull()
            | DEFAULT_NUMBER_RULE.usable("lead_phone").isNull(),
            "missing",
        )
        .when(lead_number == contact_mobile, "same_mobile")
        .when(lead_number == contact_phone, "same_phone")
        .when(
            _within_edit_distance(lead_number, contact_mobile, 1)
            | _within_edit_distance(lead_number, contact_phone, 1),
            "typo",
        )
        .when(
            number_match("contact_phone", "lead_phone")
            | number_match("contact_mobile", "lead_phone"),
            "same_ending",
        )
        .otherwise("different")
    )


def _name_in_email() -> Column:
    """Check whether either record's email local part contains a name token (4+ characters) from the other."""

    def contains_token(email_col: str, tokens: ColumnOrName) -> Column:
        return exists(
            tokens,
            lambda token: (length(token) >= 4)
            & email_local_part(email_col).contains(token),
        )

    contact_tokens = array_union("display_words", "personal_words")
    return when(
        contains_token("contact_email", "lead_words")
        | contains_token("lead_email", contact_tokens),
        "yes",
    ).otherwise("no")


def _lead_timing() -> Column:
    """Bucket the lead's creation date relative to the contact's creation date."""
    days_before = datediff(utc_day("contact_created_at"), utc_day("lead_created_at"))
    return (
        when(days_before.isNull(), "unknown")
        .when(days_before < 0, "after")
        .when(days_before <= 14, "just_before")
        .when(days_before <= 60, "weeks_before")
        .otherwise("long_before")
    )
