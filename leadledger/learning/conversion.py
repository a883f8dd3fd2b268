"""Conversion model that predicts from a lead's own attributes whether it will result in a first sale."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    greatest,
    least,
    length,
    lit,
    struct,
    substring_index,
    when,
)

from leadledger.functions.rules import DEFAULT_NUMBER_RULE, is_true
from leadledger.functions.text import null_if_empty
from leadledger.functions.times import timestamp_literal, utc_day
from leadledger.learning.logistic import fit_logistic
from leadledger.operators.joins import lookup_join
from leadledger.operators.match_keys import (
    MATCH_KEY,
    contact_keys,
    join_on_match_keys,
    lead_keys,
)
from leadledger.schemas import CONTACT_KEY, LEAD_KEY
from leadledger.sources.workspace import materialize

# Prior weight for each free-text feature, as a pseudo-count of leads that convert at the expected rate.
_SMOOTHING_WEIGHTS = {"channel": 10.0, "email_domain": 200.0}


def add_conversion_label(
    contacts: DataFrame, leads: DataFrame, first_sales: DataFrame, within_days: int = 90
) -> DataFrame:
    """Add ``converted``: whether a matching contact's first sale was 0 to ``within_days`` days after the lead."""
    contact_match_keys = contact_keys(
        contacts.join(first_sales.dropna(), list(CONTACT_KEY)), "first_invoice_date"
    )
    # Each key's set has at most one entry per date, regardless of how many contacts share the key.
    sale_dates_by_key = contact_match_keys.groupBy(*MATCH_KEY).agg(
        collect_set("first_invoice_date").alias("sale_days")
    )
    lead_match_keys = lead_keys(
        leads.withColumn("lead_day", utc_day("lead_created_at")), "lead_id", "lead_day"
    )
    converted_leads = (
        join_on_match_keys(lead_match_keys, sale_dates_by_key)
        .filter(
            exists(
                "sale_days",
                lambda sale_date: datediff(sale_date, "lead_day").between(
                    0, within_days
                ),
            )
        )
        .select(*LEAD_KEY, lit(True).alias("converted"))
        .distinct()
    )
    return leads.join(converted_leads, list(LEAD_KEY), "left").withColumn(
        "converted", is_true("converted")
    )


def score_holdout_leads(
    contacts: DataFrame, leads: DataFrame, first_sales: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on leads created before ``cutoff``, and return the label and ``score`` of each holdout lead.

    A small logistic regression on field completeness provides the baseline score. The log-odds are then
    adjusted per channel and email domain, at any cardinality, based on observed versus expected conversions.
    """
    labeled_leads = add_conversion_label(
        contacts, leads.filter("lead_created_at IS NOT NULL"), first_sales
    )
    completeness_features = _completeness_features()
    features_df = materialize(
        labeled_leads.select(
            *LEAD_KEY,
            "converted",
            (col("lead_created_at") < timestamp_literal(cutoff)).alias("earlier"),
            # Wrap in a struct so that null is treated as a regular category.
            struct("lead_type").alias("channel"),
            struct(
                substring_index(null_if_empty("lead_email"), "@", -1).alias("domain")
            ).alias("email_domain"),
            *(expr.alias(name) for name, expr in completeness_features.items()),
        )
    )
    model = fit_logistic(
        features_df.filter("earlier"),
        list(completeness_features),
        "converted",
        ridge=4.0,
    )
    scored_df = features_df.withColumn("score", model.score())
    for feature, prior_weight in _SMOOTHING_WEIGHTS.items():
        scored_df = _adjust_odds_by_feature(scored_df, feature, prior_weight)
    return scored_df.filter("NOT earlier").select(*LEAD_KEY, "converted", "score")


def _completeness_features() -> dict[str, Column]:
    name = null_if_empty("lead_name")
    number = DEFAULT_NUMBER_RULE.usable("lead_phone")
    return {
        "name_given": when(name.isNull(), "none")
        .when(name.contains(" "), "full")
        .otherwise("one_word"),
        "number_given": when(number.isNull(), "none")
        .when(length(number) >= 8, "full")
        .otherwise("short"),
    }


def _adjust_odds_by_feature(
    scored_df: DataFrame, feature: str, prior_weight: float
) -> DataFrame:
    """Multiply each score's odds by its category's smoothed observed-to-expected odds ratio in the training set."""

    def odds(probability: Column) -> Column:
        return probability / (1 - probability)

    # Average as decimals: their sum is order-independent, so reruns are deterministic.
    clipped_score = greatest(least("score", lit(1 - 1e-9)), lit(1e-9))
    expected_rate = avg(clipped_score.cast("decimal(16, 15)")).cast("double")
    smoothed_rate = (count_if("converted") + prior_weight * expected_rate) / (
        count("*") + prior_weight
    )
    odds_ratios = (
        scored_df.filter("earlier")
        .groupBy(feature)
        .agg((odds(smoothed_rate) / odds(expected_rate)).alias("factor"))
    )
    adjusted_odds = odds(clipped_score) * coalesce("factor", lit(1.0))
    return (
        lookup_join(scored_df, odds_ratios, [feature], "left")
        .withColumn("score", adjusted_odds / (1 + adjusted_odds))
        .drop("factor")
    )
