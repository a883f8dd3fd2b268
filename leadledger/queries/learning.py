"""Queries that train a model and apply it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger.learning import conversion, matcher
from leadledger.learning.rule_weights import estimate_rule_weights
from leadledger.operators.pair_counts import count_agreement_patterns
from leadledger.queries import inputs
from leadledger.queries.inputs import RUN_TIME, load_contacts_and_leads
from leadledger.sources.tables import read_table

REVIEW_CUTOFF = datetime(2023, 10, 1, tzinfo=UTC)
LEAD_CUTOFF = datetime(2023, 5, 1, tzinfo=UTC)


def learned_match_score(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Train a match probability model on manual reviews before ``cutoff`` and score the holdout reviews."""
    contacts = inputs.load_normalized_contacts(spark, data_dir)
    leads = inputs.load_all_normalized_leads(spark, data_dir)
    return matcher.score_holdout_reviews(
        read_table(spark, data_dir, "match_reviews"), contacts, leads, cutoff
    )


def learned_link_suggestions(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Train on all manual reviews and suggest links to active leads that the four match rules miss."""
    contacts, leads = load_contacts_and_leads(spark, data_dir)
    reviews = read_table(spark, data_dir, "match_reviews")
    model = matcher.train(
        matcher.build_pair_features(
            reviews, contacts, inputs.load_all_normalized_leads(spark, data_dir)
        )
    )
    return matcher.suggest_links(model, contacts, leads, reviews, min_score)


def learned_lead_conversion(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    cutoff: datetime = LEAD_CUTOFF,
) -> DataFrame:
    """Train on leads before ``cutoff`` to predict a first sale within 90 days, and score the holdout leads."""
    first_sales = inputs.first_sales(spark, data_dir, run_time)
    return conversion.score_holdout_leads(
        *load_contacts_and_leads(spark, data_dir), first_sales, cutoff
    )


def learned_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a match weight for each of the four rules from unlabeled pairs."""
    return estimate_rule_weights(
        count_agreement_patterns(*load_contacts_and_leads(spark, data_dir))
    )
