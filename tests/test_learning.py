from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from leadledger.learning import conversion
from leadledger.learning.logistic import fit_logistic
from leadledger.learning.rule_weights import fit_mixture, estimate_rule_weights
from leadledger.operators.records import normalize_contacts, normalize_leads
from leadledger.operators.relational import conform_to_schema
from leadledger.queries import inputs, learning
from leadledger.schemas import (
    CONTACTS_SCHEMA,
    FLAG,
    FLAG_COLUMNS,
    LEADS_SCHEMA,
    LONG,
    columns,
)
from tests import brute_force
from tests.support import (
    RUN_TIME,
    to_multiset,
    collect_dicts,
    create_df,
    load_tables,
    write_tables,
)


def compute_roc_auc(scores, labels):
    ranks = pd.Series(list(scores)).rank().to_numpy()
    labels = np.array(list(labels), dtype=bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def index_by_key(records):
    return {(record["business_id"], record["id"]): record for record in records}


def pair_of(row):
    return row["business_id"], row["contact_id"], row["lead_id"]


def make_flag_counter(tables):
    """Return a function that counts the match rules satisfied by a row's contact-lead pair."""
    contacts = index_by_key(tables["contacts"])
    leads = index_by_key(tables["leads"])

    def count_flags(row):
        business_id, contact_id, lead_id = pair_of(row)
        return sum(
            brute_force.compute_rule_flags(
                contacts[business_id, contact_id], leads[business_id, lead_id]
            )
        )

    return count_flags


def test_logistic_regression_recovers_per_category_rates(spark):
    rows = (
        [("often", n < 900) for n in range(1000)]
        + [("rarely", n < 200) for n in range(1000)]
        + [("often", None)]
    )
    model = fit_logistic(
        create_df(spark, "level string, label boolean", rows),
        ["level"],
        "label",
        ridge=1e-6,
    )
    levels_df = create_df(spark, "level string", [("often",), ("rarely",), ("unseen",)])
    scores = dict(levels_df.select("level", model.score()).collect())
    assert (scores["often"], scores["rarely"]) == pytest.approx((0.9, 0.2))
    assert 0.2 < scores["unseen"] < 0.9


def test_empty_training_set_scores_one_half(spark):
    model = fit_logistic(
        create_df(spark, "level string, label boolean", []), ["level"], "label"
    )
    assert (
        create_df(spark, "level string", [("any",)]).select(model.score()).first()[0]
        == 0.5
    )


def test_match_scores_beat_flag_count_baseline_on_holdout(spark, large_sample_dir):
    tables = load_tables(large_sample_dir, ["contacts", "leads", "match_reviews"])
    labels_by_review = {
        review["review_id"]: review["same_person"] for review in tables["match_reviews"]
    }
    scored = collect_dicts(learning.learned_match_score(spark, large_sample_dir))
    labeled = [row for row in scored if labels_by_review[row["review_id"]] is not None]
    labels = [labels_by_review[row["review_id"]] for row in labeled]
    baseline_auc = compute_roc_auc(map(make_flag_counter(tables), labeled), labels)
    assert (
        compute_roc_auc((row["score"] for row in labeled), labels) > baseline_auc + 0.05
    )


def test_holdout_labels_do_not_leak_into_match_scores(
    spark, data_dir, tables, tmp_path
):
    reviews = tables["match_reviews"]
    holdout = [
        review for review in reviews if review["reviewed_at"] >= learning.REVIEW_CUTOFF
    ]
    flipped = [
        row | {"same_person": not row["same_person"]} if row in holdout else row
        for row in reviews
    ]
    scored = collect_dicts(learning.learned_match_score(spark, data_dir))
    rescored = collect_dicts(
        learning.learned_match_score(
            spark, write_tables(tmp_path, **tables | {"match_reviews": flipped})
        )
    )
    assert to_multiset(rescored) == to_multiset(scored)

    contacts = index_by_key(tables["contacts"])
    leads = index_by_key(tables["leads"])
    joinable_reviews = [
        row
        for row in holdout
        if pair_of(row)[:2] in contacts and pair_of(row)[::2] in leads
    ]
    assert Counter(row["review_id"] for row in scored) == Counter(
        row["review_id"] for row in joinable_reviews
    )
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_link_suggestions_are_new_and_have_high_holdout_precision(
    spark, large_sample_dir, tmp_path
):
    tables = load_tables(large_sample_dir, ["contacts", "leads", "match_reviews"])
    labeled = [
        review
        for review in tables["match_reviews"]
        if review["same_person"] is not None
    ]
    labeled.sort(key=lambda review: (review["reviewed_at"], review["review_id"]))
    training = labeled[: len(labeled) // 2]
    holdout = labeled[len(labeled) // 2 :]
    data_dir = write_tables(tmp_path, **tables | {"match_reviews": training})
    suggestions = collect_dicts(learning.learned_link_suggestions(spark, data_dir))

    suggested_pairs = set(map(pair_of, suggestions))
    latest_labels = {pair_of(review): review["same_person"] for review in training}
    assert len(suggested_pairs) == len(suggestions)
    assert not any(map(make_flag_counter(tables), suggestions))
    assert all(latest_labels.get(pair, True) for pair in suggested_pairs)

    holdout_labels = [
        review["same_person"]
        for review in holdout
        if pair_of(review) in suggested_pairs
    ]
    assert len(holdout_labels) >= 30
    assert np.mean(holdout_labels) >= 0.8


def test_conversion_labels_match_brute_force(spark, data_dir, tables):
    first_sales = brute_force.first_sales(tables, RUN_TIME)
    converted_keys = {
        (lead["business_id"], lead["id"])
        for contact, leads in brute_force.find_matches(tables)
        if (sale_date := first_sales.get((contact["business_id"], contact["id"])))
        for lead in leads
        if lead["created_at"]
        and 0 <= (sale_date - lead["created_at"].date()).days <= 90
    }
    eligible_leads = [
        lead
        for lead in tables["leads"]
        if lead["created_at"] and not lead["deleted_at"]
    ]
    holdout = index_by_key(
        lead for lead in eligible_leads if lead["created_at"] >= learning.LEAD_CUTOFF
    )
    scored = collect_dicts(learning.learned_lead_conversion(spark, data_dir))
    labels = Counter(
        (row["business_id"], row["lead_id"], row["converted"]) for row in scored
    )
    assert labels == Counter((*key, key in converted_keys) for key in holdout)
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_conversion_scores_beat_lead_type_baseline(spark, large_sample_dir):
    input_dfs = inputs.load_contacts_and_leads(spark, large_sample_dir)
    first_sales_df = inputs.first_sales(spark, large_sample_dir, RUN_TIME)
    leads_pdf = (
        conversion.add_conversion_label(*input_dfs, first_sales_df)
        .fillna({"lead_type": "none"})
        .toArrow()
        .to_pandas()
    )
    conversion_rates = (
        leads_pdf[leads_pdf.lead_created_at < learning.LEAD_CUTOFF]
        .groupby("lead_type")
        .converted.mean()
    )
    scored_pdf = leads_pdf.merge(
        learning.learned_lead_conversion(spark, large_sample_dir).toArrow().to_pandas()
    )
    # Exclude recent leads, whose outcomes are not yet final at the run time.
    mature_pdf = scored_pdf[
        scored_pdf.lead_created_at < datetime(2023, 11, 1, tzinfo=UTC)
    ]
    baseline_auc = compute_roc_auc(
        mature_pdf.lead_type.map(conversion_rates), mature_pdf.converted
    )
    assert compute_roc_auc(mature_pdf.score, mature_pdf.converted) > baseline_auc


def test_conversion_model_handles_high_cardinality_lead_types(spark):
    df = spark.range(24_000).selectExpr(
        "string(id) AS id",
        "'b' AS business_id",
        "id || '@' || pmod(hash(id, 1), 700) || '.example' AS email",
        "string(id % 400) AS type",
        "if(id < 16000, timestamp'2023-01-01', timestamp'2023-06-01') AS created_at",
    )
    buyers_df = df.where("pmod(hash(id), 500) < int(type)")
    sales_df = buyers_df.selectExpr(
        "business_id", "id AS contact_id", "date(created_at) AS first_invoice_date"
    )
    contacts_df = normalize_contacts(conform_to_schema(df, CONTACTS_SCHEMA))
    leads_df = normalize_leads(conform_to_schema(df, LEADS_SCHEMA))

    labeled_pdf = (
        conversion.add_conversion_label(contacts_df, leads_df, sales_df)
        .toArrow()
        .to_pandas()
    )
    conversion_rates = (
        labeled_pdf[labeled_pdf.lead_created_at < learning.LEAD_CUTOFF]
        .groupby("lead_type")
        .converted.mean()
    )
    scored_pdf = labeled_pdf.merge(
        conversion.score_holdout_leads(
            contacts_df, leads_df, sales_df, learning.LEAD_CUTOFF
        ).toPandas()
    )
    baseline_auc = compute_roc_auc(
        scored_pdf.lead_type.map(conversion_rates), scored_pdf.converted
    )
    assert (
        baseline_auc > 0.7
        and compute_roc_auc(scored_pdf.score, scored_pdf.converted)
        > baseline_auc - 0.01
    )


def test_fit_mixture_recovers_true_parameters():
    patterns = np.array(list(np.ndindex(2, 2, 2, 2)), dtype=float)
    true_probs = np.array([[0.7, 0.4, 0.5, 0.8], [0.001, 0.002, 0.001, 0.01]])
    counts = (
        1e12
        * np.array([0.01, 0.99])
        @ np.where(patterns, true_probs[:, None], 1 - true_probs[:, None]).prod(axis=2)
    )
    priors, fitted_probs = fit_mixture(patterns, counts)
    assert priors == pytest.approx([0.01, 0.99], rel=1e-4)
    assert fitted_probs == pytest.approx(true_probs, rel=1e-4)


def test_rule_weights_are_em_fixed_point_over_all_pairs(spark, data_dir, tables):
    pair_flags = [
        brute_force.compute_rule_flags(contact, lead)
        for contact, leads in brute_force.get_candidate_leads(tables)
        for lead in leads
    ]
    flags = np.array(pair_flags)
    weights_pdf = pd.DataFrame(
        collect_dicts(learning.learned_rule_weights(spark, data_dir))
    )
    (prior,), m, u = (
        set(weights_pdf.same_share),
        weights_pdf.m.to_numpy(),
        weights_pdf.u.to_numpy(),
    )

    posterior = prior * np.where(flags, m, 1 - m).prod(axis=1)
    posterior /= posterior + (1 - prior) * np.where(flags, u, 1 - u).prod(axis=1)
    assert list(weights_pdf.rule) == ["email", "phone", "mobile", "name"]
    assert 0.5 > prior == pytest.approx((posterior.sum() + 1) / (len(posterior) + 2))
    assert m == pytest.approx((posterior @ flags + 1) / (posterior.sum() + 2))
    assert u == pytest.approx(
        ((1 - posterior) @ flags + 1) / ((1 - posterior).sum() + 2)
    )
    assert weights_pdf.weight.to_numpy() == pytest.approx(np.log2(m / u))


def test_empty_input_returns_no_rule_weights(spark):
    assert (
        collect_dicts(
            estimate_rule_weights(
                create_df(
                    spark, columns(**dict.fromkeys(FLAG_COLUMNS, FLAG), pairs=LONG), []
                )
            )
        )
        == []
    )
