"""Check that approximate queries stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, time, timedelta

import pytest

from leadledger.queries import quality
from tests import brute_force
from tests.support import collect_dicts, load_tables


@pytest.fixture(params=["data_dir", "large_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_live_leads(data_dir):
    """Yield each non-deleted lead with a dict of its usable, normalized email, name and phone number."""
    for lead in load_tables(data_dir, ["leads"])["leads"]:
        phone_digits = brute_force.extract_digits(lead["phone"]) or ""
        values = {kind: brute_force.text(lead[kind]) for kind in ("email", "name")}
        values["number"] = phone_digits if len(phone_digits) >= 5 else None
        if lead["deleted_at"] is None:
            yield lead, {kind: value for kind, value in values.items() if value}


def test_approx_distinct_senders_within_relative_error(spark, folder):
    leads_by_period = defaultdict(list)
    for lead, values in load_live_leads(folder):
        for period in (
            "all",
            f"{lead['created_at']:%Y-%m}" if lead["created_at"] else "undated",
        ):
            leads_by_period[lead["business_id"], period].append(values)

    actual = collect_dicts(quality.approx_distinct_senders(spark, folder))
    assert Counter((row["business_id"], row["period"]) for row in actual) == Counter(
        leads_by_period.keys()
    )
    for row in actual:
        leads = leads_by_period[row["business_id"], row["period"]]
        assert row["leads"] == len(leads)
        for kind in ("email", "number"):
            exact_count = len({values[kind] for values in leads if kind in values})
            assert row[f"{kind}s"] == pytest.approx(exact_count, rel=0.03)


def test_approx_invoice_lag_within_rank_error(spark, folder):
    lags_by_business = defaultdict(list)
    for invoice in load_tables(folder, ["invoices"])["invoices"]:
        if invoice["date"] and invoice["updated_at"]:
            lag = invoice["updated_at"] - datetime.combine(invoice["date"], time(), UTC)
            lags_by_business[invoice["business_mongo_id"]].append(
                lag // timedelta(seconds=1)
            )

    actual = collect_dicts(quality.approx_invoice_lag(spark, folder))
    assert {row["business_mongo_id"]: row["invoices"] for row in actual} == {
        key: len(lags_by_business[key]) for key in lags_by_business
    }
    for row in actual:
        lags = lags_by_business[row["business_mongo_id"]]
        assert min(lags) <= row["p50"] <= row["p90"] <= row["p99"] <= max(lags)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                sum(lag < row[column] for lag in lags) / len(lags) <= quantile + 0.002
            )
            assert (
                sum(lag <= row[column] for lag in lags) / len(lags) >= quantile - 0.002
            )


def test_approx_frequent_lead_values_within_count_error(spark, folder):
    exact_counts = Counter(
        item for _, values in load_live_leads(folder) for item in values.items()
    )
    totals_by_kind = Counter(kind for kind, _ in exact_counts.elements())
    rows = collect_dicts(quality.approx_frequent_lead_values(spark, folder))
    estimates = {(row["kind"], row["value"]): row["leads"] for row in rows}

    assert len(estimates) == len(rows)
    assert {
        item
        for item, count in exact_counts.items()
        if count >= 0.002 * totals_by_kind[item[0]]
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.001 * totals_by_kind[item[0]]
        assert abs(estimate - exact_counts[item]) <= 0.0005 * totals_by_kind[item[0]]
