"""Check that each query with a reference SQL statement matches it on the combined sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadledger.queries import sql
from leadledger.queries.registry import QUERIES
from tests.support import to_multiset, collect_dicts

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]

# Queries that use a different code path for hot keys or large groups.
SIZE_DEPENDENT_QUERIES = [
    "lead_order",
    "contact_first_invoice_order",
    "audit_validity_intervals",
    "history_compaction",
    "first_match_changes",
    "invoice_attribution_as_of",
    "lead_paths",
]

TIME_DEPENDENT_QUERIES = [
    "history_as_of",
    "history_daily_counts",
    "placeholder_resolution",
    "daily_replay",
]


@pytest.fixture(scope="module")
def computed():
    return {}


@pytest.fixture
def result(request, spark, data_dir, computed):
    """Return a function that looks up a query's result rows by query name.

    Small queries leave cores idle, so a test's first call runs all its selected cases in a thread pool and caches them.
    """
    test_func = request.function

    def get_rows(name):
        if test_func not in computed:
            query_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(4) as pool:
                computed[test_func] = {
                    query_name: pool.submit(run_query, query_name)
                    for query_name in query_names
                }
        return computed[test_func][name].result()

    def run_query(name):
        return collect_dicts(QUERIES[name](spark, data_dir))

    return get_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, duck, name):
    actual = result(name)
    expected = collect_dicts(duck.sql(sql.load_statement(name)))
    assert expected, "the tables do not exercise this query"
    assert to_multiset(actual) == to_multiset(expected)
    assert list(actual[0]) == list(expected[0])


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_skew_handling_matches_reference_sql(
    result, duck, tight_limits, many_slices, name
):
    assert to_multiset(result(name)) == to_multiset(
        collect_dicts(duck.sql(sql.load_statement(name)))
    )


@pytest.mark.parametrize("name", TIME_DEPENDENT_QUERIES)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    result, duck, settings, name
):
    with settings(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": False,
        }
    ):
        assert to_multiset(result(name)) == to_multiset(
            collect_dicts(duck.sql(sql.load_statement(name)))
        )
