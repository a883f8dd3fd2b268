from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import collect_list

from leadledger.functions import keys, rules, text, times
from leadledger.operators.invoices import SaleRule, qualifying_invoices
from tests.odd_tables import BUSINESS_IDS
from tests.support import RUN_TIME, day, create_df, tuples


def check(spark, schema, expression, cases):
    """Assert the result of ``expression`` for each case, a tuple of input values followed by the expected value."""
    df = create_df(spark, schema, [case[:-1] for case in cases])
    assert tuples(df.withColumn("result", expression)) == Counter(cases)


def test_normalize_text_only_trims_spaces_and_lowercases(spark):
    cases = [
        ("  Ann  LEE ", "ann  lee"),
        ("\tAnn\n", "\tann\n"),
        ("\u00a0Ann", "\u00a0ann"),
        ("ÉMILE", "émile"),
        ("E\u0301MILE", "e\u0301mile"),
        ("ΟΔΟΣ", "οδος"),
        ("İI", "i\u0307i"),
        ("   ", ""),
        (None, None),
    ]
    check(spark, "raw string", text.normalize_text("raw"), cases)
    check(spark, "raw string", text.normalize_text(text.normalize_text("raw")), cases)


def test_normalize_phone_keeps_only_ascii_digits(spark):
    cases = [
        ("+61 (02) 98", "610298"),
        ("007", "007"),
        ("n/a", None),
        ("０４１", None),
        ("", None),
        (None, None),
    ]
    check(spark, "raw string", text.normalize_phone("raw"), cases)


def test_phone_number_matching(spark):
    cases = [
        ("0412345678", "0412345678", True),
        ("98765432", "0298765432", True),
        ("0298765432", "98765432", True),
        ("0298765432", "65432", True),
        ("0412345678", "61412345678", True),
        ("0412345678", "95678", True),
        ("61412345678", "0412345678", False),
        ("0298765432", "61298765432", False),
        ("0298765432", "95432", False),
        ("0412345678", "5678", False),
        ("0412345678", None, False),
        (None, None, False),
    ]
    check(
        spark,
        "contact string, lead string",
        rules.number_match("contact", "lead"),
        cases,
    )


def test_empty_emails_never_match(spark):
    cases = [
        ("a@x.example", "a@x.example", True),
        ("", "", False),
        (None, None, False),
        ("a@x.example", None, False),
    ]
    check(
        spark,
        "contact string, lead string",
        rules.email_match("contact", "lead"),
        cases,
    )


def test_name_match_accepts_name_or_first_and_last_name(spark):
    cases = [
        ("acme", "ann", "lee", "ann lee", True),
        ("acme", "ann", "lee", "acme", True),
        ("acme", None, "lee", "acme", True),
        (None, "ann", None, "ann", False),
        ("ann lee", None, None, "ann  lee", False),
        ("", None, None, "", False),
    ]
    schema = "name string, first string, last string, lead string"
    check(spark, schema, rules.name_match("name", "first", "last", "lead"), cases)


def test_any_match_treats_null_flags_as_false(spark):
    cases = [(None, None, False), (None, True, True), (False, None, False)]
    check(spark, "one boolean, other boolean", rules.any_match("one", "other"), cases)


@pytest.mark.parametrize(
    "options", [{"min_digits": 1}, {"trunk_prefix": "+61"}, {"trunk_prefix": ""}]
)
def test_number_rule_rejects_invalid_parameters(options):
    with pytest.raises(ValueError):
        rules.NumberRule(**options)


def test_surrogate_keys_are_stable(spark):
    cases = [
        ("x", "c1", "l1", "e7252a922e84357c82a8f3e18baa3fd2"),
        ("x", "c1", None, "1f149758dde976bc78553ec727e4910a"),
    ]
    check(
        spark, "a string, b string, c string", keys.surrogate_key("a", "b", "c"), cases
    )


def test_slugs_match_in_spark_and_python_and_are_unique_ignoring_case(spark):
    ids = [*BUSINESS_IDS, "plain_1", "plain_1\n", "x" * 64, "x" * 65]
    check(
        spark,
        "id string",
        keys.business_slug("id"),
        [(business_id, keys.slug_of(business_id)) for business_id in ids],
    )
    assert len({keys.slug_of(business_id).lower() for business_id in ids}) == len(ids)
    assert keys.slug_of("plain_1") == "plain_1"


def test_daily_run_cutoff_is_inclusive(spark, settings):
    cases = [
        (day(0, microseconds=-1), RUN_TIME),
        (RUN_TIME, RUN_TIME),
        (day(0, microseconds=1), day(1)),
        (day(-30_000), day(-30_000)),
    ]
    with settings({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        check(
            spark,
            "at timestamp",
            times.daily_run_timestamp(times.next_run_day("at")),
            cases,
        )
        check(
            spark,
            "at timestamp",
            times.utc_month("at"),
            [(day(0, hours=-13), date(2024, 2, 1))],
        )


def test_invoice_qualifies_when_any_sale_condition_matches(spark):
    cases = {
        "at the run time": (RUN_TIME, "paid", None, None),
        "voided but an invoice": (day(-1), "voided", "invoices", "other"),
        "a draft from a file": (day(-1), "draft", "quotes", "csv"),
        "a draft": (day(-1), "draft", "quotes", "other"),
        "upper case": (day(-1), "PAID", "quotes", "other"),
        "never updated": (None, "paid", "orders", "csv"),
        "updated later": (day(0, microseconds=1), "paid", "orders", "csv"),
    }
    schema = "label string, updated_at timestamp, status string, source string, integration string"
    invoices_df = create_df(
        spark, schema, [(label, *values) for label, values in cases.items()]
    )

    def get_qualifying_labels(*rule):
        return set(
            qualifying_invoices(invoices_df, RUN_TIME, *rule)
            .agg(collect_list("label"))
            .first()[0]
        )

    assert get_qualifying_labels() == {
        "at the run time",
        "voided but an invoice",
        "a draft from a file",
    }
    assert get_qualifying_labels(
        SaleRule(statuses=("PAID",), sources=(), integrations=())
    ) == {"upper case"}
