import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, to_date

from leadledger.errors import InvalidKeyError
from leadledger.functions.rules import NumberRule
from leadledger.operators import assignment, identity, matching, pair_counts, similarity
from leadledger.operators.records import normalize_contacts, normalize_leads
from leadledger.operators.relational import conform_to_schema, union_all
from leadledger.operators.snapshot import SnapshotConfig, build_snapshot
from leadledger.queries.registry import QUERIES
from leadledger.reports import attribution, journeys, match_quality
from leadledger.schemas import CONTACTS_SCHEMA, FLAG_COLUMNS, LEADS_SCHEMA
from leadledger.settings import BROADCAST_KEYS
from leadledger.streaming.sales import LeadSalesJob
from tests import brute_force
from tests.support import (
    RUN_TIME,
    to_multiset,
    create_cleaned_dfs,
    day,
    collect_dicts,
    get_executed_plan,
    create_df,
    make_record,
    sources,
    tuples,
)


@pytest.mark.parametrize(
    "numbers", [NumberRule(), NumberRule(min_digits=3, trunk_prefix="1")], ids=str
)
def test_phone_join_keys_produce_each_matching_pair_exactly_once(spark, numbers):
    phone_numbers = [
        "".join(digits)
        for length in range(2, 8)
        for digits in itertools.product("014", repeat=length)
    ][:1500]
    records = [make_record(number, phone=number) for number in phone_numbers]
    matches_df = matching.find_rule_matches(
        *create_cleaned_dfs(spark, records, records), numbers=numbers
    ).select("contact_id", "lead_id")
    pairs = itertools.product(phone_numbers, repeat=2)
    assert tuples(matches_df) == Counter(
        pair for pair in pairs if brute_force.numbers_match(*pair, **vars(numbers))
    )


def test_long_values_are_compared_without_truncation(spark):
    digits = "1234567890" * 40
    note = "pasted note " * 400
    contacts = [make_record("c", phone="5" + digits, name=note + "a")]
    leads = [
        make_record("ends with it", phone="995" + digits),
        make_record("differs at the start", phone="6" + digits),
        make_record("same note", name=note + "a"),
        make_record("differs at the end", name=note + "b"),
    ]
    matches_df = matching.match_pairs(*create_cleaned_dfs(spark, contacts, leads))
    assert {row["lead_id"] for row in collect_dicts(matches_df)} == {
        "ends with it",
        "same note",
    }


def test_snapshot_matches_brute_force(spark, data_dir, tables):
    actual_df = QUERIES["union_branches"](spark, data_dir)
    assert to_multiset(collect_dicts(actual_df)) == to_multiset(
        brute_force.build_expected_snapshot(tables, RUN_TIME, tables["match_history"])
    )


@pytest.mark.parametrize("limit", [0, 100_000])
def test_lead_batch_is_broadcast_only_within_limit(spark, tables, settings, limit):
    input_dfs = create_cleaned_dfs(spark, tables["contacts"], tables["leads"])
    with settings({BROADCAST_KEYS.setting: limit}):
        matches_df = matching.match_lead_batch(*input_dfs, ["lead_type"])
    assert ("Broadcast" in get_executed_plan(matches_df)) == (limit > 0)
    assert tuples(matches_df) == tuples(
        matching.match_pairs(*input_dfs, lead_columns=["lead_type"])
    )


def test_snapshot_applies_only_configured_rules(spark):
    contacts = [make_record("c", email="a@x.example", name="Ann")]
    leads = [
        make_record("by name", name="Ann", created_at=day(-9)),
        make_record("by both", name="Ann", email="a@x.example"),
    ]
    actual_df = build_snapshot(
        sources(spark, contacts=contacts, leads=leads),
        RUN_TIME,
        model=SnapshotConfig(rules=("email",)),
    )
    expected = ("by both", True, True, False, False, False)
    assert tuples(
        actual_df.select("lead_id", "contact_lead_first_match", *FLAG_COLUMNS)
    ) == Counter([expected])


@pytest.mark.parametrize(
    "options", [{"rules": ()}, {"rules": ("fax",)}, {"carry": "all"}]
)
def test_snapshot_config_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        SnapshotConfig(**options)


@pytest.mark.parametrize(
    ("contacts", "leads", "table"),
    [
        (
            [make_record("c"), make_record("c", name="twin")],
            [make_record("l")],
            "contacts",
        ),
        ([make_record("c")], [make_record(None)], "leads"),
        ([make_record("c", business=None)], [make_record("l")], "contacts"),
        (
            [make_record("a|b", name="x"), make_record("a", name="y")],
            [make_record("c", name="x"), make_record("b|c", name="y")],
            "snapshot",
        ),
    ],
)
def test_rejects_null_and_duplicate_keys(spark, contacts, leads, table):
    with pytest.raises(InvalidKeyError, match=table):
        build_snapshot(sources(spark, contacts=contacts, leads=leads), RUN_TIME)


class TestOneValueSharedByAllRecords:
    """Check that a hot key's 900 million pairs are never materialized; these tests would not finish if they were."""

    RECORDS = 30_000

    @pytest.fixture
    def sides(self, spark):
        records_df = spark.range(self.RECORDS).selectExpr(
            "string(id) AS id",
            "'b' AS business_id",
            "'Unknown' AS name",
            "id || '@x.example' AS email",
        )
        return normalize_contacts(
            conform_to_schema(records_df, CONTACTS_SCHEMA)
        ), normalize_leads(conform_to_schema(records_df, LEADS_SCHEMA))

    def test_pair_counts(self, sides):
        counts_df = pair_counts.count_agreement_patterns(*sides).select(
            "contact_email_match", "contact_name_match", "pairs"
        )
        assert tuples(counts_df) == Counter(
            [(True, True, self.RECORDS), (False, True, self.RECORDS**2 - self.RECORDS)]
        )

    def test_first_leads(self, sides):
        assert tuples(
            matching.get_first_leads(*sides).groupBy("lead_id").count()
        ) == Counter([("0", self.RECORDS)])

    def test_rule_ablation(self, sides):
        ablation_df = match_quality.rule_ablation(*sides).filter(col("rule") == "name")
        assert tuples(ablation_df) == Counter(
            [("b", "name", self.RECORDS**2 - self.RECORDS, 0, self.RECORDS - 1)]
        )

    def test_assignment(self, spark, sides):
        empty_sales_df = create_df(
            spark, "business_id string, contact_id string, first_invoice_date date", []
        )
        agg_exprs = [
            "count_if(contact_id = lead_id)",
            "count(DISTINCT choice)",
            "max(choice)",
        ]
        assert (
            tuple(
                assignment.stable_assignment(*sides, empty_sales_df)
                .selectExpr(*agg_exprs)
                .first()
            )
            == (self.RECORDS,) * 3
        )

    @pytest.fixture
    def journey_inputs(self, sides):
        """Build 1,000 days of calls followed by 500 days of chats. A third of the contacts convert before the chats."""
        contacts_df, leads_df = sides
        created_at = expr(
            "timestamp'2020-01-01' + make_interval(0, 0, 0, int(lead_id) % 1500)"
        )
        lead_type = expr("if(int(lead_id) % 1500 < 1000, 'call', 'chat')")
        buyers_df = contacts_df.filter("int(contact_id) % 3 = 0")
        sales_df = buyers_df.selectExpr(
            "business_id", "contact_id", "date'2020-01-01' + 999 AS first_invoice_date"
        )
        return (
            contacts_df,
            leads_df.withColumns(
                {"lead_created_at": created_at, "lead_type": lead_type}
            ),
            sales_df,
        )

    def test_journeys(self, journey_inputs):
        touchpoints_df = journeys.build_touchpoints(*journey_inputs)
        buyer_count = self.RECORDS // 3
        expected_paths = [
            ("b", "call", buyer_count, buyer_count),
            ("b", "call > chat", 2 * buyer_count, 0),
        ]
        assert tuples(journeys.lead_paths(touchpoints_df)) == Counter(expected_paths)
        effects_df = journeys.markov_attribution(touchpoints_df).select(
            "lead_type", "removal_effect"
        )
        assert tuples(effects_df) == Counter([("call", 1.0), ("chat", 0.0)])

    def test_multi_touch_credit(self, journey_inputs):
        buyer_count = self.RECORDS // 3
        assert tuples(attribution.multi_touch_credit(*journey_inputs)) == Counter(
            [("b", "call", *[buyer_count] * 3)]
        )

    def test_sales_following_leads(self, spark, journey_inputs, tmp_path):
        contacts_df, leads_df, _ = journey_inputs
        job = LeadSalesJob(
            spark,
            str(tmp_path),
            contacts_df,
            create_df(spark, "businesses", [("b", "m")]),
            RUN_TIME,
        )
        sale_df = spark.sql(
            "SELECT 'm' AS business_mongo_id, '7' AS contact_id, date'2020-01-10' AS date"
        )
        job.apply(
            union_all(
                [leads_df.withColumn("lead_day", to_date("lead_created_at")), sale_df]
            ),
            0,
        )
        assert tuples(job.read().select("contact_id", "invoices")) == {
            ("7", 1): self.RECORDS // 150
        }

    def test_duplicates(self, sides):
        counts_df = (
            identity.find_duplicate_contacts(sides[0]).groupBy("other_id").count()
        )
        assert tuples(counts_df) == Counter([("0", self.RECORDS - 1), ("1", 1)])

    def test_equal_emails_are_not_similar(self, sides):
        shared_email = lit("nobody@x.example")
        contacts_df = sides[0].withColumn("contact_email", shared_email)
        leads_df = sides[1].withColumn("lead_email", shared_email)
        assert similarity.similar_emails(contacts_df, leads_df).count() == 0

    def test_clusters(self, sides):
        clusters_df = identity.build_identity_clusters(*sides).select(
            "cluster_id", "cluster_contacts", "cluster_leads"
        )
        assert tuples(clusters_df.distinct()) == Counter(
            [("0", self.RECORDS, self.RECORDS)]
        )


def test_matching_uses_equi_joins_without_python_udfs(spark, sample_dir):
    plan = get_executed_plan(QUERIES["match_pairs"](spark, sample_dir))
    assert "SortMergeJoin" in plan
    assert not any(
        node in plan
        for node in (
            "Cartesian",
            "NestedLoop",
            "Python",
            "Broadcast",
            "SinglePartition",
        )
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": 2000}):
        invoice_plan = get_executed_plan(
            QUERIES["first_invoice_dates"](spark, sample_dir)
        )
        email_plan = get_executed_plan(QUERIES["email_match"](spark, sample_dir))
    assert "LessThanOrEqual(updated_at" in invoice_plan and "In(status" in invoice_plan
    assert (
        "IsNull(deleted_at)" in email_plan
        and "ReadSchema: struct<id:string,business_id:string,email:string>"
        in email_plan
    )
