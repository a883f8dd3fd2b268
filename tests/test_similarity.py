import random
from collections import Counter

import pytest

from leadledger.operators import similarity
from leadledger.queries.identity import approx_similar_emails, near_miss_names
from tests import brute_force
from tests.support import (
    create_cleaned_dfs,
    collect_dicts,
    make_record,
    tuples,
    write_tables,
)


def is_one_edit_apart(left, right):
    prefix_length = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def add_typos(rng, text, alphabet):
    """Return the text with up to two random edits, biased toward its ends and the hash chunk boundaries."""
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        position = min(
            rng.choice(
                [0, 63, 64, 65, 128, len(text) - 1, len(text), rng.randrange(len(text))]
            ),
            len(text),
        )
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_near_miss_names_matches_brute_force(spark, tables, tmp_path):
    rng, alphabet = random.Random(6), "ab😀é"
    names = [
        "".join(rng.choices(alphabet, k=length))
        for length in (7, 8, 8, 9, 20, 63, 64, 65, 128, 129, 3000)
    ]
    contacts = [
        make_record(f"{n}", name=add_typos(rng, name, alphabet))
        for n, name in enumerate(names * 4)
    ]
    contacts += [
        make_record(
            "both forms",
            name="ann leeson",
            first_name="Ann",
            last_name="Leesan",
            email="a@x.example",
        )
    ]
    leads = [
        make_record(f"{n}", name=add_typos(rng, name, alphabet))
        for n, name in enumerate(names * 25)
    ]
    leads += [
        make_record("typo", name="ann leesen"),
        make_record("swap", name="ann lesean"),
    ]
    leads += [make_record("matches anyway", name="ann leesen", email="a@x.example")]
    input_tables = {
        "contacts": tables["contacts"] + contacts,
        "leads": tables["leads"] + leads,
    }

    expected = []
    for contact, candidates in brute_force.get_candidate_leads(input_tables):
        for lead in candidates:
            name = brute_force.text(lead.get("name")) or ""
            variants = [
                variant
                for variant in brute_force.get_name_variants(contact)
                if min(len(variant), len(name)) >= 8
            ]
            near_misses = [
                variant for variant in variants if is_one_edit_apart(variant, name)
            ]
            if near_misses and not any(brute_force.compute_rule_flags(contact, lead)):
                expected.append(
                    (
                        contact["business_id"],
                        contact["id"],
                        lead["id"],
                        near_misses[0],
                        name,
                    )
                )
    assert ("b", "both forms", "typo", "ann leeson", "ann leesen") in expected
    assert tuples(
        near_miss_names(spark, write_tables(tmp_path, **input_tables))
    ) == Counter(expected)


@pytest.mark.parametrize("threshold", [0.7, 0.25])
def test_similar_emails_matches_brute_force(spark, tables, tmp_path, threshold):
    rng = random.Random(8)
    alphabet = "abcdefgh.😀\n"
    local_parts = [
        "".join(rng.choices(alphabet, k=rng.randrange(4, 100))) for _ in range(60)
    ] + ["aaaaa", "x" * 900]
    domains = ["@x.example", "@y.example", "@y@z", ""]
    contacts = [
        make_record(f"{n}", email=local_part + "@x.example")
        for n, local_part in enumerate(local_parts * 2)
    ]
    emails = [
        add_typos(rng, local_part, alphabet) + rng.choice(domains)
        for local_part in local_parts * 8
    ]
    leads = [make_record(f"{n}", email=email) for n, email in enumerate(emails)]
    input_tables = {
        "contacts": tables["contacts"] + contacts,
        "leads": tables["leads"] + leads,
    }

    def get_trigrams(email):
        local_part, separator, _ = (email or "").partition("@")
        return (
            {local_part[n : n + 3] for n in range(len(local_part) - 2)}
            if separator and len(local_part) >= 5
            else set()
        )

    expected = {}
    for contact, candidates in brute_force.get_candidate_leads(input_tables):
        for lead in candidates:
            contact_email = brute_force.text(contact["email"])
            lead_email = brute_force.text(lead["email"])
            jaccard = len(get_trigrams(contact_email) & get_trigrams(lead_email)) / max(
                len(get_trigrams(contact_email) | get_trigrams(lead_email)), 1
            )
            if contact_email != lead_email and jaccard >= threshold:
                expected[contact["business_id"], contact["id"], lead["id"], jaccard] = 1

    actual = tuples(
        approx_similar_emails(spark, write_tables(tmp_path, **input_tables), threshold)
    )
    assert len(expected) > 200
    assert actual == Counter(expected)


def generate_tagged_email_records(count, seed):
    tags = random.Random(seed).sample(range(10**8), count)
    return [
        make_record(str(tag), "busy", email=f"customer.enquiry+{tag:08}@x.example")
        for tag in tags
    ]


def test_common_email_prefix_yields_few_candidates_and_does_not_affect_other_businesses(
    spark, monkeypatch
):
    contacts = [make_record("c", email="annabel.leeson@x.example")]
    leads = [
        make_record(f"l{n}", email=f"annabel.leeson{'123456'[:n]}@y.example")
        for n in range(7)
    ]
    baseline = tuples(
        similarity.similar_emails(*create_cleaned_dfs(spark, contacts, leads))
    )

    candidate_dfs = []
    find_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    skewed_dfs = create_cleaned_dfs(
        spark,
        contacts + generate_tagged_email_records(20_000, 1),
        leads + generate_tagged_email_records(20_000, 2),
    )
    result_df = similarity.similar_emails(*skewed_dfs)
    assert (
        baseline.total() == 6
        and tuples(result_df.filter("business_id = 'b'")) == baseline
    )
    assert candidate_dfs[0].count() < 5 * (40_000 + result_df.count())


def test_similarity_searches_accept_empty_tables(spark):
    assert (
        collect_dicts(similarity.similar_emails(*create_cleaned_dfs(spark, [], [])))
        == []
    )
    assert (
        collect_dicts(similarity.near_miss_names(*create_cleaned_dfs(spark, [], [])))
        == []
    )


def test_similar_emails_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        similarity.similar_emails(*create_cleaned_dfs(spark, [], []), threshold=0)
