"""Generators for small edge-case tables. All values, including the malformed ones, are synthetic.

Values are sampled from small pools, so nulls, ties, duplicate values and boundary timestamps are common.
"""

import random
from datetime import UTC, date, datetime, timedelta

from leadledger.schemas import FIRST_MATCH_COLUMN, FLAG_COLUMNS
from tests import brute_force
from tests.support import RUN_TIME, day

# IDs that could be corrupted by type inference or by use in directory or table names.
BUSINESS_IDS = ["", "007", "7", "Shop", "shop", "a/b c=%'é"]

EMAILS = [
    None,
    None,
    "",
    " ",
    "ann@x.example",
    " ANN@x.example ",
    "ann@x.example\t",
    "bo@x.example",
    "no-at",
]
NAMES = [
    None,
    None,
    "",
    " ",
    "Ann Lee",
    "ann  lee",
    "ANN",
    "Émile Roux",
    "E\u0301mile Roux",
    "😀 Co",
    "Acme",
]
FIRST_NAMES = [None, "", " Ann", "Émile", "Bo"]
LAST_NAMES = [None, "", "Lee ", "Roux"]
PHONE_NUMBERS = [
    *[None] * 6,
    *[
        "",
        "n/a",
        "1234",
        "０４１２３４５６７８",
        "0412 345 678",
        "+61 412 345 678",
        "412345678",
        "95678",
        "45678",
    ],
    *[
        "(02) 9876 5432",
        "9876 5432",
        "61298765432",
        "65432",
        "04567",
        "94567",
        "7" * 70 + "98765432",
    ],
]
TYPES = [None, "call", "chat", "Call", "", "(none)", "start"]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    datetime(2022, 6, 30, 13, tzinfo=UTC),
    datetime(2023, 1, 1, tzinfo=UTC),
    *(day(-30, minutes=minutes) for minutes in (0, 30, 60, 91)),
    *(day(days, microseconds=micros) for days in (-3, -2, 0) for micros in (-1, 0, 1)),
    day(2),
]
DATES = [
    None,
    date(1970, 1, 1),
    date(2024, 1, 2),
    date(2024, 1, 29),
    date(2024, 2, 1),
    date(2024, 2, 2),
]
STORED_DATES = [
    *[
        None,
        "",
        "2021-02-30",
        "2021-03-04 00:00:00.000",
        "04/03/2021",
        "2021",
        "2021-3-4",
        " 2021-03-04",
    ],
    *["0000-01-01", "0001-01-01"],
]
STORED_TIMESTAMPS = [
    day(-2000),
    *TIMESTAMPS[2:4],
    day(-9),
    day(-9, microseconds=1),
    day(-7),
    day(-5),
]


def generate_tables(seed):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    mongo_ids = ["m1", "m1", "m2", "", None, "m3"]
    tables = {
        "businesses": [
            {"id": business_id, "mongo_id": mongo_id}
            for business_id, mongo_id in zip(BUSINESS_IDS, mongo_ids, strict=True)
        ],
        "contacts": [
            _generate_contact(rng, business_id, number)
            for business_id in [*BUSINESS_IDS, "gone"]
            for number in range(9)
        ],
        "leads": [
            _generate_lead(rng, business_id, number)
            for business_id in [*BUSINESS_IDS[1:], "", "new"]
            for number in range(9)
        ],
        "invoices": _with_duplicates(
            rng, [_generate_invoice(rng, mongo_ids) for _ in range(260)]
        ),
    }
    return tables | {
        "match_history": _generate_history(rng, tables),
        "contact_extracts": _with_duplicates(rng, _generate_extracts(rng)),
        "lead_feed": _with_duplicates(
            rng, [_generate_change(rng, -number) for number in range(1, 70)]
        ),
        "match_reviews": [_generate_review(rng, -number) for number in range(1, 30)],
    }


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _make_id(number):
    """Return an ID from the range shared by contacts and leads, whose lexicographic and numeric orders differ."""
    return str(number + 5)


def _generate_contact(rng, business_id, number):
    pools = {
        "email": EMAILS,
        "name": NAMES,
        "first_name": FIRST_NAMES,
        "last_name": LAST_NAMES,
    }
    pools |= {"phone": PHONE_NUMBERS, "mobile": PHONE_NUMBERS, "created_at": TIMESTAMPS}
    return {"id": _make_id(number), "business_id": business_id} | {
        column: rng.choice(pool) for column, pool in pools.items()
    }


def _generate_lead(rng, business_id, number):
    pools = {
        "email": EMAILS,
        "name": NAMES,
        "phone": PHONE_NUMBERS,
        "type": TYPES,
        "created_at": TIMESTAMPS,
    }
    pools["deleted_at"] = [None] * 60 + TIMESTAMPS
    return {"id": _make_id(number), "business_id": business_id} | {
        column: rng.choice(pool) for column, pool in pools.items()
    }


def _generate_invoice(rng, mongo_ids):
    return {
        "business_mongo_id": rng.choice([*mongo_ids, "unknown"]),
        "contact_id": rng.choice([None, "unknown", *map(_make_id, range(7))]),
        "date": rng.choices(DATES, [2, 1, 2, 4, 6, 6])[0],
        "updated_at": rng.choice(TIMESTAMPS + STORED_TIMESTAMPS),
        "status": rng.choice([None, "paid", "PAID", "voided", "open "]),
        "source": rng.choice([None, "orders", "quotes", "quotes"]),
        "integration": rng.choice([None, "csv", "shop", "shop"]),
    }


def _generate_history(rng, tables):
    """Generate versions of the current snapshot rows with random validity intervals.

    Only the last three businesses get multiple open versions of a row.
    """
    versions = []
    for row in brute_force.build_expected_snapshot(tables, RUN_TIME):
        for version_index in range(rng.randrange(5)):
            version = dict(
                row,
                valid_from=rng.choice(STORED_TIMESTAMPS),
                valid_to=rng.choice(STORED_TIMESTAMPS),
            )
            if version_index == 0 or (
                row["business_id"] in BUSINESS_IDS[3:] and rng.random() < 0.2
            ):
                version["valid_to"] = None
            if rng.random() < 0.4:
                version |= rng.choice(_generate_corruptions(rng, row))
            versions += [version] * (
                2 if version["valid_to"] and rng.random() < 0.1 else 1
            )
    return versions


def _generate_corruptions(rng, row):
    return [
        {
            rng.choice([FIRST_MATCH_COLUMN, *FLAG_COLUMNS]): rng.choice(
                [None, True, False]
            )
        },
        {
            "lead_id": rng.choice(["", _make_id(0), _make_id(1), _make_id(2)]),
            FIRST_MATCH_COLUMN: True,
            FLAG_COLUMNS[0]: True,
        },
        {"lead_id": None},
        {"lead_type": rng.choice(TYPES)},
        {"surrogate_id": row["surrogate_id"].upper()},
        {"first_invoice_date": rng.choice(STORED_DATES)},
        {"contact_email": rng.choice(EMAILS), "lead_phone": rng.choice(PHONE_NUMBERS)},
    ]


def _generate_extracts(rng):
    rows = []
    for business_id in BUSINESS_IDS[:4]:
        contacts = [_generate_contact(rng, business_id, number) for number in range(4)]
        for extract_day in sorted(rng.sample(range(2, 9), 5)):
            for contact in contacts:
                if rng.random() < 0.4:
                    contact[rng.choice(["email", "name"])] = rng.choice([None, "", "x"])
                if rng.random() < 0.75:
                    rows.append(contact | {"extract_date": date(2024, 2, extract_day)})
    return rows


def _generate_change(rng, change_id):
    changed_at = day(rng.randrange(3), hours=rng.randrange(2))
    delay = rng.choice(
        [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=1, microseconds=1),
            timedelta(days=2),
        ]
    )
    lead = _generate_lead(rng, rng.choice(BUSINESS_IDS), rng.randrange(6, 11))
    return {
        "change_id": change_id,
        **lead,
        "changed_at": changed_at,
        "arrived_at": changed_at + delay,
    }


def _generate_review(rng, review_id):
    return {
        "review_id": review_id,
        "business_id": rng.choice(BUSINESS_IDS),
        "contact_id": _make_id(rng.randrange(10)),
        "lead_id": _make_id(rng.randrange(10)),
        "same_person": rng.choice([None, True, False]),
        "reviewed_at": rng.choice([day(-200), day(-1)]),
    }
