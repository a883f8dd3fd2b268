"""Declared schemas and key columns of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()


def columns(base: StructType | None = None, /, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns, in order."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


def build_scd2_schema(base_schema: StructType) -> StructType:
    """Append the SCD Type 2 validity columns to ``base_schema``."""
    return columns(base_schema, valid_from=TIME, valid_to=TIME)


RECORD_KEY = ("business_id", "id")
CONTACT_KEY = ("business_id", "contact_id")
LEAD_KEY = ("business_id", "lead_id")
PAIR_KEY = ("business_id", "contact_id", "lead_id")

FIRST_MATCH_COLUMN = "contact_lead_first_match"
RULE_FLAGS = {
    "email": "contact_email_match",
    "phone": "contact_phone_match",
    "mobile": "contact_mobile_match",
    "name": "contact_name_match",
}
RULES = tuple(RULE_FLAGS)
FLAG_COLUMNS = tuple(RULE_FLAGS.values())

BUSINESSES_SCHEMA = columns(id=TEXT, mongo_id=TEXT)

CONTACTS_SCHEMA = columns(
    id=TEXT,
    business_id=TEXT,
    email=TEXT,
    name=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    phone=TEXT,
    mobile=TEXT,
    created_at=TIME,
)

LEADS_SCHEMA = columns(
    id=TEXT,
    business_id=TEXT,
    email=TEXT,
    name=TEXT,
    phone=TEXT,
    type=TEXT,
    created_at=TIME,
    deleted_at=TIME,
)

INVOICES_SCHEMA = columns(
    business_mongo_id=TEXT,
    contact_id=TEXT,
    date=DATE,
    updated_at=TIME,
    status=TEXT,
    source=TEXT,
    integration=TEXT,
)

CONTACT_EXTRACTS_SCHEMA = columns(CONTACTS_SCHEMA, extract_date=DATE)

LEAD_FEED_SCHEMA = columns(
    StructType([StructField("change_id", LONG), *LEADS_SCHEMA]),
    changed_at=TIME,
    arrived_at=TIME,
)

MATCH_REVIEWS_SCHEMA = columns(
    review_id=LONG,
    business_id=TEXT,
    contact_id=TEXT,
    lead_id=TEXT,
    same_person=FLAG,
    reviewed_at=TIME,
)

LINKS_SCHEMA = columns(
    business_id=TEXT, contact_id=TEXT, lead_id=TEXT, **dict.fromkeys(FLAG_COLUMNS, FLAG)
)

SNAPSHOT_SCHEMA = columns(
    business_id=TEXT,
    contact_id=TEXT,
    lead_id=TEXT,
    lead_type=TEXT,
    surrogate_id=TEXT,
    contact_email=TEXT,
    contact_phone=TEXT,
    contact_mobile=TEXT,
    contact_first_name=TEXT,
    contact_last_name=TEXT,
    contact_name=TEXT,
    lead_email=TEXT,
    lead_phone=TEXT,
    lead_name=TEXT,
    first_invoice_date=TEXT,
    contact_lead_first_match=FLAG,
    **dict.fromkeys(FLAG_COLUMNS, FLAG),
)

HISTORY_SCHEMA = build_scd2_schema(SNAPSHOT_SCHEMA)

TABLE_SCHEMAS = {
    "businesses": BUSINESSES_SCHEMA,
    "contacts": CONTACTS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "invoices": INVOICES_SCHEMA,
    "match_history": HISTORY_SCHEMA,
    "contact_extracts": CONTACT_EXTRACTS_SCHEMA,
    "lead_feed": LEAD_FEED_SCHEMA,
    "match_reviews": MATCH_REVIEWS_SCHEMA,
}
