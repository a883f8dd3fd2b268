"""Join keys that are equal if and only if a match rule is satisfied.

Comparing every contact with every lead is quadratic. Instead each record is exploded into a few
keys, such that a contact and a lead of the same business share *exactly one* key for each rule they
satisfy, and none otherwise. A join on the keys therefore has no false positives, and per-key counts
add up to pair counts.

Emails and names are used as keys directly. A phone number's keys are its suffixes, tagged with the
part of the lead's number that they must equal:

=========  =============================  ========================================================
tag        lead (index side)              contact (probe side)
=========  =============================  ========================================================
``tail``   every proper suffix            its number, minus the first digit if in national format
``whole``  its number                     every suffix, if not in national format
``rest``   its number minus first digit   every suffix shorter by two or more, if in national format
=========  =============================  ========================================================

All keys of a number end in the same few digits. Values can therefore be partitioned by that suffix,
their *stem*, and exploded into keys afterwards, which shuffles a number once instead of once per suffix.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from leadledger.functions.rules import DEFAULT_NUMBER_RULE, NumberRule
from leadledger.operators.joins import lookup_join
from leadledger.operators.records import NAME_VARIANT_EXPRS
from leadledger.schemas import RULE_FLAGS, RULES

# The key comes first because sorts are fastest when the leading column has few ties.
MATCH_KEY = ("key", "business_id")

# A set of rules is stored as a bitmask.
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}

_IS_NUMBER_RULE_SQL = f"rule IN ({RULE_BITS['phone']}, {RULE_BITS['mobile']})"

# Key tags, as SQL literals.
_EMAIL = "'e'"
_NAME = "'n'"
_TAIL = "'t'"
_WHOLE = "'w'"
_REST = "'r'"

# Longer keys are replaced by their SHA-256 hash. Otherwise a pasted list of n digits would shuffle n * n bytes.
_MAX_PLAIN_KEY_LENGTH = 63


class _SuffixKeySql(NamedTuple):
    """SQL expressions for the suffix keys formed by dropping ``fewest`` to ``most`` leading characters of ``text``."""

    tag: str
    text: str
    fewest: str = "0"
    most: str = "0"
    rules: int = 0


def contact_keys(
    contacts: DataFrame,
    *keep_columns: str,
    rules: Collection[str] = RULES,
    numbers: NumberRule = DEFAULT_NUMBER_RULE,
) -> DataFrame:
    """Return one row per match key of each cleaned contact: ``business_id``, ``keep_columns``, ``rules`` and ``key``.

    The ``rules`` column holds the bit of the rule that a lead with this key satisfies.
    """
    specs_by_rule = {
        "email": [_SuffixKeySql(_EMAIL, "nullif(contact_email, '')")],
        "phone": _probe_suffix_specs("contact_phone", numbers),
        "mobile": _probe_suffix_specs("contact_mobile", numbers),
        "name": [_SuffixKeySql(_NAME, variant) for variant in NAME_VARIANT_EXPRS],
    }
    specs = [
        spec._replace(rules=RULE_BITS[rule])
        for rule in RULES
        if rule in rules
        for spec in specs_by_rule[rule]
    ]
    return _explode_suffix_keys(contacts, specs, [*keep_columns, "rules"])


def lead_keys(
    leads: DataFrame,
    *keep_columns: str,
    rules: Collection[str] = RULES,
    numbers: NumberRule = DEFAULT_NUMBER_RULE,
) -> DataFrame:
    """Return one row per match key of each cleaned lead: ``business_id``, ``keep_columns`` and ``key``."""
    specs = (
        _index_suffix_specs("lead_phone", numbers)
        if "phone" in rules or "mobile" in rules
        else []
    )
    if "email" in rules:
        specs.append(_SuffixKeySql(_EMAIL, "nullif(lead_email, '')"))
    if "name" in rules:
        specs.append(_SuffixKeySql(_NAME, "nullif(lead_name, '')"))
    return _explode_suffix_keys(leads, specs, keep_columns)


def contact_values(
    contacts: DataFrame,
    *keep_columns: str,
    rules: Collection[str] = RULES,
    numbers: NumberRule = DEFAULT_NUMBER_RULE,
) -> DataFrame:
    """Return one row per valid match value of each cleaned contact, with ``keep_columns`` in the struct ``contact``.

    The other columns are ``business_id``, ``rule`` (its bit), ``value``, and ``stem``, a blocking key that
    is equal for all values that share a match key.
    """
    exprs_by_rule = {
        "email": ["nullif(contact_email, '')"],
        "phone": ["contact_phone"],
        "mobile": ["contact_mobile"],
    }
    exprs_by_rule["name"] = NAME_VARIANT_EXPRS
    value_exprs = [
        (rule, expr) for rule in RULES if rule in rules for expr in exprs_by_rule[rule]
    ]
    return _explode_match_values(
        contacts, value_exprs, struct(*keep_columns).alias("contact"), numbers
    )


def get_lead_match_values(
    leads: DataFrame,
    *keep_columns: str,
    rules: Collection[str] = RULES,
    numbers: NumberRule = DEFAULT_NUMBER_RULE,
) -> DataFrame:
    """Return the equivalent of :func:`contact_values` for cleaned leads, with ``keep_columns`` in the struct ``lead``."""
    expr_by_rule = {
        "email": "nullif(lead_email, '')",
        "phone": "lead_phone",
        "name": "nullif(lead_name, '')",
    }
    lead_rules = {"phone" if rule == "mobile" else rule for rule in rules}
    value_exprs = [
        (rule, expr) for rule, expr in expr_by_rule.items() if rule in lead_rules
    ]
    return _explode_match_values(
        leads, value_exprs, struct(*keep_columns).alias("lead"), numbers
    )


def build_match_keys(
    values: DataFrame, *keep_columns: str, numbers: NumberRule = DEFAULT_NUMBER_RULE
) -> DataFrame:
    """Explode a union of contact and lead values into one row per key, with ``contact``, ``lead`` and ``keep_columns``."""

    def value_if(condition: str) -> str:
        return f"if({condition}, value, NULL)"

    specs = [
        _SuffixKeySql(
            f"if(rule = {RULE_BITS['email']}, {_EMAIL}, {_NAME})",
            value_if(f"NOT {_IS_NUMBER_RULE_SQL}"),
        ),
        *_probe_suffix_specs(
            value_if(f"{_IS_NUMBER_RULE_SQL} AND lead IS NULL"), numbers
        ),
        *_index_suffix_specs(
            value_if(f"{_IS_NUMBER_RULE_SQL} AND contact IS NULL"), numbers
        ),
    ]
    return _explode_suffix_keys(values, specs, ["contact", "lead", *keep_columns])


def build_contact_number_keys(
    df: DataFrame, number_column: str, *keep_columns: str
) -> DataFrame:
    """Build the match keys for a column of contact phone numbers."""
    return _explode_suffix_keys(
        df, _probe_suffix_specs(number_column, DEFAULT_NUMBER_RULE), keep_columns
    )


def build_lead_number_keys(
    df: DataFrame, number_column: str, *keep_columns: str
) -> DataFrame:
    """Build the match keys for a column of lead phone numbers."""
    return _explode_suffix_keys(
        df, _index_suffix_specs(number_column, DEFAULT_NUMBER_RULE), keep_columns
    )


def join_on_match_keys(
    keys: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join match keys to a table with few rows per key. Neither side is broadcast, as Spark underestimates both sizes."""
    return lookup_join(keys.hint("merge"), lookup, MATCH_KEY, how)


def has_rule(rule: str) -> Column:
    """Return whether the given rule's bit is set in the ``rules`` bitmask."""
    return F.expr(f"rules & {RULE_BITS[rule]} != 0")


def rule_flag_columns() -> list[Column]:
    """Decode the ``rules`` bitmask into the four boolean rule flags."""
    return [has_rule(rule).alias(flag) for rule, flag in RULE_FLAGS.items()]


def _explode_match_values(
    records: DataFrame,
    value_exprs: list[tuple[str, str]],
    record_struct: Column,
    numbers: NumberRule,
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({RULE_BITS[rule]} AS rule, {expr} AS value)"
        for rule, expr in value_exprs
    )
    stem_expr = (
        f"if({_IS_NUMBER_RULE_SQL}, right(value, {numbers.min_digits - 1}), value)"
    )
    return (
        records.filter("business_id IS NOT NULL")
        .select("business_id", record_struct, F.expr(f"inline(array({structs_sql}))"))
        .filter(
            f"value IS NOT NULL AND (NOT {_IS_NUMBER_RULE_SQL} OR length(value) >= {numbers.min_digits})"
        )
        .selectExpr("*", f"xxhash64(business_id, {stem_expr}) AS stem")
    )


def _probe_suffix_specs(number_expr: str, numbers: NumberRule) -> list[_SuffixKeySql]:
    valid_number = (
        f"if(length({number_expr}) >= {numbers.min_digits}, {number_expr}, NULL)"
    )
    is_national = f"startswith({number_expr}, '{numbers.trunk_prefix}')"
    trunk_length = f"int({is_national})"
    extra_digits = f"length({number_expr}) - {numbers.min_digits}"
    return [
        _SuffixKeySql(_TAIL, valid_number, trunk_length, trunk_length),
        _SuffixKeySql(
            f"if({is_national}, {_REST}, {_WHOLE})",
            valid_number,
            f"2 * {trunk_length}",
            f"{extra_digits} + {trunk_length}",
        ),
    ]


def _index_suffix_specs(number_expr: str, numbers: NumberRule) -> list[_SuffixKeySql]:
    valid_number = (
        f"if(length({number_expr}) >= {numbers.min_digits}, {number_expr}, NULL)"
    )
    return [
        _SuffixKeySql(
            _TAIL,
            valid_number,
            "1",
            f"length({number_expr}) - {numbers.min_digits - 1}",
        ),
        _SuffixKeySql(_WHOLE, valid_number),
        _SuffixKeySql(_REST, valid_number, "1", "1"),
    ]


def _explode_suffix_keys(
    records: DataFrame, wanted: list[_SuffixKeySql], keep_columns: Collection[str]
) -> DataFrame:
    # Use two generators instead of transform(), which does not support whole-stage code generation.
    structs_sql = ", ".join(f"struct({', '.join(map(str, spec))})" for spec in wanted)
    # Written so that Spark infers the key is non-nullable. Otherwise each join would recompute it in a null filter.
    key_expr = f"coalesce(if(octet_length(key) > {_MAX_PLAIN_KEY_LENGTH}, sha2(key, 256), NULL), key) AS key"
    return (
        records.selectExpr(
            "*", f"inline(array({structs_sql})) AS (_tag, _text, _fewest, _most, rules)"
        )
        .filter("_text IS NOT NULL AND _fewest <= _most")
        .selectExpr("*", "explode(sequence(_fewest, _most)) AS _dropped")
        .selectExpr(
            "business_id",
            *keep_columns,
            "concat_ws('', _tag, substr(_text, _dropped + 1)) AS key",
        )
        .selectExpr("business_id", *keep_columns, key_expr)
    )
