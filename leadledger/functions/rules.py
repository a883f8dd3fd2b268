"""The four match rules that determine whether a contact and a lead are the same person.

Each predicate takes normalized values and returns true or false, never null. The predicates evaluate
a single pair; ``operators.matching`` finds all pairs that satisfy them.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, endswith, length, lit, substr, when

from leadledger.functions.text import ColumnOrName, column, full_name
from leadledger.schemas import FLAG_COLUMNS, RULE_FLAGS


@dataclass(frozen=True)
class NumberRule:
    """Configuration for the phone and mobile match rules.

    Numbers shorter than ``min_digits`` never match. A contact number that starts with
    ``trunk_prefix`` is in national format, which drops its first digit after a country code.
    """

    min_digits: int = 5
    trunk_prefix: str = "04"

    def __post_init__(self) -> None:
        if self.min_digits < 2:
            raise ValueError(
                "min_digits must be at least 2, or dropping a digit would match every number"
            )
        if not (self.trunk_prefix.isascii() and self.trunk_prefix.isdigit()):
            raise ValueError(
                f"trunk_prefix must consist of digits, not {self.trunk_prefix!r}"
            )

    def usable(self, number: ColumnOrName) -> Column:
        """Return the number, or null if it is too short to match."""
        return when(length(number) >= self.min_digits, column(number))


DEFAULT_NUMBER_RULE = NumberRule()


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def drop_first_digit(number: ColumnOrName) -> Column:
    """Return the number without its first digit."""
    return substr(number, lit(2))


def email_match(contact_email: ColumnOrName, lead_email: ColumnOrName) -> Column:
    """Check whether the lead's email is non-empty and equals the contact's."""
    lead_col = column(lead_email)
    return is_true((lead_col != "") & (lead_col == column(contact_email)))


def name_match(
    name: ColumnOrName,
    first_name: ColumnOrName,
    last_name: ColumnOrName,
    lead_name: ColumnOrName,
) -> Column:
    """Check whether the lead's name is non-empty and equals the contact's display name or full name."""
    lead_col = column(lead_name)
    return is_true(
        (lead_col != "") & lead_col.isin(column(name), full_name(first_name, last_name))
    )


def suffix_match(
    left: ColumnOrName,
    right: ColumnOrName,
    number_rule: NumberRule = DEFAULT_NUMBER_RULE,
) -> Column:
    """Check whether both numbers meet the minimum length and one is a suffix of the other."""
    return is_true(
        _both_have_min_digits(left, right, number_rule)
        & (endswith(left, right) | endswith(right, left))
    )


def trunk_prefix_match(
    contact_number: ColumnOrName,
    lead_number: ColumnOrName,
    number_rule: NumberRule = DEFAULT_NUMBER_RULE,
) -> Column:
    """Check whether the contact's number is in national format and either number ends with the other minus its first digit.

    The rule is asymmetric because only the contact's number is checked for the prefix: contact
    0412345678 matches lead 61412345678, but not vice versa.
    """
    suffix_matches = endswith(lead_number, drop_first_digit(contact_number)) | endswith(
        contact_number, drop_first_digit(lead_number)
    )
    is_national = column(contact_number).startswith(number_rule.trunk_prefix)
    return is_true(
        _both_have_min_digits(contact_number, lead_number, number_rule)
        & is_national
        & suffix_matches
    )


def number_match(
    contact_number: ColumnOrName,
    lead_number: ColumnOrName,
    number_rule: NumberRule = DEFAULT_NUMBER_RULE,
) -> Column:
    """Check whether a contact's phone or mobile number matches the lead's single number by suffix or trunk prefix."""
    return suffix_match(contact_number, lead_number, number_rule) | trunk_prefix_match(
        contact_number, lead_number, number_rule
    )


def any_match(*flags: ColumnOrName) -> Column:
    """Check whether any of the flags is true. Defaults to the four rule flags."""
    return is_true(reduce(operator.or_, map(column, flags or FLAG_COLUMNS)))


def rule_flags(number_rule: NumberRule = DEFAULT_NUMBER_RULE) -> dict[str, Column]:
    """Return the four flag expressions by column name, for rows with normalized ``contact_*`` and ``lead_*`` columns."""
    return {
        RULE_FLAGS["email"]: email_match("contact_email", "lead_email"),
        RULE_FLAGS["phone"]: number_match("contact_phone", "lead_phone", number_rule),
        RULE_FLAGS["mobile"]: number_match("contact_mobile", "lead_phone", number_rule),
        RULE_FLAGS["name"]: name_match(
            "contact_name", "contact_first_name", "contact_last_name", "lead_name"
        ),
    }


def _both_have_min_digits(
    left: ColumnOrName, right: ColumnOrName, number_rule: NumberRule
) -> Column:
    return (length(left) >= number_rule.min_digits) & (
        length(right) >= number_rule.min_digits
    )
