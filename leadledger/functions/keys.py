"""Surrogate keys and slugs derived from ids."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5, sha2, when

from leadledger.functions.text import ColumnOrName, column

KEY_SEPARATOR = "|"

_SAFE_ID_PATTERN = "[a-z][a-z0-9_]{0,63}"


def surrogate_key(*id_cols: ColumnOrName) -> Column:
    """Return the lowercase MD5 hex digest of the ids joined by ``|``, treating nulls as empty strings."""
    return md5(
        concat_ws(
            KEY_SEPARATOR,
            *(coalesce(column(id_col).cast("string"), lit("")) for id_col in id_cols),
        )
    )


def business_slug(business_id: ColumnOrName) -> Column:
    """Return a unique slug for the business id that is safe to use in directory and table names.

    A simple lowercase id is used as is. Any other id is hashed, because directory names do not
    preserve empty strings and table names do not preserve case.
    """
    business_id = column(business_id)
    hashed_id = concat(lit("0x"), sha2(business_id, 256))
    return when(business_id.rlike(rf"\A{_SAFE_ID_PATTERN}\z"), business_id).otherwise(
        hashed_id
    )


def slug_of(business_id: str) -> str:
    """Return the slug for a single id. Pure Python equivalent of :func:`business_slug`."""
    if re.fullmatch(_SAFE_ID_PATTERN, business_id):
        return business_id
    return "0x" + hashlib.sha256(business_id.encode()).hexdigest()
