"""Fuzzy matching of contact and lead names and emails.

Both searches compare distinct values rather than records, and use hashed signatures as blocking
keys. Each candidate pair is then verified exactly against the full text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from leadledger.functions.rules import any_match, rule_flags
from leadledger.functions.text import ColumnOrName, column, email_local_part
from leadledger.operators.joins import lookup_join, tiled_join
from leadledger.operators.records import name_variant_columns
from leadledger.operators.relational import select_distinct, union_all
from leadledger.schemas import CONTACT_KEY, LEAD_KEY, PAIR_KEY
from leadledger.sources.workspace import materialize

# Names are hashed in chunks of this many characters to avoid rescanning a long name for every position.
_CHUNK_SIZE = 64

# Sets with more trigrams than this use single-trigram signatures, since they would generate too many pairs.
_MAX_PAIRED_TRIGRAMS = 64

_FLOAT_TOLERANCE = 1e-9


def near_miss_names(
    contacts: DataFrame, leads: DataFrame, min_length: int = 8
) -> DataFrame:
    """Find pairs that satisfy no match rule but whose lead name is at edit distance 1 from a contact name variant."""
    forms = contacts.select(
        "*", posexplode(array(*name_variant_columns())).alias("preference", "form")
    )
    forms = forms.filter(length("form") >= min_length).withColumn(
        "form_hash", xxhash64("business_id", "form")
    )
    named_leads = leads.filter(length("lead_name") >= min_length)
    named_leads = named_leads.withColumn(
        "name_hash", xxhash64("business_id", "lead_name")
    )

    candidate_hashes = materialize(
        _build_deletion_signatures(forms, "form", "form_hash", "form_cut")
        .hint("merge")
        .join(
            _build_deletion_signatures(
                named_leads, "lead_name", "name_hash", "name_cut"
            ),
            "signature",
        )
        .filter(
            "form_hash != name_hash AND (form_cut = name_cut OR form_cut = 0 OR name_cut = 0)"
        )
        .select("form_hash", "name_hash")
        .distinct()
    )
    candidate_contacts = materialize(
        lookup_join(forms, candidate_hashes, ["form_hash"])
    )
    return (
        tiled_join(candidate_contacts, named_leads, ["business_id", "name_hash"])
        .filter(
            (levenshtein("form", "lead_name", 1) == 1)
            & ~any_match(*rule_flags().values())
        )
        .groupBy(*PAIR_KEY, "lead_name")
        .agg(min_by("form", "preference").alias("contact_name"))
        .select(*PAIR_KEY, "contact_name", "lead_name")
    )


def _build_deletion_signatures(
    df: DataFrame, text: str, hash_col: str, position_col: str
) -> DataFrame:
    """Build a ``signature`` for each distinct text and for each of its single-character deletions.

    ``position_col`` holds the deleted position within the chunk, or 0 for the unmodified text. Two
    texts are one substitution apart if they are equal after deleting the same position, and one
    insertion apart if one equals the other with a character deleted.
    """
    suffix_expr = f"substr(text, offset + {_CHUNK_SIZE} + removed + 1)"
    edited_chunk_expr = (
        f"if({position_col} = 0, chunk, overlay(chunk, '', {position_col}, 1))"
    )
    return (
        df.select("business_id", hash_col, col(text).alias("text"))
        .distinct()
        .selectExpr("*", "explode(array(0, 1)) AS removed")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) - removed, {_CHUNK_SIZE})) AS offset",
        )
        .selectExpr(
            hash_col,
            "removed",
            f"xxhash64(business_id, offset, left(text, offset), {suffix_expr}) AS context",
            f"substr(text, offset + 1, {_CHUNK_SIZE} + removed) AS chunk",
        )
        .selectExpr(
            "*",
            f"explode(sequence(removed, removed * length(chunk))) AS {position_col}",
        )
        .selectExpr(
            hash_col,
            position_col,
            f"xxhash64(context, {edited_chunk_expr}) AS signature",
        )
    )


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct trigrams (three consecutive code points) of the text."""
    return array_distinct(regexp_extract_all(column(text), lit(r"(?s)(?=(...))."), 1))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity (intersection over union) of two arrays, or null if both are empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )


def similar_emails(
    contacts: DataFrame, leads: DataFrame, threshold: float = 0.7, min_length: int = 5
) -> DataFrame:
    """Find pairs with different emails whose local parts have a trigram ``similarity`` of at least ``threshold``.

    The result has no false positives or negatives. Prefix filtering requires candidates to share some
    of their rarest trigrams, so a substring common to thousands of addresses does not make them candidates.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")

    def extract_local_parts(
        records: DataFrame, key: Sequence[str], email_col: str
    ) -> DataFrame:
        local_parts = records.select(
            *key,
            col(email_col).alias("value"),
            email_local_part(email_col).alias("form"),
        )
        return local_parts.filter(length("form") >= max(min_length, 3))

    contact_emails = extract_local_parts(contacts, CONTACT_KEY, "contact_email")
    lead_emails = extract_local_parts(leads, LEAD_KEY, "lead_email")
    forms = materialize(_sort_trigrams_by_frequency(contact_emails, lead_emails))
    candidates = lookup_join(
        _candidates(forms, threshold),
        forms.select("form_id", "business_id", "form"),
        ["form_id"],
    )
    similar_forms = materialize(
        lookup_join(
            candidates,
            forms.selectExpr("form_id AS lead_form_id", "form AS lead_form"),
            ["lead_form_id"],
        )
        .select("business_id", "form", "lead_form")
        .withColumn(
            "similarity", jaccard_similarity(trigrams("form"), trigrams("lead_form"))
        )
        .filter(col("similarity") >= threshold)
    )
    matched_contacts = lookup_join(
        contact_emails, similar_forms, ["business_id", "form"]
    )
    return find_variant_pairs(
        matched_contacts.drop("form").withColumnRenamed("lead_form", "form"),
        lead_emails,
        "similarity",
    )


def find_variant_pairs(
    contact_values: DataFrame, lead_values: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Find contact-lead pairs that have the same ``form`` but a different ``value``.

    Contacts are joined to the distinct lead values before the leads themselves, so a common placeholder
    value never causes a join explosion of pairs that would only be filtered out.
    """
    lead_values = lead_values.withColumnRenamed("value", "lead_value")
    variant_key = ["business_id", "form", "lead_value"]
    contact_variants = lookup_join(
        contact_values,
        select_distinct(lead_values, variant_key),
        ["business_id", "form"],
    ).filter("value != lead_value")
    return tiled_join(materialize(contact_variants), lead_values, variant_key).select(
        *PAIR_KEY, *passthrough_cols
    )


def _sort_trigrams_by_frequency(
    contact_emails: DataFrame, lead_emails: DataFrame
) -> DataFrame:
    """Return each distinct form with its hashed trigrams in ``rarest``, sorted by ascending frequency.

    ``held`` flags forms that occur in contacts, and ``sent`` flags forms that occur in leads.
    """
    tagged_dfs = (
        df.select("business_id", "form", lit(df is contact_emails).alias("held"))
        for df in (contact_emails, lead_emails)
    )
    forms = materialize(
        union_all(tagged_dfs)
        .groupBy("business_id", "form")
        .agg(bool_or("held").alias("held"), bool_or(~col("held")).alias("sent"))
        .withColumn("form_id", monotonically_increasing_id())
    )
    grams = forms.select(
        "form_id", "business_id", explode(trigrams("form")).alias("gram")
    )
    grams = grams.select("form_id", xxhash64("business_id", "gram").alias("gram"))
    sorted_grams = sort_array(collect_list(struct("count", "gram")))["gram"].alias(
        "rarest"
    )
    grams_per_form = (
        lookup_join(grams, grams.groupBy("gram").count(), ["gram"])
        .groupBy("form_id")
        .agg(sorted_grams)
    )
    return forms.join(grams_per_form, "form_id")


def _candidates(forms: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of contact and lead forms that share a signature and pass the size and bitmap filters.

    Each bit that differs between two bitmaps implies a trigram that only one of the forms has.
    """
    contact_signatures = _build_prefix_signatures(forms.filter("held"), threshold)
    lead_signatures = _build_prefix_signatures(
        forms.filter("sent"), threshold
    ).selectExpr(
        "form_id AS lead_form_id",
        "size AS lead_size",
        "bitmap AS lead_bitmap",
        "NOT smaller AS smaller",
        "signature",
    )
    max_hamming_distance = (col("size") + col("lead_size")) * (
        (1 - threshold) / (1 + threshold)
    ) + _FLOAT_TOLERANCE
    return (
        tiled_join(contact_signatures, lead_signatures, ["signature", "smaller"])
        .filter("smaller = (size <= lead_size)")
        .filter(
            expr("greatest(bit_count(bitmap ^ lead_bitmap), abs(size - lead_size))")
            <= max_hamming_distance
        )
        .select("form_id", "lead_form_id")
        .distinct()
    )


def _build_prefix_signatures(forms: DataFrame, threshold: float) -> DataFrame:
    """Build prefix-filter signatures so that any two similar sets share one, with ``smaller`` true only for the smaller set.

    Two sets with ``overlap`` trigrams in common share at least one after dropping the ``overlap - 1``
    most frequent from each, and at least two if the prefixes are extended by one. The smaller set has
    a tighter overlap bound and so uses a shorter prefix (Xiao, Wang, Lin and Yu, "Efficient similarity
    joins for near duplicate detection", 2008). Trigram pairs are far more selective than single
    trigrams, so they are used unless the smaller set is very small or very large.
    """
    smaller_overlap_ratio = 2 * threshold / (1 + threshold)
    min_paired_size = int(1 / smaller_overlap_ratio + _FLOAT_TOLERANCE) + 1
    min_partner_size = (
        f"if(smaller, size, ceil(size * {threshold}D - {_FLOAT_TOLERANCE}D))"
    )
    use_pairs = (
        f"size >= {min_paired_size} AND {min_partner_size} <= {_MAX_PAIRED_TRIGRAMS}"
    )
    use_singles = (
        f"{min_partner_size} < {min_paired_size} OR size > {_MAX_PAIRED_TRIGRAMS}"
    )
    overlap = f"int(ceil(size * if(smaller, {smaller_overlap_ratio}D, {threshold}D) - {_FLOAT_TOLERANCE}D))"
    bitmap_expr = "aggregate(rarest, 0L, (bits, gram) -> bits ^ shiftleft(1L, int(gram & 63))) AS bitmap"
    return (
        forms.selectExpr("form_id", "rarest", "size(rarest) AS size", bitmap_expr)
        .selectExpr("*", "explode(array(true, false)) AS smaller")
        .selectExpr("*", "explode(array(0, 1)) AS paired")
        .filter(f"if(paired = 1, {use_pairs}, {use_singles})")
        .selectExpr("*", f"least(size - {overlap} + paired, size - 1) AS last")
        .selectExpr("*", "explode(sequence(0, last - paired)) AS one")
        .selectExpr(
            "*", "explode(sequence(one + paired, if(paired = 1, last, one))) AS other"
        )
        .selectExpr(
            "form_id",
            "size",
            "bitmap",
            "smaller",
            "xxhash64(rarest[one], rarest[other]) AS signature",
        )
    )
