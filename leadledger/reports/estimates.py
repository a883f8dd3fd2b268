"""Single-pass approximate statistics for leads and invoices. Only fixed-size sketches are shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    unix_seconds,
)

from leadledger.functions.times import midnight_epoch_seconds, utc_day
from leadledger.operators.records import explode_identifiers, lead_identifiers
from leadledger.operators.relational import total

# 2^14 registers give a standard error of 0.8%, and far less for small sets.
_HLL_PRECISION = 14

# The relative rank error of an approximate percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000

# Pre-aggregate sketches into this many groups so that no task receives a sketch from every upstream task.
_MERGE_GROUPS = 256


def estimate_distinct_senders(leads: DataFrame) -> DataFrame:
    """Count normalized leads and estimate distinct emails and phone numbers per business, by month and for "all"."""
    identifiers = dict(lead_identifiers())
    sender_cols = {"emails": identifiers["email"], "numbers": identifiers["number"]}
    month = coalesce(
        substring(utc_day("lead_created_at").cast("string"), 1, 7), lit("undated")
    )
    return (
        leads.groupBy("business_id", month.alias("month"))
        .agg(
            count("*").alias("leads"),
            *(
                hll_sketch_agg(value, _HLL_PRECISION).alias(name)
                for name, value in sender_cols.items()
            ),
        )
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("business_id", "period")
        .agg(
            total("leads"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sender_cols
            ),
        )
    )


def estimate_invoice_lag(invoices: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag in seconds from invoice date to last update, per business."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    lag_seconds = unix_seconds("updated_at") - midnight_epoch_seconds("date")
    return (
        invoices.filter("date IS NOT NULL AND updated_at IS NOT NULL")
        .groupBy("business_mongo_id")
        .agg(
            count("*").alias("invoices"),
            percentile_approx(
                lag_seconds, list(quantiles.values()), _PERCENTILE_ACCURACY
            ).alias("lags"),
        )
        .select(
            "business_mongo_id",
            "invoices",
            *(col("lags")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_frequent_lead_values(
    leads: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find emails, names and phone numbers occurring in at least ``min_share`` of the normalized leads with that field.

    The result includes every such value and excludes all values below ``min_share / 2``. The count
    error, as a share of those leads, is less than ``min_share / 4``.
    """
    # A sketch that tracks m values has a count error below 3.5 / m of its input rows.
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS frequent"
    return (
        explode_identifiers(leads, lead_identifiers())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("kind", "merge_group")
        .agg(
            count("*").alias("holders"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        )
        .groupBy("kind")
        .agg(total("holders"), expr(top_k_expr))
        .select("kind", "holders", inline("frequent").alias("value", "leads"))
        .filter(col("leads") >= col("holders") * (0.75 * min_share))
        .drop("holders")
    )
