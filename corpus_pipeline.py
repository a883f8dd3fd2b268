"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the data shuffled by the two deduplication stages. Each stage reads
the full output of the previous one and is materialized as Parquet in the shared directory before the
next starts. Every stage except the last preserves the document schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from leadledger.llm.near_duplicates import drop_near_duplicates
from leadledger.llm.packing import pack_pieces
from leadledger.llm.pieces import split_into_pieces
from leadledger.llm.quality import filter_quality
from leadledger.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    END_OF_DOCUMENT_ID,
    SEQUENCE_LENGTH,
    read_documents,
    tokenizer_path,
)
from leadledger.llm.secret_scan import redact_secrets
from leadledger.llm.stages import finish_stage
from leadledger.llm.substrings import remove_repeated_passages
from leadledger.sources.workspace import materialize_with_cleanup


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out non-prose documents. Null and empty texts fail the minimum length check."""
    return filter_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 20 or more words after their first occurrence. Preserves all rows and null texts."""
    return remove_repeated_passages(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials. Preserves all rows and null texts."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and sequence position. Null text is treated as an empty document."""
    pieces = split_into_pieces(
        docs, tokenizer_path(BYTE_LEVEL_TOKENIZER), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(
            partial(stage, spark, docs, sf_dir), finish_stage
        )
    return docs
