"""Predefined corpus jobs. Each takes a SparkSession and a Parquet directory, and processes its tables in full.

For operators with large output, the query returns counts and digests instead, which are cheap to
store and to compare between runs. Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    avg,
    broadcast,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from leadledger.llm import sentence_pieces, toxicity
from leadledger.llm.columns import split_words
from leadledger.llm.language import LanguageModel, identify_languages
from leadledger.llm.near_duplicates import cluster_near_duplicates
from leadledger.llm.neighbours import find_nearest_neighbours
from leadledger.llm.packing import pack_pieces
from leadledger.llm.pieces import split_into_pieces
from leadledger.llm.quality import BASE_RULES, assess_quality
from leadledger.llm.secret_scan import RULES, find_secrets
from leadledger.llm.segments import TOKEN_ID_DTYPE
from leadledger.llm.stages import bounded_sample, finish_stage
from leadledger.llm.substrings import find_repeated_passages

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 1024


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has multiple partitions but uses at most half the cores."""
    docs = read_table(spark, sf_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        finish_stage(docs.repartition(cores))
        if 1 < docs.rdd.getNumPartitions() <= cores // 2
        else docs
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(
    spark: SparkSession, sf_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity probability, holding a deterministic 25% out of training for evaluation.

    Training is positive-unlabelled: labels supply the confirmed toxic examples and the class prior, but no negatives.
    """
    docs = read_documents(spark, sf_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = (
        read_table(spark, sf_dir, "labels")
        .dropna(subset=["doc_id", "toxic"])
        .filter(~is_held_out)
    )
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0

    config = toxicity.TrainingConfig()
    positive_ids = bounded_sample(
        labels.filter("toxic = 1").select("doc_id"), config.max_positives
    )
    positives = docs.join(broadcast(positive_ids), "doc_id", "left_semi")
    model = toxicity.train(positives, docs.filter(~is_held_out), prior, config)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the plaintext spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(plaintext_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plaintext_spans = F.filter("secrets", lambda span: ~span["encoded"])
    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_neighbours(
    spark: SparkSession, sf_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for embeddings whose id is a multiple of ``query_stride``."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_stride == 0), k
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.measure for rule in BASE_RULES])
    )
    return assess_quality(read_documents(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(base_failed.alias("base_failed"), "kept", "failed_rules"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    docs = read_documents(spark, sf_dir)
    pieces = split_into_pieces(
        docs, tokenizer_path(BYTE_LEVEL_TOKENIZER), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each web page's language using its context and a text model trained on all documents."""
    model = LanguageModel.train(read_documents(spark, sf_dir))
    return identify_languages(read_table(spark, sf_dir, "pages"), model)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, with a digest of the remaining words."""
    normalized_text = concat_ws(" ", split_words(col("kept_text")))
    deduplicated_df = find_repeated_passages(read_documents(spark, sf_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def piece_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return sentence_pieces.round_trip(
        read_documents(spark, sf_dir), tokenizer_path(SENTENCEPIECE_MODEL)
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
