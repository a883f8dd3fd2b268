import random

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    make_document_rows,
    generate_text,
    write_table,
)


@pytest.fixture
def rng():
    return random.Random(0)


@pytest.fixture(scope="session")
def texts(sample_dir):
    """Sample document texts, edge-case texts, and a very long text whose prefix is repeated at the end."""
    long_text = generate_text(random.Random(1), 30_000)
    sample_texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    return [*sample_texts, *EDGE_CASE_TEXTS, f"{long_text} {long_text[:400]}"]


@pytest.fixture(scope="session")
def corpus_dir(spark, texts, tmp_path_factory):
    """Directory with a ``documents`` table built from ``texts``, with IDs starting at 0."""
    return write_table(
        tmp_path_factory.mktemp("corpus"),
        "documents",
        DOCUMENTS_SCHEMA,
        make_document_rows(texts),
    )


@pytest.fixture(scope="session")
def corpus_views(corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    return connection
