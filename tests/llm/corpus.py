"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "  leading and trailing  ",
    "no\u00a0break\u2003and\u0085other\u2028spaces\x1c\x1f",
    "émoji 😀😀 e\u0301 中文没有空格 ß İ",
    "nul\x00byte \ufffd ▁marked <s> </s> <unk> <|endoftext|>",
    "line\r\nline\r\n\n\nline\nline",
    # These are fake credentials for testing.
    f"😀 Token = '{'0a' * 20}' AKIA{'MADEUP00' * 2} passwd:short AKIASHORT {'f' * 31}",
    "a " * 300,
    "x" * 30_000,
]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "rank node row copy checksum spans secrets score kept n_words ids length offset text_0 references_0".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random words mixed with English stop words, so that passages do not match by chance."""
    stop_words = ["the", "of", "and", "to"]
    return " ".join(
        (
            rng.choice(stop_words)
            if i % 4 == 0
            else "".join(rng.choices("bdeiklmorstu", k=rng.randint(3, 8)))
        )
        for i in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def make_document_rows(texts) -> list[dict]:
    """Build document rows from ``(doc_id, text)`` pairs or plain texts, which use their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": None,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in pairs
    ]


def create_documents_df(spark, texts):
    return create_df(spark, DOCUMENTS_SCHEMA, make_document_rows(texts))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def write_table(directory, name: str, schema: str, rows) -> str:
    pq.write_table(
        create_arrow_table(StructType.fromDDL(schema), rows),
        Path(directory) / f"{name}.parquet",
    )
    return str(directory)
