"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm import decoding, queries
from leadledger.llm.secret_scan import SecretScanner, Span, find_secrets, redact_secrets
from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import collect_dicts

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
ASSIGNMENT = 'password = "made-up-value"'

ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "partly url": lambda text: quote(text, safe=""),
    "unicode": lambda text: "".join(
        f"\\u{ord(c):04x}" if c in "\\%aeiu0=" else c for c in text
    ),
    "entities": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "full width": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "mime": lambda text: base64.encodebytes((" " * 50 + text).encode())
    .decode()
    .strip(),
    "gzip": lambda text: base64.b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib in bzip2": lambda text: base64.b64encode(
        bz2.compress(zlib.compress(text.encode()))
    ).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
    "zstd": lambda text: base64.b64encode(zstandard.compress(text.encode())).decode(),
}


def scan(text, scanner=SecretScanner()):
    return scanner.scan(pa.array([text], pa.string()))[0]


def find_plaintext_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_corpus_plaintext_spans_match_reference_regex(spark, corpus_dir, texts):
    rows = collect_dicts(queries.secret_spans(spark, corpus_dir).orderBy("doc_id"))
    assert any(row["spans"] for row in rows)
    for row, text in zip(rows, texts, strict=True):
        expected = [":".join(map(str, span)) for span in find_plaintext_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["spans"] == ",".join(expected)
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)


def test_assignment_span_includes_key_but_min_length_applies_to_value():
    text = f"😀 {ASSIGNMENT} password = short"
    assert [text[span.start : span.end] for span in scan(text)] == [
        'password = "made-up-value'
    ]
    assert [
        text[span.start : span.end]
        for span in scan(text, SecretScanner(values_only=True))
    ] == ["made-up-value"]


FRAGMENTS = [
    *"=: '😀\n",
    "token",
    "API_KEY",
    "\u017fecret",
    "to\u212aen",
    "AKIA",
    "ABCD1234",
    "ab12" * 4,
    "%41",
]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_decoding_does_not_change_plaintext_spans(text):
    assert [
        span[:3] for span in scan(text) if not span.encoded
    ] == find_plaintext_spans(text)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_detects_secret_in_nested_encodings_and_maps_to_source_offsets(encodings):
    encoded = ASSIGNMENT
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    spans = [
        span for span in scan(f"😀 before {encoded} after") if span.kind == "assign"
    ]
    assert spans and all(
        9 <= span.start < span.end <= 9 + len(encoded) for span in spans
    )


def test_partially_escaped_secret_maps_to_exact_source_offsets():
    encoded = "%2541KIA\\u004dADE\u200bUP00MADEUP0&#48;"
    assert scan(f"a%20b {encoded} c") == [Span("access", 6, 6 + len(encoded), True)]


@pytest.mark.parametrize("prefix", ["", "a", "ab", "ab/"])
def test_detects_base64_at_any_alignment(prefix):
    assert [
        span.kind for span in scan(prefix + ENCODERS["base64"](f" {ACCESS_KEY} "))
    ] == ["access"]


def test_detects_secret_in_truncated_archive():
    archive = gzip.compress(f"{ACCESS_KEY} and more".encode())[:-6]
    assert [span.kind for span in scan(base64.b64encode(archive).decode())] == [
        "access"
    ]


def test_scan_terminates_when_payload_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(decoding, "_decompress", lambda content, limit: content)
    assert [span.kind for span in scan(ENCODERS["base64"](ACCESS_KEY))] == ["access"]


def test_decompression_bomb_is_reported_as_undecoded():
    bomb = base64.b64encode(bz2.compress(b" " * 5_000_000)).decode()
    assert scan(f"x {bomb}") == [Span("undecoded", 2, 2 + len(bomb), True)]
    assert scan(f"x {bomb}", SecretScanner(min_budget=6_000_000)) == []


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    filler = "é " * 200_000
    texts = [
        f"a token={'ab' * 16} b {ENCODERS['gzip'](ACCESS_KEY)}",
        filler + ACCESS_KEY,
        "100% clean",
        "",
        None,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts * 2])
    )
    redacted = collect_dicts(redact_secrets(docs_df))
    expected = [
        "a token=[REDACTED] b [REDACTED]",
        filler + "[REDACTED]",
        *texts[2:],
    ] * 2
    assert redacted == collect_dicts(
        with_conflicting_columns(
            create_documents_df(spark, [(None, text) for text in expected])
        )
    )
    assert [
        row["secrets"] for row in collect_dicts(find_secrets(redact_secrets(docs_df)))
    ] == [[]] * 10
    assert collect_dicts(find_secrets(docs_df.limit(0))) == []
