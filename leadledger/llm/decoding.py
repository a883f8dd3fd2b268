"""Recursive decoding of obfuscated text: escape sequences, Unicode confusables, base64 and compression.

Decoded layers are added to a worklist and decoded again until no new layers appear. Each layer maps
every one of its characters back to a span of the original text.
"""

import binascii
import bz2
import gzip
import html
import io
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import xxhash
import zstandard

MIN_BASE64_LENGTH = 16

# Invisible characters: the soft hyphen, zero-width characters and the byte order mark.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Variants of ASCII characters: Unicode spaces, and circled, full-width and mathematical forms.
_CONFUSABLE_CHARS = (
    "\u00a0\u2000-\u200a\u2460-\u24ea\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"
)

_ESCAPE_PATTERNS = {
    "url": r"%[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|%[0-7][0-9a-fA-F]",
    "code": r"[\\%]u[0-9a-fA-F]{4}|\\U000[0-9a-fA-F]{5}|\\x[0-9a-fA-F]{2}",
    "quoted": r"""\\["'/\\nrt]""",
    "entity": r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-z]{2,8});",
    "variant": f"[{_INVISIBLE_CHARS}{_CONFUSABLE_CHARS}]",
}
_ESCAPE_DECODERS = {
    "url": unquote,
    "code": lambda escape: chr(int(escape[2:], 16)),
    "quoted": lambda escape: {"n": "\n", "r": "\r", "t": "\t"}.get(
        escape[1], escape[1]
    ),
    "entity": html.unescape,
    "variant": lambda char: (
        "" if char in _INVISIBLE_CHARS else unicodedata.normalize("NFKC", char)
    ),
}
_NAMED_ESCAPE_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _ESCAPE_PATTERNS.items()
)
_ESCAPE_RE = re.compile(
    rf"(?=[%\\&{_INVISIBLE_CHARS}{_CONFUSABLE_CHARS}])(?:{_NAMED_ESCAPE_PATTERN})"
)

# Standard or URL-safe alphabet. Lines of 60 or more characters may wrap, as in MIME and PEM.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64_RE = re.compile(
    rf"{_BASE64_CHAR}{{{MIN_BASE64_LENGTH},}}(?:(?<={_BASE64_CHAR}{{60}})\r?\n{_BASE64_CHAR}+)*={{0,2}}"
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n")

# Magic bytes of each compression format except zlib, which is detected by its header checksum.
_OPENERS_BY_MAGIC = {
    b"\x1f\x8b": gzip.open,
    b"BZh": bz2.open,
    b"\xfd7zXZ\x00": lzma.open,
    b"\x28\xb5\x2f\xfd": zstandard.open,
}

# Matches any text that has a decodable layer. Compatible with RE2.
ENCODED_PATTERN = "|".join(
    [*_ESCAPE_PATTERNS.values(), f"{_BASE64_CHAR}{{{MIN_BASE64_LENGTH}}}"]
)


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded text, with each character's start and end offsets in the original text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this layer to the span of the original text it was decoded from."""
        return int(self.starts[start]), int(self.ends[end - 1])


class RecursiveDecoder:
    """Iterate over the decoded layers of a text in breadth-first order.

    A layer already seen at the same source span is skipped, which breaks cycles such as an archive
    that contains itself. The total size of all layers is limited to ``budget`` characters. Source spans
    that would exceed it, such as decompression bombs, are recorded in ``unfinished`` rather than silently skipped.
    """

    def __init__(self, text: str, budget: int) -> None:
        self.unfinished: set[tuple[int, int]] = set()
        self._original = DecodedLayer(
            text, np.arange(len(text)), np.arange(1, len(text) + 1)
        )
        self._budget = budget
        self._seen: set[tuple[bytes, tuple[int, int]]] = set()

    def __iter__(self) -> Iterator[DecodedLayer]:
        worklist = deque([self._original])
        while worklist:
            layer = worklist.popleft()
            for child in (*self._base64_layers(layer), *self._unescaped_layer(layer)):
                worklist.append(child)
                yield child

    def _admit(self, content: bytes, source: tuple[int, int]) -> bool:
        """Return whether ``content`` is new at this source span and fits the budget. If so, deduct its size."""
        key = xxhash.xxh3_128_digest(content), source
        if key in self._seen:
            return False
        self._seen.add(key)
        if len(content) > self._budget:
            self.unfinished.add(source)
            return False
        self._budget -= len(content)
        return True

    def _unescaped_layer(self, layer: DecodedLayer) -> Iterator[DecodedLayer]:
        """Yield the whole layer with one level of escapes decoded, since a secret may be only partly escaped."""
        decoded = (
            (match, _ESCAPE_DECODERS[match.lastgroup](match[0]))
            for match in _ESCAPE_RE.finditer(layer.text)
        )
        escapes = [
            (*match.span(), replacement)
            for match, replacement in decoded
            if replacement != match[0]
        ]
        if not escapes:
            return
        if len(layer.text) > self._budget:
            self.unfinished.update(
                layer.source(start, end) for start, end, _ in escapes
            )
            return

        parts = []
        start_indices = []
        end_indices = []
        cursor = 0
        for start, end, replacement in [
            *escapes,
            (len(layer.text), len(layer.text), ""),
        ]:
            parts += [layer.text[cursor:start], replacement]
            start_indices += [
                np.arange(cursor, start),
                np.full(len(replacement), start),
            ]
            end_indices += [
                np.arange(cursor, start),
                np.full(len(replacement), end - 1),
            ]
            cursor = end
        text = "".join(parts)
        if text and self._admit(
            text.encode(errors="surrogatepass"), layer.source(0, len(layer.text))
        ):
            yield DecodedLayer(
                text,
                layer.starts[np.concatenate(start_indices)],
                layer.ends[np.concatenate(end_indices)],
            )

    def _base64_layers(self, layer: DecodedLayer) -> Iterator[DecodedLayer]:
        """Yield the decoded and decompressed content of each base64 match.

        A payload may directly follow other letters, so all four alignments are tried.
        """
        for match in _BASE64_RE.finditer(layer.text):
            encoded, source = match[0].translate(_TO_STANDARD_BASE64), layer.source(
                *match.span()
            )
            for alignment in range(4):
                content = _decode_base64(encoded[alignment:])
                while content and self._admit(content, source):
                    text = content.decode(errors="replace")
                    yield DecodedLayer(
                        text, *(np.broadcast_to(offset, len(text)) for offset in source)
                    )
                    content = _decompress(content, self._budget + 1)


def _decode_base64(encoded: str) -> bytes:
    return binascii.a2b_base64(
        (encoded[:-1] if len(encoded) % 4 == 1 else encoded) + "=="
    )


def _decompress(content: bytes, max_bytes: int) -> bytes:
    """Decompress up to ``max_bytes`` bytes, stopping at corrupt data. Return empty bytes for unrecognized formats."""
    output = bytearray()
    with suppress(EOFError, OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        if content[0] == 0x78 and int.from_bytes(content[:2]) % 31 == 0:
            return zlib.decompressobj().decompress(content, max_bytes)
        for magic, open_stream in _OPENERS_BY_MAGIC.items():
            if content.startswith(magic):
                stream = open_stream(io.BytesIO(content))
                while len(output) < max_bytes and (
                    chunk := stream.read1(min(max_bytes - len(output), 1 << 16))
                ):
                    output += chunk
    return bytes(output)
