"""Secrets in texts, plain or wrapped in encodings.

Each text starts a work list. A layer taken from the list is scanned, and whatever it wraps
is unwrapped into new layers: percent and Unicode escapes, base64 and compressed data. A layer
equal to one it came from ends there, so data that unpack to themselves don't go on forever.
What is found in a layer is mapped back, layer by layer, to its place in the text.

Layers are bytes. Every character that a pattern can match is ASCII, so matches are the same as
on characters; places are turned into characters at the end.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "oversized")

_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX_LENGTH, _ASSIGN_LENGTH = 16, 12

#: Percent escapes (those of a percent sign all at once), ``\\uXXXX``, ``\\xXX`` and numeric character references.
_ESCAPE = re.compile(rb"%(?:25)*([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#(?:[xX]([0-9A-Fa-f]{1,6})|([0-9]{1,7}));")

#: The shortest base64 text worth decoding; no secret fits into less.
_BASE64_LENGTH = 16

#: First bytes of gzip and zlib data.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")

#: Data that unpack to more than this are reported as ``oversized`` instead of being unpacked.
LARGEST_LAYER = 64 << 20


def _table(*inside: bytes) -> bytes:
    return bytes(1 if bytes([i]) in b"".join(inside) else 0 for i in range(256))


_DIGITS, _CAPITALS, _SMALL = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_IS_HEX = _table(_DIGITS, b"abcdef")
_IS_BASE64 = _table(_DIGITS, _CAPITALS, _SMALL, b"+/-_")
_PLAIN_BASE64 = bytes.maketrans(b"-_", b"+/")


def _runs(data: bytes, table: bytes, least: int) -> Iterator[tuple[int, int]]:
    """Where ``least`` or more bytes of a class follow each other."""
    marks = data.translate(table)
    start = marks.find(b"\x01" * least)
    while start >= 0:
        end = marks.find(b"\x00", start)
        end = len(marks) if end < 0 else end
        yield start, end
        start = marks.find(b"\x01" * least, end)


def matches(data: bytes) -> list[tuple[str, int, int]]:
    """Secrets that stand in ``data`` as they are: kind, start and end, in bytes."""
    found = []
    lower = data.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(data) if len(m[2]) >= _ASSIGN_LENGTH]
    found += [("access", *m.span()) for m in _ACCESS.finditer(data)]
    return found + [("hex", start, end) for start, end in _runs(data, _IS_HEX, _HEX_LENGTH)]


class _Layer(NamedTuple):
    """Unwrapped data. Pieces begin at ``here`` in it and at ``there`` in the layer around it; each
    has as many bytes on both sides, or stands for one whole escape."""

    data: bytes
    encoding: str
    parent: _Layer | None
    here: list[int]
    there: list[tuple[int, int]]
    base64: bool = False

    def outside(self, start: int, end: int) -> tuple[int, int]:
        """The part of the layer around this one that bytes ``start`` to ``end`` come from."""
        if self.base64:
            at, size = self.there[0]
            return at + start * 4 // 3, min(at + -(-end * 4 // 3), size)
        first, last = bisect_right(self.here, start) - 1, bisect_right(self.here, end - 1) - 1
        (a, a_end), (b, b_end) = self.there[first], self.there[last]
        return min(a + start - self.here[first], a_end - 1) if a_end - a == self._size(first) else a, (
            b + end - self.here[last] if b_end - b == self._size(last) else b_end
        )

    def _size(self, piece: int) -> int:
        return (self.here[piece + 1] if piece + 1 < len(self.here) else len(self.data)) - self.here[piece]


def _unescape(layer: _Layer) -> Iterator[_Layer]:
    """The layer with all escapes replaced, if it has any."""
    if not any(mark in layer.data for mark in (b"%", b"\\", b"&#")):
        return
    out, here, there, size, last, high = [], [], [], 0, 0, None
    encodings = set()

    def add(piece: bytes, start: int, end: int) -> None:
        nonlocal size
        if piece:
            out.append(piece)
            here.append(size)
            there.append((start, end))
            size += len(piece)

    for m in _ESCAPE.finditer(layer.data):
        percent, unit, byte, hexadecimal, decimal = m.groups()
        start = m.start()
        if percent:
            value = bytes.fromhex(percent.decode())
        else:
            code = int(decimal) if decimal else int(unit or byte or hexadecimal, 16)
            if unit and high is not None and high[1] == start and 0xDC00 <= code < 0xE000:
                # The second half of a pair completes the character that the first half began.
                start, code = high[0], 0x10000 + ((high[2] - 0xD800) << 10) + code - 0xDC00
            high = (m.start(), m.end(), code) if 0xD800 <= code < 0xDC00 else None
            if high or 0xDC00 <= code < 0xE000 or code > 0x10FFFF:
                continue
            value = chr(code).encode()
        add(layer.data[last:start], last, start)
        add(value, start, m.end())
        last = m.end()
        encodings.add("url" if percent else "unicode")
    if encodings:
        add(layer.data[last:], last, len(layer.data))
        yield _Layer(b"".join(out), "+".join(sorted(encodings)), layer, here, there)


def _decode_base64(layer: _Layer) -> Iterator[_Layer]:
    """What each long run of base64 letters decodes to. A run may begin with up to three letters
    that don't belong to it, such as the end of a path."""
    for start, end in _runs(layer.data, _IS_BASE64, _BASE64_LENGTH):
        text = layer.data[start:end].translate(_PLAIN_BASE64)
        for skipped in range(4):
            body = text[skipped : len(text) - ((len(text) - skipped) % 4 == 1)]
            decoded = binascii.a2b_base64(body + b"=" * (-len(body) % 4))
            yield _Layer(decoded, "base64", layer, [0], [(start + skipped, end)], base64=True)


def _unpack(layer: _Layer) -> Iterator[_Layer]:
    """Compressed data anywhere in an unwrapped layer; a text itself holds none."""
    at = 0
    while layer.parent and (m := _PACKED.search(layer.data, at)):
        unpacker = zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)
        at = m.start() + 1
        try:
            data = unpacker.decompress(layer.data[m.start() :], LARGEST_LAYER)
        except zlib.error:
            continue
        if data:
            at = end = len(layer.data) - len(unpacker.unused_data)
            if not unpacker.eof and len(data) >= LARGEST_LAYER:
                yield _Layer(b"", "oversized", layer, [0], [(m.start(), end)])
            else:
                yield _Layer(data, "compressed", layer, [0], [(m.start(), end)])


def _repeats(layer: _Layer) -> bool:
    around = layer.parent
    while around is not None:
        if around.data == layer.data:
            return True
        around = around.parent
    return False


def scan(text: bytes) -> list[tuple[str, int, int, str]]:
    """Secrets in a text: kind, start and end (in bytes), and the encodings around it, outermost first
    (empty for plain ones). What a layer repeats of a plainer one is left out."""
    found: dict[str, list[tuple[int, int, str]]] = {}
    work = [_Layer(text, "", None, [], [])]
    for layer in work:
        spans = [("oversized", 0, 1)] if layer.encoding == "oversized" else matches(layer.data)
        for kind, start, end in spans:
            around, encodings = layer, []
            while around.parent is not None:
                start, end = around.outside(start, end)
                encodings.append(around.encoding)
                around = around.parent
            known = found.setdefault(kind, [])
            if not encodings or not any(s <= start and end <= e for s, e, _ in known):
                known.append((start, end, ">".join(reversed(encodings))))
        for unwrap in (_unescape, _decode_base64, _unpack):
            work += (inner for inner in unwrap(layer) if not _repeats(inner))
    return sorted(((k, *span) for k, spans in found.items() for span in spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


FINDINGS = "array<struct<kind: string, start: long, end: long, encoding: string>>"


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("encoding", pa.string())])
    for batch in batches:
        out = []
        for text in batch.column(1).to_pylist():
            found = scan(text)
            if found and not text.isascii():
                # Characters before each byte: all bytes but those that continue a character.
                before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
                found = [(k, int(before[s]), int(before[e]), encoding) for k, s, e, encoding in found]
            out.append([dict(zip(("kind", "start", "end", "encoding"), f, strict=True)) for f in found])
        yield pa.record_batch({"row": batch.column(0), "findings": pa.array(out, pa.list_(kind))})


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] = ()) -> DataFrame:
    """One row per row of ``docs``: the columns named in ``keep`` and ``findings``, a list of ``kind``,
    ``start`` and ``end`` (in characters, the end exclusive) and ``encoding`` (empty if plain).

    Kinds are ``assign`` (a password or the like with its value), ``access`` (access key ids),
    ``hex`` (long hexadecimal numbers) and ``oversized`` (packed data too large to unpack). NULL counts
    as an empty text. A finding inside an encoding covers the encoded characters it came from.
    """
    row = F.struct(*keep).alias("row")
    rows = docs.select(row, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    found = rows.mapInArrow(_scan_batches, f"row {rows.schema['row'].dataType.simpleString()}, findings {FINDINGS}")
    return found.select("row.*", "findings")
