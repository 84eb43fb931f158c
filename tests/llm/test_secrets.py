"""Secrets, plain and encoded. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import urllib.parse
import zlib

import pytest

from paystar.llm import jobs, secret_scan
from paystar.llm.secret_scan import scan
from tests.llm.corpus import SCHEMA, documents

KEY = "AKIA" + "Q7" * 8
SECRET = f"password = 'hunter2hunter2' {KEY}"


def b64(data: bytes) -> bytes:
    return base64.b64encode(data)


WRAPPED = {
    "url": urllib.parse.quote(SECRET).encode(),
    "url twice": urllib.parse.quote(urllib.parse.quote(SECRET)).encode(),
    "unicode": "".join(f"\\u{ord(c):04x}" for c in SECRET).encode(),
    "references": "".join(f"&#{ord(c)};" for c in SECRET).encode(),
    "base64": b64(SECRET.encode()),
    "base64 for urls": base64.urlsafe_b64encode(b"\xff\xfe\xfa" + SECRET.encode()).rstrip(b"="),
    "base64 twice": b64(b64(SECRET.encode())),
    "packed": b64(gzip.compress(SECRET.encode())),
    "packed, then escaped": urllib.parse.quote_from_bytes(zlib.compress(SECRET.encode())).encode(),
    "many layers": b64(gzip.compress(b64(urllib.parse.quote(b64(SECRET.encode()).decode()).encode()))),
}


@pytest.mark.parametrize("name", WRAPPED)
def test_wrapped_secrets_map_to_what_wraps_them(name):
    inner = WRAPPED[name]
    text = b"some words: " + inner + b" and more words"
    found = scan(text)
    assert {k for k, *_ in found} >= {"assign", "access"} and any(encoding for *_, encoding in found)
    assert all(12 <= start < end <= 12 + len(inner) for _, start, end, _ in found)


def test_a_span_covers_just_the_encoded_secret():
    text = b"see http://x.y/?q=abc%20" + urllib.parse.quote("token=" + "k" * 14).encode() + b"%20def"
    ((kind, start, end, encoding),) = scan(text)
    assert (kind, text[start:end], encoding) == ("assign", b"token%3D" + b"k" * 14, "url")
    joined = b64(b"x" * 30 + KEY.encode() + b" " * 30)
    ((_, start, end, _),) = scan(b"/a/" + joined)
    assert KEY.encode() in base64.b64decode(joined[(start - 3) // 4 * 4 : -(-(end - 3) // 4) * 4])


def test_data_that_unpack_to_themselves_end(monkeypatch):
    layer = secret_scan._Layer(b"same", "", None, [], [])
    assert secret_scan._repeats(secret_scan._Layer(b"same", "compressed", secret_scan._Layer(b"other", "base64", layer, [0], [(0, 4)]), [0], [(0, 5)]))
    monkeypatch.setattr(secret_scan, "LARGEST_LAYER", 1000)
    assert [f[0] for f in scan(b64(zlib.compress(bytes(100_000))))] == ["oversized"]


BASE = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def test_plain_secrets_equal_a_plain_search(spark, tmp_path):
    texts = [
        f"é {SECRET} ü", "TOKEN:abc token = short secret=secret=token:abcdefghijklmn", f"x{KEY}AKIA {'0af' * 9}g AKIA1", "ſecret=abcdefghijklmnop",
        'api_key" : "0123456789abcdef0123"', "é" * 5 + WRAPPED["many layers"].decode(), "passwd=" + "a" * 30_000, "%41%zz \\u12 &#9999999; %", "\\ud83d\\ude00 \\ud83d x",
    ]
    rows = documents() + [(200 + i, t, "en", "s0", len(t), 1, "r", None, 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.document_secrets(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text, *_ in rows:
        spans = [(m.start(), k, m.end()) for k, (p, fits) in BASE.items() for m in p.finditer(text or "") if fits(m)]
        joined = ",".join(f"{k}:{s}:{e}" for s, k, e in sorted(spans, key=lambda x: (x[0], list(BASE).index(x[1]))))
        want.append((doc_id, *(sum(k == x[1] for x in spans) for k in BASE), hashlib.sha256(joined.encode()).hexdigest()))
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))
    spans = {r.doc_id: r.spans for r in got}
    assert spans[205].startswith("assign:5:") and spans[7] == "" and spans[208] == ""


def test_no_documents(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
