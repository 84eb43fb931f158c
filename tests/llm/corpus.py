"""Small made-up corpora for tests, with the odd rows that every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, id int, hash int"

SYLLABLES = {"en": ["th", "ing", "ou", "ea", "st"], "fr": ["eau", "é", "oi", "que", "le"]}


def sentence(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(seed: int = 1, count: int = 40) -> list[tuple]:
    """Ordinary texts, then NULL and empty ones, repeated rows and ids, a very long text and one
    without letters. Columns named like those that operators use inside hold NULL or junk."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = "fr" if i % 3 == 0 else "en"
        text = "\n".join(sentence(rng, rng.randint(3, 70), lang) for _ in range(rng.randint(1, 6)))
        rows.append((i, text, lang, f"s{i % 4}"))
    rows += [rows[3], rows[3], (5, rows[6][1], "en", None), (100, rows[7][1], None, "s1"), (101, rows[7][1], "en", "s1")]
    rows += [(102, None, "en", "s0"), (103, "", "fr", "s0"), (None, "Ing thou.", "en", None), (None, None, None, None)]
    rows += [(104, "12 34 %% 5\n\n \t\r\n", None, "s2"), (105, "steau " * 30_000, "fr", "s3"), (106, "x" * 50_000, "en", "s3")]
    return [(*r, len(r[1] or ""), 1, "r", None, 7) for r in rows]
