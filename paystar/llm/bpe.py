"""Byte-level BPE by dynamic programming over prefixes.

Merging pairs in rank order gives every prefix of a word exactly one encoding, and that
encoding is the encoding of a shorter prefix plus one last token. So instead of merging,
an automaton finds the vocabulary tokens that end at each position; the last token of the
prefix is the one that may stand next to the last token of the prefix before it. Following
these links back from the end of the word yields the ids, in time linear in its length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words, pieces and token pairs remembered per Python worker: so many recent ones of each,
#: and as many older ones that are forgotten if they don't recur.
REMEMBERED = 150_000

#: Texts whose ids and decoded forms a worker holds at a time.
HELD = 256

NEVER = 1 << 62


def _byte_characters() -> dict[str, int]:
    """Tokenizer files write bytes as characters: printable Latin-1 ones as themselves, the
    others as the code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Memory(dict):
    """Values by key, computed when first asked for. When full, it keeps what was asked for
    since it last was."""

    def __init__(self, compute: Callable) -> None:
        self._compute, self._older = compute, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder of a byte-level BPE tokenizer, from the text of its JSON file."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        to_byte = _byte_characters()
        vocabulary = model["vocab"]
        self.token_bytes = {i: bytes(map(to_byte.__getitem__, t)) for t, i in vocabulary.items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self._special.items()}
        self._packed = {i: np.int32(i).tobytes() for i in self.token_bytes}
        self._special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")"
        ) if self._special else None

        self._merge: dict[tuple[int, int], int] = {}  # rank by pair
        self._made: dict[int, tuple[int, int, int]] = {}  # rank and parts by token
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            l, r = vocabulary[left], vocabulary[right]
            self._merge[l, r] = rank
            self._made.setdefault(vocabulary[left + right], (rank, l, r))
        self._spines: tuple[dict, dict] = ({}, {})
        self._beside = _Memory(self._may_follow)

        # A token counts if merging its own bytes ends in that token.
        reached = {i for t, i in vocabulary.items() if len(self.token_bytes[i]) == 1}
        self._automaton = ahocorasick.Automaton()
        for token, (rank, l, r) in sorted(self._made.items(), key=lambda x: x[1]):
            if l in reached and r in reached and self._first_merge_across(l, r) == rank:
                reached.add(token)
        for token in reached:
            self._automaton.add_word(self.token_bytes[token].decode("latin-1"), (len(self.token_bytes[token]), token))
        self._automaton.make_automaton()
        self._whole = {self.token_bytes[t]: self._packed[t] for t in reached}
        self._split = regex.compile(SPLIT_PATTERN)
        self._inner_space = re.compile(r"\s (?:\s|\Z)")
        self._pieces = _Memory(self._encode_piece)
        self._words = _Memory(self._encode_word)

    def _edge_tokens(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge (0: left, 1: right) while ``token`` is merged,
        each with the rank of the merge that ends it."""
        found = self._spines[side].get(token)
        if found is None:
            found, at, until = [], token, NEVER
            while True:
                found.append((at, until))
                if at not in self._made:
                    break
                until, *parts = self._made[at]
                at = parts[side]
            self._spines[side][token] = found
        return found

    def _first_merge_across(self, left: int, right: int) -> int:
        """Rank of the first merge over the boundary of two adjacent tokens; NEVER if none.

        A merge of equal rank inside the left token comes first, one inside the right token
        comes later, as merging goes from left to right.
        """
        first = NEVER
        for x, x_until in self._edge_tokens(left, 1):
            for y, y_until in self._edge_tokens(right, 0):
                rank = self._merge.get((x, y), NEVER)
                if rank < first and rank < x_until and rank <= y_until:
                    first = rank
        return first

    def _may_follow(self, pair: int) -> bool:
        """Whether two tokens, given as one number, can stand side by side."""
        left, right = pair >> 32, pair & 0xFFFFFFFF
        merge, beginnings = self._merge, self._edge_tokens(right, 0)
        for x, x_until in self._edge_tokens(left, 1):
            for y, y_until in beginnings:
                rank = merge.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        if whole := self._whole.get(data):
            return whole
        beside = self._beside
        last = [-1] * (len(data) + 1)
        lengths = [0] * (len(data) + 1)
        for end, (length, token) in self._automaton.iter(data.decode("latin-1")):
            end += 1
            if last[end] < 0 and (end == length or beside[last[end - length] << 32 | token]):
                last[end] = token
                lengths[end] = length
        ids, at = [], len(data)
        while at:
            ids.append(self._packed[last[at]])
            at -= lengths[at]
        ids.reverse()
        return b"".join(ids)

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word after a space; one of letters alone is a single piece."""
        return self._encode_piece(" " + word) if word.isalpha() else self._encode_pieces(" " + word)

    def _encode_plain(self, text: str) -> bytes:
        """A piece begins at each space, except inside longer white space and at its end
        where the text ends: there the pieces depend on what surrounds them. So most texts can be looked up word by word."""
        if self._inner_space.search(text):
            return self._encode_pieces(text)
        first, *words = text.split(" ")
        return self._encode_pieces(first) + b"".join(map(self._words.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """Token ids as 32-bit integers."""
        if self._special_pattern is None or not self._special_pattern.search(text):
            return np.frombuffer(self._encode_plain(text), np.int32)
        parts = self._special_pattern.split(text)
        packed = (self._packed[self._special[p]] if p in self._special else self._encode_plain(p) for p in parts)
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def _as_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encode(text: Column, tokenizer_json: str) -> Column:
    """The token ids of ``text`` as ``array<int>``, special tokens recognised in the text and
    none added. ``tokenizer_json`` is the content of the tokenizer's file, so that executors
    need no access to it. NULL and empty texts have no ids."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _tokenizer(tokenizer_json)
        for texts in batches:
            yield _as_lists([bpe.encode(t.as_py() or "") for t in texts])

    return encoded(text)


def decode(ids: Column, tokenizer_json: str) -> Column:
    """The text of an array of token ids; NULL and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _tokenizer(tokenizer_json)
        for lists in batches:
            yield pa.array([bpe.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists], pa.string())

    return decoded(ids)


def encode_and_decode(text: Column, tokenizer_json: str) -> Column:
    """``struct<ids: array<int>, text: string>``: what ``encode`` gives, and ``decode`` of it, in one
    pass over the texts."""

    @F.arrow_udf("ids array<int>, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _tokenizer(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), HELD):
                ids = [bpe.encode(t.as_py() or "") for t in batch[start : start + HELD]]
                yield pa.StructArray.from_arrays([_as_lists(ids), pa.array(map(bpe.decode, ids), pa.string())], ["ids", "text"])

    return both(text)
