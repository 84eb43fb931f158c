"""Text operators against brute force, round trips and held-out rows."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import without_near_duplicates
from paystar.llm.bpe import ByteBpe, encode_and_decode
from paystar.llm.language_id import TEXTS_PER_LANGUAGE, identify, training_sample
from paystar.llm.line_dedup import remove_repeated_lines
from paystar.llm.lm_score import Lattice, score_texts
from paystar.llm.mixing import mix
from paystar.llm.resharding import cheapest_flow, reshard
from paystar.llm.simhash import near_duplicates
from paystar.sources.scratch import fresh_dir
from tests.llm.corpus import SCHEMA, documents, sentence

ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().lower().split()


def _without_repeats(rows, least):
    """Lines kept of each distinct (id, text), by looking up every shortest window of lines."""
    texts = sorted({(r[0] is None, r[0] or 0, xxhash.xxh64_intdigest(r[1], 42) - (1 << 64) * (xxhash.xxh64_intdigest(r[1], 42) >> 63), r[1]) for r in rows if r[1] is not None})
    places, gone = defaultdict(set), defaultdict(set)
    for k, (*_, text) in enumerate(texts):
        lines = [(i, x.strip(" \t\r"), len(x.encode().split())) for i, x in enumerate(text.split("\n")) if x.encode().split()]
        for a in range(len(lines)):
            for step in (1, -1):
                b, n = a, 0
                while 0 <= b < len(lines):
                    n += lines[b][2]
                    if n >= least:
                        low, high = min(a, b), max(a, b)
                        places[tuple(x[1] for x in lines[low : high + 1])].add((k, lines[low][0], lines[high][0]))
                        break
                    b += step
    for found in places.values():
        first = min(found)
        for k, low, high in found - {first}:
            gone[k] |= set(range(low, high + 1))
    return {(t[1] if not t[0] else None, t[3]): "\n".join(x for i, x in enumerate(t[3].split("\n")) if i not in gone[k]) for k, t in enumerate(texts)}


def test_later_copies_of_line_runs_go(docs):
    got = remove_repeated_lines(docs, 30).select("row.doc_id", F.col("row.text").alias("old"), "text").collect()
    want = _without_repeats(ROWS, 30)
    assert len(got) == len(ROWS)
    assert any(r.text != r.old for r in got)
    for r in got:
        assert r.text == (None if r.old is None else want[r.doc_id, r.old])


def test_mix_comes_near_its_targets(docs):
    got = mix(docs, [5, 2, 1], 1.5).select("row.source", "row.text", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(ROWS)
    sizes = Counter()
    for r in got:
        assert r["size"] == len(_words(r.text))
        sizes[r.source] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, level = {}, 1.5 * sum(sizes.values())
    while True:  # share out what is left among those that aren't full
        open_sources = [s for s in order if s not in want]
        unit = (level - sum(want.values())) / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] >= 2 * sizes[s]]
        if not full:
            want |= {s: unit * weight[s] for s in open_sources}
            break
        want |= {s: 2 * sizes[s] for s in full}
    for s in order:
        mine = [r for r in got if r.source == s]
        assert mine[0].target == pytest.approx(want[s])
        assert abs(sum(r["size"] * r["copies"] for r in mine) - want[s]) <= max(r["size"] for r in mine) * 1.5
        assert max(r["copies"] for r in mine) <= 2


def test_simhash_groups_match_all_pairs(docs):
    def fingerprint(text):
        w = _words(text)
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 2]), 42) for i in range(max(1, len(w) - 1))] if w else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    rows = [r for r in ROWS if r[0] != 105]  # its many shingles are slow to count here
    got = near_duplicates(docs.where("doc_id is distinct from 105"), 2, 16 // 4).collect()
    prints = sorted({fingerprint(r[1]) for r in rows})
    label = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    least = defaultdict(list)
    for r in rows:
        least[label[fingerprint(r[1])]].append(r[0])
    want = {(r[0], fingerprint(r[1])): min((i for i in least[label[fingerprint(r[1])]] if i is not None), default=None) for r in rows}
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fp % 2**64): r.component_id for r in got} == want


def test_unrelated_documents_of_one_id_stay(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 300) for _ in range(4)]
    nameless = sentence(rng, 3_000)
    rows = [(1, t) for t in texts] + [(2, texts[0]), (None, nameless), (None, nameless + " end end0")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    prints = {r.fp for r in near_duplicates(made.where("doc_id is null"), 4, 4).collect()}
    assert len(prints) == 2
    kept = without_near_duplicates(spark, made, "").collect()
    assert sorted(r.text for r in kept if r.doc_id == 1) == sorted(texts)
    assert [r.doc_id for r in kept if r.doc_id != 1] == [None]


def test_language_of_held_out_texts(docs):
    learn = F.col("doc_id") % 5 != 1
    got = docs.select("doc_id", "text", "lang", identify(docs, learn).alias("p")).select("*", "p.*").collect()
    assert len(got) == len(ROWS)
    for r in got:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.score <= 1
    judged = [r for r in got if r.doc_id is not None and r.doc_id < 40 and r.doc_id % 5 == 1 and len(r.text) > 60]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.9 * len(judged)


def test_texts_without_id_leave_places_in_the_sample(spark):
    rows = [(None, f"nameless {i}", "en") for i in range(400)] + [(i, f"named {i}", "en") for i in range(400)]
    rows += [(None, "copied", "en")] * 400
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    windows, labels, languages = training_sample(made, "text", "lang")
    texts = [bytes(w).rstrip(b"\0") for w in windows]
    assert languages == ["en"] and len(labels) == len(set(texts)) == TEXTS_PER_LANGUAGE
    assert 100 < sum(t.startswith(b"named") for t in texts) < 200


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b" ab"]
    weights = np.log(np.array([0.1, 0.2, 0.1, 0.2, 0.1, 0.1, 0.2]))
    chance = dict(zip(pieces, np.exp(weights), strict=True))

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(x):]) for x, p in chance.items() if text.startswith(x))

    lattice = Lattice(pieces, weights)
    for word in (b"a", b"ab", b"abba", b"babab"):
        assert math.exp(lattice.log_probability(word)) == pytest.approx(total(b" " + word))
        use = [0.0] * len(pieces)
        lattice.add_expected_use(word, 3, use)
        assert sum(n * len(p) for n, p in zip(use, pieces, strict=True)) == pytest.approx(3 * (len(word) + 1))


def test_long_words_count_in_learning():
    """Expected uses of the pieces of a word, weighted by their lengths, make up the word."""
    pieces = [bytes([i]) for i in range(256)] + [b" ab", b"ab", b"bc"]
    lattice, use = Lattice(pieces, np.log(np.r_[np.full(256, 1e-6), 0.3, 0.3, 0.3])), [0.0] * len(pieces)
    word = ("abcé" * 250).encode()
    lattice.add_expected_use(word, 3, use)
    assert sum(len(p) * u for p, u in zip(pieces, use, strict=True)) == pytest.approx(3 * (len(word) + 1))


def test_text_scores(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = score_texts(docs, model, F.col("doc_id") % 4 != 1, keep=["doc_id", "text"]).collect()
    counts = Counter()
    for r in ROWS:
        if r[0] is not None and r[0] % 4 != 1:
            counts.update([*_words(r[1]), None])
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(ROWS)
    for r in got:
        tokens = [*_words(r.text), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert -math.inf < r.score < 0


def test_tokens_equal_those_of_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    content = open(file).read()
    reference = Tokenizer.from_file(file)
    got = docs.select("text", encode_and_decode(F.col("text"), content).alias("c")).select("text", "c.ids", F.col("c.text").alias("back")).collect()
    assert len(got) == len(ROWS)
    for r in got:
        assert r.ids == reference.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")
    bpe = ByteBpe(content)
    for text in ("a  b   c \n\n  d", "<|endoftext|>x<|endoftext|>", "it's 漢字🙂 \u3000 --- aaaaaaaaaaaa", " ", "\x85\x1c"):
        assert list(bpe.encode(text)) == reference.encode(text, add_special_tokens=False).ids


def test_spaces_at_the_end_are_one_piece():
    from tokenizers import Tokenizer

    content = json.loads(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read())
    letters = sorted(t for t in content["model"]["vocab"] if len(t) == 1)
    content["model"] |= {"vocab": {t: i for i, t in enumerate([*letters, "ĠĠ"])}, "merges": [["Ġ", "Ġ"]]}
    content["added_tokens"] = []
    bpe, reference = ByteBpe(json.dumps(content)), Tokenizer.from_str(json.dumps(content))
    for text in ("a  ", "a ", "  ", "a   ", "a\n ", "a  \n", "  a", "a  b"):
        assert list(bpe.encode(text)) == reference.encode(text, add_special_tokens=False).ids


def test_cheapest_flow_moves_no_more_than_it_must():
    supply, capacity = [50, 30, 10, 10], [25, 25, 25, 25]
    flow = cheapest_flow(supply, capacity, [[int(i != j) for j in range(4)] for i in range(4)])
    assert [sum(r) for r in flow] == supply and [sum(c) for c in zip(*flow, strict=True)] == capacity
    assert sum(flow[i][j] for i in range(4) for j in range(4) if i != j) == 30
    # Only by moving the first origin on can the second one be placed cheaply.
    assert cheapest_flow([1, 1], [1, 1], [[0, 1], [0, 9]]) == [[0, 1], [1, 0]]


def test_reshard_fills_shards_evenly(spark, docs):
    small = docs.where(F.octet_length("text").isNull() | (F.octet_length("text") < 5_000))
    got = reshard(small, F.col("source"), [1, 1, 2], fresh_dir(spark, "shards")).collect()
    assert Counter((r.row.doc_id, r.row.text) for r in got) == Counter((r[0], r[1]) for r in ROWS if len((r[1] or "").encode()) < 5_000)
    total = sum(r["size"] for r in got)
    for shard, share in enumerate((0.25, 0.25, 0.5)):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - share * total) < 3_000


def test_files_that_may_stay_are_not_written_again(spark):
    rows = [(i, "x" * (90 + i % 20), "big" if i % 4 else "small") for i in range(4_000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(16)
    got = reshard(made, F.col("source"), [1, 1, 1], fresh_dir(spark, "shards")).collect()
    assert Counter((r.row.doc_id, r.row.text, r.old_shard) for r in got) == Counter(rows)
    total = sum(r["size"] for r in got)
    for shard in range(3):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 3) < 200
    # The larger shard keeps a third of all bytes, the smaller one its quarter; no fewer could move.
    big, small = (sum(r["size"] for r in got if r.old_shard == s) for s in ("big", "small"))
    moved = sum(r["size"] for r in got if r.moved)
    assert abs(moved - (big - total / 3)) < 400 and small < total / 3
    assert all(r.rewritten for r in got if r.moved)
    assert sum(r["size"] for r in got if not r.rewritten) > 0.8 * (total - moved)


def test_empty_tables(spark, nothing):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert remove_repeated_lines(nothing).count() == 0
    assert mix(nothing, [1], 1.5).count() == 0
    assert near_duplicates(nothing, 4, 4).count() == 0
    assert nothing.select(identify(nothing, F.lit(True))).count() == 0
    assert score_texts(nothing, model, F.lit(True), keep=["doc_id"]).count() == 0
    assert reshard(nothing, F.col("source"), [1, 1], fresh_dir(spark, "shards")).count() == 0
