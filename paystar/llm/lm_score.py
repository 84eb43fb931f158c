"""Log-likelihood of texts under a subword lattice.

A word can be cut into vocabulary pieces in many ways; its probability is the sum over all
of them, computed by a forward recursion in log space. The vocabulary and the order of its
pieces come from an existing tokenizer. One pass over the corpus's words turns that order
into probabilities: the existing scores weight all segmentations of each word, and the
expected number of times each piece is used becomes its weight. A word of the corpus is also
a piece by itself, as likely as it is frequent; words never seen are left to the lattice.

Beside the lattice, each text gets an add-one-smoothed word-frequency score as a base line.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.text import ASCII_LOWER
from paystar.sources.scratch import materialize, work_folder

#: Words that every task looks up in memory. Each rarer word makes up less than one in so
#: many tokens, so its rows can be joined without a hot key.
FREQUENT_WORDS = 100_000

#: Distinct words a task gathers before it hands their counts on.
GATHERED_WORDS = 400_000

#: Stands for the end of a text in the table of words; no word is white space.
END = b" "

#: Added to the expected use of every piece, so that none is impossible.
UNSEEN = 0.01


class Lattice:
    """Sums over all ways to write a word with weighted pieces. ``pieces`` are bytes, a
    leading space marking those that begin a word; every single byte must be among them."""

    def __init__(self, pieces: list[bytes], log_weights: np.ndarray) -> None:
        self._automaton = ahocorasick.Automaton()
        for i, (piece, weight) in enumerate(zip(pieces, log_weights.tolist(), strict=True)):
            self._automaton.add_word(piece.decode("latin-1"), (len(piece), i, weight))
        self._automaton.make_automaton()

    def log_probability(self, word: bytes) -> float:
        sums: list[float | None] = [0.0] + [None] * (len(word) + 1)
        log1p, exp = math.log1p, math.exp
        for end, (length, _, weight) in self._automaton.iter((b" " + word).decode("latin-1")):
            end += 1
            way = sums[end - length] + weight
            total = sums[end]
            if total is None:
                sums[end] = way
            elif way > total:
                sums[end] = way + log1p(exp(total - way))
            else:
                sums[end] = total + log1p(exp(way - total))
        return sums[-1]

    def add_expected_use(self, word: bytes, times: int, use: list[float]) -> None:
        """Add to ``use`` how often each piece is expected in ``times`` occurrences."""
        edges = [(end + 1 - m[0], end + 1, m[1], m[2]) for end, m in self._automaton.iter((b" " + word).decode("latin-1"))]
        before, after = [-math.inf] * (len(word) + 2), [-math.inf] * (len(word) + 2)
        before[0] = after[-1] = 0.0
        for start, end, _, weight in edges:
            before[end] = _log_sum(before[end], before[start] + weight)
        for start, end, _, weight in reversed(edges):
            after[start] = _log_sum(after[start], weight + after[end])
        for start, end, piece, weight in edges:
            use[piece] += times * math.exp(before[start] + weight + after[end] - before[-1])


def _log_sum(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def read_pieces(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a sentencepiece model and their log weights.

    The file's scores order the pieces; by Zipf's law a piece's weight falls with its rank.
    Single bytes that are no pieces of their own come last.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scored = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode().translate(ASCII_LOWER)
            if b" " not in piece[1:]:
                scored[piece] = max(model.get_score(i), scored.get(piece, -math.inf))
    pieces = sorted(scored, key=scored.get, reverse=True)
    pieces += [b for b in (bytes([i]) for i in range(256)) if b not in scored]
    weights = 1 / np.arange(2, len(pieces) + 2)
    return pieces, np.log(weights / weights.sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
        counts.clear()
        return batch

    for batch in batches:
        for text, learn in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
            words = text.translate(ASCII_LOWER).split()
            if learn:
                counts.update(words)
                counts[END] += 1
            else:  # known to the table, but not counted
                counts.update(dict.fromkeys(words, 0))
            if len(counts) >= GATHERED_WORDS:
                yield flush()
    yield flush()


class _Scores(NamedTuple):
    train_tokens: int
    distinct: int

    def base(self, count: Column) -> Column:
        return F.log10((count + 1) / F.lit(float(self.train_tokens + self.distinct + 1)))

    def model(self, count: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 probability of tokens by their counts and lattice log10 probabilities. As many
        tokens as there are distinct ones are set aside for those not seen yet."""
        aside = max(self.distinct, 1)
        with np.errstate(divide="ignore"):
            seen = np.log10(count / (self.train_tokens + aside))
        unseen = spelled + math.log10(aside / (self.train_tokens + aside))
        return np.logaddexp(seen * math.log(10), unseen * math.log(10)) / math.log(10)


def _learn_pieces(words: DataFrame, pieces: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Expected use of each piece in the counted words. Only one number per piece and task
    is shuffled, and one per piece comes to the driver."""

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, use = Lattice(pieces, weights), [0.0] * len(pieces)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lattice.add_expected_use(word, n, use)
        used = np.flatnonzero(use)
        yield pa.record_batch({"piece": pa.array(used, pa.int32()), "used": pa.array(np.array(use)[used])})

    counted = words.where((F.col("n") > 0) & (F.col("word") != F.lit(END))).select("word", "n")
    rows = counted.mapInArrow(expected, "piece int, used double").groupBy("piece").agg(F.sum("used")).collect()
    total = np.zeros(len(pieces))
    for piece, used in rows:
        total[piece] = used
    return total


def score_texts(docs: DataFrame, model_file: str, learn: Column, text: str = "text", keep: list[str] = ()) -> DataFrame:
    """One row per row of ``docs``: the columns named in ``keep``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in the texts to learn from), ``train_tokens``,
    ``base_score`` and ``score`` (log10 probabilities of the words by their frequency, and of
    the text by the lattice).

    ``learn`` marks the rows to learn from; ``model_file`` is a sentencepiece model that the
    driver reads. Words are runs of anything but ASCII white space, with A-Z in lower case. A
    NULL text counts as empty and consists of its end alone. With nothing to learn from, all
    words are unknown and the pieces keep the weights of the model file.

    Word counts stay distributed; only the frequent words and one weight per piece pass
    through the driver, both of fixed size.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    learn = F.coalesce(learn, F.lit(False))
    pieces, weights = read_pieces(model_file)
    with work_folder(spark, "word-counts") as work:
        counts = docs.select(body.alias("text"), learn.alias("learn")).mapInArrow(_count_words, "word binary, n long")
        words = work.store(counts.groupBy("word").agg(F.sum("n").alias("n")))
        total, distinct, texts = words.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
            F.coalesce(F.sum(F.when(F.col("word") == F.lit(END), F.col("n"))), F.lit(0)),
        ).first()

        use = _learn_pieces(words, pieces, weights)
        if use.any():
            weights = np.log((use + UNSEEN) / (use + UNSEEN).sum())
        scores = _Scores(total, distinct)

        def word_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(pieces, weights)
            for batch in batches:
                spelled = np.array([lattice.log_probability(w) for w in batch.column(0).to_pylist()]) / math.log(10)
                model = scores.model(batch.column(1).to_numpy(), spelled)
                yield pa.record_batch({"word": batch.column(0), "n": batch.column(1), "lattice": pa.array(model, pa.float64())})

        plain = words.where(F.col("word") != F.lit(END))
        scored = materialize(plain.mapInArrow(word_scores, "word binary, n long, lattice double"), "word-scores")

    frequent = scored.orderBy(F.col("n").desc(), "word").limit(FREQUENT_WORDS)
    table = frequent.select("word", "n", scores.base(F.col("n")).alias("base"), "lattice").toArrow()
    place = dict(zip(table["word"].to_pylist(), range(table.num_rows), strict=True))
    # The last row stands for words that aren't in the table; those are joined below.
    known, base, lattice = (np.append(table[c].to_numpy(), 0) for c in ("n", "base", "lattice"))
    known = (known > 0).astype(np.int64)
    shared = spark.sparkContext.broadcast((place, known, base, lattice))
    carried = [f"keep{i}" for i in range(len(keep))]

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with what its frequent words add, and one for each rarer word. The
        former has a word that is in no table, so that these rows spread over all tasks."""
        place, known, base, lattice = shared.value
        get, other = place.get, len(place)
        for batch in batches:
            out_row, out_word, out_n, sums, origin = [], [], [], [], []
            for i, (row, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                words = text.translate(ASCII_LOWER).split()
                at = [get(w, other) for w in words]
                where = np.array(at, np.int64)
                rare = Counter(w for w, k in zip(words, at, strict=True) if k == other)
                out_row += [row] * (1 + len(rare))
                out_word += [b" %d" % row, *rare]
                out_n += [0, *rare.values()]
                sums.append((len(words) + 1, int(known[where].sum()), float(base[where].sum()), float(lattice[where].sum())))
                sums += [(None, None, None, None)] * len(rare)
                origin += [i] + [None] * len(rare)
            taken = pa.array(origin, pa.int64())
            columns = [pa.array(out_row, pa.int64()), pa.array(out_word, pa.binary()), pa.array(out_n, pa.int64())]
            columns += [pa.array(x, t) for x, t in zip(zip(*sums, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)] if sums else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            columns += [batch.column(2 + k).take(taken) for k in range(len(carried))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "word", "times", "tokens", "known", "base", "model", *carried])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), body.alias("text"), *(F.col(c).alias(k) for c, k in zip(keep, carried, strict=True)))
    types = "".join(f", {k} {docs.schema[c].dataType.simpleString()}" for c, k in zip(keep, carried, strict=True))
    parts = rows.mapInArrow(split_texts, "row long, word binary, times long, tokens long, known long, base double, model double" + types)
    joined = parts.join(scored.select("word", F.col("n"), F.col("lattice")), "word", "left")
    end_base = scores.base(F.lit(texts))
    end_model = float(scores.model(np.array([texts]), np.array([0.0 if not texts else -np.inf]))[0])
    summed = joined.groupBy("row").agg(
        *(F.max(k).alias(k) for k in carried),
        F.max("tokens").alias("n_tokens"),
        (F.max("known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)) + F.lit(int(texts > 0))).alias("n_known"),
        (F.max("base") + F.sum(F.coalesce(F.col("times") * scores.base(F.col("n")), F.lit(0.0))) + end_base).alias("base_score"),
        (F.max("model") + F.sum(F.coalesce(F.col("times") * F.col("lattice"), F.lit(0.0))) + F.lit(end_model)).alias("score"),
    )
    return summed.select(
        *(F.col(k).alias(c) for c, k in zip(keep, carried, strict=True)),
        "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
    )
