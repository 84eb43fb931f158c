"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of equal length. Filters of several widths slide over the
embedded bytes of a window, each keeps its strongest response, and a softmax turns these
into language probabilities. A text's log probabilities are the mean over all its windows,
weighted by their length. The network is trained in numpy on a bounded sample of labelled
texts and is small enough to travel with the tasks that apply it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.text import ASCII_LOWER

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8

#: The training sample: texts of each language at most, and windows spread over each text.
TEXTS_PER_LANGUAGE = 300
WINDOWS_PER_TEXT = 3
EPOCHS = 6

#: Windows that go through the network at once.
BATCH = 128

UNDETERMINED = "und"


@dataclass
class ByteConvNet:
    """Parameters of the network; ``languages`` names its outputs."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]  # by width: (width, EMBEDDING, FILTERS)
    biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        hidden = FILTERS * len(WIDTHS)
        return cls(
            languages, normal(256, EMBEDDING, scale=0.5),
            [normal(w, EMBEDDING, FILTERS, scale=(w * EMBEDDING) ** -0.5) for w in WIDTHS],
            np.zeros(hidden, np.float32), normal(hidden, len(languages), scale=hidden**-0.5),
            np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.biases, self.output, self.output_bias]

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """By width: the response of each filter at each position."""
        embedded = self.embedding[windows].reshape(len(windows), -1)
        for width, kernel in zip(WIDTHS, self.filters, strict=True):
            spans = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
            yield spans.reshape(-1, width * EMBEDDING).dot(kernel.reshape(-1, FILTERS)).reshape(len(windows), -1, FILTERS)

    def _log_softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.biases, 0) @ self.output + self.output_bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """By window and language; ``windows`` are rows of WINDOW bytes."""
        return self._log_softmax(np.concatenate([r.max(axis=1) for r in self._responses(windows)], axis=1))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        best = [r.argmax(axis=1) for r in self._responses(windows)]
        rows = np.arange(len(windows))[:, None, None]
        seen = [windows[rows, at[:, :, None] + np.arange(w)] for at, w in zip(best, WIDTHS, strict=True)]
        pooled = np.concatenate(
            [np.einsum("bfwd,wdf->bf", self.embedding[x], k) for x, k in zip(seen, self.filters, strict=True)], axis=1
        )
        hidden = np.maximum(pooled + self.biases, 0)
        error = np.exp(self._log_softmax(pooled))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.output.T) * (hidden > 0)
        to_embedding, to_filters = np.zeros_like(self.embedding), []
        for i, (x, kernel) in enumerate(zip(seen, self.filters, strict=True)):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            to_filters.append(np.einsum("bfwd,bf->wdf", self.embedding[x], part))
            np.add.at(to_embedding, x, np.einsum("bf,wdf->bfwd", part, kernel))
        return [to_embedding, *to_filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteConvNet:
    """Fit a network by stochastic gradient descent with adaptive moments."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet.fresh(languages, rng)
    mean = [np.zeros_like(p) for p in net.parameters()]
    square = [np.zeros_like(p) for p in net.parameters()]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            for p, g, m, s in zip(net.parameters(), net.gradients(windows[chosen], labels[chosen]), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def _cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts with A-Z in lower case, the last one of each filled up with zero
    bytes; their number by text."""
    counts = [-(-len(t) // WINDOW) for t in texts]
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    return np.frombuffer(padded.translate(ASCII_LOWER), np.uint8).reshape(-1, WINDOW), np.array(counts, np.int64)


def training_sample(docs: DataFrame, text: str, lang: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows and labels of at most TEXTS_PER_LANGUAGE different texts of each language, chosen
    by their hash. Only these windows leave the executors."""
    labelled = docs.where(F.col(lang).isNotNull() & (F.octet_length(text) > 0))
    chance = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / float(1 << 30)
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).agg(F.approx_count_distinct(F.xxhash64(text))).collect()}
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64), []
    shares = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.5 * TEXTS_PER_LANGUAGE / n))))
    body = F.col(text).cast("binary")
    last = F.greatest(F.octet_length(text) - WINDOW, F.lit(0))
    spread = F.array(*(
        F.substring(body, (last * i / max(1, WINDOWS_PER_TEXT - 1)).cast("int") + 1, F.lit(WINDOW)) for i in range(WINDOWS_PER_TEXT)
    ))
    chosen = labelled.where(chance <= shares[F.col(lang)]).select(
        F.col(lang).alias("lang"), F.array_distinct(spread).alias("windows"), chance.alias("chance")
    ).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "windows"))
    sample = chosen.withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE).orderBy("chance", "lang", "windows").collect()
    languages, parts, labels = sorted(counts), [], []
    for row in sample:
        parts += map(bytes, row.windows)
        labels += [languages.index(row.lang)] * len(row.windows)
    return _cut(parts)[0], np.array(labels, np.int64), languages


def _predict(net: ByteConvNet, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Most probable language and its probability for each text, all of them non-empty."""
    windows, counts = _cut(texts)
    logs = np.concatenate([net.log_probabilities(windows[i : i + BATCH]) for i in range(0, len(windows), BATCH)])
    firsts = np.cumsum(counts) - counts
    weights = np.full(len(windows), WINDOW, np.float64)
    weights[firsts + counts - 1] = [len(t) - (n - 1) * WINDOW for t, n in zip(texts, counts.tolist(), strict=True)]
    mean = np.add.reduceat(logs * weights[:, None], firsts) / np.add.reduceat(weights, firsts)[:, None]
    shares = np.exp(mean - mean.max(axis=1, keepdims=True))
    shares /= shares.sum(axis=1, keepdims=True)
    return shares.argmax(axis=1), shares.max(axis=1)


def identify(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang") -> Column:
    """``struct<lang_pred: string, score: double>`` for the text of each row.

    The network learns from the rows of ``docs`` that ``learn`` marks and whose ``lang`` is
    known. A NULL text, one without any letter, and every text if there is nothing to learn
    from, is ``und`` with score 0.
    """
    windows, labels, languages = training_sample(docs.where(F.coalesce(learn, F.lit(False))), text, lang)
    if not languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = train(windows, labels, languages)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [UNDETERMINED] * len(batch), [0.0] * len(batch)
            group, size = [], 0
            texts = batch.to_pylist()
            for i, value in enumerate(texts):
                if value:
                    group.append(i)
                    size += len(value)
                if group and (size > BATCH * WINDOW * 16 or i + 1 == len(texts)):
                    best, score = _predict(net, [texts[k] for k in group])
                    for k, b, s in zip(group, best.tolist(), score.tolist(), strict=True):
                        names[k], scores[k] = languages[b], s
                    group, size = [], 0
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Else a filter on the result would run the network once more.
    return predicted.asNondeterministic()(F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary")))
