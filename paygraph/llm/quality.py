"""Document quality from random-indexing word vectors and a small neural network.

Every token has a random sparse index vector, derived from its hash.  Its word
vector is the sum of its neighbours' index vectors over the whole corpus, so
tokens used alike get similar vectors, rare ones included.  A document is the
mean and the spread of its tokens' vectors, judged by a two-layer network.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import SpanHasher, add_columns, by_bytes, flat_bytes
from .labelled import sample_labelled

#: Tokens share this many rows of the vector table by their hash, which bounds the table.
ROWS = 1 << 14
DIMENSIONS = 24
#: The network is fitted to at most this many labelled documents, drawn evenly.
FIT_ROWS = 20_000

# Lower-case letters with all non-ASCII bytes, capitals, digits, white space, and other marks.
_CLASSES = np.full(256, 4, np.uint8)
_CLASSES[97:123] = _CLASSES[128:] = 0
_CLASSES[65:91] = 1
_CLASSES[48:58] = 2
_CLASSES[[32, *range(9, 14)]] = 3


def _index_vectors() -> np.ndarray:
    """Per table row a vector with two ones and two minus ones."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((ROWS, DIMENSIONS), np.int8)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (ROWS, 1)), axis=1)[:, :4]
    np.put_along_axis(vectors, places, np.array([[1, 1, -1, -1]], np.int8), axis=1)
    return vectors


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all tokens, and the n + 1 offsets of each text's tokens.

    A token is a run of bytes of one class, so "WORD!!" gives its letters and its marks.
    """
    data, offsets = flat_bytes(column)
    classes = _CLASSES[data]
    first = np.ones(len(data), bool)
    first[1:] = classes[1:] != classes[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    words = classes[starts] != 3
    starts, ends = starts[words], ends[words]
    rows = (SpanHasher(data)(starts, ends) >> np.uint64(50)).astype(np.int64)
    return rows, np.searchsorted(starts, offsets)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector table, summed over all texts: ``ROWS`` unit vectors, whatever the size of the corpus."""
    index = _index_vectors()
    sums = [f"d{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, DIMENSIONS), np.int64)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows, offsets = _tokens(part.column(0))
                if len(rows) < 2:
                    continue
                inside = np.ones(len(rows) - 1, bool)
                inside[offsets[(offsets > 0) & (offsets < len(rows))] - 1] = False
                left, right = rows[:-1][inside], rows[1:][inside]
                # Neighbours that meet often are counted once, with their number.
                pairs, n = np.unique(np.concatenate([left * ROWS + right, right * ROWS + left]), return_counts=True)
                of, near = pairs // ROWS, pairs % ROWS
                starts = np.flatnonzero(np.diff(of, prepend=-1))
                if len(of):
                    total[of[starts]] += np.add.reduceat(index[near] * n[:, None], starts, axis=0)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T.copy())], names=["row", *sums])

    parts = docs.select("text").mapInArrow(run, "row long, " + ", ".join(f"{c} long" for c in sums))
    found = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in sums]).toPandas()
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    vectors[found["row"].to_numpy(np.int64)] = found[sums].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _pooler(vectors: np.ndarray):
    """From a batch to the mean and standard deviation of each text's word vectors, and the logarithm of its tokens."""
    squares = vectors**2

    def pool(batch: pa.RecordBatch) -> np.ndarray:
        rows, offsets = _tokens(batch.column(batch.schema.get_field_index("text")))
        n = np.diff(offsets)
        out = np.zeros((len(n), 2 * DIMENSIONS + 1), np.float32)
        some = np.flatnonzero(n)
        if len(some):
            mean, square = (np.add.reduceat(v[rows], offsets[some], axis=0) / n[some, None] for v in (vectors, squares))
            out[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0)), np.log1p(n[some, None])])
        return out

    return pool


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Add ``pooled``: the inputs of the network for each document."""

    def make():
        pool = _pooler(vectors)
        return lambda batch: [pa.array(list(pool(batch)), pa.list_(pa.float32()))]

    return add_columns(docs, "pooled array<float>", make)


class Network:
    """Two layers over standardised inputs, with probabilities calibrated by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-4, 1.0
        self.weights = [
            rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
            rng.normal(0, hidden**-0.5, hidden), np.zeros(1),
        ]
        order = rng.permutation(len(x))
        kept, fit = order[: len(x) // 5], order[len(x) // 5 :]
        self._descend(x[fit], y[fit], rng, epochs)
        if len(kept):
            # The temperature that makes the rows left out likeliest.
            raw, options = self.logits(x[kept]), np.geomspace(0.25, 8, 41)
            loss = [np.logaddexp(0, np.where(y[kept] > 0, -raw, raw) / t).mean() for t in options]
            self.temperature = float(options[int(np.argmin(loss))])

    def _descend(self, x: np.ndarray, y: np.ndarray, rng, epochs: int) -> None:
        x = (x - self.mean) / self.scale
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                w1, b1, w2, b2 = self.weights
                h = np.maximum(x[rows] @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - y[rows]) / max(len(rows), 1)
                back = np.outer(error, w2) * (h > 0)
                slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                step += 1
                for w, g, (m, v) in zip(self.weights, slopes, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def add_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``: how likely each document is to be labelled 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are ignored).  The
    word vectors cover all documents, the network at most ``FIT_ROWS`` labelled
    ones.  Empty and null texts are scored like any other.  If all labels are
    equal, that label is every score; without labels it is 0.5.
    """
    vectors = word_vectors(docs)
    drawn = pooled(sample_labelled(docs, labels, FIT_ROWS), vectors).select("pooled", "label").toPandas()
    if drawn.label.nunique() < 2:
        return docs.withColumn("score", F.lit(float(drawn.label.iloc[0]) if len(drawn) else 0.5))
    network = Network(np.stack(drawn.pooled), drawn.label.to_numpy(float))

    def make():
        pool = _pooler(vectors)
        return lambda batch: [pa.array(network.probability(pool(batch)))]

    return add_columns(docs, "score double", make)
