"""Toxic text by a linear classifier over character n-grams, scaled by naive Bayes ratios.

An n-gram's feature is its naive Bayes log-count ratio: how much commoner it is
among toxic texts.  The classifier learns weights for these scaled features, so
it starts from the naive Bayes answer and corrects what that counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import SpanHasher, add_columns, by_bytes, flat_bytes, lower_ascii
from .labelled import sample_labelled

#: Bytes in an n-gram; ASCII letters are lower-cased first.
SIZES = (4, 5)
BITS = 18
#: Ratios are moved towards one by this many of their standard errors, since few texts prove little.
DOUBT = 2.0
#: N-grams of texts that one part of a fitting step goes through.
BLOCK = 500_000
#: The classifier is fitted to at most this many labelled documents, drawn evenly.
FIT_ROWS = 10_000


def _ngrams(column: pa.Array, use: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram) pairs as row numbers and hashes; only n-grams marked in ``use`` if given."""
    data, offsets = flat_bytes(column)
    hasher = SpanHasher(lower_ascii(data))
    pairs = []
    for size in SIZES:
        hashes = (hasher.all_of(size) >> np.uint64(64 - BITS)).astype(np.int64)
        at = np.flatnonzero(use[hashes]) if use is not None else np.arange(len(hashes))
        rows = np.searchsorted(offsets, at, side="right") - 1
        inside = at + size <= offsets[rows + 1]
        pairs.append(rows[inside] << BITS | hashes[at[inside]])
    distinct = np.unique(np.concatenate(pairs))
    return distinct >> BITS, distinct & ((1 << BITS) - 1)


def _count(drawn: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts labelled 1 and 0 each hashed n-gram occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows, hashes = _ngrams(part.column(0))
                toxic = part.column(1).to_numpy()[rows] > 0
                counts += [np.bincount(hashes[k], minlength=1 << BITS) for k in (toxic, ~toxic)]
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["h", "toxic", "clean"])

    found = drawn.mapInArrow(run, "h long, toxic long, clean long").groupBy("h").agg(F.sum("toxic"), F.sum("clean")).toPandas()
    counts = np.zeros((2, 1 << BITS))
    counts[:, found["h"].to_numpy(np.int64)] = found.iloc[:, 1:].to_numpy().T
    return counts[0], counts[1]


def _fit(features: list[np.ndarray], scale: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated gradient steps.

    Text ``i`` has the n-grams ``features[i]``, whose values are their ``scale``; all
    other values are zero.  Each step goes through the texts in blocks, so that it
    needs little memory beside them.
    """
    lengths = np.array([len(f) for f in features])
    block = np.cumsum(lengths) // BLOCK
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    blocks = [(slice(i, j), np.concatenate(features[i:j]).astype(np.intp)) for i, j in zip(starts, [*starts[1:], len(features)])]
    weights, bias = np.zeros(len(scale)), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    speed, bias_speed = np.zeros_like(weights), 0.0
    # A step no longer than the curvature allows, which is at most a quarter of the mean squared row.
    rate = 4 / (sum(float((scale[found] ** 2).sum()) for _, found in blocks) / len(y) + 1)
    for _ in range(steps):
        scaled, slope, bias_slope = weights * scale, np.zeros_like(weights), 0.0
        for texts, found in blocks:
            rows = np.repeat(np.arange(texts.stop - texts.start), lengths[texts])
            sums = np.bincount(rows, scaled[found], texts.stop - texts.start) + bias
            error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - y[texts]) / len(y)
            slope += np.bincount(found, error[rows], len(scale))
            bias_slope += error.sum()
        speed = 0.9 * speed - rate * (scale * slope + penalty * weights)
        bias_speed = 0.9 * bias_speed - rate * bias_slope
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def add_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``: how likely each document is to be labelled 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are ignored).  Whole
    texts are scored; empty and null ones get the score of a text without any
    known n-gram.  If all labels are equal, that label is every score; without
    labels it is 0.5.
    """
    drawn = sample_labelled(docs, labels, FIT_ROWS)
    toxic, clean = _count(drawn)
    n = {r.label: r["count"] for r in drawn.groupBy("label").count().collect()}
    if len(n) < 2:
        return docs.withColumn("score", F.lit(float(next(iter(n), 0.5))))
    share = n[1] / (n[0] + n[1])
    # One more text with each n-gram, toxic by the overall share, so that n-grams never seen have a ratio of one.
    ratios = np.log((toxic + share) / n[1]) - np.log((clean + 1 - share) / n[0])
    error = np.sqrt(1 / (toxic + share) + 1 / (clean + 1 - share))
    ratios = np.sign(ratios) * np.maximum(0, np.abs(ratios) - DOUBT * error)
    # N-grams with a ratio of one say nothing; all others are weighed, however many there are.
    use = ratios != 0
    weighed = np.flatnonzero(use)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows, hashes = _ngrams(part.column(0), use)
                found = np.split(np.searchsorted(weighed, hashes).astype(np.int32), np.searchsorted(rows, np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_arrays([pa.array([f.tobytes() for f in found], pa.binary()), part.column(1)], names=["features", "label"])

    texts = drawn.mapInArrow(present, "features binary, label int").toPandas()
    weights, bias = _fit([np.frombuffer(f, np.int32) for f in texts.features], ratios[weighed], texts.label.to_numpy(float))
    table = np.zeros(1 << BITS, np.float32)
    table[weighed] = weights * ratios[weighed]

    def make():
        def columns(batch: pa.RecordBatch) -> list:
            rows, hashes = _ngrams(batch.column(batch.schema.get_field_index("text")), use)
            sums = np.bincount(rows, table[hashes], batch.num_rows) + bias
            return [pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))]

        return columns

    return add_columns(docs, "score double", make)
