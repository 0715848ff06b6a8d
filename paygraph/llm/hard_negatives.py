"""Hard negatives for training embeddings: near vectors that carry another label.

Vectors are scaled to integers, so that scores are exact and the same on every
machine.  Fast matrix products are exact in float32 only while sums stay below
2**24.  So the matrices are multiplied modulo several small primes, and the
remainders together tell the exact signed score.

Anchors are compared with all vectors, a block of anchors at a time.  A first pass
finds each anchor's positives, its nearest vectors of the same label.  A second one
looks for vectors of other labels in a window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged

#: Anchors that are compared with all vectors at once.
ANCHOR_BLOCK = 10_000
#: Anchors and vectors in one matrix product.
_SIDES = (128, 2048)
_LOWEST = np.iinfo(np.int64).min


class ExactProducts:
    """Inner products of integer vectors, exact if none exceeds ``most`` either way."""

    def __init__(self, dimensions: int, most: int):
        self.width = max(1, min(dimensions, 1024))
        half = isqrt((1 << 24) // self.width)
        self.primes: list[int] = []
        candidate = half * 2 + 1
        while prod(self.primes) <= 2 * most:
            if candidate > 2 and all(candidate % d for d in range(3, isqrt(candidate) + 1, 2)):
                self.primes.append(candidate)
            candidate -= 2

    def residues(self, x: np.ndarray) -> list[np.ndarray]:
        """Remainders nearest to zero, by prime."""
        return [_nearest_remainder(x, p).astype(np.float32) for p in self.primes]

    def __call__(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """All products of two sets of vectors, given as residues."""
        total, scale = np.zeros((len(a[0]), len(b[0])), np.int64), 1
        for p, x, y in zip(self.primes, a, b):
            product = np.zeros(total.shape, np.int64)
            for first in range(0, x.shape[1], self.width):
                product += (x[:, first : first + self.width] @ y[:, first : first + self.width].T).astype(np.int64)
            # The digit that makes the total agree with this remainder as well, without changing the earlier ones.
            total += scale * _nearest_remainder(_nearest_remainder(product - total, p) * pow(scale, -1, p), p)
            scale *= p
        return total


def _nearest_remainder(x: np.ndarray, p: int) -> np.ndarray:
    return (x + p // 2) % p - p // 2


class Best:
    """The first ``k`` vectors of each question so far, by falling score, then rising id."""

    def __init__(self, questions: int, k: int):
        self.scores = np.full((questions, k), _LOWEST)
        self.ids = np.full((questions, k), np.iinfo(np.int64).max)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Offer vectors to the questions from ``first`` on; ``fits`` marks those that may answer."""
        rows = slice(first, first + len(scores))
        question, vector = np.nonzero(fits & (scores >= self.scores[rows, -1:]))
        score, found = scores[question, vector], ids[vector]
        order = np.lexsort((found, -score, question))
        question, score, found = question[order], score[order], found[order]
        place = np.arange(len(question)) - np.searchsorted(question, question)
        k = self.scores.shape[1]
        use = place < k
        offered = np.full((2, len(scores), k), np.array([_LOWEST, np.iinfo(np.int64).max])[:, None, None])
        offered[:, question[use], place[use]] = score[use], found[use]
        both = np.hstack([self.scores[rows], offered[0]]), np.hstack([self.ids[rows], offered[1]])
        order = np.lexsort((both[1], -(both[0] + 1)), axis=1)[:, :k]
        self.scores[rows], self.ids[rows] = (np.take_along_axis(x, order, axis=1) for x in both)

    def lists(self) -> pa.RecordBatch:
        """One row per question with an answer; structs sort in the order of the answers."""
        some = self.scores > _LOWEST
        sizes = some.sum(axis=1)
        structs = pa.StructArray.from_arrays([pa.array(-self.scores[some]), pa.array(self.ids[some])], names=["away", "vec_id"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes[sizes > 0])]), pa.int32()), structs)
        return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sizes)), lists], names=["question", "found"])


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.floor(scale * x).astype(np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """One row per ``vec_id`` with a label and finite components, of the longest length in the table.

    Of several rows with one id the smallest counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    some = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = some.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    one = staged(one, "labelled_vectors")
    length = one.agg(F.max(F.size("embedding")).alias("n")).first().n
    return one.where(F.size("embedding") == F.lit(length))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256
) -> DataFrame:
    """Triplets for contrastive training: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; rows in which one is
    null, or a component null or not finite, take no part, and shorter vectors than
    the longest neither.  A score is the inner product of two vectors whose
    components x became ``floor(scale * x)``.  Higher scores come first, ties in
    order of ``vec_id``.  Anchors are the rows where ``is_anchor`` holds.  Their
    positives are the first other rows of the same label.  Negatives have another
    label and a score between ``least`` percent of the positive's and all of it.
    An anchor alone with its label has no rows.  Vectors so long that scores
    may leave the range of a long raise an error.
    """
    vectors = usable(vectors)
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2)))
    most, length = vectors.agg(F.max(norm), F.max(F.size("embedding"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not length:
        return vectors.sparkSession.createDataFrame([], schema)
    if most * 1.001 * 100 >= 2.0**63:
        raise ValueError("the vectors are too long for exact scores; use a smaller scale")
    products = ExactProducts(length, int(most * 1.001) + 1)
    anchors = staged(vectors.where(is_anchor), "anchors")
    blocks = ceil(anchors.count() / ANCHOR_BLOCK)
    found = vectors.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if len(asked):
            found = found.unionByName(_of_block(vectors, asked, products, positives, negatives, least, scale))
    return found


def _of_block(vectors: DataFrame, asked: pa.Table, products: ExactProducts, positives: int, negatives: int, least: int, scale: int) -> DataFrame:
    ids, labels = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy()
    anchors = _integers(asked.column("embedding").chunk(0), scale)

    def search(of: np.ndarray, k: int, fits) -> DataFrame:
        """The best ``k`` vectors for each question, the i-th of which is about anchor ``of[i]``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best, rows = Best(len(of), k), products.residues(anchors)
            for batch in batches:
                for start in range(0, batch.num_rows, _SIDES[1]):
                    part = batch.slice(start, _SIDES[1])
                    columns = products.residues(_integers(part.column(2), scale))
                    vec_ids, vec_labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                    for first in range(0, len(anchors), _SIDES[0]):
                        scores = products([r[first : first + _SIDES[0]] for r in rows], columns)
                        low, high = np.searchsorted(of, [first, first + _SIDES[0]])
                        scores = scores[of[low:high] - first]
                        best.add(low, scores, vec_ids, fits(slice(low, high), scores, vec_ids, vec_labels))
            yield best.lists()

        lists = vectors.select("vec_id", "label", "embedding").mapInArrow(run, "question long, found array<struct<away:bigint,vec_id:bigint>>")
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k)
        return staged(lists.groupBy("question").agg(merged.alias("found")), "near_vectors")

    def same_label(rows: slice, scores, vec_ids, vec_labels):
        return (labels[rows, None] == vec_labels) & (ids[rows, None] != vec_ids)

    near = search(np.arange(len(ids)), positives, same_label)
    pairs = near.select("question", F.inline("found")).orderBy("question", "away", "vec_id").toArrow().combine_chunks()
    of, positive_ids = pairs.column("question").to_numpy(), pairs.column("vec_id").to_numpy()
    tops = -pairs.column("away").to_numpy()

    def other_label(rows: slice, scores, vec_ids, vec_labels):
        top = tops[rows, None]
        return (labels[of[rows], None] != vec_labels) & (scores <= top) & (100 * scores >= least * top)

    answers = search(of, negatives, other_label)
    names = pa.table({"question": np.arange(len(of)), "anchor_id": ids[of], "positive_id": positive_ids, "positive_score": tops})
    # At most ANCHOR_BLOCK times ``positives`` rows.
    asked_pairs = F.broadcast(vectors.sparkSession.createDataFrame(names))
    each = answers.select("question", F.posexplode("found").alias("place", "near")).join(asked_pairs, "question")
    return each.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("negative_id"),
        "positive_score", (-F.col("near.away")).alias("negative_score"),
    )
