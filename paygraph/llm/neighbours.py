"""Nearest vectors by inner product, found with multiprobe p-stable hashing.

A hash table cuts a few random projections into cells.  A query visits the cells
in the order of how likely they hold a near vector, until the estimated chance of
having met one is high enough.  The candidates of all tables are merged and
ranked by their exact inner products.  Queries that meet fewer vectors than asked
for are compared with all of them.

Inner products become distances by one more coordinate, which gives all stored
vectors the norm of the longest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product
from math import ceil, erf, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.planning import staged

#: Vectors, drawn evenly, from which the width of the cells is set.
FIT_ROWS = 2048
#: Distinct vectors in a slice of the tables; cells are split between slices, so none outgrows a task.
SLICE_ROWS = 1_000_000
#: Queries that are compared with all vectors at once.
QUERY_BLOCK = 10_000
_OFFSETS = np.arange(-2, 3)


class Index(NamedTuple):
    """Projections and cells of all tables.

    ``reach`` is the usual distance of a near vector, and ``chance`` the
    estimated probability per table of meeting one, which ends a query's visits.
    """

    norm: float
    reach: float
    dimensions: int
    tables: int
    hashes: int
    chance: float

    @property
    def width(self) -> float:
        return 1.6 * self.reach

    def projected(self, x: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.dimensions, table])
        return x @ rng.normal(size=(self.dimensions + 1, self.hashes)) + rng.uniform(0, self.width, self.hashes)

    def cells(self, x: np.ndarray, table: int) -> np.ndarray:
        """The cell of each stored vector."""
        x = x / self.norm
        last = np.sqrt(np.maximum(1 - (x**2).sum(axis=1, keepdims=True), 0))
        return _number(np.floor(self.projected(np.hstack([x, last]), table) / self.width).astype(np.int64))

    def visits(self, q: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the queries and the cells they visit."""
        q = np.hstack([q / np.linalg.norm(q, axis=1, keepdims=True), np.zeros((len(q), 1))])
        at = self.projected(q, table)
        home = np.floor(at / self.width)
        # Chance of each cell along one projection, as near vectors are spread around the query.
        edges = (np.append(_OFFSETS, 3) + home[..., None]) * self.width - at[..., None]
        below = np.vectorize(lambda z: erf(z / sqrt(2)) / 2)(edges / self.reach)
        along = np.diff(below, axis=2)
        moves = np.array(list(product(range(len(_OFFSETS)), repeat=self.hashes)))
        chance = np.prod([along[:, i, moves[:, i]] for i in range(self.hashes)], axis=0)
        order = np.argsort(-chance, axis=1)
        met = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
        rows, rank = np.nonzero(np.hstack([np.zeros((len(q), 1)), met[:, :-1]]) < self.chance)
        return rows, _number(home[rows].astype(np.int64) + _OFFSETS[moves[order[rows, rank]]])


def _number(cells: np.ndarray) -> np.ndarray:
    """One number per cell; cells that happen to share one only add candidates."""
    number = np.zeros(len(cells), np.int64)
    for column in cells.T:
        number = number * 1_000_003 + column
    return number


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """One row per ``vec_id`` with finite components that are not all zero, of the longest length in the table.

    Of several vectors with one id the smallest counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    some = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    one = staged(some.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    length = one.agg(F.max(F.size("embedding")).alias("n")).first().n
    return one.where(F.size("embedding") == F.lit(length))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 2, hashes: int = 4, chance: float = 0.75) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query has fewer rows only if there are fewer other vectors.  Both inputs have the rows that ``usable`` gives.  Ties go to the smaller
    id.  More ``hashes`` cut finer cells for larger tables; a higher ``chance``
    finds more of the true neighbours and visits more cells.
    """
    # Equal vectors are hashed and compared once; more than k + 1 of their ids can't be among the results.
    by_id = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = vectors.withColumn("n", by_id).where(F.col("n") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = staged(distinct, "distinct_vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, longest, n_ids = distinct.agg(F.count("*"), F.max(norm), F.sum(F.size("ids"))).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = np.array([r.embedding for r in distinct.orderBy(F.xxhash64("embedding")).limit(FIT_ROWS).select("embedding").collect()], float) / longest
    apart = np.sqrt(np.maximum(2 - 2 * (drawn[:256] / np.linalg.norm(drawn[:256], axis=1, keepdims=True)) @ drawn.T, 0))
    # Wide enough for nine tenths of the vectors, those that lie alone included.
    near = np.quantile(np.quantile(np.sort(apart, axis=1)[:, 1:], min(1, k / n), axis=1), 0.9) if len(drawn) > 1 else 1.0
    index = Index(longest, max(float(near), 1e-3), drawn.shape[1], tables, hashes, chance)
    slices = ceil(n / SLICE_ROWS)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            for table in range(tables if len(x) else 0):
                cells = pa.array(index.cells(x, table))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([table] * len(x), pa.int32()), cells, pa.nulls(len(x), pa.int64()), batch.column(1), batch.column(0)],
                    names=["table", "cell", "query_id", "ids", "embedding"],
                )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                for table in range(tables):
                    rows, cells = index.visits(_matrix(part.column(1)), table)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([table] * len(rows), pa.int32()), pa.array(cells), part.column(0).take(pa.array(rows)),
                         pa.nulls(len(rows), pa.list_(pa.int64())), part.column(1).take(pa.array(rows))],
                        names=["table", "cell", "query_id", "ids", "embedding"],
                    )

    kind = dict(distinct.dtypes)["embedding"]
    schema = f"table int, cell long, query_id long, ids array<long>, embedding {kind}"
    stored = distinct.select("embedding", "ids").mapInArrow(store, schema).withColumn("slice", F.pmod(F.xxhash64("embedding"), F.lit(slices)))
    visits = queries.select("vec_id", "embedding").mapInArrow(visit, schema).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
    met = stored.unionByName(visits).repartition("table", "cell", "slice")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            yield _best(pa.Table.from_batches(batches).combine_chunks(), k)

    # Each partition gives one short list per query; sorting by the negative score puts ties in order of id.
    lists = "query_id long, found array<struct<away:double,vec_id:long>>"
    merged = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k)
    near = staged(met.mapInArrow(compare, lists).groupBy("query_id").agg(merged.alias("found")), "near_vectors")

    # Vectors that lie alone may share their cells with too few others.
    near = near.where(F.size("found") >= min(k, n_ids))
    alone = queries.select("vec_id", "embedding").join(near, F.col("vec_id") == F.col("query_id"), "left_anti")
    alone = staged(alone, "lone_queries")
    blocks = ceil(alone.count() / QUERY_BLOCK)
    for block in range(blocks):
        asked = alone.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        all_lists = distinct.select("embedding", "ids").mapInArrow(_against_all(asked, k), lists)
        near = near.unionByName(staged(all_lists.groupBy("query_id").agg(merged.alias("found")), "near_vectors"))
    ranked = near.select("query_id", F.posexplode("found").alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score"))


def _against_all(asked: pa.Table, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A map from a partition of the vectors to the ``k`` best of them for each of the queries ``asked``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not (batches and asked.num_rows):
            return
        held = pa.Table.from_batches(batches).combine_chunks()
        vectors, ids = held.column("embedding").chunk(0), held.column("ids").chunk(0)
        one = pa.array(np.zeros(len(held) + len(asked), np.int64))
        rows = {
            "table": one, "cell": one, "slice": one,
            "query_id": pa.concat_arrays([pa.nulls(len(held), pa.int64()), asked.column("vec_id").chunk(0)]),
            "ids": pa.concat_arrays([ids, pa.nulls(len(asked), ids.type)]),
            "embedding": pa.concat_arrays([vectors, asked.column("embedding").chunk(0).cast(vectors.type)]),
        }
        yield _best(pa.table(rows), k)

    return compare


def _best(rows: pa.Table, k: int) -> pa.RecordBatch:
    """The ``k`` best candidates of each query among the cells of one partition."""
    column = lambda name: rows.column(name).chunk(0)
    keys = np.stack([column(c).to_numpy() for c in ("table", "cell", "slice")])
    order = np.lexsort(keys)
    borders = np.flatnonzero((np.diff(keys[:, order], axis=1) != 0).any(axis=0)) + 1
    asking = column("query_id").is_valid().to_numpy(zero_copy_only=False)
    vectors, ids = _matrix(column("embedding")), column("ids").to_pylist()
    query_ids = column("query_id").fill_null(0).to_numpy()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for cell in np.split(order, borders):
        asked, held = cell[asking[cell]], cell[~asking[cell]]
        if not len(held):
            continue
        block = max(1, 4_000_000 // len(held))
        for first in range(0, len(asked), block):
            here = asked[first : first + block]
            products = vectors[here] @ vectors[held].T
            # One more than k, since a query may meet itself; sums may differ in their last digits here.
            least = np.partition(products, -min(k + 1, len(held)), axis=1)[:, -min(k + 1, len(held))]
            q, x = np.nonzero(products >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None])))
            q, x = here[q], held[x]
            scores = (vectors[q] * vectors[x]).sum(axis=1)
            sizes = [len(ids[i]) for i in x]
            found.append((np.repeat(query_ids[q], sizes), np.array([i for j in x for i in ids[j]], np.int64), np.repeat(scores, sizes)))
    query, vec, score = (np.concatenate(c) for c in zip(*found))
    other = query != vec
    query, vec, score = query[other], vec[other], score[other]
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    fresh = np.ones(len(query), bool)
    fresh[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])
    query, vec, score = query[fresh], vec[fresh], score[fresh]
    first = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    best = place < k
    near = pa.StructArray.from_arrays([pa.array(-score[best]), pa.array(vec[best])], names=["away", "vec_id"])
    queries, sizes = np.unique(query[best], return_counts=True)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), near)
    return pa.RecordBatch.from_arrays([pa.array(queries), lists], names=["query_id", "found"])
