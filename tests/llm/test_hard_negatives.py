from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paygraph.llm.hard_negatives import ExactProducts, hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, question string"


def plain(rows, anchors, scale=256):
    """Triplets straight from the definition, in whole numbers of any size."""
    rows = [(i, label, [int(np.floor(scale * x)) for x in v]) for i, label, v in rows]
    out = set()
    for a, label, x in rows:
        if a % anchors:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a)
        for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive]
            out |= {(a, p, k + 1, i, -positive, -negative) for k, (negative, i, _) in enumerate(near[:5])}
    return out


@pytest.mark.parametrize("size", [1, 3e4])
def test_equals_the_definition_with_ties_and_long_vectors(spark, size):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 12)) * size
    x[40:120] = x[40]
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(x.tolist())]
    df = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(3)
    got = {tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()}
    assert got == plain(rows, 10) and len(got) > 100


def test_unusable_rows_take_no_part(spark):
    nan = float("nan")
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 1.0]), (2, 2, [0.9, 0.0]), (3, None, [1.0, 1.0]), (4, 2, None),
            (5, 2, [nan, 1.0]), (6, 2, [None, 1.0]), (7, 2, [0.95]), (None, 2, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    assert [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(df, F.col("vec_id") < 0).count() == 0


def test_products_of_many_dimensions():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-(2**20), 2**20, (5, 3000)), rng.integers(-(2**20), 2**20, (7, 3000))
    products = ExactProducts(3000, 3000 * 2**40)
    assert (products(products.residues(a), products.residues(b)) == a @ b.T).all()
