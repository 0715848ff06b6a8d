"""Plan helpers: keep expensive expressions evaluated once, and stage reused results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: Sequence[str], exprs: Sequence[Column]) -> DataFrame:
    """Add ``exprs`` (each aliased) as columns computed exactly once per row.

    Catalyst pushes filters below projections by substituting each column
    with its defining expression, so a predicate on a field of a parsed JSON
    record would parse the record again for every field it reads.  Columns
    produced by a generator cannot be substituted, so evaluating the
    expressions as a one-element ``inline`` pins them in place: later
    filters and projections read the computed values.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back.

    Used for intermediate results that a plan reads several times (a sample
    feeds its histogram, its cut and its join; a graph feeds degrees,
    orientation and closing checks).  The upstream plan runs once, lineage is
    cut so a lost executor does not recompute the whole chain, and the
    written table carries real sizes for the join planner.
    """
    from ..sources.stores import new_run_dir

    spark = df.sparkSession
    path = new_run_dir(spark, f"stage/{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
