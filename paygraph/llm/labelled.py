"""An even sample of the labelled documents, for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labels of 0 or 1 with a document.

    Sorting by a hash draws evenly, and draws the same rows again if the job is
    repeated.  The ids drawn number ``most`` at the highest, so they are sent to
    all tasks.
    """
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int"))
    drawn = staged(known.orderBy(F.xxhash64("doc_id", "label")).limit(most), "labels")
    return staged(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label"), "labelled")
