"""Shards of near-equal size from sampled splitters over an ordered key.

Keys are drawn with chances in proportion to row sizes; their quantiles cut the
key order into many ranges of similar size.  Exact sums per range then place
every row, so the sample decides how the work is dealt out and never which rows
a shard gets.  A key that overfills a range gets one of its own, and only its
rows are dealt out one by one.
"""

from __future__ import annotations

from collections import Counter
from math import inf, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.planning import staged

#: Sampled keys for each range; a range then rarely holds over 1.5 times its share.
SAMPLES_PER_RANGE = 100


def shard_by_size(rows: DataFrame, key: str, size: str, tie: str, shards: int, ranges_per_shard: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1, near equal in summed ``size``) and ``slot`` (from 0, without gaps).

    ``key`` is a long column; rows with equal keys stay neighbours, and in one
    shard unless they fill more than a range.  ``tie`` orders and subdivides
    them.  ``size`` is a positive long.  Null keys count as the smallest key.
    An empty table gives an empty result.
    """
    spark = rows.sparkSession
    rows = staged(rows.withColumn("_key", F.coalesce(F.col(key), F.lit(-(1 << 63)))), "shard_rows")
    total = rows.agg(F.sum(size).alias("n")).first().n or 0
    n_ranges = shards * ranges_per_shard
    chance = F.col(size) * F.lit(n_ranges * SAMPLES_PER_RANGE / max(total, 1))
    # An even draw from the row itself: the same rows give the same splitters again.
    draw = F.shiftrightunsigned(F.xxhash64("_key", tie, F.lit("draw")), 11) / F.lit(float(1 << 53))
    cuts = [i / n_ranges for i in range(1, n_ranges)]
    place = F.col("_key").cast("double")
    found = rows.where(draw < chance).select(F.percentile_approx(place, cuts, 10 * n_ranges).alias("cuts")).first().cuts
    share = max(total / n_ranges, 1.0)
    # A key that fills two ranges is met by two cuts; exact sums tell which of the repeated ones fill more than one.
    repeated = [x for x, n in Counter(found or []).items() if n > 1]
    sums = rows.where(place.isin(repeated)).groupBy("_key").agg(F.sum(size).alias("n")).where(F.col("n") > share)
    frequent = [r["_key"] for r in sums.collect()] if repeated else []
    splits = [-inf, *sorted({*(found or []), *(nextafter(float(x), inf) for x in frequent), 0.0}), inf]
    ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(rows.withColumn("_place", place))

    # At most n_ranges + 1 rows, so their broadcast and their one-task window stay small.
    parts = ranged.groupBy("_range").agg(F.ceil(F.sum(size) / F.lit(2 * share)).alias("_parts"))
    dealt = F.when(F.col("_key").isin(frequent), F.xxhash64(tie)).otherwise(F.xxhash64("_key"))
    part = F.when(F.col("_parts") > 1, F.pmod(dealt, F.col("_parts"))).otherwise(F.lit(0).cast("long"))
    celled = ranged.join(F.broadcast(parts), "_range").withColumn("_part", part)
    # Parts take up twice the share of a range on average, which bounds their number by 1.5 * n_ranges + 1.
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        celled.groupBy("_range", "_part").agg(F.sum(size).alias("_size"))
        .select("_range", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    )
    cell = Window.partitionBy("_range", "_part").orderBy("_key")
    smaller_keys = F.coalesce(F.sum(size).over(cell.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shard = F.least(F.floor((F.col("_before") + smaller_keys) * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int")
    placed = staged(celled.join(F.broadcast(cells), ["_range", "_part"]).withColumn("shard", shard), "shard_places")

    # A shard is a run of cells; its rows are numbered inside each cell, after those of its earlier cells.
    piece = ["shard", "_range", "_part"]
    earlier = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy(piece).count().select(*piece, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    row = F.row_number().over(Window.partitionBy(piece).orderBy("_key", tie)) - 1
    slots = placed.join(F.broadcast(firsts), piece).withColumn("slot", (F.col("_first") + row).cast("long"))
    return slots.select(*[c for c in rows.columns if c not in ("_key", "shard", "slot")], "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Documents in shards of near-equal bytes, with equal texts next to each other.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one, so that empty texts
    count), ``text_crc32``, ``shard`` and ``slot``.  A null text has size 1 and
    the checksum of the empty text.  Repeated rows are all kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
    )
    return shard_by_size(rows, "_text", "size", "doc_id", shards).drop("_text")
