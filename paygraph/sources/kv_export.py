"""Export rows to a key-value serving store, one connection per task.

``export_key_value`` repartitions by key (so each key is written by exactly
one task) and opens one client per partition through ``client_factory``.
A client is any object with ``put(key, value)``, ``close()``, which publishes
what was put, and ``abort()``, which discards it when the task fails.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_key_value(
    rows: DataFrame, key_col: str, value_col: str, client_factory: Callable[[int, int], object], partitions: int
) -> None:
    """Write ``(key, value)`` string pairs through one client per task.

    This module is shipped with the task by value, so executors need no
    installed copy of the package to run the writer.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pairs = rows.select(F.col(key_col).cast("string").alias("k"), F.col(value_col).cast("string").alias("v"))
    pairs = pairs.repartition(partitions, "k")

    def write_partition(it: Iterable) -> None:
        ctx = TaskContext.get()
        client = client_factory(ctx.partitionId(), ctx.attemptNumber())
        try:
            for row in it:
                client.put(row.k, row.v)
        except BaseException:
            client.abort()
            raise
        client.close()

    pairs.foreachPartition(write_partition)


def serving_pairs(counts: DataFrame, edge_lists: DataFrame, metrics: DataFrame) -> DataFrame:
    """The serving store's content as (key, value) strings.

    Keys: ``num_<category>`` for labelled counts, ``edges:<category>:<bucket>``
    for bucketed edge lists (JSON), ``<metric>:<category>`` for metrics.
    """
    count_pairs = counts.select(
        F.concat(F.lit("num_"), F.col("category")).alias("key"), F.col("n").cast("string").alias("value")
    )
    list_pairs = edge_lists.select(
        F.concat_ws(":", F.lit("edges"), F.col("category"), F.col("bucket").cast("string")).alias("key"),
        F.to_json(F.col("edges")).alias("value"),
    )
    metric_pairs = metrics.select(
        F.concat_ws(":", F.col("metric"), F.coalesce(F.col("category"), F.lit("all"))).alias("key"),
        F.col("value").cast("string").alias("value"),
    )
    return count_pairs.unionByName(list_pairs).unionByName(metric_pairs)
