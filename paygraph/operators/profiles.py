"""Per-user profiles: attributes, payment counts and neighbour lists.

Both parties of every payment contribute, so profiles are built from an
``explode`` of the two sides followed by one aggregate per user.  Hot
users (one account may be party to a third of all payments) are handled by
the aggregate's map-side partial step for counts and ``max_by``.  Neighbour
lists are as long as a user's payments by definition; all five come from a
single aggregate per user, so the edges are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import CATEGORIES, UNCATEGORIZED
from ..schemas import NEIGHBOR_COLUMNS, PROFILE_ATTRIBUTES

NEIGHBOR_CATEGORIES = (*CATEGORIES, UNCATEGORIZED)


def party_rows(payments: DataFrame, order_cols) -> DataFrame:
    """One row per party: (id, attributes, side, order columns)."""
    def side(prefix: str, rank: int):
        return F.struct(
            F.col(f"{prefix}_id").alias("id"),
            *[F.col(f"{prefix}_{a}").alias(a) for a in PROFILE_ATTRIBUTES],
            F.lit(rank).alias("side_rank"),
        )

    both = F.explode(F.array(side("from", 1), side("to", 0)))
    return payments.select(*order_cols, both.alias("_p")).select(*order_cols, "_p.*")


def user_profiles(payments: DataFrame, order_cols=("payment_id", "line_id")) -> DataFrame:
    """(id, username, firstname, lastname, picture, num_transactions).

    A payment counts once for each party, so a self-payment counts twice.
    Attributes come from the appearance with the largest order key (payer
    before payee on ties), even when they are NULL.
    """
    return dated_profiles(payments, order_cols).drop("latest")


def dated_profiles(payments: DataFrame, order_cols) -> DataFrame:
    """``user_profiles`` with ``latest``, the order key of the appearance that the attributes come from."""
    parties = party_rows(payments, order_cols)
    # NULL order values sort lowest; side_rank puts the payer after the payee so it wins ties.
    order = F.struct(*[F.col(c) for c in order_cols], F.col("side_rank"))
    attrs = F.struct(*[F.col(a) for a in PROFILE_ATTRIBUTES])
    agg = parties.groupBy("id").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.max_by(attrs, order).alias("_a"),
        F.max(order).alias("latest"),
    )
    return agg.select("id", *[F.col(f"_a.{a}").alias(a) for a in PROFILE_ATTRIBUTES], "num_transactions", "latest")


def user_neighbor_lists(edges: DataFrame, order_cols=("seq", "line_id")) -> DataFrame:
    """(id, five neighbour lists) from category edges, uncategorized included.

    Each edge adds the payee to the payer's list and the payer to the payee's
    list; lists are ordered by the order columns, payer side first, repeats kept.
    """
    return plain_lists(neighbor_entries(edges, order_cols))


def plain_lists(entries: DataFrame) -> DataFrame:
    """Neighbour lists without the order keys of their entries."""
    return entries.withColumns({c: F.transform(c, lambda e: e["other"]) for c in NEIGHBOR_COLUMNS})


def neighbor_entries(edges: DataFrame, order_cols) -> DataFrame:
    """``user_neighbor_lists`` with each entry's order key."""
    def side(me: str, other: str, rank: int):
        return F.struct(F.col(me).alias("id"), F.col(other).alias("other"), F.lit(rank).alias("side_rank"))

    both = F.explode(F.array(side("from_id", "to_id", 0), side("to_id", "from_id", 1)))
    parties = edges.select("category", *order_cols, both.alias("_p")).select("category", *order_cols, "_p.*")
    entry = F.struct(*[F.col(c) for c in order_cols], F.col("side_rank"), F.col("other"))
    lists = parties.groupBy("id").agg(
        *[
            F.sort_array(F.collect_list(F.when(F.col("category") == F.lit(c), entry))).alias(f"{c}_neighbors")
            for c in NEIGHBOR_CATEGORIES
        ]
    )
    return lists


def full_profiles(profiles: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Profiles joined to neighbour lists; a user without edges gets empty lists."""
    empty = F.array().cast("array<bigint>")
    out = profiles.join(neighbors, "id", "left")
    return out.select(
        "id",
        *PROFILE_ATTRIBUTES,
        "num_transactions",
        *[F.coalesce(F.col(c), empty).alias(c) for c in NEIGHBOR_COLUMNS],
    )


def add_feed_profiles(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Profiles of two parts of a feed as if built from both at once, in whatever order the parts arrived.

    Both hold ``dated_profiles`` and ``neighbor_entries`` of their part, and the time they were written.
    """
    attrs = F.struct(*PROFILE_ATTRIBUTES)
    both = earlier.unionByName(new).groupBy("id").agg(
        F.max_by(attrs, "latest").alias("_a"),
        F.sum("num_transactions").alias("num_transactions"),
        F.max("latest").alias("latest"),
        *[F.sort_array(F.flatten(F.collect_list(c))).alias(c) for c in NEIGHBOR_COLUMNS],
        F.max("updated_at").alias("updated_at"),
    )
    return both.select("id", "_a.*", "num_transactions", "latest", *NEIGHBOR_COLUMNS, "updated_at")


def _clean(lst):
    """A stored list with NULL elements dropped and a NULL list read as empty."""
    return F.coalesce(F.filter(lst, lambda x: x.isNotNull()), F.array().cast("array<bigint>"))


def clean_profiles(stored: DataFrame) -> DataFrame:
    """A stored snapshot as ``merge_profiles`` leaves users without news: with clean neighbour lists."""
    return stored.withColumns({c: _clean(F.col(c)) for c in NEIGHBOR_COLUMNS})


def merge_profiles(stored: DataFrame, new: DataFrame, written_at) -> DataFrame:
    """Upsert new profiles into a stored snapshot; one full outer join on id.

    Counts add; a new attribute wins unless it is NULL; lists are the cleaned
    stored list followed by the new one.  Unchanged rows keep ``updated_at``.
    """
    s = stored.select("id", *[F.col(c).alias(f"s_{c}") for c in stored.columns if c != "id"])
    n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in new.columns if c != "id"], F.lit(True).alias("_new"))
    j = s.join(n, "id", "full_outer")
    is_new = F.coalesce(F.col("_new"), F.lit(False))
    cols = [F.col("id")]
    for a in PROFILE_ATTRIBUTES:
        cols.append(F.when(is_new, F.coalesce(F.col(f"n_{a}"), F.col(f"s_{a}"))).otherwise(F.col(f"s_{a}")).alias(a))
    cols.append(
        (F.coalesce(F.col("s_num_transactions"), F.lit(0)) + F.coalesce(F.col("n_num_transactions"), F.lit(0)))
        .cast("bigint")
        .alias("num_transactions")
    )
    empty = F.array().cast("array<bigint>")
    for c in NEIGHBOR_COLUMNS:
        cols.append(F.concat(_clean(F.col(f"s_{c}")), F.coalesce(F.col(f"n_{c}"), empty)).alias(c))
    cols.append(F.when(is_new, written_at).otherwise(F.col("s_updated_at")).alias("updated_at"))
    return j.select(*cols)


def lookup_profiles(stored: DataFrame, lookups: DataFrame) -> DataFrame:
    """Stored profiles of requested ids, each once; unknown ids give nothing.

    Hot users are requested very often, so the requested ids are reduced to
    distinct ids first (a map-side partial aggregate) and only then
    shuffled for the left-semi join.
    """
    ids = lookups.select(F.col("user_id").alias("id")).distinct()
    return stored.join(ids, "id", "left_semi")


def profile_count(stored: DataFrame) -> DataFrame:
    return stored.agg(F.count(F.lit(1)).alias("n_users"))


def latest_message_by_user(senders: DataFrame, order_cols=("payment_id", "line_id")) -> DataFrame:
    """Per payer username, name and message of the latest payment (NULL ids lowest)."""
    rows = senders.where(F.col("username").isNotNull())
    order = F.struct(*[F.col(c) for c in order_cols])
    latest = rows.groupBy("username").agg(F.max_by(F.struct("name", "message"), order).alias("_l"))
    return latest.select("username", "_l.name", "_l.message")
