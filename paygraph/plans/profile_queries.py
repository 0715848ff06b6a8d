"""Profile queries over the archive and the stored profile snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profiles as pf
from ..operators import payments as pm
from .inputs import Archive


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.user_profiles(Archive(spark, data_dir).strict())


def user_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.user_neighbor_lists(Archive(spark, data_dir).category_edges())


def built_profiles(archive: Archive) -> DataFrame:
    """Attributes, counts and neighbour lists of every user in the archive."""
    return pf.full_profiles(pf.user_profiles(archive.strict()), pf.user_neighbor_lists(archive.category_edges()))


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return pf.lookup_profiles(a.table("stored_profiles"), a.table("profile_lookups")).drop("updated_at")


def profile_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_count(Archive(spark, data_dir).table("stored_profiles"))


def latest_message_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.latest_message_by_user(pm.sender_messages(Archive(spark, data_dir).lines()))
