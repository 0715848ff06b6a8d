"""Shared inputs of the archive jobs: lines, strict payments and labelled edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as lb
from ..operators import payments as pm
from ..sources.tables import read_table, scan_archive


class Archive:
    """Lazily built DataFrames over one folder of tables.

    Nothing here runs a Spark job except loading the fixed label-rule tables,
    which are turned into plan literals.
    """

    def __init__(self, spark: SparkSession, data_dir: str, months=None):
        self.spark = spark
        self.data_dir = data_dir
        self.months = months
        self._rules: lb.LabelRules | None = None

    @property
    def rules(self) -> lb.LabelRules:
        if self._rules is None:
            self._rules = lb.LabelRules.load(self.spark, self.data_dir)
        return self._rules

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def lines(self) -> DataFrame:
        return scan_archive(self.spark, self.data_dir, self.months)

    def judged(self) -> DataFrame:
        return pm.judge_payments(self.lines())

    def strict(self, extra=()) -> DataFrame:
        """Valid personal payments with line_id, archive_month and parsed fields."""
        judged = self.judged().where(F.col("reject_reason").isNull() & ~F.col("is_business"))
        return judged.select("line_id", "archive_month", *pm.PARSED_COLUMNS, "created_month", *extra)

    def categorized(self) -> DataFrame:
        return lb.categorize_payments(self.strict(), self.rules)

    def category_edges(self) -> DataFrame:
        """Directed edges per label, uncategorized included."""
        cats = self.categorized()
        return lb.category_edges(cats).select(
            "line_id", "archive_month", "created_month", "category", "from_id", "to_id", "seq"
        )

    def labelled_edges(self) -> DataFrame:
        return lb.drop_uncategorized(self.category_edges())
