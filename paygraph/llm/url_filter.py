"""URL filter: rules by host and path first, gradient-boosted trees for all other URLs.

The trees see how a URL is written (length, depth, digits, entropy, parameters)
and how often labelled URLs with the same host suffixes are blocked.  They are
trained on the URLs that the rules decide, so they carry the rules over to hosts
that no rule names.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged

#: The trees are fitted to at most this many labelled URLs, drawn evenly.
FIT_ROWS = 20_000
#: Labelled URLs that a suffix needs before its own rate counts as much as the overall one.
PRIOR = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = ["f_length", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_labels", "f_top", "f_domain"]


class Rule(NamedTuple):
    """``pattern`` is a host and a path prefix, such as ``example.org/en/``; ``verdict`` is allow or block."""

    pattern: str
    verdict: str


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII letters lower-cased) and ``path``; both are empty without ``://``."""
    at = F.locate("://", "url")
    rest = F.when(at > 0, F.col("url").substr(at + 3, F.length("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    })


def first_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule whose host is that of the URL or above it, and whose path starts the URL's; else null."""
    chosen = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        host, slash, path = rule.pattern.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{host}") & F.col("path").startswith(slash + path)
        chosen = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _lexical(urls: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, part: F.length(text) - F.length(F.replace(text, part, F.lit("")))
    share = lambda c: count(url, c) / size
    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: count(url, c) > 0)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "f_length": F.length(url).cast("double"),
        "f_depth": count(F.col("path"), F.lit("/")).cast("double"),
        "f_digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "f_entropy": F.aggregate(letters, F.lit(0.0), lambda a, c: a - share(c) * F.ln(share(c))),
        "f_parameters": count(query, F.lit("=")).cast("double"),
        "f_labels": count(F.col("host"), F.lit(".")).cast("double"),
        "top": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
    })


def _suffix_rates(labelled: DataFrame, suffix: str, rate: float) -> DataFrame:
    """Share of blocked URLs per host suffix, drawn towards ``rate`` where few are labelled."""
    blocked = (F.sum("blocked") + PRIOR * rate) / (F.count("*") + PRIOR)
    return labelled.groupBy(suffix).agg(blocked.alias(f"f_{suffix}"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], trees: int = 15, depth: int = 4) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row of ``pages``.

    ``score`` is the trees' probability of block; the verdict follows it at 0.5
    where no rule fits.  If the rules' verdicts on the table are all alike, that
    verdict holds everywhere; if no rule fits any URL, all are allowed.
    """
    parsed = with_host_and_path(pages.select("page_id", "url")).withColumn("fitting", first_rule(rules))
    rows = staged(_lexical(parsed), "urls")
    labelled = rows.where("fitting IS NOT NULL").withColumn("blocked", (F.col("fitting.verdict") == "block").cast("double"))
    # Sorting by a hash draws evenly, and draws the same rows again if the job is repeated.
    fit = staged(labelled.orderBy(F.xxhash64("url", "page_id")).limit(FIT_ROWS), "labelled_urls")
    rate = labelled.agg(F.avg("blocked").alias("rate")).first().rate
    if rate is None or rate in (0.0, 1.0):
        scored = rows.withColumn("score", F.lit(float(rate or 0)))
    else:
        tables = {s: staged(_suffix_rates(labelled, s, rate), "suffix_rates") for s in ("top", "domain")}

        def features(df: DataFrame) -> DataFrame:
            for suffix, table in tables.items():
                df = df.join(table, suffix, "left").fillna(rate, [f"f_{suffix}"])
            return df

        model = Pipeline(stages=[
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1),
        ]).fit(features(fit))
        scored = model.transform(features(rows)).withColumn("score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("fitting.pattern").alias("rule"), F.coalesce("fitting.verdict", learned).alias("verdict"), "score"
    )
