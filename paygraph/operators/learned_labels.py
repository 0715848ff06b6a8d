"""Categories for payments that no keyword matches, learned from the payments that keywords label.

"dinner with Luigi" names no food, but many messages that say "pizza" also say
"Luigi".  A naive Bayes model counts in how many labelled messages of each
category a word occurs, and adds up what the words of an unlabelled message say.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import CATEGORIES, UNCATEGORIZED
from ..functions.planning import staged


def suggest_labels(labelled: DataFrame) -> DataFrame:
    """(line_id, category, probability, known_words) for every uncategorized payment.

    ``labelled`` holds ``line_id``, ``message_norm`` and ``categories``.
    ``known_words`` counts the message's distinct words that labelled messages
    have too; with none the most frequent category is suggested, at its share
    of all labels.  Every category is equally likely if nothing is labelled.
    """
    words = F.array_distinct(F.split(F.coalesce("message_norm", F.lit("")), r"[\s\p{Punct}]+"))
    messages = staged(labelled.select("line_id", "categories", words.alias("words")), "message_words")
    open_ones = F.array_contains("categories", UNCATEGORIZED)
    counts = [F.count_if(F.array_contains("categories", c)).alias(c) for c in CATEGORIES]

    taught = messages.where(~open_ones)
    total = taught.agg(*counts).first()  # one row
    seen = taught.select("categories", F.explode("words").alias("word")).where("word != ''").groupBy("word").agg(*counts)
    weights = seen.select("word", *[F.log((F.col(c) + 1) / (total[c] + 2)).alias(c) for c in CATEGORIES])

    asked = messages.where(open_ones).select("line_id", F.explode("words").alias("word"))
    sums = asked.join(weights, "word", "left").groupBy("line_id").agg(
        F.count(CATEGORIES[0]).alias("known_words"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in CATEGORIES]
    )
    labels = sum(total) + len(CATEGORIES)
    scored = sums.select("line_id", "known_words", *[(F.col(c) + F.log(F.lit((total[c] + 1) / labels))).alias(c) for c in CATEGORIES])
    best = F.greatest(*[F.struct(F.col(c).alias("score"), F.lit(c).alias("category")) for c in CATEGORIES])
    scored = scored.withColumn("best", best)
    others = reduce(add, [F.exp(F.col(c) - F.col("best.score")) for c in CATEGORIES])
    return scored.select("line_id", "best.category", (1 / others).alias("probability"), "known_words")
