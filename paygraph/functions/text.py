"""Message text expressions: emoji tokens, keyword labels and word splits.

Rules become constants of the plan, so labelling has no Python in the data path.
Up to ``FEW_RULES`` they are plain expressions inside generated code, which is
fastest.  More of them become one constant array that built-in functions walk, so
the plan stays small.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import UNCATEGORIZED

FEW_RULES = 100


def constant(value: list, kind: str) -> Column:
    """A list as a constant of the plan, folded once however long it is."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def normalized(message: Column, emoji_aliases: Iterable[tuple[str, str]]) -> Column:
    """Each listed emoji rewritten as '[:alias]', then lower-cased.

    A NULL message counts as the empty string.  Nothing is trimmed.
    """
    emoji_aliases, text = list(emoji_aliases), F.coalesce(message, F.lit(""))
    if len(emoji_aliases) <= FEW_RULES:
        return F.lower(reduce(lambda done, e: F.replace(done, F.lit(e[0]), F.lit(f"[:{e[1]}]")), emoji_aliases, text))
    tokens = constant([{"emoji": emoji, "token": f"[:{alias}]"} for emoji, alias in emoji_aliases], "array<struct<emoji:string,token:string>>")
    return F.lower(F.aggregate(tokens, text, lambda done, e: F.replace(done, e.emoji, e.token)))


def keyword_rules(rules: Iterable[tuple[str, str]]) -> dict[str, list[str]]:
    """(category, keyword) pairs grouped by category, categories sorted."""
    grouped: dict[str, list[str]] = {}
    for category, keyword in rules:
        grouped.setdefault(category, []).append(keyword)
    return {c: grouped[c] for c in sorted(grouped)}


def has_any(text: Column, keywords: Sequence[str]) -> Column:
    """True when any keyword is a plain substring of ``text`` (never a pattern)."""
    if len(keywords) <= FEW_RULES:
        return reduce(lambda found, keyword: found | F.contains(text, F.lit(keyword)), keywords, F.lit(False))
    return F.exists(constant(list(keywords), "array<string>"), lambda keyword: F.contains(text, keyword))


def category_hits(message_norm: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Sorted list of the categories with a keyword in ``message_norm``.

    Built as a ``concat`` of one-element or empty arrays, in category order,
    rather than by filtering out nulls: a higher-order ``filter`` would be
    evaluated outside whole-stage code generation.
    """
    grouped = keyword_rules(rules)
    empty = F.array().cast("array<string>")
    return F.concat(
        empty, *[F.when(has_any(message_norm, kws), F.array(F.lit(cat))).otherwise(empty) for cat, kws in grouped.items()]
    )


def or_uncategorized(hits: Column) -> Column:
    """The hits, or ['uncategorized'] when there are none."""
    return F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(UNCATEGORIZED)))


def is_labelled(message_norm: Column, rules: Iterable[tuple[str, str]]) -> Column:
    grouped = keyword_rules(rules)
    return has_any(message_norm, [k for kws in grouped.values() for k in kws])


def words(message: Column) -> Column:
    """Split on the single space character only; empty tokens are kept."""
    return F.split(message, " ", -1)
