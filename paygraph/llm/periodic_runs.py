"""Periodic runs: passages that say the same words over and over, such as menus, tables and stuck generators.

A run is a longest stretch of words in which every word equals the one a period
later.  Any run that repeats its period three times covers one of few places on a
grid of that period, so each place needs one question only: how many words do two
positions have in common, forwards and backwards?

These common lengths come from a difference cover.  Only suffixes at sampled
positions are sorted.  Any two positions reach samples after the same few steps,
whose words are compared one by one; from there on the common length is a minimum
over the sorted samples, which a table answers at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import SpanHasher, add_columns, flat_bytes

#: Positions are sampled if their remainder by CYCLE is in COVER.  Any remainder is a difference of two members.
CYCLE = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Places of the grid that are looked at in one go.
BLOCK = 500_000

_SAMPLED = np.isin(np.arange(CYCLE), COVER)
# Steps from a position with one remainder, by the distance of the other position, until both are samples.
_STEPS = np.array([
    [next(s for s in range(CYCLE) if _SAMPLED[(at + s) % CYCLE] and _SAMPLED[(at + s + apart) % CYCLE]) for apart in range(CYCLE)]
    for at in range(CYCLE)
])
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


class CommonLengths:
    """How many words the suffixes at two positions of a sequence share; word numbers are 1 and up."""

    def __init__(self, words: np.ndarray):
        self.size = n = len(words)
        self.words = np.concatenate([words, np.zeros(2 * CYCLE, np.int64)])
        at = np.flatnonzero(_SAMPLED[np.arange(n) % CYCLE])
        m = len(at)
        self.sample = np.full(n + 1, m)
        self.sample[at] = np.arange(m)
        # Samples are ranked by their first CYCLE words, then by twice as many, until all differ.
        first = np.lib.stride_tricks.sliding_window_view(self.words.astype(">u4"), CYCLE)[at]
        ranks = [np.unique(np.ascontiguousarray(first).view(f"S{4 * CYCLE}").ravel(), return_inverse=True)[1]] if m else []
        while m and ranks[-1].max() < m - 1:
            later = self.sample[np.minimum(at + (CYCLE << len(ranks) - 1), n)]
            ranks.append(np.unique(ranks[-1] * (m + 1) + np.append(ranks[-1] + 1, 0)[later], return_inverse=True)[1])
        self.rank = ranks[-1] if m else np.zeros(0, np.int64)
        order = np.empty(m, np.int64)
        order[self.rank] = at
        a, b = order[:-1].copy(), order[1:].copy()
        for level in range(len(ranks) - 2, -1, -1):
            rank = np.append(ranks[level], -1)
            x, y = rank[self.sample[np.minimum(a, n)]], rank[self.sample[np.minimum(b, n)]]
            same = (x == y) & (x >= 0)
            a[same] += CYCLE << level
            b[same] += CYCLE << level
        common = a - order[:-1] + self._next_words(a, b, np.full(len(a), CYCLE))
        # Smallest common length of 1, 2, 4, ... neighbours in the order of the samples.
        self.least = [common]
        while 2 << len(self.least) - 1 <= len(common):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _next_words(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words agree, compared one by one."""
        agree = np.zeros(len(a), np.int64)
        open_ = np.flatnonzero(most > 0)
        step = 0
        while len(open_):
            open_ = open_[self.words[a[open_] + step] == self.words[b[open_] + step]]
            step += 1
            agree[open_] = step
            open_ = open_[most[open_] > step]
        return agree

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common lengths at positions ``a`` and ``b``, which differ."""
        steps = _STEPS[a % CYCLE, (b - a) % CYCLE]
        common = self._next_words(a, b, steps)
        on = np.flatnonzero(common == steps)
        x, y = (self.sample[np.minimum(p[on] + steps[on], self.size)] for p in (a, b))
        inside = (x < len(self.rank)) & (y < len(self.rank))
        on, x, y = on[inside], self.rank[x[inside]], self.rank[y[inside]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = level == k
            least = self.least[k]
            common[on[here]] += np.minimum(least[low[here]], least[high[here] - (1 << int(k))])
        return common


def find_runs(words: np.ndarray, longest: int, times: int = 3, shortest: int = 24) -> np.ndarray:
    """Rows of start, length and smallest period of all runs in ``words``, in order of start, then period.

    A run repeats its period ``times`` times or more and has ``shortest`` words or
    more.  No run is longer than ``longest``.
    """
    n = len(words)
    periods = np.arange(1, longest // times + 1)
    found = [np.zeros((0, 3), np.int64)]
    if not len(periods):
        return found[0]
    forwards, backwards = CommonLengths(words), CommonLengths(words[::-1])
    # A run holds this many periods before its last one, so it meets a grid with such gaps.
    gaps = periods * (times - 1)
    places = np.maximum(n - periods - 1, -1) // gaps + 1
    before = np.cumsum(places) - places
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(before, before[first] + BLOCK)))
        counts = places[first:last]
        period, gap = np.repeat(periods[first:last], counts), np.repeat(gaps[first:last], counts)
        at = (np.arange(len(gap)) - np.repeat(np.cumsum(counts) - counts, counts)) * gap
        same = words[at] == words[at + period]
        at, period = at[same], period[same]
        back = backwards(n - at, n - at - period)
        length = back + forwards(at, at + period) + period
        run = length >= np.maximum(shortest, times * period)
        # Multiples of a run's period give the same run again, and are met later.
        found.append(_first_of_each(np.stack([(at - back)[run], length[run], period[run]], axis=1)))
        first = last
    rows = _first_of_each(np.concatenate(found))
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _first_of_each(runs: np.ndarray) -> np.ndarray:
    """The first row of each start and length."""
    order = np.lexsort((runs[:, 1], runs[:, 0]))
    ordered = runs[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (ordered[1:, :2] != ordered[:-1, :2]).any(axis=1)
    return runs[np.sort(order[fresh])]


def _numbered_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words with a number of its own after each text, and the n + 1 offsets of each text."""
    data, offsets = flat_bytes(column)
    inside = ~_SPACES[data]
    before = np.concatenate([[False], inside[:-1]])[: len(inside)]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate([inside[1:], [False]])[: len(inside)]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    distinct, numbers = np.unique(SpanHasher(data)(starts, ends), return_inverse=True)
    first = np.searchsorted(starts, offsets)
    return np.insert(numbers + 1, first[1:], len(distinct) + 1 + np.arange(len(column))), first + np.arange(len(first))


def collapse_runs(docs: DataFrame, times: int = 3, shortest: int = 24) -> DataFrame:
    """Add ``runs`` (start, length and period, counted in words) and ``collapsed``, the text with each run said once.

    Words are what stands between white space.  A run is a longest stretch with one
    smallest period that it repeats ``times`` times or more, over ``shortest`` words
    or more; runs may overlap.  A word stays if no run holds it after its first
    period, and the words that stay are joined by single spaces.  Null and empty
    texts have no runs and collapse to the empty text.  Each row is judged alone,
    repeated rows alike; columns named like the new ones are replaced.
    """

    def make():
        def columns(batch: pa.RecordBatch) -> list:
            texts = batch.column(batch.schema.get_field_index("text"))
            words, offsets = _numbered_words(texts)
            sizes = np.diff(offsets) - 1
            runs = find_runs(words, int(sizes.max(initial=0)), times, shortest)
            row = np.searchsorted(offsets, runs[:, 0], side="right") - 1
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            stay = np.cumsum(change)[:-1] == 0
            collapsed = []
            some = np.bincount(row, minlength=len(texts))
            for i, text in enumerate(texts.to_pylist()):
                said = (text or "").encode().split()
                if some[i]:
                    said = [w for w, keep in zip(said, stay[offsets[i] : offsets[i] + sizes[i]].tolist()) if keep]
                collapsed.append(b" ".join(said).decode())
            fields = [pa.array(c) for c in (runs[:, 0] - offsets[row], runs[:, 1], runs[:, 2])]
            structs = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some)]), pa.int32()), structs)
            return [lists, pa.array(collapsed, pa.string())]

        return columns

    return add_columns(docs, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", make)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    The run that repeats most has the greatest length over period, ties in order of start, then period.
    """
    found = collapse_runs(docs.select("doc_id", "text")).drop("text")
    more = lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a)
    found = found.withColumn("most", F.aggregate("runs", F.try_element_at("runs", F.lit(1)), more))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
