"""Benchmark passages in documents, found by random walks over item-sized windows.

A walk reads a window word by word and at each step stays or moves on, as a
random function of the step and the word decides.  Two windows with the same walk
read different words after an edit, but soon fall into step again, so few edits
leave most of what is read equal at the same steps (the CGK embedding, Chakraborty,
Goldenberg and Koucky, STOC 2016).  Words read at a few sampled steps are the key
under which an item is looked up; several walks and samples make up for keys that
an edit spoils.  Each place that shares a key is a candidate, and the edit distance
between the item and the words around it decides.

Items under ``SHORTEST_WALK`` words are too short for that and are looked up by
pieces, as ``decontamination`` does for all items.  That finds every edited copy;
walks find nearly all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from . import decontamination as dc
from .arrow_text import mixed

#: Items with fewer words are looked up by pieces.
SHORTEST_WALK = 14
#: Walks over each window.  With one word in five edited, each finds about half of the items, so that five find over 95 %.
WALKS = 5
#: Keys taken from each walk, each from words read at this many steps, this far apart.
SAMPLES, SAMPLED_STEPS, STEP_GAP = 8, 4, 2
#: Words that the walk must have moved on between the first and the last of them.
LEAST_MOVES = 2
_ODD = 0x9E3779B97F4A7C15


def length_class(words: int) -> int:
    """The least number of words in an item's length class; classes grow by half."""
    least = SHORTEST_WALK
    while words >= least * 3 // 2:
        least = least * 3 // 2
    return least


def steps_of(least: int) -> int:
    """Steps of a walk over a window of this length class; it moves on at every other one."""
    return 2 * (least - least // 4 + 1)


def walk_moves(words: np.ndarray, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The words with zeros behind them, into which the last windows read on, and per walk the steps at which each word is left.

    ``least`` is the longest length class among the windows.
    """
    words = np.append(words, np.zeros(steps_of(least), np.uint64))
    return words, [mixed(words * np.uint64(2 * walk + 3) + np.uint64(walk)).view(np.int64) for walk in range(WALKS)]


def walk_keys(words: np.ndarray, moves: list[np.ndarray], starts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each walk and sample: the key of each window, and the places of the first and last word in it.

    ``least`` is the length class.  A window has three quarters of its words, so that
    an item holds a whole one wherever it starts, if there is a window at every
    ``least // 4`` words.  Only keys that are ``telling`` count.
    """
    firsts = np.random.default_rng(least).integers(0, steps_of(least) - STEP_GAP * (SAMPLED_STEPS - 1), (WALKS, SAMPLES))
    for walk in range(WALKS):
        sampled = {first: range(first, first + STEP_GAP * SAMPLED_STEPS, STEP_GAP) for first in np.unique(firsts[walk]).tolist()}
        wanted = {step for steps in sampled.values() for step in steps}
        at, places, read = starts, {}, {}
        for step in range(max(wanted) + 1):
            if step in wanted:
                # Samples of a walk share most of their words.
                places[step], read[step] = at, words[at]
            move = moves[walk][at]
            move >>= step % 64
            move &= 1
            move += at
            at = move
        for first, steps in sampled.items():
            keys = read[first] + np.uint64((least * WALKS + walk) * 1000 + first)
            for step in steps[1:]:
                keys *= np.uint64(_ODD)
                keys += read[step]
            yield keys, places[first], places[steps[-1]]


def telling(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether keys with words from ``first`` to ``last`` tell texts apart; a walk that stayed where it was has read too little."""
    return last - first >= LEAST_MOVES


class Lookups(NamedTuple):
    """Pieces of short items by their length, and keys of all others by length class."""

    pieces: dict[int, dc.Pieces]
    walks: dict[int, dc.Pieces]


class WalkedItems(dc.Items):
    """Benchmark items that are looked up by the keys of walks."""

    def lookups(self) -> Lookups:
        short: dict[int, list] = {}
        for length, found in self.pieces.items():
            if own := [piece for piece in found if len(self.words[piece[1]]) < SHORTEST_WALK]:
                short[length] = own
        classes: dict[int, list[int]] = {}
        for i, own in enumerate(self.words):
            if len(own) >= SHORTEST_WALK:
                classes.setdefault(length_class(len(own)), []).append(i)
        walks = {least: self._walks(np.array(members), least) for least, members in classes.items()}
        return Lookups(dc.Items.lookups(self._replace(pieces=short)), walks)

    def _walks(self, members: np.ndarray, least: int) -> dc.Pieces:
        """Keys of the windows at the first places of each item, one of which meets a window of any text that holds it."""
        ends = np.cumsum([len(self.words[i]) for i in members])
        begins = np.append(0, ends[:-1])
        shifts = least // 4
        owner = np.repeat(np.arange(len(members)), shifts)
        starts = begins[owner] + np.tile(np.arange(shifts), len(members))
        found = []
        for keys, first, last in walk_keys(*walk_moves(np.concatenate([self.words[i] for i in members]), least), starts, least):
            kept = (last < ends[owner]) & telling(first, last)
            found.append((keys[kept], members[owner[kept]], (first - begins[owner])[kept]))
        keys, items, places = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(keys)
        return dc.Pieces(keys[order], items[order], places[order], dc.key_table(keys))

    def candidates(self, words: np.ndarray, offsets: np.ndarray, lookups: Lookups) -> np.ndarray:
        """Distinct rows (item, text, stretch), as from pieces, for all shared pieces and keys."""
        found = [super().candidates(words, offsets, lookups.pieces).T]
        padded, moves = walk_moves(words, max(lookups.walks, default=0))
        for least, known in lookups.walks.items():
            for keys, at, last in walk_keys(padded, moves, np.arange(0, len(words), least // 4), least):
                near = known.near(keys)
                near = near[telling(at[near], last[near])]
                first = np.searchsorted(known.keys, keys[near], side="left")
                n = np.searchsorted(known.keys, keys[near], side="right") - first
                if not n.any():
                    continue
                which, at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()), np.repeat(at[near], n)
                item, text = known.items[which], np.searchsorted(offsets, at, side="right") - 1
                found.append(np.stack([item, text, (at - offsets[text] - known.places[which]) // (self.limits[item] + 1)]))
        return np.unique(np.concatenate(found, axis=1), axis=1).T


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2) -> DataFrame:
    """``decontamination.find_leaks`` by walks: the same columns, and the same result for rows that are odd or missing.

    Unedited items are found all but surely, and edited ones in about 95 of 100
    cases or more, if ``edits`` is at most 0.2.
    """
    return dc.find_leaks(docs, benchmark, edits, WalkedItems)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2) -> DataFrame:
    """The documents in which ``find_leaks`` finds no benchmark item, with all their columns."""
    return dc.drop_contaminated(docs, benchmark, edits, WalkedItems)
