"""Runs: stretches of words that repeat with a period, and texts without the repeats.

A suffix automaton of a text grows by a word at a time. Its states, linked to those of
their longest shorter suffixes, form a tree, and all suffixes of the text so far lie on
the path from the newest state to the root. Each state remembers where its words last
ended. A new word gives all states on that path the new end, so states with the same
last end always lie on one path. Link-cut access walks up these paths, a few for each word,
whatever the depth of the tree, and joins them to one.

Each path met on the way tells the longest suffix that ended last at some distance. If
the suffix is at least as long as the distance, the text ends in a square: two equal
parts in a row, as long as the distance. The suffix and the distance also tell where the
run that holds the square begins, and the last square of a run tells where it ends.

Most texts repeat little. In a run of at least ``least`` words, every word belongs to a
sequence of half as many words that the run holds twice. Only stretches of such sequences
are given to the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.llm.words import chunks, mix, sequences, split_words

LEAST_LENGTH = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


class SuffixTree:
    """The states of a suffix automaton as a link-cut tree; state 1 is the root, and 0 stands for none.

    States of one path are kept in a splay tree, ordered by length. ``up`` leads to the parent
    in it, and from its top to the state above the path. The top also holds the path's last end.
    """

    def __init__(self):
        self.next, self.link, self.length = [{}, {}], [0, 0], [0, 0]
        self.up, self.above, self.below, self.end = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.newest = 1

    def add_state(self, moves: dict, link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.up.append(link)
        self.above.append(0)
        self.below.append(0)
        self.end.append(-1)
        return len(self.link) - 1

    def lift(self, x: int) -> None:
        """Make a state the top of its splay tree."""
        up, above, below = self.up, self.above, self.below
        y = up[x]
        if above[y] != x and below[y] != x or not y:
            return
        while y and (above[y] == x or below[y] == x):
            z = up[y]
            top = not z or above[z] != y and below[z] != y
            if not top and (above[y] == x) == (above[z] == y):
                self.turn(y)
            elif not top:
                self.turn(x)
            self.turn(x)
            last, y = y if top else z, up[x]
        self.end[x] = self.end[last]

    def turn(self, x: int) -> None:
        """Swap a state with its parent in the splay tree."""
        up, above, below = self.up, self.above, self.below
        y = up[x]
        z = up[y]
        if above[y] == x:
            moved = above[y] = below[x]
            below[x] = y
        else:
            moved = below[y] = above[x]
            above[x] = y
        if moved:
            up[moved] = y
        up[y], up[x] = x, z
        if z:
            if above[z] == y:
                above[z] = x
            elif below[z] == y:
                below[z] = x

    def split_state(self, state: int, length: int) -> int:
        """A new state for the words of ``state`` up to ``length``, just above it on its path."""
        self.lift(state)
        copy = self.add_state(self.next[state].copy(), self.link[state], length)
        rest = self.above[state]
        self.above[copy], self.above[state], self.up[copy], self.link[state] = rest, copy, state, copy
        if rest:
            self.up[rest] = copy
        return copy

    def append(self, word: int, at: int) -> list[tuple[int, int]]:
        """Add the word at position ``at``; last end and greatest length of the suffixes that ended before."""
        moves, link, length = self.next, self.link, self.length
        state = self.newest
        new = self.newest = self.add_state({}, 0, length[state] + 1)
        while state and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        shorter = 1
        if state:
            shorter = moves[state][word]
            if length[shorter] > length[state] + 1:
                whole = shorter
                shorter = self.split_state(whole, length[state] + 1)
                while state and moves[state].get(word) == whole:
                    moves[state][word] = shorter
                    state = link[state]
        link[new] = shorter
        return self.access(new, shorter, at)

    def access(self, new: int, state: int, at: int) -> list[tuple[int, int]]:
        """Join all states above ``new`` to its path and give them its end."""
        up, below, end, met, lower = self.up, self.below, self.end, [], new
        while state:
            self.lift(state)
            met.append((end[state], self.length[state]))
            if below[state]:
                end[below[state]] = end[state]
            below[state], up[lower] = lower, state
            lower, state = state, up[state]
        end[lower] = at
        return met


def find_runs(words: list[int], least: int = LEAST_LENGTH) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of ``least`` words or more, in order."""
    tree, ends = SuffixTree(), {}
    for at, word in enumerate(words):
        for last, length in tree.append(word, at):
            if length >= at - last > 0 and last >= 0:
                ends[last - length + 1, at - last] = at
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= least)


def repeating_stretches(hashes: np.ndarray, first: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Begin and end of stretches of words that hold all runs; text ``i`` has the words ``first[i]:first[i + 1]``."""
    size = least // 2
    place = np.arange(len(hashes))
    stretch = np.repeat(np.arange(len(first) - 1), np.diff(first))
    while True:
        here = np.flatnonzero((stretch[size - 1:] == stretch[:len(stretch) - size + 1])
                              & (place[size - 1:] - place[:len(place) - size + 1] == size - 1)) if len(place) >= size else place[:0]
        code = mix(sequences(hashes[place], size)[here] + mix(stretch[here])) if len(here) else np.zeros(0, np.uint64)
        order = np.argsort(code)
        same = np.zeros(len(code) + 1, bool)
        same[1:-1] = code[order][1:] == code[order][:-1]
        twice = here[order[same[1:] | same[:-1]]]
        edge = np.bincount(twice, minlength=len(place) + 1) - np.bincount(twice + size, minlength=len(place) + 1)
        held = np.cumsum(edge[:len(place)]) > 0
        breaks = np.ones(len(place), bool)
        breaks[1:] = ~held[:-1] | (stretch[1:] != stretch[:-1]) | (np.diff(place) != 1)
        done, place, stretch = held.all(), place[held], np.cumsum(breaks)[held]
        if done:
            break
    begin = np.flatnonzero(np.diff(stretch, prepend=-1))
    size = np.diff(np.append(begin, len(place)))
    return list(zip(place[begin].tolist(), (place[begin] + size).tolist()))


def text_runs(texts: pa.Array, least: int = LEAST_LENGTH) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """Runs of each text, and the text without words that only repeat a run's first period."""
    words = split_words(texts)
    hashes, first = words.hashes(), words.first
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    change = np.zeros(len(hashes) + 1, np.int64)
    for begin, end in repeating_stretches(hashes, first, least):
        text = int(np.searchsorted(first, begin, side="right")) - 1
        for start, length, period in find_runs(hashes[begin:end].tolist(), least):
            runs[text].append((begin - int(first[text]) + start, length, period))
            change[begin + start + period] += 1
            change[begin + start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    data = words.data.tobytes()
    left = [b" ".join([data[a:b] for a, b in zip(words.start[i:j][kept[i:j]].tolist(), words.end[i:j][kept[i:j]].tolist())])
            for i, j in zip(first[:-1].tolist(), first[1:].tolist())]
    return runs, [text.decode() for text in left]


def collapse_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    Words lie between white space and are compared exactly. A run is as long as it can be, with
    its smallest period, and has ``least`` words and two periods at least; positions count
    words from 0. Of each run, ``collapsed`` keeps the words of the first period that no other run
    drops, with one space between words. A null or empty text has no runs and is empty. Repeated
    rows and rows without a doc_id are documents of their own. A text is handled whole by one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for begin, end in chunks(batch.column(1)):
                runs, left = text_runs(batch.column(1).slice(begin, end - begin), least)
                runs = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(runs, kind), pa.array(left, pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of what is left, for every document."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(F.lit(1000) * -F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
