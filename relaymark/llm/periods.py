"""Finds stretches of a text in which a few words repeat over and over.

A run is a stretch of words with a smallest period q (words q apart are equal) that is long enough and can't
be extended on either side. Two equal passages that start q words apart, and differ in the word before them
and in the word after them, are a maximal pair. If such a pair overlaps far enough, the stretch from its first
word to its last is a run as it stands; and every run holds such a pair.

The pairs come from the suffixes of each document in order. Neighbours in that order share a number of leading
words, and stretches of the order that share at least so many form a tree, which is built from its leaves
upwards. A node lists the places where its passage occurs, and the word to the left of a place is its class. Where
branches meet, pairs of different classes are maximal. Only places next to each other in the text are compared,
because a place between the two would give a smaller period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaymark.llm.batches import split_words, text_slices
from relaymark.llm.exchange import covered

#: Shortest run in words, and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

Run = tuple[int, int, int]  # first word, words, period


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``symbols`` begin, in lexicographic order.

    The compared length doubles in each pass, and only suffixes that are still tied are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols)
    rank, tied, keys, length = np.full(n + 1, -1), np.arange(n), symbols[order], 1
    while len(tied):
        new = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = tied[new][np.cumsum(new) - 1]
        again = ~(new & np.append(new[1:], True))
        tied = tied[again]
        at = order[tied]
        keys = rank[at] * (n + 1) + rank[np.minimum(at + length, n)]
        by = np.argsort(keys)
        order[tied], keys = at[by], keys[by]
        length *= 2
    return order


def shared_beginnings(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in ``order``; 0 if fewer than ``least``.

    ``symbols`` ends with one that occurs nowhere else.
    """
    close = np.arange(1, len(order))
    for k in range(least):
        close = close[symbols[order[close - 1] + k] == symbols[order[close] + k]]
    shared = np.zeros(len(order) + 1, np.int64)
    close = close[np.argsort(order[close])]  # in the text's order, each shares at most one fewer than the place before it
    look, length, last, found = memoryview(symbols), 0, 0, []
    for a, b in zip(order[close].tolist(), order[close - 1].tolist(), strict=True):
        length = max(least, length - (a - last))
        while look[a + length] == look[b + length]:
            length += 1
        found.append(length)
        last = a
    shared[close] = found
    return shared


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[Run]:
    """All runs of at least ``least_words`` symbols and ``least_periods`` (two or more) periods, in order."""
    symbols = np.append(symbols, -1)
    order = suffix_order(symbols)
    least = min(max(least_words - q, (least_periods - 1) * q) for q in range(1, least_words + 1))
    shared = shared_beginnings(symbols, order, least)
    look, runs = memoryview(symbols), set()

    def join(length: int, branches: list[list[int]]) -> list[int]:
        """All places of a passage of this length; each branch has those that go on with one word."""
        branches.sort(key=len)
        places = branches.pop()
        added = [i for own in branches for i in own]
        if 8 * len(added) < len(places):
            for i in added:
                insort(places, i)
        else:
            places += added
            places.sort()
        for i in added:
            k = bisect_left(places, i)
            for a, b in zip(places[max(k - 1, 0) : k + 1], places[max(k, 1) : k + 2], strict=False):
                period = b - a
                if length + period >= max(least_words, least_periods * period) and look[a - 1] != look[b - 1] and look[a + length] != look[b + length]:
                    runs.add((a, length + period, period))
        return places

    near = np.flatnonzero(shared[:-1] | shared[1:])  # suffixes that share enough with a neighbour
    nodes: list[tuple[int, list[list[int]]]] = []  # open nodes from the root on: length of the passage, branches
    for place, length in zip(order[near].tolist(), shared[near + 1].tolist(), strict=True):  # length: shared with the next one
        branch = [place]
        while nodes and nodes[-1][0] > length:
            passage, branches = nodes.pop()
            branch = join(passage, [*branches, branch])
        if nodes and nodes[-1][0] == length:
            nodes[-1][1].append(branch)
        elif length:
            nodes.append((length, [branch]))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Each document's ``key``, ``n_words``, ``runs`` (start, length and period in words) and ``collapsed`` text.

    Words lie between ASCII white space. The collapsed text keeps the first period of every run, drops the rest
    of it, and joins the words by single spaces. Null and empty texts have no words, no runs and an empty
    collapsed text. Repeated rows each give a row; other columns are left out.
    """
    if least_periods < 2:
        raise ValueError("least_periods must be 2 or more")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bounds, words = split_words(part.column("text"))
            coded = words.dictionary_encode()
            text_of = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + text_of * len(coded.dictionary)  # no word is equal to one of another text
            start, length, period = np.array(find_runs(codes, least_words, least_periods), np.int64).reshape(-1, 3).T
            kept = ~covered(start + period, start + length, len(codes))
            kept_before = np.concatenate([[0], np.cumsum(kept)])
            left = pa.ListArray.from_arrays(pa.array(kept_before[bounds], pa.int32()), words.filter(pa.array(kept)))
            runs = pa.StructArray.from_arrays([start - bounds[text_of[start]], length, period], ["start", "length", "period"])
            yield pa.record_batch({
                "key": part.column("key"),
                "n_words": np.diff(bounds),
                "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds), pa.int32()), runs),
                "collapsed": pc.binary_join(left, " "),
            })

    return rows.mapInArrow(search, f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("key", key)


def run_report(found: DataFrame) -> DataFrame:
    """For each document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts. ``exponent_milli`` is 1000 times its length in periods, rounded down.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
