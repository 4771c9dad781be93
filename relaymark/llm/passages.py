"""Removal of passages that repeat earlier text, found by difference-cover anchors.

Windows of a few words are hashed only where the word's position modulo PERIOD lies in COVER.
Any two positions have a common shift below PERIOD that brings both into the cover, so two equal
passages of ``width`` words always share an anchor at the same place in both. Around anchors that occur
again, all windows of the full width are compared, and every window but the first of its kind is
removed with all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.batches import split_words, text_slices, window_hashes, word_hashes
from relaymark.llm.exchange import RECORDS, announce, collected, covered, dealt, repeats, spread, unpacked

#: Every difference modulo 13 is one of two members of the cover.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Records that a task gathers before it sends them.
GATHER = 1_000_000


def anchors(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and hash of the windows at cover positions, ``width - PERIOD + 1`` words wide."""
    span = width - PERIOD + 1
    bounds, words = split_words(texts)
    own = np.repeat(np.arange(len(texts)), np.diff(bounds))
    at = np.arange(len(words)) - bounds[own]
    good = np.isin(at % PERIOD, COVER) & (at + span <= np.diff(bounds)[own]) & (np.diff(bounds)[own] >= width)
    hashes = window_hashes(word_hashes(words), span)
    place = np.flatnonzero(good)
    return own[place], at[place], hashes[place]


def remove_passages(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one space) of every row.

    A word goes when a window of ``width`` words that covers it also starts earlier: in a document with a
    smaller key, or before it in the same one. Windows are judged on the input. Words are runs of
    characters other than ASCII white space; null texts have none. Windows are compared by 64-bit
    hashes. Keys must be unique integers; rows without a key are left out.
    """
    if width < PERIOD:
        raise ValueError(f"width must be at least {PERIOD}")
    groups = spread(spark, 1)
    rows = dealt(docs, key, text, groups)

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices() -> Iterator[tuple[np.ndarray, ...]]:
            for part in text_slices(batches):
                own, at, hashes = anchors(part.column("text"), width)
                yield part.column("id").to_numpy()[own], at, hashes

        for ids, at, hashes in collected(slices(), GATHER):
            yield announce(ids, at, hashes, groups, first_stays=False)

    def windows(left: pa.Table, right: pa.Table) -> pa.Table:
        """All full windows that hold an anchor which occurs again."""
        found, at = unpacked(right, id=np.int64, at=np.int32)
        left = left.sort_by("id").combine_chunks()
        out = []
        for part in text_slices(iter(left.to_batches())):
            ids, (bounds, words) = part.column("id").to_numpy(), split_words(part.column("text"))
            counts = np.diff(bounds)
            mine = np.isin(found, ids)
            own, place = np.searchsorted(ids, found[mine]), at[mine].astype(np.int64)
            low = np.maximum(place - PERIOD + 1, 0)
            high = np.minimum(place + 1, counts[own] - width + 1)
            full = low < high
            starts = np.flatnonzero(covered(bounds[own[full]] + low[full], bounds[own[full]] + high[full], len(words)))
            hashes = window_hashes(word_hashes(words), width)[starts] if len(starts) else np.zeros(0, np.uint64)
            own = np.searchsorted(bounds, starts, side="right") - 1
            out.append(announce(ids[own], starts - bounds[own], hashes, groups, first_stays=True))
        return pa.Table.from_batches(out, announce(*[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64), groups, True).schema)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        found, at = unpacked(right, id=np.int64, at=np.int32)
        order = np.argsort(found, kind="stable")
        found, at = found[order], at[order].astype(np.int64)
        out = []
        for part in text_slices(iter(left.combine_chunks().to_batches())):
            ids, (bounds, words) = part.column("id").to_numpy(), split_words(part.column("text"))
            gone = np.zeros(len(words), bool)
            for k, (a, b) in enumerate(zip(np.searchsorted(found, ids), np.searchsorted(found, ids, side="right"), strict=True)):
                if b > a:
                    gone[bounds[k] : bounds[k + 1]] = covered(at[a:b], at[a:b] + width, int(bounds[k + 1] - bounds[k]))
            before = np.concatenate([[0], np.cumsum(~gone)])[bounds]
            kept = pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(~gone)))
            counts = np.diff(bounds)
            out.append(pa.record_batch({key: part.column("id"), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(counts - np.diff(before), pa.int64()), "kept_text": pc.binary_join(kept, " ")}))
        kinds = pa.schema([(key, pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
        return pa.Table.from_batches(out, kinds)

    by_part = rows.groupBy("part")
    again = repeats(rows.mapInArrow(first_look, RECORDS), groups, first_stays=False)
    compared = by_part.cogroup(again.groupBy("part")).applyInArrow(windows, RECORDS)
    removed = repeats(compared, groups, first_stays=True)
    return by_part.cogroup(removed.groupBy("part")).applyInArrow(cut, f"`{key}` long, n_words long, n_removed long, kept_text string")


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier 20-word passages, and a digest of the rest."""
    cut = remove_passages(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
