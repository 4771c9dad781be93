"""Which of many stored keys lie inside which texts.

A text of n characters has about n stretches for every length of a key, far
too many to shuffle. So the keys first set bits in a filter that every task
gets. Tasks hash each stretch of their texts and keep those whose bits are
all set: the true hits and about one other in 400. Only these are joined with
the keys, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code points of a text that are searched at a time, apart from a key's length.
TEXT_BLOCK = 4096

# Code points that are hashed together.
PORTION = 1 << 20

# Bits of the filter for each key, the most it has (32 MB), and how many a key sets.
BITS_PER_KEY = 16
MOST_BITS = 1 << 28
PROBES = 4

# Bits in one row of Spark's bitmap functions.
_ROW_BITS = 1 << 15

_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text, which stands for it where the text itself would be long to send."""
    return F.unhex(F.sha2(text, 256))


class StretchHashes:
    """Hashes of any stretches of a string, each from two of its running sums."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * np.cumprod(np.full(len(codes), _BASE, np.uint64)), out=self._sums[1:])
        self._inverse = np.cumprod(np.full(len(codes) + 1, _INVERSE, np.uint64))

    def between(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self._sums[end] - self._sums[start]) * self._inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(_MIX)
        return h ^ (h >> np.uint64(29))


def _probe(hashes: np.ndarray, i: int, bits: int) -> np.ndarray:
    """The ``i``-th bit that each hash sets."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes + np.uint64(i) * step) & np.uint64(bits - 1)


def _portions(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``PORTION`` code points together, with the number of the first."""
    first = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= PORTION or i == len(texts):
            yield first, texts[first:i]
            first, size = i, 0


def key_filter(keys: DataFrame, n_keys: int) -> np.ndarray:
    """The bits that the distinct, non-empty ``key`` values set, as bytes."""
    bits = min(MOST_BITS, max(_ROW_BITS, 1 << (BITS_PER_KEY * n_keys - 1).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in _portions(batch.column(0).to_pylist()):
                ends = np.cumsum([len(k) for k in part])
                hashes = StretchHashes("".join(part)).between(np.concatenate([[0], ends[:-1]]), ends)
                for i in range(PROBES):
                    yield pa.record_batch([pa.array(_probe(hashes, i, bits).astype(np.int64) + 1)], ["bit"])  # Spark counts bits from 1

    rows = keys.select("key").mapInArrow(places, "bit long").groupBy(F.bitmap_bucket_number("bit").alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    found = np.zeros((bits // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row, part in rows:
        found[row - 1] = np.frombuffer(part, np.uint8)
    return found.reshape(-1)


def likely_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``text``, the digest of a ``message``, and ``key`` for all stretches of the messages that may be one of ``keys``.

    ``keys`` are distinct and not empty. Long texts are cut into blocks, which overlap by a key's length.
    """
    sizes = {size: n for size, n in keys.groupBy(F.length("key")).count().collect()}  # at most the longest key's length
    longest = max(sizes, default=1)
    bits = texts.sparkSession.sparkContext.broadcast(key_filter(keys, sum(sizes.values())) if sizes else None)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.length("message"), F.lit(1)), F.lit(TEXT_BLOCK)))
    blocks = texts.select(text_digest("message").alias("text"), "message", start.alias("start")).select(
        "text", F.substring("message", F.col("start"), F.lit(TEXT_BLOCK + longest - 1)).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bits.value
        for batch in batches:
            for first, part in _portions(batch.column("block").to_pylist()):
                whole, lengths = "".join(part), np.array([len(t) for t in part])
                ends, owner = np.cumsum(lengths), np.repeat(np.arange(len(part)), lengths)
                hashes, found = StretchHashes(whole), set()
                for size in sizes:
                    if size > len(whole):
                        continue
                    h = hashes.between(slice(0, len(whole) - size + 1), slice(size, None))
                    at = np.arange(len(h))
                    for i in range(PROBES):
                        bit = _probe(h[at] if i else h, i, len(held) * 8)
                        at = at[(held[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    at = at[at + size <= ends[owner[at]]]  # not across two texts
                    found.update((first + o, whole[a:a + size]) for o, a in zip(owner[at].tolist(), at.tolist()))
                if found:
                    rows, stretches = zip(*found)
                    yield pa.record_batch([batch.column("text").take(pa.array(rows)), pa.array(stretches, pa.string())], ["text", "key"])

    return blocks.mapInArrow(search, "text binary, key string")


def keys_within(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``text``, the digest of a ``message``, and ``key`` for every one of ``keys`` that lies inside that message.

    The messages are valid UTF-8, as decoded text is; a key that is not lies in none of them.
    """
    keys = keys.where((F.length("key") > 0) & F.is_valid_utf8("key")).select("key").distinct()
    return likely_keys(texts, keys).join(keys, "key", "left_semi").select("text", "key").distinct()
