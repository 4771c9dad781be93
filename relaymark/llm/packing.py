"""Packing of tokenized documents into fixed-length training sequences.

A document is cut into pieces whose lengths are the capacity divided by a whole number k,
rounded down: whole sequences, halves, quarters and so on, and a last short piece. All pieces
of one length form a class, and k of them fill a sequence. Every task fills the sequences of
its classes on its own, without a shuffle. What is left open in a task at its end is strung
together and cut at the capacity; the last stretch is cut into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.batches import text_slices
from relaymark.llm.tokens import default_tokenizer, tokenizer_json, word_encoder

#: Tokens in a sequence; id written after each document; shortest piece that is halved further.
CAPACITY, END_ID, LEAST_PIECE = 4096, 2, 64

# A piece: document, tokens of it before the piece, the piece's ids, tokens of the document.
Piece = tuple[int, int, np.ndarray, int]


def piece_lengths(n: int, capacity: int = CAPACITY, least: int = LEAST_PIECE) -> list[int]:
    """Lengths into which a document of n tokens is cut; capacity must be a power of two.

    Below ``least`` tokens the rest stays whole: its class wastes under ``least`` tokens a sequence.
    """
    lengths, size = [capacity] * (n // capacity), capacity // 2
    n %= capacity
    while n >= least:
        if n >= size:
            lengths.append(size)
            n -= size
        size //= 2
    return lengths + [n] * (n > 0)


def string_together(pieces: list[Piece], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """Fill sequences with pieces in turn, cut at the capacity; the last ones are powers of two long."""
    left = sum(len(p[2]) for p in pieces)
    room = lambda: capacity if left >= capacity else 1 << (left.bit_length() - 1)
    own, free = [], room() if left else 0
    for doc, start, ids, total in pieces:
        while len(ids):
            taken = ids[:free]
            own.append((doc, start, taken, total))
            start, ids, free, left = start + len(taken), ids[free:], free - len(taken), left - len(taken)
            if not free:
                yield own
                own, free = [], room() if left else 0


def pack(docs: DataFrame, key: str, text: str, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Returns ``key``, ``start`` (the document's ids before the piece), ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``. Null and empty texts consist of ``end_id`` alone.
    """
    if capacity < LEAST_PIECE or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two from {LEAST_PIECE}")
    spec = tokenizer_json(tokenizer_path)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_bins = word_encoder(spec), defaultdict(list)
        sequence, key_type = TaskContext.get().partitionId() << 33, pa.int64()

        def table(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for own in sequences:
                at = 0
                for doc, start, ids, total in own:
                    rows.append((doc, start, ids.tobytes(), total, sequence, at))
                    at += len(ids)
                sequence += 1
            doc, *rest = zip(*rows, strict=True) if rows else [()] * 6
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.record_batch([pa.array(doc, key_type), *(pa.array(x, t) for x, t in zip(rest, kinds, strict=True))], ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for part in text_slices(batches):
            key_type = part.column("key").type
            ids, ends = encoder.encode(part.column("text"))
            full = []
            for doc, a, b in zip(part.column("key").to_pylist(), ends[:-1], ends[1:], strict=True):
                own, start = np.append(ids[a:b], np.uint32(end_id)), 0
                for n in piece_lengths(len(own), capacity):
                    bin_ = open_bins[n]
                    bin_.append((doc, start, own[start : start + n].copy(), len(own)))
                    start += n
                    if len(bin_) == capacity // n:
                        full.append(open_bins.pop(n))
            yield table(full)
        yield table(list(string_together([p for n in sorted(open_bins, reverse=True) for p in open_bins[n]], capacity)))

    return rows.mapInArrow(fill, f"key {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long").withColumnRenamed("key", key)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its checksum and its place in the training sequences."""
    return piece_report(pack(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text", default_tokenizer()))


def piece_report(packed: DataFrame) -> DataFrame:
    """Pieces with their length and checksum in place of their ids."""
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
