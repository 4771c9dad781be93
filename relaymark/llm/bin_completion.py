"""Packs whole documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. The pieces are dealt into groups of bounded size, and each
group is packed by bin completion: the largest piece left opens a sequence, and the ways to fill the rest of
it are tried one after the other, least waste first. A filling is skipped when another one makes better use
of the same room, and a branch ends when it has wasted more than a better packing can. The search starts
from the best-fit packing and ends as soon as no packing can need fewer sequences.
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
from relaymark.session import run_folder

#: Tokens in a sequence; id written after each document.
CAPACITY, END_ID = 2048, 0
#: Pieces packed together. Each group leaves about one sequence partly filled.
GROUP = 20_000
#: Steps that the search may take in a group; then the best packing so far stands.
EFFORT = 300_000


class Stock:
    """How many pieces of each length are left; ``present`` has a bit for each length with some."""

    def __init__(self, sizes: list[int], capacity: int, effort: int):
        self.count = np.bincount(sizes, minlength=capacity + 1).tolist()
        self.present = sum(1 << n for n, c in enumerate(self.count) if c)
        self.effort = effort

    def take(self, size: int, copies: int) -> None:
        """Take pieces out, or put them back if copies is negative."""
        self.count[size] -= copies
        if self.count[size]:
            self.present |= 1 << size
        else:
            self.present &= ~(1 << size)

    def exact(self, total: int, below: int) -> Iterator[list[tuple[int, int]]]:
        """Fillings (length, copies) that add up to ``total``, of pieces shorter than ``below``, long ones first.

        The pieces of a filling are out of the stock until the next one is asked for.
        """
        if not total:
            yield []
            return
        usable = self.present & ((1 << min(total + 1, below)) - 1)
        while usable and self.effort > 0:
            size = usable.bit_length() - 1
            usable ^= 1 << size
            for copies in range(min(self.count[size], total // size), 0, -1):
                self.effort -= 1
                self.take(size, copies)
                for rest in self.exact(total - copies * size, size):
                    yield [(size, copies), *rest]
                self.take(size, -copies)

    def dominated(self, filling: list[tuple[int, int]], gap: int) -> bool:
        """Whether a piece that is left could replace some of the filling's pieces and waste no more.

        It takes the room of pieces that together are as long, or shorter by ``gap`` at most. Whatever packing
        uses the filling, exchanging them gives one that is as good.
        """
        sums, of_two = 1, 0  # bit s: some pieces, or two and more, have the sum s
        for size, copies in filling:
            for _ in range(copies):
                of_two |= (sums & ~1) << size
                sums |= sums << size
        better = of_two
        for more in range(1, gap + 1):
            better |= sums << more
        return bool(better & self.present)

    def fillings(self, room: int, spare: int) -> Iterator[tuple[list[tuple[int, int]], int]]:
        """Undominated fillings of a sequence's room and what they waste, up to ``spare`` tokens."""
        for gap in range(min(room, spare) + 1):
            for filling in self.exact(room - gap, room + 1):
                if not self.dominated(filling, gap):
                    yield filling, gap


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Longest pieces first, each into the sequence whose room it fills best."""
    sequences, by_room, rooms = [], defaultdict(list), 0  # bit r of rooms: a sequence has room r
    for size in sorted(sizes, reverse=True):
        fits = rooms >> size
        room = size + (fits & -fits).bit_length() - 1 if fits else capacity
        own = by_room[room].pop() if fits else []
        if not fits:
            sequences.append(own)
        elif not by_room[room]:
            rooms ^= 1 << room
        own.append(size)
        if room > size:
            by_room[room - size].append(own)
            rooms |= 1 << (room - size)
    return sequences


def least_sequences(sizes: list[int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For every length k up to half a sequence: pieces over half a sequence never share one, those over
    capacity - k share none with a piece of k or more, and the rest must hold all pieces from k to a half.
    """
    count = np.bincount(sizes, minlength=capacity + 1)
    pieces, tokens = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half, k = capacity // 2, np.arange(capacity // 2 + 1)
    room = capacity * (pieces[capacity - k] - pieces[half]) - (tokens[capacity - k] - tokens[half])
    small = tokens[half] - np.concatenate([[0], tokens])[k]
    return int((pieces[-1] - pieces[half] + np.maximum(0, -((room - small) // capacity))).max())


def complete(sizes: list[int], capacity: int, sequences: int, effort: int) -> tuple[list[list[int]] | None, int]:
    """A packing into at most ``sequences``, or None if there is none or the effort is used up; and the effort left."""
    stock, spare = Stock(sizes, capacity, effort), sequences * capacity - sum(sizes)
    chosen: list[list[int]] = []
    levels = []  # for each open sequence: its largest piece, its other fillings, and the waste allowed from there on

    def open_sequence(spare: int) -> None:
        largest = stock.present.bit_length() - 1
        stock.take(largest, 1)
        levels.append((largest, stock.fillings(capacity - largest, spare), spare))
        chosen.append([])

    open_sequence(spare)
    while levels and stock.effort > 0:
        largest, fillings, spare = levels[-1]
        stock.effort -= 1
        if (found := next(fillings, None)) is None:
            levels.pop()
            chosen.pop()
            stock.take(largest, -1)
            continue
        chosen[-1] = [largest, *(size for size, copies in found[0] for _ in range(copies))]
        if not stock.present:
            return chosen, stock.effort
        open_sequence(spare - found[1])
    return None, stock.effort


def pack_sizes(sizes: list[int], capacity: int = CAPACITY, effort: int = EFFORT) -> list[list[int]]:
    """The lengths that share each sequence. All lengths must lie between 1 and the capacity."""
    packed, least = best_fit(sizes, capacity), least_sequences(sizes, capacity) if sizes else 0
    while len(packed) > least:
        better, effort = complete(sizes, capacity, len(packed) - 1, effort)
        if better is None:
            break
        packed = better
    return packed


def cut_documents(docs: DataFrame, key: str, text: str, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``key``, ``piece`` (from 0), ``start`` and ``ids`` (little-endian unsigned 32-bit) of every document's pieces.

    A document's tokens end with ``end_id``; null and empty texts consist of it alone. Each piece but the last has
    ``capacity`` tokens. Other columns are left out, and rows with the same key stay documents of their own.
    """
    spec = tokenizer_json(tokenizer_path)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(spec), np.uint32(end_id).tobytes()
        for part in text_slices(batches):
            ids, ends = encoder.encode(part.column("text"))
            row, piece, pieces = [], [], []
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                own = ids[a:b].tobytes() + end
                cuts = range(0, len(own), 4 * capacity)
                row += [k] * len(cuts)
                piece += range(len(cuts))
                pieces += [own[c : c + 4 * capacity] for c in cuts]
            at = pa.array(piece, pa.int32())
            yield pa.record_batch({"key": part.column("key").take(pa.array(row, pa.int64())), "piece": at, "start": pa.array(np.array(piece, np.int64) * capacity), "ids": pa.array(pieces, pa.binary())})

    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, ids binary").withColumnRenamed("key", key)


def fill_sequences(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY, group: int = GROUP, effort: int = EFFORT) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's place in the packed sequences, and keep all other columns.

    ``length`` (1 to ``capacity``, never null) says how many tokens a piece has. The pieces are written to the
    shared folder first, as the number of groups follows from their number.
    """
    spark, folder = pieces.sparkSession, run_folder(pieces.sparkSession, "packing")
    pieces.drop("sequence_id", "offset").write.parquet(folder)
    saved = spark.read.parquet(folder)
    groups = -(-saved.count() // group)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = table.column(length).to_numpy()
        rows = defaultdict(list)
        for row, size in enumerate(sizes.tolist()):
            rows[size].append(row)
        sequence_id, offset = np.zeros((2, len(sizes)), np.int64)
        for number, own in enumerate(pack_sizes(sizes.tolist(), capacity, effort), TaskContext.get().partitionId() << 33):
            at = 0
            for size in own:
                row = rows[size].pop()
                sequence_id[row], offset[row] = number, at
                at += size
        yield from table.append_column("sequence_id", pa.array(sequence_id)).append_column("offset", pa.array(offset)).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in saved.schema)
    return saved.repartition(max(1, groups)).mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its checksum and its place in the training sequences."""
    cut = cut_documents(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text", default_tokenizer())
    return fill_sequences(cut.select("doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")))
