"""Numeric records that travel between tasks in packed form, and repeats found among them.

A search for repeated content makes a record for every few words or bytes of the corpus. Spark
still partitions and shuffles them, but as one row for each task and target, whose binary columns
hold whole arrays. The arrays are stored byte by byte (all lowest bytes first) and compressed, so that
small numbers take little room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.batches import mix


def spread(spark: SparkSession, times: int) -> int:
    """Groups over which documents and keys are dealt; ``times`` spark.sql.shuffle.partitions, which grows with the data.

    Every group may send one row to every other, as every task of a shuffle may send a block to every
    other task; few and large groups keep those rows few. The number is odd, so that ids in even steps
    spread as well.
    """
    return times * int(spark.conf.get("spark.sql.shuffle.partitions")) // 2 * 2 + 1


def dealt(docs: DataFrame, key: str, text: str, groups: int) -> DataFrame:
    """``part``, ``id`` and ``text`` of the rows that have a key; null texts become empty."""
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.select(F.pmod("id", F.lit(groups)).cast("int").alias("part"), "id", "text")


def packed(target: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each target with its records, in their order; ids are stored as differences, byte strings joined."""
    order = np.argsort(target, kind="stable")
    target = target[order]
    cuts = np.flatnonzero(np.diff(target, prepend=-1)) if len(target) else np.zeros(0, int)
    ends = np.append(cuts, len(target))[1:]
    squeeze, out = zstandard.ZstdCompressor(level=1).compress, {"part": pa.array(target[cuts].astype(np.int32))}
    for name, values in columns.items():
        pieces = [values[order[a:b]] for a, b in zip(cuts, ends, strict=True)]
        if values.dtype == object:
            raw = (b"".join(x) for x in pieces)
        else:
            pieces = [np.diff(x, prepend=0) for x in pieces] if name == "id" else pieces
            raw = (np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes() for x in pieces)
        out[name] = pa.array(map(squeeze, raw), pa.binary())
    return pa.record_batch(out)


def unpacked(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    """The records of all rows together, a column for each name."""
    out = []
    for name, kind in kinds.items():
        size = np.dtype(kind).itemsize
        pieces = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(size, -1).T).view(kind).reshape(-1) for x in unpacked_bytes(table, name)]
        if name == "id":
            pieces = [np.cumsum(x) for x in pieces]
        out.append(np.concatenate([np.zeros(0, kind), *pieces]).astype(kind, copy=False))
    return out


def unpacked_bytes(table: pa.Table, name: str) -> list[bytes]:
    """The joined byte strings of each row."""
    loosen = zstandard.ZstdDecompressor().decompress
    return [loosen(x) for x in table.column(name).to_pylist()]


def keyed_runs(keys: np.ndarray, *then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, then by the other arrays; and which run of equal keys each ordered record lies in."""
    order = np.lexsort((*then[::-1], keys)) if then else np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, int)


RECORDS = "part int, id binary, at binary, key binary, known binary"


def announce(ids: np.ndarray, at: np.ndarray, keys: np.ndarray, groups: int, first_stays: bool) -> pa.RecordBatch:
    """Records for the groups that own their keys, with repeats in this batch settled already.

    Of equal keys only the first by (id, at) goes to the key's owner, so a very frequent key sends one
    record from each batch. The others (and, unless ``first_stays``, the first one too) are known to
    repeat; they go to groups chosen by id, which pass them on. Unless ``first_stays``, records are
    only candidates for a closer look, so 48 bits of the key are enough.
    """
    order, run = keyed_runs(keys, ids, at)
    ids, at, keys = ids[order], at[order], keys[order]
    head = np.concatenate([[True], run[1:] != run[:-1]]) if len(run) else np.zeros(0, bool)
    known = ~head if first_stays else np.bincount(run)[run] > 1 if len(run) else head
    send = np.concatenate([np.flatnonzero(head), np.flatnonzero(known)])
    flag = np.concatenate([np.zeros(head.sum(), np.uint8), np.ones(known.sum(), np.uint8)])
    ids, at, keys = ids[send], at[send], keys[send]
    owner = np.where(flag == 1, mix(ids.astype(np.uint64)), keys) % np.uint64(groups)
    by_id = np.lexsort((at, ids))
    keys = keys if first_stays else keys & np.uint64(2**48 - 1)
    return packed(owner[by_id].astype(np.int64), id=ids[by_id], at=at[by_id].astype(np.int32), key=keys[by_id], known=flag[by_id])


def repeats(announced: DataFrame, groups: int, first_stays: bool) -> DataFrame:
    """The records whose keys occur more than once in all batches, dealt by document.

    With ``first_stays`` the first record of each key, by (id, at), is left out.
    """

    def settle(table: pa.Table) -> pa.Table:
        ids, at, keys, known = unpacked(table, id=np.int64, at=np.int32, key=np.uint64, known=np.uint8)
        open_ = known == 0
        order, run = keyed_runs(keys[open_], ids[open_], at[open_])
        again = np.concatenate([[False], run[1:] == run[:-1]]) if len(run) else np.zeros(0, bool)
        if not first_stays:
            again[:-1] |= again[1:].copy()
        found = np.concatenate([np.flatnonzero(open_)[order[again]], np.flatnonzero(~open_)])
        found = found[np.lexsort((at[found], ids[found]))]
        batch = packed(ids[found] % groups, id=ids[found], at=at[found])
        return pa.Table.from_batches([batch])

    return announced.groupBy("part").applyInArrow(settle, "part int, id binary, at binary")


def collected(batches: Iterator[tuple[np.ndarray, ...]], least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Join records of small slices until ``least`` of them are together."""
    held: list[tuple[np.ndarray, ...]] = []
    for x in batches:
        held.append(x)
        if sum(len(y[0]) for y in held) >= least:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one range."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
