"""The partition that a broker's default producer picks for a record key."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Multiplier and seed of the 32-bit MurmurHash2 that producers use.
FACTOR, SEED = np.uint32(0x5BD1E995), 0x9747B28C


def murmur2(keys: list[bytes]) -> np.ndarray:
    """32-bit MurmurHash2 of every key, word by word for all keys at once."""
    size = np.array([len(k) for k in keys], np.int64)
    words = np.frombuffer(b"".join(k + bytes(-len(k) % 4) for k in keys), "<u4")
    first = np.cumsum((size + 3) // 4) - (size + 3) // 4
    mixed = words * FACTOR
    mixed = (mixed ^ mixed >> 24) * FACTOR
    order = np.argsort(-size, kind="stable")  # keys that still have words come first
    whole, start = (size // 4)[order], first[order]
    left = len(keys) - np.searchsorted(whole[::-1], np.arange(whole.max(initial=0)), side="right")
    h = (size[order] ^ SEED).astype(np.uint32)
    for i, n in enumerate(left):
        h[:n] = h[:n] * FACTOR ^ mixed[start[:n] + i]
    rest = size[order] % 4 > 0
    h[rest] = (h[rest] ^ words[(start + whole)[rest]]) * FACTOR
    h = (h ^ h >> 13) * FACTOR
    out = np.empty(len(keys), np.uint32)
    out[order] = h ^ h >> 15
    return out


def key_partition(key: str, partitions: int) -> Column:
    """The partition for a binary key among ``partitions``; records without a key go to the first."""

    @F.pandas_udf("int")
    def chosen(keys: pd.Series) -> pd.Series:
        hashed = murmur2([k or b"" for k in keys]) & np.uint32(0x7FFFFFFF)
        return pd.Series(np.where(keys.isna(), 0, hashed % partitions).astype(np.int32))

    return chosen(F.col(key))
