"""Draws documents that resemble a target collection, by importance resampling.

A document's features are its runs of consecutive words, hashed into buckets. A bucket's gain is
the logarithm of how much more frequent it is in the target than in the corpus; a document's weight
is the sum of the gains of its features. Random noise that depends only on the document's key is
added before the highest scores are taken, so the draw is random and yet repeats exactly.

A batch's texts are joined with a separator that no word can hold. One regular-expression pass finds
the words of all of them, and runs whose words lie in different texts are masked out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.batches import text_slices
from relaymark.operators.numbering import dense_index
from relaymark.session import run_folder

#: Letters A-Z (lower-cased before), digits and all characters beyond ASCII.
WORD, SEPARATOR = re.compile(rb"[0-9a-z\x80-\xff]+"), b"\n"
#: Words handled at once, so that memory does not follow the length of a text.
BLOCK = 1 << 18
BUCKETS, SEED = 10_000, 2024


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of 1 to ``longest`` words: their number of words, buckets, and the text that each lies in."""
    raw = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    begin = np.cumsum([0, *(len(x) + 1 for x in raw)])[:-1]
    found = WORD.finditer(SEPARATOR.join(raw).lower())
    held, codes_before = np.full(longest - 1, -1), [0] * (longest + 1)
    while block := list(islice(found, BLOCK)):
        words = [m[0] for m in block]
        places = np.fromiter((m.start() for m in block), np.int64, len(block))
        text_of = np.searchsorted(begin, places, side="right") - 1
        known = np.concatenate([held, text_of])  # the texts of the words before this block come first
        codes = list(map(crc32, words))
        for n in range(1, longest + 1):
            if n > 1:  # carries the checksum of the run that ends one word earlier on by this word
                earlier, codes_before[n - 1] = [codes_before[n - 1], *codes[:-1]], codes[-1]
                codes = list(map(crc32, [b" " + w for w in words], earlier))
            whole = known[longest - n :][: len(words)] == text_of
            yield n, np.array(codes, np.int64)[whole] % buckets, text_of[whole]
        held = known[len(known) - longest + 1 :]


def bucket_counts(docs: DataFrame, text: str, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Null texts have none.

    Tasks send one row for each bucket that they met, so the driver gets ``buckets`` sums at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            for _, found, _ in features(part.column("text"), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(met, pa.int32()), "n": pa.array(total[met])})

    rows = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for r in rows:
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, one added to each count."""
    more, less = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    return np.array([math.floor(1000 * math.log((float(t) + 1) * less / ((float(s) + 1) * more))) for s, t in zip(corpus, target, strict=True)], np.int64)


def weigh(docs: DataFrame, key: str, text: str, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``key`` with ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, number, weight = np.zeros((3, part.num_rows), np.int64)
            for n, found, text_of in features(part.column("text"), longest, len(gains)):
                own = np.bincount(text_of, minlength=part.num_rows)
                words += own if n == 1 else 0
                number += own
                weight += np.bincount(text_of, gains[found], part.num_rows).astype(np.int64)
            yield pa.record_batch({"key": part.column("key"), "n_words": words, "n_features": number, "weight": weight})

    return rows.mapInArrow(add_up, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key)


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 1, buckets: int = BUCKETS, percent: int = 10, least_words: int = 20, seed: int = SEED
) -> DataFrame:
    """Every document's ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down; ``rank`` numbers
    them from 1, highest score first, ties to the smaller key. It is null for all others. Null and empty texts
    have no features and weigh 0. Repeated rows are documents of their own. Other columns are left out.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((uniform + 0.5) / 4294967296.0)))
    folder = run_folder(spark, "resampling")  # the ranking reads the scores more than once, and the texts only here
    weigh(docs, key, text, gains, longest).withColumn("score", F.col("weight") + noise).write.parquet(folder)
    scored = spark.read.parquet(folder)
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    ranked = dense_index(scored.where(fit).withColumn("_down", -F.col("score")), ["_down", key], "rank").drop("_down")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))
    return ranked.unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))).select(scored.columns + ["rank"])


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw the tenth of the documents that resembles the benchmark texts most, with some chance for all others."""
    docs, target = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
