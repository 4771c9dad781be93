"""Groups of near-duplicate documents by SuperMinHash signatures and exact verification.

A document is the set of its word shingles. SuperMinHash draws for every element a random
permutation of the signature's places with ascending ranks, so one element never competes with
itself and signatures vary less than plain MinHash; an element stops as soon as its next rank
can't lower any place. Documents that agree in a band of their signatures are compared on their
full sets, and links join documents into groups.

No bucket is expanded into all its pairs. Documents with equal sets count once. Members of a
bucket are first compared with its smallest member. Only members that then still lie outside the
bucket's main group are compared with others, and only where they share a rare shingle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.batches import mix, split_words, text_slices, window_hashes, word_hashes
from relaymark.session import run_folder

#: Values in a band of a signature; chance that a pair just at the threshold shares no band.
BAND_ROWS, MISS = 6, 1e-5


def band_count(similarity: float, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    return math.ceil(math.log(miss) / math.log(1 - similarity**rows)) if similarity < 1 else 1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin and end.

    Letters A-Z count as lower case. A text with fewer words than ``width`` has one shingle of all its
    words; a text without words has none.
    """
    bounds, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    codes, counts = word_hashes(words), np.diff(bounds)
    runs = window_hashes(codes, width)
    # Windows must lie within one text; short texts get a window of their own length.
    own = np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, 0))
    shift = np.arange(len(own)) - np.searchsorted(own, own)
    hashes = runs[bounds[:-1][own] + shift]
    few = np.flatnonzero((counts > 0) & (counts < width))
    short = np.array([window_hashes(codes[bounds[i] : bounds[i + 1]], int(counts[i]))[0] for i in few], np.uint64)
    own, hashes = np.concatenate([own, few]), np.concatenate([hashes, short])
    order = np.lexsort((hashes, own))
    own, hashes = own[order], hashes[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (hashes[1:] != hashes[:-1])
    own, hashes = own[new], hashes[new]
    return hashes, np.searchsorted(own, np.arange(len(counts) + 1))


def superminhash(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures of ``size`` values, one row for each set; empty sets have infinite values."""
    sets = len(bounds) - 1
    own = np.repeat(np.arange(sets), np.diff(bounds))
    values = np.full(sets * size, np.inf)
    places = None
    for rank in range(size):
        x = mix(hashes + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = rank + ((x & np.uint64(0xFFFFFFFF)) % np.uint64(size - rank)).astype(np.int64)
        if places is None:
            at = pick
        else:
            row = np.arange(len(own))
            at = places[row, pick].astype(np.int64)
            places[row, pick] = places[:, rank]
        np.minimum.at(values, own * size + at, rank + (x >> np.uint64(32)) * 2.0**-32)
        going = values.reshape(sets, size).max(axis=1, initial=0) >= rank + 1
        stay = going[own]
        if not stay.any():
            break
        if places is None:
            own, hashes, pick = own[stay], hashes[stay], pick[stay]
            places = np.tile(np.arange(size, dtype=np.uint16), (len(own), 1))
            places[np.arange(len(own)), pick] = 0
        elif stay.mean() < 0.7:
            own, hashes, places = own[stay], hashes[stay], places[stay]
    return values.reshape(sets, size)


def signed(docs: DataFrame, key: str, text: str, width: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``n`` (set size), ``same`` (digest of the set; null if empty) and ``buckets`` of each document."""
    keyed = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=2 << 20):
            hashes, bounds = shingle_sets(part.column("text"), width)
            values = superminhash(hashes, bounds, bands * rows).view(np.uint64).reshape(part.num_rows, bands, rows)
            buckets = np.broadcast_to(np.arange(bands, dtype=np.uint64), values.shape[:2])
            for k in range(rows):
                buckets = mix(buckets * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
            counts = np.diff(bounds)
            same = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * bands, pa.int32()), pa.array(buckets.reshape(-1).view(np.int64)))
            yield pa.record_batch({"id": part.column("id"), "n": pa.array(counts, pa.int64()), "same": pa.array(same, pa.binary()), "buckets": lists})

    return keyed.mapInArrow(sign, "id long, n long, same binary, buckets array<long>")


def full_sets(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    keyed = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, bounds = shingle_sets(part.column("text"), width)
            yield pa.record_batch({"id": part.column("id"), "shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))})

    return keyed.mapInArrow(build, "id long, shingles array<long>")


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every end of the links ``a``, ``b``.

    Each round takes the smallest label among the neighbours and then the label's own label, so long
    chains shorten quickly. Labels are written after each round.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both.write.parquet(f"{folder}/ends")
    both = spark.read.parquet(f"{folder}/ends")
    labels, step = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("component"), (F.col("near") < F.col("component")).alias("moved"))
        if lower.where("moved").isEmpty():
            return labels
        up = labels.select(F.col("id").alias("component"), F.col("component").alias("up"))
        labels, step = lower.join(up, "component").select("id", F.least("component", "up").alias("component")), step + 1


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose sets share at least ``percent`` per cent of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(right, "b").join(left, "a").where(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def rarest(sets: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The rarest ``shingle``s of each of the rows, as many as a set can lack in a linked one, and one more.

    Two sets that share ``percent`` per cent of their union always share one of these. Copies with many
    changes of their own have only shingles here that no other document holds, and so meet nobody.
    ``since`` counts the set's shingles from this one on, in the same order for all sets: what two sets
    share from their first common shingle on is all that they share.
    """
    words = sets.join(rows.select("id"), "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    counted = words.join(words.groupBy("shingle").count(), "shingle")
    ordered = counted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("_all"))
    needed = F.expr(f"n - ({percent} * n + 99) div 100 + 1").cast("int")
    return ordered.join(rows, "id").select(*rows.columns, F.posexplode(F.slice("_all", F.lit(1), needed)["shingle"]).alias("_at", "shingle")).withColumn("since", F.col("n") - F.col("_at")).drop("_at")


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row of docs.

    Two documents are linked when their sets of ``width``-word shingles share at least ``percent`` per cent
    of their union; component_id is the smallest key reachable over links. One document of each
    component is kept. Null and empty texts are linked with nothing. Keys must be unique integers.
    A linked pair shares no bucket with a chance of at most MISS; groups usually hold it together even then.
    """
    folder, bands = run_folder(spark, "near-duplicates"), band_count(percent / 100)
    signed(docs, key, text, width, bands, BAND_ROWS).write.parquet(f"{folder}/signed")
    rows = spark.read.parquet(f"{folder}/signed")
    first = rows.where("same is not null").groupBy("same").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.min_by("buckets", "id").alias("buckets"))
    first.select("first", "n", F.explode("buckets").alias("bucket")).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Sizes alone rule out many pairs: the smaller set must have percent of the larger one's size.
    fits = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    heads = members.groupBy("bucket").agg(F.min(F.struct("first", "n")).alias("head"), F.count(F.lit(1)).alias("size")).where("size > 1")
    star = members.join(heads.select("bucket", F.col("head.first").alias("a"), F.col("head.n").alias("m")), "bucket").where((F.col("first") != F.col("a")) & fits).select("a", F.col("first").alias("b")).distinct()
    crowd = members.join(heads.select("bucket"), "bucket", "left_semi").select(F.col("first").alias("id")).distinct()
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    full_sets(texts.join(crowd, "id", "left_semi"), "id", "text", width).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    verified(star, sets, percent).write.parquet(f"{folder}/links-1")
    links = spark.read.parquet(f"{folder}/links-1")
    found = components(spark, links, f"{folder}/components-1")

    placed = members.join(heads.select("bucket"), "bucket", "left_semi").join(found.withColumnRenamed("id", "first"), "first", "left").select("bucket", "first", "n", F.coalesce("component", "first").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket", "main")
    loose = placed.join(mixed, "bucket").groupBy("first").agg(F.first("n").alias("n"), F.first("component").alias("component"), F.max(F.col("component") != F.col("main")).alias("outside"))
    loose.write.parquet(f"{folder}/loose")
    rare = rarest(sets, spark.read.parquet(f"{folder}/loose").withColumnRenamed("first", "id"), percent)
    outside = rare.where("outside").select("shingle", F.col("id").alias("other"), F.col("n").alias("m"), F.col("since").alias("other_since"), F.col("component").alias("apart"))
    enough = (100 + percent) * F.least("since", "other_since") >= percent * (F.col("n") + F.col("m"))
    rest = rare.join(outside, "shingle").where((F.col("component") != F.col("apart")) & fits & enough).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    verified(rest.join(star, ["a", "b"], "left_anti"), sets, percent).write.parquet(f"{folder}/links-2")
    more = spark.read.parquet(f"{folder}/links-2")
    if not more.isEmpty():
        found = components(spark, links.union(more), f"{folder}/components-2")

    firsts = rows.where("same is not null").groupBy("same").agg(F.min("id").alias("first"))
    grouped = firsts.join(found.withColumnRenamed("id", "first"), "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    out = rows.join(grouped, "same", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    return out.withColumn("kept", F.col(key) == F.col("component_id"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at least 85 per cent shared."""
    return near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=85)
