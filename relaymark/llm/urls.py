"""URL filter: host and path rules, and a character language model for URLs that no rule fits.

Two variable-order Markov models learn from the URLs that rules accept and reject. Each mixes the
next character's frequency after the last 4, 3, 2, 1 and 0 characters, and leans on the shorter
context where the longer one is rare. A URL's score is the difference of both log-likelihoods
divided by its length; the cut is calibrated on URLs that the models haven't seen.

The n-grams are counted exactly, in a table that grows with them. What a character adds to a score
depends on it and the four before it alone. So each block of URLs asks for every n-gram it holds once,
and a frequent one travels once for each block, not for each URL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.batches import ranges
from relaymark.operators.skew import salted_join
from relaymark.session import run_folder

#: Longest context, weight of the shorter context's estimate; one in FOLDS URLs is kept for calibration.
ORDER, LEAN, FOLDS = 4, 2.0, 5
#: Bytes of a character in an n-gram, and URLs that are scored together.
CHAR, BLOCK = 3, 2048
#: Scores are counted in this many steps on either side of zero, of this width.
STEPS, STEP = 4000, 0.002

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for null and for URLs without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(text, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def ngrams(urls: list[str]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """For every character of all URLs: its URL, and the n-gram of it and the ORDER characters before.

    An n-gram has CHAR bytes for each character; zeros stand for what lies before the URL.
    """
    codes = [np.frombuffer(u.encode("utf-32-le", "surrogatepass"), np.uint32) + 1 for u in urls]
    counts = np.array([len(c) for c in codes], np.int64)
    gap = np.zeros(ORDER, np.uint32)
    flat = np.concatenate([x for c in codes for x in (gap, c)] or [gap]).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - CHAR :].reshape(-1)
    starts = ranges(np.cumsum(counts + ORDER) - counts - ORDER, counts) * CHAR
    size = CHAR * (ORDER + 1)
    grams = np.ascontiguousarray(flat[starts[:, None] + np.arange(size)])
    found = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(starts), [None, pa.py_buffer(grams)])
    return np.repeat(np.arange(len(urls)), counts), found.dictionary_encode()


def counted(rows: DataFrame) -> DataFrame:
    """The n-grams of each ``_block``, and how often each occurs in URLs to learn from: accepted (``up``) and rejected (``down``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("_block").to_numpy()
            for block in np.unique(blocks):
                part = batch.filter(pa.array(blocks == block))
                own, grams = ngrams([u or "" for u in part.column("url").to_pylist()])
                learn, at, n = part.column("_learn").to_numpy()[own], grams.indices.to_numpy(), len(grams.dictionary)
                up, down = (np.bincount(at[learn == k], minlength=n) for k in (1, -1))
                yield pa.record_batch({"_block": pa.array(np.full(n, block), pa.int64()), "gram": grams.dictionary.cast(pa.binary()), "up": pa.array(up, pa.int64()), "down": pa.array(down, pa.int64())})

    return rows.select("url", "_block", "_learn").mapInArrow(count, "_block long, gram binary, up long, down long")


def weighed(grams: DataFrame) -> DataFrame:
    """``gram`` and ``weight``: by how much the log-likelihood of its last character differs between the models.

    Each step joins the n-grams of one length to their contexts and to the n-grams one character
    shorter. A key meets at most one row for each character there is, however large the corpus.
    """
    sums = [F.sum("up").alias("up"), F.sum("down").alias("down")]
    shorter = None
    for order in range(ORDER + 1):
        own = grams.groupBy(F.expr(f"substring(gram, {CHAR * (ORDER - order) + 1})").alias("gram")).agg(*sums)
        own = own.withColumn("context", F.expr(f"substring(gram, 1, {CHAR * order})"))
        both = own.join(own.groupBy("context").agg(F.sum("up").alias("all_up"), F.sum("down").alias("all_down")), "context")
        if shorter is None:
            both = both.withColumns({"q_up": F.lit(1 / 256), "q_down": F.lit(1 / 256)})
        else:
            both = both.withColumn("rest", F.expr(f"substring(gram, {CHAR + 1})")).join(shorter, "rest")
        p = [((F.col(k) + LEAN * F.col(f"q_{k}")) / (F.col(f"all_{k}") + LEAN)).alias(f"q_{k}") for k in ("up", "down")]
        shorter = both.select(F.col("gram").alias("rest"), *p)
    return shorter.select(F.col("rest").alias("gram"), (F.log("q_up") - F.log("q_down")).alias("weight"))


def scored(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``score`` to rows with a ``url`` and a ``_block``; null and empty URLs score 0.

    weights: ``_block``, ``gram`` and ``weight`` of all n-grams in each block.
    """
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        own, grams = ngrams([u or "" for u in left.column("url").to_pylist()])
        known = dict(zip(right.column("gram").to_pylist(), right.column("weight").to_pylist(), strict=True))
        weight = np.array([known[g] for g in grams.dictionary.to_pylist()], float)[grams.indices.to_numpy()]
        total = np.bincount(own, weight, left.num_rows) / np.maximum(np.bincount(own, minlength=left.num_rows), 1)
        return left.append_column("score", pa.array(total, pa.float64()))

    return rows.groupBy("_block").cogroup(weights.groupBy("_block")).applyInArrow(score, f"{kinds}, score double")


def calibrated_cut(known: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs, both kinds counting alike."""
    step = F.greatest(F.lit(-STEPS), F.least(F.lit(STEPS), F.floor(F.col("score") / STEP))).cast("int")
    counts = known.groupBy(step.alias("step"), "accepted").count().collect()  # 2 * (2 * STEPS + 1) rows at most
    up, down = np.zeros(2 * STEPS + 2), np.zeros(2 * STEPS + 2)
    for x in counts:
        (up if x["accepted"] else down)[x["step"] + STEPS + 1] += x["count"]
    if not up.sum() or not down.sum():
        return 0.0
    right = np.cumsum(down) / down.sum() - np.cumsum(up) / up.sum()
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((best[len(best) // 2] - STEPS) * STEP)


def judge_urls(spark: SparkSession, urls: DataFrame, key: str, url: str = "url", rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) of every row.

    rules: (allow or block, host, path start); a rule fits the host and its subdomains, the longest wins.
    If rules accept or reject nothing in the table, the models have nothing to compare: URLs without a
    rule are then allowed.
    """
    host, path = host_and_path(F.col(url))
    rows = urls.select(F.col(key), F.col(url).alias("url"), host.alias("host"), path.alias("path")).withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    held = F.crc32(F.col("url").cast("binary")) % FOLDS == 0
    accepted = F.col("_rule.verdict") == "allow"
    learn = F.when(F.col("_rule").isNull() | held, 0).when(accepted, 1).otherwise(-1)
    folder = run_folder(spark, "urls")
    rows.withColumns({"_learn": learn, "_block": F.expr(f"monotonically_increasing_id() div {BLOCK}")}).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    counted(rows).write.parquet(f"{folder}/ngrams")
    grams = spark.read.parquet(f"{folder}/ngrams")
    weights = weighed(grams.groupBy("gram").agg(F.sum("up").alias("up"), F.sum("down").alias("down")))
    weights.write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights").withColumnRenamed("gram", "_gram")
    asked = salted_join(grams.select("_block", "gram"), weights, F.col("gram"), F.col("_gram"), "inner", ["_block"])
    scored(rows, asked.select("_block", "gram", "weight")).write.parquet(f"{folder}/scored")
    rows = spark.read.parquet(f"{folder}/scored")
    kinds = rows.agg(F.max("_learn").alias("most"), F.min("_learn").alias("least")).first()
    learned = (kinds["most"], kinds["least"]) == (1, -1)
    cut = calibrated_cut(rows.where(F.col("_rule").isNotNull() & held).select("score", accepted.alias("accepted"))) if learned else float("-inf")
    model = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return rows.select(key, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", model).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(spark, spark.read.parquet(f"{root}/pages.parquet"), "page_id")
