"""A quality score for documents, learned from which of two documents is the better one.

The Bradley-Terry model gives every document a score that is linear in its features; the chance
that one document is preferred over another is the logistic function of the score difference.
Training pairs put a document labelled good against one labelled bad. The cut between kept and
rejected documents is a quantile of the training documents' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.samples import hashed_sample
from relaymark.llm.text_stats import with_text_stats
from relaymark.session import run_folder

FEATURES = ["x_length", "x_symbols", "x_repeats", "x_lines", "x_upper", "x_size"]
#: Labelled documents and pairs that training uses at most; the sample is drawn by a hash of the key.
MAX_LABELLED, PAIRS = 50_000, 100_000
#: Scores from here on mean that a document is kept.
KEEP_SCORE = 0.3


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the raw score at the cut."""

    weights: tuple[float, ...]
    cut: float

    def score(self) -> Column:
        """Between 0 and 1; KEEP_SCORE at the cut."""
        raw = sum((F.col(x) * w for x, w in zip(FEATURES, self.weights, strict=True)), F.lit(-self.cut))
        return F.lit(1.0) / (F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), -raw))) * ((1 - KEEP_SCORE) / KEEP_SCORE) + 1)


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the features of the whole text; null texts count as empty."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    upper = docs.withColumn("n_upper", F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}", "")))
    stats = with_text_stats(upper, text)
    rate = lambda part, of: F.sqrt(F.col(part) / F.greatest(F.col(of), F.lit(1)))
    values = (
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        rate("n_symbols", "n_words"), rate("n_repeat_words", "n_words"), rate("n_dup_lines", "n_lines"), rate("n_upper", "word_chars"),
        F.log1p("n_words"),
    )
    return stats.select(*(f"`{c}`" for c in docs.columns if c not in (text, *FEATURES)), *(v.alias(x) for v, x in zip(values, FEATURES, strict=True)))


def fit_ranking(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3, seed: int = 7) -> Ranking:
    """Fit feature weights to random (good, bad) pairs by Newton steps on the logistic loss.

    The cut is the score quantile that best separates the two, both counting alike. Without
    documents of both kinds nothing can be learned: all documents then score KEEP_SCORE.
    """
    if not len(good) or not len(bad):
        return Ranking((0.0,) * len(FEATURES), 0.0)
    rng = np.random.default_rng(seed)
    spread = np.maximum(np.concatenate([good, bad]).std(axis=0), 1e-6)
    x = (good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]) / spread
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (1 - p) / pairs - penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / pairs + penalty * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    w = w / spread
    up, down = good @ w, bad @ w
    cuts = np.quantile(np.concatenate([up, down]), np.linspace(0.001, 0.999, 999))
    right = np.searchsorted(np.sort(down), cuts) / len(down) - np.searchsorted(np.sort(up), cuts) / len(up)
    best = cuts[right >= right.max() - 1e-12]
    return Ranking(tuple(map(float, w)), float(best[len(best) // 2]))


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", folds: int = 5, max_labelled: int = MAX_LABELLED, training: DataFrame | None = None) -> DataFrame:
    """``key``, ``held_out``, ``score`` and ``predicted`` for every row of docs.

    Documents whose crc32(key as text) is divisible by ``folds`` are held out: their labels are not
    used. Null labels and labels without a document are ignored. training: the documents that the
    labels speak of, if docs no longer holds all of them.
    """
    held = F.crc32(F.col(key).cast("string")) % folds == 0
    folder = run_folder(spark, "features")
    with_features(docs.select(key, "text")).withColumn("held_out", F.coalesce(held, F.lit(False))).write.parquet(folder)
    features = spark.read.parquet(folder)
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("_label"))
    sample = lambda of: hashed_sample(of.join(known, key), key, max_labelled)
    if training is None:
        learn = features.where(~F.col("held_out"))
    else:  # only the sample's texts are looked at
        picked = sample(training.where(~held).select(key)).select(key)
        learn = with_features(training.select(key, "text").join(F.broadcast(picked), key, "left_semi"))
    rows = sample(learn).select("_label", *FEATURES).toPandas()
    x = rows[FEATURES].to_numpy(float)
    ranking = fit_ranking(x[rows["_label"] == 1], x[rows["_label"] == 0])
    scored = features.withColumn("score", ranking.score())
    return scored.select(key, "held_out", "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    return score_documents(spark, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
