"""Quality rules that reject documents whose statistics are outliers for their language and source.

Each document becomes a vector of transformed statistics. For every language and source, the
minimum covariance determinant gives a centre and a covariance that bad documents don't distort:
starting from medians, it keeps the ``share`` of documents nearest to the centre, estimates anew
from them, and repeats. A document goes when its Mahalanobis distance from the centre is too large.

Small groups say little about themselves. Every group's estimate is therefore blended with that of its language,
and this one with the estimate over all documents. The more documents a group has, the more its own counts.

Only column expressions are used. The vectors are written once to the shared folder; each step
then aggregates them by group, so no group meets in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.text_stats import with_text_stats
from relaymark.session import run_folder

#: Statistics with the least standard deviation each is given: smaller differences mean nothing.
#: Most documents have no symbols or repeats at all, so their own spread would be zero.
FEATURES = {"x_length": 0.04, "x_symbols": 0.12, "x_repeats": 0.12, "x_lines": 0.30}
SHARE, STEPS, MAX_DISTANCE_2 = 0.75, 6, 25.0
#: A group of this many documents counts half in a blend. The weight falls with the square of its size, because a
#: few bad documents can be the greater part of a small group, and no estimate stands that.
PRIOR_ROWS = 500


def transformed(stats: DataFrame) -> DataFrame:
    """Add the feature vector; square roots spread out rates near zero."""
    rate = lambda part, of: F.sqrt(F.col(part) / F.greatest(F.col(of), F.lit(1)))
    return stats.withColumns({
        "x_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        "x_symbols": rate("n_symbols", "n_words"),
        "x_repeats": rate("n_repeat_words", "n_words"),
        "x_lines": rate("n_dup_lines", "n_lines"),
    })


def distance_2(names: list[str]) -> Column:
    """Squared Mahalanobis distance by the columns ``m_<i>`` (centre) and ``l_<i>_<j>`` (Cholesky factor)."""
    z: list[Column] = []
    for i, name in enumerate(names):
        z.append((F.col(name) - F.col(f"m_{i}") - reduce(add, (F.col(f"l_{i}_{j}") * z[j] for j in range(i)), F.lit(0.0))) / F.col(f"l_{i}_{i}"))
    return reduce(add, (x * x for x in z))


def factored(groups: DataFrame, floors: list[float], share: float) -> DataFrame:
    """Add the Cholesky factor of each group's covariance ``c_<i>_<j>``.

    The nearest documents spread less than all do; dividing by ``share`` makes up for most of it.
    """
    k = len(floors)
    for i in range(k):
        for j in range(i + 1):
            c = F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0)) / share + F.lit(floors[i] ** 2 if i == j else 0.0)
            rest = c - reduce(add, (F.col(f"l_{i}_{q}") * F.col(f"l_{j}_{q}") for q in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2 / 4))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return groups


def matched(left: DataFrame, right: DataFrame, keys: list[str], own: list[str] | None = None, how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, nulls included; ``own`` names them in left, if they differ there."""
    if not keys:
        return left.join(F.broadcast(right), how=how)  # one row for everything
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(right, reduce(and_, (F.col(f"`{a}`").eqNullSafe(F.col(f"_{k}")) for a, k in zip(own or keys, keys, strict=True))), how).drop(*(f"_{k}" for k in keys))


def blended(own: DataFrame, wider: DataFrame, keys: list[str], k: int, share: float, prior: float) -> DataFrame:
    """Estimates of groups drawn towards those of the wider groups they belong to.

    Centre and covariance are those of a mixture of the two, in which the group's part grows with its ``n`` rows.
    """
    names = [f"m_{i}" for i in range(k)] + [f"c_{i}_{j}" for i in range(k) for j in range(i + 1)]
    both = matched(own, wider.select(*keys, F.struct(*names).alias("w")), keys)
    part = F.col("n") ** 2 / (F.col("n") ** 2 + prior**2)
    mean = lambda c: part * F.coalesce(F.col(c), F.lit(0.0)) + (1 - part) * F.coalesce(F.col(f"w.{c}"), F.lit(0.0))
    apart = lambda i: F.col(f"m_{i}") - F.col(f"w.m_{i}")
    return both.select(
        *(c for c in own.columns if c not in names),
        *(mean(f"m_{i}").alias(f"m_{i}") for i in range(k)),
        *((mean(f"c_{i}_{j}") + share * part * (1 - part) * apart(i) * apart(j)).alias(f"c_{i}_{j}") for i in range(k) for j in range(i + 1)),
    )


def outlier_distances(spark: SparkSession, rows: DataFrame, by: list[str], features: dict[str, float], share: float = SHARE, steps: int = STEPS, prior: float = PRIOR_ROWS) -> DataFrame:
    """Add ``distance_2`` to rows, by robust estimates for each group of the columns ``by``.

    Null group values form groups of their own. The first column names the wider groups, the next ones divide
    them further, and each estimate is blended with the one above it. Rows must have no null features.
    """
    names, floors, folder = list(features), list(features.values()), run_folder(spark, "outliers")
    keys, k = [f"g_{i}" for i in range(len(by))], len(features)
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # Every row counts for its own group and for each wider one, which leaves out the last keys.
    vectors = rows.select(*(F.col(f"`{c}`").alias(g) for c, g in zip(by, keys, strict=True)), *names, F.explode(F.sequence(F.lit(0), F.lit(len(by)))).alias("level"))
    vectors = vectors.select("level", *names, *(F.when(F.col("level") > i, F.col(g)).alias(g) for i, g in enumerate(keys)))
    group = ["level", *keys]

    medians = vectors.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *(F.percentile_approx(x, F.lit([0.25, 0.5, 0.75]), F.lit(1000)).alias(f"q_{i}") for i, x in enumerate(names)))
    spread = lambda i: (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349
    groups = medians.select(*group, "n", *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(k)), *((spread(i) ** 2 * share if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(k) for j in range(i + 1)))
    for step in range(steps + 1):
        factored(groups, floors, share).write.parquet(f"{folder}/groups-{step}")
        groups = spark.read.parquet(f"{folder}/groups-{step}")
        if step == steps:
            break
        measured = matched(vectors, groups, group).select(*group, "n", *names, distance_2(names).alias("d"))
        cuts = measured.groupBy(*group).agg(F.percentile_approx("d", F.lit(share), F.lit(1000)).alias("cut"))
        near = matched(measured, cuts, group).where("d <= cut")
        groups = near.groupBy(*group).agg(F.first("n").alias("n"), *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)), *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(k) for j in range(i + 1)))

    own = groups.where("level = 0")
    for level in range(1, len(by) + 1):
        blended(groups.where(F.col("level") == level), own, keys[: level - 1], k, share, prior).write.parquet(f"{folder}/blended-{level}")
        own = spark.read.parquet(f"{folder}/blended-{level}")
    factored(own, floors, share).write.parquet(f"{folder}/estimates")
    estimates = spark.read.parquet(f"{folder}/estimates").select(*keys, *(f"m_{i}" for i in range(k)), *(f"l_{i}_{j}" for i in range(k) for j in range(i + 1)))
    return matched(rows, estimates, keys, by).withColumn("distance_2", distance_2(names)).select(*rows.columns, "distance_2")


def judge_documents(spark: SparkSession, docs: DataFrame, key: str = "doc_id", by: tuple[str, ...] = ("lang", "source"), min_words: int = 50, max_repeats: int = 50, max_distance_2: float = MAX_DISTANCE_2) -> DataFrame:
    """``key``, the text statistics, ``base_failed``, ``distance_2`` and ``kept`` of each row of docs.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeats`` per cent of the words lie in
    repeated 3-word windows. Such documents are rejected and take no part in the estimates; their
    distance is null. Null texts count as empty. Repeated keys are judged row by row.
    """
    stats = with_text_stats(docs.select(key, *(c for c in by if c != key), "text"))
    stats = transformed(stats.withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeats * F.col("n_words"))))
    folder = run_folder(spark, "text-stats")
    stats.write.parquet(folder)
    stats = spark.read.parquet(folder)
    good = outlier_distances(spark, stats.where(~F.col("base_failed")), list(by), FEATURES)
    judged = good.withColumn("kept", F.col("distance_2") <= max_distance_2)
    failed = stats.where("base_failed").withColumns({"distance_2": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed).drop(*FEATURES)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance_2")
