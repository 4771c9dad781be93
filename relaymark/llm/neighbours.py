"""Nearest vectors by cosine, with partitions learned from a neighbour graph.

On a bounded sample, a graph links each vector with its nearest ones and is cut into parts of equal
size that break few links. A small softmax classifier learns which part a vector belongs to. It
places every vector of the table in one part, and sends each query to the parts it finds most
probable, where all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaymark.llm.samples import hashed_sample

#: Vectors that the index is fitted on at most; parts; parts searched for a query; graph links of a vector.
#: So many parts are searched because embeddings in nearly random directions have their neighbours everywhere.
SAMPLE, PARTS, PROBES, LINKS = 8_000, 16, 12, 10
#: Vectors, and queries, that meet in one task.
BLOCK = 50_000


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_graph(x: np.ndarray, links: int) -> np.ndarray:
    """Each unit vector's nearest others, block by block."""
    links = min(links, len(x) - 1)
    out = np.zeros((len(x), links), np.int64)
    for a in range(0, len(x), 1024):
        near = x[a : a + 1024] @ x.T
        near[np.arange(len(near)), a + np.arange(len(near))] = -2
        out[a : a + 1024] = np.argpartition(-near, links - 1, axis=1)[:, :links] if links else 0
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 10) -> np.ndarray:
    """Parts of equal size: halves along the widest direction, then moves that break fewer links."""
    own = np.zeros(len(x), np.int64)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        halves = []
        for rows in groups:
            y = x[rows] - x[rows].mean(axis=0) if len(rows) else x[rows]
            order = rows[np.argsort(y @ np.linalg.eigh(y.T @ y)[1][:, -1], kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        groups = halves
    for k, rows in enumerate(groups):
        own[rows] = k
    limit = int(np.ceil(1.05 * len(x) / len(groups)))
    for _ in range(sweeps):
        votes = np.zeros((len(x), len(groups)))
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), own[graph].reshape(-1)), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), own]
        sizes = np.bincount(own, minlength=len(groups))
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[i]] < limit:
                sizes[own[i]] -= 1
                sizes[best[i]] += 1
                own[i] = best[i]
    return own


def fit_router(x: np.ndarray, own: np.ndarray, parts: int, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Softmax weights (last row: constants) by Adam on all sampled vectors."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, m, v = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for t in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(x)), own] -= 1
        g = x.T @ p / len(x) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def vectors_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, ids and cosines of its k nearest rows other than itself; ties go to smaller ids."""
    ids, x = rows
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest.
    _, group = np.unique(np.ascontiguousarray(x).view(np.void(x.shape[1] * 8).dtype).reshape(-1), return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    rank = np.arange(len(x)) - np.searchsorted(group[by_group], group[by_group])
    keep = np.sort(by_group[rank <= k])
    ids, x = ids[keep], x[keep]
    directions, norms = unit(x), np.sqrt((x * x).sum(axis=1))
    for a in range(0, len(queries[0]), 256):
        own, q = queries[0][a : a + 256], queries[1][a : a + 256]
        near = unit(q) @ directions.T
        near[own[:, None] == ids[None, :]] = -np.inf
        last = np.partition(near, -min(k, near.shape[1]), axis=1)[:, -min(k, near.shape[1])]
        for i, query in enumerate(own):
            some = np.flatnonzero((near[i] >= last[i] - 1e-9) & (near[i] > -np.inf))
            exact = (x[some] * q[i]).sum(axis=1) / (norms[some] * np.sqrt((q[i] * q[i]).sum()))
            best = np.lexsort((ids[some], -exact))[:k]
            yield int(query), ids[some][best], exact[best]


def search(spark: SparkSession, vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, parts: int = PARTS, probes: int = PROBES, sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of each query's k nearest vectors found.

    Both tables hold ``key`` and ``vector``; a query is never its own neighbour. Vectors that are null, zero
    or hold null or non-finite components take no part. All others must have the same length.
    ``parts`` must be a power of two.
    """
    clean = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x")).where(usable(F.col("x")))
    rows, asked = clean(vectors), clean(queries)
    drawn = hashed_sample(rows, "id", sample).select("x").toPandas()["x"]
    result = "query_id long, vec_id long, score double"
    if not len(drawn):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = unit(np.stack(drawn))
    parts = min(parts, 1 << (len(x).bit_length() - 1))
    weights = fit_router(x, balanced_parts(x, neighbour_graph(x, LINKS), parts), parts)

    def routed(df: DataFrame, best: int) -> DataFrame:
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    z = unit(vectors_of(batch.column("x"))) @ weights[:-1] + weights[-1]
                    chosen = np.argsort(-z, axis=1, kind="stable")[:, :best].astype(np.int32)
                    yield batch.append_column("parts", pa.array(list(chosen), pa.list_(pa.int32())))

        return df.mapInArrow(route, "id long, x array<double>, parts array<int>").select("id", "x", F.explode("parts").alias("part"))

    placed, sent = routed(rows, 1), routed(asked, min(probes, parts))
    # A part may hold any number of vectors: blocks of rows meet blocks of queries.
    blocks = lambda df: {x["part"]: -(-x["count"] // block) for x in df.groupBy("part").count().collect()}
    many, much = blocks(placed), blocks(sent)
    count = lambda held: F.coalesce(F.get(F.array(*(F.lit(held.get(p, 1)) for p in range(parts))), F.col("part")), F.lit(1))
    slot = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = placed.withColumn("c", slot(count(many))).withColumn("q", every(count(much)))
    right = sent.withColumn("q", slot(count(much))).withColumn("c", every(count(many)))

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            both = [(t.column("id").to_numpy(), vectors_of(t.column("x").combine_chunks())) for t in (asked, rows)]
            found = list(nearest(both[0], both[1], k))
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return pa.table({"query_id": join([np.full(len(i), q) for q, i, _ in found], np.int64), "vec_id": join([i for _, i, _ in found], np.int64), "score": join([s for *_, s in found], np.float64)})

    near = left.groupBy("part", "c", "q").cogroup(right.groupBy("part", "c", "q")).applyInArrow(compare, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return search(spark, table, table.where(F.col("vec_id") % 50 == 0))
