"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Vectors lie in columns: one array per dimension. A query adds up its scores one block of dimensions at a time. After each
block the rest of a score is at most (length of the query's rest) x (length of the vector's rest), so candidates
that can't reach the k-th best any more go, and the next block touches only those that remain.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import table

# Dimensions in a block; vectors and queries that meet in one task at most, on average.
BLOCK = 16
GROUP_VECTORS = 8192
GROUP_QUERIES = 1024


def best(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, alive: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may be among the ``k`` best for ``query`` and their exact scores, ties included.

    ``columns`` is (dimensions, vectors), ``rest[b]`` the vectors' lengths from block b on, and ``alive`` the positions
    to consider. All values are whole numbers.
    """
    score = np.zeros(len(alive))
    for b, at in enumerate(range(0, len(query), BLOCK)):
        part = columns[at: at + BLOCK]
        score += query[at: at + BLOCK] @ (part if len(alive) == part.shape[1] else part[:, alive])
        slack = math.sqrt(float((query[at + BLOCK:] ** 2).sum())) * rest[b + 1][alive] * (1 + 1e-9)
        if len(alive) > k:
            least = np.partition(score - slack, -k)[-k]
            stay = score + slack >= least
            alive, score = alive[stay], score[stay]
    return alive, score


def _search(k: int):
    def run(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            width = key[2].as_py()
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(t.num_rows, width)
            q, v = matrix(queries), matrix(vectors)
            if np.abs(q).sum(1).max() * np.abs(v).max() >= 2 ** 53:
                raise OverflowError("scores of these vectors are not exact in double precision")
            ids, columns = vectors["vec_id"].to_numpy(), np.ascontiguousarray(v.T)
            rest = [np.sqrt((columns[at:] ** 2).sum(0)) for at in range(0, width + BLOCK, BLOCK)]
            every = np.arange(len(v))
            for query_id, code, x in zip(queries["vec_id"].to_pylist(), queries["code"].to_pylist(), q):
                own = np.flatnonzero(ids == query_id)
                own = own[(v[own] == x).all(1)][:1]
                found, score = best(x, columns, rest, np.delete(every, own) if len(own) else every, k)
                top = np.lexsort((ids[found], -score))[:k]
                out += [(query_id, code, int(ids[found[i]]), int(score[i])) for i in top]
        names = ["query_id", "code", "vec_id", "score"]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], names)
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers; only vectors of equal length are compared. A query's own row in
    ``vectors`` is left out once, so its repeats count. Ties go to the smaller id. Rows without id or vector take no
    part; repeated queries are answered for each row. Queries and vectors meet in groups of bounded size, and each
    group returns at most ``k`` rows a query.
    """
    v = vectors.where("vec_id is not null and v is not null").select("vec_id", "v", F.size("v").alias("width"))
    q = queries.where("vec_id is not null and v is not null").groupBy("vec_id", "v").agg(F.count("*").alias("copies")) \
        .select("vec_id", "v", F.size("v").alias("width"), F.xxhash64("v").alias("code"), "copies")
    many = max(1, math.ceil(v.count() / GROUP_VECTORS)), max(1, math.ceil(q.count() / GROUP_QUERIES))
    part = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    v = v.withColumn("i", part(many[0], "vec_id")).withColumn("j", each(many[1]))
    q_all = q.drop("copies").withColumn("i", each(many[0])).withColumn("j", part(many[1], "vec_id", "code"))
    found = q_all.groupBy("i", "j", "width").cogroup(v.groupBy("i", "j", "width")) \
        .applyInArrow(_search(k), "query_id long, code long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "code").orderBy(F.desc("score"), "vec_id"))
    copies = q.select(F.col("vec_id").alias("query_id"), "code", "copies")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(copies, ["query_id", "code"]) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, floor(``scale`` x component); NULL where a component is NULL or not finite."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.select("vec_id", F.when(fine, F.transform(x, lambda c: F.floor(c * scale))).alias("v"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = whole_numbers(table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
