"""Exact nearest vectors by inner product, term at a time.

Queries and candidates are cut into blocks, and each pair of blocks is one piece of
work. There every dimension is a posting list of the candidates that have a weight
in it; a query scatters its own weight times the list into a dense array of scores.
Each pair of blocks keeps its best rows, and these are merged for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 4096
QUERIES = 4096
# Queries whose scores are held at once, and the largest weight of 64-bit sums.
_TOGETHER = 256
_LARGEST = 1 << 24
_HIGHEST = (1 << 63) - 1


def scaled(vector: str, scale: int) -> Column:
    """scale * x of each component as a double (null: the vector is null, or a
    component is null or not finite)."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(F.col(vector).isNotNull() & ~bad, F.transform(vector, lambda x: x.cast("double") * scale))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Whole weights, one row a vector; Python's integers if some are very large."""
    out = np.zeros((len(rows), width))
    for k, row in enumerate(rows):
        out[k, :len(row)] = np.floor(row)
    if len(rows) and np.abs(out).max(initial=0) > _LARGEST:
        return np.array([[int(x) for x in row] for row in out], object)
    return out.astype(np.int64)


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of ``rows`` for each of ``queries``; both have vec_id, weights."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    if not len(queries) or not len(rows):
        return empty
    rows = rows.sort_values("vec_id")
    ids = rows["vec_id"].to_numpy()
    width = max(rows["weights"].map(len).max(), queries["weights"].map(len).max())
    weights, asked = _matrix(rows["weights"], width), _matrix(queries["weights"], width)
    if object in (weights.dtype, asked.dtype):
        kind = object
    else:  # 32 bits where all sums fit, which are added faster
        most = int(np.abs(weights).max(initial=0)) * int(np.abs(asked).max(initial=0)) * width
        kind = np.int32 if most < 1 << 31 else np.int64
    asked = asked.astype(kind)
    postings = []
    for term in range(width):
        where = np.flatnonzero(weights[:, term])
        # A list of many candidates is added faster with zeros for the others than by position.
        where = slice(None) if 8 * len(where) > len(ids) else where
        postings.append((where, weights[where, term].astype(kind)))
    out = []
    for low in range(0, len(asked), _TOGETHER):
        part, own = asked[low:low + _TOGETHER], queries["vec_id"].to_numpy()[low:low + _TOGETHER]
        scores = np.zeros((len(part), len(ids)), kind)
        for term, (where, values) in enumerate(postings):
            having = np.flatnonzero(part[:, term])
            for q in having:
                scores[q, where] += part[q, term] * values
        for q, row in enumerate(scores):
            if len(row) > k + 1:  # one more than asked for, as the query itself may be among them
                least = np.partition(row, len(row) - k - 1)[len(row) - k - 1]
                best = np.flatnonzero(row >= least)
            else:
                best = np.arange(len(row))
            best = best[ids[best] != own[q]]
            best = best[np.argsort(-row[best], kind="stable")[:k]]  # ids ascend, so ties go to the smaller
            out.append((np.full(len(best), own[q]), ids[best], row[best]))
    found = pd.DataFrame({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*out), strict=True)})
    if kind is object:
        found["score"] = [max(-_HIGHEST - 1, min(_HIGHEST, int(x))) for x in found["score"]]
    return found.astype(np.int64)


def nearest(vectors: DataFrame, queries: Column, k: int, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id,
    embedding) that ``queries`` holds for, the k others with the highest inner
    product of whole weights; ties go to the smaller vec_id.

    Vectors that are null, lack an id, or have a null or non-finite component take
    no part. A shorter vector has no weight in the dimensions it lacks. Of rows
    that repeat an id, the smallest vector counts. Scores beyond 64 bits become
    the nearest 64-bit number."""
    rows = (vectors.select("vec_id", scaled("embedding", scale).alias("weights"), queries.alias("asked"))
            .where("vec_id IS NOT NULL AND weights IS NOT NULL")
            .groupBy("vec_id").agg(F.min("weights").alias("weights"), F.max("asked").alias("asked")))
    total, asked = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asked"), 1))).first()
    blocks, groups = max(1, -(-total // CANDIDATES)), max(1, -(-asked // QUERIES))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.where("asked").select("vec_id", "weights", own(groups).alias("group"), every(blocks).alias("block"))
    right = rows.select("vec_id", "weights", own(blocks).alias("block"), every(groups).alias("group"))
    partial = (left.groupBy("group", "block").cogroup(right.groupBy("group", "block"))
               .applyInPandas(lambda a, b: best_of_block(a, b, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
