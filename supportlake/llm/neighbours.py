"""Nearest neighbours by inner product along space-filling curves.

Vectors are projected to a few dimensions and put in order along a Hilbert curve, several times with other projections and
shifts.  Spark range-partitions each order; a query is compared with the vectors in the windows around it, and the
windows' best are merged and ranked by the original vectors.

How much of the true answer the windows hold depends on the data: vectors without structure have near neighbours anywhere on a curve.
An exact check therefore follows.  The windows' score for the last place is the mark to beat, and blocks of vectors return only what beats it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions of a projection, and bits of each on the curve.
DIMENSIONS, BITS = 8, 7


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve through a grid; ``cells`` has a row of integer coordinates for each point.

    From the coarsest bit down, a set bit of an axis mirrors the first axis and a clear one swaps it with that axis, for all finer bits;
    the bits read as a Gray code give the position.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in range(axes):
            mirrored = x[axis] >> bit & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(mirrored, finer, swap)
            x[axis] ^= swap
    code = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            parity ^= x[axis] >> bit & 1
            code = code << 1 | parity
    return code


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Hilbert positions of the directions of vectors under this curve's projection and shift."""
    rng = np.random.default_rng(curve)
    axes = np.linalg.qr(rng.standard_normal((vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = unit @ axes * np.sqrt(vectors.shape[1]) / 3 + rng.uniform(-0.25, 0.25, axes.shape[1])
    return hilbert_index(np.clip((spread + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def best(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, marks: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors that reach its mark, itself left out; ties go to smaller ids."""
    out = []
    rough = queries @ vectors.T
    slack = 1e-9 * (1 + np.abs(rough).max(initial=0))
    for i, query in enumerate(queries):
        row = np.where(ids == query_ids[i], -np.inf, rough[i])
        mark = max(marks[i], np.partition(row, -k)[-k] if len(row) > k else -np.inf) - slack
        found = np.flatnonzero((row >= mark) & (row > -np.inf))
        scores = (vectors[found] * query).sum(axis=1)  # in one order of adding, so equal vectors get equal scores
        first = np.lexsort((ids[found], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[found[first]], "score": scores[first]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


RESULT = "query_id bigint, vec_id bigint, score double"


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def in_windows(vectors: DataFrame, k: int, curves: int, window: int) -> DataFrame:
    """The best of each query (rows with ``is_query``) among the vectors near it on each curve."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = matrix(batch["vector"])
                for curve in range(curves):
                    yield batch.assign(curve=curve, key=curve_keys(values, curve))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            for at in range(0, len(batch), window):
                part = batch.iloc[at:at + window]
                both = part if before is None else pd.concat([before, part])
                before = part
                for _, rows in both.groupby("curve"):
                    values, ids, asks = matrix(rows["vector"]), rows["id"].to_numpy(), rows["is_query"].to_numpy()
                    yield best(values[asks], values, ids[asks], ids, np.full(asks.sum(), -np.inf), k)

    placed = vectors.mapInPandas(place, "id bigint, vector array<double>, is_query boolean, curve int, key bigint")
    return placed.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key").mapInPandas(compare, RESULT)


def beating(vectors: DataFrame, marks: DataFrame, k: int, block: int) -> DataFrame:
    """What reaches a query's mark (``query_id``, ``mark``), looked for block by block in all vectors.

    A task holds one block of vectors and one of queries.
    """
    queries = vectors.where("is_query").join(marks, F.col("id") == F.col("query_id"), "left").select(
        F.col("id").alias("asked"), F.col("vector").alias("query"), F.coalesce("mark", F.lit(float("-inf"))).alias("mark"))
    sizes = vectors.agg(F.count("*").alias("all"), F.count_if("is_query").alias("asked")).first()
    blocks, groups = sizes["all"] // block + 1, sizes["asked"] // block + 1
    part = lambda n, of="id": F.pmod(F.xxhash64(of), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", part(groups, "asked")).withColumn("v", every(blocks))
    right = vectors.select(part(blocks).alias("v"), every(groups).alias("q"), F.col("id").alias("vec_id"), F.col("vector").alias("held"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return best(np.empty((0, 1)), np.empty((0, 1)), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k)
        return best(matrix(asked["query"]), matrix(held["held"]), asked["asked"].to_numpy(), held["vec_id"].to_numpy(), asked["mark"].to_numpy(), k)

    return left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(compare, RESULT)


def search(df: DataFrame, id_column: str, vector: str, is_query: Column, k: int, store, curves: int = 4, window: int = 1000, block: int = 4000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest other vectors, ties to smaller ids.

    Rows with a null id, and vectors that are null or zero, hold null or non-finite numbers or differ in length from most, take no part.  Repeated ids
    count once.  ``store`` writes a table and reads it back.
    """
    numbers = F.col(f"`{vector}`").cast("array<double>")
    clean = df.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), numbers.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    length = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vectors = store(clean.where(F.size("vector") == (length["n"] if length else 0)).dropDuplicates(["id"]))
    near = store(ranked(in_windows(vectors, k, curves, window), k))
    marks = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("mark"))
    return ranked(near.drop("rank").unionByName(beating(vectors, marks, k, block)), k).select("query_id", "rank", "vec_id", "score")
