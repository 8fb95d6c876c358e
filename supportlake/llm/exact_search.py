"""Find the vectors with the greatest inner products, exactly.

Every vector belongs to the nearest of a few pivots, which divide space into Voronoi cells.  A cell's summary is its number of vectors and its radius, the
greatest distance to its pivot.  Each query is first compared within its own cell; the last of what it finds there is its mark.  No vector of a
cell scores more than the query with the pivot, plus the query's length times the radius: so queries go only to the cells that can reach
their mark, and are answered there.

Cells are cut into blocks of bounded size, and queries into shares, so no task depends on how the vectors are spread.  How many cells a query
must visit depends on the data: with clusters few, without any structure all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One pivot for so many vectors, up to the most that a search needs.
CELL, PIVOTS = 1000, 256
#: The most vectors of a cell, and the most queries, that meet in one group (on average, as they are dealt by hash).
BLOCK = 50_000
RESULT = "query_id bigint, vec_id bigint, score bigint"


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row for each vector; whole numbers up to 2 ** 53 are exact."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(whole), len(values) // max(len(whole), 1))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in the fastest type that is exact."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


def best(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best of the held vectors that reach its mark; ties go to smaller ids, and its own id is left out."""
    if not len(asked) or not len(held):
        return pa.table([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])
    held = held.sort_by("id")
    ids, vectors = held["id"].to_numpy(), matrix(held["vector"])
    names, marks = asked["id"].to_numpy(), asked["mark"].to_numpy()
    queries, out = matrix(asked["vector"]), []
    rows = max(1, 8_000_000 // len(ids))
    for at in range(0, len(names), rows):
        part = slice(at, at + rows)
        scores = products(queries[part], vectors)
        own = np.minimum(np.searchsorted(ids, names[part]), len(ids) - 1)
        other = np.ones(scores.shape, bool)
        other[np.arange(len(own)), own] = ids[own] != names[part]
        least = marks[part].astype(np.float64)
        new = np.flatnonzero(np.isneginf(least))
        if len(new) and len(ids) > k:
            least[new] = np.partition(scores[new], -k - 1, axis=1)[:, -k - 1]  # one more, for its own
        row, column = np.nonzero((scores >= least[:, None]) & other)
        found = scores[row, column]
        order = np.lexsort((column, -found, row))
        row, column, found = row[order], column[order], found[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append(pa.table([names[part][row[first]], ids[column[first]], found[first].astype(np.int64)], ["query_id", "vec_id", "score"]))
    return pa.concat_tables(out)


def meet(queries: DataFrame, vectors: DataFrame, keys: list[str], groups: int, k: int) -> DataFrame:
    """Compare queries and vectors that agree in the keys."""
    tasks = max(int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), groups // 4)  # little data, much work: Spark would merge them
    left, right = (df.toDF(*df.columns).repartition(tasks, *keys) for df in (queries, vectors))  # new columns, since both come from one table
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda asked, held: best(asked, held, k), RESULT)


def search(df: DataFrame, id_column: str, vector: str, is_query: Column, k: int, store) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` greatest inner products with other vectors.

    Vectors are arrays of whole numbers; scores are exact while they fit into 64 bits.  Ties go to smaller ids.  A query with fewer than ``k`` others gets
    them all.  Rows with a null id, and vectors that are null, empty, hold nulls or differ in length from most, take no part.  Of rows with one id the
    least vector counts.  Other columns are ignored.  ``store`` writes a table and reads it back.
    """
    clean = df.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.col(f"`{vector}`").cast("array<bigint>").alias("vector"),
                      F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    length = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not length:
        return df.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    usable = clean.where(F.size("vector") == length["n"]).groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, 1 + length["count"] // CELL)).select("vector").collect()
    pivots = np.unique(np.array([row["vector"] for row in chosen], np.float64), axis=0)

    @F.arrow_udf("struct<cell:int,distance:double>")
    def nearest(column: pa.Array) -> pa.Array:
        values = matrix(column)
        cell = ((pivots**2).sum(axis=1) - 2 * values @ pivots.T).argmin(axis=1) if len(values) else np.empty(0, int)
        distance = np.linalg.norm(values - pivots[cell], axis=1) if len(values) else np.empty(0)
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(distance, pa.float64())], ["cell", "distance"])

    placed = store(usable.withColumn("place", nearest("vector")).select("id", "vector", "is_query", "place.*"))
    cells = {row["cell"]: row for row in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.count_if("is_query").alias("asked"), F.max("distance").alias("radius")).collect()}
    blocks = [cells[i]["rows"] // BLOCK + 1 if i in cells else 0 for i in range(len(pivots))]
    radius = np.array([cells[i]["radius"] if i in cells else -np.inf for i in range(len(pivots))])
    shares = sum(row["asked"] for row in cells.values()) // BLOCK + 1
    count = F.get(F.array(*[F.lit(n) for n in blocks]), F.col("cell"))
    dealt = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")

    vectors = placed.select("id", "vector", "cell", dealt(count).alias("block"))
    queries = placed.where("is_query").select("id", "vector", "cell", dealt(count).alias("block"))
    home = meet(queries.withColumn("mark", F.lit(float("-inf"))), vectors, ["cell", "block"], sum(blocks), k)
    marks = home.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").cast("double").alias("mark")).where(F.col("n") == k).drop("n")

    @F.arrow_udf("array<int>")
    def reachable(column: pa.Array, marks: pa.Array) -> pa.Array:
        values, least = matrix(column), marks.to_numpy(zero_copy_only=False)
        if not len(values):
            return pa.array([], pa.list_(pa.int32()))
        most = values @ pivots.T + np.linalg.norm(values, axis=1, keepdims=True) * radius
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(most), most, 0)))
        return pa.array([np.flatnonzero(row).astype(np.int32) for row in most + slack >= np.maximum(least, -1e300)[:, None]], pa.list_(pa.int32()))

    asked = queries.select("id", "vector").join(marks, "id", "left").withColumn("mark", F.coalesce("mark", F.lit(float("-inf"))))
    share = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shares)).cast("int")
    sent = (asked.withColumn("share", share).withColumn("cell", F.explode(reachable("vector", "mark")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), count - 1))))
    copied = vectors.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = meet(sent, copied, ["cell", "block", "share"], sum(blocks) * shares, k)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
