"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. Sorted by that key,
the vectors of a pivot form annuli of at most ``ANNULUS`` rows. A query first searches the
annulus it lies in, which gives a score that its results must reach. By the triangle
inequality a vector in an annulus is at least as far from the query as the query's
distance from the pivot lies outside the annulus, and with the norms this bounds their
inner product. Search expands to the annuli whose bound reaches the score and no others,
so the results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import corpus_table, stored

ANNULUS = 1024
QUERIES_PER_TASK = 1000
SLACK = 1e-6


def integer_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and floor(256 * x) of each component; vectors that are null or hold null or non-finite values are left out."""
    wide = F.col(vector_col).cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return table.where(F.col(id_col).isNotNull() & wide.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(wide, lambda x: F.floor(x * 256).cast("double")).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _keyed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with their nearest pivot and distance, in sorted annuli: one row for each annulus."""
    def nearest(batches):
        for batch in batches:
            apart = _distances(_matrix(batch.column(1)), pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(apart.argmin(1).astype(np.int32)), pa.array(apart.min(1, initial=np.inf))],
                ["vec_id", "vector", "pivot", "apart"])

    def annuli(batches):
        for batch in batches:
            pivot = batch.column(2).to_numpy()
            edges = np.flatnonzero(np.diff(pivot)) + 1
            for a, b in zip([0, *edges], [*edges, len(pivot)]):
                for start in range(a, b, ANNULUS):
                    part = batch.slice(start, min(ANNULUS, b - start))
                    own = np.ascontiguousarray(_matrix(part.column(1)))
                    reach = part.column(3).to_numpy()
                    yield pa.RecordBatch.from_pylist([{
                        "pivot": int(pivot[start]), "near": float(reach[0]), "far": float(reach[-1]),
                        "norm": float(np.sqrt((own ** 2).sum(1).max())), "ids": part.column(0).to_numpy().tobytes(),
                        "vectors": own.tobytes()}], schema=pa.schema([
                            ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("norm", pa.float64()),
                            ("ids", pa.binary()), ("vectors", pa.binary())]))

    key = ["pivot", "apart", "vec_id"]
    return (vectors.mapInArrow(nearest, "vec_id long, vector array<double>, pivot int, apart double")
            .repartitionByRange(*key).sortWithinPartitions(*key)
            .mapInArrow(annuli, "pivot int, near double, far double, norm double, ids binary, vectors binary")
            .withColumn("annulus", F.monotonically_increasing_id()))


def _best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k best (id, score) apart from the query's own id, ties to the smaller id."""
    other = ids != own
    ids, scores = ids[other], scores[other]
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[scores >= least], scores[scores >= least]
    order = np.lexsort((ids, -scores))[:k]
    return [(int(ids[i]), int(scores[i])) for i in order]


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)


def _queries(index: DataFrame, pivots: np.ndarray, every: int, k: int) -> DataFrame:
    """The query vectors with the score that their own annulus guarantees and their distance from each pivot."""
    def started(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = _unpacked(row)
                rows = []
                for i in np.flatnonzero(ids % every == 0):
                    found = _best(ids, vectors @ vectors[i], ids[i], k)
                    rows.append({"query_id": int(ids[i]), "query": vectors[i].tobytes(),
                                 "floor": float(found[-1][1]) if len(found) == k else -np.inf,
                                 "length": float(np.sqrt(vectors[i] @ vectors[i])),
                                 "apart": _distances(vectors[i:i + 1], pivots)[0].tolist()})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("query_id", pa.int64()), ("query", pa.binary()), ("floor", pa.float64()), ("length", pa.float64()),
                    ("apart", pa.list_(pa.float64()))]))

    return index.select("ids", "vectors").mapInArrow(
        started, "query_id long, query binary, floor double, length double, apart array<double>")


def top_k(vectors: DataFrame, k: int = 5, every: int = 50, n_pivots: int = 32) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, the k others with the highest inner product.

    ``vectors`` has vec_id and vector, as :func:`integer_vectors` makes them. Returns
    query_id, rank, vec_id and score; ties go to the smaller vec_id, and a query with
    fewer than k others gets them all. Only vectors of equal length are compared. The
    pivots are ``n_pivots`` vectors chosen by a hash of their id; they change the cost only.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.withColumn("width", F.size("vector")), "search-vectors")
    found = []
    for (width,) in vectors.where("width > 0").select("width").distinct().collect():
        same = vectors.where(F.col("width") == width).drop("width")
        sample = same.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("vector").collect()
        pivots = np.array([r.vector for r in sample])
        found.append(_search(stored(_keyed(same, pivots), "search-index"), pivots, every, k))
    best = spark.createDataFrame([], "query_id long, vec_id long, score long") if not found else found[0]
    for more in found[1:]:
        best = best.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(index: DataFrame, pivots: np.ndarray, every: int, k: int) -> DataFrame:
    """The k best of each query in every annulus that its bound leaves open: query_id, vec_id, score."""
    queries = stored(_queries(index, pivots, every, k), "search-queries")
    groups = queries.count() // QUERIES_PER_TASK + 1
    outside = F.greatest(F.lit(0.0), F.col("near") - F.col("d"), F.col("d") - F.col("far"))
    bound = (F.col("length") ** 2 + F.col("norm") ** 2 - outside ** 2) / 2
    bound = F.least(bound, F.col("length") * F.col("norm")) * (1 + SLACK) + SLACK * (1 + F.col("length") * F.col("norm"))
    visits = (queries.select("query_id", "query", "floor", "length", F.posexplode("apart").alias("pivot", "d"))
              .join(index.select("annulus", "pivot", "near", "far", "norm"), "pivot").where(bound >= F.col("floor"))
              .groupBy("annulus", F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("part"))
              .agg(F.collect_list(F.struct("query_id", "query")).alias("queries")))

    def searched(batches):
        for batch in batches:
            for one in range(len(batch)):
                row = batch.slice(one, 1).to_pylist()[0]
                ids, vectors = _unpacked(row)
                asked = np.frombuffer(b"".join(q["query"] for q in row["queries"]), np.float64).reshape(len(row["queries"]), -1)
                rows = [(q["query_id"], *pair) for q, scores in zip(row["queries"], asked @ vectors.T)
                        for pair in _best(ids, scores, q["query_id"], k)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["query_id", "vec_id", "score"])

    return visits.join(index.select("annulus", "ids", "vectors"), "annulus").select("queries", "ids", "vectors").mapInArrow(
        searched, "query_id long, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(integer_vectors(corpus_table(spark, sf_dir, "embeddings")))
