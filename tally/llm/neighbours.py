"""Approximate nearest neighbours by posting lists.

Vectors are kept in lists of about equal size, one for each of many centroids;
a vector near the border of several lists is in all of them. A query looks up
the nearest centroids in a graph and compares itself with all vectors of their
lists, as long as the centroid is not much farther than the nearest one or the
lists hold too few vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.staging import keep

#: Vectors per centroid, and centroids at most.
LIST_VECTORS = 150
MOST_LISTS = 4096
#: Vectors from which the centroids are learned, at most.
TRAINING_VECTORS = 60_000
#: Lists that hold one vector, at most.
COPIES = 8
#: Rows of a list that are compared in one group; longer lists are dealt over several.
GROUP_ROWS = 20_000
#: A centroid is near if it is at most this much farther than the nearest one.
COPY_RATIO, SEARCH_RATIO = 1.15, 1.35
#: Distance below which ratios say nothing.
LEAST_DISTANCE = 0.3
#: Neighbours of each centroid in the graph.
DEGREE = 24


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def learn_centroids(vectors: np.ndarray, lists: int, seed: int = 5) -> np.ndarray:
    """Centroids of ``lists`` clusters of about equal size: in each step the
    emptiest clusters are moved to where the fullest ones are."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), lists, replace=False)].copy()
    for step in range(10):
        nearest = np.concatenate([np.argmax(vectors[i:i + 4096] @ centroids.T, axis=1) for i in range(0, len(vectors), 4096)])
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 1e-6] = sums[norms > 1e-6] / norms[norms > 1e-6, None]
        if step < 7:
            order = np.argsort(sizes)
            full = order[::-1][:lists // 10]
            full = full[sizes[full] > 2 * len(vectors) / lists]
            for empty, from_ in zip(order, full):
                members = np.flatnonzero(nearest == from_)
                centroids[empty] = vectors[rng.choice(members)]
    return centroids


class CentroidGraph:
    """Centroids, each linked to its nearest ones."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.float32)
        n = len(centroids)
        alike = self.centroids @ self.centroids.T
        self.links = np.argsort(-alike, axis=1)[:, 1:DEGREE + 1] if n > 1 else np.zeros((n, 0), np.int64)
        self.entries = np.arange(0, n, max(1, int(n ** 0.5)))

    def search(self, vectors: np.ndarray, width: int, ratio: float,
               full: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and centroids: up to ``width`` near centroids of each
        vector. The search goes from the best centroids seen so far to their
        neighbours until that finds no new one. If ``full`` says which centroids
        have enough vectors, a vector with none of these gets all centroids up
        to the nearest such one, or all if there is none."""
        vectors, n = vectors.astype(np.float32), len(self.centroids)
        seen = np.full((len(vectors), n), -2, np.float32)
        seen[:, self.entries] = vectors @ self.centroids[self.entries].T
        spread = np.zeros(seen.shape, bool)
        width = min(width, n)
        while True:
            best = np.argpartition(-seen, width - 1, axis=1)[:, :width]
            row = np.repeat(np.arange(len(vectors)), width)
            at = best.ravel()
            new = ~spread[row, at] & (seen[row, at] > -2)
            row, at = row[new], at[new]
            spread[row, at] = True
            next_row, next_at = np.repeat(row, self.links.shape[1]), self.links[at].ravel()
            fresh = np.unique((next_row * n + next_at)[seen[next_row, next_at] == -2])
            if not len(fresh):
                break
            seen.ravel()[fresh] = np.einsum("ij,ij->i", vectors[fresh // n], self.centroids[fresh % n])
        alike = np.take_along_axis(seen, best, axis=1)
        distance = np.maximum(np.sqrt(np.maximum(2 - 2 * alike, 0)), LEAST_DISTANCE)
        near = (distance <= ratio * distance.min(axis=1, keepdims=True)) & (alike > -2)
        row, column = np.nonzero(near)
        at = best[row, column]
        if full is None or not len(lacking := np.setdiff1d(np.arange(len(vectors)), row[full[at]])):
            return row, at
        alike = vectors[lacking] @ self.centroids.T
        more, more_at = np.nonzero(alike >= alike[:, full].max(axis=1, keepdims=True, initial=-2))
        found = np.unique(np.concatenate([row * n + at, lacking[more] * n + more_at]))
        return found // n, found % n


def _usable(vector: Column) -> Column:
    size = F.aggregate(vector, F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x.cast("double"))))
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(ok & (size > 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _on_lists(vectors: DataFrame, graph: CentroidGraph, width: int, ratio: float, full: np.ndarray | None = None) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                row, list_ = shared.value.search(unit(_matrix(part.column(1))), width, ratio, full)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in part.columns), pa.array(list_.astype(np.int32))],
                                                 names=["vec_id", "vector", "list"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, list int")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id`` long, ``embedding``) found for
    each row that ``is_query`` holds for, other ids than its own only.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: the cosine in double
    precision, largest first, ties to the smaller id. With fewer candidates
    there are fewer rows. Null and zero vectors, those with null or non-finite
    components and rows without an id take no part; rows with equal id and
    vector count once. All vectors must have one length. Other columns are
    ignored.

    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest,
    so the others need not be looked at. The centroids are learned from
    about ``TRAINING_VECTORS`` vectors, chosen by a hash of the id; every
    vector is in the lists.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query"))
    rows = keep(rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).dropDuplicates(["vec_id", "vector"]), "vectors")
    alike = Window.partitionBy("vector").orderBy("vec_id")
    stored = keep(rows.select("vec_id", "vector").withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= k + 1)
                  .drop("nth"), "stored")
    n = stored.count()
    lists = int(np.clip(n // LIST_VECTORS, 1, MOST_LISTS))
    share = min(1.0, TRAINING_VECTORS / max(1, n))
    sample = (stored.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("vec_id")
              .select("vector").toArrow()["vector"])
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = CentroidGraph(learn_centroids(unit(_matrix(sample)), min(lists, len(sample))))

    index = keep(_on_lists(stored, graph, COPIES, COPY_RATIO), "index")
    sizes = keep(index.groupBy("list").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"),
                                           F.count_distinct("vec_id").alias("ids")), "sizes")
    parts = sizes.select("list", "parts")
    full = np.isin(np.arange(len(graph.centroids)), [r["list"] for r in sizes.where(F.col("ids") > k).collect()])
    queries = _on_lists(rows.where("query").select("vec_id", "vector"), graph, max(32, lists // 6), SEARCH_RATIO, full)
    # at most MOST_LISTS rows
    dealt = index.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    asked = queries.join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def compare(own: pa.Table, wanted: pa.Table) -> pa.Table:
        query, vec, score = [], [], []
        if len(own) and len(wanted):
            ids, table = own["vec_id"].to_numpy(), unit(_matrix(own["vector"]))
            for q, x in zip(wanted["vec_id"].to_numpy(), unit(_matrix(wanted["vector"]))):
                rough = np.where(ids == q, -2, table @ x)
                least = np.partition(rough, -k)[-k] if len(rough) > k else -1.5
                at = np.flatnonzero((rough >= least - 1e-9) & (rough > -1.9))
                # summed alike for every row, so that equal vectors have equal scores
                exact = (table[at] * x).sum(axis=1)
                best = np.lexsort((ids[at], -exact))[:k]
                query.append(np.full(len(best), q))
                vec.append(ids[at][best])
                score.append(exact[best])
        joined = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((query, np.int64), (vec, np.int64), (score, np.float64))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), joined)))

    found = (dealt.select("list", "part", "vec_id", "vector").groupBy("list", "part")
             .cogroup(asked.select("list", "part", "vec_id", "vector").groupBy("list", "part"))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
