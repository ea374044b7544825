"""Approximate nearest neighbours from balanced posting lists.

Every vector lies in the list of its nearest centroid and, near a boundary, in those of others almost as
near. A graph in memory leads from centroid to centroid to the lists of a query, and lists much farther than the
nearest are pruned. Lists that stay long, as in tables with more vectors than a graph in memory can serve, are
divided once more, each by centroids of its own, and only the parts near a query are searched. Spark brings each
list's queries and vectors together, in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import read, stored, uniform

#: Vectors per list aimed at, and centroids at most of the graph and of each divided list.
LIST_SIZE, MOST_LISTS = 200, 4096
#: Lists with more vectors are divided.
LONG_LIST = 2000
#: Vectors per list that the centroids are fitted on.
FITTED_PER_LIST = 32
#: A vector goes to lists up to this many times as far as the nearest, at most COPIES of them.
BOUNDARY, COPIES = 1.1, 4
#: A query searches lists up to this many times as far as the nearest: LEAST_LISTS to SEARCHED of them.
PRUNE, LEAST_LISTS, SEARCHED = 1.6, 8, 48
BLOCK = 4096


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, n: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """``n`` centroids by k-means; lists that have grown long push vectors away, which evens them out."""
    n = min(n, len(sample))
    centroids = sample[np.random.default_rng(seed).choice(len(sample), n, replace=False)].copy()
    sizes = np.full(n, len(sample) / n)
    for _ in range(rounds):
        nearest = np.empty(len(sample), np.int64)
        for at in range(0, len(sample), 8192):
            squares = _squares(sample[at:at + 8192], centroids)
            nearest[at:at + 8192] = (squares * (1 + 0.1 * sizes * n / len(sample))).argmin(1)
        sizes = np.bincount(nearest, minlength=n)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        some = sizes > 0
        centroids[some] = sums[some] / sizes[some, None]
    return centroids


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and, to cross gaps, to a few random ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, near: int = 16, far: int = 4, seed: int = 7) -> CentroidGraph:
        n = len(centroids)
        links = np.empty((n, min(near, n) + far), np.int64)
        for at in range(0, n, 1024):
            squares = _squares(centroids[at:at + 1024], centroids)
            links[at:at + 1024, :-far] = np.argsort(squares, axis=1)[:, :near]
        links[:, -far:] = np.random.default_rng(seed).integers(0, n, (n, far))
        for i, row in enumerate(links):  # a repeated link leads back to where it starts
            row[np.setdiff1d(np.arange(len(row)), np.unique(row, return_index=True)[1])] = i
        return cls(centroids, links)

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest centroids found for each vector, and their distances, nearest first.

        Best-first search for all vectors at once: each expands its nearest centroid not yet expanded, until
        none of the ones it would keep is left. Places not filled hold an infinite distance.
        """
        rows, kept = np.arange(len(vectors))[:, None], max(k, 16)
        found = np.zeros((len(vectors), kept), np.int64)
        distance = np.full((len(vectors), kept), np.inf)
        distance[:, 0] = np.linalg.norm(vectors - self.centroids[0], axis=1)
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        seen[:, 0] = True
        expanded = np.zeros((len(vectors), kept), bool)
        while True:
            waiting = np.where(expanded, np.inf, distance)
            best = waiting.argmin(1)
            active = np.flatnonzero(np.isfinite(waiting[np.arange(len(vectors)), best]))
            if not len(active):
                return found[:, :k], distance[:, :k]
            expanded[active, best[active]] = True
            next_ = self.links[found[active, best[active]]]
            new = ~seen[active[:, None], next_]
            seen[active[:, None], next_] = True
            steps = vectors[active][:, None] - self.centroids[next_]
            far = np.where(new, np.sqrt(np.einsum("ijk,ijk->ij", steps, steps)), np.inf)
            all_found = np.concatenate([found[active], next_], 1)
            all_distance = np.concatenate([distance[active], far], 1)
            all_expanded = np.concatenate([expanded[active], np.zeros_like(new)], 1)
            order = np.argsort(all_distance, axis=1, kind="stable")[:, :kept]
            here = rows[:len(active)]
            found[active], distance[active] = all_found[here, order], all_distance[here, order]
            expanded[active] = all_expanded[here, order]


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _lists_of(vectors: DataFrame, graph, dims: int, ratio: float, least: int, most: int) -> DataFrame:
    """(vector, list, distance) for the lists within ``ratio`` of the nearest one's distance."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                found, distance = graph.value.nearest(_matrix(part.column(1), dims), most)
                near = np.isfinite(distance) & ((distance <= ratio * distance[:, :1])
                                                | (np.arange(distance.shape[1]) < least))
                row, column = np.nonzero(near)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)),
                                                  pa.array(found[row, column]), pa.array(distance[row, column])],
                                                 ["vector", "list", "distance"])
    return vectors.select("vector", "values").mapInArrow(place, "vector long, list long, distance double")


def _long_lists(lists: DataFrame, size: int) -> DataFrame:
    """Each list of more than ``size`` vectors, the number of parts to divide it into and of blocks to do so in."""
    n = F.count("*")
    return (lists.groupBy("list").agg(n.alias("n")).filter(F.col("n") > size)
            .select("list", "n", F.least(F.lit(MOST_LISTS), F.ceil(F.col("n") / LIST_SIZE)).alias("parts"),
                    F.ceil(F.col("n") / BLOCK).alias("blocks")))


def _part_centroids(lists: DataFrame, long_lists: DataFrame, dims: int) -> DataFrame:
    """(list, part, centroid) for the parts of each long list, fitted on FITTED_PER_LIST of its vectors per part."""
    def fit(table: pa.Table) -> pa.Table:
        centroids = fit_centroids(_matrix(table["values"].combine_chunks(), dims), table["parts"][0].as_py())
        return pa.table({"list": pa.array([table["list"][0].as_py()] * len(centroids), pa.int64()),
                         "part": pa.array(np.arange(len(centroids))),
                         "centroid": pa.array(list(centroids), pa.list_(pa.float64()))})
    share = F.col("parts") * FITTED_PER_LIST / F.col("n")
    return (lists.join(F.broadcast(long_lists), "list").filter(uniform(F.col("vector"), seed=11) <= share)
            .select("list", "parts", "values").groupBy("list").applyInArrow(fit, "list long, part long, centroid array<double>"))


def _parts_of(vectors: DataFrame, centroids: DataFrame, long_lists: DataFrame, dims: int, ratio: float, most: int) -> DataFrame:
    """(vector, values, list, distance) with each vector's list divided into parts; other lists stay whole.

    A vector goes to the parts within ``ratio`` of the distance of the list's part nearest to it, at most ``most``.
    """
    few = F.broadcast(long_lists.select("list", "blocks"))  # no more rows than the graph has centroids
    inside = vectors.join(few, "list").withColumn("block", F.pmod(F.xxhash64("vector"), "blocks"))
    there = centroids.join(few, "list").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    values_type = vectors.schema["values"].dataType.simpleString()

    def place(points: pa.Table, parts: pa.Table) -> pa.Table:
        rows, lists, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if points.num_rows and parts.num_rows:
            q, c = (_matrix(t.combine_chunks(), dims) for t in (points["values"], parts["centroid"]))
            code = points["list"][0].as_py() * MOST_LISTS + parts["part"].to_numpy()
            for at in range(0, len(q), 1024):
                distance = np.sqrt(_squares(q[at:at + 1024], c))
                order = np.argsort(distance, axis=1, kind="stable")[:, :most]
                distance = np.take_along_axis(distance, order, 1)
                row, column = np.nonzero(distance <= ratio * distance[:, :1])
                rows.append(at + row)
                lists.append(code[order[row, column]])
                distances.append(distance[row, column])
        taken = points.select(["vector", "values"]).take(pa.array(np.concatenate(rows)))
        return taken.append_column("list", pa.array(np.concatenate(lists))).append_column(
            "distance", pa.array(np.concatenate(distances)))
    divided = (inside.select("list", "block", "vector", "values").groupBy("list", "block")
               .cogroup(there.select("list", "block", "part", "centroid").groupBy("list", "block"))
               .applyInArrow(place, f"vector long, values {values_type}, list long, distance double"))
    whole = vectors.join(few, "list", "left_anti").select(
        "vector", "values", (F.col("list") * MOST_LISTS).alias("list"), "distance")
    return whole.unionByName(divided)


def _search(queries: DataFrame, lists: DataFrame, dims: int, k: int) -> DataFrame:
    """(query, vector, score): the k nearest of each list to each of its queries.

    ``queries`` has query, values, list; ``lists`` has vector, values, list.
    """
    blocks = lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    vectors = lists.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("vector"), "blocks").cast("int"))
    asked = queries.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def nearest(asked: pa.Table, there: pa.Table) -> pa.Table:
        out = {"query": [], "vector": [], "score": []}
        if asked.num_rows and there.num_rows:
            q = _matrix(asked["values"].combine_chunks(), dims)
            v = _matrix(there["values"].combine_chunks(), dims)
            ids = there["vector"].to_numpy()
            for query, values in zip(asked["query"].to_numpy(), q):
                score = np.sqrt(((v - values) ** 2).sum(axis=1))
                best = np.lexsort((ids, score))[:k]
                out["query"].append(np.full(len(best), query))
                out["vector"].append(ids[best])
                out["score"].append(score[best])
        kinds = {"query": np.int64, "vector": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *x]) for c, x in out.items()})
    return (asked.select("list", "block", "query", "values").groupBy("list", "block")
            .cogroup(vectors.select("list", "block", "vector", "values").groupBy("list", "block"))
            .applyInArrow(nearest, "query long, vector long, score double"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", most_lists: int = MOST_LISTS, long_list: int = LONG_LIST) -> DataFrame:
    """The k nearest of ``vectors`` to each row of ``queries``, a subset of its rows, without the row itself.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, the Euclidean distance in double
    precision; ties go to the smaller id. Vectors that are null or zero, hold null or non-finite components, or
    have another length than most take no part, neither do null ids. Equal vectors are searched once: of their
    ids only the k + 1 smallest can be an answer. A query that finds fewer than k searches every list.

    The graph in memory has at most ``most_lists`` centroids; lists of more than ``long_list`` vectors are divided.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("values"))
                .filter(F.col("id").isNotNull() & F.col("values").isNotNull() & ~bad
                        & F.exists("values", lambda x: x != 0)))
    all_ = usable(vectors)
    dims = all_.agg(F.mode(F.size("values"))).first()[0] or 0
    by_id = Window.partitionBy("values").orderBy("id")
    first = (all_.filter(F.size("values") == dims).distinct()
             .withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k + 1))
    # A distinct vector goes by its smallest id.
    distinct = stored(first.groupBy("values").agg(F.min("id").alias("vector"),
                                                  F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    asked = stored(usable(queries).join(distinct.select("values", "vector"), "values")
                   .select("id", "vector", "values"), "queries")

    n = distinct.count()
    n_lists = min(most_lists, -(-n // LIST_SIZE))
    sample = distinct.select("values").orderBy(F.xxhash64("vector")).limit(n_lists * FITTED_PER_LIST).toPandas()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double").withColumnRenamed(
            "vec_id", id_col)
    centroids = fit_centroids(np.stack(sample["values"].to_numpy()).astype(np.float64), n_lists)
    graph = spark.sparkContext.broadcast(CentroidGraph.build(centroids))  # most_lists centroids at most

    placed = stored(_lists_of(distinct, graph, dims, BOUNDARY, 1, COPIES).join(
        distinct.select("vector", "values"), "vector"), "posting-lists")
    once = asked.select("vector", "values").distinct()
    chosen = _lists_of(once, graph, dims, PRUNE, LEAST_LISTS, SEARCHED).join(once, "vector")
    long_lists = stored(_long_lists(placed, long_list), "long-lists")
    if long_lists.isEmpty():
        lists = placed
    else:
        parts = stored(_part_centroids(placed, long_lists, dims), "part-centroids")
        lists = stored(_parts_of(placed, parts, long_lists, dims, BOUNDARY, COPIES), "list-parts")
        of_query = Window.partitionBy("vector")
        near = F.col("distance") <= PRUNE * F.min("distance").over(of_query)
        chosen = (_parts_of(chosen, parts, long_lists, dims, PRUNE, SEARCHED)
                  .withColumn("near", near).withColumn("place", F.row_number().over(of_query.orderBy("distance", "list")))
                  .filter((F.col("near") & (F.col("place") <= SEARCHED)) | (F.col("place") <= LEAST_LISTS)))

    def answers(found: DataFrame) -> DataFrame:
        ids = found.distinct().join(distinct.select("vector", "ids"), "vector").select(
            "query", "score", F.explode("ids").alias("found_id"))
        order = Window.partitionBy("query").orderBy("score", "found_id")
        return ids.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    near = stored(answers(_search(chosen.withColumnRenamed("vector", "query"), lists, dims, k + 1)), "neighbours")
    enough = near.groupBy("query").count().filter(F.col("count") > min(k, all_.select("id").distinct().count() - 1))
    few = once.join(enough, once.vector == enough.query, "left_anti")
    if not few.isEmpty():
        every = few.select(F.col("vector").alias("query"), "values",
                           F.explode(F.sequence(F.lit(0), F.lit(len(centroids) - 1))).alias("list"))
        near = near.join(few, near.query == few.vector, "left_anti").unionByName(
            answers(_search(every, placed, dims, k + 1)))
    order = Window.partitionBy("query_id").orderBy("score", "found_id")
    return (asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query")).distinct().join(near, "query")
            .filter("found_id != query_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found_id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
