"""Nearest vectors through an inverted multi-index."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.near_vectors import usable
from foldwise.llm.tables import stored


def centroids(points: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Lloyd's k-means over a bounded sample."""
    centers = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:k]
    for _ in range(rounds):
        nearest = closest(points, centers)
        counts = np.bincount(nearest, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
    return centers


def closest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin((centers ** 2).sum(axis=1) - 2 * points @ centers.T, axis=1)


def best_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Pairs of centroids in the order of their summed distances, until their cells hold ``wanted`` vectors.

    Both lists are sorted once; a heap holds the next pairs, each reached from the pair before
    it in either list.
    """
    rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen, cells, held = [(left[rows[0]] + right[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if size := sizes[rows[i], columns[j]]:
            cells.append((int(rows[i]), int(columns[j])))
            held += size
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(rows) and y < len(columns) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (left[rows[x]] + right[columns[y]], x, y))
    return cells


def visited_products(queries: np.ndarray, vectors: np.ndarray, places: np.ndarray, visited: np.ndarray) -> np.ndarray:
    """Inner products of queries with the vectors of the places they visit, minus infinity elsewhere."""
    products = np.full((len(queries), len(vectors)), -np.inf)
    for place in np.unique(places):
        near, held = np.flatnonzero(visited[:, place]), np.flatnonzero(places == place)
        products[np.ix_(near, held)] = queries[near] @ vectors[held].T
    return products


def top_products(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rough: np.ndarray, k: int):
    """Per query its ``k`` largest inner products among those in ``rough`` that are finite, ties to smaller ids."""
    for q, products in enumerate(rough):
        least = np.partition(products, -k)[-k] if len(products) > k else -np.inf
        near = np.flatnonzero((products >= least - 1e-9 * max(1.0, abs(least))) if least > -np.inf else products > -np.inf)
        exact = (vectors[near] * queries[q]).sum(axis=1)  # equal vectors get equal products, so ties are true ties
        best = np.argsort(-exact, kind="stable")[:k]
        yield q, ids[near[best]], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
                    vector: str = "embedding", centers: int = 64, visited_share: float = 0.48,
                    sample: int = 20_000, block_rows: int = 4096, query_rows: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest inner products found for each query, without the query's own row.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the inner product in double
    precision.  Each half of the vectors is quantised on its own; a query visits pairs of
    centroids by their summed distance until their cells hold ``visited_share`` of all
    vectors, and ranks what they hold.  Centroids come from at most ``sample`` vectors, the index
    holds them all.  Vectors that are null, zero, not finite or of another length than most
    take no part.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                .filter(usable(F.col("vector")) & F.col("id").isNotNull()))

    entries, result = prepared(vectors), "query_id long, id long, score double"
    common = entries.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    dims, half = common["dims"], max(common["dims"] // 2, 1)
    entries = entries.filter(F.size("vector") == dims)
    learned = np.array(entries.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"].to_pylist())
    left, right = centroids(learned[:, :half], centers), centroids(learned[:, half:] if dims > 1 else learned * 0, centers)

    @F.pandas_udf("struct<l:int,r:int>")
    def cell(column: pd.Series) -> pd.DataFrame:
        points = np.stack(column)
        return pd.DataFrame({"l": closest(points[:, :half], left),
                             "r": closest(points[:, half:] if dims > 1 else points * 0, right)})

    indexed = stored(entries.withColumn("cell", cell("vector")).select("id", "vector", "cell.l", "cell.r"), "vector-index")
    sizes = np.zeros((len(left), len(right)), np.int64)
    for r in indexed.groupBy("l", "r").count().collect():
        sizes[r["l"], r["r"]] = r["count"]
    wanted = max(visited_share * sizes.sum(), 50 * k)
    blocks = -(-sizes.sum(axis=1) // block_rows)  # a crowded centroid's vectors are dealt over several tasks

    @F.pandas_udf("array<struct<l:int,block:int,cells:array<int>>>")
    def route(column: pd.Series) -> pd.Series:
        routes = []
        for q in column:
            by_left: dict[int, list[int]] = {}
            for a, b in best_cells(-(left @ q[:half]), -(right @ q[half:]) if dims > 1 else right[:, 0], sizes, wanted):
                by_left.setdefault(a, []).append(b)
            routes.append([{"l": a, "block": n, "cells": b} for a, b in by_left.items() for n in range(blocks[a])])
        return pd.Series(routes)

    per_left = F.lit(blocks.astype(int).tolist())
    index = indexed.withColumn("block", F.pmod(F.xxhash64("id"), F.greatest(F.get(per_left, F.col("l")), F.lit(1))).cast("int"))
    asked = prepared(queries).filter(F.size("vector") == dims)
    shares = 1 + asked.count() // query_rows  # so that no task gets more queries than that, however many there are
    index = index.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    routed = (asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.explode(route("vector")).alias("to"))
              .select("query_id", "query", "to.*", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int").alias("share")))

    def rank(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or held.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        held, found = held.sort_values("id", kind="stable"), []
        places, ids = held["r"].to_numpy(), held["id"].to_numpy()
        points = np.stack(held["vector"])
        for start in range(0, len(wanted), 512):
            part = wanted.iloc[start:start + 512]
            visited = np.zeros((len(part), len(right)), bool)
            for i, cells in enumerate(part["cells"]):
                visited[i, cells] = True
            own, asked = part["query_id"].to_numpy(), np.stack(part["query"])
            products = visited_products(asked, points, places, visited)
            products[own[:, None] == ids] = -np.inf
            for q, near, score in top_products(asked, points, ids, products, k):
                found.append(pd.DataFrame({"query_id": own[q], "id": near, "score": score}))
        return pd.concat(found)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (routed.groupBy("l", "block", "share").cogroup(index.groupBy("l", "block", "share")).applyInPandas(rank, result)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
