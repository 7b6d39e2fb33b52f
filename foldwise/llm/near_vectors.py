"""Near-duplicate vectors by tiled comparison along principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.tables import components, in_tiles, stored

STEPS = (8, 16, 32)  # leading dimensions after which pairs out of reach are given up


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and some length."""
    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, broken) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, vector: str, dims: int) -> np.ndarray:
    """Axes of the unit vectors of length ``dims``, from the one that spreads most to the least."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = [v for v in batch.column(0).to_pylist() if len(v) == dims]
            if rows:
                units = unit(np.array(rows, float))
                total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(range(dims * dims), pa.int32()), pa.array(total.ravel())], ["i", "x"])

    sums = (vectors.select(vector).mapInArrow(moments, "i int, x double").groupBy("i").agg(F.sum("x").alias("x"))
            .orderBy("i").toArrow()["x"].to_numpy())
    return np.linalg.eigh(sums.reshape(dims, dims))[1][:, ::-1]


def within_reach(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float, one_part: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the unit vectors in ``a`` and ``b`` that may have a partner with a cosine of at least ``least``.

    Products build up from the leading axes.  What the other axes can still add is at most the
    product of both vectors' remaining lengths; rows and columns whose pairs all fall short of
    ``least`` even then drop out.  If both sides are ``one_part``, a vector is no partner of its own.
    """
    rows, columns = np.arange(len(a)), np.arange(len(b))
    turned_a, turned_b = a @ axes, b @ axes
    for width in (w for w in STEPS if w < a.shape[1]):
        x, y = turned_a[rows], turned_b[columns]
        rest = np.outer(np.linalg.norm(x[:, width:], axis=1), np.linalg.norm(y[:, width:], axis=1))
        reachable = x[:, :width] @ y[:, :width].T + rest >= least - 1e-9
        if one_part:
            reachable &= rows[:, None] != columns
        rows, columns = rows[reachable.any(axis=1)], columns[reachable.any(axis=0)]
    return rows, columns


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float, one_part: bool = False) -> np.ndarray:
    """Matrix of which unit vectors ``a`` and ``b`` have a cosine of at least ``least``, a vector with itself left out."""
    rows, columns = within_reach(a, b, axes, least, one_part)
    close = np.zeros((len(a), len(b)), bool)
    close[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= least
    if one_part:
        np.fill_diagonal(close, False)
    return close


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.93, tile_size: int = 2048) -> DataFrame:
    """One row per vector: ``id``, ``n_links`` and ``component``, the smallest id that links reach.

    Two vectors are linked if their labels are equal and their cosine is ``least`` or more.
    Null labels, other lengths, and vectors that are null, zero or not finite link with nothing.
    Equal vectors are compared once and count as often as they occur.  A label with many
    vectors is cut into tiles of bounded size, and every pair of tiles is a task of its own.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.col(label).alias("label"))
    distinct = stored(rows.filter(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
                      .groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("dims", F.size("vector")), "distinct-vectors")
    axes = {r.dims: principal_axes(distinct, "vector", r.dims) for r in distinct.select("dims").distinct().collect()}

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = group["tile_own"].to_numpy() == group["tile_a"].iloc[0]
        one_part = group["tile_a"].iloc[0] == group["tile_b"].iloc[0]
        sides = (group, group) if one_part else (group[own], group[~own])
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        a, b = (unit(np.stack(side["vector"])) for side in sides)
        close = close_pairs(a, b, axes[a.shape[1]], least, one_part)
        ids = [side["first"].to_numpy() for side in sides]
        copies = [side["copies"].to_numpy() for side in sides]
        if one_part:
            counts = [(ids[0], close @ copies[0])]
        else:
            counts = [(ids[0], close @ copies[1]), (ids[1], close.T @ copies[0])]
        found = [pd.DataFrame({"a": i, "b": i, "n": n})[n > 0] for i, n in counts]
        return pd.concat(found + [spanning(close, *ids)])

    tiles = in_tiles(distinct, ["label", "dims"], "first", tile_size)
    links = stored(tiles.groupBy("label", "dims", "tile_a", "tile_b")
                   .applyInPandas(compare, "a long, b long, n long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    joined = components(links.select("a", "b")).withColumnRenamed("id", "first")
    classes = (distinct.join(counts, "first", "left").join(joined, "first", "left")
               .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component")))
    return (rows.join(classes, ["label", "vector"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")))


def spanning(close: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links of a tile, at most one per vector and round of merging, that connect all it connects."""
    group = {i: i for i in np.concatenate([a, b])}

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    links = []
    for i in np.flatnonzero(close.any(axis=1)):
        for j in np.flatnonzero(close[i]):
            x, y = root(a[i]), root(b[j])
            if x != y:
                group[max(x, y)] = min(x, y)
                links.append((a[i], b[j], 0))
    return pd.DataFrame(links, columns=["a", "b", "n"])
