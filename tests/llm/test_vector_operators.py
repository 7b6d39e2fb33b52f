"""Vector operators against all pairs, on the small table with nulls and repeated rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import nearest, near_vectors


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").filter("vec_id IS NOT NULL")
    more = [(90_000, None, 1), (90_001, [0.0] * 64, 1), (90_002, [float("nan")] * 64, 1), (90_003, [1.0, 2.0], 1),
            (90_004, [2.0, 4.0], 1), (90_005, [None] * 64, 1)] + [(91_000 + i, [1.0 + i % 3 / 50] + [0.5] * 63, 2) for i in range(60)]
    return table.dropDuplicates(["vec_id"]).union(spark.createDataFrame(more, table.schema)).cache()


def rows_of(vectors):
    good = [(r.vec_id, np.array(r.embedding, float), r.label) for r in vectors.collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    return sorted(good, key=lambda r: r[0])


@pytest.mark.parametrize("tile_size", [2048, 16])
def test_links_match_all_pairs(vectors, tile_size):
    near = {r.vec_id: {r.vec_id} for r in vectors.collect()}
    rows = rows_of(vectors)
    for i, (a, x, label) in enumerate(rows):
        for b, y, other in rows[:i]:
            if label is not None and label == other and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                near[a].add(b)
                near[b].add(a)
    component = {i: i for i in near}
    while any(component[i] != min(component[j] for j in near[i]) for i in near):
        component = {i: min(component[j] for j in near[i]) for i in near}
    got = near_vectors.near_vectors(vectors, tile_size=tile_size).collect()
    assert {r.id: (r.n_links, r.component) for r in got} == {i: (len(n) - 1, component[i]) for i, n in near.items()}


@pytest.mark.parametrize("block_rows", [4096, 8])
def test_search_finds_the_nearest(vectors, block_rows):
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    got = nearest.nearest_vectors(vectors, queries, k=20, centers=8, block_rows=block_rows).collect()
    rows = [r for r in rows_of(vectors) if len(r[1]) == 64]
    found = total = 0
    for q, x, _ in (r for r in rows if r[0] % 20 == 0):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        best = sorted(((-(x * y).sum(), i) for i, y, _ in rows if i != q))[:20]
        assert [r["rank"] for r in own] == list(range(1, 21)) and q not in {r.id for r in own}
        assert [(-r.score, r.id) for r in own] == sorted((-r.score, r.id) for r in own)
        products = {i: (x * y).sum() for i, y, _ in rows}
        assert all(r.score == pytest.approx(products[r.id], abs=1e-12) for r in own)
        found += len({r.id for r in own} & {i for _, i in best})
        total += 20
    assert found >= 0.9 * total


def test_empty_tables(vectors):
    none = vectors.limit(0)
    assert near_vectors.near_vectors(none).count() == 0
    assert nearest.nearest_vectors(none, none).count() == 0
    assert nearest.nearest_vectors(vectors, none).count() == 0


def test_far_vectors_are_given_up_early():
    # Made-up vectors that spread along few axes, three of them nearly equal.
    rng = np.random.default_rng(3)
    x = near_vectors.unit(rng.normal(size=(300, 64)) * 0.9 ** np.arange(64))
    x[:3] = near_vectors.unit(x[0] + rng.normal(size=(3, 64)) / 100)
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    rows, columns = near_vectors.within_reach(x, x, axes, 0.93, one_part=True)
    assert {0, 1, 2} <= set(rows) and len(rows) * len(columns) < 300 * 300 / 2
    close = near_vectors.close_pairs(x, x, axes, 0.93, one_part=True)
    expected = (x @ x.T >= 0.93) & ~np.eye(300, dtype=bool)
    assert (close == expected).all() and expected.any()


def test_queries_meet_less_than_half_of_the_vectors():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 16))
    left, right = (nearest.centroids(points[:, half], 64) for half in (slice(8), slice(8, None)))
    l, r = nearest.closest(points[:, :8], left), nearest.closest(points[:, 8:], right)
    sizes = np.zeros((64, 64), int)
    np.add.at(sizes, (l, r), 1)
    for q in points[:20]:
        cells = nearest.best_cells(-(left @ q[:8]), -(right @ q[8:]), sizes, 0.48 * 3000)
        visited = np.zeros((1, 64), bool)
        met = 0
        for a in {a for a, _ in cells}:
            visited[:] = False
            visited[0, [b for x, b in cells if x == a]] = True
            met += np.isfinite(nearest.visited_products(q[None], points[l == a], r[l == a], visited)).sum()
        assert 0.45 * 3000 < met < 0.5 * 3000
