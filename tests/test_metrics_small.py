"""Metrics on eight hand-made scored rows (two tie, one sits on the threshold)."""

import math

import pytest
from foldwise.operators import metrics as M

ROWS = [(1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.6), (4, 0, 0.6), (5, 1, 0.5), (6, 0, 0.3), (7, 0, 0.2), (8, 0, 0.1)]


@pytest.fixture
def scored(spark):
    data = [(1, 0, 1, "dev", f"c{r:02d}", y, s) for r, y, s in ROWS]
    # Odd rows: an exact repeat, a missing label and a NaN score are all left out.
    data += [(1, 0, 1, "dev", "c01", 1, 0.9), (1, 0, 1, "dev", "c90", None, 0.4),
             (1, 0, 1, "dev", "c91", 0, float("nan"))]
    df = spark.createDataFrame(data, "model_id long, split int, iteration int, subset string, customerID string, "
                                     "label int, score double")
    return M.clean_predictions(df)


def one(df, col="value"):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_auc_log_loss_error(scored):
    assert one(M.roc_auc(scored)) == pytest.approx(0.766667, abs=1e-6)
    assert one(M.log_loss(scored)) == pytest.approx(0.565030, abs=1e-6)
    assert one(M.binary_error(scored)) == pytest.approx(0.375)
    assert one(M.kl_divergence(scored)) == pytest.approx(0.565030, abs=1e-6)


def test_average_precision(scored):
    got = {r["metric"]: r["value"] for r in M.average_precision_at_k(scored, ks=(1, 2, 3, 10)).collect()}
    assert got["map_1"] == pytest.approx(1.0)
    assert got["map_2"] == pytest.approx(0.5)
    assert got["map_3"] == pytest.approx(0.555556, abs=1e-6)
    assert got["map_10"] == pytest.approx(0.755556, abs=1e-6)


def test_auc_exact_across_score_ranges(scored):
    for range_rows, pieces in ((1, 2), (2, 3), (1, 7), (100_000, 1024)):
        assert one(M.roc_auc(scored, range_rows=range_rows, pieces=pieces)) == pytest.approx(0.766667, abs=1e-6)


def test_one_class_group_has_no_auc_and_unit_precision(spark):
    df = spark.createDataFrame([(1, 0, 1, "dev", "a", 0, 0.2), (1, 0, 1, "dev", "b", 0, 0.7)],
                               "model_id long, split int, iteration int, subset string, customerID string, "
                               "label int, score double")
    assert one(M.roc_auc(df)) is None
    assert {r["value"] for r in M.average_precision_at_k(df).collect()} == {1.0}


def test_approximate_auc_meets_its_bound(spark):
    # Made-up scores: many ties after rounding to two decimals, plus fine-grained ones.
    rows = [(1, 0, 1, "dev", f"r{i}", int(i % 3 == 0), round((i * 37 % 101) / 100, 2)) for i in range(400)]
    rows += [(2, 0, 1, "dev", f"s{i}", i % 2, (i * 7919 % 1000) / 1000 + 1e-7 * i) for i in range(400)]
    df = spark.createDataFrame(rows, "model_id long, split int, iteration int, subset string, customerID string, "
                                     "label int, score double")
    exact = {r["model_id"]: r["value"] for r in M.roc_auc(df).collect()}
    approx = {r["model_id"]: r["value"] for r in M.approx_roc_auc(df).collect()}
    for k in exact:
        assert math.isclose(exact[k], approx[k], abs_tol=0.005)
