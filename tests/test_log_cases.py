"""Hand-made logs with known answers.  All records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from foldwise.operators import ranking, summary
from foldwise.sources.results import read_results

SCHEMA = ("name string, experiment_id long, success boolean, param_seed long, param_rate double, param_flat long, "
          "split0_dev_auc array<double>, split1_dev_auc array<double>, whole_validation_auc array<double>")
LOG = [
    ("a", 1, True, 1, 0.3, 1, [0.6, 0.8], [0.5, None], [0.7, 0.6]),
    ("a", 1, True, 2, 0.1, 1, [0.4], [0.9], [0.5]),
    ("a", None, True, 1, 0.2, 1, [0.7], [0.7], None),
    ("b", 1, None, 1, 0.4, 1, None, None, None),
    ("b", 2, True, 5, 0.5, 1, [0.9, float("nan")], [0.7, 0.3], [0.8, 0.9]),
]


@pytest.fixture
def log(spark):
    rows = [(*r, i) for i, r in enumerate(LOG)]
    return spark.createDataFrame(rows, SCHEMA + ", row_pos long")


def test_summary_of_single_fold_values(log):
    wide = {(r.name, r.experiment_id, r.iteration): r for r in summary.summarize_wide(log).collect()}
    assert set(wide) == {("a", 1, 1), ("a", 1, 2), ("a", 2, 1), ("b", 2, 1), ("b", 2, 2)}
    first = wide["a", 1, 1]
    assert (first.cnt, first.min_dev_auc, first.max_dev_auc, first.param_rate) == (2, 0.4, 0.9, 0.1)
    assert first.mean_dev_auc == pytest.approx((0.55 + 0.65) / 2)
    assert wide["a", 1, 2].mean_dev_auc == 0.8 and wide["b", 2, 2].mean_dev_auc == 0.3


def test_every_parameter_has_a_correlation_row(log):
    got = {r.parameter: (r.trials, r.rho) for r in
           ranking.parameter_rank_correlation(summary.summarize_wide(log), log).collect()}
    # Final dev AUC by trial: 0.8, 0.7, 0.3; smallest rates: 0.1, 0.2, 0.5.
    assert got == {"param_rate": (3, pytest.approx(-1.0)), "param_flat": (3, None)}


def test_selection_bias(log):
    got = {(r.name, r.experiment_id): r[2:] for r in ranking.selection_bias(summary.summarize_wide(log)).collect()}
    assert got == {("a", 1): (2, 0.8, 0.6, 0.6, 0.6), ("a", 2): (1, 0.7, None, None, None), ("b", 2): (1, 0.8, 0.8, 0.9, 0.9)}


def test_results_of_the_same_file_name_all_count(spark, scratch):
    for folder in ("x", "y"):
        spark.range(1).write.parquet(f"{scratch}/{folder}/run_log.parquet")
    got = read_results(spark, [f"{scratch}/{f}/run_log.parquet" for f in ("x", "y")])
    assert got.count() == 2 and got.select("file").distinct().count() == 2
