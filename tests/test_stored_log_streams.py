"""Streaming jobs read a log that is stored as a folder of files.  All records are made up for the tests."""

import datetime as dt

import pytest
from foldwise.sources.logs import read_log

SCHEMA = ("name string, experiment_id long, timestamp timestamp_ntz, success boolean, param_seed long, "
          "split0_dev_auc array<double>, whole_validation_auc array<double>")


def record(name, trial, minute, auc, success=True):
    return name, trial, dt.datetime(2026, 1, 1, 12, minute), success, 7, [auc, auc + 0.1], [auc]


FILES = [[record("a", 1, 0, 0.6), record("a", None, 1, 0.5), record("b", 1, 2, 0.7)],
         [record("a", None, 3, 0.8), record("a", 1, 0, 0.6), record("b", 2, 4, 0.4, success=None)]]


@pytest.fixture
def folder(spark, scratch):
    for rows in FILES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/run_log.parquet")
    return scratch


def rows(df):
    return sorted(map(repr, df.collect()))


def test_positions_go_on_from_file_to_file(spark, folder):
    assert sorted(r[0] for r in read_log(spark, f"{folder}/run_log.parquet").select("row_pos").collect()) == list(range(6))
