"""Summaries of a small hand-made log with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators import curves, summary

FOLDS = range(5)


def small_log(spark):
    fields = [T.StructField("name", T.StringType()), T.StructField("experiment_id", T.LongType()),
              T.StructField("timestamp", T.TimestampNTZType()), T.StructField("success", T.BooleanType()),
              T.StructField("param_seed", T.LongType())]
    fields += [T.StructField(f"split{f}_dev_auc", T.ArrayType(T.DoubleType())) for f in FOLDS]
    fields += [T.StructField("whole_validation_auc", T.ArrayType(T.DoubleType())),
               T.StructField("row_pos", T.LongType())]
    stamp = dt.datetime(2026, 1, 1)
    rows = []
    for j in range(3):
        dev = [[0.70 + 0.01 * f + 0.02 * j + 0.05 * i for i in range(2)] for f in FOLDS]
        whole = [0.72 + 0.01 * j + 0.05 * i for i in range(2)]
        rows.append(("a", 1, stamp, True, 10 + j, *dev, whole, j))
    # A failed record of another trial, which every summary skips.
    rows.append(("a", 2, stamp, None, 99, *[None] * 5, None, 3))
    return spark.createDataFrame(rows, T.StructType(fields))


def stats(wide):
    return {r["iteration"]: r for r in wide.collect()}


def test_fold_and_seed_statistics(spark):
    s = stats(summary.summarize_wide(small_log(spark)))
    assert sorted(s) == [1, 2]
    assert s[1]["cnt"] == 3
    assert s[1]["mean_dev_auc"] == pytest.approx(0.74)
    assert s[1]["min_dev_auc"] == pytest.approx(0.70)
    assert s[1]["max_dev_auc"] == pytest.approx(0.78)
    assert s[2]["mean_dev_auc"] == pytest.approx(0.79)
    assert (s[1]["mean_whole_validation_auc"], s[1]["min_whole_validation_auc"],
            s[1]["max_whole_validation_auc"]) == pytest.approx((0.73, 0.72, 0.74))
    assert s[1]["param_seed"] == 10


def test_record_extremes(spark):
    s = stats(summary.summarize_wide(small_log(spark), extremes="records"))
    assert (s[1]["min_dev_auc"], s[1]["max_dev_auc"]) == pytest.approx((0.72, 0.76))


def test_parts_merge_to_the_whole(spark):
    log = small_log(spark)
    parts = summary.summarize_wide(log.where("param_seed < 12")).unionByName(
        summary.summarize_wide(log.where("param_seed >= 12")))
    merged = stats(summary.merge_summaries(parts))
    assert merged[1]["mean_dev_auc"] == pytest.approx(0.74)
    assert merged[1]["cnt"] == 3
    chunked = summary.merge_summaries(summary.summarize_parts(log, chunksize=1).drop("part"))
    assert stats(chunked)[2]["mean_dev_auc"] == pytest.approx(0.79)


def test_part_without_a_metric_adds_nothing_to_the_divisor(spark):
    log = small_log(spark)
    blank = log.where("param_seed = 12").withColumn("whole_validation_auc", F.lit(None).cast("array<double>"))
    parts = summary.summarize_wide(log.where("param_seed < 12")).unionByName(summary.summarize_wide(blank))
    merged = stats(summary.merge_summaries(parts))
    assert merged[1]["mean_whole_validation_auc"] == pytest.approx(0.725)
    assert merged[1]["cnt"] == 3


def test_fold_table_shape(spark):
    log = small_log(spark)
    assert curves.unfold_iterations(log).count() == 36
    assert curves.unfold_iterations(log, strict_whole=True).count() == 30


def test_nan_rounds_stay_as_nulls(spark):
    log = small_log(spark).withColumn("split0_dev_auc", F.array(F.lit(float("nan")), F.lit(0.9)))
    long = curves.explode_curves(log).where("split = 0 AND iteration = 1")
    assert {r["value"] for r in long.collect()} == {None}


def test_long_summary_omits_empty_values(spark):
    long = summary.summary_long(summary.summarize_wide(small_log(spark)))
    assert long.where(F.col("value").isNull()).count() == 0
    assert long.where("subset = 'train'").count() == 0
