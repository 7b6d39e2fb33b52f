"""Metrics of fits come from packed runs of scores, whatever ranges they are cut into."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import search


def test_boosted_cross_validation_applies_its_trees_once(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return i % 7 / 7

    def staged(model, rows):
        return rows.withColumn("iteration", F.lit(1)).withColumn("score", score("customerID"))

    monkeypatch.setattr(search.models, "fit_gbt", lambda *_: None)
    monkeypatch.setattr(search.models, "staged_scores", staged)
    data = spark.range(90).select(F.col("id").alias("customerID"), F.lit(-1).alias("split"), F.lit("train").alias("subset"),
                                  (F.col("id") % 2).cast("int").alias("label"))
    assert search.cross_validate_boosting(data, {}, splits=(-1,)).count() == 6
    assert calls.value == 90
