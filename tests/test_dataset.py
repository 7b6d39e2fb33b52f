"""Holdout and folds: exact sizes, balance, and independence from partitioning."""

import os

from pyspark.sql import functions as F

from conftest import DATA_ROOT
from foldwise.functions.draws import keyed_uniform
from foldwise.operators import dataset, features
from foldwise.sources.tables import read_table


def test_keyed_draw_test_vector(spark):
    got = spark.range(1).select(keyed_uniform("label", F.lit(0)).alias("u")).first()["u"]
    assert abs(got - 196492243169697 / 2 ** 52) < 1e-15


def test_holdout_and_fold_sizes(spark):
    raw = read_table(spark, os.path.join(DATA_ROOT, "odd"), "subscribers")
    ex = dataset.prepare_examples(raw, seed=5)
    n = ex.count()
    assert n == raw.select("customerID").distinct().count()
    holdout = ex.where("is_validation").count()
    assert holdout == -(-n // 5)
    per_class = ex.groupBy("label").agg(F.count("*").alias("n"), F.count_if("is_validation").alias("h")).collect()
    for r in per_class:
        assert r["h"] in (r["n"] // 5, -(-r["n"] // 5))
    folds = ex.where("NOT is_validation").groupBy("label", "fold").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r["label"], []).append(r["count"])
    for sizes in by_label.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert ex.where("is_validation AND fold IS NOT NULL").count() == 0


def test_assignment_ignores_partitioning(spark):
    raw = read_table(spark, os.path.join(DATA_ROOT, "sf0.001"), "subscribers")
    a = dataset.prepare_examples(raw, seed=3).select("customerID", "is_validation", "fold")
    b = dataset.prepare_examples(raw.repartition(7).orderBy(F.rand(1)), seed=3, buckets=3).select(
        "customerID", "is_validation", "fold")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = dataset.prepare_examples(raw, seed=4).select("customerID", "is_validation", "fold")
    assert a.exceptAll(c).count() > 0


def test_vectors_use_the_categories_and_ranges_of_their_own_fit(spark):
    examples = spark.createDataFrame(
        [("a", 4.0, "x", False, 0), ("b", -2.0, None, False, 1), ("c", None, "y", True, None)],
        "id string, amount double, kind string, is_validation boolean, fold int")
    got = features.assemble_features(examples, "id", ("amount",), ("kind",), (-1, 0), carry=["fold"]).collect()
    assert {(r["id"], r["split"]): r["features"] for r in got} == {
        ("a", -1): [1.0, 1.0, 0.0], ("b", -1): [-0.5, 0.0, 1.0], ("c", -1): [0.0, 0.0, 0.0],
        ("a", 0): [2.0, 0.0], ("b", 0): [-1.0, 1.0], ("c", 0): [0.0, 0.0]}
    assert len(got) == 6


def test_fold_roles_partition_training_rows(spark):
    raw = read_table(spark, os.path.join(DATA_ROOT, "sf0.001"), "subscribers")
    roles = dataset.expand_fold_roles(dataset.prepare_examples(raw))
    per_example = roles.groupBy("customerID").agg(F.count("*").alias("n"), F.count_if(F.col("subset") == "dev").alias("dev"),
                                                  F.count_if(F.col("subset") == "validation").alias("val"))
    assert per_example.where("n <> 6").count() == 0
    assert per_example.where("NOT ((dev = 1 AND val = 0) OR (dev = 0 AND val = 6))").count() == 0
