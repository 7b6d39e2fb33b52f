"""Joins and metrics that must stay cheap when tables grow.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from foldwise.operators import features, metrics, search


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_segments_do_not_broadcast_customers(spark, capsys):
    clean = spark.sql("select id % 4 as customerID, 1 as model_id, 0 as split, 1 as iteration, 'dev' as subset, "
                      "cast(id % 2 as int) as label, 0.5D as score from range(8)")
    customers = spark.sql("select id as customerID, if(id = 0, null, 'x') as a, concat('b', id % 2) as b from range(3)")
    report = metrics.segment_report(clean, customers, ["a", "b"])
    assert {(r["feature"], r["value"]): (r["n"], r["positives"]) for r in report.collect()} == {
        ("a", None): (2, 0), ("a", "x"): (4, 2), ("b", "b0"): (4, 0), ("b", "b1"): (2, 2)}
    assert "Broadcast" not in plan(report, capsys)


def test_slots_are_found_without_shuffling_examples(spark, capsys):
    examples = spark.sql("select id as customerID, if(id % 3 = 0, null, concat('v', id % 3)) as a, if(id = 7, 'rare', 'often') as b, "
                         "false as is_validation, cast(id % 2 as int) as fold from range(20000)")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        found = features.one_hot(examples, categorical=["a", "b"], splits=(-1, 0, 1))
        assert "SortMergeJoin" not in plan(found, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    slots = {(r["split"], r["column_name"]): r["slot"] for r in found.where("customerID = 7").collect()}
    assert slots == {(-1, "a"): 0, (0, "a"): 0, (1, "a"): 0, (-1, "b"): 1, (0, "b"): 1 if 7 % 2 != 0 else None, (1, "b"): None}
    assert found.where("customerID = 3 and column_name = 'a' and slot = 2").count() == 3


def test_auc_of_fits_reads_each_score_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return i * 7 % 10 / 10

    n = 400
    scored = (spark.range(n, numPartitions=2).select(
        F.col("id").alias("customerID"), (F.col("id") % 2).cast("int").alias("split"), F.lit("dev").alias("subset"),
        F.lit(1).alias("iteration"), (F.col("id") % 3 == 0).cast("int").alias("label"), score("id").alias("score")))
    got = {r["split"]: r["value"] for r in search.split_metrics(scored, ["auc"]).collect()}
    for split in (0, 1):
        rows = [(i * 7 % 10 / 10, i % 3 == 0) for i in range(split, n, 2)]
        positives, negatives = [s for s, y in rows if y], [s for s, y in rows if not y]
        wins = sum((p > q) + (p == q) / 2 for p in positives for q in negatives)
        assert got[split] == pytest.approx(wins / len(positives) / len(negatives))
    assert calls.value == n
