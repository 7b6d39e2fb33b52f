"""Comparisons, segments, density windows, fold table export and CSV against plain versions."""

import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from foldwise.plans import log_jobs, metric_jobs
from foldwise.sources.tables import CATEGORICAL_COLUMNS, read_labeled_csv, read_table, write_labeled_csv

ODD = os.path.join(DATA_ROOT, "odd")


def clean_rows():
    rows = duckdb.sql(f"""SELECT DISTINCT ON (customerID, model_id, split, iteration, subset) model_id, split, iteration, subset,
        customerID, label, score FROM '{ODD}/predictions.parquet'""").fetchall()
    return [r for r in rows if r[5] is not None and r[6] is not None and not math.isnan(r[6])]


def test_compared_models_match_pairwise_placements(spark):
    scores = defaultdict(dict)
    for model, split, iteration, subset, customer, label, score in clean_rows():
        if subset == "validation":
            scores[model, split, iteration][customer] = (label, score)
    reference = max(k for k in scores if k[:2] == (1, -1))

    def placement(customer, own, column):
        label, mine = own[customer][0], own[customer][column]
        others = [v[column] for v in own.values() if v[0] != label]
        side = 1 if label == 1 else -1
        return sum((side * (mine - x) > 0) + (x == mine) / 2 for x in others) / len(others) if others else None

    found = {(r["model_id"], r["split"], r["iteration"]): r for r in metric_jobs.compare_models(spark, ODD).collect()}
    shared = {k: {c: (*v, scores[reference][c][1]) for c, v in own.items() if c in scores[reference]}
              for k, own in scores.items() if k != reference}
    assert set(found) == {k for k, own in shared.items() if own}
    for k in sorted(found)[:12]:
        own, got = shared[k], found[k]
        by_class = {y: [(placement(c, own, 1), placement(c, own, 2)) for c, v in own.items() if v[0] == y] for y in (0, 1)}
        assert (got["positives"], got["negatives"]) == (len(by_class[1]), len(by_class[0]))
        if min(map(len, by_class.values())) > 1:
            variance = 0.0
            for pairs in by_class.values():
                d = [a - b for a, b in pairs]
                variance += sum((x - sum(d) / len(d)) ** 2 for x in d) / (len(d) - 1) / len(d)
            assert got["standard_error"] == pytest.approx(math.sqrt(variance), abs=1e-12)
            assert got["auc"] == pytest.approx(sum(a for a, _ in by_class[1]) / len(by_class[1]))
            assert got["reference_auc"] == pytest.approx(sum(b for _, b in by_class[1]) / len(by_class[1]))


def test_segments_match_plain_sums(spark):
    columns = ", ".join(f'"{c}"' for c in CATEGORICAL_COLUMNS)
    customers = {r[0]: r[1:] for r in duckdb.sql(f"SELECT customerID, {columns} FROM '{ODD}/subscribers.parquet'").fetchall()}
    expected = defaultdict(list)
    for *group, customer, label, score in clean_rows():
        for feature, value in zip(CATEGORICAL_COLUMNS, customers.get(customer, ())):
            expected[(*group, feature, value)].append((label, score))
    found = {tuple(r)[:6]: r for r in metric_jobs.segment_report(spark, ODD).collect()}
    assert set(found) == set(expected)
    for key, rows in expected.items():
        p = [min(max(s, 1e-15), 1 - 1e-15) for _, s in rows]
        loss = -sum(math.log(x if y else 1 - x) for x, (y, _) in zip(p, rows)) / len(rows)
        r = found[key]
        assert (r["n"], r["positives"]) == (len(rows), sum(y for y, _ in rows))
        assert r["log_loss"] == pytest.approx(loss) and r["mean_score"] == pytest.approx(sum(s for _, s in rows) / len(rows))


def test_density_window_matches_a_count_of_all_points(spark):
    windows = duckdb.sql(f"""SELECT DISTINCT parameter, kind, low, high FROM '{ODD}/search_space.parquet'
        WHERE space = 'focused' AND kind <> 'choice' AND parameter <> 'seed' AND low IS NOT NULL AND high IS NOT NULL""").fetchall()
    points = log_jobs.fold_table(spark, ODD).where("split >= 0").select("row_pos", "dev_auc").collect()
    params = {r["row_pos"]: r for r in log_jobs.load_log(spark, ODD).collect()}

    def cell(v, low, high, size):
        return 0 if high == low else min(size - 1, math.floor((v - low) / (high - low) * size))

    expected = Counter()
    for parameter, kind, low, high in windows:
        for r in points:
            x, y = params[r["row_pos"]][f"param_{parameter}"], r["dev_auc"]
            if x is None or y is None or math.isnan(x) or (kind == "loguniform" and x <= 0):
                continue
            x = math.log10(x) if kind == "loguniform" else x
            if low <= x <= high and 0.5 <= y <= 1:
                expected[parameter, cell(x, low, high, 40), cell(y, 0.5, 1, 30)] += 1
    assert expected == {tuple(r)[:3]: r["n"] for r in log_jobs.density_window(spark, ODD).collect()}


def test_exported_fold_table_has_no_trace_of_excluded_columns(spark):
    found = log_jobs.export_fold_table(spark, ODD)
    assert not [c for c in found.columns if re.search("train|map", c)] and "param_learning_rate" in found.columns
    whole = log_jobs.fold_table(spark, ODD, extra=("param_learning_rate",)).where("dev_auc IS NOT NULL OR validation_auc IS NOT NULL")
    both = ["row_pos", "split", "iteration", "dev_auc", "validation_auc", "param_learning_rate"]
    found = found.where("dev_auc IS NOT NULL OR validation_auc IS NOT NULL")
    assert sorted(map(str, whole.select(both).collect())) == sorted(map(str, found.select(both).collect()))


def test_csv_keeps_whole_records_and_sets_broken_ones_aside(spark, scratch):
    rows = read_table(spark, ODD, "subscribers")
    # Made-up texts that CSV could lose.
    odd = rows.limit(1).withColumn("gender", F.explode(F.array(*map(F.lit, ["", " x ", 'a "b", c', "line\nbreak\r\n", "back\\slash\\", '"']))))
    rows = rows.unionByName(odd)
    path = write_labeled_csv(rows, os.path.join(scratch, "csv"))
    write_labeled_csv(rows.limit(7).select(*rows.columns[:2]), path, mode="append")
    write_labeled_csv(rows.limit(5).withColumn("MonthlyCharges", F.lit("unknown")), path, mode="append")
    write_labeled_csv(rows.limit(3).withColumn("more", F.lit(1)), path, mode="append")
    found = read_labeled_csv(spark, path, rows.schema, os.path.join(scratch, "read"))
    assert Counter(map(str, found.where("valid").drop("valid").collect())) == Counter(map(str, rows.collect()))
    broken = found.where("NOT valid").collect()
    assert len(broken) == 15 and all(r["customerID"] and not any(r[2:]) for r in broken)
    kept = spark.read.parquet(os.path.join(scratch, "read", "broken")).collect()
    assert len(kept) == 15 and all(r["record"].startswith(r["customerID"]) for r in kept)
