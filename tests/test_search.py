"""Searches log one record per run with every curve, and a failing run does not stop the others."""

import math
import os

from conftest import DATA_ROOT
from foldwise.functions.columns import curve_columns
from foldwise.operators import search
from foldwise.plans import dataset_jobs, log_jobs, model_jobs
from foldwise.sources.logs import read_log

SMALL = os.path.join(DATA_ROOT, "sf0.001")


def test_boosted_search_logs_three_seeds_with_all_curves(spark):
    log = model_jobs.search_boosting(spark, SMALL, n=1, rounds=2)
    rows = log.collect()
    assert len(rows) == 3
    assert all(r["success"] for r in rows)
    assert len({r["param_seed"] for r in rows}) == 3
    assert {r["experiment_id"] for r in rows} == {0}
    curves = curve_columns(log)
    # Five folds with train, dev and validation plus the whole fit's train and validation.
    assert len(curves) == 17 * 6
    assert all(len(r[c.name]) == 2 for r in rows for c in curves if r[c.name] is not None)


def test_replay_trains_each_record_for_its_own_rounds(spark, monkeypatch):
    asked = []

    def keep_runs(spark, examples, runs, rounds):
        asked.extend(runs)
        return spark.createDataFrame([("t", 1)], "name string, experiment_id long")

    monkeypatch.setattr(search, "boosted_run_records", keep_runs)
    model_jobs.replay_boosting(spark, SMALL)
    expected = {r["row_pos"]: r["rounds"] for r in log_jobs.replay_boosting_rounds(spark, SMALL).collect()}
    assert {run["row_pos"]: run["rounds"] for run in asked} == expected and len(set(expected.values())) > 1


def test_boosted_runs_stop_after_their_own_rounds(spark):
    params = {"num_leaves": 2, "max_bin": 8, "seed": 1}
    runs = [{"name": "t", "experiment_id": i, "params": params, "rounds": i} for i in (1, 2)]
    found = search.boosted_run_records(spark, dataset_jobs.examples(spark, SMALL), runs, 3, splits=(-1,),
                                       curve_metrics=("binary_logloss",)).orderBy("experiment_id").collect()
    curves = [r["whole_train_binary_logloss"] for r in found]
    assert [len(c) for c in curves] == [1, 2] and curves[0][0] == curves[1][0]


def test_stopped_search_fits_only_what_its_log_lacks(spark, scratch):
    values = spark.createDataFrame([(0, -1, "train", 1, "auc", 0.5)],
                                   "run int, split int, subset string, iteration int, metric string, value double")
    fitted, collected = [], []

    def curves(runs):
        run = runs[0]
        fitted.append((run["experiment_id"], run["params"]["seed"]))
        if run["experiment_id"] == 1:
            raise ValueError("this trial cannot be fitted")
        return values, {}

    runs = [{"name": "t", "experiment_id": i, "params": {"seed": 10 * i + j, "c": 1.0}} for i in range(3) for j in range(3)]
    log_path = os.path.join(scratch, "log")
    search.logged_search(spark, log_path, runs[:5], curves)
    assert len(search.logged_runs(spark, log_path)) == 5
    search.logged_search(spark, log_path, runs, curves)
    assert sorted(fitted) == sorted((r["experiment_id"], r["params"]["seed"]) for r in runs)
    log = read_log(spark, log_path, fmt="json").collect()
    assert len(log) == 9 and {r["experiment_id"] for r in log if not r["success"]} == {1}
    assert all(r["error"] == "ValueError: this trial cannot be fitted" for r in log if not r["success"])


def test_trials_under_way_share_their_passes_and_are_logged_one_by_one(spark, scratch):
    asked = []

    def curves(runs):
        asked.append([run["experiment_id"] for run in runs])
        if any(run["experiment_id"] == 3 for run in runs):
            raise ValueError("this trial cannot be fitted")
        return spark.createDataFrame([(i, -1, "train", 1, "auc", run["experiment_id"] / 10) for i, run in enumerate(runs)],
                                     "run int, split int, subset string, iteration int, metric string, value double"), {1: "no optimum"}

    runs = [{"name": "t", "experiment_id": i, "params": {"seed": i}} for i in range(4)]
    log_path = os.path.join(scratch, "log")
    search.logged_search(spark, log_path, runs[:1], lambda own: (curves(own)[0], {}), together=True)
    search.logged_search(spark, log_path, runs, lambda own: curves(own) if len(own) > 1 else (curves(own)[0], {}), parallelism=2, together=True)
    assert asked == [[0], [1, 2], [3]] + [[3]]
    log = {r["experiment_id"]: r for r in read_log(spark, log_path, fmt="json").collect()}
    assert {i: (r["success"], r["error"]) for i, r in log.items()} == {
        0: (True, None), 1: (True, None), 2: (False, "no optimum"), 3: (False, "ValueError: this trial cannot be fitted")}
    assert log[0]["whole_train_auc"] == [0.0] and log[1]["whole_train_auc"] == [0.1]
    assert len(os.listdir(log_path)) == 4


def test_logistic_search_records_failures_without_losing_runs(spark):
    runs = [{"name": "t", "experiment_id": i, "params": {"clf__c": c, "clf__random_state": i}} for i, c in enumerate((1.0, -1.0, 1.0))]
    data = model_jobs.fit_table(spark, SMALL)
    found = search.records_frame(spark, runs, *search.logistic_curves(data, runs)).orderBy("experiment_id").collect()
    assert [r["success"] for r in found] == [True, False, True]
    assert "positive" in found[1]["error"] and found[1]["whole_validation_auc"] is None
    assert len(found[0]["whole_validation_auc"]) == 1 and found[0]["split2_dev_auc"] == found[2]["split2_dev_auc"]
