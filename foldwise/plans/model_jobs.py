"""Jobs that fit models on the modelling table and log cross-validated runs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import METRICS, N_FOLDS, SUBSETS
from foldwise.operators import boosting, logistic, models, records, search, trials
from foldwise.operators.dataset import SPLITS
from foldwise.operators.logistic import LogisticFit
from foldwise.plans import dataset_jobs
from foldwise.session import work_path
from foldwise.sources.logs import append_log, read_log
from foldwise.sources.results import write_table

LOGISTIC_DEFAULTS = {"C": 1.0, "class_weight": 2.0, "fit_intercept": True}
# Settings of the boosted fits run by the registered jobs: few rounds, shallow trees.
GBT_DEFAULTS = {"learning_rate": 0.3, "max_depth": 3, "max_bin": 32, "min_data_in_leaf": 20, "seed": 7}


def fit_table(spark: SparkSession, base_dir: str, splits: Sequence[int] = SPLITS) -> DataFrame:
    """Features, role and label per example and fit, stored once for every fit of a job."""
    data = search.fit_data(dataset_jobs.examples(spark, base_dir), splits=splits)
    return spark.read.parquet(write_table(data, work_path(spark, "fit-data")))


def fit_logistic(spark: SparkSession, base_dir: str, C: float = 1.0, class_weight: float = 2.0,
                 fit_intercept: bool = True) -> DataFrame:
    """Coefficients of the logistic model of the whole training part; position -1 is the intercept."""
    fit = LogisticFit(C, class_weight, fit_intercept)
    fitted(fit_table(spark, base_dir, (-1,)), fit)
    return logistic.coefficients(spark, fit)


def fitted(data: DataFrame, fit: LogisticFit) -> LogisticFit:
    logistic.fit_logistic(data.where(F.col("subset") == "train"), [fit])
    if fit.error:
        raise ValueError(fit.error)
    return fit


def cross_validate_logistic(spark: SparkSession, base_dir: str, C: float = 1.0, class_weight: float = 2.0,
                            fit_intercept: bool = True) -> DataFrame:
    long = search.cross_validate_logistic(fit_table(spark, base_dir), C, class_weight, fit_intercept)
    return long.select("split", "subset", "metric", "value")


def predict_proba(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every example scored by the logistic model fitted on the whole training part."""
    whole = fit_table(spark, base_dir, (-1,))
    fit = fitted(whole, LogisticFit(**LOGISTIC_DEFAULTS))
    return logistic.churn_probability(whole, [fit], ["customerID", "subset", "label"]).drop("fit")


def fit_gbt(spark: SparkSession, base_dir: str, rounds: int = 5) -> DataFrame:
    """Boosted trees on the whole training part: one row per round's tree."""
    whole = fit_table(spark, base_dir).where(F.col("split") == -1)
    model = models.fit_gbt(whole.where(F.col("subset") == "train"), GBT_DEFAULTS, rounds)
    rows = [(i + 1, float(w), t.numNodes, t.depth) for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
    return spark.createDataFrame(rows, "iteration int, tree_weight double, nodes int, depth int")


def staged_scores(spark: SparkSession, base_dir: str, rounds: int = 5) -> DataFrame:
    """Scores of every example after every round of the whole-part boosted model."""
    whole = fit_table(spark, base_dir).where(F.col("split") == -1)
    model = models.fit_gbt(whole.where(F.col("subset") == "train"), GBT_DEFAULTS, rounds)
    return models.staged_scores(model, whole.select("customerID", "subset", "label", "features")).select(
        "customerID", "subset", "iteration", "score")


def cross_validate_boosting(spark: SparkSession, base_dir: str, rounds: int = 5) -> DataFrame:
    long = search.cross_validate_boosting(fit_table(spark, base_dir), GBT_DEFAULTS, rounds)
    return long.select("split", "subset", "metric", "iteration", "value")


def _write_log(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name)
    append_log(records, path)
    return read_log(spark, path, fmt="json")


def linear_runs(spark: SparkSession, base_dir: str, n: int, first_id: int, seed: int, name: str) -> list[dict]:
    """Three runs, with seeds in a row, for each of ``n`` random logistic trials."""
    params = dataset_jobs.space(spark, base_dir, "linear")
    drawn = trials.trials_wide(trials.sample_trials(spark, params, n, first_id, seed), params).collect()
    runs = []
    for row in sorted(drawn, key=lambda r: r["experiment_id"]):
        p = {k[len("param_"):]: v for k, v in row.asDict().items() if k.startswith("param_")}
        root = int(p["clf__random_state"])
        for j in range(3):
            runs.append({"name": name, "experiment_id": row["experiment_id"],
                         "params": {**p, "clf__random_state": root + j}})
    return runs


def search_logistic(spark: SparkSession, base_dir: str, n: int = 10, first_id: int = 0,
                    seed: int = dataset_jobs.TRIAL_SEED, name: str = "linear-search") -> DataFrame:
    """Random logistic trials, three seeds each, all fitted in the same passes and logged one record per run."""
    runs = linear_runs(spark, base_dir, n, first_id, seed, name)
    found = search.records_frame(spark, runs, *search.logistic_curves(fit_table(spark, base_dir), runs))
    return _write_log(spark, found, "search-logistic")


def resumable_search(spark: SparkSession, base_dir: str, n: int = 10, seed: int = dataset_jobs.TRIAL_SEED,
                     before_stop: int = 13) -> DataFrame:
    """A random search that is stopped after some runs and started again, and what its log then holds.

    ``attempt`` tells which start logged a run.
    """
    runs = linear_runs(spark, base_dir, n, 0, seed, "linear-search")
    data, log_path = fit_table(spark, base_dir), work_path(spark, "search-log")

    def start(some: list[dict]) -> None:
        search.logged_search(spark, log_path, some, lambda own: search.logistic_curves(data, own), together=True)

    start(runs[:before_stop])
    first = spark.createDataFrame(search.logged_runs(spark, log_path), "name string, experiment_id long, seed long")
    start(runs)
    log = read_log(spark, log_path, fmt="json")
    folds = [F.get(f"split{f}_dev_auc", F.lit(0)) for f in range(N_FOLDS)]
    found = log.select("name", "experiment_id", F.col("param_clf__random_state").alias("seed"), F.col("param_clf__c").alias("c"),
                       F.col("param_clf__class_weight").alias("class_weight"), F.col("param_clf__fit_intercept").alias("fit_intercept"),
                       "success", (sum(folds) / len(folds)).alias("dev_auc"),
                       F.get("whole_validation_auc", F.lit(0)).alias("validation_auc"))
    return (found.join(F.broadcast(first.withColumn("attempt", F.lit(1))), ["name", "experiment_id", "seed"], "left")  # one row per run
            .select("experiment_id", "seed", "c", "class_weight", "fit_intercept", F.coalesce("attempt", F.lit(2)).alias("attempt"),
                    "success", "dev_auc", "validation_auc"))


def _logged_parameters(log: DataFrame, where) -> list[dict]:
    """Position, name, trial and scalar parameters of each selected record, in log order.

    Only these narrow columns reach the driver, one row per run to fit; the
    records' curves stay behind.
    """
    scalars = [f.name for f in log.schema.fields
               if f.name.startswith("param_") and not isinstance(f.dataType, T.ArrayType)]
    rows = log.where(where).select("row_pos", "name", "experiment_id", *scalars).orderBy("row_pos").collect()
    out = []
    for r in rows:
        d = r.asDict()
        p = {k[len("param_"):]: v for k, v in d.items() if k.startswith("param_") and not isinstance(v, list)
             and v is not None and not (isinstance(v, float) and math.isnan(v))}
        out.append({"row_pos": d["row_pos"], "name": d["name"], "experiment_id": d["experiment_id"], "params": p})
    return out


def replay_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-evaluate every logistic record with its own settings, keeping name and id."""
    log = read_log(spark, f"{base_dir.rstrip('/')}/run_log.parquet")
    runs = _logged_parameters(log, F.col("param_clf__c").isNotNull())
    found = search.records_frame(spark, runs, *search.logistic_curves(fit_table(spark, base_dir), runs))
    return _write_log(spark, found, "replay-logistic")


SEARCH_ROUNDS = 500  # of every boosted run that a search draws


def _boosted_runs(drawn_rows, name: str, n_seeds: int = 3) -> list[dict]:
    runs = []
    for row in sorted(drawn_rows, key=lambda r: r["experiment_id"]):
        p = {k[len("param_"):]: v for k, v in row.asDict().items() if k.startswith("param_") and v is not None}
        root = int(p["seed"])
        for j in range(n_seeds):
            runs.append({"name": name, "experiment_id": row["experiment_id"], "params": {**p, "seed": root + j}})
    return runs


def search_boosting(spark: SparkSession, base_dir: str, space_name: str = "focused", n: int = 10, first_id: int = 0,
                    seed: int = dataset_jobs.TRIAL_SEED, rounds: int = SEARCH_ROUNDS,
                    name: str = "focused-search", log_path: str | None = None) -> DataFrame:
    """Random boosted trials (switches applied), three seeds each, each run logged when it is finished.

    With the ``log_path`` of a search that was stopped, only the runs it lacks are fitted.
    """
    params = dataset_jobs.space(spark, base_dir, space_name)
    kept = [p for p in params if p["parameter"] not in ("bagging_enable", "feature_fraction_enable")]
    resolved = trials.resolve_conditionals(trials.sample_trials(spark, params, n, first_id, seed))
    drawn = trials.trials_wide(resolved, kept).collect()
    runs = _boosted_runs(drawn, name)
    examples, log_path = dataset_jobs.examples(spark, base_dir), log_path or work_path(spark, "search-boosting")
    search.logged_search(spark, log_path, runs, lambda run: search.boosted_curves(spark, examples, run, rounds))
    return read_log(spark, log_path, fmt="json")


def logged_boosted_runs(spark: SparkSession, base_dir: str) -> list[dict]:
    """Every boosted record's place, name, trial and parameters, and the rounds it trained for."""
    log = read_log(spark, f"{base_dir.rstrip('/')}/run_log.parquet")
    rounds = {r["row_pos"]: r["rounds"] for r in records.replay_rounds(log).select("row_pos", "rounds").collect()}
    return [{**run, "rounds": rounds[run["row_pos"]]} for run in _logged_parameters(log, F.col("param_seed").isNotNull())]


def fit_regularized_boosting_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curves of seven metrics for every boosted record, trained anew with its own parameters, seed and rounds.

    Every record has a value for each round, split, subset and metric; it is null where the metric is undefined
    or the fit failed.
    """
    runs = logged_boosted_runs(spark, base_dir)
    metrics = (*METRICS, "kldiv")
    found, _ = search.boosted_curves(spark, dataset_jobs.examples(spark, base_dir), runs, SEARCH_ROUNDS, curve_metrics=metrics)
    rows = spark.createDataFrame([(i, r["row_pos"], r["name"], r["experiment_id"], r["params"]["seed"], r["rounds"])
                                  for i, r in enumerate(runs)],
                                 "run int, row_pos long, name string, experiment_id long, seed long, rounds int")
    pairs = F.array(*[F.struct(F.lit(split).alias("split"), F.lit(subset).alias("subset"))
                      for split in SPLITS for subset in SUBSETS if split >= 0 or subset != "dev"])
    places = (rows.select("*", F.inline(pairs)).withColumn("metric", F.explode(F.lit(list(metrics))))
              .withColumn("iteration", F.explode(F.sequence(F.lit(1), F.col("rounds")))))
    return (places.join(found, ["run", "split", "subset", "metric", "iteration"], "left")
            .select("row_pos", "name", "experiment_id", "seed", "split", "subset", "metric", "iteration", "value"))


def replay_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-evaluate every boosted record with its own parameters and rounds, keeping name, id and seed."""
    runs = logged_boosted_runs(spark, base_dir)
    examples = dataset_jobs.examples(spark, base_dir)
    return _write_log(spark, search.boosted_run_records(spark, examples, runs, SEARCH_ROUNDS), "replay-boosting")


def coordinate_search(spark: SparkSession, base_dir: str, n: int = 5, rounds: int = SEARCH_ROUNDS) -> DataFrame:
    """Sweep each of the 21 parameters around the first anchor record, fit and log every trial."""
    table = dataset_jobs.coordinate_trial_table(spark, base_dir, n=n).orderBy("experiment_id").collect()
    runs = []
    for r in table:
        d = r.asDict()
        p = {k[len("param_"):]: v for k, v in d.items() if k.startswith("param_") and v is not None
             and not (isinstance(v, float) and math.isnan(v))}
        runs.append({"name": "replay-anchor-sweep", "experiment_id": d["experiment_id"], "params": p})
    examples = dataset_jobs.examples(spark, base_dir)
    return _write_log(spark, search.boosted_run_records(spark, examples, runs, rounds), "coordinate-search")


def fit_regularized_boosting(spark: SparkSession, base_dir: str, rounds: int = 3) -> DataFrame:
    """The second-order booster on the whole training part: every node of every tree."""
    params = {"learning_rate": 0.1, "num_leaves": 16, "max_depth": 6, "min_data_in_leaf": 40, "lambda_l1": 0.1,
              "lambda_l2": 1.0, "min_gain_to_split": 0.01, "max_delta_step": 2.0, "max_cat_to_onehot": 4,
              "max_cat_threshold": 8, "min_data_per_group": 50, "cat_smooth": 10.0, "cat_l2": 10.0,
              "bagging_fraction": 0.8, "bagging_freq": 1, "feature_fraction": 0.9, "seed": 7, "max_bin": 63,
              "is_unbalance": True}
    _, trees, _ = boosting.fit_regularized_boosting(spark, dataset_jobs.examples(spark, base_dir),
                                                    [{"model": 0, "split": -1, "params": params}], rounds)
    return trees.drop("model")


def bin_features(spark: SparkSession, base_dir: str, max_bin: int = 255, min_data_in_bin: int = 3,
                 sample_cnt: int = 200000, seed: int = 0) -> DataFrame:
    """Quantile bins of each numeric feature for the whole fit, with training rows per bin."""
    examples = dataset_jobs.examples(spark, base_dir)
    model = {"model": 0, "split": -1, "settings": boosting.settings(
        {"max_bin": max_bin, "min_data_in_bin": min_data_in_bin, "bin_construct_sample_cnt": sample_cnt, "seed": seed})}
    edges = boosting.bin_edges(examples, [model], boosting.NUMERIC_COLUMNS)
    return boosting.bin_table(examples.where(~F.col("is_validation")),
                              {c: edges[(0, c)] for c in boosting.NUMERIC_COLUMNS})


def bagging_masks(spark: SparkSession, base_dir: str, rounds: int = 6, bagging_fraction: float = 0.8,
                  bagging_freq: int = 2, feature_fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """Rows in each round's bag (training part) and the features each tree may use."""
    train = dataset_jobs.examples(spark, base_dir).where(~F.col("is_validation"))
    return boosting.bagging_table(train, rounds, bagging_fraction, bagging_freq, feature_fraction, seed)
