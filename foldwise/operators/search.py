"""Cross-validation and searches: fits per fold, per-round curves, run records.

One run is one parameter set under one seed: five fold fits and a whole fit.
Each fit is a distributed MLlib job; fits of different runs are submitted
from a small thread pool so they share the cluster.  Scores never reach the
driver: they are reduced to metrics in the same plan, and the metrics
(a few hundred values per run) are packed into one log record per run.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import METRICS, seed_column
from foldwise.operators import metrics as M
from foldwise.operators import boosting, models
from foldwise.operators.dataset import SPLITS, role
from foldwise.operators.features import assemble_features
from foldwise.operators.fit_metrics import metrics_of_fits
from foldwise.operators.logistic import LogisticFit, churn_probability, fit_logistic
from foldwise.session import work_path
from foldwise.sources.logs import append_log, read_log
from foldwise.sources.results import write_table

FOLD_GROUP = ("split", "subset", "iteration")


def fit_data(examples: DataFrame, key: str = "customerID", splits: Sequence[int] = SPLITS) -> DataFrame:
    """Per example and fit: features learned on that fit's training rows, role and label."""
    return assemble_features(examples, key, splits=splits, carry=[role(F.col("split")).alias("subset"), "label"])


def split_metrics(scored: DataFrame, curve_metrics: Sequence[str], key: str = "customerID",
                  group: Sequence[str] = FOLD_GROUP) -> DataFrame:
    """Metrics of scored rows per split, subset and round (or ``group``), as a long table."""
    group = list(group)
    known = ("binary_logloss", "binary_error", "kldiv", "auc")
    if unknown := [m for m in curve_metrics if m not in known and not m.startswith("map_")]:
        raise ValueError(f"unknown metrics: {unknown}")
    out = []
    if single := [m for m in curve_metrics if m in known]:
        values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in single])
        out.append(metrics_of_fits(scored, group).select(*group, F.inline(values)))
    ks = [int(m.split("_")[1]) for m in curve_metrics if m.startswith("map_")]
    if ks:
        out.append(M.average_precision_at_k(scored, group, ks, tie_key=key))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def fit_splits(fit: Callable[[int], DataFrame], splits: Sequence[int], parallelism: int) -> list[DataFrame]:
    """Run ``fit`` for every split, the fits submitted together as concurrent Spark jobs.

    Each fit is distributed on its own; running them side by side fills the
    slots that one fit's narrow stages leave idle.  Results keep split order.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(splits)))) as pool:
        return list(pool.map(fit, splits))


def cross_validate_logistic(data: DataFrame, C: float = 1.0, class_weight: float = 2.0, fit_intercept: bool = True,
                            splits: Sequence[int] = SPLITS) -> DataFrame:
    """Six fits (five folds and the whole part), each scoring its own subsets.

    Returns (split, subset, iteration = 1, metric, value) for log loss, AUC and
    the error rate; the whole fit's rows come from the whole model.
    """
    params = {"clf__c": C, "clf__class_weight": class_weight, "clf__fit_intercept": fit_intercept}
    values, errors = logistic_curves(data, [{"params": params}], splits)
    if errors:
        raise ValueError(errors[0])
    return values.drop("run")


LOGISTIC_METRICS = ("binary_logloss", "auc", "binary_error")


def logistic_curves(data: DataFrame, runs: Sequence[Mapping], splits: Sequence[int] = SPLITS) -> tuple[DataFrame, dict[int, str]]:
    """Metrics of every run's fits, all fitted in the same passes over ``data``, and the errors of failing runs.

    Runs that differ in their random state or in limits of the solver only have the same optimum and share their fits.
    """
    used = ("clf__c", "clf__class_weight", "clf__fit_intercept")
    settings = [{k: run["params"][k] for k in used if run["params"].get(k) is not None} for run in runs]
    distinct: dict[tuple, int] = {}
    fit_of = [distinct.setdefault(run_name(own), len(distinct)) for own in settings]
    fits = [LogisticFit(C=float(own.get("clf__c", 1.0)), class_weight=float(own.get("clf__class_weight", 1.0)),
                        fit_intercept=bool(own.get("clf__fit_intercept", True)), split=split)
            for own in (settings[fit_of.index(i)] for i in range(len(distinct))) for split in splits]
    fit_logistic(data.where(F.col("subset") == "train"), fits)
    errors = {i // len(splits): fit.error for i, fit in enumerate(fits) if fit.error}
    scored = churn_probability(data, fits, ["split", "subset", "label"])
    scored = scored.withColumn("fit", F.floor(F.col("fit") / len(splits)).cast("int")).withColumn("iteration", F.lit(1))
    values = split_metrics(scored, LOGISTIC_METRICS, group=("fit", "split", "subset", "iteration"))
    return of_runs(values, fit_of, [1] * len(runs)), {i: errors[fit] for i, fit in enumerate(fit_of) if fit in errors}


def of_runs(values: DataFrame, fit_of: Sequence[int], rounds: Sequence[int]) -> DataFrame:
    """Give every run the metrics of its fit up to its own rounds, stored: packing reads the curve names and then the values."""
    spark = values.sparkSession
    members = spark.createDataFrame([(i, fit, n) for i, (fit, n) in enumerate(zip(fit_of, rounds))], "run int, fit int, rounds int")
    path = work_path(spark, "run-metrics")
    (values.join(F.broadcast(members), "fit").where("iteration <= rounds")  # one row per run
     .select("run", "split", "subset", "iteration", "metric", "value").write.parquet(path))
    return spark.read.parquet(path)


def cross_validate_boosting(data: DataFrame, params: Mapping, rounds: int = 5, splits: Sequence[int] = SPLITS,
                            curve_metrics: Sequence[str] = METRICS,
                            parallelism: int = len(SPLITS)) -> DataFrame:
    """Six boosted fits with per-round curves of every metric on every subset (17 pairs)."""
    def fit(s):
        rows = data.where(F.col("split") == s)
        model = models.fit_gbt(rows.where(F.col("subset") == "train"), params, rounds)
        return models.staged_scores(model, rows)
    scored = fit_splits(fit, splits, parallelism)
    union = scored[0]
    for d in scored[1:]:
        union = union.unionByName(d)
    # Metrics read the scores several times, and the trees are applied once.
    scores = union.select("customerID", *FOLD_GROUP, "label", "score")
    stored = union.sparkSession.read.parquet(write_table(scores, work_path(union.sparkSession, "staged-scores")))
    return split_metrics(stored, curve_metrics)


def curve_name(split: F.Column, subset: F.Column, metric: F.Column) -> F.Column:
    prefix = F.when(split < 0, F.lit("whole")).otherwise(F.concat(F.lit("split"), split.cast("string")))
    return F.concat_ws("_", prefix, subset, metric)


def pack_metrics(long: DataFrame, run_key: str = "run") -> DataFrame:
    """One row per run with one array column per curve, values in round order."""
    named = long.withColumn("column_name", curve_name(F.col("split"), F.col("subset"), F.col("metric")))
    curves = (named.groupBy(run_key, "column_name")
              .agg(F.sort_array(F.collect_list(F.struct("iteration", "value"))).alias("_p"))
              .withColumn("values", F.transform("_p", lambda p: p["value"])))
    # Curve names: splits times subsets times metrics, a few hundred at most.
    names = sorted(r[0] for r in curves.select("column_name").distinct().collect())
    if not names:
        return long.select(run_key).distinct()
    return curves.groupBy(run_key).pivot("column_name", names).agg(F.first("values"))


def _param_value(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def run_key(run: Mapping) -> tuple:
    """What tells a run from all others of a log."""
    seed = run["params"].get("seed", run["params"].get("clf__random_state"))
    return run["name"], run["experiment_id"], seed


def logged_runs(spark: SparkSession, log_path: str) -> set[tuple]:
    """``run_key`` of every run in a log that ``append_log`` writes; none if there is no log yet."""
    try:
        log = read_log(spark, log_path, fmt="json")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {tuple(r) for r in log.select("name", "experiment_id", seed_column(log)).collect()}


def logged_search(spark: SparkSession, log_path: str, runs: Sequence[Mapping],
                  curves: Callable[[Sequence[Mapping]], tuple[DataFrame, Mapping[int, str]]], parallelism: int = 4,
                  together: bool = False) -> None:
    """Fit the runs that the log lacks and append each one's record as soon as it is finished.

    A search that was stopped goes on where it was when it is started again with the same runs: whatever is in
    the log is not fitted again.  A run that fails is logged with its error, and the others go on.
    ``parallelism`` trials are under way at a time.  With ``together``, ``curves`` gets all their runs at once, so that they
    can share passes over the data, and the next trials start when these are logged.
    """
    done = logged_runs(spark, log_path)

    def log_run(run: Mapping, values: DataFrame, error: str | None = None) -> None:
        append_log(records_frame(spark, [run], values, {0: error} if error else {}), log_path)

    def finish(run: Mapping) -> None:
        try:
            values, errors = curves([run])
        except Exception as e:
            values, errors = spark.createDataFrame([], METRIC_SCHEMA), {0: f"{type(e).__name__}: {e}"}
        log_run(run, values, errors.get(0))

    trials: dict[tuple, list[Mapping]] = {}
    for run in runs:
        if run_key(run) not in done:
            trials.setdefault(run_key(run)[:2], []).append(run)
    waiting, width = list(trials.values()), max(1, parallelism)
    with ThreadPoolExecutor(max_workers=width) as pool:
        if not together:
            list(pool.map(lambda own: [finish(run) for run in own], waiting))
            return
        for at in range(0, len(waiting), width):
            own = [run for trial in waiting[at:at + width] for run in trial]
            try:
                values, errors = curves(own)
            except Exception:  # one of them may be at fault, so each is tried alone
                list(pool.map(finish, own))
                continue
            list(pool.map(lambda i: log_run(own[i], values.where(F.col("run") == i).withColumn("run", F.lit(0)), errors.get(i)),
                          range(len(own))))


METRIC_SCHEMA = "split int, subset string, iteration int, metric string, value double, run int"


def records_frame(spark: SparkSession, runs: Sequence[Mapping], long: DataFrame,
                  errors: Mapping[int, str]) -> DataFrame:
    """Log records: one row per run with its parameters and one array per curve.

    ``long`` holds the runs' metric values (run index, split, subset, round,
    metric, value) and is packed by Spark; only the run list itself, one row
    per run, is built on the driver.  A run fails when it raised (``errors``)
    or left no metric values.
    """
    # A run of which only some fits failed has failed.
    long = long.where(~F.col("run").isin(list(errors)))
    packed = pack_metrics(long).withColumn("_scored", F.lit(True))
    param_names = sorted({k for run in runs for k in run["params"]})
    fields = [T.StructField("run", T.IntegerType()), T.StructField("name", T.StringType()),
              T.StructField("experiment_id", T.LongType()), T.StructField("error", T.StringType())]
    types = {}
    for k in param_names:
        vals = [run["params"].get(k) for run in runs if run["params"].get(k) is not None]
        if all(isinstance(v, bool) for v in vals):
            types[k] = T.BooleanType()
        elif all(isinstance(v, int) and not isinstance(v, bool) for v in vals):
            types[k] = T.LongType()
        elif all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
            types[k] = T.DoubleType()
        elif all(isinstance(v, (list, tuple)) for v in vals):
            types[k] = T.ArrayType(T.StringType())
        else:
            types[k] = T.StringType()
        fields.append(T.StructField(f"param_{k}", types[k]))
    rows = []
    for i, run in enumerate(runs):
        vals = []
        for k in param_names:
            v = _param_value(run["params"].get(k))
            if v is not None and isinstance(types[k], T.DoubleType):
                v = float(v)
            if v is not None and isinstance(types[k], T.StringType):
                v = str(v)
            if v is not None and isinstance(types[k], T.ArrayType):
                v = [str(x) for x in v]
            vals.append(v)
        rows.append((i, run["name"], run.get("experiment_id"), errors.get(i), *vals))
    ident = spark.createDataFrame(rows, T.StructType(fields))
    joined = ident.join(packed, "run", "left")
    scored = F.col("_scored").isNotNull()
    success = (F.col("error").isNull() & scored).alias("success")
    error = F.when(F.col("error").isNull() & ~scored, F.lit("no scores")).otherwise(F.col("error")).alias("error")
    params = [f"param_{k}" for k in param_names]
    curves = [c for c in packed.columns if c not in ("run", "_scored")]
    return (joined.orderBy("run")
            .select("name", "experiment_id", success, error, *[F.col(f"`{c}`") for c in params + curves]))


def run_name(params: Mapping) -> tuple:
    """Equal for runs that train alike."""
    return tuple(sorted((k, str(v)) for k, v in params.items() if _param_value(v) is not None))


def boosted_curves(spark: SparkSession, examples: DataFrame, runs: Sequence[Mapping], rounds: int,
                   splits: Sequence[int] = SPLITS, curve_metrics: Sequence[str] = METRICS) -> tuple[DataFrame, dict[int, str]]:
    """Metrics per round of every run by the second-order booster, as a stored long table, and the errors of failing runs.

    A run that holds ``rounds`` trains for that many instead of ``rounds``.  Runs with equal parameters are
    trained once, for the longest of them, and the others take their part of its curves.
    """
    distinct: dict[tuple, int] = {}
    fit_of = [distinct.setdefault(run_name(run["params"]), len(distinct)) for run in runs]
    own = [run.get("rounds") or rounds for run in runs]
    longest = [max((n for f, n in zip(fit_of, own) if f == fit), default=0) for fit in range(len(distinct))]
    models = [{"model": fit * len(splits) + i, "split": split, "params": runs[fit_of.index(fit)]["params"], "rounds": longest[fit]}
              for fit in range(len(distinct)) for i, split in enumerate(splits)]
    scores, _, failed = boosting.fit_regularized_boosting(spark, examples, models, rounds)
    split_of = F.get(F.lit(list(splits)), F.col("model") % len(splits))
    scored = scores.withColumn("split", split_of).withColumn("fit", F.floor(F.col("model") / len(splits)).cast("int"))
    values = split_metrics(scored, curve_metrics, group=("fit", "split", "subset", "iteration"))
    errors = {model // len(splits): error for model, error in failed.items()}
    return of_runs(values, fit_of, own), {i: errors[fit] for i, fit in enumerate(fit_of) if fit in errors}


def boosted_run_records(spark: SparkSession, examples: DataFrame, runs: Sequence[Mapping], rounds: int,
                        splits: Sequence[int] = SPLITS, curve_metrics: Sequence[str] = METRICS) -> DataFrame:
    """Log records of runs cross-validated with the second-order booster; a failing run is logged with its error."""
    values, errors = boosted_curves(spark, examples, runs, rounds, splits, curve_metrics)
    return records_frame(spark, runs, values, errors)
