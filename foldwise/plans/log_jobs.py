"""Jobs over the experiment log: reshaping, summaries, audits and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import (
    POSITION_COLUMN, SEED_COLUMNS, curve_columns, nan_to_null, param_columns, space_of, trial_id,
)
from foldwise.operators import columns as cols_ops
from foldwise.operators import curves, ranking, records, summary
from foldwise.session import work_path
from foldwise.sources import logs as log_files
from foldwise.sources.logs import read_log
from foldwise.sources.results import read_results, write_parts, write_table
from foldwise.sources.tables import read_table

SUMMARY_COLUMNS = ["name", "experiment_id", "iteration", "subset", "metric", "statistic", "value", "cnt"]


def load_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, f"{base_dir.rstrip('/')}/run_log.parquet")


def stored_summary(spark: SparkSession, base_dir: str, exclude: str | None = None) -> DataFrame:
    """Summarize the log and store the wide summary (scalars merged by minimum)."""
    wide = summary.summarize_wide(load_log(spark, base_dir), exclude=exclude)
    path = write_table(wide, work_path(spark, "summary") + "/run_log.parquet")
    return spark.read.parquet(path)


APPENDED_COLUMNS = ["name", "experiment_id", "timestamp", "success", "param_seed", "whole_validation_auc"]


def append_log(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Append the run log's records as one batch to a JSON log and read the batch back.

    ``target`` is the log folder to append to (a new one under the work folder
    by default).  The batch is read back with its own schema, so every field,
    null or not, keeps its type.
    """
    batch = load_log(spark, base_dir).drop(POSITION_COLUMN)
    written = log_files.append_log(batch, target or work_path(spark, "appended-log"))
    schema = T.StructType([T.StructField(f.name, T.TimestampNTZType()) if f.name == "timestamp" else f
                           for f in batch.schema.fields])
    order = [f.name for f in schema.fields if f.name != "timestamp"]
    schema = T.StructType([schema[c] for c in order[:2]] + [schema["timestamp"]] + [schema[c] for c in order[2:]])
    back = (spark.read.schema(schema).option("allowNonNumericNumbers", True)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(written))
    return back.select(*APPENDED_COLUMNS)


def summarize_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trial and round: mean, min and max of every metric, with the run count."""
    return summary.summary_long(stored_summary(spark, base_dir)).select(*SUMMARY_COLUMNS)


def summarize_log_in_parts(spark: SparkSession, base_dir: str, chunksize: int = 1000) -> DataFrame:
    """Store mergeable summaries of chunks of the log, then merge them."""
    parts = summary.summarize_parts(load_log(spark, base_dir), chunksize=chunksize)
    path = write_parts(parts, work_path(spark, "summary-parts"))
    merged = summary.merge_summaries(spark.read.parquet(path))
    return summary.summary_long(merged).select(*SUMMARY_COLUMNS)


def fold_table(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    return curves.unfold_iterations(load_log(spark, base_dir), extra=extra)


def unfold_iterations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per successful run, split and round with every subset's metrics."""
    return fold_table(spark, base_dir)


def load_fold_table(spark: SparkSession, base_dir: str, chunksize: int = 100, n_chunks: int = 3) -> DataFrame:
    """The fold table of the first ``n_chunks`` chunks of the log, uninformative columns dropped."""
    log = load_log(spark, base_dir).where(F.col(POSITION_COLUMN) < F.lit(chunksize * n_chunks))
    table = curves.unfold_iterations(log)
    keys = [POSITION_COLUMN, "name", "experiment_id", "seed", "split", "iteration"]
    metrics = ["dev_auc", "validation_auc", "train_auc"]
    table = table.select(*keys, *metrics)
    kept = {r["column_name"] for r in cols_ops.drop_uninformative_columns(table, keep=keys).collect()}
    return table.select(*[c for c in keys + metrics if c in kept or c in keys])


def explode_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.explode_curves(load_log(spark, base_dir))


def pack_run_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curves rebuilt from the long table, one array per record and curve."""
    return curves.pack_run_records(curves.explode_curves(load_log(spark, base_dir)))


def peak_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.peak_iteration(load_log(spark, base_dir))


def normalize_metric_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.normalize_metric_names(load_log(spark, base_dir))


def exclude_columns(spark: SparkSession, base_dir: str, pattern: str | None = "map_") -> DataFrame:
    """Log columns left after dropping those matching ``pattern``, with their position."""
    names = [c for c in spark.read.parquet(f"{base_dir.rstrip('/')}/run_log.parquet").columns]
    rows = cols_ops.kept_column_names(names, pattern)
    return spark.createDataFrame(rows, "column_name string, ordinal int")


def drop_uninformative_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    log = load_log(spark, base_dir)
    return cols_ops.drop_uninformative_columns(log, keep=("name", "experiment_id"))


def unclassified_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return cols_ops.unclassified_parameters(load_log(spark, base_dir), read_table(spark, base_dir, "parameter_classes"))


def extract_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.extract_parameters(load_log(spark, base_dir))


def log_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.log_profile(load_log(spark, base_dir))


def union_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log cut into its two model families and stacked back by column name."""
    boosted, others = records.split_by_model_family(load_log(spark, base_dir))
    return records.union_results([boosted, others]).select(
        POSITION_COLUMN, "name", "param_seed", "param_learning_rate", "param_clf__c", "success")


def validate_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record checked; unusable records are written whole to a quarantine table."""
    checked = records.record_checks(load_log(spark, base_dir))
    out = work_path(spark, "validated")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    verdicts = checked.select(POSITION_COLUMN, "name", F.col("experiment_id").cast("long").alias("experiment_id"),
                              "timestamp", "valid", "reason")
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    return spark.read.parquet(f"{out}/verdicts")


def deduplicate_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the log with each repeated record once; list the kept records."""
    clean = records.deduplicate_log(load_log(spark, base_dir))
    path = write_table(clean, work_path(spark, "deduplicated") + "/run_log.parquet")
    return spark.read.parquet(path).select(POSITION_COLUMN, "name", "experiment_id", "timestamp", "copies")


def stale_success_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.stale_success_audit(load_log(spark, base_dir))


def late_records(spark: SparkSession, base_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    return records.late_records(load_log(spark, base_dir), threshold_seconds)


def failure_rate_by_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.failure_rate_by_space(load_log(spark, base_dir))


def seed_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.seed_spread(load_log(spark, base_dir))


def overfit_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.overfit_gap(load_log(spark, base_dir))


def best_iteration_per_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.best_iteration_per_fold(fold_table(spark, base_dir)).select(
        "name", "experiment_id", "seed", "split", "iteration", POSITION_COLUMN,
        "dev_auc", "validation_auc", "train_auc")


def fold_stability_report(spark: SparkSession, base_dir: str, floor: float = 0.75, n: int = 10) -> DataFrame:
    return ranking.fold_stability_report(fold_table(spark, base_dir), floor, n)


def curves_for_runs(spark: SparkSession, base_dir: str, floor: float = 0.75, n: int = 10) -> DataFrame:
    """Fold rows of the most unstable runs."""
    table = fold_table(spark, base_dir)
    runs = ranking.fold_stability_report(table, floor, n)
    return ranking.curves_for_runs(table, runs)


def pivot_fold_curves(spark: SparkSession, base_dir: str, metric: str = "dev_auc") -> DataFrame:
    return ranking.pivot_fold_curves(fold_table(spark, base_dir), metric)


def density_grid(spark: SparkSession, base_dir: str, width: int = 40, height: int = 30) -> DataFrame:
    """Counts of fold points on a log learning-rate by dev-AUC grid."""
    table = fold_table(spark, base_dir, extra=("param_learning_rate",)).where(F.col("split") >= 0)
    return ranking.density_grid(table, "param_learning_rate", "dev_auc", width, height, x_log=True)


def density_window(spark: SparkSession, base_dir: str, space: str = "focused") -> DataFrame:
    """Counts of fold points by dev AUC and each parameter, in windows as wide as the parameters' ranges in ``space``."""
    declared = read_table(spark, base_dir, "search_space").where((F.col("space") == space) & (F.col("kind") != "choice")
                                                                 & (F.col("parameter") != "seed")).dropna(subset=["low", "high"])
    windows = [r.asDict() for r in declared.distinct().collect()]
    table = fold_table(spark, base_dir).where(F.col("split") >= 0)
    return ranking.density_windows(table, load_log(spark, base_dir), windows)


def export_fold_table(spark: SparkSession, base_dir: str, exclude: str = "train|map") -> DataFrame:
    """Store the fold table with each run's parameters and without the log columns that match ``exclude``.

    Columns that are null or constant throughout are left out of the stored table and added again when it is read.
    """
    log = cols_ops.exclude_columns(load_log(spark, base_dir), exclude)
    extra = [c for c in param_columns(log) if c not in SEED_COLUMNS]
    metrics = [f"{c.subset}_{c.metric}" for c in curve_columns(log)]
    table = curves.unfold_iterations(log, extra=extra)
    keys = [POSITION_COLUMN, "name", "experiment_id", "seed", "split", "iteration"]
    values = [c for c in curves.fold_table_columns() if c in metrics] + extra
    table = table.select(*keys, *[nan_to_null(F.col(c)).alias(c) if table.schema[c].dataType == T.DoubleType() else c for c in values])
    bounds = table.agg(F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{kind}_{c}") for c in values for kind, f in
                                                          (("low", F.min), ("high", F.max), ("n", F.count))]).first()
    same = {c: bounds[f"low_{c}"] for c in values
            if bounds[f"n_{c}"] in (0, bounds["rows"]) and bounds[f"low_{c}"] == bounds[f"high_{c}"]}
    path = write_table(table.drop(*same), work_path(spark, "fold-table"))
    return spark.read.parquet(path).select(*keys, *[
        F.lit(same[c]).cast(table.schema[c].dataType).alias(c) if c in same else c for c in values])


def top_mean_dev_auc(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return ranking.top_rows(stored_summary(spark, base_dir), "mean_dev_auc", n).select(
        "name", "experiment_id", "iteration", "mean_dev_auc", "cnt")


def top_min_dev_auc(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return ranking.top_rows(stored_summary(spark, base_dir), "min_dev_auc", n).select(
        "name", "experiment_id", "iteration", "min_dev_auc", "mean_dev_auc", "cnt")


def top_min_whole_validation_auc(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    wide = stored_summary(spark, base_dir)
    return ranking.top_rows(wide, "min_whole_validation_auc", n).select(
        "name", "experiment_id", "iteration", "min_whole_validation_auc", "mean_dev_auc", "cnt")


def rank_results(spark: SparkSession, base_dir: str, predicate: str | None = None, n: int = 20) -> DataFrame:
    """Pool stored summaries, tag rows by source file and rank by mean dev AUC."""
    stored = work_path(spark, "results") + "/run_log.parquet"
    write_table(summary.summarize_wide(load_log(spark, base_dir)), stored)
    pooled = read_results(spark, [stored], predicate)
    return (pooled.orderBy(F.col("mean_dev_auc").desc_nulls_last(), "name", "experiment_id", "iteration", "file")
            .limit(n).select("file", "name", "experiment_id", "iteration", "mean_dev_auc", "cnt"))


def best_trial_per_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.best_trial_per_space(stored_summary(spark, base_dir))


def parameter_rank_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.parameter_rank_correlation(stored_summary(spark, base_dir), load_log(spark, base_dir))


def approx_metric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.approx_metric_quantiles(load_log(spark, base_dir))


def approx_distinct_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.approx_distinct_runs(load_log(spark, base_dir))


def worst_case_leaderboards(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The best trials and rounds by worst fold and by worst holdout result, over one stored summary per space."""
    log = load_log(spark, base_dir)
    log = log.withColumn("experiment_id", trial_id(log)).withColumn("file", space_of(F.col("name")))
    wide = summary.summarize_wide(log, keys=("file",) + summary.SUMMARY_KEYS)
    path = write_parts(wide, work_path(spark, "summaries-by-space"), "file")
    pooled = spark.read.parquet(path).withColumn("file", F.col("file").cast("string"))
    boards = []
    for ranked in ("min_dev_auc", "min_whole_validation_auc"):
        top = ranking.top_rows(pooled, ranked, n)
        order = Window.orderBy(F.col(ranked).desc_nulls_last(), "name", "experiment_id", "iteration")
        boards.append(top.select(F.lit(ranked).alias("ranking"), F.row_number().over(order).alias("rank"), "file", "name",
                                 "experiment_id", "iteration", F.col(ranked).alias("value"), "mean_dev_auc", "cnt"))
    return boards[0].unionByName(boards[1])


def selection_bias_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the untouched holdout says about choosing each trial's round by its mean dev AUC."""
    return ranking.selection_bias(stored_summary(spark, base_dir))


def replay_boosting_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many boosting rounds a replay of each logged boosted record has to train."""
    return records.replay_rounds(load_log(spark, base_dir))
