"""Jobs over scored rows (the ``predictions`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import metrics as M
from foldwise.sources.tables import CATEGORICAL_COLUMNS, read_table

G = list(M.GROUP)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.clean_predictions(read_table(spark, base_dir, "predictions"))


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.log_loss(_clean(spark, base_dir)).select(*G, "n", "value")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.roc_auc(_clean(spark, base_dir)).select(*G, "positives", "negatives", "value")


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.approx_roc_auc(_clean(spark, base_dir)).select(*G, "positives", "negatives", "value")


def binary_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.binary_error(_clean(spark, base_dir)).select(*G, "n", "value")


def average_precision_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.average_precision_at_k(_clean(spark, base_dir)).select(*G, "metric", "value")


def kl_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.kl_divergence(_clean(spark, base_dir)).select(*G, "value")


def evaluate_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.evaluate_predictions(_clean(spark, base_dir)).select(*G, "metric", "value")


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.score_quantiles(read_table(spark, base_dir, "predictions"))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's holdout AUC beside the reference scorer's, with the standard error of the difference."""
    return M.compare_models(_clean(spark, base_dir).where("subset = 'validation'")).select(
        "model_id", "split", "iteration", "positives", "negatives", "auc", "reference_auc", "standard_error")


def segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each model scores the customers of every segment."""
    return M.segment_report(_clean(spark, base_dir), read_table(spark, base_dir, "subscribers"), CATEGORICAL_COLUMNS)
