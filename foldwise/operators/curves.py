"""Reshaping the wide log: curve columns to long rows, fold tables and back.

All of these are generators over one record at a time (``inline``,
``posexplode``, array functions), so they run inside the scan's stage with
no shuffle; only ``pack_run_records`` regroups rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import (
    METRICS, N_FOLDS, POSITION_COLUMN, SUBSETS, curve_column_name, curve_columns,
    nan_to_null, nan_to_null_array, seed_column, successful,
)



def _empty() -> F.Column:
    return F.array().cast(T.ArrayType(T.DoubleType()))


def normalize_metric_names(log: DataFrame) -> DataFrame:
    """One row per curve column: its split (-1 for whole), subset and metric."""
    rows = [(c.name, c.split, c.subset, c.metric) for c in curve_columns(log)]
    schema = "column_name string, split int, subset string, metric string"
    return log.sparkSession.createDataFrame(rows, schema)


def explode_curves(log: DataFrame, keys: Sequence[str] = (POSITION_COLUMN, "name", "experiment_id"),
                   only_successful: bool = True) -> DataFrame:
    """The long curve table: one row per record, curve column and round.

    ``iteration`` is the 1-based position in the curve; NaN becomes NULL and
    the row stays.
    """
    if only_successful:
        log = successful(log)
    specs = curve_columns(log)
    curves = F.array(*[
        F.struct(F.lit(c.split).alias("split"), F.lit(c.subset).alias("subset"),
                 F.lit(c.metric).alias("metric"), F.col(f"`{c.name}`").alias("curve"))
        for c in specs])
    long = (log.select(*keys, F.inline(curves))
            .where(F.col("curve").isNotNull())
            .select(*keys, "split", "subset", "metric", F.posexplode("curve").alias("pos", "value")))
    return long.select(*keys, "split", "subset", "metric",
                       (F.col("pos") + 1).cast("int").alias("iteration"),
                       nan_to_null(F.col("value")).alias("value"))


def pack_run_records(long: DataFrame, key: str = POSITION_COLUMN) -> DataFrame:
    """Inverse of ``explode_curves``: one array per record and curve column.

    Each group holds one curve (its rounds), so the collected list is as long
    as the curve and never grows with the log.
    """
    name = (F.when(F.col("split") < 0, F.lit("whole"))
            .otherwise(F.concat(F.lit("split"), F.col("split").cast("string"))))
    column_name = F.concat_ws("_", name, F.col("subset"), F.col("metric"))
    grouped = (long.groupBy(key, column_name.alias("column_name"))
               .agg(F.sort_array(F.collect_list(F.struct("iteration", "value"))).alias("_pts")))
    return grouped.select(key, "column_name", F.transform("_pts", lambda p: p["value"]).alias("values"))


def peak_iteration(log: DataFrame, keys: Sequence[str] = (POSITION_COLUMN,)) -> DataFrame:
    """First round at which each curve reaches its highest value (NaN ignored)."""
    log = successful(log)
    specs = curve_columns(log)
    curves = F.array(*[
        F.struct(F.lit(c.normalized_name).alias("column_name"),
                 nan_to_null_array(F.col(f"`{c.name}`")).alias("curve"))
        for c in specs])
    flat = log.select(*keys, F.inline(curves)).withColumn("value", F.array_max("curve"))
    return (flat.where(F.col("value").isNotNull())
            .select(*keys, "column_name",
                    F.array_position("curve", F.col("value")).cast("int").alias("iteration"),
                    "value"))


def fold_table_columns(metrics: Sequence[str] = METRICS) -> list[str]:
    return [f"{s}_{m}" for s in SUBSETS for m in metrics]


def unfold_iterations(log: DataFrame, extra: Sequence[str] = (), metrics: Sequence[str] = METRICS,
                      strict_whole: bool = False) -> DataFrame:
    """The fold table: one row per successful record, split and round.

    Split f (0..4) fills ``<subset>_<metric>`` from ``split<f>_*``; split -1
    fills train and validation from ``whole_*`` and has no dev.  A split's
    rounds run to its longest curve; a short or missing curve gives NULL.
    Split -1 appears when any whole curve is present, or, with
    ``strict_whole``, only when every whole curve of every metric is.
    """
    log = successful(log)
    present = {(c.split, c.subset, c.metric): c.name for c in curve_columns(log)}

    def curve(split: int, subset: str, metric: str):
        name = present.get((split, subset, metric))
        if name is None or (split < 0 and subset == "dev"):
            return _empty()
        return F.coalesce(nan_to_null_array(F.col(f"`{name}`")), _empty())

    splits = []
    for split in [-1] + list(range(N_FOLDS)):
        fields = [curve(split, s, m).alias(f"{s}_{m}") for s in SUBSETS for m in metrics]
        keep = F.lit(True)
        if split < 0 and strict_whole:
            whole = [present.get((-1, s, m)) for s in ("train", "validation") for m in metrics]
            keep = F.lit(False) if None in whole else F.lit(True)
            for name in whole:
                if name is not None:
                    keep = keep & F.col(f"`{name}`").isNotNull()
        splits.append(F.when(keep, F.struct(F.lit(split).alias("split"), *fields)))
    value_cols = fold_table_columns(metrics)
    base = log.select(POSITION_COLUMN, "name", F.col("experiment_id").cast("long").alias("experiment_id"),
                      seed_column(log).alias("seed"), *extra,
                      F.inline(F.filter(F.array(*splits), lambda s: s.isNotNull())))
    zipped = F.arrays_zip(*[F.col(c) for c in value_cols])
    rows = base.select(POSITION_COLUMN, "name", "experiment_id", "seed", *extra, "split",
                       F.posexplode(zipped).alias("pos", "_v"))
    return rows.select(POSITION_COLUMN, "name", "experiment_id", "seed", *extra,
                       F.col("split").cast("int").alias("split"),
                       (F.col("pos") + 1).cast("int").alias("iteration"),
                       *[F.col("_v")[c].alias(c) for c in value_cols])


def last_fold_round(log: DataFrame) -> F.Column:
    """Largest round over a record's fold curves (splits 0..4)."""
    sizes = [F.when(F.col(f"`{c.name}`").isNotNull(), F.size(F.col(f"`{c.name}`")))
             for c in curve_columns(log) if c.split >= 0]
    return F.array_max(F.array(*sizes)) if sizes else F.lit(None).cast("int")


def fold_value_at(log: DataFrame, split: int, subset: str, metric: str, iteration: F.Column) -> F.Column:
    """The value of one fold curve at a 1-based round, NULL when absent or NaN."""
    for c in curve_columns(log):
        if (c.split, c.subset, c.metric) == (split, subset, metric):
            return nan_to_null(F.get(F.col(f"`{c.name}`"), iteration - 1))
    return F.lit(None).cast("double")


def curve_name(split: int, subset: str, metric: str) -> str:
    return curve_column_name(split, subset, metric)
