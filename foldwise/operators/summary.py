"""Summaries of the run log per trial and boosting round.

Per successful record and round ``i``: the fold statistics of every subset
(mean over the folds present; minimum and maximum for dev and validation)
and the whole model's values.  Per trial (``name``, ``experiment_id``) and
round: the mean of the record means, the extremes, ``cnt`` (records whose
curves reach round ``i``) and, for every scalar column, its minimum.

The wide summary also carries ``n_*``: how many record values each mean is
built from.  With it a summary of any cut of the log merges exactly into the
summary of the whole log (``merge_summaries``), which is what stored parts
and streaming batches rely on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import (
    LIST_PARAMETERS, METRICS, POSITION_COLUMN, curve_columns, nan_to_null,
    scalar_columns, successful, trial_id,
)
from foldwise.operators.columns import exclude_columns

TRIAL_KEYS = ("name", "experiment_id")
SUMMARY_KEYS = ("name", "experiment_id", "iteration")
WHOLE_SUBSETS = ("whole_train", "whole_validation")
EXTREME_SUBSETS = ("dev", "validation")


def _stat_plan(log: DataFrame):
    """(subset, metric) pairs present in the log, in subset then metric order."""
    specs = curve_columns(log)
    metrics = [m for m in METRICS if any(c.metric == m for c in specs)]
    metrics += sorted({c.metric for c in specs} - set(metrics))
    folds, whole = [], []
    for subset in ("train", "dev", "validation"):
        for m in metrics:
            names = [c.name for c in specs if c.split >= 0 and c.subset == subset and c.metric == m]
            if names:
                folds.append((subset, m, names))
    for subset in ("train", "validation"):
        for m in metrics:
            names = [c.name for c in specs if c.split < 0 and c.subset == subset and c.metric == m]
            if names:
                whole.append((f"whole_{subset}", m, names[0]))
    return folds, whole


def record_rounds(log: DataFrame, extremes: str = "folds", exclude: str | None = None) -> DataFrame:
    """One row per successful record and round with its fold statistics.

    ``extremes='folds'`` keeps each record's smallest and largest fold value,
    so the summary's min and max run over folds and seeds; ``'records'`` uses
    the fold mean, so they run over records only.
    """
    log = successful(log)
    log = exclude_columns(log, exclude)
    folds, whole = _stat_plan(log)
    curves = [c.name for c in curve_columns(log)]
    # One struct of values per round: no array survives the explode, so a round's row stays small.
    rounds = F.arrays_zip(*[F.coalesce(F.col(f"`{c}`"), F.array().cast("array<double>")).alias(c) for c in curves])
    scalars = [c for c in scalar_columns(log) if c not in (POSITION_COLUMN, "experiment_id") and c not in LIST_PARAMETERS]
    base = (log.select(trial_id(log).alias("experiment_id"), *[F.col(f"`{c}`") for c in scalars],
                       F.posexplode(rounds).alias("_at", "_round"))
            .withColumn("iteration", F.col("_at") + 1))
    stats = []
    for subset, metric, names in folds:
        vals = [nan_to_null(F.col("_round")[n]) for n in names]
        n = sum((F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for v in vals), F.lit(0))
        s = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
        mean = F.when(n > 0, s / n)
        stats.append(mean.alias(f"r_mean_{subset}_{metric}"))
        if subset in EXTREME_SUBSETS:
            if extremes == "folds":
                lo = F.least(*vals) if len(vals) > 1 else vals[0]
                hi = F.greatest(*vals) if len(vals) > 1 else vals[0]
            else:
                lo = hi = mean
            stats.append(lo.alias(f"r_min_{subset}_{metric}"))
            stats.append(hi.alias(f"r_max_{subset}_{metric}"))
    for subset, metric, name in whole:
        stats.append(nan_to_null(F.col("_round")[name]).alias(f"r_whole_{subset}_{metric}"))
    return base.select("experiment_id", "iteration", *[F.col(f"`{c}`") for c in scalars], *stats)


def summarize_wide(log: DataFrame, extremes: str = "folds", exclude: str | None = None,
                   keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """The wide summary: ``mean_*``, ``n_*``, ``min_*``, ``max_*``, ``cnt`` and scalar minima."""
    rounds = record_rounds(log, extremes, exclude)
    aggs = []
    other = []
    for c in rounds.columns:
        if c in keys or c == "iteration":
            continue
        if c.startswith("r_mean_"):
            stat = c[len("r_mean_"):]
            aggs += [F.avg(c).alias(f"mean_{stat}"), F.count(c).alias(f"n_{stat}")]
        elif c.startswith("r_min_"):
            aggs.append(F.min(c).alias(f"min_{c[len('r_min_'):]}"))
        elif c.startswith("r_max_"):
            aggs.append(F.max(c).alias(f"max_{c[len('r_max_'):]}"))
        elif c.startswith("r_whole_"):
            stat = c[len("r_whole_"):]
            aggs += [F.avg(c).alias(f"mean_{stat}"), F.count(c).alias(f"n_{stat}"),
                     F.min(c).alias(f"min_{stat}"), F.max(c).alias(f"max_{stat}")]
        else:
            other.append(c)
    aggs.append(F.count(F.lit(1)).alias("cnt"))
    aggs += [F.min(F.col(f"`{c}`")).alias(c) for c in other]
    group = list(keys) if "iteration" in keys else list(keys) + ["iteration"]
    return rounds.groupBy(*group).agg(*aggs)


def merge_summaries(parts: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Merge wide summaries of disjoint cuts of a log into one.

    Means are weighted by how many values each part's mean holds, so a part
    without a metric adds nothing to its divisor; extremes merge by min and
    max, ``cnt`` and ``n_*`` by sum, other columns by min.
    """
    aggs = []
    for c in parts.columns:
        if c in keys or c == "part":
            continue
        if c.startswith("mean_"):
            stat = c[len("mean_"):]
            aggs.append(F.try_divide(F.sum(F.col(c) * F.col(f"n_{stat}")), F.sum(f"n_{stat}")).alias(c))
        elif c.startswith("n_") or c == "cnt":
            aggs.append(F.sum(c).alias(c))
        elif c.startswith("max_"):
            aggs.append(F.max(c).alias(c))
        else:
            aggs.append(F.min(F.col(f"`{c}`")).alias(c))
    return parts.groupBy(*keys).agg(*aggs)


def summary_long(wide: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """One row per trial, round, subset, metric and statistic with a value."""
    entries = []
    for c in wide.columns:
        for stat in ("mean", "min", "max"):
            if not c.startswith(stat + "_"):
                continue
            rest = c[len(stat) + 1:]
            for subset in ("whole_train", "whole_validation", "train", "dev", "validation"):
                if rest.startswith(subset + "_"):
                    entries.append(F.struct(F.lit(subset).alias("subset"),
                                            F.lit(rest[len(subset) + 1:]).alias("metric"),
                                            F.lit(stat).alias("statistic"),
                                            F.col(c).cast("double").alias("value")))
                    break
    return (wide.select(*keys, "cnt", F.inline(F.array(*entries)))
            .where(F.col("value").isNotNull())
            .select(*keys, "subset", "metric", "statistic", "value", F.col("cnt").cast("long").alias("cnt")))


def summarize_parts(log: DataFrame, chunksize: int = 1000, extremes: str = "folds",
                    exclude: str | None = None) -> DataFrame:
    """Wide summaries of consecutive chunks of ``chunksize`` records, keyed by ``part``.

    Positions are taken in the whole log before cutting, so an id-less record
    keeps its position as its trial id.  All parts come out of one job.
    """
    positioned = log.withColumn("experiment_id", trial_id(log)).withColumn(
        "part", (F.col(POSITION_COLUMN) / F.lit(chunksize)).cast("long"))
    return summarize_wide(positioned, extremes, exclude, keys=("part",) + SUMMARY_KEYS)
