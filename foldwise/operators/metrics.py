"""Evaluation metrics of scored rows, per model, split, round and subset.

Scored rows first lose exact repeats and rows without a label or a finite
score.  Deduplication shuffles on the full row key (``customerID``
included), so a hot group spreads over all tasks; the metric aggregations
after it combine partially on the map side.

Exact AUC never sorts a large group in one task: scores collapse to distinct
values with their class counts, a large group's values are cut into ranges
at approximate quantiles (so bunched scores still spread out), the negatives
below each range come from a small per-range table, and only the distinct
scores inside one range are sorted together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.prefix import sums_below, weight_below
from foldwise.session import work_path
from foldwise.sources.results import write_table

GROUP = ("model_id", "split", "iteration", "subset")
ROW_KEY = ("customerID",) + GROUP
EPS = 1e-15
EVAL_AT = (10, 100, 1000)


def clean_predictions(pred: DataFrame, row_key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Drop exact repeats (rows equal in their key are copies) and unusable rows."""
    return (pred.dropDuplicates(list(row_key))
            .where(F.col("label").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")))


def _clipped() -> F.Column:
    return F.least(F.greatest(F.col("score"), F.lit(EPS)), F.lit(1 - EPS))


def _log_loss_term() -> F.Column:
    p, y = _clipped(), F.col("label").cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def _kl_term() -> F.Column:
    p, y = _clipped(), F.col("label").cast("double")
    pos = F.when(y > 0, y * F.log(y / p)).otherwise(F.lit(0.0))
    neg = F.when(y < 1, (F.lit(1.0) - y) * F.log((F.lit(1.0) - y) / (F.lit(1.0) - p))).otherwise(F.lit(0.0))
    return pos + neg


def _error_term() -> F.Column:
    predicted = F.when(F.col("score") > F.lit(0.5), F.lit(1)).otherwise(F.lit(0))
    return F.when(predicted != F.col("label"), F.lit(1.0)).otherwise(F.lit(0.0))


def pointwise_metrics(clean: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Row count, log loss, error rate and KL divergence per group, in one aggregation."""
    return clean.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(_log_loss_term()).alias("binary_logloss"),
                                     F.avg(_error_term()).alias("binary_error"),
                                     F.avg(_kl_term()).alias("kldiv"))


def log_loss(clean: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    return clean.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(_log_loss_term()).alias("value"))


def binary_error(clean: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    return clean.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(_error_term()).alias("value"))


def kl_divergence(clean: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    return clean.groupBy(*group).agg(F.avg(_kl_term()).alias("value"))


def _score_counts(clean: DataFrame, group: Sequence[str], score: F.Column) -> DataFrame:
    pos = F.when(F.col("label") == 1, F.lit(1)).otherwise(F.lit(0))
    return (clean.groupBy(*group, score.alias("_s"))
            .agg(F.sum(pos).cast("long").alias("_pos"), F.sum(F.lit(1) - pos).cast("long").alias("_neg")))


def _auc_from_counts(counts: DataFrame, group: Sequence[str], range_rows: int, pieces: int,
                     max_group_values: int | None = None) -> DataFrame:
    """AUC from distinct score values with class counts, ranges sorted one by one."""
    joined = weight_below(counts, group, "_s", "_neg", "_neg_below", range_rows=range_rows, pieces=pieces,
                          max_group_values=max_group_values)
    return _auc_from_below(joined, group)


def _auc_from_below(joined: DataFrame, group: Sequence[str]) -> DataFrame:
    """AUC from distinct score values with class counts and the negatives below each value."""
    wins = F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))
    agg = joined.groupBy(*group).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                     F.sum(wins).alias("_wins"))
    value = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*group, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"), value.cast("double").alias("value"))


def roc_auc(clean: DataFrame, group: Sequence[str] = GROUP, range_rows: int = 100_000,
            pieces: int = 1024) -> DataFrame:
    """Exact area under the ROC curve; ties count one half, one-class groups get NULL."""
    return _auc_from_counts(_score_counts(clean, group, F.col("score")), group, range_rows, pieces)


def approx_roc_auc(clean: DataFrame, group: Sequence[str] = GROUP, resolution: float = 1e-5,
                   tolerance: float = 0.005, range_rows: int = 100_000, pieces: int = 1024) -> DataFrame:
    """AUC from scores rounded down to ``resolution``, with an exact fallback.

    Rounding makes each group a histogram of at most ``1/resolution`` cells,
    so the work is bounded whatever the group size.  Pairs inside a cell whose
    scores differ are the only source of error, at most half their share of
    all pairs; cells holding a single score value are exact ties.  Groups
    whose bound exceeds ``tolerance`` are recomputed exactly, so every group
    meets the bound.
    """
    cell = F.floor(F.col("score") / F.lit(resolution))
    pos = F.when(F.col("label") == 1, F.lit(1)).otherwise(F.lit(0))
    cells = (clean.groupBy(*group, cell.alias("_c"))
             .agg(F.sum(pos).cast("long").alias("_pos"), F.sum(F.lit(1) - pos).cast("long").alias("_neg"),
                  (F.min("score") < F.max("score")).alias("_mixed")))
    risk = F.when(F.col("_mixed"), F.col("_pos").cast("double") * F.col("_neg").cast("double")).otherwise(F.lit(0.0))
    bound = (cells.groupBy(*group).agg(F.sum(risk).alias("_risk"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
             .select(*group, (F.col("_risk") / F.lit(2.0) / F.greatest(F.col("_p") * F.col("_n"), F.lit(1))).alias("_bound")))
    scaled = cells.select(*group, (F.col("_c") * F.lit(resolution)).alias("_s"), "_pos", "_neg")
    # Scores are probabilities, so a group has at most 1/resolution + 1 cells (the
    # totals stay exact even if a score strays outside [0, 1]).
    cells_bound = int(math.ceil(1.0 / resolution)) + 1
    approx = _auc_from_counts(scaled, group, max(range_rows, cells_bound), pieces, max_group_values=cells_bound)
    approx = approx.join(bound, list(group))
    ok = approx.where(F.col("_bound") <= F.lit(tolerance)).drop("_bound")
    uncertain = approx.where(F.col("_bound") > F.lit(tolerance)).select(*group)
    exact = roc_auc(clean.join(uncertain, list(group), "left_semi"), group, range_rows, pieces)
    return ok.unionByName(exact)


def average_precision_at_k(clean: DataFrame, group: Sequence[str] = GROUP, ks: Sequence[int] = EVAL_AT,
                           tie_key: str = "customerID") -> DataFrame:
    """Average precision over the top ``k`` rows, ranked by score then ``tie_key``.

    The sum of precision at each positive within the top ``k`` is divided by
    ``min(k, P)``; a group without positives gets 1.  The rank filter runs as
    a group limit before and after the shuffle, so each task ships at most
    ``max(ks)`` rows per group.
    """
    top_k = max(ks)
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), F.col(tie_key).asc())
    top = clean.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.lit(top_k))
    hit = F.when(F.col("label") == 1, F.lit(1)).otherwise(F.lit(0))
    running = Window.partitionBy(*group).orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    top = top.select(*group, "_rank", hit.alias("_hit")).withColumn("_cum", F.sum("_hit").over(running))
    prec = F.when(F.col("_hit") == 1, F.col("_cum") / F.col("_rank")).otherwise(F.lit(0.0))
    sums = top.groupBy(*group).agg(*[F.sum(F.when(F.col("_rank") <= F.lit(k), prec).otherwise(F.lit(0.0))).alias(f"_s{k}")
                                     for k in ks])
    positives = clean.groupBy(*group).agg(F.sum(hit).alias("_P"))
    joined = sums.join(positives, list(group))
    entries = [F.struct(F.lit(f"map_{k}").alias("metric"),
                        F.when(F.col("_P") == 0, F.lit(1.0))
                        .otherwise(F.col(f"_s{k}") / F.least(F.lit(k), F.col("_P"))).alias("value"))
               for k in ks]
    return joined.select(*group, F.inline(F.array(*entries)))


def with_placement(rows: DataFrame, group: Sequence[str], score: str, out: str) -> DataFrame:
    """Add ``out``: the share of the other class that a row's score is on the right side of, ties counting half."""
    positive = F.when(F.col("label") == 1, F.lit(1)).otherwise(F.lit(0))
    counts = rows.groupBy(*group, score).agg(F.sum(positive).alias("_p"), F.sum(1 - positive).alias("_q"))
    below = sums_below(counts, group, score, {"_p": "_p_below", "_q": "_q_below"})
    totals = below.groupBy(*group).agg(F.sum("_p").alias("_ps"), F.sum("_q").alias("_qs"))
    beaten = F.when(F.col("label") == 1, F.try_divide(F.col("_q_below") + F.col("_q") / 2, F.col("_qs"))).otherwise(
        F.try_divide(F.col("_ps") - F.col("_p_below") - F.col("_p") / 2, F.col("_ps")))
    return (rows.join(below, [*group, score]).join(totals, list(group)).withColumn(out, beaten)
            .drop("_p", "_q", "_q_below", "_p_below", "_ps", "_qs"))


def compare_models(clean: DataFrame, reference: int = 1) -> DataFrame:
    """AUC of every model, split and round beside the reference scorer's on the customers both scored.

    ``standard_error`` is that of the difference, from the customers' paired placements; null with fewer
    than two of a class.  The reference scores are those of the whole fit's last round.
    """
    group = ["model_id", "split", "iteration"]
    own = clean.where((F.col("model_id") == reference) & (F.col("split") == -1))
    last = own.agg(F.max("iteration")).first()[0]
    base = own.where(F.col("iteration").eqNullSafe(F.lit(last))).select("customerID", F.col("score").alias("reference_score"))
    is_reference = (F.col("model_id") == reference) & (F.col("split") == -1) & F.col("iteration").eqNullSafe(F.lit(last))
    rows = clean.where(~is_reference).select(*group, "customerID", "label", "score").join(base, "customerID")
    rows = clean.sparkSession.read.parquet(write_table(rows, work_path(clean.sparkSession, "shared-customers")))
    rows = with_placement(with_placement(rows, group, "score", "own"), group, "reference_score", "base")
    positive, d = F.col("label") == 1, F.col("own") - F.col("base")
    found = rows.groupBy(*group).agg(
        F.count_if(positive).alias("positives"), F.count_if(~positive).alias("negatives"),
        F.avg(F.when(positive, F.col("own"))).alias("auc"), F.avg(F.when(positive, F.col("base"))).alias("reference_auc"),
        F.var_samp(F.when(positive, d)).alias("_vp"), F.var_samp(F.when(~positive, d)).alias("_vq"))
    error = F.sqrt(F.try_divide("_vp", "positives") + F.try_divide("_vq", "negatives"))
    return found.withColumn("standard_error", F.when((F.col("positives") > 1) & (F.col("negatives") > 1), error)).drop("_vp", "_vq")


def segment_report(clean: DataFrame, customers: DataFrame, features: Sequence[str], group: Sequence[str] = GROUP) -> DataFrame:
    """Row count, positives, mean score and log loss per group and value of each customer feature; null is a value."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("string").alias("value")) for c in features])
    # There may be millions of customers, far too many to broadcast, which the planner takes for few.
    known = customers.dropDuplicates(["customerID"]).select("customerID", *[F.col(f"`{c}`") for c in features]).hint("merge")
    rows = clean.select(*group, "customerID", "label", "score", _log_loss_term().alias("_loss")).join(known, "customerID")
    return (rows.select(*group, "label", "score", "_loss", F.inline(values)).groupBy(*group, "feature", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"),
                 F.avg("score").alias("mean_score"), F.avg("_loss").alias("log_loss")))


def evaluate_predictions(clean: DataFrame, group: Sequence[str] = GROUP, ks: Sequence[int] = EVAL_AT) -> DataFrame:
    """All six metrics in one long table, one row per group and metric."""
    point = pointwise_metrics(clean, group)
    point_long = point.select(*group, F.inline(F.array(
        F.struct(F.lit("binary_logloss").alias("metric"), F.col("binary_logloss").alias("value")),
        F.struct(F.lit("binary_error").alias("metric"), F.col("binary_error").alias("value")))))
    auc = roc_auc(clean, group).select(*group, F.lit("auc").alias("metric"), "value")
    ap = average_precision_at_k(clean, group, ks)
    return point_long.unionByName(auc).unionByName(ap)


def score_quantiles(pred: DataFrame, group: Sequence[str] = ("model_id", "subset"),
                    quantiles: Sequence[float] = (0.01, 0.5, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles per group from a bounded-size sketch."""
    rows = pred.where(F.col("score").isNotNull() & ~F.isnan("score"))
    agg = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("score", list(quantiles), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_q").alias("value"))
    return agg.select(*group, "n", F.inline(pairs)).select(
        *group, F.col("quantile").cast("double").alias("quantile"), "n", F.col("value").cast("double").alias("value"))
