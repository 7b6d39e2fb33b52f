"""The labelled modelling table: stratified holdout and stratified folds.

Rows are ordered within their class by a keyed draw ``u(seed, key)``.  The
first ``quota`` rows of each class form the holdout, the rest are dealt to
folds in turn, so fold sizes within a class differ by at most one.  Quotas
share ``ceil(n / 5)`` holdout rows among classes by largest remainder.

Ranks are exact without sorting a class in one task: the draw is cut into
``buckets`` equal ranges, a small table of per-range counts gives each
range's offset, and rows are ranked within their range only.  The draw is
uniform, so ranges are balanced even when one class dominates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.draws import keyed_uniform

SPLITS = (-1, 0, 1, 2, 3, 4)


def label_and_features(raw: DataFrame, target: str = "Churn", positive: str = "Yes",
                       drop: Sequence[str] = ("tenure", "TotalCharges")) -> DataFrame:
    """``label`` is 1 exactly when the target equals ``positive``; target and ``drop`` go."""
    coerced = raw
    if "TotalCharges" in raw.columns:
        coerced = raw.withColumn("TotalCharges", F.col("TotalCharges").try_cast("double"))
    label = F.col(target).eqNullSafe(F.lit(positive)).cast("int").alias("label")
    keep = [c for c in coerced.columns if c != target and c not in drop]
    return coerced.select(*keep, label)


def bucketed_rank(df: DataFrame, group: str, draw: str, key: str, buckets: int) -> DataFrame:
    """0-based rank of each row within ``group`` by ``(draw, key)``."""
    b = F.least(F.floor(F.col(draw) * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    df = df.withColumn("_b", b)
    counts = df.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per class and range: bounded by buckets times classes.
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = Window.partitionBy(group, "_b").orderBy(draw, key)
    ranked = df.withColumn("_in", F.row_number().over(within) - 1)
    return (ranked.join(F.broadcast(offsets), [group, "_b"])
            .withColumn("_rank", (F.col("_off") + F.col("_in")).cast("long")).drop("_b", "_off", "_in"))


def holdout_quotas(class_counts: DataFrame, label: str = "label", share_num: int = 1, share_den: int = 5) -> DataFrame:
    """Holdout size per class: floor or ceiling of the share, ``ceil(share * n)`` in total.

    The table has one row per class, so its windows run on a handful of rows.
    """
    all_rows = Window.partitionBy()
    c = class_counts.withColumn("_total", F.sum("_count").over(all_rows))
    c = (c.withColumn("_base", F.floor(F.col("_count") * share_num / share_den).cast("long"))
         .withColumn("_rem", F.col("_count") * share_num - F.col("_base") * share_den))
    target = F.ceil(F.col("_total") * share_num / share_den)
    c = c.withColumn("_extra", target - F.sum("_base").over(all_rows))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc_nulls_last())
    c = c.withColumn("_pick", F.row_number().over(order))
    quota = F.col("_base") + F.when((F.col("_pick") <= F.col("_extra")) & (F.col("_rem") > 0), 1).otherwise(0)
    return c.select(label, "_count", quota.cast("long").alias("_quota"))


def prepare_examples(raw: DataFrame, seed: int = 834936, key: str = "customerID", n_folds: int = 5,
                     buckets: int = 65_536, target: str = "Churn") -> DataFrame:
    """Deduplicated, labelled rows with ``is_validation`` and ``fold`` (NULL on the holdout)."""
    rows = label_and_features(raw.dropDuplicates([key]), target=target)
    cols = rows.columns
    drawn = rows.withColumn("_u", keyed_uniform(f"holdout:{seed}", F.col(key)))
    ranked = bucketed_rank(drawn, "label", "_u", key, buckets)
    counts = ranked.groupBy("label").agg(F.count(F.lit(1)).alias("_count"))
    quotas = holdout_quotas(counts)
    joined = ranked.join(F.broadcast(quotas), "label")
    is_val = F.col("_rank") < F.col("_quota")
    fold = F.when(~is_val, ((F.col("_rank") - F.col("_quota")) % n_folds).cast("int"))
    return joined.select(*cols, is_val.alias("is_validation"), fold.alias("fold"))


def role(split: F.Column) -> F.Column:
    """A row's subset in the fit of ``split``: validation, dev (its fold) or train."""
    return (F.when(F.col("is_validation"), F.lit("validation"))
            .when((split >= 0) & (F.col("fold") == split), F.lit("dev"))
            .otherwise(F.lit("train")))


def expand_fold_roles(examples: DataFrame, key: str = "customerID", splits: Sequence[int] = SPLITS,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Six rows per example: its subset in each fold fit and the whole fit."""
    exploded = examples.select(key, "is_validation", "fold", *carry,
                               F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"))
    return exploded.select(key, F.col("split").cast("int").alias("split"), role(F.col("split")).alias("subset"), *carry)
