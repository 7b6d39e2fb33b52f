"""Features learned on the training rows of each fit and applied to every row.

Fit ``f`` (0..4) trains on the training part minus fold ``f``; fit -1 on the
whole training part.  Statistics are gathered once per fold (a tiny table)
and combined per fit, so the data is read once for all six fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.dataset import SPLITS
from foldwise.session import work_path
from foldwise.sources.results import write_table
from foldwise.sources.tables import CATEGORICAL_COLUMNS

NUMERIC_COLUMNS = ("MonthlyCharges", "SupportCalls", "PromoCredits")


def _split_table(examples: DataFrame, splits: Sequence[int]) -> DataFrame:
    return examples.select("*", F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"))


def max_abs_divisors(examples: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS,
                     splits: Sequence[int] = SPLITS) -> DataFrame:
    """Largest absolute training value of each numeric column, per fit (one row per fit)."""
    per_fold = (examples.where(~F.col("is_validation")).groupBy("fold")
                .agg(*[F.max(F.abs(F.col(c).cast("double"))).alias(c) for c in numeric]))
    fits = per_fold.select("*", F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"))
    fits = fits.where((F.col("split") < 0) | (F.col("fold") != F.col("split")))
    return fits.groupBy(F.col("split").cast("int").alias("split")).agg(*[F.max(c).alias(f"_d_{c}") for c in numeric])


def max_abs_scale(examples: DataFrame, key: str = "customerID", numeric: Sequence[str] = NUMERIC_COLUMNS,
                  splits: Sequence[int] = SPLITS) -> DataFrame:
    """Each numeric divided by its fit's divisor; a zero or missing divisor leaves it unchanged."""
    div = max_abs_divisors(examples, numeric, splits)
    rows = _split_table(examples.select(key, *numeric), splits).join(F.broadcast(div), "split")
    return rows.select(key, F.col("split").cast("int").alias("split"), *[_scaled(c).alias(c) for c in numeric])


def _scaled(column: str) -> F.Column:
    value, divisor = F.col(column).cast("double"), F.col(f"_d_{column}")
    return F.when(divisor.isNull() | (divisor == 0), value).otherwise(value / divisor)


def vocabularies(examples: DataFrame, categorical: Sequence[str] = CATEGORICAL_COLUMNS,
                 splits: Sequence[int] = SPLITS) -> DataFrame:
    """Per fit and column, the training categories in code-point order, NULL last, with slots."""
    long = (examples.where(~F.col("is_validation"))
            .select("fold", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                                               for c in categorical]))))
    per_fold = long.groupBy("fold", "column_name", "value").agg(F.lit(1).alias("_x"))
    fits = per_fold.select("*", F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"))
    fits = fits.where((F.col("split") < 0) | (F.col("fold") != F.col("split")))
    vocab = fits.select(F.col("split").cast("int").alias("split"), "column_name", "value").distinct()
    order = Window.partitionBy("split", "column_name").orderBy(F.col("value").asc_nulls_last())
    return vocab.withColumn("slot", (F.row_number().over(order) - 1).cast("int"))


def one_hot(examples: DataFrame, key: str = "customerID", categorical: Sequence[str] = CATEGORICAL_COLUMNS,
            splits: Sequence[int] = SPLITS) -> DataFrame:
    """Slot of each example's category per fit and column; NULL when unseen in training.

    Stored, the categories are known to be few before the join is planned, so they go to the examples, which are never shuffled.
    """
    vocab = vocabularies(examples, categorical, splits)
    slots = vocab.groupBy("column_name", "value").agg(F.map_from_entries(F.collect_list(F.struct("split", "slot"))).alias("slots"))
    spark = examples.sparkSession
    slots = spark.read.parquet(write_table(slots, work_path(spark, "category-slots"))).withColumnsRenamed(
        {"column_name": "_column", "value": "_value"})
    long = examples.select(key, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                            F.col(f"`{c}`").cast("string").alias("value"))
                                                   for c in categorical])))
    found = long.join(slots, (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left")
    return (_split_table(found, splits).withColumn("split", F.col("split").cast("int"))
            .select(key, "split", "column_name", F.try_element_at("slots", F.col("split")).alias("slot")))


def assemble_features(examples: DataFrame, key: str = "customerID", numeric: Sequence[str] = NUMERIC_COLUMNS,
                      categorical: Sequence[str] = CATEGORICAL_COLUMNS, splits: Sequence[int] = SPLITS,
                      carry: Sequence[str | F.Column] = ()) -> DataFrame:
    """One dense vector per example and fit: scaled numerics (NULL as 0), then indicators.

    Each categorical column gets one entry per training category of the fit,
    in table order; an unseen value leaves its column's entries at zero.
    ``carry`` names further columns to keep.
    """
    slots = [F.array_sort(F.collect_list(F.when(F.col("column_name") == c, F.struct("slot", "value")))).alias(f"_v_{i}")
             for i, c in enumerate(categorical)]
    # One row per fit, about as long as one of its vectors, so the broadcast is no larger than a few result rows.
    fits = (vocabularies(examples, categorical, splits).groupBy("split").agg(*slots)
            .join(max_abs_divisors(examples, numeric, splits), "split", "full"))
    rows = _split_table(examples, splits).join(F.broadcast(fits), "split", "left")

    def indicators(i: int, column: str) -> F.Column:
        value = F.col(f"`{column}`").cast("string")
        hot = F.transform(f"_v_{i}", lambda v: F.when(v["value"].eqNullSafe(value), F.lit(1.0)).otherwise(F.lit(0.0)))
        return F.coalesce(hot, F.array().cast("array<double>"))

    nums = F.array(*[F.coalesce(_scaled(c), F.lit(0.0)) for c in numeric])
    features = F.concat(nums, *[indicators(i, c) for i, c in enumerate(categorical)])
    return rows.select(key, "split", features.alias("features"), *carry)


def class_weights(examples: DataFrame, scale_pos_weight: float = 3.0, splits: Sequence[int] = SPLITS) -> DataFrame:
    """Per fit: training class counts and weights for the 'weight' and 'unbalance' modes."""
    per_fold = (examples.where(~F.col("is_validation")).groupBy("fold")
                .agg(F.count_if(F.col("label") == 1).alias("_p"), F.count_if(F.col("label") != 1).alias("_q")))
    fits = per_fold.select("*", F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"))
    fits = fits.where((F.col("split") < 0) | (F.col("fold") != F.col("split")))
    counts = fits.groupBy(F.col("split").cast("int").alias("split")).agg(
        F.sum("_p").cast("long").alias("positives"), F.sum("_q").cast("long").alias("negatives"))
    p, q = F.col("positives").cast("double"), F.col("negatives").cast("double")
    weight = F.struct(F.lit("weight").alias("mode"), F.lit(float(scale_pos_weight)).alias("positive_weight"),
                      F.lit(1.0).alias("negative_weight"))
    unbalance = F.struct(F.lit("unbalance").alias("mode"),
                         F.when(p < q, F.try_divide(q, p)).otherwise(F.lit(1.0)).alias("positive_weight"),
                         F.when(q < p, F.try_divide(p, q)).otherwise(F.lit(1.0)).alias("negative_weight"))
    return counts.select("split", "positives", "negatives", F.inline(F.array(weight, unbalance))).select(
        "split", "mode", "positives", "negatives", "positive_weight", "negative_weight")
