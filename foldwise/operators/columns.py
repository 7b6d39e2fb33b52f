"""Column-level selection over logs and result tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import LIST_PARAMETERS, POSITION_COLUMN, SEED_COLUMNS, scalar_columns


def exclude_columns(df: DataFrame, pattern: str | None = None) -> DataFrame:
    """Drop columns whose name contains a match of ``pattern`` (search, case-sensitive)."""
    if pattern is None:
        return df
    rx = re.compile(pattern)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c == POSITION_COLUMN or not rx.search(c)])


def kept_column_names(columns: Sequence[str], pattern: str | None) -> list[tuple[str, int]]:
    rx = re.compile(pattern) if pattern is not None else None
    return [(c, i) for i, c in enumerate(columns) if rx is None or not rx.search(c)]


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null and distinct non-null counts of each column, in one pass.

    The single aggregation runs partially on every task; the result holds
    one row per column.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(F.col(f"`{c}`")).alias(f"nn__{c}"),
                 F.count_distinct(F.col(f"`{c}`")).alias(f"nd__{c}")]
    wide = df.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"`nn__{c}`").cast("long").alias("non_null"),
                               F.col(f"`nd__{c}`").cast("long").alias("distinct_values"))
                      for c in columns])
    return wide.select(F.inline(stack))


def drop_uninformative_columns(df: DataFrame, keep: Sequence[str] = ("name", "experiment_id"),
                               columns: Sequence[str] | None = None) -> DataFrame:
    """Informative scalar columns with their counts.

    Dropped: all-null columns, columns with no null and one distinct value,
    and the two list parameters.  A constant column with some nulls is kept,
    as is every column in ``keep``.
    """
    if columns is None:
        columns = [c for c in scalar_columns(df) if c != POSITION_COLUMN]
    columns = [c for c in columns if c not in LIST_PARAMETERS]
    return _apply_drop_rule(column_profile(df, columns), df, keep)


def _apply_drop_rule(prof: DataFrame, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    # The row count is one row: joining it on a constant key is bounded.
    rows_total = df.agg(F.count(F.lit(1)).alias("_rows")).withColumn("_k", F.lit(0))
    prof = prof.withColumn("_k", F.lit(0)).join(F.broadcast(rows_total), "_k")
    keep_col = F.col("column_name").isin(list(keep)) if keep else F.lit(False)
    informative = (F.col("non_null") > 0) & ~((F.col("non_null") == F.col("_rows")) & (F.col("distinct_values") == 1))
    return prof.where(keep_col | informative).select("column_name", "non_null", "distinct_values")


def unclassified_parameters(log: DataFrame, classes: DataFrame) -> DataFrame:
    """Varying ``param_*`` columns (seeds aside) that have no parameter class."""
    candidates = [c for c in scalar_columns(log) if c.startswith("param_") and c not in SEED_COLUMNS]
    kept = drop_uninformative_columns(log, keep=(), columns=candidates)
    return kept.join(classes.select("column_name"), "column_name", "left_anti").select("column_name")
