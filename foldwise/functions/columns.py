"""Naming rules of the experiment log and small column expressions.

Curve columns are ``split<f>_<subset>_<metric>`` for folds 0..4 and
``whole_<subset>_<metric>`` for the model fitted on every fold.  ``dev`` is
the held-out fold, ``validation`` the fixed holdout.  Metric names written
with ``@`` (``map@10``) are read as ``map_10``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_FOLDS = 5
SUBSETS = ("train", "dev", "validation")
# Metrics logged per boosting round, in log order.
METRICS = ("binary_logloss", "auc", "binary_error", "map_10", "map_100", "map_1000")
# Columns that hold lists of settings rather than curves or scalars.
LIST_PARAMETERS = ("param_metric", "param_eval_at")
SEED_COLUMNS = ("param_seed", "param_clf__random_state")
POSITION_COLUMN = "row_pos"

_CURVE = re.compile(r"^(?:split([0-4])|whole)_(train|dev|validation)_(.+)$")


@dataclass(frozen=True)
class CurveColumn:
    name: str      # column name as stored
    split: int     # fold 0..4, -1 for the whole fit
    subset: str    # train, dev or validation
    metric: str    # metric name with '@' replaced by '_'

    @property
    def normalized_name(self) -> str:
        return curve_column_name(self.split, self.subset, self.metric)


def curve_column_name(split: int, subset: str, metric: str) -> str:
    prefix = "whole" if split < 0 else f"split{split}"
    return f"{prefix}_{subset}_{metric}"


def _schema(df_or_schema) -> T.StructType:
    return df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema


def curve_columns(df_or_schema) -> list[CurveColumn]:
    """Every array column whose name follows the curve naming rule."""
    out = []
    for field in _schema(df_or_schema).fields:
        if not isinstance(field.dataType, T.ArrayType):
            continue
        m = _CURVE.match(field.name)
        if not m:
            continue
        split = -1 if m.group(1) is None else int(m.group(1))
        out.append(CurveColumn(field.name, split, m.group(2), m.group(3).replace("@", "_")))
    return out


def scalar_columns(df_or_schema) -> list[str]:
    return [f.name for f in _schema(df_or_schema).fields
            if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]


def param_columns(df_or_schema, scalar_only: bool = True) -> list[str]:
    fields = _schema(df_or_schema).fields
    return [f.name for f in fields if f.name.startswith("param_")
            and (not scalar_only or not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)))]


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so averages skip it and rankings never pick it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def content_hashes(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of columns that tell apart nulls, array ends and places; NaN equals NaN.

    Hashing skips nulls, so each column goes in with a flag for null, and an array with its
    length and the flags of its elements.
    """
    parts = []
    for name in names:
        column = F.col(f"`{name}`")
        parts += [column, column.isNull()]
        if isinstance(df.schema[name].dataType, T.ArrayType):
            parts += [F.size(column), F.transform(column, lambda x: x.isNull())]
    return [F.xxhash64(F.lit(seed), *parts) for seed in ("first", "second")]


def nan_to_null_array(c: Column) -> Column:
    return F.transform(c, lambda x: nan_to_null(x))


def successful(log: DataFrame) -> DataFrame:
    """Records whose ``success`` is true; a missing flag counts as false."""
    return log.where(F.coalesce(F.col("success"), F.lit(False)))


def seed_column(df: DataFrame) -> Column:
    """The run's seed: ``param_seed``, else ``param_clf__random_state``."""
    present = [F.col(c).cast("long") for c in SEED_COLUMNS if c in df.columns]
    if not present:
        return F.lit(None).cast("long")
    return F.coalesce(*present) if len(present) > 1 else present[0]


def trial_id(df: DataFrame) -> Column:
    """``experiment_id``, or the record's position when the log has none."""
    if "experiment_id" in df.columns:
        return F.coalesce(F.col("experiment_id").cast("long"), F.col(POSITION_COLUMN))
    return F.col(POSITION_COLUMN)


def space_of(name: Column) -> Column:
    """Search space of a launch: the launch name before its first '-'."""
    return F.substring_index(name, "-", 1)
