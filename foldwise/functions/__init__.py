"""Column-level helpers shared by the operators."""

from foldwise.functions.columns import (
    CurveColumn, METRICS, N_FOLDS, SUBSETS, curve_columns, nan_to_null, nan_to_null_array,
    scalar_columns, param_columns, seed_column, space_of, successful, trial_id,
    curve_column_name,
)
from foldwise.functions.draws import keyed_uniform

__all__ = [
    "CurveColumn", "METRICS", "N_FOLDS", "SUBSETS", "curve_columns", "nan_to_null",
    "nan_to_null_array", "scalar_columns", "param_columns", "seed_column", "space_of",
    "successful", "trial_id", "keyed_uniform", "curve_column_name",
]
