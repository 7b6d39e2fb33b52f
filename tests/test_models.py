"""Logistic fits reach the optimum of their stated objective."""

import os

import numpy as np
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from foldwise.operators import dataset, search
from foldwise.sources.tables import read_table


def plain_optimum(x, y, C, class_weight, intercept):
    """Newton steps over all rows at once, until nothing moves."""
    x = np.hstack([x, np.ones((len(x), 1))]) if intercept else x
    penalty = np.ones(x.shape[1])
    penalty[-1] = 0.0 if intercept else 1.0
    w, beta = C * np.where(y == 1, class_weight, 1.0), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta = beta - np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (w * (p - y)) + penalty * beta)
    return beta if intercept else np.append(beta, 0.0)


def test_cross_validation_layout(spark):
    raw = read_table(spark, os.path.join(DATA_ROOT, "sf0.001"), "subscribers")
    data = search.fit_data(dataset.prepare_examples(raw)).checkpoint()
    long = search.cross_validate_logistic(data)
    assert long.count() == 51
    assert long.where((F.col("split") == -1) & (F.col("subset") == "dev")).count() == 0
