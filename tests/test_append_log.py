"""Appending to a log keeps earlier records and every field of the batch."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from conftest import DATA_ROOT
from foldwise.functions.columns import POSITION_COLUMN
from foldwise.plans import log_jobs
from foldwise.sources.logs import read_log


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, list):
        return isinstance(b, list) and len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def test_append_twice_keeps_earlier_batch_and_every_field(spark, scratch):
    odd = os.path.join(DATA_ROOT, "odd")
    source = read_log(spark, os.path.join(odd, "run_log.parquet"))
    start = dt.datetime.now().replace(microsecond=0)
    target = os.path.join(scratch, "log")
    first = log_jobs.append_log(spark, odd, target=target).collect()
    second = log_jobs.append_log(spark, odd, target=target)
    assert second.columns == log_jobs.APPENDED_COLUMNS
    second = second.collect()
    n = source.count()
    assert len(first) == len(second) == n
    whole = read_log(spark, target, fmt="json")
    assert whole.count() == 2 * n
    # The first batch's records come first in the log and are unchanged.
    earlier = whole.where(F.col(POSITION_COLUMN) < n).select(*log_jobs.APPENDED_COLUMNS).collect()
    key = lambda r: (r["name"], r["experiment_id"] or -1, r["param_seed"] or -1, repr(r["whole_validation_auc"]))
    assert sorted(map(key, earlier)) == sorted(map(key, first))
    stamps = {r["timestamp"] for r in second}
    assert len(stamps) == 1 and next(iter(stamps)) >= start
    want = sorted(source.select(*[c for c in log_jobs.APPENDED_COLUMNS if c != "timestamp"]).collect(), key=key)
    got = sorted(second, key=key)
    for w, g in zip(want, got):
        for c in w.asDict():
            assert _same(w[c], g[c]), (c, w[c], g[c])


def test_batch_keeps_all_columns_and_nulls(spark, scratch):
    odd = os.path.join(DATA_ROOT, "odd")
    source = read_log(spark, os.path.join(odd, "run_log.parquet")).drop(POSITION_COLUMN)
    target = os.path.join(scratch, "log")
    log_jobs.append_log(spark, odd, target=target)
    back = read_log(spark, target, fmt="json").drop(POSITION_COLUMN)
    assert set(back.columns) == set(source.columns)
    for c in ("success", "param_seed", "param_learning_rate", "param_clf__c"):
        assert (back.where(F.col(c).isNull()).count() == source.where(F.col(c).isNull()).count()), c
