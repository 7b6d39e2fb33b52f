"""Range-wise running maxima and ranks equal their one-window answers."""

import os
import random
from foldwise.functions.columns import content_hashes
from foldwise.operators.ranking import average_rank
from pyspark.sql import functions as F


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same_curve(a, b):
    return len(a) == len(b) and all(x == y or (x != x and y != y) for x, y in zip(a, b))


def test_average_rank_matches_brute_force(spark):
    rng = random.Random(3)
    # Made-up values: many ties in one group, distinct values in another, a group of one.
    data = [("a", float(rng.randint(0, 20))) for _ in range(300)]
    data += [("b", rng.random()) for _ in range(50)] + [("c", 1.0)]
    df = spark.createDataFrame(data, "g string, x double")
    got = sorted((r["g"], r["x"], r["r"]) for r in average_rank(df, ["g"], "x", "r", range_rows=10, pieces=8).collect())
    probed = average_rank(df, ["g"], "x", "r", range_rows=10, pieces=8, probe=True).collect()
    assert sorted((r["g"], r["x"], r["r"]) for r in probed) == got
    small = average_rank(df, ["g"], "x", "r", probe=True).collect()
    assert sorted((r["g"], r["x"], r["r"]) for r in small) == got
    want = []
    for g, x in data:
        values = [v for h, v in data if h == g]
        below = sum(v < x for v in values)
        ties = sum(v == x for v in values)
        want.append((g, x, below + (ties + 1) / 2))
    assert got == sorted(want)


def test_content_hashes_tell_close_records_apart(spark):
    nan = float("nan")
    # Made-up records: stamps half a millisecond apart, values shifted between columns, nulls moved within arrays.
    rows = [("2026-01-01 00:00:00.000100", "a", None, [1.0, None]), ("2026-01-01 00:00:00.000600", "a", None, [1.0, None]),
            ("2026-01-01 00:00:00.000100", None, "a", [1.0, None]), ("2026-01-01 00:00:00.000100", "a", None, [None, 1.0]),
            ("2026-01-01 00:00:00.000100", "a", None, [1.0]), ("2026-01-01 00:00:00.000100", "a", None, None),
            ("2026-01-01 00:00:00.000100", "a", None, []), ("2026-01-01 00:00:00.000100", "a", None, [nan])]
    df = spark.createDataFrame(rows + rows[-1:], "t string, x string, y string, z array<double>")
    df = df.withColumn("t", F.col("t").cast("timestamp_ntz"))
    for h in content_hashes(df, df.columns):
        found = [r[0] for r in df.select(h).collect()]
        assert len(set(found)) == len(rows)
