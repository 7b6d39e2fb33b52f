"""Leaderboards, best rounds and fold-stability analysis.

Top-k lists end in ``orderBy(...).limit(n)``, which Spark runs as a
per-task top-k followed by a merge of ``n`` rows per task.  Per-group picks
use ``min_by`` with a full ordering key: an aggregate with a map-side
partial step, so a trial with a third of all rows never lands whole in one
task.  Ties are broken by the keys, NULL never wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import (
    POSITION_COLUMN, curve_columns, nan_to_null, seed_column, space_of, successful, trial_id,
)
from foldwise.operators.curves import fold_value_at, last_fold_round
from foldwise.operators.prefix import weight_below

RUN_KEYS = ("name", "experiment_id", "seed")


def top_rows(summary: DataFrame, by: str, n: int = 20,
             keys: Sequence[str] = ("name", "experiment_id", "iteration")) -> DataFrame:
    """The ``n`` summary rows with the highest ``by``; NULL last, ties by the keys."""
    return summary.orderBy(F.col(by).desc_nulls_last(), *[F.col(k).asc() for k in keys]).limit(n)


def best_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                   carry: Sequence[str], when: Column | None = None) -> DataFrame:
    """One row per group: the row with the smallest ``order`` key, with ``carry`` columns.

    Rows where ``when`` is false never win; groups without a candidate vanish.
    """
    key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    if when is not None:
        key = F.when(when, key)
    picked = df.groupBy(*group).agg(F.min_by(F.struct(*carry), key).alias("_best"),
                                    F.min(key).alias("_key"))
    return picked.where(F.col("_key").isNotNull()).select(*group, "_best.*")


def best_trial_per_space(summary: DataFrame, metric: str = "mean_dev_auc") -> DataFrame:
    """Per search space, the trial and round with the highest ``metric``."""
    spaced = summary.withColumn("space", space_of(F.col("name")))
    best = best_per_group(spaced, ["space"],
                          [-F.col(metric), F.col("name"), F.col("experiment_id"), F.col("iteration")],
                          ["name", "experiment_id", "iteration", metric], F.col(metric).isNotNull())
    trials = spaced.groupBy("space").agg(F.count_distinct("name", "experiment_id").alias("trials"))
    return best.join(trials, "space").select("space", "name", "experiment_id", "iteration", metric, "trials")


def with_run_keys(fold_table: DataFrame) -> DataFrame:
    """Give id-less records their position as trial id, so every run has a key."""
    return fold_table.withColumn("experiment_id", F.coalesce(F.col("experiment_id"), F.col(POSITION_COLUMN)))


def best_iteration_per_fold(fold_table: DataFrame, metric: str = "dev_auc",
                            carry: Sequence[str] = ("dev_auc", "validation_auc", "train_auc")) -> DataFrame:
    """Per run and fold, the round with the highest ``metric``.

    Ties go to the earliest round, then the lowest position; all records of a
    run are pooled.
    """
    folds = with_run_keys(fold_table.where(F.col("split") >= 0))
    return best_per_group(folds, [*RUN_KEYS, "split"],
                          [-F.col(metric), F.col("iteration"), F.col(POSITION_COLUMN)],
                          ["iteration", POSITION_COLUMN, *carry], F.col(metric).isNotNull())


def fold_stability_report(fold_table: DataFrame, floor: float = 0.75, n: int = 10) -> DataFrame:
    """Runs whose folds disagree most on the best round, among folds above ``floor``."""
    best = best_iteration_per_fold(fold_table).where(F.col("dev_auc") > F.lit(floor))
    spread = best.groupBy(*RUN_KEYS).agg((F.max("iteration") - F.min("iteration")).cast("int").alias("spread"),
                                         F.count(F.lit(1)).alias("folds"))
    return spread.orderBy(F.col("spread").desc(), *[F.col(k).asc() for k in RUN_KEYS]).limit(n)


def best_iteration_spread(best: DataFrame) -> DataFrame:
    """Per run, the largest minus the smallest best round over its folds."""
    return best.groupBy(*RUN_KEYS).agg((F.max("iteration") - F.min("iteration")).cast("int").alias("spread"))


def curves_for_runs(fold_table: DataFrame, runs: DataFrame,
                    columns: Sequence[str] = ("dev_auc", "validation_auc")) -> DataFrame:
    """Fold-table rows (splits 0..4) of the runs listed in ``runs``.

    The list is a short report (a limit of a few rows), so it is broadcast.
    """
    folds = with_run_keys(fold_table.where(F.col("split") >= 0))
    wanted = F.broadcast(runs.select(*[F.col(k).alias(f"_r_{k}") for k in RUN_KEYS]))
    cond = [folds[k].eqNullSafe(wanted[f"_r_{k}"]) for k in RUN_KEYS]
    return (folds.join(wanted, cond, "left_semi")
            .select(POSITION_COLUMN, *RUN_KEYS, "split", "iteration", *columns))


def pivot_fold_curves(fold_table: DataFrame, metric: str = "dev_auc", folds: int = 5) -> DataFrame:
    """Round-by-fold matrix of one metric for each run."""
    rows = with_run_keys(fold_table.where(F.col("split") >= 0))
    wide = rows.groupBy(*RUN_KEYS, "iteration").pivot("split", list(range(folds))).agg(F.avg(metric))
    return wide.select(*RUN_KEYS, "iteration", *[F.col(str(f)).alias(f"fold_{f}") for f in range(folds)])


def peak_iteration_per_fold(fold_table: DataFrame, metric: str = "dev_auc") -> DataFrame:
    """First round at which each run's fold curve peaks."""
    return best_iteration_per_fold(fold_table, metric, carry=(metric,)).drop(POSITION_COLUMN)


def overfit_gap(log: DataFrame, folds: int = 5) -> DataFrame:
    """Train minus dev AUC at each record's last round, averaged over folds.

    Computed from the record's own arrays: no fold table and no shuffle.  The
    last round and the fold gaps are bound once as lambda variables, so the
    wide round expression is evaluated once per record and the generated
    code stays small.
    """
    ok = successful(log)
    last = last_fold_round(ok).cast("int")

    def at_round(it):
        gaps = F.array(*[(fold_value_at(ok, f, "train", "auc", it) - fold_value_at(ok, f, "dev", "auc", it))
                         for f in range(folds)])
        present = F.filter(gaps, lambda x: x.isNotNull())
        return F.transform(F.array(present), lambda g: F.struct(
            it.alias("iteration"), F.size(g).cast("long").alias("folds"),
            F.try_divide(F.aggregate(g, F.lit(0.0), lambda acc, x: acc + x), F.size(g)).alias("gap")))[0]

    per_record = F.transform(F.array(last), at_round)[0]
    rows = ok.select(POSITION_COLUMN, "name", F.col("experiment_id").cast("long").alias("experiment_id"),
                     seed_column(ok).alias("seed"), per_record.alias("_r"))
    return (rows.select(POSITION_COLUMN, "name", "experiment_id", "seed", "_r.iteration", "_r.gap", "_r.folds")
            .where(F.col("folds") > 0))


def final_fold_values(log: DataFrame, subset: str = "dev", metric: str = "auc", folds: int = 5) -> DataFrame:
    """Each fold's value at its record's last round, one row per present value."""
    ok = successful(log)
    rows = ok.select("name", *[F.col(f"`{c.name}`") for c in curve_columns(ok)],
                     last_fold_round(ok).alias("_last"))
    vals = F.array(*[fold_value_at(rows, f, subset, metric, F.col("_last")) for f in range(folds)])
    return rows.select("name", F.explode(vals).alias("value")).where(F.col("value").isNotNull())


def approx_metric_quantiles(log: DataFrame, quantiles: Sequence[float] = (0.1, 0.5, 0.9),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of final-round dev AUC per search space.

    ``percentile_approx`` keeps a bounded sketch per group; with accuracy
    ``a`` the returned value's rank is within ``n / a`` of the exact one.
    """
    vals = final_fold_values(log).withColumn("space", space_of(F.col("name")))
    agg = vals.groupBy("space").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("value", list(quantiles), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_q").alias("value"))
    return agg.select("space", "n", F.inline(pairs)).select("space", F.col("quantile").cast("double").alias("quantile"),
                                                             "n", F.col("value").cast("double").alias("value"))


def approx_distinct_runs(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct runs per space (HyperLogLog++ with relative error ``rsd``)."""
    ok = successful(log)
    key = F.concat_ws("\u0001", F.col("name"),
                      F.coalesce(F.col("experiment_id").cast("string"), F.lit("\u0000")),
                      F.coalesce(seed_column(ok).cast("string"), F.lit("\u0000")))
    return (ok.groupBy(space_of(F.col("name")).alias("space"))
            .agg(F.approx_count_distinct(key, rsd).cast("long").alias("runs")))


def density_grid(points: DataFrame, x: str, y: str, width: int = 40, height: int = 30,
                 x_log: bool = True) -> DataFrame:
    """Point counts per cell of a ``width`` x ``height`` grid over the points' extent.

    The extent is one aggregate row collected to the driver (four numbers);
    the counting itself is a single grouped count with literal bounds.
    """
    xv = F.log10(F.col(x)) if x_log else F.col(x).cast("double")
    valid = F.col(x).isNotNull() & ~F.isnan(F.col(x)) & F.col(y).isNotNull() & ~F.isnan(F.col(y))
    if x_log:
        valid = valid & (F.col(x) > 0)
    pts = points.where(valid).select(xv.alias("_x"), F.col(y).cast("double").alias("_y"))
    ext = pts.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    if ext is None or ext[0] is None:
        return pts.sparkSession.createDataFrame([], "x_bin int, y_bin int, n bigint")

    def cell(col: str, lo: float, hi: float, size: int) -> Column:
        if hi == lo:
            return F.lit(0)
        raw = F.floor((F.col(col) - F.lit(lo)) / F.lit(hi - lo) * F.lit(size))
        return F.least(raw, F.lit(size - 1)).cast("int")

    return (pts.groupBy(cell("_x", ext[0], ext[1], width).alias("x_bin"),
                        cell("_y", ext[2], ext[3], height).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def window_cell(v: Column, low: float, high: float, size: int) -> Column:
    """Cell of ``v`` among ``size`` equal ones from ``low`` to ``high``; null outside, both edges belong to it."""
    cell = F.lit(0) if high == low else F.least(F.floor((v - low) / (high - low) * size), F.lit(size - 1)).cast("int")
    return F.when((v >= low) & (v <= high), cell)


def density_windows(table: DataFrame, log: DataFrame, windows: Sequence[dict], y: str = "dev_auc", low: float = 0.5,
                    high: float = 1.0, width: int = 40, height: int = 30) -> DataFrame:
    """Points of a fold table per cell of one window for each parameter.

    ``windows`` hold ``parameter``, ``low``, ``high`` and ``kind``; on a ``loguniform`` axis the bounds are exponents of ten.
    A record has one value of a parameter, so its rounds are counted by height first and the
    parameters come to a few counts per record, not to every point.
    """
    points = table.select(POSITION_COLUMN, window_cell(F.col(y), low, high, height).alias("y_bin")).where("y_bin IS NOT NULL")
    counts = points.groupBy(POSITION_COLUMN, "y_bin").agg(F.count(F.lit(1)).alias("n"))
    cells = []
    for w in windows:
        if f"param_{w['parameter']}" in log.columns:
            v = F.col(f"param_{w['parameter']}").cast("double")
            v = F.when(~F.isnan(v) & (v > 0), F.log10(v)) if w["kind"] == "loguniform" else F.when(~F.isnan(v), v)
            cells.append(F.struct(F.lit(w["parameter"]).alias("parameter"), window_cell(v, w["low"], w["high"], width).alias("x_bin")))
    placed = log.select(POSITION_COLUMN, F.inline(F.array(*cells))).where("x_bin IS NOT NULL")
    return placed.join(counts, POSITION_COLUMN).groupBy("parameter", "x_bin", "y_bin").agg(F.sum("n").alias("n"))


def average_rank(df: DataFrame, group: Sequence[str], value: str, out: str, range_rows: int = 100_000,
                 pieces: int = 1024, probe: bool = False) -> DataFrame:
    """Average (mid) rank of ``value`` within each group, ties sharing their mean rank.

    Ties collapse first; the count of smaller values comes from value ranges
    cut at approximate quantiles, so a group's values are never sorted whole
    in one task.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = weight_below(counts, group, value, "_c", "_below", range_rows=range_rows, pieces=pieces, probe=probe)
    counts = counts.withColumn(out, F.col("_below") + (F.col("_c") + F.lit(1)) / F.lit(2.0)).drop("_c", "_below")
    return df.join(counts, [*group, value])


def parameter_rank_correlation(summary: DataFrame, log: DataFrame, metric: str = "mean_dev_auc",
                               exclude: Sequence[str] = ("param_seed", "param_clf__random_state"),
                               probe: bool = True) -> DataFrame:
    """Spearman correlation of each numeric parameter with the final ``metric``, one row per parameter.

    A trial's value is the ``summary`` row at its largest round; its parameter is the minimum
    over all its successful records in ``log``.  A parameter that never varies has no
    correlation and is only counted, so its one value never gathers all trials in a task.
    ``probe`` checks for large rank groups first, which is cheap when the summary is a stored table.
    """
    numeric = [f.name for f in log.schema.fields if f.name.startswith("param_") and f.name not in exclude
               and f.dataType.typeName() in ("double", "float", "long", "integer", "short", "byte")]
    w = Window.partitionBy("name", "experiment_id")
    last = (summary.select("name", "experiment_id", "iteration", metric).withColumn("_last", F.max("iteration").over(w))
            .where((F.col("iteration") == F.col("_last")) & F.col(metric).isNotNull()))
    settings = (successful(log).withColumn("experiment_id", trial_id(log)).groupBy("name", "experiment_id")
                .agg(*[F.min(nan_to_null(F.col(p).cast("double"))).alias(p) for p in numeric]))
    pairs = F.array(*[F.struct(F.lit(p).alias("parameter"), F.col(p).alias("x")) for p in numeric])
    long = (last.join(settings, ["name", "experiment_id"])
            .select("name", "experiment_id", F.col(metric).alias("y"), F.inline(pairs)).where(F.col("x").isNotNull()))
    spread = long.groupBy("parameter").agg(F.count(F.lit(1)).alias("trials"), (F.min("x") < F.max("x")).alias("_varies"))
    declared = log.sparkSession.createDataFrame([(p,) for p in numeric], "parameter string")
    counted = declared.join(spread, "parameter", "left").select("parameter", F.coalesce("trials", F.lit(0)).alias("trials"))
    long = long.join(spread.where("_varies").select("parameter"), "parameter", "left_semi")
    ranked = average_rank(average_rank(long, ["parameter"], "x", "rx", probe=probe), ["parameter"], "y", "ry",
                          probe=probe)
    n = F.count(F.lit(1)).cast("double")
    agg = ranked.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("trials"), n.alias("_n"),
        F.sum("rx").alias("_sx"), F.sum("ry").alias("_sy"), F.sum(F.col("rx") * F.col("ry")).alias("_sxy"),
        F.sum(F.col("rx") * F.col("rx")).alias("_sxx"), F.sum(F.col("ry") * F.col("ry")).alias("_syy"),
        (F.min("rx") < F.max("rx")).alias("_vx"), (F.min("ry") < F.max("ry")).alias("_vy"))
    cov = F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    var_x = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    var_y = F.col("_n") * F.col("_syy") - F.col("_sy") * F.col("_sy")
    rho = F.when((F.col("trials") >= 3) & F.col("_vx") & F.col("_vy"),
                 F.try_divide(cov, F.sqrt(var_x * var_y)))
    return counted.join(agg.select("parameter", rho.cast("double").alias("rho")), "parameter", "left")


def selection_bias(summary: DataFrame) -> DataFrame:
    """Per trial: the round with the best mean dev AUC (the earliest of equals), and the holdout AUC
    there, at its best round and at the last round."""
    holdout = F.col("mean_whole_validation_auc")
    chosen = F.struct(F.col("mean_dev_auc").alias("dev"), (-F.col("iteration")).alias("back"), holdout.alias("holdout"))
    last = F.struct("iteration", holdout.alias("holdout"))
    return (summary.groupBy("name", "experiment_id")
            .agg(F.max(F.when(F.col("mean_dev_auc").isNotNull(), chosen)).alias("chosen"),
                 F.max(holdout).alias("best_holdout_auc"), F.max(last).alias("last"))
            .where(F.col("chosen").isNotNull())
            .select("name", "experiment_id", (-F.col("chosen.back")).alias("iteration"), F.col("chosen.dev").alias("dev_auc"),
                    F.col("chosen.holdout").alias("holdout_auc"), "best_holdout_auc",
                    F.col("last.holdout").alias("last_holdout_auc")))
