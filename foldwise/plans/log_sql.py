"""Reference SQL for the log jobs, as DuckDB queries over a ``run_log`` view.

They restate what each job returns, by brute force where that is simplest
(self-joins, full sorts), and the tests compare the Spark jobs with them.
``row_number() OVER ()`` over a plain scan numbers rows in file order.
"""

_LOG = "SELECT row_number() OVER () - 1 AS row_pos, * FROM run_log"

_CURVES = f"""
log AS ({_LOG}),
unpivoted AS (
  UNPIVOT (SELECT row_pos, name, experiment_id, success, param_learning_rate,
                  coalesce(param_seed, param_clf__random_state) AS seed,
                  COLUMNS('^(split[0-4]|whole)_(train|dev|validation)_')
           FROM log)
  ON COLUMNS('^(split[0-4]|whole)_(train|dev|validation)_') INTO NAME column_name VALUE curve),
curves AS (
  SELECT row_pos, name, experiment_id, success, param_learning_rate, seed, column_name, curve,
         CASE WHEN column_name LIKE 'whole%' THEN -1 ELSE CAST(substr(column_name, 6, 1) AS INTEGER) END AS split,
         regexp_extract(column_name, '^(split[0-4]|whole)_(train|dev|validation)_', 2) AS subset,
         replace(regexp_replace(column_name, '^(split[0-4]|whole)_(train|dev|validation)_', ''), '@', '_') AS metric
  FROM unpivoted),
points AS (
  SELECT *, CASE WHEN isnan(curve[iteration]) THEN NULL ELSE curve[iteration] END AS value
  FROM (SELECT *, CAST(unnest(range(1, len(curve) + 1)) AS INTEGER) AS iteration FROM curves)),
ok AS (SELECT *, coalesce(experiment_id, row_pos) AS trial FROM points WHERE success)
"""

_FOLD_TABLE = _CURVES + """,
fold_table AS (
  SELECT row_pos, name, experiment_id, seed, param_learning_rate, split, iteration,
    max(value) FILTER (WHERE subset = 'train' AND metric = 'binary_logloss') AS train_binary_logloss,
    max(value) FILTER (WHERE subset = 'train' AND metric = 'auc') AS train_auc,
    max(value) FILTER (WHERE subset = 'train' AND metric = 'binary_error') AS train_binary_error,
    max(value) FILTER (WHERE subset = 'train' AND metric = 'map_10') AS train_map_10,
    max(value) FILTER (WHERE subset = 'train' AND metric = 'map_100') AS train_map_100,
    max(value) FILTER (WHERE subset = 'train' AND metric = 'map_1000') AS train_map_1000,
    max(value) FILTER (WHERE subset = 'dev' AND metric = 'binary_logloss') AS dev_binary_logloss,
    max(value) FILTER (WHERE subset = 'dev' AND metric = 'auc') AS dev_auc,
    max(value) FILTER (WHERE subset = 'dev' AND metric = 'binary_error') AS dev_binary_error,
    max(value) FILTER (WHERE subset = 'dev' AND metric = 'map_10') AS dev_map_10,
    max(value) FILTER (WHERE subset = 'dev' AND metric = 'map_100') AS dev_map_100,
    max(value) FILTER (WHERE subset = 'dev' AND metric = 'map_1000') AS dev_map_1000,
    max(value) FILTER (WHERE subset = 'validation' AND metric = 'binary_logloss') AS validation_binary_logloss,
    max(value) FILTER (WHERE subset = 'validation' AND metric = 'auc') AS validation_auc,
    max(value) FILTER (WHERE subset = 'validation' AND metric = 'binary_error') AS validation_binary_error,
    max(value) FILTER (WHERE subset = 'validation' AND metric = 'map_10') AS validation_map_10,
    max(value) FILTER (WHERE subset = 'validation' AND metric = 'map_100') AS validation_map_100,
    max(value) FILTER (WHERE subset = 'validation' AND metric = 'map_1000') AS validation_map_1000
  FROM ok GROUP BY row_pos, name, experiment_id, seed, param_learning_rate, split, iteration),
runs AS (SELECT *, coalesce(experiment_id, row_pos) AS trial FROM fold_table WHERE split >= 0)
"""

_SUMMARY = _CURVES + """,
per_record AS (
  SELECT name, trial, row_pos, iteration, metric,
         CASE WHEN split < 0 THEN 'whole_' || subset ELSE subset END AS subset,
         avg(value) AS r_mean, min(value) AS r_min, max(value) AS r_max
  FROM ok GROUP BY ALL),
counts AS (SELECT name, trial, iteration, count(DISTINCT row_pos) AS cnt FROM ok GROUP BY ALL),
stats AS (
  SELECT name, trial, iteration, subset, metric, avg(r_mean) AS s_mean, min(r_min) AS s_min, max(r_max) AS s_max
  FROM per_record GROUP BY ALL),
summary_long AS (
  SELECT name, trial AS experiment_id, iteration, subset, metric, 'mean' AS statistic, s_mean AS value FROM stats
  UNION ALL
  SELECT name, trial, iteration, subset, metric, 'min', s_min FROM stats WHERE subset <> 'train'
  UNION ALL
  SELECT name, trial, iteration, subset, metric, 'max', s_max FROM stats WHERE subset <> 'train'),
wide AS (
  SELECT c.name, c.trial AS experiment_id, c.iteration, c.cnt,
         max(s_mean) FILTER (WHERE subset = 'dev' AND metric = 'auc') AS mean_dev_auc,
         max(s_min) FILTER (WHERE subset = 'dev' AND metric = 'auc') AS min_dev_auc,
         max(s_min) FILTER (WHERE subset = 'whole_validation' AND metric = 'auc') AS min_whole_validation_auc
  FROM counts c LEFT JOIN stats s ON s.name = c.name AND s.trial = c.trial AND s.iteration = c.iteration
  GROUP BY c.name, c.trial, c.iteration, c.cnt)
"""

SUMMARY_OF_LOG = "WITH " + _SUMMARY + """
SELECT l.name, l.experiment_id, l.iteration, l.subset, l.metric, l.statistic, l.value, c.cnt
FROM summary_long l JOIN counts c ON c.name = l.name AND c.trial = l.experiment_id AND c.iteration = l.iteration
WHERE l.value IS NOT NULL
"""

LONG_CURVES = "WITH " + _CURVES + """
SELECT row_pos, name, experiment_id, split, subset, metric, iteration, value FROM points WHERE success
"""

FOLD_TABLE = "WITH " + _FOLD_TABLE + """
SELECT row_pos, name, experiment_id, seed, split, iteration, train_binary_logloss, train_auc, train_binary_error,
       train_map_10, train_map_100, train_map_1000, dev_binary_logloss, dev_auc, dev_binary_error, dev_map_10,
       dev_map_100, dev_map_1000, validation_binary_logloss, validation_auc, validation_binary_error,
       validation_map_10, validation_map_100, validation_map_1000
FROM fold_table
"""

FIRST_CHUNKS_FOLD_TABLE = "WITH " + _FOLD_TABLE + """
SELECT row_pos, name, experiment_id, seed, split, iteration, dev_auc, validation_auc, train_auc
FROM fold_table WHERE row_pos < 300
"""

_BEST = _FOLD_TABLE + """,
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, trial, seed, split
                                 ORDER BY dev_auc DESC, iteration, row_pos) AS rn
    FROM runs WHERE dev_auc IS NOT NULL) WHERE rn = 1),
unstable AS (
  SELECT name, trial AS experiment_id, seed, CAST(max(iteration) - min(iteration) AS INTEGER) AS spread,
         count(*) AS folds
  FROM best WHERE dev_auc > 0.75 GROUP BY name, trial, seed
  ORDER BY spread DESC, name, experiment_id, seed LIMIT 10)
"""

BEST_ROUND_PER_FOLD = "WITH " + _BEST + """
SELECT name, trial AS experiment_id, seed, split, iteration, row_pos, dev_auc, validation_auc, train_auc FROM best
"""

MOST_UNSTABLE_RUNS = "WITH " + _BEST + "SELECT * FROM unstable"

ROWS_OF_UNSTABLE_RUNS = "WITH " + _BEST + """
SELECT r.row_pos, r.name, r.trial AS experiment_id, r.seed, r.split, r.iteration, r.dev_auc, r.validation_auc
FROM runs r
WHERE EXISTS (SELECT 1 FROM unstable u WHERE u.name = r.name AND u.experiment_id = r.trial
              AND u.seed IS NOT DISTINCT FROM r.seed)
"""

DEV_AUC_BY_FOLD = "WITH " + _FOLD_TABLE + """
SELECT name, trial AS experiment_id, seed, iteration,
       avg(dev_auc) FILTER (WHERE split = 0) AS fold_0, avg(dev_auc) FILTER (WHERE split = 1) AS fold_1,
       avg(dev_auc) FILTER (WHERE split = 2) AS fold_2, avg(dev_auc) FILTER (WHERE split = 3) AS fold_3,
       avg(dev_auc) FILTER (WHERE split = 4) AS fold_4
FROM runs GROUP BY name, trial, seed, iteration
"""

LAST_ROUND_OVERFIT = "WITH " + _FOLD_TABLE + """,
last AS (SELECT row_pos, max(iteration) AS last FROM runs GROUP BY row_pos)
SELECT r.row_pos, r.name, r.experiment_id, r.seed, r.iteration, avg(r.train_auc - r.dev_auc) AS gap,
       count(*) AS folds
FROM runs r JOIN last l ON l.row_pos = r.row_pos AND l.last = r.iteration
WHERE r.train_auc IS NOT NULL AND r.dev_auc IS NOT NULL
GROUP BY r.row_pos, r.name, r.experiment_id, r.seed, r.iteration
"""

LEARNING_RATE_DENSITY = "WITH " + _FOLD_TABLE + """,
pts AS (SELECT log10(param_learning_rate) AS x, dev_auc AS y FROM runs
        WHERE param_learning_rate IS NOT NULL AND NOT isnan(param_learning_rate) AND param_learning_rate > 0
          AND dev_auc IS NOT NULL),
ext AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pts)
SELECT CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor((x - x0) / (x1 - x0) * 40), 39) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor((y - y0) / (y1 - y0) * 30), 29) END AS INTEGER) AS y_bin,
       count(*) AS n
FROM pts, ext GROUP BY ALL
"""

TOP_MIN_DEV_AUC = "WITH " + _SUMMARY + """
SELECT name, experiment_id, iteration, min_dev_auc, mean_dev_auc, cnt FROM wide
ORDER BY min_dev_auc DESC NULLS LAST, name, experiment_id, iteration LIMIT 20
"""

TOP_MIN_WHOLE_VALIDATION_AUC = "WITH " + _SUMMARY + """
SELECT name, experiment_id, iteration, min_whole_validation_auc, mean_dev_auc, cnt FROM wide
ORDER BY min_whole_validation_auc DESC NULLS LAST, name, experiment_id, iteration LIMIT 20
"""

TOP_MEAN_DEV_AUC_OF_STORED_SUMMARY = "WITH " + _SUMMARY + """
SELECT 'run_log.parquet' AS file, name, experiment_id, iteration, mean_dev_auc, cnt FROM wide
ORDER BY mean_dev_auc DESC NULLS LAST, name, experiment_id, iteration LIMIT 20
"""

BEST_TRIAL_PER_SPACE = "WITH " + _SUMMARY + """,
spaced AS (SELECT split_part(name, '-', 1) AS space, * FROM wide),
ranked AS (SELECT *, row_number() OVER (PARTITION BY space ORDER BY mean_dev_auc DESC, name, experiment_id, iteration) AS rn
           FROM spaced WHERE mean_dev_auc IS NOT NULL),
trials AS (SELECT space, count(DISTINCT (name, experiment_id)) AS trials FROM spaced GROUP BY space)
SELECT r.space, r.name, r.experiment_id, r.iteration, r.mean_dev_auc, t.trials
FROM ranked r JOIN trials t USING (space) WHERE rn = 1
"""

CURVE_PEAKS = "WITH " + _CURVES + """,
best AS (
  SELECT row_pos, replace(column_name, '@', '_') AS column_name, iteration, value,
         row_number() OVER (PARTITION BY row_pos, column_name ORDER BY value DESC, iteration) AS rn
  FROM points WHERE success AND value IS NOT NULL)
SELECT row_pos, column_name, iteration, value FROM best WHERE rn = 1
"""

PACKED_CURVES = "WITH " + _CURVES + """
SELECT row_pos, replace(column_name, '@', '_') AS column_name, list(value ORDER BY iteration) AS "values"
FROM points WHERE success GROUP BY row_pos, column_name
"""

FINAL_HOLDOUT_AUC_SPREAD = f"""
WITH log AS ({_LOG}),
vals AS (
  SELECT name, experiment_id, coalesce(param_seed, param_clf__random_state) AS seed,
         list_filter(whole_validation_auc, lambda x: x IS NOT NULL AND NOT isnan(x))[-1] AS v
  FROM log WHERE success AND experiment_id IS NOT NULL)
SELECT name, experiment_id, count(DISTINCT seed) AS seeds, max(v) - min(v) AS spread, avg(v) AS mean
FROM vals WHERE v IS NOT NULL GROUP BY name, experiment_id
"""

FAILURES_PER_SPACE = f"""
WITH log AS ({_LOG}),
flags AS (
  SELECT split_part(name, '-', 1) AS space, success IS NOT TRUE AS failed,
         coalesce(success AND len(list_filter(whole_validation_auc, lambda x: x IS NULL OR isnan(x))) > 0, false) AS diverged
  FROM log)
SELECT space, count(*) AS records, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE diverged) AS diverged,
       CAST(count(*) FILTER (WHERE failed) AS DOUBLE) / count(*) AS failed_share
FROM flags GROUP BY space
"""

LOG_COUNTS = """
SELECT count(*) AS records, count(*) FILTER (WHERE success) AS successful, count(DISTINCT name) AS names,
       count(DISTINCT (name, experiment_id)) FILTER (WHERE experiment_id IS NOT NULL) AS trials,
       CAST((SELECT count(*) FROM (DESCRIBE run_log)) AS INTEGER) AS columns
FROM run_log
"""

LATE_STAMPS = f"""
WITH log AS ({_LOG}),
prev AS (SELECT row_pos, name, timestamp,
                max(timestamp) OVER (ORDER BY row_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
         FROM log)
SELECT row_pos, name, timestamp, (epoch_us(before) - epoch_us(timestamp)) / 1e6 AS lag_seconds
FROM prev WHERE (epoch_us(before) - epoch_us(timestamp)) / 1e6 > 3600
"""

FIRST_COPIES = f"""
WITH log AS ({_LOG}),
groups AS (SELECT * EXCLUDE (row_pos), min(row_pos) AS first_pos, count(*) AS copies FROM log GROUP BY ALL)
SELECT first_pos AS row_pos, name, experiment_id, timestamp, copies FROM groups
"""

RECORD_VERDICTS = "WITH " + _CURVES + """,
lengths AS (SELECT row_pos, max(len(curve)) AS longest, min(len(curve)) AS shortest FROM curves GROUP BY row_pos),
firsts AS (SELECT first_pos AS row_pos FROM (SELECT * EXCLUDE (row_pos), min(row_pos) AS first_pos FROM log GROUP BY ALL)),
checked AS (
  SELECT l.row_pos, l.name, l.experiment_id, l.timestamp,
         CASE WHEN l.success AND n.longest <> n.shortest THEN 'unequal_lengths'
              WHEN l.success AND n.longest IS NULL THEN 'no_curves'
              WHEN l.param_seed IS NULL AND l.param_clf__random_state IS NULL THEN 'no_seed'
              WHEN f.row_pos IS NULL THEN 'repeated' END AS reason
  FROM log l LEFT JOIN lengths n USING (row_pos) LEFT JOIN firsts f USING (row_pos))
SELECT row_pos, name, experiment_id, timestamp, reason IS NULL AS valid, reason FROM checked
"""

STALE_COPIES = f"""
WITH log AS ({_LOG}),
s AS (SELECT row_pos, name, experiment_id, success, coalesce(param_seed, param_clf__random_state) AS seed,
             row(COLUMNS('^(split[0-4]|whole)_')) AS cv
      FROM log WHERE experiment_id IS NOT NULL)
SELECT a.row_pos, a.name, a.experiment_id, a.seed, max(b.row_pos) AS copied_from
FROM s a JOIN s b ON a.name = b.name AND a.experiment_id = b.experiment_id AND b.row_pos < a.row_pos
     AND b.seed IS DISTINCT FROM a.seed AND a.cv IS NOT DISTINCT FROM b.cv
WHERE a.success
GROUP BY a.row_pos, a.name, a.experiment_id, a.seed
"""

CURVE_COLUMN_PARTS = """
SELECT column_name,
       CASE WHEN column_name LIKE 'whole%' THEN -1 ELSE CAST(substr(column_name, 6, 1) AS INTEGER) END AS split,
       regexp_extract(column_name, '^(split[0-4]|whole)_(train|dev|validation)_', 2) AS subset,
       replace(regexp_replace(column_name, '^(split[0-4]|whole)_(train|dev|validation)_', ''), '@', '_') AS metric
FROM (DESCRIBE run_log)
WHERE regexp_matches(column_name, '^(split[0-4]|whole)_(train|dev|validation)_.+') AND column_type LIKE '%[]'
"""

COLUMNS_WITHOUT_MAP = """
SELECT column_name, CAST(row_number() OVER () - 1 AS INTEGER) AS ordinal FROM (DESCRIBE run_log)
QUALIFY NOT regexp_matches(column_name, 'map_')
"""

MODEL_FAMILY_UNION = f"""
WITH log AS ({_LOG})
SELECT row_pos, name, param_seed, param_learning_rate, param_clf__c, success FROM log
"""

TOP_MEAN_DEV_AUC = "WITH " + _SUMMARY + """
SELECT name, experiment_id, iteration, mean_dev_auc, cnt FROM wide
ORDER BY mean_dev_auc DESC NULLS LAST, name, experiment_id, iteration LIMIT 20
"""

LAUNCH_PROGRESS = """
SELECT name, count(*) AS records, count(*) FILTER (WHERE success) AS successes,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM run_log GROUP BY name
"""
