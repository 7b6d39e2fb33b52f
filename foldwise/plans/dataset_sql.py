"""Reference SQL for the dataset and trial jobs, as DuckDB queries.

The keyed draw ``u(salt, key)`` reads the first 13 hex digits of
``md5(salt || ':' || key)`` as an integer and divides by 2^52, exactly as the
Spark jobs do, so splits and trials are reproduced row for row.
"""

EXAMPLE_SEED = 834936
TRIAL_SEED = 20260105
_TWO_52 = "4503599627370496.0"

_EXAMPLES = f"""
raw AS (SELECT DISTINCT ON (customerID) * FROM subscribers),
lab AS (SELECT * EXCLUDE (Churn, tenure, TotalCharges), CAST(coalesce(Churn = 'Yes', false) AS INTEGER) AS label
        FROM raw),
d AS (SELECT *, ('0x' || substr(md5('holdout:{EXAMPLE_SEED}:' || customerID), 1, 13))::BIGINT / {_TWO_52} AS u
      FROM lab),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY u, customerID) - 1 AS rk FROM d),
classes AS (SELECT label, count(*) AS nc FROM d GROUP BY label),
q0 AS (SELECT label, floor(nc / 5) AS base, nc - 5 * floor(nc / 5) AS rem, sum(nc) OVER () AS total FROM classes),
q1 AS (SELECT *, ceil(total / 5) - sum(base) OVER () AS extra,
              row_number() OVER (ORDER BY rem DESC, label) AS pick FROM q0),
q AS (SELECT label, base + CASE WHEN pick <= extra AND rem > 0 THEN 1 ELSE 0 END AS quota FROM q1),
examples AS (
  SELECT r.* EXCLUDE (u, rk, label), r.label, r.rk < q.quota AS is_validation,
         CASE WHEN r.rk >= q.quota THEN CAST((r.rk - q.quota) % 5 AS INTEGER) END AS fold
  FROM r JOIN q USING (label)),
roles AS (
  SELECT e.*, CAST(s.split AS INTEGER) AS split,
         CASE WHEN is_validation THEN 'validation' WHEN s.split >= 0 AND fold = s.split THEN 'dev' ELSE 'train' END AS subset
  FROM examples e CROSS JOIN (VALUES (-1), (0), (1), (2), (3), (4)) s(split))
"""

HOLDOUT_AND_FOLDS = "WITH " + _EXAMPLES + "SELECT * FROM examples"

FOLD_ROLES = "WITH " + _EXAMPLES + "SELECT customerID, split, subset FROM roles"

MAX_ABS_SCALED = "WITH " + _EXAMPLES + """,
div AS (SELECT split, max(abs(MonthlyCharges)) AS dm, max(abs(SupportCalls)) AS ds, max(abs(PromoCredits)) AS dp
        FROM roles WHERE subset = 'train' GROUP BY split)
SELECT customerID, r.split,
       CASE WHEN dm IS NULL OR dm = 0 THEN MonthlyCharges ELSE MonthlyCharges / dm END AS MonthlyCharges,
       CASE WHEN ds IS NULL OR ds = 0 THEN CAST(SupportCalls AS DOUBLE) ELSE SupportCalls / ds END AS SupportCalls,
       CASE WHEN dp IS NULL OR dp = 0 THEN PromoCredits ELSE PromoCredits / dp END AS PromoCredits
FROM roles r JOIN div USING (split)
"""

TRAINING_CATEGORY_SLOTS = "WITH " + _EXAMPLES + """,
long AS (SELECT customerID, split, subset, column_name, value
         FROM roles UNPIVOT INCLUDE NULLS (value FOR column_name IN (
           gender, SeniorCitizen, Partner, Dependents, PhoneService, MultipleLines, InternetService,
           OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
           PaperlessBilling, PaymentMethod))),
vocab AS (SELECT split, column_name, value,
                 CAST(row_number() OVER (PARTITION BY split, column_name ORDER BY value NULLS LAST) - 1 AS INTEGER) AS slot
          FROM (SELECT DISTINCT split, column_name, value FROM long WHERE subset = 'train'))
SELECT l.customerID, l.split, l.column_name, v.slot
FROM long l LEFT JOIN vocab v ON v.split = l.split AND v.column_name = l.column_name
     AND v.value IS NOT DISTINCT FROM l.value
"""

FIT_CLASS_WEIGHTS = "WITH " + _EXAMPLES + """,
counts AS (SELECT split, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label <> 1) AS negatives
           FROM roles WHERE subset = 'train' GROUP BY split)
SELECT split, 'weight' AS mode, positives, negatives, 3.0 AS positive_weight, 1.0 AS negative_weight FROM counts
UNION ALL
SELECT split, 'unbalance', positives, negatives,
       CASE WHEN positives < negatives THEN negatives * 1.0 / positives ELSE 1.0 END,
       CASE WHEN negatives < positives THEN positives * 1.0 / negatives ELSE 1.0 END
FROM counts
"""


def _trials(space: str, n: int) -> str:
    return f"""
ids AS (SELECT range AS experiment_id FROM range(0, {n})),
sp AS (SELECT * FROM search_space WHERE space = '{space}'),
d AS (SELECT i.experiment_id, s.*,
             ('0x' || substr(md5('trial:{TRIAL_SEED}:' || s.parameter || ':' || CAST(i.experiment_id AS VARCHAR)), 1, 13))::BIGINT
             / {_TWO_52} AS u
      FROM ids i CROSS JOIN sp s),
trials AS (
  SELECT experiment_id, parameter,
         CASE kind WHEN 'randint' THEN low + floor(u * (high - low)) WHEN 'uniform' THEN low + u * (high - low)
                   WHEN 'loguniform' THEN pow(10, low + u * (high - low)) END AS number,
         CASE WHEN kind = 'choice' THEN choices[CAST(floor(u * len(choices)) AS INTEGER) + 1] END AS text
  FROM d)
"""


BROAD_TRIALS = "WITH " + _trials("broad", 1000) + "SELECT * FROM trials"

RESOLVED_FOCUSED_TRIALS = "WITH " + _trials("focused", 1000) + """,
sw AS (SELECT experiment_id, max(text) FILTER (WHERE parameter = 'is_unbalance') AS unbalance,
              max(text) FILTER (WHERE parameter = 'bagging_enable') AS bagging,
              max(text) FILTER (WHERE parameter = 'feature_fraction_enable') AS features
       FROM trials GROUP BY experiment_id)
SELECT t.experiment_id, t.parameter,
       CASE WHEN t.parameter = 'scale_pos_weight' AND unbalance = 'true' THEN NULL
            WHEN t.parameter = 'bagging_fraction' AND bagging = 'false' THEN 1.0
            WHEN t.parameter = 'bagging_freq' AND bagging = 'false' THEN 0.0
            WHEN t.parameter = 'feature_fraction' AND features = 'false' THEN 1.0
            ELSE t.number END AS number, t.text
FROM trials t JOIN sw USING (experiment_id)
WHERE t.parameter NOT IN ('bagging_enable', 'feature_fraction_enable')
"""

FOCUSED_SEED_RUNS = "WITH " + _trials("focused", 1000) + """
SELECT experiment_id, CAST(r.run AS INTEGER) AS run, CAST(number AS BIGINT) + r.run AS seed
FROM trials CROSS JOIN (VALUES (0), (1), (2)) r(run)
WHERE parameter IN ('seed', 'clf__random_state')
"""

LOG_UNIFORM_DRAWS = f"""
WITH sp AS (SELECT * FROM search_space WHERE kind = 'loguniform'),
d AS (SELECT s.space, s.parameter, r.range AS draw,
             ('0x' || substr(md5('loguniform:{TRIAL_SEED}:' || s.space || ':' || s.parameter || ':' || CAST(r.range AS VARCHAR)), 1, 13))::BIGINT
             / {_TWO_52} AS u, s.low, s.high
      FROM sp s CROSS JOIN range(0, 10000) r)
SELECT space, parameter, draw, pow(10, low + u * (high - low)) AS value FROM d
"""

ANCHOR_SWEEP = f"""
WITH log AS (SELECT row_number() OVER () - 1 AS row_pos, * FROM run_log),
base AS (SELECT param_is_unbalance FROM log WHERE name = 'replay-anchor' ORDER BY row_pos LIMIT 1),
decl AS (SELECT row_number() OVER () AS decl, * FROM search_space),
coords AS (SELECT row_number() OVER (ORDER BY decl) - 1 AS k, parameter, kind, low, high FROM decl
           WHERE space = 'focused' AND kind IN ('randint', 'uniform', 'loguniform') AND parameter <> 'seed'),
seed_param AS (SELECT low, high FROM decl WHERE space = 'focused' AND parameter = 'seed'),
ids AS (SELECT range AS experiment_id, (range - 1) // 5 AS k FROM range(1, (SELECT count(*) FROM coords) * 5 + 1)),
d AS (SELECT i.experiment_id, c.parameter AS coordinate, c.kind, c.low, c.high,
             ('0x' || substr(md5('coordinate:{TRIAL_SEED}:' || c.parameter || ':' || CAST(i.experiment_id AS VARCHAR)), 1, 13))::BIGINT / {_TWO_52} AS u,
             ('0x' || substr(md5('coordinate-seed:{TRIAL_SEED}:' || CAST(i.experiment_id AS VARCHAR)), 1, 13))::BIGINT / {_TWO_52} AS us
      FROM ids i JOIN coords c USING (k))
SELECT experiment_id, coordinate,
       CASE kind WHEN 'randint' THEN low + floor(u * (high - low)) WHEN 'uniform' THEN low + u * (high - low)
                 ELSE pow(10, low + u * (high - low)) END AS value,
       CAST((SELECT low FROM seed_param) + floor(us * ((SELECT high FROM seed_param) - (SELECT low FROM seed_param))) AS BIGINT) AS new_seed,
       CASE WHEN coordinate = 'scale_pos_weight' THEN false ELSE (SELECT param_is_unbalance FROM base) END AS is_unbalance
FROM d
"""
