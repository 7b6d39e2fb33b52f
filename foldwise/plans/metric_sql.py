"""Reference SQL for the metric jobs, as DuckDB queries over a ``predictions`` view.

AUC is restated with average ranks (the Mann-Whitney form), independent of
the bucketed computation the Spark job uses.
"""

_CLEAN = """
dedup AS (SELECT DISTINCT ON (customerID, iteration, model_id, split, subset) * FROM predictions),
c AS (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM dedup
      WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))
"""

_AUC = _CLEAN + """,
ranked AS (
  SELECT model_id, split, iteration, subset, label,
         (rank() OVER (PARTITION BY model_id, split, iteration, subset ORDER BY score) * 2
          + count(*) OVER (PARTITION BY model_id, split, iteration, subset, score) - 1) / 2.0 AS r
  FROM c),
auc AS (
  SELECT model_id, split, iteration, subset,
         count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label <> 1) AS negatives,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label <> 1) > 0 THEN
           (sum(r) FILTER (WHERE label = 1)
            - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
           / (count(*) FILTER (WHERE label = 1) * 1.0 * count(*) FILTER (WHERE label <> 1)) END AS value
  FROM ranked GROUP BY model_id, split, iteration, subset)
"""

_AP = _CLEAN + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_id, split, iteration, subset
                                        ORDER BY score DESC, customerID) AS r FROM c),
cum AS (SELECT *, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY model_id, split, iteration, subset
                                                                   ORDER BY r) AS cp FROM ranked),
ap AS (
  SELECT model_id, split, iteration, subset, 'map_' || k AS metric,
         CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN 1.0
              ELSE sum(CASE WHEN label = 1 AND r <= k THEN cp * 1.0 / r ELSE 0 END)
                   / least(k, count(*) FILTER (WHERE label = 1)) END AS value
  FROM cum CROSS JOIN (VALUES (10), (100), (1000)) ks(k)
  GROUP BY model_id, split, iteration, subset, k)
"""

MEAN_LOG_LOSS = "WITH " + _CLEAN + """
SELECT model_id, split, iteration, subset, count(*) AS n,
       avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS value
FROM c GROUP BY model_id, split, iteration, subset
"""

ERROR_RATE = "WITH " + _CLEAN + """
SELECT model_id, split, iteration, subset, count(*) AS n,
       avg(CASE WHEN CAST(score > 0.5 AS INTEGER) <> label THEN 1.0 ELSE 0.0 END) AS value
FROM c GROUP BY model_id, split, iteration, subset
"""

MEAN_KL_DIVERGENCE = "WITH " + _CLEAN + """
SELECT model_id, split, iteration, subset,
       avg(CASE WHEN label > 0 THEN label * ln(label / p) ELSE 0 END
           + CASE WHEN label < 1 THEN (1 - label) * ln((1 - label) / (1 - p)) ELSE 0 END) AS value
FROM c GROUP BY model_id, split, iteration, subset
"""

RANK_AUC = "WITH " + _AUC + "SELECT * FROM auc"

TOP_K_AVERAGE_PRECISION = "WITH " + _AP + "SELECT * FROM ap"

ALL_METRICS_LONG = "WITH " + _AP.replace("ranked AS", "ranked_ap AS").replace("FROM ranked", "FROM ranked_ap") + """,
""" + _AUC.replace(_CLEAN, "").lstrip(", \n") + """
SELECT model_id, split, iteration, subset, 'binary_logloss' AS metric,
       avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS value FROM c GROUP BY model_id, split, iteration, subset
UNION ALL
SELECT model_id, split, iteration, subset, 'binary_error',
       avg(CASE WHEN CAST(score > 0.5 AS INTEGER) <> label THEN 1.0 ELSE 0.0 END) FROM c
GROUP BY model_id, split, iteration, subset
UNION ALL
SELECT model_id, split, iteration, subset, 'auc', value FROM auc
UNION ALL
SELECT * FROM ap
"""
