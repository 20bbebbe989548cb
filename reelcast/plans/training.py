"""Jobs over the metrics logged while training ranking models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import training_log
from reelcast.sources.tables import read_table

LOG_COLUMNS = ("run", "step", "metric", "value", "logged_at")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_log", *LOG_COLUMNS)


def smooth_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Centred five-step rolling mean and deviation of every run's metrics."""
    return training_log.smooth(_log(spark, folder), 5)


def metric_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-norm spread, peaks and ratios to the full-history DIN run."""
    return training_log.stability(_log(spark, folder), "grad_norm", "din_full")


def convergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loss convergence of the DIN-SIM run against the full-history DIN run."""
    return training_log.convergence(_log(spark, folder), "din_full", "din_sim")


_LATEST_CTE = """latest AS (
  SELECT run, metric, step, arg_max(value, logged_at) AS value FROM train_log GROUP BY run, metric, step)"""

SMOOTH_METRICS_SQL = f"""WITH {_LATEST_CTE},
w AS (SELECT run, metric, step, value,
  AVG(CASE WHEN NOT isnan(value) THEN value END) OVER f AS mean,
  STDDEV_SAMP(CASE WHEN NOT isnan(value) THEN value END) OVER f AS sd,
  COUNT(CASE WHEN NOT isnan(value) THEN value END) OVER f AS k
  FROM latest WINDOW f AS (PARTITION BY run, metric ORDER BY step ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))
SELECT run, metric, step::INTEGER AS step, value, mean, CASE WHEN k > 0 THEN COALESCE(sd, 0.0) END AS std FROM w"""

METRIC_STABILITY_SQL = f"""WITH {_LATEST_CTE},
g AS (SELECT run, step, value FROM latest WHERE metric = 'grad_norm' AND value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT run, AVG(value) AS mean, STDDEV_POP(value) AS std, MIN(value) AS min, MAX(value) AS max,
  quantile_cont(value, 0.9) AS p90 FROM g GROUP BY run),
sp AS (SELECT g.run, list_sort(list(g.step::INTEGER))[1:5] AS spike_steps FROM g JOIN s USING (run)
  WHERE g.value > s.p90 GROUP BY g.run),
b AS (SELECT std AS bstd, max AS bmax FROM s WHERE run = 'din_full')
SELECT s.run, mean, std, min, max, p90, COALESCE(spike_steps, []::INTEGER[]) AS spike_steps,
  std / GREATEST(b.bstd, 1e-8) AS std_ratio, max / GREATEST(b.bmax, 1e-8) AS peak_ratio
FROM s LEFT JOIN sp USING (run) LEFT JOIN b ON TRUE"""

CONVERGENCE_REPORT_SQL = f"""WITH {_LATEST_CTE},
c AS (SELECT run, step, value, ROW_NUMBER() OVER (PARTITION BY run ORDER BY step) - 1 AS pos,
  COUNT(*) OVER (PARTITION BY run) AS n
  FROM latest WHERE metric = 'loss' AND run IN ('din_full', 'din_sim') AND value IS NOT NULL AND NOT isnan(value)),
e AS (SELECT run, MAX(CASE WHEN pos = 0 THEN value END) AS first, MAX(CASE WHEN pos = n - 1 THEN value END) AS last,
  MAX(n) AS n, SUM(value) AS total FROM c GROUP BY run),
t AS (SELECT (MAX(first) + MIN(last)) / 2 AS threshold FROM e),
r AS (SELECT e.run, COALESCE((SELECT MIN(pos) FROM c, t WHERE c.run = e.run AND c.value < t.threshold), e.n) AS steps,
  total - (first + last) / 2 AS area FROM e)
SELECT t.threshold,
  (SELECT steps FROM r WHERE run = 'din_full')::INTEGER AS steps_a,
  (SELECT steps FROM r WHERE run = 'din_sim')::INTEGER AS steps_b,
  (SELECT steps FROM r WHERE run = 'din_full') / GREATEST((SELECT steps FROM r WHERE run = 'din_sim'), 1)::DOUBLE AS speedup,
  (SELECT area FROM r WHERE run = 'din_full') AS area_a, (SELECT area FROM r WHERE run = 'din_sim') AS area_b,
  ((SELECT area FROM r WHERE run = 'din_full') - (SELECT area FROM r WHERE run = 'din_sim')) / (SELECT area FROM r WHERE run = 'din_full') AS area_gain
FROM t"""
