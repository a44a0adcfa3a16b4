"""Reference SQL (DuckDB) for the evaluation runs, over the input tables
registered as views. Single-run statements use the earliest recorded run."""

from __future__ import annotations

from estimark.operators.metrics_sql import EVIDENCE_CTE, MAE_PER_PROJECT_SQL
from estimark.operators.prepare_sql import COERCED_CTE, LINES_CTE, TEST_RANKED_CTE

EVALUATE_SUPPLIED_SCORES_SQL = MAE_PER_PROJECT_SQL

WRITE_PROJECT_METRICS_SQL = MAE_PER_PROJECT_SQL

WRITE_PREDICTIONS_SQL = f"""WITH {EVIDENCE_CTE}
SELECT issue_id, project, title, y_true, y_pred, abs_error FROM evidence"""

METRICS_FROM_PREDICTION_FILES_SQL = f"""WITH {EVIDENCE_CTE}
SELECT project, count(*) AS test_size, avg(abs(y_true - y_pred)) AS mae, avg(abs_error) AS mae_recorded,
       true AS agree
FROM evidence GROUP BY project ORDER BY project"""

RUN_METRICS_CTE = f"""{COERCED_CTE},
{TEST_RANKED_CTE},
per_run AS (
  SELECT r.run_id, t.* FROM test_ranked t JOIN runs r ON r.limit_test_rows IS NULL OR t.rnk <= r.limit_test_rows),
scores AS (SELECT DISTINCT run_id, file_name, line_no, y_pred FROM model_scores),
run_metrics AS (
  SELECT p.run_id, p.project, count(*) AS test_size, avg(abs(p.storypoint - s.y_pred)) AS mae
  FROM per_run p LEFT JOIN scores s USING (run_id, file_name, line_no)
  GROUP BY p.run_id, p.project)"""

EVALUATE_ALL_RUNS_SQL = f"""WITH {RUN_METRICS_CTE}
SELECT run_id, project, test_size, mae FROM run_metrics ORDER BY run_id, project"""

BEST_RUN_PER_PROJECT_SQL = f"""WITH {RUN_METRICS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY project ORDER BY mae, run_id) AS rnk FROM run_metrics)
SELECT project, run_id, test_size, mae FROM ranked WHERE rnk = 1 ORDER BY project"""

COMPARE_RUN_MAES_SQL = f"""WITH {RUN_METRICS_CTE},
ids AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS k FROM runs),
a AS (SELECT * FROM run_metrics WHERE run_id = (SELECT run_id FROM ids WHERE k = 1)),
b AS (SELECT * FROM run_metrics WHERE run_id = (SELECT run_id FROM ids WHERE k = 2))
SELECT a.project, a.test_size AS test_size_a, a.mae AS mae_a, b.test_size AS test_size_b, b.mae AS mae_b,
       b.mae - a.mae AS mae_diff
FROM a JOIN b USING (project) ORDER BY project"""

EXPORT_RECORDED_RESULTS_SQL = f"""WITH {EVIDENCE_CTE},
ids AS (WITH {LINES_CTE} SELECT DISTINCT project, id_column FROM files)
SELECT 'predictions_' || project || '.csv' AS file_name,
       row_number() OVER (PARTITION BY project ORDER BY row_ord) AS position, id_column,
       CASE WHEN id_column IS NOT NULL THEN coalesce(nullif(issue_id, ''), 'nan') END AS issue_id,
       project, title, y_true, y_pred, abs_error
FROM evidence JOIN ids USING (project)"""
