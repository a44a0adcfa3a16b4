"""Reference SQL (DuckDB) for evidence, metrics, suggestions and profiles of
the earliest recorded run, over the input tables registered as views."""

from __future__ import annotations

from estimark.operators.prepare_sql import COERCED_CTE, LINES_CTE, PROJECT_SQL_EXPR, TEST_RANKED_CTE

EVIDENCE_CTE = f"""{COERCED_CTE},
{TEST_RANKED_CTE},
run AS (SELECT * FROM runs WHERE run_id = (SELECT min(run_id) FROM runs)),
evaluated AS (SELECT * FROM test_ranked
  WHERE (SELECT limit_test_rows FROM run) IS NULL OR rnk <= (SELECT limit_test_rows FROM run)),
scores AS (SELECT DISTINCT file_name, line_no, y_pred FROM model_scores
  WHERE run_id = (SELECT run_id FROM run)),
evidence AS (
  SELECT e.file_name, e.line_no AS row_ord, e.issue_id, e.project, e.title, e.storypoint AS y_true, s.y_pred,
         abs(e.storypoint - s.y_pred) AS abs_error
  FROM evaluated e LEFT JOIN scores s USING (file_name, line_no))"""

PREDICTION_EVIDENCE_SQL = f"""WITH {EVIDENCE_CTE}
SELECT row_ord, issue_id, project, title, y_true, y_pred, abs_error FROM evidence"""

MAE_PER_PROJECT_SQL = f"""WITH {EVIDENCE_CTE}
SELECT project, count(*) AS test_size, avg(abs_error) AS mae FROM evidence GROUP BY project ORDER BY project"""

RMSE_PER_PROJECT_SQL = f"""WITH {EVIDENCE_CTE}
SELECT project, count(*) AS n, sqrt(avg(abs_error * abs_error)) AS rmse FROM evidence GROUP BY project ORDER BY project"""

ACCURACY_WITHIN_SQL = f"""WITH {EVIDENCE_CTE}
SELECT project, count(*) AS n, count(*) FILTER (WHERE abs_error <= 1.0) AS n_within,
       (count(*) FILTER (WHERE abs_error <= 1.0)) / count(*) AS accuracy
FROM evidence GROUP BY project ORDER BY project"""

MDAE_PER_PROJECT_SQL = f"""WITH {EVIDENCE_CTE}
SELECT project, count(*) AS n, median(abs_error) AS mdae FROM evidence GROUP BY project ORDER BY project"""

ERROR_METRICS_PER_PROJECT_SQL = f"""WITH {EVIDENCE_CTE}
SELECT project, count(*) AS test_size, avg(abs_error) AS mae, sqrt(avg(abs_error * abs_error)) AS rmse,
       median(abs_error) AS mdae, (count(*) FILTER (WHERE abs_error <= 1.0)) / count(*) AS accuracy
FROM evidence GROUP BY project ORDER BY project"""

OVERALL_ERROR_METRICS_SQL = f"""WITH {EVIDENCE_CTE}
SELECT count(*) AS n, avg(abs_error) AS mae, sqrt(avg(abs_error * abs_error)) AS rmse,
       median(abs_error) AS mdae, count(*) FILTER (WHERE abs_error <= 1.0) AS n_within_1,
       (count(*) FILTER (WHERE abs_error <= 1.0)) / count(*) AS accuracy_within_1,
       (SELECT avg(m) FROM (SELECT avg(abs_error) AS m FROM evidence GROUP BY project)) AS mean_project_mae
FROM evidence"""

ERROR_BY_TRUE_POINTS_SQL = f"""WITH {EVIDENCE_CTE}
SELECT project, y_true, count(*) AS n, avg(abs_error) AS mae, avg(y_pred - y_true) AS mean_error
FROM evidence GROUP BY project, y_true ORDER BY project, y_true"""

SUGGESTED_SQL_EXPR = "round_even((CASE WHEN isnan(y_pred) OR y_pred < 0 THEN 0.0 ELSE y_pred END) * 2, 0) / 2"

SUGGESTION_ERROR_METRICS_SQL = f"""WITH {EVIDENCE_CTE},
shown AS (SELECT *, {SUGGESTED_SQL_EXPR} AS final FROM evidence)
SELECT project, count(*) AS test_size, avg(abs_error) AS mae_raw, avg(abs(y_true - final)) AS mae_suggested,
       avg(CASE WHEN final = y_true THEN 1.0 ELSE 0.0 END) AS exact_share
FROM shown GROUP BY project ORDER BY project"""

SUGGESTION_CALIBRATION_SQL = f"""WITH {EVIDENCE_CTE},
shown AS (SELECT *, {SUGGESTED_SQL_EXPR} AS suggested FROM evidence)
SELECT project, suggested, count(*) AS n, avg(y_true) AS mean_true, avg(suggested - y_true) AS mean_error,
       avg(abs(suggested - y_true)) AS mae
FROM shown GROUP BY project, suggested ORDER BY project, suggested"""

WORST_PREDICTIONS_PER_PROJECT_SQL = f"""WITH {EVIDENCE_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY project ORDER BY abs_error DESC, row_ord) AS rnk FROM evidence)
SELECT project, rnk::INTEGER AS rank, row_ord, issue_id, title, y_true, y_pred, abs_error
FROM ranked WHERE rnk <= 10"""

DISTINCT_SCORES_CTE = "distinct_scores AS (SELECT DISTINCT run_id, file_name, line_no, y_pred FROM model_scores)"

CLAMP_NONNEGATIVE_SQL = f"""WITH {DISTINCT_SCORES_CTE}
SELECT run_id, file_name, line_no, y_pred,
       CASE WHEN isnan(y_pred) OR y_pred < 0 THEN 0.0 ELSE y_pred END AS clamped
FROM distinct_scores"""

ROUND_TO_HALF_SQL = f"""WITH {DISTINCT_SCORES_CTE}
SELECT run_id, file_name, line_no, y_pred, round_even(y_pred * 2, 0) / 2 AS rounded FROM distinct_scores"""

SUGGEST_ESTIMATES_SQL = f"""WITH {DISTINCT_SCORES_CTE},
shown AS (
  SELECT run_id, file_name, line_no, y_pred AS raw,
         round_even((CASE WHEN isnan(y_pred) OR y_pred < 0 THEN 0.0 ELSE y_pred END) * 2, 0) / 2 AS final
  FROM distinct_scores WHERE run_id = (SELECT min(run_id) FROM runs))
SELECT run_id, file_name, line_no, raw, final, printf('%.3f', raw) AS raw_text, printf('%.1f', final) AS final_text
FROM shown"""

RAW_SCORE_ANOMALIES_SQL = f"""WITH {DISTINCT_SCORES_CTE},
known AS (SELECT DISTINCT file_name, line_no FROM tracker_issues),
joined AS (
  SELECT s.*, {PROJECT_SQL_EXPR.replace('file_name', 's.file_name')} AS project, k.line_no IS NOT NULL AS matched
  FROM distinct_scores s LEFT JOIN known k ON s.file_name = k.file_name AND s.line_no = k.line_no)
SELECT run_id, project, count(*) AS n_scores,
       count(*) FILTER (WHERE y_pred < 0) AS n_negative,
       count(*) FILTER (WHERE isnan(y_pred)) AS n_nan,
       min(y_pred) FILTER (WHERE NOT isnan(y_pred)) AS min_pred,
       max(y_pred) FILTER (WHERE NOT isnan(y_pred)) AS max_pred,
       count(*) FILTER (WHERE NOT matched) AS n_unmatched
FROM joined GROUP BY run_id, project ORDER BY run_id, project"""

SPLIT_SQL_EXPR = """CASE WHEN coalesce(contains(lower(split_mark), 'test'), false) THEN 'test'
     WHEN trim(lower(split_mark)) = 'train' THEN 'train'
     WHEN starts_with(trim(lower(split_mark)), 'valid') THEN 'validation'
     ELSE 'other' END"""

SPLIT_COUNTS_PER_PROJECT_SQL = f"""WITH {LINES_CTE}
SELECT project, {SPLIT_SQL_EXPR} AS split, count(*) AS n_lines, count(DISTINCT issue_id) AS n_distinct_ids
FROM lines GROUP BY ALL ORDER BY project, split"""

STORY_POINT_DISTRIBUTION_SQL = f"""WITH {LINES_CTE},
counts AS (
  SELECT project, {SPLIT_SQL_EXPR} AS split,
         CASE WHEN isnan(storypoint) THEN NULL ELSE storypoint END AS storypoint, count(*) AS n_lines
  FROM lines GROUP BY ALL)
SELECT project, split, storypoint, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY project, split) AS share
FROM counts ORDER BY project, split, storypoint"""

REPEATED_ISSUE_KEYS_SQL = f"""WITH {LINES_CTE}
SELECT project, issue_id, count(*) AS n_lines, count(DISTINCT storypoint) AS n_labels, min(line_no) AS first_line,
       count(DISTINCT storypoint) > 1 AS conflicting
FROM lines WHERE issue_id IS NOT NULL GROUP BY project, issue_id HAVING count(*) > 1 ORDER BY project, issue_id"""

SCORE_SHIFT_BETWEEN_RUNS_SQL = f"""WITH ids AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS k FROM runs),
a AS (SELECT DISTINCT file_name, line_no, y_pred FROM model_scores
      WHERE run_id = (SELECT run_id FROM ids WHERE k = 1) AND NOT isnan(y_pred)),
b AS (SELECT DISTINCT file_name, line_no, y_pred FROM model_scores
      WHERE run_id = (SELECT run_id FROM ids WHERE k = 2) AND NOT isnan(y_pred)),
both_runs AS (SELECT a.file_name, b.y_pred - a.y_pred AS shift FROM a JOIN b USING (file_name, line_no))
SELECT {PROJECT_SQL_EXPR} AS project, count(*) AS n_common, avg(shift) AS mean_shift, avg(abs(shift)) AS mean_abs_shift,
       max(abs(shift)) AS max_abs_shift
FROM both_runs GROUP BY ALL ORDER BY project"""
