"""Reference SQL (DuckDB) for the streaming jobs' final tables, over the
input tables registered as views."""

from __future__ import annotations

from estimark.operators.prepare_sql import COERCED_CTE, INGEST_ISSUE_FILES_SQL, TEST_RANKED_CTE
from estimark.plans.default_model_sql import ESTIMATE_BACKLOG_REQUESTS_SQL

STREAM_INGEST_ISSUE_FILES_SQL = INGEST_ISSUE_FILES_SQL

STREAM_ESTIMATE_REQUESTS_SQL = ESTIMATE_BACKLOG_REQUESTS_SQL

# Only scored evaluated lines count.
STREAM_EVALUATE_SCORES_SQL = f"""WITH {COERCED_CTE},
{TEST_RANKED_CTE},
per_run AS (
  SELECT r.run_id, t.* FROM test_ranked t JOIN runs r ON r.limit_test_rows IS NULL OR t.rnk <= r.limit_test_rows),
scores AS (SELECT DISTINCT run_id, file_name, line_no, y_pred FROM model_scores)
SELECT p.run_id, p.project, count(*) AS test_size, avg(abs(p.storypoint - s.y_pred)) AS mae
FROM per_run p JOIN scores s USING (run_id, file_name, line_no)
GROUP BY p.run_id, p.project ORDER BY p.run_id, p.project"""
