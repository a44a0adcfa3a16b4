"""Reference SQL (DuckDB) for the default estimator's jobs (shrinkage 1,
20 tokens, V = 50,000, titles only), over the input tables as views."""

from __future__ import annotations

from estimark.operators.prepare_sql import (
    COERCED_CTE,
    DISTINCT_REQUESTS_CTE,
    MISSING_WORDS_SQL_LIST,
    REQUEST_TEXT_SQL_EXPR,
    TEST_RANKED_CTE,
    token_ids_sql,
)


def _weights_ctes(lambdas: str = "[1.0]") -> str:
    """Training lines, statistics and weights for each shrinkage value in the
    DuckDB list ``lambdas``."""
    return f"""{COERCED_CTE},
train AS (
  SELECT project, storypoint AS y, {token_ids_sql('title')} AS ids FROM coerced
  WHERE trim(lower(split_mark)) = 'train' AND storypoint IS NOT NULL AND NOT isnan(storypoint)),
bias AS (SELECT project, count(*) AS n, avg(y) AS bias FROM train GROUP BY project),
occ AS (SELECT t.project, t.y - b.bias AS r, unnest(t.ids) AS token_id FROM train t JOIN bias b USING (project)),
occ_lam AS (SELECT *, unnest({lambdas}) AS lam FROM occ),
base AS (SELECT lam, token_id, count(*) AS n, sum(r) / (count(*) + lam) AS base FROM occ_lam GROUP BY lam, token_id),
delta AS (
  SELECT o.lam, o.project, o.token_id, count(*) AS n, sum(o.r - b.base) / (count(*) + o.lam) AS value
  FROM occ_lam o JOIN base b USING (lam, token_id) GROUP BY o.lam, o.project, o.token_id)"""


def _score_ctes(rows: str, key: str, lambdas: str = "[1.0]") -> str:
    """Per-row predictions ``pred(lam, <key>, project, y_pred)`` for ``rows``
    holding the key, project and ids."""
    return f"""rows_lam AS (SELECT *, unnest({lambdas}) AS lam FROM {rows}),
row_occ AS (SELECT lam, {key}, project, unnest(ids) AS token_id FROM rows_lam),
row_weight AS (
  SELECT o.lam, o.{key}, sum(coalesce(b.base, 0) + coalesce(d.value, 0)) AS s, count(*) AS k
  FROM row_occ o
  LEFT JOIN base b ON b.lam = o.lam AND b.token_id = o.token_id
  LEFT JOIN delta d ON d.lam = o.lam AND d.project = o.project AND d.token_id = o.token_id
  GROUP BY o.lam, o.{key}),
pred AS (
  SELECT r.lam, r.{key}, r.project, bias.bias + coalesce(w.s / w.k, 0) AS y_pred
  FROM rows_lam r
  LEFT JOIN row_weight w ON w.lam = r.lam AND w.{key} = r.{key}
  LEFT JOIN bias ON bias.project = r.project)"""


FIT_PROJECT_MODELS_SQL = f"""WITH {_weights_ctes()}
SELECT 'bias' AS component, project, NULL::INTEGER AS token_id, n, bias AS value FROM bias
UNION ALL SELECT 'base', NULL, token_id, n, base FROM base
UNION ALL SELECT 'delta', project, token_id, n, value FROM delta"""

SCORE_DEFAULT_MODEL_SQL = f"""WITH {_weights_ctes()},
rows AS (SELECT file_name || '#' || line_no AS row_key, file_name, line_no, project, {token_ids_sql('title')} AS ids
         FROM coerced),
{_score_ctes('rows', 'row_key')}
SELECT r.file_name, r.line_no, r.project, p.y_pred FROM rows r JOIN pred p USING (row_key)"""

EVALUATE_DEFAULT_MODEL_SQL = f"""WITH {_weights_ctes()},
{TEST_RANKED_CTE},
rows AS (SELECT file_name || '#' || line_no AS row_key, project, storypoint, {token_ids_sql('title')} AS ids
         FROM test_ranked WHERE rnk <= 100),
{_score_ctes('rows', 'row_key')}
SELECT r.project, count(*) AS test_size, avg(abs(r.storypoint - p.y_pred)) AS mae
FROM rows r JOIN pred p USING (row_key) GROUP BY r.project ORDER BY r.project"""

# The supplied-model evaluation served with the default estimator's weights,
# under the earliest run's settings (20 tokens, titles only, 100 lines).
EVALUATE_SUPPLIED_MODEL_SQL = EVALUATE_DEFAULT_MODEL_SQL

EVALUATE_MEAN_LABEL_BASELINE_SQL = f"""WITH {COERCED_CTE},
{TEST_RANKED_CTE},
means AS (SELECT project, avg(storypoint) AS m FROM coerced
          WHERE trim(lower(split_mark)) = 'train' AND storypoint IS NOT NULL AND NOT isnan(storypoint)
          GROUP BY project)
SELECT t.project, count(*) AS test_size, avg(abs(t.storypoint - m.m)) AS mae
FROM test_ranked t JOIN means m USING (project) WHERE t.rnk <= 100 GROUP BY t.project ORDER BY t.project"""

GRID_SQL = "[0.1, 1.0, 10.0, 100.0]"

TUNE_SHRINKAGE_ON_VALIDATION_SQL = f"""WITH {_weights_ctes(GRID_SQL)},
rows AS (SELECT file_name || '#' || line_no AS row_key, project, storypoint, {token_ids_sql('title')} AS ids
         FROM coerced
         WHERE starts_with(trim(lower(split_mark)), 'valid') AND storypoint IS NOT NULL AND NOT isnan(storypoint)
           AND project IN (SELECT project FROM bias)),
{_score_ctes('rows', 'row_key', GRID_SQL)},
per_lam AS (
  SELECT p.lam, count(*) AS n, avg(abs(r.storypoint - p.y_pred)) AS mae
  FROM rows r JOIN pred p USING (row_key) GROUP BY p.lam)
SELECT lam AS lambda, n, mae, row_number() OVER (ORDER BY mae, lam) = 1 AS chosen FROM per_lam ORDER BY lam"""

REQUEST_ROWS_CTE = f"""{DISTINCT_REQUESTS_CTE},
sent AS (SELECT request_id, lower(trim(project)) AS p, {token_ids_sql(REQUEST_TEXT_SQL_EXPR)} AS ids FROM requests)"""

ESTIMATE_BACKLOG_REQUESTS_SQL = f"""WITH {_weights_ctes()},
{REQUEST_ROWS_CTE},
rows AS (SELECT request_id, CASE WHEN p IN (SELECT project FROM bias) THEN p END AS project, ids FROM sent),
{_score_ctes('rows', 'request_id')},
shown AS (
  SELECT request_id, project, y_pred AS raw,
         round_even((CASE WHEN isnan(y_pred) OR y_pred < 0 THEN 0.0 ELSE y_pred END) * 2, 0) / 2 AS estimate
  FROM pred)
SELECT request_id, project, raw, estimate, printf('%.3f', raw) AS raw_text, printf('%.1f', estimate) AS estimate_text
FROM shown"""

SCORE_REQUESTS_SQL = f"""WITH {_weights_ctes()},
{REQUEST_ROWS_CTE},
rows AS (SELECT request_id, 'harborview' AS project, ids FROM sent),
{_score_ctes('rows', 'request_id')}
SELECT request_id, y_pred AS raw FROM pred"""

ESTIMATE_STORY_SAMPLES_SQL = f"""WITH {_weights_ctes()},
samples AS (
  SELECT row_number() OVER () AS row_key, title, user_story, point,
    CASE WHEN title IN ({MISSING_WORDS_SQL_LIST}) THEN '' ELSE title END AS shown FROM story_samples),
rows AS (
  SELECT row_key, 'harborview' AS project,
    {token_ids_sql("shown || CASE WHEN length(user_story) > 0 THEN chr(10) || chr(10) || user_story ELSE '' END")} AS ids
  FROM samples),
{_score_ctes('rows', 'row_key')}
SELECT s.title, s.user_story, s.point, p.y_pred AS raw,
  round_even((CASE WHEN isnan(p.y_pred) OR p.y_pred < 0 THEN 0.0 ELSE p.y_pred END) * 2, 0) / 2 AS estimate
FROM samples s JOIN pred p USING (row_key)"""

CROSS_PROJECT_ERRORS_SQL = f"""WITH {_weights_ctes()},
rows AS (
  SELECT c.file_name || '#' || c.line_no || '#' || b.project AS row_key, c.project AS line_project, c.storypoint,
    b.project, {token_ids_sql('c.title')} AS ids
  FROM coerced c CROSS JOIN bias b WHERE contains(lower(c.split_mark), 'test')),
{_score_ctes('rows', 'row_key')}
SELECT r.project AS model_project, r.line_project AS project, count(*) AS test_size,
  avg(abs(r.storypoint - p.y_pred)) AS mae
FROM rows r JOIN pred p USING (row_key) GROUP BY r.project, r.line_project"""
