"""Reference SQL (DuckDB) for the preparation and validation queries, over
the input tables registered as views under their own names. Tests compare
the Spark jobs with these statements.

The fragments below are shared common table expressions; each ``*_SQL``
constant is a complete statement named for what it computes.
"""

from __future__ import annotations

from estimark.config import MISSING_VALUE_WORDS

MISSING_WORDS_SQL_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in MISSING_VALUE_WORDS)

# Unicode white space (as Python's str.isspace) plus the separators
# U+001C..U+001F; a text with no other character is blank.
NON_BLANK_CLASS_SQL = (
    r"[^\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

PROJECT_SQL_EXPR = (
    "lower(CASE WHEN regexp_extract(file_name, '^(.+)\\.[^.]*$', 1) = '' THEN file_name "
    "ELSE regexp_extract(file_name, '^(.+)\\.[^.]*$', 1) END)"
)

FILES_CTE = f"""files AS (
  SELECT file_name, header, {PROJECT_SQL_EXPR} AS project,
    CASE WHEN list_contains(header, 'issuekey') THEN 'issuekey'
         WHEN list_contains(header, 'issue_id') THEN 'issue_id'
         WHEN list_contains(header, 'id') THEN 'id'
         WHEN list_contains(header, 'key') THEN 'key' END AS id_column,
    list_contains(header, 'description') AS has_description
  FROM issue_files)"""

SCANNED_CTE = """scanned AS (
  SELECT t.file_name, t.line_no,
    CASE WHEN list_contains(f.header, 'issuekey') THEN t.issuekey END AS issuekey,
    CASE WHEN list_contains(f.header, 'issue_id') THEN t.issue_id END AS issue_id,
    CASE WHEN list_contains(f.header, 'id') THEN t.id END AS id,
    CASE WHEN list_contains(f.header, 'key') THEN t.key END AS key,
    CASE WHEN list_contains(f.header, 'title') THEN t.title END AS title,
    CASE WHEN list_contains(f.header, 'description') THEN t.description END AS description,
    CASE WHEN list_contains(f.header, 'storypoint') THEN t.storypoint END AS storypoint,
    CASE WHEN list_contains(f.header, 'split_mark') THEN t.split_mark END AS split_mark
  FROM tracker_issues t JOIN issue_files f USING (file_name))"""

LINES_CTE = f"""{FILES_CTE},
{SCANNED_CTE},
lines AS (
  SELECT s.file_name, s.line_no, f.project, f.id_column, f.has_description,
    CASE f.id_column WHEN 'issuekey' THEN s.issuekey WHEN 'issue_id' THEN s.issue_id
                     WHEN 'id' THEN s.id WHEN 'key' THEN s.key END AS issue_id,
    s.title, s.description, s.storypoint, s.split_mark
  FROM scanned s JOIN files f USING (file_name))"""

COERCED_CTE = f"""{LINES_CTE},
coerced AS (
  SELECT * REPLACE (
    CASE WHEN title IS NULL OR title IN ({MISSING_WORDS_SQL_LIST}) THEN '' ELSE title END AS title,
    CASE WHEN NOT has_description OR description IS NULL OR description IN ({MISSING_WORDS_SQL_LIST})
         THEN '' ELSE description END AS description)
  FROM lines)"""

TEST_RANKED_CTE = """test_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY project ORDER BY line_no, file_name) AS rnk
  FROM coerced WHERE coalesce(contains(lower(split_mark), 'test'), false))"""


def token_ids_sql(text: str, max_len: int = 20, vocab_size: int = 50_000) -> str:
    """DuckDB expression: the first ``max_len`` token ids of ``text``."""
    return (
        f"list_slice(list_transform(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}]+'), "
        f"lambda x: (1 + (('0x' || substr(md5(x), 1, 8))::UBIGINT % {vocab_size}))::INTEGER), 1, {max_len})"
    )


SCAN_ISSUE_FILES_SQL = f"""WITH {SCANNED_CTE}
SELECT file_name, line_no, issuekey, issue_id, id, key, title, description, storypoint, split_mark FROM scanned"""

PROJECT_FROM_FILENAME_SQL = f"SELECT file_name, {PROJECT_SQL_EXPR} AS project FROM issue_files"

REQUIRED_COLUMNS_SQL_LIST = "['title', 'storypoint', 'split_mark']"

CHECK_REQUIRED_COLUMNS_SQL = f"""SELECT file_name, c AS missing_column
FROM (SELECT file_name, header, unnest({REQUIRED_COLUMNS_SQL_LIST}) AS c FROM issue_files)
WHERE NOT list_contains(header, c)"""

FILTER_TEST_SPLIT_SQL = """SELECT file_name, line_no, split_mark FROM tracker_issues
WHERE coalesce(contains(lower(split_mark), 'test'), false)"""

COERCE_ISSUE_FIELDS_SQL = f"""WITH {COERCED_CTE}
SELECT file_name, line_no, title, description, storypoint FROM coerced"""

RESOLVE_ID_COLUMN_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_no, id_column, issue_id FROM lines"""

PROJECTS_WITHOUT_TEST_ROWS_SQL = f"""WITH {FILES_CTE}
SELECT DISTINCT project FROM files
WHERE project NOT IN (
  SELECT f.project FROM tracker_issues t JOIN files f USING (file_name)
  WHERE coalesce(contains(lower(t.split_mark), 'test'), false))"""

HEAD_PER_PROJECT_SQL = f"""WITH {COERCED_CTE},
{TEST_RANKED_CTE}
SELECT project, line_no AS row_ord, rnk::INTEGER AS rank FROM test_ranked WHERE rnk <= 100"""

ROUTE_PROJECT_MODEL_SQL = f"""WITH {LINES_CTE}
SELECT l.file_name, l.line_no, l.project, r.adapter_id, r.base_model_id
FROM lines l JOIN model_registry r USING (project)
WHERE coalesce(contains(lower(l.split_mark), 'test'), false)"""

VALIDATE_ISSUE_FILES_SQL = f"""WITH {COERCED_CTE},
{TEST_RANKED_CTE},
run AS (SELECT * FROM runs WHERE run_id = (SELECT min(run_id) FROM runs)),
evaluated AS (SELECT * FROM test_ranked
  WHERE (SELECT limit_test_rows FROM run) IS NULL OR rnk <= (SELECT limit_test_rows FROM run))
SELECT file_name, project, 'missing_column' AS "check", c AS detail
  FROM (SELECT file_name, project, header, unnest({REQUIRED_COLUMNS_SQL_LIST}) AS c FROM files)
  WHERE NOT list_contains(header, c)
UNION ALL
SELECT file_name, project, 'same_project', NULL FROM files
  WHERE project IN (SELECT project FROM files GROUP BY project HAVING count(*) > 1)
UNION ALL
SELECT file_name, project, 'no_test_rows', NULL FROM files
  WHERE project NOT IN (SELECT f.project FROM tracker_issues t JOIN files f USING (file_name)
                        WHERE coalesce(contains(lower(t.split_mark), 'test'), false))
UNION ALL
SELECT file_name, project, 'no_model', NULL FROM files
  WHERE project NOT IN (SELECT project FROM model_registry)
UNION ALL
SELECT file_name, project, 'missing_label', CAST(line_no AS VARCHAR) FROM evaluated
  WHERE storypoint IS NULL OR isnan(storypoint)"""

INGEST_ISSUE_FILES_SQL = f"""WITH {LINES_CTE}
SELECT project, line_no AS row_ord, issue_id,
  CASE WHEN title IN ({MISSING_WORDS_SQL_LIST}) THEN NULL ELSE title END AS title,
  CASE WHEN has_description AND description NOT IN ({MISSING_WORDS_SQL_LIST}) THEN description END AS description,
  storypoint,
  CASE WHEN split_mark IN ({MISSING_WORDS_SQL_LIST}) THEN NULL ELSE split_mark END AS split_mark
FROM lines"""

COMPOSE_EVAL_TEXT_SQL = f"""WITH {COERCED_CTE}
SELECT file_name, line_no, title AS text FROM coerced"""

REQUEST_TEXT_SQL_EXPR = (
    "CASE WHEN description IS NOT NULL AND length(description) > 0 "
    "THEN title || chr(10) || chr(10) || description ELSE title END"
)

DISTINCT_REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM estimate_requests)"

COMPOSE_REQUEST_TEXT_SQL = f"""WITH {DISTINCT_REQUESTS_CTE}
SELECT request_id, {REQUEST_TEXT_SQL_EXPR} AS text FROM requests"""


def _encode_select(ids: str) -> str:
    return (
        f"list_concat({ids}, list_transform(range(20 - len({ids})), lambda i: 0)) AS input_ids, "
        f"list_concat(list_transform(range(len({ids})), lambda i: 1), "
        f"list_transform(range(20 - len({ids})), lambda i: 0)) AS attention_mask"
    )


ENCODE_FIXED_LENGTH_SQL = f"""WITH {COERCED_CTE},
enc AS (SELECT file_name, line_no, {token_ids_sql('title')} AS ids FROM coerced)
SELECT file_name, line_no, {_encode_select('ids')} FROM enc"""

ENCODE_REQUESTS_SQL = f"""WITH {DISTINCT_REQUESTS_CTE},
enc AS (SELECT request_id, {token_ids_sql(REQUEST_TEXT_SQL_EXPR)} AS ids FROM requests)
SELECT request_id, {_encode_select('ids')} FROM enc"""

WHITE_SPACE_CLASS_SQL = "[" + NON_BLANK_CLASS_SQL.removeprefix("[^")


def _known_text(*columns: str) -> str:
    """The first of ``columns`` that is neither null nor a missing-value word."""
    return "coalesce(" + ", ".join(f"CASE WHEN {c} NOT IN ({MISSING_WORDS_SQL_LIST}) THEN {c} END" for c in columns) + ")"


def _compact_sql(title: str, description: str) -> str:
    return f"regexp_replace(coalesce({title}, '') || coalesce({description}, ''), '{WHITE_SPACE_CLASS_SQL}', '', 'g')"


INGEST_ISSUE_VARIANTS_SQL = f"""WITH {COERCED_CTE},
variants AS (
  SELECT file_name, line_no, project, {_known_text('title', 'concat')} AS title,
    {_known_text('description', 'user_story')} AS description, coalesce(story_points, point) AS storypoint, split_mark
  FROM issue_variants),
known AS (SELECT project, {_compact_sql('title', 'description')} AS text, storypoint FROM coerced),
matches AS (
  SELECT v.file_name, v.line_no, count(*) AS n,
    bool_or(coalesce(k.storypoint = v.storypoint AND NOT isnan(v.storypoint), false)) AS same
  FROM variants v JOIN known k ON k.project = v.project AND k.text = {_compact_sql('v.title', 'v.description')}
  GROUP BY v.file_name, v.line_no)
SELECT v.*, coalesce(m.n, 0) AS originals, m.same AS same_label
FROM variants v LEFT JOIN matches m USING (file_name, line_no)"""

CHECK_SCORING_ADAPTERS_SQL = f"""WITH scores AS (SELECT DISTINCT run_id, file_name, line_no FROM model_scores),
records AS (SELECT DISTINCT run_id, file_name, line_no, adapter_id FROM score_adapters),
counts AS (
  SELECT run_id, {PROJECT_SQL_EXPR} AS project, adapter_id, count(*) AS n_scores
  FROM scores LEFT JOIN records USING (run_id, file_name, line_no) GROUP BY ALL)
SELECT run_id, project, adapter_id, n_scores,
  CASE WHEN adapter_id IS NULL THEN 'none'
       WHEN EXISTS (SELECT 1 FROM model_registry r WHERE r.project = c.project AND r.adapter_id = c.adapter_id) THEN 'own'
       WHEN EXISTS (SELECT 1 FROM model_registry r WHERE r.adapter_id = c.adapter_id) THEN 'other'
       ELSE 'unknown' END AS status
FROM counts c"""


def _title_words_sql(title: str) -> str:
    return f"list_distinct(regexp_extract_all(lower({title}), '[\\p{{L}}\\p{{N}}]+'))"


SIMILAR_PAST_ISSUES_SQL = f"""WITH {COERCED_CTE},
{DISTINCT_REQUESTS_CTE},
asked AS (SELECT request_id, lower(trim(project)) AS project, {_title_words_sql('title')} AS a FROM requests),
past AS (SELECT project, file_name, line_no, storypoint, {_title_words_sql('title')} AS b FROM coerced
         WHERE storypoint IS NOT NULL AND NOT isnan(storypoint)),
pairs AS (
  SELECT request_id, file_name, line_no, storypoint,
    len(list_intersect(a, b)) / (len(a) + len(b) - len(list_intersect(a, b))) AS similarity
  FROM asked JOIN past USING (project) WHERE len(a) > 0 AND len(b) > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, line_no, file_name) AS rnk
  FROM pairs WHERE similarity >= 0.3)
SELECT request_id, rnk::INTEGER AS rank, file_name, line_no, similarity, storypoint FROM ranked WHERE rnk <= 5"""
