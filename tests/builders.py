"""Small input tables built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

LINE_SCHEMA = (
    "file_name STRING, line_no BIGINT, issuekey STRING, issue_id STRING, id STRING, key STRING, "
    "title STRING, description STRING, storypoint DOUBLE, split_mark STRING"
)


def line(file_name, line_no, title, storypoint, split_mark, description=None, issuekey=None, issue_id=None,
         id_=None, key=None):
    return (file_name, line_no, issuekey, issue_id, id_, key, title, description, storypoint, split_mark)


def write_tables(spark: SparkSession, folder: str, files, lines, registry=None, runs=None, scores=None,
                 requests=None, samples=None) -> str:
    """Write the given rows as the Parquet tables of ``folder``."""
    os.makedirs(folder, exist_ok=True)

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )

    save("issue_files", [(f, h, T0) for f, h in files],
         "file_name STRING, header ARRAY<STRING>, modified_at TIMESTAMP")
    save("tracker_issues", lines, LINE_SCHEMA)
    projects = registry if registry is not None else sorted({f.rsplit(".", 1)[0].lower() for f, _ in files})
    save("model_registry", [(p, f"adapters/{p}", "base/test", T0) for p in projects],
         "project STRING, adapter_id STRING, base_model_id STRING, registered_at TIMESTAMP")
    save("runs", runs if runs is not None else [(1, "base/test", 20, 16, False, 100, T0)],
         "run_id BIGINT, base_model_id STRING, max_len INT, batch_size INT, use_description BOOLEAN, "
         "limit_test_rows INT, started_at TIMESTAMP")
    save("model_scores", scores or [], "run_id BIGINT, file_name STRING, line_no BIGINT, y_pred DOUBLE, scored_at TIMESTAMP")
    save("estimate_requests", requests or [],
         "request_id BIGINT, project STRING, title STRING, description STRING, submitted_at TIMESTAMP, "
         "received_at TIMESTAMP")
    save("story_samples", samples or [], "title STRING, user_story STRING, point DOUBLE")
    return folder
