"""The inputs of the evaluation and estimation jobs, read once per job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.config import EvalConfig
from estimark.operators.guards import ValidationError
from estimark.operators.prepare import coerce_issue_fields, issue_lines
from estimark.sources.tables import Tables


@dataclass
class Inputs:
    """Handles on the input DataFrames of a job.

    Built from a folder of tables (``from_tables``) or from DataFrames the
    caller already has, e.g. the output of ``read_export_csvs``.
    """

    spark: SparkSession
    issue_files: DataFrame
    tracker_issues: DataFrame
    model_registry: DataFrame | None = None
    runs: DataFrame | None = None
    model_scores: DataFrame | None = None
    estimate_requests: DataFrame | None = None
    story_samples: DataFrame | None = None
    _file_count: int | None = None
    _registry_count: int | None = None
    _run_configs: dict | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        t = Tables(spark, tables_dir)
        return cls(
            spark=spark,
            issue_files=t.issue_files,
            tracker_issues=t.tracker_issues,
            model_registry=t.model_registry,
            runs=t.runs,
            model_scores=t.model_scores,
            estimate_requests=t.estimate_requests,
            story_samples=t.story_samples,
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Every export line bound by header, with project and issue id."""
        return issue_lines(self.issue_files, self.tracker_issues, self.file_count())

    @cached_property
    def coerced(self) -> DataFrame:
        """``lines`` with usable title, description (see ``coerce_issue_fields``)."""
        return coerce_issue_fields(self.lines)

    def file_count(self) -> int:
        """Number of export files (one small count, kept for the job)."""
        if self._file_count is None:
            self._file_count = self.issue_files.count()
        return self._file_count

    def registry_count(self) -> int:
        """Number of registered models (one small count, kept for the job)."""
        if self._registry_count is None:
            self._registry_count = self.model_registry.count()
        return self._registry_count

    def run_config(self, run_id: int) -> EvalConfig:
        """Settings of one recorded run."""
        configs = self.run_configs()
        if run_id not in configs:
            raise ValidationError(f"run {run_id}: no such run")
        return configs[run_id]

    def run_configs(self) -> dict[int, EvalConfig]:
        """All recorded runs, read once per job: the runs table holds one row
        per run configuration."""
        if self._run_configs is None:
            rows = self.runs.orderBy("run_id").collect()
            ids = [r["run_id"] for r in rows]
            if len(ids) != len(set(ids)):
                raise ValidationError("runs: a run_id occurs twice")
            self._run_configs = {r["run_id"]: config_of(r) for r in rows}
        return self._run_configs

    def default_run_id(self) -> int:
        """The earliest recorded run."""
        configs = self.run_configs()
        if not configs:
            raise ValidationError("no recorded run")
        return min(configs)


def config_of(row) -> EvalConfig:
    return EvalConfig(
        max_len=row["max_len"],
        batch_size=row["batch_size"],
        use_description=bool(row["use_description"]),
        limit_test_rows=row["limit_test_rows"],
        base_model_id=row["base_model_id"],
    )
