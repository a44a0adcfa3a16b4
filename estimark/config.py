"""Defaults and fixed vocabularies shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Cell values that count as a missing value when an export file is read.
# These are the default missing-value markers of the common CSV readers the
# exports were produced with; a cell equal to one of them (case-sensitive,
# untrimmed) is treated as empty.
MISSING_VALUE_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Columns every export file must carry.
REQUIRED_COLUMNS = ("title", "storypoint", "split_mark")

# Candidate issue id columns, in order of preference.
ID_CANDIDATES = ("issuekey", "issue_id", "id", "key")

# Value columns of a raw export line, as bound by header name.
EXPORT_COLUMNS = ("issuekey", "issue_id", "id", "key", "title", "description", "storypoint", "split_mark")

# Header of a predictions file.
PREDICTION_COLUMNS = ("issue_id", "project", "title", "y_true", "y_pred", "abs_error")


@dataclass(frozen=True)
class EvalConfig:
    """Settings of one evaluation run.

    ``limit_test_rows`` keeps the first N test lines of each project in file
    order; ``None`` keeps all of them.
    """

    max_len: int = 20
    batch_size: int = 16
    use_description: bool = False
    limit_test_rows: int | None = 100
    base_model_id: str = "default/token-regression"


@dataclass(frozen=True)
class ModelConfig:
    """Settings of the default token regression (see ``operators.model``)."""

    max_len: int = 20
    vocab_size: int = 50_000
    shrinkage: float = 1.0
    use_description: bool = False


@dataclass(frozen=True)
class ScaleConfig:
    """Size limits behind which a side of a join may be broadcast.

    A side is only broadcast when its row count is proven (by construction or
    by a cheap count) to stay under ``broadcast_max_rows``; above that the
    join falls back to a shuffle join.
    """

    broadcast_max_rows: int = 2_000_000
    # Width of the line-number blocks used to rank lines without sorting a
    # whole project in one task.
    rank_block_width: int = 1 << 16


DEFAULT_SCALE = ScaleConfig()
