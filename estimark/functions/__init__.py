"""Column expressions used by the operators; all run JVM-side."""

from estimark.functions.numeric import clamp_nonnegative, format_fixed, round_to_half
from estimark.functions.text import (
    compose_eval_text,
    compose_request_text,
    is_blank,
    null_if_missing_word,
    project_from_filename,
    split_category,
    token_ids,
)

__all__ = [
    "clamp_nonnegative",
    "compose_eval_text",
    "compose_request_text",
    "format_fixed",
    "is_blank",
    "null_if_missing_word",
    "project_from_filename",
    "round_to_half",
    "split_category",
    "token_ids",
]
