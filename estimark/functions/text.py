"""Text rules as Spark column expressions.

Everything here is built from built-in functions so that it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estimark.config import MISSING_VALUE_WORDS

# A character that is neither Unicode white space nor one of the separators
# U+001C..U+001F; a text without one is blank (Python's ``str.strip`` rule).
NON_BLANK_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]"

# A token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_from_filename(file_name: Column | str) -> Column:
    """The file name without its last extension, lowercased.

    The extension starts at the final '.', unless that dot is the first
    character of the name (a dot file keeps its name).
    """
    name = _col(file_name)
    stem = F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)
    return F.lower(F.when(stem == "", name).otherwise(stem))


def null_if_missing_word(c: Column | str) -> Column:
    """Null when the cell equals a missing-value word exactly, else unchanged."""
    c = _col(c)
    return F.when(c.isin(*MISSING_VALUE_WORDS), F.lit(None).cast("string")).otherwise(c)


def empty_if_missing(c: Column | str) -> Column:
    """'' when the cell is null or a missing-value word, else unchanged."""
    return F.coalesce(null_if_missing_word(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the text holds only white space and separators (or is empty)."""
    return ~_col(c).rlike(NON_BLANK_PATTERN)


def without_white_space(c: Column | str) -> Column:
    """The text without the characters that ``is_blank`` ignores."""
    return F.regexp_replace(_col(c), r"(?U)[\s\x{1c}-\x{1f}]+", "")


def compose_eval_text(title: Column | str, description: Column | str, use_description: bool) -> Column:
    """Text a model reads in evaluation.

    The title alone, or - when ``use_description`` is on and the description
    is not blank - title, a blank line and the unstripped description.
    Both inputs are expected to be non-null (see ``coerce_issue_fields``).
    """
    title, description = _col(title), _col(description)
    if not use_description:
        return title
    return F.when(is_blank(description), title).otherwise(F.concat(title, F.lit("\n\n"), description))


def compose_request_text(title: Column | str, description: Column | str) -> Column:
    """Text of an estimate request: the title, plus two newlines and the
    description whenever that is non-null and non-empty (white space counts)."""
    title, description = _col(title), _col(description)
    has_description = description.isNotNull() & (F.length(description) > 0)
    return F.when(has_description, F.concat(title, F.lit("\n\n"), description)).otherwise(title)


def tokens(text: Column | str) -> Column:
    """Maximal runs of letters or digits of the lowercased text, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), F.lit(0))


def token_id(token: Column, vocab_size: int) -> Column:
    """1 + (first 8 hex digits of the token's UTF-8 MD5, unsigned) mod V."""
    prefix = F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
    return (F.pmod(prefix, F.lit(vocab_size)) + 1).cast("int")


def token_ids(text: Column | str, vocab_size: int, max_len: int | None = None) -> Column:
    """Token ids of a text; the first ``max_len`` when given, unpadded."""
    toks = tokens(text)
    if max_len is not None:
        toks = F.slice(toks, 1, max_len)
    return F.transform(toks, lambda t: token_id(t, vocab_size))


def pad_ids(ids: Column, max_len: int, pad_id: int = 0) -> Column:
    """Right-pad an id array (at most ``max_len`` long) to exactly ``max_len``."""
    missing = F.greatest(F.lit(max_len) - F.size(ids), F.lit(0))
    return F.concat(ids, F.array_repeat(F.lit(pad_id).cast("int"), missing))


def attention_mask(ids: Column, max_len: int) -> Column:
    """1 per kept token, then zeros, exactly ``max_len`` long."""
    kept = F.least(F.size(ids), F.lit(max_len))
    return F.concat(
        F.array_repeat(F.lit(1).cast("int"), kept),
        F.array_repeat(F.lit(0).cast("int"), F.lit(max_len) - kept),
    )


def split_category(split_mark: Column | str) -> Column:
    """Canonical split of a line.

    'test' when the mark contains 'test' in any case; else 'train' when it
    equals 'train' trimmed and lowercased; else 'validation' when it starts
    with 'valid'; else 'other' (null included).
    """
    m = F.lower(_col(split_mark))
    t = F.trim(m)
    return (
        F.when(m.contains("test"), "test")
        .when(t == "train", "train")
        .when(t.startswith("valid"), "validation")
        .otherwise("other")
    )


def is_test_mark(split_mark: Column | str) -> Column:
    """The evaluation test rule: the lowercased mark contains 'test'; null never does."""
    return F.coalesce(F.lower(_col(split_mark)).contains("test"), F.lit(False))


def is_train_mark(split_mark: Column | str) -> Column:
    """Training rule: the mark trimmed and lowercased equals 'train'."""
    return F.coalesce(F.trim(F.lower(_col(split_mark))) == "train", F.lit(False))


def is_validation_mark(split_mark: Column | str) -> Column:
    """Validation rule: the mark trimmed and lowercased starts with 'valid'."""
    return F.coalesce(F.trim(F.lower(_col(split_mark))).startswith("valid"), F.lit(False))


def is_usable_label(label: Column | str) -> Column:
    """A label that is neither null nor NaN."""
    c = _col(label)
    return c.isNotNull() & ~F.isnan(c)
