"""Input guards.

Row-level guards are expressions (``raise_error``) that fail the task that
meets an offending row, so they cost nothing extra. Table-level guards run one
small aggregate job and raise with every offender named; the offending rows
themselves stay in a DataFrame and are never collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estimark.session import new_output_dir


class ValidationError(ValueError):
    """Raised when input fails a check; the message names the offenders."""


# A longer list of offenders goes to a file that the message names.
MESSAGE_OFFENDERS = 1000


def fail_if_empty(df: DataFrame, message: str) -> None:
    if df.isEmpty():
        raise ValidationError(message)


def fail_if_any(offences: DataFrame, what: str, describe: Column | None = None) -> None:
    """Raise when ``offences`` has a row, naming the offenders.

    All are named in order. Over ``MESSAGE_OFFENDERS`` of them are written as
    text to the shared folder, and the message says where.
    """
    text = describe if describe is not None else F.to_json(F.struct(*offences.columns))
    named = offences.select(text.alias("_o"))
    head = [r["_o"] for r in named.orderBy("_o").limit(MESSAGE_OFFENDERS + 1).collect()]
    if not head:
        return
    if len(head) <= MESSAGE_OFFENDERS:
        raise ValidationError(f"{what}: {len(head)} offence(s): " + "; ".join(head))
    path = new_output_dir(offences.sparkSession, "offences")
    named.orderBy("_o").write.text(path)
    total = offences.sparkSession.read.text(path).count()
    raise ValidationError(f"{what}: {total} offence(s), all listed in {path}: " + "; ".join(head[:MESSAGE_OFFENDERS]) + "; ...")


def require_number(c: Column, label: Column | str) -> Column:
    """``c`` unchanged, failing the job on a null or NaN value.

    ``label`` (a column or text) names the offending row in the error.
    """
    label = F.lit(label) if isinstance(label, str) else label
    return F.when(
        c.isNull() | F.isnan(c),
        F.raise_error(F.concat(F.lit("null or NaN value at "), label)),
    ).otherwise(c)
