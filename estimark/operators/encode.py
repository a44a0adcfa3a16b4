"""Fixed-length token encoding for external models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estimark.functions.text import attention_mask, pad_ids, token_ids


def encode_fixed_length(
    df: DataFrame, text: Column, key_cols: list[str], max_len: int = 20, vocab_size: int = 50_000, pad_id: int = 0
) -> DataFrame:
    """``key_cols + [input_ids, attention_mask]``: exactly ``max_len`` ids
    (the first ``max_len`` tokens, then ``pad_id``) and a 1/0 mask."""
    ids = token_ids(text, vocab_size, max_len)
    return df.select(*key_cols, ids.alias("_ids")).select(
        *key_cols,
        pad_ids(F.col("_ids"), max_len, pad_id).alias("input_ids"),
        attention_mask(F.col("_ids"), max_len).alias("attention_mask"),
    )
