"""Exact token counts, computed without materializing the tokens."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.batches import to_utf8_bytes, batched_udf
from quayside.llm.columns import text_or_empty
from quayside.llm.tokenizer import make_tokenizer_getter


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``.

    The tokenizer is compiled into finite-state transducers (see :mod:`quayside.llm.tokenizer`).
    Counts match the tokenizer library's with no special tokens added; a special token that
    appears in the text counts as one token. Null or empty text counts as 0. Rows are processed
    independently, duplicates included, with no shuffle and in time linear in the text length.
    """
    get_tokenizer = make_tokenizer_getter(docs.sparkSession, tokenizer_path)
    count_udf = batched_udf(
        lambda texts: pa.array(get_tokenizer().count(to_utf8_bytes(texts))), pa.int64()
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty("text")))
