"""Encode documents as token ids for model training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.batches import to_utf8_bytes, batched_udf
from quayside.llm.columns import text_or_empty
from quayside.llm.tokenizer import ID_BYTES, make_tokenizer_getter

END_OF_DOCUMENT_ID = 1


def with_token_ids(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_OF_DOCUMENT_ID
) -> DataFrame:
    """Add ``ids``: the token ids of ``text`` followed by ``end_id``, as little-endian uint32.

    Null or empty text yields only ``end_id``. An existing ``ids`` column is replaced.
    """
    get_tokenizer = make_tokenizer_getter(docs.sparkSession, tokenizer_path)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [ids + end_id_bytes for ids in get_tokenizer().encode(to_utf8_bytes(texts))]
        )

    return docs.withColumn(
        "ids", batched_udf(encode, pa.binary())(text_or_empty("text"))
    )
