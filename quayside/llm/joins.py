"""Size-aware joins that attach results computed on narrow rows back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import unique_column_name, with_struct_fields
from quayside.sources.workspace import materialize

BROADCAST_CONF_KEY = "spark.quayside.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 << 20

_BYTES_PER_ROW = 64


def join_by_size(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, matching ``join_key`` against the lookup's ``key`` column.

    The other lookup columns replace any columns of ``df`` with the same names.

    The lookup table is materialized to estimate its size. If it fits within
    ``spark.quayside.llm.maxBroadcastBytes``, it is broadcast to avoid shuffling the document text.
    Otherwise both sides are shuffled and adaptive query execution handles skewed keys.
    """
    stored_df = materialize(lookup_df)
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_ROW
    can_broadcast = (stored_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes

    temp_col = unique_column_name(df, "decision")
    struct_df = stored_df.select(F.struct("*").alias(temp_col))
    joined_df = df.join(
        F.broadcast(struct_df) if can_broadcast else struct_df,
        join_key == F.col(temp_col).key,
        how,
    )
    value_cols = [
        F.col(temp_col)[name].alias(name) for name in stored_df.columns if name != "key"
    ]
    return (
        with_struct_fields(joined_df, F.struct(*value_cols))
        if value_cols
        else joined_df
    ).drop(temp_col)
