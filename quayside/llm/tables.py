"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_TABLES = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "long"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast the columns present to their declared types."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    column_types = CORPUS_TABLES[name].items()
    return df.withColumns(
        {
            column: F.col(column).cast(dtype)
            for column, dtype in column_types
            if column in df.columns
        }
    )
