"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized in the shared directory and
read back as the next stage's ``docs``. All stages but the last preserve their input columns,
regardless of name. Every stage accepts texts of any length and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.columns import unique_column_name
from quayside.llm.language import fit_language_model, predicted_language
from quayside.llm.mixing import MixtureConfig, mix_sources
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.packing import SEQUENCE_TOKENS, pack_sequences
from quayside.llm.personal_data import redact_personal_data
from quayside.llm.tables import read_corpus_table
from quayside.llm.token_ids import with_token_ids
from quayside.sources.workspace import materialize

MIN_LANGUAGE_SCORE = 0.65
# Mixing runs after deduplication, so it downsamples large sources and never upsamples.
MIXTURE_CONFIG = MixtureConfig(budget_share=0.8, target_entropy=1.0, max_epochs=1.0)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the labeled languages.

    Null texts and texts without letters score 0 and are dropped. If there are no labels to train
    on, only those texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = fit_language_model(docs)
    score_col = unique_column_name(docs, "score")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored = docs.withColumn(score_col, predicted_language(model).score)
    return scored.where(F.col(score_col) >= MIN_LANGUAGE_SCORE).drop(score_col)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates.

    Identical rows collapse to one, as do all null or blank texts. Null IDs sort last.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts remain null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, as evenly across sources as possible without upsampling.

    A null source is treated as its own source. Null and empty texts are dropped, and duplicate
    rows are sampled together.
    """
    return mix_sources(docs, MIXTURE_CONFIG)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each sequence segment's token IDs and their checksum.

    Every row is packed, including duplicates. A null or empty text yields only the
    end-of-document token.
    """
    segments = pack_sequences(with_token_ids(docs), SEQUENCE_TOKENS)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("pii", mask_personal_data),
    ("mixing", balance_sources),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
