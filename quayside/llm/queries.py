"""Queries that apply this package's operators to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.columns import text_or_empty
from quayside.llm.language import fit_language_model, identify_language
from quayside.llm.mixing import sample_mixture
from quayside.llm.near_duplicates import cluster_near_duplicates
from quayside.llm.neighbours import find_nearest_neighbours
from quayside.llm.packing import SEQUENCE_TOKENS, pack_sequences
from quayside.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from quayside.llm.repeated_passages import remove_repeated_passages
from quayside.llm.style_tree import extract_main_text
from quayside.llm.tables import read_corpus_table
from quayside.llm.token_counts import count_tokens
from quayside.llm.token_ids import with_token_ids


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(F.col("vec_id") % query_step == 0), vectors, k
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the PII spans in each document."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_sequences(with_token_ids(docs, tokenizer_path), SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mixture(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Sample documents, downweighting large sources, and assign training stream positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sample_mixture(count_tokens(docs, tokenizer_path))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 words or more, within and across documents."""
    lengths = F.transform("removed", lambda span: span.end - span.start)
    span_strings = F.transform(
        "removed", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("removed_passages"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "removed_chars"
        ),
        F.array_join(span_strings, ",").alias("removed_spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    return identify_language(docs, fit_language_model(docs.where(fold != 2))).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )
