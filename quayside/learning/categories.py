"""Predict a product's category from its description using complement naive Bayes.

The model is stored as a table with one row per term, so it scales to any vocabulary size and
scoring is a join (Rennie et al., "Tackling the Poor Assumptions of Naive Bayes Text
Classifiers", 2003).
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero
from quayside.functions.nulls import fill_null, present
from quayside.functions.text import normal_name
from quayside.operators.dedup import first_per_key
from quayside.operators.skew import lookup_join
from quayside.sources.filesystem import Folder

_SHORT_FIELDS = ("brands", "quantity", "packaging")
_TAG_FILE = "tags.json"
_TERM_TABLE = "terms"
_TERM_SCHEMA = "term string, counts array<bigint>, total bigint"


def label_products(raw_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep the first record per code and add its first configured category tag as ``known_tag``."""
    products = first_per_key(
        raw_products.where(present("code")), ["code"], ["record_no"]
    )
    known_tags = (
        products.select(
            "code", F.posexplode("categories_tags").alias("place", "category_tag")
        )
        .join(categories, "category_tag", "left_semi")
        .groupBy("code")
        .agg(F.min_by("category_tag", "place").alias("known_tag"))
    )
    return products.join(known_tags, "code", "left").select(
        F.col("code").alias("product_code"), "product_name", *_SHORT_FIELDS, "known_tag"
    )


class TagClassifier:
    """A fitted model saved in a folder: term counts per tag and each tag's log complement total."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        if not folder.has(_TAG_FILE):
            raise FileNotFoundError(f"no complete model in {path}")
        self._log_others: dict[str, float] = json.loads(folder.read_text(_TAG_FILE))
        self.terms = _read_terms(spark, folder)

    @classmethod
    def fit(cls, training: DataFrame, path: str) -> TagClassifier:
        """Train on products with a ``known_tag`` and save the model to ``path``.

        The distinct tags are collected to the driver; the configured category list bounds them.
        """
        spark = training.sparkSession
        tag = F.col("known_tag")
        folder = Folder(spark, path)
        tags = sorted(name for (name,) in training.select(tag).distinct().collect())
        counts = F.array(*(F.count_if(tag == name) for name in tags)).cast(
            "array<bigint>"
        )
        by_term = training.select(tag, F.explode(_terms()).alias("term")).groupBy(
            "term"
        )
        by_term.agg(counts.alias("counts"), F.count("*").alias("total")).write.parquet(
            folder.child(_TERM_TABLE)
        )
        complement_sums = (
            F.sum(_smoothed_complement_count(index)) for index in range(len(tags))
        )
        _, *totals = (
            _read_terms(spark, folder).agg(F.count("*"), *complement_sums).first()
        )
        folder.write_text(
            _TAG_FILE, json.dumps(dict(zip(tags, map(math.log, totals))), indent=2)
        )
        return cls(spark, path)

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_tag``: the tag, if any, with the lowest complement likelihood."""
        if not self._log_others:
            return products.withColumn("predicted_tag", F.lit(None).cast("string"))

        def score_tag(index: int, tag: str) -> Column:
            log_count_sum = sum_or_zero(F.log(_smoothed_complement_count(index)))
            score = F.round(F.count("total") * self._log_others[tag] - log_count_sum, 9)
            return F.struct(score.alias("score"), F.lit(tag).alias("tag"))

        best = F.array_max(
            F.array(*(score_tag(*entry) for entry in enumerate(self._log_others)))
        )
        tokenized = products.withColumn("_terms", _terms())
        predictions = (
            tokenized.select("_terms")
            .distinct()
            .withColumn("term", F.explode("_terms"))
            .join(self.terms, "term", "left")
            .groupBy("_terms")
            .agg(best["tag"].alias("predicted_tag"))
        )
        return lookup_join(tokenized, predictions, ["_terms"]).drop("_terms")


def evaluate_classifier(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count and accuracy for products with a known tag."""
    is_correct = (F.col("predicted_tag") == F.col("known_tag")).cast("int")
    metrics = predictions.agg(
        F.count("known_tag").alias("rows"), F.avg(is_correct).alias("accuracy")
    )
    return metrics.first().asDict()


def _read_terms(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_TERM_SCHEMA).parquet(folder.child(_TERM_TABLE))


def _smoothed_complement_count(tag_index: int) -> Column:
    """Return a term's count across all other tags, with add-one (Laplace) smoothing."""
    return F.col("total") - F.col("counts")[tag_index] + 1


def _terms() -> Column:
    """Tokenize the product name into words and append each short field as a single term."""
    field_terms = (
        F.concat(F.lit(f"{name} "), normal_name(fill_null(name, "")))
        for name in _SHORT_FIELDS
    )
    return F.concat(
        F.split(normal_name(fill_null("product_name", "")), " "), F.array(*field_terms)
    )
