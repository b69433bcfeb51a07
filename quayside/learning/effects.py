"""A generalized linear model with an offset for each supplier, route or other factor level.

There can be millions of suppliers, too many for a coefficient vector, so the regression uses only
the numeric features. Each factor then gets an offset table from a single aggregation of the
residuals, and scoring joins those tables. Unseen levels get an offset of zero.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.exact import clamp
from quayside.functions.nulls import fill_null
from quayside.sources.filesystem import Folder
from quayside.sources.workspace import cached

_COEFFICIENT_FILE = "coefficients.json"
_INTERCEPT = "intercept"
_LABEL = "_label"
_SCORE = "_score"
_OFFSET = "_offset"


@dataclass(frozen=True)
class Family:
    """A label distribution with its link (``to_score``) and inverse link (``to_mean``)."""

    name: str
    to_score: Callable[[Column], Column]
    to_mean: Callable[[Column], Column]


def _logit(probability: Column) -> Column:
    return -F.log(1 / clamp(probability, 1e-9, 1 - 1e-9) - 1)


GAUSSIAN = Family("gaussian", lambda mean: mean, lambda score: score)
BINOMIAL = Family("binomial", _logit, lambda score: 1 / (1 + F.exp(-score)))


@dataclass(frozen=True)
class Factor:
    """Categorical columns with one offset per distinct combination of values.

    Offsets are shrunk towards zero by ``prior_rows`` pseudo-observations with no effect, so a
    level with little data stays close to the prediction from the rest of the model.
    """

    name: str
    columns: tuple[str, ...]
    prior_rows: float


@dataclass(frozen=True)
class ModelSpec:
    """A model's family, features and factors. Features must be non-null numeric columns."""

    family: Family
    features: tuple[str, ...]
    factors: tuple[Factor, ...]


class EffectsModel:
    """A fitted model saved in a folder."""

    def __init__(
        self, spec: ModelSpec, folder: Folder, coefficients: dict[str, float]
    ) -> None:
        self.design = spec
        self.folder = folder
        self.coefficients = coefficients

    @classmethod
    def fit(
        cls, spec: ModelSpec, df: DataFrame, label: Column, path: str
    ) -> EffectsModel:
        """Fit a model and save it to a new folder, writing the coefficient file last."""
        factor_columns = dict.fromkeys(
            name for factor in spec.factors for name in factor.columns
        )
        projected = df.select(
            label.cast("double").alias(_LABEL), *spec.features, *factor_columns
        )
        with cached(projected) as training:
            model = cls(
                spec, Folder(df.sparkSession, path), _fit_coefficients(spec, training)
            )
            for index, factor in enumerate(spec.factors):
                scored = model._score(training, spec.factors[:index])
                offsets = _estimate_offsets(scored, spec.family, factor)
                offsets.write.parquet(model.folder.child(factor.name))
        model.folder.write_text(
            _COEFFICIENT_FILE, json.dumps(model.coefficients, indent=2)
        )
        return model

    @classmethod
    def load(cls, spec: ModelSpec, spark: SparkSession, path: str) -> EffectsModel:
        """Load a saved model."""
        folder = Folder(spark, path)
        if not folder.has(_COEFFICIENT_FILE):
            raise FileNotFoundError(f"no complete model in {path}")
        return cls(spec, folder, json.loads(folder.read_text(_COEFFICIENT_FILE)))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted mean of the label as ``output_col``."""
        scored = self._score(df, self.design.factors)
        return scored.select(
            *df.columns, self.design.family.to_mean(F.col(_SCORE)).alias(output_col)
        )

    def _score(self, df: DataFrame, factors: Sequence[Factor]) -> DataFrame:
        terms = (F.col(name) * self.coefficients[name] for name in self.design.features)
        scored = df.withColumn(_SCORE, sum(terms, F.lit(self.coefficients[_INTERCEPT])))
        for factor in factors:
            schema = df.select(*factor.columns).schema.add(_OFFSET, "double")
            offsets = df.sparkSession.read.schema(schema).parquet(
                self.folder.child(factor.name)
            )
            scored = (
                scored.join(offsets, list(factor.columns), "left")
                .withColumn(_SCORE, F.col(_SCORE) + fill_null(_OFFSET, 0.0))
                .drop(_OFFSET)
            )
        return scored


def _fit_coefficients(spec: ModelSpec, training: DataFrame) -> dict[str, float]:
    names = (_INTERCEPT, *spec.features)
    baseline, label_std = training.agg(
        spec.family.to_score(F.avg(_LABEL)), F.std(_LABEL)
    ).first()
    if not label_std:
        # With no rows or a constant label, fall back to an intercept-only model.
        return {**dict.fromkeys(names, 0.0), _INTERCEPT: baseline or 0.0}
    feature_vector = array_to_vector(F.array(*spec.features).cast("array<double>"))
    regression = GeneralizedLinearRegression(
        family=spec.family.name, labelCol=_LABEL, regParam=1e-4, tol=1e-4
    )
    model = regression.fit(training.select(_LABEL, feature_vector.alias("features")))
    return dict(zip(names, [model.intercept, *map(float, model.coefficients)]))


def _estimate_offsets(scored: DataFrame, family: Family, factor: Factor) -> DataFrame:
    expected = F.avg(family.to_mean(F.col(_SCORE)))
    observed = (F.sum(_LABEL) + factor.prior_rows * expected) / (
        F.count("*") + factor.prior_rows
    )
    offset = family.to_score(observed) - family.to_score(expected)
    return scored.groupBy(*factor.columns).agg(offset.alias(_OFFSET))
