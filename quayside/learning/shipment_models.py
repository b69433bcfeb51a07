"""Models that predict a shipment's delay probability and freight cost.

Both models take current shipments and use only features known at ship time. Each learns upper
bounds on the units, weight and transit time it is valid for, and saves them with the model.
"""

from __future__ import annotations

import json

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import clamp
from quayside.functions.nulls import fill_null
from quayside.layers.silver import DELAYED, ROUTE_KEY
from quayside.learning.effects import (
    BINOMIAL,
    GAUSSIAN,
    ModelSpec,
    EffectsModel,
    Factor,
)
from quayside.sources.filesystem import Folder

_WEEKDAY_FEATURES = ("tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
_RANGE_FILE = "ranges.json"
# Limits extrapolation to this multiple of the training data's 90th percentile.
_MAX_RANGE_MULTIPLIER = 10

DELAY_MODEL_SPEC = ModelSpec(
    BINOMIAL,
    features=(
        "planned_days",
        "has_plan",
        "log_units",
        "log_units_squared",
        *_WEEKDAY_FEATURES,
    ),
    factors=(
        Factor("supplier", ("supplier",), prior_rows=8),
        Factor("origin", ("origin_warehouse",), prior_rows=80),
        Factor("destination", ("dest_warehouse",), prior_rows=300),
    ),
)
FREIGHT_MODEL_SPEC = ModelSpec(
    GAUSSIAN,
    features=("planned_days", "has_plan", "log_kg", "log_kg_squared"),
    factors=(
        Factor("route", ROUTE_KEY, prior_rows=1),
        # Transit time is a proxy for distance, so its effect is corrected after fitting routes.
        Factor("transit", ("transit_days",), prior_rows=20),
        Factor("route_again", ROUTE_KEY, prior_rows=1),
        Factor("supplier", ("supplier",), prior_rows=3),
    ),
)


def is_delayed() -> Column:
    """Return the label column for the delay model."""
    return F.col("status") == DELAYED


def fit_delay_model(shipments: DataFrame, path: str) -> EffectsModel:
    """Fit the delay model on shipments with a known status and save it."""
    return _fit_model(DELAY_MODEL_SPEC, shipments, is_delayed(), path)


def predict_delays(model: EffectsModel, shipments: DataFrame) -> DataFrame:
    """Add ``delay_probability``."""
    scored = model.predict(_with_features(shipments, model.folder), "delay_probability")
    return scored.select(*shipments.columns, "delay_probability")


def evaluate_delay_predictions(scored: DataFrame) -> dict[str, float | None]:
    """Return ROC AUC and calibration metrics for ``delay_probability`` against ``is_delayed``."""
    labelled = scored.withColumn("label", F.col("is_delayed").cast("double"))
    metrics = labelled.agg(
        F.count("*").alias("rows"),
        F.avg("label").alias("delayed_share"),
        F.avg("delay_probability").alias("mean_probability"),
    ).first()
    has_both_classes = 0 < (metrics.delayed_share or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="delay_probability")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return {**metrics.asDict(), "area_under_roc": auc}


def fit_freight_model(shipments: DataFrame, path: str) -> EffectsModel:
    """Fit the freight model on shipments with a positive freight cost and save it.

    The label is log-transformed, so weight, distance and supplier effects are multiplicative,
    predictions are always positive, and a tenfold billing error has little influence on the fit.
    """
    return _fit_model(FREIGHT_MODEL_SPEC, shipments, F.log("freight_cost_usd"), path)


def predict_freight(model: EffectsModel, shipments: DataFrame) -> DataFrame:
    """Add ``predicted_freight_usd``."""
    scored = model.predict(_with_features(shipments, model.folder), "log_freight")
    predicted_cost = F.exp(clamp(F.col("log_freight"), -700, 700))
    return scored.select(
        *shipments.columns, predicted_cost.alias("predicted_freight_usd")
    )


def evaluate_freight_predictions(scored: DataFrame) -> dict[str, float | None]:
    """Return the row count and mean absolute error for shipments with a positive freight cost."""
    error = F.abs(F.col("predicted_freight_usd") - F.col("freight_cost_usd"))
    labelled = scored.where(F.col("freight_cost_usd") > 0)
    metrics = labelled.agg(
        F.count("*").alias("rows"), F.avg(error).alias("mean_absolute_error")
    )
    return metrics.first().asDict()


def _size_columns() -> dict[str, Column]:
    units = F.col("quantity_units")
    return {
        "days": F.col("transit_days"),
        "units": units,
        "kg": units * F.col("unit_weight_kg"),
    }


def _fit_model(
    spec: ModelSpec, shipments: DataFrame, label: Column, path: str
) -> EffectsModel:
    p90_exprs = (
        F.percentile_approx(size, 0.9).alias(name)
        for name, size in _size_columns().items()
    )
    p90_values = shipments.agg(*p90_exprs).first().asDict()
    limits = {
        name: _MAX_RANGE_MULTIPLIER * float(max(size or 1, 1))
        for name, size in p90_values.items()
    }
    folder = Folder(shipments.sparkSession, path)
    folder.write_text(_RANGE_FILE, json.dumps(limits, indent=2))
    return EffectsModel.fit(spec, _with_features(shipments, folder), label, path)


def _with_features(shipments: DataFrame, model_folder: Folder) -> DataFrame:
    """Add the model's feature columns.

    Units and weight are clamped to the learned ranges. An out-of-range transit time is treated as
    missing (``has_plan`` is 0).
    """
    limits = json.loads(model_folder.read_text(_RANGE_FILE))
    sizes = _size_columns()
    transit_days = sizes["days"]
    has_plan = fill_null(transit_days.between(0, limits["days"]), False)
    log_units = F.log(clamp(sizes["units"], 1, limits["units"]))
    log_kg = F.log(clamp(fill_null(sizes["kg"], 1), 1, limits["kg"]))
    weekday = F.weekday(F.to_date("ship_date"))
    return shipments.withColumns(
        {
            "has_plan": has_plan.cast("int"),
            "planned_days": F.when(has_plan, transit_days).otherwise(0),
            "log_units": log_units,
            "log_units_squared": log_units**2,
            "log_kg": log_kg,
            "log_kg_squared": log_kg**2,
            **{
                name: weekday.eqNullSafe(day_index).cast("int")
                for day_index, name in enumerate(_WEEKDAY_FEATURES, start=1)
            },
        }
    )
