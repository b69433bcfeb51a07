"""SQL models built on the published silver tables: two staging views and the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.layers.scorecard import supplier_scorecard
from quayside.layers.staging import STAGING_VIEWS
from quayside.operators.frames import literal_columns, union_all
from quayside.plans.measures import row_count, total_units
from quayside.plans.publish import GOLD_SCHEMA, SILVER_SCHEMA
from quayside.run import RunContext
from quayside.schemas import SHIPMENTS
from quayside.sources.targets import CatalogTarget, Target

SCORECARD = "supplier_scorecard"

# Each model's name, schema and materialization.
MODELS = (
    *((view.name, SILVER_SCHEMA, "view") for view in STAGING_VIEWS),
    (SCORECARD, GOLD_SCHEMA, "table"),
)


def store_scorecard(shipments: DataFrame, target: Target, run: RunContext) -> DataFrame:
    """Overwrite the gold scorecard table and read it back, sorted by delivery rate descending."""
    scorecard = supplier_scorecard(shipments).withColumn(
        "mart_refreshed_at", F.lit(run.started_at)
    )
    target.create_schema(GOLD_SCHEMA)
    target.replace(GOLD_SCHEMA, SCORECARD.upper(), scorecard)
    stored_df = target.read(GOLD_SCHEMA, SCORECARD.upper())
    return stored_df.orderBy(F.desc("delivery_rate_pct"), "supplier")


def materialize_models(catalog: CatalogTarget, run: RunContext) -> None:
    """Create or replace the models. The views reflect later loads; the scorecard table does not."""
    for view in STAGING_VIEWS:
        source_table = catalog.name_of(SILVER_SCHEMA, view.entity.name.upper())
        catalog.replace_view(SILVER_SCHEMA, view.name.upper(), view.query(source_table))
    store_scorecard(catalog.read(SILVER_SCHEMA, SHIPMENTS.name.upper()), catalog, run)


def compute_model_metrics(catalog: CatalogTarget) -> DataFrame:
    """Read each model from the catalog by name and return its row count and total units."""
    model_dfs = {model: catalog.read(model[1], model[0].upper()) for model in MODELS}
    return union_all(
        df.agg(
            *literal_columns(
                model_name=name, schema_name=schema, materialization=materialization
            ),
            row_count(),
            total_units(df),
        )
        for (name, schema, materialization), df in model_dfs.items()
    )
