"""Validate shipment records and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import fill_null
from quayside.functions.text import join_matching_names
from quayside.layers.silver import UNKNOWN, is_self_shipment, standardize_shipments
from quayside.layers.staging import STG_SHIPMENTS
from quayside.run import RunContext
from quayside.sources.versions import VersionStore

VALIDATED_TABLE = "shipments_validated"


def validate_shipments(raw_df: DataFrame) -> DataFrame:
    """Add each raw record's failed checks (``reasons``) and the ``last_layer`` it reaches."""
    failure_conditions = {
        "self_shipment": is_self_shipment(),
        "missing_id": F.col("shipment_id").isNull(),
        "no_freight": fill_null("freight_cost_usd", 0) <= 0,
        "bad_status": F.col("status") == UNKNOWN,
        "bad_date": F.col("ship_date").isNull() | F.col("expected_delivery").isNull(),
        "negative_transit": F.col("transit_days") < 0,
    }
    last_layer = F.when(is_self_shipment(), "bronze").when(
        STG_SHIPMENTS.passes(), "staging"
    )
    return standardize_shipments(
        raw_df.withColumn("as_sent", F.struct(*raw_df.columns))
    ).select(
        "as_sent.*",
        join_matching_names(failure_conditions).alias("reasons"),
        last_layer.otherwise("silver").alias("last_layer"),
    )


def quarantine_shipments(
    raw_df: DataFrame, store: VersionStore, run: RunContext
) -> DataFrame:
    """Write records with their raw values, partitioned by verdict, and return the invalid ones.

    A single write produces both partitions, ``verdict=quarantined`` and ``verdict=passed``,
    so every record is in exactly one of them.
    """
    verdict = F.when(F.col("reasons") == "", "passed").otherwise("quarantined")
    validated_df = validate_shipments(raw_df).withColumn("verdict", verdict)
    stored_df = store.write(validated_df, VALIDATED_TABLE, run.id, "verdict")
    return stored_df.where(F.col("verdict") == "quarantined").drop("verdict")
