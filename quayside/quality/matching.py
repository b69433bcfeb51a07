"""Entity resolution and fuzzy matching for product codes and supplier names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import fill_null, present
from quayside.functions.text import ascii_lower, bare_code, normal_name, strip
from quayside.layers.scorecard import build_scorecard_from_totals
from quayside.layers.silver import all_known
from quayside.layers.totals import add_up, aggregate_shipments
from quayside.operators.components import connected_components
from quayside.operators.dedup import first_per_key
from quayside.operators.frames import literal_columns, union_all
from quayside.operators.fuzzy import find_fuzzy_matches
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import checkpoint


def orphan_product_codes(
    raw_products: DataFrame, shipments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find referenced product codes missing from the catalog and suggest a match for each.

    The suggestion is the most frequent catalog code that differs only in padding and leading zeros.
    """
    references = [
        shipments.select("product_code", *literal_columns(shipment_rows=1)),
        inventory.select("product_code", *literal_columns(inventory_rows=1)),
    ]
    reference_counts = add_up(
        union_all(references).where(present("product_code")), ["product_code"]
    )
    catalog = raw_products.where(present("code")).groupBy("code").count()
    orphans = reference_counts.join(
        catalog, F.col("product_code") == F.col("code"), "left_anti"
    )
    candidates = catalog.withColumn("bare", bare_code("code")).where(
        F.col("bare") != ""
    )
    suggestions = first_per_key(candidates, ["bare"], [F.desc("count"), "code"])
    return lookup_join(
        orphans.withColumn("bare", bare_code("product_code")),
        suggestions.select("bare", F.col("code").alias("suggested_code")),
        ["bare"],
    ).drop("bare")


def supplier_name_matches(
    shipments: DataFrame, approved_suppliers: DataFrame
) -> DataFrame:
    """Match each unlisted supplier to the closest approved name within edit distance 2, if any."""
    unlisted_suppliers = checkpoint(
        shipments.where(all_known("supplier"))
        .groupBy("supplier")
        .agg(F.count("*").alias("shipment_rows"))
        .join(approved_suppliers, "supplier", "left_anti")
        .withColumn("probe", normal_name("supplier"))
    )
    approved_names = approved_suppliers.groupBy(
        normal_name("supplier").alias("entry")
    ).agg(F.min("supplier").alias("matched_supplier"))
    candidate_pairs = find_fuzzy_matches(
        unlisted_suppliers.select("probe").distinct(), approved_names.select("entry")
    )
    best_matches = first_per_key(
        lookup_join(candidate_pairs, approved_names, ["entry"]),
        ["probe"],
        ["edit_distance", "matched_supplier"],
    )
    return lookup_join(unlisted_suppliers, best_matches, ["probe"]).select(
        "supplier", "shipment_rows", "matched_supplier", "edit_distance"
    )


def merged_supplier_scorecard(
    shipments: DataFrame, approved_suppliers: DataFrame
) -> DataFrame:
    """Build the scorecard with misspelled supplier names merged into their approved match."""
    matches = supplier_name_matches(shipments, approved_suppliers).select(
        "supplier", "matched_supplier"
    )
    resolved_totals = (
        aggregate_shipments(shipments, ["supplier"])
        .join(matches, "supplier", "left")
        .withColumn("supplier", F.coalesce("matched_supplier", "supplier"))
        .drop("matched_supplier")
    )
    return build_scorecard_from_totals(add_up(resolved_totals, ["supplier"]))


def product_identity_groups(raw_products: DataFrame) -> DataFrame:
    """Cluster product codes that are transitively linked by a normalized code or a description.

    A description requires a name, brand and pack size. Codes that share a match key are each
    linked to the smallest of them, which keeps the edge count linear in the number of codes.
    """
    products_with_code = raw_products.where(present("code"))
    description_columns = ("product_name", "brands", "quantity")
    description_parts = (
        ascii_lower(strip(fill_null(name, ""))) for name in description_columns
    )
    match_keys = checkpoint(
        products_with_code.where(bare_code("code") != "")
        .select(
            "code",
            F.explode(F.array(F.array(bare_code("code")), F.array(*description_parts))),
        )
        .toDF("code", "trait")
        .where(~F.array_contains("trait", ""))
        .distinct()
    )
    anchors = match_keys.groupBy("trait").agg(
        F.min("code").alias("anchor"), F.count("*").alias("n")
    )
    edges = lookup_join(match_keys, anchors.where(F.col("n") > 1), ["trait"], "inner")
    components = connected_components(edges.select("code", "anchor"))
    member_counts = components.groupBy(F.col("root").alias("group_code")).count()
    group_assignments = (
        products_with_code.select(F.col("code").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias("product_code"),
            F.coalesce("root", "node").alias("group_code"),
        )
    )
    return lookup_join(group_assignments, member_counts, ["group_code"]).select(
        "product_code", "group_code", (fill_null("count", 0) + 1).alias("group_size")
    )
