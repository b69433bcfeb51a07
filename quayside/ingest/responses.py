"""Extract products from landed responses of the catalog search API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import strict_json
from quayside.functions.nulls import fill_null, present
from quayside.functions.text import has_text, strip
from quayside.layers.silver import UNKNOWN
from quayside.layers.totals import add_up
from quayside.operators.dedup import first_per_key
from quayside.operators.frames import union_all
from quayside.operators.ordered import ordered_groups, total
from quayside.schemas import PRODUCTS
from quayside.sources.workspace import materialize

PAGE_SIZE = 50

_BATCH_KEY = ("run_id", "category")
_CATEGORY_BUCKETS = 8
_FETCH_ORDER = ("page", "response_id", "item_no")
_PRODUCT_TYPE = strict_json.string_struct_ddl([*PRODUCTS.fields, "categories"])


def is_valid_product(
    code: Column | str = "code", name: Column | str = "product_name"
) -> Column:
    """Return whether a product has the code and name required for ingestion."""
    return has_text(code) & has_text(name)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by id and parse each into ``http_ok`` and ``products``.

    ``products`` is null if the request failed or the body is invalid. Array elements that are
    not JSON objects become null, which preserves element positions.
    """
    http_ok = fill_null(F.col("http_status") < 400, False)
    masked = responses.withColumn("body", F.when(http_ok, F.col("body")))
    return masked.dropDuplicates(["response_id"]).select(
        "response_id",
        *_BATCH_KEY,
        "page",
        http_ok.alias("http_ok"),
        _parse_products(F.col("body")).alias("products"),
    )


def explode_products(parsed: DataFrame) -> DataFrame:
    """Explode ``products`` into one row per element, valid or not, numbered by ``item_no``."""
    # Use an outer explode: for an inner one, Spark adds array filters that each reparse the body.
    exploded = parsed.select(
        "*", F.posexplode_outer("products").alias("index", "product")
    )
    product = F.col("product")
    return exploded.where(present("index")).select(
        "response_id",
        (F.col("index") + 1).alias("item_no"),
        *_BATCH_KEY,
        "page",
        *(product[name].alias(name) for name in PRODUCTS.text_fields),
        *(
            strict_json.parse_string_list(product[name]).alias(name)
            for name in PRODUCTS.list_fields
        ),
        product["categories"].alias("categories"),
    )


def get_valid_products(parsed: DataFrame) -> DataFrame:
    """Return the fetched products that have a code and a name."""
    return explode_products(parsed).where(is_valid_product())


def first_products_per_category(parsed: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the valid products among the first ``limit`` fetched per run and category."""
    top_n = first_per_key(
        explode_products(parsed), _BATCH_KEY, _FETCH_ORDER, limit, "fetch_rank"
    )
    return top_n.where(is_valid_product()).select(
        *_BATCH_KEY, "fetch_rank", "response_id", "code", "product_name"
    )


def number_product_batches(parsed: DataFrame) -> DataFrame:
    """Assign a sequence number and shipment id to each valid product per run and category."""
    products = materialize(
        get_valid_products(parsed).drop("quantity", *PRODUCTS.list_fields)
    )
    numbered = ordered_groups(products, _BATCH_KEY, _FETCH_ORDER).preceding(
        earlier=total(F.lit(1))
    )
    sequence_no = F.col("earlier") + 1
    return numbered.rows().select(
        "run_id",
        F.col("category").alias("batch_category"),
        sequence_no.alias("sequence_no"),
        shipment_id(sequence_no).alias("shipment_id"),
        F.col("code").alias("product_code"),
        "product_name",
        fill_null("brands", UNKNOWN).alias("brand"),
        fill_null("packaging", UNKNOWN).alias("packaging"),
        strip(F.substring_index(fill_null("categories", ""), ",", 1)).alias("category"),
    )


def shipment_id(sequence_no: Column) -> Column:
    """Format a shipment id such as ``SHP-00001``. Numbers above 99,999 are not truncated."""
    return F.format_string("SHP-%05d", sequence_no)


def compute_response_outcomes(parsed: DataFrame) -> DataFrame:
    """Compute additive failure and product counts for each response."""
    products = F.col("products")
    valid = F.filter(
        products, lambda item: is_valid_product(item["code"], item["product_name"])
    )
    return parsed.select(
        *_BATCH_KEY,
        "page",
        F.lit(1).alias("responses"),
        (~F.col("http_ok")).cast("int").alias("http_failures"),
        (F.col("http_ok") & products.isNull()).cast("int").alias("bad_bodies"),
        F.array_size(products).alias("products_returned"),
        F.array_size(valid).alias("products_valid"),
    )


def fetch_outcome_report(parsed: DataFrame, categories: DataFrame) -> DataFrame:
    """Count failures and products per run and category, with zeros for unfetched categories.

    A page counts toward ``lost_pages`` if it was requested and every attempt failed or returned
    an invalid body.
    """
    failure_count = F.col("http_failures") + F.col("bad_bodies")
    page_totals = add_up(
        compute_response_outcomes(parsed), [*_BATCH_KEY, "page"]
    ).select(
        *_BATCH_KEY,
        "responses",
        "http_failures",
        "bad_bodies",
        (failure_count == F.col("responses")).cast("int").alias("lost_pages"),
        "products_returned",
        "products_valid",
    )
    return add_up(
        union_all([page_totals, _expected_fetches(parsed, categories)]), _BATCH_KEY
    )


def _expected_fetches(responses: DataFrame, categories: DataFrame) -> DataFrame:
    """Cross join runs with configured categories, using buckets to avoid collecting either side."""
    runs = responses.select("run_id").distinct()
    bucket = F.pmod(F.hash("category"), _CATEGORY_BUCKETS)
    return (
        runs.withColumn("bucket", F.explode(F.lit(list(range(_CATEGORY_BUCKETS)))))
        .join(categories.withColumn("bucket", bucket), "bucket")
        .select(*_BATCH_KEY)
    )


def _parse_products(body: Column) -> Column:
    def parse_array(text: Column, element_type: str, field: str = "products") -> Column:
        return strict_json.parse_document(
            text, f"struct<{field}: array<{element_type}>>"
        )[field]

    text = strict_json.quote_numbers(
        strict_json.wrap_bracketed_strings(body, PRODUCTS.list_fields)
    )
    # One non-object element fails the whole array parse. Only then fall back to parsing each one.
    per_element_fallback = F.zip_with(
        parse_array(text, "string"),
        parse_array(
            strict_json.mark_strings(body),
            "string",
            f"{strict_json.STRING_MARKER}products",
        ),
        lambda element, marked: F.when(
            strict_json.json_type_of(marked) == "object",
            F.from_json(element, _PRODUCT_TYPE),
        ),
    )
    return F.coalesce(parse_array(text, _PRODUCT_TYPE), per_element_fallback)
