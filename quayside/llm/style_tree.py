"""Main text extraction from web pages using a site style tree.

The DOM trees of all pages on a host are merged, and each node is scored by two entropies: one
over its presentation styles and one over the distribution of its text across pages (Yi, Liu and
Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003). Nodes are keyed by a hash
of their path, so the merge is a plain aggregation and no task holds a whole site in memory. Nodes
are classified once per distinct layout, and the result is joined back to the pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import batched_udf
from quayside.llm.columns import text_or_empty, unique_column_name
from quayside.llm.joins import join_by_size
from quayside.llm.page_outline import Node, PageOutline, PageParser
from quayside.llm.pruning import SiteNode, nodes_to_keep
from quayside.operators.skew import lookup_join
from quayside.operators.tasks import register_pickle_by_value
from quayside.sources.workspace import materialize

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_NUMBER_PATTERN = re.compile("[0-9]+")
# Up to this many siblings with the same label are keyed by position; more are treated as a list.
_MAX_POSITIONS = 8


def _struct_type(**fields: pa.DataType) -> pa.StructType:
    return pa.struct(fields)


_LONG, _INT = pa.int64(), pa.int32()
_FEATURES_TYPE = _struct_type(
    layout=_LONG,
    nodes=pa.list_(
        _struct_type(key=_LONG, style=_LONG, parent=_INT, kind=_INT, role=_INT)
    ),
    blocks=pa.list_(
        _struct_type(key=_LONG, feature=_LONG, chars=_INT, link_chars=_INT)
    ),
)
_CONTENT_TYPE = _struct_type(
    layout=_LONG, blocks=pa.list_(_struct_type(node=_INT, text=pa.string()))
)


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from the full ``html``.

    Text blocks are decoded, trimmed, whitespace-normalized and joined with newlines. A subtree
    is pruned if its importance is below ``threshold`` times that of the article body.

    All rows are returned; null HTML and pages without an article yield an empty string. Pages
    with no host in ``url`` are scored individually. Duplicate pages count once in site statistics.
    """
    features = pages.select(
        _parse_pages(_extract_features, _FEATURES_TYPE).alias("page")
    ).select("page.*")
    features = materialize(features.distinct())
    page_col = unique_column_name(pages, "page")
    keep_col = unique_column_name(pages, "keep")
    keep_masks = _classify_layout_nodes(features, threshold).toDF("key", keep_col)
    parsed_pages = pages.withColumn(
        page_col, _parse_pages(_extract_content, _CONTENT_TYPE)
    )
    joined = join_by_size(parsed_pages, F.col(page_col).layout, keep_masks)
    article_blocks = F.filter(
        F.col(page_col).blocks, lambda block: F.col(keep_col)[block.node]
    )
    return joined.withColumn("text", F.array_join(article_blocks.text, "\n")).drop(
        page_col, keep_col
    )


def _build_style_tree(features: DataFrame) -> DataFrame:
    """Aggregate per-node statistics. Entropies use the node's page count as the log base."""
    n = F.col("n")
    page_count = F.col("pages")
    total_chars = F.col("all_chars")
    presentation_stats = (
        features.select(F.inline("nodes"))
        .groupBy("key", "style")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(
            F.sum(n).alias("pages"),
            F.count("*").alias("styles"),
            F.sum(n * F.ln(n)).alias("bulk"),
        )
    )
    content_stats = (
        features.select(F.inline("blocks"))
        .groupBy("key", "feature")
        .agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
        )
        .groupBy("key")
        .agg(
            F.sum(n).alias("all_blocks"),
            F.sum("chars").alias("all_chars"),
            F.sum("link_chars").alias("link_chars"),
            F.sum(F.col("chars") * F.ln(n)).alias("spread"),
        )
    )

    def safe_divide(numerator: Column | str, denominator: Column) -> Column:
        return F.round(F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0)), 9)

    return presentation_stats.join(content_stats, "key", "left").select(
        "key",
        "styles",
        (1 - safe_divide("bulk", page_count * F.ln(page_count))).alias("presentation"),
        (1 - safe_divide("spread", total_chars * F.ln(page_count))).alias("novelty"),
        safe_divide("link_chars", total_chars).alias("link_share"),
        safe_divide(total_chars, page_count).alias("chars"),
        safe_divide("all_blocks", page_count).alias("blocks"),
    )


def _classify_layout_nodes(features: DataFrame, threshold: float) -> DataFrame:
    """Return a boolean mask for each layout, marking the nodes whose text should be kept."""

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = (
                [SiteNode(**node) for node in tree.as_py()] for tree in batch["tree"]
            )
            keep_masks = [nodes_to_keep(tree, threshold) for tree in trees]
            keep_array = pa.array(keep_masks, pa.list_(pa.bool_()))
            yield pa.record_batch({"layout": batch["layout"], "keep": keep_array})

    layouts = features.select("layout", "nodes").dropDuplicates(["layout"])
    nodes = layouts.select("layout", F.posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    indexed_node = F.struct("pos", F.struct(*SiteNode._fields).alias("node"))
    return (
        lookup_join(nodes, _build_style_tree(features), ["key"])
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(indexed_node))["node"].alias("tree"))
        .mapInArrow(classify_batches, "layout long, keep array<boolean>")
    )


def _parse_pages(
    extract: Callable[[int, PageOutline], tuple], result_type: pa.StructType
) -> Column:
    def parse_batch(pages: pa.Array, hosts: pa.Array) -> pa.Array:
        parser = PageParser()
        rows = zip(pages.to_pylist(), hosts.to_pylist())
        results = [
            extract(_hash(host or html), parser.read(html)) for html, host in rows
        ]
        return pa.array(results, result_type)

    host = F.regexp_extract(F.lower(F.trim(text_or_empty("url"))), _HOST_PATTERN, 1)
    return batched_udf(parse_batch, result_type)(text_or_empty("html"), host)


def _extract_content(site: int, page: PageOutline) -> tuple:
    return _compute_layout(site, page.nodes)[0], [
        (block.node, block.text) for block in page.blocks
    ]


def _extract_features(site: int, page: PageOutline) -> tuple:
    """Return a page's layout hash, node features and text block features.

    A node's style is a hash of its ordered children and their block counts.
    """
    layout, keys, node_attrs = _compute_layout(site, page.nodes)
    block_counts = Counter(block.node for block in page.blocks)
    children = defaultdict(list)
    for idx, node in enumerate(page.nodes):
        children[node.parent].append((keys[idx], block_counts[idx]))
    nodes = [
        (keys[idx], _hash(str(children[idx])), *attrs)
        for idx, attrs in enumerate(node_attrs)
    ]
    features = {
        (keys[node], _hash(text)): (len(text), link_chars)
        for node, text, link_chars in page.blocks
    }
    return (
        layout,
        nodes,
        [(*feature_key, *char_counts) for feature_key, char_counts in features.items()],
    )


def _compute_layout(
    site: int, nodes: list[Node]
) -> tuple[int, list[int], list[tuple[int, int, int]]]:
    """Return a page's layout hash, its nodes' style tree keys, and their (parent, kind, role)."""
    group_keys = [(node.parent, _NUMBER_PATTERN.sub("", node.label)) for node in nodes]
    sibling_counts = Counter(group_keys)
    seen = Counter()
    keys, node_attrs, kinds = [site], [(-1, 0, 0)], {}
    for idx in range(1, len(nodes)):
        (parent, label, role), group_key = nodes[idx], group_keys[idx]
        seen[group_key] += 1
        position = (
            f"{seen[group_key]}/{sibling_counts[group_key]}"
            if sibling_counts[group_key] <= _MAX_POSITIONS
            else ""
        )
        keys.append(_hash(f"{keys[parent]} {group_key[1]} {position}"))
        node_attrs.append(
            (parent, kinds.setdefault((node_attrs[parent][1], label), idx), role)
        )
    return _hash(f"{keys} {node_attrs}"), keys, node_attrs


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


register_pickle_by_value(__name__)
