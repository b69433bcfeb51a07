"""Merkle trees over paragraphs and sections, with built-in functions only.

A paragraph is a line of the text. A section ends with a blank paragraph, or else after about
eight, at one whose digest says so; an insertion therefore leaves the later sections as they were.
Each level's digests carry their own prefix, so a text cannot pose as a node of another tree.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import let, prefix_scan, text_or_empty

# One hexadecimal digest in eight sorts before this.
_SECTION_BOUNDARY_THRESHOLD = "2"
_DIGEST_CHARS = 64


def merkle_tree(text: Column | str) -> Column:
    """A text's ``root`` and its ``sections``, each with a ``digest`` and its ``paragraphs``.

    A paragraph has a ``digest``, a ``start`` and an exclusive ``end`` in code points. Digests are
    SHA-256 in hexadecimal. Roots are equal exactly if the texts are; null is the empty text.
    """

    def leaves(lines: Column) -> Column:
        def leaf(line: Column, following: Column) -> Column:
            return F.struct(
                _digest("paragraph", F.array(line)).alias("digest"),
                (following - F.length(line) - 1).alias("start"),
                (following - 1).alias("end"),
            )

        strides = F.transform(lines, lambda line: F.length(line) + 1)
        return F.zip_with(lines, prefix_scan(strides, operator.add), leaf)

    def with_root(sections: Column) -> Column:
        return F.struct(
            _digest("root", sections.digest).alias("root"), sections.alias("sections")
        )

    return let(
        let(let(F.split(text_or_empty(text), "\n"), leaves), _build_sections), with_root
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the :func:`merkle_tree` of the whole ``text`` as ``tree``, in place of such a column.

    Each row is answered on its own, repeated or not, without a shuffle.
    """
    return docs.withColumn("tree", merkle_tree("text"))


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1, the share of two trees' distinct paragraphs, by length, that both have.

    Only equal roots give exactly 1; the same paragraphs in another order come just short of it.
    """

    def labels(tree: Column) -> Column:
        paragraphs = F.flatten(tree.sections.paragraphs)
        return F.transform(
            paragraphs, lambda leaf: F.concat(leaf.digest, leaf.end - leaf.start)
        )

    def characters(leaves: Column) -> Column:
        lengths = F.transform(
            leaves, lambda leaf: F.substring(leaf, _DIGEST_CHARS + 1, 20)
        )
        return F.aggregate(
            lengths.cast("array<long>"), F.lit(0).cast("long"), lambda a, b: a + b
        )

    def share(both: Column) -> Column:
        sizes = [characters(F.array_distinct(both[side])) for side in (0, 1)]
        return (
            2
            * characters(F.array_intersect(both[0], both[1]))
            / (sizes[0] + sizes[1] + 1)
        )

    shared = let(F.array(labels(left), labels(right)), share)
    return F.when(left.root == right.root, 1.0).otherwise(shared)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """The paragraphs of tree ``after`` that are new or changed, with their places in its text.

    Equal roots end the search, and sections that both trees have are not opened. Exchanging the
    arguments gives what was removed. A paragraph or section that only moved is not listed.
    """
    paragraphs = [
        F.flatten(_diff_nodes(tree.sections, other.sections).paragraphs)
        for tree, other in ((after, before), (before, after))
    ]
    return F.when(before.root == after.root, F.array()).otherwise(
        _diff_nodes(*paragraphs)
    )


def _digest(level: str, parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(level), parts), 256)


def _build_sections(paragraphs: Column) -> Column:
    def end_after(leaf: Column, index: Column) -> Column:
        is_last = index + 1 == F.size(paragraphs)
        ends = (
            is_last
            | (leaf.start == leaf.end)
            | (leaf.digest < _SECTION_BOUNDARY_THRESHOLD)
        )
        return F.when(ends, index + 1)

    def cut_at(ends: Column) -> Column:
        def up_to(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return F.slice(paragraphs, start + 1, end - start)

        return F.transform(ends, up_to)

    def section(own: Column) -> Column:
        return F.struct(
            _digest("section", own.digest).alias("digest"), own.alias("paragraphs")
        )

    return F.transform(
        let(F.array_compact(F.transform(paragraphs, end_after)), cut_at), section
    )


def _diff_nodes(nodes: Column, others: Column) -> Column:
    """The nodes whose digest none of the others has, found by one sort instead of many searches.

    The others sort first among equal digests, so a node is absent if the last of them before it
    has another digest.
    """

    def entry(node: Column, place: Column) -> Column:
        return F.struct(
            node.digest.alias("digest"), place.alias("place"), node.alias("node")
        )

    def unmatched(entries: Column) -> Column:
        def if_absent(item: Column, last_other: Column) -> Column:
            is_absent = ~F.get(entries, last_other.cast("int") - 1).digest.eqNullSafe(
                item.digest
            )
            return F.when(is_absent, item.dropFields("digest"))

        marks = F.transform(
            entries, lambda item, at: F.when(item.place < 0, at + 1).otherwise(0)
        )
        return F.array_compact(
            F.zip_with(entries, prefix_scan(marks, F.greatest), if_absent)
        )

    entries = F.concat(
        F.transform(others, lambda node: entry(node, F.lit(-1))),
        F.transform(nodes, entry),
    )
    return F.sort_array(let(F.sort_array(entries), unmatched)).node
