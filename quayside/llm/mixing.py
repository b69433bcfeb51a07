"""Temperature-based sampling of a mixture of sources.

Each source gets a quota of the token budget. Its documents are hash-partitioned into blocks, each
epoch reads the blocks in a new pseudo-random order, and the resulting stream is truncated at the
quota. Only block totals are summed across a source, so no task processes an entire large source.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.joins import join_by_size
from quayside.llm.temperature import SourceSizes
from quayside.llm.token_counts import count_tokens
from quayside.operators.ordered import ordered_groups, total
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixture sampling.

    ``budget_share`` is the token budget as a multiple of the available tokens. Source weights are
    flattened until their normalized entropy reaches ``target_entropy``, unless that would repeat
    a source for more than ``max_epochs`` epochs.
    """

    budget_share: float = 0.8
    target_entropy: float = 0.99
    max_epochs: float = 4.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs")


def sample_mixture(
    token_counts: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Sample documents from a DataFrame of ``doc_id``, ``source`` and ``n_tokens``.

    Returns those three columns once per ``epoch`` (0-based) in which a document is sampled, along
    with its ``block``, its ``position`` (0 to 1) in its source's stream, the source's ``weight``
    and the ``exponent``. Sorting by position interleaves the sources evenly. Each source is
    within half a document of its quota.

    Null is a valid source or id. Rows with the same id and source are merged into one document
    and their tokens summed. Documents without tokens are never sampled. Other columns are ignored.
    """
    docs = token_counts.groupBy("doc_id", "source").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    docs = materialize(docs.where("n_tokens > 0"))
    quotas = _compute_quotas(docs, config)
    num_blocks = F.ceil(F.col("source_tokens") / config.block_tokens)
    blocked = lookup_join(docs, quotas, ["source"])
    blocked = blocked.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), num_blocks)
    )

    shuffle_key = F.xxhash64("doc_id", "epoch", F.lit(config.seed))
    window = Window.partitionBy("source", "block", "epoch").orderBy(
        shuffle_key, "doc_id"
    )
    midpoint = (
        F.col("tokens_before") + F.sum("n_tokens").over(window) - F.col("n_tokens") / 2
    )
    return (
        lookup_join(
            blocked,
            _select_epoch_blocks(blocked, config.seed),
            ["source", "block"],
            "inner",
        )
        .withColumn("position", midpoint / F.col("quota"))
        .where("position < 1")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "position",
            "weight",
            "exponent",
        )
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens in ``text`` and return each row as often as :func:`sample_mixture` samples it.

    All columns are preserved. Null and empty texts have no tokens and are dropped.
    """
    join_key = F.struct("doc_id", "source")
    samples = sample_mixture(count_tokens(docs, tokenizer_path), config)
    return join_by_size(docs, join_key, samples.select(join_key.alias("key")), "inner")


def _compute_quotas(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    sources = materialize(
        docs.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    # Safe to collect for any number of sources: n tokens give fewer than sqrt(2 n) distinct totals.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes = SourceSizes(*(np.array(column, float) for column in histogram.columns))
    budget = config.budget_share * sizes.normalizer(1)
    exponent = 1.0
    if budget:
        exponent = sizes.choose_exponent(
            budget, config.target_entropy, config.max_epochs
        )
    weight = F.pow("source_tokens", F.lit(exponent)) / sizes.normalizer(exponent)
    return sources.withColumns(
        {"weight": weight, "quota": weight * budget, "exponent": F.lit(exponent)}
    )


def _select_epoch_blocks(blocked_docs: DataFrame, seed: int) -> DataFrame:
    """Return each epoch's blocks that start within the quota, with offset ``tokens_before``."""
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("quota") / F.col("source_tokens")).cast("int")
    )
    blocks = materialize(
        blocked_docs.groupBy("source", "block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("turn", F.xxhash64("source", "block", "epoch", F.lit(seed)))
    )
    return (
        ordered_groups(blocks, ["source"], ["epoch", "turn", "block"])
        .preceding(tokens_before=total(F.col("tokens")))
        .rows()
        .where("tokens_before < quota")
        .select("source", "block", "epoch", "tokens_before")
    )
