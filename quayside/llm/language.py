"""Language identification using a byte-level convolutional network."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import to_utf8_bytes, batched_udf, lengths_to_offsets
from quayside.llm.byte_network import ByteNetwork, split_into_windows, train
from quayside.llm.columns import text_or_empty, with_struct_fields
from quayside.operators.dedup import first_per_key
from quayside.operators.skew import lookup_join
from quayside.operators.tasks import register_pickle_by_value
from quayside.sources.workspace import materialize

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
_LETTER = r"\p{L}"
_IS_LETTER_START_BYTE = np.array(
    [byte >= 0xC0 or bytes([byte]).isalpha() for byte in range(256)]
)
_EXCERPT_CHARS = 1024
_EXTRA_SAMPLES = 50
_STEPS_PER_LANGUAGE = 250
_MAX_TRAINING_STEPS = 20_000


class LanguageModel(NamedTuple):
    """The language labels and their classifier, which is ``None`` if there are no labels."""

    languages: list[str]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's most likely language and its probability, averaged over all windows.

        Windows are weighted by letter count, regardless of position, so that digits do not dilute
        the prediction. Ties are broken by the first window.
        """
        if self.network is None:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE)
        windows, counts = split_into_windows(to_utf8_bytes(pc.utf8_lower(texts)))
        first_windows = lengths_to_offsets(counts)[:-1]
        weights = _IS_LETTER_START_BYTE[windows].sum(axis=1) + 1e-9
        probabilities = self.network.probabilities(windows)
        votes = np.add.reduceat(probabilities * weights[:, None], first_windows)
        has_max_votes = votes == votes.max(axis=1, keepdims=True)
        class_ids = np.where(has_max_votes, probabilities[first_windows], -1).argmax(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        language = pa.array(self.languages).take(class_ids)
        score = votes.max(axis=1) / votes.sum(axis=1)
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letter, language, UNDETERMINED),
                pc.if_else(has_letter, score, 0.0),
            ],
            fields=list(_PREDICTION_TYPE),
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on a bounded sample of ``text``, with ``lang`` as the label.

    The sample contains excerpts of up to 1,024 characters from at most ``rows_per_language``
    distinct texts per language and ``max_rows`` in total. Sampling is hash-based, so it does not
    depend on row order. Rows with a null label or no letters are ignored; if no rows remain, the
    model predicts ``und`` for every text.
    """
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    text_hash = F.xxhash64("text", F.lit(seed))
    texts_df = texts_df.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    texts_df = texts_df.withColumn("draw", text_hash)
    hashes_df = materialize(texts_df.select("lang", "draw").distinct())
    # Downsample each language to about twice the target size before ranking, however large it is.
    hashes_df = lookup_join(hashes_df, hashes_df.groupBy("lang").count(), ["lang"])
    hashes_df = hashes_df.where(
        F.pmod("draw", "count") < 2 * rows_per_language + _EXTRA_SAMPLES
    )
    keys_df = first_per_key(
        hashes_df, ["lang"], ["draw"], rows_per_language, numbered_as="rank"
    )
    keys_df = F.broadcast(keys_df.orderBy("rank", "lang").limit(max_rows))
    start = (
        F.pmod("draw", F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))) + 1
    )
    sample = (
        texts_df.join(keys_df, ["lang", "draw"])
        .select(
            "lang", "rank", F.substring("text", start, _EXCERPT_CHARS).alias("excerpt")
        )
        .distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )
    texts_by_lang: dict[str, list[bytes]] = {}
    excerpts = to_utf8_bytes(pc.utf8_lower(sample["excerpt"]))
    for language, text in zip(sample["lang"].to_pylist(), excerpts):
        texts_by_lang.setdefault(language, []).append(text)
    if not texts_by_lang:
        return LanguageModel([], None)
    steps = min(_STEPS_PER_LANGUAGE * len(texts_by_lang), _MAX_TRAINING_STEPS)
    return LanguageModel(
        list(texts_by_lang), train(list(texts_by_lang.values()), steps, seed)
    )


def predicted_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of ``lang_pred`` and ``score``. See :func:`identify_language`."""
    return batched_udf(model.predict, _PREDICTION_TYPE)(text_or_empty(text))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns.

    Predictions use only ``text``, which is never truncated. Text that is null, empty or has no
    letters gets ``und`` with a score of 0. Ties go to the language the text starts in.
    Rows are scored independently, including duplicates, and empty input gives empty output.
    """
    return with_struct_fields(docs, predicted_language(model))


register_pickle_by_value(__name__)
