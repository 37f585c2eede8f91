"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows collected with Spark. For inference, tasks split each
full text into fixed-length windows and average the per-window probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import byte_cnn
from tallyhouse.llm.batches import (
    byte_sizes,
    fixed_windows,
    flatten_to_bytes,
    iter_chunk_slices,
    release_memory,
    limit_arrow_batch_size,
)
from tallyhouse.llm.expressions import let, coalesce_empty, unwrap_row, wrap_row

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_LANGUAGES = 2_000

_WINDOWS_PER_DOCUMENT = 4
_CHUNK_BYTES = 1 << 20
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each class. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: byte_cnn.ByteCNN | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        valid_rows = np.flatnonzero(has_letter & bool(self.languages))
        for chunk in iter_chunk_slices(byte_sizes(texts)[valid_rows], _CHUNK_BYTES):
            probabilities = self._shares(texts.take(valid_rows[chunk]))
            labels[valid_rows[chunk]] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_rows[chunk]] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean language probabilities, weighting windows by their unpadded byte length."""
        windows, text_ids, sizes = _build_padded_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            totals, text_ids, self.network.probabilities(windows) * sizes[:, None]
        )
        return totals / totals.sum(axis=1, keepdims=True)


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script."""
    return coalesce_empty("text").rlike(_LETTER)


def _build_padded_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows and return them with each window's text index and unpadded byte length."""
    data, bounds = flatten_to_bytes(texts)
    text_ids, starts, sizes = fixed_windows(bounds, WINDOW_BYTES)
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ].astype(np.int16)
    windows[np.arange(WINDOW_BYTES) >= sizes[:, None]] = byte_cnn.PADDING_ID
    return windows, text_ids, sizes


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 8_000,
    steps: int = 500,
    filters_per_width: int = byte_cnn.FILTERS_PER_WIDTH,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` alone. Rows with a null label or no letters are skipped.

    The network is fitted on a stratified sample of at most ``max_documents`` distinct texts, balanced across
    languages. Each text contributes up to four windows at pseudorandom offsets. Sampling uses a hash of the text, so
    the model does not depend on row order, and duplicate texts count once. More languages need more ``steps`` and
    ``filters_per_width``.
    """
    labelled_df = labelled_df.select(
        F.col("lang").cast("string"), coalesce_empty("text").alias("text")
    )
    labelled_df = labelled_df.filter(F.col("lang").isNotNull() & has_letter())
    labelled_df = labelled_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    )
    lang_stats_df = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("draw"), F.min("draw")
    )
    lang_stats = lang_stats_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if not lang_stats:
        return LanguageModel()
    if len(lang_stats) > min(MAX_LANGUAGES, max_documents):
        raise ValueError(
            f"cannot learn more than {min(MAX_LANGUAGES, max_documents)} languages"
        )

    # Estimate each text's rank within its language, so the lowest ranks give a balanced sample covering every language.
    stats_map = F.create_map(
        *[
            item
            for lang, *stats in lang_stats
            for item in (F.lit(lang), F.lit(list(map(float, stats))))
        ]
    )
    approx_rank = (F.col("draw") - stats_map[F.col("lang")][1]) * stats_map[
        F.col("lang")
    ][0]
    sampled_df = labelled_df.withColumn("turn", approx_rank).filter(
        F.col("turn") <= max_documents / len(lang_stats)
    )
    sampled_df = sampled_df.select(
        "turn",
        "lang",
        let(F.col("text").cast("binary"), _sample_windows).alias("windows"),
    ).distinct()
    sample = sampled_df.orderBy("turn", "lang").limit(max_documents).collect()

    lang_to_index = {row["lang"]: index for index, row in enumerate(lang_stats)}
    windows, _, _ = _build_padded_windows(
        pa.array([bytes(window) for row in sample for window in row["windows"]])
    )
    labels = np.array(
        [lang_to_index[row["lang"]] for row in sample for _ in row["windows"]]
    )
    return LanguageModel(
        tuple(lang_to_index), byte_cnn.train(windows, labels, steps, filters_per_width)
    )


def _sample_windows(data: Column) -> Column:
    num_windows = F.least(
        F.ceil(F.length(data) / WINDOW_BYTES), F.lit(_WINDOWS_PER_DOCUMENT)
    )
    num_starts = F.greatest(F.length(data) - WINDOW_BYTES + 1, F.lit(1))
    return F.transform(
        F.sequence(F.lit(1), num_windows),
        lambda n: F.substring(
            data, F.pmod(F.hash(n, data), num_starts) + 1, WINDOW_BYTES
        ),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability as ``score``.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the model is untrained.
    Ties go to the language whose name sorts first. Rows are scored independently. Existing ``lang_pred`` and
    ``score`` columns are replaced, and other columns are preserved. Empty input produces empty output.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        release_memory()
        return model.predict(texts)

    limit_arrow_batch_size(docs_df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not rerun inference for a filter on its result.
    scored_df = wrap_row(
        docs_df,
        verdict=predict_language.asNondeterministic()(
            F.make_valid_utf8(coalesce_empty("text"))
        ),
    )
    return unwrap_row(
        scored_df, lang_pred=F.col("verdict.lang_pred"), score=F.col("verdict.score")
    )
