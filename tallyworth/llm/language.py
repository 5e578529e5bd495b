"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows that cover it fully, so each numpy operation processes
hundreds of windows at once. The network predicts language probabilities for every byte, and these
are averaged into document-level probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.llm import gru
from tallyworth.llm.batches import (
    RaggedArray,
    from_binary,
    map_texts,
    concat_ranges,
    sanitize_utf8,
)
from tallyworth.llm.frames import hash_to_uniform, unique_column_name

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Training uses at most `sample_documents` documents, balanced across languages. Each contributes
    an excerpt of `excerpt_chars` characters, at an offset derived from a hash of the text.
    """

    state_size: int = 16
    window_bytes: int = 64
    sample_documents: int = 12_000
    excerpt_chars: int = 400
    steps: int = 400
    batch_windows: int = 96
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    weights: gru.Weights
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean per-byte probabilities with shape `(text, language)`; 0 for empty texts."""
        text_bytes = from_binary(texts)
        window_counts = -(-text_bytes.sizes // self.window_bytes)
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        starts = concat_ranges(text_bytes.bounds[:-1], window_counts, self.window_bytes)
        sums = np.zeros((len(texts), len(self.languages)))
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(offset, offset + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                text_bytes, text_ids[batch], starts[batch], self.window_bytes
            )
            np.add.at(
                sums,
                text_ids[batch],
                gru.predict_position_probs(self.weights, windows).sum(axis=1).T,
            )
        return np.minimum(sums / np.maximum(text_bytes.sizes, 1)[:, None], 1.0)


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on a bounded sample of labelled rows whose text contains at least one letter.

    Sampling is deterministic regardless of row order or partitioning, and the sample is
    deduplicated. If no rows qualify, the returned model has no languages.
    """
    training_df = labelled_df.select(
        sanitize_utf8(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    sample = _sample_excerpts(training_df, training)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(training.seed)
    weights = gru.init_weights(len(languages), training.state_size, rng)
    if len(languages) > 1:
        excerpts = from_binary(sample["text"].combine_chunks())
        learning_rates = training.learning_rate * np.linspace(1, 0.02, training.steps)
        gru.train(
            weights,
            _iter_training_batches(excerpts, labels, training, rng),
            learning_rates,
        )
    return LanguageModel(tuple(languages), weights, training.window_bytes)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `score`, its probability.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model
    has no languages. Ties are broken by language sort order. Rows are labelled independently,
    without a shuffle, so duplicates are preserved. Existing `lang_pred` and `score` columns are
    overwritten.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    result_type = pa.struct({"language": pa.string(), "score": pa.float64()})

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        languages = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, probs.max(axis=1)], result_type.names
        )

    prediction_col = unique_column_name(documents, "_best")
    valid_text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    score = F.col(prediction_col)["score"]
    lang_pred = F.when(score > 0, F.col(prediction_col)["language"]).otherwise(
        UNDETERMINED
    )
    predictions_df = documents.withColumn(
        prediction_col, map_texts(valid_text, predict_batch, result_type)
    )
    return predictions_df.withColumns({"lang_pred": lang_pred, "score": score}).drop(
        prediction_col
    )


def _sample_excerpts(df: DataFrame, training: TrainingConfig) -> pa.Table:
    """Return a sample of excerpts, roughly balanced by language, in deterministic order."""
    counts = (
        df.filter(F.isnotnull("lang")).groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages.")
    fraction = F.lit(0.0)
    if counts:
        fractions = [
            training.sample_documents / len(counts) / count for _, count in counts
        ]
        fraction_by_lang = F.map_from_arrays(
            F.lit([lang for lang, _ in counts]), F.lit(fractions)
        )
        fraction = F.try_element_at(fraction_by_lang, F.col("lang"))

    draw = hash_to_uniform(F.lit(training.seed), "text")
    max_offset = F.greatest(F.length("text") - training.excerpt_chars, F.lit(0))
    start = (F.pmod(F.xxhash64("text"), max_offset + 1) + 1).cast("int")
    excerpts_df = df.filter((draw < fraction) & F.col("text").rlike(r"\p{L}")).select(
        (draw / fraction).alias("turn"),
        F.col("lang").cast("string"),
        F.substring("text", start, training.excerpt_chars).alias("text"),
    )
    sample_df = (
        excerpts_df.distinct()
        .orderBy("turn", "lang", "text")
        .limit(training.sample_documents)
    )
    return sample_df.toArrow()


def _iter_training_batches(
    excerpts: RaggedArray,
    labels: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random windows and their labels. Some are padded, like the last window at inference."""
    sizes = excerpts.sizes
    while True:
        text_ids = rng.integers(len(labels), size=training.batch_windows)
        starts = excerpts.bounds[text_ids] + rng.integers(sizes[text_ids])
        yield _extract_windows(
            excerpts, text_ids, starts, training.window_bytes
        ), labels[text_ids]


def _extract_windows(
    text_bytes: RaggedArray, text_ids: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Return byte windows at `starts` with shape `(time, window)`, padded past each text's end."""
    positions = starts + np.arange(size)[:, None]
    in_bounds = positions < text_bytes.bounds[text_ids + 1]
    return np.where(
        in_bounds, text_bytes.values.take(positions, mode="clip"), np.uint8(gru.PADDING)
    )
