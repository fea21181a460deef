"""Language identification with a byte-level RNN (based on Kocmi and Bojar, 2017).

The network is trained on a bounded sample and then classifies every byte of each text in fixed-size
windows. Byte probabilities are averaged per document. Inference takes one scan and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm import recurrent
from returnrisk.llm.arrays import flatten_bytes, map_column, sizes_to_offsets
from returnrisk.llm.corpus import prepare_join_table
from returnrisk.scratch import scratch_scope

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Sampling settings and hyperparameters for training the language classifier.

    Documents are sampled by hash: about ``documents_per_language`` per language and at most
    ``max_documents`` in total. Each contributes up to ``excerpt_chars`` characters from a
    hash-based offset. Eight hidden ``units`` per direction are enough for a handful of languages;
    increase this for larger sets.
    """

    documents_per_language: int = 1000
    max_documents: int = 20_000
    excerpt_chars: int = 512
    units: int = 8
    steps: int = 200
    windows_per_step: int = 64
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted languages and the trained network (None without training data)."""

    languages: tuple[str, ...] = ()
    network: recurrent.Network | None = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return [text, language] probabilities averaged over bytes, or zeros for an empty text."""
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        window_counts = -(-sizes // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_indices = (
            np.arange(len(text_indices)) - sizes_to_offsets(window_counts)[text_indices]
        )
        starts = offsets[text_indices] + WINDOW_BYTES * window_indices
        ends = offsets[text_indices + 1]
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + WINDOW_BATCH_SIZE)
            byte_probs = self.network.probabilities(
                _extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(prob_sums, text_indices[batch], byte_probs.sum(axis=0).T)
        return np.minimum(prob_sums / np.maximum(sizes, 1)[:, None], 1)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(recurrent.PADDING)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _collect_training_sample(
    documents: DataFrame, settings: LanguageTrainingSettings
) -> pa.Table:
    """Collect a stratified sample of (lang, text) rows.

    Per-language sampling rates avoid shuffling all of a language's documents to one partition.
    """
    labelled_df = documents.select("doc_id", "text", "lang").dropna(subset="lang")
    sample_hash = F.xxhash64(F.lit(settings.seed), "doc_id", "text")
    is_sampled = F.pmod(sample_hash, "count") < settings.documents_per_language
    num_offsets = F.greatest(F.length("text") - settings.excerpt_chars + 1, F.lit(1))
    excerpt = F.substr(
        "text",
        F.pmod(F.hash(sample_hash), num_offsets) + 1,
        F.lit(settings.excerpt_chars),
    )
    with scratch_scope(documents.sparkSession):
        return (
            labelled_df.join(
                prepare_join_table(labelled_df.groupBy("lang").count()), "lang"
            )
            .filter(is_sampled & _has_letter())
            .select("lang", excerpt.alias("text"))
            .distinct()
            .orderBy(F.xxhash64("text", "lang"))
            .limit(settings.max_documents)
            .toArrow()
        )


def _iter_training_batches(
    sample: pa.Table, labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random windows and labels, balanced by language; about a third are truncated."""
    data, offsets = flatten_bytes(sample["text"].combine_chunks())
    weights = 1 / np.bincount(labels)[labels]
    while True:
        row_indices = rng.choice(len(labels), batch_size, p=weights / weights.sum())
        text_starts = offsets[row_indices]
        ends = offsets[row_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(ends - WINDOW_BYTES, text_starts) + 1
        )
        ends = np.minimum(ends, starts + rng.integers(4, 3 * WINDOW_BYTES, batch_size))
        yield _extract_windows(data, starts, ends), labels[row_indices]


def train_language_model(
    documents: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters."""
    sample = _collect_training_sample(documents, settings)
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    network = recurrent.train(
        recurrent.initialize_network(len(languages), settings.units, rng),
        _iter_training_batches(sample, labels, settings.windows_per_step, rng),
        np.linspace(settings.learning_rate, 0, settings.steps, endpoint=False).tolist(),
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with its most likely language ``lang_pred`` and probability ``score``.

    Predictions depend only on the text, and ties are broken alphabetically. Null texts and texts
    without letters get ``und`` with a score of 0, as do all texts if the model is empty.
    """
    if model.network is None:
        return documents.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def predict_batch(texts: pa.Array) -> list:
        probabilities = model.probabilities(texts)
        scores = probabilities.max(axis=1)
        lang_indices = np.where(
            scores > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        return [pa.array([*model.languages, UNDETERMINED]).take(lang_indices), scores]

    text = F.when(_has_letter(), F.col("text"))
    return map_column(
        documents,
        ["doc_id"],
        text,
        lambda: predict_batch,
        "lang_pred string, score double",
    )
