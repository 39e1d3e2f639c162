"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in the training data of any language is scored by its log frequency in each language.
An out-of-vocabulary word is scored by the mean log frequency of its known 5-grams, backing off to
4-grams if it has none, and so on down to single characters. Features unseen in a language get a
floor value. Only the excess over that floor is stored, so the model stays sparse regardless of
the number of languages.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsieve.llm.arrays import (
    KeyIndex,
    to_code_points,
    slice_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_spans,
)
from cardsieve.llm.corpus import (
    broadcast_per_worker,
    apply_text_kernel,
    with_struct_fields,
)
from cardsieve.llm.sampling import sample_texts, build_sampling_keys
from cardsieve.llm.words import gram_hashes, split_words, word_hashes

UNDETERMINED = "und"
TRAINING_BYTES = 32 << 20
MAX_LANGUAGES = 1000
MIN_SCORE = 0.5

# Feature kinds in backoff order: whole words, then n-grams of decreasing size.
_WHOLE_WORD = 0
_BACKOFF = (_WHOLE_WORD, 5, 4, 3, 2, 1)
# Pseudocount for unseen features. The floor is its frequency in the language with the most data.
_UNSEEN_COUNT = 0.1


class LanguageModel:
    """Log frequencies of words and character n-grams per language."""

    def __init__(self, languages: Sequence[str], counts: pa.Table):
        """Build the model from one ``count`` per ``language``, ``kind`` and ``feature``."""
        self.languages = list(languages)
        kinds = counts["kind"].to_numpy()
        occurrences = counts["count"].to_numpy()
        language_ids = pc.index_in(
            counts["language"], pa.array(self.languages, pa.string())
        )
        self._language_of = language_ids.to_numpy().astype(np.int16)
        totals = np.zeros((len(_BACKOFF), max(len(languages), 1)))
        np.add.at(totals, (kinds, self._language_of), occurrences)
        frequencies = occurrences / totals[kinds, self._language_of]
        floors = _UNSEEN_COUNT / totals.max(axis=1)[kinds]
        self._excess = np.log(frequencies / floors).astype(np.float32)
        self._features = KeyIndex(counts["feature"].to_numpy())

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and its ``score`` for each text."""
        words = split_words(texts, digits=False)
        word_scores = self.word_evidence(words.vocabulary)
        text_indices = words.owners()

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, word_values[words.codes], len(texts))

        totals = np.array(
            [sum_per_text(language_scores) for language_scores in word_scores]
        )
        known_counts = sum_per_text(word_scores.any(axis=0))
        # Words in a text are not independent, so evidence scales with the square root of the count.
        odds = np.exp(
            (totals - totals.max(axis=0)) / np.sqrt(np.maximum(known_counts, 1))
        )
        scores = known_counts / np.maximum(words.counts(), 1) / odds.sum(axis=0)

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted_ids = np.where(has_letter, totals.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays(
            [labels, scores * has_letter], ["lang_pred", "score"]
        )

    def word_evidence(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) matrix of log frequencies above the floor.

        Each word is scored at the first backoff level where it has a known feature.
        """
        word_scores = np.zeros((max(len(self.languages), 1), len(words)), np.float32)
        pending = np.arange(len(words))
        for kind in _BACKOFF:
            features, word_indices = _features(words.take(pending), kind)
            feature_indices, model_rows = self._features.matches(features)
            matched_words = word_indices[feature_indices]
            match_counts = np.bincount(
                matched_words[np.diff(feature_indices, prepend=-1) > 0],
                minlength=len(pending),
            )
            contributions = self._excess[model_rows] / match_counts[
                matched_words
            ].astype(np.float32)
            flat_indices = (
                self._language_of[model_rows].astype(np.int64) * len(words)
                + pending[matched_words]
            )
            np.add.at(word_scores.reshape(-1), flat_indices, contributions)
            pending = pending[match_counts == 0]
        return word_scores


def fit_language_model(
    docs: DataFrame, training_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Fit a model on the documents with non-null ``text`` and ``lang``.

    Training uses a sample of at most ``training_bytes``, split equally between languages, which
    bounds the model size. Duplicate texts are counted once. More than ``MAX_LANGUAGES`` distinct
    ``lang`` values are treated as invalid input and raise a ``ValueError``.
    """
    labelled = docs.select(col("lang").cast("string").alias("label"), "text").dropna()
    labels = labelled.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    bytes_per_language = training_bytes // max(len(labels), 1)
    sample = sample_texts(
        labelled, build_sampling_keys(labelled, "label"), bytes_per_language
    )
    counts = (
        sample.mapInArrow(
            _count_features, "language string, kind int, feature long, count long"
        )
        .groupBy("language", "kind", "feature")
        .agg(F.sum("count").alias("count"))
    )
    return LanguageModel(sorted(row.label for row in labels), counts.toArrow())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the text alone without a shuffle.

    The score is the top language's probability multiplied by the fraction of words with at least
    one known feature, so a text in an unseen script scores 0. Ties are broken by language sort
    order. Texts with no letters are labelled 'und' with score 0, as are all texts if the model
    has no languages.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents that score at least ``min_score`` in one of ``languages`` (default: any).

    If the model has no languages, only texts with no letters are filtered out.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast_per_worker(docs.sparkSession, lambda: model)
    schema = "lang_pred string, score double"
    return apply_text_kernel(
        lambda texts: broadcast_model.value.identify(texts), schema
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for language in batch["label"].unique():
            words = split_words(
                batch["text"].filter(pc.equal(batch["label"], language)), False
            )
            word_counts = np.bincount(words.codes)
            for kind in _BACKOFF:
                features, word_indices = _features(words.vocabulary, kind)
                unique_features, codes = np.unique(features, return_inverse=True)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(unique_features)),
                        "kind": np.full(len(unique_features), kind, np.int32),
                        "feature": unique_features,
                        "count": np.bincount(codes, word_counts[word_indices]).astype(
                            np.int64
                        ),
                    }
                )


def _features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of the given kind and the word index of each feature.

    For n-grams of two or more characters, words are padded with a space on each side.
    """
    if kind == _WHOLE_WORD:
        return word_hashes(words), np.arange(len(words))
    padding = " " if kind > 1 else ""
    code_points = to_code_points(
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    ngram_counts = np.maximum(lengths - kind + 1, 0)
    starts = expand_spans(lengths_to_offsets(lengths)[:-1], ngram_counts)
    return gram_hashes(code_points, kind)[starts], lengths_to_parent_indices(
        ngram_counts
    )
