"""Toxicity scores from class-conditional language models.

A text's log-likelihood ratio compares a Kneser-Ney model of toxic text with one of ordinary text,
normalised by length. A logistic calibration curve, fitted on held-out texts, converts the ratio
to a probability of toxicity under equal class priors.

The models' units are lower-case words, with long words split into a stem and a suffix, so that
the inflected forms of an insult share counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from cardsieve.llm.arrays import (
    slice_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from cardsieve.llm.corpus import (
    broadcast_per_worker,
    apply_text_kernel,
    with_struct_fields,
)
from cardsieve.llm.kneser_ney import CLASSES, ClassModels
from cardsieve.llm.sampling import sample_texts, build_sampling_keys
from cardsieve.llm.words import split_words, word_hashes
from cardsieve.workspace import materialise_as_parquet

THRESHOLD = 0.7
TRAINING_BYTES = 32 << 20

_STEM_CHARS = 6
# Smoothing term added to each text's length, so a single word cannot dominate a very short text.
_PRIOR_UNITS = 100
_CALIBRATION_FOLDS = 4
# Mean and standard deviation of the Gaussian prior on the curve's intercept and slope.
_PRIOR_CURVE = np.array([-2.0, 200.0])
_PRIOR_STDDEV = np.array([3.0, 300.0])


class ToxicityModel(NamedTuple):
    """The two language models, and the intercept and slope of the logistic curve."""

    models: ClassModels
    curve: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and length-normalised ``log_ratio``."""
        units, offsets = _hash_units(texts)
        p_ordinary, p_toxic = self.models.probabilities(
            _preceding_units(units, offsets), units
        )
        lengths = np.diff(offsets)
        totals = np.bincount(
            lengths_to_parent_indices(lengths), np.log(p_toxic / p_ordinary), len(texts)
        )
        log_ratios = totals / (lengths + _PRIOR_UNITS)
        scores = _sigmoid(self.curve[0] + self.curve[1] * log_ratios) * (lengths > 0)
        return pa.StructArray.from_arrays([scores, log_ratios], ["score", "log_ratio"])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training_bytes: int = TRAINING_BYTES
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a sample of at most ``training_bytes``, half per class, which bounds the model
    size. Duplicate texts count once, and a text with both labels counts for both classes.
    Unless both classes have examples, the model finds no evidence of toxicity in any text.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).distinct()
    sampling_keys = build_sampling_keys(docs, "doc_id").join(valid_labels, "doc_id")
    sample = sample_texts(docs, sampling_keys, training_bytes // len(CLASSES))
    sample = sample.withColumn("calibrates", col("draw") % _CALIBRATION_FOLDS == 0)
    bigrams = materialise_as_parquet(_continuation_counts(sample), "bigrams")

    def fit_class_models(split: str) -> ClassModels:
        counts = (col(f"{split}_{name}").alias(name) for name in CLASSES)
        return ClassModels(bigrams.select("context", "unit", *counts))

    uncalibrated = ToxicityModel(fit_class_models("trial"), _PRIOR_CURVE)
    holdout = score_toxicity(sample.filter("calibrates"), uncalibrated).select(
        "log_ratio", "label"
    )
    log_ratios, holdout_labels = (
        column.to_numpy() for column in holdout.toArrow().columns
    )
    return ToxicityModel(
        fit_class_models("all"), _fit_calibration_curve(log_ratios, holdout_labels)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``log_ratio`` and ``predicted``, from the text alone and without a shuffle.

    ``predicted`` is 1 when the score is at least ``threshold``. A text without words scores 0.
    """
    broadcast_model = broadcast_per_worker(docs.sparkSession, lambda: model)
    scores = apply_text_kernel(
        lambda texts: broadcast_model.value.assess(texts),
        "score double, log_ratio double",
    )
    predicted = (col("score") >= threshold).cast("int")
    return with_struct_fields(docs, scores).withColumn("predicted", predicted)


def _continuation_counts(sample: DataFrame) -> DataFrame:
    """Count continuations per bigram and class, in ``all`` texts and in the training split."""

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            units, offsets = _hash_units(batch["text"])
            contexts, text_indices = _preceding_units(
                units, offsets
            ), lengths_to_parent_indices(np.diff(offsets))
            metadata = {
                name: batch[name].take(text_indices) for name in ("label", "calibrates")
            }
            preceding = _preceding_units(contexts, offsets)
            yield pa.record_batch(
                {"before": preceding, "context": contexts, "unit": units, **metadata}
            )

    schema = "before int, context int, unit int, label int, calibrates boolean"
    toxic_fractions = (
        sample.mapInArrow(extract_trigrams, schema)
        .groupBy("before", "context", "unit")
        .agg(
            avg("label").alias("all"),
            avg(when(~col("calibrates"), col("label"))).alias("trial"),
        )
    )
    return toxic_fractions.groupBy("context", "unit").agg(
        *(
            F.sum(1 - col(split)).alias(f"{split}_ordinary")
            for split in ("all", "trial")
        ),
        *(F.sum(split).alias(f"{split}_toxic") for split in ("all", "trial")),
    )


def _hash_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of unit hashes and each text's offset into it."""
    vocabulary, codes, offsets = split_words(texts)

    def hash_substrings(start: int, stop: int | None) -> np.ndarray:
        substrings = pc.utf8_slice_codeunits(
            vocabulary, start, stop
        ).dictionary_encode()
        return word_hashes(substrings.dictionary).astype(np.int32)[
            substrings.indices.to_numpy()
        ]

    has_suffix = (pc.utf8_length(vocabulary).to_numpy() > _STEM_CHARS)[codes]
    word_offsets = lengths_to_offsets(1 + has_suffix)
    units = np.empty(word_offsets[-1], np.int32)
    units[word_offsets[:-1]] = hash_substrings(0, _STEM_CHARS)[codes]
    units[word_offsets[:-1][has_suffix] + 1] = ~hash_substrings(_STEM_CHARS, None)[
        codes[has_suffix]
    ]
    return units, word_offsets[offsets]


def _preceding_units(units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous unit at each position, or 0 at the start of a text."""
    shifted = np.concatenate([np.zeros(1, np.int32), units])
    shifted[offsets] = 0
    return shifted[:-1]


def _fit_calibration_curve(log_ratios: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression using Newton's method with step halving.

    The intercept is capped at 0 so that a neutral likelihood ratio does not indicate toxicity.
    """
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return _PRIOR_CURVE
    features = np.array([np.ones_like(log_ratios), log_ratios])
    weights = len(labels) / 2 / class_counts[labels]
    precision = _PRIOR_STDDEV**-2

    def loss(curve: np.ndarray) -> float:
        log_loss = weights @ np.logaddexp(0, (1 - 2 * labels) * (curve @ features))
        return log_loss + precision @ (curve - _PRIOR_CURVE) ** 2 / 2

    curve = _PRIOR_CURVE
    for _ in range(50):
        probs = _sigmoid(curve @ features)
        gradient = features @ (weights * (probs - labels)) + precision * (
            curve - _PRIOR_CURVE
        )
        hessian = features * (weights * probs * (1 - probs)) @ features.T + np.diag(
            precision
        )
        step = np.linalg.solve(hessian, gradient)
        curve = min((curve - step / 2**halvings for halvings in range(12)), key=loss)
    return np.array([min(curve[0], 0.0), max(curve[1], 1.0)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
