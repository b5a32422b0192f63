"""Quality filtering: fixed count-based rules, then a calibrated logistic regression on hashed n-grams.

A text's features are the counts of its word unigrams, word bigrams and within-word character n-grams, hashed into one
vector and normalized by word count. Case and punctuation are preserved because they help identify low-quality text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulbook.llm.batches import segment_sums, with_text_metrics
from haulbook.llm.training import Adam, Sample, labelled_sample, log_odds, sigmoid
from haulbook.llm.words import Words, character_ngrams, ngram_hashes

_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, quality_score double, kept boolean"""
_SYMBOLS = "#*$%&|<>"
_REPEAT_WORDS = 5
_CHARACTER_NGRAMS = (1, 2, 3)
_HASH_BITS = 18


@dataclass(frozen=True)
class QualityRules:
    """Fixed filter thresholds. A text failing ``min_words`` or ``max_repeat_percent`` is rejected regardless of score."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = 0.5

    def fails_on(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        n_words = counts["n_words"]
        return (n_words < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualitySettings:
    """Training sample limits and hyperparameters.

    The model is fitted on at most ``rows_per_label`` documents per label, drawn from those with up to
    ``max_training_chars`` characters. One in ``calibration_part`` is held out for calibration. The limits apply to
    training only.
    """

    rows_per_label: int = 2000
    max_training_chars: int = 8000
    calibration_part: int = 4
    steps: int = 150
    texts_per_step: int = 32
    rate: float = 0.05
    l2: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One weight per hash bucket, plus the slope and intercept that map a text's margin to calibrated log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def scores(self, words: Words) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(
            self.slope * _Features(words).times(self.weights) + self.intercept
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit the model to ``labels.quality`` (1 is high quality, joined on ``doc_id``) on a sample limited by ``settings``.

    Texts that fail the base ``rules`` are excluded. Without examples of both labels, every text's score is the prior
    probability of label 1, or about 1 if there are no labels.
    """
    sample = labelled_sample(
        docs, labels, "quality", settings.rows_per_label, settings.max_training_chars
    )
    return train(_filter_by_base_rules(sample, rules), settings)


def with_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add or replace the `text_counts` columns, ``base_failed``, ``quality_score`` and ``kept``.

    Texts are scored without truncation. A null or empty text has zero counts and fails the minimum word count. The
    score threshold is inclusive. Duplicate rows are preserved, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts)
        counts = text_counts(texts, words)
        scores = model.scores(words)
        failed = rules.fails_on(counts)
        return counts | {
            "base_failed": failed,
            "quality_score": scores,
            "kept": ~failed & (scores >= rules.min_score),
        }

    return with_text_metrics(docs, lambda: score_batch, _QUALITY_SCHEMA)


def text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Count each text's words, code points in words, symbols, non-blank lines that duplicate an earlier line,
    and words covered by a 5-gram that occurs more than once in the text."""

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values.astype(np.int64)[words.codes], words.bounds)

    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, f"[{_SYMBOLS}]").to_numpy()
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def train(sample: Sample, settings: QualitySettings) -> QualityModel:
    """Fit the weights on class-balanced mini-batches, then calibrate on the held-out texts."""
    weights = {
        "buckets": np.zeros(2**_HASH_BITS, np.float32),
        "bias": np.zeros(1, np.float32),
    }
    if not sample.has_both_labels:
        return QualityModel(
            weights["buckets"],
            0.0,
            float(log_odds(1 if sample.prior is None else sample.prior)),
        )
    rows_by_label = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    calibration_rows = np.concatenate(
        [
            group[: max(len(group) // settings.calibration_part, 1)]
            for group in rows_by_label
        ]
    )
    train_rows_by_label = [
        group[len(group) // settings.calibration_part :] for group in rows_by_label
    ]

    rng = np.random.default_rng(settings.seed)
    optimizer = Adam(weights, epsilon=1e-3)
    for _ in range(settings.steps):
        batch_rows = np.concatenate(
            [
                rng.choice(group, settings.texts_per_step // 2)
                for group in train_rows_by_label
            ]
        )
        features = _Features(Words.of(sample.texts.take(batch_rows)))
        errors = (
            sigmoid(features.times(weights["buckets"]) + weights["bias"])
            - sample.labels[batch_rows]
        ) / len(batch_rows)
        gradient = features.transposed_times(errors) + settings.l2 * weights["buckets"]
        optimizer.step(
            {"buckets": gradient, "bias": errors.sum(keepdims=True)}, settings.rate
        )

    margins = _Features(Words.of(sample.texts.take(calibration_rows))).times(
        weights["buckets"]
    )
    slope, intercept = platt_scaling(margins, sample.labels[calibration_rows])
    # Correct for the difference in class balance between the sample and the corpus.
    prior_correction = log_odds(sample.prior) - log_odds(
        sample.labels[calibration_rows].mean()
    )
    return QualityModel(weights["buckets"], slope, intercept + float(prior_correction))


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method on Platt's smoothed labels."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(60):
        predicted = sigmoid(design @ coefficients)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-6 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, design.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


class _Features:
    """The feature matrix of a batch of texts, factored so that character n-grams are hashed once per distinct word."""

    def __init__(self, words: Words):
        self._words = words
        self._sizes = np.maximum(words.counts, 1)
        hashes = words.hashes()
        self._word_ngrams = (
            np.stack([hashes, ngram_hashes(hashes, words.bounds, 2)])
            >> (64 - _HASH_BITS)
        ).astype(np.intp)
        self._spellings, self._spelling_bounds = character_ngrams(
            words.vocabulary, _CHARACTER_NGRAMS, _HASH_BITS
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature vector with ``weights``."""
        char_ngram_scores = segment_sums(
            weights.take(self._spellings).sum(axis=0), self._spelling_bounds
        )
        word_scores = (
            weights.take(self._word_ngrams).sum(axis=0)
            + char_ngram_scores[self._words.codes]
        )
        return (
            segment_sums(word_scores.astype(np.float64), self._words.bounds)
            / self._sizes
        )

    def transposed_times(self, text_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the texts' feature vectors, weighted by ``text_weights``."""
        word_weights = np.repeat(text_weights / self._sizes, self._words.counts)
        vocab_weights = np.bincount(
            self._words.codes, word_weights, len(self._words.vocabulary)
        )
        char_weights = np.repeat(vocab_weights, np.diff(self._spelling_bounds))
        total = np.zeros(2**_HASH_BITS, np.float32)
        for ngram_buckets, values in (
            (self._word_ngrams, word_weights),
            (self._spellings, char_weights),
        ):
            for buckets in ngram_buckets:
                np.add.at(total, buckets, values.astype(np.float32))
        return total


def _filter_by_base_rules(sample: Sample, rules: QualityRules) -> Sample:
    """Filter a sample to the texts that pass the base rules, and adjust its prior accordingly."""
    if not sample.has_both_labels:
        return sample
    batches = (
        sample.texts[start : start + 256] for start in range(0, len(sample.texts), 256)
    )
    passes = ~np.concatenate(
        [rules.fails_on(text_counts(batch, Words.of(batch))) for batch in batches]
    )
    neg_pass_rate, pos_pass_rate = (
        passes[sample.labels == label].mean() for label in (0, 1)
    )
    prior = (
        sample.prior
        * pos_pass_rate
        / (sample.prior * pos_pass_rate + (1 - sample.prior) * neg_pass_rate)
        if passes.any()
        else sample.prior
    )
    return Sample(sample.texts.filter(passes), sample.labels[passes], prior)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[codes]
        > 0
    )
    keys = np.sort(
        (
            lines_by_text.value_parent_indices().to_numpy().astype(np.int64) << 32
            | codes
        )[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.begins_ngram(_REPEAT_WORDS))
    text_indices = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), words.counts
    )
    keys = (ngram_hashes(words.hashes(), words.bounds, _REPEAT_WORDS) + text_indices)[
        starts
    ]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    covered = np.zeros(len(words.codes), np.int64)
    covered[
        starts[order[np.concatenate([duplicate_indices, duplicate_indices + 1])], None]
        + np.arange(_REPEAT_WORDS)
    ] = 1
    return segment_sums(covered, words.bounds)
