"""Toxicity scores from a recurrent network that reads every overlapping window of a text.

Each word enters the network twice: as an embedding of the word, and as the pooled embeddings of its character n-grams,
which also cover words and spellings that training never saw. The network turns a window into non-negative evidence. A
text's log-odds are a bias plus the evidence of its few strongest windows, so clean text around an insult neither
dilutes it nor adds up to one. Labels are needed for whole documents only.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from haulbook.llm.batches import segment_positions, segment_sums, with_text_metrics
from haulbook.llm.gru import ForwardPass, init_weights
from haulbook.llm.training import (
    Adam,
    Sample,
    Weights,
    labelled_sample,
    log_odds,
    sigmoid,
)
from haulbook.llm.words import Words, character_ngrams

_CHARACTER_NGRAMS = (3, 5)
_CHARACTER_BITS = 17
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”…"
_WINDOWS_PER_PASS = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """The shape of the network and the bounds of its training.

    It is fitted on at most ``rows_per_label`` documents of each label, those of up to ``max_training_chars``
    characters. The bounds apply to training only.
    """

    rows_per_label: int = 2000
    max_training_chars: int = 6000
    known_words: int = 50_000
    window: int = 48
    stride: int = 40
    strongest_windows: int = 3
    embedding: int = 6
    hidden: int = 8
    steps: int = 200
    texts_per_step: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "Windows must advance and leave no word out: 0 < stride <= window"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. The embedding tables have a column per entry; column 0, for unknown words, is zero."""

    settings: ToxicitySettings
    known_words: pa.Array
    word_table: np.ndarray
    character_table: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        batch = _Batch(self, texts)
        strongest, logits = batch.strongest_windows()
        return sigmoid(batch.text_logits(strongest, logits))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the network to ``labels.toxic`` (0 or 1, by ``doc_id``) on a sample that ``settings`` bounds.

    Only texts are inputs. Without examples of both labels, every text scores the share of label 1, or about 0 if
    nothing is labelled. The same rows give the same model however they are partitioned.
    """
    return train(
        labelled_sample(
            docs, labels, "toxic", settings.rows_per_label, settings.max_training_chars
        ),
        settings,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, in place of any column of that name.

    Every window of every text is read, whatever its length. A null or wordless text gets the model's lowest score.
    Rows are scored one by one, so repeated rows stay repeated, and no rows give no rows.
    """
    return with_text_metrics(
        docs, lambda: lambda texts: {"toxicity": model.scores(texts)}, "toxicity double"
    )


def without_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that `with_toxicity` scores below ``threshold``, with all their columns unchanged."""
    scored = with_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("toxicity") < threshold).select("row.*")


def train(sample: Sample, settings: ToxicitySettings) -> ToxicityModel:
    """Fit a model by back-propagation, on batches that hold both labels equally."""
    random = np.random.default_rng(settings.seed)
    model = _init_model(sample, settings, random)
    if not sample.has_both_labels:
        model.weights["output_bias"][:] = -100
        model.weights["text_bias"][:] = log_odds(sample.prior or 0)
        return model
    optimiser = Adam(model.weights)
    by_label = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    for step in range(settings.steps):
        rows = np.concatenate(
            [random.choice(group, settings.texts_per_step // 2) for group in by_label]
        )
        batch = _Batch(model, sample.texts.take(rows))
        strongest, _ = batch.strongest_windows()
        run = ForwardPass(model.weights, batch.inputs(strongest), training=True)
        predicted = sigmoid(batch.text_logits(strongest, run.logits))
        errors = (predicted - sample.labels[rows]).astype(np.float32) / len(rows)
        gradients, d_inputs = run.backward(
            errors[batch.owners[strongest]] * sigmoid(run.logits)
        )
        decay = min(1, 2 * (1 - step / settings.steps))
        optimiser.step(
            gradients | {"text_bias": errors.sum(keepdims=True)}, settings.rate * decay
        )
        batch.move_embeddings(strongest, -settings.embedding_rate * decay * d_inputs)
    # Balanced batches teach even odds; the corpus has others.
    model.weights["text_bias"] += log_odds(sample.prior)
    return model


class _Batch:
    """Some texts as the network sees them: a vector per distinct word, and windows that point to those."""

    def __init__(self, model: ToxicityModel, texts: pa.Array):
        self._model = model
        self._words = words = _normalize_words(texts)
        self._entries = (
            pc.index_in(words.vocabulary, model.known_words).fill_null(-1).to_numpy()
            + 1
        )
        self._ngrams, self._ngram_bounds = character_ngrams(
            words.vocabulary, _CHARACTER_NGRAMS, _CHARACTER_BITS
        )
        self._scales = np.diff(self._ngram_bounds).astype(np.float32) ** -0.5
        spelt = [
            segment_sums(row.take(self._ngrams).sum(axis=0), self._ngram_bounds)
            for row in model.character_table
        ]
        # The last row stays zero, and pads a text that is shorter than a window.
        self._vectors = np.zeros(
            (len(words.vocabulary) + 1, 2 * model.settings.embedding), np.float32
        )
        self._vectors[:-1] = np.concatenate(
            [model.word_table[:, self._entries], spelt * self._scales]
        ).T

        beyond_first = np.maximum(words.counts - model.settings.window, 0)
        self._windows = np.where(
            words.counts > 0, 1 + -(-beyond_first // model.settings.stride), 0
        )
        self.owners = np.repeat(np.arange(len(texts)), self._windows)
        shifts = np.minimum(
            segment_positions(self._windows) * model.settings.stride,
            beyond_first[self.owners],
        )
        self._starts = words.bounds[self.owners] + shifts

    def inputs(self, windows: np.ndarray | slice) -> np.ndarray:
        """The network's inputs for some of the windows."""
        return np.ascontiguousarray(self._vectors.take(self._codes(windows), axis=0).mT)

    def strongest_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Run the network over all windows; return each text's strongest ones and their logits."""
        logits = np.empty(len(self.owners), np.float32)
        for first in range(0, len(logits), _WINDOWS_PER_PASS):
            windows = slice(first, first + _WINDOWS_PER_PASS)
            logits[windows] = ForwardPass(
                self._model.weights, self.inputs(windows)
            ).logits
        ranked = np.lexsort((-logits, self.owners))
        strongest = ranked[
            segment_positions(self._windows) < self._model.settings.strongest_windows
        ]
        return strongest, logits[strongest]

    def text_logits(self, windows: np.ndarray, logits: np.ndarray) -> np.ndarray:
        """The log-odds of each text, given the logits of the windows that count."""
        evidence = np.bincount(
            self.owners[windows], np.logaddexp(0, logits), len(self._windows)
        )
        return evidence + self._model.weights["text_bias"].astype(np.float64)

    def move_embeddings(self, windows: np.ndarray, change: np.ndarray) -> None:
        """Pass a change to the inputs of ``windows`` on to the embeddings that they were made of."""
        codes = self._codes(windows).ravel()
        by_word = [
            np.bincount(codes, feature.ravel(), len(self._vectors))[:-1]
            for feature in change.swapaxes(0, 1)
        ]
        as_words, as_characters = np.split(np.array(by_word, np.float32), 2)
        for row, moves in zip(self._model.word_table, as_words):
            np.add.at(row, self._entries, moves)
        for row, moves in zip(
            self._model.character_table, as_characters * self._scales
        ):
            for buckets in self._ngrams:
                np.add.at(row, buckets, np.repeat(moves, np.diff(self._ngram_bounds)))
        self._model.word_table[:, 0] = self._model.character_table[:, 0] = 0

    def _codes(self, windows: np.ndarray | slice) -> np.ndarray:
        positions = (
            self._starts[windows] + np.arange(self._model.settings.window)[:, None]
        )
        inside = positions < self._words.bounds[self.owners[windows] + 1]
        return np.where(
            inside,
            self._words.codes.take(positions, mode="clip"),
            len(self._vectors) - 1,
        )


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words.respelt(pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION))


def _init_model(
    sample: Sample, settings: ToxicitySettings, random: np.random.Generator
) -> ToxicityModel:
    """A model whose first embedding feature starts at how strongly each word or n-gram leans towards label 1.

    A label says nothing about where in a text its cause lies. From a random start, a small sample is learnt by heart
    before attention finds the few words that matter.
    """
    words = _normalize_words(sample.texts)
    ngrams, ngram_bounds = character_ngrams(
        words.vocabulary, _CHARACTER_NGRAMS, _CHARACTER_BITS
    )
    word_texts = np.zeros((2, len(words.vocabulary)))
    ngram_texts = np.zeros((2, 2**_CHARACTER_BITS))
    for label, codes in zip(sample.labels, np.split(words.codes, words.bounds[1:-1])):
        codes = np.unique(codes)
        lengths = ngram_bounds[codes + 1] - ngram_bounds[codes]
        word_texts[label, codes] += 1
        ngram_texts[
            label,
            ngrams[
                :, np.repeat(ngram_bounds[codes], lengths) + segment_positions(lengths)
            ],
        ] += 1

    seen = word_texts.sum(axis=0)
    known = np.argsort(-seen, kind="stable")[
        : min(settings.known_words, np.count_nonzero(seen > 1))
    ]
    word_table = np.zeros((settings.embedding, len(known) + 1), np.float32)
    character_table = np.zeros((settings.embedding, 2**_CHARACTER_BITS), np.float32)
    word_table[0, 1:], character_table[0, 1:] = (
        _log_ratio_lower_bound(word_texts)[known],
        _log_ratio_lower_bound(ngram_texts)[1:],
    )
    weights = init_weights(2 * settings.embedding, settings.hidden, random)
    weights["text_bias"] = np.full(1, -3, np.float32)
    return ToxicityModel(
        settings, words.vocabulary.take(known), word_table, character_table, weights
    )


def _log_ratio_lower_bound(counts: np.ndarray) -> np.ndarray:
    """The log ratio of each feature's rates under label 1 and label 0, less two standard errors; at least 0."""
    exposure = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts + exposure / exposure.sum()
    clean, toxic = np.log(smoothed / exposure)
    return np.maximum(toxic - clean - 2 * np.sqrt((1 / (counts + 1)).sum(axis=0)), 0)
