"""Classify documents as prose or low-quality text using weak supervision, without manual labels.

1. Overlapping heuristic labelling functions (LFs) vote good, bad or abstain on each document.
2. LF accuracies are estimated from their agreement: expectation-maximisation (EM) fits a
   Dawid-Skene model to the vote pattern counts of the whole corpus. With n LFs there are at most
   3^n patterns, regardless of corpus size.
3. The posterior probabilities serve as soft labels to train a linear scorer on hashed words,
   suffixes and word shapes. The scorer also covers documents on which all LFs abstain.

Rows are deduplicated by ``doc_id`` and null IDs are dropped (see ``deduplicate_by_id``). Texts are
never truncated, extra columns cause no name collisions, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from dimledger.llm.arrays import RaggedArray, parent_indices, concat_ranges
from dimledger.llm.corpus import collect_texts, sample_ids, select_texts
from dimledger.llm.gru import Adam, sigmoid
from dimledger.llm.tasks import Columns, map_texts, iter_text_slices
from dimledger.llm.words import WHITE_SPACE, Words, load_uint64, mix64
from dimledger.session import materialize

BAD, GOOD, ABSTAIN = range(3)

_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _NON_ASCII = (
    1 << bit for bit in range(6)
)
_LETTER = _SMALL | _CAPITAL | _NON_ASCII
_BYTES_BY_KIND = {
    0: WHITE_SPACE,
    _SMALL: ascii_lowercase.encode(),
    _CAPITAL: ascii_uppercase.encode(),
    _DIGIT: digits.encode(),
    _PUNCTUATION: b""".,;:!?'"()-""",
    _NON_ASCII: bytes(range(128, 256)),
}
_KIND_OF_BYTE = bytes(
    next((kind for kind, members in _BYTES_BY_KIND.items() if byte in members), _SYMBOL)
    for byte in range(256)
)

_NUM_BUCKETS = 1 << 18
_EM_STEPS = 100
_TRAINING_STEPS = 80
_RATE = 0.3
_PENALTY = 1e-5


@dataclass(frozen=True)
class LabellingFunction:
    """Label documents by thresholding the ``TextSignals`` method named by ``signal``.

    ``bad`` and ``good`` are open intervals. The function abstains on values outside both.
    """

    signal: str
    bad: tuple[float, float]
    good: tuple[float, float] = (0, 0)

    def votes(self, signals: TextSignals) -> np.ndarray:
        values = getattr(signals, self.signal)()
        in_range = [
            (low < values) & (values < high) for low, high in (self.bad, self.good)
        ]
        return np.select(in_range, [BAD, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("fluent_words", bad=(-math.inf, 0.6), good=(0.8, math.inf)),
    LabellingFunction("plain_words", bad=(-math.inf, 0.65), good=(0.9, math.inf)),
    LabellingFunction("symbol_words", bad=(0.25, math.inf)),
    LabellingFunction("shouted_words", bad=(0.35, math.inf)),
    LabellingFunction("echoed_words", bad=(0.3, math.inf), good=(-math.inf, 0.1)),
    LabellingFunction("repeated_phrases", bad=(0.35, math.inf), good=(-math.inf, 0.1)),
    LabellingFunction("mark_density", bad=(0.5, math.inf), good=(-math.inf, 0.3)),
)


class TextSignals:
    """Quality signals and features for a batch of texts. Signals are normalised by word count."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.split(texts)
        self._kinds = np.frombuffer(self.words.data.translate(_KIND_OF_BYTE), np.uint8)
        self._shapes = np.bitwise_or.reduceat(self._kinds, self.words.starts)
        self._lengths = self.words.ends - self.words.starts

    def plain_words(self) -> np.ndarray:
        """Return the fraction of alphabetic words (punctuation allowed), excluding all-caps."""
        return self._share(self._plain)

    def fluent_words(self) -> np.ndarray:
        """Return the fraction of words that are plain and differ from the previous two words."""
        return self._share(self._plain & (self._echoes == 0))

    def symbol_words(self) -> np.ndarray:
        return self._share(self._shapes & _SYMBOL > 0)

    def shouted_words(self) -> np.ndarray:
        return self._share(self._shouted)

    def echoed_words(self) -> np.ndarray:
        """Return the fraction of words that repeat either of the previous two words."""
        return self._share(self._echoes > 0)

    def repeated_phrases(self) -> np.ndarray:
        """Return the fraction of word trigrams that duplicate an earlier one in the same text."""
        num_trigrams = np.maximum(self.words.counts - 2, 1)
        return 1 - np.maximum(self.words.shingle_sets(3).lengths, 1) / num_trigrams

    def mark_density(self) -> np.ndarray:
        """Return the number of punctuation marks and symbols per word."""
        mark_positions = np.flatnonzero(self._kinds & (_PUNCTUATION | _SYMBOL))
        bounds = np.append(self.words.starts, len(self._kinds))[self.words.offsets]
        return np.diff(np.searchsorted(mark_positions, bounds)) / np.maximum(
            self.words.counts, 1
        )

    def features(self) -> list[np.ndarray]:
        """Return four hashed features per word: the word, its suffix, shape and shape bigram."""
        words = self.words
        shapes = self._shapes.astype(np.int64)
        suffix_lengths = np.minimum(self._lengths, 2)
        prev_shapes = np.where(self._places > 0, np.roll(shapes, 1), 0)
        raw_features = [
            words.hashes,
            load_uint64(words.data, words.ends - suffix_lengths, suffix_lengths).view(
                np.int64
            ),
            1 << 20 | self._echoes << 8 | shapes,
            2 << 20 | self._echoes << 16 | prev_shapes << 8 | shapes,
        ]
        return [mix64(values) & (_NUM_BUCKETS - 1) for values in raw_features]

    @cached_property
    def _places(self) -> np.ndarray:
        return concat_ranges(0, self.words.counts)

    @cached_property
    def _echoes(self) -> np.ndarray:
        hashes = self.words.hashes
        return sum(
            n * ((hashes == np.roll(hashes, n)) & (self._places >= n)) for n in (1, 2)
        )

    @cached_property
    def _shouted(self) -> np.ndarray:
        return (self._shapes & (_SMALL | _CAPITAL) == _CAPITAL) & (self._lengths > 2)

    @cached_property
    def _plain(self) -> np.ndarray:
        is_alphabetic = (self._shapes & _LETTER > 0) & (
            self._shapes & (_DIGIT | _SYMBOL) == 0
        )
        return is_alphabetic & ~self._shouted

    def _share(self, mask: np.ndarray) -> np.ndarray:
        return RaggedArray(mask, self.words.offsets).sums() / np.maximum(
            self.words.counts, 1
        )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with class priors and ``chances[lf, vote, class]`` = P(vote | class)."""

    prior: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to vote patterns and their document counts using EM.

        Pseudocounts that favour correct votes prevent label switching.
        """
        one_hot = np.eye(3)[patterns]
        pseudocounts = np.array([[1.0, 0.1], [0.1, 1.0], [0.5, 0.5]])
        p_good = sigmoid(
            one_hot[:, :, GOOD].sum(axis=1) - 2 * one_hot[:, :, BAD].sum(axis=1)
        )
        for _ in range(_EM_STEPS):
            class_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
            vote_counts = np.einsum("plv,pc->lvc", one_hot, class_counts) + pseudocounts
            prior = class_counts.sum(axis=0) + 1
            model = cls(
                prior / prior.sum(),
                vote_counts / vote_counts.sum(axis=1, keepdims=True),
            )
            p_good = model.posterior(patterns)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        log_ratios = np.log(self.chances[:, :, GOOD] / self.chances[:, :, BAD])
        total_log_ratio = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return sigmoid(np.log(self.prior[GOOD] / self.prior[BAD]) + total_log_ratio)

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, ignoring abstentions."""
        joint = self.chances[:, :ABSTAIN] * self.prior
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))


@dataclass(frozen=True)
class QualityModel:
    """A logistic scorer over mean-pooled hashed word features, and its training label model."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        signals = TextSignals(texts)
        counts = signals.words.counts
        word_scores = sum(self.weights[buckets] for buckets in signals.features())
        totals = np.bincount(parent_indices(counts), word_scores, len(counts))
        return np.where(
            counts > 0, sigmoid(self.bias + totals / np.maximum(counts, 1)), 0.0
        )


def train_quality(
    docs: DataFrame,
    lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_documents: int = 6000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Fit the label model on all non-blank documents and train the scorer on a sample of them.

    The sample is deterministic and contains at most ``max_documents`` untruncated texts totalling
    at most ``max_bytes``. With no training documents, every non-blank text scores 0.5.
    """
    texts = select_texts(docs)

    def apply_lfs(batch: pa.RecordBatch) -> Columns:
        signals = TextSignals(batch["text"])
        has_words = signals.words.counts > 0
        return {
            "doc_id": batch["doc_id"].filter(has_words),
            "n_bytes": batch["n_bytes"].filter(has_words),
            "votes": [
                row.tobytes() for row in _build_label_matrix(signals, lfs)[has_words]
            ],
        }

    sized_texts = texts.withColumn("n_bytes", octet_length("text"))
    votes = materialize(
        map_texts(sized_texts, apply_lfs, "doc_id bigint, n_bytes int, votes binary")
    )
    counts = votes.groupBy("votes").count().toArrow().sort_by("votes")
    patterns = np.frombuffer(b"".join(counts["votes"].to_pylist()), np.uint8)
    label_model = LabelModel.fit(
        patterns.reshape(-1, len(lfs)), counts["count"].to_numpy()
    )
    sample = collect_texts(texts, sample_ids(votes, max_documents, max_bytes))
    return _fit_scorer(sample, lfs, label_model)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each ``doc_id`` and its ``score`` (probability of prose; 0 for null or blank text)."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": model_bc.value.score(batch["text"])}

    return map_texts(select_texts(docs), score_batch, "doc_id bigint, score double")


def _build_label_matrix(
    signals: TextSignals, lfs: Sequence[LabellingFunction]
) -> np.ndarray:
    return np.column_stack([lf.votes(signals) for lf in lfs]).astype(np.uint8)


def _fit_scorer(
    sample: pa.Table, lfs: Sequence[LabellingFunction], label_model: LabelModel
) -> QualityModel:
    """Fit logistic regression on soft labels, using length-normalised hashed feature counts."""
    training_batches = []
    for batch in iter_text_slices(sample):
        signals = TextSignals(batch["text"])
        counts = signals.words.counts
        keys = parent_indices(counts) * _NUM_BUCKETS + np.array(signals.features())
        unique_keys, freqs = np.unique(keys, return_counts=True)
        rows, buckets = np.divmod(unique_keys, _NUM_BUCKETS)
        labels = label_model.posterior(_build_label_matrix(signals, lfs))
        training_batches.append(
            (rows, buckets, (freqs / counts[rows]).astype(np.float32), labels)
        )

    params = {"weights": np.zeros(_NUM_BUCKETS), "bias": np.zeros(1)}
    optimiser = Adam(params, _RATE)
    for _ in range(_TRAINING_STEPS):
        gradients = {"weights": _PENALTY * params["weights"], "bias": np.zeros(1)}
        for rows, buckets, values, labels in training_batches:
            logits = params["bias"] + np.bincount(
                rows, params["weights"][buckets] * values
            )
            errors = (sigmoid(logits) - labels) / sample.num_rows
            gradients["weights"] += np.bincount(
                buckets, errors[rows] * values, _NUM_BUCKETS
            )
            gradients["bias"] += errors.sum()
        optimiser.step(gradients)
    return QualityModel(params["weights"], float(params["bias"][0]), label_model)
