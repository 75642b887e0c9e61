"""Score toxicity with a bidirectional GRU over overlapping sliding windows of each text.

The network (see ``gru``) takes two inputs per word: one for the whole word and one for its
character n-grams, which cover unseen inflections and spellings of a known word. Each input is a
hashed embedding trained with the network, plus a fixed feature: the log frequency ratio of the word
or n-gram in toxic versus clean documents. The fixed feature makes it possible to train on only a
few dozen labelled examples.

Every window is scored, then a document's top-k windows are concatenated and rescored as one
sequence to give the document score. Weak signals can therefore accumulate without being diluted in
a long text. Labels apply to documents rather than windows, so each training pass uses a document's
top-k windows under the current model as its training example.

The model is fitted in numpy on a bounded sample, has a fixed size, and is broadcast for scoring.

Rows are deduplicated by ``doc_id`` and rows with a null ID are dropped (see ``deduplicate_by_id``).
Texts are not truncated, extra columns cause no name collisions, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, octet_length

from dimledger.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from dimledger.llm.corpus import (
    collect_texts,
    sample_ids,
    text_or_empty,
    select_texts,
    deduplicate_by_id,
)
from dimledger.llm.gru import Adam, AttentiveGru, sigmoid
from dimledger.llm.tasks import Columns, filter_texts, map_texts, iter_text_slices
from dimledger.llm.words import ALPHANUMERIC, Words, to_byte_buffer, load_uint64, mix64
from dimledger.session import materialize

WINDOW_WORDS, WINDOW_STRIDE = 16, 12
_TOP_K_WINDOWS = 3

# Subword features are overlapping n-grams of _GRAM_BYTES bytes, plus every longer prefix up to
# _STEM_BYTES bytes. The prefixes approximate the word's stem.
_GRAM_BYTES, _STEM_BYTES = 5, 8
_NUM_BUCKETS = 1 << 20
_EMBEDDING, _HIDDEN = 3, 8

_PASSES = 3
_STEPS_PER_PASS = 70
_TEXTS_PER_STEP = 96
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.5
_WINDOW_BATCH_SIZE = 1024
# Concatenated clean texts are still clean, and show how high a very long text can score by chance.
_CLEAN_CONCAT_COUNTS = (1,) * 6 + (16, 256)


@dataclass(frozen=True)
class _TextWindows:
    """A batch of texts as sliding windows of dictionary-encoded words.

    Attributes:
        features: Hash buckets per distinct word: the whole word first, then its character n-grams.
        windows: The word IDs in each window, padded with -1.
        offsets: The windows of text ``t`` start at ``offsets[t]``.
    """

    features: RaggedArray
    windows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, codes: np.ndarray, dictionary: pa.Array) -> _TextWindows:
        word_counts = words.counts
        window_counts = np.maximum(
            -(-(word_counts - WINDOW_WORDS) // WINDOW_STRIDE), 0
        ) + (word_counts > 0)
        text_idx = parent_indices(window_counts)
        starts = words.offsets[text_idx] + WINDOW_STRIDE * concat_ranges(
            0, window_counts
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        in_bounds = positions < words.offsets[text_idx + 1, None]
        word_ids = np.where(
            in_bounds, codes[np.where(in_bounds, positions, 0)], np.int32(-1)
        )
        return cls(
            _hash_features(dictionary), word_ids, lengths_to_offsets(window_counts)
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Concatenate the top-k windows of each text that has words, in order and without overlap."""
        counts = np.diff(self.offsets)
        ranked = np.lexsort((-scores, parent_indices(counts)))
        top_counts = np.minimum(counts, _TOP_K_WINDOWS)
        top_idx = np.sort(ranked[concat_ranges(self.offsets[:-1], top_counts)])
        text_idx = parent_indices(top_counts[top_counts > 0])
        positions = concat_ranges(0, top_counts)
        word_ids = self.windows[top_idx]
        overlaps_previous = (np.diff(top_idx, prepend=0) == 1) & (positions > 0)
        word_ids[overlaps_previous, : WINDOW_WORDS - WINDOW_STRIDE] = -1
        sequences = np.full(
            (np.count_nonzero(counts), _TOP_K_WINDOWS, WINDOW_WORDS), -1
        )
        sequences[text_idx, positions] = word_ids
        sequences = sequences.reshape(-1, _TOP_K_WINDOWS * WINDOW_WORDS)
        return np.take_along_axis(
            sequences, np.argsort(sequences < 0, axis=1, kind="stable"), axis=1
        )

    def joined(self, texts: int) -> _TextWindows:
        """Regroup the windows so that every ``texts`` consecutive texts form a single text."""
        return replace(
            self, offsets=np.append(self.offsets[:-1:texts], self.offsets[-1])
        )

    def only(self, sequences: np.ndarray) -> _TextWindows:
        """Return one text per word ID sequence, with the dictionary pruned to the words used."""
        word_ids, codes = np.unique(np.append(sequences, -1), return_inverse=True)
        reindexed = codes[:-1].reshape(sequences.shape) - 1
        return _TextWindows(
            self.features.take(word_ids[1:]), reindexed, np.arange(len(sequences) + 1)
        )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, lower=True, alphabet=ALPHANUMERIC)


def _hash_features(dictionary: pa.Array) -> RaggedArray:
    lowercased = pc.utf8_lower(dictionary.cast(pa.string()))
    delimited = pc.binary_join_element_wise("<", lowercased, ">", "")
    data, bounds = to_byte_buffer(delimited)
    starts, lengths = bounds[:-1], np.diff(bounds)
    prefix_counts = np.clip(lengths - 1, _GRAM_BYTES, _STEM_BYTES) - _GRAM_BYTES
    feature_counts = 1 + prefix_counts + np.maximum(lengths - _GRAM_BYTES + 1, 1)
    # Prefixes have negative positions. Each word's first slot is overwritten with its whole-word hash.
    word_idx = parent_indices(feature_counts)
    positions = concat_ranges(-1 - prefix_counts, feature_counts)
    sizes = np.minimum(_GRAM_BYTES - np.minimum(positions, 0), lengths[word_idx])
    hashes = mix64(
        load_uint64(data, starts[word_idx] + np.maximum(positions, 0), sizes)
    )
    offsets = lengths_to_offsets(feature_counts)
    hashes[offsets[:-1]] = Words.split(delimited).hashes
    return RaggedArray((hashes & (_NUM_BUCKETS - 1)).astype(np.int32), offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """The network, with fixed log ratios (``evidence``) and trained ``embeddings`` per hash bucket."""

    network: AttentiveGru
    evidence: np.ndarray
    embeddings: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        words = _split_words(texts)
        text_windows = _TextWindows.of(words, *words.encode())
        top_windows = text_windows.only(
            text_windows.worst(self.window_logits(text_windows))
        )
        scores = np.zeros(len(texts))
        scores[words.counts > 0] = sigmoid(
            self.window_logits(top_windows).astype(np.float64)
        )
        return scores

    def window_logits(self, text_windows: _TextWindows) -> np.ndarray:
        vectors = self.word_vectors(text_windows.features)
        logits = [np.empty(0, np.float32)]
        for start in range(0, len(text_windows.windows), _WINDOW_BATCH_SIZE):
            word_ids = text_windows.windows[start : start + _WINDOW_BATCH_SIZE].T
            inputs = vectors.take(word_ids, axis=0).transpose(0, 2, 1)
            logits.append(self.network.logits(inputs, word_ids >= 0))
        return np.concatenate(logits)

    def word_vectors(self, features: RaggedArray) -> np.ndarray:
        """Return the input vector for each word, plus a final row of zeros for padding."""
        vectors = np.zeros((len(features.offsets), 2 + 2 * _EMBEDDING), np.float32)
        word_offsets = features.offsets[:-1]
        log_ratios = self.evidence.take(features.values)
        embedded = self.embeddings.take(features.values, axis=0)
        vectors[:-1, 0], vectors[:-1, 2:-_EMBEDDING] = (
            log_ratios[word_offsets],
            embedded[word_offsets],
        )
        log_ratios[word_offsets] = embedded[word_offsets] = 0
        vectors[:-1, 1] = np.maximum.reduceat(log_ratios, word_offsets)
        vectors[:-1, -_EMBEDDING:] = np.add.reduceat(embedded, word_offsets)
        vectors[:-1, -_EMBEDDING:] /= features.lengths[:, None] - 1
        return vectors


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> ToxicityModel | None:
    """Fit the model on the full text of a deterministic sample of the labelled documents.

    Args:
        labels: Columns ``doc_id`` and ``toxic`` (0 or 1). Other values and nulls are ignored, and a
            document with both labels is treated as toxic.
        max_documents: Maximum number of sampled documents. Each class gets up to half.
        max_bytes: Maximum size of the sampled text in bytes. Each class gets up to half.

    Returns:
        The fitted model, or None (scores every text 0) if either class has no documents with words.
    """
    texts = _select_utf8_texts(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    doc_sizes = materialize(
        texts.select("doc_id", octet_length("text").alias("n_bytes")).join(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
        )
    )
    clean_ids, toxic_ids = (
        sample_ids(
            doc_sizes.where(col("toxic") == label), max_documents // 2, max_bytes // 2
        )
        for label in (0, 1)
    )
    sample = collect_texts(texts, clean_ids + toxic_ids)
    is_toxic = np.isin(sample["doc_id"].to_numpy(), toxic_ids)
    model = fit(sample.filter(~is_toxic), sample.filter(is_toxic), seed)
    # Arrow would otherwise hold the memory of the sample and its copies for the rest of the session.
    del sample
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per document. Null and blank texts score 0."""
    if model is None:
        return select_texts(docs).select("doc_id", lit(0.0).alias("score"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": broadcast_model.value.score(batch["text"]),
        }

    return map_texts(
        _select_utf8_texts(docs), score_batch, "doc_id bigint, score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7
) -> DataFrame:
    """Keep documents that score below ``threshold``, or all documents if ``model`` is None.

    All columns are preserved. Each document is scored and filtered in the task that reads it.
    """
    docs = deduplicate_by_id(docs)
    if model is None:
        return docs
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    text = make_valid_utf8(text_or_empty())
    return filter_texts(
        docs, text, lambda texts: broadcast_model.value.score(texts) < threshold
    )


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def fit(clean: pa.Table, toxic: pa.Table, seed: int = 0) -> ToxicityModel | None:
    """Fit the model on tables of clean and toxic examples, each with a ``text`` column."""
    examples = [_TrainingExamples(clean), _TrainingExamples(toxic)]
    if not all(class_examples.total for class_examples in examples):
        return None
    rng = np.random.default_rng(seed)
    network = AttentiveGru.initial(2 + 2 * _EMBEDDING, _HIDDEN, rng)
    embeddings = np.zeros((_NUM_BUCKETS, _EMBEDDING), np.float32)

    def build_model(held_out_clean: int, held_out_toxic: int) -> ToxicityModel:
        clean_counts = np.maximum(examples[0].uses - held_out_clean, 0)
        toxic_counts = np.maximum(examples[1].uses - held_out_toxic, 0)
        # Use a lower confidence bound on the toxic count so that rare words carry no weight.
        toxic_lower_bound = np.maximum(toxic_counts - 1.5 * np.sqrt(toxic_counts), 0)
        ratio = (
            toxic_lower_bound
            / examples[1].total
            / ((clean_counts + 1) / examples[0].total)
        )
        return ToxicityModel(
            network, np.log(np.maximum(ratio, 1), dtype=np.float32), embeddings
        )

    # Train on leave-one-out counts: a word's log ratio excludes its own occurrence, as on unseen text.
    class_models = [build_model(1, 0), build_model(0, 1)]
    optimiser = Adam(network.weights, _NETWORK_RATE)
    for pass_idx in range(_PASSES):
        top_windows = [
            examples[0].worst_windows(
                class_models[0], pass_idx > 0, _CLEAN_CONCAT_COUNTS
            ),
            examples[1].worst_windows(class_models[1], pass_idx > 0, [1]),
        ]
        for _ in range(_STEPS_PER_PASS):
            _train_step(
                class_models,
                [_sample_windows(windows, rng) for windows in top_windows],
                optimiser,
            )
        optimiser.rate /= 2
    return build_model(0, 0)


class _TrainingExamples:
    """The training texts for one class.

    Attributes:
        uses: Word and n-gram counts per hash bucket. A word counts once per text and once per
            context (previous and next word), so duplicates and near-duplicates do not inflate them.
        total: The total number of words counted this way.
    """

    def __init__(self, texts: pa.Table) -> None:
        self.passages: list[_TextWindows] = []
        self.uses = np.zeros(_NUM_BUCKETS, np.float32)
        self.total = 0
        seen_contexts = np.empty(0, np.int64)
        for batch in iter_text_slices(texts):
            words = _split_words(batch["text"])
            codes, dictionary = words.encode()
            self.passages.append(_TextWindows.of(words, codes, dictionary))
            first_idx = np.unique(
                parent_indices(words.counts) << 32 | codes, return_index=True
            )[1]
            prev_hashes = np.roll(words.hashes, 1)
            next_hashes = np.roll(words.hashes, -1)
            contexts = (
                mix64(mix64(prev_hashes[first_idx]) + words.hashes[first_idx])
                + next_hashes[first_idx]
            )
            contexts, unique_idx = np.unique(contexts, return_index=True)
            is_new = ~np.isin(contexts, seen_contexts, assume_unique=True)
            seen_contexts = np.append(seen_contexts, contexts[is_new])
            features = self.passages[-1].features.take(
                codes[first_idx[unique_idx[is_new]]]
            )
            self.uses += np.bincount(features.values, minlength=_NUM_BUCKETS)
            self.total += len(features.lengths)

    def worst_windows(
        self, model: ToxicityModel, is_trained: bool, group_sizes: Sequence[int]
    ) -> _TextWindows:
        """Select the top-k windows by network logit, or by log ratio if the network is untrained.

        For each size in ``group_sizes``, consecutive texts are grouped and each text contributes
        one sequence: the top-k windows of its group.
        """
        features = []
        lengths = []
        windows = []
        vocab_offset = 0
        for batch in self.passages:
            if is_trained:
                scores = model.window_logits(batch)
            else:
                log_ratios = model.word_vectors(batch.features)[:, :2].sum(axis=1)
                scores = log_ratios[batch.windows].max(axis=1)
            sequences = [
                batch.joined(size).worst(scores).repeat(size, axis=0)
                for size in group_sizes
            ]
            selected = batch.only(
                np.concatenate([seqs[: len(sequences[0])] for seqs in sequences])
            )
            features.append(selected.features.values)
            lengths.append(selected.features.lengths)
            windows.append(
                np.where(selected.windows < 0, -1, selected.windows + vocab_offset)
            )
            vocab_offset += len(lengths[-1])
        all_windows = np.concatenate(windows)
        all_features = RaggedArray(
            np.concatenate(features), lengths_to_offsets(np.concatenate(lengths))
        )
        return _TextWindows(all_features, all_windows, np.arange(len(all_windows) + 1))


def _sample_windows(
    text_windows: _TextWindows, rng: np.random.Generator
) -> _TextWindows:
    return text_windows.only(rng.choice(text_windows.windows, _TEXTS_PER_STEP // 2))


def _train_step(
    class_models: list[ToxicityModel], batches: list[_TextWindows], optimiser: Adam
) -> None:
    """Run one gradient step on a class-balanced minibatch. The per-class models share weights."""
    inputs = [
        model.word_vectors(batch.features)[batch.windows]
        for model, batch in zip(class_models, batches)
    ]
    mask = np.concatenate([batch.windows for batch in batches]).T >= 0
    labels = np.repeat([0, 1], _TEXTS_PER_STEP // 2)
    gradients, d_inputs = class_models[0].network.gradients(
        np.concatenate(inputs).transpose(1, 2, 0).copy(), mask, labels
    )
    optimiser.step(gradients)
    for batch, d_windows in zip(batches, np.split(d_inputs.transpose(2, 0, 1), 2)):
        features = batch.features
        d_words = np.zeros((len(features.offsets), d_windows.shape[2]), np.float32)
        np.add.at(d_words, batch.windows, d_windows)
        d_ngrams = d_words[:-1, -_EMBEDDING:] / (features.lengths[:, None] - 1)
        d_features = d_ngrams.astype(np.float32)[features.owners()]
        d_features[features.offsets[:-1]] = d_words[:-1, 2:-_EMBEDDING]
        np.subtract.at(
            class_models[0].embeddings, features.values, _EMBEDDING_RATE * d_features
        )
