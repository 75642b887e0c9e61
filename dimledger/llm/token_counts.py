"""Count tokens per document without materialising token IDs.

A subword tokenizer splits text into pre-tokens (roughly words) and then tokenizes each one
independently. A document's token count is therefore the sum of frequency times subword count over
its distinct pre-tokens, and the expensive subword step runs only once per distinct pre-token in the
corpus.

Word frequencies are heavily skewed, so frequencies are joined to subword counts in two parts: the
most frequent pre-tokens are broadcast, up to a measured size, and only the rare ones are shuffled.

Rows are deduplicated by ``doc_id`` and null IDs are dropped (see ``deduplicate_by_id``). Texts are
never truncated, extra columns cause no name collisions, and empty input produces empty output.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from dimledger.llm.arrays import RaggedArray, lengths_to_offsets, parent_indices
from dimledger.llm.corpus import collect_most_frequent, select_texts
from dimledger.llm.tasks import BATCH_BYTES, Columns, map_texts
from dimledger.llm.vocabulary import (
    SharedTokenizer,
    broadcast_tokenizer,
    encode_texts,
    load_tokenizer,
)
from dimledger.llm.words import to_byte_buffer, split_buffer
from dimledger.session import materialize

# The byte-level BPE split pattern, with its Unicode classes expanded up to U+024F.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼½¾"
_SPACE = r"\t-\r \x85\xa0"
_LATIN_PRE_TOKEN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per document. Null texts count as 0.

    Counts match the ``tokenizers`` file at ``tokenizer_path`` without added special tokens,
    truncation or padding. A special token that appears literally in a text counts as one token.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path, _build_pre_tokenizer)
    # Fail fast on an unsupported tokenizer, before any task starts.
    _build_pre_tokenizer(tokenizer_bc.value.definition)
    vocabulary = materialize(_count_subwords_by_pre_token(texts, tokenizer_bc))
    frequent_bc = spark.sparkContext.broadcast(
        collect_most_frequent(vocabulary, "uses").drop_columns("uses")
    )

    def join_frequent(batch: pa.RecordBatch) -> Columns:
        freqs = tokenizer_bc.value.built.frequencies(batch["text"])
        lookup_idx = pc.index_in(
            freqs.pre_tokens, frequent_bc.value["pre_token"].combine_chunks()
        )
        subword_counts = (
            frequent_bc.value["pieces"]
            .take(lookup_idx)
            .fill_null(-1)
            .to_numpy()[freqs.pre_token]
        )
        rare_idx = np.flatnonzero(subword_counts < 0)
        entries = pa.StructArray.from_arrays(
            [
                freqs.pre_tokens.take(freqs.pre_token[rare_idx]),
                pa.array(freqs.frequency[rare_idx]),
            ],
            ["pre_token", "frequency"],
        )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "counted": RaggedArray(
                np.maximum(subword_counts, 0) * freqs.frequency, freqs.offsets
            ).sums(),
            "rare": pa.LargeListArray.from_arrays(
                np.searchsorted(rare_idx, freqs.offsets), entries
            ),
        }

    partial_counts = map_texts(
        texts,
        join_frequent,
        "doc_id bigint, n_bytes bigint, counted bigint, "
        "rare array<struct<pre_token: string, frequency: bigint>>",
        2 * BATCH_BYTES,
    )
    partial_counts = materialize(partial_counts)
    rare_counts = (
        partial_counts.select("doc_id", inline("rare"))
        .join(vocabulary, "pre_token")
        .select("doc_id", lit(0), col("frequency") * col("pieces"))
    )
    return (
        partial_counts.drop("rare")
        .union(rare_counts)
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("counted").alias("n_tokens"))
    )


def _count_subwords_by_pre_token(
    texts: DataFrame, tokenizer_bc: Broadcast[SharedTokenizer]
) -> DataFrame:
    """Return the document frequency (``uses``) and subword count (``pieces``) per ``pre_token``."""

    def count_doc_freqs(batch: pa.RecordBatch) -> Columns:
        freqs = tokenizer_bc.value.built.frequencies(batch["text"])
        return {"text": freqs.pre_tokens, "uses": np.bincount(freqs.pre_token)}

    def count_subwords(batch: pa.RecordBatch) -> Columns:
        subword_counts = tokenizer_bc.value.built.count_pieces(
            batch["text"].to_pylist()
        )
        return {
            "pre_token": batch["text"],
            "uses": batch["uses"],
            "pieces": subword_counts,
        }

    batch_doc_freqs = map_texts(
        texts, count_doc_freqs, "text string, uses bigint", 2 * BATCH_BYTES
    )
    doc_freqs = batch_doc_freqs.groupBy("text").agg(F.sum("uses").alias("uses"))
    return map_texts(
        doc_freqs, count_subwords, "pre_token string, uses bigint, pieces bigint"
    )


class _PreTokenFrequencies(NamedTuple):
    """Pre-token frequencies per text, in compressed sparse row (CSR) layout.

    Entries for text ``t`` start at ``offsets[t]``; ``pre_token`` indexes into ``pre_tokens``.
    """

    pre_tokens: pa.StringArray
    offsets: np.ndarray
    pre_token: np.ndarray
    frequency: np.ndarray


class _PreTokenizer:
    """Split texts into pre-tokens using the tokenizer's own normaliser and pre-tokenizer."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = load_tokenizer(definition)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            t.lstrip or t.rstrip or t.single_word or t.normalized for t in added_tokens
        ):
            raise ValueError(
                "Added tokens must match literally, whatever stands around them."
            )
        if self.tokenizer.pre_tokenizer is None:
            raise ValueError("The tokenizer has no pre-tokenizer.")
        self.added = {token.content for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"

    def frequencies(self, texts: pa.Array) -> _PreTokenFrequencies:
        data, bounds = to_byte_buffer(texts)
        split_points = self._chunk_bounds(data, bounds)
        chunks = split_buffer(data, split_points).dictionary_encode()
        unique_chunks = (
            chunk.decode(errors="replace") for chunk in chunks.dictionary.to_pylist()
        )
        pre_token_lists = pa.array(
            map(self._pre_tokens, unique_chunks), pa.list_(pa.string())
        )
        encoded = pre_token_lists.flatten().dictionary_encode()
        codes_by_chunk = RaggedArray(
            encoded.indices.to_numpy(),
            lengths_to_offsets(pre_token_lists.value_lengths()),
        )
        codes = codes_by_chunk.take(chunks.indices.to_numpy())
        doc_idx = parent_indices(
            np.diff(codes.offsets[np.searchsorted(split_points, bounds)])
        )
        keys, frequency = np.unique(doc_idx << 32 | codes.values, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(bounds)) << 32)
        return _PreTokenFrequencies(
            encoded.dictionary, offsets, keys & 0xFFFFFFFF, frequency
        )

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        model = self.tokenizer.model
        return [
            1 if text in self.added else len(model.tokenize(text))
            for text in pre_tokens
        ]

    def _chunk_bounds(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return byte offsets that no pre-token crosses. Identical chunks are split only once."""
        return np.unique(bounds)

    def _pre_tokens(self, chunk: str) -> list[str]:
        parts = filter(None, re.split(f"({self.added_pattern})", chunk))
        return [
            pre_token
            for part in parts
            for pre_token in ([part] if part in self.added else self._ordinary(part))
        ]

    def _ordinary(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class _ByteLevelPreTokenizer(_PreTokenizer):
    """Fast path for standard byte-level BPE. Pre-tokens are kept as raw substrings of the text."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._needs_library = re.compile(rf"[^\x00-ɏ]|{self.added_pattern}").search
        # UTF-8 lead bytes that can never start a whitespace character.
        self._solid = np.zeros(256, bool)
        self._solid[0x21:0x7F] = self._solid[0xC3:0xE1] = self._solid[0xE4:] = True
        self._solid[[token.encode()[0] for token in self.added]] = False

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, encode_texts(self.tokenizer, pre_tokens)))

    def _chunk_bounds(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Split at spaces followed by non-whitespace, since these always start a pre-token."""
        byte_values = np.frombuffer(data + b"\0\0", np.uint8)
        is_boundary = (byte_values[:-1] == ord(" ")) & self._solid[byte_values[1:]]
        is_boundary[bounds[bounds > 0] - 1] = False
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _pre_tokens(self, chunk: str) -> list[str]:
        if self._needs_library(chunk):
            return super()._pre_tokens(chunk)
        return _LATIN_PRE_TOKEN.findall(chunk)

    def _ordinary(self, text: str) -> list[str]:
        splits = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in splits]


def _build_pre_tokenizer(definition: str) -> _PreTokenizer:
    config = json.loads(definition)
    pre_tokenizer_config = config.get("pre_tokenizer") or {}
    use_fast_path = (
        pre_tokenizer_config.get("type") == "ByteLevel"
        and pre_tokenizer_config.get("use_regex", True)
        and not pre_tokenizer_config.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(" " in token["content"] for token in config.get("added_tokens", []))
    )
    return (
        _ByteLevelPreTokenizer(definition)
        if use_fast_path
        else _PreTokenizer(definition)
    )
