"""Tests for token counts against the tokenizer, and for packing via round trips and a sequential reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dimledger.llm import encoder, packing
from dimledger.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from dimledger.llm.token_counts import count_tokens
from dimledger.llm.vocabulary import tokenizer_file
from dimledger.settings import BROADCAST_BYTES
from tests.helpers import assert_same_rows, configured, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER]
)


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x85",
        "\xa0",
        " ",
        "\x1c",
        "'",
        "'s",
        "'LL",
        "it",
    ]
    parts += ["ΟΣ", "12", "½", "!", "é", "́", "中", "😀", "İ", "<"]
    parts += ["<|endoftext|>", "<|startoftext|>"]
    texts = {n: "".join(rng.choices(parts, k=n % 40)) for n in range(600)}
    latin_texts = {
        1000 + n: "a{0}b 1{0}2 !{0}? {0}{0} x {0}".format(chr(n)) for n in range(0x260)
    }
    return (
        EDGE_CASE_TEXTS
        | texts
        | latin_texts
        | {700: " ".join(words(rng, 9000)), 701: "a ~ b~ ~~"}
    )


def encode_texts(name: str, texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {
        n: tokenizer.encode(text or "", add_special_tokens=False).ids
        for n, text in texts.items()
    }


@parametrize_tokenizers
@pytest.mark.parametrize("broadcast_bytes", ["-1", "40000"])
def test_token_counts_match_tokenizer(spark, name, broadcast_bytes):
    texts = make_edge_case_texts()
    token_ids = encode_texts(name, texts)
    expected = [
        (n, len((text or "").encode()), len(token_ids[n])) for n, text in texts.items()
    ]
    with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        assert_same_rows(
            count_tokens(documents(spark, texts), tokenizer_file(name)), expected
        )


@parametrize_tokenizers
def test_concatenated_chunks_match_document_tokens(spark, name):
    texts = make_edge_case_texts()
    actual = defaultdict(list)
    chunks_df = packing.chunk_documents(
        documents(spark, texts), tokenizer_file(name), 16, end_id=7
    )
    for row in sorted(chunks_df.collect()):
        assert row.start == 16 * row.piece == len(actual[row.doc_id])
        assert 0 < row.length == len(row.ids) // 4 <= 16
        actual[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert actual == {
        n: [*token_ids, 7] for n, token_ids in encode_texts(name, texts).items()
    }


def test_encoder_matches_tokenizer_before_and_after_cache_fills(monkeypatch):
    monkeypatch.setattr(encoder, "_CACHE_BYTES", 20_000)
    rng = random.Random(5)
    tokenizer_json = Path(tokenizer_file(PACKING_TOKENIZER)).read_text("utf-8")
    texts = {n: " ".join(words(rng, 20 * n, vocabulary=3000)) for n in range(30)}
    caching_encoder = encoder.Encoder(tokenizer_json)
    actual = {
        n: caching_encoder.encode(pa.array([text]))[0].tolist()
        for n, text in texts.items()
    }
    assert actual == encode_texts(PACKING_TOKENIZER, texts)


def test_packs_each_document_exactly_once_without_splitting(spark):
    rng = random.Random(2)
    texts = {n: " ".join(words(rng, rng.randrange(24))) for n in range(200)}
    token_ids = encode_texts(PACKING_TOKENIZER, texts)
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    sequences = packing.pack_documents(
        documents(spark, texts), tokenizer_path, capacity=128
    ).collect()
    assert sorted(n for row in sequences for n in row.doc_ids) == sorted(texts)
    for row in sequences:
        expected = [token for n in row.doc_ids for token in [*token_ids[n], 0]]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.n_tokens == len(expected) <= 128


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidate_lengths := [
            n for n in large_lengths if bin_loads[-1] + n <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            bin_loads[-1] += candidate_lengths[-1]
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def test_histogram_plan_matches_sequential_packing():
    rng = random.Random(3)
    for _ in range(400):
        capacity = rng.choice([1, 6, 12, 50])
        choices = [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))]
        lengths = rng.choices(choices, k=rng.randrange(80))
        bin_loads = Counter()
        for placement in packing.plan_placements(Counter(lengths), capacity):
            for n in range(placement.pieces):
                bin_loads[
                    placement.first_sequence + n // placement.per_sequence
                ] += placement.length
        assert sorted(bin_loads.values()) == pack_sequentially(lengths, capacity)


def test_chunk_assignments_are_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    lengths = [rng.choice([64, 1, 32, rng.randint(1, 64)]) for _ in range(900)]
    rows = [(n, 0, length, "mine", "mine") for n, length in enumerate(lengths)]
    chunks_df = make_df(
        spark, rows, "doc_id int, piece int, length int, number string, offset string"
    )
    assignments = packing.assign_chunks_to_sequences(chunks_df, 64).collect()
    bin_loads = Counter()
    for row in sorted(assignments, key=lambda row: row.offset):
        assert (row.offset, row.number) == (bin_loads[row.sequence_id], "mine")
        bin_loads[row.sequence_id] += row.length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == pack_sequentially(lengths, 64)
    assert_same_rows(
        packing.assign_chunks_to_sequences(chunks_df.repartition(5), 64), assignments
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.assign_chunks_to_sequences(
            make_df(spark, [(1, 0, 65)], "doc_id int, piece int, length int"), 64
        )
