"""The array code that runs inside tasks, against plain Python."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dimledger.llm.count_tree import CountTree, find_candidate_pairs, count_vector
from dimledger.llm.gru import AttentiveGru
from dimledger.llm.quotient_filter import CountingQuotientFilter
from dimledger.llm.words import Words
from tests.llm.corpora import shingles, split

fast_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)
TEXT_FRAGMENTS = ["a", "A", "b", " ", " ", "\n", "\x00", "é", " ", "abcdefgh"]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


@fast_settings
@given(texts)
def test_words_end_at_white_space_and_at_the_end_of_their_text(batch):
    found = Words.split(pa.array(["skipped", *batch]).slice(1))
    codes, dictionary = found.encode()
    assert dictionary.take(codes).cast(pa.string()).to_pylist() == split(
        " ".join(batch)
    )
    assert found.counts.tolist() == [len(split(text)) for text in batch]


@fast_settings
@given(texts, st.integers(1, 7))
def test_hashed_shingle_sets_overlap_like_the_real_ones(batch, width):
    hashed = Words.split(pa.array(batch, pa.string()), lower=True).shingle_sets(width)
    for a, b in product(range(len(batch)), repeat=2):
        expected = shingles(batch[a], width) & shingles(batch[b], width)
        assert np.isin(hashed[a], hashed[b]).sum() == len(expected)


@fast_settings
@given(st.sampled_from([1, 4, 9, 48, 62]), st.data())
def test_stored_filters_merge_without_loss(bits, data):
    parts = data.draw(
        st.lists(st.lists(st.integers(0, 2**bits - 1)), min_size=1, max_size=5)
    )
    parts.append(parts[0] * 300)
    stored = [
        CountingQuotientFilter.of(np.array(p, np.int64), bits).to_bytes() for p in parts
    ]
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, stored), bits
    )
    assert list(zip(*merged.items())) == sorted(Counter(sum(parts, [])).items())


def test_the_tree_returns_exactly_the_points_that_the_bound_allows():
    random = np.random.default_rng(0)
    families = [
        random.integers(1 << 62, size=size) for size in (3, 40, 130, 130, 600, 40_000)
    ]
    sets = [f[random.random(len(f)) < 0.9] for f in families for _ in range(20)]
    points = np.array([np.bincount(own % 64, minlength=64) for own in sets if len(own)])
    probe, point, _ = CountTree(points).search(points, Fraction(4, 5))

    overlap = np.minimum(points[:, None], points).sum(axis=2)
    union = np.maximum(points[:, None], points).sum(axis=2)
    assert sorted(zip(probe, point)) == list(zip(*np.nonzero(5 * overlap >= 4 * union)))
    assert len(probe) < len(points) ** 2 / 5


def test_sets_with_different_numbers_of_groups_meet_without_blunting_the_bound():
    random = np.random.default_rng(0)
    tokens = random.integers(1 << 62, size=30_000)
    sets = [tokens[:size] for size in (4, 5, 110, 127, 128, 137, 250, 260, 5000, 5500)]
    sets += [tokens[10_000:15_000], tokens[20_000:25_000]]
    everyone = np.ones(len(sets), bool)
    found = find_candidate_pairs(
        list(map(count_vector, sets)), everyone, everyone, Fraction(4, 5)
    )
    assert sorted(zip(*found[:2])) == [
        (a, b)
        for a, b in permutations(range(len(sets)), 2)
        if 5 * len(np.intersect1d(sets[a], sets[b]))
        >= 4 * len(np.union1d(sets[a], sets[b]))
    ]


def test_the_gradients_of_the_network_match_finite_differences():
    random = np.random.default_rng(0)
    start = AttentiveGru.initial(3, 4, random).weights
    network = AttentiveGru(
        {name: random.normal(size=w.shape) for name, w in start.items()}
    )
    inputs = random.normal(size=(5, 3, 2))
    labels = np.array([0, 1])
    present = np.arange(5)[:, None] < [5, 3]

    def loss() -> float:
        logits = network.logits(inputs, present)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    by_weight, by_input = network.gradients(inputs, present, labels)
    of_weights = [(network.weights[name], by_weight[name]) for name in start]
    for values, gradient in [(inputs, by_input), *of_weights]:
        for place in np.ndindex(values.shape):
            before = loss()
            values[place] += 1e-6
            assert abs((loss() - before) / 1e-6 - gradient[place]) < 1e-4
            values[place] -= 1e-6
