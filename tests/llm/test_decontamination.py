"""Tests for the containment search against a brute-force comparison of documents and benchmark items."""

from __future__ import annotations

import random

import pytest

from dimledger.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_same_rows, make_df, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    shingles,
    words,
)


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(80, 10**6), (50, 500), (100, 10**6)]
)
def test_decontamination_matches_brute_force(spark, percent, block_shingles):
    rng = random.Random(1)
    shared_prefix = words(rng, 9)
    items = [words(rng, n) for n in (2, 5, 6, 9, 14, 19, 20, 35, 36, 60, 130, 400)]
    items += [shared_prefix + words(rng, 8) for _ in range(10)] + [items[4]]
    texts = EDGE_CASE_TEXTS | {
        500: " ".join(words(rng, 30_000) + items[4] + words(rng, 30_000))
    }
    for n in range(200):
        leaked_item = apply_random_edits(rng, rng.choice(items), rng.randrange(3))
        split_at = rng.choice([0, 0, len(leaked_item) // 2])
        doc_words = (
            words(rng, n % 3 * 40)
            + leaked_item[:split_at]
            + words(rng, n % 2 * 70)
            + leaked_item[split_at:]
        )
        texts[n] = "\n".join(doc_words).upper()

    benchmark = dict(enumerate(map(" ".join, items))) | {90: None, 91: " ", 92: "one"}
    expected = [
        (
            doc_id,
            item_id,
            len(item),
            len(item & document),
            len(item & document) / len(item),
        )
        for doc_id, document in zip(texts, map(shingles, texts.values()))
        for item_id, item in zip(benchmark, map(shingles, benchmark.values()))
        if item and 100 * len(item & document) >= percent * len(item)
    ]
    benchmark_rows = [*benchmark.items(), (3, benchmark[3]), (None, benchmark[4])]
    input_dfs = documents(spark, texts), make_df(
        spark, benchmark_rows, "item_id bigint, text string"
    )
    options = {"threshold": percent / 100, "block_shingles": block_shingles}
    assert len(expected) > 30
    assert_same_rows(find_contamination(*input_dfs, **options), expected)
    uncontaminated = [
        (doc_id, texts[doc_id])
        for doc_id in texts.keys() - {row[0] for row in expected}
    ]
    assert_same_rows(
        drop_contaminated(*input_dfs, **options).select("doc_id", "text"),
        uncontaminated,
    )


def test_drop_contaminated_avoids_joins_and_shuffles(spark, either_route):
    docs_df = make_df(
        spark, [(1, "a b c d e f"), (2, "b c d e f")], "doc_id int, text string"
    )
    filtered_df = drop_contaminated(
        docs_df, make_df(spark, [(1, "a b c d e")], "item_id int, text string")
    )
    assert "Join" not in get_query_plan(
        filtered_df
    ) and "Exchange" not in get_query_plan(filtered_df)
    assert_same_rows(filtered_df, [(2, "b c d e f")])


def test_empty_benchmark_drops_nothing(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    filtered_df = drop_contaminated(
        docs_df, make_df(spark, [], "item_id bigint, text string")
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_TEXTS.items())
