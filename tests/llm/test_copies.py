"""Tests for exact, fuzzy, substring and line deduplication against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from dimledger.llm import exact_dedup, jaccard_join, line_dedup, substring_dedup
from dimledger.llm.components import connected_components
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    apply_random_edits,
    shingles,
    split,
    words,
)


@pytest.mark.parametrize("bits", [2, 48])
def test_exact_dedup_matches_only_identical_texts_despite_hash_collisions(
    spark, any_route, bits
):
    rng = random.Random(1)
    choices = ["a", "a", "a", "A", "a ", "é", "é", *words(rng, 30)]
    texts = EDGE_CASE_TEXTS | {n: rng.choice(choices) for n in range(90)}
    groups = {
        n: [m for m in texts if (texts[m] or "") == (texts[n] or "")] for n in texts
    }
    expected = [
        (n, max(group), len(group)) for n, group in groups.items() if len(group) > 1
    ]
    assert_same_rows(
        exact_dedup.find_exact_duplicates(documents(spark, texts), bits), expected
    )


def test_drop_exact_duplicates_preserves_columns(spark):
    docs_df = documents(spark, {1: "a", 2: "b", 3: "a", 4: "c"})
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(2, "b"), (3, "a"), (4, "c")]
    )


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate edited variants, an edit chain, two adjacent clusters, templated texts and borderline pairs."""
    rng, word_lists = random.Random(seed), []
    for size, num_variants in [(8, 12), (30, 12), (120, 70), (900, 6)]:
        original = words(rng, size)
        word_lists += [
            apply_random_edits(rng, original, rng.randrange(2 + size // 30))
            for _ in range(num_variants)
        ]
    word_lists.append(words(rng, 70))
    for _ in range(25):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 1))
    prefix = words(rng, 110)
    for cluster_words in (words(rng, 11), words(rng, 12)):
        word_lists += [
            prefix + cluster_words + words(rng, rng.choice([1, 2, 2, 2, 3]))
            for _ in range(20)
        ]
    template = words(rng, 44)
    word_lists += [template + words(rng, rng.randrange(6, 13)) for _ in range(30)] + [
        template
    ]
    for size in (5, 20, 25, 130, 400):
        full_doc = words(rng, size + 4)
        word_lists += [
            full_doc,
            full_doc[: size * 4 // 5 + 4],
            full_doc[size // 5 + 1 :],
        ]
    word_lists += [words(rng, rng.randrange(1, 8), vocabulary=2) for _ in range(40)]
    rng.shuffle(word_lists)
    texts = [rng.choice([" ", "\n\t"]).join(doc_words) for doc_words in word_lists]
    return EDGE_CASE_TEXTS | {
        n: text.upper() if n % 7 else text for n, text in enumerate(texts)
    }


def expected_similarity_groups(
    texts, threshold_percent: int, width: int
) -> list[tuple[int, int, int]]:
    sets = {n: shingles(text, width) for n, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]
    return [(n, len(sets[n]), label) for n, label in components(sets, edges).items()]


def test_near_duplicate_clusters_match_brute_force(spark, any_route):
    texts = generate_near_duplicates(seed=2)
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, texts), tile_size=8
    )
    assert_same_rows(clusters_df, expected_similarity_groups(texts, 80, 5))


def test_clustering_supports_custom_threshold_and_shingle_width(spark):
    texts = generate_near_duplicates(seed=3)
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, texts), threshold=0.93, width=2
    )
    assert_same_rows(clusters_df, expected_similarity_groups(texts, 93, 2))


def test_finds_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(spark):
    texts = generate_near_duplicates(seed=4)
    canonical_ids = {}
    sets = {n: frozenset(shingles(texts[n])) for n in sorted(texts) if split(texts[n])}
    expected = [
        (min_id, n, 1.0)
        for n in sets
        if (min_id := canonical_ids.setdefault(sets[n], n)) != n
    ]
    expected += [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert_same_rows(
        jaccard_join.find_similar_pairs(documents(spark, texts), tile_size=16), expected
    )


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(150), 150))) + [
        (999, n) for n in range(200, 260)
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [
        (7, 7)
    ]
    labels = components(range(1000), edges)
    result = connected_components(
        make_df(spark, edges * 2, "a bigint, b bigint"), task_links=150
    )
    assert_same_rows(
        result.rows, [(n, label) for n, label in labels.items() if n != label]
    )


def remove_repeated_passages(
    texts, window: int
) -> dict[int, tuple[list[str], set[int]]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        doc_words = split(texts[doc_id])
        ngrams = [
            tuple(doc_words[n : n + window]) for n in range(len(doc_words) - window + 1)
        ]
        removed_indices = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        result[doc_id] = [
            word for n, word in enumerate(doc_words) if n not in removed_indices
        ], removed_indices
        seen.update(ngrams)
    return result


@pytest.mark.parametrize("window", [4, 50])
def test_removes_substrings_seen_in_earlier_documents(spark, any_route, window):
    rng = random.Random(5)
    passages = [words(rng, n) for n in (window - 1, window, window + 1, 3 * window)]
    passages += [
        ["la"] * 700,
        ["la", "di"] * window,
        apply_random_edits(rng, passages[3], 1),
    ]
    repeated = words(rng, 2 * window)
    texts = EDGE_CASE_TEXTS | {
        100: " ".join(repeated * 2),
        101: " ".join(words(rng, 20_000) + repeated),
    }
    for n in range(60):
        parts = [
            rng.choice([*passages, words(rng, 3), words(rng, 40)]) for _ in range(n % 5)
        ]
        texts[n] = "".join(
            word + rng.choice([" ", " ", "\n", " \t"]) for word in sum(parts, [])
        )

    expected = remove_repeated_passages(texts, window)
    rows = substring_dedup.remove_duplicate_substrings(
        documents(spark, texts), window
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        remaining_words, removed_indices = expected[row.doc_id]
        assert split(row.text) == remaining_words
        assert (row.n_words, row.n_removed) == (
            len(remaining_words) + len(removed_indices),
            len(removed_indices),
        )
        assert [n for start, end in row.removed for n in range(start, end)] == sorted(
            removed_indices
        )
        assert removed_indices or row.text == (texts[row.doc_id] or "")


def test_boilerplate_is_detected_per_host(spark, either_route):
    pages = [("big", f"Menu\r\nstory {n}\n\n  Menu", f"story {n}\n") for n in range(5)]
    pages += [
        ("big", f"Quote\nQuote\npost {n}", f"Quote\nQuote\npost {n}") for n in range(3)
    ]
    pages += [("big", "Menu", ""), ("big", None, None)]
    pages += [("small", f"note {n}\nQuote", f"note {n}") for n in range(3)]
    pages += [
        ("small", "Menu\n", "Menu\n"),
        ("tiny", "a\nb", "a\nb"),
        ("tiny", "a\nb", "a\nb"),
    ]
    pages += [(None, f"Login\nform {n}", f"form {n}") for n in range(3)]
    rows = [(n, host, text, 1, 2, 3) for n, (host, text, _) in enumerate(pages)]
    schema = (
        "doc_id bigint, site string, text string, page int, line_numbers int, `a.b` int"
    )
    docs_df = make_df(spark, [*rows, *[rows[5]] * 4, (None, *rows[5][1:])], schema)

    cleaned_df = line_dedup.remove_boilerplate(
        docs_df, host="site", ratio=0.3, min_pages=3
    )
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df,
        [(n, host, expected, 1, 2, 3) for n, (host, _, expected) in enumerate(pages)],
    )


@pytest.mark.parametrize(
    ("copies_once", "article"), [(False, ""), (True, "An article\nin full")]
)
def test_boilerplate_removal_optionally_counts_duplicate_pages_once(
    spark, either_route, copies_once, article
):
    pages = [("a", "Menu\nAn article\nin full", article)] * 6
    pages += [("a", f"Menu\nstory {n}", f"story {n}") for n in range(3)] + [
        ("a", None, None)
    ] * 2
    pages += [("b", f"Menu\nstory {n}", f"story {n}") for n in range(3)]
    rows = [(n, host, text) for n, (host, text, _) in enumerate(pages)]
    docs_df = make_df(spark, rows, "doc_id bigint, source string, text string")

    cleaned_df = line_dedup.remove_boilerplate(
        docs_df, ratio=0.5, min_pages=3, copies_once=copies_once
    )
    assert_same_rows(
        cleaned_df, [(n, host, expected) for n, (host, _, expected) in enumerate(pages)]
    )


def test_extracts_host_from_url(spark):
    urls = ["https://WWW.Example.com:80/a?b", "http://m.example.com", "no url", None]
    urls_df = make_df(spark, [(url,) for url in urls], "url string")
    hosts_df = urls_df.select(line_dedup.extract_host(col("url")))
    assert_same_rows(hosts_df, [("example.com",), ("m.example.com",), (None,), (None,)])
