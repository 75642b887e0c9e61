"""Tests for the toxicity classifier and the weakly supervised quality scorer on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dimledger.llm import quality, toxicity
from tests.helpers import assert_same_rows, make_df, get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

LABELS_SCHEMA = "doc_id bigint, toxic int"
SYLLABLES = "an be co da el fi go hu in ka lo me nu or pa ri so tu ve wi".split()


def generate_prose(rng: random.Random, count: int) -> list[str]:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]
    return [word + rng.choice([""] * 10 + [",", "."]) for word in words]


def add_insults(rng: random.Random, words: list[str]) -> list[str]:
    # The insults are synthetic: one of two stems plus a random suffix.
    for _ in range(2):
        insult = rng.choice(["grawlix", "Zzyzx"]) + "".join(rng.choices(SYLLABLES, k=3))
        words.insert(rng.randrange(len(words)), insult)
    return words


def test_detects_unseen_toxic_word_variants_at_any_position(spark):
    rng = random.Random(1)
    texts = {n: generate_prose(rng, rng.randrange(5, 200)) for n in range(900)}
    texts = {
        n: " ".join(words if n % 5 else add_insults(rng, words))
        for n, words in texts.items()
    }
    long_text = " ".join(generate_prose(rng, 30_000))
    texts |= {1000: f"{long_text} GRAWLIXED!", 1001: long_text} | EDGE_CASE_TEXTS
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (-7, 1),
    ]

    docs_df = documents(spark, texts)
    model = toxicity.train_toxicity(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), max_documents=500
    )
    scores = dict(toxicity.score_toxicity(docs_df, model).collect())
    assert scores.keys() == texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        np.mean([(scores[n] >= 0.7) == (n % 5 == 0) for n in range(600, 900)]) >= 0.98
    )
    assert scores[1000] >= 0.7 > scores[1001]
    assert scores[-7] == scores[-6] == scores[-5] == 0

    non_toxic = [(n, text) for n, text in texts.items() if scores[n] < 0.7]
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model).select("doc_id", "text"), non_toxic
    )
    plan = get_query_plan(
        toxicity.drop_toxic(
            make_df(spark, non_toxic, "doc_id bigint, text string"), model
        )
    )
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (3, 0)]])
def test_drops_nothing_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, {1: "some words", 2: "more words", 3: None})
    model = toxicity.train_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert (filtered_df.count(), filtered_df.columns) == (3, docs_df.columns)


def test_label_model_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.random(60_000) < 0.7
    votes = (
        true_labels[:, None] == (rng.random((len(true_labels), 5)) < accuracies)
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = quality.ABSTAIN
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority = (votes == quality.GOOD).sum(axis=1) >= (votes == quality.BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) >= 0.5) == true_labels)
        > np.mean(majority == true_labels) + 0.02
    )


def test_quality_scorer_separates_held_out_prose_from_low_quality_text(spark):
    # The low-quality text is synthetic: prose corrupted in one of four ways.
    rng, noise_templates = random.Random(3), [
        "{loud}!!",
        "{word}###",
        "{word} |",
        "{word} " * 6,
    ]

    def generate_text(template: str) -> str:
        words = generate_prose(rng, rng.randrange(20, 200))
        return " ".join(template.format(word=word, loud=word.upper()) for word in words)

    def generate_corpus(doc_ids: range) -> dict[int, str]:
        return {
            n: generate_text("{word}" if n % 5 else rng.choice(noise_templates))
            for n in doc_ids
        }

    train_df = documents(spark, generate_corpus(range(600)) | EDGE_CASE_TEXTS)
    model = quality.train_quality(train_df, max_documents=400)
    held_out = generate_corpus(range(200))
    scores = dict(
        quality.score_quality(
            documents(spark, held_out | EDGE_CASE_TEXTS), model
        ).collect()
    )
    assert np.mean([(scores[n] >= 0.5) == bool(n % 5) for n in held_out]) >= 0.99
    assert all(0 <= scores[n] <= 1 for n in EDGE_CASE_TEXTS)
    assert scores[-7] == scores[-6] == scores[-5] == 0
