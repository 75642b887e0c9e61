"""Small synthetic corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from dimledger.llm.corpus import GROUP_ROWS
from tests.helpers import LARGE_SCALE_CONF, make_df

Texts = Mapping[int, str | None]

# Settings that force small inputs to be sliced like large groups, with and without broadcast joins.
EXECUTION_CONFS = {
    "plain": {},
    "sliced": {
        GROUP_ROWS.key: "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    },
    "shuffled": LARGE_SCALE_CONF | {GROUP_ROWS.key: "3"},
}

EDGE_CASE_TEXTS = {
    -7: None,
    -6: "",
    -5: " \t\r\n\v\f ",
    -4: "one",
    -3: "Über ÉCOLE 𝔘nicode 😀 é 中文 \x00 \x1c x",
    -2: "x" * 70_000,
    -1: None,
    2**40: "ONE",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score keep_id fingerprint component_id n_shingles size token line lines line_numbers page "
    "site kind start end length offset ids pieces row count"
).split()


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: Iterable[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.choice([0, 1, 1])] = words(
            rng, rng.choice([0, 1, 1]), 10**6
        )
    return edited


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a documents DataFrame with conflicting column names.

    Also adds duplicate rows and rows with a null ID or text, which must not affect results.
    """
    rows = list(texts.items())
    rows += rows[:2] + [(doc_id, None) for doc_id, _ in rows[-2:]]
    rows += [(None, text) for _, text in rows[:9]]
    ddl = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *[f"`{name}` int" for name in CONFLICTING_COLUMNS],
        ]
    )
    return make_df(
        spark, [(*row, *[None] * len(CONFLICTING_COLUMNS)) for row in rows], ddl
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokens = split((text or "").translate(lowercase_table))
    offsets = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[offset : offset + width]) for offset in offsets}


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parent = {doc_id: doc_id for doc_id in ids}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {doc_id: find_root(doc_id) for doc_id in parent}
