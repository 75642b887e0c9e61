"""Broadcast a tokenizer file so that executors do not need access to its path."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Bound memory use: ``tokenizers`` holds a few hundred bytes per text and token until a call returns.
_TEXTS_PER_CALL = 4096


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass
class SharedTokenizer:
    """The contents of a tokenizer file and a ``build`` factory that lazily loads it for tasks."""

    definition: str
    build: Callable[[str], Any]

    @cached_property
    def built(self) -> Any:
        return self.build(self.definition)


def broadcast_tokenizer(
    spark: SparkSession, path: str, factory: Callable[[str], Any]
) -> Broadcast[SharedTokenizer]:
    """Broadcast a ``tokenizers`` JSON file, whose size does not depend on the corpus.

    A worker caches a broadcast value for as long as its tasks use it, so it builds the tokenizer
    once per stage and releases the memory when it moves on to other work.
    """
    return spark.sparkContext.broadcast(
        SharedTokenizer(Path(path).read_text(encoding="utf-8"), factory)
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Return the token IDs of each text, without adding special tokens."""
    return [
        encoding.ids
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
    ]
