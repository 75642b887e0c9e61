"""Find exact duplicate texts with counting quotient filters, then verify them byte by byte.

Each partition counts its text fingerprints in one filter per shard, and the filters are merged by
shard. This shuffles only a few bytes per document. A text whose fingerprint occurs once is
guaranteed to be unique. All other texts are compared in full, so a fingerprint collision costs time
but never causes a false match.

Rows are deduplicated by ``doc_id``, and rows with a null id are dropped (see
``deduplicate_by_id``). Texts are not truncated, extra columns never cause name collisions, and an
empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from dimledger.llm.arrays import run_starts
from dimledger.llm.corpus import drop_documents, num_salt_buckets, select_texts
from dimledger.llm.quotient_filter import CountingQuotientFilter
from dimledger.llm.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    map_groups,
    map_batches,
)
from dimledger.operators.skew import Lookup
from dimledger.session import materialize

# Approximate number of fingerprints a task holds in memory while building or merging filters.
_FILTER_ENTRIES = 2_000_000


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Return all documents whose text occurs more than once. Null and empty texts compare equal.

    Args:
        fingerprint_bits: Fingerprint size, from 1 to 62. Fewer bits produce smaller filters but
            more false positives to verify; the result is unaffected.

    Returns:
        A DataFrame with columns ``doc_id``, ``keep_id`` (the largest ``doc_id`` with that text)
        and ``group_size``.
    """
    if not 1 <= fingerprint_bits <= 62:
        raise ValueError("A fingerprint must have from 1 to 62 bits.")
    fingerprint = shiftrightunsigned(xxhash64("text"), 64 - fingerprint_bits)
    texts = select_texts(docs).withColumn("fingerprint", fingerprint)
    duplicate_fingerprints = _find_duplicate_fingerprints(
        texts.select("fingerprint"), fingerprint_bits
    )
    return _verify(Lookup(duplicate_fingerprints, ["fingerprint"]).join(texts, "inner"))


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all its columns."""
    return drop_documents(
        docs, find_exact_duplicates(docs, **options).where("doc_id != keep_id")
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_shards = max(2 * parallelism, math.ceil(fingerprints.count() / _FILTER_ENTRIES))

    def build_filters(batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, _FILTER_ENTRIES):
            values = batch["fingerprint"].to_numpy()
            values = values[np.argsort(values % num_shards)]
            starts = run_starts(values % num_shards)
            filters = (
                CountingQuotientFilter.of(shard, bits)
                for shard in np.split(values, starts[1:])
            )
            yield {
                "shard": values[starts] % num_shards,
                "filter": [f.to_bytes() for f in filters],
            }

    def merge_filters(batch: pa.RecordBatch) -> Columns:
        serialized = batch["filter"].to_pylist()
        items = []
        for start, end in pairwise(
            [*run_starts(batch["shard"].to_numpy()), len(serialized)]
        ):
            filters = map(CountingQuotientFilter.from_bytes, serialized[start:end])
            items.append(CountingQuotientFilter.merge(filters, bits).items())
        values, counts = np.concatenate(items, axis=1)
        return {"fingerprint": values[counts > 1], "suspects": counts[counts > 1]}

    # Cap build tasks at the shard count so filters hold many fingerprints even in a huge corpus.
    filters = map_batches(
        fingerprints.coalesce(num_shards), build_filters, "shard bigint, filter binary"
    )
    return map_groups(
        filters, "shard", "filter", merge_filters, "fingerprint bigint, suspects bigint"
    )


def _verify(candidates: DataFrame) -> DataFrame:
    """Confirm duplicates by grouping on the text bytes, first within salt buckets and then across.

    Document ids stay in their salt bucket, so no single task collects all the ids of a large group.
    """
    num_buckets = num_salt_buckets(candidates.sparkSession, col("suspects"))
    content = col("text").cast("binary").alias("content")
    salted_groups = materialize(
        candidates.groupBy(
            "fingerprint", pmod(xxhash64("doc_id"), num_buckets), content
        ).agg(
            collect_list("doc_id").alias("ids"),
            F.max("doc_id").alias("last"),
            count("*").alias("copies"),
        )
    )
    text_window = Window.partitionBy("fingerprint", "content")
    group_stats = salted_groups.select(
        "last",
        F.max("last").over(text_window).alias("keep_id"),
        F.sum("copies").over(text_window).alias("group_size"),
    )
    duplicates = salted_groups.select("last", "ids").join(
        group_stats.where("group_size > 1"), "last"
    )
    return duplicates.select(explode("ids").alias("doc_id"), "keep_id", "group_size")
