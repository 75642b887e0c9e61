"""Shared helpers to clean, join and sample document tables and collect size-bounded subsets."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    floor,
    lit,
    log2,
    max_by,
    sqrt,
    when,
    xxhash64,
)

from dimledger import settings
from dimledger.functions.columns import quoted_col, struct_of, exclude_names
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.operators.skew import Lookup

# Groups of duplicates, windows or candidates with more rows than this are salted across tasks.
GROUP_ROWS = settings.Setting("spark.dimledger.llm.groupRows", 1000)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ``doc_id`` are dropped because no result could reference them. Among
    duplicates, the row whose text sorts last is kept; the other columns break ties.
    """
    docs = docs.where(quoted_col("doc_id").isNotNull())
    duplicate_ids = (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return docs
    duplicate_docs, unique_docs = Lookup(duplicate_ids, ["doc_id"]).split(docs)
    sort_columns = ["text", *exclude_names(docs.columns, ["doc_id", "text"])]
    sort_key = array(*[quoted_col(name).cast("string") for name in sort_columns])
    deduplicated = duplicate_docs.groupBy("doc_id").agg(
        max_by(struct_of(docs.columns), sort_key).alias("row")
    )
    return deduplicated.select("row.*").unionByName(unique_docs)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null text as an empty string."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        quoted_col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
    )


def text_or_empty() -> Column:
    """Cast the ``text`` column to string, replacing null with an empty string."""
    return coalesce(quoted_col("text").cast("string"), lit(""))


def join_by_id(df: DataFrame, right: DataFrame | Lookup, how: str) -> DataFrame:
    """Join to a table with one row per ``doc_id``, broadcasting it if it is small enough."""
    lookup = right if isinstance(right, Lookup) else Lookup(right, ["doc_id"])
    return lookup.join_even(df, how)


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and drop the documents in ``excluded``, preserving all columns."""
    remaining_docs = join_by_id(
        deduplicate_by_id(docs), excluded.select("doc_id"), "left_anti"
    )
    return remaining_docs.select([quoted_col(name) for name in docs.columns])


def num_salt_buckets(spark: SparkSession, row_count: Column) -> Column:
    """Return the number of salt buckets for a group of ``row_count`` rows.

    The square root keeps both stages small: processing each bucket and merging the partial results.
    """
    return (
        when(row_count > GROUP_ROWS.get(spark), ceil(sqrt(row_count)))
        .otherwise(1)
        .cast("int")
    )


def collect_most_frequent(counts: DataFrame, count: str) -> pa.Table:
    """Collect the rows with the highest ``count``, up to half the broadcast size limit."""
    remaining_bytes = settings.BROADCAST_BYTES.get(counts.sparkSession) // 2
    log2_bucket = floor(log2(count))
    # Collects only one row per power of two.
    bucket_sizes = (
        counts.groupBy(log2_bucket)
        .agg(F.sum(estimate_row_bytes(counts.schema)))
        .collect()
    )
    min_bucket = 64
    for bucket, size_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            break
        min_bucket = bucket
    return counts.where(log2_bucket >= min_bucket).toArrow()


def sample_ids(doc_sizes: DataFrame, max_rows: int, max_bytes: int) -> list[int]:
    """Deterministically sample ``doc_id`` values whose total ``n_bytes`` fits in ``max_bytes``."""
    # Prefilter so only about twice the required rows are sorted, regardless of partition count.
    id_hash = xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(doc_sizes.count(), 1)
    candidates = (
        doc_sizes.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    sampled_ids = []
    for doc_id, n_bytes in candidates.select("doc_id", "n_bytes").collect():
        if n_bytes <= max_bytes:
            sampled_ids.append(doc_id)
            max_bytes -= n_bytes
    return sampled_ids


def collect_texts(texts: DataFrame, ids: Sequence[int]) -> pa.Table:
    """Collect the full texts for a sample from ``sample_ids``, sorted by ``doc_id``."""
    ids_df = texts.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64())})
    )
    return (
        texts.join(broadcast(ids_df), "doc_id", "left_semi").toArrow().sort_by("doc_id")
    )
