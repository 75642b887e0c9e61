"""Remove substrings that also occur in an earlier document, using super-k-mer partitioning.

A window's minimiser is the smallest hash of the shorter word n-grams it contains. Identical windows
have the same minimiser, as do most adjacent windows. Consecutive windows with the same minimiser
are shuffled to its bucket as one string (a super-k-mer), so each word is sent three or four times
instead of once per window that covers it. Each bucket sorts its windows by content to count them
exactly; hashes are used only for partitioning.

Two optimisations limit shuffle size and skew:

- Minimisers are counted first, and text whose minimiser occurs in only one document is never sent
  to a bucket.
- Buckets for very common spans are salted into slices. Each slice forwards only its earliest copy
  of each window, and these are compared across slices using the window text as the key.

Rows are deduplicated by ``doc_id`` and null IDs are dropped (see ``deduplicate_by_id``). Texts are
never truncated, extra columns cause no name collisions, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    inline,
    pmod,
    struct,
    when,
    xxhash64,
)

from dimledger.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_lengths,
    run_starts,
)
from dimledger.llm.corpus import num_salt_buckets, select_texts
from dimledger.llm.tasks import Columns, map_groups, map_texts
from dimledger.llm.words import WHITE_SPACE, Words, to_byte_buffer
from dimledger.operators.skew import Lookup
from dimledger.session import materialize

# Cap the windows per super-k-mer, since repetitive text can have the same minimiser throughout.
_MAX_WINDOWS = 256

_SUPER_KMER_SCHEMA = (
    "doc_id bigint, minimiser array<bigint>, start array<int>, windows array<int>"
)
_PACKED_SCHEMA = "bucket bigint, sliced boolean, doc_id bigint, start int, words binary"
_DUPLICATE_WINDOW_SCHEMA = (
    "doc_id bigint, starts array<int>, windows int, undecided binary"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a lower ``doc_id``.

    A window is ``window`` consecutive words, split on whitespace and compared without
    normalisation. Duplicates are detected on the original input, and repeats within a document are
    kept. Texts shorter than one window are unchanged; null texts become empty strings.

    Returns:
        One row per document: ``doc_id``, the remaining ``text`` with its original whitespace,
        ``n_words``, ``n_removed``, and the ``removed`` spans as zero-based word offsets ``start``
        (inclusive) and ``end`` (exclusive).
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    texts = select_texts(docs)
    shared_super_kmers = _find_shared_super_kmers(texts, window)
    # Repartition once so that both joins below reuse the same shuffle.
    texts_by_id = texts.repartition("doc_id")
    routes = shared_super_kmers.groupBy("doc_id").agg(
        collect_list(struct("bucket", "sliced", "start", "windows")).alias("routes")
    )
    packed = map_texts(
        texts_by_id.join(routes, "doc_id"),
        partial(_pack_super_kmers, window=window),
        _PACKED_SCHEMA,
    )
    candidates = map_groups(
        packed,
        "bucket",
        "words",
        partial(_find_duplicate_windows, window=window),
        _DUPLICATE_WINDOW_SCHEMA,
    )
    duplicates = _resolve_cross_slice_duplicates(candidates).groupBy("doc_id")
    duplicates = duplicates.agg(
        collect_list(struct("start", "windows")).alias("repeats")
    )
    return map_texts(
        texts_by_id.join(duplicates, "doc_id", "left"),
        partial(_remove_windows, window=window),
        "doc_id bigint, text string, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>",
    )


def _find_shared_super_kmers(texts: DataFrame, window: int) -> DataFrame:
    """Find super-k-mers whose minimiser occurs in multiple documents and assign their buckets."""
    per_doc = materialize(
        map_texts(
            texts, partial(_extract_super_kmers, window=window), _SUPER_KMER_SCHEMA
        )
    )
    super_kmers = per_doc.select(
        "doc_id", inline(arrays_zip("minimiser", "start", "windows"))
    )
    minimisers = (
        super_kmers.groupBy("minimiser")
        .agg(
            count("*").alias("strings"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        .where("shared")
        .select(
            "minimiser",
            num_salt_buckets(texts.sparkSession, col("strings")).alias("slices"),
        )
    )
    salt = pmod(xxhash64("doc_id", "start"), col("slices"))
    return (
        Lookup(minimisers, ["minimiser"])
        .join(super_kmers, "inner")
        .withColumns(
            {"bucket": xxhash64("minimiser", salt), "sliced": col("slices") > 1}
        )
    )


def _extract_super_kmers(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words.split(batch["text"])
    # Shorter n-grams give longer super-k-mers, but make every common phrase a shared minimiser.
    ngram_size = max(1, window // 3)
    min_hashes = words.run_hashes(ngram_size)
    covered = ngram_size
    while covered < window:
        step = min(covered - ngram_size + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step

    window_counts = np.maximum(words.counts - window + 1, 0)
    doc_idx = parent_indices(window_counts)
    start = concat_ranges(0, window_counts)
    minimiser = min_hashes[words.offsets[doc_idx] + start]
    first_windows = run_starts(minimiser, doc_idx, start // _MAX_WINDOWS)
    offsets = np.searchsorted(first_windows, lengths_to_offsets(window_counts))
    list_columns = {
        "minimiser": minimiser[first_windows],
        "start": start[first_windows],
        "windows": run_lengths(first_windows, len(start)),
    }
    return {"doc_id": batch["doc_id"]} | {
        name: RaggedArray(values, offsets).to_arrow()
        for name, values in list_columns.items()
    }


def _pack_super_kmers(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words.split(batch["text"])
    routes = batch["routes"].flatten()
    doc_idx = batch["routes"].value_parent_indices().to_numpy()
    start = words.offsets[doc_idx] + routes.field("start").to_numpy()
    end = start + routes.field("windows").to_numpy() + window - 1
    return {
        "bucket": routes.field("bucket"),
        "sliced": routes.field("sliced"),
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": routes.field("start"),
        "words": _extract_spans(words, start, end),
    }


def _find_duplicate_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Sort the windows in a batch of buckets and return those also seen under a lower ``doc_id``.

    For salted buckets, the earliest copies are also returned, with their text in ``undecided``.
    """
    words = Words.split(batch["words"])
    window_counts = words.counts - window + 1
    row_idx = parent_indices(window_counts)
    first_word = concat_ranges(words.offsets[:-1], window_counts)
    doc_id = batch["doc_id"].to_numpy()[row_idx]
    start = concat_ranges(batch["start"].to_numpy(), window_counts)

    codes = np.lib.stride_tricks.sliding_window_view(words.encode()[0], window)[
        first_word
    ]
    order = np.argsort(codes.view(f"V{codes.itemsize * window}").ravel(), kind="stable")
    # Group within each bucket so that task retries give the same output regardless of batching.
    codes = codes[order]
    bucket = batch["bucket"].to_numpy()[row_idx[order]]
    is_group_start = np.append(
        True, (codes[1:] != codes[:-1]).any(axis=1) | (bucket[1:] != bucket[:-1])
    )
    group_id = np.empty_like(order)
    group_id[order] = np.cumsum(is_group_start) - 1
    is_duplicate = (
        doc_id
        > np.minimum.reduceat(doc_id[order], np.flatnonzero(is_group_start))[group_id]
    )

    duplicates = np.flatnonzero(is_duplicate)
    span_starts = run_starts(
        row_idx[duplicates], duplicates - np.arange(len(duplicates))
    )
    is_undecided = (
        ~is_duplicate & batch["sliced"].to_numpy(zero_copy_only=False)[row_idx]
    )
    undecided = order[is_undecided[order]]
    group_starts = run_starts(group_id[undecided])
    representatives = undecided[group_starts]
    window_texts = _extract_spans(
        words, first_word[representatives], first_word[representatives] + window
    )
    list_lengths = np.append(
        np.ones_like(span_starts), run_lengths(group_starts, len(undecided))
    )
    starts = start[np.append(duplicates[span_starts], undecided)]
    return {
        "doc_id": doc_id[np.append(duplicates[span_starts], representatives)],
        "starts": RaggedArray(starts, lengths_to_offsets(list_lengths)).to_arrow(),
        "windows": np.append(
            run_lengths(span_starts, len(duplicates)), np.ones_like(group_starts)
        ),
        "undecided": [None] * len(span_starts)
        + [b" ".join(text.split()) for text in window_texts],
    }


def _resolve_cross_slice_duplicates(candidates: DataFrame) -> DataFrame:
    """Return confirmed duplicates plus undecided windows with an earlier copy in another slice.

    Each slice contributes only one row per distinct undecided window.
    """
    is_confirmed = col("undecided").isNull()
    window_spec = Window.partitionBy("undecided", when(is_confirmed, col("doc_id")))
    return (
        candidates.withColumn("earliest", F.min("doc_id").over(window_spec))
        .where(is_confirmed | (col("doc_id") > col("earliest")))
        .select("doc_id", explode("starts").alias("start"), "windows")
    )


def _remove_windows(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words.split(batch["text"])
    duplicates = batch["repeats"].flatten()
    doc_idx = batch["repeats"].value_parent_indices().to_numpy()
    start = words.offsets[doc_idx] + duplicates.field("start").to_numpy()
    end = start + duplicates.field("windows").to_numpy() + window - 1

    # Merge overlapping or adjacent spans.
    order = np.argsort(start)
    doc_idx = doc_idx[order]
    start = start[order]
    end = np.maximum.accumulate(end[order])
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = (start[1:] > end[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_new_span]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]

    # Remove each span together with its trailing whitespace.
    bounds = to_byte_buffer(batch["text"])[1]
    texts = batch["text"].cast(pa.binary()).to_pylist()
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], bounds[doc_idx + 1]
    )
    offsets = np.searchsorted(doc_idx, np.arange(batch.num_rows + 1))
    for row in np.unique(doc_idx):
        doc_slice = slice(offsets[row], offsets[row + 1])
        keep_ranges = zip(
            [bounds[row], *byte_ends[doc_slice]],
            [*words.starts[start[doc_slice]], bounds[row + 1]],
        )
        parts = [
            words.data[byte_start:byte_end] for byte_start, byte_end in keep_ranges
        ]
        texts[row] = (
            b"".join(parts) if parts[-1] else b"".join(parts).rstrip(WHITE_SPACE)
        )

    spans = [start - words.offsets[doc_idx], end - words.offsets[doc_idx]]
    removed = pa.StructArray.from_arrays(spans, ["start", "end"])
    return {
        "doc_id": batch["doc_id"],
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": RaggedArray(end - start, offsets).sums(),
        "removed": pa.ListArray.from_arrays(offsets.astype(np.int32), removed),
    }


def _extract_spans(words: Words, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    spans = zip(words.starts[start].tolist(), words.ends[end - 1].tolist(), strict=True)
    return [words.data[byte_start:byte_end] for byte_start, byte_end in spans]
