"""Cluster near-duplicate documents with an exact Jaccard self-join on their word shingle sets.

The join generates candidate pairs from R-trees of count vectors (see ``count_tree``) and verifies
them against the full sets. A corpus does not fit in one tree, so the work is partitioned into
tiles:

1. Deduplicate documents with identical sets, keeping one representative.
2. Block by prefix. Shingles are sorted in a global order, most frequent last. Two similar sets must
   share several prefix shingles, so the documents that share one form a block, and every match lies
   within a block. Documents that only share a few incidental phrases are filtered out.
3. Split blocks into tiles of bounded size, with one tree per tile. Verify only each document's top
   candidates first, which already connects nearly all of any large cluster.
4. Exhaustively search and verify the remaining cross-component pairs in each block. Pairs within a
   component cannot change the result and are never generated, so the cost of a near-duplicate
   cluster is linear in its size.

Rows are deduplicated by ``doc_id`` and null ids are dropped (see ``deduplicate_by_id``). Texts are
never truncated, extra columns cause no name collisions, and empty input yields an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from dimledger import settings
from dimledger.llm import tile_search
from dimledger.llm.arrays import HashIndex, RaggedArray
from dimledger.llm.components import connected_components
from dimledger.llm.corpus import (
    drop_documents,
    join_by_id,
    collect_most_frequent,
    num_salt_buckets,
    select_texts,
)
from dimledger.llm.count_tree import count_vector, meets_jaccard_threshold
from dimledger.llm.tasks import Columns, map_groups, map_texts
from dimledger.llm.words import Words
from dimledger.operators.skew import SkewJoin, Lookup
from dimledger.session import materialize, materialize_and_measure

# Initial cap on the candidate pairs a tile emits for any two components. If the candidates were
# truncated and the components remain disconnected, a final search emits all of them.
_BRIDGES = 32

# A prefix has one more shingle than a matching set may lack, plus one extra (a witness) per this
# many shingles of required overlap. Each witness raises the required prefix overlap by one.
_SHARED_PER_WITNESS = 16

# A shingle's sort key has its hash in this many low bits and its frequency's bit length above them.
_HASH_BITS = 57


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, tile_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    A document's set holds the 64-bit hashes of its distinct ``width``-word shingles, after splitting
    on whitespace and lowercasing ASCII letters. A shorter text forms a single shingle. A null or
    blank text has an empty set and matches nothing. Two documents match if their Jaccard similarity
    is at least ``threshold``, and ``component_id`` is the smallest ``doc_id`` in the resulting
    connected component.

    Args:
        tile_size: Approximate number of documents per tree. Does not affect the result.
    """
    join = _SelfJoin(docs, threshold, width, tile_size)
    components = join.components()
    leader_labels = Lookup(
        components.rows.toDF("leader", "component_id"), ["leader"], components.bytes
    )
    duplicate_labels = leader_labels.join(join.copies.rows, "left")
    duplicate_labels = duplicate_labels.select(
        "doc_id", coalesce("component_id", "leader")
    )
    size_bytes = components.bytes + join.copies.bytes
    labels = Lookup(components.rows.union(duplicate_labels), ["doc_id"], size_bytes)
    return join_by_id(join.sizes, labels, "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, tile_size: int = 256
) -> DataFrame:
    """Return the edges behind ``cluster_near_duplicates``: ids ``low``, ``high`` and ``jaccard``.

    Documents with identical sets are paired only with the smallest id among them, which represents
    them in all other pairs. The output can still be quadratic in the size of a cluster.
    """
    join = _SelfJoin(docs, threshold, width, tile_size)
    return join.links().union(join.copies.rows.select("leader", "doc_id", lit(1.0)))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all columns."""
    return drop_documents(
        docs, cluster_near_duplicates(docs, **options).where("doc_id != component_id")
    )


def _shingle_sets(batch: pa.RecordBatch, width: int) -> RaggedArray:
    return Words.split(batch["text"], lower=True).shingle_sets(width)


def _compute_shingle_stats(texts: DataFrame, width: int) -> tuple[DataFrame, pa.Table]:
    """Return each document's set size and digest, and a bounded table of the most frequent shingles.

    A shingle is counted only in batches where it occurs in multiple distinct sets. The counts are
    used only for ordering and load balancing: the join is exact under any shingle order.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> Columns:
        sets = _shingle_sets(batch, width)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        distinct_rows = np.array(
            list({digest: row for row, digest in enumerate(digests)}.values())
        )
        shingles, counts = np.unique(
            sets.take(distinct_rows).values, return_counts=True
        )
        return {
            "doc_id": [batch["doc_id"].to_numpy()],
            "n_shingles": [sets.lengths],
            "digest": [digests],
            "shingle": [shingles[counts > 1]],
            "uses": [counts[counts > 1]],
        }

    schema = (
        "doc_id array<bigint>, n_shingles array<bigint>, digest array<binary>, "
        "shingle array<bigint>, uses array<bigint>"
    )
    batch_stats = materialize(map_texts(texts, compute_batch_stats, schema))
    by_shingle = batch_stats.select(inline(arrays_zip("shingle", "uses"))).groupBy(
        "shingle"
    )
    frequent_shingles = collect_most_frequent(
        materialize(by_shingle.agg(F.sum("uses").alias("uses"))), "uses"
    )
    set_stats = batch_stats.select(inline(arrays_zip("doc_id", "n_shingles", "digest")))
    return set_stats, frequent_shingles.sort_by("shingle")


def _find_duplicate_sets(set_stats: DataFrame) -> DataFrame:
    """Map each document with a duplicate set to its ``leader``, the smallest id with that set."""
    leaders = (
        set_stats.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    members = Lookup(leaders, ["digest"]).join(set_stats, "inner")
    return members.where("doc_id != leader").select("doc_id", "leader")


class _SelfJoin:
    """Jaccard similarity self-join over documents with distinct shingle sets.

    Attributes:
        sizes: ``doc_id`` and ``n_shingles`` of every document.
        copies: Duplicates excluded from the join because their ``leader`` has the same set.
    """

    def __init__(
        self, docs: DataFrame, threshold: float, width: int, tile_size: int
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.texts = select_texts(docs)
        self.width = width
        self.tile_size = tile_size
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.sizes, frequent_shingles = _compute_shingle_stats(self.texts, width)
        self.copies = Lookup(_find_duplicate_sets(self.sizes), ["doc_id"])
        signatures = materialize(
            join_by_id(self._signatures(frequent_shingles), self.copies, "left_anti")
        )
        self.vectors = signatures.select("doc_id", "vector")
        blocks = _prune_salted_blocks(materialize(self._blocks(signatures)))
        self.blocks, metrics = materialize_and_measure(
            blocks, divided=count_if("divided")
        )
        self.has_huge_blocks = metrics["divided"] > settings.HOT_KEY_ROWS.get(
            docs.sparkSession
        )

    def links(self) -> DataFrame:
        """Return all similar pairs by treating each document as its own component."""
        empty_labels = Lookup(
            self.copies.rows.toDF("doc_id", "component_id").limit(0), ["doc_id"], 0
        )
        candidates = self._search(
            self._tiles_across(self.blocks, empty_labels), tile_search.every_pair
        )
        pairs = candidates.select("low", "high").distinct()
        pairs, metrics = materialize_and_measure(pairs, pairs=F.count("*"))
        return self._verify(pairs, metrics["pairs"], _paired_ids_lookup(pairs))

    def components(self) -> Lookup:
        """Return ``doc_id`` and ``component_id`` for documents connected to a smaller id."""
        initial_candidates = materialize(
            self._search(self._first_tiles(), tile_search.best_partners)
        )
        checked_pairs, metrics = materialize_and_measure(
            _select_best_pairs(initial_candidates), pairs=F.count("*")
        )
        paired_ids = _paired_ids_lookup(checked_pairs)
        labels = connected_components(
            self._verify(checked_pairs, metrics["pairs"], paired_ids).drop("jaccard")
        )
        # A document with no candidate pair so far can only have a match in a multi-tile block.
        pending_blocks = join_by_id(self.blocks, paired_ids, "left").where(
            "divided OR crowded AND paired"
        )
        select_bridges = partial(
            tile_search.best_bridges, count=min(_BRIDGES, self.tile_size // 8 + 1)
        )
        if self.has_huge_blocks:
            # Merge early: every document still disconnected below has to probe its whole block.
            labels, checked_pairs = self._link(
                initial_candidates, labels, checked_pairs
            )
        for choice in (select_bridges, tile_search.every_pair):
            candidates, metrics = materialize_and_measure(
                self._search(self._tiles_across(pending_blocks, labels), choice),
                incomplete=count_if(~col("complete")),
            )
            labels, checked_pairs = self._link(
                candidates.union(initial_candidates), labels, checked_pairs
            )
            if (
                not metrics["incomplete"]
                or not _cross_component_pairs(
                    candidates.where("NOT complete"), labels
                ).count()
            ):
                break
        return labels

    def _link(
        self, pairs: DataFrame, labels: Lookup, checked_pairs: DataFrame
    ) -> tuple[Lookup, DataFrame]:
        """Verify new cross-component ``pairs``; return the updated labels and all checked pairs."""
        pairs = _cross_component_pairs(pairs.select("low", "high"), labels).join(
            checked_pairs, checked_pairs.columns, "left_anti"
        )
        pairs, metrics = materialize_and_measure(pairs.distinct(), pairs=F.count("*"))
        if not metrics["pairs"]:
            return labels, checked_pairs
        edges = self._verify(pairs, metrics["pairs"], _paired_ids_lookup(pairs)).select(
            "low_label", "high_label"
        )
        return _merge_component_labels(
            labels, connected_components(edges)
        ), checked_pairs.union(pairs[checked_pairs.columns])

    def _signatures(self, frequent_shingles: pa.Table) -> DataFrame:
        """Compute each set's size, count vector, and the prefix that any match must overlap."""
        width, (numerator, denominator) = self.width, self.threshold.as_integer_ratio()
        freq_buckets = np.frexp(frequent_shingles["uses"].to_numpy())[1].astype(
            np.int64
        )
        broadcast_order = self.texts.sparkSession.sparkContext.broadcast(
            (
                HashIndex(frequent_shingles["shingle"].to_numpy()),
                freq_buckets << _HASH_BITS,
            )
        )

        def compute_signatures(batch: pa.RecordBatch) -> Columns:
            (index, freq_bits), sets = broadcast_order.value, _shingle_sets(
                batch, width
            )
            tokens = sets.values & ((1 << _HASH_BITS) - 1)
            sizes = sets.lengths
            matched, positions = index.find(sets.values)
            tokens[matched] |= freq_bits[positions]
            max_missing = sizes * (denominator - numerator) // denominator
            min_overlap = sizes * numerator // denominator
            prefix_lengths = np.minimum(
                sizes, max_missing + 1 + min_overlap // _SHARED_PER_WITNESS
            )
            return {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "vector": [count_vector(shingles) for shingles in sets],
                "prefix": RaggedArray(tokens, sets.offsets)
                .sorted()
                .heads(prefix_lengths)
                .to_arrow(),
            }

        schema = "doc_id bigint, size bigint, vector binary, prefix array<bigint>"
        return map_texts(self.texts, compute_signatures, schema)

    def _blocks(self, signatures: DataFrame) -> DataFrame:
        """Return one row per block and member, with the member's tile assignment.

        Each match is attributed to the first token its two sets share. They share nothing before
        that token, which caps the matching set's size at the member's ``reach``, and they must share
        further tokens after it (the witnesses). The first search may miss pairs in a block that is
        ``divided`` into several tiles, and may truncate the candidates of one that is ``crowded``.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        approx_frequency = F.pow(lit(2), shiftright("token", _HASH_BITS))
        salt_buckets = num_salt_buckets(signatures.sparkSession, approx_frequency)
        block_window = Window.partitionBy("token", "slice")
        member_count = F.count("*").over(block_window)
        is_salted = salt_buckets > 1
        position = (
            row_number().over(block_window.orderBy(xxhash64("doc_id"), "doc_id")) - 1
        )
        remaining_tokens = (
            row_number().over(Window.partitionBy("doc_id").orderBy(desc("place"))) - 1
        )
        min_match_size = f"(size * {numerator} div {denominator})"
        min_witnesses = expr(
            f"{min_match_size} * {numerator} div {denominator} div {_SHARED_PER_WITNESS}"
        )
        return (
            signatures.select(
                "doc_id", "size", posexplode("prefix").alias("place", "token")
            )
            .withColumn("slice", pmod(F.hash("doc_id", "token"), salt_buckets))
            .withColumn("shared", is_salted | (member_count > 1))
            .where("shared")
            .withColumn("later", remaining_tokens)
            .withColumn(
                "reach",
                expr(
                    f"(size - place) * {numerator + denominator} div {numerator} - size"
                ),
            )
            .where((col("later") >= min_witnesses) & expr(f"reach >= {min_match_size}"))
            .withColumn("least_size", F.min("size").over(block_window))
            .withColumn("most_reach", F.max("reach").over(block_window))
            .where(is_salted | _passes_size_filter())
            .withColumn("members", member_count)
            .where(is_salted | (col("members") > 1))
            .select(
                "token",
                "doc_id",
                "size",
                "reach",
                struct("slice", floor(position / self.tile_size)).alias("tile"),
                (is_salted | (col("members") > self.tile_size)).alias("divided"),
                (col("members") > tile_search.MAX_CANDIDATES_PER_DOC + 1).alias(
                    "crowded"
                ),
            )
        )

    def _first_tiles(self) -> DataFrame:
        """Assign each block member to one first-pass tile, on both the probe and index sides.

        Near-duplicates are often similar to their original but not to one another, so the member
        with the fewest rare shingles is also replicated to every tile of a multi-tile block.
        """
        pivot = F.max(struct(expr("reach / size").alias("room"), "doc_id")).alias(
            "centre"
        )
        tiles = self.blocks.where("divided").groupBy("token", "tile").agg(pivot)
        block_pivots = tiles.groupBy("token").agg(
            F.max("centre")["doc_id"].alias("doc_id")
        )
        replicated_pivots = tiles.select("token", "tile").join(block_pivots, "token")
        search_columns = {
            "label": col("doc_id"),
            "probes": lit(True),
            "indexed": lit(True),
        }
        return (
            self.blocks.select(replicated_pivots.columns)
            .union(replicated_pivots)
            .withColumns(search_columns)
        )

    def _tiles_across(self, blocks: DataFrame, labels: Lookup) -> DataFrame:
        """Build tiles that cover every possible cross-component match within a block.

        The smaller set of a match always has ``reach >= size``, so only such sets are indexed. The
        block's largest component probes the indexed members of the other components, which in turn
        probe all indexed members. Each search is a grid of tiles, with the probe side partitioned
        by row and the index side by column.
        """
        members = join_by_id(blocks, labels, "left").withColumns(
            {
                "label": coalesce("component_id", "doc_id"),
                "small": expr("reach >= size"),
            }
        )
        component_counts = members.groupBy("token", "label").agg(
            F.count("*").alias("all"), count_if("small").alias("small")
        )
        multi_component_blocks = (
            component_counts.groupBy("token")
            .agg(
                F.max(struct("all", "small", "label")).alias("main"),
                struct(F.sum("all").alias("all"), F.sum("small").alias("small")).alias(
                    "total"
                ),
            )
            .where("total.all > main.all AND total.small > 0")
        )
        members = Lookup(multi_component_blocks, ["token"]).join(members, "inner")

        outside_main = col("label") != col("main.label")
        is_indexable = col("small")
        grids = [
            (outside_main, "total.all - main.all", is_indexable, "total.small"),
            (
                ~outside_main,
                "main.all",
                is_indexable & outside_main,
                "total.small - main.small",
            ),
        ]
        assignments = [
            tiles
            for grid_id, grid in enumerate(grids)
            for tiles in self._seats(grid_id, *grid)
        ]
        return members.select("token", "doc_id", "label", inline(concat(*assignments)))

    def _seats(
        self,
        grid_id: int,
        is_probe: Column,
        n_probes: str,
        is_indexed: Column,
        n_indexed: str,
    ) -> Iterator[Column]:
        """Yield a member's tile assignments: a grid row if it probes, then a column if indexed."""
        n_rows, n_columns = (
            ceil(expr(count) / self.tile_size) for count in (n_probes, n_indexed)
        )
        doc_hash = xxhash64("doc_id")

        def build_assignment(row: Column, column: Column, as_probe: bool) -> Column:
            tile = array(lit(grid_id), row, column).alias("tile")
            return struct(
                tile, lit(as_probe).alias("probes"), lit(not as_probe).alias("indexed")
            )

        probe_tiles = transform(
            sequence(lit(0), n_columns - 1),
            lambda n: build_assignment(pmod(doc_hash, n_rows), n, True),
        )
        index_tiles = transform(
            sequence(lit(0), n_rows - 1),
            lambda n: build_assignment(n, pmod(doc_hash, n_columns), False),
        )
        yield when(is_probe & (n_columns > 0), probe_tiles).otherwise(array())
        yield when(is_indexed, index_tiles).otherwise(array())

    def _search(
        self, assignments: DataFrame, choice: tile_search.PairSelector
    ) -> DataFrame:
        """Search the R-trees for candidate pairs, deduplicating tiles with identical members."""
        member = struct("doc_id", "label", "probes", "indexed")
        tiles = (
            assignments.groupBy("token", "tile")
            .agg(sort_array(collect_set(member)).alias("members"))
            .select("members")
            .distinct()
            .select(xxhash64("members").alias("tile"), inline("members"))
        )
        search = partial(
            tile_search.search_tiles, threshold=self.threshold, choice=choice
        )
        members = tiles.join(self.vectors, "doc_id")
        return map_groups(members, "tile", "vector", search, tile_search.PAIR_SCHEMA)

    def _verify(self, pairs: DataFrame, count: int, paired_ids: Lookup) -> DataFrame:
        """Compute exact ``jaccard`` for the ``count`` pairs and keep those meeting the threshold."""
        width = self.width

        def compute_shingle_sets(batch: pa.RecordBatch) -> Columns:
            return {
                "doc_id": batch["doc_id"],
                "set": _shingle_sets(batch, width).to_arrow(),
            }

        candidate_texts = join_by_id(self.texts, paired_ids, "left_semi")
        sets = map_texts(
            candidate_texts, compute_shingle_sets, "doc_id bigint, set array<bigint>"
        )
        joined = pairs
        may_be_skewed = count > settings.HOT_KEY_ROWS.get(pairs.sparkSession)
        for id_col in ("high", "low"):
            join = (
                SkewJoin.salted(pairs, [id_col])
                if may_be_skewed
                else SkewJoin([id_col])
            )
            joined = join(
                joined, sets.toDF(id_col, f"{id_col}_set").hint("merge"), "inner"
            )
        overlap = size(array_intersect("low_set", "high_set")).cast("bigint")
        total_size = size("low_set").cast("bigint") + size("high_set")
        matches = joined.where(
            meets_jaccard_threshold(overlap, total_size, self.threshold)
        )
        return matches.select(
            *pairs.columns, (overlap / (total_size - overlap)).alias("jaccard")
        )


def _paired_ids_lookup(pairs: DataFrame) -> Lookup:
    ids = pairs.select(explode(array("low", "high")).alias("doc_id")).distinct()
    return Lookup(ids.withColumn("paired", lit(True)), ["doc_id"])


def _prune_salted_blocks(blocks: DataFrame) -> DataFrame:
    """Drop members of multi-tile blocks that fail the size filter against the whole block."""
    multi_tile_blocks = blocks.where("divided").groupBy("token")
    bounds = multi_tile_blocks.agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    with_bounds = Lookup(bounds, ["token"]).join(blocks, "left")
    return with_bounds.where(~col("divided") | _passes_size_filter()).select(
        blocks.columns
    )


def _passes_size_filter() -> Column:
    return expr("reach >= least_size AND size <= most_reach")


def _select_best_pairs(pairs: DataFrame) -> DataFrame:
    """Select each document's top candidate among smaller ids and its top among larger ids."""
    endpoints = pairs.select(
        "*", posexplode(array("low", "high")).alias("side", "doc_id")
    )
    best = endpoints.groupBy("side", "doc_id").agg(
        F.max(struct("bound", "low", "high")).alias("best")
    )
    return best.select("best.low", "best.high").distinct()


def _cross_component_pairs(pairs: DataFrame, labels: Lookup) -> DataFrame:
    """Return the pairs that span two components, with both component labels added."""
    labelled = pairs
    for id_col in ("low", "high"):
        label_col = f"{id_col}_label"
        join = SkewJoin.choose(pairs, [id_col], labels.bytes)
        labelled = join(labelled, labels.rows.toDF(id_col, label_col), "left")
        labelled = labelled.withColumn(label_col, coalesce(label_col, id_col))
    return labelled.where("low_label != high_label")


def _merge_component_labels(labels: Lookup, merges: Lookup) -> Lookup:
    """Return the document labels after applying the component ``merges``."""
    label_mapping = Lookup(
        merges.rows.toDF("component_id", "into"), ["component_id"], merges.bytes
    )
    relabelled = label_mapping.join(labels.rows, "left")
    relabelled = relabelled.select(
        "doc_id", coalesce("into", "component_id").alias("component_id")
    )
    return Lookup(relabelled.union(merges.rows), ["doc_id"])
