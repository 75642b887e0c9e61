"""Jobs that run the corpus operators with production settings on the tables in a directory.

Each job takes a session and a directory containing ``documents.parquet`` (``doc_id``, ``text``,
``source``) and, if needed, ``benchmark.parquet`` (``item_id``, ``text``) and ``labels.parquet``
(``doc_id``, ``toxic``). It returns a compact report, with digests in place of texts or ids. Reports
expressible in plain SQL are tested against a DuckDB reference query in ``sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    trim,
    when,
)

from dimledger.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_counts,
    toxicity,
)
from dimledger.llm.corpus import join_by_id, select_texts
from dimledger.llm.vocabulary import tokenizer_file
from dimledger.sources.catalog import read_with_file_schema

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document-item pairs where the document has 80% or more of the item's 5-word shingles."""
    benchmark = read_with_file_schema(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, and the location of each secret.

    ``spans`` lists all secrets as ``kind:start:end``, sorted by start and then kind. ``base_sha256``
    hashes the list of pattern-based matches, which does not depend on the rest of the corpus.
    """
    docs = read_documents(spark, data_dir)
    kinds = list(secret_scan.KINDS)
    span = struct(
        "start",
        array_position(lit(kinds), col("kind")).alias("rank"),
        concat_ws(":", "kind", "start", "end").alias("name"),
    )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["name"], ",")

    def count_secrets(kind: str) -> Column:
        return count_if(col("kind") == kind).alias(f"n_{kind}")

    findings = (
        select_texts(docs)
        .select("doc_id")
        .join(secret_scan.find_secrets(docs), "doc_id", "left")
    )
    return findings.groupBy("doc_id").agg(
        count_secrets("assign"),
        count_secrets("access"),
        count_secrets("hex"),
        sha2(format_spans(when(col("kind") != "random", span)), 256).alias(
            "base_sha256"
        ),
        format_spans(when(col("kind").isNotNull(), span)).alias("spans"),
        count_secrets("random"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one exact deduplication keeps: the largest id with the same text."""
    docs = read_documents(spark, data_dir)
    digests = select_texts(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return join_by_id(digests, exact_dedup.find_exact_duplicates(docs), "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 50-word passages seen in an earlier document.

    ``kept_sha256`` is the hash of the remaining words, joined by single spaces.
    """
    cleaned = substring_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir), window=50
    )
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each chunk's position in the training sequences; see ``build_packing_report``."""
    return build_packing_report(read_documents(spark, data_dir), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the ``held_out`` third are not used in training."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_toxicity(docs, build_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the 512-token limit."""
    path = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(read_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained only on heuristics, and add a ``keep`` flag."""
    docs = read_documents(spark, data_dir)
    scores = quality.score_quality(docs, quality.train_quality(docs))
    return scores.withColumn("keep", col("score") >= QUALITY_THRESHOLD)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.cluster_near_duplicates(
        read_documents(spark, data_dir), threshold=0.8, width=5
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in over 1% of a source's documents and in at least five of them."""
    docs = read_documents(spark, data_dir)
    docs = docs.select("doc_id", "source", "text", length("text").alias("chars_before"))
    chars_removed = coalesce(col("chars_before") - length("text"), lit(0)).cast(
        "bigint"
    )
    return line_dedup.remove_boilerplate(docs, host="source").select(
        "doc_id", "source", "text", chars_removed.alias("chars_removed")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_file_schema(spark, data_dir, "documents")


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences; return a row per chunk with a token id checksum."""
    path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.chunk_documents(docs, path, SEQUENCE_TOKENS, end_id=0)
    with_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_chunks_to_sequences(with_checksums, SEQUENCE_TOKENS)


def build_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel | None:
    """Train a toxicity model on the labelled documents in ``data_dir``, except the holdout third."""
    labels = read_with_file_schema(spark, data_dir, "labels").where(~_is_holdout())
    return toxicity.train_toxicity(read_documents(spark, data_dir), labels)


def get_expected_sql(name: str) -> str | None:
    """Return the DuckDB reference query for job ``name``, or ``None`` if it has none."""
    file = resources.files(__package__) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
