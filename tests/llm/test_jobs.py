"""Tests for the jobs and the pipeline on the sample corpus, edge-case rows and empty tables."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

import corpus_pipeline
from dimledger.llm import jobs, tasks
from dimledger.session import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from tests.llm.test_tokens import encode_texts

TABLES = ("documents", "benchmark", "labels")
JOBS_WITH_SQL = [
    "benchmark_leaks",
    "exact_copies",
    "repeated_passages",
    "near_copy_groups",
    "texts_without_boilerplate",
]
JOBS_WITHOUT_SQL = [
    "secret_report",
    "packed_pieces",
    "toxicity_scores",
    "token_report",
    "quality_scores",
]


@pytest.fixture(scope="module")
def sample(data_root, tmp_path_factory) -> Path:
    """Write the sample corpus plus edge-case texts, in rows whose other columns are null."""
    tables = {
        name: pq.read_table(data_root / "sf0.01" / f"{name}.parquet") for name in TABLES
    }
    edge_cases = pa.table(
        {"doc_id": list(EDGE_CASE_TEXTS), "text": list(EDGE_CASE_TEXTS.values())}
    )
    edge_cases = edge_cases.append_column(CONFLICTING_COLUMNS[0], edge_cases["doc_id"])
    tables["documents"] = pa.concat_tables(
        [tables["documents"], edge_cases], promote_options="default"
    )
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str | None]:
    return texts_in(sample / "documents.parquet")


@pytest.fixture(scope="module")
def empty(sample, tmp_path_factory) -> Path:
    tables = {
        name: pq.read_schema(sample / f"{name}.parquet").empty_table()
        for name in TABLES
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> Path:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


def texts_in(path: Path) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in pq.read_table(path).to_pylist()}


def run_reference_sql(
    name: str, data_dir: Path, stage_path: Path | None = None
) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("benchmark", pq.read_table(data_dir / "benchmark.parquet"))
        connection.register(
            "documents", pq.read_table(stage_path or data_dir / "documents.parquet")
        )
        return connection.sql(jobs.get_expected_sql(name)).to_arrow_table()


def remove_boilerplate_with_sql(
    data_dir: Path, stage_path: Path, temp_path: Path
) -> dict[int, str | None]:
    """Return every text in ``stage_path``, cleaned by running the reference SQL on deduplicated pages."""
    rows = pq.read_table(stage_path).to_pylist()
    unique_pages = {(row["source"], row["text"]): row for row in rows}
    pq.write_table(pa.Table.from_pylist(list(unique_pages.values())), temp_path)
    cleaned_rows = run_reference_sql(
        "texts_without_boilerplate", data_dir, temp_path
    ).to_pylist()
    cleaned_texts = {row["doc_id"]: row["text"] for row in cleaned_rows}
    return {
        row["doc_id"]: cleaned_texts[unique_pages[row["source"], row["text"]]["doc_id"]]
        for row in rows
    }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample, name):
    result_df = getattr(jobs, name)(spark, str(sample))
    expected = run_reference_sql(name, sample)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected.to_pylist())


@pytest.mark.parametrize("name", JOBS_WITH_SQL + JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_tables(spark, empty, name):
    assert getattr(jobs, name)(spark, str(empty)).collect() == []


def test_map_batches_limits_batch_size_for_long_texts(spark):
    def count_rows(batches):
        return ({"texts": [batch.num_rows]} for batch in batches)

    long_texts_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat('x', 1000000 + int(id)) AS text"
    )
    batch_sizes = [
        row.texts
        for row in tasks.map_batches(long_texts_df, count_rows, "texts int").collect()
    ]
    assert sum(batch_sizes) == 40 and max(batch_sizes) < 12


def test_token_report_flags_documents_over_limit(spark, sample, texts):
    token_counts = {
        n: len(ids) for n, ids in encode_texts(jobs.COUNTING_TOKENIZER, texts).items()
    }
    expected = [
        (n, len((texts[n] or "").encode()), count, count > 512)
        for n, count in token_counts.items()
    ]
    assert_same_rows(jobs.token_report(spark, str(sample)), expected)


def test_packing_includes_every_chunk_with_high_utilization(spark, sample, texts):
    expected = [
        (n, start // 2048, start, len(chunk), zlib.crc32(b"".join(chunk)))
        for n, ids in encode_texts(jobs.PACKING_TOKENIZER, texts).items()
        for start in range(0, len(ids) + 1, 2048)
        for chunk in [
            [i.to_bytes(4, "little") for i in [*ids, 0][start : start + 2048]]
        ]
    ]
    rows = jobs.packed_pieces(spark, str(sample)).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        len({row.sequence_id for row in rows})
        <= 1.01 * sum(row.length for row in rows) / 2048
    )


def test_classifiers_are_accurate_on_held_out_labels(spark, sample):
    labels_df = spark.read.parquet(str(sample / "labels.parquet"))
    toxicity_pdf = (
        jobs.toxicity_scores(spark, str(sample)).join(labels_df, "doc_id").toPandas()
    )
    assert list(toxicity_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in toxicity_pdf.doc_id
    ]
    assert (toxicity_pdf.predicted == toxicity_pdf.toxic)[
        toxicity_pdf.held_out
    ].mean() >= 0.95
    quality_pdf = (
        jobs.quality_scores(spark, str(sample)).join(labels_df, "doc_id").toPandas()
    )
    assert (quality_pdf.keep == quality_pdf.quality).mean() >= 0.97


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample, texts, tmp_path
):
    packed_df = corpus_pipeline.run(spark, str(sample), str(tmp_path))
    stage_dirs = sorted(tmp_path.iterdir())[:-1]
    non_toxic, cleaned, deduplicated, decontaminated = map(texts_in, stage_dirs)
    for stage_dir in stage_dirs:
        assert pq.read_table(stage_dir).schema.equals(
            pq.read_schema(sample / "documents.parquet")
        )

    assert non_toxic.items() < texts.items() and len(non_toxic) > 0.8 * len(texts)
    assert (
        cleaned
        == remove_boilerplate_with_sql(
            sample, stage_dirs[0], tmp_path / "pages.parquet"
        )
        != non_toxic
    )
    component_ids = run_reference_sql("near_copy_groups", sample, stage_dirs[1])[
        "component_id"
    ].to_pylist()
    assert deduplicated == {n: cleaned[n] for n in component_ids} != cleaned
    contaminated_ids = run_reference_sql("benchmark_leaks", sample, stage_dirs[2])[
        "doc_id"
    ].to_pylist()
    assert (
        decontaminated
        == {n: text for n, text in deduplicated.items() if n not in contaminated_ids}
        != deduplicated
    )
    assert {row.doc_id for row in packed_df.collect()} == decontaminated.keys()


def test_every_stage_handles_duplicate_rows_nulls_and_conflicting_columns(
    spark, sample
):
    docs_df = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "cast(null AS string) AS source"
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = stage(spark, docs_df, str(sample))
        # Only "ONE" should be dropped, because it has the same shingle as "one".
        expected = [
            row
            for row in EDGE_CASE_TEXTS.items()
            if (name, row[1]) != ("jaccard_join", "ONE")
        ]
        assert filtered_df.columns == docs_df.columns
        assert_same_rows(filtered_df.select("doc_id", "text"), expected)
    assert {
        row.doc_id for row in pack(spark, docs_df, str(sample)).collect()
    } == EDGE_CASE_TEXTS.keys()


def test_keeps_one_intact_copy_of_heavily_duplicated_article(spark, sample):
    article = "The first line of an article\nand its second line"
    texts = {n: article if n < 20 else f"Story {n}" for n in range(30)}
    docs_df = documents(spark, {n: f"Menu\n{text}" for n, text in texts.items()})
    docs_df = docs_df.selectExpr("*", "'site' AS source")
    for stage in (corpus_pipeline.remove_boilerplate, corpus_pipeline.drop_near_copies):
        docs_df = materialize(stage(spark, docs_df, str(sample)))
    assert_same_rows(
        docs_df.select("doc_id", "text"), [(n, texts[n]) for n in (0, *range(20, 30))]
    )


def test_pipeline_runs_on_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, str(empty)).collect() == []
