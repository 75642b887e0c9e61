"""Turn raw documents into packed training sequences.

Toxic documents are dropped first, so they are neither counted as pages nor kept as the
representative of a duplicate group. Boilerplate is removed before near-duplicate detection,
because it makes distinct pages look similar and duplicates look different. Benchmark
decontamination runs on the final training text.

Every stage takes a session, the previous stage's output documents, and the input table directory.
All stages except the last preserve their input columns. Edge cases are handled as described in
``dimledger.llm``; null text passes through unchanged and is packed as an empty string.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dimledger.functions.columns import get_column_type
from dimledger.llm import decontamination, jaccard_join, jobs, line_dedup, toxicity
from dimledger.session import build_session, new_shared_path
from dimledger.sources.catalog import read_with_file_schema
from dimledger.sources.files import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, jobs.build_toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No documents are dropped.

    Exact duplicates count as one page, so their text is preserved for the deduplication stage.
    """
    cleaned_df = line_dedup.remove_boilerplate(docs, host="source", copies_once=True)
    if dtype := get_column_type(docs.schema, "n_chars"):
        return cleaned_df.withColumn("n_chars", length("text").cast(dtype))
    return cleaned_df


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs, threshold=0.8, width=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    benchmark_df = read_with_file_schema(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark_df, threshold=0.8, width=5)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return jobs.build_packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to its own subdirectory of ``out_dir`` and read back.
    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Existing directories
    are never overwritten.
    """
    output_folder = Folder(spark, out_dir or new_shared_path(spark))
    docs = jobs.read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_folder.uri}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.out_dir)
