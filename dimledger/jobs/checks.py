"""Pre-merge validation and audits of existing tables. All of these jobs are read-only."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimledger.jobs.warehouse import (
    ACCOUNT,
    AGE_INCREASE_CONDITION,
    BATCH_AS_OF,
    PERSON,
    get_output_table,
    person_batch,
    read_person_history,
    union_with_label,
)
from dimledger.operators import preview, repair, schemas, validation
from dimledger.sources.catalog import read_with_file_schema, read_table
from dimledger.spec import MergeSpec, Mode

# Maps each source table to its target dimension.
_TARGET_TABLES = {
    "person_batch": "person_type3",
    "legacy_export": "person_type2",
    "account_batch": "account_dim",
}


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column schema compatibility between each source table and its target dimension.

    Uses the file schemas, not the declared ones. A merge runs the same check and rejects
    incompatible or unknown columns before writing anything.
    """
    reports = {
        source: schemas.build_schema_report(
            read_with_file_schema(spark, data_dir, target),
            read_with_file_schema(spark, data_dir, source),
        )
        for source, target in _TARGET_TABLES.items()
    }
    return union_with_label(
        "source_table", reports, schemas.ColumnCompatibility._fields
    )


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids in the person batch and in each dimension's current rows."""
    table_names = ["person_batch", "person_type1", "person_type2", "person_type3"]
    tables = {
        name: read_with_file_schema(spark, data_dir, name) for name in table_names
    }
    tables["person_type2"] = tables["person_type2"].where(PERSON.is_current())
    combined_df = union_with_label(
        "table_name", tables, [*PERSON.keys, *PERSON.tracked]
    )
    return validation.find_key_violations(
        combined_df, ["table_name", *PERSON.keys], PERSON.tracked
    )


def validate_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete and duplicate account keys in the batch and among the active accounts."""
    table_names = ["account_batch", "account_dim"]
    tables = {
        name: read_with_file_schema(spark, data_dir, name) for name in table_names
    }
    tables["account_dim"] = tables["account_dim"].where(ACCOUNT.is_current())
    combined_df = union_with_label("table_name", tables, ACCOUNT.keys)
    return validation.find_key_violations(combined_df, ["table_name", *ACCOUNT.keys])


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List legacy export lines with malformed, invalid or out-of-order timestamps."""
    export_df = read_table(spark, data_dir, "legacy_export")
    violations_df = validation.find_date_violations(export_df, PERSON.start, PERSON.end)
    return violations_df.select("line_id", "problem", PERSON.start, PERSON.end)


def change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which columns the batch would change, and which changes a classic merge would miss."""
    target_df = read_table(spark, data_dir, "person_type1")
    return preview.detect_changes(target_df, person_batch(spark, data_dir), PERSON)


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and count inserted, updated, unchanged, missing and rejected persons."""
    target_df = read_table(spark, data_dir, "person_type1")
    return preview.summarize_merge(target_df, person_batch(spark, data_dir), PERSON)


def scd2_merge_dry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report dry-run row counts for full-history, in-place and conditional Type 2 merges.

    If a table exists at ``out_dir``, it is used as the merge target but is not modified.
    """
    table = get_output_table(spark, out_dir)
    batch_df = person_batch(spark, data_dir)
    target_df = (
        table.read() if table.exists() else read_table(spark, data_dir, "person_type2")
    )
    history_spec = MergeSpec(PERSON.keys, PERSON.tracked, scd_type=2)
    specs = {
        "history": history_spec,
        "in_place": replace(history_spec, mode=Mode.CLASSIC_AUDITED),
        "condition": replace(history_spec, condition=AGE_INCREASE_CONDITION),
    }
    inserted = col("inserted")
    updated = col("updated")
    reports = {
        name: preview.dry_run(target_df, batch_df, spec, BATCH_AS_OF).select(
            (col("rejected_rows") - col("stale")).alias("rejected_rows"),
            col("stale").alias("stale_rows"),
            col("rows_updated").alias("closed_rows"),
            (inserted + updated if spec.keeps_history else inserted).alias(
                "inserted_rows"
            ),
            col("unchanged").alias("unchanged_rows"),
        )
        for name, spec in specs.items()
    }
    return union_with_label("merge_rule", reports, reports["history"].columns)


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the history for incorrect current-row counts, invalid flags, overlaps and gaps."""
    return repair.find_integrity_violations(
        read_person_history(spark, data_dir), PERSON
    )


def dimension_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the Type 1 table with the current Type 2 rows and return mismatched persons."""
    tables = {
        "type1": read_table(spark, data_dir, "person_type1"),
        "type2": read_person_history(spark, data_dir).where(PERSON.is_current()),
    }
    return validation.reconcile(tables, PERSON)
