"""Initial loads that create a new dimension table.

Loads from typed tables use classic mode: keys are not validated, so null ids, duplicate ids and
exact duplicate rows are all inserted.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dimledger.functions.parsing import parse_identifier, parse_integer
from dimledger.jobs.warehouse import BATCH_AS_OF, PERSON, get_output_table, person_batch
from dimledger.operators.validation import import_text_history
from dimledger.plans.load import apply_scd
from dimledger.sources.catalog import read_table
from dimledger.spec import Mode


def scd1_initial_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the person batch into a new Type 1 table with audit timestamps."""
    return _create_table(spark, person_batch(spark, data_dir), out_dir, scd_type=1)


def scd2_initial_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the person batch into a new Type 2 table in which every row is current.

    Versions start at the batch's as-of timestamp, regardless of the source's effective date.
    """
    return _create_table(
        spark, person_batch(spark, data_dir, "effective_date"), out_dir, scd_type=2
    )


def scd3_initial_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the person batch into a new Type 3 table with previous-value columns for city and age.

    Both are initialized to null, even if the source supplies a previous city.
    """
    batch_df = person_batch(spark, data_dir, "prev_city")
    return _create_table(
        spark, batch_df, out_dir, scd_type=3, prev_value_columns=["city", "age"]
    )


def scd2_start_from_type1(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a Type 2 history with each Type 1 row as a first version, with new timestamps."""
    return _create_table(
        spark, read_table(spark, data_dir, "person_type1"), out_dir, scd_type=2
    )


def legacy_history_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the legacy text export into typed columns, quarantining lines with invalid values."""
    export_df = read_table(spark, data_dir, "legacy_export")
    result = import_text_history(
        export_df, PERSON, {"id": parse_identifier, "age": parse_integer}
    )
    return get_output_table(spark, out_dir).replace(*result)


def _create_table(
    spark: SparkSession, source_df: DataFrame, out_dir: str | None, **options: Any
) -> DataFrame:
    return apply_scd(
        spark,
        source_df,
        get_output_table(spark, out_dir).path,
        PERSON.keys,
        PERSON.tracked,
        as_of=BATCH_AS_OF,
        mode=Mode.CLASSIC_AUDITED,
        **options,
    )
