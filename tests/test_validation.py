"""Test schema reports and reject reasons for malformed strings, using synthetic invalid values."""

from __future__ import annotations

import pytest
from pyspark.sql.types import ArrayType, DataType, IntegerType

from dimledger import Dimension
from dimledger.functions.parsing import parse_identifier
from dimledger.jobs.checks import validate_schema
from dimledger.operators import schemas, validation
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize(
    ("source", "target", "status"),
    [
        ("int", "int", "ok"),
        ("tinyint", "bigint", "widenable"),
        ("bigint", "int", "incompatible"),
        ("float", "double", "widenable"),
        ("int", "double", "incompatible"),
        ("int", "decimal(20,0)", "incompatible"),
        ("decimal(10,2)", "decimal(11,3)", "widenable"),
        ("decimal(10,2)", "decimal(10,3)", "incompatible"),
        ("decimal(10,2)", "decimal(20,1)", "incompatible"),
        ("int", "string", "incompatible"),
        ("timestamp", "timestamp_ntz", "incompatible"),
        ("array<int>", "array<bigint>", "incompatible"),
    ],
)
def test_type_compatibility(spark, source, target, status):
    assert (
        schemas.get_type_compatibility(
            DataType.fromDDL(source), DataType.fromDDL(target)
        )
        == status
    )


def test_schema_comparison_ignores_nullability_and_case(spark):
    assert (
        schemas.get_type_compatibility(
            ArrayType(IntegerType(), True), ArrayType(IntegerType(), False)
        )
        == "ok"
    )
    target_df = make_df(spark, [], "ID int, a int")
    source_df = make_df(spark, [], "b int, Id int")
    report_df = schemas.build_schema_report(target_df, source_df)
    assert_same_rows(
        report_df,
        [
            ("id", "int", "int", "ok"),
            ("a", None, "int", "missing_in_source"),
            ("b", "int", None, "missing_in_target"),
        ],
    )


def test_schema_report_for_sample_warehouse(spark, data_root):
    report_df = validate_schema(spark, str(data_root / "sf0.001"))
    expected_findings = {
        ("person_batch", "missing_in_source"): "is_current",
        ("person_batch", "missing_in_target"): "effective_date",
        ("legacy_export", "missing_in_source"): "note created_at updated_at",
        ("legacy_export", "missing_in_target"): "line_id",
        ("legacy_export", "incompatible"): "id age effective_date end_date is_current",
        (
            "account_batch",
            "missing_in_source",
        ): "opened_on valid_from valid_to is_active",
        ("account_batch", "missing_in_target"): "channel",
        ("account_batch", "widenable"): "points credit_limit",
    }
    assert report_df.count() == 8 + 11 + 15
    assert_same_rows(
        report_df.where("status <> 'ok'").select(
            "source_table", "status", "column_name"
        ),
        [
            (*finding, name)
            for finding, names in expected_findings.items()
            for name in names.split()
        ],
    )


def test_checks_reject_missing_and_mistyped_columns(spark):
    with pytest.raises(ValueError, match="lacks .* code"):
        validation.find_key_violations(spark.range(1), ["id", "code"])
    with pytest.raises(ValueError, match="timestamp or text"):
        validation.find_date_violations(spark.range(1), "id", "id")


def test_date_validation_supports_custom_format(spark):
    rows = [
        ("01/02/2020", None),
        ("31/02/2020", "2020-03-01"),
        ("02/01/2020", "01/01/2020"),
    ]
    df = make_df(spark, rows, "a string, b string")
    violations_df = validation.find_date_violations(df, "a", "b", "dd/MM/yyyy")
    assert_same_rows(
        violations_df,
        [
            (*rows[1], "bad_start"),
            (*rows[1], "bad_end"),
            (*rows[2], "end_before_start"),
        ],
    )


def test_text_import_casts_valid_rows_and_rejects_invalid_rows_with_first_error(spark):
    early = "2020-01-01 00:00:00"
    late = "2020-06-01 00:00:00"
    expected_rejects = [
        (None, "n/a", None, "true", "bad_id"),
        ("1", "2020-02-30 00:00:00", None, "true", "bad_effective_date"),
        ("1", early, "", "true", "bad_end_date"),
        ("1", early, late, "Y", "bad_is_current"),
        ("1", late, early, "false", "end_before_start"),
    ]
    rows = [("007", None, None, "TRUE"), *[row[:-1] for row in expected_rejects]]
    schema = "id string, effective_date string, end_date string, is_current string"
    export_df = make_df(spark, rows, schema)
    result = validation.import_text_history(
        export_df, Dimension(["id"]), {"id": parse_identifier}
    )
    assert_same_rows(result.rows, [(7, None, None, True)])
    assert_same_rows(result.rejected, expected_rejects)
