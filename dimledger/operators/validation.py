"""Data quality checks for a batch or a table. Each returns its violations instead of raising."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import StringType

from dimledger.functions.columns import (
    quoted_col,
    quoted_cols,
    all_not_null,
    struct_of,
    require_columns,
    get_column_type,
)
from dimledger.functions.compare import comparable_struct
from dimledger.functions.parsing import parse_flag, parse_timestamp
from dimledger.functions.times import TIMESTAMP_TYPES
from dimledger.operators.records import (
    DUPLICATE_KEY,
    NULL_KEY,
    REJECT_REASON,
    ResultWithRejects,
    reject,
)
from dimledger.operators.skew import Lookup
from dimledger.spec import Dimension

END_BEFORE_START = "end_before_start"


def find_key_violations(
    df: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key that has a null or is duplicated, with ``problem`` and ``row_count``.

    Given ``tracked_columns``, ``variants`` counts their distinct combinations: 1 means the rows
    are identical in those columns.
    """
    require_columns(df.schema, [*keys, *tracked_columns], "table")
    problem = when(~all_not_null(keys), NULL_KEY).when(count("*") > 1, DUPLICATE_KEY)
    agg_exprs = [problem.alias("problem"), count("*").alias("row_count")]
    violations = (
        df.groupBy(quoted_cols(keys))
        .agg(*agg_exprs)
        .where(quoted_col("problem").isNotNull())
    )
    if not tracked_columns:
        return violations
    # Shuffle values only for the violating keys. A struct join key makes the join null-safe.
    join_key = struct_of(keys).alias("__key")
    values = comparable_struct(df.schema, tracked_columns)
    violating_rows = Lookup(violations.select(join_key), ["__key"]).join(
        df.select("*", join_key), "left_semi"
    )
    return violating_rows.groupBy(quoted_cols(keys)).agg(
        *agg_exprs, count_distinct(values).alias("variants")
    )


def find_date_violations(
    df: DataFrame, start_col: str, end_col: str, fmt: str | None = None
) -> DataFrame:
    """Return each invalid row once per ``problem``: "bad_start", "bad_end" or "end_before_start".

    Both columns may be timestamps or strings, and may be null. Strings must match the Spark
    datetime pattern ``fmt``, or exactly ``YYYY-MM-DD HH:MM:SS`` if no pattern is given.
    """
    require_columns(df.schema, [start_col, end_col], "table")

    def to_timestamp(name: str) -> Column:
        dtype = get_column_type(df.schema, name)
        if isinstance(dtype, TIMESTAMP_TYPES):
            return quoted_col(name)
        if not isinstance(dtype, StringType):
            raise ValueError(
                f"{name} must be a timestamp or text, not {dtype.simpleString()}."
            )
        return (
            try_to_timestamp(quoted_col(name), lit(fmt))
            if fmt
            else parse_timestamp(quoted_col(name))
        )

    problems = array(
        when(
            quoted_col(start_col).isNotNull() & quoted_col("__start").isNull(),
            "bad_start",
        ),
        when(quoted_col(end_col).isNotNull() & quoted_col("__end").isNull(), "bad_end"),
        when(quoted_col("__end") < quoted_col("__start"), END_BEFORE_START),
    )
    return (
        df.withColumns(
            {"__start": to_timestamp(start_col), "__end": to_timestamp(end_col)}
        )
        .select(*quoted_cols(df.columns), explode(problems).alias("problem"))
        .where(quoted_col("problem").isNotNull())
    )


def import_text_history(
    raw_df: DataFrame,
    dimension: Dimension,
    parsers: Mapping[str, Callable[[Column], Column]],
) -> ResultWithRejects:
    """Parse a Type 2 history that was exported as text into typed columns.

    ``parsers`` covers the data columns to convert; the validity columns are parsed automatically.
    A row is rejected as "bad_<column>" for the first value that fails to parse or is a null key or
    flag, and otherwise as "end_before_start" if its interval is inverted.
    """
    validity_parsers = zip(
        dimension.validity, (parse_timestamp, parse_timestamp, parse_flag)
    )
    parsed_columns = {key: quoted_col(key) for key in dimension.keys}
    parsed_columns |= {
        name: parse(quoted_col(name))
        for name, parse in [*parsers.items(), *validity_parsers]
    }
    require_columns(raw_df.schema, parsed_columns, "export")

    def is_invalid(name: str) -> Column:
        is_required = name in (*dimension.keys, dimension.flag)
        return (
            parsed_columns[name].isNull()
            if is_required
            else quoted_col(name).isNotNull() & parsed_columns[name].isNull()
        )

    # Once both timestamps are known to be well formed, string order matches chronological order.
    reject_reason = coalesce(
        *[when(is_invalid(name), f"bad_{name}") for name in parsed_columns],
        when(quoted_col(dimension.end) < quoted_col(dimension.start), END_BEFORE_START),
    )
    rejected_df = reject(raw_df, reject_reason).where(
        quoted_col(REJECT_REASON).isNotNull()
    )
    return ResultWithRejects(
        raw_df.where(reject_reason.isNull()).withColumns(parsed_columns), rejected_df
    )


def reconcile(tables: Mapping[str, DataFrame], dimension: Dimension) -> DataFrame:
    """Return the keys whose sets of tracked values differ between two named tables.

    ``status`` is "only_<name>" or "different", and ``<name>_rows`` counts the key's rows in each.
    Duplicate rows and untracked columns never cause a mismatch.
    """
    (first_name, first_df), (second_name, second_df) = tables.items()
    keys = quoted_cols(dimension.keys)
    count_columns = [f"{first_name}_rows", f"{second_name}_rows"]
    first_count, second_count = quoted_cols(count_columns)

    def tag_source(df: DataFrame, is_first: bool) -> DataFrame:
        values = comparable_struct(df.schema, dimension.tracked).alias("__values")
        keyed_df = df.where(dimension.has_key())
        return keyed_df.select(*keys, values, lit(is_first).alias("__first"))

    status = (
        when(second_count == 0, f"only_{first_name}")
        .when(first_count == 0, f"only_{second_name}")
        .otherwise("different")
    )
    return (
        tag_source(first_df, True)
        .union(tag_source(second_df, False))
        .groupBy(*keys, "__values")
        .agg(
            count_if("__first").alias(count_columns[0]),
            count_if(~quoted_col("__first")).alias(count_columns[1]),
        )
        .groupBy(keys)
        .agg(
            bool_or((first_count == 0) | (second_count == 0)).alias("__disagree"),
            *[F.sum(quoted_col(name)).alias(name) for name in count_columns],
        )
        .where("__disagree")
        .select(*keys, status.alias("status"), first_count, second_count)
    )
