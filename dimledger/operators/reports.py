"""Member counts for a dimension, grouped by attribute."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_get,
    bit_or,
    call_function,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    trunc,
    year,
)

from dimledger.functions.columns import quoted_col, quoted_cols
from dimledger.spec import PREVIOUS_PREFIX, Dimension

# Number of months that fit in a bigint bitmask without overflow.
_MONTHS_PER_WORD = 62


def count_monthly_members(
    history_df: DataFrame,
    dimension: Dimension,
    group_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count distinct keys (``members``) per ``group_col`` at the start of each month in the range.

    Each version's active months are encoded as a bitmask. The distinct count then reduces to a
    bitwise OR per key, which avoids exploding versions into one row per month before a shuffle.
    """
    start_date = start_date.replace(day=1)
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )

    def ceil_month_index(timestamp: Column) -> Column:
        month_start = trunc(timestamp.cast("date"), "month")
        month_index = (
            (year(month_start) - start_date.year) * 12
            + month(month_start)
            - start_date.month
        )
        return month_index + (timestamp > month_start).cast("int")

    def month_mask_before(bound_col: str) -> Column:
        num_bits = least(
            greatest(quoted_col(bound_col) - quoted_col("__word"), lit(0)),
            lit(_MONTHS_PER_WORD),
        )
        return call_function("shiftleft", lit(1).cast("bigint"), num_bits) - 1

    # An unbounded start or end yields null, which greatest and least ignore.
    start_index = greatest(ceil_month_index(quoted_col(dimension.start)), lit(0))
    end_index = least(ceil_month_index(quoted_col(dimension.end)), lit(num_months))
    first_word_offset = quoted_col("__since") - quoted_col("__since") % _MONTHS_PER_WORD
    word_offsets = sequence(
        first_word_offset, quoted_col("__until") - 1, lit(_MONTHS_PER_WORD)
    )
    return (
        history_df.where(dimension.has_key())
        .withColumns({"__since": start_index, "__until": end_index})
        .where(quoted_col("__since") < quoted_col("__until"))
        .withColumn("__word", explode(word_offsets))
        .groupBy(quoted_cols([*dimension.keys, group_col, "__word"]))
        .agg(
            bit_or(month_mask_before("__until") - month_mask_before("__since")).alias(
                "__months"
            )
        )
        .groupBy(quoted_cols([group_col, "__word", "__months"]))
        .agg(count("*").alias("members"))
        .withColumn("__bit", explode(sequence(lit(0), lit(_MONTHS_PER_WORD - 1))))
        .where(bit_get("__months", "__bit") == 1)
        .withColumn(
            "month_start",
            add_months(lit(start_date), quoted_col("__word") + quoted_col("__bit")),
        )
        .groupBy("month_start", quoted_col(group_col))
        .agg(F.sum("members").alias("members"))
    )


def build_transition_matrix(
    df: DataFrame, dimension: Dimension, column: str
) -> DataFrame:
    """Count distinct current keys (``members``) per previous and current value of a Type 3 column.

    ``share_of_leavers`` is their fraction of all keys that moved away from that previous value. Its
    window runs over the aggregated matrix, which has one row per value pair regardless of key count.
    """
    previous_value = quoted_col(PREVIOUS_PREFIX + column)
    current_value = quoted_col(column)
    total_leavers = F.sum("members").over(Window.partitionBy(previous_value))
    return (
        df.where(
            dimension.is_current()
            & dimension.has_key()
            & (previous_value != current_value)
        )
        .groupBy(previous_value, current_value)
        .agg(count_distinct(*quoted_cols(dimension.keys)).alias("members"))
        .withColumn("share_of_leavers", quoted_col("members") / total_leavers)
    )
