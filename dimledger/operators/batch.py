"""Stage a batch for merging: deduplicate it to one row per key and measure its size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when

from dimledger.functions.columns import (
    quoted_col,
    quoted_cols,
    all_not_null,
    struct_of,
    get_column_type,
    exclude_names,
)
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.functions.times import normalize_collected_timestamp, timestamp_literal
from dimledger.operators.records import greatest_per_key
from dimledger.session import materialize_and_measure, new_shared_path
from dimledger.spec import MergeSpec

_LOAD = "dimledger_load"


class StagedBatch:
    """A batch that is deduplicated and materialized in a single pass.

    Change detection and the merge use the same snapshot, so they stay consistent even if the
    source returns different rows when read again.

    Attributes:
        source: The raw input rows, or at least those that a merge may need to reject.
        rows: The number of rows in the batch.
        unusable_rows: The number of rows with a null key or, if one is configured, a null sequence.
        bytes: The estimated total size at one row per key.
        repeated_bytes: The same estimate for duplicate keys with no sequence to break the tie.
    """

    def __init__(
        self,
        source: DataFrame,
        deduplicated: DataFrame,
        spec: MergeSpec,
        total: dict[str, int],
    ) -> None:
        self.source = source
        self._per_key = deduplicated
        self._spec = spec
        self.rows = total["all_rows"]
        self.unusable_rows = total["all_rows"] - total["usable_rows"]
        self.bytes = total["bytes"]
        self.repeated_bytes = total["repeated_bytes"]

    @classmethod
    def of(cls, source: DataFrame, spec: MergeSpec) -> StagedBatch:
        deduplicated, metrics = materialize_and_measure(
            _deduplicate(source, spec), **_batch_metrics(source, spec)
        )
        return cls(source, deduplicated, spec, metrics)

    @classmethod
    def of_each_load(
        cls, records: DataFrame, spec: MergeSpec, load_column: str, columns: list[str]
    ) -> dict[datetime, StagedBatch]:
        """Stage one batch with the given ``columns`` for each load time in ``load_column``.

        All loads are deduplicated in a single shuffle and written partitioned by load time, which
        avoids rescanning the records for every load.
        """
        spark = records.sparkSession
        source = records.select(quoted_cols(columns))
        records = records.select(
            *quoted_cols(columns), quoted_col(load_column).alias(_LOAD)
        )

        def materialize_by_load(df: DataFrame) -> DataFrame:
            path = new_shared_path(spark)
            df.write.parquet(path, partitionBy=_LOAD)
            return spark.read.schema(df.schema).parquet(path)

        def filter_by_load(df: DataFrame, load_time: datetime) -> DataFrame:
            return df.where(quoted_col(_LOAD) == timestamp_literal(load_time)).select(
                quoted_cols(exclude_names(df.columns, [_LOAD]))
            )

        deduplicated = materialize_by_load(_deduplicate(records, spec, _LOAD))
        reject_candidates = materialize_by_load(
            records.where(~_is_valid(spec)) if spec.sequence else records
        )
        metric_exprs = [
            expr.alias(name) for name, expr in _batch_metrics(source, spec).items()
        ]
        batches = {}
        for metrics in deduplicated.groupBy(_LOAD).agg(*metric_exprs).collect():
            load_time = normalize_collected_timestamp(
                metrics[_LOAD], get_column_type(records.schema, _LOAD)
            )
            batches[load_time] = cls(
                filter_by_load(reject_candidates, load_time),
                filter_by_load(deduplicated, load_time),
                spec,
                metrics.asDict(),
            )
        return batches

    def unique(self) -> DataFrame:
        """Return the row to merge for each key: its only row, or the one with the highest sequence."""
        resolved = self._per_key.where(
            (quoted_col("__usable_rows") > 0) & ~_is_duplicate(self._spec)
        )
        return resolved.drop("__rows", "__usable_rows")

    def unusable(self) -> DataFrame:
        return self.source.where(~_is_valid(self._spec))

    def all_keys(self) -> DataFrame:
        return self._per_key.select(quoted_cols(self._spec.keys))

    def repeated_keys(self) -> DataFrame:
        return self._per_key.where(_is_duplicate(self._spec)).select(
            quoted_cols(self._spec.keys)
        )


def _is_valid(spec: MergeSpec) -> Column:
    return all_not_null([*spec.keys, *spec.sequence])


def _is_duplicate(spec: MergeSpec) -> Column:
    return lit(False) if spec.sequence else quoted_col("__usable_rows") > 1


def _deduplicate(
    source: DataFrame, spec: MergeSpec, *partition_columns: str
) -> DataFrame:
    return greatest_per_key(
        source,
        [*partition_columns, *spec.keys],
        when(_is_valid(spec), struct_of(spec.sequence)),
        count("*").alias("__rows"),
        count_if(_is_valid(spec)).alias("__usable_rows"),
    )


def _batch_metrics(source: DataFrame, spec: MergeSpec) -> dict[str, Column]:
    row_bytes = estimate_row_bytes(source.schema)
    return {
        "all_rows": F.sum("__rows"),
        "usable_rows": F.sum("__usable_rows"),
        "bytes": F.sum(row_bytes),
        "repeated_bytes": F.sum(when(_is_duplicate(spec), row_bytes).otherwise(0)),
    }
