"""The keyed merge behind all three SCD types.

It works in three steps. ``Batch`` first reduces the batch to one row per key and measures it.
``Merge.classify`` decides what becomes of each batch row, reading only the key and the compared
columns of the table. ``Merge.apply`` then joins the table to just the rows that change something.
A side that was measured as small is broadcast, so that a routine load does not shuffle the table
at all. Beyond that, each step shuffles the batch once, and the table's hot keys, which are sought
once, are spread out.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    count_if,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NullType, StringType

from dimledger.functions.columns import (
    quoted_col,
    quoted_cols,
    struct_of,
    get_column_type,
    exclude_names,
)
from dimledger.functions.compare import min_any_type
from dimledger.functions.times import timestamp_literal, infer_timestamp_type
from dimledger.operators import bookkeeping, schemas
from dimledger.operators.batch import StagedBatch
from dimledger.operators.records import (
    DUPLICATE_KEY,
    NULL_KEY,
    NULL_SEQUENCE,
    REJECT_REASON,
    STALE,
    reject,
)
from dimledger.operators.rules import SOURCE, TARGET, UpdateRule
from dimledger.operators.skew import HotKeys, SkewJoin, can_broadcast, size_aware_join
from dimledger.spec import MergeSpec

# The columns that a merge adds to the rows it reports on, beside ``REASON``.
ACTION = "_merge_action"
ROWS_UPDATED = "_rows_updated"
CHANGE_TYPE = "_change_type"

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
CLOSE = "close"
REJECT = "reject"
# The action of a batch row that opens no version, but overwrites a column in the stored ones.
CORRECTION = "correct"

_TOO_NEW = "__too_new"


class Merge:
    """One batch on its way into one table. Creating it checks the schemas and starts no job.

    Args:
        target: The stored rows, or None if the batch is to create the table.
        source: The batch.
        as_of: The moment at which the changes take effect.
        archive: Closed versions that are kept apart, and that only overwritten columns reach.
    """

    def __init__(
        self,
        target: DataFrame | None,
        source: DataFrame | StagedBatch,
        spec: MergeSpec,
        as_of: datetime,
        archive: DataFrame | None = None,
    ) -> None:
        if isinstance(source, StagedBatch):
            self.batch, source = source, source.source
        names = [*source.columns, *([] if target is None else target.columns)]
        if taken := {name.lower() for name in names} & {
            ACTION,
            ROWS_UPDATED,
            REJECT_REASON,
        }:
            raise ValueError(
                f"The column name(s) {', '.join(sorted(taken))} are reserved."
            )
        source = _with_typed_nulls(source, target)
        if target is None:
            schemas.validate_batch_schema(source.schema, spec)
            self.schema = bookkeeping.new_table_schema(
                source.schema, spec, infer_timestamp_type(as_of)
            )
        else:
            schemas.validate_merge_schemas(target.schema, source.schema, spec)
            target = bookkeeping.ensure_columns(
                target, spec, infer_timestamp_type(as_of)
            )
            self.schema = target.schema
        self.target = target
        self.source = source
        self.spec = spec
        self.archive = archive
        self.rule = UpdateRule(self.schema, spec, timestamp_literal(as_of))

    @cached_property
    def batch(self) -> StagedBatch:
        return StagedBatch.of(self.source, self.spec)

    def classify(self) -> DataFrame:
        """The batch rows with their ``ACTION`` and, if that is to reject them, the ``REASON``.

        ``ROWS_UPDATED`` counts the stored rows that a batch row updates or closes. A Type 2 row
        also gains the table's columns that the batch lacks, carried forward from the versions it
        closes. Keys that a full extract lacks are added, with the action to close them. Records
        that a later one of the same key supersedes are left out.
        """
        parts = [self._classify_unique()]
        if self.batch.repeated_bytes:
            parts.append(self._classify_repeated())
        if self.batch.unusable_rows:
            parts.append(self._classify_unusable())
        if self.spec.close_missing and self.target is not None:
            parts.append(self._missing_keys())
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        delivered = self.source.columns
        return rows.select(
            quoted_cols([*delivered, *exclude_names(rows.columns, delivered)])
        )

    def is_rejected(self) -> Column:
        return quoted_col(ACTION) == REJECT

    def takes_effect(self) -> Column:
        """Whether ``apply`` needs a classified row."""
        return ~quoted_col(ACTION).isin(REJECT, UNCHANGED)

    def counts(self) -> list[Column]:
        """Aggregates of the classified rows that say what the merge does; see ``load_log``."""
        action = quoted_col(ACTION)
        return [
            count_if(action == INSERT).alias("inserted"),
            count_if(action.isin(UPDATE, CORRECTION)).alias("updated"),
            count_if(action == UNCHANGED).alias("unchanged"),
            count_if(action == CLOSE).alias("closed"),
            count_if(action == REJECT).alias("rejected_rows"),
            count_if(quoted_col(REJECT_REASON) == STALE).alias("stale"),
            zeroifnull(F.sum(when(action != REJECT, quoted_col(ROWS_UPDATED)))).alias(
                "rows_updated"
            ),
        ]

    def join(self, lookup_bytes: int) -> SkewJoin:
        """The way to join stored rows to a side of that size."""
        if can_broadcast(self.source.sparkSession, lookup_bytes):
            return SkewJoin(self.spec.keys, broadcast=True)
        return SkewJoin(self.spec.keys, hot=self._hot_keys)

    def update(
        self, stored: DataFrame, accepted: DataFrame, accepted_bytes: int
    ) -> DataFrame:
        """Some stored rows as the merge leaves them."""
        pairs = self._pair(
            self._conformed(stored), accepted, self.join(accepted_bytes), "left"
        )
        return pairs.select(self._row_after())

    def apply(self, accepted: DataFrame, accepted_bytes: int) -> DataFrame:
        """The whole table after the classified rows that ``takes_effect`` selects."""
        if self.target is None:
            return self.first_rows(accepted)
        join = self.join(accepted_bytes)
        reachable = self.target
        parts = [self.inserts(accepted)]
        if self.spec.scd_type == 2 and not self.spec.overwritten and not join.broadcast:
            # Closed versions cannot change, so they bypass the shuffle.
            reachable = self.target.where(self.spec.is_current())
            parts.append(self.target.where(~self.spec.is_current()))
        return reduce(
            DataFrame.union, parts, self.update(reachable, accepted, accepted_bytes)
        )

    def change_rows(self, accepted: DataFrame, accepted_bytes: int) -> DataFrame:
        """The effects of ``apply``, as rows of the table with a ``CHANGE_TYPE``.

        Each changed row appears as "update_before" and "update_after", each new row as "insert".
        """
        new = (
            self.first_rows(accepted) if self.target is None else self.inserts(accepted)
        )
        inserts = new.select(lit("insert").alias(CHANGE_TYPE), "*")
        if self.target is None:
            return inserts
        before = [quoted_col(TARGET, name) for name in self.schema.names]
        images = array(
            struct(lit("update_before").alias(CHANGE_TYPE), *before),
            struct(lit("update_after").alias(CHANGE_TYPE), *self._row_after()),
        )
        changed = self._pair(
            self._stored(), accepted, self.join(accepted_bytes), "inner"
        ).where(self._is_updated() | self._is_corrected())
        return changed.select(inline(images)).union(inserts)

    def inserts(self, accepted: DataFrame) -> DataFrame:
        """The rows that ``apply`` adds to an existing table."""
        opening = [INSERT, UPDATE] if self.spec.keeps_history else [INSERT]
        rows = accepted.where(quoted_col(ACTION).isin(opening))
        stamps = bookkeeping.insert_metadata(self.schema, self.spec, self.rule.now)
        return bookkeeping.conform_to_schema(rows, self.schema, stamps)

    def first_rows(self, rows: DataFrame) -> DataFrame:
        """``rows`` as the content of a new table: stamped, and with no previous values."""
        blank = {name: lit(None) for name in self.spec.previous_columns.values()}
        stamps = bookkeeping.new_row_metadata(self.spec, self.rule.now)
        return bookkeeping.conform_to_schema(rows, self.schema, stamps | blank)

    @cached_property
    def _hot_keys(self) -> HotKeys | None:
        return HotKeys.find(self._stored(), self.spec.keys)

    def _conformed(self, stored: DataFrame) -> DataFrame:
        fits = stored.columns == self.schema.names
        return (
            stored if fits else bookkeeping.conform_to_schema(stored, self.schema, {})
        )

    def _stored(self) -> DataFrame:
        if self.archive is None:
            return self.target
        return self.target.union(self._conformed(self.archive))

    def _candidates(self) -> DataFrame:
        """The stored rows that a batch row can change."""
        keyed = self._stored().where(self.spec.has_key())
        current_only = self.spec.keeps_history and not self.spec.overwritten
        return keyed.where(self.spec.is_current()) if current_only else keyed

    def _classify_unusable(self) -> DataFrame:
        """Reject rows that lack a key or a sequence. The classic modes insert the keyless ones."""
        keyless = NULL_KEY if self.spec.is_standard else None
        reason = when(self.spec.has_key(), NULL_SEQUENCE).otherwise(keyless)
        return _mark_insert_or_reject(self.batch.unusable(), reason)

    def _classify_repeated(self) -> DataFrame:
        """Reject every row of a repeated key. The classic modes insert them if the key is new."""
        keys = self.spec.keys
        repeated = self.batch.repeated_keys()
        size = self.batch.repeated_bytes
        if self.spec.is_standard or self.target is None:
            rows = size_aware_join(self.source, repeated, keys, "left_semi", size)
            return _mark_insert_or_reject(
                rows, lit(DUPLICATE_KEY if self.spec.is_standard else None)
            )
        stored_keys = self._candidates().select(quoted_cols(keys))
        clashing = self.join(size)(stored_keys, repeated, "left_semi").distinct()
        reasons = repeated.join(reject(clashing, DUPLICATE_KEY), list(keys), "left")
        return _mark_insert_or_reject(
            size_aware_join(self.source, reasons, keys, "inner", size),
            quoted_col(REJECT_REASON),
        )

    def _classify_unique(self) -> DataFrame:
        """Compare the row that counts for each key with the stored rows of that key."""
        unique = self.batch.unique()
        if self.target is None:
            return _with_action(unique, INSERT).withColumn(
                ROWS_UPDATED, lit(None).cast("bigint")
            )
        stored = self._candidates()
        join = self.join(self.batch.bytes)
        if join.broadcast:
            return self._decide(self._findings_by_broadcast(unique, stored))
        if join.hot is None:
            return self._decide(self._findings_by_shuffle(unique, stored))
        # There are only a few hot keys for each partition, and the batch has one row for each.
        hot = self._findings_by_broadcast(join.hot.only(unique), stored)
        others = self._findings_by_shuffle(
            join.hot.others(unique), join.hot.others(stored)
        )
        return self._decide(others).union(self._decide(hot))

    def _findings_by_broadcast(self, unique: DataFrame, stored: DataFrame) -> DataFrame:
        """Each batch row, and a finding for each stored row of its key. The table stays put."""
        keys = self.spec.keys
        pairs = broadcast(unique).alias(SOURCE).join(stored.alias(TARGET), list(keys))
        rows = unique.select(
            *quoted_cols(keys), struct_of(unique.columns).alias("__row")
        )
        findings = pairs.select(*quoted_cols(keys), self._finding().alias("__finding"))
        return rows.unionByName(findings, allowMissingColumns=True)

    def _findings_by_shuffle(self, unique: DataFrame, stored: DataFrame) -> DataFrame:
        """The same from one join, whose partitioning ``_decide`` uses as it is."""
        keys = self.spec.keys
        marked = stored.withColumn("__stored", lit(True))
        pairs = unique.alias(SOURCE).join(marked.alias(TARGET), list(keys), "left")
        return pairs.select(
            *quoted_cols(keys),
            struct(*[quoted_col(SOURCE, name) for name in unique.columns]).alias(
                "__row"
            ),
            when(quoted_col("__stored"), self._finding()).alias("__finding"),
        )

    def _finding(self) -> Column:
        """What comparing one stored row with its batch row shows."""
        is_open = (
            quoted_col(TARGET, self.spec.flag) if self.spec.keeps_history else lit(True)
        )
        carried = struct(*[quoted_col(TARGET, name) for name in self._carried])
        return struct(
            is_open.alias("is_open"),
            self.rule.fires.alias("fires"),
            self.rule.corrects().alias("corrects"),
            (is_open & self._is_too_new()).alias("too_new"),
            when(is_open, carried).alias("carried"),
        )

    def _decide(self, findings: DataFrame) -> DataFrame:
        # A changed key closes all its current rows, not only those that differ from the batch.
        reached = "is_open" if self.spec.keeps_history else "fires"
        updates = "bool_or(__finding.fires)"
        corrected = "count_if(__finding.corrects)"
        action = f"""CASE
            WHEN count_if(__finding.is_open) = 0 THEN '{INSERT}'
            WHEN {updates} AND bool_or(__finding.too_new) THEN '{REJECT}'
            WHEN {updates} THEN '{UPDATE}'
            WHEN {corrected} > 0 THEN '{CORRECTION}'
            ELSE '{UNCHANGED}' END"""
        changed = f"if({updates}, count_if(__finding.{reached} OR __finding.corrects), {corrected})"
        carried = [
            min_any_type(
                quoted_col("__finding", "carried", name),
                get_column_type(self.schema, name),
            ).alias(name)
            for name in self._carried
        ]
        decided = findings.groupBy(quoted_cols(self.spec.keys)).agg(
            first("__row", ignorenulls=True).alias("__row"),
            expr(changed).alias(ROWS_UPDATED),
            expr(action).alias(ACTION),
            *carried,
        )
        reason = when(quoted_col(ACTION) == REJECT, STALE).alias(REJECT_REASON)
        return decided.select(
            "__row.*", ROWS_UPDATED, *quoted_cols(self._carried), ACTION, reason
        )

    def _missing_keys(self) -> DataFrame:
        """The current keys that are not in the batch, not even among its rejected rows."""
        current = self.target.where(self.spec.has_key() & self.spec.is_current()).alias(
            TARGET
        )
        missing = (
            self.join(self.batch.bytes)(current, self.batch.all_keys(), "left_anti")
            .groupBy(quoted_cols(self.spec.keys))
            .agg(
                count("*").alias(ROWS_UPDATED),
                count_if(self._is_too_new()).alias(_TOO_NEW),
            )
        )
        return _with_action(missing.where(quoted_col(_TOO_NEW) == 0), CLOSE).drop(
            _TOO_NEW
        )

    def _is_too_new(self) -> Column:
        """Whether closing a version now would end it at or before its start."""
        if not self.spec.keeps_history:
            return lit(False)
        return quoted_col(TARGET, self.spec.start) >= self.rule.now

    @cached_property
    def _carried(self) -> list[str]:
        return bookkeeping.inherited_columns(
            self.schema, self.source.columns, self.spec
        )

    def _pair(
        self, stored: DataFrame, accepted: DataFrame, join: SkewJoin, how: str
    ) -> DataFrame:
        # A key that is inserted has no current row, but may have old versions to correct.
        if not self.spec.overwritten:
            accepted = accepted.where(quoted_col(ACTION) != INSERT)
        return join(stored.alias(TARGET), accepted.alias(SOURCE), how)

    def _is_updated(self) -> Column:
        if not self.spec.keeps_history:
            return (quoted_col(ACTION) == UPDATE) & self.rule.fires
        return quoted_col(ACTION).isin(UPDATE, CLOSE) & quoted_col(
            TARGET, self.spec.flag
        )

    def _is_corrected(self) -> Column:
        return (quoted_col(ACTION) != CLOSE) & self.rule.corrects()

    def _row_after(self) -> list[Column]:
        """The columns of a stored row after the merge, over the join that ``_pair`` makes."""
        row = {name: quoted_col(TARGET, name) for name in self.schema.names}
        changes = [(self._is_updated(), self.rule.assignments())]
        if self.spec.overwritten:
            changes.append((self._is_corrected(), self.rule.corrections()))
        for condition, values in changes:
            for name, value in bookkeeping.cast_to_table_types(
                self.schema, values
            ).items():
                row[name] = when(condition, value).otherwise(row[name])
        return [value.alias(name) for name, value in row.items()]


def _with_typed_nulls(source: DataFrame, target: DataFrame | None) -> DataFrame:
    """Give each bare ``lit(None)`` column the table's type, or else that of text."""
    for field in source.schema:
        if isinstance(field.dataType, NullType):
            stored = (
                None if target is None else get_column_type(target.schema, field.name)
            )
            source = source.withColumn(
                field.name, lit(None).cast(stored or StringType())
            )
    return source


def _with_action(
    rows: DataFrame, action: str | Column, reason: Column | None = None
) -> DataFrame:
    return rows.withColumns(
        {ACTION: lit(action), REJECT_REASON: lit(reason).cast("string")}
    )


def _mark_insert_or_reject(rows: DataFrame, reason: Column) -> DataFrame:
    return _with_action(rows, when(reason.isNull(), INSERT).otherwise(REJECT), reason)
