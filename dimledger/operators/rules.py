"""Update rules, per SCD type and mode, for a target row that matches a source row.

The expressions are evaluated over a join whose sides are aliased ``target`` and ``source``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct, when
from pyspark.sql.types import StructType

from dimledger.functions.columns import (
    any_of,
    quoted_col,
    get_column_type,
    exclude_names,
)
from dimledger.functions.compare import differs, differs_ignoring_nulls
from dimledger.operators import bookkeeping
from dimledger.spec import MergeSpec

TARGET, SOURCE = "target", "source"


@dataclass(frozen=True)
class UpdateRule:
    """The update rule that ``spec`` defines for a target with schema ``table``, as of ``now``."""

    table: StructType
    spec: MergeSpec
    now: Column

    @cached_property
    def fires(self) -> Column:
        """Whether the target row should be updated; never null."""
        should_update = self._changed()
        if bookkeeping.updates_current_rows_only(self.table, self.spec):
            should_update = quoted_col(TARGET, self.spec.flag) & should_update
        if self.spec.sequence and not exclude_names(
            self.spec.sequence, self.spec.tracked
        ):
            should_update = (
                self._position(SOURCE) > self._position(TARGET)
            ) & should_update
        return should_update.eqNullSafe(True)

    def assignments(self) -> dict[str, Column]:
        """Return the column assignments for rows where ``fires`` is true."""
        spec = self.spec
        if spec.keeps_history:
            return bookkeeping.expiry_metadata(spec, self.now)
        updates = {name: self._incoming(name) for name in spec.compared}
        updates |= {
            previous_col: self._shift(name, previous_col)
            for name, previous_col in spec.previous_columns.items()
        }
        if spec.scd_type == 2:
            return updates | bookkeeping.expiry_metadata(spec, self.now)
        if self._is_unconditional:
            return updates
        return updates | bookkeeping.update_metadata(spec, self.now)

    def corrects(self) -> Column:
        """Return a predicate matching versions, current or not, that differ in an overwritten column."""
        return any_of(self._differs(name) for name in self.spec.overwritten)

    def corrections(self) -> dict[str, Column]:
        """Return the column assignments for versions matched by ``corrects``."""
        updates = {name: self._incoming(name) for name in self.spec.overwritten}
        return updates | bookkeeping.update_metadata(self.spec, self.now)

    @cached_property
    def _opening_stamps(self) -> dict[str, Column]:
        return bookkeeping.new_row_metadata(self.spec, self.now)

    @property
    def _is_unconditional(self) -> bool:
        return self.spec.scd_type == 1 and not self.spec.is_standard

    def _changed(self) -> Column:
        condition = self.spec.condition
        if condition is not None:
            return expr(condition) if isinstance(condition, str) else condition
        if self._is_unconditional:
            return lit(bool(self.spec.compared))
        return any_of(self._differs(name) for name in self.spec.compared)

    def _differs(self, name: str) -> Column:
        compare = differs if self.spec.is_standard else differs_ignoring_nulls
        return compare(
            quoted_col(TARGET, name),
            self._incoming(name),
            get_column_type(self.table, name),
        )

    def _incoming(self, name: str) -> Column:
        """Return the source value, or the newly generated value for a tracked metadata column."""
        metadata = {
            metadata_col.lower(): value
            for metadata_col, value in self._opening_stamps.items()
        }
        return metadata.get(name.lower(), quoted_col(SOURCE, name))

    def _shift(self, name: str, previous_col: str) -> Column:
        (old_value,) = bookkeeping.cast_to_table_types(
            self.table, {previous_col: quoted_col(TARGET, name)}
        ).values()
        if not self.spec.is_standard:
            return old_value
        return when(self._differs(name), old_value).otherwise(
            quoted_col(TARGET, previous_col)
        )

    def _position(self, side: str) -> Column:
        return struct(*[quoted_col(side, name) for name in self.spec.sequence])
