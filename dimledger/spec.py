"""Specifications for dimension columns, SCD merge rules and change feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from dimledger.functions.columns import (
    filter_names,
    quoted_col,
    all_not_null,
    struct_of,
    exclude_names,
)

PREVIOUS_PREFIX = "prev_"


class Mode(str, Enum):
    """The merge semantics to apply.

    ``STANDARD`` uses null-safe change detection, rejects null and duplicate keys, preserves the old
    values of a Type 2 version and shifts each Type 3 column independently.

    The classic modes reproduce the output of the common single-statement ``MERGE``, for tables and
    consumers that depend on it. They compare with ``!=``, insert null keys and duplicate new keys,
    expire a Type 2 row in place without inserting a new version, and shift all Type 3 columns
    together, as strings. ``CLASSIC`` never writes audit columns. ``CLASSIC_AUDITED`` does, and for
    Type 3 it compares only current rows and only the columns whose previous value is stored.
    """

    STANDARD = "standard"
    CLASSIC = "classic"
    CLASSIC_AUDITED = "classic_audited"


@dataclass(frozen=True, eq=False)
class Dimension:
    """The key, tracked and validity columns of a dimension.

    Attributes:
        keys: Business key columns.
        tracked: Attribute columns tracked for changes.
        start: Inclusive start of a Type 2 version. Null means unbounded.
        end: Exclusive end of a Type 2 version. Null means open-ended.
        flag: Current-version flag. Null is treated as false.
    """

    keys: Sequence[str]
    tracked: Sequence[str] = ()
    start: str = "effective_date"
    end: str = "end_date"
    flag: str = "is_current"

    def __post_init__(self) -> None:
        self._freeze_names("keys", "tracked")
        if not self.keys:
            raise ValueError("At least one key column is required.")

    def _freeze_names(self, *attributes: str) -> None:
        for attribute in attributes:
            names = getattr(self, attribute) or ()
            if isinstance(names, str):
                raise ValueError(
                    f"{attribute} must be a list of column names, not {names!r}."
                )
            object.__setattr__(self, attribute, tuple(dict.fromkeys(names)))

    @property
    def validity(self) -> tuple[str, str, str]:
        return self.start, self.end, self.flag

    @property
    def history_columns(self) -> list[str]:
        """The key, tracked and validity column names."""
        return [*self.keys, *self.tracked, *self.validity]

    def has_key(self) -> Column:
        return all_not_null(self.keys)

    def is_current(self) -> Column:
        return quoted_col(self.flag).eqNullSafe(True)

    def covers(self, as_of: Column) -> Column:
        """Return whether the validity interval contains ``as_of``, ignoring the current flag."""
        start = quoted_col(self.start)
        end = quoted_col(self.end)
        return (start.isNull() | (start <= as_of)) & (end.isNull() | (end > as_of))

    def covers_nothing(self) -> Column:
        return coalesce(quoted_col(self.end) <= quoted_col(self.start), lit(False))

    def values(self) -> Column:
        """Return the tracked columns as a struct."""
        return struct_of(self.tracked)

    def version(self) -> Column:
        """Return a struct of the start and tracked columns. On conflict, the greatest is kept."""
        return struct_of([self.start, *self.tracked])


@dataclass(frozen=True, eq=False, kw_only=True)
class MergeSpec(Dimension):
    """A dimension together with the rules for merging batches into it.

    Attributes:
        scd_type: 1 overwrites, 2 keeps version history, 3 stores the previous and current values.
        previous: Type 3 columns whose previous value is stored in ``prev_<column>``.
        audit: Whether to maintain ``created_at`` and ``updated_at``.
        actor: With ``audit``, the name to record in ``created_by`` and ``updated_by``.
        condition: SQL or a ``Column`` over ``target.*`` and ``source.*`` that replaces the default
            change detection on tracked columns in Types 2 and 3. Null is treated as false.
        mode: See ``Mode``.
        sequence: Columns that order the records of a key. If set, a batch may contain duplicate
            keys and the record with the highest sequence is used; records with a null sequence
            value are rejected. These columns are stored only if they are also tracked, in which
            case a target row is updated only by a record that sorts higher.
        overwritten: Type 2 columns that are updated in all versions instead of creating a new one.
        close_missing: Treat the Type 2 batch as a full snapshot and close keys missing from it.
    """

    scd_type: int = 2
    previous: Sequence[str] = ()
    audit: bool = True
    actor: str | None = None
    condition: str | Column | None = None
    mode: Mode | str = Mode.STANDARD
    sequence: Sequence[str] = ()
    overwritten: Sequence[str] = ()
    close_missing: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self._freeze_names("previous", "sequence", "overwritten")
        object.__setattr__(self, "mode", Mode(self.mode))
        if self.mode is Mode.CLASSIC:
            object.__setattr__(self, "audit", False)
        if self.scd_type != 3:
            object.__setattr__(self, "previous", ())

        if self.scd_type not in (1, 2, 3):
            raise ValueError(f"scd_type must be 1, 2 or 3, not {self.scd_type!r}.")
        if self.scd_type == 1 and self.condition is not None:
            raise ValueError("A custom update condition applies to Types 2 and 3 only.")
        if (self.overwritten or self.close_missing) and not self.keeps_history:
            raise ValueError(
                "Overwritten columns and closing missing keys need standard Type 2."
            )
        if filter_names(self.overwritten, [*self.keys, *self.tracked]):
            raise ValueError("An overwritten column can be neither a key nor tracked.")

    @property
    def is_standard(self) -> bool:
        return self.mode is Mode.STANDARD

    @property
    def keeps_history(self) -> bool:
        """Whether a change closes the existing version and inserts a new one."""
        return self.scd_type == 2 and self.is_standard

    @property
    def compared(self) -> list[str]:
        """The columns that are compared for changes and copied from the batch on update."""
        if self.scd_type != 3 or self.mode is Mode.CLASSIC:
            return list(self.tracked)
        if self.mode is Mode.CLASSIC_AUDITED:
            return list(self.previous)
        return [*self.tracked, *exclude_names(self.previous, self.tracked)]

    @property
    def previous_columns(self) -> dict[str, str]:
        """A mapping from each Type 3 column to the column that stores its previous value."""
        return {name: PREVIOUS_PREFIX + name for name in self.previous}


@dataclass(frozen=True)
class Feed:
    """The metadata columns of a change feed in which each record is a full row image.

    Attributes:
        sequence: The source's sequence number. Never null; rows that share it are duplicates.
        load: The load that delivered the record. Never null.
        time: The event time of the change.
    """

    sequence: str = "change_id"
    load: str = "load_at"
    time: str = "changed_at"

    @property
    def columns(self) -> tuple[str, str, str]:
        return self.sequence, self.load, self.time
