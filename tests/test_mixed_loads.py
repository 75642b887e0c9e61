"""Check loads of mixed SCD types, modes and options on one table against a reference model.

The reference model merges lists of dictionaries row by row. All rows are randomly generated.
"""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from dimledger import MergeSpec, Mode, VersionedTable, create_or_merge
from tests.helpers import assert_same_rows, make_df

COLUMN_TYPES = {
    "id": "int",
    "name": "string",
    "city": "string",
    "note": "string",
    "prev_city": "string",
    "effective_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "is_current": "boolean",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}


def reference_merge(
    table: list[dict], batch: list[dict], spec: MergeSpec, as_of: datetime
) -> int:
    """Merge ``batch`` into ``table`` in place, and return the number of rejected rows."""
    audit_values = {"updated_at": as_of} if spec.audit else {}
    close_values = audit_values | {"end_date": as_of, "is_current": False}
    uses_current_flag = spec.scd_type == 2 or (
        spec.scd_type == 3 and spec.mode is not Mode.CLASSIC
    )
    target_rows, rejected_count = list(table), 0

    def insert(row: dict) -> None:
        new = {name: row.get(name) for name in COLUMN_TYPES}
        new |= {"created_at": as_of} | audit_values if spec.audit else {}
        new |= {"effective_date": as_of} if spec.scd_type == 2 else {}
        table.append(new | {"is_current": True} if uses_current_flag else new)

    def has_changed(old: dict, row: dict) -> bool:
        pairs = [(old[name], row[name]) for name in spec.compared]
        return any(
            a != b and (spec.is_standard or None not in (a, b)) for a, b in pairs
        )

    def is_load_stale(versions: list[dict]) -> bool:
        return any(
            old["effective_date"] and old["effective_date"] >= as_of for old in versions
        )

    def update_in_place(old: dict, row: dict) -> None:
        values = {name: row[name] for name in spec.compared}
        if spec.scd_type == 1 and not spec.is_standard:
            old |= values
        elif has_changed(old, row) and (old["is_current"] or not uses_current_flag):
            if spec.scd_type == 3 and (
                old["city"] != row["city"] or not spec.is_standard
            ):
                old["prev_city"] = old["city"]
            old |= values | (close_values if spec.scd_type == 2 else audit_values)

    for key in {row["id"] for row in batch + target_rows}:
        batch_rows = [row for row in batch if row["id"] == key]
        matches = [old for old in target_rows if key is not None and old["id"] == key]
        current = [old for old in matches if old["is_current"]]
        if spec.sequence and key is not None:
            batch_rows = sorted(batch_rows, key=lambda row: row["sent"])[-1:]

        if not batch_rows:
            for old in (
                current if spec.close_missing and not is_load_stale(current) else []
            ):
                old |= close_values
        elif (key is None or len(batch_rows) > 1) and (spec.is_standard or matches):
            rejected_count += len(batch_rows)
        elif not matches:
            for row in batch_rows:
                insert(row)
        elif not spec.keeps_history:
            for old in matches:
                update_in_place(old, batch_rows[0])
        elif (
            changed := any(has_changed(old, batch_rows[0]) for old in current)
        ) and is_load_stale(current):
            rejected_count += 1
        else:
            if changed or not current:
                inherited = {
                    name: min(
                        filter(None, (old[name] for old in current)), default=None
                    )
                    for name in ("note", "prev_city")
                }
                insert(inherited | batch_rows[0])
                for old in current:
                    old |= close_values
            for old in matches:
                if spec.overwritten and old["name"] != batch_rows[0]["name"]:
                    old |= audit_values | {"name": batch_rows[0]["name"]}
    return rejected_count


def random_spec(rng: random.Random) -> MergeSpec:
    scd_type = rng.choice([1, 2, 2, 2, 3])
    mode = rng.choice([Mode.STANDARD] * 2 + list(Mode))
    keeps_history = scd_type == 2 and mode is Mode.STANDARD
    tracked = rng.choice([["city"], ["city", "name"]])
    is_hybrid = keeps_history and "name" not in tracked and rng.random() < 0.5
    return MergeSpec(
        ["id"],
        tracked,
        scd_type=scd_type,
        mode=mode,
        previous=["city"],
        audit=rng.random() < 0.5,
        sequence=rng.choice([[], ["sent"]]),
        overwritten=["name"] if is_hybrid else [],
        close_missing=keeps_history and rng.random() < 0.3,
    )


def random_batch(rng: random.Random) -> list[dict]:
    string_cols = ["name", "city", *rng.choice([[], ["note"]])]
    return [
        {"id": rng.choice([None, 0, 0, 0, *range(12)]), "sent": sequence_number}
        | {name: rng.choice([None, "a", "a", "b"]) for name in string_cols}
        for sequence_number in rng.sample(range(99), rng.choice([1, 2, 12, 20]))
    ]


def assert_loads_match_reference(table: VersionedTable, seed: int, loads: int) -> None:
    rng, expected = random.Random(seed), []
    table.replace(
        make_df(table.spark, [], ", ".join(map(" ".join, COLUMN_TYPES.items())))
    )
    for load_index in range(loads):
        # Add jitter so that some loads arrive out of order.
        as_of = datetime(2000 + load_index + rng.randrange(3), 1, 1)
        spec, batch = random_spec(rng), random_batch(rng)
        schema = ", ".join(
            f"{name} {COLUMN_TYPES.get(name, 'int')}" for name in batch[0]
        )
        batch_df = make_df(table.spark, [tuple(row.values()) for row in batch], schema)

        create_or_merge(
            table, batch_df if spec.sequence else batch_df.drop("sent"), spec, as_of
        )
        rejected_count = reference_merge(expected, batch, spec, as_of)
        assert_same_rows(table.read(), expected)
        log = table.state().log
        assert (log["rejected_rows"], log["table_rows"]) == (
            rejected_count,
            len(expected),
        )


@pytest.mark.parametrize("seed", [0, 1])
def test_mixed_loads_match_reference_model(table, seed):
    assert_loads_match_reference(table, seed, loads=8)
