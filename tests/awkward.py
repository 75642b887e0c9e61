"""Generate a small test warehouse in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed strings. Values are drawn from tiny
domains, so ties, duplicates, nulls, overlaps and exact boundaries are common, and one hot key
accounts for a third of each table.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from dimledger.sources.catalog import SCHEMAS
from tests.helpers import make_arrow_table

HOT_ID = 2**40
NAMES = [None, "Ann", "Ann", "Ann", "ann", "", "～", "\U0001f600"]
AGES = [None, 30, 30, 30, 33, 36, 42, -(2**31), 2**31 - 1]
CITIES = [None, "Oslo", "Oslo", "Oslo", " OSLO ", "", "Bodé", "Bodé"]
TIMES = [
    datetime(1500, 3, 1),
    datetime(2021, 1, 1),
    datetime(2022, 6, 1, 0, 0, 0, 1),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 15),
    datetime(2023, 7, 1),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 4, 1),
    datetime(9999, 12, 31),
]
LOADS = [
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30, 0, 5),
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
]
TIME_TEXTS = [
    *[None, "2020-02-29 23:59:59", "2018-03-11 02:30:00", "0001-01-01 00:00:00"] * 5,
    "1582-10-10 12:00:00",
    "1500-02-29 00:00:00",
    "2019-02-29 00:00:00",
    "0000-01-01 00:00:00",
    "2020-01-01 24:00:00",
    "2020-01-01 23:59:60",
    "2020-01-01 00:00:00\n",
    "2020-01-01T00:00:00",
    "٢020-01-01 00:00:00",
    "",
]
ID_TEXTS = [*["7", "007", "9" * 18] * 6, None, "9" * 19, "-1", " 7", "7\n", "٧"]
AGE_TEXTS = [*[None, "-1", "030"] * 6, "", "+3", "3.0", "1" * 10]
FLAG_TEXTS = [*["true", "FALSE"] * 8, None, "t", "1", " true", "falſe"]


def write_warehouse(output_dir: Path, seed: int, size: int = 150) -> Path:
    """Write each input table as several Parquet files. A ``size`` of 0 writes empty tables."""
    for name, rows in _generate_tables(random.Random(seed), size).items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = make_arrow_table(rows[part::3], SCHEMAS[name])
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return output_dir


def _generate_tables(rng: random.Random, size: int) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_id() -> int | None:
        return choice([HOT_ID] * 4 + [None] + [rng.randrange(size // 2)] * 7)

    def random_attributes() -> tuple:
        return choice(
            [("Ann", 30, "Oslo"), (choice(NAMES), choice(AGES), choice(CITIES))]
        )

    def make_person() -> tuple:
        return random_id(), *random_attributes(), choice([None, "a note", "another"])

    def random_time() -> datetime | None:
        return choice([None, None, *TIMES])

    def random_flag() -> bool | None:
        return choice([True, True, False, False, None])

    def random_validity() -> tuple:
        start, end = sorted([choice(TIMES), choice(TIMES)])
        return choice(
            [
                (start, end, False),
                (start, None, True),
                (random_time(), random_time(), random_flag()),
            ]
        )

    def make_account() -> tuple:
        key = random_id(), choice(["card"] * 6 + ["Card", "", None])
        terms = (
            choice(["gold", "gold", None]),
            choice([1, 1, 2]),
            choice([Decimal("1.50")] * 4 + [None]),
        )
        domains = (
            [0.0, -0.0, float("nan"), None],
            [["a", "b"], ["b", "a"], [], [None], None],
            [{"street": None, "city": None}, {"street": "x", "city": None}, None],
            [
                [("a", "1"), ("b", None)],
                [("b", None), ("a", "1")],
                [("a", "1")],
                [],
                None,
            ],
            [b"\x00", b"", None],
        )
        return (
            *key,
            *terms,
            *[choice([domain[0]] * 3 + [choice(domain)]) for domain in domains],
        )

    def make_rows(make_row: Callable[[int], tuple], multiplier: int = 1) -> list[tuple]:
        return [make_row(row_id) for row_id in range(size * multiplier)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    def make_legacy_row(row_id: int) -> tuple:
        start = choice(TIME_TEXTS)
        end = choice(TIME_TEXTS)
        return (
            row_id,
            choice(ID_TEXTS),
            "Ann",
            choice(AGE_TEXTS),
            None,
            start,
            end,
            choice(FLAG_TEXTS),
        )

    def make_payment(row_id: int) -> tuple:
        return (
            row_id,
            random_id(),
            random_time(),
            choice([None, Decimal("-9.99"), Decimal(row_id)]),
        )

    def make_id_change(row_id: int) -> tuple:
        return (
            row_id,
            choice([row_id + 1] * 12 + [random_id(), random_id(), row_id]),
            random_time(),
        )

    # One load and one snapshot contain only a single row with a null ID.
    null_key_loads = [datetime(2024, 4, 15)] if size else []
    return {
        "person_type1": add_duplicates(
            make_rows(lambda _: (*make_person(), random_time(), random_time()))
        ),
        "person_type2": add_duplicates(
            make_rows(
                lambda _: (
                    *make_person(),
                    *random_validity(),
                    random_time(),
                    random_time(),
                ),
                2,
            )
        ),
        "person_type3": add_duplicates(
            make_rows(lambda _: (*make_person(), choice(CITIES), random_flag()))
        ),
        "person_batch": add_duplicates(
            make_rows(lambda _: (*make_person(), random_time(), choice(CITIES)))
        ),
        "person_feed": add_duplicates(
            make_rows(lambda n: (n, choice(LOADS), random_time(), *make_person()), 4)
        )
        + [(-1, ts, None, None, *random_attributes(), None) for ts in null_key_loads],
        "person_snapshots": add_duplicates(
            make_rows(lambda _: (random_id(), choice(LOADS), *random_attributes()), 4)
        )
        + [(None, ts, *random_attributes()) for ts in null_key_loads],
        "legacy_export": make_rows(make_legacy_row, 2),
        "account_dim": add_duplicates(
            make_rows(
                lambda n: (
                    *make_account(),
                    choice([None, date(2020, 1, 1 + n % 9)]),
                    *random_validity(),
                ),
                3,
            )
        ),
        "account_batch": add_duplicates(make_rows(lambda _: (*make_account(), "web"))),
        "payments": make_rows(make_payment, 3),
        "id_changes": make_rows(make_id_change),
        "city_territories": [
            (choice(CITIES[1:]), choice(["north", "south"]), *random_validity())
            for _ in range(size // 10)
        ],
    }
