"""Streaming must match batch results despite failures, duplicates and out-of-order data."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter

from dimledger import Dimension, MergeSpec, VersionedTable, apply_scd, settings
from dimledger.operators.facts import FactSpec
from dimledger.operators.history import build_event_time_history
from dimledger.operators.temporal import VersionIndex
from dimledger.sources.table import CLOSED, REJECTED, Draft
from dimledger.streaming import dimensions, intake, runner
from dimledger.streaming.replay import replay
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    make_df,
    get_query_plan,
)

CITY_DIMENSION = Dimension(["id"], ["city"])
FEED_SCHEMA = "change_id int, load_at timestamp_ntz, changed_at timestamp_ntz, id int, city string"
T1, T2, T3 = (datetime(2024, month, 1) for month in (1, 2, 3))
NO_BROADCAST_CONF = {
    settings.BROADCAST_BYTES.key: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SMALL_TASKS_CONF = {settings.SORT_ROWS.key: "1000", settings.HOT_KEY_ROWS.key: "400"}


def generate_city_changes(spark, start: int, end: int) -> DataFrame:
    """Generate change records for 499 keys: 1% dated in March, the rest in January and February."""
    month_expr = "if(id % 100 = 0, 3, 1 + id % 2)"
    return spark.range(start, end, numPartitions=4).selectExpr(
        "id AS change_id",
        f"make_timestamp_ntz(2024, {month_expr}, 1 + id % 27, 0, 0, 0) AS changed_at",
        "id % 499 AS id",
        "string(id % 5) AS city",
    )


@pytest.fixture
def send(spark, table):
    """Return a function that passes lists of rows to a sink as consecutive micro-batches."""

    def send_batches(sink, *batches):
        for batch_id, rows in enumerate(batches, table.newest_version()):
            runner.apply_micro_batch(
                table, sink, make_df(spark, rows, FEED_SCHEMA), batch_id
            )

    return send_batches


@pytest.fixture
def folders_read(monkeypatch) -> list[str]:
    """Record every table folder that is opened for reading."""
    opened_folders = []

    def spy(table, folders, schema, read=VersionedTable.read_folders):
        opened_folders.extend(folders)
        return read(table, folders, schema)

    monkeypatch.setattr(VersionedTable, "read_folders", spy)
    return opened_folders


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[str]:
    """Record the input columns of every shuffle upstream of a checkpoint or write."""
    shuffle_inputs = []
    df_class = type(spark.range(0))

    def record_shuffles(df):
        shuffle_inputs.extend(
            re.findall(r"\(\d+\) Exchange\nInput (.*)", get_query_plan(df))
        )
        return df

    def spy(draft, name, df, write=Draft.write, **options):
        return write(draft, name, record_shuffles(df), **options)

    monkeypatch.setattr(Draft, "write", spy)
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df, checkpoint=df_class.checkpoint: checkpoint(record_shuffles(df)),
    )
    return shuffle_inputs


@pytest.mark.parametrize("after_commit", [False, True])
def test_micro_batches_are_applied_exactly_once_despite_crash_around_commit(
    spark, table, tmp_path, monkeypatch, after_commit
):
    landing_dir = str(tmp_path / "landing")
    for i in range(3):
        make_df(spark, [(i, T3, T1, i, "a")], FEED_SCHEMA).write.parquet(
            landing_dir, mode="append"
        )
    stream_df = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
    )

    def append_sink(table, batch_df):
        draft = table.begin()
        draft.write("rows", batch_df, append=True)
        return draft

    def failing_commit(draft, commit=Draft.commit, **log):
        if log["increment"] != 1:
            return commit(draft, **log)
        if after_commit:
            commit(draft, **log)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "commit", failing_commit)
        runner.start(stream_df, table, append_sink).awaitTermination()
    assert table.read().count() == 1 + after_commit

    runner.start(stream_df, table, append_sink).awaitTermination()
    assert_same_rows(table.read(), spark.read.parquet(landing_dir))


def test_interrupted_replay_completes_on_rerun(spark, table):
    df = make_df(spark, [(i, T3, T1, i, "a") for i in (0, 1, 1, 2)], FEED_SCHEMA)
    sink = intake.validated_records_sink(CITY_DIMENSION)
    batch_col = df.change_id

    def failing_sink(table, batch_df):
        if table.exists():
            raise OSError("power cut")
        return sink(table, batch_df)

    with pytest.raises(StreamingQueryException, match="power cut"):
        replay(df, batch_col, table, failing_sink)
    for _ in range(2):
        replay(df, batch_col, table, sink)
    assert_same_rows(table.read().select("change_id"), [(0,), (1,), (2,)])


def test_late_record_does_not_overwrite_newer_record(send, table):
    first_batch = [(2, T3, T2, 1, "new")]
    second_batch = [
        (3, T3, T1, 1, "old"),
        (4, T3, None, 1, "undated"),
        (5, T3, T3, None, "nobody"),
    ]
    send(dimensions.latest_values_sink(CITY_DIMENSION), first_batch, second_batch, [])
    assert_same_rows(table.read(), [(1, "new", T2, 2)])
    assert_same_rows(table.dataset(REJECTED).select("change_id"), [(4,), (5,)])


def test_late_record_turns_noop_record_into_new_version(send, table):
    initial_rows = [
        (1, T3, T1, 1, "home"),
        (2, T3, T3, 1, "home"),
        (3, T3, T1, 2, "home"),
    ]
    send(
        dimensions.event_time_history_sink(CITY_DIMENSION),
        initial_rows,
        [(4, T3, T2, 1, "away")],
    )
    assert_same_rows(
        table.read(),
        [
            (1, "home", T1, T2, False),
            (1, "away", T2, T3, False),
            (1, "home", T3, None, True),
            (2, "home", T1, None, True),
        ],
    )


def test_rejects_history_not_built_by_stream(spark, send, table):
    apply_scd(
        spark, make_df(spark, [(1, "home")], "id int, city string"), table.path, ["id"]
    )
    with pytest.raises(ValueError, match="no records"):
        send(
            dimensions.event_time_history_sink(CITY_DIMENSION), [(1, T3, T2, 1, "away")]
        )


def test_type3_stream_fails_on_out_of_order_loads(send, table):
    sink = dimensions.ordered_loads_sink(
        MergeSpec(["id"], scd_type=3, previous=["city"], audit=False)
    )
    with pytest.raises(ValueError, match="has arrived after"):
        send(sink, [(1, T2, T1, 1, "a")], [(2, T1, T1, 1, "b")])
    assert_same_rows(table.read(), [(1, "a", None)])


def test_daily_counts_ignore_duplicates_and_apply_exact_lateness_threshold(send, table):
    on_time = (1, T2, T1, 1, "a")
    late = (2, T2 + timedelta(microseconds=1), T1, 1, "b")
    send(
        intake.daily_counts_sink(CITY_DIMENSION, timedelta(days=31)),
        [on_time, on_time],
        [late, on_time],
    )
    assert_same_rows(table.read(), [(date(2024, 1, 1), 2, 1, 1)])


def test_late_record_rewrites_only_affected_closed_partitions(
    send, table, folders_read
):
    def make_record(month: int, day: int = 1) -> tuple:
        return (
            100 * month + day,
            T3,
            datetime(2024, month, day),
            1,
            f"stop {month}.{day}",
        )

    def get_closed_partitions() -> set[str]:
        return set(table.state().datasets[CLOSED].folders)

    sink = dimensions.event_time_history_sink(CITY_DIMENSION)
    send(sink, [make_record(month) for month in range(1, 7)])
    before = get_closed_partitions()
    folders_read.clear()
    send(sink, [make_record(7)])
    assert before < get_closed_partitions()
    assert {folder.rpartition("=")[2] for folder in folders_read if "=" in folder} == {
        "202407"
    }

    folders_read.clear()
    send(sink, [make_record(2, 15)])
    assert [folder[-6:] for folder in before - get_closed_partitions()] == ["202403"]
    assert all(
        folders_read.count(folder) <= 1 for folder in before & get_closed_partitions()
    )
    assert table.read().count() == 8


def test_history_with_deletes_and_reinserts_is_independent_of_arrival_order(
    send, table
):
    rng = random.Random(0)
    timestamps = [datetime(2024, 1 + n // 2, 1 + n % 2) for n in range(10)]
    rows = [
        (
            n,
            T3,
            rng.choice(timestamps),
            rng.randrange(25),
            rng.choice(["a", "a", None, "gone"]),
        )
        for n in range(200)
    ]
    arrivals = rng.sample(rows + rows[:30], 230)
    sink = dimensions.event_time_history_sink(
        CITY_DIMENSION, deletes_when="city = 'gone'"
    )
    send(sink, arrivals[:90], arrivals[90:93], [], arrivals[93:200], arrivals[200:])

    by_precedence = sorted(rows, key=lambda row: (row[4] == "gone", row[0]))
    expected, current = [], {}
    for (key, changed_at), city in sorted(
        {(row[3], row[2]): row[4] for row in by_precedence}.items()
    ):
        if key in current and current[key][1] != city:
            current.pop(key)[3:] = (
                changed_at,
                False,
                "delete" if city == "gone" else "update",
            )
        if key not in current and city != "gone":
            current[key] = [key, city, changed_at, None, True, None]
            expected.append(current[key])
    assert_same_rows(table.read(), expected)


def test_large_micro_batch_with_late_deletes_shuffles_attributes_once(
    spark, send, table, shuffles
):
    sink = dimensions.event_time_history_sink(
        CITY_DIMENSION, deletes_when="city = 'gone'"
    )
    send(
        sink,
        [
            (1, T3, T1, 1, "a"),
            (2, T3, T3, 1, "b"),
            (3, T3, T1, 2, "a"),
            (4, T3, T3, 2, "b"),
        ],
    )
    shuffles.clear()
    with configured(spark, NO_BROADCAST_CONF):
        send(sink, [(5, T3, T2, 1, "gone")])
    assert sum("city" in columns for columns in shuffles) == 1
    assert_same_rows(
        table.read(),
        [
            (1, "a", T1, T2, False, "delete"),
            (1, "b", T3, None, True, None),
            (2, "a", T1, T3, False, "update"),
            (2, "b", T3, None, True, None),
        ],
    )


def test_large_micro_batch_with_hot_key_avoids_extra_partition_scans(
    spark, send, table, folders_read
):
    def make_record(key: int, month: int, city: str) -> tuple:
        return 100 * key + month, T3, datetime(2023, month, 1), key, city

    initial_rows = [
        make_record(1, month, str(month // 3)) for month in (1, 3, 4, 6, 7, 9, 12)
    ]
    initial_rows += [
        make_record(2, 1, "a"),
        make_record(2, 9, "b"),
        make_record(3, 2, "a"),
        make_record(3, 9, "b"),
    ]
    late_rows = [
        make_record(1, 5, "away"),
        make_record(1, 8, "3"),
        make_record(3, 8, "b"),
        initial_rows[4],
    ]
    sink = dimensions.event_time_history_sink(CITY_DIMENSION)
    send(sink, initial_rows)
    before = set(table.state().datasets[CLOSED].folders)
    folders_read.clear()
    with configured(spark, LARGE_SCALE_CONF):
        send(sink, late_rows)

    rewritten = before - set(table.state().datasets[CLOSED].folders)
    assert sorted(folder[-6:] for folder in rewritten) == ["202306", "202309", "202312"]
    # Each rewritten partition is read twice: to load its versions and to count the removed rows.
    assert {folders_read.count(folder) for folder in rewritten} == {2}
    expected_df = build_event_time_history(
        make_df(spark, initial_rows + late_rows, FEED_SCHEMA), CITY_DIMENSION
    ).rows
    assert_same_rows(table.read(), expected_df.select(CITY_DIMENSION.history_columns))


@pytest.mark.parametrize(
    "joins", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_partition_size_stays_bounded_as_history_grows(
    spark, table, monkeypatch, joins
):
    max_partition_sizes = []

    def spy(versions_df, dimension, split=dimensions._by_dataset):
        counts_df = (
            versions_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        max_partition_sizes.append(max(count for _, count in counts_df.collect()))
        return split(versions_df, dimension)

    monkeypatch.setattr(dimensions, "_by_dataset", spy)
    sink = dimensions.event_time_history_sink(CITY_DIMENSION)
    with configured(spark, SMALL_TASKS_CONF | joins):
        runner.apply_micro_batch(table, sink, generate_city_changes(spark, 0, 3000), 0)
        runner.apply_micro_batch(
            table, sink, generate_city_changes(spark, 3000, 4500), 1
        )

    assert [size < 700 for size in max_partition_sizes] == [True, True]
    expected_df = build_event_time_history(
        generate_city_changes(spark, 0, 4500), CITY_DIMENSION
    ).rows
    assert_same_rows(table.read(), expected_df.select(CITY_DIMENSION.history_columns))


def test_large_micro_batch_shuffles_only_sparse_months_on_write(spark, table):
    def count_files_by_month(name: str) -> Counter:
        return Counter(
            file.split("/")[-2][-6:] for file in table.dataset(name).inputFiles()
        )

    records_df = generate_city_changes(spark, 0, 4000)
    with configured(spark, SMALL_TASKS_CONF):
        runner.apply_micro_batch(
            table, dimensions.event_time_history_sink(CITY_DIMENSION), records_df, 0
        )

    assert count_files_by_month(dimensions.RECORDS) == {
        "202401": 4,
        "202402": 4,
        "202403": 1,
    }
    assert count_files_by_month(CLOSED) == {"202401": 4, "202402": 4, "202403": 1}
    assert_same_rows(
        table.dataset(dimensions.RECORDS).select(records_df.columns), records_df
    )


def test_replay_uses_concurrent_writers_and_restores_session_conf(
    spark, table, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []

    def spy(writer, path, write=DataFrameWriter.parquet, **options):
        writer_limits.append(int(spark.conf.get(conf_key)))
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    df = make_df(spark, [(1, T3, T1, 1, "a")], FEED_SCHEMA)
    with configured(spark, {conf_key: "0"}):
        replay(df, df.change_id, table, intake.validated_records_sink(CITY_DIMENSION))
        assert spark.conf.get(conf_key) == "0"
    assert writer_limits[0] == 8


@pytest.mark.parametrize(
    ("sink", "period"),
    [
        (lambda: intake.validated_records_sink(CITY_DIMENSION), "20240201"),
        (lambda: intake.daily_counts_sink(CITY_DIMENSION, timedelta(days=1)), "202402"),
    ],
)
def test_micro_batch_reads_only_matching_dedup_state_partitions(
    send, folders_read, sink, period
):
    initial_rows = [(n, ts, ts, 1, "a") for n, ts in enumerate([T1, T2, T3])]
    send(sink(), initial_rows)
    folders_read.clear()
    send(sink(), [initial_rows[1], (9, T2, T2, 2, "b")])
    assert {folder.split("=")[1] for folder in folders_read if "/seen/" in folder} == {
        period
    }


def test_small_fact_batch_does_not_shuffle_large_index(spark, table, monkeypatch):
    history_df = spark.range(5000).selectExpr(
        "id", "'a' AS city", "timestamp_ntz '2020-01-01' AS effective_date"
    )
    history_df = history_df.selectExpr("*", "cast(null AS timestamp_ntz) AS end_date")
    plans = []

    def spy(draft, df, *args, write=Draft.write_split):
        plans.append(get_query_plan(df))
        write(draft, df, *args)

    monkeypatch.setattr(Draft, "write_split", spy)
    broadcast_conf = {
        settings.BROADCAST_BYTES.key: "9000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, broadcast_conf):
        sink = intake.fact_lookup_sink(
            FactSpec(["payer"], "at"), VersionIndex(history_df, CITY_DIMENSION)
        )
        for batch_id, payers in enumerate([range(3), range(3000)]):
            facts_df = make_df(
                spark, [(n, T1) for n in payers], "payer bigint, at timestamp_ntz"
            )
            runner.apply_micro_batch(table, sink, facts_df, batch_id)
    assert ["hashpartitioning" in plan for plan in plans] == [False, True]
    assert table.read().count() == 3003
