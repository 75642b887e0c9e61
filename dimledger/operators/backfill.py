"""Backfill multiple loads in a single pass, with the same result as merging them sequentially.

Sequential merges read and rewrite the table once per load. Instead, the feed is deduplicated to one
record per key and load, changes are detected within each key's records, and the result is joined to
the table once. Every window and array in this module is bounded by the number of loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    collect_list,
    expr,
    first,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from dimledger.functions.columns import (
    any_of,
    quoted_col,
    quoted_cols,
    struct_of,
    get_column_type,
    exclude_names,
)
from dimledger.functions.compare import (
    comparable_struct,
    differs,
    differs_ignoring_nulls,
    min_any_type,
)
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.operators import bookkeeping, schemas
from dimledger.operators.bookkeeping import assign, conform_to_schema
from dimledger.operators.records import (
    STALE,
    ResultWithRejects,
    get_null_key_rejects,
    get_latest_per_load,
    reject,
)
from dimledger.operators.skew import STORED, Lookup, outer_join, size_aware_join
from dimledger.session import materialize_and_measure
from dimledger.spec import Dimension, Feed, MergeSpec


def backfill_overwrites(
    target: DataFrame | None,
    records: DataFrame,
    spec: MergeSpec,
    feed: Feed = Feed(),
    moved_at: str | None = None,
) -> ResultWithRejects:
    """Apply all loads in ``records`` to a standard SCD Type 1 or Type 3 table.

    Args:
        target: The existing table, or None to start from an empty one.
        moved_at: Column that records the last load to shift a value into a previous-value column.
    """
    if spec.scd_type == 2:
        raise ValueError("Use backfill_history for Type 2.")
    if spec.condition is not None:
        raise ValueError("A Type 3 backlog under a condition needs apply_loads.")
    target = _prepare_target(target, records, spec, feed)
    if moved_at and get_column_type(target.schema, moved_at) is None:
        target = target.withColumn(
            moved_at, lit(None).cast(get_column_type(records.schema, feed.load))
        )
    schema = target.schema
    merged = outer_join(target, _net_changes(records, spec, feed), spec.keys)
    first_load = quoted_col("__first", feed.load)

    # Insert each new key from its first record, then update it like any existing row.
    insert_values = {
        name: quoted_col("__first", name)
        for name in _payload_columns(records, spec, feed)
    }
    merged = assign(
        merged,
        ~quoted_col(STORED),
        insert_values | bookkeeping.insert_metadata(schema, spec, first_load),
    )

    def changed_in_first_load(name: str) -> Column:
        return differs(
            quoted_col(name), quoted_col("__first", name), get_column_type(schema, name)
        )

    is_updatable = first_load.isNotNull()
    if bookkeeping.updates_current_rows_only(schema, spec):
        is_updatable &= spec.is_current()
    first_load_changed_at = when(
        any_of(map(changed_in_first_load, spec.compared)), first_load
    )
    changed_at = coalesce(quoted_col("__changed_at"), first_load_changed_at)

    updates = {name: quoted_col("__last", name) for name in spec.compared}
    change_times = []
    for name, previous_name in spec.previous_columns.items():
        last_change = quoted_col("__moves", name)
        updates[previous_name] = (
            when(
                last_change.isNotNull(),
                last_change["old"].cast(get_column_type(schema, previous_name)),
            )
            .when(
                changed_in_first_load(name),
                quoted_col(name).cast(get_column_type(schema, previous_name)),
            )
            .otherwise(quoted_col(previous_name))
        )
        change_times.append(
            coalesce(last_change["at"], when(changed_in_first_load(name), first_load))
        )
    if moved_at and change_times:
        updates[moved_at] = greatest(quoted_col(moved_at), *change_times)
    updates |= bookkeeping.update_metadata(spec, changed_at)
    merged = assign(merged, is_updatable & changed_at.isNotNull(), updates)
    return ResultWithRejects(
        merged.select(quoted_cols(schema.names)), get_null_key_rejects(records, spec)
    )


def backfill_history(
    target: DataFrame | None, records: DataFrame, spec: MergeSpec, feed: Feed = Feed()
) -> ResultWithRejects:
    """A standard Type 2 table after all loads of ``records``, with every intermediate version.

    A change in a load that is not later than the start of the key's current version is rejected as
    stale. A custom update condition has to be given as SQL text.
    """
    if spec.scd_type != 2:
        raise ValueError("Use backfill_overwrites for Types 1 and 3.")
    target = _prepare_target(target, records, spec, feed)
    schema = target.schema
    load_time = quoted_col(feed.load)
    find_changes = (
        _find_changed_records if spec.condition is None else _find_conditional_changes
    )
    changes = find_changes(target, records, spec, feed).withColumn(
        "__next_load", lead(load_time).over(_load_order_window(spec, feed))
    )
    expiry_row_bytes = estimate_row_bytes(
        records.select(quoted_cols([*spec.keys, feed.load])).schema
    )
    changes, metrics = materialize_and_measure(
        changes, bytes=F.sum(when(quoted_col("__next_load").isNull(), expiry_row_bytes))
    )
    accepted = changes.where(~quoted_col("__early"))

    expiry_times = accepted.groupBy(quoted_cols(spec.keys)).agg(
        F.min(load_time).alias("__next_load")
    )
    current = target.where(spec.is_current())
    existing_versions = size_aware_join(
        current, expiry_times, spec.keys, "left", metrics["bytes"]
    )
    new_versions = conform_to_schema(
        accepted,
        existing_versions.schema,
        bookkeeping.new_row_metadata(spec, load_time),
    )
    end_time = quoted_col("__next_load")
    merged = assign(
        existing_versions.union(new_versions),
        end_time.isNotNull(),
        bookkeeping.expiry_metadata(spec, end_time),
    )

    stale = reject(changes.where("__early").select(quoted_cols(records.columns)), STALE)
    return ResultWithRejects(
        merged.select(quoted_cols(schema.names)).union(
            target.where(~spec.is_current())
        ),
        get_null_key_rejects(records, spec).unionByName(stale),
    )


def replay_in_place(
    records: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Replay all loads in ``records`` into a new table using classic Type 2 semantics.

    A key keeps its first record until a later one differs from it, ignoring nulls. The row is then
    overwritten with the later values, expired, and never updated again. Records with a null key
    never match, so each remains a separate current row.
    """
    keys = dimension.keys
    tracked = dimension.tracked
    load_time = quoted_col(feed.load)
    projected = records.select(quoted_cols([feed.sequence, feed.load, *keys, *tracked]))
    state = struct_of([feed.load, *tracked])
    should_expire = any_of(
        differs_ignoring_nulls(
            quoted_col("__first", name),
            quoted_col(name),
            get_column_type(records.schema, name),
        )
        for name in tracked
    )
    keyed_rows = (
        get_latest_per_load(projected, dimension, feed)
        .withColumn("__first", first(state).over(_load_order_window(dimension, feed)))
        .groupBy(quoted_cols(keys))
        .agg(
            min_by(state, load_time).alias("__first"),
            min_by(state, when(should_expire, load_time)).alias("__expiry"),
        )
    )
    null_key_rows = projected.where(~dimension.has_key()).select(
        *quoted_cols(keys), state.alias("__first")
    )
    final_state = coalesce("__expiry", "__first")
    return keyed_rows.unionByName(null_key_rows, allowMissingColumns=True).select(
        *quoted_cols(keys),
        *[final_state[name].alias(name) for name in tracked],
        quoted_col("__first", feed.load).alias(dimension.start),
        quoted_col("__expiry", feed.load).alias(dimension.end),
        quoted_col("__expiry").isNull().alias(dimension.flag),
    )


def replay_conditionally(
    records: DataFrame, dimension: Dimension, condition: str, feed: Feed = Feed()
) -> ResultWithRejects:
    """Build the Type 2 history for all loads in ``records`` using a custom update condition.

    ``condition`` is SQL over ``source.*`` (the incoming record) and ``target.*`` (the record that
    opened the key's current version). Each decision depends on the previous one, which a window
    function cannot express, so each key's records are folded in load order instead.
    """
    payload_columns = [name for name in records.columns if name != feed.sequence]
    is_new_version = _bind_condition(
        condition, target="element_at(__kept, -1)", source="__next"
    )
    fold_sql = f"""
        aggregate(
            slice(__records, 2, size(__records)),
            slice(__records, 1, 1),
            (__kept, __next) -> if({is_new_version}, concat(__kept, array(__next)), __kept)
        )"""

    def build_version(record: Column, index: Column) -> Column:
        end_time = get("__versions", index + 1)[feed.load]
        return struct(
            *[record[name].alias(name) for name in dimension.tracked],
            record[feed.load].alias(dimension.start),
            end_time.alias(dimension.end),
            end_time.isNull().alias(dimension.flag),
        )

    history = (
        get_latest_per_load(records, dimension, feed)
        .groupBy(quoted_cols(dimension.keys))
        .agg(
            _collect_in_load_order(struct_of(payload_columns), feed.load).alias(
                "__records"
            )
        )
        .withColumn("__versions", expr(fold_sql))
        .select(
            *quoted_cols(dimension.keys), inline(transform("__versions", build_version))
        )
    )
    return ResultWithRejects(history, get_null_key_rejects(records, dimension))


def _find_changed_records(
    target: DataFrame, records: DataFrame, spec: MergeSpec, feed: Feed
) -> DataFrame:
    """Return records that change their key's state, with inherited columns and the ``__early`` flag."""
    tracked_values = comparable_struct(target.schema, spec.tracked)
    # A record is unchanged only if it matches all current rows, so those must also match each other.
    stored_values = when(
        F.min(tracked_values) == F.max(tracked_values), F.min(tracked_values)
    ).alias("__stored_values")
    # Stale loads sort first and are never applied, so the first non-stale load is compared to the target.
    non_stale_values = when(~quoted_col("__early"), tracked_values)
    previous_values = coalesce(
        lag(non_stale_values).over(_load_order_window(spec, feed)), "__stored_values"
    )
    return (
        _join_current_state(
            get_latest_per_load(records, spec, feed), target, spec, feed, stored_values
        )
        .withColumn("__differs", ~tracked_values.eqNullSafe(previous_values))
        .where("__differs")
        .drop("__stored_values", "__differs")
    )


def _find_conditional_changes(
    target: DataFrame, records: DataFrame, spec: MergeSpec, feed: Feed
) -> DataFrame:
    """Like ``_find_changed_records``, but detect changes with a custom update condition.

    Up to a key's first change, a join evaluates its records against its current target rows. After
    that, a fold over the key's loads evaluates each record against the last accepted version.
    """
    if not isinstance(spec.condition, str):
        raise ValueError(
            "A one-pass backfill needs its condition as SQL text; use apply_loads."
        )
    latest = Lookup(get_latest_per_load(records, spec, feed), spec.keys)
    join_keys = [*spec.keys, feed.load]
    current = target.where(spec.is_current() & spec.has_key()).alias("target")
    condition_matches = (
        size_aware_join(
            current, latest.rows.alias("source"), spec.keys, "inner", latest.bytes
        )
        .where(expr(spec.condition))
        .groupBy([quoted_col("source", name) for name in join_keys])
        .agg(lit(True).alias("__fires"))
    )
    candidates = _join_current_state(
        latest.rows, target, spec, feed, lit(True).alias("__stored")
    )
    row = struct_of(exclude_names(candidates.columns, ["__stored"]))
    metadata = bookkeeping.new_row_metadata(spec, quoted_col(feed.load))
    entry = struct(
        quoted_col(feed.load).alias("load"),
        row.alias("row"),
        struct(
            *bookkeeping.conformed_columns(candidates.schema, target.schema, metadata)
        ).alias("version"),
        (quoted_col("__stored").isNull() | quoted_col("__fires")).alias("meets_stored"),
    )
    last_accepted = "try_element_at(__entries, try_element_at(__kept, -1))"
    current_entry = "__entries[__at - 1]"
    is_new_version = _bind_condition(
        spec.condition, target=f"{last_accepted}.version", source=f"{current_entry}.row"
    )
    fold_sql = f"""
        aggregate(
            sequence(1, size(__entries)),
            cast(array() AS array<int>),
            (__kept, __at) -> if(
                if(NOT {last_accepted}.row.__early, {is_new_version}, {current_entry}.meets_stored),
                array_append(__kept, __at),
                __kept
            ),
            __kept -> transform(__kept, __at -> {current_entry}.row)
        )"""
    return (
        candidates.join(condition_matches, join_keys, "left")
        .groupBy(quoted_cols(spec.keys))
        .agg(_collect_in_load_order(entry, "load").alias("__entries"))
        .select(inline(expr(fold_sql)))
    )


def _join_current_state(
    latest_records: DataFrame,
    target: DataFrame,
    spec: MergeSpec,
    feed: Feed,
    agg_expr: Column,
) -> DataFrame:
    """Add ``agg_expr`` over each key's current rows, inherited columns and the ``__early`` stale flag."""
    schema = target.schema
    inherited = bookkeeping.inherited_columns(
        schema, _payload_columns(latest_records, spec, feed), spec
    )
    current = (
        target.where(spec.is_current() & spec.has_key())
        .groupBy(quoted_cols(spec.keys))
        .agg(
            F.max(quoted_col(spec.start)).alias("__newest_start"),
            agg_expr,
            *[
                min_any_type(quoted_col(name), get_column_type(schema, name)).alias(
                    name
                )
                for name in inherited
            ],
        )
    )
    is_stale = coalesce(
        quoted_col(feed.load) <= quoted_col("__newest_start"), lit(False)
    )
    joined = latest_records.join(current, list(spec.keys), "left")
    return joined.withColumn("__early", is_stale).drop("__newest_start")


def _bind_condition(condition: str, target: str, source: str) -> str:
    """Bind two structs to ``target`` and ``source`` in ``condition`` via single-element arrays."""
    return f"exists(array({target}), target -> exists(array({source}), source -> ({condition})))"


def _collect_in_load_order(entry: Column, load_field: str) -> Column:
    """Aggregate a key's entries, one per load, into an array sorted by ``load_field``."""
    return array_sort(
        collect_list(entry),
        lambda a, b: (a[load_field] > b[load_field]).cast("int")
        - (a[load_field] < b[load_field]).cast("int"),
    )


def _net_changes(records: DataFrame, spec: MergeSpec, feed: Feed) -> DataFrame:
    """Return each key's first and last record, last change time, and last change per Type 3 column."""
    load_time = quoted_col(feed.load)
    state = struct_of(
        dict.fromkeys([feed.load, *_payload_columns(records, spec, feed)])
    )

    def has_changed(name: str) -> Column:
        changed = differs(
            quoted_col("__before", name),
            quoted_col(name),
            get_column_type(records.schema, name),
        )
        return quoted_col("__before").isNotNull() & changed

    def get_last_change(name: str) -> Column:
        change = struct(
            load_time.alias("at"), quoted_col("__before", name).alias("old")
        )
        return max_by(change, when(has_changed(name), load_time)).alias(name)

    return (
        get_latest_per_load(records, spec, feed)
        .withColumn(
            "__before",
            lag(struct_of(spec.compared)).over(_load_order_window(spec, feed)),
        )
        .groupBy(quoted_cols(spec.keys))
        .agg(
            min_by(state, load_time).alias("__first"),
            max_by(struct_of(spec.compared), load_time).alias("__last"),
            F.max(when(any_of(map(has_changed, spec.compared)), load_time)).alias(
                "__changed_at"
            ),
            struct(*map(get_last_change, spec.previous)).alias("__moves"),
        )
    )


def _prepare_target(
    target: DataFrame | None, records: DataFrame, spec: MergeSpec, feed: Feed
) -> DataFrame:
    """Return the target with all columns that ``spec`` maintains, or an empty table if it is None."""
    if not spec.is_standard or spec.overwritten or spec.close_missing:
        raise ValueError(
            "A one-pass backfill follows the plain standard rules; use apply_loads."
        )
    batch = records.drop(*exclude_names(feed.columns, [*spec.compared, *spec.sequence]))
    time_type = get_column_type(records.schema, feed.load)
    if target is None:
        schemas.validate_batch_schema(batch.schema, spec)
        schema = bookkeeping.new_table_schema(batch.schema, spec, time_type)
        return conform_to_schema(batch.where(lit(False)), schema, {})
    schemas.validate_merge_schemas(target.schema, batch.schema, spec)
    return bookkeeping.ensure_columns(target, spec, time_type)


def _payload_columns(records: DataFrame, spec: MergeSpec, feed: Feed) -> list[str]:
    """Return the feed columns that are written to the target table."""
    return exclude_names(records.columns, exclude_names(feed.columns, spec.compared))


def _load_order_window(dimension: Dimension, feed: Feed) -> WindowSpec:
    return Window.partitionBy(quoted_cols(dimension.keys)).orderBy(
        quoted_col(feed.load)
    )
