"""Sinks that validate, aggregate and enrich streams without modifying a dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr, lit

from dimledger.functions.columns import quoted_col, quoted_cols
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.functions.times import day_key_sql, month_key_sql
from dimledger.operators.facts import MATCHED, OUTCOME, FactSpec, lookup_fact_versions
from dimledger.operators.records import has_key_and_time, get_reject_reason
from dimledger.operators.skew import SkewJoin, Lookup
from dimledger.operators.temporal import VersionIndex
from dimledger.session import materialize, materialize_and_measure
from dimledger.sources.table import ROWS, Draft, VersionedTable
from dimledger.spec import Dimension, Feed
from dimledger.streaming.runner import Sink

# Datasets that grow with every micro-batch: the rejected rows, and the deduplication keys of the
# records received so far. The latter is partitioned by period, using a time column that has the
# same value for a record and its duplicates.
QUARANTINE = "quarantine"
SEEN = "seen"

_PERIOD = "dimledger_period"


def validated_records_sink(dimension: Dimension, feed: Feed = Feed()) -> Sink:
    """Return a sink that deduplicates records, appends valid ones and quarantines the rest.

    A record is valid if it has a key and a change time. Adds an ``outcome`` column: "accepted",
    "null_key" or "null_time". Duplicates are detected however late they arrive, by checking only
    the records with the same load date.
    """
    outcome = coalesce(get_reject_reason(dimension, feed), lit("accepted"))

    def sink(table: VersionedTable, batch_df: DataFrame) -> Draft:
        draft = table.begin()
        day_expr = day_key_sql(batch_df.schema, feed.load)
        new_records_df = _filter_unseen(
            table, batch_df.dropDuplicates([feed.sequence]), [feed.sequence], day_expr
        )
        _record_seen_keys(
            draft,
            new_records_df.select(quoted_cols([feed.sequence, feed.load])),
            day_expr,
        )
        classified_df = new_records_df.select(
            *quoted_cols(batch_df.columns), outcome.alias(OUTCOME)
        )
        is_valid = has_key_and_time(dimension, feed)
        draft.write_split(
            classified_df, is_valid, ROWS, QUARANTINE, append=[ROWS, QUARANTINE]
        )
        return draft

    return sink


def daily_counts_sink(
    dimension: Dimension, late_after: timedelta, feed: Feed = Feed()
) -> Sink:
    """Return a sink that maintains exact distinct counts per ``change_day``.

    The counts are ``changes``, ``keys`` and ``late_changes``. A change is late if it was loaded
    more than ``late_after`` after its change time. Each micro-batch adds only the records and
    (day, key) pairs not already counted, and checks only the month partitions its changes fall in.
    """
    day_key_cols = ["change_day", *dimension.keys]
    measures = ["changes", "keys", "late_changes"]

    def sink(table: VersionedTable, batch_df: DataFrame) -> Draft:
        draft = table.begin()
        new_records_df = (
            batch_df.where(has_key_and_time(dimension, feed))
            .select(
                *quoted_cols([feed.sequence, *dimension.keys]),
                quoted_col(feed.time).cast("date").alias("change_day"),
                (quoted_col(feed.load) - quoted_col(feed.time) > lit(late_after)).alias(
                    "is_late"
                ),
            )
            .distinct()
        )
        month_expr = month_key_sql(new_records_df.schema, "change_day")
        new_records_df = _filter_unseen(
            table, new_records_df, [feed.sequence], month_expr
        )
        new_day_keys_df = _filter_unseen(
            table,
            new_records_df.select(quoted_cols(day_key_cols)).distinct(),
            day_key_cols,
            month_expr,
        )
        _record_seen_keys(draft, new_records_df.drop("is_late"), month_expr)
        counts_df = new_records_df.select(
            "change_day", lit(1), lit(0), quoted_col("is_late").cast("int")
        )
        counts_df = counts_df.union(
            new_day_keys_df.select("change_day", lit(0), lit(1), lit(0))
        )
        if draft.has(ROWS):
            counts_df = counts_df.union(draft.read(ROWS))
        by_day = counts_df.toDF("change_day", *measures).groupBy("change_day")
        draft.write(ROWS, by_day.agg(*[F.sum(name).alias(name) for name in measures]))
        return draft

    return sink


def fact_lookup_sink(facts: FactSpec, index: VersionIndex) -> Sink:
    """Return a sink that appends facts matching a dimension version and quarantines the rest."""

    def sink(table: VersionedTable, batch_df: DataFrame) -> Draft:
        draft = table.begin()
        enriched_df = lookup_fact_versions(
            batch_df, facts, index.narrowed_to(batch_df, facts.keys)
        )
        draft.write_split(
            enriched_df,
            quoted_col(OUTCOME) == MATCHED,
            ROWS,
            QUARANTINE,
            [ROWS, QUARANTINE],
        )
        return draft

    return sink


def reprocess_quarantined_facts(
    table: VersionedTable, facts: FactSpec, history: DataFrame, dimension: Dimension
) -> None:
    """Retry the lookup of quarantined facts against a newer history and release any that match."""
    draft = table.begin()
    quarantined_df = draft.read(QUARANTINE)
    raw_facts_df = quarantined_df.select(
        quoted_cols(quarantined_df.columns[: quarantined_df.columns.index(OUTCOME)])
    )
    key_lookup = Lookup(
        quarantined_df.select(quoted_cols(facts.keys)).toDF(*dimension.keys).distinct(),
        dimension.keys,
    )
    history = key_lookup.join(history, "left_semi") if key_lookup.is_small else history
    enriched_df = lookup_fact_versions(
        raw_facts_df, facts, VersionIndex(history, dimension, single_use=True)
    )
    draft.write_split(
        enriched_df, quoted_col(OUTCOME) == MATCHED, ROWS, QUARANTINE, append=[ROWS]
    )
    draft.commit(operation="release")


def _record_seen_keys(draft: Draft, df: DataFrame, period: str) -> None:
    draft.write(SEEN, df, append=True, partition_by=f"{period} AS {_PERIOD}")


def _filter_unseen(
    table: VersionedTable, df: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Return the rows whose keys the table has not seen. ``df`` must have one row per key.

    Only the ``SEEN`` partitions for the micro-batch's periods are read, and they are filtered to
    its keys. A small micro-batch therefore avoids a full scan or a shuffle of the seen keys.
    """
    key_bytes = estimate_row_bytes(df.select(quoted_cols(keys)).schema)
    incoming_df, metrics = materialize_and_measure(
        df, bytes=F.sum(key_bytes), periods=collect_set(expr(period))
    )
    if not table.exists():
        return incoming_df
    batch_periods = set(metrics["periods"])
    seen_keys_df = table.scan(
        table.state(), SEEN, **{_PERIOD: batch_periods.__contains__}
    ).select(quoted_cols(keys))
    join = SkewJoin.choose(seen_keys_df, keys, metrics["bytes"])
    duplicate_keys_df = join(
        seen_keys_df, incoming_df.select(quoted_cols(keys)), "left_semi"
    ).distinct()
    return materialize(join(incoming_df, duplicate_keys_df, "left_anti"))
