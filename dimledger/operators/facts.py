"""Join facts to a Type 2 dimension. A corrupt history never duplicates or drops a fact."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when

from dimledger.functions.columns import (
    filter_names,
    quoted_col,
    quoted_cols,
    all_not_null,
    struct_of,
    get_column_type,
)
from dimledger.functions.times import normalize_collected_timestamp, timestamp_literal
from dimledger.operators.records import has_key_and_time
from dimledger.operators.skew import Lookup
from dimledger.operators.temporal import KEY_KNOWN, VERSION, VersionIndex, as_of_join
from dimledger.operators.views import get_current_versions
from dimledger.session import materialize
from dimledger.spec import Dimension, Feed

OUTCOME, MATCHED = "outcome", "matched"


@dataclass(frozen=True)
class FactSpec:
    """The fact columns used in a dimension lookup: the join keys and the event time."""

    keys: Sequence[str]
    time: str


def point_in_time_join(
    fact_df: DataFrame,
    facts: FactSpec,
    history: DataFrame,
    dimension: Dimension,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``attributes`` of the version valid at each fact's event time, plus ``has_version``.

    ``attributes`` defaults to the tracked columns and the version's start time.
    """
    attributes = attributes or [*dimension.tracked, dimension.start]
    if conflicting_cols := filter_names(attributes, fact_df.columns):
        raise ValueError(
            f"The facts have columns named like the attributes {', '.join(conflicting_cols)}."
        )
    attribute_cols = {name: quoted_col(VERSION, name) for name in attributes}
    return (
        VersionIndex(history, dimension, single_use=True)
        .attach(fact_df, facts.keys, facts.time)
        .withColumns(attribute_cols | {"has_version": quoted_col(VERSION).isNotNull()})
        .drop(VERSION, KEY_KNOWN)
    )


def with_version_keys(
    fact_df: DataFrame,
    facts: FactSpec,
    history: DataFrame,
    dimension: Dimension,
    key_map: DataFrame,
) -> DataFrame:
    """Add the ``version_key`` valid at each fact's event time, or null if no version matches.

    ``key_map`` comes from ``generate_surrogate_keys``. It is joined to the history rather than to
    the facts, so the facts need only one lookup.
    """
    # Wrap the join key in a struct so that versions with a null start still match.
    join_key = struct_of([*dimension.keys, dimension.start]).alias("__identity")
    key_lookup = Lookup(key_map.select(join_key, "version_key"), ["__identity"])
    intervals = history.select(
        join_key, *quoted_cols([*dimension.keys, dimension.start, dimension.end])
    )
    key_dimension = Dimension(
        dimension.keys, ["version_key"], dimension.start, dimension.end
    )
    versions = key_lookup.join(intervals, "inner")
    return point_in_time_join(
        fact_df, facts, versions, key_dimension, ["version_key"]
    ).drop("has_version")


def lookup_fact_versions(
    fact_df: DataFrame, facts: FactSpec, index: VersionIndex
) -> DataFrame:
    """Add each fact's lookup ``outcome`` and, if "matched", the columns of its version.

    The other outcomes are "incomplete" (null key or event time), "unknown_key" and "no_version".
    """
    outcome = (
        when(~all_not_null([*facts.keys, facts.time]), "incomplete")
        .when(~quoted_col(KEY_KNOWN), "unknown_key")
        .when(quoted_col(VERSION).isNull(), "no_version")
        .otherwise(MATCHED)
    )
    joined_df = index.attach(fact_df, facts.keys, facts.time)
    return joined_df.select(
        *quoted_cols(fact_df.columns), outcome.alias(OUTCOME), f"{VERSION}.*"
    )


def aggregate_as_was_and_as_is(
    fact_df: DataFrame,
    facts: FactSpec,
    history: DataFrame,
    dimension: Dimension,
    group_col: str,
    amount_col: str,
) -> DataFrame:
    """Count and sum facts by the as-was (event-time) and as-is (current) value of ``group_col``.

    The result has ``group_col``, ``facts_then``, ``amount_then``, ``facts_now`` and ``amount_now``.
    Facts without a matching version are grouped under null.
    """
    fact_df = fact_df.select(quoted_cols([*facts.keys, facts.time, amount_col]))
    aggs = [count("*").alias("facts"), F.sum(quoted_col(amount_col)).alias("amount")]
    as_was_df = (
        point_in_time_join(fact_df, facts, history, dimension, [group_col])
        .groupBy(quoted_col(group_col))
        .agg(*aggs)
    )
    # The current attribute value depends only on the key, so pre-aggregate the facts before the join.
    current_df = get_current_versions(history, dimension).select(
        quoted_cols([*dimension.keys, group_col])
    )
    current_df = current_df.toDF(*facts.keys, group_col)
    as_is_df = (
        fact_df.groupBy(quoted_cols(facts.keys))
        .agg(*aggs)
        .join(current_df, list(facts.keys), "left")
    )

    def sum_measure(measure: str, role: str) -> Column:
        total = coalesce(
            F.sum(when(quoted_col("__role") == role, quoted_col(measure))), lit(0)
        )
        return total.cast(as_was_df.schema[measure].dataType).alias(f"{measure}_{role}")

    return (
        as_was_df.withColumn("__role", lit("then"))
        .union(as_is_df.select(*quoted_cols(as_was_df.columns), lit("now")))
        .groupBy(quoted_col(group_col))
        .agg(
            *[
                sum_measure(measure, role)
                for role in ("then", "now")
                for measure in ("facts", "amount")
            ]
        )
    )


def find_restatements(
    fact_df: DataFrame,
    facts: FactSpec,
    history: DataFrame,
    dimension: Dimension,
    records: DataFrame,
    attribute: str,
    feed: Feed = Feed(),
) -> DataFrame:
    """Return the facts whose booked ``attribute`` is corrected by a late-arriving change record.

    The latest record between the booked version's start and the fact's event time is used. The
    result adds ``booked_<attribute>``, ``corrected_<attribute>`` and that record's sequence number.
    """
    # Records newer than the latest fact cannot correct any fact, so filter them out of the scan.
    (max_fact_time,) = fact_df.agg(F.max(quoted_col(facts.time))).first()
    if max_fact_time is not None:
        max_fact_time = normalize_collected_timestamp(
            max_fact_time, get_column_type(fact_df.schema, facts.time)
        )
        records = records.where(
            quoted_col(feed.time) <= timestamp_literal(max_fact_time)
        )
    events = records.where(has_key_and_time(dimension, feed)).select(
        *[
            quoted_col(key).alias(alias)
            for key, alias in zip(dimension.keys, facts.keys)
        ],
        *quoted_cols([feed.time, feed.sequence, attribute]),
    )
    joined_df = as_of_join(
        fact_df,
        events,
        facts.keys,
        facts.time,
        feed.time,
        "__record",
        tiebreak=[feed.sequence],
    )
    booked = quoted_col(VERSION, attribute)
    corrected = quoted_col("__record", attribute)
    start = quoted_col(VERSION, dimension.start)
    return (
        VersionIndex(history, dimension, single_use=True)
        .attach(
            materialize(joined_df.where(quoted_col("__record").isNotNull())),
            facts.keys,
            facts.time,
        )
        .where(
            quoted_col(VERSION).isNotNull()
            & (start.isNull() | (start <= quoted_col("__record", feed.time)))
        )
        .where(~booked.eqNullSafe(corrected))
        .select(
            *quoted_cols(fact_df.columns),
            booked.alias(f"booked_{attribute}"),
            corrected.alias(f"corrected_{attribute}"),
            quoted_col("__record", feed.sequence),
        )
    )
