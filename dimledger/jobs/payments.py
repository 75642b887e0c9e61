"""Join payments and accounts to the person history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc

from dimledger.jobs.warehouse import (
    ACCOUNT,
    PAYMENTS,
    PERSON,
    TERRITORY,
    read_person_history,
)
from dimledger.operators import facts, keys
from dimledger.operators.temporal import overlap_join
from dimledger.session import materialize
from dimledger.sources.catalog import read_table


def fact_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to the version of its payer that was valid at payment time."""
    payments = read_table(spark, data_dir, "payments")
    return facts.point_in_time_join(
        payments, PAYMENTS, read_person_history(spark, data_dir), PERSON
    )


def fact_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the payer version's surrogate key to each payment, so later joins can be equi-joins."""
    payments = read_table(spark, data_dir, "payments")
    history = read_person_history(spark, data_dir)
    key_map = keys.generate_surrogate_keys(history, PERSON)
    return facts.with_version_keys(payments, PAYMENTS, history, PERSON, key_map)


def fact_totals_by_durable_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by durable key, combining all the ids that each payer has had.

    Payments with a null payer form one group.
    """
    totals_by_id = (
        read_table(spark, data_dir, "payments")
        .groupBy("person_id")
        .agg(count("*").alias("payment_count"), F.sum("amount").alias("total_amount"))
    )
    id_changes = read_table(spark, data_dir, "id_changes")
    durable_keys = keys.resolve_durable_keys(id_changes, "old_id", "new_id")
    total_amount = coalesce(F.sum("total_amount"), lit(0))
    return (
        keys.with_durable_key(
            materialize(totals_by_id), "person_id", durable_keys, "old_id"
        )
        .groupBy("durable_id")
        .agg(
            count("person_id").alias("ids_used"),
            F.sum("payment_count").alias("payment_count"),
            total_amount.cast(totals_by_id.schema["total_amount"].dataType).alias(
                "total_amount"
            ),
        )
    )


def fact_totals_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by the payer's city at payment time (as-was) and current city (as-is)."""
    payments = read_table(spark, data_dir, "payments")
    history = read_person_history(spark, data_dir)
    totals = facts.aggregate_as_was_and_as_is(
        payments, PAYMENTS, history, PERSON, "city", "amount"
    )
    return totals.withColumnsRenamed(
        {"facts_then": "payments_then", "facts_now": "payments_now"}
    )


def fact_territory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals by sales territory, using city and territory as of payment time."""
    payments = read_table(spark, data_dir, "payments").drop("payment_id")
    with_city = facts.point_in_time_join(
        payments, PAYMENTS, read_person_history(spark, data_dir), PERSON, ["city"]
    )
    with_territory = facts.point_in_time_join(
        with_city,
        replace(PAYMENTS, keys=TERRITORY.keys),
        read_table(spark, data_dir, "city_territories"),
        TERRITORY,
        ["territory"],
    )
    month_start = trunc(col("paid_at").cast("date"), "month").alias("month_start")
    return with_territory.groupBy(month_start, "territory").agg(
        count("*").alias("payment_count"),
        coalesce(F.sum("amount"), lit(0)).alias("total_amount"),
    )


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments attributed to the wrong city because of a late-arriving city change."""
    restatements = facts.find_restatements(
        read_table(spark, data_dir, "payments"),
        PAYMENTS,
        read_person_history(spark, data_dir),
        PERSON,
        read_table(spark, data_dir, "person_feed"),
        "city",
    )
    return restatements.drop(PAYMENTS.time)


def scd2_temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account's tier history and its holder's city history into one timeline."""
    accounts = read_table(spark, data_dir, "account_dim")
    tier_dim = replace(ACCOUNT, tracked=["tier"])
    holders = read_person_history(spark, data_dir)
    city_dim = replace(PERSON, tracked=["city"])
    return overlap_join(accounts, tier_dim, holders, city_dim, on=["person_id"])
