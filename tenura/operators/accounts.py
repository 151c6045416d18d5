"""Resolve linked accounts, so that an account change isn't counted as churn plus a new customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.graphs import connected_components
from tenura.functions.key_sets import join_lookup
from tenura.operators.coverage import drop_null_customer_ids
from tenura.sources.schemas import SUBSCRIPTION_KEY
from tenura.sources.scratch import prepare_lookup_table, materialize


def build_account_edges(activity: DataFrame) -> DataFrame:
    """Link each holder of a shared subscription to the holder with the lowest id, avoiding all-pairs edges."""
    holders = materialize(activity.select(*SUBSCRIPTION_KEY).dropna().distinct())
    shared = materialize(
        holders.groupBy("subscription_id")
        .agg(F.min("customer_id").alias("neighbour"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return join_lookup(holders, shared, shared.count(), ["subscription_id"]).selectExpr(
        "customer_id AS node", "neighbour"
    )


def find_account_components(activity: DataFrame) -> DataFrame:
    """Return each linked account's connected ``component``, identified by the id of one of its members."""
    return connected_components(build_account_edges(activity)).withColumnRenamed(
        "node", "customer_id"
    )


def merge_linked_accounts(activity: DataFrame) -> DataFrame:
    """Return activity with linked accounts mapped to one canonical customer id, and without subscription ids.

    Activity is first aggregated to the latest end date per account and start date, which covers the same days. This
    limits join skew: even a reseller contributes only one row per date.
    """
    spans = activity.groupBy("customer_id", "from_date").agg(
        F.max("to_date").alias("to_date")
    )
    joined = spans.join(
        prepare_lookup_table(find_account_components(activity)), "customer_id", "left"
    )
    return joined.withColumn(
        "customer_id", F.coalesce("component", "customer_id")
    ).drop("component")


def group_linked_accounts(activity: DataFrame) -> DataFrame:
    """Return each customer's group of accounts linked by shared subscriptions, with its size and earliest start date.

    Connected components are computed only for linked accounts. Unlinked accounts form singleton groups.
    """
    accounts = (
        drop_null_customer_ids(activity)
        .groupBy("customer_id")
        .agg(F.min("from_date").alias("join_date"))
    )
    members = materialize(
        accounts.join(find_account_components(activity), "customer_id", "left")
    )
    linked = members.where("component IS NOT NULL")
    groups = linked.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min("join_date").alias("group_join_date"),
    )
    singletons = members.where("component IS NULL").selectExpr(
        "customer_id",
        "customer_id AS group_id",
        "1L AS group_size",
        "join_date AS group_join_date",
    )
    return singletons.unionByName(
        linked.join(prepare_lookup_table(groups), "component").select(
            *singletons.columns
        )
    )
