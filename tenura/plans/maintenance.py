"""Jobs that incrementally update stored tables from the feeds.

A merge rewrites only the parts of a table that a batch changes. Each table tracks its applied batches, so rerunning
an interrupted job skips completed batches and processes the rest. A missing table is first built from ``source``.
Merges never reinsert a customer who was erased from the target.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.dates import (
    month_end,
    date_to_month_index,
    validate_calendar_date,
)
from tenura.functions.key_sets import KeySet, filter_by_batch_keys
from tenura.operators import (
    customer_changes,
    erasure,
    monthly,
    periods,
    quality,
    trends,
)
from tenura.plans.building import (
    BUILT_TABLES,
    build_from_periods,
    build_tables,
    resolve_profiles,
    publish_tables,
    stg_acq_orders,
    stg_activity,
    stg_customers,
)
from tenura.plans.checking import CHECK_RESULTS
from tenura.plans.defaults import AS_OF, FEED_AS_OF, FEED_START
from tenura.plans.registry import job
from tenura.session import tasks_sized_for
from tenura.sources.batches import Batch, get_pending_batches
from tenura.sources.schemas import (
    ACTIVITY_COLUMNS,
    CATEGORY,
    COUNTRY,
    CUSTOMER_DIMENSION,
    MONTHLY_FACT,
    MONTHLY_PARTITION_EXPR,
    PERIOD_FACT,
    PERIOD_KEY,
    PERIOD_PARTITION_EXPR,
)
from tenura.sources.scratch import materialize, scratch_scope
from tenura.sources.tables import read_table
from tenura.sources.warehouse import Warehouse

COVERAGE = "customer_coverage"
CUSTOMER_STATES = "customer_states"
INVALID_CHANGES = "invalid_customer_changes"
COUNTRY_HISTORY = "customer_country_history"
ERASURES = "erasures"


@job
def periods_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the activity feed into the period fact, extending restated periods and renumbering after late arrivals.

    Returns the full fact table, with each row marked as inserted, updated or unchanged since the last full build.
    """
    store = Warehouse(spark, target)
    if not store.has(PERIOD_FACT):
        activity = stg_activity(spark, source)
        with tasks_sized_for(activity):
            store.replace(PERIOD_FACT, periods.subscription_periods(activity))
    _merge_periods(source, store)
    publish_tables(store, [PERIOD_FACT])
    return periods.with_change_kind(store.read(PERIOD_FACT, bookkeeping=True))


@job
def monthly_activity_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = FEED_AS_OF,
) -> DataFrame:
    """Incrementally refresh the monthly fact through ``as_of``, restating past months affected by the activity feed.

    Each monthly batch first upserts its customers' published rows, then appends new rows to advance the table's as-of
    date to that month's end. The table is complete after either step. Customer coverage (the set of active days) is
    stored in a separate table, so the bulk activity is read once rather than for every batch.
    """
    store = Warehouse(spark, target)
    _validate_as_of(store, as_of)
    with scratch_scope():
        # Profiles are shuffled for every new month. Sorting groups equal strings so they compress much better.
        profiles = materialize(
            resolve_profiles(source, store).sortWithinPartitions(
                COUNTRY, CATEGORY, "customer_id"
            )
        )
        if COVERAGE not in store.batches(MONTHLY_FACT):
            _initialize_refresh(source, store, profiles)
        for batch in _get_pending_deliveries(source, store, MONTHLY_FACT):
            merged_coverage = materialize(
                monthly.merge_coverage(
                    store.read(COVERAGE, near=batch.rows), batch.rows
                )
            )
            with store.together():
                store.upsert(
                    COVERAGE,
                    merged_coverage.select(*monthly.COVERAGE_COLUMNS),
                    ["customer_id"],
                )
                _upsert_revised_months(store, merged_coverage, profiles, *batch.names)
            _append_new_months(
                store,
                profiles,
                min(month_end(date_to_month_index(batch.last_day)), as_of),
            )
        _append_new_months(store, profiles, as_of)
    return publish_tables(store, [MONTHLY_FACT])[MONTHLY_FACT]


@job
def published_month_restatements(
    spark: SparkSession, source: str, *, published: date = AS_OF
) -> DataFrame:
    """Return the published customer-months that the activity feed restates, with their old and new values."""
    return monthly.find_restatements(
        stg_activity(spark, source),
        read_table(spark, source, "activity_feed"),
        published,
    )


@job
def customers_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the customer feed's inserts, updates and deletes to the stored table and return the current customers.

    The latest change takes precedence regardless of arrival order. Invalid changes go to a quarantine table.
    """
    return customer_changes.get_current_customers(
        _merge_customers(source, Warehouse(spark, target))
    )


@job
def warehouse_catch_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = FEED_AS_OF,
) -> DataFrame:
    """Update the warehouse through ``as_of`` from both feeds, run checks, and return a summary by month and country.

    Deleted customers are removed. If a delete is superseded, the customer's history is restored from ``source``.
    Readers see the old tables until all updates are committed. The feeds are merged batch by batch. The customer
    dimension and monthly fact are then rebuilt in one pass, since a new as-of date affects every customer in both.
    """
    store = Warehouse(spark, target)
    _validate_as_of(store, as_of)
    if not all(map(store.has, BUILT_TABLES)):
        build_tables(source, store, AS_OF)
    with store.together("catch-up"), scratch_scope():
        states = _merge_customers(source, store)
        erased_ids = _sync_deletes(source, store, states)
        _merge_periods(source, store)
        inputs = {
            "stg_customers": erased_ids.reject(
                customer_changes.get_current_customers(states).drop("changed_at")
            ),
            "stg_activity": erased_ids.reject(delivered_activity(spark, source)),
            "stg_acq_orders": stg_acq_orders(spark, source),
        }
        with tasks_sized_for(store.read(PERIOD_FACT)):
            build_from_periods(
                store, inputs["stg_customers"], inputs["stg_acq_orders"], as_of
            )
        store.replace(
            CHECK_RESULTS,
            quality.run_checks(inputs | store.read_together(BUILT_TABLES)),
            as_of=as_of,
        )
    tables = publish_tables(store)
    return trends.summarize_country_months(
        tables[PERIOD_FACT], tables[CUSTOMER_DIMENSION], tables[MONTHLY_FACT]
    )


@job
def customer_country_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the customer country history (SCD Type 2) used for point-in-time reporting."""
    history = customer_changes.build_country_history(
        stg_customers(spark, source), read_table(spark, source, "customer_feed")
    )
    return Warehouse(spark, target).replace(COUNTRY_HISTORY, history)


@job
def monthly_counts_by_country_then(
    spark: SparkSession,
    source: str,
    *,
    since: date = FEED_START,
    as_of: date = FEED_AS_OF,
) -> DataFrame:
    """Count active and churned customers by their country at each month end rather than their current country."""
    history = customer_changes.build_country_history(
        stg_customers(spark, source), read_table(spark, source, "customer_feed")
    )
    return customer_changes.count_monthly_by_historical_country(
        delivered_activity(spark, source), history, since, as_of
    )


def delivered_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return the union of the bulk activity and the incremental activity feed."""
    return stg_activity(spark, source).unionByName(
        read_table(spark, source, "activity_feed").select(*ACTIVITY_COLUMNS)
    )


def record_erasures(store: Warehouse, states: DataFrame) -> KeySet:
    """Update the erasure list from the customer states and return the erased IDs, which all merges exclude."""
    erasure_list = store.read(ERASURES, erasure.ERASURE_LIST_SCHEMA)
    return erasure.get_erased_ids(
        store.replace(ERASURES, erasure.update_erasure_list(erasure_list, states))
    )


def _validate_as_of(store: Warehouse, as_of: date) -> None:
    if validate_calendar_date(as_of) < (store.as_of(MONTHLY_FACT) or AS_OF):
        raise ValueError(
            f"the monthly table is already past {as_of}; only a full build goes back in time"
        )


def _get_pending_deliveries(
    source: str, store: Warehouse, table: str
) -> Iterator[Batch]:
    """Yield the activity feed batches not yet applied to ``table``, excluding erased customers."""
    erased_ids = (
        erasure.get_erased_ids(store.read(ERASURES)) if store.has(ERASURES) else None
    )
    for batch in get_pending_batches(
        read_table(store.spark, source, "activity_feed"), set(store.batches(table))
    ):
        yield (
            batch._replace(rows=erased_ids.reject(batch.rows)) if erased_ids else batch
        )


def _merge_periods(source: str, store: Warehouse) -> None:
    with scratch_scope():
        for batch in _get_pending_deliveries(source, store, PERIOD_FACT):
            updates = periods.merge_deliveries(
                store.read(PERIOD_FACT, bookkeeping=True), batch.rows
            )
            store.upsert(
                PERIOD_FACT,
                updates,
                PERIOD_KEY,
                *batch.names,
                layout=PERIOD_PARTITION_EXPR,
            )


def _merge_customers(source: str, store: Warehouse) -> DataFrame:
    if not store.has(CUSTOMER_STATES):
        store.replace(
            CUSTOMER_STATES,
            customer_changes.build_initial_states(stg_customers(store.spark, source)),
        )
    with scratch_scope():
        feed = read_table(store.spark, source, "customer_feed")
        for batch in get_pending_batches(feed, set(store.batches(CUSTOMER_STATES))):
            store.upsert(
                INVALID_CHANGES,
                customer_changes.get_invalid_changes(batch.rows),
                ["change_id"],
                *batch.names,
            )
            updates = customer_changes.merge_changes(
                store.read(CUSTOMER_STATES, near=batch.rows), batch.rows
            )
            store.upsert(CUSTOMER_STATES, updates, ["customer_id"], *batch.names)
    return store.read(CUSTOMER_STATES)


def _sync_deletes(source: str, store: Warehouse, states: DataFrame) -> KeySet:
    """Restore periods for superseded deletes, remove the periods of deleted customers, and return the erased IDs."""
    # Read the committed erasure list, ignoring uncommitted changes from an interrupted catch-up.
    erasure_list = Warehouse(store.spark, store.root).read(
        ERASURES, erasure.ERASURE_LIST_SCHEMA
    )
    restored_ids = erasure.get_erased_ids(
        erasure_list.join(
            erasure.update_erasure_list(erasure_list, states), "erased_id", "anti"
        )
    )
    if restored_ids.size:
        history = restored_ids.select(delivered_activity(store.spark, source))
        restored_periods = periods.merge_deliveries(
            store.read(PERIOD_FACT, bookkeeping=True), history
        )
        store.upsert(
            PERIOD_FACT, restored_periods, PERIOD_KEY, layout=PERIOD_PARTITION_EXPR
        )
    erased_ids = record_erasures(store, states)
    if not erased_ids.select(store.read(PERIOD_FACT)).isEmpty():
        store.rewrite(PERIOD_FACT, erased_ids.reject)
    return erased_ids


def _initialize_refresh(source: str, store: Warehouse, profiles: DataFrame) -> None:
    """Store customer coverage from the period fact, then sync the monthly fact with it or build it if missing.

    The period fact may include merges not yet applied to the monthly fact, so the affected customers are rewritten.
    """
    if store.has(PERIOD_FACT):
        fact = periods.with_change_kind(store.read(PERIOD_FACT, bookkeeping=True))
        activity = periods.as_activity(fact)
        changed_periods = fact.where("change_kind <> 'unchanged'")
    else:
        activity = stg_activity(store.spark, source)
        changed_periods = activity.limit(0)
    applied_batches = (*store.batches(PERIOD_FACT), COVERAGE)
    with store.together():
        coverage = store.replace(COVERAGE, monthly.compute_customer_coverage(activity))
        if store.has(MONTHLY_FACT):
            revised_coverage = monthly.mark_all_months_revised(
                filter_by_batch_keys(coverage, changed_periods, ["customer_id"])
            )
            _upsert_revised_months(store, revised_coverage, profiles, *applied_batches)
        else:
            monthly_df = monthly.build_monthly_rows(coverage, profiles, AS_OF)
            store.replace(
                MONTHLY_FACT,
                monthly_df,
                *applied_batches,
                as_of=AS_OF,
                layout=MONTHLY_PARTITION_EXPR,
            )


def _upsert_revised_months(
    store: Warehouse, revised_coverage: DataFrame, profiles: DataFrame, *batches: str
) -> None:
    updates = monthly.recompute_revised_months(
        revised_coverage, profiles, store.as_of(MONTHLY_FACT)
    )
    store.upsert(
        MONTHLY_FACT,
        updates,
        monthly.MONTHLY_KEY,
        *batches,
        layout=MONTHLY_PARTITION_EXPR,
    )


def _append_new_months(store: Warehouse, profiles: DataFrame, as_of: date) -> None:
    published_as_of = store.as_of(MONTHLY_FACT)
    if published_as_of < as_of:
        store.append(
            MONTHLY_FACT,
            monthly.build_new_months(
                store.read(COVERAGE), profiles, published_as_of, as_of
            ),
            as_of=as_of,
        )
