"""User extracts and the user dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs.users import (
    extract_to_staging,
    load_contact_versions,
    load_user_dimension,
    load_versions,
)
from martwright.operators.joins import union_all
from martwright.plans.marts import Marts
from martwright.plans.users import (
    filter_changed_users,
    get_latest_snapshot,
    select_profile_columns,
)
from martwright.queries.backfill import (
    AS_OF_DAY,
    BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    RUN_TIMES,
    RunTimes,
    materialize_batches,
    create_temp_warehouse,
    runs,
)
from martwright.reports import acquisition, identities
from martwright.settings import Settings
from martwright.sources.inputs import Inputs


def _build_user_dimension(
    spark: SparkSession, folder: str, run_times: RunTimes, settings: Settings
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, settings)
    all_runs = runs(spark, folder, run_times, settings)
    for run, batch in materialize_batches(
        spark, all_runs, lambda run: select_profile_columns(run.marts.assembled_users())
    ):
        load_user_dimension(warehouse, batch, run.time)
    return warehouse.dim_user.read()


def user_incremental_extract(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF_DAY,
    settings: Settings = Settings(),
) -> DataFrame:
    """Extract recently changed users to CSV as length-limited strings, then load the files into staging."""
    warehouse = create_temp_warehouse(spark, settings)
    source = get_latest_snapshot(Inputs(spark, folder).read("user_extracts"))
    since = settings.lookback_of(settings.users).first_day(as_of)
    return extract_to_staging(warehouse, source, settings.users, since, as_of).drop(
        "extracted_at"
    )


def bronze_users(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append user record versions to bronze, deduplicating across two overlapping loads."""
    warehouse = create_temp_warehouse(spark, settings)
    for run in runs(spark, folder, run_times):
        extracts = run.marts.inputs.read(
            "user_extracts", run.start_day(settings.lookbacks.users)
        )
        load_versions(warehouse, extracts, settings.users)
    return warehouse.bronze_extract(settings.users).read()


def bronze_user_contacts(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append deduplicated phone and email record versions to their bronze tables and return the union of both."""
    warehouse = create_temp_warehouse(spark, settings)
    for run in runs(spark, folder, run_times):
        extracts = run.marts.inputs.read(
            "contact_extracts", run.start_day(settings.lookbacks.users)
        )
        load_contact_versions(warehouse, extracts)
    tables = (
        (kind, warehouse.bronze_extract(layout))
        for kind, layout in settings.contacts.items()
    )
    return union_all(
        *(
            table.read().select(
                "fingerprint", F.lit(kind).alias("kind"), *table.columns[1:]
            )
            for kind, table in tables
        )
    )


def current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each user's latest profile with their latest phone, email and time zone."""
    return create_temp_warehouse(spark).current_users.rebuild(
        select_profile_columns(Marts.of(spark, folder).assembled_users())
    )


def changed_users_lookback(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF_DAY,
    settings: Settings = Settings(),
) -> DataFrame:
    """Select the users whose profile, phone or email changed within the lookback window."""
    return filter_changed_users(
        Marts.of(spark, folder, settings).assembled_users(),
        settings.lookbacks.users.first_day(as_of),
    )


def dim_user(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the user dimension in three runs, keeping every profile version (SCD Type 2) and flagging staff."""
    return _build_user_dimension(spark, folder, run_times, settings).drop("version")


def orders_with_user_version(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Join each order to its user's profile as of the order time, excluding test users."""
    orders = Marts.of(spark, folder).marketing_orders()
    return acquisition.orders_with_user_version(
        orders, _build_user_dimension(spark, folder, run_times, settings)
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group transitively linked web IDs, member IDs and email addresses into identity clusters."""
    read = Inputs(spark, folder).read
    return identities.identity_clusters(
        read("user_id_map"), read("contact_extracts"), read("touch_events")
    )


def referral_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the root of each user's referral chain and that root user's acquisition source."""
    return identities.find_referral_roots(Inputs(spark, folder).read("user_extracts"))
