"""Transformations for the user mart: row versions from source extracts and current user profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import row_hash
from martwright.functions.parsing import read_day, read_whole
from martwright.functions.text import MAX_STRING_LENGTH, bounded_text, utc_offset_label
from martwright.functions.times import within
from martwright.operators.joins import prefilter_by_keys, union_all
from martwright.operators.picks import descending, first_per_key
from martwright.settings import ExtractLayout
from martwright.sources.schemas import names

PROFILE_COLUMNS = names(
    "user_name email gender country birth_day birth_place relationship_status utc_timezone phone_number"
)
# Bronze columns required to build user profiles.
PROFILE_SOURCE_COLUMNS = names(
    "id user_id name gender init_country birth_day birth_place relationship utc phone_number active_email updated_at"
)

_USER_COMPONENTS = ("profile", "phone", "email")
_TIMESTAMP_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _cast_to_strings(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cast columns to length-limited strings to tolerate source type changes. Timestamps are truncated to seconds."""
    max_lengths = {
        name: _TIMESTAMP_SECONDS_LENGTH
        for name, data_type in df.dtypes
        if data_type.startswith("timestamp")
    }
    return [
        bounded_text(name, max_lengths.get(name, MAX_STRING_LENGTH)).alias(name)
        for name in columns
    ]


def get_latest_snapshot(
    extracts: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the most recently extracted row for each key."""
    return first_per_key(extracts, keys, [descending("extracted_at")])


def extract_changed_rows(
    source_df: DataFrame, layout: ExtractLayout, since: date | None
) -> DataFrame:
    """Return rows changed on or after ``since``, cast to strings. Tables with no change column are read in full."""
    if layout.change_column is not None:
        source_df = source_df.filter(within(layout.change_column, since))
    return source_df.select(*_cast_to_strings(source_df, layout.extracted))


def to_staging_records(extracts: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Convert typed extracts to the staging schema: the layout's columns as strings, plus ``extracted_at``."""
    return extracts.select(
        *_cast_to_strings(extracts, layout.extracted), "extracted_at"
    )


def with_fingerprint(staged_df: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Cast the change column, if any, back to a timestamp and add a hash of each row's content."""
    if layout.change_column is not None:
        staged_df = staged_df.withColumn(
            layout.change_column, F.col(layout.change_column).try_cast("timestamp_ntz")
        )
    return staged_df.withColumn("fingerprint", row_hash(*layout.extracted))


def deduplicate_row_versions(df: DataFrame) -> DataFrame:
    """Deduplicate rows by content, keeping the earliest extraction time as ``first_extracted_at``."""
    content_columns = [name for name in df.columns if name != "extracted_at"]
    return df.groupBy(*content_columns).agg(
        F.min("extracted_at").alias("first_extracted_at")
    )


def _get_latest_version(
    versions: DataFrame, user_id_column: str, component: str
) -> DataFrame:
    order_by = [
        descending("updated_at"),
        descending("first_extracted_at"),
        descending(F.col("id").try_cast("bigint")),
    ]
    keyed_df = versions.withColumn("user_id", F.col(user_id_column).try_cast("bigint"))
    return first_per_key(keyed_df, ["user_id"], order_by).withColumnRenamed(
        "updated_at", f"{component}_updated_at"
    )


def assemble_users(users: DataFrame, phones: DataFrame, emails: DataFrame) -> DataFrame:
    """Join each user's latest profile, phone and email records, keeping the update time of each."""
    profile = _get_latest_version(users, "id", "profile").select(
        "user_id",
        F.col("name").alias("user_name"),
        "gender",
        F.col("init_country").alias("country"),
        read_day("birth_day").alias("birth_day"),
        "birth_place",
        F.col("relationship").alias("relationship_status"),
        utc_offset_label(read_whole("utc")).alias("utc_timezone"),
        "profile_updated_at",
    )
    phone = _get_latest_version(phones, "user_id", "phone").select(
        "user_id", "phone_number", "phone_updated_at"
    )
    email = _get_latest_version(emails, "user_id", "email").select(
        "user_id", F.col("active_email").alias("email"), "email_updated_at"
    )
    # All three inputs are already unique and partitioned by user_id, so these joins add no shuffle.
    return profile.join(phone, "user_id", "left").join(email, "user_id", "left")


def assemble_selected_users(
    users: DataFrame, phones: DataFrame, emails: DataFrame, condition: Column
) -> DataFrame:
    """Run ``assemble_users`` for users with a version matching ``condition``, without shuffling other users' rows."""
    sources = zip((users, phones, emails), ("id", "user_id", "user_id"))
    keyed_dfs = [
        df.withColumn("user_id", F.col(user_id_column).try_cast("bigint"))
        for df, user_id_column in sources
    ]
    selected_ids = union_all(
        *(df.filter(condition).select("user_id") for df in keyed_dfs)
    )
    profiles = assemble_users(
        *(prefilter_by_keys(df, selected_ids, ["user_id"]) for df in keyed_dfs)
    )
    return profiles.join(selected_ids.distinct(), "user_id", "left_semi")


def select_profile_columns(profiles: DataFrame) -> DataFrame:
    """Select the columns tracked by the user dimension and add a row hash for change detection."""
    return profiles.select(
        "user_id",
        *PROFILE_COLUMNS,
        row_hash("user_id", *PROFILE_COLUMNS).alias("fingerprint"),
    )


def filter_changed_users(profiles: DataFrame, since: date | None) -> DataFrame:
    """Return users whose profile, phone or email was updated on or after ``since``, with a change flag for each."""
    flags = {
        f"{component}_changed": within(f"{component}_updated_at", since).eqNullSafe(
            True
        )
        for component in _USER_COMPONENTS
    }
    return profiles.select(
        "user_id",
        "user_name",
        "email",
        "phone_number",
        *(flag.alias(name) for name, flag in flags.items()),
        F.greatest(
            *(f"{component}_updated_at" for component in _USER_COMPONENTS)
        ).alias("last_changed_at"),
    ).filter(F.greatest(*flags))


def is_test_user(staff_domain: str) -> Column:
    """Return a boolean column that flags staff accounts in the user dimension.

    Version 1 matches if the domain appears anywhere in the email address. Later versions match
    only if it directly follows the ``@``.
    """
    domain_substring = F.when(F.col("version") == 1, staff_domain).otherwise(
        f"@{staff_domain}"
    )
    return F.col("email").contains(domain_substring).eqNullSafe(True)
