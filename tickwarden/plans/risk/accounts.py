"""User accounts and risk policies, derived from the user store's change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import get_time_bounds
from tickwarden.operators.selection import latest_per_key
from tickwarden.operators.temporal import asof_join
from tickwarden.sinks.layout import partition_by_hash
from tickwarden.sinks.merge import merge_and_overwrite_partitions
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import USER_ACCOUNTS
from tickwarden.workspace import new_scratch_path

VERSION_ORDER = ("updated_at", "change_id")
USERS_LAYOUT = partition_by_hash("user_id", "user_id")


def latest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest record for each user, including tombstones."""
    return latest_per_key(changes, ["user_id"], VERSION_ORDER)


def current_accounts(changes: DataFrame) -> DataFrame:
    """Return the latest record for each user, excluding deleted users."""
    return latest_versions(changes).filter("NOT deleted")


def with_account_asof(df: DataFrame, changes: DataFrame, time_col: str) -> DataFrame:
    """Add an `account` struct with the user's record as of `time_col`, or null if missing or deleted."""
    joined = asof_join(
        df, changes, ["user_id"], at=time_col, order=VERSION_ORDER, name="account"
    )
    return joined.withColumn("account", F.expr("if(account.deleted, NULL, account)"))


def upsert_account_changes(changes: DataFrame, target: str) -> DataFrame:
    """Upsert a batch of changes into the user table at `target`, and return its current users.

    Tombstones are retained so that a stale version in a later batch cannot restore a deleted user.
    """
    users_table = Table(changes.sparkSession, target, USERS_LAYOUT)
    merge_and_overwrite_partitions(users_table, changes, latest_versions)
    return (
        users_table.read()
        .filter("NOT deleted")
        .select(
            "user_id",
            "change_id",
            "updated_at",
            "tier",
            "status",
            "country",
            "risk_config.*",
        )
    )


def upsert_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log in two batches, split at its time midpoint, and return the current users."""
    changes = USER_ACCOUNTS.read(spark, data_dir)
    target = new_scratch_path(spark, "users")
    min_time, max_time = get_time_bounds(changes, "updated_at")
    is_first_half = F.col("updated_at") < min_time + (max_time - min_time) / 2
    upsert_account_changes(changes.filter(is_first_half), target)
    return upsert_account_changes(changes.filter(~is_first_half), target)
