"""User activity filters shared by the risk jobs. None of them deduplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.values import is_finite, is_positive

LARGE_WITHDRAWAL_USD = 10_000.0


def logins(actions: DataFrame) -> DataFrame:
    """Select successful logins with a non-null `user_id`, normalizing an empty `client_ip` to null."""
    return actions.filter("event_type = 'login' AND user_id IS NOT NULL").selectExpr(
        "event_id", "user_id", "event_time", "nullif(client_ip, '') AS client_ip"
    )


def withdrawals(transfers: DataFrame) -> DataFrame:
    """Select withdrawals with a non-null `user_id` and a positive USD value."""
    valid_withdrawals = transfers.filter(
        "kind = 'withdrawal' AND user_id IS NOT NULL"
    ).filter(is_positive("usd_value"))
    return valid_withdrawals.select("transfer_id", "user_id", "event_time", "usd_value")


def large_withdrawals(
    transfers: DataFrame, min_usd: float = LARGE_WITHDRAWAL_USD
) -> DataFrame:
    """Select withdrawals of at least `min_usd`, including those with a null `user_id`."""
    return transfers.filter(
        (F.col("kind") == "withdrawal")
        & is_finite("usd_value")
        & (F.col("usd_value") >= min_usd)
    )


def placements_and_cancels(orders: DataFrame) -> DataFrame:
    """Select order placement and cancellation events, distinguished by the `is_placement` flag."""
    return orders.filter("status IN ('NEW', 'CANCELED')").selectExpr(
        "event_id", "user_id", "event_time", "symbol", "status = 'NEW' AS is_placement"
    )
