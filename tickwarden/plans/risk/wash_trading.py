"""Wash trading detection: self-matched trades and trading rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, window_start
from tickwarden.functions.values import sql_columns
from tickwarden.operators.components import connected_components
from tickwarden.operators.joins import null_safe_join, salted_join
from tickwarden.plans.risk.orders import read_user_fills
from tickwarden.workspace import materialize

TRADE_KEYS = ("symbol", "trade_id")
USER_TRADE_KEYS = ("trade_id", "symbol", "user_id")
LOT_KEYS = ("symbol", "day", "quantity")


def self_match_counts(fills: DataFrame) -> DataFrame:
    """Count `self_matches` (buy fills times sell fills) per user and trade, omitting zero counts."""
    pair_count = F.expr(
        "count_if(side = 'BUY') * count_if(side = 'SELL') AS self_matches"
    )
    return fills.groupBy(*USER_TRADE_KEYS).agg(pair_count).filter("self_matches > 0")


def self_matches(fills: DataFrame) -> DataFrame:
    """Return the pairs of buy and sell fills that belong to the same trade and user."""
    return _join_buys_to_sells(
        _filter_self_matched_fills(fills), "event_id, event_time, price, quantity"
    ).selectExpr(
        "buy.event_id AS buy_event_id",
        "sell.event_id AS sell_event_id",
        *USER_TRADE_KEYS,
        "greatest(buy.event_time, sell.event_time) AS trade_time",
        "least(buy.quantity, sell.quantity) AS quantity",
        "least(buy.quantity, sell.quantity) * buy.price AS notional",
    )


def self_matches_per_minute(fills: DataFrame) -> DataFrame:
    """Compute the `self_matches` count and maximum `notional` per user and `window_start` minute.

    Each trade's fills are pre-aggregated before the join: sells by minute, and buys by minute and price.
    """
    group_keys = (
        *USER_TRADE_KEYS,
        "side",
        window_start("event_time", MINUTE),
        F.expr("if(side = 'BUY', price, NULL) AS price"),
    )
    aggregated = fills.groupBy(*group_keys).agg(
        *sql_columns("count(*) AS fills", "max(quantity) AS quantity")
    )
    pairs = _join_buys_to_sells(
        _filter_self_matched_fills(aggregated), "window_start, price, quantity, fills"
    )
    return pairs.groupBy(
        "user_id",
        F.expr("greatest(buy.window_start, sell.window_start) AS window_start"),
    ).agg(
        F.expr("sum(buy.fills * sell.fills) AS self_matches"),
        F.expr("max(least(buy.quantity, sell.quantity) * buy.price) AS notional"),
    )


def _filter_self_matched_fills(fills: DataFrame) -> DataFrame:
    """Keep only self-matched fills. Few trades have any, so this keeps the salted join small."""
    return materialize(
        null_safe_join(
            fills,
            self_match_counts(fills).select(*USER_TRADE_KEYS),
            USER_TRADE_KEYS,
            "left_semi",
        )
    )


def _join_buys_to_sells(fills: DataFrame, fields: str) -> DataFrame:
    """Join buys to sells on user and trade, returning `buy` and `sell` as structs of `fields`."""
    buys, sells = (
        fills.filter(F.col("side") == side.upper()).selectExpr(
            *USER_TRADE_KEYS, f"struct({fields}) AS {side}"
        )
        for side in ("buy", "sell")
    )
    return salted_join(buys, sells, USER_TRADE_KEYS)


def detect_trading_rings(fills: DataFrame) -> DataFrame:
    """Find connected components of users who sold each other the same quantity of a symbol on the same day."""
    pair_keys = sql_columns(
        "least(seller, buyer) AS user_id", "greatest(seller, buyer) AS partner_id"
    )
    user_pairs = (
        _candidate_reciprocal_sales(fills)
        .groupBy(*LOT_KEYS, *pair_keys)
        .agg(F.expr("min(seller) != max(seller) AS both_ways"))
    )
    edges = materialize(
        user_pairs.filter("both_ways").select("user_id", "partner_id").distinct()
    )
    degrees = (
        edges.selectExpr("explode(array(user_id, partner_id)) AS node")
        .groupBy("node")
        .count()
    )
    members = connected_components(edges).join(degrees, "node")
    return members.selectExpr(
        "node AS user_id",
        "component AS ring_id",
        "size AS ring_size",
        "count AS partners",
    )


def _candidate_reciprocal_sales(fills: DataFrame) -> DataFrame:
    """Return the seller, buyer and lot (symbol, day and quantity) for a superset of the reciprocal sales.

    In a reciprocal sale, the buyer is among both the trade's buyers and the lot's sellers. Each sale is joined
    to the smaller of the two sets, which avoids a join explosion on a skewed trade or lot key.
    """
    dated_fills = materialize(
        fills.selectExpr(
            *TRADE_KEYS, "to_date(event_time) AS day", "quantity", "side", "user_id"
        )
    )
    sells = (
        dated_fills.filter("side = 'SELL'")
        .selectExpr(*LOT_KEYS, "trade_id", "user_id AS seller")
        .distinct()
    )
    trade_buyers = (
        dated_fills.filter("side = 'BUY'")
        .selectExpr(*TRADE_KEYS, "user_id AS buyer")
        .distinct()
    )
    lot_sellers = sells.selectExpr(*LOT_KEYS, "seller AS buyer").distinct()

    shared_lots = (
        lot_sellers.groupBy(*LOT_KEYS)
        .agg(F.count("*").alias("sellers"))
        .filter("sellers > 1")
    )
    buyer_counts = trade_buyers.groupBy(*TRADE_KEYS).agg(F.count("*").alias("buyers"))
    with_counts = materialize(
        null_safe_join(
            null_safe_join(sells, shared_lots, LOT_KEYS, "inner"),
            buyer_counts,
            TRADE_KEYS,
            "inner",
        )
    )
    by_trade = null_safe_join(
        with_counts.filter("buyers <= sellers"), trade_buyers, TRADE_KEYS, "inner"
    )
    by_lot = null_safe_join(
        with_counts.filter("buyers > sellers"), lot_sellers, LOT_KEYS, "inner"
    )
    confirmed = null_safe_join(
        by_lot, trade_buyers, [*TRADE_KEYS, "buyer"], "left_semi"
    )
    return by_trade.unionByName(confirmed).filter("seller != buyer")


def self_matched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades in which the same user is both buyer and seller."""
    return self_matches(read_user_fills(spark, data_dir))


def wash_trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with reciprocal trades of equal quantity, and the ring each user belongs to."""
    return detect_trading_rings(read_user_fills(spark, data_dir))
