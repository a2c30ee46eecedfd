"""Convert between assets using exchange rates from other markets.

The as-of joins put a market's trades (quotes) and the trades that need its price (probe rows) on
one timeline per asset, then forward-fill the latest quote. This takes a single sort, regardless of
how old the quote is or how many probe rows match it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.amounts import exact_sum, ratio
from tapeline.functions.times import millis_between
from tapeline.operators.graphs import find_shortest_paths
from tapeline.operators.lookups import broadcast_if_small
from tapeline.operators.slices import Slices, latest
from tapeline.plans.market.trades import clean_trades, notional
from tapeline.session import reliable_checkpoint

HOME_ASSET = "MUNT"

# A trade's role in the as-of join: a quote, or a probe for its base or quote asset's price.
# Quotes sort first, so they also match probe rows with the same timestamp.
_QUOTE, _BASE_QUESTION, _QUOTE_QUESTION = range(3)


def _markets_with_role(
    markets: DataFrame, asset_col: str, role: int, inverted: bool = False
) -> DataFrame:
    return markets.select(
        "symbol",
        F.col(asset_col).alias("asset"),
        F.lit(role).alias("role"),
        F.lit(inverted).alias("inverted"),
    )


def _asof_join_quotes(
    curated: DataFrame, roles: DataFrame, **quote_exprs: Column
) -> DataFrame:
    """Add ``quote_exprs`` from the asset's latest quote to each probe row, or nulls if none."""
    roles = broadcast_if_small(reliable_checkpoint(roles))

    def join_roles(trades: DataFrame) -> DataFrame:
        return trades.join(roles, "symbol")

    slices = Slices(
        curated, ["asset"], ["trade_time", "role", "agg_trade_id"], join_roles
    )
    is_quote = F.col("role") == _QUOTE
    forward_fills = {
        name: latest(F.when(is_quote, expr)) for name, expr in quote_exprs.items()
    }
    return slices.scan(join_roles(clean_trades(curated)), **forward_fills).filter(
        ~is_quote
    )


def compute_home_turnover(
    curated: DataFrame, markets: DataFrame, home: str = HOME_ASSET
) -> DataFrame:
    """Sum each listed market's daily turnover in ``home``, using the rate as of each trade.

    The rate comes from the quote asset's market in ``home``, or from the inverse market if only
    that is listed. Trades before the first rate are counted as ``unvalued``.
    """
    direct_markets = markets.filter(F.col("quote_asset") == home)
    inverse_markets = markets.filter(F.col("base_asset") == home).join(
        direct_markets.select(F.col("base_asset").alias("quote_asset")),
        "quote_asset",
        "left_anti",
    )
    roles = (
        _markets_with_role(direct_markets, "base_asset", _QUOTE)
        .union(
            _markets_with_role(inverse_markets, "quote_asset", _QUOTE, inverted=True)
        )
        .union(_markets_with_role(markets, "quote_asset", _QUOTE_QUESTION))
    )
    price = F.col("price").cast("double")
    with_rates = _asof_join_quotes(
        curated, roles, rate=F.when(F.col("inverted"), 1 / price).otherwise(price)
    )
    rate = F.when(F.col("asset") == home, 1.0).otherwise(F.col("rate"))
    return with_rates.groupBy("symbol", "date").agg(
        F.count("*").alias("trades"),
        F.count_if(rate.isNull()).alias("unvalued"),
        F.sum(notional() * rate).alias("turnover"),
    )


def compute_triangular_gaps(
    curated: DataFrame, markets: DataFrame, home: str = HOME_ASSET
) -> DataFrame:
    """Compare each cross-market trade with the price implied by its assets' ``home`` markets."""
    leg_markets = markets.filter(F.col("quote_asset") == home)
    cross_markets = markets.filter(
        (F.col("base_asset") != home) & (F.col("quote_asset") != home)
    )
    roles = (
        _markets_with_role(leg_markets, "base_asset", _QUOTE)
        .union(_markets_with_role(cross_markets, "base_asset", _BASE_QUESTION))
        .union(_markets_with_role(cross_markets, "quote_asset", _QUOTE_QUESTION))
    )

    def leg_price(role: int) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("leg_price")))

    implied_price = ratio(leg_price(_BASE_QUESTION), leg_price(_QUOTE_QUESTION))
    return (
        _asof_join_quotes(
            curated, roles, leg_price=F.col("price"), leg_time=F.col("trade_time")
        )
        .groupBy("symbol", "agg_trade_id", "trade_time", "price")
        .agg(
            implied_price.alias("implied_price"),
            (F.col("price") / implied_price).alias("ratio"),
            millis_between(F.min("leg_time"), "trade_time").alias("leg_age_ms"),
        )
        .filter(F.isnotnull("implied_price"))
    )


def find_conversion_routes(
    curated: DataFrame, markets: DataFrame, home: str = HOME_ASSET
) -> DataFrame:
    """Price each asset in ``home`` daily, via the shortest path through that day's active markets."""
    vwap = (F.sum(notional()) / exact_sum("quantity")).alias("price")
    daily_prices = clean_trades(curated).groupBy("symbol", "date").agg(vwap)
    active_markets = reliable_checkpoint(daily_prices.join(markets, "symbol"))

    def build_edges(src_col: str, dst_col: str, factor: Column) -> DataFrame:
        return active_markets.select("date", src_col, dst_col, "symbol", factor).toDF(
            "date", "node", "next", "name", "factor"
        )

    edges = build_edges("base_asset", "quote_asset", F.col("price")).union(
        build_edges("quote_asset", "base_asset", 1 / F.col("price"))
    )
    dates = active_markets.select("date").distinct()
    routes = find_shortest_paths(edges, dates.withColumn("node", F.lit(home)), ["date"])

    assets = markets.select(
        F.explode(F.array("base_asset", "quote_asset")).alias("node")
    )
    # The collected array has at most one entry per calendar day, regardless of trade volume.
    assets_with_dates = assets.distinct().withColumn(
        "dates", dates.agg(F.collect_set("date")).scalar()
    )
    date_asset_pairs = assets_with_dates.select(
        F.explode("dates").alias("date"), "node"
    )
    return date_asset_pairs.join(routes, ["date", "node"], "left").select(
        "date",
        F.col("node").alias("asset"),
        "hops",
        F.array_join("route", ">").alias("route"),
        "rate",
    )
