"""Holdings brought up to the newest prices and exchange rates, in each portfolio's own currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOME = "USD"


def price_growth(positions: DataFrame, adjusted: DataFrame, max_gap: int = 10) -> DataFrame:
    """For each symbol and snapshot day: the latest adjusted close over that on the day.

    The close on the day is the last one of the ``max_gap`` days up to it; without one there is no row.
    """
    days = positions.select("symbol", "as_of").distinct()
    then = (adjusted.select("symbol", "date", "adj_close").join(days, "symbol")
            .where(F.datediff("as_of", "date").between(0, max_gap))
            .groupBy("symbol", "as_of").agg(F.max_by("adj_close", "date").alias("then")))
    latest = adjusted.groupBy("symbol").agg(F.max_by("adj_close", "date").alias("latest"))
    return then.join(latest, "symbol").select(
        "symbol", "as_of", F.try_divide("latest", "then").alias("price_growth"))


def rates(quotes: DataFrame, days: DataFrame) -> DataFrame:
    """For each currency and day of ``as_of`` the last ``rate`` up to it; a null day takes all quotes.

    Quotes are first reduced to the last one of each day, so that only those few meet the days.
    """
    order = F.struct("quoted_at", "quote_id")
    usable = quotes.where("usd_per_unit > 0 AND usd_per_unit < double('infinity')")
    daily = usable.groupBy("currency", F.to_date("quoted_at").alias("day")).agg(
        F.max(F.struct(order.alias("at"), "usd_per_unit")).alias("last"))
    wanted = days.select("as_of").distinct().unionByName(
        days.sparkSession.createDataFrame([(None,)], "as_of DATE"))
    return (daily.join(F.broadcast(wanted), F.col("as_of").isNull() | (F.col("day") <= F.col("as_of")))
            .groupBy("currency", "as_of").agg(F.max("last")["usd_per_unit"].alias("rate")))


def revalue_portfolios(positions: DataFrame, adjusted: DataFrame, securities: DataFrame,
                       portfolios: DataFrame, quotes: DataFrame, max_gap: int = 10) -> DataFrame:
    """New weights after prices and exchange rates have moved since each snapshot.

    ``fx_growth`` is how much the security's currency gained on the portfolio's. A growth that can't be
    told is null and counts as 1.
    """
    found = rates(quotes, positions)
    held = (positions.join(price_growth(positions, adjusted, max_gap), ["symbol", "as_of"], "left")
            .join(securities.select("symbol", F.col("currency").alias("own")), "symbol", "left")
            .join(portfolios.select("portfolio_id", F.col("base_currency").alias("base")), "portfolio_id", "left"))
    # There are as many rates as currencies and days, so they go to the positions.
    for side in ("own", "base"):
        now = found.where("as_of IS NULL").select(F.col("currency").alias(side), F.col("rate").alias(f"{side}_now"))
        then = found.where("as_of IS NOT NULL").select(
            F.col("currency").alias(side), "as_of", F.col("rate").alias(f"{side}_then"))
        held = held.join(F.broadcast(now), side, "left").join(F.broadcast(then), [side, "as_of"], "left")

    def gain(side: str) -> Column:
        return F.when(F.col(side) == HOME, 1.0).otherwise(F.col(f"{side}_now") / F.col(f"{side}_then"))

    same = F.col("own") == F.col("base")
    held = held.withColumn("fx_growth", F.when(same, 1.0).otherwise(gain("own") / gain("base")))
    value = F.col("weight") * F.coalesce("price_growth", F.lit(1.0)) * F.coalesce("fx_growth", F.lit(1.0))
    total = F.sum("value").over(Window.partitionBy("portfolio_id", "as_of"))
    return held.withColumn("value", value).select(
        "portfolio_id", "as_of", "symbol", F.col("weight").alias("old_weight"), "price_growth", "fx_growth",
        F.when(total != 0, F.col("value") / total).alias("new_weight"))


def event_study(directions: DataFrame, adjusted: DataFrame, market: str = "QVX",
                horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Returns after days with a sentiment, by what it said and by the number of bars held since.

    Market-wide sentiment is judged by the fund ``market``. ``hit_rate`` is the share of gains.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    ahead = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("adj_close", h).over(series).alias("later"))
                      for h in horizons))
    events = directions.where(F.col("sentiment").isNotNull()).select(
        F.coalesce("symbol", F.lit(market)).alias("symbol"), F.col("as_of").alias("date"), "increase_weights")
    held = (adjusted.select("symbol", "date", "adj_close", ahead.alias("ahead")).join(events, ["symbol", "date"])
            .select("increase_weights", "adj_close", F.inline("ahead")).where(F.col("later").isNotNull()))
    gain = F.col("later") / F.col("adj_close") - 1
    return held.groupBy("increase_weights", "horizon").agg(
        F.count("*").alias("n_events"), F.avg(gain).alias("mean_return"),
        F.avg((gain > 1e-9).cast("double")).alias("hit_rate"))
