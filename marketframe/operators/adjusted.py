"""Prices adjusted for splits and dividends, and what follows from them: betas and drawdowns.

Raw closes jump on a split and fall by each dividend. Total returns put both back, so they show
what a holder earned. Series are partitioned by symbol or portfolio and bounded by the trading
calendar; corporate actions are few per symbol and are summed up per bar before they meet prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values that differ by less than this share count as equal in drawdowns.
SAME = 1e-9


def usable_actions(actions: DataFrame) -> DataFrame:
    """Dated splits and dividends with a positive ratio or amount, once per ``action_id``."""
    positive = (((F.col("kind") == "split") & (F.col("ratio") > 0))
                | ((F.col("kind") == "dividend") & (F.col("amount") > 0)))
    return (
        actions.where(F.col("ex_date").isNotNull() & positive)
        .dropDuplicates(["action_id"])
        .select("symbol", "ex_date",
                F.when(F.col("kind") == "split", F.col("ratio")).alias("ratio"),
                F.when(F.col("kind") == "dividend", F.col("amount")).alias("amount"))
    )


def holder_changes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Per bar with actions: what one share becomes (``shares``) and the ``cash`` it earns.

    An action falls on the first bar dated on or after its ex-date. A dividend is paid on the
    shares held before its ex-date, so splits of earlier days count and those of the day do not.
    """
    nothing = F.lit(None).cast("double")
    rows = bars.select("symbol", "date", nothing.alias("ratio"), nothing.alias("amount"),
                       F.col("date").alias("bar")).unionByName(
        actions.select("symbol", F.col("ex_date").alias("date"), "ratio", "amount",
                       F.lit(None).cast("date").alias("bar")))
    # From the latest day back, the last bar seen is the first one on or after an action's day.
    back = Window.partitionBy("symbol").orderBy(F.col("date").desc(), F.col("bar").desc_nulls_last())
    falling = (
        rows.withColumn("on_bar", F.last("bar", ignorenulls=True).over(back))
        .where(F.col("bar").isNull() & F.col("on_bar").isNotNull())
    )
    earlier = (Window.partitionBy("symbol", "on_bar").orderBy(F.unix_date("date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    held = F.coalesce(F.product("ratio").over(earlier), F.lit(1.0))
    return (
        falling.withColumn("paid", F.col("amount") * held)
        .groupBy("symbol", F.col("on_bar").alias("date"))
        .agg(F.coalesce(F.product("ratio"), F.lit(1.0)).alias("shares"),
             F.coalesce(F.sum("paid"), F.lit(0.0)).alias("cash"))
    )


def adjust_prices(bars: DataFrame, actions: DataFrame, max_gap: int = 10) -> DataFrame:
    """Each bar's total return and its close in terms of the shares of the last bar.

    Bars without a positive close are left out. The return is NULL on a symbol's first bar and
    after a pause of more than ``max_gap`` days; adjusted closes run on across such pauses.
    """
    priced = bars.where(F.col("close") > 0).select("symbol", "date", "close")
    w = Window.partitionBy("symbol").orderBy("date")
    later = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    last_close = F.last("close").over(w.rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing))
    changes = holder_changes(priced, usable_actions(actions))
    growth = ((F.col("close") * F.coalesce("shares", F.lit(1.0)) + F.coalesce("cash", F.lit(0.0)))
              / F.lag("close").over(w))
    near = F.datediff("date", F.lag("date").over(w)) <= max_gap
    return (
        priced.join(changes, ["symbol", "date"], "left")
        .withColumns({"growth": growth, "near": near, "last_close": last_close})
        .select("symbol", "date", "close",
                (F.col("last_close") * F.exp(-F.coalesce(F.sum(F.log("growth")).over(later),
                                                         F.lit(0.0)))).alias("adj_close"),
                F.when(F.col("near"), F.col("growth") - 1).alias("total_return"))
    )


def rolling_beta(adjusted: DataFrame, market: str = "QVX", window: int = 60) -> DataFrame:
    """Beta of every symbol's total returns against those of ``market``.

    Each value covers the last ``window`` days on which both have a return. It is NULL before
    there are that many, and where the market's returns do not vary.
    """
    returns = adjusted.where(F.col("total_return").isNotNull())
    of_market = returns.where(F.col("symbol") == market).select(
        "date", F.col("total_return").alias("market_return"))
    frame = Window.partitionBy("symbol").orderBy("date").rowsBetween(1 - window, 0)
    varies = F.min("market_return").over(frame) < F.max("market_return").over(frame)
    full = F.count("*").over(frame) == window
    beta = (F.covar_pop("total_return", "market_return").over(frame)
            / F.when(varies, F.var_pop("market_return").over(frame)))
    return returns.join(of_market, "date").select("symbol", "date", F.when(full, beta).alias("beta"))


def portfolio_values(daily: DataFrame) -> DataFrame:
    """Value of one unit put into each portfolio when its first snapshot with returns was taken."""
    start = daily.groupBy("portfolio_id").agg(F.min("as_of").alias("date")).withColumn(
        "growth", F.lit(1.0))
    steps = daily.select("portfolio_id", "date", (1 + F.col("portfolio_return")).alias("growth"))
    upto = Window.partitionBy("portfolio_id").orderBy("date")
    return start.unionByName(steps).select(
        "portfolio_id", "date", F.product("growth").over(upto).alias("value"))


def drawdowns(values: DataFrame) -> DataFrame:
    """The deepest fall of every series of ``series_type``, ``series_id``, ``date`` and ``value``.

    Gives its size and the dates of the peak before it, its lowest point, and the return to the
    peak (NULL if there was none). A series that never falls has 0 and no dates.
    """
    series = ["series_type", "series_id"]
    whole = Window.partitionBy(*series)
    upto = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = F.col("value") / F.max("value").over(upto)
    at_top = F.col("level") >= 1 - SAME
    lowest = F.min("level").over(whole)
    low = ~at_top & (F.col("level") <= F.col("lowest") + SAME * F.abs("lowest"))
    return (
        values.withColumn("level", level)
        .withColumns({"lowest": lowest,
                      "peak": F.last(F.when(at_top, F.col("date")), ignorenulls=True).over(upto)})
        .withColumn("trough", F.min(F.when(low, F.col("date"))).over(whole))
        .groupBy(*series)
        .agg(F.when(F.min("level") < 1 - SAME, 1 - F.min("level")).otherwise(0.0).alias("max_drawdown"),
             F.min(F.when(F.col("date") == F.col("trough"), F.col("peak"))).alias("peak_date"),
             F.min("trough").alias("trough_date"),
             F.min(F.when(at_top & (F.col("date") > F.col("trough")), F.col("date")))
             .alias("recovery_date"))
    )
