"""The signal job: forecast every symbol's next return, read its sentiment, recommend trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators import adjusted as A
from marketframe.operators import indicators as I
from marketframe.operators import linear as L
from marketframe.operators import modeling as M
from marketframe.operators import portfolio as PF
from marketframe.operators import sentiment as SN
from marketframe.operators import series as S
from marketframe.plans.price_jobs import stored_bars
from marketframe.session import fresh_dir, stored
from marketframe.sources import tables
from marketframe.sources.sinks import write_bucketed, write_table


def next_return_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features of every symbol and day with the total return of its next bar, as a table.

    It is written in buckets of symbols, so that work on single symbols needs no shuffle.
    """
    bars = stored_bars(spark, data_dir)
    adjusted = A.adjust_prices(bars, tables.corporate_actions(spark, data_dir))
    return write_bucketed(M.next_return_rows(I.compute_features(bars), adjusted),
                          fresh_dir(spark, "next_returns"), "symbol", ["date"])


def forecast_symbol_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tuned linear model per symbol: its errors on later rows and its forecast for the next bar.

    The models with their coefficients and the error of every penalty are kept as tables.
    """
    rows, out = next_return_rows(spark, data_dir), fresh_dir(spark, "return_forecasts")
    split = M.split_by_date(rows.where("label IS NOT NULL"))
    models = write_table(L.fit_symbols(split.where("NOT is_test")), f"{out}/models")
    write_table(models.select("symbol", F.inline("scores")), f"{out}/penalty_scores")
    latest = L.predict(I.latest_rows(rows), models).select("symbol", "date", "prediction")
    report = L.model_report(split.where("is_test"), models).join(latest, "symbol")
    return write_table(report, f"{out}/forecasts")


def walk_forward_errors(spark: SparkSession, data_dir: str, penalty: float = 1.0,
                        min_train: int = 60) -> DataFrame:
    """How well each symbol's model would have forecast each month from what was known before it."""
    rows = next_return_rows(spark, data_dir)
    return L.walk_forward_errors(rows.where("label IS NOT NULL"), penalty, min_train)


def rebalance_portfolios(spark: SparkSession, data_dir: str, step: float = 0.1) -> DataFrame:
    """Recommended weights and trades of every current portfolio; signals and weights are written."""
    forecasts = forecast_symbol_returns(spark, data_dir).select("symbol", "date", "prediction")
    directions = SN.sentiment_direction(SN.extract_sentiment(tables.sentiment_calls(spark, data_dir)))
    out = fresh_dir(spark, "rebalancing")
    signals = write_table(SN.decisions(forecasts, directions), f"{out}/signals")
    current = PF.current_holdings(tables.holdings(spark, data_dir))
    return write_table(SN.rebalance(current, signals, step), f"{out}/weights")


def backtest_signals(spark: SparkSession, data_dir: str, step: float = 0.1) -> DataFrame:
    """Whether the recommended weight changes would have paid, for every past snapshot.

    Each snapshot gets the recommendation that was possible on its day: models are fitted on the returns
    known by then. A symbol is so a series of its own for each day on which it was held. Its rows are
    copied to these series where they lie, without a shuffle.
    """
    holdings, rows = tables.holdings(spark, data_dir), next_return_rows(spark, data_dir)
    positions = stored(PF.positions(holdings), "positions")
    held = positions.select("symbol", "as_of").distinct().withColumn("view", F.concat_ws("@", "symbol", "as_of"))
    series = ["symbol", "as_of"]
    known = rows.join(held.select(*series), "symbol").where("date <= as_of")
    split = M.split_by_date(known.where("label IS NOT NULL AND next_date <= as_of"), keys=series)
    models = stored(L.fit_symbols(split.where("NOT is_test"), series), "view_models")
    latest = stored(I.latest_rows(known, series), "latest_rows")
    forecasts = L.predict(latest, models, series).join(held, series)
    forecasts = forecasts.select(F.col("view").alias("symbol"), "date", F.when(F.abs("prediction") > 1e-12, F.col("prediction"))
                                 .otherwise(0.0).alias("prediction"))

    directions = SN.sentiment_direction(SN.extract_sentiment(tables.sentiment_calls(spark, data_dir)))
    own = directions.join(held.select("symbol", "view"), "symbol").withColumn("symbol", F.col("view")).drop("view")
    signals = SN.decisions(forecasts, own.unionByName(directions.where("symbol IS NULL")))

    current = positions.select(F.struct("portfolio_id", "as_of").alias("portfolio_id"),
                               F.concat_ws("@", "symbol", "as_of").alias("symbol"), "weight")
    total = F.sum("old_weight").over(Window.partitionBy("portfolio_id"))
    weights = SN.rebalance(current, signals, step).withColumn("held", F.when(total != 0, F.col("old_weight") / total))
    weights = stored(weights.select("portfolio_id.*", F.substring_index("symbol", "@", 1).alias("symbol"), "held",
                                    F.col("new_weight").alias("tilted")), "tilted_weights")
    moved = F.when(F.bool_and(F.col("held").isNotNull() & F.col("tilted").isNotNull()),
                   F.sum(F.abs(F.col("tilted") - F.col("held"))) / 2)
    adjusted = A.adjust_prices(stored_bars(spark, data_dir), tables.corporate_actions(spark, data_dir))
    returns = S.return_series(adjusted.select("symbol", "date", F.col("total_return").alias("return")))
    return (S.snapshot_growths(holdings, weights, returns, ("held", "tilted"))
            .join(weights.groupBy(*PF.SNAPSHOT).agg(moved.alias("turnover")), PF.SNAPSHOT)
            .select(*PF.SNAPSHOT, "n_days", "turnover", "held_growth", "tilted_growth"))
