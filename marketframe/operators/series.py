"""Daily returns as one row of arrays per symbol, for work that compares many symbols.

A symbol's series is as long as its trading calendar, about 250 values a year. Positions and pairs then
meet a symbol's history as one row, and dates are matched in numpy without a row for each of them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.balanced import lookup_join
from marketframe.functions.sharpe_solver import max_sharpe
from marketframe.operators.portfolio import SNAPSHOT
from marketframe.session import stored

#: Symbols whose returns are correlated in one task, on each side.
BLOCK = 256
MOMENTS_SCHEMA = ("portfolio_id STRING, as_of DATE, symbol_a STRING, symbol_b STRING, "
                  "n_dates BIGINT, mean_a DOUBLE, cov DOUBLE")
BACKTEST_SCHEMA = ("portfolio_id STRING, as_of DATE, strategy STRING, n_days BIGINT, growth DOUBLE, "
                   "volatility DOUBLE")


def return_series(returns: DataFrame) -> DataFrame:
    """For each symbol its dates with a return (``days`` since 1970, ascending) and the ``returns``.

    Symbols whose returns are all null have empty arrays. The table is written once, as its readers
    use it more than once.
    """
    known = F.when(F.col("return").isNotNull(), F.struct(F.unix_date("date").alias("day"), "return"))
    series = returns.groupBy("symbol").agg(F.sort_array(F.collect_list(known)).alias("known"))
    return stored(series.select("symbol", F.col("known.day").alias("days"),
                                F.col("known.return").alias("returns")), "return_series")


def return_matrix(days: pd.Series, returns: pd.Series, calendar: np.ndarray) -> np.ndarray:
    """One row of returns for each series over the days of ``calendar``, NaN where it has none."""
    matrix = np.full((len(days), len(calendar)), np.nan)
    for row, own, values in zip(matrix, days, returns):
        own, place = np.asarray(own), np.searchsorted(calendar, own)
        found = place < len(calendar)
        found[found] = calendar[place[found]] == own[found]
        row[place[found]] = np.asarray(values)[found]
    return matrix


def _day(date) -> int:
    return (pd.Timestamp(date) - pd.Timestamp(0)).days


def _shared_returns(held: pd.DataFrame) -> np.ndarray:
    """Returns of a snapshot's symbols on the dates up to it on which all of them have one."""
    shared = reduce(np.intersect1d, (np.asarray(days, int) for days in held["days"]))
    return return_matrix(held["days"], held["returns"], shared[shared <= _day(held["as_of"].iloc[0])])


def _moments(held: pd.DataFrame) -> pd.DataFrame:
    """Means and sample covariances of one snapshot's returns on its shared dates."""
    held = held.sort_values("symbol")
    symbols, values = held["symbol"].to_numpy(), _shared_returns(held)
    k, n = values.shape
    mean = values.mean(axis=1) if n else np.full(k, np.nan)
    cov = np.cov(values, ddof=1).reshape(k, k) if n > 1 else np.full((k, k), np.nan)
    return pd.DataFrame({
        "portfolio_id": held["portfolio_id"].iloc[0], "as_of": held["as_of"].iloc[0],
        "symbol_a": np.repeat(symbols, k), "symbol_b": np.tile(symbols, k), "n_dates": n,
        "mean_a": np.repeat(mean, k), "cov": cov.ravel()}).replace({np.nan: None})


def return_moments(positions: DataFrame, series: DataFrame) -> DataFrame:
    """Mean return per symbol and covariance per ordered pair, on a snapshot's shared dates.

    Positions without a series are left out.
    """
    held = lookup_join(stored(positions.select(*SNAPSHOT, "symbol"), "positions"), series, ["symbol"])
    return held.groupBy(*SNAPSHOT).applyInPandas(_moments, MOMENTS_SCHEMA)


def _correlations(min_overlap: int):
    def correlate(key, series: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        series = series.drop_duplicates("symbol").reset_index(drop=True)
        place = {symbol: i for i, symbol in enumerate(series["symbol"])}
        calendar = np.unique(np.concatenate([np.zeros(0, int), *series["days"]]))
        values = return_matrix(series["days"], series["returns"], calendar)
        has = ~np.isnan(values)
        # Sums of products are precise only for values around 0.
        count = np.maximum(has.sum(axis=1, keepdims=True), 1)
        values = np.where(has, values - np.nansum(values, axis=1, keepdims=True) / count, 0.0)
        has = has.astype(float)
        n, sums, squares, products = has @ has.T, values @ has.T, (values * values) @ has.T, values @ values.T
        a = pairs["symbol_a"].map(place)
        b = pairs["symbol_b"].map(place)
        known = (a.notna() & b.notna()).to_numpy()
        a, b = a[known].astype(int).to_numpy(), b[known].astype(int).to_numpy()
        m = np.maximum(n[a, b], 1)
        spread_a = squares[a, b] - sums[a, b] ** 2 / m
        spread_b = squares[b, a] - sums[b, a] ** 2 / m
        varies = (spread_a > 1e-13 * squares[a, b]) & (spread_b > 1e-13 * squares[b, a])
        with np.errstate(divide="ignore", invalid="ignore"):
            found = (products[a, b] - sums[a, b] * sums[b, a] / m) / np.sqrt(spread_a * spread_b)
        n_dates, corr = np.zeros(len(pairs), int), np.full(len(pairs), np.nan)
        n_dates[known] = np.rint(n[a, b])
        corr[known] = np.where(varies & (n[a, b] >= max(2, min_overlap)), found, np.nan)
        return pairs[["symbol_a", "symbol_b"]].assign(n_dates=n_dates, corr=corr).replace({np.nan: None})
    return correlate


def asset_correlation(pairs: DataFrame, series: DataFrame, min_overlap: int = 60) -> DataFrame:
    """Correlation of daily returns for each pair, over dates where both have a return.

    Pairs with the same ``holder``, if there is such a column, are correlated in one task by matrix
    products, so a symbol's series is copied only to those that hold it. The symbols of a large holder are
    dealt into blocks, and each two blocks with a pair between them meet in a task of their own.
    """
    if "holder" not in pairs.columns:
        pairs = pairs.withColumn("holder", F.lit(""))
    pairs = stored(pairs.select("symbol_a", "symbol_b", "holder"), "pairs")
    both = F.explode(F.array("symbol_a", "symbol_b")).alias("symbol")
    sizes = pairs.select("holder", both).distinct().groupBy("holder").agg(
        F.greatest(F.lit(1), F.floor(F.count("*") / BLOCK)).alias("blocks"))

    def block(symbol: str):
        return F.pmod(F.xxhash64(symbol), F.col("blocks"))

    task = ["holder", "low", "high"]
    placed = stored(pairs.join(sizes, "holder").select(
        "symbol_a", "symbol_b", "holder", F.least(block("symbol_a"), block("symbol_b")).alias("low"),
        F.greatest(block("symbol_a"), block("symbol_b")).alias("high")), "placed_pairs")
    needed = lookup_join(stored(placed.select(*task, both).distinct(), "needed_series"), series, ["symbol"])
    return (needed.groupBy(*task).cogroup(placed.groupBy(*task))
            .applyInPandas(_correlations(min_overlap),
                           "symbol_a STRING, symbol_b STRING, n_dates BIGINT, corr DOUBLE"))


def _valid_to(holdings: DataFrame, positions: DataFrame) -> DataFrame:
    """Positions with ``valid_to``, the portfolio's next snapshot, which may itself hold nothing."""
    snapshots = holdings.select(*SNAPSHOT).distinct().withColumn(
        "valid_to", F.lead("as_of").over(Window.partitionBy("portfolio_id").orderBy("as_of")))
    return positions.join(snapshots, SNAPSHOT)


def _with_end(holdings: DataFrame, positions: DataFrame) -> DataFrame:
    return stored(_valid_to(holdings, positions.select(*SNAPSHOT, "symbol", "weight")), "positions")


def portfolio_daily_returns(holdings: DataFrame, positions: DataFrame, series: DataFrame) -> DataFrame:
    """Daily return of every portfolio from the snapshot in force (latest as_of before the day).

    Each snapshot is valid for days in (as_of, next as_of], so a position takes only that part of its
    symbol's series. A snapshot without usable weights is in force too: it ends the one before and has
    no returns itself.
    """
    held = lookup_join(_with_end(holdings, positions), series, ["symbol"])
    start, end = F.unix_date("as_of"), F.unix_date("valid_to")
    inside = F.filter(F.arrays_zip("days", "returns"), lambda r: (
        (r["days"] > start) & (end.isNull() | (r["days"] <= end))))
    return (held.select(*SNAPSHOT, "weight", F.explode(inside).alias("r"))
            .groupBy("portfolio_id", F.date_from_unix_date("r.days").alias("date"), "as_of")
            .agg(F.sum(F.col("weight") * F.col("r.returns")).alias("portfolio_return"),
                 F.sum("weight").alias("covered_weight")))


def _backtest(rf: float, min_dates: int):
    def test(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("symbol")
        k, end = len(held), held["valid_to"].iloc[0]
        days = np.unique(np.concatenate([np.asarray(d, int) for d in held["days"]]))
        days = days[days > _day(held["as_of"].iloc[0])]
        days = days if pd.isna(end) else days[days <= _day(end)]
        later = np.nan_to_num(return_matrix(held["days"], held["returns"], days))
        past = _shared_returns(held)
        chosen = None
        if past.shape[1] >= min_dates:
            chosen, _, _ = max_sharpe(252 * past.mean(axis=1), 252 * np.cov(past, ddof=1).reshape(k, k), rf)
        rows = []
        for name, weights in (("held", held["weight"].to_numpy()), ("equal", np.full(k, 1 / k)),
                              ("max_sharpe", chosen)):
            earned = None if weights is None else weights @ later
            rows.append((name, len(days), None if earned is None else float(np.prod(1 + earned)),
                         None if earned is None or len(days) < 2 else float(earned.std(ddof=1) * 252 ** 0.5)))
        found = pd.DataFrame(rows, columns=["strategy", "n_days", "growth", "volatility"])
        found.insert(0, "as_of", held["as_of"].iloc[0])
        found.insert(0, "portfolio_id", held["portfolio_id"].iloc[0])
        return found
    return test


def backtest_allocations(holdings: DataFrame, positions: DataFrame, series: DataFrame, rf: float = 0.01,
                         min_dates: int = 60) -> DataFrame:
    """What held, equal and maximum-Sharpe weights would have earned after each snapshot.

    The maximum-Sharpe weights know only returns up to the snapshot, on dates that all its symbols share;
    with fewer than ``min_dates`` of them, or without an optimum, that strategy has no result. A strategy
    lasts until the portfolio's next snapshot, and a symbol without a return on a day adds nothing.
    """
    held = lookup_join(_with_end(holdings, positions), series, ["symbol"])
    return held.groupBy(*SNAPSHOT).applyInPandas(_backtest(rf, min_dates), BACKTEST_SCHEMA)


def _growths(names: tuple[str, ...]):
    def earn(held: pd.DataFrame) -> pd.DataFrame:
        held, end = held.sort_values("symbol"), held["valid_to"].iloc[0]
        days = [np.asarray([] if d is None else d, int) for d in held["days"]]
        calendar = np.unique(np.concatenate(days))
        calendar = calendar[calendar > _day(held["as_of"].iloc[0])]
        calendar = calendar if pd.isna(end) else calendar[calendar <= _day(end)]
        returns = np.nan_to_num(return_matrix(days, [[] if r is None else r for r in held["returns"]], calendar))
        found = {"portfolio_id": held["portfolio_id"].iloc[0], "as_of": held["as_of"].iloc[0], "n_days": len(calendar)}
        for name in names:
            weights = held[name].astype(float)
            found[f"{name}_growth"] = None if weights.isna().any() else float(
                np.prod(1 + weights.to_numpy() @ returns))
        return pd.DataFrame([found])
    return earn


def snapshot_growths(holdings: DataFrame, weights: DataFrame, series: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """What each set of weights in the columns ``names`` would have grown to after its snapshot.

    ``weights`` has one row per snapshot and symbol. A snapshot lasts until the portfolio's next one. A
    set with a missing weight has no result, and a symbol without a return on a day adds nothing.
    """
    positions = stored(_valid_to(holdings, weights), "positions")
    columns = ", ".join(f"{name}_growth DOUBLE" for name in names)
    return lookup_join(positions, series, ["symbol"], "left").groupBy(*SNAPSHOT).applyInPandas(
        _growths(names), f"portfolio_id STRING, as_of DATE, n_days BIGINT, {columns}")
