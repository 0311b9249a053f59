"""What current portfolios would have earned on every day of the price history, and what would calm them.

The days on which the broad-market fund has a return are the scenarios. On each, a position earns its
symbol's return, or the fund's where the symbol has none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.balanced import lookup_join
from marketframe.operators.series import BLOCK, return_matrix
from marketframe.session import stored

RISK_SCHEMA = ("portfolio_id STRING, n_scenarios BIGINT, var_95 DOUBLE, es_95 DOUBLE, var_99 DOUBLE, "
               "es_99 DOUBLE")
SHARES = (20, 100)


def portfolio_scenarios(current: DataFrame, series: DataFrame, market: str) -> DataFrame:
    """For each portfolio its ``returns`` on the market's ``days``, and the ``symbols`` that it holds."""
    found = series.where(F.col("symbol") == market).first()  # one symbol's trading calendar
    days = np.array(found.days if found else [], int)
    fund = np.array(found.returns if found else [], float)

    def earn(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("symbol")
        own = return_matrix([[] if d is None else d for d in held["days"]],
                            [[] if r is None else r for r in held["returns"]], days)
        returns = held["weight"].to_numpy() @ np.where(np.isnan(own), fund, own)
        return pd.DataFrame({"portfolio_id": held["portfolio_id"].iloc[:1], "symbols": [list(held["symbol"])],
                             "days": [days.tolist()], "returns": [returns.tolist()]})

    positions = stored(current.select("portfolio_id", "symbol", "weight"), "positions")
    return stored(lookup_join(positions, series, ["symbol"], "left").groupBy("portfolio_id").applyInPandas(
        earn, "portfolio_id STRING, symbols ARRAY<STRING>, days ARRAY<INT>, returns ARRAY<DOUBLE>"), "scenarios")


def value_at_risk(scenarios: DataFrame) -> DataFrame:
    """Losses on the worst 5% and 1% of days (rounded up): the mildest of them, and their mean.

    A gain is a negative loss. Without scenarios all four values are null.
    """
    sorted_ = scenarios.select("portfolio_id", F.size("returns").cast("long").alias("n_scenarios"),
                               F.sort_array("returns").alias("worst"))
    columns = []
    for share, level in zip(SHARES, (95, 99), strict=True):
        k = F.ceil(F.col("n_scenarios") / share).cast("int")
        tail = F.slice("worst", 1, k)
        total = F.aggregate(tail, F.lit(0.0), lambda a, b: a + b)
        columns += [(-F.get("worst", k - 1)).alias(f"var_{level}"),
                    F.when(k > 0, -total / k).alias(f"es_{level}")]
    return sorted_.select("portfolio_id", "n_scenarios", *columns)


def _packed(calendar: np.ndarray, name: str):
    """One row for a block: its names, what they hold, and their returns on ``calendar`` as one matrix."""
    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(name)
        matrix = return_matrix(block["days"], block["returns"], calendar)
        held = [list(symbols) for symbols in block["symbols"]] if "symbols" in block else []
        return pd.DataFrame({"names": [list(block[name])], "held": [held], "matrix": [matrix.tobytes()]})
    return pack


def _least_correlated(portfolios, candidates, held, own: np.ndarray, theirs: np.ndarray, k: int, min_overlap: int):
    """The ``k`` candidates outside each portfolio with the smallest correlations, as rows."""
    has = ~np.isnan(theirs)
    n = has.sum(axis=1)
    theirs = np.where(has, theirs, 0.0)
    theirs = np.where(has, theirs - theirs.sum(axis=1, keepdims=True) / np.maximum(n, 1)[:, None], 0.0)
    spread, has = (theirs ** 2).sum(axis=1), has.astype(float)
    own = own - own.mean(axis=1, keepdims=True)
    squares = own ** 2 @ has.T
    moved = squares - (own @ has.T) ** 2 / np.maximum(n, 1)
    free = (spread > 1e-25 * n) & (moved > 1e-13 * squares) & (n >= max(2, min_overlap))
    free &= ~np.array([np.isin(candidates, list(symbols)) for symbols in held])
    corr = np.full(free.shape, np.inf)
    corr[free] = (own @ theirs.T)[free] / np.sqrt(spread * np.where(free, moved, 1.0))[free]
    return [(name, candidates[i], int(n[i]), float(row[i])) for name, row, allowed in zip(portfolios, corr, free)
            for i in np.argsort(row, kind="stable")[:k] if allowed[i]]


def diversification_candidates(scenarios: DataFrame, series: DataFrame, trading: DataFrame, k: int = 5,
                               min_overlap: int = 250) -> DataFrame:
    """For each portfolio the ``k`` symbols of ``trading`` outside it that moved least with it.

    Portfolios and symbols are written in blocks, one row each. Every two blocks meet where they are read,
    so returns are shuffled only once, and each meeting keeps its best ``k``. Symbols with fewer than
    ``min_overlap`` shared days, or none of whose returns differ, are left out.
    """
    candidates = stored(series.join(trading.select("symbol").distinct(), "symbol", "left_semi"), "candidates")
    first = scenarios.select("days").first()  # all portfolios have the market's trading calendar
    calendar = np.array(first.days if first else [], int)

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64(name), F.lit(max(1, frame.count() // BLOCK)))
        packed = frame.groupBy(block.alias("block")).applyInPandas(
            _packed(calendar, name), "names ARRAY<STRING>, held ARRAY<ARRAY<STRING>>, matrix BINARY")
        return stored(packed, f"{name}_blocks")

    def find(batches):
        for batch in batches:
            found = []
            for portfolios, held, own, symbols, theirs in batch.itertuples(index=False):
                own, theirs = (np.frombuffer(m).reshape(len(names), len(calendar))
                               for m, names in ((own, portfolios), (theirs, symbols)))
                found += _least_correlated(portfolios, symbols, held, own, theirs, k, min_overlap) if len(calendar) else []
            yield pd.DataFrame(found, columns=["portfolio_id", "symbol", "n_dates", "corr"])

    pairs = blocks(scenarios, "portfolio_id").crossJoin(
        blocks(candidates, "symbol").select(F.col("names").alias("symbols"), F.col("matrix").alias("theirs")))
    best = pairs.mapInPandas(find, "portfolio_id STRING, symbol STRING, n_dates BIGINT, corr DOUBLE")
    order = Window.partitionBy("portfolio_id").orderBy("corr", "symbol")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "portfolio_id", "rank", "symbol", "n_dates", "corr")
