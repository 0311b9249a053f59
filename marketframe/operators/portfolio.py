"""Holdings, risk assumptions and portfolio risk measures, for every snapshot at once.

A *snapshot* is (portfolio_id, as_of). Its *positions* are the holdings rows with a weight;
rows identical in all four columns count once, tickers are trimmed and upper-cased, and rows of
the same ticker add their weights. Weights are used as given (never rescaled).

Per-position assumptions (``mu``) and per-pair covariances are resolved per key: exact repeats
count once, and a key whose rows are NULL or disagree has no value. Portfolio variance is summed
over the covariance rows joined to the weights of both legs, so the work grows with the
covariance table itself rather than with an all-pairs expansion of the positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import normalize_symbol

SNAPSHOT = ["portfolio_id", "as_of"]


def positions(holdings: DataFrame) -> DataFrame:
    """Clean positions of every snapshot: (portfolio_id, as_of, symbol, weight)."""
    return (
        holdings.select(*SNAPSHOT, "symbol", "weight")
        .where(F.col("weight").isNotNull())
        .distinct()
        .groupBy(*SNAPSHOT, normalize_symbol(F.col("symbol")).alias("symbol"))
        .agg(F.sum("weight").alias("weight"))
    )


def current_holdings(holdings: DataFrame) -> DataFrame:
    """Positions of each portfolio's latest snapshot (latest as_of, weighted or not)."""
    latest = holdings.groupBy("portfolio_id").agg(F.max("as_of").alias("as_of"))
    return positions(holdings).join(latest, SNAPSHOT, "left_semi")


def portfolio_hhi(holdings: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index (sum of squared weights, as given) of every snapshot."""
    return positions(holdings).groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.sum(F.col("weight") * F.col("weight")).alias("hhi"),
    )


def equal_weights(pos: DataFrame) -> DataFrame:
    """1/n on every position of a snapshot: the optimiser's starting point."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*SNAPSHOT))
    return pos.select(*SNAPSHOT, "symbol", (F.lit(1.0) / n).alias("weight"))


def equal_weight_portfolios(holdings: DataFrame) -> DataFrame:
    return equal_weights(positions(holdings))


def weight_constraint_check(holdings: DataFrame, tol: float = 0.001) -> DataFrame:
    """Fully invested (|sum - 1| <= tol) and long-only (all weights in [0, 1]) per snapshot."""
    snapshots = holdings.select(*SNAPSHOT).distinct()
    nulls = (
        holdings.where(F.col("weight").isNull()).select(*SNAPSHOT, "symbol").distinct()
        .groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("n_null_weights"))
    )
    stats = positions(holdings).groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.sum("weight").alias("weight_sum"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        F.bool_and(F.col("weight").between(0.0, 1.0)).alias("__long"),
    )
    fully = F.coalesce(F.abs(F.col("weight_sum") - F.lit(1.0)) <= F.lit(tol), F.lit(False))
    long_only = F.coalesce(F.col("__long"), F.lit(True))
    return (
        snapshots.join(stats, SNAPSHOT, "left").join(nulls, SNAPSHOT, "left")
        .select(
            *SNAPSHOT,
            F.coalesce("n_positions", F.lit(0)).cast("bigint").alias("n_positions"),
            F.coalesce("n_null_weights", F.lit(0)).cast("bigint").alias("n_null_weights"),
            "weight_sum", "min_weight", "max_weight",
            fully.alias("fully_invested"),
            long_only.alias("long_only"),
        )
        .withColumn("valid", F.col("fully_invested") & F.col("long_only")
                    & (F.col("n_null_weights") == 0))
    )


def unknown_holding_symbols(holdings: DataFrame, securities: DataFrame) -> DataFrame:
    """Held tickers (normalised) that the security master does not list."""
    held = holdings.select(*SNAPSHOT, normalize_symbol(F.col("symbol")).alias("symbol"))
    return (
        held.join(securities.select("symbol"), "symbol", "left_anti")
        .groupBy(*SNAPSHOT, "symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    )


def resolved_mu(expected_returns: DataFrame) -> DataFrame:
    """One mu per (snapshot, symbol): NULL when rows are NULL or disagree."""
    return (
        expected_returns.select(*SNAPSHOT, "symbol", "mu").distinct()
        .groupBy(*SNAPSHOT, "symbol")
        .agg(F.when((F.count("mu") == F.count(F.lit(1))) & (F.min("mu") == F.max("mu")),
                    F.min("mu")).alias("mu"))
    )


def resolved_cov(covariances: DataFrame) -> DataFrame:
    """One covariance per ordered pair (a, b): the (a, b) row, else the mirrored (b, a) row."""
    direct = (
        covariances.select(*SNAPSHOT, "symbol_a", "symbol_b", "cov").distinct()
        .groupBy(*SNAPSHOT, "symbol_a", "symbol_b")
        .agg(F.when((F.count("cov") == F.count(F.lit(1))) & (F.min("cov") == F.max("cov")),
                    F.min("cov")).alias("cov"))
    )
    mirrored = direct.select(
        *SNAPSHOT, F.col("symbol_b").alias("symbol_a"), F.col("symbol_a").alias("symbol_b"),
        F.col("cov").alias("mirror_cov"))
    return (
        direct.join(mirrored, [*SNAPSHOT, "symbol_a", "symbol_b"], "full")
        .select(*SNAPSHOT, "symbol_a", "symbol_b",
                F.coalesce("cov", "mirror_cov").alias("cov"))
    )


def expected_return(pos: DataFrame, mu: DataFrame) -> DataFrame:
    """sum(weight * mu) per snapshot; NULL when any position lacks mu."""
    return (
        pos.join(mu, [*SNAPSHOT, "symbol"], "left")
        .groupBy(*SNAPSHOT)
        .agg(F.when(F.count("mu") == F.count(F.lit(1)), F.sum(F.col("weight") * F.col("mu")))
             .alias("expected_return"))
    )


def variance(pos: DataFrame, cov: DataFrame) -> DataFrame:
    """sum over ordered pairs of w_a * w_b * cov(a, b); NULL when any needed cov is missing."""
    wa = pos.select(*SNAPSHOT, F.col("symbol").alias("symbol_a"), F.col("weight").alias("w_a"))
    wb = pos.select(*SNAPSHOT, F.col("symbol").alias("symbol_b"), F.col("weight").alias("w_b"))
    terms = (
        cov.where(F.col("cov").isNotNull())
        .join(wa, [*SNAPSHOT, "symbol_a"])
        .join(wb, [*SNAPSHOT, "symbol_b"])
        .groupBy(*SNAPSHOT)
        .agg(F.count(F.lit(1)).alias("n_pairs"),
             F.sum(F.col("w_a") * F.col("w_b") * F.col("cov")).alias("quad"))
    )
    sizes = pos.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("n"))
    return (
        sizes.join(terms, SNAPSHOT, "left")
        .select(*SNAPSHOT, F.when(F.col("n_pairs") == F.col("n") * F.col("n"), F.col("quad"))
                .alias("variance"))
    )


def sharpe(ret: DataFrame, var: DataFrame, rf: float = 0.01) -> DataFrame:
    """(expected_return - rf) / sqrt(variance), natural sign; NULL when undefined."""
    return ret.join(var, SNAPSHOT).select(
        *SNAPSHOT,
        F.when(F.col("variance") > 0,
               (F.col("expected_return") - F.lit(rf)) / F.sqrt("variance")).alias("sharpe"))


def risk_summary(pos: DataFrame, mu: DataFrame, cov: DataFrame, rf: float = 0.01) -> DataFrame:
    """One risk line per snapshot with positions."""
    base = pos.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.sum("weight").alias("weight_sum"),
        F.sum(F.col("weight") * F.col("weight")).alias("hhi"),
    )
    ret = expected_return(pos, mu)
    var = variance(pos, cov)
    return (
        base.join(ret, SNAPSHOT).join(var, SNAPSHOT)
        .withColumn("volatility", F.when(F.col("variance") >= 0, F.sqrt("variance")))
        .withColumn("sharpe", F.when(F.col("variance") > 0,
                                     (F.col("expected_return") - F.lit(rf)) / F.sqrt("variance")))
        .select(*SNAPSHOT, "n_positions", "weight_sum", "hhi", "expected_return", "variance",
                "volatility", "sharpe")
    )


def concentration_report(pos: DataFrame, threshold: float = 0.25) -> DataFrame:
    """HHI, effective number of positions, largest weight and a concentration flag."""
    return (
        pos.groupBy(*SNAPSHOT).agg(
            F.count(F.lit(1)).alias("n_positions"),
            F.sum(F.col("weight") * F.col("weight")).alias("hhi"),
            F.max("weight").alias("max_weight"),
        )
        .withColumn("effective_n", F.when(F.col("hhi") != 0, F.lit(1.0) / F.col("hhi")))
        .withColumn("concentrated", F.col("hhi") > F.lit(threshold))
        .select(*SNAPSHOT, "n_positions", "hhi", "effective_n", "max_weight", "concentrated")
    )


def risk_contributions(pos: DataFrame, cov: DataFrame, securities: DataFrame) -> DataFrame:
    """Each position's part of its snapshot's variance, and its own and its sector's share of it.

    All are NULL in a snapshot that lacks a needed covariance; the shares also where the variance
    is not positive. Positions without a sector form one group.
    """
    wa = pos.select(*SNAPSHOT, F.col("symbol").alias("symbol_a"), F.col("weight").alias("w_a"))
    wb = pos.select(*SNAPSHOT, F.col("symbol").alias("symbol_b"), F.col("weight").alias("w_b"))
    parts = (
        cov.where(F.col("cov").isNotNull())
        .join(wa, [*SNAPSHOT, "symbol_a"]).join(wb, [*SNAPSHOT, "symbol_b"])
        .groupBy(*SNAPSHOT, F.col("symbol_a").alias("symbol"))
        .agg(F.count(F.lit(1)).alias("n_pairs"),
             F.sum(F.col("w_a") * F.col("w_b") * F.col("cov")).alias("part"))
    )
    sectors = securities.groupBy("symbol").agg(F.min("sector").alias("sector"))
    snapshot = Window.partitionBy(*SNAPSHOT)
    n = F.count(F.lit(1)).over(snapshot)
    complete = F.sum("n_pairs").over(snapshot) == n * n
    total = F.sum("contribution").over(snapshot)
    return (
        pos.join(parts, [*SNAPSHOT, "symbol"], "left").join(sectors, "symbol", "left")
        .withColumn("contribution", F.when(complete, F.col("part")))
        .withColumn("total", total)
        .withColumn("risk_share", F.when(F.col("total") > 0, F.col("contribution") / F.col("total")))
        .select(*SNAPSHOT, "symbol", "sector", "weight", "contribution", "risk_share",
                F.sum("risk_share").over(Window.partitionBy(*SNAPSHOT, "sector"))
                .alias("sector_risk_share"))
    )
