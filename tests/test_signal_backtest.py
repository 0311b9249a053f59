"""The backtest of recommended trades against recommendations from prices cut off at the snapshot."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketframe.operators import portfolio
from marketframe.plans import signal_jobs


def test_later_prices_change_no_recommendation(spark, odd_dir, tmp_path):
    found = {(r.portfolio_id, r.as_of): r for r in signal_jobs.backtest_signals(spark, odd_dir).collect()}
    current = portfolio.current_holdings(spark.read.parquet(f"{odd_dir}/holdings.parquet"))
    day = current.groupBy("as_of").count().orderBy(F.desc("count"), "as_of").first().as_of
    for name in ("stock_prices", "corporate_actions", "sentiment_calls", "holdings"):
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        if name == "stock_prices":
            rows = rows.where(F.col("date") <= str(day))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    trades = signal_jobs.rebalance_portfolios(spark, str(tmp_path)).join(
        current.where(F.col("as_of") == F.lit(day)).select("portfolio_id").distinct(), "portfolio_id")
    expected = trades.toPandas().groupby("portfolio_id").apply(lambda p: (
        p["new_weight"] - p["old_weight"] / p["old_weight"].sum()).abs().sum() / 2, include_groups=False)
    assert len(expected) and (expected > 0).any()
    for name, turnover in expected.items():
        assert found[name, day].turnover == pytest.approx(turnover, abs=1e-9)
    for r in found.values():
        if r.turnover == 0:
            assert r.tilted_growth == pytest.approx(r.held_growth)
