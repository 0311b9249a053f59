"""Value at risk and diversification on small series built here."""

from __future__ import annotations

import numpy as np
import pytest

from marketframe.operators import scenarios as SC

SERIES = "symbol STRING, days ARRAY<INT>, returns ARRAY<DOUBLE>"
HELD = "portfolio_id STRING, symbol STRING, weight DOUBLE"


def test_value_at_risk_example(spark):
    worst = [-0.05, -0.03, -0.01] + [0.01 * i for i in range(18)]
    series = spark.createDataFrame([("FUND", list(range(21)), worst[::-1]), ("HALF", [20], [0.2])], SERIES)
    held = spark.createDataFrame([("P", "FUND", 1.0), ("Q", "NONE", 2.0), ("R", "HALF", 1.0)], HELD)
    found = {r.portfolio_id: r[1:] for r in SC.value_at_risk(SC.portfolio_scenarios(held, series, "FUND")).collect()}
    assert found["P"] == pytest.approx((21, 0.03, 0.04, 0.05, 0.05))
    assert found["Q"] == pytest.approx((21, 0.06, 0.08, 0.10, 0.10))
    # HALF gained on the fund's worst day.
    assert found["R"] == pytest.approx((21, 0.01, 0.02, 0.03, 0.03))
    none = SC.value_at_risk(SC.portfolio_scenarios(held, series, "OTHER")).collect()
    assert {tuple(r[1:]) for r in none} == {(0, None, None, None, None)}


def test_candidates_equal_plain_correlations(spark, monkeypatch):
    monkeypatch.setattr(SC, "BLOCK", 2)
    rng = np.random.default_rng(8)
    values = {f"S{i}": rng.normal(size=60) for i in range(9)} | {"SAME": np.full(60, 0.1)}
    held_days = {s: np.flatnonzero(rng.random(60) < 0.9) for s in values} | {"S0": np.arange(60), "S8": np.arange(9)}
    series = spark.createDataFrame([(s, held_days[s].tolist(), v[held_days[s]].tolist()) for s, v in values.items()], SERIES)
    held = spark.createDataFrame([("P", "S1", 0.5), ("P", "S2", 0.5), ("Q", "S0", 1.0), ("Q", "S3", -0.4),
                                  ("T", "S4", 1.0), ("U", "S5", 1.0)], HELD)
    trading = spark.createDataFrame([(s,) for s in values if s != "S7"], "symbol string")
    scenarios = SC.portfolio_scenarios(held, series, "S0")
    found = {(r.portfolio_id, r.rank): r for r in
             SC.diversification_candidates(scenarios, series, trading, 3, 30).collect()}
    for row in scenarios.collect():
        own, expected = np.array(row.returns), []
        for s, v in values.items():
            days = held_days[s]
            if s not in row.symbols and s not in ("S7", "S8", "SAME"):
                expected.append((np.corrcoef(own[days], v[days])[0, 1], s, len(days)))
        for rank, (corr, symbol, n) in enumerate(sorted(expected)[:3], 1):
            r = found.pop((row.portfolio_id, rank))
            assert (r.symbol, r.n_dates) == (symbol, n) and r["corr"] == pytest.approx(corr)
    assert not found


def test_returns_are_not_copied_for_each_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(SC, "BLOCK", 2)
    rng = np.random.default_rng(9)
    series = spark.createDataFrame([(f"S{i}", list(range(60)), rng.normal(size=60).tolist()) for i in range(12)], SERIES)
    held = spark.createDataFrame([(f"P{i}", f"S{i}", 1.0) for i in range(8)], HELD)
    found = SC.diversification_candidates(SC.portfolio_scenarios(held, series, "S0"), series, series, 3, 30)
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffled) == 1 and "portfolio_id" in shuffled[0]
    assert found.count() == 24
