"""Backtests, moments and correlations on small series built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from marketframe.operators import series as S

DAY0 = dt.date(2024, 1, 1)


def series_of(spark, values: dict[str, dict[int, float | None]]):
    rows = [(symbol, DAY0 + dt.timedelta(days=day), value)
            for symbol, days in values.items() for day, value in days.items()]
    return S.return_series(spark.createDataFrame(rows, "symbol STRING, date DATE, return DOUBLE"))


def test_correlations_do_not_depend_on_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    table = rng.normal(size=(9, 40))
    table[3, :20] = 0.25
    held = rng.random(table.shape) < 0.8
    made = {f"S{i}": {d: float(v) if h else None for d, (v, h) in enumerate(zip(row, has))}
            for i, (row, has) in enumerate(zip(table, held))}
    made["SAME"] = {d: 0.1 for d in range(40)}
    names = sorted([*made, "NONE"])
    pairs = spark.createDataFrame([(a, b) for a in names for b in names if a < b],
                                  "symbol_a STRING, symbol_b STRING")
    monkeypatch.setattr(S, "BLOCK", 2)
    found = {(r.symbol_a, r.symbol_b): r for r in
             S.asset_correlation(pairs, series_of(spark, made), 10).collect()}
    assert len(found) == 55
    for (a, b), r in found.items():
        days = [d for d in range(40) if made.get(a, {}).get(d) is not None and made.get(b, {}).get(d) is not None]
        assert r.n_dates == len(days)
        if not days or "SAME" in (a, b):
            assert r.corr is None
        else:
            assert r.corr == pytest.approx(np.corrcoef([made[a][d] for d in days], [made[b][d] for d in days])[0, 1])
