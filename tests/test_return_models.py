"""Return forecasts, walk-forward errors, importances and rebalancing against direct versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from marketframe.operators import modeling as M
from marketframe.operators.indicators import MODEL_FEATURES

DAY0 = dt.date(2020, 1, 1)
COLUMNS = list(MODEL_FEATURES)


def labelled_rows(n: int, symbol: str, seed: int) -> pd.DataFrame:
    """Rows whose label follows from two features; the last feature is constant."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(COLUMNS)))
    x[:, -1] = 5.0
    days = [DAY0 + dt.timedelta(days=2 * i) for i in range(n + 1)]
    return pd.DataFrame({"symbol": symbol, "date": days[:n], **dict(zip(COLUMNS, x.T)),
                         "label": x[:, 0] - x[:, 1] / 2 + rng.normal(size=n) / 10, "next_date": days[1:]})


def direct_fit(rows: pd.DataFrame, penalty: float):
    x, y = rows[COLUMNS].to_numpy(), rows["label"].to_numpy()
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = np.inf
    z = (x - mean) / scale
    b = np.linalg.solve(z.T @ z / len(z) + penalty * np.eye(z.shape[1]), z.T @ (y - y.mean()) / len(z))
    return lambda new: y.mean() + (new[COLUMNS].to_numpy() - mean) / scale @ b


def test_split_by_date_cuts_blocks(spark):
    rows = pd.concat([labelled_rows(23, "A", 0), labelled_rows(9, "B", 1)])
    split = M.split_by_date(spark.createDataFrame(rows)).orderBy("date").collect()
    assert {r.symbol for r in split} == {"A"}
    assert [r.is_test for r in split] == [False] * 18 + [True] * 5
    assert [r.fold for r in split[:18]] == [1] * 4 + [2] * 4 + [3] * 4 + [4] * 3 + [5] * 3
