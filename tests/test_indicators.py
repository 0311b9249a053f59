"""Hand-worked indicator cases and properties of the two feature stages."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketframe.functions.ema import with_ema
from marketframe.operators import indicators as I

BAR_DDL = "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
DAY0 = dt.date(2020, 1, 1)


def bars(spark, closes, symbol="A", reverse=False):
    rows = [(symbol, DAY0 + dt.timedelta(days=i), c, c, c, c, 100) for i, c in enumerate(closes)]
    if reverse:
        rows = rows[::-1]
    return spark.createDataFrame(rows, BAR_DDL)


def column(df, name):
    return [r[name] for r in df.orderBy("symbol", "date").collect()]


def close_to(a, b, tol=1e-6):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < tol)
               for x, y in zip(a, b)) and len(a) == len(b)


def test_daily_return(spark):
    out = I.with_daily_return(bars(spark, [100.0, 110.0, 99.0]))
    assert close_to(column(out, "return"), [None, 0.1, -0.1])


def test_return_after_zero_close_is_null(spark):
    out = I.with_daily_return(bars(spark, [100.0, 0.0, 5.0, None, 6.0]))
    assert column(out, "return") == [None, -1.0, None, None, None]


def test_sma_and_volatility_need_full_windows(spark):
    out = I.with_volatility(I.with_moving_averages(bars(spark, [float(i) for i in range(1, 21)])))
    assert column(out, "sma_20")[:19] == [None] * 19
    assert close_to(column(out, "sma_20")[19:], [10.5])
    assert close_to(column(out, "volatility")[19:], [35 ** 0.5])


def test_ema_examples(spark):
    df = spark.createDataFrame([("A", 1, 10.0), ("A", 2, 20.0), ("A", 3, 30.0)],
                               "symbol STRING, date INT, close DOUBLE")
    assert close_to(column(with_ema(df, "close", {"e": 3}), "e"), [10, 15, 22.5])
    gap = spark.createDataFrame([("A", 1, 10.0), ("A", 2, None), ("A", 3, 30.0)],
                                "symbol STRING, date INT, close DOUBLE")
    assert close_to(column(with_ema(gap, "close", {"e": 4}), "e"), [10, 10, 20.526316])


def _recurrence(xs, span):
    a = 2 / (span + 1)
    out, e, g = [], None, 0
    for x in xs:
        if x is None:
            g += e is not None
            out.append(e)
            continue
        if e is None:
            e = x
        else:
            k = (1 - a) ** (g + 1)
            e = (k * e + a * x) / (k + a)
        g = 0
        out.append(e)
    return out


@pytest.mark.parametrize("span", [2, 9, 12, 20, 26])
def test_ema_matches_recurrence_on_long_gappy_series(spark, span):
    rng = random.Random(span)
    xs = [None, None] + [None if rng.random() < 0.05 else rng.uniform(1, 500) for _ in range(4000)]
    xs[1000:1300] = [None] * 300  # a long outage
    df = spark.createDataFrame([("A", i, x) for i, x in enumerate(xs)],
                               "symbol STRING, date INT, close DOUBLE")
    got = column(with_ema(df, "close", {"e": span}), "e")
    want = _recurrence(xs, span)
    for g, w in zip(got, want):
        assert (g is None) == (w is None)
        if w is not None:
            assert abs(g - w) <= 1e-9 * max(1.0, abs(w))


def test_rsi_example_and_extremes(spark):
    out = I.with_rsi(bars(spark, [10.0, 12.0, 11.0, 14.0]), n=3)
    assert close_to(column(out, "rsi"), [None, None, 66.666667, 83.333333])
    rising = column(I.with_rsi(bars(spark, [1.0, 2.0, 3.0, 4.0]), n=3), "rsi")[-1]
    falling = column(I.with_rsi(bars(spark, [4.0, 3.0, 2.0, 1.0]), n=3), "rsi")[-1]
    flat = column(I.with_rsi(bars(spark, [1.0, 1.0, 1.0, 1.0]), n=3), "rsi")[-1]
    assert (rising, falling, flat) == (100.0, 0.0, None)


def test_macd_example(spark):
    df = spark.createDataFrame([("A", 1, 10.0), ("A", 2, 20.0), ("A", 3, 30.0)],
                               "symbol STRING, date INT, close DOUBLE")
    out = I.with_macd(df, short=1, long=3, signal=3)
    assert close_to(column(out, "macd"), [0, 5, 7.5])
    assert close_to(column(out, "macd_signal"), [0, 2.5, 5])


@pytest.mark.parametrize("n,rows", [(68, 0), (69, 1), (100, 32)])
def test_two_stage_warm_up(spark, n, rows):
    out = I.compute_features(bars(spark, [float(i) for i in range(1, n + 1)]))
    got = out.orderBy("date").collect()
    assert len(got) == rows
    if n == 69:
        assert abs(got[0]["sma_20"] - 59.5) < 1e-9
        assert abs(got[0]["sma_50"] - 44.5) < 1e-9
        assert got[0]["rsi"] == 100.0


def test_missing_close_splits_stage_one(spark):
    closes = [float(i) for i in range(1, 101)]
    closes[49] = None
    out = I.preprocess_bars(bars(spark, closes)).orderBy("date").collect()
    days = [(r["date"] - DAY0).days + 1 for r in out]
    assert days == list(range(20, 50)) + list(range(70, 101))


def test_stored_order_and_other_symbols_do_not_matter(spark):
    rng = random.Random(3)
    closes = [100 + rng.gauss(0, 3) for _ in range(150)]
    alone = I.compute_features(bars(spark, closes)).orderBy("date").collect()
    mixed = bars(spark, closes, reverse=True).unionByName(
        bars(spark, [50 + rng.gauss(0, 1) for _ in range(120)], symbol="B"))
    together = I.compute_features(mixed.repartition(5)).where(F.col("symbol") == "A")
    assert [tuple(r) for r in alone] == [tuple(r) for r in together.orderBy("date").collect()]


def test_appending_later_bars_keeps_earlier_rows(spark):
    rng = random.Random(4)
    closes = [100 + rng.gauss(0, 3) for _ in range(160)]
    short = {r["date"]: r for r in I.compute_features(bars(spark, closes[:120])).collect()}
    longer = {r["date"]: r for r in I.compute_features(bars(spark, closes)).collect()}
    for day, row in short.items():
        for name in I.STAGE_ONE + I.STAGE_TWO:
            assert abs(row[name] - longer[day][name]) < 1e-9
    assert all(0 <= r["rsi"] <= 100 for r in longer.values())
