"""Revaluation and event study on worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from marketframe.operators import valuation as V

DAY = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]


def at(day: int, hour: int = 15) -> dt.datetime:
    return dt.datetime.combine(DAY[day], dt.time(hour))


def test_weights_follow_prices_and_rates(spark):
    positions = spark.createDataFrame(
        [("P", DAY[12], "US", 0.5), ("P", DAY[12], "CA", 0.3), ("P", DAY[12], "OLD", 0.2),
         ("N", DAY[12], "US", 1.0)], "portfolio_id STRING, as_of DATE, symbol STRING, weight DOUBLE")
    adjusted = spark.createDataFrame(
        [("US", DAY[10], 10.0), ("US", DAY[13], 99.0), ("US", DAY[30], 12.0), ("CA", DAY[12], 5.0),
         ("CA", DAY[20], 10.0), ("OLD", DAY[1], 4.0), ("OLD", DAY[20], 8.0)],
        "symbol STRING, date DATE, adj_close DOUBLE")
    securities = spark.createDataFrame([("US", "USD"), ("CA", "CAD"), ("OLD", "EUR")], "symbol STRING, currency STRING")
    portfolios = spark.createDataFrame([("P", "EUR")], "portfolio_id STRING, base_currency STRING")
    quotes = spark.createDataFrame(
        [(1, "EUR", at(3), 1.0), (2, "EUR", at(12), 1.1), (3, "EUR", at(12), 1.2), (4, "EUR", at(30), 1.5),
         (5, "EUR", at(31), 0.0), (6, "EUR", at(32), None), (7, "CAD", at(12), 0.8), (8, "CAD", at(13, 1), 0.6)],
        "quote_id BIGINT, currency STRING, quoted_at TIMESTAMP, usd_per_unit DOUBLE")
    found = {(r.portfolio_id, r.symbol): r for r in V.revalue_portfolios(
        positions, adjusted, securities, portfolios, quotes).collect()}
    # The euro went from 1.2 to 1.5 dollars and the Canadian dollar from 0.8 to 0.6.
    growth = {"US": (1.2, 0.8), "CA": (2.0, 0.75 * 0.8), "OLD": (None, 1.0)}
    values = {"US": 0.5 * 1.2 * 0.8, "CA": 0.3 * 2 * 0.6, "OLD": 0.2}
    for symbol, (price, fx) in growth.items():
        r = found["P", symbol]
        assert (r.price_growth, r.fx_growth) == (price and pytest.approx(price), pytest.approx(fx))
        assert r.new_weight == pytest.approx(values[symbol] / sum(values.values()))
    assert found["N", "US"].fx_growth is None and found["N", "US"].new_weight == 1.0


def test_returns_after_sentiment(spark):
    adjusted = spark.createDataFrame(
        [("A", DAY[i], 10.0 + i) for i in range(7)] + [("FUND", DAY[i], 20.0) for i in range(3)],
        "symbol STRING, date DATE, adj_close DOUBLE")
    directions = spark.createDataFrame(
        [("A", DAY[0], "positive", True), ("A", DAY[4], "positive", True), ("A", DAY[1], None, False),
         (None, DAY[0], "flat", False), ("A", DAY[30], "positive", True)],
        "symbol STRING, as_of DATE, sentiment STRING, increase_weights BOOLEAN")
    found = {(r.increase_weights, r.horizon): r[2:] for r in V.event_study(directions, adjusted, "FUND").collect()}
    assert found == {(True, 1): (2, pytest.approx((1 / 10 + 1 / 14) / 2), 1.0), (True, 5): (1, 0.5, 1.0),
                     (False, 1): (1, 0.0, 0.0)}
