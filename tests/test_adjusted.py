"""Adjusted prices, betas, drawdowns, risk shares and missing days."""

import datetime as dt

import pytest

from compare import assert_same_rows
from marketframe.operators import adjusted as A
from marketframe.operators import adjusted_sql as S
from marketframe.operators import bars as B
from marketframe.operators import portfolio as PF
from marketframe.plans import feed_jobs, portfolio_jobs, price_jobs, risk_jobs

CASES = [
    (price_jobs.adjust_prices, S.ADJUST_PRICES_SQL),
    (price_jobs.backfill_plan, S.BACKFILL_PLAN_SQL),
    (risk_jobs.rolling_beta, S.ROLLING_BETA_SQL),
    (portfolio_jobs.risk_contributions, S.RISK_CONTRIBUTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql, rel_tol=1e-7) > 0


def day(n):
    return dt.date(2024, 1, n)


def closes(spark, *values):
    return spark.createDataFrame([("A", day(n), float(v)) for n, v in values],
                                 "symbol STRING, date DATE, close DOUBLE")


def actions(spark, *rows):
    return spark.createDataFrame(
        [(i, "A", kind, day(n), float(v) if kind == "split" else None,
          float(v) if kind == "dividend" else None) for i, (kind, n, v) in enumerate(rows)],
        "action_id BIGINT, symbol STRING, kind STRING, ex_date DATE, ratio DOUBLE, amount DOUBLE")


def adjusted(bars, acts):
    return [(round(r.adj_close, 9), r.total_return and round(r.total_return, 9))
            for r in A.adjust_prices(bars, acts).orderBy("date").collect()]


def test_a_split_changes_no_return(spark):
    bars = closes(spark, (2, 100), (3, 51))
    assert adjusted(bars, actions(spark, ("split", 3, 2))) == [(50, None), (51, 0.02)]


def test_a_dividend_is_paid_on_the_shares_held_before_its_day(spark):
    # Both splits and the dividend fall on the bar of the 8th; only the first split comes earlier.
    bars = closes(spark, (4, 100), (8, 20))
    acts = actions(spark, ("split", 5, 2), ("dividend", 6, 5), ("split", 6, 2), ("split", 2, 3))
    assert adjusted(bars, acts) == [(round(20 / 0.9, 9), None), (20, -0.1)]


def test_a_long_pause_has_no_return(spark):
    assert adjusted(closes(spark, (2, 10), (13, 12)), actions(spark)) == [(10, None), (12, None)]


@pytest.mark.parametrize("values,expected", [
    ([100, 120, 90, 130], (0.25, day(2), day(3), day(4))),
    ([100, 120, 90, 110], (0.25, day(2), day(3), None)),
    ([100, 100, 101], (0.0, None, None, None)),
    ([100, 50, 100, 50], (0.5, day(1), day(2), day(3))),
])
def test_drawdowns(spark, values, expected):
    rows = spark.createDataFrame([("symbol", "A", day(n + 1), float(v)) for n, v in enumerate(values)],
                                 "series_type STRING, series_id STRING, date DATE, value DOUBLE")
    row = A.drawdowns(rows).first()
    assert (row.max_drawdown, row.peak_date, row.trough_date, row.recovery_date) == expected


def test_every_series_has_a_drawdown(spark, odd_dir):
    rows = risk_jobs.drawdown_report(spark, odd_dir).collect()
    assert {r.series_type for r in rows} == {"symbol", "portfolio"}
    assert len({(r.series_type, r.series_id) for r in rows}) == len(rows)
    assert all(r.max_drawdown >= 0 and (r.trough_date is None) == (r.max_drawdown == 0) for r in rows)


def test_risk_shares_of_two_positions(spark):
    pos = spark.createDataFrame([("P", day(1), s, 0.5) for s in "AB"],
                                "portfolio_id STRING, as_of DATE, symbol STRING, weight DOUBLE")
    cov = spark.createDataFrame(
        [("P", day(1), a, b, c) for a, b, c in [("A", "A", 0.1), ("A", "B", 0.05), ("B", "A", 0.05),
                                                ("B", "B", 0.2)]],
        "portfolio_id STRING, as_of DATE, symbol_a STRING, symbol_b STRING, cov DOUBLE")
    sectors = spark.createDataFrame([("A", "Energy")], "symbol STRING, sector STRING")
    got = {r.symbol: (r.sector, round(r.risk_share, 9))
           for r in PF.risk_contributions(pos, cov, sectors).collect()}
    assert got == {"A": ("Energy", 0.375), "B": (None, 0.625)}


def test_a_third_vendor_keeps_its_name(spark):
    rows = spark.createDataFrame(
        [("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 5.0, vendor, seq)
         for seq, vendor in [(2, "nasdaq"), (1, "third_feed")]],
        "symbol STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "volume DOUBLE, vendor STRING, ingest_seq BIGINT")
    assert [r.vendor for r in B.rebuild_daily_bars(rows).collect()] == ["third_feed"]


def test_landed_bars_reach_the_features(spark, sf001):
    before = price_jobs.features(spark, sf001)
    after = feed_jobs.refresh_from_feeds(spark, sf001)
    keys = ["symbol", "date"]
    assert after.where("from_feed").count() > 0
    assert after.where("from_feed").join(price_jobs.clean_bars(spark, sf001), keys).count() == 0
    prices = [*keys, "open", "high", "low", "close", "volume"]
    assert before.select(prices).exceptAll(after.where("NOT from_feed").select(prices)).count() == 0
