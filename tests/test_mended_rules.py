"""Hand-worked cases of rules on dates, responses, volumes and snapshots in force."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marketframe.functions.columns import valid_bar_date
from marketframe.operators import portfolio, series
from marketframe.sources import feeds


def test_a_date_before_a_line_break_is_valid(spark):
    rows = spark.createDataFrame([("2019-03-04\n",), ("2019-03-04",), ("2019-02-31",)], "d STRING")
    assert [r[0] for r in rows.select(valid_bar_date(F.col("d"))).collect()] == [
        dt.date(2019, 3, 4), dt.date(2019, 3, 4), None]


def test_only_the_written_form_of_a_date_is_cast(spark):
    texts = ["2020-02-29", "2019-02-29", "0000-01-01", "9999-12-31", "2020-13-01", "2020-1-05T", "2020-01-5 ", "2020",
             "2020-01-05 00:00:00", " 2020-01-05\u00a0", "+2020-01-05", "\u0662020-01-05", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "d STRING").select(
        valid_bar_date(F.col("d")).cast("string").alias("d"))
    assert [r.d for r in rows.collect()] == [
        "2020-02-29", None, "0000-01-01", "9999-12-31", *[None] * 5, "2020-01-05", *[None] * 4]
    assert "gettimestamp" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_a_snapshot_without_weights_ends_the_one_before(spark):
    holdings = spark.createDataFrame(
        [("P", dt.date(2024, 1, 31), "A", 1.0), ("P", dt.date(2024, 2, 29), "A", None)],
        "portfolio_id STRING, as_of DATE, symbol STRING, weight DOUBLE")
    returns = spark.createDataFrame(
        [("A", dt.date(2024, 2, 5), 0.1), ("A", dt.date(2024, 3, 5), 0.2)],
        "symbol STRING, date DATE, return DOUBLE")
    got = series.portfolio_daily_returns(
        holdings, portfolio.positions(holdings), series.return_series(returns)).collect()
    assert [(r.date, r.portfolio_return) for r in got] == [(dt.date(2024, 2, 5), 0.1)]


def test_a_volume_out_of_range_refuses_its_line_only(spark):
    assert feeds.DECIMAL_PATTERN
    lines = spark.createDataFrame(
        [(True, 6, "timestamp,open,high,low,close,volume\n2024-01-02,1,1,1,1,99999999999999999999\n"
                   "2024-01-03,1,1,1,1,5")], "usable BOOLEAN, n_fields INT, body STRING")
    got = feeds.data_lines(lines).orderBy("line_no").collect()
    assert [r.accepted for r in got] == [False, True]
