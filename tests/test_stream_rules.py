"""Hand-worked cases of the streaming handlers, and of a scorer that fails."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.operators import indicators as I
from marketframe.plans import stream_jobs
from marketframe.sources import tables
from marketframe.streaming import feature_state, incremental


def _headlines(spark, *rows):
    """Headlines made up for the test: id, symbol and text, all of one day."""
    at = dt.datetime(2024, 1, 2, 23, 30)
    return spark.createDataFrame([(i, s, at, at, "wire", text, None) for i, s, text in rows],
                                 tables.HEADLINES_DDL)


def _prices(spark, closes, first_seq=1):
    """One load of a symbol's daily prices, from 2024-01-01."""
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame(
        [("A", str(day + dt.timedelta(i)), c, c, c, c, 1.0, *[None] * 7, "nasdaq", first_seq + i, None)
         for i, c in closes], tables.STOCK_PRICES_DDL)


def test_a_replayed_headline_batch_emits_the_same_changes(spark):
    work = tempfile.mkdtemp(prefix="replay-")
    handle = incremental.headline_requests_handler(spark, f"{work}/s", f"{work}/r", f"{work}/c")
    handle(_headlines(spark, (1, "A", "up"), (2, None, "calm")), 0)
    more = _headlines(spark, (3, "A", "down"))

    def changes():
        return [(r.symbol, r.headlines_text.split("\n"))
                for r in spark.read.parquet(f"{work}/c/batch_id=1").collect()]

    handle(more, 1)
    assert changes() == [("A", ["down", "up"])]
    handle(more, 1)
    assert changes() == [("A", ["down", "up"])]


def _run_features(spark, work, *loads):
    """The features table after each load has arrived as one more batch."""
    for load in loads:
        load.write.mode("append").parquet(f"{work}/prices.parquet")
        source = stream_jobs.table_stream(spark, work, "prices", tables.STOCK_PRICES_DDL)
        found = stream_jobs.run_feature_updates(spark, source, f"{work}/job")
        yield {str(r.date): r for r in found.collect()}


def test_a_late_row_can_empty_the_features_of_a_symbol(spark):
    work = tempfile.mkdtemp(prefix="emptied-")
    closes = [(i, 10.0 + i % 7) for i in range(69)]
    sizes = map(len, _run_features(spark, work, _prices(spark, closes[:40], 100),
                                   _prices(spark, closes[40:], 100), _prices(spark, [(68, None)], -100)))
    assert list(sizes) == [0, 1, 0]


def test_late_and_repeated_bars_give_the_batch_features(spark):
    work = tempfile.mkdtemp(prefix="late-")
    closes = [(i, 10.0 + i % 7 + i / 50) for i in range(100)]
    closes[75] = (75, None)
    no_volume = F.when(F.col("date") != "2024-01-04", F.col("volume"))
    loads = [_prices(spark, [c for c in closes[:90] if c[0] != 30], 100), _prices(spark, closes[80:97], 300),
             _prices(spark, closes[28:33], 500), _prices(spark, closes[97:], 700)]
    *_, found = _run_features(spark, work, *(load.withColumn("volume", no_volume) for load in loads))
    everything = spark.read.schema(tables.STOCK_PRICES_DDL).parquet(f"{work}/prices.parquet")
    expected = {str(r.date): r for r in I.compute_features(B.rebuild_daily_bars(everything)).collect()}
    assert set(found) == set(expected) and found
    for day, row in expected.items():
        assert found[day][2:] == pytest.approx(row[2:], rel=1e-9, abs=1e-12)


def test_new_days_read_no_older_bars():
    class Value:
        value = None

        def exists(self):
            return self.value is not None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    class Log:
        reads, rows = 0, ()

        def appendList(self, rows):
            self.rows = (*self.rows, *rows)

        def get(self):
            self.reads += 1
            return iter(self.rows)

    def load(first, last, seq):
        bars = [(day, seq + day, *[10.0 + day % 7] * 4, 5) for day in range(first, last)]
        frames = updates.handleInputRows(("A",), iter([pd.DataFrame(bars, columns=feature_state.BAR)]), None)
        return [day for frame in frames for day in frame["day"].dropna()]

    updates = feature_state.FeatureUpdates()
    updates.latest, updates.log = Value(), Log()
    assert load(0, 90, 0) == list(range(68, 90))
    assert load(50, 95, 1000) == list(range(90, 95)) and updates.log.reads == 0
    assert load(93, 95, -1000) == [93, 94] and updates.log.reads == 1


def test_copies_of_a_bar_are_not_kept(monkeypatch):
    class Nothing:
        def exists(self):
            return False

        def update(self, value):
            pass

        def appendList(self, rows):
            self.rows = rows

    taken, bars = [], feature_state._bars
    monkeypatch.setattr(feature_state, "_bars", lambda batch: taken.append(len(batch)) or bars(batch))
    updates = feature_state.FeatureUpdates()
    updates.latest, updates.log = Nothing(), Nothing()
    loads = (pd.DataFrame([(day, 1000 * (9 - load) + day, *[10.0 + load] * 4, 5) for day in (1, 2) for _ in range(50)],
                          columns=feature_state.BAR) for load in range(9))
    list(updates.handleInputRows(("A",), loads, None))
    assert taken == [2] * 9
    assert sorted(updates.log.rows) == [(day, 1000 + day, *[18.0] * 4, 5) for day in (1, 2)]


def test_a_stream_reads_a_table_that_is_a_folder_in_any_time_zone(spark):
    work = tempfile.mkdtemp(prefix="folder-")
    rows = _headlines(spark, (1, "A", "up"), (2, "B", "down"))
    rows.repartition(2).write.parquet(f"{work}/headlines.parquet")
    assert os.path.isdir(f"{work}/headlines.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = stream_jobs.stream_headline_requests(spark, work).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((r.symbol, r.day) for r in got) == [("A", dt.date(2024, 1, 2)), ("B", dt.date(2024, 1, 2))]
