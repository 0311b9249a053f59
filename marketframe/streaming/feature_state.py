"""The feature stream: indicators that carry on from each symbol's state.

A symbol's state holds what its next bar needs: running averages, the last closes, and which dates have
a bar. A batch of new days so reads no older bars. All first-loaded bars are also logged in the state,
and a late bar makes the symbol start over from that log.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from marketframe.functions.columns import nan_to_null, round_to_long, valid_bar_date
from marketframe.operators.bars import PRICE_FIELDS
from marketframe.operators.indicators import FEATURE_COLUMNS

STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BAR = ["day", "ingest_seq", *PRICE_FIELDS, "volume"]
BAR_SCHEMA = "day INT, ingest_seq BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
UPDATE_SCHEMA = ("symbol STRING, version BIGINT, since INT, day INT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                 "volume BIGINT, return DOUBLE, sma_20 DOUBLE, ema_20 DOUBLE, volatility DOUBLE, "
                 "sma_50 DOUBLE, rsi DOUBLE, macd DOUBLE, macd_signal DOUBLE")


class Average:
    """An exponential average; after ``gap`` missing values older ones weigh less."""

    def __init__(self, span: int, value: float | None = None, gap: int = 0):
        self.span, self.value, self.gap = span, value, gap

    def add(self, value: float | None) -> float | None:
        if value is None:
            self.gap += self.value is not None
        elif self.value is None:
            self.value = value
        else:
            new = 2.0 / (self.span + 1.0)
            old = (1.0 - new) ** (self.gap + 1)
            self.value, self.gap = (old * self.value + new * value) / (old + new), 0
        return self.value


class Indicators:
    """All indicators of one symbol, one bar after the other.

    The first stage sees every bar. The second one sees those whose values of the first are complete.
    """

    SPANS = {"ema_20": 20, "short": 12, "long": 26, "signal": 9}

    def __init__(self, state: dict | None = None):
        state = state or {}
        self.closes = deque(state.get("closes", ()), 20)
        self.complete = deque(state.get("complete", ()), 50)
        self.averages = {name: Average(span, *state.get(name, ())) for name, span in self.SPANS.items()}

    def state(self) -> dict:
        return {"closes": list(self.closes), "complete": list(self.complete),
                **{name: (a.value, a.gap) for name, a in self.averages.items()}}

    def add(self, prices: tuple) -> tuple | None:
        """The features of the next bar (open, high, low, close, volume), if it has all of them."""
        close, before = prices[3], self.closes[-1] if self.closes else None
        self.closes.append(close)
        ema_20 = self.averages["ema_20"].add(close)
        if None in prices or None in self.closes or len(self.closes) < 20 or not before:
            return None
        sma_20 = math.fsum(self.closes) / 20
        volatility = math.sqrt(math.fsum((c - sma_20) ** 2 for c in self.closes) / 19)
        self.complete.append(close)
        macd = self.averages["short"].add(close) - self.averages["long"].add(close)
        signal = self.averages["signal"].add(macd)
        if len(self.complete) < 50:
            return None
        last = list(self.complete)[-15:]
        changes = [b - a for a, b in zip(last, last[1:])]
        gains, moves = math.fsum(c for c in changes if c > 0), math.fsum(map(abs, changes))
        if not moves:
            return None
        return (*prices, close / before - 1, sma_20, ema_20, volatility, math.fsum(self.complete) / 50,
                100 * gains / moves, macd, signal)


class FeatureUpdates(StatefulProcessor):
    """Turns a symbol's arriving bars into the feature rows that change, from the day ``since`` on.

    Every call for a symbol gives its rows the next ``version``. One batch may take several calls.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "state STRING")
        self.log = handle.getListState("bars", BAR_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = json.loads(self.latest.get()[0]) if self.latest.exists() else {}
        days, last, seq = int(state.get("days", "0"), 16), state.get("last", -1), state.get("seq", -1)
        version = state.get("version", 0) + 1
        firsts: dict[int, tuple] = {}
        # A symbol may arrive in any number of copies, so only each day's first load is kept.
        for batch in rows:
            for bar in _bars(batch.sort_values("ingest_seq").drop_duplicates("day")):
                known = firsts.get(bar[0])
                # A later load of a known day changes nothing.
                if (known is None or bar[1] < known[1]) and not (days >> bar[0] & 1 and bar[1] > seq):
                    firsts[bar[0]] = bar
        if firsts:
            self.log.appendList(list(firsts.values()))
            since = min(firsts)
            if since > last:
                indicators, series = Indicators(state), sorted(firsts.values())
            else:
                indicators, series = Indicators(), _first_loads(self.log.get())
            found = [(bar[0], indicators.add(bar[2:])) for bar in series]
            for day in firsts:
                days |= 1 << day
            self.latest.update((json.dumps({
                **indicators.state(), "last": series[-1][0], "days": f"{days:x}", "version": version,
                "seq": max(seq, *(bar[1] for bar in firsts.values()))}),))
            changed = [(key[0], version, since, day, *values) for day, values in found if values and day >= since]
            # A row without a day tells that older rows are void even if no new ones follow.
            changed.append((key[0], version, since, *[None] * 14))
            yield pd.DataFrame(changed, columns=["symbol", "version", "since", "day", *FEATURE_COLUMNS[2:]]).astype(
                {"day": "Int32", "volume": "Int64"})

    def close(self) -> None:
        pass


def _bars(batch: pd.DataFrame) -> Iterator[tuple]:
    """A batch's bars as tuples in the order of BAR, with None for missing values."""
    # A missing volume makes pandas read all of them as floats, which the state would lose.
    whole = batch.astype({"volume": "Int64"})
    columns = [whole[name].astype(object).where(whole[name].notna(), None) for name in BAR]
    return zip(*columns, strict=True)


def _first_loads(log) -> list[tuple]:
    """The bar of every day that was loaded first, by day."""
    firsts: dict[int, tuple] = {}
    for row in log:
        bar = tuple(row)
        if bar[0] not in firsts or bar[1] < firsts[bar[0]][1]:
            firsts[bar[0]] = bar
    return [firsts[day] for day in sorted(firsts)]


def feature_updates(prices: DataFrame) -> DataFrame:
    """A stream of changed feature rows from a stream of landed price rows.

    Rows with an invalid date are ignored. The state needs Spark's RocksDB store.
    """
    prices.sparkSession.conf.set(STORE_KEY, STORE)
    bars = prices.withColumn("day", F.unix_date(valid_bar_date(F.col("date")))).where("day IS NOT NULL").select(
        "symbol", "day", "ingest_seq", *(nan_to_null(F.col(c)).alias(c) for c in PRICE_FIELDS),
        round_to_long(F.col("volume")).alias("volume"))
    return bars.groupBy("symbol").transformWithStateInPandas(FeatureUpdates(), UPDATE_SCHEMA, "Append", "None")


def write_updates(path: str):
    """foreachBatch handler that adds each batch's rows; a batch that runs again replaces its own."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return handle


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The features table: every row that no later version of its symbol has replaced."""
    rows = spark.read.schema(UPDATE_SCHEMA).parquet(path)
    later = Window.partitionBy("symbol").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    versions = rows.where("day IS NULL").select(
        "symbol", "version", F.min("since").over(later).alias("replaced_from"))
    live = rows.where("day IS NOT NULL").join(versions, ["symbol", "version"])
    return live.where("replaced_from IS NULL OR day < replaced_from").withColumn(
        "date", F.date_from_unix_date("day")).select(*FEATURE_COLUMNS)
