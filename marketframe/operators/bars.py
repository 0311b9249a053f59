"""Clean daily bars from the append-only price table, and audits of that table.

The price table keeps every load ever written, so the same (symbol, date) arrives many times.
The rule throughout is *first load wins*: among rows with a valid date, the one with the smallest
``ingest_seq`` (earliest load, then Nasdaq before Alpha Vantage, then line) is the bar.

Deduplication is an aggregate on (symbol, date) with a map-side partial step, so a symbol that is
fetched on every run (a third of all rows, say) is spread over its dates and collapsed before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null, round_to_long, valid_bar_date

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "vendor", "ingest_seq"]
PRICE_FIELDS = ["open", "high", "low", "close"]


def with_bar_date(prices: DataFrame, out: str = "bar_date") -> DataFrame:
    """Add the parsed bar date; NULL where the stored text is not a real YYYY-MM-DD date."""
    return prices.withColumn(out, valid_bar_date(F.col("date")))


def quarantined_dates(prices: DataFrame) -> DataFrame:
    """Rows whose date is NULL, empty, written differently or impossible."""
    return with_bar_date(prices).where(F.col("bar_date").isNull()).drop("bar_date")


def rebuild_daily_bars(prices: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the valid-dated row with the smallest ingest_seq.

    Values are kept as stored (NaN read as NULL), volume is rounded to an integer, and no price
    checks are made. Appending rows with a larger ingest_seq never changes an existing bar.
    Every aggregate keeps a fixed-width buffer, so the planner uses a hash aggregate with a
    map-side partial step. Vendors take part as their places in the list of all vendors, which
    is only read where the result's vendor is used.
    """
    vendors = prices.agg(F.array_sort(F.collect_set("vendor"))).scalar()
    by_seq = F.col("ingest_seq")
    kept = (
        with_bar_date(prices)
        .where(F.col("bar_date").isNotNull())
        .withColumn("vendor", F.array_position(vendors, F.col("vendor")))
        .groupBy("symbol", "bar_date")
        .agg(*[F.min_by(c, by_seq).alias(c) for c in [*PRICE_FIELDS, "volume", "vendor"]],
             F.min(by_seq).alias("ingest_seq"))
    )
    return kept.select(
        "symbol",
        F.col("bar_date").alias("date"),
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_FIELDS],
        round_to_long(F.col("volume")).alias("volume"),
        F.get(vendors, (F.col("vendor") - 1).cast("int")).alias("vendor"),
        "ingest_seq",
    )


def bars_for_symbol(prices: DataFrame, symbol: str) -> DataFrame:
    """Every stored row of one symbol, as stored; the equality filter reaches the scan."""
    return prices.where(F.col("symbol") == F.lit(symbol))


def select_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Restrict bars to the symbols of ``universe`` (column ``symbol``), exact match.

    A semi join: repeats in the universe do not multiply rows. The universe is a symbol list,
    bounded by the number of listed securities, so the planner may broadcast it.
    """
    return bars.join(universe.select("symbol").distinct(), "symbol", "left_semi")


def trading_universe(securities: DataFrame) -> DataFrame:
    """Default universe: securities that are still trading (no delisting date)."""
    return securities.where(F.col("delisted_on").isNull()).select("symbol")


def universe_from_list(spark, symbols: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(s,) for s in symbols], "symbol STRING")


def invalid_price_rows(prices: DataFrame) -> DataFrame:
    """Every distinct load row that breaks a bar rule, with the sorted list of its reasons."""
    p = {c: nan_to_null(F.col(c)) for c in PRICE_FIELDS}
    volume = nan_to_null(F.col("volume"))
    any_null = F.lit(False)
    any_non_positive = F.lit(False)
    for c in PRICE_FIELDS:
        any_null = any_null | p[c].isNull()
        any_non_positive = any_non_positive | F.coalesce(p[c] <= 0, F.lit(False))
    checks = [
        ("bad_date", valid_bar_date(F.col("date")).isNull()),
        ("bad_volume", volume.isNull() | F.coalesce(volume < 0, F.lit(False))),
        ("high_below_low", F.coalesce(p["high"] < p["low"], F.lit(False))),
        ("non_positive_price", any_non_positive),
        ("null_price", any_null),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda r: r.isNotNull())
    # Only failing rows are shuffled; rows equal in ingest_seq are copies, so one of each is kept.
    return (
        prices.select("ingest_seq", "symbol", "date", "vendor", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .dropDuplicates(["ingest_seq"])
    )


def duplicate_bar_report(prices: DataFrame) -> DataFrame:
    """(symbol, date) keys loaded more than once, and whether the copies disagree on close.

    Distinct counts are set sizes within one aggregate: each set is bounded by the loads of one
    bar, and a single pass avoids the row expansion of several distinct aggregates.
    """
    close = nan_to_null(F.col("close"))
    return (
        with_bar_date(prices)
        .where(F.col("bar_date").isNotNull())
        .groupBy("symbol", F.col("bar_date").alias("date"))
        .agg(
            F.size(F.collect_set("ingest_seq")).cast("bigint").alias("n_loads"),
            F.size(F.collect_set("vendor")).cast("bigint").alias("n_vendors"),
            F.size(F.collect_set(close)).cast("bigint").alias("n_closes"),
            F.min(close).alias("min_close"),
            F.max(close).alias("max_close"),
            F.min_by(close, F.col("ingest_seq")).alias("kept_close"),
        )
        .where(F.col("n_loads") >= 2)
    )


def vendor_close_discrepancies(prices: DataFrame) -> DataFrame:
    """(symbol, date) keys where the two vendors' first-loaded closes differ."""
    close = nan_to_null(F.col("close"))
    per_vendor = (
        with_bar_date(prices)
        .where(F.col("bar_date").isNotNull())
        .groupBy("symbol", F.col("bar_date").alias("date"))
        .agg(
            F.min_by(F.struct(close.alias("c")),
                     F.when(F.col("vendor") == "nasdaq", F.col("ingest_seq")))["c"]
            .alias("nasdaq_close"),
            F.min_by(F.struct(close.alias("c")),
                     F.when(F.col("vendor") == "alpha_vantage", F.col("ingest_seq")))["c"]
            .alias("alpha_vantage_close"),
        )
    )
    return (
        per_vendor
        .where(F.col("nasdaq_close").isNotNull() & F.col("alpha_vantage_close").isNotNull()
               & (F.col("nasdaq_close") != F.col("alpha_vantage_close")))
        .withColumn("diff", F.col("alpha_vantage_close") - F.col("nasdaq_close"))
    )


def symbol_coverage(prices: DataFrame) -> DataFrame:
    """What the price table holds per (symbol, vendor): dates, rows, loads and freshness."""
    return (
        with_bar_date(prices)
        .groupBy("symbol", "vendor")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("bar_date").alias("n_dates"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.count_distinct("loaded_at").alias("n_loads"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def affected_symbols_since(prices: DataFrame, since) -> DataFrame:
    """Symbols with rows loaded after ``since`` and the first bar date whose result changes.

    A bar changes when its winning row (first load wins) was loaded after ``since``; every bar
    dated before ``first_changed_date`` is the same with or without the new rows.
    """
    t = F.lit(since).cast("timestamp")
    dated = with_bar_date(prices)
    new_rows = (
        dated.where(F.col("loaded_at") > t)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_new_rows"), F.min("bar_date").alias("earliest_date"))
    )
    winners = (
        dated.where(F.col("bar_date").isNotNull())
        .groupBy("symbol", "bar_date")
        .agg(F.min_by(F.col("loaded_at"), F.col("ingest_seq")).alias("win_loaded_at"))
        .where(F.col("win_loaded_at") > t)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_changed_bars"),
             F.min("bar_date").alias("first_changed_date"))
    )
    return (
        new_rows.join(winners, "symbol", "left")
        .select("symbol", "n_new_rows", "earliest_date",
                F.coalesce(F.col("n_changed_bars"), F.lit(0)).cast("bigint").alias("n_changed_bars"),
                "first_changed_date")
    )


def backfill_plan(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Unbroken runs of market days on which a listed security has no bar.

    A market day is a weekday on which some symbol has a bar. Days are numbered, so a run is a
    step of more than one between two bars of a symbol; what was expected before its first and
    after its last bar counts too. No row per symbol and missing day is built. The list of
    market days is bounded by the calendar and travels to every task.
    """
    days = (bars.where(F.weekday("date") < 5).select("date").distinct()
            .agg(F.array_sort(F.collect_list("date")).alias("days")))
    numbered = days.select(F.posexplode("days").alias("day", "date"))
    listed = (
        securities.where(F.col("symbol").isNotNull()).groupBy("symbol")
        .agg(F.min("listed_on").alias("listed_on"), F.max("delisted_on").alias("delisted_on"))
        .crossJoin(F.broadcast(days))
        .select("symbol",
                F.size(F.filter("days", lambda d: d < F.col("listed_on"))).alias("before"),
                (F.size("days") - F.size(F.filter("days", lambda d: d > F.col("delisted_on"))))
                .alias("after"))
        .where("before < after")
    )
    present = (
        bars.select("symbol", "date").join(F.broadcast(numbered), "date").join(listed, "symbol")
        .where("day >= before AND day < after").select("symbol", "day")
    )
    ends = listed.select("symbol", F.explode(F.array(F.col("before") - 1, F.col("after"))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    return (
        present.unionByName(ends).withColumn("next", following).where("next - day > 1")
        .crossJoin(F.broadcast(days))
        .select("symbol", F.get("days", F.col("day") + 1).alias("first_missing"),
                F.get("days", F.col("next") - 1).alias("last_missing"),
                (F.col("next") - F.col("day") - 1).cast("bigint").alias("n_days"))
    )
