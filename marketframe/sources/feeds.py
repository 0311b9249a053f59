"""Vendor CSV payloads: header check, line parsing and rejects, all as column expressions.

A response is usable when its status is 200 and its body (after one leading byte-order mark)
starts with a known header line. Bodies are split into lines with ``posexplode``, so one
response's lines are parsed inside one task with no shuffle; a body is bounded by what one vendor
call returns. Line rules: the header's field count, a real YYYY-MM-DD date and decimal numbers in
every other field. Whatever fails is reported with a reason code instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import normalize_symbol

# The vendors' CSV header lines, exactly as sent: Alpha Vantage, Nasdaq short and Nasdaq wide.
ALPHA_VANTAGE_HEADER = "timestamp,open,high,low,close,volume"
NASDAQ_SHORT_HEADER = "Date,Open,High,Low,Close,Volume"
NASDAQ_WIDE_HEADER = (
    "Date,Open,High,Low,Close,Volume,Ex-Dividend,Split Ratio,"
    "Adj. Open,Adj. High,Adj. Low,Adj. Close,Adj. Volume"
)
KNOWN_HEADERS = [ALPHA_VANTAGE_HEADER, NASDAQ_SHORT_HEADER, NASDAQ_WIDE_HEADER]

BASE_FIELDS = ["open", "high", "low", "close", "volume"]
EXTRA_FIELDS = ["ex_dividend", "split_ratio", "adj_open", "adj_high", "adj_low", "adj_close",
                "adj_volume"]
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

PARSED_COLUMNS = ["response_id", "line_no", "run_id", "vendor", "symbol", "date",
                  *BASE_FIELDS, *EXTRA_FIELDS]
VENDOR_RANK = {"nasdaq": 0, "alpha_vantage": 1}


def without_bom(body: Column) -> Column:
    return F.regexp_replace(body, r"^\uFEFF", "")


def header_line(body: Column) -> Column:
    """First line of the body, without a trailing CR."""
    return F.regexp_replace(F.substring_index(without_bom(body), "\n", 1), "\r$", "")


def field_count(header: Column) -> Column:
    """Fields of a known header (6 or 13); NULL for anything else."""
    out = None
    for h in KNOWN_HEADERS:
        n = len(h.split(","))
        out = F.when(header == F.lit(h), F.lit(n)) if out is None else out.when(header == h, n)
    return out


def vendor_rank(vendor: Column) -> Column:
    """Nasdaq loads before Alpha Vantage within a run; unknown vendors after both."""
    out = F.when(vendor == "nasdaq", 0).when(vendor == "alpha_vantage", 1)
    return out.otherwise(2)


def classify_responses(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``header`` (first line), ``n_fields`` (known layout) and ``usable``."""
    return (
        responses
        .withColumn("header", header_line(F.col(body)))
        .withColumn("n_fields", field_count(F.col("header")))
        .withColumn("usable", F.coalesce((F.col("status") == 200) & F.col("n_fields").isNotNull(),
                                         F.lit(False)))
    )


def data_lines(classified: DataFrame, body: str = "body") -> DataFrame:
    """One row per non-empty data line of a usable response, with ``line_no`` and ``accepted``."""
    exploded = (
        classified.where("usable")
        .select("*", F.posexplode(F.split(without_bom(F.col(body)), "\n")).alias("line_no", "line"))
        .where(F.col("line_no") > 0)
        .withColumn("line", F.regexp_replace("line", "\r$", ""))
        .where(F.length("line") > 0)
        .withColumn("fields", F.split("line", ",", -1))
    )
    f = F.col("fields")
    date_ok = f[0].rlike(DATE_PATTERN) & F.try_to_date(f[0], "yyyy-MM-dd").isNotNull()
    numbers_ok = F.forall(F.slice(f, 2, 12), lambda v: v.rlike(DECIMAL_PATTERN))
    # A volume beyond the range of whole numbers can't be stored, so its line is refused.
    volume_ok = F.coalesce(F.abs(f[5].try_cast("double")) < 2.0 ** 63, F.lit(True))
    accepted = ((F.size(f) == F.col("n_fields")) & F.coalesce(date_ok, F.lit(False)) & numbers_ok
                & volume_ok)
    return exploded.withColumn("accepted", accepted).withColumn("line_no", F.col("line_no").cast("int"))


def parsed_bars(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bars from accepted lines; extras are NULL for the six-column layout.

    ``keep`` names further response columns to carry along (such as ``requested_at``).
    """
    f = F.col("fields")
    wide = F.col("n_fields") == 13
    values = {name: f[i + 1].cast("double") for i, name in enumerate(BASE_FIELDS)}
    values["volume"] = F.round(values["volume"]).cast("bigint")
    extras = {name: F.when(wide, f[i + 6].cast("double")) for i, name in enumerate(EXTRA_FIELDS)}
    return lines.where("accepted").select(
        "response_id", "line_no", "run_id", "vendor",
        normalize_symbol(F.col("symbol")).alias("symbol"),
        F.to_date(f[0], "yyyy-MM-dd").alias("date"),
        *[v.alias(k) for k, v in values.items()],
        *[v.alias(k) for k, v in extras.items()],
        *keep,
    )


def parse_feed_payloads(responses: DataFrame) -> DataFrame:
    """Parse successful responses into typed daily bars, one row per accepted data line."""
    return parsed_bars(data_lines(classify_responses(responses)))


def feed_rejects(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Refused responses (http_status, no_body, not_csv) and refused lines (bad_line)."""
    classified = classify_responses(responses)
    blank = F.col("body").isNull() | F.col("body").rlike(r"(?U)^\s*$")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(blank, F.lit("no_body"))
        .when(F.col("n_fields").isNull(), F.lit("not_csv"))
    )
    whole = classified.where(~F.col("usable")).select(
        "response_id", F.lit(None).cast("int").alias("line_no"), "vendor", "symbol", "status",
        reason.alias("reason"), *keep)
    lines = data_lines(classified).where(~F.col("accepted")).select(
        "response_id", "line_no", "vendor", "symbol", "status", F.lit("bad_line").alias("reason"),
        *keep)
    return whole.unionByName(lines)


def feed_fetch_summary(responses: DataFrame) -> DataFrame:
    """Responses per (run_id, vendor, status) with usable ones and the bars they gave."""
    classified = classify_responses(responses)
    bars = (
        parsed_bars(data_lines(classified))
        .groupBy("response_id").agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return (
        classified.join(bars, "response_id", "left")
        .groupBy("run_id", "vendor", "status")
        .agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.count_distinct(normalize_symbol(F.col("symbol"))).alias("n_symbols"),
            F.count(F.when(F.col("usable"), F.lit(1))).alias("n_usable"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_bars"),
        )
    )
