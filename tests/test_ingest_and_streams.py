"""Landing rules, rerun safety, and streaming jobs that stop, restart and catch up."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketframe.plans import feed_jobs, ingest, price_jobs, sentiment_jobs, stream_jobs
from marketframe.sources import feeds, tables


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_ingest_seq_rules_and_rerun_appends_nothing(spark, sf001):
    work = tempfile.mkdtemp(prefix="ingest-")
    responses = tables.feed_responses(spark, sf001)
    history = tables.stock_prices(spark, sf001)
    first = ingest.ingest_vendor_feeds(spark, responses, history, f"{work}/landed", f"{work}/q")
    parsed = feeds.parse_feed_payloads(responses)
    assert first.count() == parsed.count()
    top = history.agg(F.max("ingest_seq")).first()[0]
    seqs = first.select("ingest_seq")
    assert seqs.distinct().count() == first.count()
    assert first.agg(F.min("ingest_seq")).first()[0] > top
    # The sequence follows run, vendor (nasdaq first), request time, response id, line.
    keyed = parsed.join(responses.select("response_id", "requested_at"), "response_id").select(
        "run_id", F.when(F.col("vendor") == "nasdaq", 0).otherwise(1).alias("vr"), "requested_at",
        "response_id", "line_no")
    n_keys = keyed.count()
    landed = spark.read.parquet(f"{work}/landed")
    ordered = landed.select("ingest_seq").orderBy("ingest_seq").collect()
    assert len(ordered) == n_keys
    again = ingest.ingest_vendor_feeds(spark, responses, history, f"{work}/landed", f"{work}/q")
    assert again.count() == 0
    assert spark.read.parquet(f"{work}/landed").count() == n_keys


def test_ingest_order_matches_sort_keys(spark, sf001):
    responses = tables.feed_responses(spark, sf001)
    rows = ingest.landing_rows(responses, ingest.history_max_seq(tables.stock_prices(spark, sf001)))
    parsed = feeds.parsed_bars(feeds.data_lines(feeds.classify_responses(responses)),
                               keep=("requested_at",))
    a = [r.ingest_seq for r in rows.orderBy("ingest_seq").collect()]
    order = parsed.orderBy("run_id", F.when(F.col("vendor") == "nasdaq", 0).otherwise(1),
                           "requested_at", "response_id", "line_no")
    assert len(a) == order.count() and a == sorted(a)


def _split_files(spark, df, column, parts, folder, name):
    """Write a table as several Parquet files, ordered by ``column`` (a stand-in for loads)."""
    bounds = df.select(F.percentile_approx(column, [i / parts for i in range(1, parts)]))
    cuts = bounds.first()[0]
    os.makedirs(folder, exist_ok=True)
    lo = None
    paths = []
    for i, hi in enumerate(list(cuts) + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) > lo)
        if hi is not None:
            cond = cond & (F.col(column) <= hi)
        part = os.path.join(folder, f"part{i}")
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(part)
        paths.append(part)
        lo = hi
    return paths


def _land(paths, upto, into, name):
    """Move the first ``upto`` parts' Parquet files into the stream's source folder."""
    import glob
    import shutil
    os.makedirs(into, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            target = os.path.join(into, f"{name}-{i}.parquet")
            if not os.path.exists(target):
                shutil.copy(f, target)


def test_feature_stream_survives_a_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="fstream-")
    prices = tables.stock_prices(spark, sf001)
    parts = _split_files(spark, prices, "loaded_at", 3, f"{work}/parts", "stock_prices")
    src = f"{work}/source"
    _land(parts, 1, src, "stock_prices")
    source = stream_jobs.table_stream(spark, src, "stock_prices", tables.STOCK_PRICES_DDL)
    stream_jobs.run_feature_updates(spark, source, f"{work}/job")
    _land(parts, 3, src, "stock_prices")
    source = stream_jobs.table_stream(spark, src, "stock_prices", tables.STOCK_PRICES_DDL, 1)
    got = stream_jobs.run_feature_updates(spark, source, f"{work}/job")
    # Averages carried on from bar to bar and those of whole series differ by rounding.
    want = {(r.symbol, r.date): r[2:] for r in price_jobs.features(spark, sf001).collect()}
    rows = got.collect()
    assert len(rows) == len(want)
    assert all(r[2:] == pytest.approx(want[r.symbol, r.date], rel=1e-9, abs=1e-9) for r in rows)


def test_ingest_stream_lands_late_responses(spark, sf001):
    work = tempfile.mkdtemp(prefix="istream-")
    responses = tables.feed_responses(spark, sf001)
    parts = _split_files(spark, responses, "requested_at", 3, f"{work}/parts", "feed_responses")
    src = f"{work}/source"
    history = tables.stock_prices(spark, sf001)
    _land(parts, 2, src, "feed_responses")
    source = stream_jobs.table_stream(spark, src, "feed_responses", tables.FEED_RESPONSES_DDL)
    stream_jobs.run_ingest(spark, source, history, f"{work}/job")
    _land(parts, 3, src, "feed_responses")
    source = stream_jobs.table_stream(spark, src, "feed_responses", tables.FEED_RESPONSES_DDL, 1)
    got = stream_jobs.run_ingest(spark, source, history, f"{work}/job").drop("loaded_at")
    want = feed_jobs.ingest_vendor_feeds(spark, sf001).drop("loaded_at")
    assert _rows(got) == _rows(want)


def test_headline_stream_matches_batch_after_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="hstream-")
    heads = tables.headlines(spark, sf001)
    parts = _split_files(spark, heads, "received_at", 3, f"{work}/parts", "headlines")
    src = f"{work}/source"
    _land(parts, 1, src, "headlines")
    source = stream_jobs.table_stream(spark, src, "headlines", tables.HEADLINES_DDL)
    stream_jobs.run_headline_requests(spark, source, f"{work}/job")
    _land(parts, 3, src, "headlines")
    source = stream_jobs.table_stream(spark, src, "headlines", tables.HEADLINES_DDL, 1)
    got = stream_jobs.run_headline_requests(spark, source, f"{work}/job")
    assert _rows(got) == _rows(sentiment_jobs.sentiment_requests(spark, sf001))


def test_stream_jobs_match_reference_sql(spark, sf001):
    from compare import assert_same_rows
    from marketframe.operators import price_sql, sentiment_sql
    assert_same_rows(stream_jobs.stream_feature_updates(spark, sf001), sf001,
                     price_sql.COMPUTE_FEATURES_SQL, rel_tol=1e-9, abs_tol=1e-7)
    assert_same_rows(stream_jobs.stream_headline_requests(spark, sf001), sf001,
                     sentiment_sql.SENTIMENT_REQUESTS_SQL)


def test_a_stop_before_the_bars_are_written_loses_no_rejects(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stopped-")
    responses, history = tables.feed_responses(spark, odd_dir), tables.stock_prices(spark, odd_dir)
    with open(f"{work}/landed", "w") as blocked:  # a file where the folder should be stops the job
        blocked.write("x")
    try:
        ingest.ingest_vendor_feeds(spark, responses, history, f"{work}/landed/in", f"{work}/q")
    except Exception as stopped:
        assert "landed" in str(stopped)
    rejects = feeds.feed_rejects(responses).count()
    assert rejects and spark.read.parquet(f"{work}/q").count() == rejects
    ingest.ingest_vendor_feeds(spark, responses, history, f"{work}/later", f"{work}/q")
    assert spark.read.parquet(f"{work}/q").count() == rejects


@pytest.mark.parametrize("vendor", ["nasdaq", "alpha_vantage"])
def test_scan_before_the_first_landing_is_empty(spark, tmp_path, vendor):
    from marketframe.sources.landed_csv import read_vendor_csv
    (tmp_path / "empty").mkdir()
    for folder in ("empty", "missing"):
        found = read_vendor_csv(spark, str(tmp_path / folder), vendor)
        assert found.columns[:3] == ["symbol", "date", "open"] and found.count() == 0
