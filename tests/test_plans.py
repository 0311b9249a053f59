"""Plan shape: filters reach the scan, aggregates stay hash-based, windows are partitioned."""

import re

from marketframe.plans import price_jobs as P
from marketframe.plans import risk_jobs as R


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_reaches_the_scan(spark, sf001):
    plan = physical(P.bars_for_symbol(spark, sf001, "QVX"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(symbol,QVX\)", plan)


def test_clean_bars_use_a_hash_aggregate_and_prune_columns(spark, sf001):
    plan = physical(P.clean_bars(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "adj_close" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_feature_windows_share_one_exchange_on_symbol(spark, sf001):
    plan = physical(P.features(spark, sf001))
    exchanges = re.findall(r"Exchange (hashpartitioning\([^)]*\))", plan)
    assert len(exchanges) == 2
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows)


def test_risk_plans_have_no_cartesian_product(spark, sf001):
    for job in (R.asset_correlation, R.portfolio_daily_returns, R.return_moments):
        plan = physical(job(spark, sf001))
        assert "CartesianProduct" not in plan


def test_features_of_written_bars_need_no_exchange(spark, sf0001):
    from marketframe.operators import indicators as I
    bars = P.stored_bars(spark, sf0001)
    features = I.compute_features(bars)
    assert "Exchange" not in physical(features)
    assert physical(features).count("Sort [") == 1
    assert physical(features).count("Window [") == 1
    again = P.features(spark, sf0001)
    assert features.count() == again.count() > 0
    assert features.exceptAll(again).isEmpty()
