"""Maximum-Sharpe solver: worked examples, brute-force comparison and the Spark wiring."""

import itertools
import math

import numpy as np
import pytest


def sharpe(w, mu, cov, rf):
    return (w @ mu - rf) / math.sqrt(w @ cov @ w)


def _grid(n, steps):
    for c in itertools.product(range(steps + 1), repeat=n - 1):
        if sum(c) <= steps:
            yield np.array(list(c) + [steps - sum(c)], dtype=float) / steps


def test_allocation_laws_on_the_tables(spark, sf001):
    from pyspark.sql import functions as F
    from marketframe.plans import risk_jobs as R
    for job, cap in ((R.max_sharpe_weights, None), (R.capped_max_sharpe_weights, 0.25)):
        w = job(spark, sf001).cache()
        sums = w.where("converged").groupBy("portfolio_id", "as_of").agg(
            F.sum("weight").alias("s"), F.min("weight").alias("lo"), F.max("weight").alias("hi"),
            F.countDistinct("sharpe").alias("k")).collect()
        assert sums, "some snapshot converges"
        for r in sums:
            assert abs(r.s - 1) < 1e-9 and r.lo >= -1e-12 and r.k == 1
            assert r.hi <= (cap if cap is not None else 1) + 1e-9
        assert w.where(~F.col("converged") & F.col("weight").isNotNull()).count() == 0


def test_allocate_portfolios_reports_concentration(spark, sf001):
    from pyspark.sql import functions as F
    from marketframe.plans import risk_jobs as R
    out = R.allocate_portfolios(spark, sf001)
    check = out.where("converged").groupBy("portfolio_id", "as_of").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("h"), F.first("hhi").alias("hhi")).collect()
    assert check
    assert all(abs(r.h - r.hhi) < 1e-12 for r in check)
    assert out.where(~F.col("converged") & F.col("hhi").isNotNull()).count() == 0


def corners(n, cap):
    """All corners of the capped set, listed plainly."""
    full = int(1 / cap + 1e-12)
    slots = [cap] * full + [1 - full * cap] * (1 - full * cap > 1e-12)
    for chosen in set(itertools.permutations(range(n), len(slots))):
        w = np.zeros(n)
        w[list(chosen)] = slots
        yield w
