"""Correlation and return-series jobs against independent SQL over the same tables."""

import pytest

from compare import assert_same_rows
from marketframe.operators import risk_sql as S
from marketframe.plans import risk_jobs as J

CASES = [
    (J.asset_correlation, S.ASSET_CORRELATION_SQL),
    (J.top_correlated_pairs, S.TOP_CORRELATED_PAIRS_SQL),
    (J.portfolio_daily_returns, S.PORTFOLIO_DAILY_RETURNS_SQL),
    (J.return_moments, S.RETURN_MOMENTS_SQL),
    (J.feature_correlation, S.FEATURE_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql, rel_tol=1e-7, abs_tol=1e-12)


def test_feature_correlation_is_symmetric_with_unit_diagonal(spark, sf001):
    rows = {(r.column_a, r.column_b): r.corr for r in J.feature_correlation(spark, sf001).collect()}
    assert len(rows) == 169
    for (a, b), c in rows.items():
        assert c == rows[(b, a)]
        if a == b and c is not None:
            assert abs(c - 1) < 1e-12
        if c is not None:
            assert -1 - 1e-12 <= c <= 1 + 1e-12
