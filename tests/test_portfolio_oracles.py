"""Holdings and risk-assumption jobs against independent SQL over the same tables."""

import pytest

from compare import assert_same_rows
from marketframe.operators import portfolio_sql as S
from marketframe.plans import portfolio_jobs as J

CASES = [
    (J.current_holdings, S.CURRENT_HOLDINGS_SQL),
    (J.portfolio_hhi, S.PORTFOLIO_HHI_SQL),
    (J.equal_weight_portfolios, S.EQUAL_WEIGHT_PORTFOLIOS_SQL),
    (J.weight_constraint_check, S.WEIGHT_CONSTRAINT_CHECK_SQL),
    (J.unknown_holding_symbols, S.UNKNOWN_HOLDING_SYMBOLS_SQL),
    (J.portfolio_expected_return, S.PORTFOLIO_EXPECTED_RETURN_SQL),
    (J.portfolio_variance, S.PORTFOLIO_VARIANCE_SQL),
    (J.portfolio_sharpe, S.PORTFOLIO_SHARPE_SQL),
    (J.portfolio_risk_summary, S.PORTFOLIO_RISK_SUMMARY_SQL),
    (J.concentration_report, S.CONCENTRATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
