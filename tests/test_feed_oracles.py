"""Vendor-response jobs against independent SQL over the same tables."""

import pytest

from compare import assert_same_rows
from marketframe.plans import feed_jobs as J
from marketframe.sources import feeds_sql as S

CASES = [
    (J.parse_feed_payloads, S.PARSE_FEED_PAYLOADS_SQL),
    (J.feed_rejects, S.FEED_REJECTS_SQL),
    (J.feed_fetch_summary, S.FEED_FETCH_SUMMARY_SQL),
    (J.upsert_daily_bars, S.UPSERT_DAILY_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
