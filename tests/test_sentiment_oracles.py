"""Sentiment jobs against independent SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from marketframe.operators import sentiment_sql as S
from marketframe.plans import sentiment_jobs as J

CASES = [
    (J.extract_sentiment, S.EXTRACT_SENTIMENT_SQL),
    (J.sentiment_direction, S.SENTIMENT_DIRECTION_SQL),
    (J.sentiment_requests, S.SENTIMENT_REQUESTS_SQL),
    (J.adjust_weights, S.ADJUST_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=["extract", "direction", "requests", "adjust"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_request_key_is_a_digest_of_the_request(spark, sf001):
    df = J.sentiment_requests(spark, sf001)
    assert df.where(F.col("request_key") != F.sha2("request", 256)).count() == 0
