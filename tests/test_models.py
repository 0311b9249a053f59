"""Splits, folds, error metrics and forest invariants on small inputs built here."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F
from marketframe.operators import modeling as M
from marketframe.operators.indicators import MODEL_FEATURES

DAY0 = dt.date(2020, 1, 1)


def model_rows(spark, n, symbol="A", seed=0):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.uniform(0, 10) for _ in MODEL_FEATURES]
        rows.append((symbol, DAY0 + dt.timedelta(days=i), *x, 3 * x[0] + rng.gauss(0, 0.1)))
    ddl = "symbol STRING, date DATE, " + ", ".join(f"{c} DOUBLE" for c in MODEL_FEATURES) + \
        ", label DOUBLE"
    return spark.createDataFrame(rows, ddl)


def test_split_sizes_and_reproducibility(spark):
    rows = model_rows(spark, 101).unionByName(model_rows(spark, 7, "B"))
    split = M.train_test_split(rows)
    sizes = {(r.symbol, r.is_test): r["count"] for r in split.groupBy("symbol", "is_test").count().collect()}
    assert sizes[("A", True)] == 21 and sizes[("A", False)] == 80
    assert sizes[("B", True)] == 2 and sizes[("B", False)] == 5
    again = M.train_test_split(rows.repartition(7).orderBy(F.rand(3)))
    assert sorted(split.where("is_test").select("symbol", "date").collect()) == \
        sorted(again.where("is_test").select("symbol", "date").collect())
    folds = M.cv_folds(split.where(~F.col("is_test")))
    counts = [r["count"] for r in folds.where(F.col("symbol") == "A").groupBy("fold").count().collect()]
    assert sorted(counts) == [16] * 5


def test_split_is_not_by_date(spark):
    split = M.train_test_split(model_rows(spark, 200)).where("is_test").orderBy("date").collect()
    days = [(r.date - DAY0).days for r in split]
    assert days != list(range(160, 200))


def test_regression_errors_example(spark):
    df = spark.createDataFrame([("A", 1.0, 1.0), ("A", 2.0, 2.0), ("A", 3.0, 5.0),
                                ("C", 4.0, 4.0), ("C", 4.0, 4.0), ("D", 4.0, 4.0), ("D", 4.0, 5.0)],
                               "symbol STRING, label DOUBLE, prediction DOUBLE")
    got = {r.symbol: r for r in M.regression_errors(df).collect()}
    assert abs(got["A"].mse - 4 / 3) < 1e-12 and abs(got["A"].mae - 2 / 3) < 1e-12
    assert abs(got["A"].r2 + 1) < 1e-12
    assert got["C"].r2 == 1.0 and got["D"].r2 == 0.0


def test_chronological_split_leaves_a_gap(spark):
    rows = model_rows(spark, 50).unionByName(model_rows(spark, 50, "B"))
    tagged = M.chronological_split(rows, h=1)
    cutoff = tagged.select("cutoff").first()[0]
    train = tagged.where(F.col("role") == "train")
    assert train.where(F.col("date") >= cutoff).count() == 0
    before = tagged.where(F.col("date") < cutoff).count()
    assert before >= 0.8 * 100
    assert tagged.where(F.col("role") == "gap").count() == 2
    assert not math.isnan(before)
