"""Model rows, reproducible splits and forecast errors, for all symbols at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.indicators import MODEL_FEATURES

N_FOLDS = 5


def training_frame(features: DataFrame) -> DataFrame:
    """Model rows: the seven indicator features and the same-day close as label."""
    return features.select("symbol", "date", *MODEL_FEATURES, F.col("close").alias("label"))


def forward_return(bars: DataFrame, rows: DataFrame, h: int = 1) -> DataFrame:
    """close h bars later (in the symbol's clean series) / close - 1, for each of ``rows``."""
    w = Window.partitionBy("symbol").orderBy("date")
    ahead = bars.select("symbol", "date", F.lead("close", h).over(w).alias("__ahead"))
    return (
        rows.select("symbol", "date", "close")
        .join(ahead, ["symbol", "date"])
        .select("symbol", "date", "close",
                (F.try_divide(F.col("__ahead"), F.when(F.col("close") != 0, F.col("close")))
                 - F.lit(1.0)).alias("forward_return"))
    )


def regression_errors(df: DataFrame, keys: Sequence[str] = ("symbol",), label: str = "label",
                      prediction: str = "prediction", more: Sequence[Column] = ()) -> DataFrame:
    """n, MSE, MAE and R-squared per key; R-squared is 1 or 0 for a constant label.

    ``more`` are further aggregates of the same rows.
    """
    err = F.col(label) - F.col(prediction)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("__ss_res"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("__ss_tot"),
        *more,
    )
    r2 = (F.when(F.col("__ss_tot") > 0, F.lit(1.0) - F.col("__ss_res") / F.col("__ss_tot"))
          .when(F.col("__ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return stats.withColumn("r2", r2).drop("__ss_res", "__ss_tot").select(
        *keys, "n", "mse", "mae", "r2", *stats.columns[len(keys) + 5:])


def train_test_split(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Shuffled split per symbol: exactly ceil(n * fraction) test rows, fixed by ``seed``.

    Rows are ordered by a hash of (symbol, date, seed), so membership does not depend on input
    order or partitioning.
    """
    w = Window.partitionBy("symbol")
    order = Window.partitionBy("symbol").orderBy(F.xxhash64("symbol", "date", F.lit(seed)), "date")
    n = F.count(F.lit(1)).over(w)
    return rows.withColumn(
        "is_test", F.row_number().over(order) <= F.ceil(n * F.lit(test_fraction)))


def cv_folds(train_rows: DataFrame, seed: int = 42, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign training rows to folds 0..n_folds-1 of near-equal size, fixed by ``seed``."""
    order = Window.partitionBy("symbol").orderBy(
        F.xxhash64("symbol", "date", F.lit(seed + 1)), "date")
    return train_rows.withColumn(
        "fold", ((F.row_number().over(order) - 1) % n_folds).cast("int"))


def scaled_features(features: DataFrame) -> DataFrame:
    """Indicators that compare across symbols: all but the RSI are divided by the close."""
    scaled = [(F.col(c) / F.col("close")).alias(c) for c in MODEL_FEATURES if c != "rsi"]
    return features.where(F.col("close") > 0).select("symbol", "date", *scaled, "rsi")


def pooled_rows(features: DataFrame, forward: DataFrame) -> DataFrame:
    """Price-scaled features with the next-bar return as label, for one pooled forest."""
    labels = forward.where(F.col("forward_return").isNotNull())
    return scaled_features(features).join(
        labels.select("symbol", "date", F.col("forward_return").alias("label")), ["symbol", "date"])


def chronological_split(rows: DataFrame, h: int = 1, fraction: float = 0.8) -> DataFrame:
    """Cutoff: the first date with at least ``fraction`` of rows before it; later rows are test.

    Each symbol's last ``h`` rows before the cutoff are left out of training (their labels
    look past the cutoff). Only the per-date counts, one row per trading day, are ordered
    globally.
    """
    per_day = rows.groupBy("date").agg(F.count(F.lit(1)).alias("m"))
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    before = per_day.crossJoin(F.broadcast(total)).withColumn(
        "before", F.coalesce(F.sum("m").over(
            Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    cutoff = before.where(F.col("before") >= F.col("n") * F.lit(fraction)).agg(
        F.min("date").alias("cutoff"))
    tagged = rows.crossJoin(F.broadcast(cutoff))
    back = Window.partitionBy("symbol", F.col("date") < F.col("cutoff")).orderBy(F.col("date").desc())
    return (
        tagged.withColumn("__from_end", F.row_number().over(back))
        .withColumn("role", F.when(F.col("date") >= F.col("cutoff"), F.lit("test"))
                    .when(F.col("__from_end") > h, F.lit("train"))
                    .otherwise(F.lit("gap")))
        .drop("__from_end")
    )


def next_return_rows(features: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Scaled features with the total return of the symbol's next bar as ``label``.

    ``next_date`` is that bar's day. Both are null on a symbol's last bar.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    ahead = adjusted.select("symbol", "date", F.lead("total_return").over(series).alias("label"),
                            F.lead("date").over(series).alias("next_date"))
    return scaled_features(features).join(ahead, ["symbol", "date"])


def split_by_date(labelled: DataFrame, min_rows: int = 10, n_folds: int = N_FOLDS,
                  keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Mark each symbol's last fifth (rounded up) as test rows and cut the others into date blocks.

    ``fold`` numbers the blocks, whose sizes differ by at most one; test rows have none. Symbols with
    fewer than ``min_rows`` rows are left out. ``keys`` tell what else sets a series apart. A row's block
    follows from its place in the series, so that all takes one sort.
    """
    whole = Window.partitionBy(*keys)
    rows = labelled.withColumns({"__n": F.count("*").over(whole),
                                 "__at": F.row_number().over(whole.orderBy("date"))})
    rows = rows.where(F.col("__n") >= min_rows).withColumn(
        "is_test", F.col("__at") > F.col("__n") - F.floor((F.col("__n") + 4) / 5))
    # The first ``longer`` blocks have a row more than the others.
    n_train, before = F.col("__n") - F.floor((F.col("__n") + 4) / 5), F.col("__at") - 1
    size, longer = F.floor(n_train / n_folds), n_train % n_folds
    block = 1 + F.greatest(F.floor(before / (size + 1)), F.floor((before - longer) / F.greatest(size, F.lit(1))))
    return rows.withColumn("fold", F.when(~F.col("is_test"), block.cast("int"))).drop("__n", "__at")
