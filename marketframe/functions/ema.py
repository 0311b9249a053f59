"""Exponential moving averages as window expressions, without leaving the JVM.

Spark has no recursive window function, so the recurrence

    e[seed] = x[seed]                      (first non-NULL value)
    e[t]    = e[t-1]                       (NULL value: carry)
    e[t]    = (k * e[t-1] + a * x[t]) / (k + a),  k = (1 - a) ** (g + 1)

(``a = 2 / (span + 1)``, ``g`` NULL values right before ``t``; without gaps this is the usual
``(1 - a) * e[t-1] + a * x[t]``) is rewritten as a linear scan ``e[t] = m[t] * e[t-1] + c[t]``
and evaluated with prefix sums of ``log m``:

    e[t] = sum over s <= t of c[s] * exp(L[t] - L[s]),   L = running sum of log m.

Written directly, ``exp(-L[s])`` overflows after a few thousand rows. The series is therefore cut
into blocks of at most some hundred rows. Inside a block the exponents stay small, and each block
adds the closing sums of the blocks before it, scaled by ``exp(L[t] - L[end])``. All steps are window
aggregates in one order of rows, so the scan adds neither sorts nor shuffles for any number of averages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding
_CURRENT = Window.currentRow
#: The largest exponent inside a block.
_WIDTH = 500.0


def with_ema(df: DataFrame, value: str, outputs: Mapping[str, int],
             partition_by: Sequence[str] = ("symbol",), order_by: str = "date",
             block: str | None = None) -> DataFrame:
    """Add one EMA column per ``{name: span}`` of column ``value``, per partition, by ``order_by``.

    Rows before the first non-NULL value get NULL; a NULL value keeps the previous average. ``block``
    may name a column that cuts the series into blocks and never falls along ``order_by``; its blocks
    must be short enough for the least span. Windows ordered by both columns then share one sort.
    """
    least = min(outputs.values())
    if least < 1:
        raise ValueError(f"span must be at least 1, got {least}")
    columns, x = df.columns, F.col(value)
    if block is None:
        rows = int(_WIDTH / -math.log(1.0 - 2.0 / (max(least, 2) + 1.0)))
        at = F.row_number().over(Window.partitionBy(*partition_by).orderBy(order_by))
        block, df = "__ema_block", df.withColumn("__ema_block", F.floor(at / F.lit(min(rows, 1000))))
    w = Window.partitionBy(*partition_by).orderBy(block, order_by)
    upto, before = w.rowsBetween(_UNBOUNDED, _CURRENT), w.rowsBetween(_UNBOUNDED, -1)
    inside = Window.partitionBy(*partition_by, block).orderBy(order_by).rowsBetween(_UNBOUNDED, _CURRENT)

    df = df.withColumns({"__ema_rn": F.row_number().over(w), "__ema_nobs": F.count(x).over(upto)})
    df = df.withColumn("__ema_prev", F.last(
        F.when(x.isNotNull(), F.col("__ema_rn")), ignorenulls=True).over(before))
    gap_plus_one = (F.col("__ema_rn") - F.col("__ema_prev")).cast("double")
    seed = x.isNotNull() & (F.col("__ema_nobs") == 1)
    later = x.isNotNull() & (F.col("__ema_nobs") > 1)

    spans = {i: span for i, span in enumerate(outputs.values()) if span > 1}
    steps = {}
    for i, span in spans.items():
        alpha = 2.0 / (span + 1.0)
        faded = gap_plus_one * F.lit(math.log(1.0 - alpha))
        share = F.exp(faded) + F.lit(alpha)
        # What is older than a very long gap has no weight left in double precision.
        steps[f"__ema{i}_step"] = F.when(later, F.greatest(faded - F.log(share), F.lit(-90.0))).otherwise(0.0)
        steps[f"__ema{i}_add"] = (F.when(seed, x.cast("double"))
                                  .when(later, F.lit(alpha) * x / share).otherwise(0.0))

    def each(make):
        return {name: column for i in spans for name, column in make(f"__ema{i}_").items()}

    df = df.withColumns(steps)
    # The first step of a block only scales what comes from before it.
    df = df.withColumns(each(lambda p: {
        f"{p}sum": F.sum(f"{p}step").over(upto),
        f"{p}in": F.sum(f"{p}step").over(inside) - F.first(f"{p}step").over(inside)}))
    df = df.withColumns(each(lambda p: {
        f"{p}own": F.sum(F.col(f"{p}add") * F.exp(-F.col(f"{p}in"))).over(inside) * F.exp(f"{p}in")}))
    df = df.withColumns({"__ema_last": F.lag(block).over(w), **each(lambda p: {
        f"{p}end": F.struct(F.lag(f"{p}own").over(w).alias("own"), F.lag(f"{p}sum").over(w).alias("sum"))})})
    df = df.withColumns(each(lambda p: {f"{p}ends": F.collect_list(
        F.when(F.col("__ema_last") != F.col(block), F.col(f"{p}end"))).over(upto)}))

    def average(i: int):
        if i not in spans:
            return F.last(x, ignorenulls=True).over(upto)
        total = F.aggregate(f"__ema{i}_ends", F.col(f"__ema{i}_own"), lambda sum_, end: (
            sum_ + end["own"] * F.exp(F.col(f"__ema{i}_sum") - end["sum"])))
        return F.when(F.col("__ema_nobs") > 0, total)

    return df.withColumns({name: average(i) for i, name in enumerate(outputs)}).select(*columns, *outputs)
