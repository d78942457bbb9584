"""Time series gap filling and integer apportionment over aggregated counts."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    nvl2,
    row_number,
    sequence,
    when,
)

Period = int | datetime.date


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], period_col: str, first: Period, last: Period
) -> DataFrame:
    """Add missing rows so every group has one row per period from ``first`` to ``last``.

    ``counts`` must have at most one row per group and period, all within that range. Added rows
    have a ``count`` of 0 and null in any other value column. Each row generates the missing periods
    before it, which avoids a calendar join and keeps the result partitioned by ``keys`` for
    downstream window functions.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    start = coalesce(lag(period_col).over(window) + 1, lit(first))
    stop = nvl2(lead(period_col).over(window), period_col, lit(last))
    exploded = counts.withColumn("_span", sequence(start, stop)).withColumn(
        "_period", explode("_span")
    )
    is_observed = col("_period") == col(period_col)
    value_cols = [name for name in counts.columns if name not in (*keys, period_col)]
    return exploded.select(
        *keys,
        col("_period").alias(period_col),
        *(when(is_observed, col(name)).alias(name) for name in value_cols),
    ).fillna(0, "count")


def apportion(
    counts: DataFrame,
    keys: Sequence[str],
    total_col: str,
    tie_breaker: str,
    output_col: str,
) -> DataFrame:
    """Split each group's ``total_col`` into integer shares proportional to ``count``.

    Uses the largest remainder method: every row gets the integer part of its quota, and the
    remaining units go to the rows with the largest remainders, with ties going to the lowest
    ``tie_breaker``. The arithmetic is exact. Each group is processed by one task and must have a
    positive sum of counts.
    """
    window = Window.partitionBy(*keys)
    numerator_sql = f"CAST({total_col} AS decimal(12, 0)) * count"
    quotas = counts.withColumn("_sum", F.sum("count").over(window)).selectExpr(
        "*",
        f"{numerator_sql} div _sum AS _whole",
        f"{numerator_sql} % _sum AS _remainder",
    )
    unallocated = col(total_col) - F.sum("_whole").over(window)
    remainder_rank = row_number().over(window.orderBy(desc("_remainder"), tie_breaker))
    share = col("_whole") + (remainder_rank <= unallocated).cast("int")
    return quotas.select(*counts.columns, share.cast("int").alias(output_col))
