"""Top-k groups, top-k rows per group, and row numbering for sorted results."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    negative,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from blotter.functions.text import ColumnOrName
from blotter.operators.joins import broadcast_if_small
from blotter.operators.tally import largest_first, top_groups_spec
from blotter.workspace import checkpoint

# When k is at most this value, the top keys are broadcast without a size check.
_SMALL_KEY_LIMIT = 1000


def union_with_positions(
    sections: Mapping[str, DataFrame], section_col: str
) -> DataFrame:
    """Union sorted DataFrames of one schema, prepending a section name and 1-based ``position``.

    A sorted DataFrame is range-partitioned. Each partition numbers its own rows and adds the row
    count of the preceding partitions as an offset, so even a large section is never collected
    into a single task.

    Args:
        section_col: Name of the output column that holds the section names.
    """
    id_cols = spark_partition_id().alias("_slice"), monotonically_increasing_id().alias(
        "_place"
    )
    tagged_dfs = (
        df.select(lit(name).alias(section_col), *id_cols, "*")
        for name, df in sections.items()
    )
    combined = checkpoint(reduce(DataFrame.union, tagged_dfs))

    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(section_col).orderBy("_slice")
    )
    offsets = combined.groupBy(section_col, "_slice").agg(
        (cumulative_count - F.max("_place")).alias("_shift")
    )
    position = expr("int(_place + _shift) AS position")
    return combined.join(offsets, [section_col, "_slice"]).select(
        section_col, position, *combined.columns[3:]
    )


def get_top_keys(records: DataFrame, key: str, k: int) -> DataFrame:
    """Return ``rank`` and ``key`` for the ``k`` most frequent keys. Null counts as a key."""
    rank = row_number().over(Window.orderBy(*largest_first(key))).alias("rank")
    return top_groups_spec(key, k).over(records).select(rank, key).orderBy("rank")


def within_top_groups(records: DataFrame, key: str, k: int) -> DataFrame:
    """Keep the rows whose ``key`` is among the ``k`` most frequent. Null counts as a key."""
    top_keys = top_groups_spec(key, k).over(records).select(col(key).alias("_winner"))
    top_keys = (
        broadcast(top_keys) if k <= _SMALL_KEY_LIMIT else broadcast_if_small(top_keys)
    )
    return records.join(top_keys, equal_null(key, "_winner"), "left_semi")


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to 1000, Spark keeps only ``k`` rows per group and input partition before the
    shuffle, so a skewed group does not overload one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return get_top_k_per_group(df, keys, order, 1).drop("rank")


def weighted_mode(value: str, weight: str = "count") -> Column:
    """Aggregate pre-counted values to the highest-weight non-null one; ties go to the lowest."""
    return min_by(value, when(isnotnull(value), struct(negative(weight), value)))
