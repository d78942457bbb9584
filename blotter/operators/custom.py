"""Derived columns and grouping keys from Python UDFs, for when no built-in expression fits."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType

from blotter.functions.text import ColumnOrName

ValueFunction = Callable[[Any], Any]


def with_custom_column(
    df: DataFrame,
    name: str,
    func: ValueFunction,
    source: ColumnOrName,
    return_type: DataType | str = "string",
) -> DataFrame:
    """Add a column computed by applying ``func`` to each ``source`` value, which may be ``None``.

    The UDF is Arrow-optimised, but still far slower than a built-in expression.
    """
    return df.withColumn(name, udf(func, return_type, useArrow=True)(source))


def count_by_functions(records: DataFrame, keys: Mapping[str, tuple]) -> DataFrame:
    """Count rows by derived keys, each given as ``(func, column)`` or ``(func, column, type)``.

    Rows are pre-aggregated by the source columns, so the UDFs run once per distinct combination of
    values instead of once per row. The functions must therefore be deterministic.
    """
    source_columns = dict.fromkeys(source for _, source, *_ in keys.values())
    counts = records.groupBy(*source_columns).count()
    key_columns = [f"_key_{index}" for index in range(len(keys))]
    for name, key_spec in zip(key_columns, keys.values()):
        counts = with_custom_column(counts, name, *key_spec)
    return counts.groupBy(*key_columns).sum("count").toDF(*keys, "count")
