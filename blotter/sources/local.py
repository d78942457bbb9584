"""Collect small results to the driver for local tools such as notebooks and plotting libraries."""

import pandas as pd
from pyspark.sql import DataFrame

DEFAULT_MAX_ROWS = 1_000_000


class ResultTooLargeError(ValueError):
    """Raised when a result exceeds the row limit for collecting it to the driver."""


def collect_to_pandas(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> pd.DataFrame:
    """Collect ``df`` to pandas, raising an error instead of truncating above ``max_rows``.

    Columns are Arrow-backed, so nulls are preserved and 64-bit counts are never cast to floats.
    At most ``max_rows + 1`` rows are fetched.
    """
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ResultTooLargeError(
            f"The result has more than {max_rows} rows; aggregate it further."
        )
    return table.to_pandas(types_mapper=pd.ArrowDtype)
