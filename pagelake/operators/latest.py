"""Select rows per key using aggregation, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def filter_latest_version(df: DataFrame, key: str, version_column: str) -> DataFrame:
    """Keep all rows that have the highest ``version_column`` value for their key.

    Both sides of the join are reshuffled by key and version, which lets adaptive query execution
    split a skewed key. A window would sort all of that key's rows in one task.
    """
    latest_versions = df.groupBy(key).agg(F.max(version_column).alias(version_column))
    return df.join(latest_versions, [key, version_column], "left_semi").select(
        df.columns
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order_by)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(df.columns)
