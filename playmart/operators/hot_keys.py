"""Hot key detection, to separate the few keys that need skew handling from those best served by a regular plan."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Session config key for the row count above which a key is hot.
HOT_ROWS_SETTING = "spark.playmart.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000


class HotKeySplit(NamedTuple):
    """Rows split into ordinary keys and hot keys; an absent side is None."""

    ordinary: DataFrame | None
    hot: DataFrame | None


def split_hot_keys(df: DataFrame, key: str, most_listed: int = 10_000) -> HotKeySplit:
    """Split ``df`` by the frequency of its non-null ``key``. This runs a count over that one column.

    If there are more than ``most_listed`` hot keys, all keys are treated as hot instead of building an IN list.
    """
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    hot_keys = [
        row[key]
        for row in df.groupBy(key)
        .count()
        .filter(col("count") > threshold)
        .take(most_listed + 1)
    ]
    if not hot_keys:
        return HotKeySplit(df, None)
    if len(hot_keys) > most_listed:
        return HotKeySplit(None, df)
    is_hot = col(key).isin(hot_keys)
    return HotKeySplit(df.filter(~is_hot), df.filter(is_hot))
