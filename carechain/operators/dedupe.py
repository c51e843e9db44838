"""Keep one row per key by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    Written as ``row_number() == 1`` so that Catalyst plans a partial
    ``WindowGroupLimit`` before the shuffle: a key with millions of rows is cut
    to one row per map task before it is exchanged, so a hot key does not land
    whole in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dropped_by_keep_first(df: DataFrame, keys: Sequence[str]) -> Column:
    """Expression counting rows that ``keep_first`` would remove: rows minus distinct keys."""
    return F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])
