"""Groups of linked rows: within one block of comparisons, and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.context import work_dir

_NONE = np.iinfo(np.int64).max


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows below the shared checkpoint folder and read them back, so that lost executors cost no earlier work."""
    folder = f"{work_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def block_roots(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix reaches within it; ``rows`` and ``columns`` are ids."""
    while True:
        low_rows = np.minimum(rows, np.where(linked, columns, _NONE).min(1, initial=_NONE))
        low_columns = np.minimum(columns, np.where(linked, low_rows[:, None], _NONE).min(0, initial=_NONE))
        if (low_rows == rows).all() and (low_columns == columns).all():
            return rows, columns
        rows, columns = low_rows, low_columns


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each linked ``node`` with the smallest node of its ``component``.

    Every round hangs the neighbours of each node below the smallest of them, first the larger ones, then the smaller
    ones, until all components are stars around their smallest node.  The number of rounds grows with the logarithm of
    the longest path.  Rounds are written to the shared folder; nothing is gathered on the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    edges = stored(edges, "links")
    while True:
        nodes = edges.groupBy("node").agg(F.count("*").alias("n"))
        centres = edges.select(F.col("low").alias("node")).distinct()
        if nodes.where("n > 1").isEmpty() and nodes.join(centres, "node", "left_semi").isEmpty():
            return edges.select("node", F.col("low").alias("component")).union(centres.select("node", F.col("node").alias("component")))
        both = edges.select("node", F.col("low").alias("other")).union(edges.select(F.col("low").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "low").distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        hung = smaller.where("node != low").union(lowest.select("node", F.col("lowest").alias("low")))
        edges = stored(hung.distinct(), "links")
