"""Incremental loads: watermark, upsert, schema sync and replay of daily landings.

A fact target is loaded one landing day at a time: a batch contributes the rows
dated after the target's latest date (widened by ``lookback_days``), and those
rows replace target rows with the same key.  Without a lookback a key's date only rises,
so the watermark before batch ``k`` is the running maximum of the dates of
batches ``1..k-1``.  ``replay_landings`` uses that to compute the final target of
any number of batches with one window over the (calendar-bounded) batch list and
one shuffle on the key, instead of one job per day.  With a lookback a key may
move to an earlier date and take the watermark down with it; ``admitted`` finds
the watermarks of that case too.  ``after_watermark`` and ``upsert`` are the
one-batch step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carechain.context import work_dir
from carechain.operators.dedupe import keep_first

BATCH = "_batch"


def latest_value(df: DataFrame, col: str):
    """Largest value of one column, as a Python scalar (a one-row aggregate)."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def after_watermark(
    batch: DataFrame,
    target: DataFrame | None,
    date_col: str,
    lookback_days: int = 0,
    floor: dt.date | None = None,
) -> DataFrame:
    """Rows of ``batch`` dated after the target's latest date minus ``lookback_days``.

    With no target every row passes.  An existing but empty target uses
    ``floor`` when given, else takes every row.
    """
    if target is None:
        return batch
    mark = latest_value(target, date_col)
    if mark is None:
        mark = floor
    if mark is None:
        return batch
    limit = mark - dt.timedelta(days=lookback_days)
    return batch.where(F.col(date_col) > F.lit(limit))


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target in the batch's schema: new columns as NULL, removed ones gone, types as in the batch."""
    have = set(target.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in batch.schema.fields
    ]
    return target.select(*cols)


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key; other batch rows are added."""
    if target is None:
        return batch
    target = sync_columns(target, batch)
    kept = target.join(batch.select(*keys), list(keys), "left_anti").select(*batch.columns)
    return kept.unionByName(batch)


def apply_batch(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    date_col: str,
    lookback_days: int = 0,
    floor: dt.date | None = None,
) -> DataFrame:
    """One incremental step: the watermark filter, then the upsert."""
    return upsert(target, after_watermark(batch, target, date_col, lookback_days, floor), keys)


def _limits(days: list, after: list, lookback_days: int, floor: dt.date | None, latest: dt.date | None, started: bool) -> list:
    """The date that rows of each landing day must exceed; None lets all in."""
    marks = [before or floor for before in [latest, *after[:-1]]]
    open_to_all = lambda n: marks[n] is None or (n == 0 and not started)
    return [None if open_to_all(n) else marks[n] - dt.timedelta(days=lookback_days) for n in range(len(days))]


def _let_in(staged: DataFrame, days: list, limits: list, date_col: str) -> DataFrame:
    landing = staged.schema[BATCH].dataType.simpleString()
    rows = [(day, n, limit) for n, (day, limit) in enumerate(zip(days, limits))]
    marks = staged.sparkSession.createDataFrame(rows, f"{BATCH} {landing}, _day int, _limit date")
    return staged.join(F.broadcast(marks), BATCH).where(F.col("_limit").isNull() | (F.col(date_col) > F.col("_limit")))


def _latest_held(taken: DataFrame, n_days: int, keys: Sequence[str], date_col: str, held: DataFrame | None) -> list:
    """Latest date among the rows that the target holds after each landing day.

    A key's row counts from its landing day until the next one that carries the key.  Rows are first summed up by these
    two days, so what meets the list of days is bounded by the calendar.
    """
    rows = taken.select(*keys, "_day", date_col)
    if held is not None:
        rows = rows.unionByName(held.select(*keys, F.lit(-1).alias("_day"), date_col))
    until = F.lead("_day", 1, n_days).over(Window.partitionBy(*keys).orderBy("_day"))
    spans = rows.withColumn("_until", until).groupBy("_day", "_until").agg(F.max(date_col).alias("_top"))
    held_on = F.explode(F.sequence(F.greatest("_day", F.lit(0)), F.col("_until") - 1))
    spans = spans.where("_until > 0 and _until > _day")
    found = dict(spans.select(held_on.alias("_on"), "_top").groupBy("_on").agg(F.max("_top")).collect())
    return [found.get(n) for n in range(n_days)]


def admitted(
    staged: DataFrame,
    days: list,
    keys: Sequence[str],
    date_col: str,
    lookback_days: int = 0,
    floor: dt.date | None = None,
    latest: dt.date | None = None,
    held: DataFrame | None = None,
) -> tuple[DataFrame, list]:
    """Rows that get into the target when the batches of ``days`` are applied in order, and its latest date after each.

    ``staged`` holds the batches, one row per key and ``_batch``, and is read several times: pass a stored table.
    ``held`` is the target before them and ``latest`` its latest date; None starts a target with the first batch.

    With a lookback, the rows let in depend on the watermarks and these on the rows.  Both are found in turns: watermarks
    guessed from the latest dates are corrected by what the target would hold under them, until they agree.  Each turn
    settles at least one more landing day, most turns settle all.
    """
    started = held is not None
    tops = dict(staged.groupBy(BATCH).agg(F.max(date_col)).collect())
    after: list = []
    for n, day in enumerate(days):
        [limit] = _limits([day], [None], lookback_days, floor, after[-1] if after else latest, started or n > 0)
        before, top = (after[-1] if after else latest), tops.get(day)
        enters = top is not None and (limit is None or top > limit)
        after.append(max(before or top, top) if enters else before)
    while True:
        taken = _let_in(staged, days, _limits(days, after, lookback_days, floor, latest, started), date_col)
        if not lookback_days:
            return taken, after
        found = _latest_held(taken, len(days), keys, date_col, held)
        if found == after:
            return taken, after
        after = found


def replay_landings(
    staged: DataFrame,
    keys: Sequence[str],
    date_col: str,
    lookback_days: int = 0,
    floor: dt.date | None = None,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Final target after applying every landing batch of ``staged`` in order.

    ``staged`` holds each batch's rows, one per key within a batch, labelled by
    the ``_batch`` column (the landing day).  ``batches`` lists every landing
    day, also those whose rows were all rejected; the first of them builds the
    target.  The watermark table has one row per landing day, so it is bounded
    by the calendar and is broadcast.
    """
    if lookback_days:
        work_dir(staged.sparkSession)  # a checkpoint needs a shared folder
        staged = staged.checkpoint()
        days = (staged if batches is None else batches).select(BATCH).distinct().collect()
        taken, _ = admitted(staged, sorted(r[0] for r in days), keys, date_col, lookback_days, floor)
        return keep_first(taken, keys, [F.col(BATCH).desc()])
    # While the target is empty, rows at or below the floor are refused and must not lift the watermark.
    above = F.lit(True) if floor is None else F.col(date_col) > F.date_sub(F.lit(floor), lookback_days)
    per_batch = staged.groupBy(BATCH).agg(
        F.max(date_col).alias("_batch_max"), F.max(F.when(above, F.col(date_col))).alias("_above_max")
    )
    if batches is not None:
        per_batch = batches.select(BATCH).distinct().join(per_batch, BATCH, "left")
    # Window over landing days only (a few hundred rows per year of landings).
    order = Window.orderBy(BATCH)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        BATCH,
        F.when(F.first("_batch_max").over(before).isNotNull(), F.max("_batch_max").over(before))
        .otherwise(F.max("_above_max").over(before)).alias("_mark"),
        (F.row_number().over(order) == 1).alias("_first"),
    )
    mark = F.col("_mark") if floor is None else F.coalesce(F.col("_mark"), F.lit(floor))
    marks = marks.select(
        BATCH,
        (F.col("_first") | mark.isNull()).alias("_take_all"),
        F.date_sub(mark, lookback_days).alias("_limit"),
    )
    contributed = staged.join(F.broadcast(marks), BATCH).where(
        F.col("_take_all") | (F.col(date_col) > F.col("_limit"))
    )
    final = keep_first(contributed, keys, [F.col(BATCH).desc()])
    return final.drop("_take_all", "_limit")


# ----------------------------------------------------------------------------- committed folders

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def complete_versions(spark: SparkSession, root: str, label: str) -> list[str]:
    """Sorted values of ``<root>/<label>=<value>`` folders that hold a committed write."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{label}="):
            jvm = spark.sparkContext._jvm
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name.split("=", 1)[1])
    return sorted(out)
