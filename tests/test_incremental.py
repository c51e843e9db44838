"""Incremental fact loads: the one-pass replay equals applying batches one at a time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carechain.operators import incremental
from carechain.context import RunContext
from carechain.operators.facts import inventory_batches
from carechain.operators.incremental import BATCH, apply_batch, replay_landings, sync_columns, upsert
from carechain.sources.feeds import read_table

D = dt.date


def _sequential(spark, staged, keys, date_col, lookback=0, floor=None):
    target = None
    for (b,) in sorted(staged.select(BATCH).distinct().collect()):
        batch = staged.where(F.col(BATCH) == F.lit(b))
        target = apply_batch(target, batch, keys, date_col, lookback, floor)
        target = spark.createDataFrame(target.collect(), staged.schema) if target is not None else None
    return target


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


@pytest.fixture()
def staged(spark):
    # Landing day, key, business date, measure; includes a late row, a re-sent key and an equal-date row.
    rows = [
        (D(2024, 1, 1), "A", D(2024, 1, 1), 1), (D(2024, 1, 1), "B", D(2024, 1, 2), 1),
        (D(2024, 1, 2), "A", D(2024, 1, 1), 2), (D(2024, 1, 2), "C", D(2024, 1, 3), 1),
        (D(2024, 1, 3), "C", D(2024, 1, 3), 5), (D(2024, 1, 3), "D", D(2024, 1, 5), 1),
        (D(2024, 1, 5), "E", D(2024, 1, 4), 1), (D(2024, 1, 5), "F", D(2024, 1, 6), 1),
        (D(2024, 1, 6), "F", D(2024, 1, 6), 9),
    ]
    return spark.createDataFrame(rows, f"{BATCH} date, k string, d date, q int")


@pytest.mark.parametrize("lookback", [0, 1, 3])
def test_replay_equals_sequential(spark, staged, lookback):
    want = _sequential(spark, staged, ["k"], "d", lookback)
    got = replay_landings(staged, ["k"], "d", lookback)
    assert _rows(got, ["k", "d", "q"]) == _rows(want, ["k", "d", "q"])


def test_late_rows_are_lost_with_strict_watermark(spark, staged):
    got = {r["k"]: r["q"] for r in replay_landings(staged, ["k"], "d").collect()}
    # A's correction and E land below the watermark; C and F re-sent on the watermark day are not applied.
    assert got == {"A": 1, "B": 1, "C": 1, "D": 1, "F": 1}


def test_first_batch_builds_and_empty_target_uses_floor(spark):
    rows = [(D(2024, 1, 2), "A", D(2005, 6, 1), 1), (D(2024, 1, 3), "B", D(2005, 6, 1), 1),
            (D(2024, 1, 3), "C", D(2007, 6, 1), 1)]
    staged = spark.createDataFrame(rows, f"{BATCH} date, k string, d date, q int")
    batches = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 2),), (D(2024, 1, 3),)], f"{BATCH} date")
    # The first landing day has no rows, so the target is still empty on day two: the floor applies.
    floor = D(2006, 1, 1)
    got = {r["k"] for r in replay_landings(staged, ["k"], "d", floor=floor, batches=batches).collect()}
    assert got == {"C"}


def test_sync_columns_adds_new_columns_as_null(spark):
    target = spark.createDataFrame([("A", 1)], "k string, q int")
    batch = spark.createDataFrame([("B", 2, "x")], "k string, q long, note string")
    synced = sync_columns(target, batch)
    assert synced.schema == batch.schema
    merged = upsert(target, batch, ["k"])
    assert sorted((r["k"], r["note"]) for r in merged.collect()) == [("A", None), ("B", "x")]


def test_real_batches_replay_equals_sequential(spark, sf0001):
    raw = read_table(spark, sf0001, "inventory_feed")
    # Landing quarters stand in for days: eight batches over the whole table.
    quarters = raw.withColumn("landed_at", F.trunc("landed_at", "quarter").cast("timestamp"))
    grouped = inventory_batches(quarters, RunContext())
    want = _sequential(spark, grouped, ["inventory_id"], "record_date")
    got = replay_landings(grouped, ["inventory_id"], "record_date")
    cols = ["inventory_id", "record_date", "quantity_on_hand", "stock_status"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("lookback", [2, 5])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_keys_that_move_to_earlier_dates(spark, seed, lookback):
    """A key that held the latest date is re-sent with an earlier one, so the watermark falls."""
    pick = random.Random(seed)
    first = D(2024, 3, 1)
    rows = {(day, key): first + dt.timedelta(days=day + pick.randint(-6, 4)) for day in range(9) for key in pick.sample("ABCDEFG", 3)}
    staged = spark.createDataFrame(
        [(first + dt.timedelta(days=day), key, date, n) for n, ((day, key), date) in enumerate(rows.items())],
        f"{BATCH} date, k string, d date, q int",
    )
    want = _sequential(spark, staged, ["k"], "d", lookback)
    assert _rows(replay_landings(staged, ["k"], "d", lookback), ["k", "d", "q"]) == _rows(want, ["k", "d", "q"])


def test_rows_refused_by_the_floor_do_not_lift_the_watermark(spark):
    day = dt.date
    rows = [("b", 1, day(2005, 6, 1)), ("c", 2, day(2005, 7, 1)), ("d", 3, day(2006, 2, 1)), ("e", 4, day(2006, 1, 15))]
    staged = spark.createDataFrame(rows, "_batch string, id int, ship_date date")
    batches = spark.createDataFrame([(b,) for b in "abcde"], "_batch string")
    final = incremental.replay_landings(staged, ["id"], "ship_date", floor=day(2006, 1, 1), batches=batches)
    assert [r.id for r in final.collect()] == [3]
