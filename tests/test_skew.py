"""A key holding a third of all rows: results stay exact and the plan still cuts it before the shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from carechain.operators.curation import curate_inventory
from carechain.operators.kpis import inventory_kpis
from carechain.sources.feeds import INVENTORY_SCHEMA

SCHEMA = T.StructType([*INVENTORY_SCHEMA.fields, T.StructField("landed_at", T.TimestampType())])


def _rows(n_hot: int, n_other: int):
    base = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(n_hot):
        # One item, hospital and day sent n_hot times with different stock and landing times.
        rows.append(("ITM-1", "n", "ppe", "HSP-1", "SUP-1", i % 97, 10, 5, 1.0, "2024-05-01", "2024-06-01",
                     base + dt.timedelta(minutes=i)))
    for i in range(n_other):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 300)
        rows.append((f"ITM-{i % 50 + 2}", "n", "ppe", "HSP-1" if i % 2 else f"HSP-{i % 7 + 2}", "SUP-1", i % 40, 10,
                     5, 2.0, "2024-01-01", day.isoformat(), base + dt.timedelta(seconds=i)))
    return rows


def test_hot_key_dedupe_and_kpis_are_exact(spark):
    rows = _rows(20000, 40000)
    df = spark.createDataFrame(rows, SCHEMA).repartition(16)
    cur = curate_inventory(df)
    hot = cur.where(F.col("inventory_id") == "ITM-1-HSP-1-20240601").collect()
    # Same restock age for all copies, so the latest landing wins.
    want_qty = (20000 - 1) % 97
    assert len(hot) == 1 and hot[0]["quantity_on_hand"] == want_qty
    distinct_ids = {(r[0].upper(), r[3].upper(), r[10]) for r in rows}
    assert cur.count() == len(distinct_ids)
    kpis = inventory_kpis(cur, "2024-06-02")
    assert kpis.agg(F.sum("total_skus")).first()[0] == len(distinct_ids)
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
