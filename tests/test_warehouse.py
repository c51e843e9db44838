"""The kept warehouse: loads in steps, reruns and stops end in the tables of one load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carechain.context import RunContext, work_dir
from carechain.operators.incremental import BATCH, apply_batch
from carechain.operators.facts import landing_days
from carechain.plans import catalog, warehouse
from carechain.sources.feeds import read_table

CTX = RunContext()


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    work_dir(spark)
    feeds = {name: read_table(spark, sf0001, f"{table}_feed") for name, table in
             (("inventory", "inventory"), ("shipments", "shipment"), ("suppliers", "supplier"))}
    masters = {name: read_table(spark, sf0001, f"{name[:-1]}_feed") for name in ("hospitals", "products")}
    return feeds, masters, catalog.stage_procurement(spark, sf0001).checkpoint()


def _rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def _files(spark, root):
    return {name: sorted(spark.read.parquet(f"{root}/{name}").inputFiles()) for name in ("fact_inventory", "fact_shipments", "load_log")}


def test_loads_in_steps_equal_one_load(spark, sf0001, inputs, scratch):
    whole, steps = f"{scratch}/whole", f"{scratch}/steps"
    log = _rows(warehouse.load_warehouse(spark, *inputs, whole, CTX))
    for before in (dt.date(2023, 9, 1), dt.date(2024, 10, 1), None):
        stepped = warehouse.load_warehouse(spark, *inputs, steps, CTX, before=before)
    assert _rows(stepped) == log
    for name, query in (("fact_inventory", catalog.load_fact_inventory), ("fact_shipments", catalog.load_fact_shipments)):
        expected = query(spark, sf0001, ctx=CTX)
        for root in (whole, steps):
            assert _rows(warehouse.read_fact(spark, root, name).select(expected.columns)) == _rows(expected)
    files = _files(spark, steps)
    assert _rows(warehouse.load_warehouse(spark, *inputs, steps, CTX)) == log
    assert _files(spark, steps) == files

    assert len(log) == sum(landing_days(inputs[0][f]).count() for f in ("inventory", "shipments"))
    held = {}
    for name, _, staged, loaded, refused, inserted, replaced, target, _ in sorted(log, key=lambda r: r[:2]):
        held[name] = held.get(name, 0) + inserted
        assert (staged, loaded, target) == (loaded + refused, inserted + replaced, held[name])


SHIPMENTS = [  # landing day, shipment, ship date; made up so that shipments move and leave dates empty
    [("2024-01-01", "A", "2024-01-01"), ("2024-01-01", "B", "2024-01-02")],
    [("2024-01-02", "B", "2024-01-04"), ("2024-01-02", "C", "2024-01-03")],
    [("2024-01-03", "B", "2024-01-02"), ("2024-01-03", "D", "2024-01-01")],
    [("2024-01-05", "E", "2024-01-02"), ("2024-01-05", "C", "2024-01-03"), ("2024-01-05", "F", "2023-12-01")],
]


@pytest.mark.parametrize("lookback", [0, 2])
def test_moved_keys_and_stops(spark, scratch, monkeypatch, lookback):
    day = dt.date.fromisoformat
    schema = "landed_at timestamp, shipment_id string, ship_date date, amount int"
    rows = [[(dt.datetime.combine(day(at), dt.time(5)), key, day(on), 10 * n + i) for i, (at, key, on) in enumerate(batch)] for n, batch in enumerate(SHIPMENTS)]
    fact = warehouse.Fact(
        "fact_shipments", "shipments", lambda feed, _: feed.withColumn(BATCH, F.to_date("landed_at")).drop("landed_at"),
        lambda rows, *_: rows.select("shipment_id", "ship_date", "amount"), "shipment_id", "ship_date", dt.date(2006, 1, 1),
    )
    monkeypatch.setattr(warehouse, "FACTS", (fact,))
    dims = dict.fromkeys(("hospital", "product", "supplier"))
    feed = spark.createDataFrame(sum(rows, []), schema)
    target, expected = None, []
    for batch in rows:
        batch = spark.createDataFrame([r[1:] for r in batch], "shipment_id string, ship_date date, amount int")
        target = apply_batch(target, batch, ["shipment_id"], "ship_date", lookback, fact.floor)
        target = spark.createDataFrame(target.collect(), target.schema)
        expected.append((target.count(), target.agg(F.max("ship_date")).first()[0]))

    write = warehouse._write_by_date
    def stops(rows, path, date):
        write(rows.where(F.col(date) > F.lit(day("2024-01-02"))), path, date)  # some dates only, then the run is over
        raise RuntimeError("stopped")

    for n, before in enumerate(["2024-01-02", "2024-01-03", "2024-01-04", None]):
        before = before and day(before)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(warehouse, "_write_by_date", stops)
            warehouse.load_fact(spark, fact, feed, dims, scratch, CTX, lookback, before)
        warehouse.load_fact(spark, fact, feed, dims, scratch, CTX, lookback, before)
        log = warehouse.read_log(spark, scratch).orderBy("landing_date").select("target_rows", "latest_date").collect()
        assert [tuple(r) for r in log] == expected[: n + 1]
    assert _rows(warehouse.read_fact(spark, scratch, "fact_shipments")) == _rows(target)
