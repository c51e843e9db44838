"""Raw CSV: texts that hold the marks of the format, fields of the wrong type, and headings in any order."""

from __future__ import annotations

from carechain.context import RunContext
from carechain.plans.jobs import ingest_csv
from carechain.sources.feeds import INVENTORY_SCHEMA, PROCUREMENT_SCHEMA, read_headed_csv

#: Made up: a comma, doubled quotes, a line break, padding, an empty text, a number that is none and one that is too long.
INVENTORY = """item_id,item_name,category,hospital_id,supplier_id,quantity_on_hand,reorder_level,safety_stock,unit_cost,last_restocked_date,record_date
ITM-1,"Gauze, ""soft""\nlarge", Care ,HSP-1,SUP-1,5,many,1,2.5,2024-01-01,2024-01-02
ITM-2,"",\\,HSP-1,SUP-1,99999999999,3,,1e2,N/A,01/02/2024
"""


def test_landed_inventory(spark, scratch):
    with open(f"{scratch}/in.csv", "w") as file:
        file.write(INVENTORY)
    profile = ingest_csv(spark, {"inventory": f"{scratch}/in.csv"}, f"{scratch}/out", RunContext())
    landed = spark.read.parquet(f"{scratch}/out/landing/inventory").drop("landed_at")
    assert [(f.name, f.dataType) for f in landed.schema] == [(f.name, f.dataType) for f in INVENTORY_SCHEMA]
    assert sorted(map(tuple, landed.collect())) == [
        ("ITM-1", 'Gauze, "soft"\nlarge', " Care ", "HSP-1", "SUP-1", 5, None, 1, 2.5, "2024-01-01", "2024-01-02"),
        ("ITM-2", None, "\\", "HSP-1", "SUP-1", None, 3, None, 100.0, "N/A", "01/02/2024"),
    ]
    counts = {r["column_name"]: tuple(r)[2:] for r in profile.collect()}
    assert len(counts) == 11 and counts["item_name"] == (2, 1, 1) and counts["hospital_id"] == (2, 2, 1)
    assert spark.read.parquet(f"{scratch}/out/curated/inventory").count() == 2


def test_headings_in_any_order(spark, scratch):
    with open(f"{scratch}/orders.csv", "w") as file:
        file.write("Order Date (DateOrders),Extra/Note,Order Id,Sales\n1/2/2024 5:00,x,7,1.5\n,,seven,\n")
    rows = read_headed_csv(spark, f"{scratch}/orders.csv", PROCUREMENT_SCHEMA)
    assert rows.columns[: len(PROCUREMENT_SCHEMA)] == PROCUREMENT_SCHEMA.names and "extra_note" in rows.columns
    got = rows.select("order_id", "order_date_dateorders", "sales", "extra_note", "customer_city").collect()
    assert [tuple(r) for r in got] == [(7, "1/2/2024 5:00", 1.5, "x", None), (None, None, None, None, None)]
