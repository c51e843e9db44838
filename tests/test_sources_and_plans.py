"""Feed readers, conforming, and plan properties that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from carechain.operators.curation import conform, curate_inventory, curate_procurement
from carechain.plans import catalog
from carechain.sources.feeds import INVENTORY_SCHEMA, normalize_header, read_feed_csv, read_inferred_csv


def test_fixed_schema_csv_binds_by_position_and_nulls_bad_numbers(spark, scratch):
    path = f"{scratch}/inventory.csv"
    with open(path, "w") as f:
        # Made-up rows for the test: header names differ from the schema, one quantity is not a number.
        f.write("ITEM,NAME,CAT,HOSP,SUP,QTY,REORDER,SAFETY,COST,RESTOCKED,DATE\n")
        f.write("i1,gauze,ppe,h1,s1,12,10,5,1.5,2024-06-01,2024-06-15\n")
        f.write("i2,mask,ppe,h1,s1,twelve,10,5,1.5,2024-06-01,06/15/2024\n")
    raw = read_feed_csv(spark, path, INVENTORY_SCHEMA)
    assert raw.columns == [f.name for f in INVENTORY_SCHEMA.fields] + ["landed_at"]
    rows = {r["item_id"]: r["quantity_on_hand"] for r in raw.collect()}
    assert rows == {"i1": 12, "i2": None}
    assert raw.where("landed_at is null").count() == 0
    curated = curate_inventory(raw).collect()
    assert {r["inventory_id"] for r in curated} == {"I1-H1-20240615", "I2-H1-20240615"}


def test_inferred_csv_normalises_headers(spark, scratch):
    assert normalize_header("Order Date (DateOrders)") == "order_date_dateorders"
    assert normalize_header("Customer City/Town") == "customer_city_town"
    path = f"{scratch}/orders.csv"
    with open(path, "w") as f:
        f.write("Order Id,Order Item Id,Order Date (DateOrders),Order Status,Order Item Quantity,Order Item Total,"
                "Product Price,Product Name,Category Name,Department Name,Customer State,Shipping Mode,"
                "Days for shipment (scheduled),Late_delivery_risk\n")
        f.write("7,1,6/12/2024 22:16,COMPLETE,2,100.0,50.0,mask,ppe,Central,Texas,Same Day,3,0\n")
    raw = read_inferred_csv(spark, path)
    assert "days_for_shipment_scheduled" in raw.columns
    assert "landed_at" in raw.columns
    feed = raw
    for c in ("shipping_date_dateorders",):
        feed = feed.withColumn(c, F.lit(None).cast("string"))
    row = curate_procurement(feed).collect()[0]
    assert (row["purchase_order_id"], row["po_status"], row["approval_level"]) == ("PO-7", "RECEIVED", "EXECUTIVE")


def test_conform_ignores_absent_columns(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id int, vendor string, extra string")
    out = conform(df, rename={"id": "shipment_id", "vendor": "supplier_name", "missing": "m"},
                  drop=["extra", "also_missing"])
    assert out.columns == ["shipment_id", "supplier_name"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_any_plan(spark, sf0001):
    names = [n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))
             and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__
             and n not in {"kpi_job", "daily_run", "custom_rule_run"}]
    assert len(names) > 60
    for n in names:
        plan = _plan(getattr(catalog, n)(spark, sf0001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, n
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, n


def test_dedupe_limits_rows_before_the_shuffle(spark, sf0001):
    plan = _plan(catalog.curated_inventory(spark, sf0001))
    partial = plan.find("WindowGroupLimit")
    exchange = plan.find("Exchange hashpartitioning(inventory_id")
    # The plan string lists the root first: the final limit, the exchange, then the partial limit below it.
    assert plan.count("WindowGroupLimit") == 2 and partial < exchange < plan.rfind("WindowGroupLimit")


def test_report_day_filter_runs_before_the_dedupe_shuffle(spark, sf0001):
    plan = _plan(catalog.top_urgent_skus(spark, sf0001))
    exchange = plan.find("Exchange hashpartitioning(inventory_id")
    assert exchange > 0
    assert "scalar-subquery" in plan[exchange:] or "Subquery" in plan[exchange:]
