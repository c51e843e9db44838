"""Boundary cases of the business rules, validation and codes, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from carechain.functions import rules
from carechain.functions.codes import facility_code, vendor_code
from carechain.operators.curation import curate_inventory, curate_procurement, curate_shipments
from carechain.operators.kpis import operational_summary, supplier_reliability
from carechain.operators.staging import stage_shipments
from carechain.sources.feeds import INVENTORY_SCHEMA, PROCUREMENT_SCHEMA, SHIPMENT_SCHEMA

LANDED = dt.datetime(2024, 6, 16, 3, 0, 0)


def _with_landed(schema):
    return T.StructType([*schema.fields, T.StructField("landed_at", T.TimestampType())])


def inventory_row(**kw):
    base = dict(item_id="i1", item_name="gauze", category="ppe", hospital_id="h1", supplier_id="SUP-1",
                quantity_on_hand=20, reorder_level=10, safety_stock=5, unit_cost=1.5,
                last_restocked_date="2024-06-01", record_date="2024-06-15", landed_at=LANDED)
    base.update(kw)
    return tuple(base[f.name] for f in _with_landed(INVENTORY_SCHEMA).fields)


def shipment_row(**kw):
    base = {f.name: None for f in SHIPMENT_SCHEMA.fields}
    base.update(id="S1", vendor="ACME", country="Niger", shipment_mode="Air", product_group="ARV",
                po_sent_to_vendor_date="1-Jun-24", scheduled_delivery_date="6/5/2024",
                delivered_to_client_date="2024-06-05", line_item_quantity=10, line_item_value=100.0,
                unit_price=10.0, freight_cost_usd=5.0, first_line_designation="Yes", landed_at=LANDED)
    base.update(kw)
    return tuple(base[f.name] for f in _with_landed(SHIPMENT_SCHEMA).fields)


def procurement_row(**kw):
    base = {f.name: None for f in PROCUREMENT_SCHEMA.fields}
    base.update(order_id=7, order_item_id=1, order_date_dateorders="6/12/2024 22:16", order_status="COMPLETE",
                order_item_quantity=2, order_item_total=100.0, product_price=50.0, product_name="mask",
                category_name="ppe", department_name="Central", customer_state="Texas", shipping_mode="Same Day",
                days_for_shipment_scheduled=3, late_delivery_risk=0, landed_at=LANDED)
    base.update(kw)
    return tuple(base[f.name] for f in _with_landed(PROCUREMENT_SCHEMA).fields)


def test_stock_status_thresholds(spark):
    rows = [inventory_row(item_id=f"i{q}", quantity_on_hand=q) for q in (0, 4, 5, 10, 30, 31)]
    df = curate_inventory(spark.createDataFrame(rows, _with_landed(INVENTORY_SCHEMA)))
    got = {r["quantity_on_hand"]: r["stock_status"] for r in df.collect()}
    assert got == {0: "STOCKOUT", 4: "CRITICAL_LOW", 5: "LOW", 10: "ADEQUATE", 30: "ADEQUATE", 31: "OVERSTOCK"}


def test_null_quantity_is_kept_as_stockout(spark):
    df = curate_inventory(spark.createDataFrame([inventory_row(quantity_on_hand=None)],
                                                _with_landed(INVENTORY_SCHEMA)))
    r = df.collect()[0]
    assert (r["quantity_on_hand"], r["stock_status"], r["restock_urgency_score"]) == (0, "STOCKOUT", 100)
    assert r["is_critical_shortage"] is True


def test_inventory_key_and_first_reason(spark):
    from carechain.operators.curation import inventory_quarantine

    raw = spark.createDataFrame(
        [inventory_row(), inventory_row(item_id=None, quantity_on_hand=-1), inventory_row(unit_cost=-0.5),
         inventory_row(item_id="  ", quantity_on_hand=3)],
        _with_landed(INVENTORY_SCHEMA),
    )
    ids = {r["inventory_id"] for r in curate_inventory(raw).collect()}
    assert "I1-H1-20240615" in ids
    # Blank text is not NULL, so a blank item id passes validation.
    assert "-H1-20240615" in ids
    reasons = sorted(r["quarantine_reason"] for r in inventory_quarantine(raw, "2024-06-16").collect())
    assert reasons == ["INVALID_UNIT_COST", "MISSING_ITEM_ID"]


def test_inventory_choice_rule(spark):
    later = LANDED + dt.timedelta(days=3)
    raw = spark.createDataFrame(
        [inventory_row(quantity_on_hand=8), inventory_row(quantity_on_hand=9, landed_at=later),
         inventory_row(quantity_on_hand=50, last_restocked_date="2024-05-01")],
        _with_landed(INVENTORY_SCHEMA),
    )
    rows = curate_inventory(raw).collect()
    assert len(rows) == 1 and rows[0]["quantity_on_hand"] == 9


def test_shipment_dates_sla_and_performance(spark):
    rows = [
        shipment_row(id="early", delivered_to_client_date="4-Jun-24"),
        shipment_row(id="on_time", delivered_to_client_date="6/5/2024"),
        shipment_row(id="slight", delivered_to_client_date="2024-06-07"),
        shipment_row(id="late", delivered_to_client_date="2024-06-08"),
        shipment_row(id="transit", delivered_to_client_date=None),
        # All three layouts pass validation, including d-MMM-yy scheduled dates.
        shipment_row(id="dmy_sched", scheduled_delivery_date="2-Jun-24", delivered_to_client_date=None),
    ]
    df = curate_shipments(spark.createDataFrame(rows, _with_landed(SHIPMENT_SCHEMA)))
    got = {r["shipment_id"]: (r["delivery_performance"], r["is_sla_met"]) for r in df.collect()}
    assert got["early"] == ("EARLY", True)
    assert got["on_time"] == ("ON_TIME", True)
    assert got["slight"] == ("SLIGHTLY_LATE", False)
    assert got["late"] == ("SIGNIFICANTLY_LATE", False)
    assert got["transit"] == ("IN_TRANSIT", None)
    assert "dmy_sched" in got


def test_shipment_codes_priority_and_flags(spark):
    rows = [
        shipment_row(id="a", vendor="ACME", country="Niger", product_group=" arv ", first_line_designation="True "),
        shipment_row(id="b", vendor="  acme ", country="Nigeria", product_group="ANTM", first_line_designation="TRUE"),
        shipment_row(id="c", vendor="ACME", country=None, product_group="HRDT", first_line_designation=None),
    ]
    df = curate_shipments(spark.createDataFrame(rows, _with_landed(SHIPMENT_SCHEMA)))
    got = {r["shipment_id"]: r for r in df.collect()}
    assert got["a"]["supplier_id"] == "SUP-167839"
    assert got["b"]["supplier_id"] != "SUP-167839"
    assert got["a"]["hospital_id"] == got["b"]["hospital_id"] == "HOSP-NIGE"
    assert got["c"]["hospital_id"] is None
    assert (got["a"]["priority"], got["a"]["sla_threshold_days"]) == ("CRITICAL", 2)
    assert (got["b"]["priority"], got["b"]["sla_threshold_days"]) == ("LOW", 7)
    assert got["c"]["priority"] == "HIGH"
    assert [got[k]["is_critical"] for k in "abc"] == [False, True, False]


def test_vendor_and_facility_codes(spark):
    df = spark.createDataFrame([("ACME", "Côte d'Ivoire"), (None, None)], "v string, c string")
    got = df.select(vendor_code("v").alias("s"), facility_code("c").alias("h")).collect()
    assert (got[0]["s"], got[0]["h"]) == ("SUP-167839", "HOSP-CTED")
    assert (got[1]["s"], got[1]["h"]) == (None, None)


def test_staging_drops_placeholder_and_null_carriers(spark):
    rows = [shipment_row(id="1", shipment_mode=None), shipment_row(id="2", shipment_mode="n/a"),
            shipment_row(id="3", shipment_mode="Air")]
    staged = stage_shipments(curate_shipments(spark.createDataFrame(rows, _with_landed(SHIPMENT_SCHEMA))))
    assert [r["carrier"] for r in staged.collect()] == ["AIR"]


def test_budget_variance_status_and_approval(spark):
    rows = [
        procurement_row(order_id=1, order_item_total=100.0, order_status="closed", shipping_mode="First Class"),
        procurement_row(order_id=2, order_item_total=0.0, order_status="ON_HOLD", shipping_mode="same day"),
        procurement_row(order_id=3, order_item_total=12.3, order_status=" Pending ", late_delivery_risk=None),
    ]
    df = curate_procurement(spark.createDataFrame(rows, _with_landed(PROCUREMENT_SCHEMA)))
    got = {r["purchase_order_id"]: r for r in df.collect()}
    assert (got["PO-1"]["budget_amount"], got["PO-1"]["cost_variance_pct"]) == (105.0, -4.76)
    assert (got["PO-2"]["budget_amount"], got["PO-2"]["cost_variance_pct"]) == (0.0, None)
    assert got["PO-3"]["budget_amount"] == 12.92
    assert [got[k]["po_status"] for k in ("PO-1", "PO-2", "PO-3")] == ["RECEIVED", "DRAFT", "APPROVED"]
    assert [got[k]["approval_level"] for k in ("PO-1", "PO-2")] == ["DIRECTOR", "STANDARD"]
    assert got["PO-3"]["is_sla_met"] is False
    assert got["PO-1"]["hospital_id"] == "HOSP-TEXA"


def test_reliability_score_examples(spark):
    def ship(supplier, delay):
        return (supplier, supplier, dt.date(2024, 6, 1), delay, delay <= 0, 1.0, 2.0)

    df = spark.createDataFrame(
        [ship("A", 0), ship("A", 0), ship("A", 0), ship("A", 4), ship("B", -2), ship("B", -2)],
        "supplier_id string, supplier_name string, actual_delivery_date date, delivery_delay_days int, "
        "is_sla_met boolean, cost_per_unit double, freight_cost double",
    )
    got = {r["supplier_id"]: (r["reliability_score"], r["reliability_tier"])
           for r in supplier_reliability(df, "2024-06-16").collect()}
    assert got == {"A": (79.5, "GOLD"), "B": (106.0, "PLATINUM")}


def test_health_score_with_missing_side(spark):
    inv = spark.createDataFrame(
        [(dt.date(2024, 6, 1), "h1", "ADEQUATE", False, 5, 1.0)] * 19 + [(dt.date(2024, 6, 1), "h1", "STOCKOUT", True, 0, 0.0)]
        + [(dt.date(2024, 6, 2), "h2", "ADEQUATE", False, 5, 1.0)],
        "record_date date, hospital_key string, stock_status string, is_critical_shortage boolean, "
        "quantity_on_hand int, inventory_value double",
    )
    ship = spark.createDataFrame(
        [(dt.date(2024, 6, 1), "h1", dt.date(2024, 6, 3), True, 2, 1.0)] * 9
        + [(dt.date(2024, 6, 1), "h1", dt.date(2024, 6, 3), False, 2, 1.0)],
        "ship_date date, hospital_key string, actual_delivery_date date, is_sla_met boolean, "
        "actual_transit_days int, shipment_cost double",
    )
    got = {(r["kpi_date"], r["hospital_key"]): r["operational_health_score"]
           for r in operational_summary(inv, ship).collect()}
    assert got[(dt.date(2024, 6, 1), "h1")] == 92.0
    assert got[(dt.date(2024, 6, 2), "h2")] == 40.0


def test_lookup_defaults(spark):
    df = spark.createDataFrame([("ARV",), ("XYZ",), (None,)], "g string")
    got = [r[0] for r in df.select(rules.shipment_priority("g")).collect()]
    assert got == ["CRITICAL", "LOW", "LOW"]
    assert spark.range(1).select(rules.sla_days(F.lit("UNKNOWN"))).first()[0] == 5
