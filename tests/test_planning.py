"""Planning tables on small built rows with results worked out by hand, and their laws on whole tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from carechain.operators import planning
from carechain.plans import catalog

DAY = dt.date(2024, 6, 1)
POSITION = ("product_id string, hospital_id string, record_date date, quantity_on_hand int, reorder_level int, "
            "unit_cost double, stock_status string, restock_urgency_score int")


def test_backlog_skips_positions_with_stock_on_its_way(spark):
    positions = spark.createDataFrame([
        ("P1", "H1", DAY, 2, 10, 1.25, "LOW", 50), ("P1", "H2", DAY, 0, 10, 0.335, "STOCKOUT", 100),
        ("P1", "H3", DAY, 10, 10, 1.0, "ADEQUATE", 10), ("P2", "H1", DAY, 1, 3, 1.0, "LOW", 50)], POSITION)
    ship = spark.createDataFrame([("s1 ", None), ("s2", DAY), ("s3", None)], "shipment_id string, actual_delivery_date date")
    consignments = spark.createDataFrame(
        [(1, "s1", " p1", "h1", 5), (1, "s1", " p1", "h1", 5), (2, "s2", "P2", "H1", 5), (3, "s3", "P1", None, None),
         (4, None, "P2", "H1", 5), (5, "s3", None, "H2", 5)],
        "consignment_id long, shipment_id string, item_id string, hospital_id string, quantity_allocated int")
    got = planning.reorder_backlog(positions, planning.inbound_consignments(ship, consignments)).collect()
    assert sorted((r[0], r[1], *r[5:]) for r in got) == [("P1", "H2", 10, 3.35, 2), ("P2", "H1", 2, 2.0, 0)]


def test_budget_variance_uses_the_latest_revision(spark):
    spend = spark.createDataFrame([("PO-1", 110.0), ("PO-2", 120.0), ("PO-3", 10.0), ("PO-4", 10.0), ("PO-5", 95.0), ("PO-6", 220.01)],
                                  "purchase_order_id string, total_value double")
    budgets = spark.createDataFrame(
        [(1, 1, 50.0), (1, 2, 100.0), (2, 1, 100.0), (2, 1, 100.0), (3, 1, 10.0), (3, 2, None), (5, 1, 100.0), (6, 1, 200.0), (9, 1, 1.0)],
        "order_id long, revision int, approved_budget double")
    got = {r[0]: tuple(r[2:]) for r in planning.order_budget_variance(spend, budgets).collect()}
    assert got == {"PO-1": (2, 100.0, 10.0, "OFF_TARGET"), "PO-2": (1, 100.0, 20.0, "ALERT"),
                   "PO-3": (2, None, None, "NO_BUDGET"), "PO-4": (None, None, None, "NO_BUDGET"),
                   "PO-5": (1, 100.0, -5.0, "ON_TARGET"), "PO-6": (1, 200.0, 10.01, "ALERT")}


def _transfers_by_hand(rows):
    needs, gives, out = defaultdict(list), defaultdict(list), set()
    for r in rows:
        if r["quantity_on_hand"] < r["reorder_level"]:
            n = r["reorder_level"] - r["quantity_on_hand"]
            needs[r["product_id"]].append((-r["restock_urgency_score"], -n, r["hospital_id"]))
        elif r["stock_status"] == "OVERSTOCK":
            s = min(r["quantity_on_hand"] - 3 * r["reorder_level"], r["quantity_on_hand"])
            gives[r["product_id"]].append((-s, r["hospital_id"]))
    for product in needs:
        left = {h: -n for _, n, h in needs[product]}
        for s, giver in sorted(gives[product]):
            rest = -s
            for _, n, h in sorted(needs[product]):
                units = min(rest, left[h])
                if units > 0:
                    out.add((product, giver, h, units, -n, -s))
                    rest, left[h] = rest - units, left[h] - units
    return out


def test_transfers_match_a_step_by_step_plan(spark, sf0001):
    built = spark.createDataFrame([
        ("P", "A", DAY, 0, 5, 1.0, "STOCKOUT", 100), ("P", "B", DAY, 2, 9, 1.0, "LOW", 50),
        ("P", "C", DAY, 35, 10, 1.0, "OVERSTOCK", 10), ("P", "D", DAY, 33, 10, 1.0, "OVERSTOCK", 10),
        ("Q", "A", DAY, 99, 10, 1.0, "OVERSTOCK", 10), ("R", "A", DAY, 0, 10, 1.0, "STOCKOUT", 100)], POSITION)
    assert {tuple(r) for r in planning.stock_transfers(built).collect()} == {
        ("P", "C", "A", 5, 5, 5), ("P", "D", "B", 3, 7, 3)}
    positions = catalog._positions(spark, sf0001).collect()
    got = [tuple(r) for r in catalog.stock_transfer_plan(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == _transfers_by_hand(positions)


def test_calendar_counts_every_dated_row(spark, sf0001):
    rows = {r["full_date"]: r for r in catalog.calendar_activity(spark, sf0001).collect()}
    assert len(rows) == 9131
    first = rows[dt.date(2021, 1, 1)]
    assert (first["week_of_year"], first["day_of_week"], first["day_name"], first["is_weekend"]) == (53, 5, "Friday", False)
    assert sum(r["snapshot_count"] for r in rows.values()) == catalog.stage_inventory(spark, sf0001).count()
    assert sum(r["order_count"] for r in rows.values()) == catalog.stage_procurement(spark, sf0001).count()


def test_freight_cost_counts_every_shipment_and_prices_known_ones(spark, sf0001):
    rows = catalog.carrier_cost_per_kg(spark, sf0001).collect()
    assert sum(r["shipments"] for r in rows) == catalog.curated_shipments(spark, sf0001).count()
    assert any(r["priced_shipments"] for r in rows)
    for r in rows:
        assert r["priced_shipments"] <= r["shipments"]
        if r["priced_shipments"]:
            assert abs(r["cost_per_kg"] * r["total_weight_kg"] - r["total_freight_usd"]) < 1e-6 * (1 + r["total_freight_usd"])
        else:
            assert (r["cost_per_kg"], r["total_weight_kg"], r["total_freight_usd"]) == (None, 0.0, 0.0)


def test_replenishment_equals_a_day_by_day_sum(spark):
    """Made-up issues with gaps, returns, repeated rows, junk dates and days outside the window."""
    pick = random.Random(5)
    days = [DAY - dt.timedelta(days=n) for n in range(-3, 40)]
    issues = [(n, pick.choice([" p1", "P2", "P3", None]), pick.choice(["h1 ", "H2"]), pick.choice([-9, 3, 8, None]),
               pick.choice([f"{pick.choice(days):%Y-%m-%d}", f"{pick.choice(days):%m/%d/%Y}", "N/A"])) for n in range(300)]
    issues += issues[:40]
    positions = [("P1", "H1", DAY, 4, 2), ("P1", "H2", DAY - dt.timedelta(days=9), 900, 5), ("P2", "H1", DAY, 0, 0), ("P9", "H1", DAY, 3, 4)]
    ship = [("s1", DAY, 10), ("s2", DAY, 20), ("s3", None, None), ("s4", DAY, None)]
    sent = [(1, "s1 ", "P1", "H1", 7), (1, "s1 ", "P1", "H1", 7), (2, "s1", "p1", "H2", 7), (3, "s2", "P1", None, 1), (4, "s3", "P2", "h1", 6),
            (5, "s3", "P2", "H1", None), (6, "s2", "P2", "H1", 3)]
    got = planning.replenishment_plan(
        spark.createDataFrame(positions, "product_id string, hospital_id string, record_date date, quantity_on_hand int, safety_stock int"),
        spark.createDataFrame(issues, "issue_id long, item_id string, hospital_id string, quantity_issued int, issue_date string"),
        spark.createDataFrame(ship, "shipment_id string, actual_delivery_date date, actual_transit_days int"),
        spark.createDataFrame(sent, "consignment_id long, shipment_id string, item_id string, hospital_id string, quantity_allocated int"), 10)
    lead, inbound = {"P1": 15.0, "P2": 20.0, "P9": 15.0}, {("P2", "H1"): 6}
    expected = []
    for product, hospital, date, on_hand, safety in positions:
        window = {f"{date - dt.timedelta(days=n):{form}}" for n in range(10) for form in ("%Y-%m-%d", "%m/%d/%Y")}
        drawn = sum(q or 0 for _, p, h, q, d in dict.fromkeys(issues) if d in window and h.strip().upper() == hospital and (p or "").strip().upper() == product)
        daily = max(drawn, 0) / 10
        point, coming = daily * lead[product] + safety, inbound.get((product, hospital), 0)
        expected.append((product, hospital, date, on_hand, safety, max(drawn, 0), daily, on_hand / daily if daily else None, lead[product], point,
                         coming, max(point - on_hand - coming, 0.0)))
    assert sorted(map(tuple, got.collect())) == expected


def test_replenishment_covers_every_position(spark, sf0001):
    plan = catalog.replenishment_plan(spark, sf0001)
    assert plan.count() == catalog.latest_stock_position(spark, sf0001).count()
    assert plan.where("issued_units > 0").count() > 0 and plan.where("order_units < 0 or order_units is null").count() == 0
