"""Consumption analyses against plain loops over small tables made for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carechain.operators import consumption
from carechain.plans import catalog

DAY = dt.date(2024, 6, 30)


def test_value_and_classes_equal_a_plain_loop(spark):
    pick = random.Random(8)
    days = [DAY - dt.timedelta(days=n) for n in range(60)]
    stock = {(f"P{pick.randrange(40)}", pick.choice(["H1", "H2"]), pick.choice(days)): pick.choice([0.5, 3.0, 250.0, float("nan"), float("inf")]) for _ in range(300)}
    issues = [(n, pick.choice([f" p{pick.randrange(42)}", f"P{pick.randrange(40)}", None]), pick.choice(["h1 ", "H2", None]), pick.choice([-4, 1, 7, 90, None]),
               pick.choice([f"{pick.choice(days):%Y-%m-%d}", f"{pick.choice(days):%m/%d/%Y}", "N/A"])) for n in range(900)]
    first = days[50]
    units, value = {}, {}
    for _, product, hospital, quantity, text in issues:
        day = next((d for d in days if text in (f"{d:%Y-%m-%d}", f"{d:%m/%d/%Y}")), None)
        if product and hospital and day and day >= first:
            product, hospital = product.strip().upper(), hospital.strip().upper()
            costs = [(d, c) for (p, h, d), c in stock.items() if (p, h) == (product, hospital) and d <= day]
            cost = max(costs, default=(None, 0.0), key=lambda x: x[0])[1]
            units[product] = units.get(product, 0) + (quantity or 0)
            value[product] = value.get(product, 0.0) + ((quantity or 0) * cost if 0 <= cost < float("inf") else 0.0)
    used = consumption.issued_value(
        spark.createDataFrame(issues + issues[:50], "issue_id long, item_id string, hospital_id string, quantity_issued int, issue_date string"),
        spark.createDataFrame([(*k, c) for k, c in stock.items()], "product_id string, hospital_id string, record_date date, unit_cost double"), first, DAY)
    products = spark.createDataFrame([("P1", True), ("P2", False), ("P3", None)], "product_id string, is_critical boolean")
    got = {r.product_id: r for r in consumption.abc_classes(used, products).collect()}
    assert {p: r.issued_units for p, r in got.items()} == units and got["P1"].is_critical and got["P4"].is_critical is None
    total, above = sum(max(v, 0) for v in value.values()), 0.0
    for product in sorted(value, key=lambda p: (-round(value[p], 6), p)):
        row, share = got[product], 100 * above / total
        assert row.issued_value == pytest.approx(value[product]) and row.share_above_pct == pytest.approx(share)
        assert row.stock_class == ("A" if share < 80 else "B" if share < 95 else "C")
        above += max(value[product], 0)
    assert {r.stock_class for r in got.values()} == {"A", "B", "C"}


def test_nothing_used_has_no_share(spark):
    used = spark.createDataFrame([("P1", -3, -6.0), ("P2", 0, 0.0)], "product_id string, issued_units long, issued_value double")
    rows = consumption.abc_classes(used, spark.createDataFrame([], "product_id string, is_critical boolean")).collect()
    assert {(r.share_above_pct, r.stock_class) for r in rows} == {(None, "C")}


def test_outage_of_a_supplier(spark):
    positions = [("P1", "H1", DAY, 0, "S1"), ("P1", "H2", DAY, 50, None), ("P2", "H1", DAY, 10, "S1"), ("P2", "H2", DAY, 10, "S2"), ("P3", "H2", DAY, 5, "S2"),
                 ("P4", "H1", DAY, 5, "S3"), ("P5", "H1", DAY, 5, None)]
    issues = [(1, "P2", "H1", 30, f"{DAY}"), (2, "P2", "H2", 10, f"{DAY}"), (3, "P5", "H1", 99, f"{DAY}")]
    products = spark.createDataFrame([("P1", True), ("P2", True), ("P3", False), ("P5", True)], "product_id string, is_critical boolean")
    suppliers = spark.createDataFrame([("S1", "OLD", "LOW", False), ("S1", "NEW", "HIGH", True), ("S2", "TWO", None, True)],
                                      "supplier_id string, supplier_name string, reliability_tier string, is_current boolean")
    got = consumption.supplier_outage_impact(
        spark.createDataFrame(positions, "product_id string, hospital_id string, record_date date, quantity_on_hand int, supplier_id string"),
        spark.createDataFrame(issues, "issue_id long, item_id string, hospital_id string, quantity_issued int, issue_date string"), products, suppliers)
    assert sorted(map(tuple, got.collect())) == [
        ("S1", "NEW", "HIGH", 2, 1, 2, 1, 1, ["P1"]), ("S2", "TWO", None, 2, 1, 0, 0, 1, []), ("S3", None, None, 1, 1, 0, 0, 1, [])
    ]


def test_queries_cover_their_tables(spark, sf0001):
    impact = catalog.supplier_outage_impact(spark, sf0001).collect()
    classes = catalog.abc_stock_classes(spark, sf0001).collect()
    assert impact and len({r.supplier_id for r in impact}) == len(impact)
    assert classes and len({r.product_id for r in classes}) == len(classes) and any(r.stock_class == "A" for r in classes)
