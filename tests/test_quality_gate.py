"""Records judged one by one: planted faults, counts that equal the rule run's, and a load that stops."""

from __future__ import annotations

import pytest

from carechain.context import RunContext
from carechain.operators.quality import QualityGateError, Rule, run_rules
from carechain.plans import catalog, jobs

RULES = [
    Rule("R1", "named", "NULL_CHECK", "id"), Rule("R2", "single", "DUPLICATE", "id"),
    Rule("R3", "in range", "RANGE", "units", {"min_value": 0, "max_value": 9}, "WARN"),
    Rule("R4", "known", "ACCEPTED_VALUES", "state", {"values": ["A", None]}), Rule("R5", "fresh", "FRESHNESS", "at"),
    Rule("R6", "off", "NULL_CHECK", "state", is_active=False),
]
#: Made up: one fault or more in all but the first row.
ROWS = [("a", 1, "A", None), ("b", -1, "A", None), ("c", None, "X", None), ("d", 10, None, None), ("d", 2, "A", None),
        (None, 3, "A", None), (None, 11, "B", None)]


def test_planted_faults_are_written_before_the_load_stops(spark, scratch):
    table = spark.createDataFrame(ROWS, "id string, units int, state string, at timestamp")
    ctx, gates = RunContext(run_date="2025-03-01"), {"things": (RULES, "id")}
    with pytest.raises(QualityGateError):
        jobs.quality_gate(spark, {"things": table}, scratch, ctx, gates)
    assert spark.read.parquet(f"{scratch}/audit/quality").where("entity = 'things'").count() == 5
    kept = spark.read.parquet(f"{scratch}/quality_gate/things/run_date=2025-03-01")
    assert kept.count() == 6 and kept.where("is_quarantined = 'true'").count() == 5
    got = jobs.quality_gate(spark, {"things": table}, scratch, ctx, gates, fail_on_error=False)
    assert sorted(((r.record_id, r.rule_id, r.is_quarantined) for r in got.collect()), key=str) == sorted([
        ("b", "R3", False), ("c", "R4", True), ("d", "R2", True), ("d", "R3", True), ("d", "R2", True),
        (None, "R1", True), (None, "R2", True), (None, "R1", True), (None, "R2", True), (None, "R3", True), (None, "R4", True),
    ], key=str)


def test_offenders_equal_the_rule_runs(spark, sf0001):
    offenders = {(r["entity"], r["rule_id"]): r["count"] for r in catalog.quality_gate(spark, sf0001).groupBy("entity", "rule_id").count().collect()}
    expected = {}
    for run in (catalog.inventory_quality_run, catalog.shipment_quality_run, catalog.procurement_quality_run):
        for r in run(spark, sf0001).where("failed_records > 0 and rule_type not in ('DUPLICATE', 'FRESHNESS')").collect():
            expected[r["entity"], r["rule_id"]] = r["failed_records"]
    assert offenders == expected


def test_old_loads_are_not_fresh_by_default(spark):
    old = spark.sql("select timestamp '2024-01-01' as at")
    assert run_rules(old, [RULES[4]], "things", "2025-03-01").first()["status"] == "FAIL"
