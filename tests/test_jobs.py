"""Jobs that write: curation with quarantine and audit, KPIs, quality logs; reruns are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carechain.context import RunContext
from carechain.operators import quality
from carechain.plans import catalog, jobs
from carechain.sources.feeds import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_curation_counts_obey_the_audit_law_and_reruns_replace(spark, sf0001, scratch):
    ctx = RunContext(run_date="2025-01-01", job_name="inventory-curation")
    raw = read_table(spark, sf0001, "inventory_feed")
    first = jobs.curate_feed(spark, "inventory", raw, scratch, ctx)
    c = first.counts
    assert c["raw_count"] == raw.count()
    assert c["raw_count"] == c["curated_count"] + c["quarantine_count"] + c["duplicate_count"]
    curated = jobs.read_curated(spark, scratch, "inventory")
    assert curated.count() == c["curated_count"]
    assert set(curated.columns) >= {"record_date", "category", "inventory_id"}
    before = _sorted(curated.drop("etl_load_ts"))
    second = jobs.curate_feed(spark, "inventory", raw, scratch, ctx)
    assert second.counts == c
    assert _sorted(jobs.read_curated(spark, scratch, "inventory").drop("etl_load_ts")) == before
    quarantined = spark.read.parquet(f"{scratch}/quarantine/inventory")
    assert quarantined.count() == c["quarantine_count"]
    audit = spark.read.parquet(f"{scratch}/audit/pipeline_runs")
    assert audit.count() == 2


def test_clean_rerun_empties_the_quarantine(spark, sf0001, scratch):
    ctx = RunContext(run_date="2025-01-01", job_name="inventory-curation")
    raw = read_table(spark, sf0001, "inventory_feed")
    jobs.curate_feed(spark, "inventory", raw, scratch, ctx)
    clean = raw.where(F.col("item_id").isNotNull() & F.col("hospital_id").isNotNull()
                      & (F.coalesce("quantity_on_hand", F.lit(0)) >= 0) & (F.coalesce("unit_cost", F.lit(0.0)) >= 0))
    jobs.curate_feed(spark, "inventory", clean, scratch, ctx)
    assert spark.read.parquet(f"{scratch}/quarantine/inventory/run_date=2025-01-01").count() == 0


def test_audit_counts_query_obeys_the_law(spark, sf0001):
    for r in catalog.run_audit_log(spark, sf0001).collect():
        assert r["raw_count"] == r["curated_count"] + r["quarantine_count"] + r["duplicate_count"]


def test_quality_job_writes_then_fails(spark, sf0001, scratch):
    ctx = RunContext(run_date="2025-01-01")
    inv = catalog.curated_inventory(spark, sf0001)
    written = jobs.quality_job(spark, inv, quality.INVENTORY_RULES, "inventory", scratch, ctx)
    assert written.count() == 8
    bad = [quality.Rule("X", "always fails", "RANGE", "quantity_on_hand", {"max_value": -1})]
    with pytest.raises(quality.QualityGateError):
        jobs.quality_job(spark, inv, bad, "inventory", scratch, RunContext(run_date="2025-01-02"))
    log = spark.read.parquet(f"{scratch}/audit/quality")
    assert log.where("run_date = '2025-01-02'").count() == 1
    assert log.where("run_date = '2025-01-01'").count() == 8


def test_kpi_job_writes_four_tables(spark, sf0001):
    out = {r["kpi_table"]: r["rows"] for r in catalog.kpi_job(spark, sf0001).collect()}
    assert set(out) == {"inventory_kpis", "shipment_kpis", "supplier_kpis", "procurement_kpis"}
    assert all(n > 0 for n in out.values())


def test_feed_presence_reports_a_missing_feed(spark, sf0001, scratch):
    feeds = {"inventory": read_table(spark, sf0001, "inventory_feed"), "shipments": None,
             "procurement": read_table(spark, sf0001, "procurement_feed").limit(0),
             "suppliers": read_table(spark, sf0001, "supplier_feed")}
    got = {r["feed"]: r["status"] for r in quality.feed_presence(spark, feeds).collect()}
    assert got == {"inventory": "OK", "shipments": "MISSING", "procurement": "MISSING", "suppliers": "OK"}
    with pytest.raises(jobs.DailyRunStopped):
        jobs.daily_run(spark, feeds, {}, scratch, RunContext())


def test_daily_run_end_to_end(spark, sf0001, scratch, monkeypatch):
    import datetime as dt

    feeds = {name: read_table(spark, sf0001, table) for name, table in
             (("inventory", "inventory_feed"), ("shipments", "shipment_feed"),
              ("procurement", "procurement_feed"), ("suppliers", "supplier_feed"))}
    masters = {"hospitals": read_table(spark, sf0001, "hospital_feed"),
               "products": read_table(spark, sf0001, "product_feed")}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(jobs, "kpi_job", lambda *a: (_ for _ in ()).throw(OSError("lost")))
        jobs.daily_run(spark, feeds, masters, scratch, RunContext(run_date="2024-12-24"))
    curated = sorted(spark.read.parquet(f"{scratch}/curated/inventory").inputFiles())
    read, reads = jobs.read_curated, []
    monkeypatch.setattr(jobs, "read_curated", lambda *a: reads.append(a[-1]) or read(*a))
    steps = jobs.daily_run(spark, feeds, masters, scratch, RunContext(run_date="2024-12-24"),
                           required_days=(dt.date(2024, 12, 23),))
    assert sorted(spark.read.parquet(f"{scratch}/curated/inventory").inputFiles()) == curated  # not done again
    assert [s["step"] for s in steps] == ["feed_check", "curate_inventory", "curate_shipments", "curate_procurement",
                                          "quality_gate", "kpis", "partition_check", "marts", "model_tests"]
    assert sorted(reads) == ["inventory", "procurement", "shipments"]  # once each, for all steps
    tests = spark.read.parquet(f"{scratch}/audit/model_tests/run_date=2024-12-24")
    assert tests.count() == 34
    summary = spark.read.parquet(f"{scratch}/marts/kpi_operational_summary")
    assert summary.count() == catalog.operational_summary(spark, sf0001).count()
    with pytest.raises(jobs.DailyRunStopped) as stop:
        jobs.daily_run(spark, feeds, masters, scratch, RunContext(run_date="2024-12-24"),
                       required_days=(dt.date(2024, 12, 31),))
    assert [s["step"] for s in stop.value.steps][-1] == "kpis"
