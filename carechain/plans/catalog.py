"""Named queries over a folder of feed tables.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
table per feed (``inventory_feed.parquet``, ``shipment_feed.parquet``, ...), and
returns a lazy DataFrame over the whole tables.  Parameters that a dashboard or
job would pass (run date, report month, principal) have the defaults the
daily run uses and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carechain.context import RunContext, prepare_session, utc_now, work_dir
from carechain.functions.codes import std_upper
from carechain.functions.dates import INVENTORY_DATE_FORMATS, parse_date
from carechain.operators import audits, consumption, kpis, names, planning, quality, reports
from carechain.operators.curation import (
    INVENTORY_JOB,
    PROCUREMENT_JOB,
    SHIPMENT_JOB,
    curate_inventory as _curate_inventory,
    curate_procurement as _curate_procurement,
    curate_shipments as _curate_shipments,
    inventory_quarantine as _inventory_quarantine,
    procurement_quarantine as _procurement_quarantine,
    shipment_quarantine as _shipment_quarantine,
)
from carechain.operators.dimensions import (
    date_dimension,
    hospital_dimension,
    product_dimension,
    supplier_dimension,
    supplier_history,
)
from carechain.operators.facts import load_inventory_fact, load_shipment_fact, procurement_fact
from carechain.operators.staging import (
    stage_inventory as _stage_inventory,
    stage_procurement as _stage_procurement,
    stage_shipments as _stage_shipments,
    stage_suppliers as _stage_suppliers,
)
from carechain.operators.validation import inventory_checks, procurement_checks, shipment_checks, tag
from carechain.sources.feeds import FEED_TABLES, read_table
from carechain.sources.sinks import append_run

RUN = RunContext()


def _ctx(job: str, ctx: RunContext | None) -> RunContext:
    return ctx or RunContext().for_job(job)


def _feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base, name)


# ----------------------------------------------------------------------------- curation and quarantine

def curated_inventory(spark, base_dir, ctx=None) -> DataFrame:
    return _curate_inventory(_feed(spark, base_dir, "inventory_feed"), _ctx(INVENTORY_JOB, ctx))


def curated_shipments(spark, base_dir, ctx=None) -> DataFrame:
    return _curate_shipments(_feed(spark, base_dir, "shipment_feed"), _ctx(SHIPMENT_JOB, ctx))


def curated_procurement(spark, base_dir, ctx=None) -> DataFrame:
    return _curate_procurement(_feed(spark, base_dir, "procurement_feed"), _ctx(PROCUREMENT_JOB, ctx))


def inventory_quarantine(spark, base_dir, run_date: str = RUN.run_date) -> DataFrame:
    return _inventory_quarantine(_feed(spark, base_dir, "inventory_feed"), run_date)


def shipment_quarantine(spark, base_dir, run_date: str = RUN.run_date) -> DataFrame:
    return _shipment_quarantine(_feed(spark, base_dir, "shipment_feed"), run_date)


def procurement_quarantine(spark, base_dir, run_date: str = RUN.run_date) -> DataFrame:
    return _procurement_quarantine(_feed(spark, base_dir, "procurement_feed"), run_date)


def _inventory_key():
    return F.concat_ws(
        "-", std_upper("item_id"), std_upper("hospital_id"),
        F.date_format(parse_date("record_date", INVENTORY_DATE_FORMATS), "yyyyMMdd"),
    )


def run_audit_log(spark, base_dir, run_date: str = RUN.run_date, job_name: str | None = None, root: str | None = None) -> DataFrame:
    """Raw, curated, rejected and duplicate counts of the three curations (one aggregate each).

    The rows are appended to the ``run_date`` folder of the audit table below ``root``, by default in a folder of the
    run's own; a rerun adds its rows to them.  Returns the rows of this run.  Each carries ``job_name``, by default that
    of its curation.
    """
    created = utc_now().isoformat(timespec="seconds")
    parts = [
        audits.audit_counts(tag(_feed(spark, base_dir, "inventory_feed"), inventory_checks()), _inventory_key(),
                            "inventory", job_name or INVENTORY_JOB, run_date, created),
        audits.audit_counts(tag(_feed(spark, base_dir, "shipment_feed"), shipment_checks()), F.col("id"),
                            "shipments", job_name or SHIPMENT_JOB, run_date, created),
        audits.audit_counts(tag(_feed(spark, base_dir, "procurement_feed"), procurement_checks()),
                            F.col("order_id"), "procurement", job_name or PROCUREMENT_JOB, run_date, created),
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).collect()  # three rows
    rows = spark.createDataFrame(counts, parts[0].schema)
    append_run(rows, f"{root or work_dir(spark, 'audit')}/pipeline_runs", run_date)
    return rows


def quarantine_summary(spark, base_dir) -> DataFrame:
    return audits.quarantine_summary(
        {
            "inventory": tag(_feed(spark, base_dir, "inventory_feed"), inventory_checks()),
            "shipments": tag(_feed(spark, base_dir, "shipment_feed"), shipment_checks()),
            "procurement": tag(_feed(spark, base_dir, "procurement_feed"), procurement_checks()),
        }
    )


# ----------------------------------------------------------------------------- staging and dimensions

def stage_inventory(spark, base_dir) -> DataFrame:
    return _stage_inventory(curated_inventory(spark, base_dir))


def stage_shipments(spark, base_dir) -> DataFrame:
    return _stage_shipments(curated_shipments(spark, base_dir))


def stage_procurement(spark, base_dir) -> DataFrame:
    return _stage_procurement(curated_procurement(spark, base_dir))


def stage_suppliers(spark, base_dir) -> DataFrame:
    return _stage_suppliers(_feed(spark, base_dir, "supplier_feed"))


def supplier_snapshot(spark, base_dir) -> DataFrame:
    return supplier_history(stage_suppliers(spark, base_dir))


def dim_supplier(spark, base_dir) -> DataFrame:
    return supplier_dimension(supplier_snapshot(spark, base_dir))


def dim_hospital(spark, base_dir) -> DataFrame:
    return hospital_dimension(_feed(spark, base_dir, "hospital_feed"))


def dim_product(spark, base_dir) -> DataFrame:
    return product_dimension(_feed(spark, base_dir, "product_feed"))


def supplier_tier_changes(spark, base_dir) -> DataFrame:
    return reports.supplier_tier_changes(supplier_snapshot(spark, base_dir))


def _dims(spark, base_dir) -> dict:
    """The three dimensions, each built once and cut from its lineage.

    ``checkpoint`` writes them to the session's checkpoint folder, so every
    fact lookup in the same query reads the stored rows instead of rebuilding
    the dimension, and a lost executor does not force a rebuild either.
    """
    work_dir(spark, "dims")
    return {
        "hospital": dim_hospital(spark, base_dir).checkpoint(eager=True),
        "product": dim_product(spark, base_dir).checkpoint(eager=True),
        "supplier": dim_supplier(spark, base_dir).checkpoint(eager=True),
    }


# ----------------------------------------------------------------------------- facts

def load_fact_inventory(spark, base_dir, lookback_days: int = 0, ctx=None, dims=None) -> DataFrame:
    raw = _feed(spark, base_dir, "inventory_feed")
    return load_inventory_fact(raw, dims or _dims(spark, base_dir), _ctx(INVENTORY_JOB, ctx), lookback_days)


def load_fact_shipments(spark, base_dir, lookback_days: int = 0, ctx=None, dims=None) -> DataFrame:
    raw = _feed(spark, base_dir, "shipment_feed")
    return load_shipment_fact(raw, dims or _dims(spark, base_dir), _ctx(SHIPMENT_JOB, ctx), lookback_days)


def warehouse_load(spark, base_dir, root: str | None = None, lookback_days: int = 0, ctx=None) -> DataFrame:
    """What did each landing day add to the kept facts, replace or fail to get in?

    Brings the warehouse below ``root`` up to date first; a fresh folder is filled from the first landing day on.
    """
    from carechain.plans.warehouse import load_warehouse

    feeds = {name: _feed(spark, base_dir, table) for name, table in FEED_TABLES.items()}
    root = root or work_dir(spark, "warehouse")
    return load_warehouse(spark, feeds, feeds, stage_procurement(spark, base_dir), root, _ctx("warehouse-load", ctx), lookback_days)


def _facts(spark, base_dir):
    dims = _dims(spark, base_dir)
    return (load_fact_inventory(spark, base_dir, dims=dims), load_fact_shipments(spark, base_dir, dims=dims), dims)


def fact_procurement(spark, base_dir) -> DataFrame:
    d = _dims(spark, base_dir)
    return procurement_fact(stage_procurement(spark, base_dir), d["hospital"], d["product"], d["supplier"])


def inventory_supplier_as_of(spark, base_dir) -> DataFrame:
    return audits.inventory_supplier_as_of(stage_inventory(spark, base_dir), dim_supplier(spark, base_dir))


def late_rows_lost(spark, base_dir) -> DataFrame:
    raw = _feed(spark, base_dir, "inventory_feed")
    raw_keys = raw.select(_inventory_key().alias("inventory_id"), "landed_at")
    return audits.late_rows_lost(stage_inventory(spark, base_dir), load_fact_inventory(spark, base_dir), raw_keys)


def product_name_links(spark, base_dir, min_similarity: float = 0.6) -> DataFrame:
    """Which catalogue product is meant by a shipped or ordered product name that the catalogue lacks?"""
    staged = stage_shipments(spark, base_dir).select("product_name").unionAll(stage_procurement(spark, base_dir).select("product_name"))
    products = dim_product(spark, base_dir).select("product_id", "product_name")
    counts = staged.where("product_name is not null").groupBy("product_name").agg(F.count("*").alias("row_count"))
    missing = counts.join(products, "product_name", "left_anti")
    linked = names.link_names(missing, products, min_similarity)
    return missing.join(linked, "product_name").select("product_name", "row_count", "product_id", "matched_name", "similarity")


def order_spend_rollup(spark, base_dir) -> DataFrame:
    return audits.order_spend_rollup(_feed(spark, base_dir, "procurement_feed"))


# ----------------------------------------------------------------------------- KPIs

def inventory_kpis(spark, base_dir, run_date: str = RUN.run_date) -> DataFrame:
    return kpis.inventory_kpis(curated_inventory(spark, base_dir), run_date)


def shipment_kpis(spark, base_dir, run_date: str = RUN.run_date) -> DataFrame:
    return kpis.shipment_kpis(curated_shipments(spark, base_dir), run_date)


def supplier_reliability(spark, base_dir, run_date: str = RUN.run_date) -> DataFrame:
    return kpis.supplier_reliability(curated_shipments(spark, base_dir), run_date)


def procurement_kpis(spark, base_dir, run_date: str = RUN.run_date) -> DataFrame:
    return kpis.procurement_kpis(curated_procurement(spark, base_dir), run_date)


def daily_inventory_summary(spark, base_dir) -> DataFrame:
    return kpis.daily_inventory_summary(load_fact_inventory(spark, base_dir))


def daily_shipment_summary(spark, base_dir) -> DataFrame:
    return kpis.daily_shipment_summary(load_fact_shipments(spark, base_dir))


def operational_summary(spark, base_dir) -> DataFrame:
    fi, fs, _ = _facts(spark, base_dir)
    return kpis.operational_summary(fi, fs)


def inventory_turnover(spark, base_dir) -> DataFrame:
    return kpis.inventory_turnover(curated_inventory(spark, base_dir), _feed(spark, base_dir, "category_cogs"))


def kpi_scorecard(spark, base_dir) -> DataFrame:
    ship = curated_shipments(spark, base_dir)
    return kpis.kpi_scorecard(
        curated_inventory(spark, base_dir), ship, kpis.supplier_reliability(ship, RUN.run_date),
        curated_procurement(spark, base_dir), operational_summary(spark, base_dir),
    )


def sla_by_segment(spark, base_dir) -> DataFrame:
    return kpis.sla_by_segment(curated_shipments(spark, base_dir))


def delayed_trend(spark, base_dir) -> DataFrame:
    return kpis.delayed_trend(curated_shipments(spark, base_dir))


def life_critical_shortages(spark, base_dir) -> DataFrame:
    return kpis.life_critical_shortages(curated_inventory(spark, base_dir), dim_product(spark, base_dir))


# ----------------------------------------------------------------------------- quality

def inventory_quality_run(spark, base_dir, ctx=None) -> DataFrame:
    ctx = ctx or RUN
    return quality.run_rules(curated_inventory(spark, base_dir, ctx), quality.INVENTORY_RULES, "inventory",
                             ctx.run_date, ctx.as_of)


def shipment_quality_run(spark, base_dir, ctx=None) -> DataFrame:
    ctx = ctx or RUN
    return quality.run_rules(curated_shipments(spark, base_dir, ctx), quality.SHIPMENT_RULES, "shipments",
                             ctx.run_date, ctx.as_of)


def procurement_quality_run(spark, base_dir, ctx=None) -> DataFrame:
    ctx = ctx or RUN
    return quality.run_rules(curated_procurement(spark, base_dir, ctx), quality.PROCUREMENT_RULES, "procurement",
                             ctx.run_date, ctx.as_of)


def quality_gate(spark, base_dir, root: str | None = None, ctx=None, fail_on_error: bool = False) -> DataFrame:
    """Which curated records break which quality rules, and which of them may not be loaded?

    Results and quarantined records are written below ``root``, by default a fresh folder.  With ``fail_on_error`` a
    broken ERROR rule then raises ``QualityGateError``, as it does in a load.
    """
    from carechain.plans import jobs

    root = root or work_dir(spark, "quality-gate")
    tables = {"inventory": curated_inventory, "shipments": curated_shipments, "procurement": curated_procurement}
    curated = {}
    for entity, curate in tables.items():  # stored, as a load finds them, because the gate reads them twice
        curate(spark, base_dir, ctx=ctx).write.mode("overwrite").parquet(f"{root}/curated/{entity}")
        curated[entity] = spark.read.parquet(f"{root}/curated/{entity}")
    return jobs.quality_gate(spark, curated, root, ctx or RunContext(), fail_on_error=fail_on_error)


def custom_rule_run(spark, base_dir, table: DataFrame | None = None, rules=None, entity: str = "inventory",
                    ctx=None) -> DataFrame:
    """Caller-supplied rules on any table; by default the inventory rules on curated inventory."""
    ctx = ctx or RUN
    df = table if table is not None else curated_inventory(spark, base_dir, ctx)
    return quality.run_rules(df, list(quality.INVENTORY_RULES if rules is None else rules), entity, ctx.run_date, ctx.as_of)


def model_tests(spark, base_dir, as_of_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The declared tests; both facts are stored once by ``checkpoint`` and read by every test that uses them."""
    fi, fs, dims = _facts(spark, base_dir)
    fi, fs = fi.checkpoint(eager=True), fs.checkpoint(eager=True)
    return quality.model_tests(
        stage_inventory(spark, base_dir), stage_shipments(spark, base_dir), stage_procurement(spark, base_dir),
        fi, fs, kpis.operational_summary(fi, fs), dims["hospital"], as_of_date,
    )


def source_freshness(spark, base_dir, as_of: dt.datetime = dt.datetime(2025, 1, 2)) -> DataFrame:
    feeds = {
        "inventory": _feed(spark, base_dir, "inventory_feed"),
        "shipments": _feed(spark, base_dir, "shipment_feed"),
        "procurement": _feed(spark, base_dir, "procurement_feed"),
    }
    return quality.source_freshness(feeds, as_of)


def duplicate_key_report(spark, base_dir) -> DataFrame:
    fi, fs, _ = _facts(spark, base_dir)
    parts = [
        quality.duplicate_keys(stage_inventory(spark, base_dir), "inventory_id", "stg_inventory"),
        quality.duplicate_keys(stage_shipments(spark, base_dir), "shipment_id", "stg_shipments"),
        quality.duplicate_keys(stage_procurement(spark, base_dir), "purchase_order_id", "stg_procurement"),
        quality.duplicate_keys(fi, "inventory_id", "fact_inventory"),
        quality.duplicate_keys(fs, "shipment_id", "fact_shipments"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_report(spark, base_dir) -> DataFrame:
    return quality.orphans(stage_inventory(spark, base_dir), "hospital_id", dim_hospital(spark, base_dir),
                           "hospital_id")


def supplier_code_collisions(spark, base_dir) -> DataFrame:
    return audits.supplier_code_collisions(_feed(spark, base_dir, "shipment_feed"),
                                           _feed(spark, base_dir, "procurement_feed"))


def facility_code_collisions(spark, base_dir) -> DataFrame:
    return audits.facility_code_collisions(_feed(spark, base_dir, "shipment_feed"),
                                           _feed(spark, base_dir, "procurement_feed"))


def _table_or_none(spark, base_dir, name):
    try:
        return _feed(spark, base_dir, name)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def feed_presence_check(spark, base_dir) -> DataFrame:
    feeds = {
        "inventory": _table_or_none(spark, base_dir, "inventory_feed"),
        "shipments": _table_or_none(spark, base_dir, "shipment_feed"),
        "procurement": _table_or_none(spark, base_dir, "procurement_feed"),
        "suppliers": _table_or_none(spark, base_dir, "supplier_feed"),
    }
    return quality.feed_presence(spark, feeds)


def partition_presence_check(spark, base_dir, start: dt.date = dt.date(2023, 1, 1),
                             end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return quality.missing_days(spark, curated_inventory(spark, base_dir), start, end)


# ----------------------------------------------------------------------------- reports

def executive_cards(spark, base_dir, month: str = "2024-12", region: str | None = None) -> DataFrame:
    fi, fs, dims = _facts(spark, base_dir)
    return reports.executive_cards(fi, fs, dims["hospital"], month, region)


def monthly_trend(spark, base_dir, as_of: dt.date = dt.date(2024, 12, 31), months: int = 6) -> DataFrame:
    return reports.monthly_trend(spark, curated_inventory(spark, base_dir), curated_shipments(spark, base_dir),
                                 as_of, months)


def _latest_day(spark, base_dir):
    from carechain.operators.curation import latest_record_date

    return latest_record_date(_feed(spark, base_dir, "inventory_feed"))


def value_by_category(spark, base_dir, as_of_date: dt.date | None = None) -> DataFrame:
    day = as_of_date or _latest_day(spark, base_dir)
    return reports.value_by_category(curated_inventory(spark, base_dir), day)


def tier_distribution(spark, base_dir) -> DataFrame:
    return reports.tier_distribution(supplier_reliability(spark, base_dir))


def hospital_category_matrix(spark, base_dir) -> DataFrame:
    return reports.hospital_category_matrix(curated_inventory(spark, base_dir))


def top_urgent_skus(spark, base_dir, k: int = 10, as_of_date: dt.date | None = None) -> DataFrame:
    return reports.top_urgent_skus(curated_inventory(spark, base_dir), k, as_of_date or _latest_day(spark, base_dir))


def daily_fill_trend(spark, base_dir, days: int = 30) -> DataFrame:
    return reports.daily_fill_trend(spark, curated_inventory(spark, base_dir), days, _latest_day(spark, base_dir))


def shortage_alerts(spark, base_dir, as_of_date: dt.date | None = None) -> DataFrame:
    return reports.shortage_alerts(curated_inventory(spark, base_dir), as_of_date or _latest_day(spark, base_dir))


def hospital_health_ranking(spark, base_dir) -> DataFrame:
    return reports.hospital_health_ranking(operational_summary(spark, base_dir))


def latest_stock_position(spark, base_dir) -> DataFrame:
    return reports.latest_stock_position(curated_inventory(spark, base_dir), _latest_day(spark, base_dir))


def stockout_gauge(spark, base_dir) -> DataFrame:
    return reports.stockout_gauge(curated_inventory(spark, base_dir), as_of_date=_latest_day(spark, base_dir))


def shipment_cards(spark, base_dir) -> DataFrame:
    return reports.shipment_cards(curated_shipments(spark, base_dir))


def delays_by_carrier(spark, base_dir) -> DataFrame:
    return reports.delays_by_carrier(curated_shipments(spark, base_dir))


def sla_by_priority_month(spark, base_dir) -> DataFrame:
    return reports.sla_by_priority_month(curated_shipments(spark, base_dir))


def supplier_cards(spark, base_dir) -> DataFrame:
    return reports.supplier_cards(supplier_reliability(spark, base_dir))


def supplier_ranking(spark, base_dir, k: int = 10) -> DataFrame:
    return reports.supplier_ranking(supplier_reliability(spark, base_dir), k)


def watch_list(spark, base_dir) -> DataFrame:
    return reports.watch_list(supplier_reliability(spark, base_dir))


def visible_rows(spark, base_dir, principal: str = "user0002@corp.example") -> DataFrame:
    return reports.visible_rows(curated_inventory(spark, base_dir), _feed(spark, base_dir, "report_grants"),
                                principal)


# ----------------------------------------------------------------------------- jobs


def kpi_job(spark, base_dir, ctx=None) -> DataFrame:
    """Compute the four KPI tables from the curated feeds and write them under the run date.

    Output goes to a fresh folder under the session's checkpoint dir; the result
    lists each written KPI table with its row count, read back from storage.
    """
    from carechain.plans import jobs

    ctx = ctx or RUN
    out = work_dir(spark, "kpi-job")
    curated = {
        "inventory": curated_inventory(spark, base_dir, ctx),
        "shipments": curated_shipments(spark, base_dir, ctx),
        "procurement": curated_procurement(spark, base_dir, ctx),
    }
    written = jobs.kpi_job(curated, out, ctx.for_job("kpi-aggregation"))
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("kpi_table"), F.lit(ctx.run_date).alias("run_date"), "rows", F.lit(path).alias("path")
        )
        for name, path in written.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def daily_run(spark, base_dir, ctx=None, required_days=None) -> DataFrame:
    """Run the whole daily dataflow into a fresh folder; one row per step.

    By default the run follows the latest day of the inventory feed.  A failed
    gate (missing feed or missing inventory day) stops the run, which shows as a
    final STOPPED row.
    """
    from carechain.plans import jobs

    out = work_dir(spark, "daily-run")
    feeds = {
        "inventory": _table_or_none(spark, base_dir, "inventory_feed"),
        "shipments": _table_or_none(spark, base_dir, "shipment_feed"),
        "procurement": _table_or_none(spark, base_dir, "procurement_feed"),
        "suppliers": _table_or_none(spark, base_dir, "supplier_feed"),
    }
    masters = {"hospitals": _feed(spark, base_dir, "hospital_feed"), "products": _feed(spark, base_dir, "product_feed")}
    if ctx is None and feeds["inventory"] is not None:
        latest = spark.range(1).select(_latest_day(spark, base_dir)).first()[0]
        ctx = RunContext(run_date=(latest + dt.timedelta(days=1)).isoformat()) if latest else None
    ctx = ctx or RUN
    try:
        steps = jobs.daily_run(spark, feeds, masters, out, ctx, required_days)
    except jobs.DailyRunStopped as stop:
        steps = stop.steps + [{"step": "gate", "status": "STOPPED", "detail": str(stop)}]
    rows = [(i + 1, s["step"], s["status"], json.dumps(s["detail"], default=str)) for i, s in enumerate(steps)]
    return spark.createDataFrame(rows, "step_no int, step string, status string, detail string")


# ----------------------------------------------------------------------------- further analyses

def supplier_score_trend(spark, base_dir) -> DataFrame:
    return kpis.supplier_score_trend(curated_shipments(spark, base_dir))


def stockout_streaks(spark, base_dir) -> DataFrame:
    return reports.stockout_streaks(curated_inventory(spark, base_dir))


def delivery_delay_profile(spark, base_dir) -> DataFrame:
    return kpis.delivery_delay_profile(curated_shipments(spark, base_dir))


def procurement_lead_time(spark, base_dir) -> DataFrame:
    from carechain.operators.validation import split_valid

    valid, _ = split_valid(_feed(spark, base_dir, "procurement_feed"), procurement_checks())
    return kpis.procurement_lead_time(valid)


# ----------------------------------------------------------------------------- planning

def _positions(spark, base_dir) -> DataFrame:
    """Latest stock positions with the reorder level and unit cost of the same snapshot."""
    return reports.latest_stock_position(curated_inventory(spark, base_dir), extra=("reorder_level", "unit_cost"))


def carrier_cost_per_kg(spark, base_dir) -> DataFrame:
    return planning.carrier_cost_per_kg(_feed(spark, base_dir, "shipment_feed"))


def hospital_reorder_backlog(spark, base_dir) -> DataFrame:
    inbound = planning.inbound_consignments(curated_shipments(spark, base_dir),
                                            _feed(spark, base_dir, "consignment_feed"))
    return planning.reorder_backlog(_positions(spark, base_dir), inbound)


def replenishment_plan(spark, base_dir, days: int = 30) -> DataFrame:
    """How long does each position's stock last, and how much should be ordered?"""
    positions = reports.latest_stock_position(curated_inventory(spark, base_dir), extra=("safety_stock",))
    return planning.replenishment_plan(positions, _feed(spark, base_dir, "issue_feed"), curated_shipments(spark, base_dir),
                                       _feed(spark, base_dir, "consignment_feed"), days)


def supplier_outage_impact(spark, base_dir, horizon_days: int = 30) -> DataFrame:
    """Which positions and products depend on each supplier?"""
    positions = reports.latest_stock_position(curated_inventory(spark, base_dir), extra=("supplier_id",))
    return consumption.supplier_outage_impact(positions.select("product_id", "hospital_id", "record_date", "quantity_on_hand", "supplier_id"),
                                              _feed(spark, base_dir, "issue_feed"), dim_product(spark, base_dir),
                                              dim_supplier(spark, base_dir), horizon_days=horizon_days)


def abc_stock_classes(spark, base_dir, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Which products carry most of the value that hospitals use?"""
    used = consumption.issued_value(_feed(spark, base_dir, "issue_feed"), curated_inventory(spark, base_dir), first, last)
    return consumption.abc_classes(used, dim_product(spark, base_dir))


def order_budget_variance(spark, base_dir) -> DataFrame:
    return planning.order_budget_variance(order_spend_rollup(spark, base_dir),
                                          _feed(spark, base_dir, "order_budget_feed"))


def stock_transfer_plan(spark, base_dir) -> DataFrame:
    return planning.stock_transfers(_positions(spark, base_dir))


def calendar_activity(spark, base_dir) -> DataFrame:
    """Store the date dimension, then count what refers to each of its days."""
    prepare_session(spark)
    path = f"{work_dir(spark, 'calendar')}/dim_date"
    date_dimension(spark).write.parquet(path)
    return planning.calendar_activity(spark.read.parquet(path), stage_inventory(spark, base_dir),
                                      stage_shipments(spark, base_dir), stage_procurement(spark, base_dir))
