"""Jobs that write: feed curation with quarantine and audit, KPIs, quality logs, fact loads,
supplier history and the daily run that chains them.

Jobs take input tables and an output root and keep every write idempotent: a
rerun with the same ``run_date`` replaces what the first run wrote (audit rows,
which are appended by design, are the one exception).
"""

from __future__ import annotations

import datetime as dt
import functools
import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carechain.context import RunContext, utc_now
from carechain.operators import audits, kpis, quality
from carechain.operators.curation import (
    INVENTORY_COLUMNS,
    PROCUREMENT_COLUMNS,
    SHIPMENT_COLUMNS,
    inventory_order,
    inventory_rows,
    procurement_order,
    procurement_rows,
    shipment_order,
    shipment_rows,
    stamp_run,
)
from carechain.operators.dedupe import keep_first
from carechain.operators.incremental import complete_versions
from carechain.operators.validation import (
    REASON,
    inventory_checks,
    procurement_checks,
    shipment_checks,
    tag,
)
from carechain.operators.staging import stage_inventory, stage_procurement, stage_shipments
from carechain.plans.warehouse import load_warehouse, read_fact
from carechain.sources.feeds import INVENTORY_SCHEMA, PROCUREMENT_SCHEMA, SHIPMENT_SCHEMA, read_feed_csv, read_headed_csv
from carechain.sources.sinks import append_run, folder_column, write_curated, run_folder, write_quality_log, write_run

CURATION = {
    "inventory": dict(checks=inventory_checks, rows=inventory_rows, key="inventory_id", order=inventory_order,
                      columns=INVENTORY_COLUMNS, by=("record_date", "category")),
    "shipments": dict(checks=shipment_checks, rows=shipment_rows, key="shipment_id", order=shipment_order,
                      columns=SHIPMENT_COLUMNS, by=("ship_date", "priority")),
    "procurement": dict(checks=procurement_checks, rows=procurement_rows, key="purchase_order_id",
                        order=procurement_order, columns=PROCUREMENT_COLUMNS, by=("order_date", "po_status")),
}


@dataclass
class CurationResult:
    entity: str
    curated_path: str
    quarantine_path: str
    audit_path: str
    counts: dict = field(default_factory=dict)


def curate_feed(spark: SparkSession, entity: str, raw: DataFrame, out_root: str, ctx: RunContext) -> CurationResult:
    """Validate, quarantine, curate and write one feed, then append its audit row.

    The raw feed is tagged once.  Counts come from ``Observation`` metrics on the
    two writes, so the audit needs no extra pass over the data.
    """
    spec = CURATION[entity]
    tagged = tag(raw, spec["checks"]())
    raw_obs = Observation(f"{entity}_raw")
    observed = tagged.observe(
        raw_obs, F.count(F.lit(1)).alias("raw"), F.count_if(F.col(REASON).isNotNull()).alias("rejected")
    )
    quarantine_root = f"{out_root}/quarantine/{entity}"
    q_path = write_run(observed.where(F.col(REASON).isNotNull()).withColumn("run_date", F.lit(ctx.run_date)),
                       quarantine_root, ctx.run_date)

    raw_counts = raw_obs.get
    valid = tagged.where(F.col(REASON).isNull()).drop(REASON)
    curated = stamp_run(keep_first(spec["rows"](valid), [spec["key"]], spec["order"]()), ctx).select(*spec["columns"])
    cur_obs = Observation(f"{entity}_curated")
    c_path = write_curated(curated, f"{out_root}/curated/{entity}", spec["by"], spec["key"], observation=cur_obs)
    curated_count = cur_obs.get["rows"]

    counts = {
        "raw_count": raw_counts["raw"],
        "quarantine_count": raw_counts["rejected"],
        "curated_count": curated_count,
        "duplicate_count": raw_counts["raw"] - raw_counts["rejected"] - curated_count,
    }
    audit = spark.createDataFrame(
        [(ctx.job_name, ctx.run_date, entity, counts["raw_count"], counts["curated_count"],
          counts["quarantine_count"], counts["duplicate_count"], "SUCCESS", utc_now().isoformat(timespec="seconds"))],
        "job_name string, run_date string, entity string, raw_count bigint, curated_count bigint, "
        "quarantine_count bigint, duplicate_count bigint, status string, created_at string",
    )
    a_path = append_run(audit, f"{out_root}/audit/pipeline_runs", ctx.run_date)
    return CurationResult(entity, c_path, q_path, a_path, counts)


def read_curated(spark: SparkSession, out_root: str, entity: str) -> DataFrame:
    """A curated table as it was written; file schemas are merged.

    Folder names turn an empty text into NULL and digits into numbers, so the code column comes from the files.
    """
    day, code = CURATION[entity]["by"]
    stored = spark.read.option("mergeSchema", True).parquet(f"{out_root}/curated/{entity}")
    return stored.drop(folder_column(code)).withColumn(day, F.col(day).cast("date"))


def kpi_job(curated: dict[str, DataFrame], out_root: str, ctx: RunContext) -> dict[str, str]:
    """Compute the four KPI tables from curated data and write each under the run date.

    ``curated`` maps inventory, shipments and procurement to curated tables, as
    read from storage by ``read_curated`` or built in the same application.
    """
    inv, ship, po = curated["inventory"], curated["shipments"], curated["procurement"]
    tables = {
        "inventory_kpis": kpis.inventory_kpis(inv, ctx.run_date),
        "shipment_kpis": kpis.shipment_kpis(ship, ctx.run_date),
        "supplier_kpis": kpis.supplier_reliability(ship, ctx.run_date),
        "procurement_kpis": kpis.procurement_kpis(po, ctx.run_date),
    }
    return {name: write_run(df, f"{out_root}/kpis/{name}", ctx.run_date) for name, df in tables.items()}


def quality_job(spark: SparkSession, table: DataFrame, rules: list, entity: str, out_root: str,
                ctx: RunContext, fail_on_error: bool = True) -> DataFrame:
    """Run a rule set, replace its ``entity=/run_date=`` partition of the log, then enforce it."""
    results = quality.run_rules(table, rules, entity, ctx.run_date, ctx.as_of)
    root = f"{out_root}/audit/quality"
    write_quality_log(results, root)
    written = spark.read.parquet(root).where((F.col("entity") == entity) & (F.col("run_date") == ctx.run_date))
    if fail_on_error:
        quality.enforce(written)
    return written


def ingest_csv(spark: SparkSession, files: dict[str, str], out_root: str, ctx: RunContext) -> DataFrame:
    """Land CSV files of the raw feeds as typed tables, curate each feed from its table, and profile what landed.

    ``files`` maps inventory, shipments and procurement to files or folders.  Inventory and shipments have a fixed order of
    columns; procurement is read by its headings.  Tables go to ``landing/<feed>``.  Returns one row per feed and column of
    the files: feed, column_name, row_count, filled_count and distinct_count.
    """
    readers = {
        "inventory": lambda path: read_feed_csv(spark, path, INVENTORY_SCHEMA),
        "shipments": lambda path: read_feed_csv(spark, path, SHIPMENT_SCHEMA),
        "procurement": lambda path: read_headed_csv(spark, path, PROCUREMENT_SCHEMA),
    }
    profiles = []
    for feed, path in files.items():
        readers[feed](path).write.mode("overwrite").parquet(f"{out_root}/landing/{feed}")
        landed = spark.read.parquet(f"{out_root}/landing/{feed}")
        curate_feed(spark, feed, landed, out_root, ctx.for_job(f"{feed}-curation"))
        profiles.append(audits.column_profile(landed.drop("landed_at")).select(F.lit(feed).alias("feed"), "*"))
    return functools.reduce(DataFrame.unionByName, profiles)


#: Rules and record id of each curated table.
GATES = {
    "inventory": (quality.INVENTORY_RULES, "inventory_id"),
    "shipments": (quality.SHIPMENT_RULES, "shipment_id"),
    "procurement": (quality.PROCUREMENT_RULES, "purchase_order_id"),
}


def quality_gate(spark: SparkSession, curated: dict[str, DataFrame], out_root: str, ctx: RunContext,
                 gates: dict[str, tuple[list, str]] = GATES, fail_on_error: bool = True) -> DataFrame:
    """Judge curated tables before they are loaded: log every rule's result, set offenders aside, then stop the load.

    Offending records are written whole, with the rules they break, to ``quality_gate/<entity>/run_date=``, those that
    may not be loaded under ``is_quarantined=true``.  Returns one row per record and rule broken.  A broken ERROR rule
    raises ``QualityGateError`` once all tables are judged and written, unless ``fail_on_error`` is off.

    Records are only searched for the rules that the log shows broken: looking for repeated keys sorts the whole table.
    """
    listed, log_root = None, f"{out_root}/audit/quality"
    for entity, table in curated.items():
        rules, record_id = gates[entity]
        write_quality_log(quality.run_rules(table, rules, entity, ctx.run_date, ctx.as_of), log_root)
        log = spark.read.schema(quality.RESULT_SCHEMA).parquet(log_root)
        own = log.where((F.col("entity") == entity) & (F.col("run_date") == ctx.run_date) & (F.col("failed_records") > 0))
        failed = {r["rule_id"] for r in own.select("rule_id").collect()}
        offenders = quality.with_broken_rules(table, [r for r in rules if r.rule_id in failed]).where(F.size("broken_rules") > 0)
        path = run_folder(f"{out_root}/quality_gate/{entity}", ctx.run_date)
        offenders.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("is_quarantined").parquet(path)
        broken = spark.read.schema(offenders.schema).parquet(path).withColumn("broken", F.explode("broken_rules"))
        found = broken.select(F.lit(entity).alias("entity"), "broken.rule_id", F.col(record_id).cast("string").alias("record_id"),
                              "broken.column", "broken.severity", "is_quarantined")
        listed = found if listed is None else listed.unionByName(found)
    if fail_on_error:
        log = spark.read.parquet(log_root)
        quality.enforce(log.where((F.col("run_date") == ctx.run_date) & F.col("entity").isin(list(curated))))
    return listed


# ----------------------------------------------------------------------------- daily run

class DailyRunStopped(RuntimeError):
    """A gate of the daily run failed; nothing after it ran.  ``steps`` lists the steps that did."""

    def __init__(self, message: str, steps: list[dict] | None = None):
        super().__init__(message)
        self.steps = list(steps or [])


class StepLog:
    """Which steps of a day's run are done, kept below ``runs/run_date=``.

    A run that stopped goes on where it broke off; after a run that ended, the next one starts anew.
    """

    def __init__(self, spark: SparkSession, out_root: str, run_date: str, last: str):
        self.spark, self.steps = spark, []
        folder = run_folder(f"{out_root}/runs", run_date)
        attempts = complete_versions(spark, folder, "attempt")
        number = int(attempts[-1]) if attempts else 0
        if not attempts or last in complete_versions(spark, f"{folder}/attempt={number:04}", "step"):
            number += 1
            self._write(f"{folder}/attempt={number:04}", "started")
        self.folder = f"{folder}/attempt={number:04}"
        self.done = complete_versions(spark, self.folder, "step")

    def _write(self, path: str, text: str) -> None:
        self.spark.createDataFrame([(text,)], "detail string").coalesce(1).write.mode("append").json(path)

    def run(self, step: str, work: Callable[[], object], again: bool = False) -> None:
        """Do a step unless it is done; ``again`` repeats it in any case, as checks must be."""
        path = f"{self.folder}/step={step}"
        if step in self.done and not again:
            detail = json.loads(self.spark.read.schema("detail string").json(path).first()["detail"])
        else:
            detail = work()
            if step not in self.done:
                self._write(path, json.dumps(detail, default=str))
        self.steps.append({"step": step, "status": "OK", "detail": detail})


ENTITIES = ("inventory", "shipments", "procurement")


def daily_run(spark: SparkSession, feeds: dict[str, DataFrame | None], masters: dict[str, DataFrame],
              out_root: str, ctx: RunContext, required_days: tuple[dt.date, ...] | None = None,
              enforce_rules: bool = False) -> list[dict]:
    """The daily dataflow: feed check, curations, quality gate, KPIs, partition check, marts and tests.

    Returns one record per step.  Raises ``DailyRunStopped`` when a required feed is missing or a required inventory day
    has no curated rows, and ``QualityGateError`` when curated rows break an ERROR rule and ``enforce_rules`` is set;
    without it they are logged and set aside.  The marts keep their facts and history and load new landing days only.
    Started again for the same ``run_date`` after a stop, the run repeats its checks but no finished step.
    """
    log = StepLog(spark, out_root, ctx.run_date, last="model_tests")
    # Read once, when all are written: each read lists thousands of folders and merges the schemas of their files.
    curated = functools.cache(lambda: {e: read_curated(spark, out_root, e) for e in ENTITIES})
    marts, day = f"{out_root}/marts", dt.date.fromisoformat(ctx.run_date)
    required = (day - dt.timedelta(days=1),) if required_days is None else required_days

    def check_feeds() -> dict:
        found = {r["feed"]: r["status"] for r in quality.feed_presence(spark, feeds).collect()}
        missing = [feed for feed, status in found.items() if status == "MISSING"]
        if missing:
            raise DailyRunStopped(f"missing feeds: {missing}", log.steps + [{"step": "feed_check", "status": "OK", "detail": found}])
        return found

    def judge() -> dict:
        broken = quality_gate(spark, curated(), out_root, ctx, fail_on_error=enforce_rules)
        return {r["rule_id"]: r["count"] for r in broken.groupBy("rule_id").count().collect()}

    def check_days() -> list[str]:
        if required:
            gaps = {r["missing_date"] for r in quality.missing_days(spark, curated()["inventory"], min(required), max(required)).collect()}
            absent = sorted(gaps.intersection(required))
            if absent:
                raise DailyRunStopped(f"no curated inventory for {[d.isoformat() for d in absent]}", log.steps)
        return [d.isoformat() for d in required]

    def build_marts() -> list[str]:
        load_warehouse(spark, feeds, masters, stage_procurement(curated()["procurement"]), marts, ctx)
        facts = [read_fact(spark, marts, name) for name in ("fact_inventory", "fact_shipments")]
        kpis.operational_summary(*facts).write.mode("overwrite").parquet(f"{marts}/kpi_operational_summary")
        return ["dim_date", "dim_hospital", "dim_product", "dim_supplier", "fact_procurement", "fact_inventory",
                "fact_shipments", "kpi_operational_summary"]

    def test_models() -> dict:
        stored = curated()
        tests = quality.model_tests(
            stage_inventory(stored["inventory"]), stage_shipments(stored["shipments"]), stage_procurement(stored["procurement"]),
            *(read_fact(spark, marts, name) for name in ("fact_inventory", "fact_shipments")),
            spark.read.parquet(f"{marts}/kpi_operational_summary"), spark.read.parquet(f"{marts}/dim_hospital"), day,
        )
        path = write_run(tests, f"{out_root}/audit/model_tests", ctx.run_date)
        return {"failing_tests": spark.read.parquet(path).where("status = 'FAIL'").count()}

    log.run("feed_check", check_feeds, again=True)
    for entity in ENTITIES:
        job = ctx.for_job(f"{entity}-curation")
        log.run(f"curate_{entity}", lambda: curate_feed(spark, entity, feeds[entity], out_root, job).counts)
    log.run("quality_gate", judge)
    log.run("kpis", lambda: kpi_job(curated(), out_root, ctx.for_job("kpi-aggregation")))
    log.run("partition_check", check_days, again=True)
    log.run("marts", build_marts)
    log.run("model_tests", test_models)
    return log.steps
