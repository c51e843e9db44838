"""Declarative data-quality rules and model tests.

A rule set is compiled into one aggregation over the table: every rule becomes
one or two aggregate expressions, so N rules cost one scan instead of N jobs.
The results stay a lazy DataFrame (``inline`` of an array of structs) until a
job writes them; ``enforce`` is a separate step so failures are logged first.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.context import utc_now
from carechain.functions import rules as br
from carechain.functions.dates import utc_timestamp
from carechain.functions.metrics import count_where

RULE_TYPES = ("NULL_CHECK", "DUPLICATE", "RANGE", "ACCEPTED_VALUES", "FRESHNESS")

RESULT_SCHEMA = (
    "rule_id string, rule_name string, rule_type string, column string, total_records bigint, failed_records bigint, "
    "pass_rate double, severity string, status string, run_date string, entity string, details string"
)


@dataclass(frozen=True)
class Rule:
    rule_id: str
    rule_name: str
    rule_type: str
    column: str | None = None
    params: dict[str, Any] = field(default_factory=dict)
    severity: str = "ERROR"
    is_active: bool = True


class RuleError(ValueError):
    """A rule that cannot be evaluated: unknown type or a column the table lacks."""


class QualityGateError(RuntimeError):
    """Raised by ``enforce`` when an ERROR-severity rule failed."""


def _rule(rule_id: str, rule_type: str, column: str, meaning: str, severity: str = "ERROR", **params) -> Rule:
    return Rule(rule_id, meaning, rule_type, column, params, severity)


SHIPMENT_RULES = [
    _rule("SHP_001", "NULL_CHECK", "shipment_id", "Every shipment can be identified"),
    _rule("SHP_002", "NULL_CHECK", "supplier_id", "The sender of every shipment is known"),
    _rule("SHP_003", "NULL_CHECK", "ship_date", "The day of dispatch is known"),
    _rule("SHP_004", "DUPLICATE", "shipment_id", "One row per shipment"),
    _rule("SHP_005", "ACCEPTED_VALUES", "priority", "Priority is one of the four levels", values=br.SHIPMENT_PRIORITIES),
    _rule("SHP_006", "RANGE", "shipment_cost", "Freight is never a credit", "WARN", min_value=0),
    _rule("SHP_007", "NULL_CHECK", "carrier", "The carrier is named", "WARN"),
    _rule("SHP_008", "FRESHNESS", "etl_load_ts", "Shipments were loaded within the last day", "WARN"),
]

INVENTORY_RULES = [
    _rule("INV_001", "NULL_CHECK", "inventory_id", "Every stock position can be identified"),
    _rule("INV_002", "NULL_CHECK", "hospital_id", "The hospital holding the stock is known"),
    _rule("INV_003", "NULL_CHECK", "product_id", "The stocked product is known"),
    _rule("INV_004", "DUPLICATE", "inventory_id", "One row per stock position and day"),
    _rule("INV_005", "RANGE", "quantity_on_hand", "Stock on hand is zero or more", min_value=0),
    _rule("INV_006", "RANGE", "unit_cost", "Unit prices are zero or more", "WARN", min_value=0),
    _rule("INV_007", "ACCEPTED_VALUES", "stock_status", "Stock status is one of the five levels", values=br.STOCK_STATUSES),
    _rule("INV_008", "FRESHNESS", "etl_load_ts", "Stock was loaded within the last day", "WARN"),
]

PROCUREMENT_RULES = [
    _rule("PRC_001", "NULL_CHECK", "purchase_order_id", "Every order line can be identified"),
    _rule("PRC_002", "NULL_CHECK", "order_date", "The day of the order is known"),
    _rule("PRC_003", "DUPLICATE", "purchase_order_id", "One row per order line"),
    _rule("PRC_004", "RANGE", "quantity_ordered", "At least one unit is ordered", min_value=1),
    _rule("PRC_005", "ACCEPTED_VALUES", "po_status", "Order status is a known step", "WARN", values=br.PO_STATUSES),
    _rule("PRC_006", "FRESHNESS", "etl_load_ts", "Orders were loaded within the last day", "WARN"),
]


def check_rules(df: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The active rules, after refusing any with an unknown type or a missing column."""
    have = set(df.columns)
    active = [r for r in rules if r.is_active]
    for r in active:
        if r.rule_type not in RULE_TYPES:
            raise RuleError(f"rule {r.rule_id}: unknown rule type {r.rule_type!r}")
        cols = list(r.params.get("key_columns", [r.column])) if r.rule_type == "DUPLICATE" else [r.column]
        for c in cols:
            if c is None or c not in have:
                raise RuleError(f"rule {r.rule_id}: column {c!r} not in table")
    return active


def outside(column: str, low: Any = None, high: Any = None, inclusive: bool = True) -> Column:
    """True for a value beyond a bound, or on it when the bounds are not ``inclusive``; NULL for NULL."""
    value, inside = F.col(column), F.lit(True)
    if low is not None:
        inside &= (value >= low) if inclusive else (value > low)
    if high is not None:
        inside &= (value <= high) if inclusive else (value < high)
    return F.when(value.isNotNull(), ~inside)


def unlisted(column: str, values: list) -> Column:
    """True for a value that the list lacks; NULL for NULL, whether or not the list holds it."""
    return F.when(F.col(column).isNotNull(), ~F.col(column).isin([v for v in values if v is not None]))


def _failures(r: Rule, as_of: dt.datetime) -> tuple[Column, Column]:
    """(failed count, what was found) aggregate expressions of one rule."""
    if r.rule_type == "FRESHNESS":
        hours = float(r.params.get("max_age_hours", 25))
        age = (F.unix_micros(utc_timestamp(as_of)) - F.unix_micros(F.max(r.column))) / F.lit(3.6e9)
        found = F.concat(F.lit("newest row: "), F.round(age, 1).cast("string"), F.lit(f" h old, allowed: {hours:g} h"))
        return F.when(age <= hours, 0).otherwise(1), F.coalesce(found, F.lit("no row with a load time"))
    if r.rule_type == "DUPLICATE":
        keys = list(r.params.get("key_columns", [r.column]))
        # A struct of NULL fields is a value, so NULL keys count as one distinct key.
        failed = F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))
        fault = f"rows repeat {', '.join(keys)}"
    elif r.rule_type == "NULL_CHECK":
        failed, fault = count_where(F.col(r.column).isNull()), f"rows lack {r.column}"
    elif r.rule_type == "RANGE":
        low, high = r.params.get("min_value"), r.params.get("max_value")
        failed = count_where(outside(r.column, low, high, r.params.get("inclusive", True)))
        fault = f"rows have {r.column} beyond its bounds"
    else:
        failed = count_where(unlisted(r.column, r.params.get("values", [])))
        fault = f"rows have an unknown {r.column}"
    return failed, F.concat(failed.cast("string"), F.lit(f" {fault}"))


def run_rules(df: DataFrame, rules: list[Rule], entity: str, run_date: str,
              as_of: dt.datetime | None = None) -> DataFrame:
    """One result row per active rule, from a single aggregation over ``df``."""
    as_of = as_of or utc_now()
    active = check_rules(df, rules)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, r in enumerate(active):
        failed, detail = _failures(r, as_of)
        aggs += [failed.cast("long").alias(f"_f{i}"), detail.alias(f"_d{i}")]
    stats = df.agg(*aggs)
    if not active:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    structs = []
    for i, r in enumerate(active):
        failed = F.col(f"_f{i}")
        if r.rule_type == "FRESHNESS":
            rate = F.when(failed == 0, F.lit(100.0)).otherwise(F.lit(0.0))
        else:
            rate = F.bround((F.lit(1.0) - failed / F.greatest(F.col("_total"), F.lit(1))) * F.lit(100.0), 2)
        status = F.when(failed == 0, "PASS").when(F.lit(r.severity) == "ERROR", "FAIL").otherwise("WARN")
        structs.append(
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.rule_name).alias("rule_name"),
                F.lit(r.rule_type).alias("rule_type"),
                F.lit(r.column).cast("string").alias("column"),
                F.col("_total").alias("total_records"),
                failed.alias("failed_records"),
                rate.cast("double").alias("pass_rate"),
                F.lit(r.severity).alias("severity"),
                status.alias("status"),
                F.lit(run_date).alias("run_date"),
                F.lit(entity).alias("entity"),
                F.col(f"_d{i}").alias("details"),
            )
        )
    return stats.select(F.inline(F.array(*structs)))


def with_broken_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``broken_rules``, what each record breaks: an array of (rule_id, column, severity); and ``is_quarantined``.

    A record is quarantined when it breaks a rule of severity ERROR.  DUPLICATE marks every record of a repeated key, NULL
    being a key like any other.  FRESHNESS judges whole tables and marks no record.
    """
    marks, columns = [], df.columns
    for n, r in enumerate(check_rules(df, rules)):
        if r.rule_type == "FRESHNESS":
            continue
        if r.rule_type == "DUPLICATE":
            keys = list(r.params.get("key_columns", [r.column]))
            own = [f"_key{n}_{k}" for k in keys]
            repeated = df.groupBy(*[F.col(k).alias(o) for k, o in zip(keys, own)]).agg(F.count("*").alias(f"_n{n}"))
            same = functools.reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(o)) for k, o in zip(keys, own)])
            df = df.join(repeated.where(f"_n{n} > 1"), same, "left")
            breaks = F.col(f"_n{n}").isNotNull()
        elif r.rule_type == "NULL_CHECK":
            breaks = F.col(r.column).isNull()
        elif r.rule_type == "RANGE":
            breaks = outside(r.column, r.params.get("min_value"), r.params.get("max_value"), r.params.get("inclusive", True))
        else:
            breaks = unlisted(r.column, r.params.get("values", []))
        rule = F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.column).cast("string").alias("column"), F.lit(r.severity).alias("severity"))
        marks.append(F.when(breaks, rule))
    broken = F.array_compact(F.array(*marks)) if marks else F.lit(None).cast("array<struct<rule_id:string,column:string,severity:string>>")
    return df.select(*columns, broken.alias("broken_rules")).withColumn(
        "is_quarantined", F.coalesce(F.exists("broken_rules", lambda b: b["severity"] == "ERROR"), F.lit(False))
    )


def enforce(results: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` when any result has status FAIL; else return the results."""
    failed = [r["rule_id"] for r in results.where(F.col("status") == "FAIL").select("rule_id").collect()]
    if failed:
        raise QualityGateError(f"{len(failed)} ERROR rules failed: {sorted(failed)}")
    return results


# ----------------------------------------------------------------------------- key and freshness reports

def duplicate_keys(df: DataFrame, col: str, model: str) -> DataFrame:
    """Non-NULL key values occurring twice or more, with their count."""
    g = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    return g.where(F.col("occurrences") >= 2).select(
        F.lit(model).alias("model"), F.col(col).cast("string").alias("key_value"), "occurrences"
    )


def orphans(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Non-NULL foreign keys without a parent row, with the number of child rows."""
    keys = parent.select(F.col(field_).alias(col)).where(F.col(col).isNotNull()).distinct()
    missing = child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return missing.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def source_freshness(feeds: dict[str, DataFrame], as_of: dt.datetime, warn_hours: float = 25,
                     error_hours: float = 49) -> DataFrame:
    """Latest landing per source; ERROR when empty or older than ``error_hours``, WARN after ``warn_hours``."""
    parts = [
        df.agg(F.max("landed_at").alias("max_loaded_at")).select(F.lit(name).alias("source"), "max_loaded_at")
        for name, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(utc_timestamp(as_of)) - F.unix_micros("max_loaded_at")) / F.lit(3.6e9)
    out = out.withColumn("age_hours", age)
    status = (
        F.when(F.col("max_loaded_at").isNull() | (F.col("age_hours") > error_hours), "ERROR")
        .when(F.col("age_hours") > warn_hours, "WARN")
        .otherwise("PASS")
    )
    return out.withColumn("status", status)


# ----------------------------------------------------------------------------- model tests

def _not_null(model: str, col: str) -> tuple:
    return (model, col, "not_null", count_where(F.col(col).isNull()))


def _accepted(model: str, col: str, values: list[str]) -> tuple:
    return (model, col, "accepted_values", count_where(unlisted(col, values)))


def _range(model: str, col: str, lo=None, hi=None) -> tuple:
    return (model, col, "accepted_range", count_where(outside(col, lo, hi)))


def _model_result(df: DataFrame, tests: list[tuple]) -> DataFrame:
    """All row-level tests of one model from one aggregation."""
    stats = df.agg(*[expr.cast("long").alias(f"_t{i}") for i, (_, _, _, expr) in enumerate(tests)])
    structs = [
        F.struct(F.lit(m).alias("model"), F.lit(c).alias("column"), F.lit(t).alias("test"),
                 F.col(f"_t{i}").alias("failures"))
        for i, (m, c, t, _) in enumerate(tests)
    ]
    return stats.select(F.inline(F.array(*structs)))


def _unique(df: DataFrame, model: str, col: str) -> DataFrame:
    dup = duplicate_keys(df, col, model)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(col).alias("column"), F.lit("unique").alias("test"), "failures"
    )


def model_tests(stg_inventory: DataFrame, stg_shipments: DataFrame, stg_procurement: DataFrame,
                fact_inventory: DataFrame, fact_shipments: DataFrame, summary: DataFrame,
                dim_hospital: DataFrame, as_of_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The 34 declared tests of the staging views, facts and operational summary."""
    si, ss, sp = "stg_inventory", "stg_shipments", "stg_procurement"
    fi, fs, ks = "fact_inventory", "fact_shipments", "kpi_operational_summary"
    parts = [
        _model_result(stg_inventory, [
            _not_null(si, "inventory_id"), _not_null(si, "hospital_id"), _not_null(si, "product_id"),
            _not_null(si, "quantity_on_hand"), _range(si, "quantity_on_hand", lo=0),
            _not_null(si, "stock_status"), _accepted(si, "stock_status", br.STOCK_STATUSES),
            _not_null(si, "record_date"),
        ]),
        _model_result(stg_shipments, [
            _not_null(ss, "shipment_id"), _not_null(ss, "supplier_id"), _not_null(ss, "priority"),
            _accepted(ss, "priority", br.SHIPMENT_PRIORITIES),
            _accepted(ss, "delivery_performance", br.DELIVERY_PERFORMANCES),
            _not_null(ss, "carrier"), _not_null(ss, "ship_date"),
        ]),
        _model_result(stg_procurement, [
            _not_null(sp, "purchase_order_id"), _accepted(sp, "po_status", br.PO_STATUSES),
            _not_null(sp, "order_date"),
        ]),
        _model_result(fact_inventory, [
            _not_null(fi, "inventory_id"), _not_null(fi, "date_key"), _not_null(fi, "hospital_key"),
            _not_null(fi, "product_key"),
            (fi, "record_date", "recency",
             F.when(F.max("record_date").isNull() | (F.max("record_date") < F.date_sub(F.lit(as_of_date), 1)), 1)
             .otherwise(0)),
        ]),
        _model_result(fact_shipments, [
            _not_null(fs, "shipment_id"), _not_null(fs, "ship_date_key"), _not_null(fs, "supplier_key"),
        ]),
        _model_result(summary, [
            _not_null(ks, "kpi_date"), _range(ks, "operational_health_score", lo=0, hi=100),
        ]),
        _unique(stg_inventory, si, "inventory_id"),
        _unique(stg_shipments, ss, "shipment_id"),
        _unique(stg_procurement, sp, "purchase_order_id"),
        _unique(fact_inventory, fi, "inventory_id"),
        _unique(fact_shipments, fs, "shipment_id"),
        orphans(stg_inventory, "hospital_id", dim_hospital, "hospital_id")
        .agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("failures"))
        .select(F.lit(si).alias("model"), F.lit("hospital_id").alias("column"),
                F.lit("relationships").alias("test"), "failures"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("failures", F.col("failures").cast("long"))
    return out.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL"))


# ----------------------------------------------------------------------------- gates

def feed_presence(spark, feeds: dict[str, DataFrame | None]) -> DataFrame:
    """One row per required feed: whether it exists and holds a row.

    An absent feed is passed as ``None``.  Each present feed is probed with
    ``limit(1)``, which reads at most one row group instead of counting the feed.
    """
    out = None
    for name, df in feeds.items():
        if df is None:
            row = spark.range(1).select(F.lit(name).alias("feed"), F.lit(False).alias("row_present"))
        else:
            probe = df.select(F.lit(1).alias("_one")).limit(1).agg(F.count(F.lit(1)).alias("_n"))
            row = probe.select(F.lit(name).alias("feed"), (F.col("_n") > 0).alias("row_present"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("status", F.when(F.col("row_present"), "OK").otherwise("MISSING"))


def missing_days(spark, curated_inv: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days from ``start`` to ``end`` (inclusive) without a curated inventory row."""
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("missing_date")
    )
    present = curated_inv.where(F.col("record_date").between(F.lit(start), F.lit(end))).select(
        F.col("record_date").alias("missing_date")
    ).distinct()
    return spine.join(present, "missing_date", "left_anti")
