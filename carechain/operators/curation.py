"""Curation of the three transactional feeds.

Each feed goes through validation (rejects go to the quarantine), conforming
and standardising, the domain rules, one row per business key, and the run
stamp.  ``*_rows`` functions derive the curated columns of valid rows without
deduplication and keep ``landed_at``, so incremental and streaming loads can
reuse them with their own choice of batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.context import RunContext
from carechain.functions import rules
from carechain.functions.codes import facility_code, std_upper, vendor_code
from carechain.functions.dates import (
    INVENTORY_DATE_FORMATS,
    PROCUREMENT_DATE_FORMATS,
    SHIPMENT_DATE_FORMATS,
    parse_date,
    utc_timestamp,
)
from carechain.operators.dedupe import keep_first
from carechain.operators.validation import (
    inventory_checks,
    procurement_checks,
    quarantine,
    shipment_checks,
    split_valid,
)

INVENTORY_COLUMNS = [
    "inventory_id", "product_id", "hospital_id", "supplier_id", "product_name", "category",
    "quantity_on_hand", "reorder_level", "safety_stock", "unit_cost", "last_restocked_dt",
    "record_date", "stock_status", "days_since_restock", "inventory_value", "is_critical_shortage",
    "restock_urgency_score", "etl_run_date", "etl_job_name", "etl_load_ts",
]

SHIPMENT_COLUMNS = [
    "shipment_id", "supplier_id", "supplier_name", "hospital_id", "destination_country", "carrier",
    "product_name", "product_group_raw", "priority", "sla_threshold_days", "ship_date",
    "expected_delivery_date", "actual_delivery_date", "planned_transit_days", "actual_transit_days",
    "delivery_delay_days", "is_sla_met", "delivery_performance", "is_critical", "quantity_shipped",
    "shipment_cost", "cost_per_unit", "freight_cost", "etl_run_date", "etl_job_name", "etl_load_ts",
]

PROCUREMENT_COLUMNS = [
    "purchase_order_id", "hospital_id", "supplier_id", "order_date", "ship_date", "product_name",
    "category", "quantity_ordered", "unit_price", "total_order_value", "budget_amount",
    "cost_variance_pct", "lead_time_days", "po_status", "approval_level", "is_sla_met",
    "etl_run_date", "etl_job_name", "etl_load_ts",
]

# The id embeds the record date, so grouping by both gives the same groups as by id alone;
# naming the date lets a filter on record_date run before the dedupe shuffle.
INVENTORY_KEY = ["inventory_id", "record_date"]

INVENTORY_JOB = "inventory-curation"
SHIPMENT_JOB = "shipment-curation"
PROCUREMENT_JOB = "procurement-curation"


def conform(df: DataFrame, rename: dict[str, str] | None = None, keep: list[str] | None = None,
            drop: list[str] | None = None) -> DataFrame:
    """Rename feed columns to the common model, then keep or drop columns.

    Names absent from ``df`` are ignored, so one mapping serves feed versions
    that add or lose columns.
    """
    have = set(df.columns)
    out = df.withColumnsRenamed({k: v for k, v in (rename or {}).items() if k in have})
    if keep is not None:
        out = out.select(*[c for c in keep if c in set(out.columns)])
    if drop:
        out = out.drop(*[c for c in drop if c in set(out.columns)])
    return out


def stamp_run(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Add the run columns ``etl_run_date``, ``etl_job_name`` and ``etl_load_ts``."""
    return df.withColumns(
        {
            "etl_run_date": F.lit(ctx.run_date),
            "etl_job_name": F.lit(ctx.job_name),
            "etl_load_ts": utc_timestamp(ctx.load_time),
        }
    )


# ----------------------------------------------------------------------------- inventory

# Re-sent rows can agree on the whole documented choice rule and still differ elsewhere.  Each
# rule ends with every curated column, greatest first, so the choice is a total order and every
# run, the per-landing loads and the stream keep the same row.  The vendor code comes last
# among shipment columns: it only separates versions whose vendor text differs in case or padding.
INVENTORY_TIEBREAK = [c for c in INVENTORY_COLUMNS if not c.startswith("etl_")]
SHIPMENT_TIEBREAK = [c for c in SHIPMENT_COLUMNS if c != "supplier_id" and not c.startswith("etl_")] + ["supplier_id"]


def _rest(columns: list[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def inventory_order() -> list[Column]:
    """Choice among rows of one ``inventory_id``: freshest restock, latest landing, most stock."""
    return [
        F.col("days_since_restock").asc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
        F.col("quantity_on_hand").desc_nulls_last(),
        *_rest(INVENTORY_TIEBREAK),
    ]


def inventory_rows(valid: DataFrame) -> DataFrame:
    """Curated columns of validated inventory rows, one output row per input row."""
    qty = F.coalesce(F.col("quantity_on_hand"), F.lit(0))
    reorder = F.coalesce(F.col("reorder_level"), F.lit(10))
    safety = F.coalesce(F.col("safety_stock"), F.lit(5))
    df = valid.select(
        std_upper("item_id").alias("product_id"),
        std_upper("hospital_id").alias("hospital_id"),
        std_upper("supplier_id").alias("supplier_id"),
        std_upper("item_name").alias("product_name"),
        std_upper("category").alias("category"),
        qty.alias("quantity_on_hand"),
        reorder.alias("reorder_level"),
        safety.alias("safety_stock"),
        F.coalesce(F.col("unit_cost"), F.lit(0.0)).alias("unit_cost"),
        parse_date("last_restocked_date", INVENTORY_DATE_FORMATS).alias("last_restocked_dt"),
        parse_date("record_date", INVENTORY_DATE_FORMATS).alias("record_date"),
        F.col("landed_at"),
    )
    status = rules.stock_status("quantity_on_hand", "safety_stock", "reorder_level")
    df = df.withColumn("stock_status", status)
    return df.withColumns(
        {
            "inventory_id": F.concat_ws(
                "-", F.col("product_id"), F.col("hospital_id"), F.date_format("record_date", "yyyyMMdd")
            ),
            "days_since_restock": F.datediff("record_date", "last_restocked_dt"),
            "inventory_value": F.round(F.col("quantity_on_hand") * F.col("unit_cost"), 2),
            "is_critical_shortage": rules.is_critical_shortage("stock_status"),
            "restock_urgency_score": rules.restock_urgency("stock_status"),
        }
    )


def inventory_quarantine(raw: DataFrame, run_date: str) -> DataFrame:
    return quarantine(raw, inventory_checks(), run_date)


def curate_inventory(raw: DataFrame, ctx: RunContext | None = None) -> DataFrame:
    """Validated, standardised, classified inventory; one row per ``inventory_id``."""
    ctx = ctx or RunContext(job_name=INVENTORY_JOB)
    valid, _ = split_valid(raw, inventory_checks())
    rows = keep_first(inventory_rows(valid), INVENTORY_KEY, inventory_order())
    return stamp_run(rows, ctx).select(*INVENTORY_COLUMNS)


def latest_record_date(raw: DataFrame) -> Column:
    """Scalar subquery: the latest parsed record date of valid inventory rows.

    Keeping one row per id never removes a record date, so this equals the
    latest date of the curated table, at the cost of one partial aggregate.
    """
    valid, _ = split_valid(raw, inventory_checks())
    return inventory_rows(valid).select(F.max("record_date")).scalar()


# ----------------------------------------------------------------------------- shipments

def shipment_order() -> list[Column]:
    """Choice among versions of one shipment: latest delivery, then latest landing."""
    return [
        F.col("actual_delivery_date").desc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
        *_rest(SHIPMENT_TIEBREAK),
    ]


def shipment_rows(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated columns of validated shipment rows, one output row per input row.

    ``keep`` lists raw columns to carry through.
    """
    df = valid.select(
        F.col("id").alias("shipment_id"),
        vendor_code("vendor").alias("supplier_id"),
        std_upper("vendor").alias("supplier_name"),
        facility_code("country").alias("hospital_id"),
        F.col("country").alias("destination_country"),
        std_upper("shipment_mode").alias("carrier"),
        std_upper("item_description").alias("product_name"),
        std_upper("product_group").alias("product_group_raw"),
        parse_date("po_sent_to_vendor_date", SHIPMENT_DATE_FORMATS).alias("ship_date"),
        parse_date("scheduled_delivery_date", SHIPMENT_DATE_FORMATS).alias("expected_delivery_date"),
        parse_date("delivered_to_client_date", SHIPMENT_DATE_FORMATS).alias("actual_delivery_date"),
        rules.first_line_flag("first_line_designation").alias("is_critical"),
        F.coalesce(F.col("line_item_quantity"), F.lit(0)).alias("quantity_shipped"),
        F.coalesce(F.col("line_item_value"), F.lit(0.0)).alias("shipment_cost"),
        F.coalesce(F.col("unit_price"), F.lit(0.0)).alias("cost_per_unit"),
        F.coalesce(F.col("freight_cost_usd"), F.lit(0.0)).alias("freight_cost"),
        F.col("landed_at"),
        *keep,
    )
    df = df.withColumns(
        {
            "priority": rules.shipment_priority("product_group_raw"),
            "planned_transit_days": F.datediff("expected_delivery_date", "ship_date"),
            "actual_transit_days": F.datediff("actual_delivery_date", "ship_date"),
            "delivery_delay_days": F.datediff("actual_delivery_date", "expected_delivery_date"),
        }
    )
    return df.withColumns(
        {
            "sla_threshold_days": rules.sla_days("priority"),
            "is_sla_met": rules.sla_met("actual_delivery_date", "delivery_delay_days"),
            "delivery_performance": rules.delivery_performance("actual_delivery_date", "delivery_delay_days"),
        }
    )


def shipment_quarantine(raw: DataFrame, run_date: str) -> DataFrame:
    return quarantine(raw, shipment_checks(), run_date)


def curate_shipments(raw: DataFrame, ctx: RunContext | None = None) -> DataFrame:
    """Validated shipments with codes, priority, transit and SLA; latest version per id."""
    ctx = ctx or RunContext(job_name=SHIPMENT_JOB)
    valid, _ = split_valid(raw, shipment_checks())
    rows = keep_first(shipment_rows(valid), ["shipment_id"], shipment_order())
    return stamp_run(rows, ctx).select(*SHIPMENT_COLUMNS)


# ----------------------------------------------------------------------------- procurement

def procurement_order() -> list[Column]:
    """Choice among lines of one order: latest order date, then smallest line id."""
    return [F.col("order_date").desc_nulls_last(), F.col("order_item_id").asc_nulls_last()]


def procurement_rows(valid: DataFrame) -> DataFrame:
    """Curated columns of validated order lines; keeps ``order_item_id`` and ``landed_at``."""
    df = valid.select(
        F.concat(F.lit("PO-"), F.col("order_id").cast("string")).alias("purchase_order_id"),
        facility_code(F.coalesce(F.col("customer_state"), F.lit("UNK"))).alias("hospital_id"),
        vendor_code(F.coalesce(F.col("department_name"), F.lit("UNKNOWN"))).alias("supplier_id"),
        parse_date("order_date_dateorders", PROCUREMENT_DATE_FORMATS).alias("order_date"),
        parse_date("shipping_date_dateorders", PROCUREMENT_DATE_FORMATS).alias("ship_date"),
        std_upper("product_name").alias("product_name"),
        std_upper(F.coalesce(F.col("category_name"), F.lit("GENERAL"))).alias("category"),
        F.col("order_item_quantity").alias("quantity_ordered"),
        F.col("product_price").alias("unit_price"),
        F.col("order_item_total").alias("total_order_value"),
        F.col("days_for_shipment_scheduled").alias("lead_time_days"),
        rules.po_status("order_status").alias("po_status"),
        rules.approval_level("shipping_mode").alias("approval_level"),
        rules.order_sla_met("late_delivery_risk").alias("is_sla_met"),
        F.col("order_item_id"),
        F.col("landed_at"),
    )
    df = df.withColumn("budget_amount", rules.budget_amount("total_order_value"))
    return df.withColumn("cost_variance_pct", rules.cost_variance_pct("total_order_value", "budget_amount"))


def procurement_quarantine(raw: DataFrame, run_date: str) -> DataFrame:
    return quarantine(raw, procurement_checks(), run_date)


def curate_procurement(raw: DataFrame, ctx: RunContext | None = None) -> DataFrame:
    """Validated order lines with keys, budget variance, status and approval; one row per order."""
    ctx = ctx or RunContext(job_name=PROCUREMENT_JOB)
    valid, _ = split_valid(raw, procurement_checks())
    rows = keep_first(procurement_rows(valid), ["purchase_order_id"], procurement_order())
    return stamp_run(rows, ctx).select(*PROCUREMENT_COLUMNS)
