"""Fact tables: staged rows with dimension keys looked up by natural key.

Every lookup is a left join on a dimension that is unique on the join key, so
row counts never change and a miss leaves a NULL key.  Dimensions are built
from master tables (hospitals, products, supplier versions) that grow slowly;
Spark broadcasts one when its measured size is small and shuffles it otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.context import RunContext
from carechain.operators.curation import (
    inventory_order,
    inventory_rows,
    shipment_order,
    shipment_rows,
    stamp_run,
)
from carechain.operators.dedupe import keep_first
from carechain.operators.dimensions import (
    active_hospitals,
    calendar_key,
    current_suppliers,
    product_by_name,
)
from carechain.operators.incremental import BATCH, replay_landings
from carechain.operators.staging import stage_inventory, stage_shipments
from carechain.operators.validation import inventory_checks, shipment_checks, split_valid
from carechain.functions.dates import utc_day, utc_timestamp

INVENTORY_FACT_COLUMNS = [
    "date_key", "hospital_key", "product_key", "supplier_key", "inventory_id", "quantity_on_hand",
    "reorder_level", "safety_stock", "unit_cost", "inventory_value", "last_restocked_dt",
    "days_since_restock", "restock_urgency_score", "stock_status", "is_critical_shortage",
    "record_date", "etl_load_ts", "updated_at",
]
SHIPMENT_FACT_COLUMNS = [
    "ship_date_key", "delivery_date_key", "supplier_key", "hospital_key", "product_key", "shipment_id",
    "quantity_shipped", "shipment_cost", "cost_per_unit", "freight_cost", "planned_transit_days",
    "actual_transit_days", "delivery_delay_days", "sla_threshold_days", "priority", "carrier",
    "delivery_performance", "is_sla_met", "is_critical", "ship_date", "expected_delivery_date",
    "actual_delivery_date", "etl_load_ts", "updated_at",
]
PROCUREMENT_FACT_COLUMNS = [
    "order_date_key", "supplier_key", "hospital_key", "product_key", "purchase_order_id",
    "quantity_ordered", "unit_price", "total_order_value", "budget_amount", "cost_variance_pct",
    "lead_time_days", "po_status", "approval_level", "is_sla_met", "order_date", "etl_run_date",
    "etl_load_ts",
]

SHIPMENT_WATERMARK_FLOOR = dt.date(2006, 1, 1)


def _lookup(fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, key: str, alias: str) -> DataFrame:
    d = dim.select(F.col(dim_col).alias(f"_{alias}_k"), F.col(key).alias(alias))
    return fact.join(d, fact[fact_col] == d[f"_{alias}_k"], "left").drop(f"_{alias}_k")


def inventory_fact(staged: DataFrame, dim_hospital: DataFrame, dim_product: DataFrame,
                   dim_supplier: DataFrame, updated_at) -> DataFrame:
    """Staged inventory with date, active hospital, product and current supplier keys."""
    f = staged.withColumn("date_key", calendar_key("record_date"))
    f = _lookup(f, active_hospitals(dim_hospital), "hospital_id", "hospital_id", "hospital_key", "hospital_key")
    f = _lookup(f, dim_product, "product_id", "product_id", "product_key", "product_key")
    f = _lookup(f, current_suppliers(dim_supplier), "supplier_id", "supplier_id", "supplier_key", "supplier_key")
    return f.withColumn("updated_at", utc_timestamp(updated_at)).select(*INVENTORY_FACT_COLUMNS)


def shipment_fact(staged: DataFrame, dim_hospital: DataFrame, dim_product: DataFrame,
                  dim_supplier: DataFrame, updated_at) -> DataFrame:
    """Staged shipments with ship and delivery date keys, supplier, hospital and product keys.

    Products are matched by name through ``product_by_name`` (one product per
    name), so repeated names never multiply shipments.
    """
    f = staged.withColumns(
        {"ship_date_key": calendar_key("ship_date"), "delivery_date_key": calendar_key("actual_delivery_date")}
    )
    f = _lookup(f, current_suppliers(dim_supplier), "supplier_id", "supplier_id", "supplier_key", "supplier_key")
    f = _lookup(f, active_hospitals(dim_hospital), "hospital_id", "hospital_id", "hospital_key", "hospital_key")
    f = _lookup(f, product_by_name(dim_product), "product_name", "product_name", "product_key", "product_key")
    return f.withColumn("updated_at", utc_timestamp(updated_at)).select(*SHIPMENT_FACT_COLUMNS)


def procurement_fact(staged: DataFrame, dim_hospital: DataFrame, dim_product: DataFrame,
                     dim_supplier: DataFrame) -> DataFrame:
    """Staged orders with order date, supplier, hospital and product keys, rebuilt in full."""
    f = staged.withColumn("order_date_key", calendar_key("order_date"))
    f = _lookup(f, current_suppliers(dim_supplier), "supplier_id", "supplier_id", "supplier_key", "supplier_key")
    f = _lookup(f, active_hospitals(dim_hospital), "hospital_id", "hospital_id", "hospital_key", "hospital_key")
    f = _lookup(f, product_by_name(dim_product), "product_name", "product_name", "product_key", "product_key")
    f = f.withColumns(
        {
            "lead_time_days": F.col("lead_time_days").try_cast("smallint"),
            "etl_run_date": F.try_to_date("etl_run_date"),
        }
    )
    return f.select(*PROCUREMENT_FACT_COLUMNS)


# ----------------------------------------------------------------------------- per-landing batches

def inventory_batches(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Each landing day's inventory curated and staged on its own, labelled ``_batch``."""
    valid, _ = split_valid(raw, inventory_checks())
    rows = inventory_rows(valid).withColumn(BATCH, utc_day("landed_at"))
    per_batch = keep_first(rows, [BATCH, "inventory_id"], inventory_order())
    return stage_inventory(stamp_run(per_batch, ctx), keep=(BATCH,))


def shipment_batches(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Each landing day's shipments curated and staged on their own, one row per staged id."""
    valid, _ = split_valid(raw, shipment_checks())
    rows = shipment_rows(valid).withColumn(BATCH, utc_day("landed_at"))
    curated = keep_first(rows, [BATCH, "shipment_id"], shipment_order())
    staged = stage_shipments(stamp_run(curated, ctx), keep=(BATCH, "landed_at"))
    rest = [F.col(c).desc_nulls_last() for c in staged.columns
            if c not in (BATCH, "landed_at", "actual_delivery_date", "supplier_id") and not c.startswith("etl_")]
    rest.append(F.col("supplier_id").desc_nulls_last())
    order = [F.col("actual_delivery_date").desc_nulls_last(), F.col("landed_at").desc_nulls_last(), *rest]
    return keep_first(staged, [BATCH, "shipment_id"], order).drop("landed_at")


def landing_days(raw: DataFrame) -> DataFrame:
    return raw.select(utc_day("landed_at").alias(BATCH)).distinct()


def load_inventory_fact(raw: DataFrame, dims: dict, ctx: RunContext, lookback_days: int = 0) -> DataFrame:
    """Final inventory fact after loading every landing day in order (record-date watermark).

    An empty target takes every row, so a landing day whose rows were all
    rejected changes nothing and the landing days need not be listed apart.
    """
    final = replay_landings(inventory_batches(raw, ctx), ["inventory_id"], "record_date", lookback_days)
    return inventory_fact(final, dims["hospital"], dims["product"], dims["supplier"], ctx.load_time)


def load_shipment_fact(raw: DataFrame, dims: dict, ctx: RunContext, lookback_days: int = 0) -> DataFrame:
    """Final shipment fact after loading every landing day in order (ship-date watermark)."""
    final = replay_landings(
        shipment_batches(raw, ctx), ["shipment_id"], "ship_date", lookback_days,
        floor=SHIPMENT_WATERMARK_FLOOR, batches=landing_days(raw),
    )
    return shipment_fact(final, dims["hospital"], dims["product"], dims["supplier"], ctx.load_time)
