"""Typed, filtered staging views that the marts read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.functions.codes import std_lower, std_upper

ACCEPTED_SUPPLIER_TYPES = ["DISTRIBUTOR", "MANUFACTURER", "GPO", "WHOLESALER"]
PLACEHOLDER_CARRIERS = ["N/A", "TBD", "UNKNOWN"]


def _dec(col: str, precision: int, scale: int):
    # Rounds half-up to the target scale; try_cast keeps an out-of-range value NULL.
    return F.round(F.col(col), scale).try_cast(f"decimal({precision},{scale})")


def stage_inventory(inv: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows with ids, a record date and non-negative stock; standardise and type money.

    Staging an already staged table changes nothing.  ``keep`` lists extra input
    columns to carry through, such as a batch label.
    """
    kept = inv.where(
        F.col("inventory_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("hospital_id").isNotNull()
        & F.col("record_date").isNotNull()
        & (F.col("quantity_on_hand") >= 0)
    )
    return kept.select(
        std_upper("inventory_id").alias("inventory_id"),
        std_upper("product_id").alias("product_id"),
        std_upper("hospital_id").alias("hospital_id"),
        std_upper("supplier_id").alias("supplier_id"),
        std_upper("product_name").alias("product_name"),
        std_upper("category").alias("category"),
        "quantity_on_hand",
        "reorder_level",
        "safety_stock",
        _dec("unit_cost", 10, 4).alias("unit_cost"),
        _dec("inventory_value", 14, 2).alias("inventory_value"),
        "last_restocked_dt",
        "record_date",
        std_upper("stock_status").alias("stock_status"),
        "is_critical_shortage",
        "restock_urgency_score",
        "days_since_restock",
        "etl_run_date",
        "etl_load_ts",
        *keep,
    )


def stage_shipments(ship: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep shipments with id, supplier and ship date and a real carrier; standardise and type money.

    ``NOT IN`` semantics: a NULL carrier is dropped as well as the placeholders.
    """
    carrier = std_upper("carrier")
    kept = ship.where(
        F.col("shipment_id").isNotNull()
        & F.col("supplier_id").isNotNull()
        & F.col("ship_date").isNotNull()
        & carrier.isNotNull()
        & ~carrier.isin(*PLACEHOLDER_CARRIERS)
    )
    return kept.select(
        std_upper("shipment_id").alias("shipment_id"),
        std_upper("supplier_id").alias("supplier_id"),
        std_upper("supplier_name").alias("supplier_name"),
        std_upper("hospital_id").alias("hospital_id"),
        std_upper("destination_country").alias("destination_country"),
        "ship_date",
        "expected_delivery_date",
        "actual_delivery_date",
        std_upper("priority").alias("priority"),
        carrier.alias("carrier"),
        std_upper("delivery_performance").alias("delivery_performance"),
        std_upper("product_name").alias("product_name"),
        std_upper("product_group_raw").alias("product_group"),
        "quantity_shipped",
        _dec("shipment_cost", 12, 2).alias("shipment_cost"),
        _dec("cost_per_unit", 10, 4).alias("cost_per_unit"),
        _dec("freight_cost", 12, 2).alias("freight_cost"),
        "planned_transit_days",
        "actual_transit_days",
        "delivery_delay_days",
        "sla_threshold_days",
        "is_sla_met",
        "is_critical",
        "etl_run_date",
        "etl_load_ts",
        *keep,
    )


def stage_procurement(po: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep orders with id, order date and a positive quantity; standardise and type money."""
    kept = po.where(
        F.col("purchase_order_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("quantity_ordered") > 0)
    )
    return kept.select(
        std_upper("purchase_order_id").alias("purchase_order_id"),
        std_upper("hospital_id").alias("hospital_id"),
        std_upper("supplier_id").alias("supplier_id"),
        std_upper("product_name").alias("product_name"),
        std_upper("category").alias("category"),
        "order_date",
        "ship_date",
        "quantity_ordered",
        _dec("unit_price", 10, 4).alias("unit_price"),
        _dec("total_order_value", 14, 2).alias("total_order_value"),
        _dec("budget_amount", 14, 2).alias("budget_amount"),
        _dec("cost_variance_pct", 6, 2).alias("cost_variance_pct"),
        "lead_time_days",
        std_upper("po_status").alias("po_status"),
        std_upper("approval_level").alias("approval_level"),
        "is_sla_met",
        "etl_run_date",
        "etl_load_ts",
        *keep,
    )


def stage_suppliers(feed: DataFrame) -> DataFrame:
    """Supplier master rows of every extract with ids, a name and one of the four accepted types.

    The type is checked on the raw text, so ``distributor`` or a padded value is dropped.
    """
    kept = feed.where(
        F.col("supplier_id").isNotNull()
        & F.col("supplier_name").isNotNull()
        & F.col("supplier_type").isin(*ACCEPTED_SUPPLIER_TYPES)
    )
    return kept.select(
        std_upper("supplier_id").alias("supplier_id"),
        std_upper("supplier_name").alias("supplier_name"),
        std_upper("supplier_type").alias("supplier_type"),
        std_upper("country").alias("country"),
        std_upper("state").alias("state"),
        std_upper("city").alias("city"),
        std_lower("contact_email").alias("contact_email"),
        "contract_start_dt",
        "contract_end_dt",
        std_upper("payment_terms").alias("payment_terms"),
        "preferred_flag",
        std_upper("reliability_tier").alias("reliability_tier"),
        "reliability_score",
        "is_active",
        "extract_date",
    )
