"""Row validation: tag each raw row with its first failing reason.

A check is ``(reason, predicate)``; checks run in order, the first true
predicate names the reason, and a NULL predicate passes.  Tagging once and
filtering twice gives the curated input and the quarantine from one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.functions.dates import SHIPMENT_DATE_FORMATS, parse_date

REASON = "quarantine_reason"


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    expr = None
    for reason, pred in checks:
        expr = F.when(pred, reason) if expr is None else expr.when(pred, reason)
    return expr if expr is not None else F.lit(None).cast("string")


def inventory_checks() -> list[tuple[str, Column]]:
    return [
        ("MISSING_ITEM_ID", F.col("item_id").isNull()),
        ("MISSING_HOSPITAL_ID", F.col("hospital_id").isNull()),
        ("NEGATIVE_QUANTITY", F.col("quantity_on_hand") < 0),
        ("INVALID_UNIT_COST", F.col("unit_cost") < 0),
    ]


def shipment_checks(date_formats: tuple[str, ...] = SHIPMENT_DATE_FORMATS) -> list[tuple[str, Column]]:
    """Shipment checks; validation accepts the same date layouts as the transform."""
    return [
        ("MISSING_SHIPMENT_ID", F.col("id").isNull()),
        ("MISSING_VENDOR", F.col("vendor").isNull()),
        ("INVALID_SHIP_DATE", parse_date("po_sent_to_vendor_date", date_formats).isNull()),
        ("INVALID_SCHED_DATE", parse_date("scheduled_delivery_date", date_formats).isNull()),
    ]


def procurement_checks() -> list[tuple[str, Column]]:
    return [
        ("MISSING_ORDER_ID", F.col("order_id").isNull()),
        ("MISSING_PRODUCT", F.col("product_name").isNull()),
        ("INVALID_QUANTITY", F.col("order_item_quantity") <= 0),
    ]


def tag(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``quarantine_reason``: the first failing check, NULL for a valid row."""
    return df.withColumn(REASON, first_failure(checks))


def passes(checks: Sequence[tuple[str, Column]]) -> Column:
    """True when no check holds, written as a conjunction so that null checks reach the scan."""
    cond = F.lit(True)
    for _, pred in checks:
        cond = cond & ~F.coalesce(pred, F.lit(False))
    return cond


def split_valid(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their reason)."""
    good = df.where(passes(checks))
    bad = tag(df, checks).where(F.col(REASON).isNotNull())
    return good, bad


def quarantine(df: DataFrame, checks: Sequence[tuple[str, Column]], run_date: str) -> DataFrame:
    """Rejected rows, raw columns unchanged, with reason and ``run_date``; repeats stay."""
    _, bad = split_valid(df, checks)
    return bad.withColumn("run_date", F.lit(run_date))
