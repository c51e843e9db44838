"""What real consumption tells: which products carry the value used, and what the outage of a supplier would hit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carechain.functions.codes import std_upper
from carechain.functions.dates import INVENTORY_DATE_FORMATS, parse_date
from carechain.functions.metrics import count_where
from carechain.operators.planning import with_supply

#: Shares of the value above a product, in percent, from which it no longer belongs to class A, and to class B.
CLASS_A, CLASS_B = 80, 95


def issued_value(issues: DataFrame, inventory: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units and value that hospitals drew of each product from ``first`` to ``last``: product_id, issued_units, issued_value.

    An issue costs what the latest snapshot of its product at its hospital says on that day; without one, or without a
    finite cost, nothing.  Issues are summed by day first, so snapshots and issues of a position, one row a day each,
    meet in a window and not in a join of every issue with every snapshot.
    """
    position = ["product_id", "hospital_id"]
    drawn = issues.dropDuplicates(["issue_id"]).select(
        std_upper("item_id").alias("product_id"), std_upper("hospital_id").alias("hospital_id"),
        parse_date("issue_date", INVENTORY_DATE_FORMATS).alias("day"), F.coalesce("quantity_issued", F.lit(0)).alias("units"),
    ).where("product_id is not null and hospital_id is not null").where(F.col("day").between(first, last))
    per_day = drawn.groupBy(*position, "day").agg(F.sum("units").alias("units")).withColumn("cost", F.lit(None).cast("double"))
    costs = inventory.where(F.col("record_date") <= F.lit(last)).select(
        *position, F.col("record_date").alias("day"), F.lit(None).cast("long").alias("units"), F.col("unit_cost").alias("cost")
    )
    until = Window.partitionBy(*position).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cost = F.last("cost", ignorenulls=True).over(until)
    valued = per_day.unionByName(costs).withColumn("known", cost).where("units is not null")
    finite = F.abs("known") < float("inf")  # false for NaN, which counts as greater
    return valued.groupBy("product_id").agg(
        F.sum("units").alias("issued_units"),
        F.sum(F.when(finite, F.col("units") * F.col("known")).otherwise(0.0)).alias("issued_value"),
    )


def abc_classes(used: DataFrame, products: DataFrame) -> DataFrame:
    """Classes A, B and C of products by the value used, most valuable first.

    ``share_above_pct`` is the share of the total value that higher-ranked products hold, null when there is none.  The
    running sum is taken within bands of similar value, and over the few bands, so no task sorts the whole catalogue.
    """
    value = F.greatest("issued_value", F.lit(0.0))
    banded = used.withColumn("band", F.floor(F.log1p(value) * 8))
    higher = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy("band").agg(F.sum(value).alias("held")).select(  # at most 8 * log(largest double) = 5,700 rows
        "band", F.coalesce(F.sum("held").over(higher), F.lit(0.0)).alias("higher"), F.sum("held").over(Window.partitionBy()).alias("total")
    )
    ahead = Window.partitionBy("band").orderBy(F.desc("issued_value"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    above = F.col("higher") + F.coalesce(F.sum(value).over(ahead), F.lit(0.0))
    ranked = banded.join(F.broadcast(bands), "band").withColumn("share_above_pct", F.when(F.col("total") > 0, above * 100 / F.col("total")))
    share = F.col("share_above_pct")
    return ranked.join(products.select("product_id", "is_critical"), "product_id", "left").select(
        "product_id", "is_critical", "issued_units", "issued_value", "share_above_pct",
        F.when(share < CLASS_A, "A").when(share < CLASS_B, "B").otherwise("C").alias("stock_class"),
    )


def supplier_outage_impact(
    positions: DataFrame, issues: DataFrame, products: DataFrame, suppliers: DataFrame, days: int = 30, horizon_days: int = 30
) -> DataFrame:
    """What each supplier's outage would hit: positions and hospitals that run dry, and products nobody else supplies.

    ``positions`` are latest stock positions with supplier_id.  One runs dry when it is empty or its stock lasts less
    than ``horizon_days`` at the consumption of the last ``days``.  A product is sole-source when all its positions that
    name a supplier name the same one, so it counts for exactly one supplier.
    """
    dry = F.coalesce((F.col("quantity_on_hand") == 0) | (F.col("days_of_supply") < horizon_days), F.lit(False))
    supplied = with_supply(positions.where("supplier_id is not null"), issues, days).withColumn("dry", dry)
    hit = supplied.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("position_count"),
        F.count_distinct("hospital_id").alias("hospital_count"),
        count_where(F.col("dry")).alias("dry_positions"),
        F.count_distinct(F.when(F.col("dry"), F.col("hospital_id"))).alias("dry_hospitals"),
    )
    sources = positions.groupBy("product_id").agg(F.min("supplier_id").alias("supplier_id"), F.max("supplier_id").alias("other"))
    sole = sources.where("supplier_id = other").join(products.select("product_id", "is_critical"), "product_id", "left")
    alone = sole.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("sole_source_products"),
        F.sort_array(F.collect_list(F.when(F.col("is_critical"), F.col("product_id")))).alias("critical_products"),
    )
    current = suppliers.where("is_current").select("supplier_id", "supplier_name", "reliability_tier")
    return hit.join(alone, "supplier_id", "left").join(current, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "reliability_tier", "position_count", "hospital_count", "dry_positions", "dry_hospitals",
        F.coalesce("sole_source_products", F.lit(0)).alias("sole_source_products"),
        F.coalesce("critical_products", F.array().cast("array<string>")).alias("critical_products"),
    )
