"""Planning tables: open reorders, stock transfers, order budgets, freight cost and activity per calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carechain.functions.codes import std_upper
from carechain.functions.dates import INVENTORY_DATE_FORMATS, parse_date
from carechain.functions.metrics import count_where, ratio, round2
from carechain.operators.curation import shipment_order, shipment_rows
from carechain.operators.dedupe import keep_first
from carechain.operators.kpis import delivered
from carechain.operators.validation import shipment_checks, split_valid


def carrier_cost_per_kg(raw: DataFrame) -> DataFrame:
    """Freight cost per kilogram by carrier and destination, heavy shipments weighing more than light ones.

    Input is the raw shipment feed: curated rows hold no weight and turn a missing freight cost into 0.  Only
    shipments with a known weight above 0 and a known freight cost are priced.
    """
    measures = ("weight_kilograms", "freight_cost_usd")
    valid, _ = split_valid(raw, shipment_checks())
    order = [*shipment_order(), *[F.col(c).desc_nulls_last() for c in measures]]
    ship = keep_first(shipment_rows(valid, keep=measures), ["shipment_id"], order)
    weight, freight, endless = F.col("weight_kilograms"), F.col("freight_cost_usd"), F.lit(float("inf"))
    priced = (weight > 0) & (weight < endless) & (freight >= 0) & (freight < endless)
    total = lambda amount: F.coalesce(F.sum(F.when(priced, amount)), F.lit(0.0))
    costs = ship.groupBy("carrier", std_upper("destination_country").alias("destination")).agg(
        F.count(F.lit(1)).alias("shipments"),
        count_where(priced).alias("priced_shipments"),
        total(weight).alias("total_weight_kg"),
        total(freight).alias("total_freight_usd"),
    )
    return costs.withColumn("cost_per_kg", ratio("total_freight_usd", "total_weight_kg"))


def inbound_consignments(ship: DataFrame, consignments: DataFrame) -> DataFrame:
    """Consignments of curated shipments that are still on their way: product_id, hospital_id and quantity_allocated."""
    travelling = (
        ship.groupBy(F.trim("shipment_id").alias("shipment_id"))
        .agg(F.max("actual_delivery_date").alias("_delivered"))
        .where(F.col("_delivered").isNull())
    )
    named = consignments.dropDuplicates(["consignment_id"]).select(
        F.trim("shipment_id").alias("shipment_id"), std_upper("item_id").alias("product_id"),
        std_upper("hospital_id").alias("hospital_id"), "quantity_allocated",
    )
    return named.join(travelling, "shipment_id", "left_semi").drop("shipment_id")


def reorder_backlog(positions: DataFrame, inbound: DataFrame) -> DataFrame:
    """Positions below their reorder level without an inbound consignment of the product to that hospital.

    ``positions`` are latest stock positions with reorder_level and unit_cost.  ``inbound_elsewhere`` counts what is on
    its way to other hospitals, or to none named.
    """
    coming = inbound.groupBy("product_id", "hospital_id").agg(F.count(F.lit(1)).alias("n"))
    elsewhere = coming.groupBy("product_id").agg(F.sum("n").alias("inbound_elsewhere"))
    low = positions.where(F.col("quantity_on_hand") < F.col("reorder_level"))
    uncovered = low.join(coming, ["product_id", "hospital_id"], "left_anti").join(elsewhere, "product_id", "left")
    shortfall = F.col("reorder_level").cast("long") - F.col("quantity_on_hand")
    return uncovered.select(
        "product_id", "hospital_id", "record_date", "quantity_on_hand", "reorder_level",
        shortfall.alias("shortfall_units"),
        round2(shortfall * F.col("unit_cost")).alias("shortfall_value"),
        F.coalesce("inbound_elsewhere", F.lit(0)).alias("inbound_elsewhere"),
    )


def issued_since(positions: DataFrame, issues: DataFrame, days: int) -> DataFrame:
    """Units that wards drew from each position in the ``days`` days up to its record_date, that day included.

    Returns product_id, hospital_id and issued_units for positions with issues; returns to stock count against them.
    Issues are summed by day before they meet the positions, so a busy position costs no more than its days.
    """
    per_day = issues.dropDuplicates(["issue_id"]).groupBy(
        std_upper("item_id").alias("product_id"), std_upper("hospital_id").alias("hospital_id"),
        parse_date("issue_date", INVENTORY_DATE_FORMATS).alias("day"),
    ).agg(F.sum(F.coalesce("quantity_issued", F.lit(0))).alias("units"))
    age = F.datediff("record_date", "day")
    drawn = positions.select("product_id", "hospital_id", "record_date").join(per_day, ["product_id", "hospital_id"])
    return drawn.where((age >= 0) & (age < days)).groupBy("product_id", "hospital_id").agg(F.sum("units").alias("issued_units"))


def with_supply(positions: DataFrame, issues: DataFrame, days: int) -> DataFrame:
    """Add issued_units, avg_daily_issues and days_of_supply to stock positions; without issues stock has no days_of_supply."""
    known = positions.join(issued_since(positions, issues, days), ["product_id", "hospital_id"], "left")
    units = F.greatest(F.coalesce("issued_units", F.lit(0)), F.lit(0)).cast("long")
    known = known.withColumn("issued_units", units).withColumn("avg_daily_issues", F.col("issued_units") / F.lit(float(days)))
    return known.withColumn("days_of_supply", F.when(F.col("issued_units") > 0, F.col("quantity_on_hand") / F.col("avg_daily_issues")))


def lead_times(ship: DataFrame, consignments: DataFrame) -> DataFrame:
    """Mean transit days of the delivered shipments that carried each product; a shipment counts once for a product."""
    carried = consignments.select(F.trim("shipment_id").alias("shipment_id"), std_upper("item_id").alias("product_id")).distinct()
    arrived = delivered(ship).select(F.trim("shipment_id").alias("shipment_id"), "actual_transit_days")
    return arrived.join(carried.where("product_id is not null"), "shipment_id").groupBy("product_id").agg(
        F.avg("actual_transit_days").alias("lead_time_days")
    )


def replenishment_plan(positions: DataFrame, issues: DataFrame, ship: DataFrame, consignments: DataFrame, days: int = 30) -> DataFrame:
    """What to order for each stock position, from what wards really use and how long deliveries really take.

    ``positions`` are latest stock positions with safety_stock.  The reorder point covers the demand of one delivery time
    and the safety stock; the order fills the gap that stock on hand and consignments on their way leave.  Products that
    were never delivered take the mean time of all deliveries.  Positions without issues have no days_of_supply.
    """
    inbound = inbound_consignments(ship, consignments).groupBy("product_id", "hospital_id").agg(
        F.sum(F.coalesce("quantity_allocated", F.lit(0))).alias("inbound_units")
    )
    usual = delivered(ship).select(F.avg("actual_transit_days")).scalar()
    known = with_supply(positions, issues, days).join(inbound, ["product_id", "hospital_id"], "left")
    known = known.join(lead_times(ship, consignments), "product_id", "left").withColumns({
        "inbound_units": F.coalesce("inbound_units", F.lit(0)).cast("long"),
        "lead_time_days": F.coalesce("lead_time_days", usual),
    })
    planned = known.withColumn("reorder_point", F.col("avg_daily_issues") * F.col("lead_time_days") + F.col("safety_stock"))
    missing = F.col("reorder_point") - F.col("quantity_on_hand") - F.col("inbound_units")
    return planned.select(
        "product_id", "hospital_id", "record_date", "quantity_on_hand", "safety_stock", "issued_units", "avg_daily_issues",
        "days_of_supply", "lead_time_days", "reorder_point", "inbound_units",
        F.when(missing.isNotNull(), F.greatest(missing, F.lit(0.0))).alias("order_units"),
    )


def _exact_pct(value: Column, base: Column) -> Column:
    """By how many percent ``value`` exceeds ``base``, in decimals: 220.01 exceeds 200 by 10.005, which rounds to 10.01."""
    value, base = value.cast("decimal(18,4)"), base.cast("decimal(18,4)")
    return F.when(base != 0, F.round((value - base) * 100 / base, 2)).cast("double")


def order_budget_variance(spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """Full spend of every order against the latest revision of its approved budget.

    ``spend`` has purchase_order_id and total_value.  A latest revision without an amount leaves the order without a
    budget; no earlier revision stands in.
    """
    latest = budgets.groupBy("order_id").agg(F.max(F.struct("revision", "approved_budget")).alias("_b")).select(
        F.concat(F.lit("PO-"), F.col("order_id").cast("string")).alias("purchase_order_id"), "_b.*"
    )
    compared = spend.select("purchase_order_id", "total_value").join(latest, "purchase_order_id", "left").withColumn(
        "variance_pct", _exact_pct(F.col("total_value"), F.col("approved_budget"))
    )
    variance = F.col("variance_pct")
    status = (
        F.when(variance.isNull(), "NO_BUDGET").when(variance > 10, "ALERT")
        .when(variance.between(-5, 5), "ON_TARGET").otherwise("OFF_TARGET")
    )
    return compared.withColumn("status", status)


def stock_transfers(positions: DataFrame) -> DataFrame:
    """Cover shortages from surplus stock of the same product in other hospitals.

    ``positions`` are latest stock positions with reorder_level.  Per product, the most urgent needs and the largest
    surpluses queue up as lengths on one line of units.  Each stretch between two neighbouring ends on that line belongs
    to one giver and one receiver, so running sums pair them without joining hospitals with each other.
    """
    held, level = F.col("quantity_on_hand").cast("long"), F.col("reorder_level").cast("long")
    side = F.when(held < level, "receives").when(F.col("stock_status") == "OVERSTOCK", "gives")
    units = F.when(held < level, level - held).otherwise(F.least(held - 3 * level, held))
    queued = positions.select(
        "product_id", "hospital_id", side.alias("side"), units.alias("units"),
        F.when(held < level, F.col("restock_urgency_score")).alias("urgency"),
    ).where("side is not null and units > 0")
    queue = Window.partitionBy("product_id", "side").orderBy(F.desc("urgency"), F.desc("units"), "hospital_id")
    ends = queued.withColumn("end", F.sum("units").over(queue.rowsBetween(Window.unboundedPreceding, 0)))
    line = Window.partitionBy("product_id").orderBy("end", "side")
    onward = line.rowsBetween(0, Window.unboundedFollowing)
    owner = lambda role: F.first(F.when(F.col("side") == role, F.struct("hospital_id", "units")), True).over(onward)
    stretches = ends.select(
        "product_id", (F.col("end") - F.lag("end", 1, 0).over(line)).alias("moved"),
        owner("gives").alias("giver"), owner("receives").alias("receiver"),
    )
    return stretches.where("moved > 0 and giver is not null and receiver is not null").select(
        "product_id", F.col("giver.hospital_id").alias("from_hospital_id"),
        F.col("receiver.hospital_id").alias("to_hospital_id"), F.col("moved").alias("units"),
        F.col("receiver.units").alias("need_units"), F.col("giver.units").alias("surplus_units"),
    )


def calendar_activity(calendar: DataFrame, inventory: DataFrame, shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every day of the calendar with the staged snapshots, shipments, deliveries and orders that refer to it."""
    days = {
        "snapshot_count": inventory.select(F.col("record_date").alias("full_date")),
        "shipped_count": shipments.select(F.col("ship_date").alias("full_date")),
        "delivered_count": shipments.select(F.col("actual_delivery_date").alias("full_date")),
        "order_count": orders.select(F.col("order_date").alias("full_date")),
    }
    out = calendar
    for name, dates in days.items():
        out = out.join(dates.groupBy("full_date").agg(F.count(F.lit(1)).alias(name)), "full_date", "left")
    return out.select(*calendar.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in days])
