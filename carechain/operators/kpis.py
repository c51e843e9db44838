"""Operational KPIs: grouped aggregates that Spark runs as partial + final hash aggregation.

Every KPI groups by a small number of low-cardinality keys, so the map side
collapses each task's rows to a handful of partial rows before the shuffle; a
hot key (one hospital or one carrier holding a third of the rows) is combined
map-side and never reaches one reducer whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carechain.functions import rules
from carechain.functions.dates import month_start
from carechain.functions.metrics import count_where, pct, ratio, round2


def _stamp(df: DataFrame, category: str, run_date: str) -> DataFrame:
    return df.withColumns({"kpi_category": F.lit(category), "etl_run_date": F.lit(run_date)})


def _inventory_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_skus"),
        count_where(F.col("stock_status") == "STOCKOUT").alias("stockout_count"),
        count_where(F.col("is_critical_shortage")).alias("critical_shortage_count"),
        F.sum(F.col("quantity_on_hand").cast("long")).alias("total_units_on_hand"),
        F.sum("inventory_value").cast("double").alias("total_inventory_value"),
    ]


def _fill_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "inventory_fill_rate_pct": pct(F.col("total_skus") - F.col("stockout_count"), F.col("total_skus")),
            "stockout_pct": pct("stockout_count", "total_skus"),
        }
    )


def inventory_kpis(inv: DataFrame, run_date: str) -> DataFrame:
    """Per record date, category and hospital: counts, units, value, urgency, fill rate, stockout %."""
    agg = inv.groupBy("record_date", "category", "hospital_id").agg(
        *_inventory_measures(), F.avg("restock_urgency_score").alias("avg_urgency_score")
    )
    out = _fill_rates(agg)
    return _stamp(out, "INVENTORY", run_date).select(
        "record_date", "category", "hospital_id", "total_skus", "stockout_count", "critical_shortage_count",
        "total_units_on_hand", "total_inventory_value", "avg_urgency_score", "inventory_fill_rate_pct",
        "stockout_pct", "kpi_category", "etl_run_date",
    )


def delivered(ship: DataFrame) -> DataFrame:
    return ship.where(F.col("actual_delivery_date").isNotNull())


def shipment_kpis(ship: DataFrame, run_date: str) -> DataFrame:
    """Delivered shipments per ship month, priority and carrier."""
    agg = (
        delivered(ship)
        .withColumn("month", F.date_trunc("month", F.col("ship_date").cast("timestamp")))
        .groupBy("month", "priority", "carrier")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            count_where(F.col("is_sla_met")).alias("on_time_count"),
            count_where(~F.col("is_sla_met")).alias("delayed_count"),
            F.avg("actual_transit_days").alias("avg_delivery_days"),
            F.avg("delivery_delay_days").alias("avg_delay_days"),
            F.sum("shipment_cost").alias("total_shipment_cost"),
            F.avg("cost_per_unit").alias("avg_cost_per_unit"),
        )
    )
    out = agg.withColumn("shipment_sla_pct", pct("on_time_count", "total_shipments"))
    return _stamp(out, "SHIPMENT", run_date)


def supplier_reliability(ship: DataFrame, run_date: str) -> DataFrame:
    """Score each supplier by on-time rate and mean delay over delivered shipments; assign a tier."""
    agg = delivered(ship).groupBy("supplier_id", "supplier_name").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(F.col("is_sla_met")).alias("on_time_deliveries"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.avg("cost_per_unit").alias("avg_cost_per_unit"),
        F.sum("freight_cost").alias("total_freight_cost"),
    )
    out = agg.withColumn("on_time_rate", pct("on_time_deliveries", "total_shipments"))
    out = out.withColumn("reliability_score", rules.reliability_score("on_time_rate", "avg_delay_days"))
    out = out.withColumn("reliability_tier", rules.reliability_tier("reliability_score"))
    return _stamp(out, "SUPPLIER", run_date)


def procurement_kpis(po: DataFrame, run_date: str) -> DataFrame:
    """Spend against budget per order month and category; cancelled orders count."""
    agg = (
        po.withColumn("month", F.date_trunc("month", F.col("order_date").cast("timestamp")))
        .groupBy("month", "category")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_order_value").alias("actual_spend"),
            F.sum("budget_amount").alias("budget_spend"),
            F.avg("cost_variance_pct").alias("avg_cost_variance_pct"),
            F.sum(F.col("quantity_ordered").cast("long")).alias("total_units_ordered"),
        )
    )
    variance = F.try_divide(F.col("actual_spend") - F.col("budget_spend"), F.col("budget_spend")) * F.lit(100.0)
    out = agg.withColumn("total_cost_variance_pct", round2(variance))
    return _stamp(out, "PROCUREMENT", run_date)


# ----------------------------------------------------------------------------- operational summary

def daily_inventory_summary(fact_inv: DataFrame) -> DataFrame:
    """Per record day and hospital key: counts, units, value, fill rate and stockout %."""
    agg = fact_inv.groupBy(F.col("record_date").alias("kpi_date"), "hospital_key").agg(*_inventory_measures())
    return _fill_rates(agg)


def daily_shipment_summary(fact_ship: DataFrame) -> DataFrame:
    """Delivered shipments per ship day and hospital key: counts, mean transit, SLA %, cost."""
    agg = (
        delivered(fact_ship)
        .groupBy(F.col("ship_date").alias("kpi_date"), "hospital_key")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            count_where(F.col("is_sla_met")).alias("on_time_count"),
            count_where(~F.col("is_sla_met")).alias("delayed_count"),
            round2(F.avg("actual_transit_days")).alias("avg_delivery_days"),
            F.sum("shipment_cost").cast("double").alias("total_shipment_cost"),
        )
    )
    out = agg.withColumn("shipment_sla_pct", pct("on_time_count", "total_shipments"))
    return out.select(
        "kpi_date", "hospital_key", "total_shipments", "on_time_count", "delayed_count",
        "avg_delivery_days", "shipment_sla_pct", "total_shipment_cost",
    )


def operational_summary(fact_inv: DataFrame, fact_ship: DataFrame) -> DataFrame:
    """Full outer join of the daily inventory and shipment sides into a health score.

    Both sides are already aggregated to (day, hospital key), so the join shuffles
    only summary rows.  A NULL hospital key never matches, as in SQL.
    """
    inv = daily_inventory_summary(fact_inv).alias("i")
    shp = daily_shipment_summary(fact_ship).alias("s")
    cond = (F.col("i.kpi_date") == F.col("s.kpi_date")) & (F.col("i.hospital_key") == F.col("s.hospital_key"))
    joined = inv.join(shp, cond, "full")
    return joined.select(
        F.coalesce("i.kpi_date", "s.kpi_date").alias("kpi_date"),
        F.coalesce("i.hospital_key", "s.hospital_key").alias("hospital_key"),
        "i.total_skus", "i.stockout_count", "i.critical_shortage_count", "i.total_units_on_hand",
        "i.total_inventory_value", "i.inventory_fill_rate_pct", "i.stockout_pct",
        "s.total_shipments", "s.on_time_count", "s.delayed_count", "s.avg_delivery_days",
        "s.shipment_sla_pct", "s.total_shipment_cost",
        rules.health_score("i.inventory_fill_rate_pct", "s.shipment_sla_pct").alias("operational_health_score"),
    )


# ----------------------------------------------------------------------------- analytical KPIs

def inventory_turnover(inv: DataFrame, cogs: DataFrame) -> DataFrame:
    """Monthly COGS over the mean daily inventory value, per category."""
    daily = (
        inv.where(F.col("record_date").isNotNull())
        .groupBy("record_date", "category")
        .agg(F.sum("inventory_value").alias("day_value"))
    )
    monthly = daily.groupBy(month_start("record_date").alias("month_start"), "category").agg(
        F.avg("day_value").alias("avg_inventory_value")
    )
    costs = (
        cogs.select(F.col("month_start"), F.upper(F.trim("category")).alias("cogs_category"), "cogs")
        .groupBy("month_start", "cogs_category")
        .agg(F.first("cogs", ignorenulls=True).alias("cogs"))
    )
    joined = monthly.join(
        costs,
        (monthly["month_start"] == costs["month_start"]) & (monthly["category"] == costs["cogs_category"]),
        "left",
    )
    return joined.select(
        monthly["month_start"],
        monthly["category"],
        F.col("avg_inventory_value"),
        F.col("cogs"),
        F.when(F.col("avg_inventory_value") != 0, ratio("cogs", "avg_inventory_value")).alias("turnover_ratio"),
    )


def sla_by_segment(ship: DataFrame) -> DataFrame:
    """SLA % and mean transit of delivered shipments by priority, carrier and hospital.

    One scan and one aggregation with grouping sets; ``grouping_id`` tells the
    segment type apart from a NULL segment value.
    """
    d = delivered(ship)
    agg = d.groupingSets(
        [["priority"], ["carrier"], ["hospital_id"]], "priority", "carrier", "hospital_id"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("delivered"),
        count_where(F.col("is_sla_met")).alias("_on_time"),
        F.avg("actual_transit_days").alias("_avg_transit"),
    )
    seg_type = (
        F.when(F.col("_gid") == 3, "priority").when(F.col("_gid") == 5, "carrier").otherwise("hospital_id")
    )
    seg_value = (
        F.when(F.col("_gid") == 3, F.col("priority"))
        .when(F.col("_gid") == 5, F.col("carrier"))
        .otherwise(F.col("hospital_id"))
    )
    out = agg.select(
        seg_type.alias("segment_type"),
        seg_value.alias("segment_value"),
        F.col("delivered"),
        pct("_on_time", "delivered").alias("sla_pct"),
        round2("_avg_transit").alias("avg_transit_days"),
    )
    target = (
        F.when((F.col("segment_type") == "priority") & (F.col("segment_value") == "STANDARD"), F.lit(5))
        .when((F.col("segment_type") == "priority") & (F.col("segment_value") == "CRITICAL"), F.lit(2))
        .cast("int")
    )
    out = out.withColumn("transit_target_days", target)
    return out.withColumn("meets_transit_target", F.col("avg_transit_days") <= F.col("transit_target_days"))


def delayed_trend(ship: DataFrame) -> DataFrame:
    """Monthly late deliveries, every month from the first to the last ship month, with the change."""
    d = delivered(ship).where(F.col("ship_date").isNotNull())
    monthly = d.groupBy(month_start("ship_date").alias("month_start")).agg(
        count_where(F.col("delivery_delay_days") > 0).alias("delayed_count")
    )
    # The calendar spine has one row per month between the first and last ship month.
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    spine = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start")
    )
    full = spine.join(monthly, "month_start", "left").withColumn(
        "delayed_count", F.coalesce("delayed_count", F.lit(0)).cast("long")
    )
    # The window runs over the month spine only: one row per calendar month.
    w = Window.orderBy("month_start")
    prev = F.lag("delayed_count").over(w)
    out = full.withColumns({"change": F.col("delayed_count") - prev, "_prev": prev})
    out = out.withColumn(
        "pct_change", F.when(F.col("_prev") != 0, pct("change", "_prev"))
    )
    return out.select("month_start", "delayed_count", "change", "pct_change")


def life_critical_shortages(inv: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Daily shortage count and stockout % of life-critical products; the target is zero."""
    critical = dim_product.where(F.col("is_critical")).select("product_id")
    rows = inv.join(critical, "product_id", "left_semi")
    agg = rows.groupBy("record_date").agg(
        F.count(F.lit(1)).alias("critical_rows"),
        count_where(F.col("stock_status").isin("STOCKOUT", "CRITICAL_LOW")).alias("shortage_count"),
        count_where(F.col("stock_status") == "STOCKOUT").alias("_stockouts"),
    )
    out = agg.withColumn("stockout_pct", pct("_stockouts", "critical_rows"))
    out = out.withColumn("meets_target", (F.col("shortage_count") == 0) & (F.col("stockout_pct") == 0))
    return out.select("record_date", "critical_rows", "shortage_count", "stockout_pct", "meets_target")


# ----------------------------------------------------------------------------- scorecard

# Headline KPI targets: (name, target text, target test, alert test); a test takes the value column.
SCORECARD = [
    ("fill_rate", ">= 95", lambda v: v >= 95, lambda v: v < 90),
    ("stockout_pct", "<= 2", lambda v: v <= 2, None),
    ("sla_pct", ">= 90", lambda v: v >= 90, None),
    ("avg_delivery_days", "<= 5", lambda v: v <= 5, None),
    ("avg_reliability", ">= 85", lambda v: v >= 85, None),
    ("cost_variance_pct", "-5 to 5", lambda v: v.between(-5, 5), lambda v: v > 10),
    ("health_score", ">= 88", lambda v: v >= 88, None),
]


def kpi_scorecard(inv: DataFrame, ship: DataFrame, reliability: DataFrame, po: DataFrame,
                  summary: DataFrame) -> DataFrame:
    """Seven headline KPIs over whole inputs against their targets and alert thresholds.

    One aggregation per input table; each yields its KPI rows through ``inline``,
    so the scorecard is five partial aggregates and no join.
    """
    d = delivered(ship)
    stock = count_where(F.col("stock_status") == "STOCKOUT")
    rows = F.count(F.lit(1))

    def kpi(name: str, expr):
        return F.struct(F.lit(name).alias("kpi_name"), expr.cast("double").alias("value"))

    variance = F.try_divide(F.sum("total_order_value") - F.sum("budget_amount"), F.sum("budget_amount"))
    per_source = [
        inv.agg(F.inline(F.array(kpi("fill_rate", pct(rows - stock, rows)), kpi("stockout_pct", pct(stock, rows))))),
        d.agg(F.inline(F.array(kpi("sla_pct", pct(count_where(F.col("is_sla_met")), rows)),
                               kpi("avg_delivery_days", round2(F.avg("actual_transit_days")))))),
        reliability.agg(F.inline(F.array(kpi("avg_reliability", round2(F.avg("reliability_score")))))),
        po.agg(F.inline(F.array(kpi("cost_variance_pct", round2(variance * F.lit(100.0)))))),
        summary.agg(F.inline(F.array(kpi("health_score", round2(F.avg("operational_health_score")))))),
    ]
    values = per_source[0]
    for part in per_source[1:]:
        values = values.unionByName(part)
    v, name = F.col("value"), F.col("kpi_name")
    target = status = None
    for kpi, text, ok, alert in SCORECARD:
        this = F.when(v.isNull(), "OFF_TARGET")
        if alert is not None:
            this = this.when(alert(v), "ALERT")
        this = this.when(ok(v), "ON_TARGET").otherwise("OFF_TARGET")
        target = F.when(name == kpi, text) if target is None else target.when(name == kpi, text)
        status = F.when(name == kpi, this) if status is None else status.when(name == kpi, this)
    return values.select("kpi_name", v.cast("double").alias("value"), target.alias("target"), status.alias("status"))


# ----------------------------------------------------------------------------- trends

def supplier_score_trend(ship: DataFrame) -> DataFrame:
    """Reliability score and tier per supplier and ship month, with the change from the supplier's previous month.

    The monthly aggregate combines map-side; the ``lag`` window then runs per
    supplier over at most one row per calendar month.
    """
    d = delivered(ship).where(F.col("ship_date").isNotNull())
    g = d.groupBy("supplier_id", "supplier_name", month_start("ship_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(F.col("is_sla_met")).alias("on_time_deliveries"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
    )
    g = g.withColumn("on_time_rate", pct("on_time_deliveries", "total_shipments"))
    g = g.withColumn("reliability_score", rules.reliability_score("on_time_rate", "avg_delay_days"))
    g = g.withColumn("reliability_tier", rules.reliability_tier("reliability_score"))
    w = Window.partitionBy("supplier_id", "supplier_name").orderBy("month_start")
    prev = F.lag("reliability_score").over(w)
    return g.select(
        "supplier_id", "supplier_name", "month_start", "total_shipments", "on_time_rate", "reliability_score",
        "reliability_tier", round2(F.col("reliability_score") - prev).alias("score_change"),
        F.lag("reliability_tier").over(w).alias("previous_tier"),
    )


def delivery_delay_profile(ship: DataFrame) -> DataFrame:
    """Delay of delivered shipments per destination country and priority: mean, median, 90th percentile, late share.

    Shipments are first counted by whole days of delay.  A running count over these few rows gives exact percentiles (the
    least delay that this share of the shipments does not exceed), also for a destination with a third of all shipments.
    """
    keys, delay, n = ["destination_country", "priority"], F.col("delivery_delay_days"), F.col("n")
    known = delivered(ship).where(delay.isNotNull()).withColumn("destination_country", F.upper(F.trim("destination_country")))
    per_delay = known.groupBy(*keys, "delivery_delay_days").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    ranked = per_delay.withColumns({"upto": F.sum("n").over(group.orderBy(delay)), "total": F.sum("n").over(group)})
    reached = lambda tenths: F.min(F.when(F.col("upto") * 10 >= F.col("total") * tenths, delay))
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("delivered"),
        round2(F.sum(delay * n) / F.sum("n")).alias("avg_delay_days"),
        reached(5).alias("p50_delay_days"),
        reached(9).alias("p90_delay_days"),
        pct(F.coalesce(F.sum(F.when(delay > 0, n)), F.lit(0)), F.sum("n")).alias("late_pct"),
    )


def procurement_lead_time(raw_valid_lines: DataFrame) -> DataFrame:
    """Scheduled against real shipping days of valid order lines, per shipping mode and buying department.

    Input is the validated procurement feed; repeated copies of a line count once.
    """
    lines = raw_valid_lines.dropDuplicates(["order_item_id"])
    real, sched = F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")
    g = lines.groupBy(
        F.upper(F.trim("shipping_mode")).alias("shipping_mode"), F.upper(F.trim("department_name")).alias("department")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        round2(F.avg(sched)).alias("avg_scheduled_days"),
        round2(F.avg(real)).alias("avg_real_days"),
        round2(F.avg(real - sched)).alias("avg_slip_days"),
        count_where(real > sched).alias("_late"),
        F.count(real - sched).alias("_known"),
    )
    return g.select(
        "shipping_mode", "department", "lines", "avg_scheduled_days", "avg_real_days", "avg_slip_days",
        pct("_late", "_known").alias("late_pct"),
    )
