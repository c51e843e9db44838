"""Tables behind the executive, inventory, shipment and supplier dashboards.

Reports on "the latest record date" filter by a scalar subquery on the max
date, which Catalyst runs once and pushes into the scan as a filter.  Every
top-k has a total order so the result is the same on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carechain.functions import rules
from carechain.functions.dates import month_start
from carechain.functions.metrics import count_where, pct, round2
from carechain.operators.kpis import delivered

TIER_ORDER = ["PLATINUM", "GOLD", "SILVER", "WATCH_LIST"]


def _latest_day(inv: DataFrame, as_of_date=None):
    """The report day: ``as_of_date`` (a date or a scalar Column) or the latest non-NULL record date."""
    if isinstance(as_of_date, Column):
        return as_of_date
    if as_of_date is not None:
        return F.lit(as_of_date)
    return inv.select(F.max("record_date")).scalar()


def latest_day_rows(inv: DataFrame, as_of_date: dt.date | None = None) -> DataFrame:
    return inv.where(F.col("record_date") == _latest_day(inv, as_of_date))


def fill_rate(inv: DataFrame) -> Column:
    """Aggregate expression: 100 x non-STOCKOUT rows / rows, rounded half-up."""
    return pct(count_where(F.col("stock_status") != "STOCKOUT"), F.count(F.lit(1)))


def sla_rate() -> Column:
    return pct(count_where(F.col("is_sla_met")), F.count(F.lit(1)))


# ----------------------------------------------------------------------------- executive

def executive_cards(fact_inv: DataFrame, fact_ship: DataFrame, dim_hospital: DataFrame,
                    month: str = "2024-12", region: str | None = None) -> DataFrame:
    """Fill rate, SLA %, critical shortages and health for one month (and region, unless "all"), from fact rows."""
    first = dt.date.fromisoformat(f"{month}-01")
    inv = fact_inv.where(month_start("record_date") == F.lit(first))
    ship = delivered(fact_ship.where(month_start("ship_date") == F.lit(first)))
    if region is not None and region.strip().upper() != "ALL":
        keys = dim_hospital.where(F.upper(F.trim("region")) == region.strip().upper()).select("hospital_key")
        inv = inv.join(keys, "hospital_key", "left_semi")
        ship = ship.join(keys, "hospital_key", "left_semi")
    # One global aggregate over both row sets, each tagged with the side it counts for.
    inv_rows = inv.select(
        F.lit(1).alias("_inv"), (F.col("stock_status") != "STOCKOUT").alias("_in_stock"),
        F.col("is_critical_shortage").alias("_shortage"), F.lit(0).alias("_ship"),
        F.lit(None).cast("boolean").alias("_on_time"),
    )
    ship_rows = ship.select(
        F.lit(0).alias("_inv"), F.lit(None).cast("boolean").alias("_in_stock"),
        F.lit(None).cast("boolean").alias("_shortage"), F.lit(1).alias("_ship"), F.col("is_sla_met").alias("_on_time"),
    )
    g = inv_rows.unionByName(ship_rows).agg(
        F.sum("_inv").alias("_n_inv"), count_where(F.col("_in_stock")).alias("_n_in_stock"),
        count_where(F.col("_shortage")).alias("_n_short"), F.sum("_ship").alias("_n_ship"),
        count_where(F.col("_on_time")).alias("_n_on_time"),
    )
    cards = g.select(
        pct("_n_in_stock", "_n_inv").alias("fill_rate_pct"),
        pct("_n_on_time", "_n_ship").alias("sla_pct"),
        F.when(F.col("_n_inv") > 0, F.col("_n_short")).cast("long").alias("critical_shortages"),
    )
    return cards.withColumn(
        "health_score",
        F.when(
            F.col("fill_rate_pct").isNotNull() | F.col("sla_pct").isNotNull(),
            rules.health_score("fill_rate_pct", "sla_pct"),
        ),
    )


def monthly_trend(spark: SparkSession, inv: DataFrame, ship: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                  months: int = 6) -> DataFrame:
    """Fill rate and SLA % for each of the last ``months`` calendar months up to ``as_of``."""
    last = as_of.replace(day=1)
    y, m = last.year, last.month - (months - 1)
    while m <= 0:
        y, m = y - 1, m + 12
    first = dt.date(y, m, 1)
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month_start")
    )
    window_end = F.lit(last) + F.expr("interval 1 month")
    inv_m = (
        inv.where((F.col("record_date") >= F.lit(first)) & (F.col("record_date") < window_end))
        .groupBy(month_start("record_date").alias("month_start"))
        .agg(fill_rate(inv).alias("fill_rate_pct"))
    )
    ship_m = (
        delivered(ship)
        .where((F.col("ship_date") >= F.lit(first)) & (F.col("ship_date") < window_end))
        .groupBy(month_start("ship_date").alias("month_start"))
        .agg(sla_rate().alias("sla_pct"))
    )
    return spine.join(inv_m, "month_start", "left").join(ship_m, "month_start", "left")


# ----------------------------------------------------------------------------- inventory

def value_by_category(inv: DataFrame, as_of_date: dt.date | None = None) -> DataFrame:
    """Inventory value and its share of the day's total, per category, on the report day."""
    day = latest_day_rows(inv, as_of_date)
    by_cat = day.groupBy("category").agg(F.sum("inventory_value").alias("inventory_value"))
    total = F.sum("inventory_value").over(Window.partitionBy(F.lit(1)))
    # The share window spans the per-category rows of one day only.
    out = by_cat.withColumn("_total", total)
    return out.select(
        "category",
        "inventory_value",
        F.when(F.col("_total") != 0, pct("inventory_value", "_total")).alias("share_pct"),
    )


def hospital_category_matrix(inv: DataFrame) -> DataFrame:
    """Fill rate per hospital and category with a GREEN / AMBER / RED band."""
    out = inv.groupBy("hospital_id", "category").agg(fill_rate(inv).alias("fill_rate_pct"))
    band = F.when(F.col("fill_rate_pct") >= 95, "GREEN").when(F.col("fill_rate_pct") >= 90, "AMBER").otherwise("RED")
    return out.withColumn("band", band)


def hospital_category_wide(matrix: DataFrame, categories: list[str]) -> DataFrame:
    """The matrix with one fill-rate column per category (the pivot layout)."""
    return matrix.groupBy("hospital_id").pivot("category", categories).agg(F.first("fill_rate_pct"))


def top_urgent_skus(inv: DataFrame, k: int = 10, as_of_date: dt.date | None = None) -> DataFrame:
    """The ``k`` most urgent positions on the report day."""
    day = latest_day_rows(inv, as_of_date)
    order = [F.col("restock_urgency_score").desc(), F.col("quantity_on_hand").asc(), F.col("inventory_id").asc()]
    top = day.orderBy(*order).limit(k)
    # Ranking the k rows left after the limit is a window over at most k rows.
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("rank"),
        "inventory_id", "product_id", "hospital_id", "stock_status", "restock_urgency_score", "quantity_on_hand",
    )


def daily_fill_trend(spark: SparkSession, inv: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Fill rate per day over the ``days`` days ending on the report day; empty days have NULL.

    ``as_of`` is a date or a scalar Column; by default the latest record date of
    ``inv``.  The plan stays lazy: the day spine is a ``sequence`` over that value.
    """
    end = _latest_day(inv, as_of)
    start = F.date_sub(end, days - 1)
    spine = spark.range(1).select(F.explode(F.sequence(start, end)).alias("record_date"))
    per_day = (
        inv.where(F.col("record_date").between(start, end))
        .groupBy("record_date")
        .agg(F.count(F.lit(1)).alias("sku_count"), fill_rate(inv).alias("fill_rate_pct"))
    )
    out = spine.join(per_day, "record_date", "left")
    return out.select("record_date", F.coalesce("sku_count", F.lit(0)).alias("sku_count"), "fill_rate_pct")


def shortage_alerts(inv: DataFrame, as_of_date: dt.date | None = None) -> DataFrame:
    """Every critical shortage position on the report day."""
    day = latest_day_rows(inv, as_of_date).where(F.col("is_critical_shortage"))
    return day.select(
        "inventory_id", "product_id", "product_name", "hospital_id", "category", "stock_status",
        "quantity_on_hand", "safety_stock", "restock_urgency_score",
    )


def stockout_gauge(inv: DataFrame, target_pct: float = 2.0, as_of_date=None) -> DataFrame:
    """Stockout % on the latest record day against the target."""
    day = latest_day_rows(inv, as_of_date)
    g = day.groupBy("record_date").agg(
        F.count(F.lit(1)).alias("sku_count"),
        pct(count_where(F.col("stock_status") == "STOCKOUT"), F.count(F.lit(1))).alias("stockout_pct"),
    )
    return g.withColumns(
        {"target_pct": F.lit(float(target_pct)), "meets_target": F.col("stockout_pct") <= F.lit(target_pct)}
    )


def latest_stock_position(inv: DataFrame, newest=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Most recent snapshot of every item at every hospital, with its age in days.

    A grouped aggregate: ``max`` of a struct led by the record date picks the
    latest row, and the count rides along.  Both combine map-side, so a pair
    with millions of snapshots never reaches one task whole.  ``newest`` is the
    latest record date overall (a date or scalar Column); by default it is
    computed from ``inv``.  ``extra`` lists further columns of the same snapshot.
    """
    dated = inv.where(F.col("record_date").isNotNull())
    kept = ["record_date", "quantity_on_hand", "stock_status", "restock_urgency_score", "inventory_value", *extra]
    g = dated.groupBy("product_id", "hospital_id").agg(
        F.count(F.lit(1)).alias("days_observed"), F.max(F.struct(*kept)).alias("_latest")
    )
    if newest is None:
        newest = dated.select(F.max("record_date")).scalar()
    elif not isinstance(newest, Column):
        newest = F.lit(newest)
    return g.select(
        "product_id", "hospital_id", *[F.col(f"_latest.{c}").alias(c) for c in kept], "days_observed",
        F.datediff(newest, F.col("_latest.record_date")).alias("days_stale"),
    )


def visible_rows(inv: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """Rows a dashboard user may see: executives all, operational users their granted hospitals.

    Implemented as semi-joins, so the inventory is never joined row-for-row to
    the grant list and a repeated grant cannot duplicate a row.
    """
    mine = grants.where(F.col("principal") == principal).select(
        F.upper(F.trim("role")).alias("role"), F.upper(F.trim("hospital_id")).alias("hospital_id")
    )
    exec_flag = mine.where(F.col("role") == "EXECUTIVE").select(F.lit(1).alias("_all")).limit(1)
    hospitals = mine.where(F.col("role") == "OPERATIONAL").select("hospital_id").distinct()
    cols = [
        "inventory_id", "product_id", "hospital_id", "supplier_id", "product_name", "category",
        "quantity_on_hand", "stock_status", "inventory_value", "record_date",
    ]
    # The grants of one principal are a handful of rows; one small action decides the branch.
    if exec_flag.count() > 0:
        return inv.select(*cols)
    return inv.join(hospitals, "hospital_id", "left_semi").select(*cols)


# ----------------------------------------------------------------------------- shipments

def shipment_cards(ship: DataFrame) -> DataFrame:
    """Total shipments, delivered, SLA %, delayed count and mean delivery days."""
    is_del = F.col("actual_delivery_date").isNotNull()
    g = ship.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(is_del).alias("delivered"),
        count_where(is_del & F.col("is_sla_met")).alias("_on_time"),
        count_where(is_del & ~F.col("is_sla_met")).alias("delayed_count"),
        F.avg(F.when(is_del, F.col("actual_transit_days"))).alias("_avg"),
    )
    return g.select(
        "total_shipments",
        "delivered",
        pct("_on_time", "delivered").alias("sla_pct"),
        "delayed_count",
        F.when(F.col("delivered") > 0, round2("_avg")).alias("avg_delivery_days"),
    )


def delays_by_carrier(ship: DataFrame) -> DataFrame:
    """Delayed deliveries per carrier, worst first."""
    g = delivered(ship).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("delivered"), count_where(~F.col("is_sla_met")).alias("delayed_count")
    )
    # One row per carrier: the ranking window spans the carrier list only.
    w = Window.orderBy(F.col("delayed_count").desc(), F.col("carrier").asc_nulls_last())
    return g.select("carrier", "delivered", "delayed_count", F.row_number().over(w).alias("rank"))


def sla_by_priority_month(ship: DataFrame) -> DataFrame:
    """SLA % of delivered shipments per ship month and priority."""
    d = delivered(ship).where(F.col("ship_date").isNotNull())
    return d.groupBy(month_start("ship_date").alias("month_start"), "priority").agg(
        F.count(F.lit(1)).alias("delivered"), sla_rate().alias("sla_pct")
    )


def sla_by_priority_month_wide(long: DataFrame) -> DataFrame:
    """The same values as a matrix: one SLA column per priority."""
    return long.groupBy("month_start").pivot("priority", rules.SHIPMENT_PRIORITIES).agg(F.first("sla_pct"))


# ----------------------------------------------------------------------------- suppliers

def tier_distribution(reliability: DataFrame) -> DataFrame:
    return reliability.groupBy("reliability_tier").agg(F.count(F.lit(1)).alias("supplier_count"))


def supplier_cards(reliability: DataFrame, target: float = 85.0) -> DataFrame:
    g = reliability.agg(
        F.count(F.lit(1)).alias("supplier_count"),
        round2(F.avg("reliability_score")).alias("avg_score"),
        count_where(F.col("reliability_tier") == "WATCH_LIST").alias("watch_list_count"),
    )
    return g.withColumn("target_met", F.col("avg_score") >= F.lit(target))


def supplier_ranking(reliability: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best and ``k`` worst suppliers by score, ties broken by id and name."""
    cols = ["supplier_id", "supplier_name", "reliability_score", "reliability_tier"]
    tie = [F.col("supplier_id").asc_nulls_last(), F.col("supplier_name").asc_nulls_last()]
    sides = []
    for side, score in (("TOP", F.col("reliability_score").desc_nulls_last()),
                        ("BOTTOM", F.col("reliability_score").asc_nulls_last())):
        order = [score, *tie]
        top = reliability.orderBy(*order).limit(k)
        # Ranking the k rows left after the limit.
        w = Window.orderBy(*order)
        sides.append(top.select(F.lit(side).alias("side"), F.row_number().over(w).alias("rank"), *cols))
    return sides[0].unionByName(sides[1])


def watch_list(reliability: DataFrame) -> DataFrame:
    return reliability.where(F.col("reliability_tier") == "WATCH_LIST").select(
        "supplier_id", "supplier_name", "total_shipments", "on_time_rate", "reliability_score"
    )


def supplier_tier_changes(history: DataFrame) -> DataFrame:
    """Every change of a supplier's tier between consecutive versions, with direction."""
    w = Window.partitionBy("supplier_id").orderBy("valid_from")
    v = history.select(
        "supplier_id",
        F.col("valid_from").alias("changed_at"),
        F.lag("reliability_tier").over(w).alias("old_tier"),
        F.col("reliability_tier").alias("new_tier"),
        F.lag("reliability_score").over(w).alias("old_score"),
        F.col("reliability_score").alias("new_score"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    )
    changed = v.where(F.col("_has_prev") & ~F.col("old_tier").eqNullSafe(F.col("new_tier")))
    old_rank = rules.lookup("old_tier", rules.TIER_RANK, None)
    new_rank = rules.lookup("new_tier", rules.TIER_RANK, None)
    direction = (
        F.when(old_rank.isNull() | new_rank.isNull(), "OTHER")
        .when(new_rank > old_rank, "UP")
        .when(new_rank < old_rank, "DOWN")
        .otherwise("OTHER")
    )
    return changed.select("supplier_id", "changed_at", "old_tier", "new_tier", "old_score", "new_score",
                          direction.alias("direction"))


def hospital_health_ranking(summary: DataFrame) -> DataFrame:
    """Hospitals ranked by mean daily health score."""
    g = summary.where(F.col("hospital_key").isNotNull()).groupBy("hospital_key").agg(
        F.count(F.lit(1)).alias("days"),
        round2(F.avg("operational_health_score")).alias("avg_health_score"),
        F.min("operational_health_score").alias("min_health_score"),
        F.max("operational_health_score").alias("max_health_score"),
    )
    # One row per hospital: the ranking window spans the hospital list only.
    w = Window.orderBy(F.col("avg_health_score").desc_nulls_last(), F.col("hospital_key").asc())
    return g.withColumn("rank", F.row_number().over(w))


def stockout_streaks(inv: DataFrame) -> DataFrame:
    """Runs of consecutive stockout days per item and hospital.

    Gaps and islands: for stockout snapshots ordered by date, ``date - row
    number`` is constant within a run of consecutive days.  A day without a
    snapshot ends a run.  Each item and hospital has at most one snapshot per
    day, so every window partition is bounded by the calendar.
    """
    out_days = inv.where((F.col("stock_status") == "STOCKOUT") & F.col("record_date").isNotNull())
    w = Window.partitionBy("product_id", "hospital_id").orderBy("record_date")
    islands = out_days.withColumn("_island", F.date_sub("record_date", F.row_number().over(w)))
    runs = islands.groupBy("product_id", "hospital_id", "_island").agg(
        F.min("record_date").alias("start"), F.max("record_date").alias("end"), F.count(F.lit(1)).alias("days")
    )
    latest = inv.where(F.col("record_date").isNotNull()).groupBy("product_id", "hospital_id").agg(
        F.max("record_date").alias("_last_seen")
    )
    per_pair = runs.groupBy("product_id", "hospital_id").agg(
        F.sum("days").alias("stockout_days"),
        F.count(F.lit(1)).alias("streaks"),
        F.max(F.struct("days", "start")).alias("_longest"),
        F.max(F.struct("end", "days")).alias("_last_run"),
    )
    joined = per_pair.join(latest, ["product_id", "hospital_id"], "left")
    return joined.select(
        "product_id", "hospital_id", F.col("stockout_days").cast("long"), F.col("streaks").cast("long"),
        F.col("_longest.days").cast("int").alias("longest_streak_days"),
        F.col("_longest.start").alias("longest_streak_start"),
        F.when(F.col("_last_run.end") == F.col("_last_seen"), F.col("_last_run.days")).otherwise(F.lit(0))
        .cast("int").alias("current_streak_days"),
    )
