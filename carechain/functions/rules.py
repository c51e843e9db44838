"""Business rules of the supply-chain domain as column expressions."""

from __future__ import annotations

from decimal import Decimal
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted values of the classified columns.
STOCK_STATUSES = ["STOCKOUT", "CRITICAL_LOW", "LOW", "ADEQUATE", "OVERSTOCK"]
SHIPMENT_PRIORITIES = ["CRITICAL", "HIGH", "STANDARD", "LOW"]
PO_STATUSES = ["DRAFT", "APPROVED", "RECEIVED", "CANCELLED"]
DELIVERY_PERFORMANCES = ["EARLY", "ON_TIME", "SLIGHTLY_LATE", "SIGNIFICANTLY_LATE", "IN_TRANSIT"]

# Product group of a shipment (upper-cased, trimmed) to its priority; anything else is LOW.
PRODUCT_GROUP_PRIORITY = {
    "ARV": "CRITICAL",
    "HRDT": "HIGH",
    "ANTIM": "HIGH",
    "MRDT": "STANDARD",
    "ACT": "STANDARD",
}

# Delivery SLA in days per priority; 5 when the priority is unknown.
SLA_DAYS = {"CRITICAL": 2, "HIGH": 3, "STANDARD": 5, "LOW": 7}

# Raw order status (upper-cased, trimmed) to the purchase-order status; anything else is DRAFT.
ORDER_STATUS_TO_PO_STATUS = {
    "COMPLETE": "RECEIVED",
    "CLOSED": "RECEIVED",
    "PENDING": "APPROVED",
    "PROCESSING": "APPROVED",
    "CANCELED": "CANCELLED",
    "SUSPECTED_FRAUD": "CANCELLED",
}

# Shipping mode, exact text, to the approval level; anything else is STANDARD.
SHIPPING_MODE_APPROVAL = {
    "Same Day": "EXECUTIVE",
    "First Class": "DIRECTOR",
    "Second Class": "MANAGER",
}

# Restock urgency score per stock status; any other status scores 10.
URGENCY_SCORES = {"STOCKOUT": 100, "CRITICAL_LOW": 80, "LOW": 50}

# Supplier reliability tiers by lower score bound, best first.
RELIABILITY_TIERS = [("PLATINUM", 90.0), ("GOLD", 75.0), ("SILVER", 60.0)]
TIER_RANK = {"PLATINUM": 4, "GOLD": 3, "SILVER": 2, "WATCH_LIST": 1}

BUDGET_FACTOR = 1.05


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _dec(col: Column | str) -> Column:
    """Exact decimal view of a value, so weighted sums round half-up on their decimal value."""
    return _c(col).cast("decimal(20,10)")


def lookup(col: Column | str, mapping: dict, default) -> Column:
    """Value of ``mapping`` for the column, ``default`` when the key is absent or NULL."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(m, _c(col)), F.lit(default))


def stock_status(qty: Column | str, safety: Column | str, reorder: Column | str) -> Column:
    """First match: 0 STOCKOUT; below safety CRITICAL_LOW; below reorder LOW;
    above three times reorder OVERSTOCK; else ADEQUATE."""
    q, s, r = _c(qty), _c(safety), _c(reorder)
    return (
        F.when(q == 0, "STOCKOUT")
        .when(q < s, "CRITICAL_LOW")
        .when(q < r, "LOW")
        .when(q.cast("long") > r.cast("long") * 3, "OVERSTOCK")
        .otherwise("ADEQUATE")
    )


def restock_urgency(status: Column | str) -> Column:
    return lookup(status, URGENCY_SCORES, 10).cast("int")


def is_critical_shortage(status: Column | str) -> Column:
    return _c(status).isin("STOCKOUT", "CRITICAL_LOW")


def shipment_priority(group: Column | str) -> Column:
    return lookup(group, PRODUCT_GROUP_PRIORITY, "LOW")


def sla_days(priority: Column | str) -> Column:
    return lookup(priority, SLA_DAYS, 5).cast("int")


def sla_met(delivered: Column | str, delay: Column | str) -> Column:
    """NULL while undelivered, else whether the delay is at most 0 days."""
    return F.when(_c(delivered).isNotNull(), _c(delay) <= 0)


def delivery_performance(delivered: Column | str, delay: Column | str) -> Column:
    d = _c(delay)
    return (
        F.when(_c(delivered).isNull(), "IN_TRANSIT")
        .when(d < 0, "EARLY")
        .when(d == 0, "ON_TIME")
        .when(d.between(1, 2), "SLIGHTLY_LATE")
        .otherwise("SIGNIFICANTLY_LATE")
    )


def first_line_flag(col: Column | str) -> Column:
    """True only when the lower-cased text is exactly ``true``; NULL gives false."""
    return F.lower(_c(col)).eqNullSafe("true")


def po_status(status: Column | str) -> Column:
    return lookup(F.upper(F.trim(_c(status))), ORDER_STATUS_TO_PO_STATUS, "DRAFT")


def approval_level(mode: Column | str) -> Column:
    return lookup(mode, SHIPPING_MODE_APPROVAL, "STANDARD")


def budget_amount(total: Column | str, factor: float = BUDGET_FACTOR) -> Column:
    """``total x factor`` rounded half-up to cents, multiplied as decimals.

    In doubles 12.3 x 1.05 is 12.91499..., which would round down; the decimal
    product is exactly 12.915 and rounds to 12.92.
    """
    exact = _c(total).cast("decimal(38,10)") * F.lit(Decimal(str(factor)))
    return F.round(exact, 2).cast("double")


def cost_variance_pct(total: Column | str, budget: Column | str) -> Column:
    """Percent of actual over budget, NULL when the budget is 0 or NULL."""
    t, b = _c(total), _c(budget)
    return F.round(F.try_divide(t - b, b) * F.lit(100.0), 2)


def order_sla_met(late_risk: Column | str) -> Column:
    """True when the late-delivery risk is 0; NULL gives false."""
    return _c(late_risk).eqNullSafe(0)


def reliability_tier(score: Column | str) -> Column:
    s = _c(score)
    expr = None
    for tier, bound in RELIABILITY_TIERS:
        expr = F.when(s >= bound, tier) if expr is None else expr.when(s >= bound, tier)
    return expr.otherwise("WATCH_LIST")


def reliability_score(on_time_rate: Column | str, avg_delay: Column | str) -> Column:
    """0.7 x on-time rate + 0.3 x max(0, 100 - 10 x mean delay), a NULL delay counting 0.

    Early deliveries lift the score above 100; it is not capped.  The mean delay is seldom a whole decimal, so the sum is
    brought to nine places before it is rounded: a rate of 37.5 and a mean delay of 25/24 make 53.125, which is 53.13.
    """
    delay_part = F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(10.0) * F.coalesce(_c(avg_delay), F.lit(0.0)))
    score = F.lit(0.7) * _c(on_time_rate) + F.lit(0.3) * delay_part
    return F.round(score.cast("decimal(28,9)"), 2).cast("double")


def health_score(fill_rate: Column | str, sla_pct: Column | str) -> Column:
    """0.4 x fill rate + 0.6 x SLA %, a missing side counting 0."""
    fill = _dec(F.coalesce(_c(fill_rate), F.lit(0.0)))
    sla = _dec(F.coalesce(_c(sla_pct), F.lit(0.0)))
    return F.round(F.lit(Decimal("0.4")) * fill + F.lit(Decimal("0.6")) * sla, 2).cast("double")
