"""Added analyses, checked against brute-force computations in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from carechain.operators.reports import stockout_streaks
from carechain.plans import catalog

D = dt.date


def _streaks_by_hand(rows):
    by_pair, last_seen = defaultdict(list), {}
    for p, h, d, s in rows:
        if d is None:
            continue
        last_seen[(p, h)] = max(last_seen.get((p, h), d), d)
        if s == "STOCKOUT":
            by_pair[(p, h)].append(d)
    out = {}
    for pair, days in by_pair.items():
        days.sort()
        runs, start, prev = [], days[0], days[0]
        for d in days[1:]:
            if d - prev != dt.timedelta(days=1):
                runs.append((start, prev))
                start = d
            prev = d
        runs.append((start, prev))
        lengths = [((e - s).days + 1, s) for s, e in runs]
        longest = max(lengths)
        current = lengths[-1][0] if runs[-1][1] == last_seen[pair] else 0
        out[pair] = (len(days), len(runs), longest[0], longest[1], current)
    return out


def _as_dict(df):
    return {(r["product_id"], r["hospital_id"]): (r["stockout_days"], r["streaks"], r["longest_streak_days"],
                                                  r["longest_streak_start"], r["current_streak_days"])
            for r in df.collect()}


def test_streaks_on_built_rows(spark):
    rows = [
        ("P1", "H1", D(2024, 1, 1), "STOCKOUT"), ("P1", "H1", D(2024, 1, 2), "STOCKOUT"),
        ("P1", "H1", D(2024, 1, 3), "LOW"), ("P1", "H1", D(2024, 1, 5), "STOCKOUT"),
        ("P1", "H1", D(2024, 1, 6), "STOCKOUT"), ("P1", "H1", D(2024, 1, 7), "STOCKOUT"),
        # A missing day breaks a run; a NULL date is ignored.
        ("P2", "H1", D(2024, 1, 1), "STOCKOUT"), ("P2", "H1", D(2024, 1, 3), "STOCKOUT"),
        ("P2", "H1", D(2024, 1, 4), "ADEQUATE"), ("P2", "H1", None, "STOCKOUT"),
        ("P3", "H2", D(2024, 1, 1), "ADEQUATE"),
    ]
    df = spark.createDataFrame(rows, "product_id string, hospital_id string, record_date date, stock_status string")
    got = _as_dict(stockout_streaks(df))
    assert got == {("P1", "H1"): (5, 2, 3, D(2024, 1, 5), 3), ("P2", "H1"): (2, 2, 1, D(2024, 1, 3), 0)}
    assert got == _streaks_by_hand(rows)


def test_streaks_match_brute_force(spark, sf001):
    inv = catalog.curated_inventory(spark, sf001)
    rows = [tuple(r) for r in inv.select("product_id", "hospital_id", "record_date", "stock_status").collect()]
    assert _as_dict(catalog.stockout_streaks(spark, sf001)) == _streaks_by_hand(rows)


def _half_up(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_score_trend_matches_brute_force(spark, sf001):
    ship = catalog.curated_shipments(spark, sf001).where("actual_delivery_date is not null and ship_date is not null")
    groups = defaultdict(list)
    for r in ship.select("supplier_id", "supplier_name", "ship_date", "is_sla_met", "delivery_delay_days").collect():
        groups[(r[0], r[1], r[2].replace(day=1))].append((r[3], r[4]))
    want = {}
    for key, vals in groups.items():
        rate = _half_up(100.0 * sum(1 for ok, _ in vals if ok) / len(vals))
        delays = [d for _, d in vals if d is not None]
        avg = sum(delays) / len(delays) if delays else 0.0
        score = Decimal(repr(rate)) * Decimal("0.7") + Decimal("0.3") * Decimal(repr(max(0.0, 100.0 - 10.0 * avg)))
        want[key] = (len(vals), rate, float(score.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
    got = {(r["supplier_id"], r["supplier_name"], r["month_start"]): (r["total_shipments"], r["on_time_rate"],
                                                                      r["reliability_score"])
           for r in catalog.supplier_score_trend(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert abs(got[k][2] - want[k][2]) <= 0.011, k


def test_wide_layouts_hold_the_same_values(spark, sf001):
    from carechain.operators import reports

    matrix = catalog.hospital_category_matrix(spark, sf001)
    cats = sorted(r[0] for r in matrix.select("category").distinct().collect() if r[0] is not None)
    wide = reports.hospital_category_wide(matrix, cats)
    long_vals = {(r["hospital_id"], r["category"]): r["fill_rate_pct"] for r in matrix.collect() if r["category"]}
    for row in wide.collect():
        for c in cats:
            if (row["hospital_id"], c) in long_vals:
                assert row[c] == long_vals[(row["hospital_id"], c)]
    sla = catalog.sla_by_priority_month(spark, sf001)
    sla_wide = reports.sla_by_priority_month_wide(sla)
    assert set(sla_wide.columns) == {"month_start", "CRITICAL", "HIGH", "STANDARD", "LOW"}
    pairs = {(r["month_start"], r["priority"]): r["sla_pct"] for r in sla.collect()}
    for row in sla_wide.collect():
        for p in ("CRITICAL", "HIGH", "STANDARD", "LOW"):
            assert row[p] == pairs.get((row["month_start"], p))


def _lower_percentile(values, p):
    values = sorted(values)
    n = len(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= p * n:
            return v
    return values[-1]


def test_delay_profile_matches_exact_percentiles(spark, sf001):
    ship = catalog.curated_shipments(spark, sf001).where(
        "actual_delivery_date is not null and delivery_delay_days is not null")
    groups = defaultdict(list)
    for r in ship.select("destination_country", "priority", "delivery_delay_days").collect():
        key = (r[0].strip(" ").upper() if r[0] is not None else None, r[1])
        groups[key].append(r[2])
    got = {(r["destination_country"], r["priority"]): r for r in catalog.delivery_delay_profile(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        row = got[key]
        assert row["delivered"] == len(vals)
        assert row["p50_delay_days"] == _lower_percentile(vals, 0.5)
        assert row["p90_delay_days"] == _lower_percentile(vals, 0.9)
        assert abs(row["avg_delay_days"] - sum(vals) / len(vals)) <= 0.006
