"""Type 2 supplier history: one-pass build, one-extract steps, replays and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carechain.operators.dimensions import (
    TRACKED_SUPPLIER_COLUMNS,
    one_row_per_supplier,
    supplier_dimension,
    supplier_history,
)
from carechain.operators.staging import stage_suppliers
from carechain.plans.warehouse import keep_supplier_history
from carechain.sources.feeds import read_table

COLS = ["supplier_id", "reliability_tier", "reliability_score", "is_active", "contact_email", "city",
        "valid_from", "valid_to"]


def _rows(df):
    return sorted((tuple(r[c] for c in COLS) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def _sequential(staged):
    """The history by plain steps: one extract after the other, one open version per supplier."""
    history, current = [], {}
    for row in one_row_per_supplier(staged).orderBy("extract_date").collect():
        start = dt.datetime.combine(row["extract_date"], dt.time())
        old = current.get(row["supplier_id"])
        if old and all(old[c] == row[c] for c in TRACKED_SUPPLIER_COLUMNS):
            continue
        if old:
            old["valid_to"] = start
        current[row["supplier_id"]] = row.asDict() | {"valid_from": start, "valid_to": None}
        history.append(current[row["supplier_id"]])
    return sorted((tuple(r[c] for c in COLS) for r in history), key=lambda t: [(v is None, str(v)) for v in t])


def test_one_pass_history_equals_extract_by_extract(spark, sf0001):
    staged = stage_suppliers(read_table(spark, sf0001, "supplier_feed"))
    assert _rows(supplier_history(staged)) == _sequential(staged)


def test_history_laws(spark, sf0001):
    hist = supplier_history(stage_suppliers(read_table(spark, sf0001, "supplier_feed")))
    assert hist.where("valid_to is null").groupBy("supplier_id").count().where("count > 1").count() == 0
    overlaps = hist.alias("a").join(
        hist.alias("b"),
        (F.col("a.supplier_id") == F.col("b.supplier_id")) & (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.coalesce(F.col("a.valid_to"), F.lit(dt.datetime(9999, 1, 1))) > F.col("b.valid_from")),
    )
    assert overlaps.count() == 0
    dim = supplier_dimension(hist)
    assert dim.select("supplier_key").distinct().count() == dim.count()


def _supplier(sid, city, score, day):
    return (sid, "Acme", "DISTRIBUTOR", "US", "TX", city, "a@x.org", None, None, "NET30", True, "GOLD",
            Decimal(score), True, day)


def test_tracked_and_untracked_changes(spark):
    schema = ("supplier_id string, supplier_name string, supplier_type string, country string, state string, "
              "city string, contact_email string, contract_start_dt date, contract_end_dt date, "
              "payment_terms string, preferred_flag boolean, reliability_tier string, "
              "reliability_score decimal(5,2), is_active boolean, extract_date date")
    d1, d2, d3 = dt.date(2024, 7, 1), dt.date(2024, 8, 1), dt.date(2024, 9, 1)
    feed = spark.createDataFrame(
        [_supplier("S1", "Austin", "80.00", d1), _supplier("S1", "Dallas", "80.00", d2),
         _supplier("S1", "Dallas", "85.00", d3)], schema)
    hist = supplier_history(stage_suppliers(feed)).orderBy("valid_from").collect()
    # The city change opens no version; the score change does, and the first version keeps its city.
    assert [(r["city"], str(r["reliability_score"])) for r in hist] == [("AUSTIN", "80.00"), ("DALLAS", "85.00")]
    assert hist[0]["valid_to"] == hist[1]["valid_from"] == dt.datetime(2024, 9, 1)


def test_store_replay_and_restart(spark, sf0001, scratch):
    staged = stage_suppliers(read_table(spark, sf0001, "supplier_feed"))
    days = sorted(r[0] for r in staged.select("extract_date").distinct().collect())
    root = f"{scratch}/history"
    keep_supplier_history(spark, staged.where(F.col("extract_date") <= F.lit(days[len(days) // 2])), root)
    resumed = _rows(keep_supplier_history(spark, staged, root))
    files = sorted(spark.read.option("recursiveFileLookup", True).parquet(f"{root}/supplier_versions").inputFiles())
    replayed = _rows(keep_supplier_history(spark, staged, root))
    assert resumed == replayed == _rows(supplier_history(staged))
    assert sorted(spark.read.option("recursiveFileLookup", True).parquet(f"{root}/supplier_versions").inputFiles()) == files
