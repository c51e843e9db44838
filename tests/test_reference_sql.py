"""Each query with a DuckDB statement returns the same rows as that statement at sf0.01."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from carechain.plans import catalog
from carechain.plans.reference_sql import hashed_statements, statements
from tests.compare import same_rows
from tests.spark_hash import spark_hash

TABLES = ["inventory_feed", "shipment_feed", "procurement_feed", "supplier_feed", "hospital_feed", "product_feed",
          "category_cogs", "report_grants"]

QUERY_FUNCTIONS = {
    "curate_inventory": catalog.curated_inventory,
    "curate_shipments": catalog.curated_shipments,
    "curate_procurement": catalog.curated_procurement,
}


#: Filled with the time of the run.
LOAD_TIMES = ["etl_load_ts", "updated_at"]


def _same(got, want):
    """Compare all columns but load times, which must be recent in both."""
    times = [c for c in LOAD_TIMES if c in want.columns]
    for table in (got, want):
        for c in times:
            assert table.empty or (pd.Timestamp.now("UTC").tz_localize(None) - table[c]).abs().max() < pd.Timedelta(hours=1)
    return same_rows(got.drop(columns=times, errors="ignore"), want.drop(columns=times))


def _hash_text(text):
    return spark_hash(text)


def _duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    con.create_function("spark_hash", _hash_text, ["VARCHAR"], "INTEGER", null_handling="special")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_reference_sql(spark, sf001, name):
    fn = QUERY_FUNCTIONS.get(name) or getattr(catalog, name)
    got = fn(spark, sf001).toPandas()
    want = _duck(sf001, statements()[name])
    ok, why = _same(got, want)
    assert ok, f"{name}: {why}"


@pytest.mark.parametrize("name", sorted(hashed_statements()))
def test_vendor_coded_query_matches_reference_sql(spark, sf001, name):
    fn = QUERY_FUNCTIONS.get(name) or getattr(catalog, name)
    got = fn(spark, sf001).toPandas()
    want = _duck(sf001, hashed_statements()[name])
    ok, why = _same(got, want)
    assert ok, f"{name}: {why}"


ODD_NAMES = sorted(statements()) + sorted(hashed_statements())


@pytest.mark.parametrize("name", ODD_NAMES)
def test_query_matches_reference_sql_on_odd_tables(spark, data_root, name):
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd tables beside the scale folders")
    sql = statements().get(name) or hashed_statements()[name]
    fn = QUERY_FUNCTIONS.get(name) or getattr(catalog, name)
    got = fn(spark, str(odd)).toPandas()
    want = _duck(str(odd), sql)
    ok, why = _same(got, want)
    assert ok, f"{name}: {why}"
