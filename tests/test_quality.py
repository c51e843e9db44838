"""Quality rules: counting semantics, refusal of bad rules, enforcement and one scan per rule set."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from carechain.operators import quality
from carechain.operators.quality import Rule, RuleError, QualityGateError, run_rules


def _result(df):
    return {r["rule_id"]: r for r in df.collect()}


def test_duplicates_count_rows_and_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    res = _result(run_rules(df, [Rule("D", "dup", "DUPLICATE", "k", {"key_columns": ["k"]})], "t", "2024-06-16"))
    assert res["D"]["failed_records"] == 3
    keys = quality.duplicate_keys(df, "k", "t").collect()
    assert [(r["key_value"], r["occurrences"]) for r in keys] == [("a", 3)]


def test_empty_table_null_check_passes_and_freshness_fails(spark):
    df = spark.createDataFrame([], "k string, ts timestamp")
    rules = [Rule("N", "nn", "NULL_CHECK", "k"), Rule("F", "fresh", "FRESHNESS", "ts", {"max_age_hours": 25}, "WARN")]
    res = _result(run_rules(df, rules, "t", "2024-06-16", dt.datetime(2024, 6, 16)))
    assert (res["N"]["status"], res["N"]["pass_rate"]) == ("PASS", 100.0)
    assert (res["F"]["failed_records"], res["F"]["pass_rate"], res["F"]["status"]) == (1, 0.0, "WARN")


def test_range_accepted_values_and_status(spark):
    df = spark.createDataFrame([(1, "X"), (-1, "Y"), (None, None), (5, "Z")], "q int, s string")
    rules = [
        Rule("R", "range", "RANGE", "q", {"min_value": 0, "max_value": 4}),
        Rule("A", "values", "ACCEPTED_VALUES", "s", {"values": ["X", "Y"]}, "WARN"),
        Rule("I", "inactive", "NULL_CHECK", "q", is_active=False),
    ]
    res = _result(run_rules(df, rules, "t", "2024-06-16"))
    assert set(res) == {"R", "A"}
    assert (res["R"]["failed_records"], res["R"]["pass_rate"], res["R"]["status"]) == (2, 50.0, "FAIL")
    assert (res["A"]["failed_records"], res["A"]["status"]) == (1, "WARN")
    with pytest.raises(QualityGateError):
        quality.enforce(run_rules(df, rules, "t", "2024-06-16"))


def test_bad_rules_are_refused(spark):
    df = spark.createDataFrame([(1,)], "q int")
    with pytest.raises(RuleError):
        run_rules(df, [Rule("U", "unknown", "REGEX", "q")], "t", "d")
    with pytest.raises(RuleError):
        run_rules(df, [Rule("M", "missing", "NULL_CHECK", "nope")], "t", "d")


def test_rule_set_is_one_scan(spark, sf0001):
    from carechain.plans import catalog

    df = catalog.curated_inventory(spark, sf0001)
    plan = run_rules(df, quality.INVENTORY_RULES, "inventory", "2025-01-01")._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Scan parquet") == 1


def test_custom_default_equals_inventory_run(spark, sf0001):
    from carechain.plans import catalog

    a = sorted(tuple(r) for r in catalog.custom_rule_run(spark, sf0001).drop("details").collect())
    b = sorted(tuple(r) for r in catalog.inventory_quality_run(spark, sf0001).drop("details").collect())
    assert a == b and len(a) == 8


def test_listed_values_may_hold_percent_signs_and_null(spark):
    df = spark.createDataFrame([("100%",), ("50%",), (None,)], "share string")
    rule = Rule("S", "known share", "ACCEPTED_VALUES", "share", {"values": ["100%", None]})
    row = run_rules(df, [rule], "shares", "2025-01-01").first()
    assert (row.failed_records, row.status) == (1, "FAIL")


def test_no_active_rule_gives_an_empty_result_of_the_same_types(spark):
    df = spark.createDataFrame([(1,)], "a int")
    rule = Rule("A", "a is known", "NULL_CHECK", "a")
    off = Rule("A", "a is known", "NULL_CHECK", "a", is_active=False)
    kinds = [f.dataType for f in run_rules(df, [rule], "t", "2025-01-01").schema]
    for rules in ([], [off]):
        result = run_rules(df, rules, "t", "2025-01-01")
        assert result.count() == 0 and [f.dataType for f in result.schema] == kinds


def test_stale_rows_fail_freshness_in_any_host_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        df = spark.sql("select timestamp_seconds(1735689600) as loaded")  # 2025-01-01 00:00 UTC
        rule = Rule("F", "loaded lately", "FRESHNESS", "loaded", {"max_age_hours": 25})
        hours = [run_rules(df, [rule], "t", "2025-01-01", dt.datetime(2025, 1, 2, h)).first().status for h in (1, 2)]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert hours == ["PASS", "FAIL"]
