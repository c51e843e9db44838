"""Names linked to the catalogue, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from carechain.operators.names import link_names
from carechain.plans import catalog


def _words(name):
    return set(re.split("[ ,]", name)) - {""}


def _expected(names, products, least):
    found = {}
    for name in names:
        own = _words(name)
        scores = [(-len(own & _words(p)) / len(own | _words(p)), i, p) for i, p in products if own and p and _words(p)]
        best = min(scores, default=(0, None, None))
        found[name] = (best[1], best[2], -best[0]) if -best[0] >= least else (None, None, None)
    return found


def test_links_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    made_up = lambda: pick.choice([" ", ", ", ","]).join(pick.choices("ABCDEFGHIJKL", k=pick.randint(0, 6)))
    products = [(f"P{n:03}", made_up()) for n in range(150)] + [("P900", None), ("P901", " ,")]
    names = sorted({made_up() for _ in range(250)})
    for least in (0.3, 0.5, 0.6, 1.0):
        links = link_names(spark.createDataFrame([(n,) for n in names], "product_name string"),
                           spark.createDataFrame(products, "product_id string, product_name string"), least)
        assert {r[0]: tuple(r)[1:] for r in links.collect()} == _expected(names, products, least)


def test_links_of_the_feeds(spark, sf0001):
    links = catalog.product_name_links(spark, sf0001)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    got = {r["product_name"]: (r["product_id"], r["matched_name"], r["similarity"]) for r in links.collect()}
    products = [tuple(r) for r in catalog.dim_product(spark, sf0001).select("product_id", "product_name").collect()]
    assert got and got == _expected(got, products, 0.6)
