"""Customer jobs against their reference SQL on the sample and the odd tables, and visits on made-up rows."""

import datetime as dt

import pytest

from eventmart.operators.customers import order_visits
from eventmart.plans import customers, customers_sql

from .compare import assert_same


@pytest.mark.parametrize("name", ["user_profile", "visit_outcomes", "sku_bought_together"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    result = getattr(customers, name)(spark, root).cache()
    assert_same(result, root, getattr(customers_sql, f"{name.upper()}_SQL"))
    assert result.count()


def test_an_order_belongs_to_the_last_view_before_it(spark):
    at = lambda hour, second=0: dt.datetime(2024, 5, 1, hour, 0, second)
    views = [("u", at(1), 1, "m1", None), ("u", at(5, 9), 2, "m2", "s"), ("u", at(5, 9), 3, "m3", "s"), ("u", at(5, 20), 4, "m4", "s"),
             ("v", at(2), 5, "m5", "s"), (None, at(4), 6, "m6", "s")]
    # Amounts tell the orders apart: long after the view, in its very second, before all views, by an unknown user.
    orders = [("u", at(4), 1), ("u", at(5, 9), 2), ("u", at(5, 5), 3), ("u", at(9), 4), ("u", at(0), 5), ("w", at(9), 6), ("v", at(2), 7)]
    got = order_visits(spark.createDataFrame(views, "uid string, ts timestamp, seq long, mid string, sid string"),
                       spark.createDataFrame(orders, "uid string, ts timestamp, amount long")).collect()
    assert {r["amount"]: (r["mid"], r["sid"]) for r in got} == {
        1: ("m1", None), 2: ("m3", "s"), 3: ("m1", None), 4: ("m4", "s"), 7: ("m5", "s")}
    assert len(got) == 5
