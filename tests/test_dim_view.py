"""A single dimension table equals its part of all dimension tables."""

import pytest

from eventmart.plans import trade


@pytest.mark.parametrize("table", ["dim_base_province", "dim_sku_info", "no_such_table"])
def test_one_table_equals_its_part_of_all(spark, sf001, table):
    view = trade.dim_table_view(spark, sf001, table)
    names = view.columns[1:]
    whole = trade.dim_sync(spark, sf001).filter(f"sink_table = '{table}'").select("row_key", "data").collect()
    want = sorted((r["row_key"], *[str(r["data"].get(n)) for n in names]) for r in whole)
    assert sorted((r[0], *map(str, r[1:])) for r in view.collect()) == want
    assert bool(want) == (table != "no_such_table")
