"""The warehouse built in one run holds the rows of the single jobs, and a second run replaces them."""

from collections import Counter

import pytest

from eventmart.functions.time import business_date
from eventmart.plans import orders, trade, traffic, warehouse


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_tables_equal_the_single_jobs(spark, request, tmp_path, which):
    root, target = request.getfixturevalue(which), str(tmp_path / "warehouse")
    report = Counter({(r[0], r[1]): r[2] for r in warehouse.warehouse_build(spark, root, target).collect()})
    singles = {"log_errors": traffic, "dws_traffic": traffic, "dws_keyword": traffic, "dwd_comment": trade, "dws_register": trade,
               "dws_sku_order": trade, "dwd_trade_refund_pay_success": orders, "dws_trade_order_window": orders}
    for name, module in singles.items():
        want = getattr(module, name)(spark, root)
        built = warehouse.read_built(spark, target, name).select(want.columns)
        text = lambda df: Counter(tuple(map(str, r)) for r in df.collect())
        assert text(built) == text(want), name
        day = want["cur_date"] if "cur_date" in want.columns else business_date(want["ts"])
        assert {k[1]: n for k, n in report.items() if k[0] == name} == {r[0]: r[1] for r in want.groupBy(day).count().collect()}
    dims = {(r[0], None): r[1] for r in trade.dim_sync(spark, root).groupBy("sink_table").count().collect()}
    assert dims and dims.items() <= report.items()
    if which == "tiny":
        again = warehouse.warehouse_build(spark, root, target).collect()
        assert Counter({(r[0], r[1]): r[2] for r in again}) == report
