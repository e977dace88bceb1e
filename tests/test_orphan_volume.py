from __future__ import annotations

from tests.shop import DAY_1
from tests.support import to_multiset, count_shuffled_rows
from tierlake.operators.joins import BROADCAST_LIMIT_CONF
from tierlake.plans.ingest import ingest_generated
from tierlake.plans.silver import validate_loads
from tierlake.session import temporary_settings


def test_orphan_orders_are_filtered_before_join_shuffle(lake):
    ingest_generated(
        lake, customers=1000, products=1000, orders=20_000, date=DAY_1, key_rate=0.9
    )
    expected = to_multiset(validate_loads(lake, [DAY_1]).sales())
    with temporary_settings(lake.spark, {BROADCAST_LIMIT_CONF: "10000"}):
        sales_df = validate_loads(lake, [DAY_1]).sales()
        assert count_shuffled_rows(lake.spark, sales_df.collect) < 10_000
        assert to_multiset(sales_df) == expected
