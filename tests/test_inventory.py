from __future__ import annotations

from tests.shop import DAY_1, DAY_2
from tests.support import to_multiset, make_df, count_shuffled_rows
from tierlake.plans.ingest import land, raw_inventory
from tierlake.schemas import ORDERS


def test_distinct_id_count_is_exact_without_shuffling_every_id(lake):
    ids = [*range(-3000, 3000), 7, 7, 2**63 - 1, -(2**63), 2**40, None]
    orders = [(n, 1, 1, 1, DAY_1, DAY_1) for n in ids] + [(None, 1, 1, 1, DAY_2, DAY_2)]
    land(lake, ORDERS, make_df(lake.spark, ORDERS, orders))
    inventory_df = raw_inventory(lake, [ORDERS])
    assert count_shuffled_rows(lake.spark, inventory_df.collect) < 500
    assert to_multiset(inventory_df) == to_multiset(
        [("orders", DAY_1, 6006, 1, 6003), ("orders", DAY_2, 1, 1, 0)]
    )
