from __future__ import annotations

from tests import shop
from tests.support import count_shuffled_rows
from tierlake.operators.loads import with_ingest_date
from tierlake.operators.synthetic import generate_orders
from tierlake.plans.pipeline import reprocess_redelivered_loads
from tierlake.schemas import QUARANTINED_ORDERS


def test_redelivered_rejects_are_quarantined_without_shuffle(lake):
    shop.seed_lake(lake, shop.DAY_1)
    orders_df = with_ingest_date(
        generate_orders(lake.spark, 5000, 3, 3, shop.DAY_1), shop.DAY_1
    )
    returns_df = orders_df.withColumn("quantity", -orders_df["quantity"])
    assert (
        count_shuffled_rows(
            lake.spark, lambda: reprocess_redelivered_loads(lake, returns_df)
        )
        < 1000
    )
    assert lake.read(QUARANTINED_ORDERS).count() == 5000
