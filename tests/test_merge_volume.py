from __future__ import annotations

from tests.support import collect_stage_metrics
from tierlake.plans.current import current_orders_table, merge_orders
from tierlake.session import temporary_settings


def test_large_merge_scales_beyond_configured_shuffle_partitions(lake):
    num_rows = 1_000_001
    numeric_exprs = (
        f"-id AS {name}"
        for name in ("order_id", "customer_id", "product_id", "quantity")
    )
    date_exprs = (f"'2025-01-01' AS {name}" for name in ("order_date", "ingest_date"))
    orders_df = lake.spark.range(num_rows).selectExpr(*numeric_exprs, *date_exprs)
    with temporary_settings(lake.spark, {"spark.sql.shuffle.partitions": "1"}):
        stages = collect_stage_metrics(
            lake.spark, lambda: merge_orders(lake, orders_df)
        )
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [2]
    assert current_orders_table(lake).read().count() == num_rows
