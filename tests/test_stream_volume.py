from __future__ import annotations

from tests.support import to_multiset, count_shuffled_rows
from tierlake.plans.ingest import ingest_generated
from tierlake.plans.silver import validate_loads
from tierlake.schemas import ORDERS, SILVER_SALES
from tierlake.streaming.silver import SilverStream


def test_silver_stream_writes_sales_without_shuffle(lake):
    ingest_generated(lake, orders=5000)
    job = SilverStream(lake, lake.stream(ORDERS))
    assert count_shuffled_rows(lake.spark, job.catch_up) < 2000
    expected_df = (
        validate_loads(lake, lake.dates(ORDERS)).sales().to(SILVER_SALES.folder_schema)
    )
    assert to_multiset(job.result()) == to_multiset(expected_df)
